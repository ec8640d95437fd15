"""Beneficiary attributes used by the reports. An id may have multiple rows with conflicting values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.integers import to_integer
from fieldledger.functions.text import folded, concat_parts, tokenize_with_tags
from fieldledger.operators.rollup import aggregate_member_flags
from fieldledger.programme import FARM_LISTS, MAJORITY_ETHNICITY, YOUTH_AGES
from fieldledger.sources import Source

MEMBER_COUNT_COLUMNS = (
    "total_members",
    "male_members",
    "female_members",
    "youth_members",
    "women_headed_households",
    "ethnic_members",
)


def member_conditions() -> dict[str, Column]:
    """Map each of ``MEMBER_COUNT_COLUMNS`` to the condition a beneficiary row must meet for its id to be counted."""
    return {
        "total_members": F.lit(True),
        "male_members": F.col("gender_label") == "Male",
        "female_members": F.col("gender_label") == "Female",
        "youth_members": to_integer(F.col("age")).between(*YOUTH_AGES),
        "women_headed_households": F.lower("house_hold_gender") == "female",
        "ethnic_members": F.col("ethnicity") != MAJORITY_ETHNICITY,
    }


def build_member_flags(
    source: Source, count_columns: Sequence[str] = MEMBER_COUNT_COLUMNS
) -> DataFrame:
    """Return one row per ``member_id``, with a flag for each of ``count_columns``."""
    conditions = {
        name: condition
        for name, condition in member_conditions().items()
        if name in count_columns
    }
    return aggregate_member_flags(
        source.table("beneficiary"), F.col("id").alias("member_id"), conditions
    )


def select_member_ids(source: Source) -> DataFrame:
    """Return the id of every beneficiary row as ``member_id``."""
    return source.table("beneficiary").select(F.col("id").alias("member_id"))


def full_name() -> Column:
    """Concatenate first, last and middle name, following the programme's display order."""
    return concat_parts(
        F.col("b_first_name"), F.col("b_last_name"), F.col("b_middle_name")
    )


def village() -> Column:
    """Return the trimmed, case-folded village name."""
    return folded(F.col("village_beneficiary")).alias("village")


def farm_items() -> Column:
    """Return the row's distinct crops, animals and fish as tagged tokens, such as ``crop:rice``."""
    return tokenize_with_tags(
        {f"{category}:": F.col(column) for category, column in FARM_LISTS.items()}
    )


def build_farm_baskets(source: Source) -> DataFrame:
    """Collect the sorted, distinct farm ``items`` across all rows of each ``id``, omitting ids with none."""
    items = source.table("beneficiary").select(
        "id", F.explode(farm_items()).alias("item")
    )
    return items.groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"))


def sanitize_land_size(size: Column) -> Column:
    """Return the land size if it is finite and non-negative, otherwise null."""
    return F.when((size >= 0) & (size < float("inf")), size)
