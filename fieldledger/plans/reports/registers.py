"""Listings for consumers outside the reporting team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.integers import to_integer
from fieldledger.functions.text import masked
from fieldledger.operators.joins import spread_join
from fieldledger.plans.links import get_activity_dimensions, attendance
from fieldledger.plans.people import full_name
from fieldledger.programme import YOUTH_AGES
from fieldledger.sources import SourceLike, open_source

MIN_ANONYMITY_GROUP_SIZE = 5


def deidentified_beneficiaries(
    spark: SparkSession,
    source: SourceLike,
    min_group_size: int = MIN_ANONYMITY_GROUP_SIZE,
) -> DataFrame:
    """De-identify beneficiary rows for public sharing: drop names, band ages, and mask NID and mobile numbers.

    The village is suppressed if it has fewer than ``min_group_size`` beneficiaries of the same sex and
    age band, since it could then be used to re-identify a person.
    """
    age, (min_youth_age, max_youth_age) = to_integer(F.col("age")), YOUTH_AGES
    age_band = (
        F.when(age.isNull(), "unknown")
        .when(age < min_youth_age, f"under_{min_youth_age}")
        .when(age <= max_youth_age, f"{min_youth_age}_to_{max_youth_age}")
        .otherwise(f"{max_youth_age + 1}_plus")
    )
    quasi_identifiers = F.struct(
        "gender_label", age_band.alias("age_band"), "village_beneficiary"
    ).alias("crowd")
    beneficiaries = open_source(spark, source).table("beneficiary")
    masked_rows = beneficiaries.select(
        "id",
        quasi_identifiers,
        masked(F.col("nid")).alias("nid_masked"),
        masked(F.col("b_mobile_number")).alias("mobile_masked"),
    )
    group_sizes = masked_rows.groupBy("crowd").agg(
        F.count_distinct("id").alias("people")
    )
    return spread_join(masked_rows, group_sizes, "crowd").select(
        "id",
        "crowd.gender_label",
        "crowd.age_band",
        F.when(
            F.col("people") >= min_group_size, F.col("crowd.village_beneficiary")
        ).alias("village"),
        "nid_masked",
        "mobile_masked",
    )


def attendance_register(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the attendees of each activity by district, with their names and attendance row counts."""
    source = open_source(spark, source)
    attendance_rows = attendance(source)
    pair_counts = attendance_rows.groupBy("activity_id", "member_id").agg(
        F.count("*").alias("times_listed")
    )
    members_by_id = source.table("beneficiary").groupBy(F.col("id").alias("member_id"))
    with_districts = spread_join(
        pair_counts,
        get_activity_dimensions(source, "district_id"),
        "activity_id",
        like=attendance_rows,
    )
    with_names = spread_join(
        with_districts,
        members_by_id.agg(F.min(full_name()).alias("full_name")),
        "member_id",
        like=attendance_rows,
    )
    return with_names.select(
        "district_id",
        "activity_id",
        F.col("member_id").alias("beneficiary_id"),
        "full_name",
        "times_listed",
    )
