"""Reach estimates from HyperLogLog sketches and samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.joins import spread_join
from fieldledger.operators.ordering import top_n_per_group
from fieldledger.operators.rollup import expand_grouping_sets
from fieldledger.plans.links import (
    get_activity_dimensions,
    read_attendance_pairs,
    reached,
)
from fieldledger.plans.people import select_member_ids
from fieldledger.plans.reach.over_time import select_activities_with_period
from fieldledger.programme import CLOSING_DATE
from fieldledger.sinks.datasets import format_dated_name, write_dataset
from fieldledger.sources import Source, SourceLike, open_source
from fieldledger.workspace import new_scratch_path

# 2^14 registers: each sketch takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def approx_reach_rollup(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
) -> DataFrame:
    """Write an attendee sketch per district and month, then estimate reach from the stored sketches alone."""
    sketches = build_monthly_sketches(open_source(spark, source))
    dataset = write_dataset(
        sketches,
        folder or new_scratch_path(spark, "summaries"),
        format_dated_name("Reach_summaries", day),
    )
    return estimate_reach(dataset.read())


def build_monthly_sketches(source: Source) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of attendees per ``district_id`` and ``month_start``."""
    attendance_pairs = read_attendance_pairs(source)
    registered_pairs = spread_join(
        attendance_pairs, select_member_ids(source), "member_id", "semi"
    )
    visits = spread_join(
        registered_pairs,
        select_activities_with_period(source, "month", "district_id"),
        "activity_id",
        like=attendance_pairs,
    )
    return visits.groupBy("district_id", "month_start").agg(
        F.hll_sketch_agg("member_id", HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into reach estimates per district and year, per district, per year and overall."""
    grouping_sets = {
        "district_year": ("district_id", "calendar_year"),
        "district": ("district_id",),
        "year": ("calendar_year",),
        "all": (),
    }
    merged_sketch = F.hll_union_agg("sketch")
    # Union the sketch with itself so that the estimate does not depend on input row order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return (
        expand_grouping_sets(
            sketches.withColumn("calendar_year", F.year("month_start")),
            "cell_level",
            grouping_sets,
        )
        .groupBy("cell_level", "district_id", "calendar_year")
        .agg(estimate.alias("members_estimate"))
    )


def verification_sample(
    spark: SparkSession, source: SourceLike, size: int = 50, day: date = CLOSING_DATE
) -> DataFrame:
    """Sample up to ``size`` participants per district for field verification, with sampling weights.

    Selects the smallest SHA-256 digests of ``day:district:beneficiary``, so the sample is reproducible.
    """
    source = open_source(spark, source)
    participants = reached(
        source, get_activity_dimensions(source, "district_id").dropna()
    )
    sample_hash = F.sha2(
        F.concat_ws(":", F.lit(day.isoformat()), "district_id", "member_id"), 256
    )
    sample = top_n_per_group(
        participants, ["district_id"], [sample_hash], size, "draw_no"
    )
    district_counts = participants.groupBy("district_id").agg(
        F.count("member_id").alias("people")
    )
    return sample.join(district_counts, "district_id").select(
        "district_id",
        F.col("member_id").alias("beneficiary_id"),
        "draw_no",
        (F.col("people") / F.least("people", F.lit(size))).alias("sample_weight"),
    )
