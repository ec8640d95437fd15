"""Reach by calendar period, and participation per beneficiary. Activities are dated by their start date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.operators.joins import spread_join
from fieldledger.plans.links import (
    get_activity_dimensions,
    activity_date,
    read_attendance_pairs,
    reached,
)
from fieldledger.plans.people import build_member_flags, select_member_ids
from fieldledger.sources import Source, SourceLike, open_source


def select_activities_with_period(
    source: Source, period: str, *columns: str
) -> DataFrame:
    """Select ``columns`` for each dated activity, along with the first day of its month or quarter."""
    start_column = f"{period}_start"
    return get_activity_dimensions(
        source, *columns, F.trunc(activity_date(), period).alias(start_column)
    ).dropna(subset=start_column)


def reach_by_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each project's monthly, first-time and cumulative counts of members reached."""
    source = open_source(spark, source)
    visits = reached(
        source, select_activities_with_period(source, "month", "project_id")
    )
    first_month = F.min("month_start").over(
        Window.partitionBy("member_id", "project_id")
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("month_start")
    return (
        visits.withColumn("is_new", F.col("month_start") == first_month)
        .groupBy("project_id", "month_start")
        .agg(F.count("*").alias("members"), F.count_if("is_new").alias("new_members"))
        .withColumn("cumulative_members", F.sum("new_members").over(cumulative_window))
    )


def reach_trailing_year(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each district's rolling 12-month distinct member count, for every month with attendance.

    Each visit emits a +1 delta, followed by a -1 a year later or at the member's next visit, whichever
    comes first. A running sum of the deltas replaces twelve overlapping distinct counts.
    """
    source = open_source(spark, source)
    visits = reached(
        source,
        select_activities_with_period(source, "month", "district_id"),
        build_member_flags(source, ["female_members"]),
    )
    next_visit = F.lead("month_start").over(
        Window.partitionBy("member_id", "district_id").orderBy("month_start")
    )

    def build_delta(month_column: str, delta: int) -> Column:
        return F.struct(
            F.col(month_column).alias("month_start"), F.lit(delta).alias("change")
        )

    monthly_deltas = (
        visits.withColumn(
            "lapses", F.least(next_visit, F.add_months("month_start", 12))
        )
        .select(
            "district_id",
            "female_members",
            F.inline(F.array(build_delta("month_start", 1), build_delta("lapses", -1))),
        )
        .groupBy("district_id", "month_start")
        .agg(
            F.sum("change").alias("change"),
            F.sum(F.when(F.col("female_members"), F.col("change")).otherwise(0)).alias(
                "female_change"
            ),
            F.bool_or(F.col("change") > 0).alias("attended"),
        )
    )
    cumulative_window = Window.partitionBy("district_id").orderBy("month_start")
    rolling_counts = {
        "members_12m": F.sum("change").over(cumulative_window),
        "female_members_12m": F.sum("female_change").over(cumulative_window),
    }
    return (
        monthly_deltas.withColumns(rolling_counts)
        .filter("attended")
        .select("district_id", "month_start", *rolling_counts)
    )


def participant_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute quarterly retention, with participants grouped into cohorts by their first quarter of attendance."""
    source = open_source(spark, source)

    def to_quarter_index(date_column: str) -> Column:
        return F.year(date_column) * 4 + F.quarter(date_column)

    visits = reached(source, select_activities_with_period(source, "quarter"))
    return (
        visits.withColumn(
            "cohort_start", F.min("quarter_start").over(Window.partitionBy("member_id"))
        )
        .groupBy(
            "cohort_start",
            (
                to_quarter_index("quarter_start") - to_quarter_index("cohort_start")
            ).alias("quarters_later"),
        )
        .agg(F.count("*").alias("active_members"))
        # Every member is active in their first quarter, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_members").over(Window.partitionBy("cohort_start")),
        )
        .withColumn("retention", F.col("active_members") / F.col("cohort_size"))
    )


def beneficiary_participation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarise attendance per beneficiary, including beneficiaries with no attendance."""
    source = open_source(spark, source)
    activities = (
        source.table("project_activity")
        .groupBy(F.col("id").alias("activity_id"))
        .agg(
            F.collect_set("broad_activity_id").alias("kinds"),
            F.min(activity_date()).alias("first_date"),
            F.max(activity_date()).alias("last_date"),
        )
    )
    attendance_pairs = read_attendance_pairs(source)
    latest_activity = F.max(
        F.when(F.col("last_date").isNotNull(), F.struct("last_date", "activity_id"))
    )
    participation = (
        spread_join(
            attendance_pairs.distinct(),
            activities,
            "activity_id",
            like=attendance_pairs,
        )
        .groupBy("member_id")
        .agg(
            F.count("*").alias("activities"),
            F.size(F.array_distinct(F.flatten(F.collect_set("kinds"))))
            .cast("bigint")
            .alias("broad_activities"),
            F.min("first_date").alias("first_date"),
            latest_activity["last_date"].alias("last_date"),
            latest_activity["activity_id"].alias("last_activity_id"),
        )
    )
    all_members = (
        select_member_ids(source).distinct().join(participation, "member_id", "left")
    )
    return all_members.fillna(0, ["activities", "broad_activities"]).withColumnRenamed(
        "member_id", "beneficiary_id"
    )
