"""Intermediate steps of the activity report, from uid parsing to the members included in each count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.integers import to_integer
from fieldledger.operators.joins import spread_join
from fieldledger.operators.ordering import sort_balanced
from fieldledger.operators.rollup import distinct_rollup
from fieldledger.plans.links import read_activity_ids, attendance
from fieldledger.plans.people import member_conditions, build_member_flags
from fieldledger.sources import SourceLike, open_source


def parsed_uids(
    spark: SparkSession, source: SourceLike, strict: bool = False
) -> DataFrame:
    """Return attendance rows with their raw uids and parsed ids; if ``strict``, a malformed uid fails the query."""
    return (
        open_source(spark, source)
        .table("project_members")
        .withColumn("activity_id", to_integer(F.col("project_uid"), strict=strict))
        .withColumn("member_id", to_integer(F.col("member_uid"), strict=strict))
    )


def attendance_with_activity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each attendance row that references an existing activity, once per project of that activity."""
    source = open_source(spark, source)
    activity_projects = (
        source.table("project_activity")
        .select(F.col("id").alias("activity_id"), "project_id")
        .distinct()
    )
    return spread_join(parsed_uids(spark, source), activity_projects, "activity_id")


def attendance_with_beneficiary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each attendance row with its matching ``beneficiary_id``, or null if unmatched."""
    source = open_source(spark, source)
    beneficiary_ids = (
        source.table("beneficiary")
        .select(F.col("id").alias("beneficiary_id"))
        .distinct()
    )
    beneficiary_ids = beneficiary_ids.withColumn("member_id", F.col("beneficiary_id"))
    return spread_join(parsed_uids(spark, source), beneficiary_ids, "member_id", "left")


def qualifying_ids_by_count(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a column for each of the six counts, holding the beneficiary id if the row qualifies, else null."""
    qualifying_ids = (
        F.when(condition, F.col("id")).alias(name)
        for name, condition in member_conditions().items()
    )
    return open_source(spark, source).table("beneficiary").select(*qualifying_ids)


def youth_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the beneficiary records that count as youth, with the raw age value."""
    return _filter_qualifying_records(spark, source, "youth_members", "age")


def women_headed_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the beneficiary records that count as women-headed households."""
    return _filter_qualifying_records(
        spark, source, "women_headed_households", "house_hold_gender"
    )


def minority_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the beneficiary records that count as ethnic minority, including any with a mistyped code."""
    return _filter_qualifying_records(spark, source, "ethnic_members", "ethnicity")


def deduplicated_activity_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Deduplicate activity rows as the report does, with the number of identical rows in ``copies``."""
    activities = open_source(spark, source).table("project_activity")
    return activities.groupBy(*activities.columns).agg(F.count("*").alias("copies"))


def headcounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count distinct registered members per existing activity with attendance; 0 if no attendee is registered."""
    source = open_source(spark, source)
    counts = distinct_rollup(
        attendance(source),
        ["activity_id"],
        "member_id",
        build_member_flags(source, ["total_members"]),
    )
    return counts.join(read_activity_ids(source).distinct(), "activity_id")


def activities_newest_first(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all activity rows in the report's sort order, including those that the report filters out."""
    return sort_balanced(
        open_source(spark, source).table("project_activity"), F.desc_nulls_first("id")
    )


def _filter_qualifying_records(
    spark: SparkSession, source: SourceLike, count_name: str, detail_column: str
) -> DataFrame:
    return (
        open_source(spark, source)
        .table("beneficiary")
        .filter(member_conditions()[count_name])
        .select("id", detail_column)
    )
