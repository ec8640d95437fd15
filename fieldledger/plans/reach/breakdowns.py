"""Reach by geography, project and agency. An activity id with multiple rows counts under each row's dimensions."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.text import identifier_digits
from fieldledger.operators.joins import distinct_join, join_null_safe, spread_join
from fieldledger.operators.ordering import top_n_per_group
from fieldledger.operators.rollup import count_flags, distinct_subtotals
from fieldledger.plans.links import (
    get_activity_dimensions,
    read_activity_ids,
    count_attendees,
    get_distinct_attendance_pairs,
    read_attendance_pairs,
    memberships,
    reached,
)
from fieldledger.plans.people import MEMBER_COUNT_COLUMNS, build_member_flags, village
from fieldledger.sources import Source, SourceLike, open_source

_AREA_COLUMNS = ("division_id", "district_id", "upazila_id")
_SPONSOR_COLUMNS = ("project_id", "agency_id", "broad_activity_id")


def reach_by_geography(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the six member counts for each upazila, district and division, plus a grand total."""
    grouping_sets = {
        "upazila": _AREA_COLUMNS,
        "district": _AREA_COLUMNS[:2],
        "division": _AREA_COLUMNS[:1],
        "all": (),
    }
    totals = _reach_with_subtotals(
        open_source(spark, source),
        "area_level",
        _AREA_COLUMNS,
        grouping_sets,
        MEMBER_COUNT_COLUMNS,
    )
    return totals.drop("attendances")


def reach_by_project_agency_type(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate reach over the full cube of project, agency and activity type.

    ``grouped_by`` holds the initials of the grouping columns, which distinguishes a subtotal from a
    null in the data.
    """
    subsets = [
        subset
        for size in range(len(_SPONSOR_COLUMNS) + 1)
        for subset in combinations(_SPONSOR_COLUMNS, size)
    ]
    grouping_sets = {
        "".join(name[0] for name in subset) or "all": subset for subset in subsets
    }
    count_columns = ("total_members", "female_members")
    return _reach_with_subtotals(
        open_source(spark, source),
        "grouped_by",
        _SPONSOR_COLUMNS,
        grouping_sets,
        count_columns,
    ).select(
        "grouped_by",
        *_SPONSOR_COLUMNS,
        "activities",
        "total_members",
        "attendances",
        (F.col("female_members") / F.col("total_members")).alias("female_share"),
    )


def _reach_with_subtotals(
    source: Source,
    level_column: str,
    columns: Sequence[str],
    grouping_sets: Mapping[str, Sequence[str]],
    count_columns: Sequence[str],
) -> DataFrame:
    """Aggregate activities and members separately to avoid replicating attendance rows per grouping set."""
    attendance_pairs = read_attendance_pairs(source)
    dimension_values = F.collect_set(F.struct(*columns)).alias("cells")
    visits = distinct_join(
        attendance_pairs, get_activity_dimensions(source, *columns), "activity_id"
    )
    flagged_visits = distinct_join(
        visits,
        build_member_flags(source, count_columns),
        "member_id",
        like=attendance_pairs,
    )

    def compute_subtotals(df: DataFrame, key: str, *metrics: Column) -> DataFrame:
        return distinct_subtotals(
            df.groupBy(key).agg(dimension_values, *metrics).drop(key),
            "cells",
            level_column,
            grouping_sets,
        )

    attendance_counts = flagged_visits.groupBy("activity_id", *columns).count()
    activity_totals = compute_subtotals(
        attendance_counts,
        "activity_id",
        F.lit(1).alias("activities"),
        F.max("count").alias("attendances"),
    )
    member_totals = compute_subtotals(
        flagged_visits,
        "member_id",
        *((F.count_if(name) > 0).alias(name) for name in count_columns),
    )
    return join_null_safe(activity_totals, member_totals, [level_column, *columns])


def reach_by_unique_person(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each project's attending member ids and its unique persons, deduplicated by national id."""
    source = open_source(spark, source)
    national_id = F.min(identifier_digits(F.col("nid"))).alias("national_id")
    members = (
        source.table("beneficiary")
        .groupBy(F.col("id").alias("member_id"))
        .agg(national_id)
    )
    unverified_count = F.count_if(F.col("national_id").isNull())
    return (
        reached(source, get_activity_dimensions(source, "project_id"), members)
        .groupBy("project_id")
        .agg(
            F.count("*").alias("total_members"),
            (F.count_distinct("national_id") + unverified_count).alias("persons"),
            unverified_count.alias("unverified_members"),
        )
    )


def agency_overlap(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the members shared by each pair of agencies.

    Members are pre-aggregated by the set of agencies that serve them, so the number of generated
    pairs scales with the distinct sets rather than with the members.
    """
    source = open_source(spark, source)
    member_agencies = reached(
        source, get_activity_dimensions(source, "agency_id").dropna()
    )
    agency_sets = member_agencies.groupBy("member_id").agg(
        F.sort_array(F.collect_set("agency_id")).alias("agencies")
    )
    agency_set_counts = (
        agency_sets.groupBy("agencies")
        .count()
        .withColumn("agency_a", F.explode("agencies"))
    )

    agency_totals = agency_set_counts.groupBy("agency_a").agg(
        F.sum("count").alias("members_a")
    )
    overlap_counts = (
        agency_set_counts.withColumn(
            "agency_b",
            F.explode(F.filter("agencies", lambda agency: agency > F.col("agency_a"))),
        )
        .groupBy("agency_a", "agency_b")
        .agg(F.sum("count").alias("shared_members"))
    )
    union_size = F.col("members_a") + F.col("members_b") - F.col("shared_members")
    return (
        overlap_counts.join(agency_totals, "agency_a")
        .join(agency_totals.toDF("agency_b", "members_b"), "agency_b")
        .select("agency_a", "agency_b", "members_a", "members_b", "shared_members")
        .withColumn("overlap_share", F.col("shared_members") / union_size)
    )


def top_activities_per_district(
    spark: SparkSession, source: SourceLike, count: int = 10
) -> DataFrame:
    """Return each district's top ``count`` activities by attendance, with their share of district reach."""
    source = open_source(spark, source)
    activity_districts = get_activity_dimensions(source, "district_id")
    attendee_counts = activity_districts.join(count_attendees(source), "activity_id")
    top_activities = top_n_per_group(
        attendee_counts,
        ["district_id"],
        [F.desc("attendees"), F.desc("activity_id")],
        count,
        "rank_no",
    )
    reached_members = reached(
        source, activity_districts, pairs=get_distinct_attendance_pairs(source)
    )
    district_reach = reached_members.groupBy("district_id").agg(
        F.count("*").alias("reach")
    )
    return join_null_safe(top_activities, district_reach, ["district_id"]).select(
        "district_id",
        "rank_no",
        "activity_id",
        F.col("attendees").alias("total_members"),
        (F.col("attendees") / F.col("reach")).alias("district_share"),
    )


def village_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the registered beneficiaries per village who are in a group, were reached, or neither."""
    source = open_source(spark, source)
    valid_attendance = spread_join(
        read_attendance_pairs(source), read_activity_ids(source), "activity_id", "semi"
    )
    coverage_flags = (
        memberships(source)
        .select("member_id", F.lit(True).alias("by_group"))
        .union(valid_attendance.select("member_id", F.lit(False)))
        .groupBy("member_id")
        .agg(
            F.bool_or("by_group").alias("in_group"),
            F.bool_or(~F.col("by_group")).alias("reached"),
        )
    )
    residents = source.table("beneficiary").select(
        F.col("id").alias("member_id"), village()
    )
    return (
        spread_join(
            residents.distinct(), coverage_flags, "member_id", "left", like=residents
        )
        .groupBy("village")
        .agg(
            F.count("*").alias("registered"),
            *count_flags(["in_group", "reached"]),
            F.count_if(F.col("reached").isNull()).alias("left_out"),
        )
        .withColumn("coverage", F.col("reached") / F.col("registered"))
    )
