"""Metrics per farmer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.integers import to_integer
from fieldledger.operators.joins import spread_join, spread_many_to_many
from fieldledger.operators.rollup import distinct_rollup
from fieldledger.plans.links import (
    read_activity_ids,
    read_group_ids,
    read_memberships,
    read_attendance_pairs,
    memberships,
)
from fieldledger.plans.people import MEMBER_COUNT_COLUMNS, build_member_flags
from fieldledger.sources import SourceLike, open_source
from fieldledger.workspace import materialize

OFFICER_ROLES = {
    "is_president": "presidents",
    "is_cashier": "cashiers",
    "is_secretary": "secretaries",
}


def group_composition(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the activity report's six member counts for each group, including empty groups."""
    source = open_source(spark, source)
    groups = source.table("group_register").groupBy(F.col("id").alias("group_id"))
    counts = distinct_rollup(
        read_memberships(source), ["group_id"], "member_id", build_member_flags(source)
    )
    return (
        groups.agg(F.min("group_name").alias("group_name"))
        .join(counts, "group_id", "left")
        .fillna(0, MEMBER_COUNT_COLUMNS)
    )


def group_officer_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check that each group has one president, one cashier and one secretary, all different people."""
    source = open_source(spark, source)
    role_count = sum(F.col(flag).cast("int") for flag in OFFICER_ROLES)
    counts = (
        memberships(source, *OFFICER_ROLES)
        .groupBy("group_id")
        .agg(
            F.count("*").alias("members"),
            *(
                F.count_if(flag).alias(count_column)
                for flag, count_column in OFFICER_ROLES.items()
            ),
            F.count_if(role_count > 1).alias("multi_office_members"),
        )
    )
    has_one_per_role = (F.least(*OFFICER_ROLES.values()) == 1) & (
        F.greatest(*OFFICER_ROLES.values()) == 1
    )
    all_group_counts = (
        read_group_ids(source).distinct().join(counts, "group_id", "left").fillna(0)
    )
    return all_group_counts.withColumn(
        "well_formed", has_one_per_role & (F.col("multi_office_members") == 0)
    )


def group_activity_turnout(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the number and share of members attending for each group represented at an activity.

    Membership ids are parsed as numbers to match the attendance data they are joined with.
    """
    source = open_source(spark, source)
    members = materialize(memberships(source, read_id=to_integer))
    members_with_size = spread_join(
        members,
        members.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group_id",
    )
    attendance_pairs = read_attendance_pairs(source)
    attendees = spread_join(
        attendance_pairs, read_activity_ids(source), "activity_id", "semi"
    ).distinct()
    return (
        spread_many_to_many(
            attendees,
            members_with_size,
            "member_id",
            like=attendance_pairs,
            other_like=members,
        )
        .groupBy("activity_id", "group_id")
        .agg(F.count("*").alias("attending"), F.max("group_size").alias("group_size"))
        .withColumn("turnout", F.col("attending") / F.col("group_size"))
    )
