"""Helpers for the activity attendance and group membership link tables.

Both tables store ids as strings. Attendance parses them as numbers, so ``'007'`` matches 7; the
beneficiary listing and most group reports compare them as strings, so it does not match there.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.integers import exact_integer, to_integer
from fieldledger.functions.times import start_of_day
from fieldledger.operators.joins import size_aware_join, spread_join
from fieldledger.plans.people import select_member_ids
from fieldledger.programme import START_DATE_COLUMNS
from fieldledger.sources import Source

IdParser = Callable[[Column], Column]


def read_attendance(df: DataFrame) -> DataFrame:
    """Parse ``project_members`` rows into nullable ``activity_id``, ``member_id`` and ``listed_at`` columns."""
    return df.select(
        to_integer(F.col("project_uid")).alias("activity_id"),
        to_integer(F.col("member_uid")).alias("member_id"),
        F.col("created_at").alias("listed_at"),
    )


def attendance(source: Source) -> DataFrame:
    """Return all attendance rows, including those with orphaned ids."""
    return read_attendance(source.table("project_members"))


def read_attendance_pairs(source: Source) -> DataFrame:
    """Return the ``activity_id`` and ``member_id`` of every attendance row."""
    return attendance(source).drop("listed_at")


def existed_as_of(as_of_date: date) -> Column:
    """Check whether a ``project_members`` row existed by the end of ``as_of_date``; true for null timestamps."""
    return F.col("created_at").isNull() | (
        F.col("created_at") < start_of_day(as_of_date + timedelta(days=1))
    )


def activity_date() -> Column:
    """Return the activity's start date."""
    return F.coalesce(*START_DATE_COLUMNS)


def read_activity_ids(source: Source) -> DataFrame:
    """Return the id of every activity row as ``activity_id``, including soft-deleted rows."""
    return source.table("project_activity").select(F.col("id").alias("activity_id"))


def get_activity_dimensions(source: Source, *columns: Column | str) -> DataFrame:
    """Return the distinct values of ``columns`` per ``activity_id``; duplicate ids may yield multiple rows."""
    return (
        source.table("project_activity")
        .select(F.col("id").alias("activity_id"), *columns)
        .distinct()
    )


def get_distinct_attendance_pairs(source: Source) -> DataFrame:
    """Return distinct attendance pairs with no null ids. A plan that uses them twice scans attendance once."""
    return (
        read_attendance_pairs(source)
        .filter("activity_id IS NOT NULL AND member_id IS NOT NULL")
        .distinct()
    )


def count_attendees(source: Source) -> DataFrame:
    """Count registered ``attendees`` per ``activity_id`` in the attendance data, omitting activities with none."""
    # A semi join would be pushed down below the distinct, preventing reuse of its shuffle.
    pairs = spread_join(
        get_distinct_attendance_pairs(source),
        select_member_ids(source).distinct(),
        "member_id",
        like=read_attendance_pairs(source),
    )
    return pairs.groupBy("activity_id").agg(F.count("*").alias("attendees"))


def reached(
    source: Source,
    dimensions: DataFrame,
    members: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Return one row per registered ``member_id`` and combination of ``dimensions`` in which they attended.

    ``members`` must have one row per ``member_id``; its columns are included in the result. Dimensions
    are coarse (e.g. district and month), so each member's set of combinations is small however often they
    attend. Collecting that set lets the deduplication, the member join and any later per-member step share
    one shuffle. Pass ``pairs`` to replace the raw attendance pairs if the plan already computes distinct ones.
    """
    dimension_struct = F.struct(
        *(name for name in dimensions.columns if name != "activity_id")
    )
    raw_pairs = read_attendance_pairs(source)
    enriched_pairs = spread_join(
        raw_pairs if pairs is None else pairs, dimensions, "activity_id", like=raw_pairs
    )
    member_dimensions = enriched_pairs.groupBy("member_id").agg(
        F.collect_set(dimension_struct).alias("cells")
    )
    members = select_member_ids(source).distinct() if members is None else members
    return size_aware_join(member_dimensions, members, "member_id").select(
        *members.columns, F.inline("cells")
    )


def read_group_ids(source: Source) -> DataFrame:
    """Return the id of every group row as ``group_id``."""
    return source.table("group_register").select(F.col("id").alias("group_id"))


def read_memberships(
    source: Source, *flags: str, read_id: IdParser = exact_integer
) -> DataFrame:
    """Return all membership rows as ``group_id``, ``member_id`` and ``flags``, including those with orphaned ids."""
    return source.table("groups_members").select(
        read_id(F.col("group_uid")).alias("group_id"),
        read_id(F.col("member_uid")).alias("member_id"),
        *flags
    )


def memberships(
    source: Source, *flags: str, read_id: IdParser = exact_integer
) -> DataFrame:
    """Return distinct pairs of an existing ``group_id`` and ``member_id``, with ``flags`` ORed across duplicates."""
    raw_memberships = read_memberships(source, *flags, read_id=read_id)
    if flags:
        pairs = raw_memberships.groupBy("group_id", "member_id").agg(
            *((F.count_if(flag) > 0).alias(flag) for flag in flags)
        )
    else:
        pairs = raw_memberships.distinct()
    valid_group_pairs = spread_join(
        pairs, read_group_ids(source), "group_id", "semi", like=raw_memberships
    )
    return spread_join(
        valid_group_pairs,
        select_member_ids(source),
        "member_id",
        "semi",
        like=raw_memberships,
    )
