"""Identity audits: duplicate registrations and conflicting attendance records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.text import folded, identifier_digits, concat_parts
from fieldledger.operators.graph import connected_components
from fieldledger.operators.joins import spread_join
from fieldledger.operators.similarity import find_near_duplicate_pairs
from fieldledger.plans.links import (
    get_activity_dimensions,
    activity_date,
    read_attendance_pairs,
)
from fieldledger.plans.people import select_member_ids, village
from fieldledger.sources import SourceLike, open_source


def duplicate_registration_pairs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find id pairs with the same village and father or husband, and names at most two edits apart."""
    beneficiaries = open_source(spark, source).table("beneficiary")
    normalized = beneficiaries.select(
        "id",
        village(),
        folded(F.col("fathersname")).alias("father"),
        folded(F.col("b_first_name")).alias("first_name"),
        folded(F.col("b_last_name")).alias("last_name"),
    )
    records = normalized.dropna(subset=["village", "father", "first_name"]).select(
        "id",
        F.struct("village", "father").alias("block"),
        concat_parts(F.col("first_name"), F.col("last_name")).alias("text"),
    )
    return find_near_duplicate_pairs(records)


def shared_identifier_clusters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster ids that are transitively linked by a shared national id or phone number."""
    beneficiaries = open_source(spark, source).table("beneficiary")
    identifiers = beneficiaries.unpivot(
        "id", ["nid", "b_mobile_number"], "kind", "number"
    )
    edges = identifiers.select(
        "id", F.concat("kind", identifier_digits(F.col("number"))).alias("identifier")
    )
    clusters = (
        beneficiaries.select("id")
        .distinct()
        .join(connected_components(edges, "id", "identifier"), "id", "left")
    )
    return clusters.select(
        "id",
        F.coalesce("component", "id").alias("cluster_id"),
        F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
    )


def same_day_attendance_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find beneficiaries listed at activities in different districts on the same day, a sign of inflated attendance."""
    source = open_source(spark, source)
    activity_dimensions = get_activity_dimensions(
        source, activity_date().alias("activity_date"), "district_id"
    ).dropna()
    conflicts = (
        spread_join(read_attendance_pairs(source), activity_dimensions, "activity_id")
        .groupBy("member_id", "activity_date")
        .agg(
            F.count_distinct("activity_id").alias("activities"),
            F.count_distinct("district_id").alias("districts"),
        )
        .filter((F.col("activities") > 1) & (F.col("districts") > 1))
    )
    return conflicts.join(
        select_member_ids(source).distinct(), "member_id"
    ).withColumnRenamed("member_id", "beneficiary_id")
