"""Graph analysis of how advice can spread between groups through shared members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.distances import find_nearest_origin
from fieldledger.operators.graph import connected_components
from fieldledger.operators.joins import spread_join
from fieldledger.plans.links import read_group_ids, memberships
from fieldledger.programme import YES
from fieldledger.sources import SourceLike, open_source
from fieldledger.workspace import materialize


def group_networks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign each group to a network: a connected component of groups linked by shared members."""
    source = open_source(spark, source)
    members = materialize(memberships(source))
    components = connected_components(members, "group_id", "member_id")
    networks = materialize(
        read_group_ids(source)
        .distinct()
        .join(components, "group_id", "left")
        .select(
            "group_id",
            F.coalesce("component", "group_id").alias("network_id"),
            F.coalesce("component_size", F.lit(1)).alias("network_groups"),
        )
    )
    # A member's groups are all in one network, so count them only in their lowest group id to avoid double counting.
    group_counts = (
        members.groupBy("member_id")
        .agg(F.min("group_id").alias("group_id"))
        .groupBy("group_id")
        .count()
    )
    network_counts = (
        networks.join(group_counts, "group_id")
        .groupBy("network_id")
        .agg(F.sum("count").alias("people"))
    )
    return spread_join(networks, network_counts, "network_id", "left").select(
        *networks.columns, F.zeroifnull("people").alias("network_members")
    )


def lead_farmer_hops(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the shared-group hops from each beneficiary to the nearest lead farmer; null if unreachable."""
    source = open_source(spark, source)
    beneficiaries = source.table("beneficiary")
    lead_farmers = beneficiaries.filter(F.col("is_beneficiary_lead_farmer_id") == YES)
    nearest_leads = find_nearest_origin(
        memberships(source).withColumnRenamed("member_id", "id"),
        "id",
        "group_id",
        lead_farmers,
    )
    return (
        beneficiaries.select("id")
        .distinct()
        .join(nearest_leads, "id", "left")
        .withColumnRenamed("origin", "lead_id")
    )
