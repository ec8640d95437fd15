"""Reports on the crops, animals and fish that households farm."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.ordering import top_n_per_group
from fieldledger.operators.sizes import get_shuffle_partitions
from fieldledger.plans.people import build_farm_baskets, farm_items, village
from fieldledger.sources import SourceLike, open_source
from fieldledger.workspace import materialize_and_count


def top_farm_items_by_village(
    spark: SparkSession, source: SourceLike, count: int = 3
) -> DataFrame:
    """Rank the most common crops, animals and fish in each village, breaking ties alphabetically."""
    beneficiaries = open_source(spark, source).table("beneficiary")
    items = beneficiaries.select("id", village(), F.explode(farm_items()).alias("item"))
    item_counts = (
        items.groupBy("village", "item")
        .agg(F.count_distinct("id").alias("beneficiaries"))
        .withColumn("list_name", F.substring_index("item", ":", 1))
    )
    top_items = top_n_per_group(
        item_counts,
        ["village", "list_name"],
        [F.desc("beneficiaries"), F.asc("item")],
        count,
        "rank_no",
    )
    return top_items.select("village", "list_name", "rank_no", "item", "beneficiaries")


def farm_item_combinations(
    spark: SparkSession, source: SourceLike, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find the frequent itemsets that occur in at least ``min_support`` of farming households."""
    baskets, household_count = materialize_and_count(
        build_farm_baskets(open_source(spark, source)).select("items")
    )
    household_count = max(household_count, 1)
    # Subtract 0.5 from the minimum count so that floating-point error cannot shift the threshold.
    adjusted_support = (
        math.ceil(min_support * household_count) - 0.5
    ) / household_count
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=adjusted_support,
        numPartitions=get_shuffle_partitions(spark),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.sort_array("items"), " ").alias("item_set"),
        F.size("items").alias("item_count"),
        F.col("freq").alias("beneficiaries"),
        (F.col("freq") / household_count).alias("support"),
    )
