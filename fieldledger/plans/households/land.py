"""Land holding reports. Sizes come in several units, which are aggregated separately and never converted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.integers import round_to_integer
from fieldledger.operators.ordering import flag_median_rows
from fieldledger.plans.people import sanitize_land_size
from fieldledger.sources import SourceLike, open_source

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def land_size_whole_units(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count holdings by size in whole units, matching the source database's rounding."""
    whole_units = round_to_integer(F.col("land_size_cultivable")).alias("whole_units")
    grouped_by_size = (
        open_source(spark, source)
        .table("beneficiary")
        .groupBy("land_unit_id", whole_units)
    )
    return grouped_by_size.agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("beneficiaries")
    )


def land_use_by_group_type(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare cultivable and cultivated land by group type and unit, over distinct records with valid sizes."""
    cultivable = F.col("land_size_cultivable")
    cultivated = F.col("land_size_cultivated")
    group_keys = ["group_type_id", "land_unit_id"]
    beneficiaries = open_source(spark, source).table("beneficiary")
    holdings = beneficiaries.filter(
        sanitize_land_size(cultivable).isNotNull()
        & sanitize_land_size(cultivated).isNotNull()
    ).distinct()
    return (
        flag_median_rows(
            holdings.select(*group_keys, cultivable, cultivated),
            group_keys,
            "land_size_cultivable",
            "is_middle",
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("holdings"),
            F.sum(cultivable).alias("cultivable_total"),
            F.sum(cultivated).alias("cultivated_total"),
            F.try_divide(F.sum(cultivated), F.sum(cultivable)).alias("use_ratio"),
            F.avg(F.when(F.col("is_middle"), cultivable)).alias("median_cultivable"),
            F.count_if(cultivated > cultivable).alias("over_cultivated"),
        )
    )


def approx_land_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate percentiles of holding size per unit, to set smallholder thresholds and detect outliers."""
    beneficiaries = open_source(spark, source).table("beneficiary")
    sizes = beneficiaries.select(
        "land_unit_id", sanitize_land_size(F.col("land_size_cultivable")).alias("size")
    )
    quantiles = F.percentile_approx(
        "size", [pct / 100 for pct in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        sizes.dropna(subset="size")
        .groupBy("land_unit_id")
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("sizes"),
        )
        .select("*", F.explode("sizes").alias("pct", "land_size"))
        .select("land_unit_id", "pct", "row_count", "land_size")
    )
