"""Estimate DataFrame sizes from query plan statistics, without executing the query."""

from pyspark.sql import DataFrame, SparkSession

# Compressed input bytes per partition; small enough for one task to hash, even if the rows contain only ids.
PARTITION_INPUT = 8 * 1024 * 1024

# Spark's default size for a source without statistics, such as a database.
_UNKNOWN_SIZE = 2**63 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate one partition per ``PARTITION_INPUT`` bytes, clamped to 1-16 times the session's shuffle partitions."""
    default_partitions = get_shuffle_partitions(rows.sparkSession)
    input_bytes = estimate_input_bytes(rows)
    return (
        default_partitions
        if input_bytes >= _UNKNOWN_SIZE
        else min(
            max(default_partitions, input_bytes // PARTITION_INPUT + 1),
            16 * default_partitions,
        )
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether both ``rows`` and their inputs are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_fits_broadcast(rows) and inputs_fit_broadcast(rows)


def estimate_fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``rows`` is within the broadcast threshold.

    It scales compressed file size by the share of columns selected, so millions of ids from a wide table look small.
    """
    return _estimate_plan_bytes(_get_optimized_plan(rows)) <= _get_broadcast_threshold(
        rows.sparkSession
    )


def inputs_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether the combined inputs of ``rows`` are within the broadcast threshold, making skew irrelevant."""
    return estimate_input_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from the leaf nodes of its plan."""
    leaves = _get_optimized_plan(rows).collectLeaves()
    return sum(_estimate_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _get_optimized_plan(rows: DataFrame):
    """Return the JVM plan that ``explain("cost")`` prints; PySpark has no accessor for its statistics."""
    return rows._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
