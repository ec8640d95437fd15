"""Compute ranks, row positions and medians without shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.workspace import materialize

# ``monotonically_increasing_id`` stores the row offset in this many low bits, and the partition id above them.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so each task emits at most ``n``
    rows per group, regardless of group size.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``recency_cols`` descending with nulls last."""
    return top_n_per_group(
        df, keys, [F.desc(name) for name in recency_cols], 1, "_rank"
    ).drop("_rank")


def sort_balanced(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally, allowing a hot sort key to span several partitions."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_global_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number in the given order, breaking ties arbitrarily.

    Each sorted partition numbers its own rows, and only the partition sizes are collected. Materializing
    fixes the range partition boundaries, which Spark would otherwise resample for each action.
    """
    sorted_df = materialize(
        sort_balanced(df, *order_by).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(F.lit(list(offsets)), partition_id)
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def flag_median_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, flag_col: str
) -> DataFrame:
    """Flag the middle one or two rows of each group; their mean is the exact median.

    This avoids Spark's ``median``, which holds all of a group's values in one task's memory.
    """
    indexed = with_global_position(df, [*keys, value_col], "_position")
    endpoint_sums = indexed.groupBy(*keys).agg(
        (F.min("_position") + F.max("_position")).alias("ends")
    )
    midpoints = F.array(F.shiftright("ends", 1), F.shiftright(F.col("ends") + 1, 1))
    median_positions = endpoint_sums.select(
        F.explode(F.array_distinct(midpoints)).alias("_position"),
        F.lit(True).alias(flag_col),
    )
    return (
        indexed.join(median_positions, "_position", "left")
        .fillna({flag_col: False})
        .drop("_position")
    )
