"""Partition ordered rows into shards, minimising the size of the largest shard.

Each group of rows spans a range of cumulative size offsets, and a shard may end only at a group
boundary. Binary search finds the smallest capacity at which greedy filling fits the given number of
shards. The groups table stays distributed: the search assumes that any unprobed offset is a boundary,
and collects only the groups around its candidate split points. That assumption can only underestimate
the capacity, so the split points are optimal once they are all confirmed as boundaries.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.errors import SettingsError
from fieldledger.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from fieldledger.operators.ordering import with_global_position
from fieldledger.operators.sizes import get_shuffle_partitions
from fieldledger.workspace import Scratch

# Storage bytes per document in addition to its text.
RECORD_OVERHEAD = 8

# Each probe collects the groups covering about this many rows, divided among the split points.
_ROWS_PER_PROBE = 20_000


def document_size() -> Column:
    """Return the UTF-8 byte length of the text plus the per-record overhead."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def text_group_key() -> Column:
    """Return a hash key that groups identical texts (null as empty) in a deterministic pseudo-random order."""
    return F.unhex(F.md5(text_or_empty()))


def write_shards(docs_df: DataFrame, path: str, shard_count: int) -> None:
    """Write ``docs_df`` to new ``path/shard=<n>`` partitions, balanced by bytes and with identical texts co-located."""
    sharded_df = assign_shards(
        docs_df, shard_count, document_size(), text_group_key(), F.col("doc_id")
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def assign_shards(
    df: DataFrame, shard_count: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (the consecutive row index within the shard), both zero-based.

    Rows are sorted by ``group`` and then ``order``, with nulls first and ties broken arbitrarily. Each shard
    is a contiguous range of whole groups, chosen to minimise the maximum total ``size`` per shard; a size
    that is null or below 1 counts as 1. Where several splits are optimal, split points are chosen to
    balance the other shards. If there are too few groups, or none, the trailing shards are empty.
    """
    if shard_count < 1:
        raise SettingsError("there must be at least one shard")
    size = F.greatest(size.cast("long"), F.lit(1))
    df = wrap_rows(df, group.alias("group"), order.alias("order"), size.alias("size"))
    indexed_df = with_global_position(df, ["group", "order"], "position")
    with Scratch() as scratch:
        shard_starts = _find_shard_boundaries(
            scratch.copy(_compute_group_extents(indexed_df, scratch)), shard_count
        )

    shard_starts = F.lit(shard_starts).cast("array<bigint>")
    indexed_df = indexed_df.withColumn(
        "shard",
        F.size(F.filter(shard_starts, lambda start: start <= F.col("position"))) - 1,
    )
    return unwrap_rows(
        indexed_df,
        shard=F.col("shard"),
        slot=F.col("position") - F.get(shard_starts, "shard"),
    )


def _compute_group_extents(indexed_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each group's first ``position``, row count (``rows``) and cumulative size offsets (``start``, ``end``).

    The running total is computed in two levels: within blocks of positions, then across a fixed number of blocks.
    """
    rows_per_block = (
        indexed_df.count() // (16 * get_shuffle_partitions(indexed_df.sparkSession)) + 1
    )
    groups_df = indexed_df.groupBy("group").agg(
        F.min("position").alias("position"),
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
    )
    groups_df = scratch.copy(
        groups_df.drop("group").withColumn(
            "block", F.expr(f"position DIV {rows_per_block}")
        )
    )
    blocks_df = groups_df.groupBy("block").agg(F.sum("size").alias("size"))
    blocks_df = blocks_df.select(
        "block",
        (F.sum("size").over(Window.orderBy("block")) - F.col("size")).alias("before"),
    )
    end_offset = F.col("before") + F.sum("size").over(
        Window.partitionBy("block").orderBy("position")
    )
    extents_df = groups_df.join(F.broadcast(blocks_df), "block").withColumn(
        "end", end_offset
    )
    return extents_df.select(
        "position", "rows", (F.col("end") - F.col("size")).alias("start"), "end"
    )


def _find_shard_boundaries(extents_df: DataFrame, shard_count: int) -> list[int]:
    boundaries = _GroupBoundaries(extents_df, shard_count)
    while True:
        splits = boundaries.even_cuts(boundaries.smallest_capacity())
        unverified_splits = [
            split for split in splits if split not in boundaries.position_at
        ]
        if not unverified_splits:
            return [boundaries.position_at[split] for split in splits]
        boundaries.look_around(unverified_splits)


class _GroupBoundaries:
    """Driver-side cache of the group boundaries collected so far."""

    def __init__(self, extents_df: DataFrame, shard_count: int) -> None:
        self._extents = extents_df
        self._shard_count = shard_count
        total_size, row_count = extents_df.agg(F.max("end"), F.sum("rows")).first()
        self._total = total_size or 0
        self._groups: list[tuple[int, int]] = []
        self.position_at = {0: 0, self._total: row_count or 0}
        # Safe to collect: fewer than shard_count groups can exceed the mean shard size.
        self._learn(F.col("end") - F.col("start") > self._total // shard_count)
        self._giants = self._groups

    def look_around(self, offsets: Sequence[int]) -> None:
        """Collect and cache the groups containing ``offsets``, along with their neighbours."""
        contains_offset = F.exists(
            F.lit(list(offsets)),
            lambda offset: (F.col("start") <= offset) & (offset < F.col("end")),
        )
        bucket_width = _ROWS_PER_PROBE // (3 * len(offsets)) + 1
        bucket_col = F.expr(f"position DIV {bucket_width}")
        buckets = {
            bucket + delta
            for (bucket,) in self._extents.filter(contains_offset)
            .select(bucket_col)
            .collect()
            for delta in (-1, 0, 1)
        }
        self._learn(bucket_col.isin(sorted(buckets)))

    def smallest_capacity(self) -> int:
        """Return the minimum shard capacity at which greedy filling fits all groups."""

        def is_feasible(capacity: int) -> bool:
            split = 0
            for _ in range(self._shard_count):
                split, _ = self._borders(split + capacity)
            return split == self._total

        return bisect_left(range(self._total), True, key=is_feasible)

    def even_cuts(self, capacity: int) -> list[int]:
        """Return shard start offsets, balanced within the bounds given by greedy filling from either end."""
        earliest_starts = [self._total]
        for _ in range(self._shard_count - 1):
            earliest_starts.append(self._borders(earliest_starts[-1] - capacity)[1])

        splits = [0]
        for remaining_shards in range(self._shard_count, 1, -1):
            start = splits[-1]
            large_group_sizes = [
                high - low for low, high in self._giants if low >= start
            ]
            target = start + max(
                (self._total - start - sum(large_group_sizes))
                // max(remaining_shards - len(large_group_sizes), 1),
                1,
            )
            lower, upper = self._borders(target)
            nearest = (
                lower if start < lower and target - lower <= upper - target else upper
            )
            splits.append(
                min(
                    max(nearest, earliest_starts.pop()),
                    self._borders(start + capacity)[0],
                )
            )
        return splits

    def _borders(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or below and at or above ``offset``."""
        offset = min(max(offset, 0), self._total)
        index = bisect_left(self._groups, (offset,))
        return (
            self._groups[index - 1]
            if index and offset < self._groups[index - 1][1]
            else (offset, offset)
        )

    def _learn(self, condition: Column) -> None:
        matched_groups = self._extents.filter(condition).collect()
        self._groups = sorted(
            {*self._groups, *((group.start, group.end) for group in matched_groups)}
        )
        for group in matched_groups:
            self.position_at |= {
                group.start: group.position,
                group.end: group.position + group.rows,
            }
