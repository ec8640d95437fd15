"""Skew-aware equi-joins that keep tasks balanced by salting hot keys."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.sizes import (
    PARTITION_INPUT,
    fits_broadcast,
    estimate_input_bytes,
    estimate_fits_broadcast,
    estimate_partition_count,
    inputs_fit_broadcast,
    get_shuffle_partitions,
)

PROBE_FRACTION = 0.01

# Maps a salt bucket count to the hot keys that use it.
HotKeys = dict[int, list]

# Recent hot key results, cached by plan and settings to avoid rescanning a column for every join.
_hot_key_cache: dict[tuple, HotKeys] = {}
_HOT_KEY_CACHE_SIZE = 256


def size_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join without broadcasting a large side that the planner underestimates.

    Each side is estimated from its join keys alone, since all its other columns may be pruned later.
    """
    keys = [on] if isinstance(on, str) else list(on)
    build_sides = (right, left) if how == "inner" else (right,)
    if any(
        not inputs_fit_broadcast(side) and estimate_fits_broadcast(side.select(*keys))
        for side in build_sides
    ):
        right = right.hint("broadcast" if fits_broadcast(right) else "merge")
    return left.join(right, keys, how)


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(other, on, how)``, salting hot keys to avoid skew.

    ``other`` should have few rows per key, unless this is a semi or anti join. If it is small enough,
    broadcasting is left to the planner. Otherwise the hot keys of ``rows`` are salted, and the matching
    rows of ``other`` are replicated once per salt bucket. Spark's own skew join optimization is no
    substitute, as it skips joins with an aggregate.

    ``like`` is a cheaper DataFrame to sample for hot keys, such as the scan underlying ``rows``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"cannot spread a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(other):
        return size_aware_join(rows, other, keys, how)
    if how in ("semi", "anti"):
        other = other.select(*keys).distinct()

    key = _key_hash(rows, other, keys)
    hot_keys = _get_cached_hot_keys(rows if like is None else like, key)
    if not hot_keys:
        return size_aware_join(rows, other, keys, how)
    rows, other = _slice(rows, other, salt_bucket_count(key, hot_keys), "_slice")
    return size_aware_join(rows, other, [*keys, "_slice"], how).drop("_slice")


def distinct_join(
    rows: DataFrame,
    other: DataFrame,
    on: str,
    how: str = "inner",
    *,
    copies: str | None = None,
    like: DataFrame | None = None,
    other_origin: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``rows`` and run an inner or left ``spread_join``; ``copies`` names an occurrence count column.

    Duplicates share a join key and salt, so one shuffle serves both steps. The partition count is based
    on input size, since ids compress so well that Spark would give one task millions of them. Salting
    cannot split identical rows, so heavily duplicated rows are deduplicated in a separate shuffle.

    If ``other`` is a materialized copy of ``other_origin``, its input size is estimated from the latter.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot spread a {how} join of distinct rows")

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*df.columns).agg(F.count("*").alias(copies))
            if copies
            else df.distinct()
        )

    like = rows if like is None else like
    key = _key_hash(rows, other, [on])
    hot_keys = _get_cached_hot_keys(like, key)
    if inputs_fit_broadcast(rows) or (
        hot_keys and _get_cached_hot_keys(like, F.xxhash64(*like.columns))
    ):
        return spread_join(deduplicate(rows), other, on, how, like=like)

    origin = other if other_origin is None else other_origin
    num_buckets = salt_bucket_count(key, hot_keys)
    num_partitions = max(
        estimate_partition_count(rows), estimate_partition_count(origin)
    )
    # Bucket counts are powers of two. Unlike modulo, a bitmask is never null, so Spark adds no null filter to the scan.
    salted = rows.withColumn(
        "_slice", F.hash(*rows.columns).bitwiseAND(num_buckets - 1)
    )
    join_hint = (
        "shuffle_hash"
        if estimate_input_bytes(origin) <= num_partitions * PARTITION_INPUT
        else "merge"
    )
    replicated = _replicate_rows(other, num_buckets, "_slice").hint(join_hint)
    return (
        deduplicate(salted.repartition(num_partitions, on, "_slice"))
        .join(replicated, [on, "_slice"], how)
        .drop("_slice")
    )


def spread_many_to_many(
    rows: DataFrame,
    other: DataFrame,
    on: str,
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    other_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left ``spread_join`` that handles hot keys on either or both sides.

    If the cheaper ``other_like`` is given, ``other`` is sampled only when ``other_like`` has hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot spread a {how} join on both sides")
    key = F.col(on)
    detect_skew = partial(find_hot_keys, key=key, with_null=False)
    skip_right_salting = fits_broadcast(other) or (
        other_like is not None and not detect_skew(other_like)
    )
    right_hot_keys = {} if skip_right_salting else detect_skew(other)
    if not right_hot_keys:
        return spread_join(rows, other, on, how, like=like)

    right_buckets = salt_bucket_count(key, right_hot_keys)
    right, left = _slice(
        other.withColumn("_matched", F.lit(True)), rows, right_buckets, "_other_slice"
    )
    left_buckets = salt_bucket_count(
        key, find_hot_keys(rows if like is None else like, key)
    )
    left, right = _slice(left, right, left_buckets, "_slice")
    joined = size_aware_join(left, right, [on, "_slice", "_other_slice"], how)
    if how == "left":
        # These hot keys exist in ``other``, so an unmatched replica only hit an empty salt bucket and must be dropped.
        joined = joined.filter(F.col("_matched") | (right_buckets == 1))
    return joined.drop("_slice", "_other_slice", "_matched")


def repartition_for_grouping(rows: DataFrame, key: Column) -> DataFrame:
    """Repartition ``rows`` for grouping by a high-cardinality ``key``, basing the partition count on input size.

    Small or skewed inputs are returned unchanged, so the grouping can partially aggregate before its own shuffle.
    """
    if inputs_fit_broadcast(rows) or _get_cached_hot_keys(rows, F.xxhash64(key)):
        return rows
    return rows.repartition(estimate_partition_count(rows), key)


def find_hot_keys(rows: DataFrame, key: Column, with_null: bool = True) -> HotKeys:
    """Find the keys that would each fill at least half a shuffle partition.

    There can be at most two per partition, and only those are collected. Sampling the key column is
    enough, since a wrong estimate affects only performance.
    """
    if inputs_fit_broadcast(rows):
        return {}
    sampled = rows.sample(PROBE_FRACTION, seed=0).select(key.alias("key"))
    counts = (sampled if with_null else sampled.dropna()).groupBy("key").count()
    load = (
        2
        * get_shuffle_partitions(rows.sparkSession)
        * F.col("count")
        / counts.agg(F.sum("count")).scalar()
    )
    hot_keys = defaultdict(list)
    for row in (
        counts.select("key", load.alias("load")).filter(F.col("load") >= 1).collect()
    ):
        hot_keys[4 * 2 ** math.ceil(math.log2(row.load))].append(row.key)
    return dict(hot_keys)


def salt_bucket_count(key: Column, hot: HotKeys) -> Column:
    """Return the number of salt buckets for ``key``, which is 1 unless the key is hot."""
    cases = []
    for num_buckets, values in hot.items():
        is_hot = key.isin([value for value in values if value is not None])
        cases.append(
            F.when(is_hot | key.isNull() if None in values else is_hot, num_buckets)
        )
    return F.coalesce(*cases, F.lit(1))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_cached_hot_keys(rows: DataFrame, key: Column) -> HotKeys:
    """Memoize ``find_hot_keys``, for callers where a stale result affects only performance."""
    if inputs_fit_broadcast(rows):
        return {}
    cache_key = (
        rows.select(key).semanticHash(),
        estimate_input_bytes(rows),
        get_shuffle_partitions(rows.sparkSession),
        PROBE_FRACTION,
    )
    if (hot_keys := _hot_key_cache.get(cache_key)) is None:
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[cache_key] = find_hot_keys(rows, key)
    return hot_keys


def _key_hash(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to their common types: an ``int`` 7 and a ``bigint`` 7 hash differently."""
    common_schema = rows.select(*keys).union(other.select(*keys)).schema
    return F.xxhash64(
        *(
            F.col(name).cast(field.dataType.simpleString())
            for name, field in zip(keys, common_schema)
        )
    )


def _slice(
    skewed: DataFrame, other: DataFrame, num_buckets: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    """Salt ``skewed`` and replicate ``other`` once per salt bucket.

    The salt hashes a row's ids and input partition, so it also spreads duplicates and is stable across task retries.
    """
    id_cols = [skewed[column] for column, dtype in skewed.dtypes if dtype == "bigint"]
    return skewed.withColumn(
        name, F.pmod(F.hash(F.spark_partition_id(), *id_cols), num_buckets)
    ), _replicate_rows(other, num_buckets, name)


def _replicate_rows(rows: DataFrame, num_buckets: Column, name: str) -> DataFrame:
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
