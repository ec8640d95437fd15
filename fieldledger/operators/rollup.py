"""Compute multiple conditional distinct counts at once, and subtotals."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import (
    distinct_join,
    join_null_safe,
    repartition_for_grouping,
    spread_join,
)


def aggregate_member_flags(
    df: DataFrame, member_col: Column, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per member, with a flag per condition that is true if any of the member's rows meets it."""
    flagged = repartition_for_grouping(df.withColumns(dict(conditions)), member_col)
    return flagged.groupBy(member_col).agg(
        *(F.bool_or(name).alias(name) for name in conditions)
    )


def count_flags(flag_cols: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that count the rows where each flag is true."""
    return [F.count_if(name).alias(name) for name in flag_cols]


def distinct_rollup(
    links: DataFrame,
    keys: Sequence[str],
    member_col: str,
    flags: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Count the distinct members with each flag in ``flags``, per key of ``links``.

    Equivalent to one ``COUNT(DISTINCT CASE WHEN ...)`` per flag, which Spark would compute by
    expanding every row once per count. Here the links are deduplicated once, so plain counts are
    enough. A key whose members are all null or unmatched is kept with zero counts. See
    ``spread_join`` for ``like``.
    """
    like = None if like is None else like.select(*keys, member_col)
    flagged = distinct_join(
        links.select(*keys, member_col), flags, member_col, "left", like=like
    )
    return _count_members(flagged, keys, member_col, flags)


def rollup_pairs(
    pairs: DataFrame,
    keys: Sequence[str],
    member_col: str,
    flags: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``distinct_rollup`` for already deduplicated links. See ``spread_join`` for ``like``."""
    return _count_members(
        spread_join(pairs, flags, member_col, "left", like=like),
        keys,
        member_col,
        flags,
    )


def _count_members(
    flagged: DataFrame, keys: Sequence[str], member_col: str, flags: DataFrame
) -> DataFrame:
    return flagged.groupBy(*keys).agg(
        *count_flags(name for name in flags.columns if name != member_col)
    )


def add_stored_counts(
    increments: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add each key's stored counts to its increment, and flag existing keys in ``was_stored``."""
    if stored is None:
        return increments.withColumn("was_stored", F.lit(False))
    joined = join_null_safe(
        increments,
        stored.select(*keys, F.struct(*count_cols).alias("_stored")),
        keys,
        "left",
    )
    totals = {
        name: F.col(name) + F.zeroifnull(F.col("_stored")[name]) for name in count_cols
    }
    return joined.withColumns(
        {**totals, "was_stored": F.col("_stored").isNotNull()}
    ).drop("_stored")


def expand_grouping_sets(
    df: DataFrame, level_col: str, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per grouping set, named in ``level_col``, with null for the unused grouping columns.

    Unlike ``rollup`` and ``cube``, this preserves the partitioning of ``df``, so a subsequent distinct
    by member needs no extra shuffle.
    """
    group_cols = list(
        dict.fromkeys(name for set_cols in grouping_sets.values() for name in set_cols)
    )
    group_structs = [
        F.struct(
            F.lit(level).alias(level_col),
            *(
                F.when(F.lit(name in set_cols), F.col(name)).alias(name)
                for name in group_cols
            ),
        )
        for level, set_cols in grouping_sets.items()
    ]
    return df.select(
        F.inline(F.array(*group_structs)),
        *(name for name in df.columns if name not in group_cols),
    )


def distinct_subtotals(
    df: DataFrame,
    cells_col: str,
    level_col: str,
    grouping_sets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Sum every column except ``cells_col`` per subtotal, counting a row once even if several of its cells match.

    ``cells_col`` is a short array of structs, one per cube cell. For each grouping set, a row is attributed to its
    first cell in each subtotal. This makes the measures additive, so only partial sums are expanded, not input rows.
    """
    group_cols = df.schema[cells_col].dataType.elementType.names
    sums = [
        F.sum(F.col(name).cast("bigint")).alias(name)
        for name in df.columns
        if name != cells_col
    ]
    level_keys = {
        f"_level_{level_index}": F.arrays_zip(
            *(F.col(cells_col)[name] for name in set_cols)
        )
        for level_index, set_cols in enumerate(grouping_sets.values())
        if set_cols
    }

    def get_level_bit(level_index: int) -> Column:
        name = f"_level_{level_index}"
        position = F.col("_place")
        first_position = (
            F.array_position(name, F.col(name)[position]) - 1
            if name in level_keys
            else 0
        )
        return F.when(position == first_position, 1 << level_index).otherwise(0)

    exploded = df.withColumns(level_keys).select(
        "*", F.posexplode(cells_col).alias("_place", "_cell")
    )
    level_mask = sum(map(get_level_bit, range(len(grouping_sets)))).alias("_credited")
    partial_sums = exploded.groupBy(
        *(F.col("_cell")[name].alias(name) for name in group_cols), level_mask
    ).agg(*sums)
    is_attributed = (
        F.getbit(
            "_credited",
            F.array_position(F.lit(list(grouping_sets)), F.col(level_col)).cast("int")
            - 1,
        )
        == 1
    )
    return (
        expand_grouping_sets(partial_sums, level_col, grouping_sets)
        .filter(is_attributed)
        .groupBy(level_col, *group_cols)
        .agg(*sums)
    )
