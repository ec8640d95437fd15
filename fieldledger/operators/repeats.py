"""Helpers for tables with mostly unique ids, where only the few duplicates need separate comparison or counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import spread_join


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row."""
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)


def mark_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Add ``repeated_id``, which is the row's ``key`` if it is duplicated and null otherwise."""
    return spread_join(
        df,
        find_duplicate_ids(df, key).withColumn("repeated_id", F.col(key)),
        key,
        "left",
    )


def count_distinct_ids() -> Column:
    """Count distinct ids in the output of ``mark_duplicate_ids``; each row must appear at most once per group.

    ``count_distinct`` would shuffle every id once per group it belongs to. Here unique ids are
    counted before the shuffle instead.
    """
    return F.count_if(F.col("repeated_id").isNull()) + F.count_distinct("repeated_id")
