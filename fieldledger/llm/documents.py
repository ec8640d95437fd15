"""Column expressions and joins shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.sieves import split_by_bitmap_filter


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    """Return the path that ``read_table`` reads from."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold_index``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def document_key() -> Column:
    """Return the non-null join key for annotations, which distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each row, treating null text as empty."""
    return docs_df.select(document_key(), text_or_empty().alias("text"))


def wrap_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``columns`` to avoid collisions with the caller's column names."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``wrap_rows``. Each result column replaces the column of the same name, or is appended."""
    columns = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else F.col("row")[name].alias(name)
        )
        for name in wrapped_df.schema["row"].dataType.names
    ]
    return wrapped_df.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def join_annotations(docs_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Wrap ``docs_df`` and left join ``annotations_df``, which must have at most one row per ``key``.

    ``annotations_df`` should be materialized. The planner then knows whether it is small enough to
    broadcast, and can otherwise split partitions skewed by heavily duplicated rows.
    """
    return wrap_rows(docs_df, document_key()).join(annotations_df, "key", "left")


def join_sparse_annotations(docs_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Join like ``join_annotations``, but let most unannotated rows bypass the shuffle.

    Use this when rows include their text and few have annotations. Annotation lists compress too well
    for their on-disk size to indicate whether they are safe to broadcast.
    """
    hits_df, misses_df = split_by_bitmap_filter(
        wrap_rows(docs_df, document_key()), annotations_df, "key"
    )
    return hits_df.join(annotations_df.hint("merge"), "key", "left").unionByName(
        misses_df, allowMissingColumns=True
    )


def join_texts(keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join ``text`` onto the materialized ``keys_df`` by ``key``, prefiltering so few other texts are shuffled."""
    return (
        split_by_bitmap_filter(texts_df, keys_df, "key")[0]
        .dropDuplicates(["key"])
        .join(keys_df.hint("merge"), "key")
    )
