"""Map-side aggregation for shuffles where Spark has no partial aggregate, such as stream-stream joins."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)


def thin_out(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch."""
    return rows.mapInArrow(_distinct_per_batch, rows.schema)


def pack_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group distinct rows by key within each Arrow batch, collecting the other columns into arrays.

    A key may therefore have many output rows, but no array is longer than a batch.
    """
    value_cols = [name for name in rows.columns if name not in keys]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _distinct_per_batch(batches):
            packed = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "list") for name in value_cols])
            )
            yield from packed.rename_columns([*keys, *value_cols]).to_batches()

    return rows.mapInArrow(
        pack_batches,
        rows.select(*keys, *(F.array(name).alias(name) for name in value_cols)).schema,
    )


def unpack_rows(packed: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Explode the parallel arrays in ``value_cols`` back into rows."""
    return packed.select(
        *(name for name in packed.columns if name not in value_cols),
        F.inline(F.arrays_zip(*value_cols))
    )


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
