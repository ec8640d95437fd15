"""Read incoming files as streams, and apply each micro-batch to a table exactly once."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldledger.errors import SettingsError
from fieldledger.operators.sizes import get_shuffle_partitions
from fieldledger.session import default_settings, get_local_mode_settings
from fieldledger.sinks.tables import KeyedTable
from fieldledger.sources import ParquetSource, Source
from fieldledger.sources.schemas import SCHEMAS

# State store defaults, applied unless the session overrides them.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# By default, Spark skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """The micro-batch size limit and the trigger interval, such as ``"10 minutes"``.

    Without an ``interval``, a job processes all available data and then returns.
    """

    bytes_per_batch: int = 16 * 1024**3
    interval: str | None = None


def read_relation_stream(source: Source, relation: str, options: Pace) -> DataFrame:
    """Read the files of ``relation`` as a stream with its declared schema."""
    reader = source.spark.readStream.options(
        maxBytesPerTrigger=options.bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(SCHEMAS[relation]).parquet(_get_input_glob(source, relation))


def arrived(source: Source, relation: str) -> DataFrame:
    """Read the currently available files of ``relation``, if any, as a batch DataFrame."""
    return source.spark.read.schema(SCHEMAS[relation]).parquet(
        _get_input_glob(source, relation)
    )


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions a query would use if started now with a new checkpoint."""
    with _query_start_lock, default_settings(spark, get_local_mode_settings(spark)):
        return get_shuffle_partitions(spark)


def sightings(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the running count (``times``) and a first-seen flag (``is_new``) for each key in a micro-batch.

    Unlike ``dropDuplicates``, an aggregation combines equal keys before the shuffle, so a heavily duplicated
    key does not overload one task. Each micro-batch has a single timestamp, which is preserved on replay.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return timestamped_df.groupBy(*keys).agg(
        F.count("*").alias("times"), is_new.alias("is_new")
    )


def start_upsert_stream(
    table: KeyedTable,
    updates_df: DataFrame,
    upsert_fn: Callable[..., None],
    options: Pace,
) -> StreamingQuery:
    """Call ``upsert_fn(batch_df, **metadata)`` for each micro-batch; it must pass the metadata to a single upsert.

    This commits the batch ID together with its rows, so replayed batches can be detected and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes.get("batch_no", -1):
            upsert_fn(batch_df, batch_no=batch_id)
        else:
            # This batch is already committed, but Spark only updates its state if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_query(table.spark, writer, f"{table.path}/checkpoint", options)


def start_append_stream(path: str, df: DataFrame, options: Pace) -> StreamingQuery:
    """Append ``df`` to the Parquet directory ``path``. The file sink's metadata log prevents duplicates on replay."""
    writer = df.writeStream.format("parquet").option("path", path)
    return start_query(df.sparkSession, writer, f"{path}_checkpoint", options)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str, options: Pace
) -> StreamingQuery:
    """Start ``writer`` with a disk-backed state store.

    A query copies the session config at startup, so the original settings can be restored immediately.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _query_start_lock, default_settings(
        spark, _STATE_DEFAULTS | get_local_mode_settings(spark)
    ):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all ``queries`` terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _get_input_glob(source: Source, relation: str) -> str:
    """Return the relation's input path as a glob, so it can match either a single file or a directory."""
    if not isinstance(source, ParquetSource):
        raise SettingsError("only a folder of Parquet files can be read as a stream")
    return f"{source.folder}/{{{relation}}}.parquet"
