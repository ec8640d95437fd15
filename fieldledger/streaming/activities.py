"""Streaming upsert of activity edits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldledger.plans.activities.edits import merge_edits
from fieldledger.sinks.tables import KeyedTable
from fieldledger.sources import SourceLike, open_source
from fieldledger.streaming.runner import (
    Pace,
    read_relation_stream,
    start_upsert_stream,
    await_queries,
)
from fieldledger.workspace import new_scratch_path


def stream_activity_upsert(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest version of each edited activity, ignoring stale edits that arrive out of order.

    Each micro-batch uses the same merge logic as the batch job. It is compared against only the table's
    three key and timestamp columns, and only new or superseding rows are written.
    """
    table = KeyedTable(spark, folder or new_scratch_path(spark, "activities"), ["id"])
    edits_df = read_relation_stream(
        open_source(spark, source), "project_activity_edits", pace
    )
    await_queries(
        start_upsert_stream(table, edits_df, partial(merge_edits, table), pace)
    )
    return table.read()
