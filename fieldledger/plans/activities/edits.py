"""Apply activity edits, handling late, out-of-order and duplicate records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.history import build_state_periods
from fieldledger.operators.joins import size_aware_join, spread_join
from fieldledger.operators.ordering import latest_per_key
from fieldledger.programme import CLOSING_DATE
from fieldledger.sinks.datasets import format_dated_name, write_dataset
from fieldledger.sinks.tables import KeyedTable
from fieldledger.sources import Source, SourceLike, open_source
from fieldledger.sources.schemas import ACTIVITY_COLUMNS
from fieldledger.workspace import new_scratch_path

# Columns that order an activity's versions by recency. Unedited rows have a null ``edit_id``.
RECENCY_COLUMNS = ("updated_at", "edit_id")


def get_latest_edits(edits: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return the latest edit for each id, if it is newer than all ``stored`` rows with that id."""
    latest_edits = latest_per_key(edits, ["id"], RECENCY_COLUMNS)
    if stored is None:
        return latest_edits
    stored_versions = stored.groupBy("id").agg(
        F.max(F.struct(*RECENCY_COLUMNS)).alias("held")
    )
    is_newer = F.col("held").isNull() | (F.struct(*RECENCY_COLUMNS) > F.col("held"))
    return (
        size_aware_join(latest_edits, stored_versions, "id", "left")
        .filter(is_newer)
        .select(*edits.columns)
    )


def merge_edits(table: KeyedTable, edits: DataFrame, **notes) -> None:
    """Upsert the latest edits. The merge is idempotent and independent of arrival order."""
    table.upsert(get_latest_edits(edits, table.read_for(edits)), **notes)


def get_current_activities(source: Source) -> DataFrame:
    """Return the activities with all edits applied, without writing the result."""
    stored = _read_base_activities(source)
    latest_edits = get_latest_edits(source.table("project_activity_edits"), stored)
    return (
        spread_join(stored, latest_edits.select("id"), "id", "anti")
        .unionByName(latest_edits)
        .select(*ACTIVITY_COLUMNS)
    )


def activity_upsert(
    spark: SparkSession, source: SourceLike, folder: str | None = None
) -> DataFrame:
    """Upsert edits into the activity table in ``folder``, running an initial load first if the table is new."""
    source = open_source(spark, source)
    table = KeyedTable(spark, folder or new_scratch_path(spark, "activities"), ["id"])
    if not table.version:
        table.replace(_read_base_activities(source))
    merge_edits(table, source.table("project_activity_edits"))
    return table.read().select(*ACTIVITY_COLUMNS)


def activity_version_history(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
) -> DataFrame:
    """Write and return the SCD Type 2 history of each edited activity's district, tag and deletion state."""
    edits = open_source(spark, source).table("project_activity_edits")
    states = latest_per_key(edits, ["id", "updated_at"], ["edit_id"]).withColumns(
        {"activity_id": F.col("id"), "is_deleted": F.col("deleted_at").isNotNull()}
    )
    history = build_state_periods(
        states, "activity_id", "updated_at", ["district_id", "tag_name", "is_deleted"]
    )
    return write_dataset(
        history,
        folder or new_scratch_path(spark, "history"),
        format_dated_name("Activity_history", day),
    ).read()


def _read_base_activities(source: Source) -> DataFrame:
    return source.table("project_activity").withColumn(
        "edit_id", F.lit(None).cast("bigint")
    )
