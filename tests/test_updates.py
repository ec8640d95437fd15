"""Table updates are atomic, idempotent and order-independent."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fieldledger import storage
from fieldledger.jobs.incremental import ActivityCountStore, activity_report_incremental
from fieldledger.plans.activities.edits import activity_upsert, get_current_activities
from fieldledger.sinks.tables import KeyedTable
from fieldledger.sources import FrameSource, open_source
from fieldledger.sources.schemas import SCHEMAS
from fieldledger.workspace import materialize
from tests.comparing import assert_same_rows


@contextmanager
def stopped_before_commit():
    with mock.patch.object(
        storage, "move", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key int, value string")


def test_upserts_replace_all_rows_per_key_and_compact_past_max_layers(spark, rows, out):
    table = KeyedTable(spark, out, ["key"], max_layers=3)
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")))
    table.upsert(rows((1, "e"), (3, "f")))
    table.upsert(rows((None, "g"), (3, None)))
    pre_compaction_df = table.read()
    assert table.unused_folders() == []

    table.upsert(rows((4, "h")))
    expected = [(1, "e"), (2, "c"), (2, "c"), (3, None), (None, "g")]
    assert len(table.unused_folders()) == 4
    assert_same_rows(pre_compaction_df, expected)
    assert_same_rows(KeyedTable(spark, out, ["key"]).read(), [*expected, (4, "h")])


def test_compacting_small_upserts_does_not_rewrite_large_base_layer(spark, rows, out):
    table = KeyedTable(spark, out, ["key"], max_layers=3)
    table.replace(
        spark.range(5000).select(
            F.col("id").cast("int").alias("key"), F.uuid().alias("value")
        )
    )
    base_files = set(table.read().inputFiles())
    for value in "abcde":
        table.upsert(rows((1, value), (-ord(value), value)))
    assert base_files < set(table.read().inputFiles())
    assert table.read().count() == 5005
    small_update_df = materialize(rows((1, None), (-97, None), (None, None)))
    assert_same_rows(table.read_for(small_update_df), [(1, "e"), (-97, "a")])


@pytest.mark.parametrize(
    ("shuffled_by", "partitions"), [("key", 6), ("value", 6), ("key", 200)]
)
def test_key_lookup_prunes_buckets_regardless_of_layer_partitioning(
    spark, rows, out, small_buckets, shuffled_by, partitions
):
    def make_layer(value: str, keys: range):
        return materialize(rows(*((key, value) for key in (None, *keys))).coalesce(1))

    table = KeyedTable(spark, out, ["key"], max_layers=3)
    table.replace(make_layer("a", range(3000)).union(rows((1, "a"))))
    table.upsert(make_layer("b", range(2000)).repartition(10, "key"), key_partitions=10)
    latest_df = table.upsert(
        make_layer("c", range(1000)).repartition(partitions, shuffled_by),
        key_partitions=partitions,
    )
    assert len(latest_df.inputFiles()) < 200

    table = KeyedTable(spark, out, ["key"], max_layers=3)
    update_df = materialize(rows((1, None)))
    assert (
        len(table.read_for(update_df).inputFiles()) < len(table.read().inputFiles()) / 3
    )
    expected = [(None, "c"), (1, "c"), (1500, "b"), (2500, "a")]
    assert_same_rows(table.read_for(materialize(rows(*expected))), expected)
    table.upsert(rows((-1, "folded")))
    assert_same_rows(table.read_for(materialize(rows(*expected))), expected)


def test_interrupted_write_leaves_table_unchanged(spark, rows, out):
    KeyedTable(spark, out, ["key"]).replace(rows((1, "old")))
    with stopped_before_commit():
        KeyedTable(spark, out, ["key"]).upsert(rows((1, "new"), (2, "new")))
    assert KeyedTable(spark, out, ["key"]).read().collect() == [(1, "old")]


def test_stale_writer_fails_on_commit_conflict(spark, rows, out):
    stale_writer = KeyedTable(spark, out, ["key"])
    concurrent_writer = KeyedTable(spark, out, ["key"])
    concurrent_writer.upsert(rows((1, "fast")))
    with pytest.raises(FileExistsError):
        stale_writer.upsert(rows((1, "slow")))


def test_upsert_handles_out_of_order_and_duplicate_edits(spark, awkward_tables, out):
    source = open_source(spark, awkward_tables)
    edits_df = source.table("project_activity_edits")
    for batch_df in (
        edits_df.filter("edit_id >= 60"),
        edits_df.filter("edit_id < 60"),
        edits_df.filter("edit_id < 90"),
    ):
        merged_df = activity_upsert(
            spark, FrameSource(spark, {"project_activity_edits": batch_df}, source), out
        )
    assert_same_rows(merged_df, get_current_activities(source))


def test_small_update_scans_small_fraction_of_stored_files(spark, out, monkeypatch):
    def make_members_df(ids_df):
        columns = (
            (F.col("id") % 20_000).cast("string"),
            F.col("id").cast("string"),
            F.lit(None).cast("timestamp_ntz"),
        )
        return ids_df.select(*columns).toDF("project_uid", "member_uid", "created_at")

    monkeypatch.setattr("fieldledger.sinks.tables.BUCKET_BYTES", 2500)
    monkeypatch.setattr("fieldledger.sinks.tables.MAX_BUCKETS", 64)
    beneficiary_df, activity_df = (
        spark.range(50_000).to(SCHEMAS[name])
        for name in ("beneficiary", "project_activity")
    )
    store = ActivityCountStore(
        FrameSource(
            spark, {"beneficiary": beneficiary_df, "project_activity": activity_df}
        ),
        out,
    )
    store.refresh(make_members_df(spark.range(40_000)))
    stored_files = {path.parts[-3:] for path in Path(out).rglob("*.parquet")}
    scanned_files = set()
    scan = KeyedTable._scan

    def scan_spy(*args):
        df = scan(*args)
        scanned_files.update(Path(file).parts[-3:] for file in df.inputFiles())
        return df

    with mock.patch.object(KeyedTable, "_scan", scan_spy):
        store.refresh(make_members_df(spark.range(39_995, 40_005)))
    assert 0 < len(scanned_files & stored_files) < len(stored_files) / 5
    assert_same_rows(
        store.read().filter("changed").select("activity_id", "total_members"),
        [(n, 3) for n in range(5)],
    )
