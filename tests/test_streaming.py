"""Streaming results match their SQL definitions regardless of file arrival order or restarts."""

import os
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from fieldledger.definitions import get_sql_definition
from fieldledger.streaming.activities import stream_activity_upsert
from fieldledger.streaming.attendance import (
    stream_activity_counts,
    stream_attendance_ingest,
    stream_daily_attendance,
    stream_prompt_attendance,
)
from fieldledger.streaming.runner import Pace
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.sessions import settings
from tests.tables import add_file, make_edge_case_relations

ONE_FILE_PER_BATCH = Pace(bytes_per_batch=1)

STREAMED_RELATIONS = {
    stream_attendance_ingest: ["project_members"],
    stream_activity_counts: ["project_members", "beneficiary"],
    stream_daily_attendance: ["project_members"],
    stream_prompt_attendance: ["project_members", "project_activity"],
    stream_activity_upsert: ["project_activity_edits"],
}


def simulate_crash_before_commit(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the sink write and force a batch replay."""
    commit_dirs = list(Path(output_dir).rglob("*checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        latest_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in (latest_commit, commit_dir / f".{latest_commit.name}.crc"):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_RELATIONS, ids=lambda job: job.__name__)
def test_stream_matches_sql_after_late_files_and_crash_replay(spark, tables, out, job):
    relations = make_edge_case_relations(seed=1)
    streamed = STREAMED_RELATIONS[job]
    input_dir = tables(
        **{
            name: rows[::3] if name in streamed else rows
            for name, rows in relations.items()
        }
    )
    assert_matches_sql(
        job(spark, input_dir, out, ONE_FILE_PER_BATCH),
        get_sql_definition(job),
        input_dir,
    )

    simulate_crash_before_commit(out)
    for name in streamed:
        add_file(input_dir, name, relations[name][1::3])
        backdated_file = add_file(input_dir, name, relations[name][2::3])
        os.utime(backdated_file, (1_000_000_000, 1_000_000_000))
    assert_matches_sql(
        job(spark, input_dir, out, ONE_FILE_PER_BATCH),
        get_sql_definition(job),
        input_dir,
    )


def test_local_stream_defaults_to_one_state_store_per_core(spark, tables, out):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    stream_attendance_ingest(
        session, tables(project_members=[{"project_uid": "1", "member_uid": "2"}]), out
    )
    state_stores = list(Path(out, "clean", "checkpoint", "state", "0").glob("[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_invalid_rows_are_quarantined_once_with_reason(spark, tables, out):
    input_dir = tables(
        project_members=[
            {"project_uid": "1", "member_uid": "2"},
            {"project_uid": "x", "member_uid": "2"},
        ]
    )
    stream_attendance_ingest(spark, input_dir, out)
    simulate_crash_before_commit(out)
    add_file(
        input_dir,
        "project_members",
        [{"project_uid": "01", "member_uid": "+2"}, {"member_uid": ""}],
    )

    assert stream_attendance_ingest(spark, input_dir, out).collect() == [
        (1, 2, None, None, 2)
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine"),
        [
            ("x", "2", None, "unusable_project_uid"),
            (None, "", None, "unusable_project_uid,unusable_member_uid"),
        ],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_large_batch_is_written_once_when_replayed_with_different_config(
    spark, tables, out, small_buckets
):
    member_rows = make_edge_case_relations(seed=2)["project_members"]
    input_dir = tables(project_members=member_rows[::2])
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
            stream_attendance_ingest(spark, input_dir, out)
        simulate_crash_before_commit(out)
        add_file(input_dir, "project_members", member_rows[1::2])
        clean_df = stream_attendance_ingest(spark, input_dir, out)
    assert write_spy.call_count == 2
    buckets = Path(out, "clean", "layers").glob("*/key_bucket=*")
    assert [len(list(bucket.glob("*.parquet"))) for bucket in buckets] == [1] * 12
    assert_matches_sql(
        clean_df, get_sql_definition(stream_attendance_ingest), input_dir
    )
    quarantined_count = spark.read.parquet(f"{out}/quarantine").count()
    assert sum(
        row.times_listed for row in clean_df.collect()
    ) + quarantined_count == len(member_rows)


def test_large_batch_with_no_valid_rows_produces_empty_table(
    spark, tables, out, small_buckets
):
    input_dir = tables(project_members=[{"project_uid": str(n)} for n in range(1000)])
    assert_matches_sql(
        stream_attendance_ingest(spark, input_dir, out),
        get_sql_definition(stream_attendance_ingest),
        input_dir,
    )
    assert spark.read.parquet(f"{out}/quarantine").count() == 1000


def test_single_activity_spans_multiple_join_partitions_after_restart(
    spark, tables, tmp_path
):
    out = str(tmp_path / "prompt")
    noon = datetime(2024, 5, 6, 12)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    member_rows = [
        {"project_uid": "1", "member_uid": str(n), "created_at": noon}
        for n in range(400)
    ]
    input_dir = tables(
        project_activity=[{"id": 1, "created_at": noon}],
        project_members=member_rows[:200],
    )
    with settings(spark, {**small_batch_conf, "spark.sql.shuffle.partitions": "16"}):
        stream_prompt_attendance(spark, input_dir, out)
    add_file(input_dir, "project_members", member_rows[200:])
    with settings(spark, {**small_batch_conf, "spark.sql.shuffle.partitions": "64"}):
        assert stream_prompt_attendance(spark, input_dir, out).count() == 400

    rocksdb_provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": rocksdb_provider}
    ):
        state_df = spark.read.load(
            f"{out}/pairs_checkpoint", "statestore", operatorId=1, joinSide="left"
        )
        assert (
            state_df.filter("value.member_id[0] >= 200")
            .select("partition_id")
            .distinct()
            .count()
            > 4
        )


def test_old_activities_are_salted_only_if_skewed_and_still_join_late_members(
    spark, tables, tmp_path, as_if_large
):
    out = str(tmp_path / "prompt")
    old_ts = datetime(2021, 5, 6, 12)
    recent_ts = datetime(2024, 5, 6, 12)
    timestamps = {n: old_ts if n < 100 else recent_ts for n in range(200)}

    def make_member_rows(activity: int, members: range) -> list[dict]:
        return [
            {
                "project_uid": str(activity),
                "member_uid": str(n),
                "created_at": timestamps[activity],
            }
            for n in members
        ]

    rows = [
        row
        for activity in timestamps
        for row in make_member_rows(activity, range(1000 if activity == 7 else 10))
    ]
    input_dir = tables(
        project_activity=[{"id": n, "created_at": timestamps[n]} for n in timestamps],
        project_members=rows,
    )
    stream_prompt_attendance(spark, input_dir, out)
    add_file(
        input_dir,
        "project_members",
        [
            row
            for activity in (3, 7, 150)
            for row in make_member_rows(activity, range(5, 1100))
        ],
    )
    assert_matches_sql(
        stream_prompt_attendance(spark, input_dir, out),
        get_sql_definition(stream_prompt_attendance),
        input_dir,
    )

    rocksdb_provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": rocksdb_provider}
    ):
        state_df = spark.read.load(
            f"{out}/pairs_checkpoint", "statestore", operatorId=1, joinSide="right"
        )
        salted_ids = {
            activity
            for (activity,) in state_df.filter("value.slice > 0")
            .select("value.activity_id")
            .collect()
        }
    assert salted_ids == {7, *range(100, 200)}
