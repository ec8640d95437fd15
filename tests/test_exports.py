"""Tests for datasets, bundles and export jobs. The corrupted text is synthetic."""

import csv
import gzip
import random
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from fieldledger import storage
from fieldledger.errors import (
    UnmanagedFolderError,
    RowCountMismatchError,
    SettingsError,
    IncompleteOutputError,
    MalformedValueError,
)
from fieldledger.jobs import exports
from fieldledger.jobs.comparison import export_day_diff
from fieldledger.jobs.recovery import (
    ExportStopped,
    restart_drill,
    resumable_beneficiary_export,
)
from fieldledger.jobs.snapshots import source_snapshot_extract
from fieldledger.plans.reports.listing import beneficiary_report
from fieldledger.programme import CLOSING_DATE
from fieldledger.running import RetryPolicy
from fieldledger.sinks.datasets import (
    ExportOptions,
    format_dated_name,
    open_dataset,
    list_dataset_dates,
    write_dataset,
)
from fieldledger.sinks.formats import CSV, PARQUET, SparkFormat
from fieldledger.sinks.publishing import REPLACED, STAGING
from tests.comparing import assert_same_rows
from tests.tables import CONTROL_TEXT, FREE_TEXT

EXPORT_DATE = CLOSING_DATE
NO_WAIT_RETRY = RetryPolicy(attempts=2, wait=0)
SMALL_CHUNKS = ExportOptions(chunk_rows=20, retry=NO_WAIT_RETRY)


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_no_rows_lost_at_chunk_boundary(spark, out):
    dataset = write_dataset(spark.range(0, 50_001, 1, 1), out, "numbers")
    assert (dataset.row_count, dataset.chunk_count, dataset.largest_chunk) == (
        50_001,
        2,
        50_000,
    )
    assert dataset.read().distinct().count() == 50_001
    for chunk in dataset.manifest().collect():
        path = Path(out, chunk.file)
        assert (pq.read_metadata(path).num_rows, path.stat().st_size) == (
            chunk.row_count,
            chunk.bytes,
        )


def test_activity_export_is_sorted_across_chunks(spark, small_tables, out):
    exports.activity_report_export(spark, small_tables, out, options=SMALL_CHUNKS)
    files = sorted(Path(out, "Project_activity_2025-01-15").rglob("*.parquet"))
    ids = [
        activity_id
        for path in files
        for activity_id in pq.read_table(path)["id"].to_pylist()
    ]
    assert len(files) > 2 and ids == sorted(ids, reverse=True)


def test_malformed_rows_are_quarantined_or_raise_in_strict_mode(spark, tables, out):
    source = tables(
        project_members=[
            {"project_uid": "1", "member_uid": None},
            {"project_uid": "x", "member_uid": ""},
        ],
        beneficiary=[{"id": 1, "age": "034"}, {"id": 2, "age": "34.5"}],
    )
    with pytest.raises(MalformedValueError):
        exports.activity_report_export(spark, source, out, strict=True)
    assert not Path(out).exists()

    exports.activity_report_export(spark, source, out)
    rejected_members_df = open_dataset(
        spark, out, format_dated_name("Rejected_project_members", EXPORT_DATE)
    ).read()
    rejected_beneficiaries_df = open_dataset(
        spark, out, format_dated_name("Rejected_beneficiary", EXPORT_DATE)
    ).read()
    assert rejected_members_df.collect() == [("x", "", None, "project_uid,member_uid")]
    assert rejected_beneficiaries_df.select(
        "id", "age", "unreadable_columns"
    ).collect() == [(2, "34.5", "age")]


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV], ids=lambda file_format: file_format.name
)
def test_empty_rerun_overwrites_only_its_export_date(
    spark, small_tables, empty_tables, out, file_format
):
    options = ExportOptions(file_format, chunk_rows=50)
    for day in (date(2025, 1, 14), EXPORT_DATE):
        exports.activity_report_export(spark, small_tables, out, day, options)
    other_day_mtimes = get_file_mtimes(f"{out}/Project_activity_2025-01-14")
    previous_chunks = set(Path(out, "Project_activity_2025-01-15").rglob("part-*"))
    rerun_df = exports.activity_report_export(
        spark, empty_tables, out, EXPORT_DATE, options
    )
    assert previous_chunks and not any(path.exists() for path in previous_chunks)
    assert rerun_df.count() == 0 and len(rerun_df.columns) == 41
    direct_read_df = spark.read.load(
        f"{out}/Project_activity_2025-01-15/chunks", file_format.name, header=True
    )
    assert len(direct_read_df.columns) == 41
    assert get_file_mtimes(f"{out}/Project_activity_2025-01-14") == other_day_mtimes


def test_rerun_removes_stale_district_partitions(spark, tables, out):
    def export_and_list_partitions(*districts):
        activities = [{"id": 1, "district_id": district} for district in districts]
        members = [{"project_uid": "1", "member_uid": "1"}]
        source = tables(
            project_activity=activities,
            project_members=members,
            beneficiary=[{"id": 1}],
        )
        exports.district_attendance_export(spark, source, out)
        return {
            path.name
            for path in Path(out, "District_attendance_2025-01-15").rglob(
                "district_id=*"
            )
        }

    assert export_and_list_partitions(1, None) == {
        "district_id=1",
        "district_id=__HIVE_DEFAULT_PARTITION__",
    }
    assert export_and_list_partitions(2) == {"district_id=2"}


def test_unmanaged_files_are_not_overwritten(spark, out):
    unmanaged_file = Path(out, "notes", "keep.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")
    with pytest.raises(UnmanagedFolderError):
        write_dataset(spark.range(1), out, "notes")
    for name in ("", "..", "a/../..", STAGING):
        with pytest.raises(SettingsError):
            write_dataset(spark.range(1), out, name)
    assert unmanaged_file.read_text() == "mine"


def test_overwrite_backs_up_previous_export(spark, out):
    write_dataset(spark.range(7), out, "numbers")
    assert write_dataset(spark.range(2), out, "numbers").read().count() == 2
    (backup_dir,) = Path(out, REPLACED).iterdir()
    assert_same_rows(
        open_dataset(spark, str(backup_dir.parent), backup_dir.name).read(),
        spark.range(7),
    )
    assert not list(Path(out, STAGING).iterdir())


def test_archive_option_moves_previous_files_out_of_output_folder(spark, tmp_path, out):
    options = ExportOptions(archive=str(tmp_path / "archive"))
    write_dataset(spark.range(7), out, "numbers", options)
    previous_files = {path.name for path in Path(out).rglob("part-*")}
    write_dataset(spark.range(2), out, "numbers", options)
    assert previous_files.isdisjoint(path.name for path in Path(out).rglob("*"))
    assert previous_files == {
        path.name for path in Path(options.archive).rglob("part-*")
    }


def test_interrupted_swap_preserves_previous_export(spark, out):
    name = format_dated_name("numbers", EXPORT_DATE)
    original_move = storage.move

    def fail_on_publish(session, source, target):
        if target == f"{out}/{name}":
            raise InterruptedError()
        original_move(session, source, target)

    write_dataset(spark.range(7), out, name)
    with mock.patch.object(storage, "move", fail_on_publish), pytest.raises(
        InterruptedError
    ):
        write_dataset(spark.range(2), out, name)
    assert (
        list_dataset_dates(spark, out, "numbers") == [EXPORT_DATE]
        and open_dataset(spark, out, name).read().count() == 7
    )

    with pytest.raises(PySparkException, match="always"):
        write_dataset(
            spark.range(1).select(F.raise_error("always").cast("long")),
            out,
            name,
            SMALL_CHUNKS,
        )
    assert spark.read.parquet(f"{out}/{name}/chunks").count() == 7


def test_missing_chunk_fails_export(spark, out, monkeypatch):
    original_write = SparkFormat.write

    def write_and_delete_chunk(file_format, df, path, *args):
        original_write(file_format, df, path, *args)
        max(Path(path).glob("part-*")).unlink()

    monkeypatch.setattr(SparkFormat, "write", write_and_delete_chunk)
    with pytest.raises(RowCountMismatchError):
        write_dataset(spark.range(60), out, "numbers", SMALL_CHUNKS)
    with pytest.raises(IncompleteOutputError):
        open_dataset(spark, out, "numbers")


def test_failed_read_is_retried_without_duplicating_rows(spark, tmp_path, out):
    failure_marker = tmp_path / "tripped"

    def fail_once(batches):
        for batch in batches:
            if 99 in batch["id"].to_pylist() and not failure_marker.exists():
                failure_marker.touch()
                raise ConnectionResetError()
            yield batch

    df = spark.range(0, 100, 1, 4).mapInArrow(fail_once, "id long")
    assert_same_rows(
        write_dataset(df, out, "numbers", SMALL_CHUNKS).read(), spark.range(100)
    )
    assert failure_marker.exists()


def test_cancelled_job_is_not_retried(spark):
    attempts = []

    def run_long_job():
        attempts.append(1)
        spark.range(2**62).agg(F.max(F.hash("id"))).collect()

    with ThreadPoolExecutor() as pool:
        future = pool.submit(NO_WAIT_RETRY.run, run_long_job)
        while wait([future], timeout=0.2).not_done:
            spark.sparkContext.cancelAllJobs()
    assert "cancelled" in str(future.exception()) and len(attempts) == 1


def test_analysis_exception_is_not_retried(spark):
    attempts = []
    with pytest.raises(AnalysisException):
        NO_WAIT_RETRY.run(lambda: attempts.append(1) or spark.range(1).select("absent"))
    assert len(attempts) == 1


def test_restart_keeps_completed_sections_and_rewrites_partial_section(
    spark, small_tables, out, monkeypatch
):
    def stop_export(section, rows):
        raise ExportStopped()

    def fail_after_partial_write(file_format, df, path, *args):
        df.limit(7).write.parquet(path)
        raise ExportStopped()

    def get_first_section_mtimes(folder: Path) -> dict[str, int]:
        return {
            path.name: path.stat().st_mtime_ns
            for path in folder.rglob("export_section=0/part-*")
        }

    options = ExportOptions(chunk_rows=100)
    name = format_dated_name("Beneficiary", EXPORT_DATE)
    with pytest.raises(ExportStopped):
        resumable_beneficiary_export(
            spark, small_tables, out, EXPORT_DATE, options, on_section=stop_export
        )
    completed_mtimes = get_first_section_mtimes(Path(out, STAGING))
    with monkeypatch.context() as patched, pytest.raises(ExportStopped):
        patched.setattr(SparkFormat, "write", fail_after_partial_write)
        resumable_beneficiary_export(spark, small_tables, out, EXPORT_DATE, options)
    with pytest.raises(IncompleteOutputError):
        open_dataset(spark, out, name)

    dataset = resumable_beneficiary_export(
        spark, small_tables, out, EXPORT_DATE, options
    )
    assert (
        completed_mtimes
        and get_first_section_mtimes(Path(dataset.path)) == completed_mtimes
    )
    assert dataset.largest_chunk == 100
    assert all(Path(out, chunk.file).exists() for chunk in dataset.manifest().collect())
    assert_same_rows(dataset.read(), beneficiary_report(spark, small_tables))


def test_restart_after_source_change_exports_no_stale_rows(spark, tables, out):
    def stop_export(section, rows):
        raise ExportStopped()

    old_source, new_source = (
        tables(beneficiary=[{"id": n, "nid": nid} for n in range(30)])
        for nid in ("1", "2")
    )
    with pytest.raises(ExportStopped):
        resumable_beneficiary_export(
            spark, old_source, out, EXPORT_DATE, sections=2, on_section=stop_export
        )
    dataset = resumable_beneficiary_export(
        spark, new_source, out, EXPORT_DATE, sections=2
    )
    assert_same_rows(dataset.read(), beneficiary_report(spark, new_source))


def test_restart_drill_can_rerun_in_same_folder(spark, tables, out):
    for row_count in (9, 4):
        source = tables(beneficiary=[{"id": n} for n in range(row_count)])
        assert_same_rows(
            restart_drill(spark, source, out), [(n, 1) for n in range(row_count)]
        )


def test_numbered_chunks_are_full_and_in_order(spark, awkward_tables, out):
    options = ExportOptions(chunk_rows=100)
    chunks = sorted(
        exports.attendance_chunk_export(
            spark, awkward_tables, out, options=options
        ).collect()
    )
    assert [row[:3] for row in chunks] == [
        (n + 1, n * 100, 100 if n < 5 else 50) for n in range(6)
    ]
    for chunk in chunks:
        files = sorted(
            Path(
                out, "Attendance_2025-01-15", "chunks", f"chunk_no={chunk.chunk_no}"
            ).glob("*.parquet")
        )
        row_numbers = [
            row_no
            for path in files
            for row_no in pq.read_table(path)["row_no"].to_pylist()
        ]
        assert row_numbers == list(
            range(chunk.start_row, chunk.start_row + chunk.row_count)
        )


def test_csv_round_trips_arbitrary_text(spark, out):
    rng = random.Random(5)
    fragments = [*"\",\\\n\r\t #'a=\x00\x1a\x85 \ufeff\uffff😀", "\r\n"]
    texts = [*FREE_TEXT, *CONTROL_TEXT, "x" * 100_000, "first"]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)]
    sizes = [
        None,
        -0.0,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    rows = [(text, rng.choice(sizes), rng.choice(texts)) for text in texts] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(rows, "first string, size double, last string")
    assert sorted(
        map(
            repr,
            write_dataset(df, out, "texts", ExportOptions(CSV, 500)).read().collect(),
        )
    ) == sorted(map(repr, df.collect()))


def test_csv_chunks_are_readable_by_standard_parser(spark, out):
    df = spark.createDataFrame(
        [("007", 'a,"b"\nc')] * 3, "`Nid` string, `Father/Husband Name` string"
    ).coalesce(1)
    write_dataset(df, out, "people", ExportOptions(CSV, 2))
    with gzip.open(
        max(Path(out, "people").rglob("*.csv.gz")), "rt", newline=""
    ) as chunk:
        assert list(csv.reader(chunk)) == [
            ["Nid", "Father/Husband Name"],
            ["007", 'a,"b"\nc'],
        ]


@pytest.mark.parametrize(
    "content",
    ["id,name\nseven,a\n", "id,name\n7\n", "id,name\n7,a,b\n", "name,id\n7,7\n"],
)
def test_csv_read_fails_on_schema_mismatch(spark, out, content):
    dataset = write_dataset(
        spark.createDataFrame([(1, "a")], "id long, name string"),
        out,
        "people",
        ExportOptions(CSV),
    )
    Path(dataset.chunks_path, "stray.csv").write_text(content)
    with pytest.raises((Py4JJavaError, PySparkException)):
        dataset.read().collect()


def test_shareable_export_redacts_pii(spark, tables, out):
    person = {
        "id": 1,
        "b_first_name": "Zubaida",
        "village_beneficiary": "Hilltop",
        "nid": "1234567890",
        "age": "987",
    }
    exports.beneficiary_shareable_export(
        spark, tables(beneficiary=[person]), out, options=ExportOptions(CSV)
    )
    exported_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(out).rglob("*.gz")
    )
    assert b"*******890" in exported_bytes
    assert not any(
        pii in exported_bytes for pii in (b"Zubaida", b"Hilltop", b"1234567", b"987")
    )
