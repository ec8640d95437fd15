"""End-to-end CLI tests, from argument parsing to output files."""

import inspect
from pathlib import Path

import pytest

from fieldledger.catalogue import JOBS, REPORTS, STREAMS
from fieldledger.cli import main
from fieldledger.plans.reports.listing import beneficiary_report
from fieldledger.sinks.datasets import open_dataset
from fieldledger.sinks.tables import KeyedTable
from tests.comparing import assert_same_rows
from tests.tables import add_file, read_rows


@pytest.fixture
def run(spark, small_tables, out):
    return lambda *args: main(
        [*args, "--tables", small_tables, "--out", out, "--date", "2025-02-01"], spark
    )


def test_exports_report_in_requested_language_and_format(spark, small_tables, out, run):
    assert (
        run("run", "beneficiary_report", "--set", "language=Bangla", "--format", "xlsx")
        == 0
    )
    dataset = open_dataset(spark, out, "beneficiary_report_2025-02-01")
    assert dataset.file_format.name == "xlsx"
    assert_same_rows(dataset.read(), beneficiary_report(spark, small_tables, "Bangla"))


def test_writes_quarantine_dataset_alongside_report(out, run):
    assert run("run", "activity_inputs_from_xml") == 0
    dataset_names = {path.name for path in Path(out).glob("*_2025-02-01")}
    assert dataset_names == {
        "activity_inputs_from_xml_2025-02-01",
        "Broken_forms_2025-02-01",
    }


def test_job_uses_its_default_format_when_unspecified(spark, out, run):
    assert run("run", "beneficiary_text_export", "--chunk-rows", "100") == 0
    dataset = open_dataset(spark, out, "Beneficiary_records_2025-02-01")
    assert (dataset.file_format.name, dataset.largest_chunk) == ("csv", 100)


def test_stream_processes_available_files(spark, small_tables, out):
    assert (
        main(
            [
                "stream",
                "stream_activity_upsert",
                "--tables",
                small_tables,
                "--out",
                out,
            ],
            spark,
        )
        == 0
    )
    edited_ids = {
        row["id"] for row in read_rows(small_tables, "project_activity_edits")
    }
    assert KeyedTable(spark, out, ["id"]).read().count() == len(edited_ids)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, out, name):
    for relation in ("beneficiary", "project_activity"):
        add_file(tmp_path, relation, [])
    for relation in ("project_members", "project_activity_edits"):
        (tmp_path / f"{relation}.parquet").mkdir()
    assert main(["stream", name, "--tables", str(tmp_path), "--out", out], spark) == 0


@pytest.mark.parametrize(
    "words",
    [
        ["run", "absent"],
        ["run", "reach_by_month", "--strict"],
        ["run", "reach_by_month", "--set", "size=3"],
        ["run", "verification_sample", "--set", "size=many"],
        ["daily", "--notify"],
        ["daily", "--notify", "--drive", "anywhere"],
        ["daily", "--chunk-rows", "0"],
    ],
    ids=" ".join,
)
def test_invalid_command_fails_without_writing_output(out, run, monkeypatch, words):
    monkeypatch.delenv("DRIVE_URL", raising=False)
    assert run(*words) == 1
    assert not Path(out).exists()


def test_catalogue_entries_are_listed_and_require_only_cli_supplied_args(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    for name, function in (REPORTS | JOBS | STREAMS).items():
        required = {
            key
            for key, param in inspect.signature(function).parameters.items()
            if param.default is param.empty
        }
        assert f" {name} " in stdout and required <= {
            "spark",
            "source",
            "folder",
            "day",
        }
