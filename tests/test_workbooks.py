"""Tests for XLSX workbook exports. The corrupted text is synthetic test data."""

import random
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from fieldledger.errors import SettingsError
from fieldledger.sinks.cells import CELL_LIMIT, CONTINUATION_HEADINGS, ROW_LIMIT
from fieldledger.sinks.datasets import Dataset, ExportOptions, write_dataset
from fieldledger.sinks.formats import XLSX
from fieldledger.sinks.sheets import draft_chunks
from tests.comparing import assert_same_rows
from tests.tables import CONTROL_TEXT, FREE_TEXT

XLSX_OPTIONS = ExportOptions(XLSX)


def read_raw_cells(dataset: Dataset) -> list[list[list[tuple[str | None, str]]]]:
    """Return the type and raw text of each cell, grouped by workbook and row."""
    sheets = []
    for path in sorted(Path(dataset.chunks_path).iterdir()):
        with zipfile.ZipFile(path) as workbook:
            rows = ElementTree.fromstring(
                workbook.read("xl/worksheets/sheet1.xml")
            ).findall("{*}sheetData/{*}row")
        sheets.append(
            [
                [(cell.get("t"), "".join(cell.itertext())) for cell in row]
                for row in rows
            ]
        )
    return sheets


def test_round_trip_preserves_values_and_types(spark, out):
    rng = random.Random(6)
    fragments = [
        *'<>&"\r\n\t _x\x00\x1f\x85',
        chr(0xFFFF),
        "\N{GRINNING FACE}",
        "0041",
        "_x000D_",
        "<row>",
        "&amp;",
    ]
    texts = [
        *FREE_TEXT,
        *CONTROL_TEXT,
        *("".join(rng.choices(fragments, k=6)) for _ in range(2000)),
    ]
    values_by_column = {
        "number bigint": [0, -7, 10**15 + 1, -(2**63)],
        "size double": [-0.0, 0.1 + 0.2, 5e-324, 1e300, float("nan"), float("-inf")],
        "price decimal(30,2)": [Decimal("1.50"), Decimal("123456789012345678.91")],
        "flag boolean": [True, False],
        "day date": [
            date(1, 1, 1),
            date(1900, 2, 28),
            date(2025, 1, 15),
            date(9999, 12, 31),
        ],
        "time timestamp_ntz": [
            datetime(1800, 1, 1),
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ],
    }
    rows = [
        (text, *(rng.choice([None, *values]) for values in values_by_column.values()))
        for text in texts
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 7],
        ", ".join(["`Father/Husband.Name` string", *values_by_column]),
    )
    dataset = write_dataset(df, out, "values", ExportOptions(XLSX, 100))
    assert dataset.read().dtypes == df.dtypes
    assert sorted(map(repr, dataset.read().collect())) == sorted(
        map(repr, df.collect())
    )


def test_values_are_written_with_lossless_cell_types(spark, out):
    row = ("007", "=1+1", 7, 10**15 + 1, date(2025, 1, 15), None)
    df = spark.createDataFrame(
        [row], "a string, b string, c bigint, d bigint, e date, f string"
    )
    ((_, cells),) = read_raw_cells(write_dataset(df, out, "people", XLSX_OPTIONS))
    assert [cell_type for cell_type, _ in cells] == [
        "inlineStr",
        "inlineStr",
        None,
        "inlineStr",
        "d",
        None,
    ]
    assert [text for _, text in cells] == [
        "007",
        "=1+1",
        "7",
        "1000000000000001",
        "2025-01-15",
        "",
    ]


def test_text_over_cell_limit_is_split_into_continuation_cells(spark, out):
    emoji_text = "\N{GRINNING FACE}" * (CELL_LIMIT // 2 + 1)
    rows = [("a" * CELL_LIMIT, None), ("ab" * 50_000, emoji_text)]
    dataset = write_dataset(
        spark.createDataFrame(rows, "form string, note string").coalesce(1),
        out,
        "forms",
        XLSX_OPTIONS,
    )
    ((header_row, within_limit_row, overflow_row),) = read_raw_cells(dataset)
    assert len(within_limit_row) == 2
    assert [text for _, text in header_row] == [
        "form",
        "note",
        *CONTINUATION_HEADINGS * (len(overflow_row) // 2 - 1),
    ]
    assert (
        max(len(text.encode("utf-16-le")) for _, text in overflow_row) <= 2 * CELL_LIMIT
    )
    assert dataset.read().collect() == rows


def test_chunked_workbooks_repeat_header_and_preserve_sort_order(
    spark, out, uncoalesced
):
    dataset = write_dataset(
        spark.range(205).orderBy(F.desc("id")), out, "numbers", ExportOptions(XLSX, 10)
    )
    sheets = read_raw_cells(dataset)
    assert {sheet[0][0] for sheet in sheets} == {("inlineStr", "id")}
    assert [int(row[0][1]) for sheet in sheets for row in sheet[1:]] == list(
        reversed(range(205))
    )
    assert (dataset.row_count, dataset.chunk_count, dataset.largest_chunk) == (
        205,
        len(sheets),
        10,
    )


def test_workbooks_can_be_partitioned_by_column(spark, out):
    rows = [(n, [None, "", "../north"][n % 3]) for n in range(30)]
    df = spark.createDataFrame(rows, "id int, district string").coalesce(1)
    dataset = write_dataset(df, out, "register", XLSX_OPTIONS, ["district"])
    partition_row_counts = {
        Path(chunk.file).parent.name: chunk.row_count
        for chunk in dataset.manifest().collect()
    }
    assert partition_row_counts == {
        "district": 10,
        "district=": 10,
        "district=..%2Fnorth": 10,
    }
    assert_same_rows(dataset.read(), rows)


def test_failed_task_attempt_output_is_not_published(spark, out, monkeypatch):
    def simulate_task_retry(drafts, headings, chunk_rows, batches):
        batches = list(batches)
        list(draft_chunks(drafts, headings, 1, batches))
        return draft_chunks(drafts, headings, chunk_rows, batches)

    monkeypatch.setattr("fieldledger.sinks.sheets.draft_chunks", simulate_task_retry)
    dataset = write_dataset(spark.range(0, 5, 1, 1), out, "numbers", XLSX_OPTIONS)
    assert [path.name for path in Path(dataset.chunks_path).rglob("*")] == [
        "part-0000000-00000.xlsx"
    ]
    assert dataset.row_count == 5


def test_empty_export_writes_valid_workbook_with_header(spark, out):
    dataset = write_dataset(spark.range(0), out, "nothing", XLSX_OPTIONS)
    assert (
        read_raw_cells(dataset) == [[[("inlineStr", "id")]]]
        and dataset.read().count() == dataset.row_count == 0
    )
    with zipfile.ZipFile(next(Path(dataset.chunks_path).iterdir())) as workbook:
        parts = {
            name: ElementTree.fromstring(workbook.read(name))
            for name in workbook.namelist()
        }
    referenced_parts = {rel.get("Target") for rel in parts["_rels/.rels"]}
    referenced_parts |= {
        f"xl/{rel.get('Target')}" for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    declared_parts = {
        entry.get("PartName")[1:]
        for entry in parts["[Content_Types].xml"].findall("{*}Override")
    }
    assert referenced_parts == declared_parts and declared_parts < parts.keys()


def test_rejects_unsupported_column_types_and_oversized_chunks(spark, out):
    with pytest.raises(SettingsError, match="type of ids"):
        write_dataset(
            spark.range(1).select(F.array("id").alias("ids")),
            out,
            "lists",
            XLSX_OPTIONS,
        )
    with pytest.raises(SettingsError, match="fewer than"):
        write_dataset(spark.range(1), out, "numbers", ExportOptions(XLSX, ROW_LIMIT))
