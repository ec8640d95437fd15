"""Executor-side XLSX I/O: zip pre-rendered XML rows into workbooks and read them back."""

import io
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext

from fieldledger.session import register_pickle_by_value
from fieldledger.sinks.transfer import locate

register_pickle_by_value(__name__)

# Static parts of a single-sheet workbook (ECMA-376). Style 1 formats dates and style 2 timestamps.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_PACKAGE_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
        <Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
        <Override PartName="/{_SHEET_PATH}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_LINKS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_LINKS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">
        <sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN}">
        <fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>
        <fills><fill><patternFill patternType="none"/></fill></fills><borders><border/></borders>
        <cellStyleXfs><xf/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs>
        </styleSheet>""",
}


def draft_chunks(
    drafts: str,
    headings: tuple[str, str],
    chunk_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's ``cells`` to workbooks in ``drafts``, yielding each one's temporary and final paths.

    Rows must be sorted by ``folder``. ``headings`` holds the column headers and a continuation header,
    which is repeated to match the largest ``continuations`` value in the chunk.
    """
    partition_rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for folder, rows in groupby(partition_rows, key=itemgetter(0)):
        for chunk_index, chunk in enumerate(
            iter(lambda: list(islice(rows, chunk_rows)), [])
        ):
            _, cells, continuations = zip(*chunk)
            temp_path = f"{drafts}/{uuid.uuid4().hex}"
            write_workbook(
                temp_path,
                [(headings[0] + headings[1] * max(continuations)).encode(), *cells],
            )
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{chunk_index:05d}.xlsx"
            )
            yield pa.record_batch(
                {"draft": [temp_path], "file": [f"{folder}/{file_name}"]}
            )


def adopt_drafts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move each ``draft`` to its final ``file`` path, skipping any moved by a previous task attempt."""
    for batch in batches:
        for temp_uri, target_uri in zip(
            batch["draft"].to_pylist(), batch["file"].to_pylist()
        ):
            filesystem, path = locate(target_uri)
            if not filesystem.get_file_info(path).is_file:
                filesystem.create_dir(path.rpartition("/")[0])
                filesystem.move(locate(temp_uri)[1], path)
        yield batch


def write_workbook(uri: str, rows: Iterable[bytes]) -> None:
    """Write a workbook to ``uri`` from the cell XML of each row."""
    rows_xml = b"</row><row>".join(rows)
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as workbook:
        for part, xml in _PACKAGE_PARTS.items():
            workbook.writestr(part, xml)
        opening_tags = f'<worksheet xmlns="{_MAIN}"><sheetData><row>'.encode()
        workbook.writestr(
            _SHEET_PATH,
            b"".join([opening_tags, rows_xml, b"</row></sheetData></worksheet>"]),
        )

    filesystem, path = locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as stream:
        stream.write(buffer.getbuffer())


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``cells`` XML of every row in each workbook's ``content``, skipping the header."""
    for content in (content for batch in batches for content in batch["content"]):
        _, *rows = (
            _read_sheet_xml(content).rpartition(b"</row>")[0].split(b"</row><row>")
        )
        yield pa.record_batch({"cells": pa.array(rows, pa.string())})


def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each workbook's ``content`` with its ``row_count``, excluding the header."""
    for batch in batches:
        row_counts = [
            _read_sheet_xml(content).count(b"<row>") - 1 for content in batch["content"]
        ]
        yield batch.drop_columns("content").append_column(
            "row_count", pa.array(row_counts, pa.int64())
        )


def _read_sheet_xml(content: pa.BinaryScalar) -> bytes:
    with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as workbook:
        return workbook.read(_SHEET_PATH)
