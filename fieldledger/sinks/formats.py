"""Export file formats. All are compressed and round-trip values losslessly."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger import storage
from fieldledger.errors import SettingsError, UnknownNameError
from fieldledger.functions.text import quoted
from fieldledger.sinks import cells, sheets
from fieldledger.workspace import short_lived_copy


class FileFormat(Protocol):
    """Storage format for a dataset's chunk files."""

    name: str

    def write(
        self, df: DataFrame, path: str, chunk_rows: int, partition_by: Sequence[str]
    ) -> None:
        """Write ``df`` to the new directory ``path``, with at most ``chunk_rows`` rows per file."""

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the rows stored at ``path``."""

    def measure(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Return the ``path``, ``bytes`` and ``row_count`` of each file that contains rows."""


@dataclass(frozen=True)
class SparkFormat:
    """A built-in Spark data source with its write and read options."""

    name: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str]

    def write(
        self, df: DataFrame, path: str, chunk_rows: int, partition_by: Sequence[str]
    ) -> None:
        writer = df.write.format(self.name).options(
            maxRecordsPerFile=chunk_rows, **self.write_options
        )
        writer.partitionBy(*partition_by).save(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        return self._scan(spark, path, schema).select(*map(quoted, schema.names))

    def measure(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        file_stats_df = (
            self._scan(spark, path, schema)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
        )
        decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
        return file_stats_df.select(decoded_path, "file_size", "count").toDF(
            "path", "bytes", "row_count"
        )

    def _scan(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        return spark.read.load(path, self.name, schema, **self.read_options)


class XlsxFormat:
    """One XLSX workbook per chunk, written by the task that processes the partition.

    Unlike CSV, XLSX preserves leading zeros in IDs and never interprets text as a formula.
    Tasks write temporary files and record their paths in a table. Spark commits only the rows from
    successful task attempts, so only those files are promoted to chunks.
    """

    name = "xlsx"

    def write(
        self, df: DataFrame, path: str, chunk_rows: int, partition_by: Sequence[str]
    ) -> None:
        unsupported_columns = [
            name for name, dtype in df.dtypes if not cells.is_supported_type(dtype)
        ]
        if unsupported_columns:
            raise SettingsError(
                f"a workbook cannot hold the type of {', '.join(unsupported_columns)}"
            )
        if chunk_rows >= cells.ROW_LIMIT:
            raise SettingsError(f"a workbook holds fewer than {cells.ROW_LIMIT} rows")

        spark = df.sparkSession
        root = storage.qualify_path(spark, path)
        partition_dirs = (
            F.concat_ws("=", F.lit(name), F.url_encode(quoted(name).cast("string")))
            for name in partition_by
        )
        cells_df = cells.to_cells(
            df, F.concat_ws("/", F.lit(root), *partition_dirs).alias("folder")
        )
        if partition_by:
            numbered_df = cells_df.withColumn("row_no", F.monotonically_increasing_id())
            cells_df = numbered_df.sortWithinPartitions("folder", "row_no").drop(
                "row_no"
            )

        temp_dir = f"{root}/_drafts-{uuid.uuid4().hex}"
        headers = cells.build_header_cells(spark, df.columns)
        write_partition = partial(sheets.draft_chunks, temp_dir, headers, chunk_rows)
        with short_lived_copy(
            cells_df.mapInArrow(write_partition, "draft string, file string")
        ) as committed_df:
            chunk_count = committed_df.mapInArrow(
                sheets.adopt_drafts, committed_df.schema
            ).count()
        filesystem, hadoop_path = storage.locate(spark, temp_dir)
        filesystem.delete(hadoop_path, True)
        if not chunk_count:
            sheets.write_workbook(f"{root}/headings.xlsx", [headers[0].encode()])

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        cells_df = (
            self._files(spark, path)
            .select("content")
            .mapInArrow(sheets.read_chunks, "cells string")
        )
        return cells.from_cells(cells_df, schema)

    def measure(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        files_df = self._files(spark, path).select(
            "path", F.col("length").alias("bytes"), "content"
        )
        file_stats_df = files_df.mapInArrow(
            sheets.count_chunks, "path string, bytes bigint, row_count bigint"
        )
        return file_stats_df.filter(F.col("row_count") > 0)

    def _files(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace. Set
# charToEscapeQuoteEscaping explicitly because the reader would otherwise use the NUL character.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
# nullValue is non-empty, so use a random sentinel that will not appear in the data.
_CSV_NULL = f"null-{uuid.uuid4().hex}"

PARQUET = SparkFormat("parquet", {"compression": "zstd"}, {})
CSV = SparkFormat(
    "csv",
    {**_CSV_DIALECT, "compression": "gzip"},
    {
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": _CSV_NULL,
        "mode": "FAILFAST",
        "enforceSchema": "false",
    },
)
XLSX = XlsxFormat()

FORMATS: dict[str, FileFormat] = {
    file_format.name: file_format for file_format in (PARQUET, CSV, XLSX)
}


def get_format(name: str) -> FileFormat:
    """Look up a file format by name."""
    if name not in FORMATS:
        raise UnknownNameError(
            f"unknown format {name!r}; known are {', '.join(FORMATS)}"
        )
    return FORMATS[name]
