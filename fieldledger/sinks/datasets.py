"""Dataset exports: compressed chunk files, a manifest of row counts, and a metadata file.

Each dataset is a directory that only appears at its final path once it is complete::

    chunks/         data files
    manifest/       one row per chunk: dataset, file, row count and size in bytes
    dataset.json    schema, format and totals
"""

import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger import storage
from fieldledger.errors import (
    RowCountMismatchError,
    SettingsError,
    IncompleteOutputError,
)
from fieldledger.running import RetryPolicy
from fieldledger.sinks.formats import PARQUET, FileFormat, get_format
from fieldledger.sinks.publishing import (
    prepare_destination,
    publish,
    list_readable_names,
    resolve_readable_path,
    get_staging_path,
)

log = logging.getLogger(__name__)

CHUNK_ROWS = 50_000

_CHUNKS = "chunks"
_MANIFEST = "manifest"
_RECORD = "dataset.json"
_SECTION = "export_section"
_SECTION_RECORD = "_section.json"
_MANIFEST_SCHEMA = "dataset string, file string, row_count bigint, bytes bigint"


@dataclass(frozen=True)
class ExportOptions:
    """Dataset write options. If ``archive`` is set, output replaced by a rerun is moved there."""

    file_format: FileFormat = PARQUET
    chunk_rows: int = CHUNK_ROWS
    retry: RetryPolicy = RetryPolicy()
    archive: str | None = None

    def __post_init__(self) -> None:
        if self.chunk_rows < 1:
            raise SettingsError("a chunk must hold at least one row")


@dataclass(frozen=True)
class Dataset:
    """A completed dataset export, with totals computed from its files."""

    spark: SparkSession
    path: str
    name: str
    schema: StructType
    file_format: FileFormat
    row_count: int
    chunk_count: int
    largest_chunk: int
    stored_bytes: int

    @property
    def chunks_path(self) -> str:
        """The directory containing the data files."""
        return f"{self.path}/{_CHUNKS}"

    def read(self) -> DataFrame:
        """Read the dataset using the schema it was written with."""
        return self.file_format.read(self.spark, self.chunks_path, self.schema)

    def manifest(self) -> DataFrame:
        """Read the manifest, one row per chunk. In a sorted dataset, file numbers follow the sort order."""
        return self.spark.read.csv(
            f"{self.path}/{_MANIFEST}", _MANIFEST_SCHEMA, header=True
        )

    def faults(self) -> DataFrame:
        """Check chunks against the manifest and return each ``missing``, ``unlisted`` or ``changed`` file."""
        actual_df = _build_manifest(
            self.spark, self.chunks_path, self.name, self.schema, self.file_format
        )
        file_stats = F.struct("row_count", "bytes")
        joined_df = (
            self.manifest()
            .withColumn("listed", file_stats)
            .join(actual_df.withColumn("found", file_stats), "file", "full")
        )
        mismatch_type = (
            F.when(F.isnull("found"), "missing")
            .when(F.isnull("listed"), "unlisted")
            .when(F.col("found") != F.col("listed"), "changed")
        )
        return joined_df.select("file", mismatch_type.alias("fault")).dropna()


def format_dated_name(title: str, day: date) -> str:
    """Return the storage name of a dataset or bundle for the given date."""
    return f"{title}_{day.isoformat()}"


def write_dataset(
    rows: DataFrame,
    folder: str,
    name: str,
    options: ExportOptions = ExportOptions(),
    partition_by: Sequence[str] = (),
) -> Dataset:
    """Write ``rows`` in chunks, fully replacing any dataset with the same name and leaving others untouched."""
    spark = rows.sparkSession
    path = prepare_destination(spark, folder, name, _RECORD, options.archive)
    publish(
        spark, stage_dataset(rows, path, options, partition_by), path, options.archive
    )
    return open_dataset(spark, folder, name)


def stage_dataset(
    rows: DataFrame, path: str, options: ExportOptions, partition_by: Sequence[str] = ()
) -> str:
    """Stage and validate the dataset destined for ``path``, and return its staging directory."""
    staging_path, expected_count = _stage_chunks(rows, path, options, partition_by)
    _finalize_dataset(
        rows,
        f"{staging_path}/{_CHUNKS}",
        staging_path,
        path.rpartition("/")[2],
        options,
        expected_count,
    )
    return staging_path


def write_dataset_in_sections(
    rows: DataFrame,
    folder: str,
    name: str,
    key: str,
    sections: int,
    source_version: str,
    options: ExportOptions = ExportOptions(),
    on_section: Callable[[int, int], None] | None = None,
) -> Dataset:
    """Write ``rows`` one section at a time, reusing sections completed by an interrupted run.

    Each value of ``key`` hashes to exactly one section, so no row is lost or duplicated. Sections are
    only reused for the same ``source_version``, which must change whenever the data may have changed.
    Each section rescans the inputs but joins only its own rows. ``on_section`` is called with the
    section index and row count after each section is committed.
    """
    spark = rows.sparkSession
    path = prepare_destination(spark, folder, name, _RECORD, options.archive)
    checkpoint_key = repr(
        (
            source_version,
            key,
            sections,
            options.file_format.name,
            options.chunk_rows,
            rows.dtypes,
        )
    )
    chunks_path = f"{get_staging_path(path, hashlib.sha256(checkpoint_key.encode()).hexdigest())}/{_CHUNKS}"
    section_paths = [
        f"{chunks_path}/{_SECTION}={section}" for section in range(sections)
    ]

    for section, section_path in enumerate(section_paths):
        if storage.exists(spark, section_path):
            continue
        temp_path, expected_count = _stage_chunks(
            rows.filter(F.pmod(F.xxhash64(key), sections) == section), path, options
        )
        storage.write_record(
            spark, f"{temp_path}/{_CHUNKS}/{_SECTION_RECORD}", {"rows": expected_count}
        )
        storage.move(spark, f"{temp_path}/{_CHUNKS}", section_path)
        log.info(
            "%s: section %d of %d holds %d rows",
            name,
            section + 1,
            sections,
            expected_count,
        )
        if on_section:
            on_section(section, expected_count)

    staging_path = get_staging_path(path)
    expected_count = sum(
        storage.read_record(spark, f"{section_path}/{_SECTION_RECORD}")["rows"]
        for section_path in section_paths
    )
    _finalize_dataset(rows, chunks_path, staging_path, name, options, expected_count)
    storage.move(spark, chunks_path, f"{staging_path}/{_CHUNKS}")
    publish(spark, staging_path, path, options.archive)
    return open_dataset(spark, folder, name)


def open_dataset(spark: SparkSession, folder: str, name: str) -> Dataset:
    """Open a dataset, raising ``IncompleteOutputError`` if its export has not finished."""
    path = resolve_readable_path(spark, f"{folder.rstrip('/')}/{name}")
    metadata = storage.read_record(spark, f"{path}/{_RECORD}")
    if metadata is None:
        raise IncompleteOutputError(f"{path} is not a finished export")
    schema = StructType.fromJson(metadata["schema"])
    file_format = get_format(metadata["format"])
    return Dataset(spark, path, name, schema, file_format, **metadata["totals"])


def list_dataset_dates(spark: SparkSession, folder: str, title: str) -> list[date]:
    """Return the sorted dates for which ``folder`` contains a dataset with the given title."""
    pattern = re.compile(rf"{re.escape(title)}_(\d{{4}}-\d\d-\d\d)")
    matches = map(pattern.fullmatch, list_readable_names(spark, folder))
    return [date.fromisoformat(match[1]) for match in matches if match]


def _stage_chunks(
    rows: DataFrame, path: str, options: ExportOptions, partition_by: Sequence[str] = ()
) -> tuple[str, int]:
    """Write chunks to a new staging directory per attempt. Return that directory and the query's row count."""

    def write_chunks() -> tuple[str, int]:
        staging_path = get_staging_path(path)
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        options.file_format.write(
            observed_df, f"{staging_path}/{_CHUNKS}", options.chunk_rows, partition_by
        )
        return staging_path, observation.get["rows"]

    return options.retry.run(write_chunks)


def _build_manifest(
    spark: SparkSession,
    chunks: str,
    name: str,
    schema: StructType,
    file_format: FileFormat,
) -> DataFrame:
    """Build manifest rows for the files currently in ``chunks``."""
    relative_path = F.concat(
        F.lit(f"{name}/{_CHUNKS}/"), F.substring_index("path", f"/{_CHUNKS}/", -1)
    )
    file_stats_df = file_format.measure(spark, chunks, schema)
    return file_stats_df.select(
        F.lit(name).alias("dataset"), relative_path.alias("file"), "row_count", "bytes"
    )


def _finalize_dataset(
    rows: DataFrame,
    chunks: str,
    staging_path: str,
    name: str,
    options: ExportOptions,
    expected_count: int,
) -> None:
    """Write the manifest for ``chunks`` to ``staging_path``, validate the row count, then write the metadata."""
    spark = rows.sparkSession
    file_format = options.file_format

    def write_manifest() -> dict[str, int]:
        observation = Observation()
        (
            _build_manifest(spark, chunks, name, rows.schema, file_format)
            .observe(
                observation,
                F.sum("row_count").alias("row_count"),
                F.count("*").alias("chunk_count"),
                F.max("row_count").alias("largest_chunk"),
                F.sum("bytes").alias("stored_bytes"),
            )
            .sortWithinPartitions("file")
            .write.csv(f"{staging_path}/{_MANIFEST}", mode="overwrite", header=True)
        )
        return {metric: value or 0 for metric, value in observation.get.items()}

    totals = options.retry.run(write_manifest)
    if totals["row_count"] != expected_count:
        raise RowCountMismatchError(
            f"{name}: the query gave {expected_count} rows but {totals['row_count']} are stored"
        )
    metadata = {
        "format": file_format.name,
        "totals": totals,
        "schema": rows.schema.jsonValue(),
    }
    storage.write_record(spark, f"{staging_path}/{_RECORD}", metadata)
    log.info("%s: %d rows in %d chunks", name, expected_count, totals["chunk_count"])
