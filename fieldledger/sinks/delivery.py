"""Parallel, resumable delivery of a bundle to a shared drive."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger import storage
from fieldledger.errors import SettingsError, TransferError
from fieldledger.sinks.bundles import BUNDLE_RECORD, Bundle, open_bundle
from fieldledger.sinks.publishing import (
    get_default_archive_path,
    prepare_destination,
    has_previous_version,
    publish,
    get_staging_path,
)
from fieldledger.sinks.transfer import FileCopier

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SharedDrive:
    """A shared ``folder`` that recipients access at ``url``.

    Exports contain national IDs and phone numbers, so access control is delegated to the drive.
    Override ``view_link`` for services that issue a separate link per folder.
    """

    folder: str
    url: str
    courier: FileCopier = FileCopier()

    def view_link(self, bundle: Bundle) -> str:
        """Return the URL where recipients can view a ``bundle`` delivered to this drive."""
        return f"{self.url.rstrip('/')}/{quote(bundle.name)}"


@dataclass(frozen=True)
class DeliveryResult:
    """The delivered bundle, its total size, and the bytes transferred in this attempt."""

    bundle: Bundle
    delivered_bytes: int
    sent_bytes: int


def deliver(
    bundle: Bundle, drive_path: str, copier: FileCopier = FileCopier()
) -> DeliveryResult:
    """Copy ``bundle`` into ``drive_path``, replacing any bundle with the same name.

    Files are staged in a directory named after the bundle's run ID, so a failed transfer leaves
    the previous bundle readable and a retry sends only the missing data.

    The previous bundle may contain data that has since been withdrawn, so it is moved off the drive to
    the archive next to ``bundle``. If that is on a different file system, it is archived on the drive
    instead and a warning is logged.
    """
    spark = bundle.spark
    archive_path = (
        get_default_archive_path(bundle.path)
        if storage.is_same_file_system(spark, drive_path, bundle.path)
        else None
    )
    path = prepare_destination(
        spark,
        storage.qualify_path(spark, drive_path),
        bundle.name,
        BUNDLE_RECORD,
        archive_path,
    )
    if path == storage.qualify_path(spark, bundle.path):
        raise SettingsError("a bundle cannot be delivered onto itself")

    staging_path = get_staging_path(path, bundle.run_id)
    results_df = _copy_files(bundle, staging_path, copier)
    totals = results_df.agg(
        F.sum("bytes"), F.sum("sent_bytes"), F.count("error"), F.min("error")
    ).first()
    delivered_bytes, sent_bytes, failure_count, sample_error = totals
    if failure_count:
        raise TransferError(
            f"{failure_count} files of {bundle.name} did not arrive, for example: {sample_error}"
        )
    publish(spark, staging_path, path, archive_path)
    if has_previous_version(spark, path):
        log.warning(
            "an earlier %s is still on the drive, in %s",
            bundle.name,
            get_default_archive_path(path),
        )
    log.info(
        "%s: %d bytes delivered, %d of them in this attempt",
        path,
        delivered_bytes,
        sent_bytes,
    )
    return DeliveryResult(open_bundle(spark, path), delivered_bytes, sent_bytes)


def read_bundle_files(bundle: Bundle) -> DataFrame:
    """Return one row per file: full ``path``, bundle-relative ``file`` name, ``bytes`` and ``content``."""
    root = storage.qualify_path(bundle.spark, bundle.path)
    files_df = bundle.spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        "path",
        F.substr("path", F.lit(len(root) + 2)).alias("file"),
        F.col("length").alias("bytes"),
        "content",
    )


def compare_files(source: Bundle, delivered: Bundle) -> DataFrame:
    """Return one row per file in either bundle, with its size in each and whether the checksums match."""

    def compute_checksums(bundle: Bundle, prefix: str) -> DataFrame:
        checksums_df = read_bundle_files(bundle).select(
            "file", "bytes", F.sha2("content", 256)
        )
        return checksums_df.toDF("file", f"{prefix}_bytes", f"{prefix}_digest")

    joined_df = compute_checksums(source, "source").join(
        compute_checksums(delivered, "delivered"), "file", "full"
    )
    is_identical = F.col("source_digest").eqNullSafe(F.col("delivered_digest"))
    return joined_df.select(
        "file", "source_bytes", "delivered_bytes", is_identical.alias("identical")
    )


def _copy_files(bundle: Bundle, target_dir: str, copier: FileCopier) -> DataFrame:
    """Copy every file, recording failures in the ``error`` column so the remaining files are still copied."""
    result_schema = pa.schema(
        {
            "file": pa.string(),
            "bytes": pa.int64(),
            "sent_bytes": pa.int64(),
            "error": pa.string(),
        }
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.to_pylist()
            for file in files:
                target_path = f"{target_dir}/{file['file']}"
                temp_dir = f"{target_dir}-pieces/{file['file']}"
                try:
                    file["sent_bytes"] = copier.copy(
                        file["path"], target_path, temp_dir
                    )
                except OSError as exc:
                    file["error"] = f"{file['file']}: {exc}"
            yield pa.RecordBatch.from_pylist(files, result_schema)

    files_df = read_bundle_files(bundle).drop("content")
    return files_df.mapInArrow(
        copy_partition, "file string, bytes bigint, sent_bytes bigint, error string"
    )
