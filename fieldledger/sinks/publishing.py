"""Publish completed output so that readers never see partial results or a mix of two runs.

Output is written to ``_staging`` next to its destination and renamed into place after validation. The
previous version is moved to an archive, by default the sibling ``_replaced`` directory. A failed rerun
therefore leaves existing output intact, and an incorrect one can be rolled back. Nothing is deleted,
so both directories need a retention policy.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from fieldledger import storage
from fieldledger.errors import UnmanagedFolderError, SettingsError

STAGING, REPLACED = "_staging", "_replaced"

# Suffix of the directory in ``_staging`` that holds the previous version during a swap.
_OUTGOING_DIR = "outgoing"


def prepare_destination(
    spark: SparkSession,
    folder: str,
    name: str,
    metadata_file: str,
    archive_path: str | None = None,
) -> str:
    """Validate and return the output path, which must be absent, empty, or contain ``metadata_file``.

    Any swap left unfinished by an interrupted run is first completed or rolled back.
    """
    if not name[:1].isalnum() or "/" in name:
        raise SettingsError(f"{name!r} cannot name an export")
    if archive_path and not storage.is_same_file_system(spark, folder, archive_path):
        raise SettingsError(
            f"the archive {archive_path} must be on the file system of {folder}"
        )
    path = f"{folder.rstrip('/')}/{name}"
    _complete_or_roll_back_swap(spark, path, archive_path)
    existing_names = storage.list_names(spark, path)
    if existing_names and metadata_file not in existing_names:
        raise UnmanagedFolderError(f"{path} holds files that are not an earlier export")
    return path


def get_staging_path(path: str, suffix: str | None = None) -> str:
    """Return a staging directory for ``path``: unique by default, or stable across runs if ``suffix`` is given."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{STAGING}/{name}-{suffix or uuid.uuid4().hex}"


def get_default_archive_path(path: str) -> str:
    """Return the default archive directory, a sibling of ``path``."""
    return f"{path.rpartition('/')[0]}/{REPLACED}"


def publish(
    spark: SparkSession, staging_path: str, path: str, archive_path: str | None = None
) -> None:
    """Move ``staging_path`` to ``path``, archiving any previous version."""
    if storage.exists(spark, path):
        storage.move(spark, path, get_staging_path(path, _OUTGOING_DIR))
    storage.move(spark, staging_path, path)
    _complete_or_roll_back_swap(spark, path, archive_path)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the previous version's location if a swap is in progress or was interrupted."""
    outgoing_path = get_staging_path(path, _OUTGOING_DIR)
    return (
        path
        if storage.exists(spark, path) or not storage.exists(spark, outgoing_path)
        else outgoing_path
    )


def list_readable_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, including outputs with an incomplete swap."""
    staged_entries = (
        name.rpartition("-")
        for name in storage.list_names(spark, f"{folder}/{STAGING}")
    )
    return sorted(
        {
            *storage.list_names(spark, folder),
            *(name for name, _, suffix in staged_entries if suffix == _OUTGOING_DIR),
        }
    )


def has_previous_version(spark: SparkSession, path: str) -> bool:
    """Return whether a previous version of ``path`` remains in the default archive or in staging."""
    name = path.rpartition("/")[2]
    archived_names = (
        entry.rpartition("-")[0]
        for entry in storage.list_names(spark, get_default_archive_path(path))
    )
    return name in archived_names or storage.exists(
        spark, get_staging_path(path, _OUTGOING_DIR)
    )


def _complete_or_roll_back_swap(
    spark: SparkSession, path: str, archive_path: str | None
) -> None:
    """Archive the previous version if its replacement is in place; otherwise restore it."""
    outgoing_path = get_staging_path(path, _OUTGOING_DIR)
    name = path.rpartition("/")[2]
    if storage.exists(spark, outgoing_path):
        backup_path = f"{archive_path or get_default_archive_path(path)}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        storage.move(
            spark, outgoing_path, backup_path if storage.exists(spark, path) else path
        )
