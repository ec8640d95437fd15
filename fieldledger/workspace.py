"""Scratch storage in the cluster's shared directory, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldledger import storage
from fieldledger.errors import SettingsError
from fieldledger.session import default_settings

# A materialized copy is never recomputed, so its shuffle files can be deleted as soon as it is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory; only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/fieldledger/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing a Parquet copy that is deleted on application exit.

    Unlike a checkpoint, the copy gives the planner accurate size statistics and supports column pruning.
    """
    folder = new_scratch_path(rows.sparkSession, "step")
    materialized_df = _write_copy(rows, folder)
    fs, path = storage.locate(rows.sparkSession, folder)
    fs.deleteOnExit(path)
    return materialized_df


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return _store_and_count(rows, materialize)


class Scratch:
    """Context manager for temporary Parquet copies. Any that remain are deleted on exit."""

    def __init__(self) -> None:
        self._copies: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release(*(materialized_df for materialized_df, _ in self._copies))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Truncate the lineage of ``rows`` by writing a temporary Parquet copy."""
        folder = new_scratch_path(rows.sparkSession, "step")
        with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            materialized_df = _write_copy(rows, folder)
        self._copies.append((materialized_df, folder))
        return materialized_df

    def counted_copy(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Truncate the lineage of ``rows`` and count them in the same pass."""
        return _store_and_count(rows, self.copy)

    def release(self, *copies: DataFrame) -> None:
        """Delete copies that will not be read again, ignoring DataFrames this instance did not create."""
        released_ids = set(map(id, copies))
        for materialized_df, folder in self._copies:
            if id(materialized_df) in released_ids:
                fs, path = storage.locate(materialized_df.sparkSession, folder)
                fs.delete(path, True)
        self._copies = [
            entry for entry in self._copies if id(entry[0]) not in released_ids
        ]


@contextmanager
def short_lived_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, for jobs that run indefinitely."""
    with Scratch() as scratch:
        yield scratch.copy(rows)


@contextmanager
def shared_copies() -> Iterator[Materializer]:
    """Yield a materializer that reuses one temporary Parquet copy for all DataFrames with the same plan.

    A plan identifies its tables but not their contents, so no table may be written to within the block.
    """
    copies: list[tuple[DataFrame, DataFrame]] = []

    def get_or_materialize(rows: DataFrame) -> DataFrame:
        for source_df, materialized_df in copies:
            if source_df.schema == rows.schema and source_df.sameSemantics(rows):
                return materialized_df
        materialized_df = scratch.copy(rows)
        copies.append((rows, materialized_df))
        return materialized_df

    with Scratch() as scratch:
        yield get_or_materialize


def _write_copy(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _store_and_count(
    rows: DataFrame, materializer: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materializer(
        rows.observe(observation, F.count("*").alias("rows"))
    )
    return materialized_df, observation.get["rows"]
