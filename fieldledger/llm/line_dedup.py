"""Remove lines shared by many documents, using a log-structured index of line hashes.

The index is a set of runs: tables of 128-bit line hashes and document counts with identical bucketing and
sort order. Each batch is shuffled once and merge-joined against the runs, which are never reshuffled. Runs in
a level are compacted into one run in the next, so the run count is logarithmic in the number of batches.
"""

import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger import storage
from fieldledger.errors import SettingsError
from fieldledger.llm.documents import (
    ascii_lower,
    document_key,
    unwrap_rows,
    text_or_empty,
    join_sparse_annotations,
)
from fieldledger.operators.joins import spread_join
from fieldledger.operators.sizes import get_shuffle_partitions
from fieldledger.session import default_settings
from fieldledger.workspace import new_scratch_path, materialize, short_lived_copy

_HASH_COLUMNS = ["hash_high", "hash_low"]

# Lets a sort-merge join reuse the sort order in which a run was written.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 3, fan_in: int = 2
) -> DataFrame:
    """Remove lines from ``text`` whose key appears in at least ``min_documents`` rows.

    Texts are split on ``\\n``. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    Blank lines are never removed. Every row is returned, with ``n_lines`` (before removal) and ``n_dropped``
    added or replaced. A null or empty text counts as one line and is left unchanged. A line is counted
    once per row, and duplicate rows are counted separately.

    The corpus is loaded into a new index in ``batches`` parts, which limits the size of each shuffle and
    does not affect the result. Use ``LineIndex`` directly to process a growing corpus incrementally.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_path(spark, "lines"), min_documents, fan_in)
    with short_lived_copy(hash_lines(docs)) as lines:
        for batch_no in range(batches):
            index.add(
                lines.filter(F.pmod(F.xxhash64("key"), F.lit(batches)) == batch_no),
                batch_no,
            )
        return index.strip(docs, lines)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and its line ``hashes`` in order, with null for blank lines."""

    def hash_line(line_key: Column) -> Column:
        hash_parts = (
            F.xxhash64(F.lit(seed), line_key).alias(name)
            for seed, name in enumerate(_HASH_COLUMNS)
        )
        return F.when(line_key != "", F.struct(*hash_parts))

    line_keys = F.transform(
        _split_lines(ascii_lower(text_or_empty())),
        lambda line: F.btrim(line, F.lit(string.whitespace)),
    )
    return docs.select(
        document_key(), F.transform(line_keys, hash_line).alias("hashes")
    )


class LineIndex:
    """Index of document counts per line, persisted in ``folder``. Supports one writer at a time.

    Each update is committed by publishing a new list of runs, so a failed job leaves the index unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fan_in: int = 4
    ) -> None:
        if min_documents < 1 or fan_in < 2:
            raise SettingsError(
                "a line index needs min_documents of 1 or more and a fan_in of 2 or more"
            )
        self.spark = spark
        self.folder = folder
        self.min_documents = min_documents
        self.fan_in = fan_in
        self._written_here: dict[str, str] = {}
        versions = storage.list_names(spark, f"{folder}/versions")
        manifest = (
            storage.read_record(spark, f"{folder}/versions/{versions[-1]}")
            if versions
            else {}
        )
        if manifest.get("min_documents", min_documents) != min_documents:
            raise SettingsError(
                f"the index in {folder} counts lines up to {manifest['min_documents']} documents"
            )
        self.buckets: int = manifest.get("buckets", get_shuffle_partitions(spark))
        self.last_batch: int = manifest.get("last_batch", -1)
        self.levels: list[list[str]] = manifest.get("levels", [[]])

    def add(self, lines: DataFrame, batch_no: int) -> None:
        """Index a batch of ``hash_lines`` output. Batch numbers must increase; replayed batches are skipped.

        Lines that already reach ``min_documents`` in some run need no further counting and are omitted from the new run.
        """
        if batch_no <= self.last_batch:
            return
        counts = (
            _distinct_hashes_per_row(lines)
            .groupBy(*_HASH_COLUMNS)
            .agg(F.count("*").alias("documents"))
        )
        for run in self._runs():
            counts = counts.join(self._common(run).hint("merge"), _HASH_COLUMNS, "anti")
        self._publish(
            self._compacted(
                self._write_run(counts.repartition(self.buckets, *_HASH_COLUMNS))
            ),
            batch_no,
        )

    def strip(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Remove common lines as in ``drop_common_lines``, based on the batches indexed so far.

        Pass ``lines`` to avoid rehashing ``docs``.
        """
        lines = hash_lines(docs) if lines is None else lines
        exploded = lines.select(
            "key", F.posexplode("hashes").alias("line_no", "hash")
        ).dropna()
        common_hashes = (
            self._common(_merge_runs(self._runs()))
            if self.last_batch >= 0
            else exploded.select("hash.*").limit(0)
        )
        dropped_lines = spread_join(
            exploded.select("key", "line_no", "hash.*"),
            common_hashes,
            _HASH_COLUMNS,
            "semi",
        )
        annotations = materialize(
            dropped_lines.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))
        )

        def rebuild_text(text_lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), "dropped"
            )
            return F.array_join(
                F.transform(
                    retained_indices, lambda line_no: F.get(text_lines, line_no)
                ),
                "\n",
            )

        text = F.col("row.text")
        return unwrap_rows(
            join_sparse_annotations(docs, annotations),
            text=F.when(F.col("dropped").isNull(), text).otherwise(
                _evaluate_once(_split_lines(text), rebuild_text)
            ),
            n_lines=F.size(_split_lines(text_or_empty(text))).cast("long"),
            n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        )

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self.min_documents).select(
            *_HASH_COLUMNS
        )

    def _compacted(self, new_run: str) -> list[list[str]]:
        """Return the levels after adding ``new_run`` and compacting each full level into the next."""
        levels = []
        for runs in self.levels:
            if len(runs) + 1 < self.fan_in:
                return [*levels, [*runs, new_run], *self.levels[len(levels) + 1 :]]
            new_run = self._write_run(
                _merge_runs([self._read_run(name) for name in (*runs, new_run)])
            )
            levels.append([])
        return [*levels, [new_run]]

    def _publish(self, levels: list[list[str]], batch_no: int) -> None:
        """Commit ``levels`` as the current version and delete superseded runs written by this instance."""
        manifest = {
            "min_documents": self.min_documents,
            "buckets": self.buckets,
            "last_batch": batch_no,
        }
        staging_path = f"{self.folder}/drafts/{uuid.uuid4().hex}.json"
        storage.write_record(self.spark, staging_path, {**manifest, "levels": levels})
        storage.move(
            self.spark, staging_path, f"{self.folder}/versions/{batch_no:012d}.json"
        )
        self.levels, self.last_batch = levels, batch_no
        for name in self._written_here.keys() - {
            name for runs in levels for name in runs
        }:
            fs, path = storage.locate(self.spark, self._written_here.pop(name))
            fs.delete(path, True)

    def _runs(self) -> list[DataFrame]:
        return [self._read_run(name) for runs in self.levels for name in runs]

    def _run_path(self, name: str) -> str:
        return storage.qualify_path(self.spark, f"{self.folder}/runs/{name}")

    def _write_run(self, counts: DataFrame) -> str:
        name = uuid.uuid4().hex
        writer = (
            counts.write.format("parquet")
            .bucketBy(self.buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with default_settings(self.spark, _BUCKET_ORDERING_CONF), _temporary_table(
            self.spark
        ) as table:
            writer.saveAsTable(table, path=self._run_path(name))
        self._written_here[name] = self._run_path(name)
        return name

    def _read_run(self, name: str) -> DataFrame:
        keys = ", ".join(_HASH_COLUMNS)
        location = self._run_path(name).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} (hash_high BIGINT, hash_low BIGINT, documents BIGINT) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _distinct_hashes_per_row(lines: DataFrame) -> DataFrame:
    """Explode each row's distinct hashes, deduplicating by sorting because ``array_distinct`` is quadratic on structs."""

    def deduplicate_sorted(sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda line_hash, i: ~line_hash.eqNullSafe(F.get(sorted_hashes, i - 1)),
        )

    return lines.select(
        F.inline(
            _evaluate_once(F.sort_array(F.array_compact("hashes")), deduplicate_sorted)
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing the optimizer from inlining ``value`` and re-evaluating it for each line."""
    return F.transform(F.array(value), func)[0]


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    """Sum document counts across runs, bucket by bucket.

    The filter drops no rows but is required: Spark 4.1 plans a union of unfiltered bucketed scans as if it
    preserved bucketing, then executes it in a columnar form that does not.
    """
    entries = reduce(
        DataFrame.union, (run.filter(F.col("documents") > 0) for run in runs)
    )
    return entries.groupBy(*_HASH_COLUMNS).agg(F.sum("documents").alias("documents"))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. Dropping the entry does not affect the data files
    or existing DataFrames.
    """
    name = f"line_run_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
