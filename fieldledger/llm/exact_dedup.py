"""Exact deduplication of incoming documents using stateful streaming.

For each digest, the state permanently stores the id and locator (file and row) of the first document seen,
which the columns call the ``witness``. The state is stored in RocksDB and contains no text. A later document
with the same digest is a candidate duplicate; both texts are then fetched by locator and compared byte for
byte, so a hash collision cannot cause a false match.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldledger import storage
from fieldledger.llm.documents import text_or_empty
from fieldledger.operators.joins import spread_join
from fieldledger.operators.sieves import split_by_bitmap_filter
from fieldledger.streaming.runner import (
    UNLIMITED_FILE_AGE,
    Pace,
    start_query,
    await_queries,
)
from fieldledger.workspace import Scratch, new_scratch_path

# Each batch rereads the files containing its first-seen documents, so fewer, larger batches are cheaper.
BACKLOG_PACE = Pace(bytes_per_batch=16 * 1024**4)

# Maximum number of files in the path filter when fetching texts; above this, all files are scanned.
_MAX_LISTED_FILES = 5_000

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_DEDUP_RESULT_SCHEMA = (
    "doc_id bigint, locator struct<file: string, row: bigint>, digest string, "
    "witness_id bigint, is_copy boolean, colliding_text string"
)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex. This is the default digest function."""
    return F.sha2(content, 256)


def find_exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Stream the Parquet file or directory ``path`` through a new ``DedupStore`` and return its ``groups``."""
    store = DedupStore(spark, path, new_scratch_path(spark, "duplicates"))
    await_queries(store.follow(BACKLOG_PACE))
    return store.groups()


class DedupStore:
    """Deduplication results for documents arriving under ``path``, stored with the streaming state in ``folder``.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
    empty. Only ``doc_id`` and ``text`` are read. Input files must not change after they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.folder = folder
        self._digest = digest
        # A glob pattern lets the path refer to either a single file or a directory.
        parent, _, name = storage.qualify_path(spark, path).rpartition("/")
        self._files = f"{parent}/{{{name}}}"

    def follow(self, options: Pace = Pace()) -> StreamingQuery:
        """Start deduplicating unprocessed files. A stopped stream resumes from its checkpoint."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=options.bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        docs_df = reader.schema(_DOCUMENT_SCHEMA).parquet(self._files)
        # Order documents by id, nulls last, and then by locator.
        document = F.struct(
            F.isnull("doc_id").alias("nameless"), "doc_id", _row_locator()
        ).alias("document")
        # Both branches below reuse this shuffle, so each text is read and hashed once.
        df = docs_df.select(
            self._digest(_normalized_text()).alias("digest"), document
        ).repartition("document")
        # Partial aggregation collapses heavy duplication before the shuffle. A replayed batch keeps its timestamp.
        first = F.min(F.struct("arrived", "document"))["document"]
        first_seen_df = (
            df.withColumn("arrived", F.current_timestamp())
            .groupBy("digest")
            .agg(first.alias("witness"))
        )
        writer = df.unionByName(
            first_seen_df, allowMissingColumns=True
        ).writeStream.outputMode("update")
        return start_query(
            self.spark,
            writer.foreachBatch(self._record),
            f"{self.folder}/checkpoint",
            options,
        )

    def verdicts(self) -> DataFrame:
        """Return each processed document with its ``digest``, ``witness_id`` and ``is_copy`` flag.

        ``is_copy`` marks duplicates of the first-seen document, ``witness_id``. Text that has the same
        digest but differs from that document's text is stored as ``colliding_text``.
        """
        if not storage.list_names(self.spark, f"{self.folder}/verdicts"):
            return self.spark.createDataFrame([], _DEDUP_RESULT_SCHEMA)
        return self.spark.read.schema(_DEDUP_RESULT_SCHEMA).parquet(
            f"{self.folder}/verdicts", recursiveFileLookup=True
        )

    def groups(self) -> DataFrame:
        """Return one row per processed document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Exactly one row is kept per group of equal texts: the one with the smallest id, regardless of arrival
        order. Null ids sort last, and ties between rows with the same id are broken arbitrarily.
        """
        docs_df = self.verdicts().select(
            "doc_id", "locator", F.struct("digest", "colliding_text").alias("text")
        )
        canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "locator"))
        groups_df = docs_df.groupBy("text").agg(
            canonical_doc.alias("keeper"), F.count("*").alias("group_size")
        )
        return spread_join(docs_df, groups_df, "text").select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "text.digest",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's results by renaming a staging directory, unless an earlier attempt already did."""
        target = f"{self.folder}/verdicts/{batch_id:012d}"
        staging = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        with Scratch() as scratch:
            # State only advances when the batch is consumed, so replayed batches must be read too.
            batch_df = scratch.copy(batch_df)
            if not storage.exists(self.spark, target):
                self._judge(batch_df, scratch).write.parquet(staging)
                storage.move(self.spark, staging, target)

    def _judge(self, batch_df: DataFrame, scratch: Scratch) -> DataFrame:
        state_df = batch_df.filter(F.isnotnull("witness")).select(
            "digest",
            F.col("witness.doc_id").alias("witness_id"),
            F.col("witness.locator").alias("witness_locator"),
        )
        incoming_df = batch_df.filter(F.isnull("witness")).select(
            "digest", "document.doc_id", "document.locator"
        )
        joined_df = scratch.copy(spread_join(incoming_df, state_df, "digest"))
        is_hit = F.col("locator") != F.col("witness_locator")
        hits_df = joined_df.filter(is_hit)
        locators_df = hits_df.select(
            F.explode(F.array("locator", "witness_locator")).alias("locator")
        ).distinct()
        texts_df = scratch.copy(self._fetch(scratch.copy(locators_df)))

        originals_df = texts_df.toDF("witness_locator", "original")
        pairs_df = spread_join(
            hits_df.join(texts_df, "locator", "left"),
            originals_df,
            "witness_locator",
            "left",
            like=hits_df,
        )
        missing_file_error = F.raise_error(
            F.concat(
                F.lit("a file has gone since it arrived: "), "witness_locator.file"
            )
        )
        pairs_df = pairs_df.withColumn(
            "is_copy",
            F.coalesce(F.col("content") == F.col("original"), missing_file_error),
        )
        pairs_df = pairs_df.withColumn(
            "colliding_text", F.when(~F.col("is_copy"), F.col("content"))
        )
        first_seen_df = joined_df.filter(~is_hit).withColumn("is_copy", F.lit(False))
        return first_seen_df.unionByName(pairs_df, allowMissingColumns=True).drop(
            "witness_locator", "content", "original"
        )

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Fetch the normalized text at each ``locator`` as ``content``."""
        docs_df = locators_df.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
            self._files
        )
        files = [
            file
            for (file,) in locators_df.select("locator.file")
            .distinct()
            .limit(_MAX_LISTED_FILES + 1)
            .collect()
        ]
        if len(files) <= _MAX_LISTED_FILES:
            docs_df = docs_df.filter(F.col("_metadata.file_path").isin(files))
        candidates_df, _ = split_by_bitmap_filter(
            docs_df.select(_row_locator(), "text"), locators_df, "locator"
        )
        # Locators compress too well for their on-disk size to indicate whether they are safe to broadcast.
        matched_df = candidates_df.join(locators_df.hint("merge"), "locator", "semi")
        return matched_df.select("locator", _normalized_text().alias("content"))


def _normalized_text() -> Column:
    """Collapse each whitespace run to one space. The regex skips single spaces, which avoids most replacements."""
    return F.regexp_replace(text_or_empty(), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")
