"""Upload a bundle to a remote store, and download it through the store's share link.

Each file chunk is a separate row, so even a single large file is uploaded by many tasks in parallel.
"""

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger import storage
from fieldledger.errors import LinkCreationError, SettingsError, TransferError
from fieldledger.session import register_pickle_by_value
from fieldledger.sinks.bundles import BUNDLE_RECORD, Bundle, open_bundle
from fieldledger.sinks.delivery import read_bundle_files
from fieldledger.sinks.publishing import prepare_destination, publish, get_staging_path
from fieldledger.sinks.stores import ShareLink, RemoteStore
from fieldledger.sinks.transfer import CHUNK_BYTES, FileCopier

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

_NAMES_PER_BATCH = 10_000


@dataclass(frozen=True)
class UploadResult:
    """An uploaded bundle's share link, total size, bytes sent in this attempt, and largest chunk size."""

    link: ShareLink
    uploaded_bytes: int
    sent_bytes: int
    largest_piece: int


def upload(
    bundle: Bundle,
    store: RemoteStore,
    link_type: str = "view",
    scope: str = "organization",
    courier: FileCopier = FileCopier(),
) -> UploadResult:
    """Upload ``bundle`` to ``store``, replacing any bundle with the same name, and create a share link.

    ``courier`` sets the chunk size and retry policy. If a chunk exhausts its retries, the existing bundle
    is kept and no link is requested. Reruns and task retries skip chunks already stored with a matching checksum.
    Bundles contain PII (national IDs and phone numbers), so a public link must be requested explicitly via ``scope``.
    """
    if not 0 < courier.piece_bytes <= CHUNK_BYTES:
        raise SettingsError(f"a piece must have from 1 to {CHUNK_BYTES} bytes")
    upload_id = f"{bundle.run_id}-{courier.piece_bytes}"
    upload_partition = partial(_upload_chunks, store, upload_id, courier)
    results_df = _plan_chunks(bundle, courier.piece_bytes).mapInArrow(
        upload_partition, "bytes bigint, sent_bytes bigint, error string"
    )
    totals_df = results_df.agg(
        F.sum("bytes"),
        F.sum("sent_bytes"),
        F.max("bytes"),
        F.count("error"),
        F.min("error"),
    )
    uploaded_bytes, sent_bytes, max_chunk_bytes, error_count, sample_error = (
        totals_df.first()
    )
    if error_count:
        raise TransferError(
            f"{error_count} pieces of {bundle.name} did not arrive, for example: {sample_error}"
        )

    courier.with_retries(partial(store.finish, upload_id, bundle.name))
    log.info(
        "%s: %d bytes uploaded, %d of them in this attempt",
        bundle.name,
        uploaded_bytes,
        sent_bytes,
    )
    try:
        link = store.create_link(bundle.name, link_type, scope)
    except OSError as exc:
        raise LinkCreationError(
            f"{bundle.name} is uploaded, but has no link: {exc}"
        ) from exc
    return UploadResult(link, uploaded_bytes, sent_bytes, max_chunk_bytes)


def download(
    spark: SparkSession,
    store: RemoteStore,
    url: str,
    folder: str,
    name: str,
    courier: FileCopier = FileCopier(),
) -> Bundle:
    """Download the bundle shared at ``url``, as a recipient would, and publish it to ``folder/name`` once complete."""
    path = prepare_destination(
        spark, storage.qualify_path(spark, folder), name, BUNDLE_RECORD
    )
    staging_path = get_staging_path(path)
    files_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_files, store, url), "file string"
    )
    fetch_partition = partial(_fetch_files, store, url, staging_path, courier)
    results_df = files_df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        fetch_partition, "error string"
    )
    error_count, sample_error = results_df.agg(F.count("error"), F.min("error")).first()
    if error_count:
        raise TransferError(
            f"{error_count} files of {name} could not be fetched, for example: {sample_error}"
        )
    publish(spark, staging_path, path)
    return open_bundle(spark, path)


def _plan_chunks(bundle: Bundle, chunk_bytes: int) -> DataFrame:
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    chunks_df = (
        read_bundle_files(bundle)
        .drop("content")
        .withColumn("offset", F.explode(offsets))
    )
    chunks_df = chunks_df.withColumn(
        "bytes", F.least(F.col("bytes") - F.col("offset"), F.lit(chunk_bytes))
    )
    return chunks_df.repartition(bundle.spark.sparkContext.defaultParallelism)


def _upload_chunks(
    store: RemoteStore,
    upload_id: str,
    courier: FileCopier,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Upload chunks. One that exhausts its retries is reported in the ``error`` column, so the rest still upload."""

    def upload_chunk(chunk: dict) -> None:
        filesystem, path = courier.locate(chunk["path"])
        with filesystem.open_input_file(path) as stream:
            content = stream.read_at(chunk["bytes"], chunk["offset"])
        chunk_key = (upload_id, chunk["file"], chunk["offset"])
        digest = hashlib.sha256(content).digest()
        if store.piece_digest(*chunk_key) != digest:
            chunk["sent_bytes"] = len(content)
            store.put_piece(*chunk_key, content)
            if store.piece_digest(*chunk_key) != digest:
                raise OSError("the stored piece differs from what was sent")

    result_schema = pa.schema(
        {"bytes": pa.int64(), "sent_bytes": pa.int64(), "error": pa.string()}
    )
    for batch in batches:
        chunks = [{**chunk, "sent_bytes": 0} for chunk in batch.to_pylist()]
        for chunk in chunks:
            try:
                courier.with_retries(partial(upload_chunk, chunk))
            except OSError as exc:
                chunk["error"] = f"{chunk['file']} at {chunk['offset']}: {exc}"
        yield pa.RecordBatch.from_pylist(chunks, result_schema)


def _list_files(
    store: RemoteStore, url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        files = iter(store.shared_files(url))
        while names := list(islice(files, _NAMES_PER_BATCH)):
            yield pa.record_batch({"file": names})


def _fetch_files(
    store: RemoteStore,
    url: str,
    folder: str,
    courier: FileCopier,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def fetch_file(file: str) -> None:
        with courier.create(f"{folder}/{file}") as stream:
            for chunk in store.read_shared(url, file):
                stream.write(chunk)

    def try_fetch_file(file: str) -> str | None:
        if ".." in file.split("/"):
            return f"{file}: the name leads out of the bundle"
        try:
            return courier.with_retries(partial(fetch_file, file))
        except OSError as exc:
            return f"{file}: {exc}"

    for batch in batches:
        yield pa.record_batch(
            {
                "error": pa.array(
                    map(try_fetch_file, batch["file"].to_pylist()), pa.string()
                )
            }
        )
