"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using suffix arrays.

A *window* is a substring of the given width. Its *anchor* (minimizer) is the minimum hash of its
substrings of a third of that width, so equal windows have equal anchors. Consecutive windows with the
same anchor form a *passage*. The steps are:

1. Shard the passages by anchor. A passage whose anchor occurs only once cannot contain a duplicate and
   is skipped. Identical passages are deduplicated and carry their number of copies.
2. Build a suffix array and an LCP array for each shard to find the duplicate windows within it.
3. Split each skewed anchor into slices across several shards. Each shard emits that anchor's windows as
   sorted runs, which are merged by binary search to find duplicates across shards.
4. Remove the duplicate spans of each passage from every document that contains it.

Shards with no anchor in common are never compared, so the work scales linearly with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fieldledger.errors import SettingsError
from fieldledger.llm.documents import (
    select_keyed_texts,
    unwrap_rows,
    text_or_empty,
    join_sparse_annotations,
    join_texts,
)
from fieldledger.llm.suffix_arrays import (
    build_lcp_array,
    flag_cross_run_duplicates,
    build_suffix_array,
)
from fieldledger.llm.words import (
    run_start_mask,
    mix64,
    sliding_uint64,
    bounds_to_segment_ids,
    get_text_buffers,
    slice_text_batches,
)
from fieldledger.operators.joins import spread_join
from fieldledger.session import register_pickle_by_value
from fieldledger.workspace import Scratch, materialize

register_pickle_by_value(__name__)

# Number of windows to compute anchors for at a time. This also bounds the length of a passage.
_WINDOW_BATCH_SIZE = 1 << 15

_PASSAGE_FIELDS = [
    ("anchor", pa.int64()),
    ("digest", pa.binary()),
    ("start", pa.int32()),
    ("length", pa.int32()),
]
_OCCURRENCE_SCHEMA = pa.schema([*_PASSAGE_FIELDS, ("sightings", pa.int32())])
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_DUPLICATE_SPAN_SCHEMA = pa.schema([("digest", pa.binary()), *_SPAN_FIELDS])
_RUN_FIELDS = [("anchor", pa.int64()), ("part", pa.int64()), ("windows", pa.binary())]
_UNIQUE_WINDOWS_TYPE = pa.list_(
    pa.struct([("place", pa.int32()), ("digest", pa.binary()), *_SPAN_FIELDS])
)
# A shard emits duplicate spans and sorted runs in one table; each row leaves the other kind's columns null.
_SHARD_RESULT_SCHEMA = pa.schema(
    [*_DUPLICATE_SPAN_SCHEMA, *_RUN_FIELDS, ("lone", _UNIQUE_WINDOWS_TYPE)]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("kept", pa.binary()), ("removed", pa.list_(pa.struct(_SPAN_FIELDS)))]
)


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 400, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text; matches never cross
    text boundaries. Every row is returned with ``kept``, the remaining bytes, and ``removed``, the maximal
    removed spans as ``start`` and ``end`` offsets. Existing columns with those names are replaced.
    ``kept`` is binary because a removal may split a multi-byte character.

    Null text is treated as empty, texts shorter than ``width`` are unchanged, and duplicate rows match
    each other. ``shard_bytes`` controls memory use per task and does not affect the result.
    """
    if width < 1:
        raise SettingsError("a repeat must be at least one byte wide")
    texts = select_keyed_texts(docs)
    with Scratch() as scratch:
        occurrences = _find_shared_passages(texts, width, scratch)
        passages = _assign_passage_slices(
            texts, occurrences, max(shard_bytes // 2, 1), scratch
        )
        partitioned = passages.repartition("anchor", "slice").sortWithinPartitions(
            "anchor", "slice"
        )
        search_fn = partial(_search_shards, width, shard_bytes)
        shard_results = scratch.copy(
            partitioned.mapInArrow(search_fn, from_arrow_schema(_SHARD_RESULT_SCHEMA))
        )
        runs = shard_results.where(F.isnotnull("anchor")).select(
            "anchor", "part", "windows", "lone"
        )
        cross_shard_spans = runs.groupBy("anchor", "part").applyInArrow(
            _merge_runs, from_arrow_schema(_DUPLICATE_SPAN_SCHEMA)
        )
        duplicate_spans = (
            shard_results.where(F.isnotnull("digest"))
            .select(_DUPLICATE_SPAN_SCHEMA.names)
            .union(cross_shard_spans)
        )
        doc_spans = materialize(
            _collect_spans_by_document(occurrences, duplicate_spans)
        )

    removal_result = F.arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        text_or_empty("row.text"), "spans"
    )
    annotated = join_sparse_annotations(docs, doc_spans).withColumn(
        "cut", removal_result
    )
    return unwrap_rows(annotated, kept=F.col("cut.kept"), removed=F.col("cut.removed"))


def _find_shared_passages(texts: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Return the occurrences of passages whose anchor appears more than once in the corpus."""
    schema = from_arrow_schema(_OCCURRENCE_SCHEMA).add(texts.schema["key"])
    occurrences = scratch.copy(texts.mapInArrow(partial(_find_passages, width), schema))
    anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"))
        .where("sightings > 1")
    )
    shared = scratch.copy(
        spread_join(occurrences.drop("sightings"), anchors.select("anchor"), "anchor")
    )
    scratch.release(occurrences)
    return shared


def _assign_passage_slices(
    texts: DataFrame, occurrences: DataFrame, slice_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each distinct passage with its ``text``, ``copies`` and ``slice``, one of its anchor's ``slices``."""
    distinct = occurrences.groupBy("anchor", "digest", "length").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("home")
    )
    distinct = scratch.copy(distinct)
    slice_counts = (
        distinct.groupBy("anchor")
        .agg(F.ceil(F.sum("length") / slice_bytes).alias("slices"))
        .where("slices > 1")
    )
    to_extract = spread_join(
        distinct, scratch.copy(slice_counts), "anchor", "left"
    ).fillna({"slices": 1})
    passage = F.struct("anchor", "digest", "copies", "slices", "home.start", "length")
    to_extract = scratch.copy(
        to_extract.groupBy("home.key").agg(F.collect_list(passage).alias("passages"))
    )
    source_texts = join_texts(to_extract, texts).select("text", "passages")
    passages = source_texts.mapInArrow(
        _extract_passage_texts,
        "anchor long, digest binary, copies long, slices long, text binary",
    )
    return passages.withColumn("slice", F.pmod(F.xxhash64("digest"), "slices"))


def _collect_spans_by_document(
    occurrences: DataFrame, duplicate_spans: DataFrame
) -> DataFrame:
    by_passage = duplicate_spans.groupBy("digest").agg(
        F.collect_list(F.struct("start", "end")).alias("repeats")
    )
    exploded = spread_join(occurrences, by_passage, "digest").select(
        "key", "start", F.explode("repeats").alias("repeat")
    )
    span = F.struct(
        *(
            (F.col("start") + F.col("repeat")[name]).alias(name)
            for name in ("start", "end")
        )
    )
    return exploded.groupBy("key").agg(F.collect_set(span).alias("spans"))


def _find_passages(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, offsets = get_text_buffers(batch["text"])
        rows, passages = [], []
        for row, text in enumerate(np.split(data, offsets[1:-1])):
            for offset in range(0, len(text) - width + 1, _WINDOW_BATCH_SIZE):
                passages.extend(
                    _iter_passages(
                        text[offset : offset + _WINDOW_BATCH_SIZE + width - 1],
                        offset,
                        width,
                    )
                )
            rows.extend([row] * (len(passages) - len(rows)))
        if passages:
            yield pa.record_batch(
                list(zip(*passages)), _OCCURRENCE_SCHEMA
            ).append_column("key", batch["key"].take(rows))


def _iter_passages(text: np.ndarray, offset: int, width: int) -> Iterator[tuple]:
    """Yield the passages of ``text``.

    ``sightings`` counts the anchor's occurrences in all of ``text``, since duplicates can lie within one passage.
    """
    anchor_width = max(width // 3, 1)
    hashes = min_hashes = _hash_windows(text, anchor_width).view(np.int64)
    for shift in _doubling_shifts(1, width - anchor_width + 1):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
    starts = np.flatnonzero(run_start_mask(min_hashes))
    anchors = min_hashes[starts]
    lengths = np.diff(starts, append=len(min_hashes)) + width - 1
    candidates = np.sort(hashes[hashes <= anchors.max()])
    counts = np.searchsorted(candidates, anchors, "right") - np.searchsorted(
        candidates, anchors
    )
    for anchor, start, length, count in zip(
        anchors.tolist(), starts.tolist(), lengths.tolist(), counts.tolist()
    ):
        yield anchor, xxhash.xxh3_128_digest(
            text.data[start : start + length]
        ), offset + start, length, count


def _hash_windows(text: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte window at each offset."""
    initial_width = min(width, 8)
    hashes = sliding_uint64(text)[: len(text) - initial_width + 1] << 8 * (
        8 - initial_width
    )
    for shift in _doubling_shifts(initial_width, width):
        hashes = (
            hashes[:-shift] ^ (hashes[:-shift] >> 29)
        ) * 0x9E3779B97F4A7C15 + hashes[shift:]
    return mix64(hashes)


def _doubling_shifts(current_width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts at which to combine a sliding-window aggregate with itself to reach ``target_width``."""
    while current_width < target_width:
        yield min(current_width, target_width - current_width)
        current_width *= 2


def _extract_passage_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, offsets = get_text_buffers(batch["text"])
        passages = pa.RecordBatch.from_struct_array(batch["passages"].flatten())
        starts = (
            np.repeat(offsets[:-1], batch["passages"].value_lengths())
            + passages["start"].to_numpy()
        )
        ends, data = starts + passages["length"].to_numpy(), data.tobytes()
        contents = pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        yield passages.drop_columns(["start", "length"]).append_column("text", contents)


def _search_shards(
    width: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group sorted passages into shards without splitting a slice, and search each shard for duplicates."""
    pending = []
    for batch in slice_text_batches(batches, shard_bytes):
        batch = pa.concat_batches([*pending, batch])
        is_slice_start = run_start_mask(batch["anchor"].to_numpy()) | run_start_mask(
            batch["slice"].to_numpy()
        )
        last_slice_start = np.flatnonzero(is_slice_start)[-1]
        if last_slice_start:
            yield from _search_shard(batch.slice(0, last_slice_start), width)
        pending = [batch.slice(last_slice_start)]
    for shard in pending:
        yield from _search_shard(shard, width)


def _search_shard(shard: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    data, offsets = get_text_buffers(shard["text"])
    suffix_array = build_suffix_array(data)
    # Suffixes that start with the same window are adjacent. Number these equivalence classes in suffix order.
    window_class = np.empty_like(suffix_array)
    window_class[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array, width) < width
    )

    passage_ids = bounds_to_segment_ids(offsets)
    is_window = np.arange(len(data)) + width <= offsets[1:][passage_ids]
    class_counts = np.bincount(
        window_class, shard["copies"].to_numpy()[passage_ids] * is_window
    )
    is_duplicate = is_window & (class_counts[window_class] > 1)

    positions = np.flatnonzero(is_duplicate)
    is_span_start = run_start_mask(
        positions - np.arange(len(positions))
    ) | run_start_mask(passage_ids[positions])
    first_pos = positions[is_span_start]
    last_pos = positions[np.roll(is_span_start, -1)]
    rows = passage_ids[first_pos]
    yield _build_shard_result(
        digest=shard["digest"].take(rows),
        start=first_pos - offsets[rows],
        end=last_pos + width - offsets[rows],
    )

    anchors = shard["anchor"].to_numpy()
    slice_counts = shard["slices"].to_numpy()
    bounds = np.append(
        np.flatnonzero(
            run_start_mask(anchors) | run_start_mask(shard["slice"].to_numpy())
        ),
        len(shard),
    )
    is_sliced = slice_counts[bounds[:-1]] > 1
    for start, end in zip(bounds[:-1][is_sliced], bounds[1:][is_sliced]):
        byte_range = slice(offsets[start], offsets[end])
        yield _build_sorted_runs(
            shard.slice(start, end - start),
            width,
            window_class[byte_range],
            is_window[byte_range],
            is_duplicate[byte_range],
        )


def _build_sorted_runs(
    passages: pa.RecordBatch,
    width: int,
    window_class: np.ndarray,
    is_window: np.ndarray,
    is_duplicate: np.ndarray,
) -> pa.RecordBatch:
    """Hash-partition a slice's distinct windows into one sorted run per merge partition.

    ``lone`` holds the run position and source passage of each window that occurs only once in this shard.
    """
    data, offsets = get_text_buffers(passages["text"])
    starts = np.flatnonzero(is_window)
    starts = starts[np.unique(window_class[starts], return_index=True)[1]]
    partition_ids = _hash_windows(data, width)[starts] % passages["slices"][0].as_py()
    sort_order = np.argsort(partition_ids, kind="stable")
    starts, partition_ids = starts[sort_order], partition_ids[sort_order]
    bounds = np.append(
        np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
    )

    windows = np.lib.stride_tricks.sliding_window_view(data, width)
    compressor = zstandard.ZstdCompressor()
    unique_idx = np.flatnonzero(~is_duplicate[starts])
    rows = np.searchsorted(offsets, starts[unique_idx], "right") - 1
    rel_starts = starts[unique_idx] - offsets[rows]
    fields = [
        unique_idx - bounds[bounds_to_segment_ids(bounds)[unique_idx]],
        passages["digest"].take(rows),
        rel_starts,
        rel_starts + width,
    ]
    unique_windows = pa.StructArray.from_arrays(
        fields, _UNIQUE_WINDOWS_TYPE.value_type.names
    )
    return _build_shard_result(
        anchor=np.full(len(bounds) - 1, passages["anchor"][0].as_py()),
        part=partition_ids[bounds[:-1]],
        windows=[
            compressor.compress(windows[run].tobytes())
            for run in np.split(starts, bounds[1:-1])
        ],
        lone=pa.ListArray.from_arrays(
            np.searchsorted(unique_idx, bounds), unique_windows
        ),
    )


def _build_shard_result(**columns) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _SHARD_RESULT_SCHEMA.names}
    ).cast(_SHARD_RESULT_SCHEMA)


def _merge_runs(runs: pa.Table) -> pa.Table:
    """Return the spans of windows that are unique within their shard but also occur in another shard."""
    unique_by_run = runs["lone"].combine_chunks()
    unique_windows = pa.Table.from_struct_array(unique_by_run.flatten())
    if not len(unique_windows):
        return _DUPLICATE_SPAN_SCHEMA.empty_table()
    width = unique_windows["end"][0].as_py() - unique_windows["start"][0].as_py()
    decompressor = zstandard.ZstdDecompressor()
    windows = [
        np.frombuffer(decompressor.decompress(run), f"S{width}")
        for run in runs["windows"].to_pylist()
    ]
    run_starts = np.cumsum([0, *map(len, windows[:-1])])
    positions = (
        np.repeat(run_starts, unique_by_run.value_lengths())
        + unique_windows["place"].to_numpy()
    )
    return unique_windows.filter(flag_cross_run_duplicates(windows)[positions]).select(
        _DUPLICATE_SPAN_SCHEMA.names
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, doc_spans in zip(texts.cast(pa.large_binary()), spans):
        text, removed = text.as_py(), (
            _merge_overlapping_spans(doc_spans.values) if doc_spans.is_valid else []
        )
        bounds = [0, *(offset for span in removed for offset in span), len(text)]
        results.append(
            (
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                ),
                removed,
            )
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _merge_overlapping_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    starts, ends = (np.sort(field.to_numpy()) for field in spans.flatten())
    is_span_start = np.append(True, starts[1:] > ends[:-1])
    return list(
        zip(starts[is_span_start].tolist(), ends[np.roll(is_span_start, -1)].tolist())
    )
