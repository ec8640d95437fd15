"""Detect exact and edited benchmark items in training documents using seed matching and local alignment.

Word comparison ignores case and punctuation. Each item's seeds are all of its contiguous word n-grams plus
skip-grams that omit one word, so a seed can span a substitution, insertion or deletion. When a document
passage contains two seeds of the same item, the passage and item are aligned word by word with the
Smith-Waterman algorithm, which tolerates such edits. A copy that preserves no two consecutive words has no seed.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.llm.documents import (
    select_keyed_texts,
    unwrap_rows,
    text_or_empty,
    join_annotations,
    join_sparse_annotations,
    join_texts,
)
from fieldledger.llm.memory import use_small_batches
from fieldledger.llm.words import (
    WordBatch,
    to_arrow_hash_lists,
    hash_ngrams,
    mix64,
    bounds_to_segment_ids,
    split_words,
    get_text_buffers,
    slice_text_batches,
)
from fieldledger.operators.joins import spread_join, spread_many_to_many
from fieldledger.operators.sieves import single_bit_mask
from fieldledger.session import register_pickle_by_value
from fieldledger.workspace import Scratch, materialize

register_pickle_by_value(__name__)

# Alignment scores for a matching word and for a substitution, insertion or deletion.
MATCH, EDIT = 2, -1

# Log2 size limits for the bitmap filter sent to every task, which allots 2**5 bits per benchmark n-gram.
_BITMAP_FILTER_BITS = 23, 28

# An alignment's start position is packed into the low bits of its score.
_START_BITS = 32


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    A seed has ``seed_words`` words, either contiguous or with one word skipped before the last. Every such
    n-gram of an item is a seed, regardless of its corpus frequency or how many items share it.

    A match must reach ``min_similarity`` times the item's self-alignment score, or the score of ``ample_words``
    matching words. It must also reach the score of ``least_words`` matching words, unless the whole item matches.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    ample_words: int = 13
    least_words: int = 7


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and the closest match's ``item_id`` and ``similarity`` (null and 0 if none).

    Ties are broken by the smallest item id. Existing columns with these names are overwritten.
    """
    df = join_annotations(docs_df, _find_closest_matches(docs_df, benchmark_df, config))
    similarity = F.coalesce("similarity", F.lit(0.0))
    return unwrap_rows(
        df,
        contaminated=F.isnotnull("similarity"),
        item_id=F.col("item_id"),
        similarity=similarity,
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that match no benchmark item, unchanged."""
    return unwrap_rows(
        join_sparse_annotations(
            docs_df, _find_closest_matches(docs_df, benchmark_df, config)
        ).filter(F.isnull("similarity"))
    )


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match of each benchmark item (``item_id``, ``text``) in each document that contains one.

    Each row has the document's ``key`` and ``doc_id``, the ``item_id``, a ``similarity`` of at most 1, and the
    match's ``start`` and ``end`` as UTF-8 byte offsets. Ties go to the earliest match. Duplicate rows produce one
    result, and items with the same words are deduplicated under their smallest id. Text that is null or shorter
    than a seed produces no matches, and neither does an empty benchmark.
    """
    folding = _build_case_folding_table()
    texts_df = select_keyed_texts(docs_df)
    with use_small_batches(docs_df.sparkSession), Scratch() as scratch:
        items_df = scratch.copy(
            _deduplicate_items(benchmark_df, folding, config.seed_words)
        )
        seeds_df = scratch.copy(_build_seeds(items_df))
        scan_batches = partial(
            _find_hits, folding, config.seed_words, _build_bitmap_filter(seeds_df)
        )
        schema = (
            StructType([texts_df.schema["key"]])
            .add("gram", "long")
            .add("offset", "long")
        )
        hits_df = scratch.copy(texts_df.mapInArrow(scan_batches, schema))
        candidates_df = scratch.copy(_find_candidate_passages(hits_df, seeds_df))
        candidates_df = scratch.copy(
            spread_join(
                candidates_df, items_df.select("item", "item_id", "words"), "item"
            )
        )

        def align_passages(
            passages: pa.Array, item_words: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            return _align_batch(folding, passages, item_words, min_scores)

        passage = F.substring(
            F.col("text").cast("binary"), F.col("offset") + 1, F.col("length")
        )
        align_udf = F.arrow_udf(
            align_passages, "struct<score: long, start: long, end: long>"
        ).asNondeterministic()
        alignment = align_udf("text", "words", _min_alignment_score(config))
        aligned_df = (
            join_texts(candidates_df, texts_df)
            .withColumn("text", passage)
            .withColumn("best", alignment)
        )
        return materialize(_select_best_matches(aligned_df, config))


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score of two sequences and the alignment's start and end in ``passage``.

    Each row of the scoring matrix is vectorized: with a linear gap penalty, gaps along a row are a running maximum.
    """
    scale = 1 << _START_BITS
    start_positions = np.arange(len(passage) + 1)
    gap_penalties = start_positions * (EDIT * scale)
    row, best = start_positions, (0, 0, 0)
    for word in item:
        cells = np.maximum(row + EDIT * scale, start_positions)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH * scale, EDIT * scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int((row >> _START_BITS).argmax())
        score, start = divmod(int(row[end]), scale)
        if score > best[0]:
            best = score, start, end
    return best


def align_with_threshold(
    item: np.ndarray, passage: np.ndarray, min_score: float, memo: dict
) -> tuple[int, int, int]:
    """Return the ``local_alignment`` result if it scores at least ``min_score``, otherwise zeros.

    Only candidate spans are aligned, and results are cached in ``memo``. A span shared by many items is
    therefore aligned once, and a template phrase too short to reach the threshold is never aligned.
    """
    item = item[_find_candidate_span(item, passage, min_score)]
    if not len(item):
        return 0, 0, 0
    span = _find_candidate_span(passage, item, min_score)
    passage = passage[span]
    if not len(passage):
        return 0, 0, 0
    cache_key = item.tobytes(), passage.tobytes()
    if cache_key not in memo:
        memo[cache_key] = local_alignment(item, passage)
    score, start, end = memo[cache_key]
    return (
        (score, span.start + start, span.start + end)
        if score >= min_score
        else (0, 0, 0)
    )


def _find_candidate_span(
    words: np.ndarray, other_words: np.ndarray, min_score: float
) -> slice:
    """Return the slice of ``words`` covering every optimal alignment with ``other_words`` that reaches ``min_score``.

    Treating every word that occurs anywhere in ``other_words`` as a match gives an upper bound on the score of
    any part of an alignment. An optimal alignment never has a prefix or suffix with a negative score.
    """
    other_words = np.sort(other_words)
    is_shared = other_words.searchsorted(words) < other_words.searchsorted(
        words, "right"
    )
    cum_scores = np.zeros(len(words) + 1, np.int64)
    np.where(is_shared, MATCH, EDIT).cumsum(out=cum_scores[1:])
    ends = np.flatnonzero(cum_scores - np.minimum.accumulate(cum_scores) >= min_score)
    if not len(ends):
        return slice(0, 0)
    starts = np.flatnonzero(
        np.maximum.accumulate(cum_scores[::-1])[::-1] - cum_scores >= min_score
    )
    return slice(
        int(cum_scores[: ends[0] + 1].argmin()),
        len(words) - int(cum_scores[starts[-1] :][::-1].argmax()),
    )


def _find_closest_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    closest_item_id = F.min_by(
        "item_id", F.struct(-F.col("similarity"), F.isnull("item_id"), "item_id")
    )
    matches_by_key = find_benchmark_matches(docs_df, benchmark_df, config).groupBy(
        "key"
    )
    return materialize(
        matches_by_key.agg(
            closest_item_id.alias("item_id"), F.max("similarity").alias("similarity")
        )
    )


def _deduplicate_items(
    benchmark_df: DataFrame, folding: np.ndarray, seed_words: int
) -> DataFrame:
    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, offsets = _tokenize_case_folded(folding, batch["text"])
            item_hashes = np.split(words.hashes, words.bounds[1:-1])
            ngrams = [
                np.concatenate([*_hash_ngrams_by_span(hashes, seed_words).values()])
                for hashes in item_hashes
            ]
            arrays = [
                batch["item_id"],
                np.diff(offsets),
                to_arrow_hash_lists(item_hashes),
                to_arrow_hash_lists(ngrams),
            ]
            yield pa.record_batch(arrays, ["item_id", "bytes", "words", "grams"])

    benchmark_df = benchmark_df.select("item_id", text_or_empty().alias("text"))
    schema = f"item_id {benchmark_df.dtypes[0][1]}, bytes long, words array<long>, grams array<long>"
    items = benchmark_df.mapInArrow(tokenize_items, schema).groupBy("words", "grams")
    items = items.agg(F.min("item_id").alias("item_id"), F.max("bytes").alias("bytes"))
    return items.withColumn("item", F.monotonically_increasing_id())


def _hash_ngrams_by_span(words: np.ndarray, seed_words: int) -> dict[int, np.ndarray]:
    """Return the contiguous n-gram and skip-gram hashes at each position, keyed by the number of words spanned.

    The same words hash identically in both forms, so an n-gram matches a skip-gram across an insertion or deletion.
    """
    ngrams = {seed_words: hash_ngrams(words, seed_words)}
    if seed_words > 1:
        last_words = words[seed_words:]
        ngrams[seed_words + 1] = mix64(
            hash_ngrams(words, seed_words - 1)[: len(last_words)] + last_words
        )
    return ngrams


def _build_bitmap_filter(ngrams_df: DataFrame) -> np.ndarray:
    """Build a size-bounded bitmap with a bit set for every ``gram``. A later join discards false positives."""
    min_log2_bits, max_log2_bits = _BITMAP_FILTER_BITS
    bitmap = np.zeros(
        1
        << min(max(ngrams_df.count().bit_length() + 5, min_log2_bits), max_log2_bits)
        - 6,
        np.int64,
    )
    cell_index = F.shiftright("gram", 6).bitwiseAND(len(bitmap) - 1)
    bit_mask = single_bit_mask(F.col("gram"))
    cells = (
        ngrams_df.groupBy(cell_index.alias("cell"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _find_hits(
    folding: np.ndarray,
    seed_words: int,
    sieve: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the text n-grams that pass the bitmap filter ``sieve``, with their byte offsets."""
    for batch in slice_text_batches(batches):
        words, offsets = _tokenize_case_folded(folding, batch["text"])
        word_to_row = bounds_to_segment_ids(words.bounds)
        for span, ngrams in _hash_ngrams_by_span(words.hashes, seed_words).items():
            ngrams = ngrams.view(np.int64)
            positions = np.flatnonzero(
                sieve[ngrams >> 6 & len(sieve) - 1] >> (ngrams & 63) & 1
            )
            positions = positions[
                positions + span <= words.bounds[word_to_row[positions] + 1]
            ]
            row_indices = word_to_row[positions]
            arrays = [
                batch["key"].take(row_indices),
                ngrams[positions],
                words.starts[positions] - offsets[row_indices],
            ]
            yield pa.record_batch(arrays, ["key", "gram", "offset"])


def _build_seeds(items_df: DataFrame) -> DataFrame:
    """Return each item's distinct n-grams; ``needs`` is the hit count required when no other n-gram matches.

    An item's only n-gram requires one hit. An n-gram that the item repeats, as in a run of one word, requires two.
    """
    ngrams_df = items_df.select(
        "item",
        "bytes",
        F.size("grams").alias("total"),
        F.explode("grams").alias("gram"),
    )
    min_hits = F.when(F.col("total") == 1, 1).when(F.col("count") > 1, 2)
    return (
        ngrams_df.groupBy(*ngrams_df.columns)
        .count()
        .select("gram", "item", "bytes", min_hits.alias("needs"))
    )


def _find_candidate_passages(hits_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Return the passages with enough seed hits to be aligned.

    Passages overlap by half, so a match of up to twice the item's length is fully contained in one of them.
    """
    stride = 2 * F.col("bytes")
    offset = F.col("offset") - F.col("offset") % stride
    offsets = F.array_distinct(F.array(F.greatest(offset - stride, F.lit(0)), offset))
    seed_hits_df = spread_many_to_many(hits_df, seeds_df, "gram").withColumn(
        "offset", F.explode(offsets)
    )
    is_candidate = (F.min("gram") != F.max("gram")) | (F.count("*") >= F.min("needs"))
    df = (
        seed_hits_df.groupBy("key", "item", "offset", "bytes")
        .agg(is_candidate.alias("seeded"))
        .filter("seeded")
    )
    return df.select(
        "key",
        "item",
        F.col("offset").cast("int"),
        (2 * stride).cast("int").alias("length"),
    )


def _align_batch(
    folding: np.ndarray, passages: pa.Array, item_words: pa.Array, min_scores: pa.Array
) -> pa.Array:
    alignments = []
    for batch in slice_text_batches(
        [pa.record_batch({"text": passages, "item": item_words, "least": min_scores})]
    ):
        words, offsets = _tokenize_case_folded(folding, batch["text"])
        thresholds, memo = batch["least"].to_pylist(), {}
        for item, min_score, offset, lo, hi in zip(
            batch["item"], thresholds, offsets, words.bounds, words.bounds[1:]
        ):
            hashes = item.values.to_numpy().view(np.uint64)
            score, start, end = align_with_threshold(
                hashes, words.hashes[lo:hi], min_score, memo
            )
            span = (
                (words.starts[lo + start] - offset, words.ends[lo + end - 1] - offset)
                if score
                else (0, 0)
            )
            alignments.append((score, *span))
    return pa.array(
        alignments,
        pa.struct([(name, pa.int64()) for name in ("score", "start", "end")]),
    )


def _min_alignment_score(config: MatchConfig) -> Column:
    word_count = F.size("words")
    required_words = F.greatest(
        word_count * config.min_similarity, F.lit(config.least_words)
    )
    return MATCH * F.least(required_words, F.lit(config.ample_words), word_count)


def _select_best_matches(aligned_df: DataFrame, config: MatchConfig) -> DataFrame:
    word_count = F.size("words")
    score_in_words = F.col("best.score") / MATCH
    matches_df = aligned_df.filter(F.col("best.score") >= _min_alignment_score(config))
    span = [
        (F.col("offset") + F.col("best")[bound]).alias(bound)
        for bound in ("start", "end")
    ]
    best = F.min(
        F.struct(
            (-score_in_words).alias("order"),
            (score_in_words / word_count).alias("similarity"),
            *span,
        )
    )
    matches_df = matches_df.groupBy("key", "item", "item_id").agg(best.alias("best"))
    return matches_df.select(
        "key", "key.doc_id", "item_id", "best.similarity", "best.start", "best.end"
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to lowercase UTF-8 bytes or spaces, preserving byte length."""

    def fold_character(character: str) -> bytes:
        encoded = character.encode(errors="surrogatepass")
        if unicodedata.category(character)[0] not in "LMN":
            return b" " * len(encoded)
        lower = character.lower().encode()
        return lower if len(lower) == len(encoded) else encoded

    return np.frombuffer(
        b"".join(fold_character(chr(cp)).ljust(3) for cp in range(1 << 16)), np.uint8
    ).reshape(-1, 3)


def _tokenize_case_folded(
    folding: np.ndarray, texts: pa.Array
) -> tuple[WordBatch, np.ndarray]:
    """Return the case-folded words of ``texts`` and each text's offset. Truncated UTF-8 sequences are unchanged."""
    data, offsets = get_text_buffers(texts)
    folded = np.frombuffer(
        bytearray(data).translate(bytes([*folding[:128, 0], *range(128, 256)])),
        np.uint8,
    )
    lead_idx = np.flatnonzero(data >= 0xC0)
    bytes_remaining = offsets[np.searchsorted(offsets, lead_idx, "right")] - lead_idx
    for length, min_lead, max_lead in ((2, 0xC0, 0xDF), (3, 0xE0, 0xEF)):
        positions = lead_idx[
            (data[lead_idx] >= min_lead)
            & (data[lead_idx] <= max_lead)
            & (bytes_remaining >= length)
        ]
        code_points = data[positions].astype(np.int64) - min_lead
        for byte_idx in range(1, length):
            code_points = code_points << 6 | data[positions + byte_idx] & 0x3F
        for byte_idx in range(length):
            folded[positions + byte_idx] = folding[code_points, byte_idx]
    return split_words(folded, offsets), offsets
