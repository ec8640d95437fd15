"""Vectorised word splitting and hashing for Arrow batches of texts, without a per-word Python loop."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20

# Hashing is vectorised, eight bytes at a time, for spans up to this length. Longer spans are hashed individually.
_SHORT_SPAN = 32

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)


class WordBatch(NamedTuple):
    """The words of several texts as flat arrays; the words of text ``n`` are at ``bounds[n]:bounds[n + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` size exceeds ``target_bytes`` by less than one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            run_start_mask((np.cumsum(sizes) - sizes) // target_bytes)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts``, and each text's start offset plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters and replace all ASCII whitespace with spaces."""
    return np.frombuffer(data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8)


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordBatch:
    """Split the texts on spaces and hash each word."""
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordBatch(
        hash_spans(data, starts, ends - starts),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``."""
    blocks = sliding_uint64(data)

    def update_hash(
        state: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(state ^ (blocks[positions] << excess_bits))

    hashes = update_hash(mix64(lengths.astype(np.uint64)), starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash of each n-gram of ``hashes``."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for shift in range(n):
        ngram_hashes = mix64(ngram_hashes + hashes[shift : shift + count])
    return ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset, including the end offset, as zero-padded little-endian integers."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Map each element to the index of the segment in ``bounds`` that contains it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_arrow_hash_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Convert arrays of unsigned hashes to an Arrow column matching Spark's ``array<bigint>``."""
    return pa.array([hashes.view(np.int64) for hashes in arrays], pa.list_(pa.int64()))
