"""Executor-side helpers to build word shingle sets, compute their signatures, and compare sets within a tile.

A set is a sorted array of 64-bit shingle hashes. Thresholds are integer percentages to avoid rounding errors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fieldledger.llm.words import (
    run_start_mask,
    hash_ngrams,
    normalize_ascii,
    mix64,
    split_words,
    get_text_buffers,
)
from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of low-order signature bits that encode the band.
BAND_BITS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Build each text's shingle set. A text shorter than a shingle yields one shingle, or none if it has no words."""
        data, offsets = get_text_buffers(texts)
        words = split_words(normalize_ascii(data), offsets)
        ngram_hashes = hash_ngrams(words.hashes, self.words)
        sets = []
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= self.words:
                shingles = np.sort(ngram_hashes[start : end - self.words + 1])
                sets.append(shingles[run_start_mask(shingles)])
            else:
                sets.append(hash_ngrams(words.hashes[start:end], max(end - start, 1)))
        return sets

    def bands(self, size: int) -> range:
        """Return the size bands to search. Band ``n`` covers ``(2**(n - 1), 2**n]``; pairs use the smaller set's band."""
        min_match_size = -(-size * self.percent // 100)
        return (
            range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else range(0)
        )

    def parts(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition the hash range for ``band`` and return each partition's content signature and size."""
        partition_count = 3 * self._most_differences(1 << band) // 2 + 8
        partition_ids = np.arange(partition_count, dtype=np.uint64)
        bounds = np.append(
            np.searchsorted(shingles, partition_ids * (2**64 // partition_count)),
            len(shingles),
        )
        prefix_sums = np.cumulative_sum(shingles, include_initial=True)[bounds]
        return (
            mix64(prefix_sums[1:] - prefix_sums[:-1] + partition_ids) << BAND_BITS
            | band,
            bounds[1:] - bounds[:-1],
        )

    def signatures(
        self, shingles: np.ndarray, common_signatures: np.ndarray
    ) -> np.ndarray:
        """Select signatures by prefix filtering, so that any two matching sets share at least one.

        Sets that differ in ``d`` shingles differ in at most ``d`` partitions, so under any fixed ordering their
        first identical partition is among the first ``d + 1`` of each. Those that unrelated sets tend to share
        are ranked last: small partitions, ``common_signatures`` (which must be sorted), and empty partitions.
        """
        prefixes = [np.empty(0, np.uint64)]
        for band in self.bands(len(shingles)):
            signatures, sizes = self.parts(shingles, band)
            order = np.lexsort(
                (
                    signatures,
                    -sizes,
                    _isin_sorted(signatures, common_signatures),
                    sizes == 0,
                )
            )
            prefixes.append(
                signatures[
                    order[: self._most_differences(min(len(shingles), 1 << band)) + 1]
                ]
            )
        return np.concatenate(prefixes)

    def links(
        self, tile: pa.Table, skip_connected: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (probe root, target root, Jaccard similarity) for a tile's matching ``probe`` and ``target`` rows.

        A pair of ``stray`` rows occurs in both orders, so it is compared only when the probe has the smaller node id.
        If ``skip_connected``, skip pairs that are already connected by their ``root`` or by matches found here.
        """
        sets = [
            shingles.values.to_numpy().view(np.uint64) for shingles in tile["shingles"]
        ]
        nodes, roots, is_stray = (
            tile[name].to_numpy() for name in ("node", "root", "stray")
        )
        components = roots.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        targets = np.flatnonzero(tile["target"])
        bitmaps = np.array(
            [
                _build_parity_bitmap(shingles, max(64, 2 << tile["band"][0].as_py()))
                for shingles in sets
            ]
        )
        for probe in np.flatnonzero(tile["probe"]):
            candidates = targets[
                (components[targets] != components[probe])
                & ((nodes[targets] > nodes[probe]) | ~is_stray[targets])
            ]
            # Bitmap filter: each differing bit implies a shingle in only one of the sets, which bounds the overlap.
            total_size = sizes[candidates] + sizes[probe]
            hamming_distances = np.bitwise_count(
                bitmaps[candidates] ^ bitmaps[probe]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = np.minimum(
                (total_size - hamming_distances) // 2,
                np.minimum(sizes[candidates], sizes[probe]),
            )
            candidates = candidates[self._suffices(max_overlap, total_size)]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                overlap = np.count_nonzero(_isin_sorted(sets[probe], sets[candidate]))
                total_size = sizes[probe] + sizes[candidate]
                if self._suffices(overlap, total_size):
                    yield roots[probe], roots[candidate], overlap / (
                        total_size - overlap
                    )
                    if skip_connected:
                        components[components == components[candidate]] = components[
                            probe
                        ]
                        candidates = candidates[
                            components[candidates] != components[probe]
                        ]

    def _most_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _suffices(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (total_size - overlap)


def _build_parity_bitmap(shingles: np.ndarray, bit_count: int) -> np.ndarray:
    """Build a bitmap in which each shingle toggles the bit indexed by its hash."""
    toggle_counts = np.bincount(
        (shingles & bit_count - 1).view(np.int64), minlength=bit_count
    )
    return np.packbits((toggle_counts & 1).astype(bool)).view(np.uint64)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
