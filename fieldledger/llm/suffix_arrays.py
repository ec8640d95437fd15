"""Suffix arrays, longest common prefix (LCP) arrays and sorted-run merging for a task's bounded shard."""

from collections import deque
from collections.abc import Sequence

import numpy as np

from fieldledger.llm.words import run_start_mask, sliding_uint64
from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of suffix bytes in the initial sort key. One more byte holds the length, to order shorter suffixes.
_INITIAL_SORT_DEPTH = 7

# Kasai's algorithm is vectorised across chunks of this many offsets.
_LANE = 32

# Bytes per comparison: a short initial probe, which is usually enough, and then one block at a time.
_GLANCE, _BLOCK = 8, 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the offsets of all suffixes in sorted order (Larsson and Sadakane, "Faster suffix sorting", 2007).

    Uses prefix doubling: suffixes with the same first ``depth`` bytes share a rank, given by their group's
    position in the array. Each pass sorts tied suffixes by the rank ``depth`` bytes later, doubling the depth.
    """
    suffix_array = np.arange(len(data))
    ranks = np.zeros(len(data) + 1, np.int64)
    positions = suffix_array.copy()
    suffixes = suffix_array.copy()
    depth = _INITIAL_SORT_DEPTH
    keys = sliding_uint64(data)[:-1].copy().byteswap() >> 8 << 8 | np.minimum(
        len(data) - suffix_array, depth
    ).view(np.uint64)
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        suffix_array[positions] = suffixes
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in ``suffix_array``, capped at ``limit``.

    In text order, the LCP drops by at most one from one suffix to the next, so bytes known to match are
    skipped (Kasai et al., "Linear-time longest-common-prefix computation", 2001).
    """
    size = len(data)
    blocks = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(_BLOCK, np.uint8)), _BLOCK
    )
    predecessors = np.full(size, size)
    lcp = np.zeros(size, np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    for step in range(min(_LANE, size)):
        suffixes = np.arange(step, size, _LANE)
        prev_suffixes = predecessors[suffixes]
        max_length = np.minimum(size - np.maximum(suffixes, prev_suffixes), limit)
        length = (
            np.maximum(lcp[suffixes - 1] - 1, 0) if step else np.zeros_like(suffixes)
        )
        active = np.flatnonzero(length < max_length)
        stride = _GLANCE
        while len(active):
            matched = length[active]
            mismatches = (
                blocks[suffixes[active] + matched, :stride]
                != blocks[prev_suffixes[active] + matched, :stride]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            length[active] = matched = matched + first_mismatch + stride * all_equal
            active = active[all_equal & (matched < max_length[active])]
            stride = _BLOCK
        lcp[suffixes] = np.minimum(length, max_length)
    return lcp[suffix_array]


def flag_cross_run_duplicates(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask over the concatenated ``runs`` that flags strings occurring in more than one run.

    Each run must be sorted, non-empty and free of duplicates. Runs are merged pairwise, by
    binary-searching the left run for each string of the right run.
    """
    ends = np.cumsum([len(run) for run in runs])
    is_duplicate = np.zeros(ends[-1], bool)
    queue = deque((run, np.arange(end - len(run), end)) for run, end in zip(runs, ends))
    while len(queue) > 1:
        (left, left_ids), (right, right_ids) = queue.popleft(), queue.popleft()
        positions = np.searchsorted(left, right)
        is_match = left[np.minimum(positions, len(left) - 1)] == right
        is_duplicate[left_ids[positions[is_match]]] = is_duplicate[
            right_ids[is_match]
        ] = True
        positions = positions[~is_match]
        queue.append(
            (
                np.insert(left, positions, right[~is_match]),
                np.insert(left_ids, positions, right_ids[~is_match]),
            )
        )
    return is_duplicate
