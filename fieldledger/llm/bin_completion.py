"""Pack one pool of lengths into bins using bin completion, a branch-and-bound search over complete bins.

Based on Korf, "An improved algorithm for optimal bin packing", 2003. Best-fit decreasing provides the initial
incumbent, so a search that exhausts its step budget still returns a complete packing that is at least as good.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

Bin = Sequence[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack ``lengths``, each from 1 to ``capacity``, into the fewest bins found within ``max_steps`` search steps."""
    incumbent, total_length = best_fit_decreasing(lengths, capacity), sum(lengths)
    remaining = _RemainingLengths(lengths, capacity, max_steps)
    min_waste = remaining.waste_bound()

    def get_waste_budget() -> int:
        """Return the unused capacity of a packing with one bin fewer than the incumbent."""
        return (len(incumbent) - 1) * capacity - total_length

    # Search depth n selects bin n; ``cumulative_waste[n]`` is the unused capacity of the preceding bins.
    stack = [remaining.fillings(get_waste_budget())]
    bins = []
    cumulative_waste = [0]
    while stack and min_waste <= get_waste_budget() and remaining.steps > 0:
        depth = len(stack) - 1
        del bins[depth:], cumulative_waste[depth + 1 :]
        completion = next(stack[-1], None)
        if completion is None:
            stack.pop()
            continue
        bins.append(completion)
        cumulative_waste.append(cumulative_waste[-1] + capacity - sum(completion))
        if cumulative_waste[-1] + remaining.waste_bound() > get_waste_budget():
            continue
        if remaining.present:
            stack.append(remaining.fillings(get_waste_budget() - cumulative_waste[-1]))
        else:
            incumbent = list(bins)
    return incumbent


class _RemainingLengths:
    """A multiset of unpacked lengths; bit ``n`` of ``present`` is set if an item of length ``n`` remains."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps = max_steps
        self.present = 0
        self._counts = array("q", bytes(8 * (capacity + 1)))
        for length in lengths:
            self._put_back(length)
        counts = np.frombuffer(self._counts, np.int64)
        self._rooms = np.arange((capacity + 1) // 2)
        self._short, self._leaving = (
            counts[: len(self._rooms)],
            counts[::-1][: len(self._rooms)],
        )

    def waste_bound(self) -> int:
        """Return a lower bound on waste: the space left by lengths over half a bin, minus the lengths that fit it."""
        return int(((self._leaving - self._short) * self._rooms).cumsum().max())

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the longest length, fullest first.

        Each bin's lengths are removed from the multiset until the generator resumes.
        """
        longest = self.present.bit_length() - 1
        self._take(longest)
        for waste in range(min(max_waste, self.capacity - longest) + 1):
            for subset in self._subsets(self.capacity - longest - waste):
                if not self._is_dominated(subset, waste):
                    yield (longest, *subset)
        self._put_back(longest)

    def _subsets(self, target: int) -> Iterator[list[int]]:
        """Yield the subsets that sum to ``target``, trying longer lengths first.

        Each subset's lengths are removed from the multiset until the generator resumes.
        """
        subset, max_length = [], target
        while self.steps > 0:
            if not target:
                yield subset
            # A candidate must either complete the sum or leave space for the shortest remaining length.
            partial_fit_mask = (
                1 << max(target - _lowest_set_bit(self.present) + 1, 0)
            ) - 1
            if (
                candidates := self.present
                & (partial_fit_mask | 1 << target)
                & (2 << min(max_length, target)) - 1
            ):
                max_length = candidates.bit_length() - 1
                self._take(max_length)
                subset.append(max_length)
                target -= max_length
            elif subset:
                last_length = subset.pop()
                self._put_back(last_length)
                target = target + last_length
                max_length = last_length - 1
            else:
                return

    def _is_dominated(self, subset: Sequence[int], waste: int) -> bool:
        """Return whether a remaining length could be added to ``subset`` or replace one or more shorter lengths."""
        subset_sums, multi_item_sums = 1, 0
        for length in subset:
            multi_item_sums |= (subset_sums ^ 1) << length
            subset_sums |= subset_sums << length
        dominating_mask = subset_sums << 1 if waste else 0
        width = 1
        while width < waste:
            dominating_mask |= dominating_mask << min(width, waste - width)
            width *= 2
        return bool(self.present & (dominating_mask | multi_item_sums))

    def _take(self, length: int) -> None:
        self.steps -= 1
        self._counts[length] -= 1
        if not self._counts[length]:
            self.present ^= 1 << length

    def _put_back(self, length: int) -> None:
        self._counts[length] += 1
        self.present |= 1 << length


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
