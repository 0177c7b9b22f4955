"""Bin completion: branch and bound over the fillings of one bin at a time (Korf, 2002 and 2003).

Items of equal size are interchangeable, so this module operates on sizes only.
"""

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np

Bin = Sequence[int]

# Number of fillings to enumerate before trying them in order of increasing waste.
_FILLING_BATCH_SIZE = 128


def pack_best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index == len(open_bins):
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_index = open_bins.pop(best_fit_index)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def _dilate_bits(bits: int, width: int) -> int:
    """Set the `width` bits above each set bit."""
    covered = 0
    while covered < width:
        step = min(covered + 1, width - covered)
        bits |= bits << step
        covered += step
    return bits


class RemainingItems:
    """Multiset of the item sizes that are not yet packed."""

    def __init__(self, sizes: Iterable[int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = array("q", [0]) * (capacity + 1)
        self.present = 0
        self.enumerated = 0
        self.put(sizes)

    def put(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size

    def take(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def sizes(self) -> list[int]:
        return np.repeat(np.arange(self.capacity + 1), self.counts).tolist()

    def largest(self, limit: int) -> int:
        """Return the largest remaining size up to `limit`, or 0 if there is none."""
        return ((self.present & ((2 << limit) - 1)) >> 1).bit_length()

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count: total size plus the space large items leave and small ones cannot fill."""
        counts = np.frombuffer(self.counts, np.int64)
        sizes = np.arange(self.capacity + 1)
        half_capacity = (self.capacity + 1) // 2
        waste = np.cumsum(
            (counts[::-1][:half_capacity] - counts[:half_capacity])
            * sizes[:half_capacity]
        ).max()
        return -(-int(counts @ sizes + waste) // self.capacity)

    def dominated(self, filling: Bin, waste: int) -> bool:
        """Return whether a remaining item could extend the filling, or replace part of it, without increasing waste."""
        single_item_sums, multi_item_sums = 0, 0
        for size in filling:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        larger_sizes = (
            _dilate_bits((single_item_sums | 1) << 1, waste - 1) if waste else 0
        )
        return bool(
            self.present & (larger_sizes | _dilate_bits(multi_item_sums, waste))
        )

    def _subsets(self, free_space: int) -> Iterator[tuple[int, Bin]]:
        """Yield `(waste, sizes)` for each subset that fits in `free_space`, starting with the largest items."""
        subset: list[int] = []
        limit = free_space
        while True:
            while size := self.largest(min(limit, free_space)):
                copies = min(self.counts[size], free_space // size)
                subset += [size] * copies
                free_space = free_space - size * copies
                limit = size - 1
            self.enumerated += 1
            yield free_space, tuple(subset)
            if not subset:
                return
            size = subset.pop()
            free_space, limit = free_space + size, size - 1

    def _fillings(self, free_space: int) -> Iterator[tuple[int, Bin]]:
        """Reorder `_subsets` per batch: exact fits as they are found, then the rest by increasing waste."""
        subsets = self._subsets(free_space)
        while True:
            inexact_fits, num_seen = [], 0
            for num_seen, (waste, filling) in enumerate(
                islice(subsets, _FILLING_BATCH_SIZE), 1
            ):
                if waste:
                    inexact_fits.append((waste, filling))
                else:
                    yield waste, filling
            yield from sorted(
                inexact_fits, key=lambda candidate: (candidate[0], len(candidate[1]))
            )
            if num_seen < _FILLING_BATCH_SIZE:
                return

    def completions(self, effort: float) -> Iterator[Bin]:
        """Yield each undominated bin containing the largest item. Its items stay removed until the generator resumes."""
        largest_size = self.largest(self.capacity)
        self.take([largest_size])
        for waste, filling in self._fillings(self.capacity - largest_size):
            self.take(filling)
            if self.enumerated > effort or not self.dominated(filling, waste):
                yield (largest_size, *filling)
            self.put(filling)
        self.put([largest_size])


def pack_bin_completion(
    sizes: Sequence[int], capacity: int, effort: float
) -> list[Bin]:
    """Pack sizes from 1 to `capacity` into the fewest bins found within a search budget of `effort` fillings.

    Best fit decreasing provides the initial incumbent, so the result is never worse. A branch is pruned
    when its waste rules out an improvement. The result is optimal unless the budget is exhausted, in
    which case best fit decreasing completes the current branch.
    """
    best = pack_best_fit_decreasing(sizes, capacity)
    remaining = RemainingItems(sizes, capacity)
    lower_bound = remaining.fewest_bins()
    path: list[Bin] = []
    branches = [remaining.completions(effort)]
    while branches and len(best) > lower_bound:
        del path[len(branches) - 1 :]
        completion = next(branches[-1], None)
        if completion is None:
            branches.pop()
            continue
        path.append(completion)
        if remaining.enumerated > effort:
            return min(
                best,
                path + pack_best_fit_decreasing(remaining.sizes(), capacity),
                key=len,
            )
        if len(path) + remaining.fewest_bins() >= len(best):
            continue
        if remaining.present:
            branches.append(remaining.completions(effort))
        else:
            best = path.copy()
    return best
