"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

The search fills one bin at a time, starting with the largest remaining item, and branches over its
undominated completions in order of increasing waste. Best-fit decreasing gives the first incumbent.
To improve on an incumbent of b bins, a packing may waste at most (b - 1) * capacity - total, and a
branch is pruned as soon as it exceeds that bound.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]

# The number of completions can be very large, so they are generated and sorted in batches.
_COMPLETIONS_PER_BATCH = 256


def pack(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack positive `sizes` into the fewest bins found within a search budget of `steps`.

    The result is optimal if the search finishes early, and never worse than best-fit decreasing.
    """
    return _BranchAndBoundSearch(sizes, capacity, steps).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, (size, 0))
        residual, bin_id = (
            residuals.pop(index) if index < len(residuals) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(size)
        insort(residuals, (residual - size, bin_id))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on bin count from the total size and large items' unavoidable waste."""
    sorted_sizes = sorted(sizes)
    waste = carryover = small_index = 0
    for large_size in reversed(
        sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]
    ):
        residual = capacity - large_size
        while sorted_sizes[small_index] <= residual:
            carryover += sorted_sizes[small_index]
            small_index += 1
        waste = waste + max(residual - carryover, 0)
        carryover = max(carryover - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Equal-sized items are interchangeable, so it tracks counts."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self._capacity = capacity
        self._steps = steps
        self._total = sum(sizes)
        self._counts = Counter(sizes)
        self._sizes = sorted(self._counts)
        self._best = best_fit_decreasing(sizes, capacity)
        self._fewest = bin_count_lower_bound(sizes, capacity)

    def run(self) -> list[Bin]:
        bins: list[Bin] = []
        branches, total_waste = [self._branch(0)], 0
        while branches and len(self._best) > self._fewest and self._steps > 0:
            completion = next(branches[-1], None)
            if completion is None:
                branches.pop()
                if bins:
                    total_waste -= self._capacity - sum(bins[-1])
                    self._put_back(bins.pop())
                continue
            self._take(completion)
            bins.append(completion)
            total_waste += self._capacity - sum(completion)
            if not self._sizes:
                self._best = list(bins)
            branches.append(self._branch(total_waste))
        return self._best

    def _allowance(self, total_waste: int) -> int:
        """Return the remaining waste budget for a packing with fewer bins than the incumbent."""
        return (len(self._best) - 1) * self._capacity - self._total - total_waste

    def _branch(self, total_waste: int) -> Iterator[Bin]:
        """Yield the undominated completions for the largest remaining item.

        Exact fits are yielded immediately. The rest are batched and sorted by waste.
        """
        if not self._sizes:
            return
        largest, candidates = self._sizes[-1], []

        def flush_candidates() -> Iterator[Bin]:
            for waste, items in sorted(candidates, key=lambda candidate: candidate[0]):
                if waste <= self._allowance(total_waste) and not self._dominated(
                    items, waste
                ):
                    yield items
            candidates.clear()

        for waste, items in self._fillings(largest):
            candidates.append((waste, items))
            if not waste and not self._dominated(items, 0):
                yield candidates.pop()[1]
            elif len(candidates) == _COMPLETIONS_PER_BATCH:
                yield from flush_candidates()
            if self._steps <= 0 or self._allowance(total_waste) < 0:
                return
        yield from flush_candidates()

    def _fillings(self, largest: int) -> Iterator[tuple[int, Bin]]:
        """Yield `(waste, items)` for each maximal non-increasing sequence starting at `largest`."""
        items, used = [largest], Counter([largest])
        residual = max_size = self._capacity - largest
        extended = True
        while True:
            self._steps -= 1
            size = self._largest_left(min(residual, max_size), used)
            if size:
                items.append(size)
                used[size] += 1
                residual = residual - size
                max_size = size
                extended = True
                continue
            if extended:
                yield residual, tuple(items)
            if len(items) == 1:
                return
            size = items.pop()
            used[size] -= 1
            residual += size
            # A smaller replacement is dominated unless it leaves capacity for another item.
            max_size = min(size - 1, residual - self._sizes[0])
            extended = False

    def _dominated(self, items: Bin, waste: int) -> bool:
        """Return whether an unpacked item can replace a subset of `items` without adding waste."""
        used, subset_sums = Counter(items), {0}
        if self._largest_left(waste, used):
            return True
        for size in items[1:]:
            self._steps -= len(subset_sums)
            for subset_sum in list(subset_sums):
                min_size = subset_sum + size + (subset_sum == 0)
                if self._largest_left(subset_sum + size + waste, used) >= min_size:
                    return True
                subset_sums.add(subset_sum + size)
        return False

    def _largest_left(self, max_size: int, used: Counter[int]) -> int:
        """Return the largest size up to `max_size`, excluding packed and `used` items, or 0."""
        for index in range(bisect_right(self._sizes, max_size) - 1, -1, -1):
            size = self._sizes[index]
            if self._counts[size] > used.get(size, 0):
                return size
        return 0

    def _take(self, items: Iterable[int]) -> None:
        for size in items:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _put_back(self, items: Iterable[int]) -> None:
        for size in items:
            if not self._counts[size]:
                insort(self._sizes, size)
            self._counts[size] += 1
