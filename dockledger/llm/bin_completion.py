"""Bin completion (Korf, 2002; Fukunaga and Korf, 2007) on a histogram of lengths.

The search fills one bin at a time, starting with the largest remaining item. It branches on undominated bin
patterns, and prunes a branch once its waste rules out beating the incumbent. Incumbents come from
completing partial packings with best-fit decreasing.

Items of equal length are interchangeable, so a branch repeats its pattern as often as the remaining items allow
before it tries using it once. The running time thus depends on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter

# A pattern lists the item lengths in one bin, longest first. A packing pairs each pattern with its bin count.
BinPattern = tuple[int, ...]
Packing = list[tuple[BinPattern, int]]

MAX_SEARCH_STEPS = 400_000

# Divide the step budget so that no single bin or incumbent exhausts it.
_MIN_BINS_SEARCHED = 200
_BRANCHES_PER_INCUMBENT = 100


def count_bins(packing: Packing) -> int:
    return sum(n_bins for _, n_bins in packing)


def compute_bin_lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count, allowing for space beside large items that smaller ones cannot fill."""
    waste = surplus = 0
    for residual in range((capacity + 1) // 2):
        surplus += residual * (
            histogram.get(residual, 0) - histogram.get(capacity - residual, 0)
        )
        waste = waste + max(-surplus, 0)
        surplus = max(surplus, 0)
    return -(
        -(sum(length * count for length, count in histogram.items()) + waste)
        // capacity
    )


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> Packing:
    """Place each item, longest first, in the fullest bin it fits. Identical bins are updated as a group."""
    get_residual = itemgetter(0)
    groups: list[tuple[int, BinPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(groups, length, key=get_residual)
            residual, pattern, n_bins = (
                groups.pop(best_idx)
                if best_idx < len(groups)
                else (capacity, (), remaining)
            )
            per_bin = min(residual // length, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            remaining -= n_filled * per_bin
            insort(
                groups,
                (residual - per_bin * length, pattern + (length,) * per_bin, n_filled),
                key=get_residual,
            )
            if pattern and n_filled < n_bins:
                insort(groups, (residual, pattern, n_bins - n_filled), key=get_residual)
    return [(pattern, n_bins) for _, pattern, n_bins in groups]


def complete_bins(
    histogram: Mapping[int, int], capacity: int, max_steps: int = MAX_SEARCH_STEPS
) -> Packing:
    """Pack all items. The result is never worse than best-fit, and is optimal if `max_steps` is large enough."""
    return _BinCompletionSearch(histogram, capacity, max_steps).run()


class _BinCompletionSearch:
    """Depth-first branch-and-bound search. Sets of lengths are stored as integer bitsets."""

    def __init__(self, histogram: Mapping[int, int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps = max_steps
        self.steps_per_bin = max_steps // _MIN_BINS_SEARCHED
        self.stock = Counter(histogram)
        self.in_stock = sum(1 << length for length, count in histogram.items() if count)
        self.volume = sum(length * count for length, count in histogram.items())
        self.bins = 0
        self.incumbent = best_fit_decreasing(histogram, capacity)
        self.incumbent_bins = count_bins(self.incumbent)

    def run(self) -> Packing:
        lower_bound = compute_bin_lower_bound(self.stock, self.capacity)
        path: Packing = []
        stack, n_explored = [self._branches()], 0
        while stack and self.steps > 0 and self.incumbent_bins > lower_bound:
            if len(path) == len(stack):
                pattern, n_bins = path.pop()
                self._fill(pattern, -n_bins)
            branch = next(stack[-1], None)
            if branch is None:
                stack.pop()
                continue
            path.append(branch)
            self._fill(*branch)
            n_explored += 1
            if not self.volume or n_explored % _BRANCHES_PER_INCUMBENT == 0:
                self._offer(path + best_fit_decreasing(+self.stock, self.capacity))
                if (
                    self.bins + compute_bin_lower_bound(self.stock, self.capacity)
                    >= self.incumbent_bins
                ):
                    continue
            stack.append(self._branches())
        self._offer(path + best_fit_decreasing(+self.stock, self.capacity))
        return self.incumbent

    def _offer(self, packing: Packing) -> None:
        if count_bins(packing) < self.incumbent_bins:
            self.incumbent, self.incumbent_bins = packing, count_bins(packing)

    def _fill(self, pattern: BinPattern, n_bins: int) -> None:
        """Fill `n_bins` bins with `pattern` from the remaining items; a negative count undoes the fill."""
        for length in pattern:
            self.stock[length] -= n_bins
            self.in_stock = (
                self.in_stock & ~(1 << length) | (self.stock[length] > 0) << length
            )
        self.volume -= sum(pattern) * n_bins
        self.bins += n_bins

    def _spare_room(self) -> int:
        """Return the remaining waste budget for a packing with one bin fewer than the incumbent."""
        return (self.incumbent_bins - 1 - self.bins) * self.capacity - self.volume

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        for waste, pattern in self._undominated_fillings():
            max_bins = min(
                self.stock[length] // count
                for length, count in Counter(pattern).items()
            )
            for n_bins in sorted({max_bins, 1}, reverse=True):
                if waste * n_bins <= self._spare_room():
                    yield pattern, n_bins

    def _undominated_fillings(self) -> Iterator[tuple[int, BinPattern]]:
        """Yield (waste, pattern) for undominated patterns containing the largest item, least waste first."""
        largest = self._longest(self.capacity)
        stack = [((largest,), self.capacity - largest, largest)]
        inexact_fits = []
        for _ in range(self.steps_per_bin):
            if not stack or self._spare_room() < 0:
                break
            self.steps -= 1
            pattern, residual, max_length = stack.pop()
            length = self._longest(min(residual, max_length))
            if length and pattern.count(length) == self.stock[length]:
                length = self._longest(length - 1)
            if length:
                stack += [
                    (pattern, residual, length - 1),
                    (pattern + (length,), residual - length, length),
                ]
            elif residual <= self._spare_room() and not self._is_dominated(
                pattern, residual
            ):
                if residual:
                    inexact_fits.append((residual, pattern))
                    continue
                yield 0, pattern
                if len(pattern) <= 2:
                    # A single item that completes the bin exactly dominates every other choice.
                    return
        yield from sorted(inexact_fits, key=itemgetter(0))

    def _is_dominated(self, pattern: BinPattern, residual: int) -> bool:
        """Check if an excluded item could be added, or replace a shorter item or several of no greater total length."""
        excluded = self.in_stock
        for length, count in Counter(pattern).items():
            excluded ^= (count == self.stock[length]) << length
        single_lengths = subset_sums = 0
        for length in pattern[1:]:
            subset_sums |= (subset_sums | single_lengths) << length
            single_lengths |= 1 << length
        if not residual:
            return bool(excluded & subset_sums)
        longer_fits = (subset_sums | single_lengths | 1) << 1
        total_shift = 1
        while total_shift < residual:
            shift = min(total_shift, residual - total_shift)
            longer_fits = longer_fits | longer_fits << shift
            total_shift = total_shift + shift
        return bool(excluded & (subset_sums | longer_fits))

    def _longest(self, max_length: int) -> int:
        """Return the largest remaining item length up to `max_length`, or 0 if there is none."""
        return (self.in_stock & ((2 << max_length) - 1) | 1).bit_length() - 1
