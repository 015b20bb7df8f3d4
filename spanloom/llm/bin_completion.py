"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The branch-and-bound search fills one bin at a time. It takes the largest remaining item and
branches on the undominated completions of its bin. Best-fit decreasing provides the initial
incumbent, and a branch is pruned once its waste rules out a packing with fewer bins. Items are
represented only by their lengths, so equal items cause no branching.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from random import Random

Bin = tuple[int, ...]

# Completions with waste are sorted in batches of this size, since there can be very many.
_COMPLETIONS_PER_SORT = 200


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(residuals, length)
        if idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        target_bin.append(length)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(target_bin)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item length plus unavoidable waste."""
    counts = Counter(lengths)
    waste = carry = 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(waste + sum(length * n for length, n in counts.items())) // capacity)


class SearchState:
    """Tracks the unpacked items and the remaining step budget of the search."""

    def __init__(self, lengths: Iterable[int], steps: float):
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)
        self.steps = steps
        self._random = Random(0)

    def take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def put_back(self, items: Bin) -> None:
        for length in items:
            if not self.counts[length]:
                insort(self.lengths, length)
            self.counts[length] += 1

    def fillings(self, residual: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions for the ``residual`` capacity, roughly fullest first."""
        candidates = []
        for n_seen, (waste, items) in enumerate(
            self._maximal_sets((), residual, residual), 1
        ):
            if waste <= max_waste:
                candidates.append((waste, len(items), items))
            if not waste or n_seen % _COMPLETIONS_PER_SORT == 0:
                yield from self._undominated(candidates)
                candidates = []
        yield from self._undominated(candidates)

    def _maximal_sets(
        self, selected: Bin, residual: int, max_length: int
    ) -> Iterator[tuple[int, Bin]]:
        """Yield the waste and items of each maximal extension by items of up to ``max_length``."""
        self.steps -= 1
        if self.counts.get(residual, 0) > selected.count(residual):
            # An item that fills the bin exactly dominates every other extension.
            yield 0, (*selected, residual)
            return
        n_fitting = bisect_right(self.lengths, min(residual, max_length))
        if not n_fitting:
            yield residual, selected
            return
        # A completion is likely to fit if its longest item takes at least an even share of the
        # residual capacity. Start at a random such item to keep lengths varied for the last bins.
        n_shares = max(2, -(-residual // self.lengths[n_fitting - 1]))
        even_share_idx = bisect_left(
            self.lengths, residual / n_shares, hi=n_fitting - 1
        )
        start_idx = self._random.randrange(even_share_idx, n_fitting)
        for idx in chain(range(start_idx, n_fitting), reversed(range(start_idx))):
            length = self.lengths[idx]
            for n in range(min(self.counts[length], residual // length), 0, -1):
                if self.steps <= 0:
                    return
                yield from self._maximal_sets(
                    selected + (length,) * n, residual - n * length, length - 1
                )

    def _undominated(self, candidates: list[tuple[int, int, Bin]]) -> Iterator[Bin]:
        for waste, _, items in sorted(candidates):
            if not self._is_dominated(items, waste):
                yield items

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check whether an excluded item could be added, or replace a shorter item or several."""
        item_lengths, subset_sums = set(), set()
        for length in items:
            subset_sums |= {total + length for total in item_lengths | subset_sums}
            item_lengths.add(length)
        self.steps -= len(subset_sums)
        dominating_ranges = [(total + 1, total + waste) for total in (0, *item_lengths)]
        dominating_ranges += [(total, total + waste) for total in subset_sums]
        lengths = self.lengths
        return any(
            self.counts[lengths[idx]] > items.count(lengths[idx])
            for low, high in dominating_ranges
            for idx in range(bisect_left(lengths, low), bisect_right(lengths, high))
        )


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: float) -> list[Bin]:
    """Pack all items. The result is optimal unless the search exhausts ``max_steps``.

    In that case, return the best packing found, which is never worse than best-fit decreasing.
    """
    best = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total_length = sum(lengths)
    state = SearchState(lengths, max_steps)
    # A branch holds a bin's largest item and untried completions; ``bins`` is the partial packing.
    branches, bins, waste, deepest = [], [], 0, 0
    while len(best) > lower_bound:
        waste_budget = (len(best) - 1) * capacity - total_length - waste
        if len(branches) == len(bins) and state.lengths:
            largest = state.lengths[-1]
            state.take((largest,))
            branches.append((largest, state.fillings(capacity - largest, waste_budget)))
        if len(branches) > len(bins):
            largest, untried = branches[-1]
            min_fill = capacity - largest - waste_budget
            feasible = (items for items in untried if sum(items) >= min_fill)
            completion = (
                next(feasible, None) if waste_budget >= 0 and state.steps > 0 else None
            )
            if completion is not None:
                state.take(completion)
                bins.append((largest, *completion))
                waste += capacity - sum(bins[-1])
                continue
            state.put_back((branches.pop()[0],))
        if len(bins) > deepest or not state.lengths:
            # When a branch reaches a new maximum depth, finish it with best-fit decreasing.
            deepest = len(bins)
            state.steps -= state.counts.total()
            best = min(
                best,
                bins + best_fit_decreasing(state.counts.elements(), capacity),
                key=len,
            )
        if not bins:
            break
        waste -= capacity - sum(bins[-1])
        state.put_back(bins.pop()[1:])
    return best
