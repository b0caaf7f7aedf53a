"""Bin packing for one pool of items: best-fit decreasing, then swaps between underfull bins."""

from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import combinations

import numpy as np

Bin = list[int]
SwapCandidate = tuple[int, ...]

# Stop early after this many consecutive passes that made swaps but emptied no bin.
_PATIENCE = 4


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    # Bit r is set if some bin has exactly r tokens of free space.
    free_space_mask = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if feasible_mask := free_space_mask >> length:
            free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def refine_bins(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap items between underfull bins by local search, and return the non-empty bins.

    Each step moves an item, or swaps one or two for one or two, and must increase the sum of
    squared fills. This makes fuller bins fuller and gradually empties the others.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(lengths) // capacity)
    stalled_passes = 0
    while (
        len(bins) > min_bins
        and stalled_passes < _PATIENCE
        and _run_swap_pass(bins, lengths, capacity)
    ):
        stalled_passes = stalled_passes + 1 if all(bins) else 0
        bins = list(filter(None, bins))
    return bins


def _run_swap_pass(bins: list[Bin], lengths: Sequence[int], capacity: int) -> bool:
    """Apply improving swaps to each underfull bin, fullest first. Return whether any were made."""
    swap_index = _SwapIndex(bins, lengths, capacity)
    changed = False
    for target in sorted(
        swap_index.underfull, key=swap_index.fills.__getitem__, reverse=True
    ):
        swap_index.withdraw(target)
        while bins[target] and swap_index.top_up(target):
            changed = True
    return changed


class _SwapIndex:
    """An index from total length to the underfull bins with one or two items that sum to it.

    The emptiest source bin always gives the largest gain, so bins are kept in min-heaps by fill.
    """

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self._bins = bins
        self._lengths = lengths
        self._capacity = capacity
        self.fills = [sum(map(lengths.__getitem__, items)) for items in bins]
        self.underfull = [
            bin_id for bin_id, fill in enumerate(self.fills) if fill < capacity
        ]
        self._offers: dict[int, dict[int, SwapCandidate]] = {}
        self._donors: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._lowest_fill = np.full(capacity + 1, capacity)
        for bin_id in self.underfull:
            self._enlist(bin_id)

    def withdraw(self, bin_id: int) -> None:
        for total in self._offers.pop(bin_id, ()):
            heap = self._donors[total]
            while heap and not self._still_offers(*heap[0], total):
                heappop(heap)
            self._lowest_fill[total] = heap[0][0] if heap else self._capacity

    def top_up(self, target: int) -> bool:
        """Apply the best improving swap, if any, to a bin already removed from the index."""
        fill = self.fills[target]
        target_subsets = {0: ()} | self._subsets(target)
        deltas = np.arange(1, self._capacity - fill + 1)
        required_totals = np.fromiter(target_subsets, int)[:, None] + deltas
        gains = deltas * (fill + deltas - self._lowest_fill[required_totals])
        if gains.max(initial=0) <= 0:
            return False
        subset_idx, delta_idx = divmod(int(gains.argmax()), len(deltas))
        total = int(required_totals[subset_idx, delta_idx])
        delta = delta_idx + 1
        _, source = self._donors[total][0]
        incoming = self._offers[source][total]
        outgoing = target_subsets[total - delta]
        self.withdraw(source)
        for bin_id, removed, added in (
            (target, outgoing, incoming),
            (source, incoming, outgoing),
        ):
            remaining = (item for item in self._bins[bin_id] if item not in removed)
            self._bins[bin_id] = [*remaining, *added]
        self.fills[target] += delta
        self.fills[source] -= delta
        self._enlist(source)
        return True

    def _enlist(self, bin_id: int) -> None:
        fill = self.fills[bin_id]
        self._offers[bin_id] = self._subsets(bin_id)
        for total in self._offers[bin_id]:
            heappush(self._donors[total], (fill, bin_id))
            self._lowest_fill[total] = self._donors[total][0][0]

    def _still_offers(self, fill: int, bin_id: int, total: int) -> bool:
        return self.fills[bin_id] == fill and total in self._offers.get(bin_id, ())

    def _subsets(self, bin_id: int) -> dict[int, SwapCandidate]:
        """Map each total length reachable with one or two of a bin's items to one such subset."""
        by_length = defaultdict(list)
        for item in self._bins[bin_id]:
            by_length[self._lengths[item]].append(item)
        candidates = [item for items in by_length.values() for item in items[:2]]
        pairs = {
            self._lengths[a] + self._lengths[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }
        return pairs | {length: (items[0],) for length, items in by_length.items()}
