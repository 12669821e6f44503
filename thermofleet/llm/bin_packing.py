"""Bin packing for a single shard: dominance reduction followed by best-fit decreasing.

The reduction follows Martello and Toth (1990). Given two feasible sets A and B containing the same
item, A *dominates* B if B can be partitioned into subsets that are each no larger than a distinct
item of A. A set that dominates all alternatives is a bin in some optimal packing, so it can be
fixed and its items removed from the problem.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Bin = tuple[int, ...]

# Dominance checks inspect at most the current item and three others of any one size.
_MAX_COPIES_CONSIDERED = 4


def pack(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset within that bin."""
    fixed_bins, remaining = reduce_by_dominance(sizes.tolist(), capacity)
    bins = fixed_bins + best_fit_decreasing(remaining, capacity)

    slot_sizes = np.array([size for items in bins for size in items], np.int64)
    slot_bins = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
    global_offsets = np.cumsum(slot_sizes) - slot_sizes
    slot_offsets = (
        global_offsets - global_offsets[np.searchsorted(slot_bins, slot_bins)]
    )

    item_slots = np.empty(len(sizes), np.int64)
    item_slots[np.argsort(sizes, kind="stable")] = np.argsort(slot_sizes, kind="stable")
    return slot_bins[item_slots], slot_offsets[item_slots]


def reduce_by_dominance(
    sizes: Iterable[int], capacity: int
) -> tuple[list[Bin], list[int]]:
    """Repeatedly fix dominant bins of up to three items; return them and the remaining sizes.

    Removing items can only eliminate alternatives, so a dominant bin is repeated as often as the
    item counts allow. The cost therefore scales with the number of distinct sizes, not of items.
    """
    counts = Counter(sizes)
    candidates = sorted(
        size
        for size, count in counts.items()
        for _ in range(min(count, _MAX_COPIES_CONSIDERED))
    )
    fixed_bins: list[Bin] = []
    prev_bin_count = -1
    while len(fixed_bins) > prev_bin_count:
        prev_bin_count = len(fixed_bins)
        for size in sorted(counts, reverse=True):
            while counts[size]:
                idx = bisect_left(candidates, size)
                completion = _find_dominant_completion(
                    candidates[:idx] + candidates[idx + 1 :], capacity - size
                )
                if completion is None:
                    break
                required = Counter((size, *completion))
                repeats = min(
                    counts[item_size] // count for item_size, count in required.items()
                )
                fixed_bins += [(size, *completion)] * repeats
                for item_size, count in required.items():
                    counts[item_size] -= count * repeats
                    start = bisect_left(candidates, item_size)
                    del candidates[
                        start
                        + min(counts[item_size], _MAX_COPIES_CONSIDERED) : bisect_right(
                            candidates, item_size
                        )
                    ]
    return fixed_bins, list(counts.elements())


def _find_dominant_completion(candidates: list[int], residual: int) -> Bin | None:
    """Return the dominant set of items for the ``residual`` capacity, or None if none is proven.

    ``candidates`` must be sorted in ascending order.
    """
    feasible = candidates[: bisect_right(candidates, residual)]
    if not feasible:
        return ()
    largest = feasible[-1]
    if (
        largest == residual
        or len(feasible) == 1
        or feasible[0] + feasible[1] > residual
    ):
        return (largest,)
    if len(feasible) > 2 and sum(feasible[:3]) <= residual:
        return None

    # At least one pair of items fits, but no triple does.
    cutoff = bisect_right(feasible, residual - largest, hi=len(feasible) - 1)
    if cutoff:
        larger = feasible[cutoff : cutoff + 2]
        return (
            (largest, feasible[cutoff - 1])
            if len(larger) < 2 or sum(larger) > residual
            else None
        )
    for idx, smaller in enumerate(feasible):
        pair_idx = bisect_right(feasible, residual - smaller) - 1
        if pair_idx <= idx:
            break
        if smaller + feasible[pair_idx] > largest:
            return None
    return (largest,)


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the feasible bin with the least residual capacity."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(residuals, size)
        if idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return [tuple(items) for items in bins]
