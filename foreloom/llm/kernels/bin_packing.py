"""Best-fit decreasing bin packing, with a lower bound for measuring the optimality gap."""

from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, longest first, in the fullest bin that fits it. Return each item's bin index and offset."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function rescales item sizes so that any set that fits in a bin still fits, so
    the rescaled total is also a valid bound. This uses the functions of Fekete and Schepers (2001):
    rounding to multiples of 1/k, combined with every threshold below which items count as zero and
    their complements count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_full_bins = counts.sum() - np.cumsum(counts)[capacity - thresholds]
    rescalings = [sizes] + [
        np.where(
            sizes * (k + 1) % capacity == 0,
            sizes * k,
            sizes * (k + 1) // capacity * capacity,
        )
        for k in _ROUNDING_STEPS
    ]
    best_bound = 0
    for rescaled in rescalings:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * rescaled)])
        mid_range_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        best_bound = max(
            best_bound, (n_full_bins + -(-mid_range_totals // rescaled[capacity])).max()
        )
    return int(best_bound)
