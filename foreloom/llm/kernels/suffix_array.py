"""A suffix array over word ids with vectorized multi-pattern search."""

from collections.abc import Iterator

import numpy as np

NO_MATCH = -1


class SuffixArray:
    """A suffix array over non-negative ids. ``order`` lists the sorted suffixes. The last id must be a unique sentinel."""

    def __init__(self, ids: np.ndarray):
        self._ids = ids
        self.order = np.argsort(ids)
        # Prefix doubling: each round re-sorts only the tied suffixes, using a prefix twice as long.
        positions = np.arange(len(ids))
        keys = ids[self.order]
        ranks = np.empty(len(ids), np.int64)
        prefix_length = 1
        while len(positions):
            is_group_start = np.diff(keys, prepend=-1) != 0
            ranks[self.order[positions]] = np.maximum.accumulate(
                np.where(is_group_start, positions, 0)
            )
            positions = positions[
                ~(is_group_start & np.append(is_group_start[1:], True))
            ]
            tied_suffixes = self.order[positions]
            keys = (
                ranks[tied_suffixes] * len(ids) + ranks[tied_suffixes + prefix_length]
            )
            key_order = np.argsort(keys)
            self.order[positions], keys, prefix_length = (
                tied_suffixes[key_order],
                keys[key_order],
                2 * prefix_length,
            )

    def search_suffixes(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Match every suffix of ``patterns``, which must end with `NO_MATCH`, one id at a time.

        For each match length starting at 1, yield the length, the suffixes that still match, and the
        ``[low, high)`` range of `order` that contains all occurrences of each match.
        """
        suffixes = np.flatnonzero(patterns != NO_MATCH)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            targets = patterns[suffixes + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            found = low < high
            suffixes = suffixes[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield length, suffixes, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            below_target = self._ids[self.order[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
            active = active[low[active] < high[active]]
        return low
