"""Data structures for vectorised substring queries over integer sequences."""

import numpy as np


class WaveletTree:
    """Range order-statistic queries over non-negative integers, in one step per bit.

    Each level's nodes are stored contiguously in one array (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_zero = values & (1 << bit) == 0
            zero_counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zero_counts[1:])
            self._levels.append((np.int32(1 << bit), zero_counts))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return the smallest value >= its bound, or -1, per half-open range (column of `ranges`)."""
        n_smaller = np.zeros(len(lower_bounds), np.int32)
        nodes = ranges
        for bit, zero_counts in self._levels:
            left = zero_counts.take(nodes)
            go_right = lower_bounds & bit != 0
            n_smaller += (left[1] - left[0]) * go_right
            nodes = left + (zero_counts[-1] + nodes - 2 * left) * go_right

        found = np.flatnonzero(
            (n_smaller < ranges[1] - ranges[0])
            & (lower_bounds >> len(self._levels) == 0)
        )
        n_smaller = n_smaller[found]
        nodes = ranges[:, found]
        values = np.zeros(len(found), np.int32)
        for bit, zero_counts in self._levels:
            left = zero_counts.take(nodes)
            go_right = n_smaller >= (left_count := left[1] - left[0])
            n_smaller -= left_count * go_right
            values += bit * go_right
            nodes = left + (zero_counts[-1] + nodes - 2 * left) * go_right
        successors = np.full(len(lower_bounds), -1, np.int32)
        successors[found] = values
        return successors


class SuffixArray:
    """A suffix array of `symbols`, built by prefix doubling. The last symbol must be unique.

    `ranks[k]` maps each position to the first index in `order` whose suffix shares its first 2**k
    symbols. Only suffixes that are still tied are re-sorted (Larsson and Sadakane, 2007).
    """

    def __init__(self, symbols: np.ndarray):
        self.order = np.arange(len(symbols), dtype=np.int32)
        self.ranks = []
        rank = np.empty_like(self.order)
        slots = self.order.copy()
        keys = symbols
        while len(slots):
            sorter = np.argsort(keys)
            self.order[slots] = starts = self.order[slots][sorter]
            group_starts = np.flatnonzero(np.diff(keys[sorter], prepend=-1))
            group_sizes = np.diff(group_starts, append=len(slots))
            rank[starts] = np.repeat(slots[group_starts], group_sizes)
            is_tied = np.repeat(group_sizes > 1, group_sizes)
            slots, starts = slots[is_tied], starts[is_tied]
            keys = (
                rank[starts].astype(np.int64) << 32
                | rank[starts + (1 << len(self.ranks))]
            )
            self.ranks.append(rank.copy())

    def occurrences(self, level: int, starts: np.ndarray) -> np.ndarray:
        """Return the range of `order` matching the substring of length 2**level at each start."""
        range_starts = self.ranks[level][starts]
        return np.stack(
            [range_starts, range_starts + np.bincount(self.ranks[level])[range_starts]],
            dtype=np.int32,
        )

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            lengths += (rank[left + lengths] == rank[right + lengths]) << level
        return lengths

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length just before each pair of positions, left < right."""
        lengths = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            offsets = lengths + (1 << level)
            is_match = rank.take(left - offsets, mode="clip") == rank.take(
                right - offsets, mode="clip"
            )
            lengths += (is_match & (offsets <= left)) << level
        return lengths
