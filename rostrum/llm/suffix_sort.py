"""Suffix sorting by merge sort, with logarithmic-time comparisons.

Two suffixes are compared at the end of their longest common prefix (LCP), found by binary search
over prefix hashes. A hash collision could misplace a suffix, so the final order is verified against
the bytes, and the sort is retried with a different hash base if it is wrong.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rostrum.llm.hashing import GOLDEN_GAMMA, PolynomialHash
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

_HEAD_BYTES = 8
_MAX_ATTEMPTS = 8


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, and the LCP length of each suffix with the next."""

    order: np.ndarray
    shared: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id for each suffix, based on its first ``length`` bytes."""
        class_ids = np.zeros(len(self.order), np.int64)
        class_ids[self.order[1:]] = np.cumsum(self.shared < length)
        return class_ids


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hasher: PolynomialHash
) -> SuffixArray:
    """Sort the short strings ``data[start:end]``."""
    for _ in range(_MAX_ATTEMPTS):
        comparator = _SuffixComparator(data, starts, ends - starts, hasher)
        order = _merge_sort(comparator)
        lcp = comparator.common_extension(order[:-1], order[1:])
        if comparator.confirm(order, lcp):
            return SuffixArray(order, lcp)
        hasher = PolynomialHash((hasher.base + 2) * GOLDEN_GAMMA % 2**64)
    raise RuntimeError(f"Hashes collided under {_MAX_ATTEMPTS} different bases")


class _SuffixComparator:
    """Vectorized pairwise suffix comparisons."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        hasher: PolynomialHash,
    ):
        self.starts = starts
        self.lengths = lengths
        self._hasher = hasher
        self._longest = int(lengths.max(initial=0))
        self._data = np.r_[data, np.zeros(self._longest + _HEAD_BYTES, np.uint8)]
        self._prefixes = hasher.prefixes(self._data)
        in_bounds = np.arange(_HEAD_BYTES) < lengths[:, None]
        self._heads = (
            (self._leading(_HEAD_BYTES) * in_bounds)
            .view(">u8")
            .ravel()
            .astype(np.uint64)
        )

    def _leading(self, width: int) -> np.ndarray:
        return sliding_window_view(self._data, width)[self.starts]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair according to their prefix hashes."""
        limit = np.minimum(self.lengths[left], self.lengths[right])
        left_start = self.starts[left]
        right_start = self.starts[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._longest.bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            left_hash = self._hasher.between(
                self._prefixes, left_start, left_start + probe
            )
            right_hash = self._hasher.between(
                self._prefixes, right_start, right_start + probe
            )
            lcp = np.where(left_hash == right_hash, probe, lcp)
        return lcp

    def _byte_after(self, suffix: np.ndarray, length: np.ndarray) -> np.ndarray:
        byte = self._data[self.starts[suffix] + length].astype(np.int16)
        return np.where(length < self.lengths[suffix], byte, -1)

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check if ``left`` sorts before ``right``. Most pairs differ within their first bytes."""
        left_head = self._heads[left]
        right_head = self._heads[right]
        is_less = left_head < right_head
        tied = np.flatnonzero(left_head == right_head)
        if len(tied):
            left, right = left[tied], right[tied]
            lcp = self.common_extension(left, right)
            is_less[tied] = self._byte_after(left, lcp) < self._byte_after(right, lcp)
        return is_less

    def confirm(self, order: np.ndarray, lcp: np.ndarray) -> bool:
        """Verify the sort order and the LCP lengths of adjacent suffixes against the raw bytes."""
        rows = self._leading(self._longest + 1)[order]
        differs = rows[:-1] != rows[1:]
        differs[:, -1] = True
        left_byte = self._byte_after(order[:-1], lcp)
        right_byte = self._byte_after(order[1:], lcp)
        return bool(
            np.all(
                (differs.argmax(axis=1) >= lcp)
                & ((left_byte < right_byte) | (left_byte < 0))
            )
        )


def _merge_sort(comparator: _SuffixComparator) -> np.ndarray:
    """Sort suffix indices by bottom-up merge sort. Each level merges all pairs of runs at once,
    by ranking the elements of each left run within the right run."""
    size, width = len(comparator.starts), 1
    order = positions = np.arange(size)
    while width < size:
        in_left_run = (positions & width) == 0
        left_positions = positions[in_left_run]
        left_suffixes = order[in_left_run]
        right_start = (left_positions & -width) + width
        right_size = np.clip(size - right_start, 0, width)
        rank = np.zeros(len(left_positions), np.int64)
        for bit in reversed(range(width.bit_length())):
            probe = rank + (1 << bit)
            active = np.flatnonzero(probe <= right_size)
            is_less = comparator.precedes(
                order[(right_start + probe - 1)[active]], left_suffixes[active]
            )
            rank[active] += is_less << bit
        # Ranks only decrease within a run after a hash collision. Force them to be monotonic so the
        # order remains a valid permutation for verification.
        rank = np.maximum.accumulate(right_start + rank) - right_start
        merged = np.full(size, -1)
        merged[left_positions + rank] = left_suffixes
        merged[merged < 0] = order[~in_left_run]
        order, width = merged, 2 * width
    return order
