"""NumPy routines for the suffix sort: suffix selection and duplicate search within a bucket.

A *window* is a substring of the minimum duplicate length. Each window selects one of its positions
by content alone (a minimizer), so equal windows select the same relative offset. Only suffixes at
minimizer positions are sorted, about one in 85 for 200-byte windows. No duplicate is missed: two
windows are equal exactly when their suffixes match up to the window's end and the preceding bytes
match back to its start.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lidwise.llm.texts import GOLDEN_GAMMA, eight_byte_grams

_WINDOWS_PER_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class SuffixLayout:
    """Fixed-width record layout for a suffix and the bytes of all windows that selected it."""

    def __init__(self, length: int):
        if not 16 <= length <= 1024:
            raise ValueError(f"A repeat must be 16 to 1024 bytes long, not {length}")
        self.length = length
        # A window starts at most ``reach`` bytes before its suffix and overlaps it by at least ``lead``.
        self.lead = max(8, length // 6)
        self.reach = length - self.lead
        # The left and right contexts are each padded to a multiple of eight bytes.
        self.behind = -(-self.reach // 8) * 8
        self.ahead = -(-length // 8) * 8
        self.record = np.dtype(
            [
                ("context", "u1", self.behind + self.ahead),
                ("key", "i8", 2),
                ("position", "i4"),
                ("nearest", "i2"),
                ("farthest", "i2"),
            ]
        )

    def pick(
        self, data: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the minimizer positions of the concatenated texts in ``data``, one chunk at a time.

        Each position comes with its text index and its offsets from the starts of the nearest and
        farthest windows that selected it.
        """
        for offset in range(0, len(data) - self.length + 1, _WINDOWS_PER_STEP):
            chunk = data[offset : offset + _WINDOWS_PER_STEP + self.length - 1]
            in_one_text = np.ones(len(chunk) - self.length + 1, bool)
            for end in (
                ends[slice(*np.searchsorted(ends, [offset + 1, offset + len(chunk)]))]
                - offset
            ):
                in_one_text[max(0, end - self.length + 1) : end] = False
            starts = np.flatnonzero(in_one_text)
            if len(starts):
                minimizers = self._minimizers(chunk)[starts]
                first = np.flatnonzero(np.diff(minimizers, prepend=-1))
                last = np.append(first[1:], len(starts)) - 1
                positions = minimizers[first]
                text_indices = np.searchsorted(ends, offset + positions, "right")
                yield offset + positions, text_indices, positions - starts[
                    last
                ], positions - starts[first]

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return the position of the lowest-hashing 8-gram within ``reach`` of each window start."""
        hashes = eight_byte_grams(data) * GOLDEN_GAMMA
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        return (rolling_min & _POSITION_MASK).view(np.int64)

    def contexts(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        nearest: np.ndarray,
        farthest: np.ndarray,
    ) -> np.ndarray:
        """Return the bytes around the ascending ``positions``, zeroed outside their windows."""
        start = max(0, positions[0] - self.behind)
        padded = np.pad(
            data[start : positions[-1] + self.ahead], (self.behind, self.ahead)
        )
        context_bytes = sliding_window_view(padded, self.behind + self.ahead)[
            positions - start
        ]
        offset = np.arange(-self.behind, self.ahead, dtype=np.int16)
        return context_bytes * (
            (offset >= -farthest[:, None]) & (offset < self.length - nearest[:, None])
        )

    def window_classes(
        self, records: np.ndarray, lcp: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group equal windows, given sorted records and their longest common prefix (LCP) array.

        For each offset from a window's start to its suffix, yield the offset, the indices of records
        with a duplicate window, and one representative index per distinct window.
        """
        order, left_lcp = sort_rows(records["context"][:, self.behind - 1 :: -1])
        left_ranks = np.argsort(order)
        nearest = records["nearest"].copy()
        farthest = records["farthest"].copy()
        for left_len in range(self.reach + 1):
            rows = np.flatnonzero((nearest <= left_len) & (left_len <= farthest))
            right_class = np.cumsum(lcp < self.length - left_len)[rows]
            left_class = np.cumsum(left_lcp < left_len)[left_ranks[rows]]
            _, first, inverse, counts = np.unique(
                right_class << 32 | left_class,
                return_index=True,
                return_inverse=True,
                return_counts=True,
            )
            yield left_len, rows[counts[inverse] > 1], rows[first]


def sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and each row's LCP with its predecessor."""
    rows = np.ascontiguousarray(rows)
    order = multikey_quicksort(rows.view(">u8").astype(np.uint64))
    rows = rows[order]
    lcp = np.zeros(len(rows), np.int64)
    lcp[1:] = common_prefix_lengths(rows[1:], rows[:-1])
    return order, lcp


def common_prefix_lengths(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    mismatches = rows != other_rows
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the lexicographic sort order of a matrix's rows (Bentley and Sedgewick, 1997).

    Each group of rows is partitioned three ways around a random pivot's key at the group's depth,
    and only the equal partition advances to the next key. All active groups are partitioned in one
    vectorized pass. ``starts`` holds the start position of each active row's group.
    """
    num_rows, num_keys = keys.shape
    ranks = np.zeros(num_rows, np.int64)
    rows = np.random.default_rng(0).permutation(num_rows)
    starts, depth = np.zeros((2, num_rows), np.int64)
    pivots = np.empty(num_rows, keys.dtype)
    while len(rows):
        key = keys[rows, depth]
        pivots[starts] = key
        pivot = pivots[starts]
        greater_equal, greater = key >= pivot, key > pivot
        partition_ids = 3 * starts + greater_equal + greater
        sizes = np.bincount(partition_ids, minlength=3 * num_rows)
        starts = (
            starts + greater_equal * sizes[3 * starts] + greater * sizes[3 * starts + 1]
        )
        depth = depth + (greater_equal & ~greater)
        ranks[rows] = starts
        is_active = (sizes[partition_ids] > 1) & (depth < num_keys)
        rows = rows[is_active]
        starts = starts[is_active]
        depth = depth[is_active]
    return np.argsort(ranks, kind="stable")
