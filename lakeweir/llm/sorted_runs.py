"""Sort, front-code and merge runs of byte strings while tracking longest common prefixes (LCPs).

Strings are stored as the rows of a byte matrix. ``lcp`` always denotes the LCP array: for each string, the
number of leading bytes it shares with the previous string in its run.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeweir.llm.arrays import group_start_mask, non_singleton_mask

_LANE_SAMPLING = 16
_ROW = (1 << 32) - 1
_NEXT_BYTE_SHIFT = 32
_KNOWN_SHIFT = 40
_EXHAUSTED = 0


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the strings, whose width must be a multiple of 8.

    Only strings that tie on their first 8 bytes are compared in full.
    """
    leading_bytes = strings.view(">u8")[:, 0].astype(np.uint64)
    order = leading_bytes.argsort()
    tied = np.flatnonzero(non_singleton_mask(group_start_mask(leading_bytes[order])))
    order[tied] = order[tied][
        _as_byte_strings(strings.take(order[tied], axis=0)).argsort(kind="stable")
    ]
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    return np.append(0, _pairwise_prefix_lengths(strings[1:], strings[:-1]))[
        : len(strings)
    ]


def front_encode(
    strings: np.ndarray, used_mask: np.ndarray
) -> tuple[np.ndarray, bytes]:
    """Encode a sorted run as its LCP array and suffix bytes. Bytes outside ``used_mask`` must be zero."""
    lcp = common_prefix_lengths(strings)
    return lcp, strings[used_mask & _suffix_mask(lcp, strings.shape[1])].tobytes()


def front_decode(lcp: np.ndarray, suffixes: bytes, used_mask: np.ndarray) -> np.ndarray:
    strings = np.zeros(used_mask.shape, np.uint8)
    strings[used_mask & _suffix_mask(lcp, used_mask.shape[1])] = np.frombuffer(
        suffixes, np.uint8
    )
    rows = np.arange(len(lcp))
    for column in range(lcp.max(initial=0)):
        rows = rows[lcp[rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(lcp[rows - 1] <= column, rows - 1, 0)
        )
        strings[rows, column] = strings[source_rows, column]
    return strings


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, run_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated, duplicate-free sorted runs and return the merged order and its LCP array.

    Splitters range-partition the strings into lanes. Each lane has a loser tree with one leaf per run, and all
    trees advance in lockstep using vectorized operations.
    """
    keys = _as_byte_strings(strings)
    splitters = np.sort(keys[::_LANE_SAMPLING])[_LANE_SAMPLING::_LANE_SAMPLING]
    lane_ids = splitters.searchsorted(keys)
    num_lanes = len(splitters) + 1
    num_leaves = 1 << (len(run_lengths) - 1).bit_length()
    leaf_ids = lane_ids * num_leaves + np.repeat(
        np.arange(len(run_lengths)), run_lengths
    )
    is_head = group_start_mask(leaf_ids)

    comparator = _LcpComparator(strings)
    entries = comparator.entries(
        np.arange(len(strings)), np.where(is_head, 0, lcp).astype(np.int64)
    )
    successors = np.roll(np.where(is_head, _EXHAUSTED, entries), -1)
    winners = np.full(num_lanes * num_leaves, _EXHAUSTED, np.int64)
    levels = []
    winners[leaf_ids[is_head]] = entries[is_head]
    while len(winners) > num_lanes:
        winners, losers = comparator.play(winners[0::2], winners[1::2])
        levels.append(losers)

    lane_sizes = np.bincount(lane_ids, minlength=num_lanes)
    write_offsets = np.cumsum(lane_sizes) - lane_sizes
    lane_starts = write_offsets[(lane_sizes > 0) & (write_offsets > 0)]
    merged = np.empty(len(strings), np.int64)
    while (is_active := winners != _EXHAUSTED).any():
        winners = winners[is_active]
        write_offsets = write_offsets[is_active]
        merged[write_offsets] = winners
        write_offsets += 1
        nodes = leaf_ids[winners & _ROW]
        winners = successors[winners & _ROW]
        for losers in levels:
            nodes >>= 1
            winners, losers[nodes] = comparator.play(winners, losers[nodes])

    order = merged & _ROW
    lcp = np.minimum((merged >> _KNOWN_SHIFT) - 1, strings.shape[1])
    lcp[lane_starts] = _pairwise_prefix_lengths(
        strings[order[lane_starts]], strings[order[lane_starts - 1]]
    )
    return order, lcp


class _LcpComparator:
    """Compares two strings using their LCPs with a string that precedes both.

    An entry packs the LCP length, the complement of the next byte, and the row index. The larger entry is the
    smaller string, so most comparisons never read the strings. If the LCP and next byte tie, the comparison
    resumes after them, and the loser's entry is updated to its LCP with the winner.
    """

    def __init__(self, strings: np.ndarray):
        count = len(strings)
        self._width = strings.shape[1] + 4
        # Append the row index so every comparison terminates. The extra row keeps sliding windows in bounds.
        padded = np.zeros((count + 1, self._width), np.uint8)
        padded[:count, :-4] = strings
        padded[:count, -4:] = (
            np.arange(count, dtype=">u4").view(np.uint8).reshape(count, 4)
        )
        self._bytes = padded.ravel()
        self._from = sliding_window_view(self._bytes, self._width)

    def entries(self, rows: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        next_bytes = self._bytes[rows * self._width + lcp]
        return (
            (lcp + 1) << _KNOWN_SHIFT
            | (~next_bytes).astype(np.int64) << _NEXT_BYTE_SHIFT
            | rows
        )

    def play(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        winners = np.maximum(a, b)
        losers = np.minimum(a, b)
        tied = (((a ^ b) <= _ROW) & (losers != _EXHAUSTED)).nonzero()[0]
        if len(tied):
            entry = winners[tied]
            left = entry & _ROW
            right = losers[tied] & _ROW
            matched_len = entry >> _KNOWN_SHIFT
            left_pos = left * self._width + matched_len
            right_pos = right * self._width + matched_len
            mismatch = (self._from[left_pos] != self._from[right_pos]).argmax(axis=1)
            smaller = np.where(
                self._bytes[left_pos + mismatch] < self._bytes[right_pos + mismatch],
                left,
                right,
            )
            winners[tied] = entry - left + smaller
            losers[tied] = self.entries(left + right - smaller, matched_len + mismatch)
        return winners, losers


def _as_byte_strings(strings: np.ndarray) -> np.ndarray:
    return strings.view(f"S{strings.shape[1]}").ravel()


def _pairwise_prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    differs = np.ones((len(a), a.shape[1] + 1), bool)
    np.not_equal(a, b, out=differs[:, :-1])
    return differs.argmax(axis=1)


def _suffix_mask(lcp: np.ndarray, width: int) -> np.ndarray:
    return (np.arange(width) >= np.arange(width + 1)[:, None]).take(lcp, axis=0)
