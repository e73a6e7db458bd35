"""A compressed FM-index over passages of integer symbols, with vectorized multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from lakeweir.llm.arrays import group_start_mask, non_singleton_mask

TERMINATOR = 0

_LOW_BITS = ((1 << np.arange(32, dtype=np.int64)) - 1).astype(np.uint32)


class WaveletTree:
    """A pointerless, level-wise wavelet tree that stores a sequence in less than its entropy plus one bit per symbol.

    Frequent symbols have short codes. Each level stores one bit of every code that is long enough and stably sorts
    the symbols by it, so following a code to its end maps a position into that symbol's range of occurrences.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._codes, self._lengths = _build_prefix_codes(np.maximum(counts, 1))
        self._levels = []
        codes = self._codes.take(symbols)
        for bit, num_finished in enumerate(
            np.bincount(self._lengths, counts).astype(int)[1:]
        ):
            is_set = (codes >> bit & 1).astype(bool)
            words = np.packbits(
                np.append(is_set, np.zeros(32 - len(is_set) % 32, bool)),
                bitorder="little",
            ).view("<u4")
            ones_before = np.append(
                0, np.cumsum(np.bitwise_count(words), dtype=np.int64)
            )
            self._levels.append(
                (words, ones_before.astype(np.int32), len(codes) - int(ones_before[-1]))
            )
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])[
                : len(codes) - num_finished
            ]
        self._shifts = (
            np.cumsum(counts)
            - counts
            - self._descend(np.arange(len(counts)), np.zeros_like(counts))
        )

    @property
    def bits(self) -> int:
        """The total size of the bit vectors, in bits."""
        return sum(8 * words.nbytes for words, _, _ in self._levels)

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements less than each symbol, plus its occurrences before the given position (LF mapping)."""
        return self._descend(symbols, positions) + self._shifts.take(symbols)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position down to its symbol's leaf. Sorting by code length keeps active queries contiguous."""
        lengths = self._lengths.take(symbols)
        order = lengths.argsort(kind="stable")
        codes = self._codes.take(symbols.take(order))
        positions = positions.take(order, axis=-1)
        for bit, num_finished in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
            words, ones_before, num_zeros = self._levels[bit]
            active = positions[..., num_finished:]
            word_idx = active >> 5
            rank1 = ones_before.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & _LOW_BITS.take(active & 31)
            )
            active -= rank1
            active += (codes[num_finished:] >> bit & 1) * (num_zeros + rank1 - active)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=-1)


def _build_prefix_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's prefix code (least significant bit first) and its length, ceil(-log2(probability)).

    At every depth, leaves sort after internal nodes (Claude, Navarro and Ordóñez, 2015), so the next level
    of a wavelet tree can omit them without shifting any position.
    """
    lengths = np.ceil(np.log2(counts.sum() / counts)).astype(np.uint8)
    leaves = np.split(
        lengths.argsort(kind="stable"), np.cumsum(np.bincount(lengths))[:-1]
    )
    internal_counts = [0] * len(leaves)
    for depth in reversed(range(1, len(leaves))):
        internal_counts[depth - 1] = (
            internal_counts[depth] + len(leaves[depth]) + 1
        ) // 2

    codes = np.zeros(len(counts), np.int32)
    nodes = np.zeros(1, np.int32)
    for depth in range(1, len(leaves)):
        nodes, leaf_codes = np.split(
            np.append(nodes, nodes | 1 << depth - 1), [internal_counts[depth]]
        )
        codes[leaves[depth]] = leaf_codes[: len(leaves[depth])]
    return codes, lengths


class FMIndex:
    """The Burrows-Wheeler transform of a text, stored in a wavelet tree. Each passage must end in a terminator.

    The suffixes that begin with a pattern form a suffix array interval. For each interval, the index also stores
    its parent interval, used to shorten a match, and the minimum text position among its suffixes.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, lcp = build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._prefixes = lcp.astype(np.min_scalar_type(lcp.max()))
        self._wider = np.array([[0], [self._size]], np.int32).repeat(
            self._size + 1, axis=1
        )
        self._earliest = np.zeros(2 * self._size + 2, np.int32)
        self._earliest[
            self._name(np.arange(self._size, dtype=np.int32) + np.int32([[0], [1]]))
        ] = suffix_array

        boundaries = np.flatnonzero(self._prefixes)
        depth = 1
        while len(boundaries):
            run_starts = np.flatnonzero(
                group_start_mask(boundaries - np.arange(len(boundaries)))
            )
            run_lengths = np.diff(run_starts, append=len(boundaries))
            intervals = np.stack(
                [boundaries[run_starts] - 1, boundaries[run_starts] + run_lengths]
            )
            self._wider[:, boundaries] = intervals.repeat(run_lengths, axis=1)
            tail_minima = np.minimum.reduceat(suffix_array[boundaries], run_starts)
            self._earliest[self._name(intervals)] = np.minimum(
                suffix_array[intervals[0]], tail_minima
            )
            boundaries = boundaries[self._prefixes[boundaries] > depth]
            depth = depth + 1

    def long_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        limits: np.ndarray,
        threshold: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the matching statistics of the patterns ``symbols[start:end]`` that are at least ``threshold``.

        The statistic at an offset is the length of the longest match starting there that occurs in the text
        before the pattern's limit. Yields arrays of pattern IDs, offsets and lengths. Patterns must not contain
        a terminator or any symbol greater than the text's maximum.

        Each backward search step extends a match one symbol to the left or, on failure, shortens it on the right.
        """
        pattern_ids = np.arange(len(starts))
        offsets = ends - starts - 1
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.array([[0], [self._size]]).repeat(len(starts), axis=1)
        while len(
            active := np.flatnonzero(
                (offsets >= 0) & (lengths + offsets + 1 >= threshold)
            )
        ):
            pattern_ids = pattern_ids[active]
            offsets = offsets[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            extended = self._transform.sorted_rank(
                symbols[starts[pattern_ids] + offsets], intervals
            )
            is_match = (extended[0] < extended[1]) & (
                self._earliest[self._name(extended)] < limits[pattern_ids]
            )
            boundaries = self._name(intervals) >> 1
            should_advance = is_match | (lengths == 0)
            intervals = np.where(
                is_match, extended, self._wider.take(boundaries, axis=1)
            )
            lengths = np.where(is_match, lengths + 1, self._prefixes[boundaries])
            is_long_match = is_match & (lengths >= threshold)
            yield pattern_ids[is_long_match], offsets[is_long_match], lengths[
                is_long_match
            ]
            offsets = offsets - should_advance

    def _name(self, intervals: np.ndarray) -> np.ndarray:
        """Return a unique ID per interval: twice the boundary with the larger LCP, plus 1 if it is the upper one."""
        low, high = intervals
        return np.where(
            self._prefixes[low] >= self._prefixes[high], 2 * low, 2 * high + 1
        )


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array, the latter zero-padded at both ends.

    Terminators never match, so prefix doubling stops once it exceeds the longest repeat within passages.
    """
    is_terminator = text == TERMINATOR
    ranks = [
        np.where(
            is_terminator,
            np.cumsum(is_terminator),
            text + np.count_nonzero(is_terminator),
        ).astype(np.int32)
    ]
    suffix_array = np.arange(len(text))
    tied_indices = np.arange(len(text))
    while len(tied_indices):
        rank = ranks[-1]
        suffixes = suffix_array[tied_indices]
        rank_pairs = rank[suffixes].astype(np.int64) << 32 | rank.take(
            suffixes + (1 << len(ranks) - 1), mode="clip"
        )
        order = rank_pairs.argsort()
        suffix_array[tied_indices], is_group_start = suffixes[order], group_start_mask(
            rank_pairs[order]
        )
        ranks.append(rank.copy())
        ranks[-1][suffixes[order]] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        tied_indices = tied_indices[non_singleton_mask(is_group_start)]

    lcp = np.zeros(len(text) - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * np.int32(1 << level)
    return suffix_array.astype(np.int32), np.pad(lcp, 1)
