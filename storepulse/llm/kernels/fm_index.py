"""FM-index (Ferragina and Manzini, 2000) over word sequences tagged with owner IDs.

The index stores neither the text nor the suffix array. It holds wavelet trees for the
Burrows-Wheeler transform and the owners of the sorted suffixes, plus the longest common prefix
(LCP) array. All queries are vectorized and advance a batch of searches one step at a time.
"""

from __future__ import annotations

import numpy as np

from storepulse.llm.kernels.arrays import lengths_to_offsets, offsets_to_group_ids


class WaveletTree:
    """Level-wise wavelet tree over non-negative integers, using 1.5 bits per value per level.

    Uses the pointerless wavelet matrix layout of Claude, Navarro and Ordóñez (2015): each level
    stably sorts the values by the next bit, zeros first.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(values.max()).bit_length())):
            is_one = (values >> shift & 1).astype(bool)
            padded = np.pad(is_one, (0, 64 - len(values) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            block_ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append(
                (shift, words, block_ranks, len(values) - int(block_ranks[-1]))
            )
            values = np.concatenate([values[~is_one], values[is_one]])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to the leaf level along the path of the corresponding value.

        The difference between two results for a value is its count between those positions.
        """
        for shift, words, block_ranks, num_zeros in self._levels:
            rank1 = _rank(words, block_ranks, positions)
            positions = np.where(
                values >> shift & 1, num_zeros + rank1, positions - rank1
            )
        return positions

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range, given a row of starts and a row of ends."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for _, words, block_ranks, num_zeros in self._levels:
            rank1 = _rank(words, block_ranks, ranges)
            rank0 = ranges - rank1
            all_ones = rank0[0] == rank0[1]
            ranges = np.where(all_ones, num_zeros + rank1, rank0)
            min_values = 2 * min_values + all_ones
        return min_values


_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def _rank(
    words: np.ndarray, block_ranks: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_idx = positions >> 6
    return block_ranks[word_idx] + np.bitwise_count(
        words[word_idx] & _LOW_BIT_MASKS[positions & 63]
    )


class FmIndex:
    """Index of offset-delimited sequences of 1-based word IDs, each with a 0-based owner ID."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        text = np.insert(words, offsets[1:], 0).astype(np.int32)
        suffix_array, self._common = _build_suffix_and_lcp_arrays(text)
        self._before = WaveletTree(text[suffix_array - 1])
        sequence_ids = offsets_to_group_ids(offsets + np.arange(len(offsets)))
        self._owners = WaveletTree(owners.astype(np.int32)[sequence_ids[suffix_array]])
        alphabet = np.arange(text.max() + 1)
        leaf_starts = self._before.descend(alphabet, np.zeros_like(alphabet))
        self._first_row = lengths_to_offsets(np.bincount(text))[:-1] - leaf_starts
        self._enclosing = np.array(
            [_nearest_smaller(self._common, direction) for direction in (-1, 1)]
        )

    def matching_statistics(
        self, words: np.ndarray, offsets: np.ndarray, query_owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        Only indexed sequences with an owner ID lower than the query's count as matches.

        Queries are scanned right to left (Ohlebusch, Gog and Kügel, 2010). Each backward search step
        extends the match by one word. On failure, the match falls back to its parent LCP interval.
        """
        longest_matches = np.zeros(len(words), np.int32)
        root_interval = np.array([[0], [len(self._common) - 1]])
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals, match_lengths = np.tile(
            root_interval, len(positions)
        ), np.zeros_like(positions)
        while (is_active := positions >= starts).any():
            starts, positions, query_owners, match_lengths = (
                a[is_active] for a in (starts, positions, query_owners, match_lengths)
            )
            intervals = intervals[:, is_active]
            word_ids = words[positions]
            extended = self._first_row.take(
                word_ids, mode="clip"
            ) + self._before.descend(word_ids, intervals)
            can_extend = (extended[0] < extended[1]) & (word_ids < len(self._first_row))
            can_extend[can_extend] = (
                self._owners.minimum(extended[:, can_extend]) < query_owners[can_extend]
            )

            should_advance = can_extend | (match_lengths == 0)
            boundary = np.where(
                self._common[intervals[0]] >= self._common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            match_lengths = np.where(
                can_extend, match_lengths + 1, self._common[boundary]
            )
            parent_intervals = np.where(
                match_lengths > 0, self._enclosing[:, boundary], root_interval
            )
            intervals = np.where(can_extend, extended, parent_intervals)
            longest_matches[positions] = match_lengths
            positions = positions - should_advance
        return longest_matches


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array.

    Each zero terminator is treated as a distinct symbol, so matches never cross sequence boundaries.
    """
    size = len(text)
    terminators = np.flatnonzero(text == 0)
    rank = text + np.int32(len(terminators))
    rank[terminators] = np.arange(len(terminators))
    ranks = []
    while not ranks or rank.max() < size - 1:
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)
        suffix_array = np.argsort(keys)
        rank = np.empty_like(rank)
        rank[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) > 0)

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(1 << len(ranks)))


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """For each positive value, return the index of the nearest smaller value in `direction`."""
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
