"""A suffix array over a block of sequences, built by prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

import numpy as np

from moodmill.llm.arrays import lengths_to_offsets, concat_ranges


class SuffixArray:
    """A suffix array over concatenated sequences, each terminated by a separator.

    Every separator is a unique symbol, so common prefixes never cross a sequence boundary.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        n_sequences = len(lengths)
        offsets = lengths_to_offsets(lengths)
        self.lengths = lengths
        self.starts = offsets[:-1] + np.arange(n_sequences)
        self.text = np.insert(
            symbols.astype(np.int32) + n_sequences, offsets[1:], np.arange(n_sequences)
        )
        # Per level: prefix length, prefix ranks and the number of ranks packed into each sort key.
        self._levels: list[tuple[int, np.ndarray, int]] = []
        self.order, self.rank = self._sort()

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffixes."""
        left_pos, right_pos = left.copy(), right.copy()
        for prefix_len, ranks, ranks_per_key in reversed(self._levels):
            matching = np.flatnonzero(ranks[left_pos] == ranks[right_pos])
            for _ in range(ranks_per_key - 1):
                left_pos[matching] += prefix_len
                right_pos[matching] += prefix_len
                matching = matching[
                    ranks[left_pos[matching]] == ranks[right_pos[matching]]
                ]
        return left_pos - left

    def sorted_windows(
        self, width: int, sequence_mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted suffixes with at least ``width`` symbols left in their sequence.

        Also returns each suffix's LCP length with the next, or 0 if that is less than ``width``.
        ``sequence_mask`` selects the sequences to include (all by default).
        """
        is_selected = np.zeros(len(self.text), bool)
        is_selected[
            concat_ranges(
                self.starts, np.maximum(self.lengths - width + 1, 0) * sequence_mask
            )
        ] = True
        suffixes = self.order[is_selected[self.order]]
        lcp = np.zeros(len(suffixes), np.int64)
        lcp[:-1] = self.common_prefix(suffixes[:-1], suffixes[1:])
        return suffixes, lcp * (lcp >= width)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in the concatenated text to (sequence index, offset within sequence)."""
        sequence_ids = np.searchsorted(self.starts, positions, side="right") - 1
        return sequence_ids, positions - self.starts[sequence_ids]

    def _sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by ranking ever longer prefixes, packing as many ranks as fit per key."""
        ranks = self.text
        prefix_len = 1
        size = len(self.text)
        while True:
            rank_bits = max(int(ranks.max()).bit_length(), 1)
            ranks_per_key = 63 // rank_bits
            self._levels.append((prefix_len, ranks, ranks_per_key))
            keys = ranks.astype(np.int64)
            for shift in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
                keys <<= rank_bits
                keys[: max(size - shift, 0)] |= ranks[shift:]
            order = np.argsort(keys)
            keys = keys[order]
            sorted_ranks = np.zeros(size, np.int32)
            np.cumsum(keys[1:] != keys[:-1], out=sorted_ranks[1:])
            ranks = np.empty(size, np.int32)
            ranks[order] = sorted_ranks
            if sorted_ranks[-1] == size - 1:
                return order, ranks
            prefix_len *= ranks_per_key
