"""A static rANS entropy coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

A block's symbols are assigned round-robin to ``LANES`` coder states, which share one stream of
32-bit words. The states at the start of a block are its checkpoint: given those and the frequency
table, the block can be decoded independently. All blocks in a call are processed in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from moodmill.llm.arrays import lengths_to_offsets, concat_ranges

LANES = 4
PRECISION_BITS = 20
_WORD_BITS = 32
# Coder states stay between this lower bound and 2**63.
_MIN_STATE = 2**31


class EncodedBlocks(NamedTuple):
    """Per-block symbol counts, checkpoints and word counts, plus the concatenated word stream."""

    lengths: np.ndarray
    states: np.ndarray
    word_counts: np.ndarray
    words: np.ndarray


def normalise(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies summing to 2**PRECISION_BITS. Nonzero counts stay nonzero."""
    is_present = counts > 0
    free_slots = 2**PRECISION_BITS - int(is_present.sum())
    if free_slots < 0:
        raise ValueError(f"At most {2**PRECISION_BITS} different symbols can be coded.")
    frequencies = is_present + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += 2**PRECISION_BITS - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes blocks using a single table of normalised frequencies."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = np.repeat(symbols, frequencies)

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> EncodedBlocks:
        """Encode ``symbols`` as consecutive blocks of the given ``lengths``, which must be > 0."""
        grid = _LaneGrid(lengths)
        # Pad each block's last row with the most frequent symbol, which is the cheapest to encode.
        cells = np.full((grid.rows, LANES), self._frequency.argmax(), np.int32)
        cells.ravel()[grid.symbol_cells()] = symbols
        words = np.empty(cells.shape, "<u4")
        emitted = np.empty(cells.shape, bool)
        states = np.full((len(lengths), LANES), _MIN_STATE, np.uint64)
        for rows in grid.steps(backwards=True):
            state = states[: len(rows)]
            symbol = cells.take(rows, axis=0)
            frequency = self._frequency.take(symbol)
            if not frequency.all():
                raise ValueError("A symbol is missing from the frequency table.")
            needs_renorm = state >> (63 - PRECISION_BITS) >= frequency
            words[rows], emitted[rows] = state.astype(np.uint32), needs_renorm
            quotient, remainder = np.divmod(
                np.where(needs_renorm, state >> _WORD_BITS, state), frequency
            )
            state[:] = (
                (quotient << PRECISION_BITS) + remainder + self._first_slot.take(symbol)
            )
        word_indices = np.flatnonzero(emitted)
        word_counts = np.diff(np.searchsorted(word_indices, grid.row_bounds * LANES))
        return EncodedBlocks(
            lengths,
            states[np.argsort(grid.order)],
            word_counts,
            words.ravel()[word_indices],
        )

    def decode(self, blocks: EncodedBlocks) -> np.ndarray:
        """Decode all blocks. Raise ValueError if a block ends in the wrong state or offset."""
        grid = _LaneGrid(blocks.lengths)
        cells = np.empty((grid.rows, LANES), "<u4")
        word_offsets = lengths_to_offsets(blocks.word_counts)
        # Append a padding word so reads from a corrupt block succeed until the final check.
        words = np.append(blocks.words, np.uint32(0))
        states = blocks.states[grid.order]
        read_offsets = word_offsets[grid.order]
        for rows in grid.steps():
            state = states[: len(rows)].ravel()
            slot = state & (2**PRECISION_BITS - 1)
            symbol = self._symbol_at.take(slot.view(np.int64)).astype(np.intp)
            cells[rows] = symbol.reshape(-1, LANES)
            state >>= PRECISION_BITS
            state *= self._frequency.take(symbol)
            state += slot - self._first_slot.take(symbol)
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            read_counts = np.bincount(renorm_lanes // LANES, minlength=len(rows))
            next_words = words.take(
                concat_ranges(read_offsets[: len(rows)], read_counts), mode="clip"
            )
            state[renorm_lanes] = state[renorm_lanes] << _WORD_BITS | next_words
            read_offsets[: len(rows)] += read_counts
        if (states != _MIN_STATE).any() or (
            read_offsets != word_offsets[grid.order + 1]
        ).any():
            raise ValueError(
                "A block is damaged: its words don't lead back to the first state."
            )
        return cells.ravel()[grid.symbol_cells()]


class _LaneGrid:
    """Lays out blocks in rows of ``LANES`` symbols and iterates over them, longest block first."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths
        self._heights = -(-lengths // LANES)
        self.row_bounds = lengths_to_offsets(self._heights)
        self.rows = self.row_bounds[-1]
        self.order = np.argsort(-self._heights, kind="stable")

    def symbol_cells(self) -> np.ndarray:
        """Return the flat indices of the cells that hold symbols rather than padding."""
        return concat_ranges(self.row_bounds[:-1] * LANES, self._lengths)

    def steps(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """For each step, yield the row indices of the blocks long enough to be active."""
        first_rows = self.row_bounds[self.order]
        row_counts = self._heights[self.order]
        steps = np.arange(row_counts.max(initial=0))[:: -1 if backwards else 1]
        for step, n_active in zip(steps, np.searchsorted(-row_counts, -steps)):
            yield first_rows[:n_active] + step
