"""Byte-level prediction by partial matching (PPM) with static counts (method C: Moffat, 1990).

An *n-gram* is a byte and the ``order`` preceding bytes, packed into an integer with the last byte
least significant. A context tree *node* is an n-gram suffix prefixed with a sentinel 1 bit, so
shifting a node right by one byte gives its context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from moodmill.llm.arrays import flatten_binary, run_starts

MAX_ORDER = 6
# Pads contexts at the start of a text. This byte never occurs in UTF-8 and is never predicted.
START = 0xFF

_GRAMS_AT_ONCE = 2**21


def iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of all texts in bounded chunks, with the text offsets within each chunk."""
    data, offsets = flatten_binary(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), START)
    offsets = offsets + order * np.arange(len(offsets))
    for chunk_start in range(0, len(padded) - order, _GRAMS_AT_ONCE):
        chunk_size = min(_GRAMS_AT_ONCE, len(padded) - order - chunk_start)
        ngrams = np.zeros(chunk_size, np.uint32 if order < 4 else np.int64)
        for i in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[chunk_start + i : chunk_start + i + chunk_size]
        yield ngrams, np.clip(offsets - chunk_start, 0, chunk_size)


def suffix_node_keys(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the node key for the last ``length`` bytes of each n-gram."""
    return ngrams % 256**length + 256**length


class ContextTree:
    """Next-byte counts for contexts of every length up to ``order``.

    ``nodes`` must contain every suffix of each node. Pruning at any count threshold preserves this.
    """

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_indices = np.argsort(nodes)
        self._order = order
        self._nodes = nodes[sort_indices]
        self._counts = counts[sort_indices]
        context_starts = run_starts(self._nodes >> 8)
        self._contexts = self._nodes[context_starts] >> 8
        # A context's escape count is the number of distinct bytes that follow it.
        self._escapes = np.diff(context_starts, append=len(nodes))
        self._totals = np.add.reduceat(self._counts, context_starts) + self._escapes
        suffix_counts = np.ones(len(nodes), np.int64)
        for length in range(1, order + 1):
            level_mask = self._nodes >> 8 * (length + 1) == 1
            indices, _ = _lookup_sorted(
                self._nodes, suffix_node_keys(self._nodes[level_mask], length)
            )
            suffix_counts[level_mask] = self._counts[indices]
        # PPM exclusion: an escape removes this context's bytes from the next shorter context's total.
        self._ruled_out = np.add.reduceat(suffix_counts, context_starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        Includes the cost of escaping to the longest context that has a count for that byte.
        """
        bits = np.zeros(len(ngrams))
        pending = np.flatnonzero(ngrams & 0xFF != START)
        excluded_counts = np.zeros(len(pending), np.int64)
        for length in range(self._order + 1, 0, -1):
            nodes = suffix_node_keys(ngrams[pending], length)
            node_indices, has_node = _lookup_sorted(self._nodes, nodes)
            context_indices, has_context = _lookup_sorted(self._contexts, nodes >> 8)
            counts = np.where(
                has_node, self._counts[node_indices], self._escapes[context_indices]
            )
            totals = self._totals[context_indices] - excluded_counts
            bits[pending[has_context]] += np.log2(
                totals[has_context] / counts[has_context]
            )
            excluded_counts = np.where(
                has_context, self._ruled_out[context_indices], 0
            )[~has_node]
            pending = pending[~has_node]
        bits[pending] += np.log2(256 - excluded_counts)
        return bits


def _lookup_sorted(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys``, returning in-bounds indices and a mask of exact matches."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return indices, keys[indices] == query_keys
