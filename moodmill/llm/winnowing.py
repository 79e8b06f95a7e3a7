"""Word and k-gram hashing, and winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` values, based only on its contents."""
    hashes = values.astype(np.uint64)
    for shift in _doubling_shifts(length):
        mixed = hashes[:-shift] * _ODD_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[shift:]
        mixed *= _ODD_MULTIPLIER
        hashes = mixed
    return hashes


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties.

    Selection depends only on a window's contents, so identical windows select the same hash
    wherever they occur. Only the upper 32 bits are compared; the lower 32 store the position.
    """
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window_size):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``length`` by merging it with a shifted copy."""
    window_size = 1
    while window_size < length:
        shift = min(window_size, length - window_size)
        window_size += shift
        yield shift
