"""Split texts into passages and extract a fixed-length feature vector from each."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from moodmill.llm.arrays import flatten_binary, segment_ids, concat_ranges, run_starts

PASSAGE_BYTES = 768

# Unlisted bytes (the remaining ASCII symbols and control characters) form one additional class.
_BYTE_CLASSES = [
    b" \t",
    b"\n\v\f\r",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?'\"()-",
    bytes(range(128, 256)),
]
_EXPLICIT_BYTE_CLASSES = {
    byte: class_id for class_id, members in enumerate(_BYTE_CLASSES) for byte in members
}
_BYTE_CLASS_LOOKUP = np.array(
    [_EXPLICIT_BYTE_CLASSES.get(byte, len(_BYTE_CLASSES)) for byte in range(256)],
    np.uint8,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_BUCKETS = 256
_PASSAGES_PER_CHUNK = 512

NUM_FEATURES = 256 + _NUM_BYTE_CLASSES**2 + _WORD_BUCKETS + 3


class Passages:
    """Texts split evenly into passages of at most ``PASSAGE_BYTES``; an empty text has one passage."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, offsets = flatten_binary(texts)
        sizes = np.diff(offsets)
        self.counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
        text_ids = segment_ids(self.counts)
        positions = concat_ranges(np.zeros_like(sizes), self.counts)
        starts = (
            offsets[text_ids] + sizes[text_ids] * positions // self.counts[text_ids]
        )
        self._bounds = np.append(starts, offsets[-1])

    def features(self) -> Iterator[np.ndarray]:
        """Yield features in bounded chunks, with one row of ``NUM_FEATURES`` bytes per passage."""
        for start in range(0, len(self._bounds) - 1, _PASSAGES_PER_CHUNK):
            offsets = self._bounds[start : start + _PASSAGES_PER_CHUNK + 1]
            yield _extract_features(
                self._data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )


def _extract_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each passage's features, square-root scaled and quantized to uint8.

    The features are the relative frequencies of bytes, byte-class bigrams, word hash buckets and
    repeated words, followed by the relative passage length.
    """
    sizes = np.diff(offsets)
    passage_ids = segment_ids(sizes)
    passage_starts = offsets[:-1][sizes > 0]

    def histogram(
        row_ids: np.ndarray, values: np.ndarray | int = 0, num_bins: int = 1
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + values, minlength=len(sizes) * num_bins
        )
        return counts.reshape(-1, num_bins).astype(np.float32)

    byte_classes = _BYTE_CLASS_LOOKUP.take(data)
    prev_classes = np.roll(byte_classes, 1)
    prev_classes[passage_starts] = 0
    in_word = byte_classes > 1
    is_word_end = in_word & ~np.roll(in_word, -1)
    is_word_end[passage_starts - 1] = in_word[passage_starts - 1]
    word_starts = np.flatnonzero(in_word & (prev_classes <= 1))
    word_passage_ids = passage_ids[word_starts]
    word_keys = word_passage_ids << 32 | _hash_words(
        data, word_starts, np.flatnonzero(is_word_end) + 1 - word_starts
    )
    distinct_keys = np.sort(word_keys)
    distinct_keys = distinct_keys[run_starts(distinct_keys)]

    byte_count = sizes[:, None].astype(np.float32)
    word_count = histogram(word_passage_ids)
    class_bigrams = prev_classes * _NUM_BYTE_CLASSES + byte_classes
    byte_features = [
        histogram(passage_ids, data, 256),
        histogram(passage_ids, class_bigrams, _NUM_BYTE_CLASSES**2),
    ]
    word_features = [
        histogram(word_passage_ids, word_keys % _WORD_BUCKETS, _WORD_BUCKETS),
        histogram(word_passage_ids[1:][word_keys[1:] == word_keys[:-1]]),
        word_count - histogram(distinct_keys >> 32),
    ]
    normalized_features = np.hstack(
        [
            np.hstack(byte_features) / np.maximum(byte_count, 1),
            np.hstack(word_features) / np.maximum(word_count, 1),
            byte_count / PASSAGE_BYTES,
        ]
    )
    return np.rint(np.sqrt(normalized_features) * 255).astype(np.uint8)


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 32-bit hash of each word's length and first eight bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = lengths.astype(np.uint64)
    prefixes = byte_windows[starts] << 8 * (8 - np.minimum(lengths, 8))
    return (((prefixes ^ prefixes >> 32) + lengths) * 0x9E3779B97F4A7C15 >> 32).view(
        np.int64
    )
