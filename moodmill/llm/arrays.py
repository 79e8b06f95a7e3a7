"""Helpers for ragged arrays stored as flat values plus offsets, including Arrow conversions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all ``keys`` are constant."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def chunk_slices(sizes: ArrayLike, target_size: int) -> Iterator[slice]:
    """Return contiguous slices, each exceeding ``target_size`` by less than its last item's size."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so that each holds about ``max_bytes`` of the given binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from (batch[chunk] for chunk in chunk_slices(sizes + 1, max_bytes))


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat elements and offsets of a list array, which must not contain nulls."""
    return values.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(values).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, without copying contiguous data."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(elements: np.ndarray | pa.Array, offsets: ArrayLike) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``elements``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)
