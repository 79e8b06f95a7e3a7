"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from moodmill.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    chunk_slices,
    concat_ranges,
)

MAX_KNOWN_BYTES = 8 * 2**20
_JOINED_BYTES = 1024
_CALL_BYTES = 2**16


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_mask(string.ascii_letters.encode())
_ENDS_WORD = _byte_mask(b'\n!"#$%&)*,-./:;?')
# Lead bytes that cannot start whitespace. Multi-byte whitespace starts with C2, E1, E2 or E3.
_STARTS_WORD = _LETTER | _byte_mask(
    b"0123456789" + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class TextEncoder:
    """A faster way to get the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the space before a word, or between a word and its trailing
    punctuation. Texts are split at these boundaries and the pieces deduplicated, so each is
    tokenized only once. Up to ``MAX_KNOWN_BYTES`` of pieces are cached between calls. Other
    tokenizer types fall back to encoding whole texts. Truncation and padding are disabled.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_lengths(self._tokenizer)
        self._by_pieces = _supports_split_encoding(self._tokenizer)
        self._forget()

    @property
    def vocabulary_size(self) -> int:
        """The highest token id plus one."""
        return len(self._token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must be valid UTF-8."""
        if not self._by_pieces:
            ids, counts = self._encode_each(texts)
            return ids, lengths_to_offsets(counts)
        data, offsets = flatten_binary(texts)
        splits = _safe_split_offsets(data, offsets)
        cache_indices = self._numbers_of(binary_array(data, splits))
        starts = self._id_bounds[cache_indices]
        counts = self._id_bounds[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(splits, offsets)],
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._id_bounds = np.zeros(1, np.int64)

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any that are missing."""
        if self._pieces.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        distinct = pieces.dictionary_encode()
        matches = (
            pc.index_in(self._pieces, distinct.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        joinable = _starts_with_spaced_word(*flatten_binary(distinct.dictionary))
        for mask, encode in (
            (joinable, self._encode_joined),
            (~joinable, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = distinct.dictionary.take(misses)
            ids, counts = encode(new_pieces)
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._id_bounds = np.append(
                self._id_bounds, len(self._ids) + np.cumsum(counts)
            )
            self._ids = np.append(self._ids, ids)
        return cache_indices[distinct.indices.to_numpy()]

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the flattened ids and per-text token counts."""
        ids, counts = [np.zeros(0, np.uint32)], []
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), _CALL_BYTES):
            strings = texts[chunk].cast(pa.string()).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                ids.append(np.array(encoding.ids, np.uint32))
                counts.append(len(encoding))
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but concatenate space-prefixed words to reduce tokenizer overhead."""
        data, offsets = flatten_binary(words)
        chunk_starts = [
            chunk.start for chunk in chunk_slices(np.diff(offsets), _JOINED_BYTES)
        ]
        ids, _ = self._encode_each(binary_array(data, offsets[[*chunk_starts, -1]]))
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries, plus the split points within each text that no token spans."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & _STARTS_WORD.take(data[1:])
    is_split[offsets[offsets > 0] - 1] = False
    is_split[1:-1] |= _LETTER.take(data[:-1]) & _ENDS_WORD.take(data[1:])
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _starts_with_spaced_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag pieces that start with a space and a word, which can be safely appended to any text."""
    mask = np.diff(offsets) > 1
    starts = offsets[:-1][mask]
    mask[mask] = (data[starts] == ord(" ")) & _STARTS_WORD[data[starts + 1]]
    return mask


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, assuming the vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _supports_split_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding a text in pieces produces the same ids as encoding it whole."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    padded = pa.array([f"a{token.content}a" for token in added_tokens], pa.binary())
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and len(_safe_split_offsets(*flatten_binary(padded))) == len(added_tokens) + 1
    )
