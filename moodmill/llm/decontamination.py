"""Detect benchmark contamination in training documents using winnowing fingerprints.

Documents and benchmark items both keep the minimum k-gram hash of every window, so a shared window
yields the same fingerprint at the same word. Each fingerprint includes its context words. The two
sides are joined on the fingerprint, and each candidate match is extended word by word in both
directions and kept if it covers a full window. This finds every shared window, and hash collisions
cannot cause false positives.

The corpus is scanned once and never shuffled: a bounded-size Bloom filter drops nearly all
non-matching fingerprints before the join. An oversized benchmark only makes it less selective.
"""

from __future__ import annotations

import string
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
)
from moodmill.llm.frames import (
    total_span_length,
    merge_spans,
    row_key,
    extend_schema,
    utf8_bytes,
    written,
)
from moodmill.llm.winnowing import ngram_hashes, winnow, word_hashes
from moodmill.session import broadcast_if_small, temporary_folder

MAX_FILTER_SLOTS = 2**22
MAX_BROADCAST_ROWS = 100_000

_BATCH_BYTES = 2**18
_FINGERPRINT = (
    "position INT, window INT, hash BIGINT, before ARRAY<BINARY>, after ARRAY<BINARY>"
)
# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_NORMALISED = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)).lower()
# Three 6-bit fields of a hash select the Bloom filter bits; the higher bits select the slot.
_BIT_FIELDS = (16, 22, 28)
_SLOT_FIELD = 34


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find spans in ``docs`` that match ``window`` consecutive words of a ``benchmark`` item.

    ``docs`` has columns (doc_id, text) and ``benchmark`` has (item_id, text). Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A non-empty item shorter
    than ``window`` must match in full.

    Returns one row per input row: doc_id, text_hash, n_words, n_hit, ``spans`` (half-open ranges of
    matched words) and the sorted, distinct ``item_ids``. Null text is treated as empty on both
    sides. Duplicate documents get the same result, and a null doc_id is treated as a regular id.
    An item with a null id still matches but is omitted from ``item_ids``. Other columns are
    ignored. An empty benchmark produces no matches, and empty ``docs`` produces no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select("item_id", utf8_bytes())
    texts = docs.select(row_key(), utf8_bytes())
    with temporary_folder(docs.sparkSession, "contamination") as temp_dir:
        item_fingerprints = items.mapInArrow(
            partial(_item_fingerprints, window),
            extend_schema(items, ["item_id"], _FINGERPRINT),
        )
        item_fingerprints = written(
            item_fingerprints.drop("position").distinct(), temp_dir
        )
        # One row per window length, so this collects at most ``window`` rows.
        counts = dict(item_fingerprints.groupBy("window").count().collect())
        bloom = _build_bloom_filter(item_fingerprints, sum(counts.values()))
        doc_fingerprints = texts.mapInArrow(
            partial(_document_fingerprints, sorted(counts), bloom),
            extend_schema(texts, ["row_key"], _FINGERPRINT),
        )
        doc_fingerprints = written(doc_fingerprints, temp_dir)
        if sum(counts.values()) <= MAX_BROADCAST_ROWS:
            item_fingerprints = item_fingerprints.hint("broadcast")
        item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
        hits = merge_spans(
            _extend_matches(doc_fingerprints, item_fingerprints), "row_key", item_ids
        )
        spans = F.coalesce("spans", F.array())
        return written(
            doc_fingerprints.where("hash IS NULL")
            .join(hits, "row_key", "left")
            .select(
                "row_key.*",
                F.col("position").cast("long").alias("n_words"),
                total_span_length(spans).alias("n_hit"),
                spans.alias("spans"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
            )
        )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` match, keeping all columns."""
    hit_keys = findings.where("n_hit > 0").select(
        F.struct("doc_id", "text_hash").alias("row_key")
    )
    keyed = docs.select(row_key(), F.struct("*").alias("row"))
    clean = keyed.join(
        broadcast_if_small(hit_keys, MAX_BROADCAST_ROWS), "row_key", "left_anti"
    )
    return clean.select("row.*")


def _extend_matches(doc_df: DataFrame, item_df: DataFrame) -> DataFrame:
    """Return (row_key, item_id, start, end) for fingerprint matches that cover a full window."""

    def match_length(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"item_{side}", lambda a, b: F.coalesce(a == b, F.lit(False))
        )
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    item_df = item_df.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    return (
        doc_df.join(item_df, ["hash", "window"])
        .withColumn("start", F.col("position") - match_length("before"))
        .withColumn("end", F.col("position") + match_length("after"))
        .where(F.col("end") - F.col("start") >= F.col("window"))
    )


def _build_bloom_filter(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets three bits of a 64-bit slot.

    Allocates at least one slot per fingerprint, capped at ``MAX_FILTER_SLOTS``.
    """
    n_slots = min(2 ** n_fingerprints.bit_length(), MAX_FILTER_SLOTS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {pos}) & 63))" for pos in _BIT_FIELDS
    )
    slot = F.shiftright("hash", _SLOT_FIELD).bitwiseAND(n_slots - 1)
    slot_masks = fingerprints.groupBy(slot).agg(F.bit_or(F.expr(mask))).toArrow()
    slots = np.zeros(n_slots, np.int64)
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return slots


def _bloom_might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    mask = np.bitwise_or.reduce([1 << (hashes >> pos & 63) for pos in _BIT_FIELDS])
    return bloom[hashes >> _SLOT_FIELD & len(bloom) - 1] & mask == mask


class _WordBatch:
    """A batch of (key, text) rows, tokenised into one flat list of words."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        tokenised = [
            text.translate(_NORMALISED).split() for text in batch["text"].to_pylist()
        ]
        self.counts = np.array([len(words) for words in tokenised])
        self._keys = batch.drop_columns("text")
        self._bounds = lengths_to_offsets(self.counts)
        self._words = list(chain.from_iterable(tokenised))
        self._hashes = word_hashes(self._words)

    def fingerprints(
        self, window: int, texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint positions and hashes for the rows selected by the ``texts`` mask.

        Each selected text must have at least ``window`` words.
        """
        ngrams_per_window = (window + 1) // 2
        hashes = ngram_hashes(self._hashes, window - ngrams_per_window + 1)
        window_starts = concat_ranges(
            self._bounds[:-1][texts], self.counts[texts] - window + 1
        )
        positions = winnow(hashes, ngrams_per_window)[window_starts]
        positions = positions[run_starts(positions)]
        return positions, hashes[positions].view(np.int64)

    def rows(
        self, window: int, positions: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        """Build fingerprint rows with all context words a window could cover, nearest first."""
        row_idx = np.searchsorted(self._bounds, positions, side="right") - 1
        starts = np.maximum(positions - (window - 1) // 2, self._bounds[row_idx])
        ends = np.minimum(positions + window, self._bounds[row_idx + 1])
        before = [self._words[start:pos][::-1] for start, pos in zip(starts, positions)]
        after = [self._words[pos:end] for pos, end in zip(positions, ends)]
        windows = np.full(len(positions), window)
        return self._batch(
            row_idx, positions - self._bounds[row_idx], windows, hashes, before, after
        )

    def end_marks(self) -> pa.RecordBatch:
        """Build one sentinel row per text, with a null hash and the word count as its position."""
        nulls = [None] * len(self.counts)
        return self._batch(np.arange(len(self.counts)), self.counts, *[nulls] * 4)

    def _batch(self, texts: np.ndarray, *columns: np.ndarray | list) -> pa.RecordBatch:
        word_list_type = pa.list_(pa.binary())
        types = [pa.int32(), pa.int32(), pa.int64(), word_list_type, word_list_type]
        names = [
            *self._keys.column_names,
            "position",
            "window",
            "hash",
            "before",
            "after",
        ]
        return pa.record_batch(
            [self._keys[0].take(texts), *map(pa.array, columns, types)], names
        )


def _item_fingerprints(window: int, batches: Batches) -> Batches:
    for word_batch in map(_WordBatch, split_batches(batches, "text", _BATCH_BYTES)):
        windows = np.minimum(word_batch.counts, window)
        for length in np.unique(windows[windows > 0]).tolist():
            yield word_batch.rows(
                length, *word_batch.fingerprints(length, windows == length)
            )


def _document_fingerprints(
    windows: list[int], bloom: np.ndarray, batches: Batches
) -> Batches:
    for word_batch in map(_WordBatch, split_batches(batches, "text", _BATCH_BYTES)):
        yield word_batch.end_marks()
        for window in windows:
            positions, hashes = word_batch.fingerprints(
                window, word_batch.counts >= window
            )
            is_candidate = _bloom_might_contain(bloom, hashes)
            yield word_batch.rows(window, positions[is_candidate], hashes[is_candidate])
