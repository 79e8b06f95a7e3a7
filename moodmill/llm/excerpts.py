"""Find every duplicate window in a corpus by partitioning candidates into small blocks.

A corpus-wide index would find every repeated window, but is too large for one task. Instead, each
window gets an *anchor* as its blocking key: the hash of one of its k-grams, selected by winnowing,
so identical windows share an anchor. Consecutive windows with the same anchor form an *excerpt*.
Excerpts whose anchor occurs only once cannot contain a repeat and are dropped. The rest are
shuffled into blocks by anchor, where the caller finds exact repeats with a suffix array. Hashes are
used only for partitioning.

An anchor with more than ``group_size`` excerpts is *skewed*. Its excerpts are salted across several
blocks. Each block forwards one representative per distinct window to another pass, which uses
longer k-grams to separate them. Eventually the k-gram covers the whole window, and each pass keeps
one window in ``group_size``. This bounds the block size and ensures that any two identical windows
are compared, either directly or through their representatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    Batches,
    flatten_binary,
    segment_ids,
    chunk_slices,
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
from moodmill.llm.suffixes import SuffixArray
from moodmill.llm.winnowing import ngram_hashes, winnow, word_hashes

GROUP_SIZE = 512

_BATCH_BYTES = 2**20
_BLOCK_BYTES = 2**17
_WINDOWS_PER_CHUNK = 2**16
# Periodic text keeps the same anchor throughout, so split its excerpts at this interval.
_MAX_PERIODIC_WINDOWS = 1024
# Each pass divides the number of candidate k-grams per window by this factor.
_NARROWING = 20

_EXCERPT_KEY = ["row_key", "offset"]


@dataclass(frozen=True)
class TextUnits:
    """The unit of window length, defined by how text is split, joined, hashed and indexed."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    numbers: Callable[[Sequence], np.ndarray]
    index: Callable[[pa.Array], SuffixArray]


def _index_bytes(texts: pa.Array) -> SuffixArray:
    data, offsets = flatten_binary(texts)
    return SuffixArray(data, np.diff(offsets))


def _index_words(texts: pa.Array) -> SuffixArray:
    words = pc.split_pattern(texts, b" ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    return SuffixArray(word_ids, pc.list_value_length(words).to_numpy())


BYTES = TextUnits(
    bytes, bytes, b"", partial(np.frombuffer, dtype=np.uint8), _index_bytes
)
WORDS = TextUnits(bytes.split, b" ".join, b" ", word_hashes, _index_words)


class Repeats(NamedTuple):
    """Repeated spans in a block, each with an excerpt index, start, length and optional label."""

    excerpt: np.ndarray
    start: np.ndarray
    length: np.ndarray
    label: pa.Array | None = None


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for finding all repeats of ``window`` units in blocks of excerpts.

    ``find`` receives a block's suffix array. The spans it returns must cover every window that
    occurs more than once in that block.
    """

    units: TextUnits
    window: int
    find: Callable[[SuffixArray], Repeats]
    group_size: int = GROUP_SIZE

    def __post_init__(self) -> None:
        if self.window < 1 or self.group_size < 4:
            raise ValueError(
                "A window needs at least one unit, and a group four excerpts."
            )


def find_repeats(docs: DataFrame, search: RepeatSearch, output_dir: str) -> DataFrame:
    """Return repeats in ``docs`` as (row_key, start, end, label), stored in ``output_dir``."""
    texts = docs.select(row_key(), F.lit(0).alias("offset"), utf8_bytes())
    choices = search.window - max(search.window // 6, min(8, search.window)) + 1
    repeats_by_pass = []
    while True:
        anchors = texts.mapInArrow(
            partial(_compute_anchors, search, choices),
            extend_schema(
                texts, _EXCERPT_KEY, "first INT, windows INT, anchor BIGINT, times INT"
            ),
        )
        candidates = written(
            _find_candidate_excerpts(written(anchors, output_dir), search.group_size),
            output_dir,
        )
        results = written(
            _search_blocks(
                texts.join(_with_shuffle_hint(candidates), _EXCERPT_KEY), search
            ),
            output_dir,
        )
        repeats_by_pass.append(results.where("text IS NULL").drop("text"))
        texts = results.where("text IS NOT NULL").selectExpr(
            "row_key", "start AS offset", "text"
        )
        if texts.isEmpty():
            return reduce(DataFrame.unionByName, repeats_by_pass)
        choices = max(choices // _NARROWING, 1)


def remove_repeats(docs: DataFrame, repeats: DataFrame, units: TextUnits) -> DataFrame:
    """Remove repeated spans from each document.

    Returns one row per input row: doc_id, merged ``spans``, n_units, ``kept`` bytes and n_removed.
    """
    texts = docs.select(row_key(), utf8_bytes())
    spans = written(merge_spans(repeats, "row_key"))
    texts_with_spans = texts.join(_with_shuffle_hint(spans), "row_key", "left").select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans"), "text"
    )
    schema = extend_schema(
        texts_with_spans, ["doc_id", "spans"], "n_units BIGINT, kept BINARY"
    )
    cleaned = texts_with_spans.mapInArrow(partial(_remove_spans, units), schema)
    return cleaned.withColumn("n_removed", total_span_length("spans"))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals, already sorted by start, into (starts, lengths)."""
    if not len(starts):
        return starts, ends
    max_ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > max_ends[:-1]
    starts = starts[np.append(True, gaps)]
    return starts, max_ends[np.append(gaps, True)] - starts


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Prevent a broadcast: these tables grow with the corpus, and file sizes underestimate them."""
    return df.hint("shuffle_hash")


def _find_candidate_excerpts(anchors: DataFrame, group_size: int) -> DataFrame:
    """Collect each text's excerpts that have a repeated anchor, with that anchor's salt count."""
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("times").alias("times"),
            F.ceil(F.count("*") / group_size).alias("salts"),
        )
        .where("times > 1")
        .drop("times")
    )
    candidates = F.collect_set(F.struct("first", "windows", "anchor", "salts")).alias(
        "wanted"
    )
    return (
        anchors.join(repeated_anchors, "anchor").groupBy(_EXCERPT_KEY).agg(candidates)
    )


def _search_blocks(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Partition excerpts by salted anchor and search them for repeats.

    Output rows with null ``text`` are repeats; the others are input for the next pass.
    """
    excerpts = texts.mapInArrow(
        partial(_extract_excerpts, search),
        extend_schema(texts, _EXCERPT_KEY, "anchor BIGINT, salts BIGINT, text BINARY"),
    )
    return (
        excerpts.withColumn("salt", F.pmod(F.xxhash64(*_EXCERPT_KEY, "salts"), "salts"))
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor", "salt")
        .mapInArrow(
            partial(_search_batches, search),
            extend_schema(
                texts, ["row_key"], "start INT, end INT, label BINARY, text BINARY"
            ),
        )
    )


def _compute_anchors(search: RepeatSearch, choices: int, batches: Batches) -> Batches:
    """Yield each excerpt's first window, window count, anchor and anchor occurrence count."""
    window = search.window
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        parts = []
        for row, text in enumerate(batch["text"].to_pylist()):
            encoded = search.units.numbers(search.units.split(text))
            for offset in range(0, len(encoded) - window + 1, _WINDOWS_PER_CHUNK):
                chunk = encoded[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
                hashes = ngram_hashes(chunk, window - choices + 1)
                positions = winnow(hashes, choices)
                changes = run_starts(positions)
                ends = np.append(changes[1:], len(positions))
                rows = np.full(len(changes), row)
                parts.append(
                    (rows, offset + changes, offset + ends, hashes[positions[changes]])
                )
        if parts:
            rows, starts, ends, anchors = map(np.concatenate, zip(*parts))
            run_idx = run_starts(rows, anchors, starts // _MAX_PERIODIC_WINDOWS)
            counts = np.diff(run_idx, append=len(rows))
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows[run_idx]) for name in _EXCERPT_KEY},
                    "first": pa.array(starts[run_idx], pa.int32()),
                    "windows": pa.array(
                        ends[run_idx + counts - 1] - starts[run_idx], pa.int32()
                    ),
                    "anchor": anchors[run_idx].view(np.int64),
                    "times": pa.array(counts, pa.int32()),
                }
            )


def _extract_excerpts(search: RepeatSearch, batches: Batches) -> Batches:
    """Slice each candidate excerpt out of its source text, producing one row per excerpt."""
    split = search.units.split
    join = search.units.join
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        counts = pc.list_value_length(batch["wanted"]).to_numpy()
        first, windows, anchor, salts = batch["wanted"].flatten().flatten()
        spans = zip(
            first.to_numpy().tolist(), (windows.to_numpy() + search.window - 1).tolist()
        )
        texts = []
        for text, count in zip(batch["text"].to_pylist(), counts):
            units = split(text)
            texts += [
                join(units[pos : pos + size])
                for _, (pos, size) in zip(range(count), spans)
            ]
        keys = batch.select(_EXCERPT_KEY).take(segment_ids(counts))
        offsets = pc.add(keys["offset"], first)
        yield pa.record_batch(
            [keys["row_key"], offsets, anchor, salts, pa.array(texts, pa.binary())],
            [*_EXCERPT_KEY, "anchor", "salts", "text"],
        )


def _pack_blocks(batches: Batches) -> Batches:
    """Pack sorted excerpts into blocks of about ``_BLOCK_BYTES`` without splitting a group."""
    pending = []
    for batch in split_batches(batches, "text", 4 * _BATCH_BYTES):
        rows = pa.concat_batches([*pending, batch])
        group_starts = run_starts(rows["anchor"].to_numpy(), rows["salt"].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), group_starts)
        bounds = np.append(group_starts, len(rows))
        blocks = [
            rows[bounds[s.start] : bounds[s.stop]]
            for s in chunk_slices(sizes, _BLOCK_BYTES)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _search_batches(search: RepeatSearch, batches: Batches) -> Batches:
    """Search each block for repeats.

    Only two copies of an excerpt need indexing; results for the second apply to any further copies.
    """
    for block in _pack_blocks(batches):
        text_ids = block["text"].dictionary_encode().indices.to_numpy()
        order = np.argsort(text_ids, kind="stable")
        copy_counts = np.bincount(text_ids)
        copy_rank = concat_ranges(np.zeros_like(copy_counts), copy_counts)
        selected = np.flatnonzero(copy_rank < 2)
        multiplicity = np.diff(selected, append=len(block))

        texts = block["text"].take(order[selected])
        index = search.units.index(texts)
        repeats = search.find(index)
        repeat_idx = segment_ids(multiplicity[repeats.excerpt])
        row_idx = order[
            concat_ranges(selected[repeats.excerpt], multiplicity[repeats.excerpt])
        ]
        labels = None if repeats.label is None else repeats.label.take(repeat_idx)
        yield _build_result_batch(
            block,
            row_idx,
            repeats.start[repeat_idx],
            repeats.length[repeat_idx],
            labels=labels,
        )

        is_skewed = block["salts"].to_numpy()[order[selected]] > 1
        if is_skewed.any():
            text_idx, starts, span_texts = _representative_spans(
                search, texts, index, is_skewed
            )
            yield _build_result_batch(
                block, order[selected[text_idx]], starts, 0, texts=span_texts
            )


def _representative_spans(
    search: RepeatSearch, texts: pa.Array, index: SuffixArray, is_skewed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Find spans that cover each distinct window of the skewed excerpts exactly once.

    Returns each span's index into ``texts``, start position and content.
    """
    windows, lcp = index.sorted_windows(search.window, is_skewed)
    first_seen = np.sort(
        np.minimum.reduceat(windows, np.flatnonzero(np.roll(lcp, 1) == 0))
    )
    positions, counts = merge_intervals(first_seen, first_seen + 1)
    text_idx, starts = index.locate(positions)
    span_texts = [
        search.units.join(
            search.units.split(text)[start : start + count + search.window - 1]
        )
        for text, start, count in zip(texts.take(text_idx).to_pylist(), starts, counts)
    ]
    return text_idx, starts, pa.array(span_texts, pa.binary())


def _build_result_batch(
    block: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray | int,
    lengths: np.ndarray | int,
    labels: pa.Array | None = None,
    texts: pa.Array | None = None,
) -> pa.RecordBatch:
    starts = block["offset"].to_numpy()[row_idx] + starts
    nulls = pa.nulls(len(row_idx), pa.binary())
    return pa.record_batch(
        {
            "row_key": block["row_key"].take(row_idx),
            "start": pa.array(starts, pa.int32()),
            "end": pa.array(starts + lengths, pa.int32()),
            "label": nulls if labels is None else labels,
            "text": nulls if texts is None else texts,
        }
    )


def _remove_spans(units: TextUnits, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        unit_counts, cleaned_texts = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            tokens = units.split(text)
            unit_counts.append(len(tokens))
            segments = (units.join(tokens[gap]) for gap in _gaps(spans, len(tokens)))
            cleaned_texts.append(units.separator.join(segments))
        yield (
            batch.select(["doc_id", "spans"])
            .append_column("n_units", pa.array(unit_counts, pa.int64()))
            .append_column("kept", pa.array(cleaned_texts, pa.binary()))
        )


def _gaps(spans: list[dict[str, int]], size: int) -> Iterator[slice]:
    """Return the slices of a text of ``size`` units that the sorted ``spans`` do not cover."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), size]
    return (slice(start, end) for start, end in zip(starts, ends) if start < end)
