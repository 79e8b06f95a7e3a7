"""Byte-level deduplication of maximal repeats using an enhanced suffix array's LCP interval tree.

Follows Abouelhoda, Kurtz and Ohlebusch (2004). Suffixes with a common prefix form an interval of
the suffix array. These intervals nest into a tree, traversed bottom-up in one stack-based scan.
An interval's longest common prefix (LCP) can't be extended to the right. If the bytes preceding
its suffixes differ, it can't be extended to the left either: it is a maximal repeat, and the
interval lists all its occurrences. ``excerpts`` splits the corpus into blocks small enough to
index.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm import excerpts
from moodmill.llm.arrays import segment_ids, concat_ranges
from moodmill.llm.excerpts import Repeats, RepeatSearch, merge_intervals
from moodmill.llm.frames import written
from moodmill.llm.suffixes import SuffixArray
from moodmill.session import temporary_folder

_DIVERSE = -1


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, group_size: int = excerpts.GROUP_SIZE
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position.

    Text is compared as UTF-8, and matches never cross documents. Matches are found on the original
    input, and all occurrences are removed, including overlapping ones and those in one document.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, ``spans`` (the
    maximal removed half-open byte ranges) and ``kept``, which is binary because a span may end
    mid-character. Null text is treated as empty. Duplicate rows match each other, and rows with a
    null id are processed normally. Other columns are ignored, and empty input gives empty output.
    """
    find_fn = partial(_covered_runs, min_bytes=min_bytes)
    search = RepeatSearch(excerpts.BYTES, min_bytes, find_fn, group_size)
    with temporary_folder(docs.sparkSession, "repeats") as folder:
        repeats_df = excerpts.find_repeats(docs, search, folder)
        deduped_df = excerpts.remove_repeats(docs, repeats_df, excerpts.BYTES)
    return deduped_df.select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "spans", "kept"
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 400, group_size: int = excerpts.GROUP_SIZE
) -> DataFrame:
    """Return (repeat_id, length, doc_id, start) for each occurrence of a repeated substring.

    Occurrences in a group share the same ``length`` bytes (at least ``min_bytes``), and together
    the groups cover exactly what ``remove_repeated_bytes`` removes. A block contains only fragments
    of a long repeat, so overlapping fragments with the same occurrences are merged. A repeat stays
    split where additional occurrences share a long part of it. A repeat with more than
    ``group_size`` occurrences may also produce smaller groups listing a subset of them. Nulls and
    duplicate rows are handled as in ``remove_repeated_bytes``.
    """
    find_fn = partial(_occurrences, min_bytes=min_bytes)
    search = RepeatSearch(excerpts.BYTES, min_bytes, find_fn, group_size)
    with temporary_folder(docs.sparkSession, "repeats") as folder:
        repeats_df = written(
            excerpts.find_repeats(docs, search, folder).distinct(), folder
        )
        origins_df = repeats_df.groupBy("label").agg(F.min("start").alias("origin"))
        occurrences_df = repeats_df.join(origins_df, "label").withColumn(
            "lead", F.expr("start - origin")
        )
        occurrences_df = written(occurrences_df, folder)
        return written(
            occurrences_df.join(_merge_piece_chains(occurrences_df), "label").select(
                F.lower(F.hex("label")).alias("repeat_id"),
                "length",
                "row_key.doc_id",
                "start",
            )
        )


def _merge_piece_chains(occurrences_df: DataFrame) -> DataFrame:
    """Return the first label and total length of each chain of fragments with equal occurrences."""
    occurrence_hash = F.xxhash64("row_key", "lead").cast("decimal(20, 0)")
    fragments_df = occurrences_df.groupBy("label", "origin").agg(
        F.struct(F.sum(occurrence_hash), F.min("row_key"), F.count("*")).alias(
            "layout"
        ),
        F.min("end").alias("end"),
    )
    layout_window = Window.partitionBy("layout").orderBy("origin", "end")
    prev_max_end = F.max("end").over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments_df.withColumn("apart", prev_max_end < F.col("origin"))
        .withColumn("chain", F.count_if("apart").over(layout_window))
        .groupBy("layout", "chain")
        .agg(
            F.min_by("label", F.struct("origin", "end")).alias("label"),
            (F.max("end") - F.min("origin")).alias("length"),
        )
    )


class IntervalTree:
    """The maximal repeats of at least ``min_bytes`` bytes in an indexed block of texts.

    ``intervals`` holds (start, end, length) for each repeat in post-order (children before
    parents). A repeat's occurrences are ``suffixes[start:end]``.
    """

    def __init__(self, index: SuffixArray, min_bytes: int) -> None:
        suffixes, lcp = index.sorted_windows(min_bytes)
        # Each text is preceded by a separator, which differs from every other symbol.
        prev_symbols = index.text[suffixes - 1]

        # Skip subtrees whose suffixes are all preceded by the same byte, which is most of them.
        subtree_ids = np.cumsum(lcp == 0) - (lcp == 0)
        left_differs = (lcp[:-1] > 0) & (prev_symbols[:-1] != prev_symbols[1:])
        should_visit = np.isin(
            subtree_ids, subtree_ids[:-1][left_differs], kind="table"
        )
        self.suffixes = suffixes[should_visit]
        self.intervals = _left_diverse_intervals(
            lcp[should_visit].tolist(), prev_symbols[should_visit].tolist()
        )


def _left_diverse_intervals(
    lcp: list[int], prev_symbols: list[int]
) -> list[tuple[int, int, int]]:
    """Return the LCP intervals whose suffixes are not all preceded by the same byte.

    ``lcp`` holds each suffix's common prefix length with the next. Each stack entry is an open
    interval: its prefix length, its start index and the byte preceding all its suffixes so far.
    """
    intervals = []
    stack = [[0, 0, _DIVERSE]]
    for i, (depth, left_symbol) in enumerate(zip(lcp, prev_symbols)):
        start = i
        while stack[-1][0] > depth:
            length, start, interval_symbol = stack.pop()
            if left_symbol != interval_symbol:
                left_symbol = _DIVERSE
            if left_symbol == _DIVERSE:
                intervals.append((start, i + 1, length))
        if stack[-1][0] < depth:
            stack.append([depth, start, left_symbol])
        elif stack[-1][2] != left_symbol:
            stack[-1][2] = _DIVERSE
    return intervals


def _covered_runs(index: SuffixArray, min_bytes: int) -> Repeats:
    """Return the merged spans covering all occurrences of a block's maximal repeats."""
    tree = IntervalTree(index, min_bytes)
    max_lengths = np.zeros(len(tree.suffixes), np.int64)
    for start, end, length in reversed(tree.intervals):
        max_lengths[start:end] = length
    order = np.argsort(tree.suffixes)
    starts, lengths = merge_intervals(
        tree.suffixes[order], (tree.suffixes + max_lengths)[order]
    )
    return Repeats(*index.locate(starts), lengths)


def _occurrences(index: SuffixArray, min_bytes: int) -> Repeats:
    """Return every occurrence of a block's maximal repeats, labelled by content hash."""
    tree = IntervalTree(index, min_bytes)
    starts, ends, lengths = np.array(tree.intervals, np.int64).reshape(-1, 3).T
    text_bytes = (index.text - len(index.lengths)).astype(np.uint8)
    positions = tree.suffixes[starts]
    labels = [
        xxhash.xxh3_128_digest(text_bytes[pos : pos + size])
        for pos, size in zip(positions, lengths)
    ]
    repeat_ids = segment_ids(ends - starts)
    locations = index.locate(tree.suffixes[concat_ranges(starts, ends - starts)])
    return Repeats(
        *locations, lengths[repeat_ids], pa.array(labels, pa.binary()).take(repeat_ids)
    )
