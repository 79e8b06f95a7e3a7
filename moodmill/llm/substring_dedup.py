"""Word-level deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi, Zobel, 2010).

The corpus is its own reference. ``excerpts`` splits it into reference blocks so that each document
segment is compared with every block that could yield a long factor; factors from any other block
would be too short to matter. Each block is indexed by a suffix array over its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm import excerpts
from moodmill.llm.arrays import concat_ranges
from moodmill.llm.excerpts import Repeats, RepeatSearch, merge_intervals
from moodmill.llm.suffixes import SuffixArray
from moodmill.session import temporary_folder


def remove_repeated_words(
    docs: DataFrame, min_words: int = 35, group_size: int = excerpts.GROUP_SIZE
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs at another position.

    Words are split on ASCII whitespace and compared verbatim. Matches are found on the original
    input, and all occurrences are removed, including overlapping ones and those in one document.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, ``spans`` (the
    removed half-open word ranges) and ``text`` (the remaining words, joined by single spaces).
    Null text is treated as empty. Duplicate rows match each other, and rows with a null id are
    processed normally. Other columns are ignored, and empty input gives empty output.
    """
    find_fn = partial(long_factors, min_words=min_words)
    search = RepeatSearch(excerpts.WORDS, min_words, find_fn, group_size)
    with temporary_folder(docs.sparkSession, "factors") as folder:
        factors_df = excerpts.find_repeats(docs, search, folder)
        deduped_df = excerpts.remove_repeats(docs, factors_df, excerpts.WORDS)
    text = F.col("kept").cast("string").alias("text")
    return deduped_df.select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", "spans", text
    )


@dataclass(frozen=True)
class ReferenceIndex:
    """A reference block of texts, indexed by a suffix array."""

    index: SuffixArray

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        index = self.index
        rank = index.rank[positions]
        # Separators sort first, so every word's suffix has a predecessor. The last suffix has no
        # successor.
        prev_suffix = index.order[rank - 1]
        next_suffix = index.order[
            np.where(rank + 1 < len(index.order), rank + 1, rank - 1)
        ]
        return np.maximum(
            *(
                index.common_prefix(positions, other)
                for other in (prev_suffix, next_suffix)
            )
        )

    def factorise(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily parse all texts and return each factor's start, end and end-of-text position.

        A factor is the longest match starting where the previous factor ended. An unmatched word
        is a literal, represented as an empty factor. All texts are parsed in lockstep.
        """
        pos = self.index.starts
        text_end = self.index.starts + self.index.lengths
        factors = []
        while len(pos):
            end = pos + self.longest_match(pos)
            factors.append((pos, end, text_end))
            pos = np.maximum(end, pos + 1)
            pos, text_end = pos[pos < text_end], text_end[pos < text_end]
        return tuple(map(np.concatenate, zip(*factors)))


def long_factors(index: SuffixArray, min_words: int) -> Repeats:
    """Return the spans of a block covered by matches of at least ``min_words`` words.

    A repeated window either lies within a factor, which is then long enough, or crosses a factor
    boundary. The greedy parse misses the latter, so positions just before each boundary are probed.
    """
    reference = ReferenceIndex(index)
    starts, ends, text_ends = reference.factorise()
    probe_starts = np.maximum(starts, ends - min_words) + 1
    probe_ends = np.minimum(ends, text_ends - min_words + 1)
    probes = concat_ranges(probe_starts, np.maximum(probe_ends - probe_starts, 0))
    starts = np.concatenate([starts, probes])
    ends = np.concatenate([ends, probes + reference.longest_match(probes)])
    long_matches = np.flatnonzero(ends - starts >= min_words)
    long_matches = long_matches[np.argsort(starts[long_matches])]
    starts, lengths = merge_intervals(starts[long_matches], ends[long_matches])
    return Repeats(*index.locate(starts), lengths)
