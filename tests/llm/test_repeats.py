"""Tests for substring and suffix-array deduplication against brute-force window counts."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import excerpts
from moodmill.llm.substring_dedup import (
    ReferenceIndex,
    long_factors,
    remove_repeated_words,
)
from moodmill.llm.suffix_dedup import (
    IntervalTree,
    remove_repeated_bytes,
    find_repeat_groups,
)
from moodmill.llm.suffixes import SuffixArray
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose, generate_repetitive_texts

BLOCKS = st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=4)


@given(BLOCKS)
@settings(deadline=None)
def test_suffixes_are_sorted(texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    index = SuffixArray(data, np.array([len(text) for text in texts]))
    text = index.text.tolist()
    assert index.order.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


@given(BLOCKS, st.integers(1, 6))
@settings(deadline=None)
def test_interval_tree_finds_all_occurrences_of_maximal_repeats(texts, min_length):
    texts = [text.encode() for text in texts]
    index = excerpts.BYTES.index(pa.array(texts))
    tree = IntervalTree(index, min_length)
    actual = {}
    for start, end, length in tree.intervals:
        occurrences = list(
            zip(*(part.tolist() for part in index.locate(tree.suffixes[start:end])))
        )
        actual[texts[occurrences[0][0]][occurrences[0][1] :][:length]] = set(
            occurrences
        )
    assert actual == brute_force.find_maximal_repeats(texts, min_length)


@given(BLOCKS, st.integers(1, 6))
@settings(deadline=None)
def test_long_factors_cover_repeated_windows(texts, window):
    index = excerpts.WORDS.index(pa.array([" ".join(text).encode() for text in texts]))
    factors = long_factors(index, window)
    expected = [
        (excerpt_idx, span["start"], span["end"] - span["start"])
        for excerpt_idx, flags in enumerate(
            brute_force.flag_repeated_windows(texts, window)
        )
        for span in brute_force.find_flagged_spans(flags)
    ]
    assert list(zip(factors.excerpt, factors.start, factors.length)) == expected


def test_finds_repeat_spanning_two_short_factors():
    index = excerpts.WORDS.index(pa.array([b"a b c d e", b"a b c x", b"y b c d e"]))
    starts, ends, _ = ReferenceIndex(index).factorise()
    assert [(a, b) for a, b in zip(starts, ends) if a < 5] == [(0, 3), (3, 5)]
    factors = long_factors(index, 4)
    assert list(zip(factors.excerpt, factors.start, factors.length)) == [
        (0, 1, 4),
        (2, 1, 4),
    ]


def generate_edge_case_rows(seed):
    rng = random.Random(seed)
    rows = list(enumerate(generate_repetitive_texts(seed)))
    duplicate = generate_prose(rng, 90)
    passage = generate_prose(rng, 90)
    long_text = f"{generate_prose(rng, 70_000)} {passage} {'a' * 5000} {generate_prose(rng, 200)}"
    return [
        *rows,
        (900, duplicate),
        (900, duplicate),
        (None, passage),
        (None, generate_prose(rng, 90)),
        (3, long_text),
    ]


@pytest.mark.parametrize(("window", "group_size"), [(35, 512), (35, 8)])
def test_repeated_words_are_removed(spark, window, group_size):
    rows = generate_edge_case_rows(group_size)
    cleaned_df = remove_repeated_words(documents(spark, rows), window, group_size)
    assert_rows_equal(cleaned_df, brute_force.without_repeated_words(rows, window))


@pytest.mark.parametrize(("window", "group_size"), [(400, 512), (60, 16)])
def test_repeated_bytes_are_removed(spark, window, group_size):
    rows = generate_edge_case_rows(group_size)
    cleaned_df = remove_repeated_bytes(documents(spark, rows), window, group_size)
    assert_rows_equal(cleaned_df, brute_force.without_repeated_bytes(rows, window))


def test_passage_in_all_documents_keeps_block_size_and_row_count_bounded(
    spark, tmp_path
):
    def find_with_size_check(index):
        assert len(index.text) < 30_000
        return long_factors(index, 35)

    rng = random.Random(1)
    passage = generate_prose(rng, 45)
    docs_df = documents(
        spark,
        [
            f"{generate_prose(rng, 9)} {passage} {generate_prose(rng, 9)}"
            for _ in range(2500)
        ],
    )
    search = excerpts.RepeatSearch(
        excerpts.WORDS, 35, find_with_size_check, group_size=64
    )
    assert (
        2500 <= excerpts.find_repeats(docs_df, search, str(tmp_path)).count() < 4 * 2500
    )


@pytest.mark.parametrize(("copies", "group_size"), [(4, 512), (90, 40)])
def test_groups_all_occurrences_of_long_repeat(spark, copies, group_size):
    rng = random.Random(2)
    passage = generate_prose(rng, 300)
    prefixes = [generate_prose(rng, 5 + i) + chr(33 + i) for i in range(copies)]
    docs_df = documents(
        spark, [*(prefix + passage + prefix[::-1] for prefix in prefixes), None]
    )
    groups = defaultdict(set)
    for repeat_id, *occurrence in collect_rows(
        find_repeat_groups(docs_df, group_size=group_size)
    ):
        groups[repeat_id].add(tuple(occurrence))
    expected = {
        (len(passage), doc_id, len(prefix)) for doc_id, prefix in enumerate(prefixes)
    }
    assert expected in groups.values() and (len(groups) == 1 or copies > group_size)
