"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import random

import numpy as np
import pytest

from moodmill.llm import decontamination
from moodmill.llm.decontamination import drop_contaminated, find_contamination
from moodmill.llm.tables import SCHEMAS
from moodmill.llm.winnowing import ngram_hashes, winnow
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


@pytest.mark.parametrize("width", [1, 2, 5, 13])
def test_winnow_selects_leftmost_minimum_hash(width):
    hashes = ngram_hashes(np.random.default_rng(1).integers(2, size=200), 3)
    windows = np.lib.stride_tricks.sliding_window_view(hashes >> 32, width)
    assert (
        winnow(hashes, width) == windows.argmin(axis=1) + np.arange(len(windows))
    ).all()


@pytest.mark.parametrize(("window", "small"), [(10, True), (5, False)])
def test_decontamination_matches_brute_force(spark, monkeypatch, window, small):
    if not small:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", 4)
    rng = random.Random(window)
    passages = [
        words(rng, size, rng.choice(["en", "de"])) for size in [*range(1, 13), 30, 60]
    ]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [(100, items[-1][1]), items[-2], (None, "no id"), (101, None), (102, "?!")]
    items += [(103, "la " * 30)]
    texts = [*EDGE_CASE_TEXTS, "No_ID", "la " * 500, "la " * (window - 1)]
    for _ in range(150):
        passage = rng.choice(passages)[rng.choice([0, 0, 1, 5]) :][
            : rng.randint(window - 1, 40)
        ]
        excerpt = rng.choice([" ", ", ", "-\n"]).join(passage)
        padding = generate_prose(rng, rng.randint(0, 12), "fr"), generate_prose(
            rng, rng.randint(0, 12), "fr"
        )
        texts.append(f" {rng.choice([excerpt, excerpt.upper()])} ".join(padding))
    rows = [
        *enumerate(texts),
        (None, items[12][1]),
        (20, texts[20]),
        (20, "another text"),
    ]
    rows.append((999, f"{generate_prose(rng, 60_000, 'fr')} {items[13][1]}"))

    docs_df = documents(spark, rows)
    benchmark_df = with_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))
    findings_df = find_contamination(docs_df, benchmark_df, window)
    expected = list(brute_force.contamination(rows, items, window))
    assert_rows_equal(findings_df.drop("text_hash"), expected)
    clean_df = drop_contaminated(docs_df, findings_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [r for r, e in zip(rows, expected) if not e[2]],
    )


def test_empty_benchmark_yields_no_contamination(spark):
    findings_df = find_contamination(
        documents(spark, ["a b"]), make_df(spark, SCHEMAS["benchmark"], [])
    )
    assert_rows_equal(findings_df.drop("text_hash"), [(0, 2, 0, [], [])])
