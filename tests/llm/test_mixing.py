"""Tests for mixing sources to target weights using systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest

from moodmill.llm.mixing import apply_mix, named_weights, plan_mix, repeating_weights
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# Sorted by code point, which differs from UTF-16 sort order.
SOURCES = ["", "B", "a", "hot", "silent", "tiny", "\uffee", "\U0001f600", None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = [source for source in SOURCES if source not in ("silent", "tiny")] + [
        "hot"
    ] * 5
    records = [
        (n, "w " * rng.randint(1, 80), "en", rng.choice(sources)) for n in range(600)
    ]
    records += [(700 + i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (800, None, None, "silent"),
        (None, "x y", None, "tiny"),
        records[0],
        records[0],
    ]
    return [*records, (801, "w " * 20_000, "en", "hot")]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(documents(spark, rows), repeating_weights([5, 2, 1]))


def test_sampled_source_sizes_approximate_targets(rows, plan):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.compute_mix_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 3)))
    assert targets["tiny"] == 3 * sizes["tiny"]
    for row in plan.collect():
        rows_by_source[row.source].append(row)
        rate = row.target / row.source_size if row.size else 0
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )
        expected = sum(row.target / row.source_size for row in source_rows if row.size)
        assert abs(sum(row.copies for row in source_rows) - expected) < 1


def test_mix_is_independent_of_partitioning(spark, settings, rows, plan):
    settings({"spark.sql.shuffle.partitions": "7"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(
        plan_mix(documents(spark, rows[::-1]), repeating_weights([5, 2, 1])),
        collect_rows(plan),
    )


def test_documents_are_repeated_as_planned(spark, rows, plan):
    docs_df = documents(spark, rows)
    mixed_df = apply_mix(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


def test_named_weights_exclude_unlisted_sources_and_respect_max_copies(spark):
    rows = [(1, "a b", None, None), (2, "c " * 20, None, "other")]
    plan_df = plan_mix(documents(spark, rows), named_weights({None: 1}), max_copies=2)
    assert_rows_equal(
        plan_df.select("doc_id", "target", "copies"), [(1, 4.0, 2), (2, 0.0, 0)]
    )
