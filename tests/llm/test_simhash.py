"""Tests for SimHash, BK-trees and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.llm import bk_trees, simhash
from moodmill.llm.components import find_component_roots
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words

LONG_TEXT = generate_prose(random.Random(0), 40_000)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "A b C d", "ÄB c d e F", LONG_TEXT], ids=range(10)
)
def test_fingerprint(text):
    assert simhash.fingerprint(
        (text or "").encode(), 4
    ) % 2**64 == brute_force.simhash(text)


def test_bk_trees_find_exactly_the_pairs_within_hamming_distance():
    rng = np.random.default_rng(1)
    bit_flips = np.left_shift(1, rng.integers(64, size=(300, 4)))
    nodes = np.unique(np.bitwise_or.reduce(bit_flips, axis=1) ^ -0x123456789ABCDEF)
    bounds = np.array([0, 1, 100, len(nodes)])
    matches = bk_trees.search(
        nodes, bounds, bk_trees.build_trees(nodes, bounds), nodes, bounds, 4
    )
    actual = [
        pair for probes, hits in matches for pair in zip(probes.tolist(), hits.tolist())
    ]
    trees = [tree.tolist() for tree in np.split(nodes, bounds[1:-1])]
    expected = [
        (a, b)
        for t in trees
        for a in t
        for b in t
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**11])
def test_four_bit_flips_leave_at_least_one_shard_key_unchanged(fingerprints):
    masks = simhash.shard_masks(fingerprints, 4)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_finds_connected_components_of_chain_and_star_graphs(spark, tmp_path):
    chain = random.Random(1).sample(range(-40, 40), 80)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 600)]
    roots_df = find_component_roots(
        make_df(spark, "high BIGINT, low BIGINT", edges), str(tmp_path)
    )
    expected = [(n, -40) for n in range(-39, 40)] + [
        (n, 100) for n in [*range(101, 600), 999]
    ]
    assert_rows_equal(roots_df, expected)


@pytest.mark.parametrize(("tree_size", "broadcast_nodes"), [(1024, 10**6), (4, 0)])
def test_groups_near_duplicates_transitively(
    spark, monkeypatch, tree_size, broadcast_nodes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_nodes)
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    for _ in range(5):
        mutated_words = words(rng, 400)
        for _ in range(30):
            mutated_words[rng.randrange(400)] = generate_prose(rng, 1)
            texts += [" ".join(mutated_words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    groups_df = simhash.near_duplicate_groups(
        documents(spark, texts), tree_size=tree_size
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    expected = brute_force.group_by_simhash(list(enumerate(texts)))
    assert len({row[2] for row in expected}) < 0.6 * len({row[1] for row in expected})
    assert_rows_equal(
        groups_df.select("doc_id", fingerprint_hex, "component_id"), expected
    )


def test_only_outliers_in_large_group_probe_other_trees(spark, monkeypatch):
    original_fn = simhash._stray_probes
    recorded_probes = set()

    def record_probes(*args):
        probes_df = original_fn(*args)
        recorded_probes.update(
            collect_rows(probes_df.select(F.explode("probes")).distinct())
        )
        return probes_df

    monkeypatch.setattr(simhash, "_stray_probes", record_probes)
    rng, texts = random.Random(4), []
    original_words = words(rng, 400)
    for _ in range(1500):
        edits = {
            rng.randrange(400): generate_prose(rng, 1)
            for _ in range(rng.choice([1, 1, 1, 4]))
        }
        texts.append(
            " ".join(edits.get(i, word) for i, word in enumerate(original_words))
        )
    groups_df = simhash.near_duplicate_groups(documents(spark, texts), tree_size=32)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    expected = brute_force.group_by_simhash(list(enumerate(texts)))
    assert_rows_equal(
        groups_df.select("doc_id", fingerprint_hex, "component_id"), expected
    )
    assert 0 < len(recorded_probes) < 0.25 * len({row[1] for row in expected})


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (7, "A  b"), (7, "A  b"), (7, "other"), (None, "lone")]
    docs_df = documents(spark, [*rows, (2, None), (3, "")])
    deduplicated_df = simhash.drop_near_duplicates(
        docs_df, simhash.near_duplicate_groups(docs_df)
    )
    assert deduplicated_df.columns == docs_df.columns
    expected = [(7, "A  b"), (7, "other"), (None, "lone"), (2, None)]
    assert_rows_equal(collect_rows(deduplicated_df.select("doc_id", "text")), expected)
