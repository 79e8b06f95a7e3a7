"""Tests for language identification using PPM compression."""

import random

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm import ppm
from moodmill.llm.language import detect_language, train_language_model
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_prose


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (None, generate_prose(rng, 60, lang), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    return [*rows, rows[0], (1, None, "en"), (2, "", "none"), (3, "qqq qqq", None)]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(documents(spark, training))


def identified(spark, model, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", detect_language(model).alias("guess")
    )
    return [row.guess for row in predictions_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_brute_force(spark, monkeypatch, training, order):
    trained_model = train_language_model(documents(spark, training), order)
    monkeypatch.setattr(ppm, "_GRAMS_AT_ONCE", 50)
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, generate_prose(random.Random(2), 40, "fr")]
    ]
    assert list(trained_model.trees) == sorted(SYLLABLES)
    for lang, bits in zip(
        trained_model.trees, trained_model.code_lengths(pa.array(texts)).T
    ):
        samples = [
            (text or "").encode() for _, text, label in training if label == lang
        ]
        expected = [
            brute_force.compute_ppm_bits(samples, text, order) for text in texts
        ]
        assert bits == pytest.approx(expected, abs=1e-4)


def test_pruned_tree_probabilities_sum_to_one(spark, training):
    tree = train_language_model(documents(spark, training), max_nodes=400).trees["en"]
    for context in (b"ing", b"zzt", b"\xff\xff\xff"):
        ngrams = int.from_bytes(context) * 256 + np.arange(255)
        probabilities = 2 ** -tree.code_lengths(ngrams)
        assert probabilities.sum() + probabilities[0] == pytest.approx(1)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(3)
    langs = rng.choices(list(SYLLABLES), k=60)
    mostly_german = (
        f"{generate_prose(rng, 20_000, 'fr')} {generate_prose(rng, 60_000, 'de')}"
    )
    predictions = identified(
        spark, model, [*(generate_prose(rng, 8, lang) for lang in langs), mostly_german]
    )
    assert [prediction.lang for prediction in predictions] == [*langs, "de"]
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(identified(spark, model, [None, "", " 12 ?! \U0001f600"])) == {
        ("und", 0.0, None)
    }
    assert identified(spark, model, ["語"])[0].lang in SYLLABLES


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "abc", "y"), (2, "abc", "x")])
    )
    assert identified(spark, tied_model, ["cab"])[0][:2] == ("x", 0.5)


def test_empty_training_set_yields_undetermined(spark):
    assert (
        identified(spark, train_language_model(documents(spark, [])), ["abc"])[0].lang
        == "und"
    )
