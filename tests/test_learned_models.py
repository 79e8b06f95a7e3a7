"""Tests for the ML models: held-out quality, reproducibility and edge-case input."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from moodmill.functions.emotions import BASIC_EMOTIONS
from moodmill.jobs.topic_export import MODELLED_POSTS, deduplicate_modelled_posts
from moodmill.models import classifiers, mood_clusters, similar_terms, topic_discovery
from moodmill.sources.tables import Tables
from tests.brute_force.data import group_by
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows


def generate_topic_text(rng, topic):
    """Generate synthetic text in which most words belong to the given topic."""
    topic_words = [f"t{topic}w{rng.randrange(12)}" for _ in range(5)]
    return " ".join([*topic_words, f"common{rng.randrange(5)}"])


def read_quality_metric(workspace, model_name):
    return workspace.output(classifiers.metrics_output_name(model_name)).first().value


def test_topic_classifier_trains_without_label_leakage(
    spark, tables, odd, scorer, workspace
):
    modelled = deduplicate_modelled_posts(tables["topic_rows"])
    preprocessor = scorer.preprocessor
    rows = collect_rows(classifiers.classify_topics(modelled, preprocessor, workspace))
    non_training_rows = [
        (r.x, r.topic) for r in odd.modelled if r.topic is None or r.x % 5 == 0
    ]
    assert_rows_equal([row[:2] for row in rows], non_training_rows)
    assert {row[2] for row in rows} <= {1, 2, 3, 4, 9}
    accuracy = fmean(label == predicted for _, label, predicted in rows if label)
    assert accuracy > 0.85
    assert read_quality_metric(workspace, classifiers.TOPIC_MODEL) == pytest.approx(
        accuracy
    )

    relabelled = modelled.withColumn(
        "topic", F.expr("if(x % 5 = 0, 77, topic)")
    ).repartition(5)
    rerun = classifiers.classify_topics(relabelled, preprocessor, workspace)
    assert_rows_equal(
        rerun.drop("given_topic"), [(x, predicted) for x, _, predicted in rows]
    )

    model = classifiers.load_model(workspace, classifiers.TOPIC_MODEL)
    posts = make_df(
        spark, "stored_posts", [{"post_id": 1, "text": "Theme3 motif3"}, {"post_id": 2}]
    )
    on_topic, blank = sorted(
        classifiers.predict_topics(posts, preprocessor, model).collect(), key=str
    )
    assert (
        on_topic.predicted_topic == 3 and on_topic.confidence > 0.9 > blank.confidence
    )


def test_training_without_labels_raises(spark, scorer, workspace):
    modelled = make_df(spark, MODELLED_POSTS.columns, [{"x": 5, "topic": 1}, {"x": 1}])
    with pytest.raises(ValueError, match="no labelled rows"):
        classifiers.classify_topics(modelled, scorer.preprocessor, workspace)


def test_polarity_is_learned_from_words_outside_the_lexicon(
    spark, sample_folder, workspace
):
    sample = Tables(spark, sample_folder)
    predictions = classifiers.classify_polarity(
        sample["stored_posts"], sample.scorer(), workspace
    )
    by_label = group_by(predictions.collect(), "label")
    auc = fmean(p.p_positive > n.p_positive for p in by_label[1] for n in by_label[0])
    assert auc > 0.75
    assert read_quality_metric(workspace, classifiers.POLARITY_MODEL) == pytest.approx(
        auc, abs=0.01
    )


def test_polarity_is_predicted_for_held_out_and_unmatched_posts(
    tables, odd, scorer, workspace
):
    rows = classifiers.classify_polarity(
        tables["stored_posts"], scorer, workspace
    ).collect()
    expected = [
        p for p in odd.english_originals if not p.hits or (p.net and p.post_id % 5 == 0)
    ]
    labels = [
        (p.project, p.post_id, int(p.net > 0) if p.hits else None) for p in expected
    ]
    assert_rows_equal([row[:3] for row in rows], labels)
    probabilities = {(row.project, row.post_id): row.p_positive for row in rows}
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    by_features = group_by(
        expected, lambda p: tuple(sorted(t for t in p.terms if t not in odd.lexicon))
    )
    assert all(
        len({probabilities[p.project, p.post_id] for p in posts}) == 1
        for posts in by_features.values()
    )


def test_author_clustering_is_reproducible_with_exact_centroids(
    tables, scorer, workspace
):
    profiles = mood_clusters.build_mood_profiles(tables["stored_posts"], scorer)
    shares = {row.author_id: row[2:] for row in profiles.collect()}
    rows = mood_clusters.cluster_authors(profiles, workspace).collect()
    assert {row.author_id for row in rows} == set(shares) and min(
        r.total for r in rows
    ) >= 5

    def centroid_distances(groups):
        for members in groups.values():
            centroid = [
                fmean(column) for column in zip(*(shares[m.author_id] for m in members))
            ]
            yield from (
                (m.author_id, math.dist(shares[m.author_id], centroid)) for m in members
            )

    assert_rows_equal(
        [(r.author_id, r.distance) for r in rows],
        centroid_distances(group_by(rows, "cluster")),
    )
    by_top_emotion = group_by(
        rows, lambda row: shares[row.author_id].index(max(shares[row.author_id]))
    )
    assert sum(row.distance**2 for row in rows) <= sum(
        d**2 for _, d in centroid_distances(by_top_emotion)
    )
    assert workspace.output(mood_clusters.CLUSTER_PROFILES).count() == 8
    assert_rows_equal(
        mood_clusters.cluster_authors(profiles.repartition(7), workspace), rows
    )


@pytest.mark.parametrize("authors", [0, 1, 3])
def test_fewer_profiles_than_clusters(spark, workspace, authors):
    shares = (F.lit(0.125).alias(name) for name in BASIC_EMOTIONS)
    profiles = (
        spark.range(authors)
        .toDF("author_id")
        .select("*", F.lit(8).alias("total"), *shares)
    )
    clustered = mood_clusters.cluster_authors(profiles, workspace)
    assert_rows_equal(clustered, [(author, 8, 0, 0.0) for author in range(authors)])


def run_topic_discovery(modelled, scorer, workspace):
    assignments = topic_discovery.discover_topics(
        modelled, scorer.preprocessor, workspace
    )
    return sorted(collect_rows(assignments))


def test_topic_discovery_recovers_topics_reproducibly(spark, scorer, workspace):
    rng = random.Random(3)
    rows = [(x, None, generate_topic_text(rng, x % 6), x % 6) for x in range(600)]
    rows += [
        (600, None, None, 1),
        (601, None, "the a", None),
        (602, None, "unheard", 2),
    ]
    modelled = make_df(spark, MODELLED_POSTS.columns, rows)
    assignments = run_topic_discovery(modelled, scorer, workspace)
    assert [row[0] for row in assignments if row[2:] == (None, None)] == [600, 601]
    assert all(
        1 <= topic <= 12 and 0 < weight <= 1
        for *_, topic, weight in assignments
        if topic
    )
    groups = group_by(assignments[:600], lambda row: row[2]).values()
    assert (
        sum(max(Counter(row[1] for row in group).values()) for group in groups)
        > 0.6 * 600
    )
    assert workspace.output(topic_discovery.TOP_TERMS_OUTPUT).count() == 120

    relabelled = modelled.withColumn("topic", F.lit(1)).repartition(5)
    assert [row[2] for row in run_topic_discovery(relabelled, scorer, workspace)] == [
        r[2] for r in assignments
    ]


@pytest.mark.parametrize("texts", [[], [None, "lonely words"]])
def test_topic_discovery_handles_insufficient_text(spark, scorer, workspace, texts):
    modelled = make_df(
        spark, MODELLED_POSTS.columns, [(x, x, text) for x, text in enumerate(texts)]
    )
    assignments = run_topic_discovery(modelled, scorer, workspace)
    assert [row[2] is None for row in assignments] == [text is None for text in texts]


def test_suggested_terms_match_topic_of_tracked_term(spark, scorer, workspace):
    rng = random.Random(4)
    texts = [generate_topic_text(rng, i % 4) for i in range(800)] + [None, "", "the"]
    texts.append("t2w1 t2w2 t2once t2w3")
    terms = "T0w0 t0w1, #t1w0, t2once, unheard"
    configs = [{"project": "p", "search_terms": terms}, {"project": "q"}]
    suggestions = similar_terms.suggest_terms(
        make_df(spark, "text STRING", zip(texts)),
        make_df(spark, "project_configs", configs),
        scorer.preprocessor,
        workspace,
    ).collect()
    assert_rows_equal(
        workspace.output(similar_terms.UNANSWERED_WORDS), [("p", "unheard", 0)]
    )
    tracked = ["t0w0", "t0w1", "t1w0", "t2once"]
    assert_rows_equal(
        [r[:3] for r in suggestions],
        [("p", w, n) for w in tracked for n in range(1, 6)],
    )
    for row in suggestions:
        assert (
            row.suggestion[:2] == row.tracked_word[:2] and row.suggestion not in tracked
        )
        assert 0 < row.similarity <= 1


@pytest.mark.parametrize("weights_per_block", [25, 10_000])
def test_similarity_blocks_keep_top_k_terms_with_ties(
    spark, monkeypatch, weights_per_block
):
    monkeypatch.setattr(similar_terms, "WEIGHTS_PER_BLOCK", weights_per_block)
    rng = random.Random(5)
    vectors = {
        f"t{i}": {
            context: rng.randint(1, 4) / 8 for context in rng.sample("abcdefgh", 3)
        }
        for i in range(80)
    }
    vectors["apart"], seeds = {"z": 1.0}, ["apart", *list(vectors)[:10]]
    rows = [
        (term, *entry) for term, vector in vectors.items() for entry in vector.items()
    ]
    weights = make_df(spark, "term STRING, context STRING, weight DOUBLE", rows)
    tracked = make_df(spark, "term STRING", zip(seeds))
    actual = collect_rows(similar_terms._compute_similarities(weights, tracked, 3))
    assert len(actual) == len(set(actual)) < 500
    for seed in seeds:
        dot_products = {
            term: sum(
                weight * vectors[seed].get(context, 0)
                for context, weight in vector.items()
            )
            for term, vector in vectors.items()
        }
        candidates = {
            (seed, term, score) for term, score in dot_products.items() if score > 0
        }
        nearest = {
            row for row in candidates if row[2] >= sorted(dot_products.values())[-3]
        }
        assert nearest <= {row for row in actual if row[0] == seed} <= candidates


@pytest.mark.parametrize(
    ("seed", "expected"), [("a", [("a", "a", 1.0)]), ("unheard", [])]
)
def test_similarity_handles_blocks_without_terms_or_seeds(spark, seed, expected):
    weights = make_df(
        spark, "term STRING, context STRING, weight DOUBLE", [("a", "b", 1.0)]
    )
    tracked = make_df(spark, "term STRING", [(seed,)])
    assert_rows_equal(
        similar_terms._compute_similarities(weights, tracked, 3), expected
    )
