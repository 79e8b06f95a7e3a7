"""End-to-end tests for the ML model queries on the sample tables."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from moodmill.queries.catalog import QUERIES
from tests.brute_force.data import ReferenceTables, group_by, search_terms


def beats_the_commonest_topic(rows, data):
    held_out = [row for row in rows if row.given_topic]
    majority_baseline = max(
        Counter(row.given_topic for row in held_out).values()
    ) / len(held_out)
    assert (
        fmean(row.given_topic == row.predicted_topic for row in held_out)
        > majority_baseline + 0.35
    )


def labels_every_post_much_as_the_outside_model_does(rows, data):
    assert len(rows) == len(data.stored_posts)
    held_out = {
        row.tweetid: row.topic for row in data.modelled if row.topic and row.x % 5 == 0
    }
    labelled = [row for row in rows if row.post_id in held_out]
    assert fmean(row.predicted_topic == held_out[row.post_id] for row in labelled) > 0.5


def is_purer_than_a_single_topic(rows, data):
    def majority_count(group):
        return max(Counter(row.given_topic for row in group).values())

    labelled = [row for row in rows if row.given_topic and row.found_topic]
    assert sum(
        map(majority_count, group_by(labelled, "found_topic").values())
    ) > majority_count(labelled) + 0.1 * len(labelled)


def uses_all_clusters(rows, data):
    assert {row.cluster for row in rows} == set(range(8))


def suggests_new_words_that_go_with_the_tracked_ones(rows, data):
    terms = {
        config.project: search_terms(config.search_terms)
        for config in data.project_configs
    }
    assert rows
    for row in rows:
        tracked = " ".join(terms[row.project]).split()
        assert row.tracked_word in tracked and row.suggestion not in tracked

    unseen = {message.text for message in data.messages} - {
        post.text for post in data.stored_posts
    }
    texts_by_term = defaultdict(set)
    for text in unseen:
        for term in data.terms(text):
            texts_by_term[term].add(text)
    pairs = {(data.term(row.tracked_word), data.term(row.suggestion)) for row in rows}
    random_baseline = sum(
        len(texts_by_term[a]) * len(texts_by_term[b]) / len(unseen) for a, b in pairs
    )
    assert (
        sum(len(texts_by_term[a] & texts_by_term[b]) for a, b in pairs)
        > 1.15 * random_baseline
    )


CHECKS = {
    "topic_classifier": beats_the_commonest_topic,
    "stored_post_topics": labels_every_post_much_as_the_outside_model_does,
    "topic_discovery": is_purer_than_a_single_topic,
    "author_mood_clusters": uses_all_clusters,
    "similar_terms": suggests_new_words_that_go_with_the_tracked_ones,
}


@pytest.fixture(scope="module")
def results(spark, sample_folder, in_background):
    return in_background(lambda name: QUERIES[name](spark, sample_folder).collect())


@pytest.mark.parametrize("name", CHECKS)
def test_model_query(name, results, sample_folder):
    CHECKS[name](results[name].result(), ReferenceTables(sample_folder))
