"""Unsupervised topic discovery using expectation maximisation for a mixture of multinomials.

Every iteration uses all rows and terms. The model is stored as two DataFrames: document-topic
shares and term-topic counts. Documents are scored against leave-one-out counts, so their own rare
terms can't lock them into a topic. Shares and their sums are fixed-point integers scaled by
``_FIXED_POINT_SCALE``, so the result doesn't depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodmill.models.features import SEED
from moodmill.operators.ordering import top_per_group, with_row_index
from moodmill.operators.terms import Preprocessor
from moodmill.session import IterationMaterializer, materialize
from moodmill.stores.workspace import Workspace

NUM_TOPICS = 12
ITERATIONS = 12
# Additive smoothing applied to each term-topic count.
SMOOTHING = 0.5
# Damping: the weight of a document's previous shares. Prevents oscillation between topics.
INERTIA = 0.25
# Broadcast counts for this many of the most frequent terms. Rarer terms use a shuffle join.
MAX_BROADCAST_TERMS = 250_000
TOP_TERMS_OUTPUT = "discovered_topic_terms"

_FIXED_POINT_SCALE = 2**20


def discover_topics(
    model_input: DataFrame,
    preprocessor: Preprocessor,
    workspace: Workspace,
    num_topics: int = NUM_TOPICS,
    iterations: int = ITERATIONS,
    max_broadcast: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return each row's dominant topic and its share as (x, given_topic, found_topic, weight).

    The model uses only each text's distinct terms. Texts without terms get a null topic. Also saves
    the top terms for each topic. ``max_broadcast`` affects performance only, not the result.
    """
    texts = preprocessor.with_terms(model_input, "tweet_text")
    terms = F.array_distinct("term_list")
    documents = materialize(texts.select("x", "topic", terms.alias("terms")))
    share_cols = [f"share_{topic}" for topic in range(num_topics)]
    initial_topic = F.pmod(F.xxhash64(F.lit(SEED), "x"), F.lit(num_topics))
    vocabulary, shares = _index_terms(documents)
    shares = shares.withColumns(
        {
            n: (initial_topic == k).cast("long") * _FIXED_POINT_SCALE
            for k, n in enumerate(share_cols)
        }
    )
    with IterationMaterializer(workspace.spark, keep=2) as materialize_step:
        for _ in range(iterations):
            counts = materialize_step(_term_counts(shares, share_cols))
            shares = materialize_step(
                _update_topic_shares(shares, counts, share_cols, max_broadcast)
            )
        shares = materialize(shares)
    counts = _term_counts(shares, share_cols).join(vocabulary, "term_no")
    workspace.save_output(TOP_TERMS_OUTPUT, _top_topic_terms(counts))

    mixture = F.array(*share_cols)
    max_share = F.array_max(mixture)
    return documents.join(shares.drop("terms"), "x", "left").select(
        "x",
        F.col("topic").alias("given_topic"),
        F.array_position(mixture, max_share).cast("int").alias("found_topic"),
        (max_share / _FIXED_POINT_SCALE).alias("weight"),
    )


def _index_terms(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (term, term_no) vocabulary, most frequent first, and encoded (x, terms) rows."""
    occurrences = documents.select("x", F.explode("terms").alias("term"))
    frequencies = materialize(occurrences.groupBy("term").count())
    ranked = with_row_index(frequencies, [F.desc("count"), "term"], "term_no")
    vocabulary = materialize(ranked.drop("count"))
    term_ids = F.collect_list("term_no").alias("terms")
    return vocabulary, materialize(
        occurrences.join(vocabulary, "term").groupBy("x").agg(term_ids)
    )


def _term_counts(shares: DataFrame, share_cols: list[str]) -> DataFrame:
    """Sum the topic shares of the documents containing each term, returning (term_no, counts)."""
    counts = F.array(*map(F.sum, share_cols)).alias("counts")
    return (
        shares.select(F.explode("terms").alias("term_no"), *share_cols)
        .groupBy("term_no")
        .agg(counts)
    )


def _totals(counts: DataFrame, num_topics: int) -> Row:
    """Return the vocabulary size, followed by each topic's total count."""
    sums = (F.zeroifnull(F.sum(F.col("counts")[topic])) for topic in range(num_topics))
    return counts.agg(F.count("*"), *sums).first()


def _sum_log_counts(
    shares: DataFrame,
    counts: DataFrame,
    share_cols: list[str],
    vocab_size: int,
    max_broadcast: int,
) -> DataFrame:
    """Sum the log counts of each document's terms per topic, returning (x, odds).

    Common terms are broadcast-joined and summed map-side, so only rare terms are shuffled with the
    document's shares.
    """
    is_common = F.col("term_no") < max_broadcast
    occurrences = shares.select("x", *share_cols, F.explode("terms").alias("term_no"))
    joined = occurrences.join(F.broadcast(counts.where(is_common)), "term_no")
    if vocab_size > max_broadcast:
        joined = joined.union(occurrences.where(~is_common).join(counts, "term_no"))
    sums = (
        f"sum(bigint({_FIXED_POINT_SCALE} * ln((counts[{topic}] - {name}) / {_FIXED_POINT_SCALE} + {SMOOTHING}D)))"
        for topic, name in enumerate(share_cols)
    )
    return joined.groupBy("x").agg(F.array(*map(F.expr, sums)).alias("odds"))


def _update_topic_shares(
    shares: DataFrame, counts: DataFrame, share_cols: list[str], max_broadcast: int
) -> DataFrame:
    """Update each document's shares from the likelihood of its terms under each topic (E-step)."""
    vocab_size, *totals = _totals(counts, len(share_cols))
    log_counts = _sum_log_counts(shares, counts, share_cols, vocab_size, max_broadcast)
    # Force a sort-merge join: both sides have one row per document, so neither is safe to broadcast.
    joined = shares.join(log_counts.hint("merge"), "x").withColumn(
        "old", F.array(*share_cols)
    )
    num_terms = F.size("terms")
    old_shares = F.col("old")
    odds = F.col("odds")

    def log_likelihood(log_count_sum: Column, topic: Column) -> Column:
        other_docs_total = (
            F.lit(totals)[topic] - num_terms * old_shares[topic]
        ) / _FIXED_POINT_SCALE
        return log_count_sum / _FIXED_POINT_SCALE - num_terms * F.log(
            other_docs_total + SMOOTHING * vocab_size
        )

    def damped_share(topic: int) -> Column:
        new_share = _FIXED_POINT_SCALE * odds[topic] / F.col("all_odds")
        return (INERTIA * old_shares[topic] + (1 - INERTIA) * new_share).cast("long")

    return (
        joined.withColumn("odds", F.transform(odds, log_likelihood))
        .withColumn(
            "odds",
            F.transform(odds, lambda log_prob: F.exp(log_prob - F.array_max(odds))),
        )
        .withColumn("all_odds", F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x))
        .select(
            "x",
            "terms",
            *(damped_share(topic).alias(name) for topic, name in enumerate(share_cols)),
        )
    )


def _top_topic_terms(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each topic's top terms, weighted by count times fraction of the term's total count."""
    term_total = F.aggregate("counts", F.lit(0.0), lambda acc, x: acc + x)
    exploded = counts.select(
        "term", term_total.alias("all"), F.posexplode("counts").alias("at", "n")
    )
    weight = F.col("n") / F.col("all") * F.col("n") / _FIXED_POINT_SCALE
    weighted = exploded.withColumns({"found_topic": F.col("at") + 1, "weight": weight})
    top_terms = top_per_group(
        weighted, ["found_topic"], [F.desc("weight"), "term"], limit
    )
    return top_terms.select("found_topic", "rank", "term", "weight")
