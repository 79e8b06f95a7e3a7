"""Suggest new terms to track, based on distributional similarity to a project's search terms.

Each term is represented by a vector of co-occurring terms, weighted by positive pointwise mutual
information (PPMI) with context distribution smoothing (Levy, Goldberg and Dagan, 2015). Vectors are
compared by cosine similarity. This needs only counts and sums, so it is exact and deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from moodmill.functions.text import words
from moodmill.operators.ordering import top_per_group
from moodmill.operators.terms import Preprocessor
from moodmill.operators.tracking import configured_terms
from moodmill.session import broadcast_if_small, materialize, get_shuffle_partitions
from moodmill.stores.workspace import Workspace

# Context window size: the number of terms on each side.
WINDOW = 4
# Default minimum counts for terms and pairs. Tracked terms are exempt from both.
MIN_OCCURRENCES = 10
MIN_COOCCURRENCES = 2
CONTEXT_SMOOTHING = 0.75
SUGGESTIONS = 5
UNANSWERED_WORDS = "tracked_words_without_suggestions"
# Target task sizes, so that larger inputs produce more tasks rather than longer ones.
TEXTS_PER_TASK = 200_000
WEIGHTS_PER_BLOCK = 4_000_000

# Round similarities so that floating-point differences between runs cannot break ties.
_DECIMALS = 9


def build_vocabulary(texts: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Return (term, occurrences, spelling), using each term's most frequent surface form."""
    counts = (
        texts.select(F.explode(words("text")).alias("word")).groupBy("word").count()
    )
    flagged = preprocessor.stop_words.with_value(counts, "word", "is_stop_word")
    return (
        preprocessor.with_term_of(flagged.where(F.col("is_stop_word").isNull()), "word")
        .groupBy("term")
        .agg(
            F.sum("count").alias("occurrences"),
            F.min_by("word", F.struct(-F.col("count"), "word")).alias("spelling"),
        )
    )


def count_cooccurrences(documents: DataFrame, window_size: int = WINDOW) -> DataFrame:
    """Count pairs of distinct terms within the context window, as (term, context, together)."""
    shifted = F.slice("term_list", F.col("distance") + 1, F.size("term_list"))
    return (
        documents.withColumn(
            "distance", F.explode(F.sequence(F.lit(1), F.lit(window_size)))
        )
        .select(F.inline(F.arrays_zip("term_list", shifted)).alias("first", "second"))
        .where(F.col("first") != F.col("second"))
        .groupBy(
            F.least("first", "second").alias("a"),
            F.greatest("first", "second").alias("b"),
        )
        .agg(F.count("*").alias("together"))
        .selectExpr("stack(2, a, b, b, a) AS (term, context)", "together")
    )


def build_term_vectors(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Build sparse, L2-normalized PPMI vectors as (term, context, weight).

    Both terms and contexts are restricted to ``terms``. Every join is against a materialized
    table, which lets Spark split the skewed partitions of very frequent terms.
    """
    counts = materialize(
        counts.join(terms, "term", "left_semi").join(
            terms.toDF("context"), "context", "left_semi"
        )
    )
    totals = materialize(counts.groupBy("term").agg(F.sum("together").alias("total")))
    smoothed = F.pow("total", CONTEXT_SMOOTHING)
    contexts = totals.select(
        F.col("term").alias("context"),
        (smoothed / totals.agg(F.sum(smoothed)).scalar()).alias("expected_share"),
    )
    pmi = F.log(F.col("together") / F.col("total") / F.col("expected_share"))
    weights = materialize(
        counts.join(totals, "term")
        .join(contexts, "context")
        .select("term", "context", pmi.alias("weight"))
        .where(F.col("weight") > 0)
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    norms = materialize(weights.groupBy("term").agg(l2_norm))
    normalized_weight = (F.col("weight") / F.col("length")).alias("weight")
    return weights.join(norms, "term").select("term", "context", normalized_weight)


def suggest_terms(
    posts: DataFrame,
    configs: DataFrame,
    preprocessor: Preprocessor,
    workspace: Workspace,
    limit: int = SUGGESTIONS,
    min_occurrences: int = MIN_OCCURRENCES,
    min_cooccurrences: int = MIN_COOCCURRENCES,
) -> DataFrame:
    """Return (project, tracked_word, rank, suggestion, similarity) for each tracked word.

    Suggestions use the spelling found in the posts, so they can be tracked directly, and exclude
    terms the project already tracks. Texts are deduplicated so that reposts don't dominate the
    counts. The two minimum counts never apply to tracked terms, and a value of 1 disables them.
    Tracked words with no suggestions are saved to ``UNANSWERED_WORDS`` with their occurrence counts.
    """
    spark = workspace.spark
    texts = materialize(posts.select("text").distinct())
    vocabulary = materialize(build_vocabulary(texts, preprocessor))
    texts = texts.repartition(
        _num_partitions(texts, TEXTS_PER_TASK, get_shuffle_partitions(spark)), "text"
    )
    tracked = broadcast_if_small(_tracked_words(configs, preprocessor))
    seeds = broadcast_if_small(tracked.select("term").distinct())

    def flag_tracked(df: DataFrame, column: str) -> DataFrame:
        flags = seeds.select(
            F.col("term").alias(column), F.lit(True).alias(f"{column}_tracked")
        )
        return df.join(flags, column, "left")

    terms = flag_tracked(vocabulary, "term").where(
        f"term_tracked OR occurrences >= {min_occurrences}"
    )
    pairs = flag_tracked(
        flag_tracked(count_cooccurrences(preprocessor.with_terms(texts)), "term"),
        "context",
    )
    pairs = pairs.where(
        f"term_tracked OR context_tracked OR together >= {min_cooccurrences}"
    )
    vectors = build_term_vectors(
        pairs.select("term", "context", "together"), terms.select("term")
    )

    # The anti-join drops at most one candidate per tracked word, so this pruning loses no results.
    max_tracked = tracked.groupBy("project").count().agg(F.max("count")).first()[0] or 0
    sort_order = [F.desc("similarity"), "spelling"]
    similarities = _compute_similarities(vectors, seeds, limit + max_tracked).join(
        vocabulary, "term"
    )
    candidates = (
        top_per_group(similarities, ["seed"], sort_order, limit + max_tracked)
        .join(tracked.withColumnRenamed("term", "seed"), "seed")
        .join(tracked, ["project", "term"], "left_anti")
    )
    key_cols = ["project", "tracked_word"]
    suggestions = materialize(
        top_per_group(candidates, key_cols, sort_order, limit).select(
            *key_cols, "rank", F.col("spelling").alias("suggestion"), "similarity"
        )
    )
    unmatched = tracked.join(suggestions, key_cols, "left_anti").join(
        vocabulary, "term", "left"
    )
    workspace.save_output(
        UNANSWERED_WORDS, unmatched.select(*key_cols, "occurrences").fillna(0)
    )
    return suggestions


def _num_partitions(
    materialized_df: DataFrame, rows_per_partition: int, min_partitions: int = 1
) -> int:
    return max(min_partitions, math.ceil(materialized_df.count() / rows_per_partition))


def _compute_similarities(
    vectors: DataFrame, seeds: DataFrame, limit: int
) -> DataFrame:
    """Return (seed, term, similarity) for at least the top ``limit`` terms per seed, including ties.

    Uses block matrix multiplication: term and seed vectors are split into blocks of bounded size,
    and each pair of blocks is multiplied in one task. This compares every seed with every term
    without materializing the intermediate products as rows.
    """
    vectors, min_partitions = materialize(vectors), get_shuffle_partitions(
        vectors.sparkSession
    )
    seed_vectors = materialize(vectors.join(seeds, "term", "left_semi"))
    num_blocks = {
        "term_block": _num_partitions(vectors, WEIGHTS_PER_BLOCK, min_partitions),
        "seed_block": _num_partitions(seed_vectors, WEIGHTS_PER_BLOCK),
    }

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_col: str
    ) -> GroupedData:
        df = df.withColumn(
            block_col,
            F.pmod(F.xxhash64("term"), F.lit(num_blocks[block_col])).cast("int"),
        )
        df = df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_col] - 1)))
        )
        pair_id = (
            F.col("term_block") * num_blocks["seed_block"] + F.col("seed_block")
        ).alias("pair")
        df = df.select("*", pair_id).drop(*num_blocks)
        return df.repartitionById(math.prod(num_blocks.values()), "pair").groupBy(
            "pair"
        )

    vector = F.collect_list(F.struct("context", "weight")).alias("vector")
    similarities = (
        group_by_block_pair(vectors, "term_block", "seed_block")
        .cogroup(
            group_by_block_pair(
                seed_vectors.groupBy("term").agg(vector), "seed_block", "term_block"
            )
        )
        .applyInArrow(
            _make_block_multiplier(limit), "seed STRING, term STRING, similarity DOUBLE"
        )
    )
    rounded = (
        F.col("similarity")
        .cast(f"decimal({_DECIMALS + 1}, {_DECIMALS})")
        .cast("double")
    )
    return similarities.withColumn("similarity", rounded)


def _make_block_multiplier(limit: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a closure that is serialized with the tasks, so executors don't need this package."""
    schema = pa.schema(
        {"seed": pa.string(), "term": pa.string(), "similarity": pa.float64()}
    )

    def multiply(weights: pa.Table, seeds: pa.Table) -> pa.Table:
        terms = pc.unique(weights["term"])
        contexts = pc.unique(weights["context"])
        row_indices = pc.index_in(weights["term"], terms).to_numpy().astype(np.intp)
        col_indices = (
            pc.index_in(weights["context"], contexts).to_numpy().astype(np.intp)
        )
        values = weights["weight"].to_numpy()
        seed_contexts, seed_values = pc.list_flatten(seeds["vector"]).flatten()
        # Map contexts that are missing from this term block to an extra, unused column.
        seed_col_indices = (
            pc.index_in(seed_contexts, contexts).fill_null(len(contexts)).to_numpy()
        )
        end_offsets = np.cumsum(pc.list_value_length(seeds["vector"]).to_numpy())
        sparse = zip(
            np.split(seed_col_indices, end_offsets),
            np.split(seed_values.to_numpy(), end_offsets),
        )

        results = [schema.empty_table()]
        for seed, (vector_indices, vector_values) in zip(
            seeds["term"].to_pylist(), sparse
        ):
            dense = np.zeros(len(contexts) + 1)
            dense[vector_indices] = vector_values
            scores = np.bincount(row_indices, dense[col_indices] * values)
            threshold = (
                np.partition(scores, -limit)[-limit] if len(scores) > limit else 0
            )
            # Keep any score that could tie with the threshold after rounding.
            top_indices = np.flatnonzero(
                (scores > 0) & (scores >= threshold - 2 * 10**-_DECIMALS)
            )
            columns = [
                [seed] * len(top_indices),
                terms.take(top_indices),
                scores[top_indices],
            ]
            results.append(pa.table(columns, schema=schema))
        return pa.concat_tables(results)

    return multiply


def _tracked_words(configs: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Return (project, tracked_word, term) for the distinct words in each project's search terms."""
    tracked = (
        configured_terms(configs)
        .select("project", F.explode(F.split("term", " ")).alias("tracked_word"))
        .distinct()
    )
    return preprocessor.with_term_of(tracked, "tracked_word")
