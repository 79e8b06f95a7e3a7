"""Infer the polarity of out-of-lexicon words by label propagation over the term-post graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.emotions import net
from moodmill.functions.text import is_english
from moodmill.operators.scoring import Scorer
from moodmill.session import IterationMaterializer, materialize

ITERATIONS = 10
MIN_POSTS = 5


def propagate_polarity(
    posts: DataFrame,
    scorer: Scorer,
    iterations: int = ITERATIONS,
    min_posts: int = MIN_POSTS,
) -> DataFrame:
    """Return (term, posts, polarity) for the out-of-lexicon terms in original English posts.

    Each iteration scores a post as the mean of its distinct terms, then an unknown term as the mean
    of its posts. Lexicon words keep their net score, so their contribution to each post is
    precomputed and the loop only processes edges to unknown terms. Terms in fewer than
    ``min_posts`` posts are used in propagation but excluded from the result.
    """
    originals = posts.where(is_english("lang") & F.col("repost_of_id").isNull())
    term_sets = scorer.preprocessor.with_terms(originals).select(
        F.array_distinct("term_list").alias("term_list")
    )
    edges = materialize(
        scorer.with_unknown_terms(scorer.score_terms(term_sets), "unknown")
        .withColumn("post", F.monotonically_increasing_id())
        .select(
            "post",
            "terms",
            net().alias("known_total"),
            F.explode("unknown").alias("term"),
        )
    )
    # Each window partition is one post. Frequent terms are only joined and averaged, limiting skew.
    unknown_total = F.zeroifnull(F.sum("polarity").over(Window.partitionBy("post")))
    term_scores = edges.select("term", F.lit(0.0).alias("polarity")).limit(0)
    with IterationMaterializer(posts.sparkSession) as materialize_iteration:
        for _ in range(iterations):
            term_scores = materialize_iteration(
                edges.join(term_scores.select("term", "polarity"), "term", "left")
                .withColumn(
                    "post_value",
                    (F.col("known_total") + unknown_total) / F.col("terms"),
                )
                .groupBy("term")
                .agg(F.count("*").alias("posts"), F.avg("post_value").alias("polarity"))
            )
        return materialize(term_scores.where(F.col("posts") >= min_posts))
