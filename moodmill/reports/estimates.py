"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, net, explode_emotions
from moodmill.functions.times import utc_day
from moodmill.operators.ordering import with_row_index
from moodmill.operators.scoring import Scorer
from moodmill.reports.trends import WEEK_DAYS

# A theta sketch keeps the 2^14 lowest hashes. It is exact up to that many distinct values, has
# about 0.8% error beyond that, and is unaffected by duplicates or input order.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def daily_authors(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Estimate distinct authors per project and day: total, negative and trailing-week counts."""
    author = F.col("author_id")
    daily_sketches = (
        scorer.score(posts.dropna(subset=["created_at", "author_id"]))
        .groupBy("project", utc_day("created_at").alias("own_day"))
        .agg(
            F.count("*").alias("posts"),
            F.theta_sketch_agg(author, SKETCH_BITS).alias("everyone"),
            F.theta_sketch_agg(F.when(net() < 0, author), SKETCH_BITS).alias(
                "negative"
            ),
        )
    )
    daily_metrics = {
        "posts": F.col("posts"),
        "authors": F.theta_sketch_estimate("everyone"),
        "negative_authors": F.theta_sketch_estimate("negative"),
    }
    is_same_day = F.col("day") == F.col("own_day")
    window_end_days = F.sequence("own_day", F.date_add("own_day", WEEK_DAYS - 1))
    weekly_sketch = F.theta_union_agg("everyone", SKETCH_BITS)
    return (
        daily_sketches.withColumn("day", F.explode(window_end_days))
        .groupBy("project", "day")
        .agg(
            *(
                F.max(F.when(is_same_day, value)).alias(name)
                for name, value in daily_metrics.items()
            ),
            F.theta_sketch_estimate(weekly_sketch).alias("week_authors"),
        )
        .where(F.col("posts").isNotNull())
    )


def audience_overlap(posts: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the author sets for each project pair.

    Posts are aggregated into one sketch per project in a single pass. Only the sketches are
    joined, producing one pair per output row.
    """
    author_sketches = (
        posts.where(F.col("author_id").isNotNull())
        .groupBy("project")
        .agg(F.theta_sketch_agg("author_id", SKETCH_BITS).alias("authors"))
    )
    indexed = with_row_index(author_sketches, ["project"], "number")
    left = indexed.toDF("project_a", "a", "number")
    right = indexed.toDF("project_b", "b", "number").where(F.col("number") > 0)
    preceding_indices = F.explode(F.sequence(F.lit(0), F.col("number") - 1))
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        right.withColumn("number", preceding_indices)
        .join(left, "number")
        .select(
            "project_a",
            "project_b",
            union_size.alias("either_authors"),
            F.least(intersection_size / union_size, F.lit(1.0)).alias("overlap"),
        )
    )


def intensity_percentiles(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Estimate score-per-term percentiles by project and emotion, over posts scoring above zero."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

    def summarize_intensity(emotion: str) -> Column:
        intensity = F.when(F.col(emotion) > 0, F.col(emotion) / F.col("terms"))
        estimates = F.percentile_approx(
            intensity, list(quantiles.values()), PERCENTILE_ACCURACY
        )
        return F.struct(F.count(intensity).alias("posts"), estimates.alias("estimates"))

    return (
        scorer.score(posts)
        .groupBy("project")
        .agg(*(summarize_intensity(emotion).alias(emotion) for emotion in EMOTIONS))
        .select("project", explode_emotions(summary=F.col))
        .select(
            "project",
            "emotion",
            "summary.posts",
            *(
                F.col("summary.estimates")[i].alias(name)
                for i, name in enumerate(quantiles)
            ),
        )
        .where(F.col("posts") > 0)
    )


def frequent_terms(
    posts: DataFrame, scorer: Scorer, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate counts for terms that make up at least ``min_share`` of a project's terms.

    There are no false negatives, and any false positive is within ``tolerance`` of ``min_share``.
    """
    # The sketch's error is at most 3.5 / num_counters of the total; size it for half the tolerance.
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    num_counters = math.ceil(7 / tolerance)
    frequent = (
        scorer.preprocessor.with_terms(posts)
        .select("project", F.explode("term_list").alias("term"))
        .groupBy("project")
        .agg(
            F.count("*").alias("total_terms"),
            F.expr(f"approx_top_k(term, {top_k}, {max(top_k, num_counters)})").alias(
                "top"
            ),
        )
        .select("project", F.inline("top").alias("term", "estimate"), "total_terms")
        .where(F.col("estimate") >= F.col("total_terms") * threshold)
    )
    return scorer.with_word_values(frequent, "term").select(
        *frequent.columns, "in_lexicon"
    )
