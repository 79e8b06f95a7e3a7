"""Project-level emotion totals by place, hashtag and search term, plus mix and correlations."""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.emotions import (
    EMOTIONS,
    dominant,
    dominant_is_tied,
    polarity,
    score_sums,
)
from moodmill.functions.text import distinct_hashtags
from moodmill.operators.scoring import Scorer
from moodmill.operators.tracking import TermMatcher, configured_terms


def place_rollup(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Roll up post counts, distinct authors and emotion scores by project, country and place.

    ``level`` is the number of columns a row is grouped by; rolled-up columns are set to ``all``.
    """
    group_cols = ("project", "country", "place_name")
    # Pre-aggregate by author, since the rollup expands each input row into four grouping sets.
    author_totals = (
        scorer.score(posts)
        .groupBy(
            "project",
            F.coalesce("place.country_code", F.lit("unknown")).alias("country"),
            F.coalesce("place.name", F.lit("unknown")).alias("place_name"),
            "author_id",
        )
        .agg(F.count("*").alias("posts"), *score_sums())
    )
    totals = author_totals.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("posts").alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        *score_sums(),
    )
    return totals.fillna("all", group_cols).select(
        "level", *group_cols, "posts", "authors", *EMOTIONS
    )


def dominant_mix(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the count and share of each project's posts by dominant emotion and polarity."""
    return (
        scorer.score(posts)
        .groupBy("project", dominant().alias("dominant"), polarity().alias("polarity"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(dominant_is_tied()).alias("tied_posts"),
        )
        .withColumn(
            "share", F.col("posts") / F.sum("posts").over(Window.partitionBy("project"))
        )
    )


def hashtag_emotions(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate post count, distinct authors, first use and scores per project and hashtag."""
    return (
        scorer.score(posts.where(F.size("hashtags") > 0))
        .withColumn("hashtag", F.explode(distinct_hashtags("hashtags")))
        .groupBy("project", "hashtag")
        .agg(
            F.count("*").alias("posts"),
            F.countDistinct("author_id").alias("authors"),
            F.min("created_at").alias("first_seen"),
            *score_sums(),
        )
    )


def search_term_emotions(
    posts: DataFrame, configs: DataFrame, scorer: Scorer
) -> DataFrame:
    """Aggregate matching posts, exclusive matches and scores per project and search term."""
    terms = configured_terms(configs)
    project_matches = F.filter(
        "matches", lambda match: match["project"] == F.col("project")
    )
    matched = (
        TermMatcher(terms)
        .matching(posts)
        .withColumn("own_terms", project_matches["term"])
    )
    totals = (
        scorer.score(matched.where(F.size("own_terms") > 0))
        .withColumn("term", F.explode("own_terms"))
        .groupBy("project", "term")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.size("own_terms") == 1).alias("sole_posts"),
            *score_sums(),
        )
    )
    return terms.join(totals, ["project", "term"], "left").fillna(0)


def emotion_correlation(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the Pearson correlation for each pair of emotions over a project's matched posts.

    The calculation uses exact sums of products, so zero variance is detected reliably and
    yields null. Only one aggregate row per project is shuffled.
    """
    pairs = list(combinations(EMOTIONS, 2))
    product_pairs = combinations_with_replacement(EMOTIONS, 2)
    sums = (
        scorer.score(posts)
        .where(F.col("matched_terms") > 0)
        .groupBy("project")
        .agg(
            F.count("*").alias("posts"),
            *score_sums(),
            *(F.expr(f"sum({a} * {b}) AS {a}_times_{b}") for a, b in product_pairs),
            *(
                F.expr(f"count_if({a} > 0 AND {b} > 0) AS {a}_and_{b}")
                for a, b in pairs
            ),
        )
    )
    pair_rows = ", ".join(
        f"'{a}', '{b}', {a}_and_{b}, {a}, {b}, {a}_times_{a}, {b}_times_{b}, {a}_times_{b}"
        for a, b in pairs
    )
    pair_columns = "emotion_a, emotion_b, both_posts, a, b, aa, bb, ab"

    def comoment(x: str, y: str) -> Column:
        n, sum_x, sum_y, sum_xy = (
            F.col(c).cast("decimal(19, 0)") for c in ("posts", x, y, x + y)
        )
        return (n * sum_xy - sum_x * sum_y).cast("double")

    correlation = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    return sums.selectExpr(
        "project", "posts", f"stack({len(pairs)}, {pair_rows}) AS ({pair_columns})"
    ).select(
        "project",
        "emotion_a",
        "emotion_b",
        "posts",
        "both_posts",
        correlation.alias("correlation"),
    )
