"""Author-level reports across projects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, net, score_sums
from moodmill.operators.keyed import first_per_key
from moodmill.operators.ordering import with_range_chunk
from moodmill.operators.scoring import Scorer
from moodmill.session import checkpoint


def score_authored_posts(posts: DataFrame, scorer: Scorer, *columns: str) -> DataFrame:
    """Return deduplicated posts that have an author, with their scores and the given columns.

    For a post stored by several projects, the row whose project name sorts first is kept.
    Scoring runs before deduplication to avoid shuffling the text.
    """
    scored = scorer.score(posts).select(
        "post_id", "project", "author_id", *columns, *EMOTIONS
    )
    return first_per_key(scored, ["post_id"], ["project"]).where(
        F.col("author_id").isNotNull()
    )


def _polarity_flip_flag(
    sign_col: str, previous_sign_col: str, window: WindowSpec
) -> Column:
    """Return 1 if ``sign_col`` differs from the preceding non-null ``previous_sign_col``, else 0."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous_sign = F.last(previous_sign_col, ignorenulls=True).over(preceding_window)
    return F.when(F.col(sign_col) != previous_sign, 1).otherwise(0)


def author_profiles(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate post count, time span, emotion scores and polarity ``flips`` per author.

    Counting flips requires each author's posts in order, and the data may be heavily skewed
    toward one author. Timelines are therefore split into evenly sized chunks. Flips are counted
    within each chunk, then across chunk boundaries using each chunk's first and last signs.
    """
    time_order = ("created_at", "post_id")
    is_flip_eligible = F.col("created_at").isNotNull() & (net() != 0)
    timelines = checkpoint(
        score_authored_posts(posts, scorer, "created_at")
        .drop("project")
        .withColumn("sign", F.when(is_flip_eligible, F.signum(net())))
    )
    chunk_window = Window.partitionBy("author_id", "chunk").orderBy(*time_order)
    sign_sort_key = F.when(F.col("sign").isNotNull(), F.struct(*time_order))
    chunk_stats = (
        with_range_chunk(timelines, ["author_id", *time_order])
        .withColumn("flip", _polarity_flip_flag("sign", "sign", chunk_window))
        .groupBy("author_id", "chunk")
        .agg(
            F.count("*").alias("posts"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.sum("flip").alias("flips"),
            F.min_by("sign", sign_sort_key).alias("first_sign"),
            F.max_by("sign", sign_sort_key).alias("last_sign"),
            *score_sums(),
        )
    )
    author_window = Window.partitionBy("author_id").orderBy("chunk")
    return (
        chunk_stats.withColumn(
            "seam", _polarity_flip_flag("first_sign", "last_sign", author_window)
        )
        .groupBy("author_id")
        .agg(
            F.sum("posts").alias("posts"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum(F.col("flips") + F.col("seam")).alias("flips"),
            *score_sums(),
        )
    )
