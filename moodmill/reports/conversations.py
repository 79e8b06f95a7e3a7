"""Reports on replies, threads and reposts within a project."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.emotions import dominant, net, score_sums
from moodmill.operators.scoring import Scorer
from moodmill.operators.threads import resolve_thread_roots
from moodmill.session import checkpoint


def reply_transitions(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the count and share of each parent-to-reply transition between dominant emotions.

    Replies are pre-aggregated by parent and emotion to avoid join skew, so even a post with
    many replies joins to at most nine rows.
    """
    labelled = checkpoint(
        scorer.score(posts).select(
            "project", "post_id", "reply_to_id", dominant().alias("emotion")
        )
    )
    parents = labelled.select(
        "project", "post_id", F.col("emotion").alias("parent_emotion")
    )
    reply_counts = (
        labelled.where(F.col("reply_to_id") != F.col("post_id"))
        .groupBy(
            "project",
            F.col("reply_to_id").alias("post_id"),
            F.col("emotion").alias("reply_emotion"),
        )
        .agg(F.count("*").alias("replies"))
    )
    total_replies = F.sum("replies").over(
        Window.partitionBy("project", "parent_emotion")
    )
    return (
        reply_counts.join(parents, ["project", "post_id"])
        .groupBy("project", "parent_emotion", "reply_emotion")
        .agg(F.sum("replies").alias("replies"))
        .withColumn("share", F.col("replies") / total_replies)
    )


def repost_reach(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate repost statistics for original posts by project and dominant emotion."""
    is_original = F.col("repost_of_id").isNull()
    originals = scorer.score(posts.where(is_original)).select(
        "project", "post_id", dominant().alias("dominant")
    )
    repost_counts = (
        posts.where(~is_original)
        .groupBy("project", F.col("repost_of_id").alias("post_id"))
        .agg(F.count("*").alias("reach"))
    )
    reach = F.zeroifnull("reach")
    return (
        originals.join(repost_counts, ["project", "post_id"], "left")
        .groupBy("project", "dominant")
        .agg(
            F.count("*").alias("originals"),
            F.count("reach").alias("reposted"),
            F.sum(reach).alias("reposts"),
            F.avg(reach).alias("mean_reposts"),
            F.max(reach).alias("max_reposts"),
            F.min_by("post_id", F.struct(-reach, "post_id")).alias("top_post_id"),
        )
    )


def thread_emotions(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate size, depth, distinct authors and emotion scores per thread of two or more posts."""
    return (
        scorer.score(posts.join(resolve_thread_roots(posts), ["project", "post_id"]))
        .groupBy("project", "root_id")
        .agg(
            F.count("*").alias("posts"),
            F.max("depth").cast("int").alias("depth"),
            F.countDistinct("author_id").alias("authors"),
            F.max(F.when(F.col("depth") == 0, net())).alias("root_net"),
            *score_sums(),
        )
    )
