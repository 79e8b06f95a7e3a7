"""Comparison of the topic stores: the static export and each project's uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, score_sums
from moodmill.jobs.topic_export import read_modelled_posts
from moodmill.operators.scoring import Scorer
from moodmill.stores.layouts import TOPIC_STORE
from moodmill.stores.workspace import Workspace

STATIC_STORE = "static"
UNKNOWN_TOPIC = "unknown"

_TOPIC_PATTERN = r"\A([0-9]{1,9})(\.0+)?\z"
_WEIGHT_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def topic_shares(workspace: Workspace, scorer: Scorer) -> DataFrame:
    """Aggregate documents, distinct posts, store share, mean weight and scores per store and topic.

    Only weights in [0, 1] are averaged. Missing or unparseable topics are grouped as ``unknown``.
    """
    weight = F.col("topic_weight")
    topic = F.coalesce(F.col("topic").cast("string"), F.lit(UNKNOWN_TOPIC))
    share = F.col("documents") / F.sum("documents").over(Window.partitionBy("store"))
    return (
        scorer.score(_read_stored_documents(workspace), "tweet_text")
        .groupBy("store", topic.alias("topic"))
        .agg(
            F.count("*").alias("documents"),
            F.countDistinct("tweetid").alias("posts"),
            F.avg(F.when(weight.between(0, 1), weight)).alias("mean_weight"),
            *score_sums(),
        )
        .withColumn("share", share)
        .select(
            "store", "topic", "documents", "posts", "share", "mean_weight", *EMOTIONS
        )
    )


def _read_stored_documents(workspace: Workspace) -> DataFrame:
    """(store, tweetid, tweet_text, topic, topic_weight) for each key of each store."""
    document = F.col("document")
    weight = F.regexp_extract(document["topic_weight"], _WEIGHT_PATTERN, 0)
    uploaded = workspace.store(TOPIC_STORE).read("project", "document")
    uploaded = uploaded.select(
        F.concat(F.lit(TOPIC_STORE.prefix), "project").alias("store"),
        document["tweetid"].alias("tweetid"),
        document["tweet_text"].alias("tweet_text"),
        F.regexp_extract(document["topic"], _TOPIC_PATTERN, 1)
        .try_cast("int")
        .alias("topic"),
        weight.try_cast("double").alias("topic_weight"),
    )
    exported = read_modelled_posts(workspace).withColumns(
        {"store": F.lit(STATIC_STORE), "tweetid": F.col("tweetid").cast("string")}
    )
    return uploaded.unionByName(exported.drop("x"))
