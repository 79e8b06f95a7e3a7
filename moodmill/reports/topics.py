"""The topics that an outside model has given to posts: their emotions, course and vocabulary.

``modelled`` is the topic store, one row per key ``x``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, explode_emotions, score_sums
from moodmill.functions.times import utc_day
from moodmill.operators.ordering import top_per_group
from moodmill.operators.scoring import Scorer
from moodmill.operators.terms import Preprocessor
from moodmill.session import broadcast_if_small

MIN_TERM_DOCUMENTS = 3


def _filter_labelled(modelled: DataFrame) -> DataFrame:
    return modelled.where(F.col("topic").isNotNull())


def emotion_profile(modelled: DataFrame, scorer: Scorer) -> DataFrame:
    """Each topic's score per emotion, its mean weighted by the model's confidence, and its lift.

    The lift compares the topic's score per document with that of all topics together.
    """
    confidence = F.col("topic_weight")
    # NaN sorts above infinity, so the upper bound rules it out as well.
    weight = F.when((confidence > 0) & (confidence < float("inf")), confidence)
    topics = (
        scorer.score(_filter_labelled(modelled), "tweet_text")
        .groupBy("topic")
        .agg(
            F.count("*").alias("documents"),
            F.sum(weight).alias("weight"),
            *score_sums(),
            *(
                F.sum(weight * F.col(name)).alias(f"weighted_{name}")
                for name in EMOTIONS
            ),
        )
    )
    figures = explode_emotions(
        score=F.col,
        weighted_mean=lambda name: F.col(f"weighted_{name}") / F.col("weight"),
    )
    all_topics = Window.partitionBy("emotion")
    overall = F.sum("score").over(all_topics) / F.sum("documents").over(all_topics)
    lift = F.try_divide(F.col("score") / F.col("documents"), overall).alias("lift")
    return topics.select("topic", "documents", figures).select(
        "topic", "emotion", "documents", "score", "weighted_mean", lift
    )


def daily_emotions(modelled: DataFrame, posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Each topic's stored posts per project and day, with their share of the day and emotions.

    A post under several keys takes the topic of the highest.
    """
    post_topics = (
        _filter_labelled(modelled)
        .groupBy(F.col("tweetid").alias("post_id"))
        .agg(F.max_by("topic", "x").alias("topic"))
    )
    dated = posts.where(F.col("created_at").isNotNull()).join(post_topics, "post_id")
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("project", "day"))
    return (
        scorer.score(dated)
        .groupBy("project", utc_day("created_at").alias("day"), "topic")
        .agg(F.count("*").alias("posts"), *score_sums())
        .select("project", "day", "topic", "posts", share.alias("share"), *EMOTIONS)
    )


def significant_terms(
    modelled: DataFrame, preprocessor: Preprocessor, limit: int = 10
) -> DataFrame:
    """The terms that are unusually common in each topic.

    If a term is in a share f of the topic's documents and b of all, its significance is
    (f - b) * f / b, which rewards both the absolute and the relative rise.
    """
    labelled = _filter_labelled(modelled)
    sizes = broadcast_if_small(
        labelled.groupBy("topic").agg(F.count("*").alias("topic_size"))
    )
    counts = (
        preprocessor.with_terms(labelled, "tweet_text")
        .select("topic", F.explode(F.array_distinct("term_list")).alias("term"))
        .groupBy("topic", "term")
        .agg(F.count("*").alias("documents"))
        .withColumn(
            "all_documents", F.sum("documents").over(Window.partitionBy("term"))
        )
        .where(F.col("documents") >= MIN_TERM_DOCUMENTS)
        .join(sizes, "topic")
        .withColumn("size", F.lit(sizes.agg(F.sum("topic_size")).first()[0]))
    )
    inside, overall, topic_size, size = (
        F.col(name).cast("decimal(19, 0)")
        for name in ("documents", "all_documents", "topic_size", "size")
    )
    # Within a topic, significance grows with rise / overall. That fraction is ranked by its whole
    # part and its remainder, so that equal values tie exactly.
    rise = inside * (inside * size - overall * topic_size)
    candidates = counts.where(rise > 0).withColumns(
        {
            "whole": (rise - rise % overall) / overall,
            "remainder": (rise % overall).cast("double") / F.col("all_documents"),
            "significance": rise.cast("double") / (overall * topic_size * topic_size),
        }
    )
    order = [F.desc("whole"), F.desc("remainder"), "term"]
    return top_per_group(candidates, ["topic"], order, limit).select(
        "topic", "rank", "term", "documents", "all_documents", "significance"
    )
