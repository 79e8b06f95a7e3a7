"""Emotion time series. Posts are pre-aggregated by day, so windows contain one row per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, net, explode_emotions, score_sums
from moodmill.functions.text import is_english
from moodmill.functions.times import utc_day
from moodmill.operators.scoring import Scorer

WEEK_DAYS = 7
SPIKE_MIN_SCORE = 5
SPIKE_DEVIATIONS = 3


def _daily_scores(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return (project, day, emotion, posts, posts_with_emotion, score) for days with posts."""
    daily_totals = (
        scorer.score(posts.where(F.col("created_at").isNotNull()))
        .groupBy("project", utc_day("created_at").alias("day"))
        .agg(
            F.count("*").alias("all_posts"),
            *score_sums(),
            *(F.count_if(F.col(name) > 0).alias(f"with_{name}") for name in EMOTIONS),
        )
    )
    metrics = explode_emotions(
        posts=lambda name: F.col("all_posts"),
        posts_with_emotion=lambda name: F.col(f"with_{name}"),
        score=F.col,
    )
    return daily_totals.select("project", "day", metrics)


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a window from ``start`` to ``end`` calendar days relative to the current row."""
    by_day = Window.partitionBy("project", "emotion").orderBy(F.unix_date("day"))
    return by_day.rangeBetween(start, end)


def daily_trend(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return daily emotion scores per project, with a trailing 7-day mean score per post."""
    week_window = _day_range_window(1 - WEEK_DAYS, 0)
    week_mean = F.sum("score").over(week_window) / F.sum("posts").over(week_window)
    return _daily_scores(posts, scorer).withColumn("week_mean", week_mean)


def spike_days(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the days on which an emotion score spikes above the previous week's baseline.

    Days without posts count as 0, and a project's first week is excluded. The comparison uses
    integer arithmetic, so floating-point error never flags a score exactly on the threshold.
    """
    prev_week = _day_range_window(-WEEK_DAYS, -1)
    score = F.col("score").cast("decimal(18, 0)")
    total = F.zeroifnull(F.sum(score).over(prev_week))
    first_day = F.min("day").over(_day_range_window(Window.unboundedPreceding, 0))
    # excess is 7 times the deviation from the mean; spread is 49 times the variance.
    excess, spread = F.col("excess"), F.col("spread")
    stats = _daily_scores(posts, scorer).withColumns(
        {
            "age": F.datediff("day", first_day),
            "baseline_mean": total.cast("double") / WEEK_DAYS,
            "excess": score * WEEK_DAYS - total,
            "spread": F.zeroifnull(F.sum(score * score).over(prev_week)) * WEEK_DAYS
            - total * total,
        }
    )
    eligible = (F.col("age") >= WEEK_DAYS) & (F.col("score") >= SPIKE_MIN_SCORE)
    spikes = stats.where(
        eligible & (excess > 0) & (excess * excess > spread * SPIKE_DEVIATIONS**2)
    )
    baseline_sd = (F.sqrt(spread) / WEEK_DAYS).alias("baseline_sd")
    return spikes.select(
        "project", "day", "emotion", "score", "baseline_mean", baseline_sd
    )


def _archive_month(time_str: Column) -> Column:
    """Extract YYYY-MM from a YYYY-MM-DD HH:MM string, or return ``unknown`` if it is invalid."""
    well_formed = time_str.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d\z")
    valid_date = F.substring(time_str, 1, 10).try_cast("date").isNotNull()
    return F.when(well_formed & valid_date, F.substring(time_str, 1, 7)).otherwise(
        "unknown"
    )


def archive_monthly_summary(archive: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate the archive's English posts by month.

    Returns post, repost and like counts, the like-weighted mean net score, and emotion totals.
    """
    likes = F.regexp_extract("like_count", r"\A[0-9]{1,9}\z", 0).try_cast("bigint")
    return (
        scorer.score(archive.where(is_english("tweet_language")), "tweet_text")
        .groupBy(_archive_month(F.col("tweet_time")).alias("month"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("is_retweet") == "true").alias("reposts"),
            F.zeroifnull(F.sum(likes)).alias("likes"),
            F.try_divide(F.sum(likes.cast("double") * net()), F.sum(likes)).alias(
                "liked_net"
            ),
            *score_sums(),
        )
    )
