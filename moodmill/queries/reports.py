"""Searches, dashboard reports and estimates over the stored posts, topics and archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.text import is_english
from moodmill.jobs.archive import build_archived_posts
from moodmill.jobs.topic_export import deduplicate_modelled_posts
from moodmill.operators.search import Match, Search, page_bounds, run_searches
from moodmill.reports import (
    authors,
    conversations,
    estimates,
    lexicon,
    posts,
    projects,
    topics,
    trends,
    word_shifts,
)
from moodmill.sources.tables import Tables

PAGE_SIZE = 1000
SAVED_SEARCHES = {
    "all": Search(),
    "alarm": Search(
        must=[Match("lang", "en"), Match("text", "fear panic")],
        must_not=[Match("text", "rt")],
    ),
    "weather": Search(
        should=[Match("text", "storm"), Match("text", "rain")],
        must_not=[Match("lang", "en")],
    ),
    "second_page": Search(
        must=[Match("text", "day")], should=[Match("text", "joy")], offset=10
    ),
}


def bool_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return one page of hits for each saved search, newest first."""
    newest_first = [F.desc_nulls_last("created_at"), "post_id", "project"]
    posts_df = Tables(spark, folder)["stored_posts"]
    key_cols = ["created_at", "post_id", "project"]
    pages_df = run_searches(posts_df, SAVED_SEARCHES, key_cols, newest_first)
    return pages_df.select("search_name", "rank", "project", "post_id", "total_hits")


def paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate the English posts and return the size and bounds of each page."""
    english_df = Tables(spark, folder)["stored_posts"].where(is_english("lang"))
    return page_bounds(english_df, ["post_id", "project"], PAGE_SIZE)


def daily_emotion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each emotion by project and day, with a trailing seven-day mean."""
    tables = Tables(spark, folder)
    return trends.daily_trend(tables["stored_posts"], tables.scorer())


def emotion_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a project's emotion spikes relative to the previous week."""
    tables = Tables(spark, folder)
    return trends.spike_days(tables["stored_posts"], tables.scorer())


def archive_monthly_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the emotions and likes of archived English posts by month."""
    tables = Tables(spark, folder)
    return trends.archive_monthly_summary(
        build_archived_posts(tables["archive_rows"]), tables.scorer()
    )


def emotion_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up posts, authors and emotions by project, country and place, with subtotals."""
    tables = Tables(spark, folder)
    return projects.place_rollup(tables["stored_posts"], tables.scorer())


def dominant_emotion_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's distribution of dominant emotions and polarities."""
    tables = Tables(spark, folder)
    return projects.dominant_mix(tables["stored_posts"], tables.scorer())


def hashtag_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate emotions, posts and authors by project and hashtag."""
    tables = Tables(spark, folder)
    return projects.hashtag_emotions(tables["stored_posts"], tables.scorer())


def track_term_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the matching posts and their emotions for each configured search term."""
    tables = Tables(spark, folder)
    posts_df = tables["stored_posts"]
    configs_df = tables["project_configs"]
    return projects.search_term_emotions(posts_df, configs_df, tables.scorer())


def emotion_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between emotions in each project's posts."""
    tables = Tables(spark, folder)
    return projects.emotion_correlation(tables["stored_posts"], tables.scorer())


def top_emotion_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lexicon words that contribute most to each emotion in each project."""
    tables = Tables(spark, folder)
    return lexicon.top_emotion_words(tables["stored_posts"], tables.scorer())


def emotion_shift_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words that contribute most to each project's emotion shifts from the archive."""
    tables = Tables(spark, folder)
    archive_df = build_archived_posts(tables["archive_rows"])
    return word_shifts.top_shifted_words(
        tables["stored_posts"], archive_df, tables.scorer()
    )


def top_posts_per_emotion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-scoring original English posts for each project and emotion."""
    tables = Tables(spark, folder)
    return posts.top_posts(tables["stored_posts"], tables.scorer())


def author_emotion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each author's activity, emotions and frequency of polarity changes."""
    tables = Tables(spark, folder)
    return authors.author_profiles(tables["stored_posts"], tables.scorer())


def reply_emotion_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions in dominant emotion from parent posts to their replies."""
    tables = Tables(spark, folder)
    return conversations.reply_transitions(tables["stored_posts"], tables.scorer())


def repost_reach_by_emotion(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate repost counts by the original post's dominant emotion."""
    tables = Tables(spark, folder)
    return conversations.repost_reach(tables["stored_posts"], tables.scorer())


def thread_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, depth and emotions of each conversation thread."""
    tables = Tables(spark, folder)
    return conversations.thread_emotions(tables["stored_posts"], tables.scorer())


def topic_emotion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each modelled topic's emotions with the baseline across all topics."""
    tables = Tables(spark, folder)
    return topics.emotion_profile(
        deduplicate_modelled_posts(tables["topic_rows"]), tables.scorer()
    )


def topic_daily_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each modelled topic's share and emotions by project and day."""
    tables = Tables(spark, folder)
    modelled_df = deduplicate_modelled_posts(tables["topic_rows"])
    return topics.daily_emotions(modelled_df, tables["stored_posts"], tables.scorer())


def topic_significant_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the terms that are overrepresented in each modelled topic."""
    tables = Tables(spark, folder)
    return topics.significant_terms(
        deduplicate_modelled_posts(tables["topic_rows"]), tables.preprocessor()
    )


def approx_daily_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct authors per project for each day and its trailing week."""
    tables = Tables(spark, folder)
    return estimates.daily_authors(tables["stored_posts"], tables.scorer())


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the author overlap between each pair of projects."""
    return estimates.audience_overlap(Tables(spark, folder)["stored_posts"])


def approx_intensity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of each emotion's intensity per project."""
    tables = Tables(spark, folder)
    return estimates.intensity_percentiles(tables["stored_posts"], tables.scorer())


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequent terms in each project's text, with approximate counts."""
    tables = Tables(spark, folder)
    return estimates.frequent_terms(tables["stored_posts"], tables.scorer())
