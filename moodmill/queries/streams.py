"""Streaming jobs that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS
from moodmill.jobs import raw_store
from moodmill.plans.live_path import record_outcomes, run_live_path
from moodmill.plans.projects import collect_projects
from moodmill.sources.broker import FolderBroker
from moodmill.sources.tables import Tables
from moodmill.stores.layouts import EMOTIONS_STORE, RAW_ONLINE_STORE
from moodmill.stores.workspace import Workspace
from moodmill.streaming import (
    consumers,
    dashboards,
    feeds,
    publisher,
    replies,
    sessions,
)
from moodmill.streaming.runner import await_queries

_POST_KEY = ["project", "tweet_id"]


def _read_emotions(workspace: Workspace) -> DataFrame:
    return workspace.store(EMOTIONS_STORE).read(*_POST_KEY, "tweet_text", *EMOTIONS)


def _with_body(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn("body", F.col("payload").cast("string"))


def _build_raw_store_workspace(tables: Tables) -> Workspace:
    """Create a workspace and load its raw stores with the stored posts, then the topic messages."""
    workspace = Workspace.scratch(tables.spark)
    raw_store.import_posts(tables["stored_posts"], workspace)
    await_queries(
        consumers.start_raw_loader(tables.stream("broker_records"), workspace)
    )
    return workspace


def _build_live_posts_workspace(tables: Tables) -> Workspace:
    """Create a workspace and populate its live posts feed from all available topic messages."""
    workspace = Workspace.scratch(tables.spark)
    await_queries(
        feeds.start_live_posts(
            tables.stream("broker_records"), tables.scorer(), workspace
        )
    )
    return workspace


def online_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every message on the project topics and return the stored emotion scores."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    records_df = tables.stream("broker_records")
    await_queries(consumers.start_classifier(records_df, tables.scorer(), workspace))
    return _read_emotions(workspace)


def online_raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored posts, then the topic messages, and return the raw online store contents."""
    store = _build_raw_store_workspace(Tables(spark, folder)).store(RAW_ONLINE_STORE)
    documents_df = store.read(*_POST_KEY, "status", "text", "lang")
    is_inserted = (F.col("status") == "inserted").alias("inserted")
    return documents_df.select(*_POST_KEY, is_inserted, "text", "lang")


def raw_store_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw online stores and export them as a typed posts table for reporting."""
    return raw_store.export_posts(_build_raw_store_workspace(Tables(spark, folder)))


def apply_delete_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the provider's delete notices and report the deletions from each raw store."""
    tables = Tables(spark, folder)
    return raw_store.apply_delete_notices(
        tables["broker_records"], _build_raw_store_workspace(tables)
    )


def publish_tracked_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish feed messages matching each project's search terms and return the topic contents."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    feed_df = tables.stream("provider_feed")
    broker = FolderBroker(workspace)
    await_queries(
        publisher.start_publisher(feed_df, tables["project_configs"], broker, workspace)
    )
    return _with_body(broker.published()).select("topic", "seq_no", "body")


def publish_test_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each project's first ten matching messages to its test topic and return them."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    feed_df = tables.stream("provider_feed")
    broker = FolderBroker(workspace)
    published_df = publisher.publish_test_messages(
        feed_df, tables["project_configs"], broker
    )
    message_no = F.col("rank").alias("message_no")
    return _with_body(published_df).select("project", message_no, "seq_no", "body")


def online_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full streaming pipeline and return the emotion scores joined with the raw text."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    feed_df = tables.stream("provider_feed")
    broker = FolderBroker(workspace)
    scorer = tables.scorer()
    run_live_path(feed_df, tables["project_configs"], scorer, broker, workspace)
    raw_df = workspace.store(RAW_ONLINE_STORE).read(*_POST_KEY, "text")
    joined_df = _read_emotions(workspace).join(raw_df, _POST_KEY, "left")
    return joined_df.select(
        *_POST_KEY, F.col("text").alias("raw_text"), "tweet_text", *EMOTIONS
    )


def project_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Run a staged rollout and return each message's outcome.

    The stages are the oldest project, all but the newest, and finally all projects.
    """
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    configs_df = tables["project_configs"]
    broker = FolderBroker(workspace)
    scorer = tables.scorer()
    with_terms_df = configs_df.where("search_terms IS NOT NULL")
    creation_times = collect_projects(
        with_terms_df.select(F.unix_micros("created_at"), "project")
    )
    oldest_first = [row.project for row in sorted(creation_times)]
    # A static table's files may not be in feed order, so publish them in a single micro-batch.
    feed_df = tables.stream("provider_feed", files_per_batch=None)
    for stage_projects in (oldest_first[:1], oldest_first[:-1], oldest_first):
        run_live_path(feed_df, configs_df, scorer, broker, workspace, stage_projects)
    return record_outcomes(broker, workspace)


def stream_hourly_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly emotion totals for each project's live posts."""
    workspace = _build_live_posts_workspace(Tables(spark, folder))
    await_queries(dashboards.start_hourly_emotions(workspace))
    return dashboards.hourly_emotions(workspace)


def stream_negativity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hour sliding windows in which most of a project's live posts are negative."""
    workspace = _build_live_posts_workspace(Tables(spark, folder))
    await_queries(dashboards.start_negativity_alerts(workspace))
    return dashboards.negativity_alerts(workspace)


def stream_trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's top hashtags per hour, with their sentiment and previous-hour count."""
    workspace = _build_live_posts_workspace(Tables(spark, folder))
    await_queries(dashboards.start_hourly_hashtags(workspace))
    return dashboards.trending_hashtags(workspace)


def stream_author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each author's posts and report how sentiment changes within each session."""
    workspace = _build_live_posts_workspace(Tables(spark, folder))
    await_queries(sessions.start_author_sessions(workspace))
    return sessions.author_sessions(workspace)


def stream_reply_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join live replies to their parent posts when the reply follows within an hour."""
    workspace = _build_live_posts_workspace(Tables(spark, folder))
    await_queries(replies.start_reply_pairs(workspace))
    return replies.reply_pairs(workspace)


def stream_project_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running emotion totals per project, counting only the latest message for each id."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    await_queries(
        feeds.start_latest_scores(
            tables.stream("broker_records"), tables.scorer(), workspace
        )
    )
    await_queries(dashboards.start_project_totals(workspace))
    return dashboards.project_totals(workspace)


def stream_ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report each topic's hourly volume, with counts of malformed, duplicate and late records."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    await_queries(feeds.start_arrivals(tables.stream("broker_records"), workspace))
    await_queries(dashboards.start_ingest_health(workspace))
    return dashboards.ingest_health(workspace)
