"""Route the provider's stream to project topics based on each project's search terms."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.operators.messages import DEFAULT_ID, TOPIC_PREFIX, project_topic_name
from moodmill.operators.ordering import top_per_group
from moodmill.operators.tracking import TermMatcher, configured_terms, parse_feed_posts
from moodmill.plans.projects import collect_projects, filter_projects
from moodmill.session import cached, checkpoint
from moodmill.sources.broker import FEED_ORDER, Broker
from moodmill.stores.keyed import StoreSpec
from moodmill.stores.workspace import Workspace
from moodmill.streaming.cohorts import Cohort, resolve_cohorts
from moodmill.streaming.runner import BatchId, start_job, await_queries

TEST_TOPIC_PREFIX = f"test_{TOPIC_PREFIX}"
TEST_MESSAGE_COUNT = 10

# A project keeps its batch numbers when it changes cohort, so a replayed batch is counted once.
DELIVERIES = StoreSpec(
    "deliveries",
    "batch_no BIGINT, topic STRING, messages BIGINT",
    key=("batch_no", "topic"),
)

_MESSAGE_SCHEMA = """
    project STRING, topic STRING, key STRING, seq_no BIGINT, appended_at TIMESTAMP, payload BINARY
"""


def route_messages(
    feed: DataFrame, matcher: TermMatcher, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Return one message per feed row and matching project, with the body keyed by post id."""
    matched_projects = F.array_distinct(F.col("matches")["project"])
    return (
        matcher.matching(parse_feed_posts(feed))
        .withColumn("project", F.explode(matched_projects))
        .select(
            "project",
            project_topic_name("project", prefix).alias("topic"),
            F.coalesce("tweet_id", F.lit(DEFAULT_ID)).alias("key"),
            "seq_no",
            F.col("received_at").alias("appended_at"),
            F.col("body").cast("binary").alias("payload"),
        )
    )


def start_publisher(
    feed: DataFrame,
    configs: DataFrame,
    broker: Broker,
    workspace: Workspace,
    *,
    projects: Sequence[str] | None = None,
    extra_terms: str | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Publish matching feed messages to the project topics and record delivery counts.

    Existing projects resume from their checkpoint; new ones start at the beginning of the feed.
    """
    job_name = "streaming_service"
    project_names = filter_projects(configs, projects).select("project")

    def start_cohort_query(cohort: Cohort) -> StreamingQuery:
        matcher = TermMatcher(
            configured_terms(configs.where(cohort.holds("project")), extra_terms)
        )

        def publish_batch(batch: DataFrame, batch_id: BatchId) -> None:
            with cached(route_messages(batch, matcher)) as messages:
                broker.publish(messages)
                counts = messages.groupBy("topic").agg(F.count("*").alias("messages"))
                counts = counts.withColumn("batch_no", F.lit(batch_id.number))
                workspace.store(DELIVERIES).write(counts)

        return start_job(
            job_name, feed, publish_batch, workspace, scope=cohort.scope, every=every
        )

    cohorts = resolve_cohorts(
        job_name, [row.project for row in collect_projects(project_names)], workspace
    )
    return [start_cohort_query(cohort) for cohort in cohorts]


def get_delivery_counts(
    workspace: Workspace, since: datetime | None = None
) -> DataFrame:
    """Return published message counts as (topic, messages), optionally from ``since`` onward."""
    deliveries = workspace.store(DELIVERIES).read("topic", "messages", "version")
    if since:
        deliveries = deliveries.where(F.col("version") >= since)
    return deliveries.groupBy("topic").agg(F.sum("messages").alias("messages"))


def publish_test_messages(
    feed: DataFrame,
    configs: DataFrame,
    broker: Broker,
    *,
    projects: Sequence[str] | None = None,
    extra_terms: str | None = None,
    count: int = TEST_MESSAGE_COUNT,
) -> DataFrame:
    """Test search terms by publishing each project's first matches to its test topic, then stop.

    The feed may arrive out of order, so each batch's earliest matches are only staged as
    candidates. Returns the published messages with their ``project`` and ``rank``. Existing job
    checkpoints are not affected.
    """
    matcher = TermMatcher(
        configured_terms(filter_projects(configs, projects), extra_terms)
    )
    scratch_workspace = Workspace.scratch(configs.sparkSession)
    candidate_log = scratch_workspace.log("nominees", _MESSAGE_SCHEMA)

    def get_first_matches(messages: DataFrame) -> DataFrame:
        return top_per_group(messages, ["project"], FEED_ORDER, count)

    def stage_candidates(batch: DataFrame, batch_id: BatchId) -> None:
        candidate_log.append(
            get_first_matches(route_messages(batch, matcher, TEST_TOPIC_PREFIX)),
            batch_id.name,
        )

    await_queries(
        start_job("test_publisher", feed, stage_candidates, scratch_workspace)
    )
    test_messages = checkpoint(get_first_matches(candidate_log.read()))
    broker.publish(test_messages)
    return test_messages
