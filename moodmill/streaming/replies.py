"""Join live replies to their parent posts, regardless of arrival order.

Each batch looks up the parents and replies of its posts in the feed by id. This needs no state
store, never drops late data, and lets Spark split skewed partitions for posts with many replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.emotions import dominant
from moodmill.functions.times import HOUR, to_micros, micros_between
from moodmill.operators.keyed import get_active_rows
from moodmill.operators.lookups import filter_by_batch_keys
from moodmill.session import cached, materialize, temporary_folder
from moodmill.stores.keyed import StoreSpec
from moodmill.stores.workspace import Workspace
from moodmill.streaming import feeds
from moodmill.streaming.runner import BatchId, start_job

MAX_REPLY_DELAY = HOUR

REPLY_PAIRS = StoreSpec(
    "reply_pairs",
    """project STRING, reply_id STRING, parent_id STRING, delay_ms BIGINT,
    parent_emotion STRING, reply_emotion STRING""",
    key=("project", "reply_id"),
    version="BIGINT",
    removed="parent_id IS NULL",
)

_POST_KEY = ["project", "tweet_id"]


def start_reply_pairs(
    workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Pair each reply with its parent if it was posted within an hour after the parent.

    A pair is recomputed whenever the reply or its parent is added or retracted.
    """

    def upsert_pairs(changes: DataFrame, batch_id: BatchId) -> None:
        feed = feeds.live_posts(workspace).read()
        with cached(changes), temporary_folder(workspace.spark, "replies") as temp_dir:
            affected_reply_ids = materialize(_affected_replies(changes, feed), temp_dir)
            updates = affected_reply_ids.toDF(*REPLY_PAIRS.key).join(
                _build_reply_pairs(affected_reply_ids, feed, temp_dir),
                list(REPLY_PAIRS.key),
                "left",
            )
            workspace.store(REPLY_PAIRS).write(
                updates.withColumn("version", F.lit(batch_id.number))
            )

    changes = feeds.live_posts(workspace).stream().select(*_POST_KEY, "reply_to_id")
    return start_job("reply_pairs", changes, upsert_pairs, workspace, every=every)


def reply_pairs(workspace: Workspace) -> DataFrame:
    """Return all current reply pairs, with the reply delay and each post's dominant emotion."""
    return workspace.store(REPLY_PAIRS).read()


def _affected_replies(changes: DataFrame, feed: DataFrame) -> DataFrame:
    """Return (project, tweet_id) for replies that changed or whose parent changed."""
    parent_keys = changes.select(_POST_KEY).toDF("project", "reply_to_id")
    child_keys = filter_by_batch_keys(feed, parent_keys, parent_keys.columns).select(
        _POST_KEY
    )
    return (
        changes.where("reply_to_id IS NOT NULL")
        .select(_POST_KEY)
        .union(child_keys)
        .distinct()
    )


def _build_reply_pairs(
    reply_ids: DataFrame, feed: DataFrame, temp_dir: str
) -> DataFrame:
    """Join active replies to parents. Both sides are materialized to allow skew join splitting."""

    def load_active_posts(post_ids: DataFrame, role: str) -> DataFrame:
        posts = filter_by_batch_keys(feed, post_ids, _POST_KEY).select(
            "project",
            F.col("tweet_id").alias(f"{role}_id"),
            F.col("reply_to_id").alias(f"{role}_answers"),
            F.col("event_time").alias(f"{role}_time"),
            dominant().alias(f"{role}_emotion"),
            "weight",
        )
        return materialize(get_active_rows(posts), temp_dir)

    replies = load_active_posts(reply_ids, "reply").withColumnRenamed(
        "reply_answers", "parent_id"
    )
    parents = load_active_posts(
        replies.select("project", "parent_id").toDF(*_POST_KEY), "parent"
    )
    delay_micros = micros_between("parent_time", "reply_time")
    return (
        replies.join(parents, ["project", "parent_id"])
        .where(F.col("parent_id") != F.col("reply_id"))
        .where(delay_micros.between(0, to_micros(MAX_REPLY_DELAY)))
        .withColumn(
            "delay_ms", F.unix_millis("reply_time") - F.unix_millis("parent_time")
        )
    )
