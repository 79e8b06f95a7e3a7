"""Incrementally sessionize author activity from the live posts.

Sessions have no maximum length, and a late or retracted post may merge or split them. The job
therefore stores one summary per author and *slot*, a tumbling window the length of the session
gap. Posts in a slot always share a session, and slots are merged into sessions on read. A batch
reads only the posts in its affected slots, and a continuously active author adds 48 rows a day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.emotions import net
from moodmill.functions.times import to_micros, micros_between, period_number
from moodmill.operators.keyed import get_active_rows
from moodmill.operators.lookups import filter_by_batch_ranges
from moodmill.session import cached
from moodmill.stores.keyed import StoreSpec
from moodmill.stores.workspace import Workspace
from moodmill.streaming import feeds
from moodmill.streaming.runner import BatchId, start_job

# Inactivity longer than this starts a new session.
SESSION_GAP = timedelta(minutes=30)

_AUTHOR_KEY = ("project", "author_id")
AUTHOR_SLOTS = StoreSpec(
    "author_slots",
    """project STRING, author_id STRING, slot BIGINT, session_start TIMESTAMP,
    session_end TIMESTAMP, posts BIGINT, net BIGINT, first_net BIGINT, last_net BIGINT""",
    key=(*_AUTHOR_KEY, "slot"),
    version="BIGINT",
    removed="posts IS NULL",
)


def start_author_sessions(
    workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the slot summaries affected by each batch of live posts."""

    def upsert_slots(changes: DataFrame, batch_id: BatchId) -> None:
        with cached(
            _with_slot(changes).select(*AUTHOR_SLOTS.key).distinct()
        ) as affected_slots:
            summaries = _recompute_slot_summaries(affected_slots, workspace).withColumn(
                "version", F.lit(batch_id.number)
            )
            workspace.store(AUTHOR_SLOTS).write(summaries)

    changes = feeds.live_posts(workspace).stream().select(*_AUTHOR_KEY, "event_time")
    return start_job("author_sessions", changes, upsert_slots, workspace, every=every)


def author_sessions(workspace: Workspace) -> DataFrame:
    """Return all sessions, including open ones, with the net score of their first and last post."""
    return merge_slots(workspace.store(AUTHOR_SLOTS).read())


def merge_slots(slots: DataFrame) -> DataFrame:
    """Merge slot summaries into sessions. A slot's window ends one gap after its last post."""
    window_micros = micros_between("session_start", "session_end") + to_micros(
        SESSION_GAP
    )
    gap_duration = F.make_interval(
        secs=window_micros.cast("decimal(18, 0)") / 1_000_000
    )
    return (
        slots.groupBy(*_AUTHOR_KEY, F.session_window("session_start", gap_duration))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("posts").alias("posts"),
            F.sum("net").alias("net"),
            F.min_by("first_net", "slot").alias("first_net"),
            F.max_by("last_net", "slot").alias("last_net"),
        )
        .drop("session_window")
    )


def _with_slot(changes: DataFrame) -> DataFrame:
    changes_with_author = changes.where(F.col("author_id").isNotNull())
    return changes_with_author.withColumn(
        "slot", period_number("event_time", SESSION_GAP)
    )


def _recompute_slot_summaries(
    affected_slots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Recompute the affected slot summaries from the feed, which makes replays idempotent."""
    key_cols = list(AUTHOR_SLOTS.key)
    sort_key = F.struct("event_time", "tweet_id")
    # A slot never crosses an hour boundary, so looking up its two bounds covers the whole slot.
    slot_start = F.col("slot") * to_micros(SESSION_GAP)
    bounds = F.array(
        *(
            F.timestamp_micros(ts)
            for ts in (slot_start, slot_start + to_micros(SESSION_GAP) - 1)
        )
    )
    boundary_times = affected_slots.select(F.explode(bounds).alias("event_time"))
    posts_in_range = filter_by_batch_ranges(
        feeds.live_posts(workspace).read(), boundary_times, "event_time"
    )
    # Joining on a hash rather than on the key lets Spark split a skewed author slot, since the
    # aggregations below can't reuse that partitioning. The final join drops hash collisions.
    key_hash = F.xxhash64(*key_cols).alias("tag")
    changes = (
        _with_slot(posts_in_range)
        .select("*", key_hash)
        .join(affected_slots.select(key_hash), "tag", "left_semi")
    )
    posts = get_active_rows(
        changes.select(
            *key_cols, "event_time", "tweet_id", net().alias("net"), "weight"
        )
    )
    summaries = posts.groupBy(key_cols).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("posts"),
        F.sum("net").alias("net"),
        F.min_by("net", sort_key).alias("first_net"),
        F.max_by("net", sort_key).alias("last_net"),
    )
    return affected_slots.join(summaries, key_cols, "left")
