"""Live dashboards: incremental aggregations over the change feeds.

Each dashboard has a ``start_`` function and a function that reads its table. Each micro-batch
appends only its own partial aggregates, which are merged on read. As a result, no state can exceed
executor memory, late records are never dropped, and batch cost does not grow with history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.emotions import EMOTIONS, net, score_sums
from moodmill.functions.times import HOUR, format_duration, to_micros, micros_between
from moodmill.operators import messages
from moodmill.operators.lookups import filter_by_batch_keys
from moodmill.operators.ordering import top_per_group
from moodmill.session import cached, parse_schema
from moodmill.stores.log import SnapshotLog
from moodmill.stores.workspace import Workspace
from moodmill.streaming import feeds
from moodmill.streaming.runner import BatchId, start_job

ALERT_CHECKS = timedelta(minutes=15)
ALERT_MIN_POSTS = 3
TRENDING_HASHTAGS = 3


@dataclass(frozen=True)
class RunningAggregate:
    """Running ``sums`` and ``maxima`` grouped by ``key``, stored as a log of partial aggregates."""

    name: str
    key: str
    sums: tuple[str, ...]
    maxima: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The DDL schema: key columns followed by metric columns."""
        return ", ".join(
            [self.key, *(f"{name} BIGINT" for name in (*self.sums, *self.maxima))]
        )

    def log(self, workspace: Workspace) -> SnapshotLog:
        """Return the log of per-batch partial aggregates."""
        return workspace.log(self.name, self.schema, parse_schema(self.key).names[-1])

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        return partials_df.groupBy(parse_schema(self.key).names).agg(
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.max(name).alias(name) for name in self.maxima),
        )

    def read(self, workspace: Workspace) -> DataFrame:
        """Return the current aggregates."""
        return self.merge(self.log(workspace).read())


_HOUR_KEY = "project STRING, hour_start TIMESTAMP"
HOURLY_EMOTIONS = RunningAggregate(
    "hourly_emotions", _HOUR_KEY, ("posts", "matched_posts", *EMOTIONS)
)
PROJECT_TOTALS = RunningAggregate(
    "project_totals", "project STRING", ("messages", "documents", *EMOTIONS)
)
NEGATIVITY_WINDOWS = RunningAggregate(
    "negativity_windows",
    "project STRING, window_start TIMESTAMP",
    ("posts", "negative_posts", "anger", "fear", "sadness"),
)
HOURLY_HASHTAGS = RunningAggregate(
    "hourly_hashtags", f"hashtag STRING, {_HOUR_KEY}", ("posts", "net")
)
INGEST_HEALTH = RunningAggregate(
    "ingest_health",
    _HOUR_KEY,
    ("records", "bad_records", "without_id", "repeats", "late"),
    ("max_delay_ms",),
)
TALLIES = (
    HOURLY_EMOTIONS,
    PROJECT_TOTALS,
    NEGATIVITY_WINDOWS,
    HOURLY_HASHTAGS,
    INGEST_HEALTH,
)


def compact(workspace: Workspace) -> None:
    """Merge each dashboard's partial aggregates into a snapshot. Safe while jobs are running."""
    for aggregate in TALLIES:
        aggregate.log(workspace).compact(aggregate.merge)
    raised_alerts(workspace).compact()


def _weighted_sum(value: Column | None = None) -> Column:
    """Return the net change in post count, or in the sum of ``value`` if given."""
    return F.sum("weight" if value is None else value.cast("bigint") * F.col("weight"))


def _aggregate_hourly(
    rows: DataFrame, time_column: str, keys: list[str], *aggs: Column
) -> DataFrame:
    hourly_df = rows.groupBy(*keys, F.window(time_column, format_duration(HOUR))).agg(
        *aggs
    )
    return hourly_df.withColumn("hour_start", F.col("window.start")).drop("window")


def _start_aggregation(
    feed: SnapshotLog,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    aggregate: RunningAggregate,
    workspace: Workspace,
    every: str | None,
) -> StreamingQuery:
    def append_batch(changes_df: DataFrame, batch_id: BatchId) -> None:
        aggregate.log(workspace).append(aggregate_batch(changes_df), batch_id.name)

    return start_job(
        aggregate.name, feed.stream(), append_batch, workspace, every=every
    )


def start_hourly_emotions(
    workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Sum the emotion scores of live posts by project and event-time hour."""

    def aggregate_batch(changes_df: DataFrame) -> DataFrame:
        return _aggregate_hourly(
            changes_df,
            "event_time",
            ["project"],
            _weighted_sum().alias("posts"),
            _weighted_sum(F.col("matched_terms") > 0).alias("matched_posts"),
            *score_sums(F.col("weight")),
        )

    return _start_aggregation(
        feeds.live_posts(workspace), aggregate_batch, HOURLY_EMOTIONS, workspace, every
    )


def hourly_emotions(workspace: Workspace) -> DataFrame:
    """Return the current hourly totals, including incomplete hours."""
    return HOURLY_EMOTIONS.read(workspace).where("posts > 0")


def start_project_totals(
    workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Sum emotion scores by project, retracting a post's previous scores when it is updated."""

    def aggregate_batch(changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy("project").agg(
            F.count_if(F.col("weight") == 0).alias("messages"),
            _weighted_sum().alias("documents"),
            *score_sums(F.col("weight")),
        )

    return _start_aggregation(
        feeds.latest_scores(workspace),
        aggregate_batch,
        PROJECT_TOTALS,
        workspace,
        every,
    )


def project_totals(workspace: Workspace) -> DataFrame:
    """Return the running totals per project."""
    return PROJECT_TOTALS.read(workspace)


def _is_mostly_negative() -> Column:
    return (F.col("posts") >= ALERT_MIN_POSTS) & (
        2 * F.col("negative_posts") > F.col("posts")
    )


def raised_alerts(workspace: Workspace) -> SnapshotLog:
    """Return the log that notifiers consume: one row per alert, with its metrics when raised."""
    return workspace.log("raised_alerts", NEGATIVITY_WINDOWS.schema, "window_start")


def start_negativity_alerts(
    workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Alert once per project and one-hour sliding window when most live posts are negative."""
    key = ["project", "window_start"]
    window_log = NEGATIVITY_WINDOWS.log(workspace)
    alert_log = raised_alerts(workspace)

    def raise_alerts(changes_df: DataFrame, batch_id: BatchId) -> None:
        sliding_window = F.window(
            "event_time", format_duration(HOUR), format_duration(ALERT_CHECKS)
        )
        partials_df = changes_df.groupBy("project", sliding_window).agg(
            _weighted_sum().alias("posts"),
            _weighted_sum(net() < 0).alias("negative_posts"),
            *(
                _weighted_sum(F.col(name)).alias(name)
                for name in ("anger", "fear", "sadness")
            ),
        )
        with cached(
            partials_df.withColumn("window_start", F.col("window.start"))
        ) as updates_df:
            window_log.append(updates_df, batch_id.name)
            totals_df = NEGATIVITY_WINDOWS.merge(
                filter_by_batch_keys(window_log.read(), updates_df, key)
            )
            raised_df = filter_by_batch_keys(alert_log.read(), updates_df, key)
            new_alerts_df = totals_df.where(_is_mostly_negative()).join(
                raised_df, key, "left_anti"
            )
            alert_log.append(new_alerts_df, batch_id.name)

    changes_df = feeds.live_posts(workspace).stream()
    return start_job(
        "negativity_alerts", changes_df, raise_alerts, workspace, every=every
    )


def negativity_alerts(workspace: Workspace) -> DataFrame:
    """Return active alerts with current metrics; later posts may have cleared earlier alerts."""
    return NEGATIVITY_WINDOWS.read(workspace).where(_is_mostly_negative())


def start_hourly_hashtags(
    workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Count live posts by project, hashtag and hour."""

    def aggregate_batch(changes_df: DataFrame) -> DataFrame:
        return _aggregate_hourly(
            changes_df.withColumn("hashtag", F.explode("hashtags")),
            "event_time",
            ["project", "hashtag"],
            _weighted_sum().alias("posts"),
            _weighted_sum(net()).alias("net"),
        )

    return _start_aggregation(
        feeds.live_posts(workspace), aggregate_batch, HOURLY_HASHTAGS, workspace, every
    )


def trending_hashtags(
    workspace: Workspace, limit: int = TRENDING_HASHTAGS
) -> DataFrame:
    """Return the top hashtags per project and hour, with the previous hour's post counts."""
    previous_hour_window = (
        Window.partitionBy("project", "hashtag")
        .orderBy(F.unix_micros("hour_start"))
        .rangeBetween(-to_micros(HOUR), -to_micros(HOUR))
    )
    previous_posts = F.zeroifnull(F.sum("posts").over(previous_hour_window))
    counts_df = HOURLY_HASHTAGS.read(workspace).where("posts > 0")
    counts_df = counts_df.withColumn("previous_posts", previous_posts)
    top_df = top_per_group(
        counts_df, ["project", "hour_start"], [F.desc("posts"), "hashtag"], limit
    )
    return top_df.select(
        "project", "hour_start", "rank", "hashtag", "posts", "previous_posts", "net"
    )


def start_ingest_health(
    workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Count total, malformed, missing-ID, duplicate and late records by topic and arrival hour."""
    is_record = F.col("weight") == 0
    is_post = is_record & messages.has_id()
    is_late = micros_between("event_time", "appended_at") > to_micros(feeds.MAX_DELAY)
    delay_ms = F.unix_millis("appended_at") - F.unix_millis("event_time")

    def aggregate_batch(changes_df: DataFrame) -> DataFrame:
        return _aggregate_hourly(
            changes_df,
            "appended_at",
            ["project"],
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & ~messages.is_message()).alias("bad_records"),
            F.count_if(is_record & messages.is_message() & ~messages.has_id()).alias(
                "without_id"
            ),
            (F.count_if(is_post) - _weighted_sum()).alias("repeats"),
            F.count_if(is_post & is_late).alias("late"),
            F.max(F.when(is_post, delay_ms)).alias("max_delay_ms"),
        )

    return _start_aggregation(
        feeds.arrivals(workspace), aggregate_batch, INGEST_HEALTH, workspace, every
    )


def ingest_health(workspace: Workspace) -> DataFrame:
    """Return the current hourly ingestion health metrics."""
    return INGEST_HEALTH.read(workspace)
