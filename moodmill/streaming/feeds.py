"""Change feeds: topic records parsed, scored and deduplicated once for the dashboards to consume.

Only one message per ID is kept, either the first or the last in arrival order. Partitions are not
consumed in that order, so a later batch can supersede an earlier result. A feed is therefore a
changelog of weighted rows: 1 for an insertion, -1 for a retraction. Weighted sums over the log are
exact regardless of batch boundaries.

The log also serves as the job's deduplication state, so seen IDs need not fit in a state store,
and each batch reads only the parts of the log that contain its IDs. Appends are atomic and
idempotent: replaying a batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.emotions import SCORE_COLUMNS
from moodmill.functions.text import distinct_hashtags
from moodmill.functions.times import HOUR, to_micros, micros_between
from moodmill.operators import messages
from moodmill.operators.keyed import KeepStrategy, compute_changelog
from moodmill.operators.lookups import filter_by_batch_ranges
from moodmill.operators.scoring import Scorer
from moodmill.session import cached
from moodmill.stores.log import SnapshotLog
from moodmill.stores.workspace import Workspace
from moodmill.streaming.runner import BatchId, start_job

# A post is live if its broker append time is within this interval of its event time.
MAX_DELAY = 2 * HOUR

_POST_KEY = ("project", "tweet_id")
_RECORD_KEY = ("project", *messages.ARRIVAL_ORDER)
_CHANGE = """
    weight INT, project STRING, tweet_id STRING,
    appended_at TIMESTAMP, partition_no BIGINT, offset_no BIGINT
"""


def live_posts(workspace: Workspace) -> SnapshotLog:
    """Return the changelog of the first live post per project and ID."""
    return workspace.log(
        "live_posts",
        f"""{_CHANGE}, event_time TIMESTAMP, author_id STRING, reply_to_id STRING,
        hashtags ARRAY<STRING>, matched_terms BIGINT, {SCORE_COLUMNS}""",
        "tweet_id",
        "reply_to_id",
    )


def latest_scores(workspace: Workspace) -> SnapshotLog:
    """Return the changelog of each ID's last message, plus a weight-0 row per message with an ID."""
    return workspace.log(
        "latest_scores", f"{_CHANGE}, {SCORE_COLUMNS}", "tweet_id", "appended_at"
    )


def arrivals(workspace: Workspace) -> SnapshotLog:
    """Return the changelog of each ID's first message, plus a weight-0 row per record."""
    schema = f"{_CHANGE}, reason STRING, event_time TIMESTAMP"
    return workspace.log("arrivals", schema, "tweet_id", "appended_at")


def compact(workspace: Workspace) -> None:
    """Compact each feed's small writes into a snapshot. Safe while jobs are running."""
    for get_feed in (live_posts, latest_scores, arrivals):
        get_feed(workspace).compact()


def start_live_posts(
    records: DataFrame,
    scorer: Scorer,
    workspace: Workspace,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Stream topic records into the ``live_posts`` feed."""
    delay_micros = F.abs(micros_between("event_time", "appended_at"))

    def transform(parsed_df: DataFrame) -> DataFrame:
        live_df = parsed_df.where(
            messages.has_id() & (delay_micros <= to_micros(MAX_DELAY))
        )
        return scorer.score(live_df).withColumn(
            "hashtags", distinct_hashtags("hashtags")
        )

    get_changes = partial(_post_changes, keep="first")
    return _start_feed(
        "live_posts",
        records,
        transform,
        get_changes,
        live_posts(workspace),
        workspace,
        every,
    )


def start_latest_scores(
    records: DataFrame,
    scorer: Scorer,
    workspace: Workspace,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Stream topic records into the ``latest_scores`` feed."""

    def transform(parsed_df: DataFrame) -> DataFrame:
        return scorer.score(parsed_df.where(messages.has_id()))

    get_changes = partial(_record_and_post_changes, keep="last")
    feed = latest_scores(workspace)
    return _start_feed(
        "latest_scores", records, transform, get_changes, feed, workspace, every
    )


def start_arrivals(
    records: DataFrame, workspace: Workspace, *, every: str | None = None
) -> StreamingQuery:
    """Stream topic records into the ``arrivals`` feed."""
    get_changes = partial(_record_and_post_changes, keep="first")
    feed = arrivals(workspace)
    return _start_feed(
        "arrivals", records, lambda df: df, get_changes, feed, workspace, every
    )


def _start_feed(
    job: str,
    records: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    get_changes: Callable[[DataFrame, DataFrame], DataFrame],
    feed: SnapshotLog,
    workspace: Workspace,
    every: str | None,
) -> StreamingQuery:
    columns = [name for name in feed.columns if name != "weight"]

    def append_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(
            transform(messages.parse_records(batch)).select(columns)
        ) as transformed_df:
            feed.append(get_changes(transformed_df, feed.read()), batch_id.name)

    project_records_df = records.where(messages.is_project_topic())
    return start_job(job, project_records_df, append_batch, workspace, every=every)


def _post_changes(
    batch: DataFrame, history: DataFrame, keep: KeepStrategy
) -> DataFrame:
    posts_df = batch.where(messages.has_id())
    return compute_changelog(posts_df, history, _POST_KEY, messages.ARRIVAL_ORDER, keep)


def _record_and_post_changes(
    batch: DataFrame, history: DataFrame, keep: KeepStrategy
) -> DataFrame:
    existing_df = filter_by_batch_ranges(history, batch, "appended_at")
    new_df = batch.distinct().join(existing_df, list(_RECORD_KEY), "left_anti")
    return new_df.withColumn("weight", F.lit(0)).unionByName(
        _post_changes(batch, history, keep)
    )
