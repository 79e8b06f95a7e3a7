"""Consumers of the project topics: the classifier and the raw loader.

Both accept either a broker, whose topics they subscribe to as needed, or a streaming DataFrame of
records. Each project resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.operators import messages
from moodmill.operators.keyed import first_per_key, last_per_key
from moodmill.operators.lookups import filter_by_batch_keys
from moodmill.operators.scoring import Scorer
from moodmill.session import cached
from moodmill.sources.broker import Broker
from moodmill.stores.keyed import StoreSpec
from moodmill.stores.layouts import (
    BAD_RECORDS,
    EMOTIONS_STORE,
    RAW_ONLINE_STORE,
    message_version,
)
from moodmill.stores.workspace import Workspace
from moodmill.streaming.cohorts import Cohort, resolve_cohorts
from moodmill.streaming.runner import BatchId, BatchHandler, start_job

REJECTED_MESSAGES = StoreSpec(
    "refused_messages",
    "project STRING, partition_no BIGINT, offset_no BIGINT, tweet_id STRING",
    key=("project", "partition_no", "offset_no"),
    keep="first",
)


@contextmanager
def _parse_and_quarantine(
    batch: DataFrame, workspace: Workspace, *fields: Column | str
) -> Iterator[DataFrame]:
    """Yield the batch's valid messages with ``fields``, then quarantine its bad records."""
    is_invalid = ~messages.is_message()
    parsed_df = messages.parse_posts(batch).select(
        "project",
        *messages.RECORD_KEY,
        "reason",
        F.when(is_invalid, F.col("payload")).alias("payload"),
        message_version(),
        *fields,
    )
    with cached(parsed_df):
        yield parsed_df.where(~is_invalid).drop("topic", "reason", "payload")
        workspace.store(BAD_RECORDS).write_if_any(parsed_df.where(is_invalid))


def start_classifier(
    topics: Broker | DataFrame,
    scorer: Scorer,
    workspace: Workspace,
    *,
    projects: Sequence[str] | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Score every message, regardless of language, and upsert it into its project's emotions store.

    The last message per ID in arrival order is kept, no matter how late it arrives.
    """
    store = workspace.store(EMOTIONS_STORE)
    key = EMOTIONS_STORE.key

    def classify_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with _parse_and_quarantine(batch, workspace, "tweet_id", "text") as valid_df:
            with_defaults_df = messages.with_classifier_defaults(valid_df)
            texts_df = with_defaults_df.select(*key, "version", "tweet_text")
            scored_df = scorer.score(
                last_per_key(texts_df, key, ["version"]), "tweet_text"
            )
            store.write(scored_df.withColumn("collection_source", F.lit("online")))

    return _start_consumers(
        "online_classifier", topics, classify_batch, workspace, projects, every
    )


def start_raw_loader(
    topics: Broker | DataFrame,
    workspace: Workspace,
    *,
    projects: Sequence[str] | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Insert the full payload of every message with an ID into its project's raw online store.

    Only the first document per ID is kept; later duplicates are recorded as rejected.
    """
    document = F.col("payload").cast("string").alias("document")

    def load_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with _parse_and_quarantine(
            batch, workspace, "tweet_id", "text", "lang", document
        ) as valid_df:
            _insert_new(valid_df.where(messages.has_id()), workspace)

    return _start_consumers(
        "online_loader", topics, load_batch, workspace, projects, every
    )


def _start_consumers(
    job: str,
    topics: Broker | DataFrame,
    handler: BatchHandler,
    workspace: Workspace,
    projects: Sequence[str] | None,
    every: str | None,
) -> list[StreamingQuery]:
    """Start one streaming query per cohort, each reading only that cohort's topics."""
    is_stream = isinstance(topics, DataFrame)

    def start_query(cohort: Cohort) -> StreamingQuery:
        records_df = topics if is_stream else topics.stream(cohort.projects)
        cohort_df = records_df.where(cohort.holds("topic", messages.TOPIC_PREFIX))
        return start_job(
            job, cohort_df, handler, workspace, scope=cohort.scope, every=every
        )

    share_stream = is_stream or topics.shares_streams or projects is None
    groups = [projects] if share_stream else [[project] for project in projects]
    cohorts = [
        cohort for group in groups for cohort in resolve_cohorts(job, group, workspace)
    ]
    return [start_query(cohort) for cohort in cohorts]


def _insert_new(posts_df: DataFrame, workspace: Workspace) -> None:
    """Insert posts deduplicated against stored keys and versions, without reading stored documents.

    A replayed message matches its stored version, so it is neither reinserted nor rejected.
    """
    store = workspace.store(RAW_ONLINE_STORE)
    key = RAW_ONLINE_STORE.key
    join_keys = [*key, "version"]
    existing_df = filter_by_batch_keys(store.keys(), posts_df, key)
    incoming_df = posts_df.withColumn("status", F.lit("inserted"))
    # Existing rows get a null status here, so they sort first when versions tie.
    candidates_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
    with cached(existing_df), cached(
        first_per_key(candidates_df, key, ["version", "status"])
    ) as deduped_df:
        store.write(deduped_df.where(F.col("status").isNotNull()))
        # An anti join would be pushed to each side of the union and shuffle deduped_df twice.
        accepted_keys_df = deduped_df.select(*join_keys, F.lit(True).alias("won"))
        rejected_df = candidates_df.join(accepted_keys_df, join_keys, "left").where(
            F.isnull("won")
        )
        workspace.store(REJECTED_MESSAGES).write_if_any(
            rejected_df.select(*key, "version.*")
        )
