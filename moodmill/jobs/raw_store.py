"""Maintenance jobs for the raw online stores: import, export, reconciliation and deletion."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions import json_values as js
from moodmill.functions.columns import evaluate_once
from moodmill.operators import messages
from moodmill.operators.keyed import first_per_key
from moodmill.session import MAX_BROADCAST_ROWS, materialize
from moodmill.stores.layouts import RAW_ONLINE_STORE, earliest_version
from moodmill.stores.workspace import Workspace

log = logging.getLogger(__name__)

DELETION_SUMMARY = "deletion_summary"
UNNUMBERED_DOCUMENTS = "documents_without_post_id"

_KEY = list(RAW_ONLINE_STORE.key)
_POST_AS_MESSAGE = """
    to_json(struct(
        post_id AS id,
        text,
        lang,
        string(unix_millis(created_at)) AS timestamp_ms,
        reply_to_id AS in_reply_to_status_id,
        struct(author_id AS id, author_name AS screen_name) AS user,
        CASE WHEN coalesce(repost_of_id, repost_author_id) IS NOT NULL
            THEN struct(repost_of_id AS id, struct(repost_author_id AS id) AS user)
        END AS retweeted_status,
        struct(transform(hashtags, hashtag -> named_struct('text', hashtag)) AS hashtags)
            AS entities,
        place
    ))
"""


def import_posts(posts: DataFrame, workspace: Workspace) -> None:
    """Seed the raw stores from a posts table, versioned earlier than any topic record."""
    store = workspace.store(RAW_ONLINE_STORE)
    documents = posts.select(
        "project",
        F.col("post_id").cast("string").alias("tweet_id"),
        F.lit("imported").alias("status"),
        "text",
        "lang",
        F.expr(_POST_AS_MESSAGE).alias("document"),
        earliest_version(),
    )
    store.write(
        documents.join(store.versions().select(_KEY).distinct(), _KEY, "left_anti")
    )


def export_posts(workspace: Workspace) -> DataFrame:
    """Return the raw stores as the typed posts table used by rescoring and reports.

    A post id must be a 64-bit integer in canonical decimal form. Documents with any other id are
    excluded; their keys are saved to ``UNNUMBERED_DOCUMENTS`` and their count is logged.
    """
    store = workspace.store(RAW_ONLINE_STORE)
    post_id = F.col("tweet_id").try_cast("bigint")
    has_valid_id = post_id.cast("string").eqNullSafe(F.col("tweet_id"))
    invalid_keys = workspace.save_output(
        UNNUMBERED_DOCUMENTS, store.read(*_KEY).where(~has_valid_id)
    )
    if count := invalid_keys.count():
        log.warning(
            "%d documents have no 64-bit id; see '%s'.", count, UNNUMBERED_DOCUMENTS
        )

    fields = "timestamp_ms user in_reply_to_status_id retweeted_status entities place".split()
    timestamp, user, reply_to, original, entities, place = (
        js.get_member(F.col("parsed"), n) for n in fields
    )

    def to_bigint(value: Column) -> Column:
        return js.scalar_text(value).try_cast("bigint")

    place_fields = (
        js.scalar_text(js.get_path(place, n)).alias(n) for n in ("country_code", "name")
    )
    return (
        store.read()
        .where(has_valid_id)
        .withColumn(
            "parsed", evaluate_once(js.parse_members(F.col("document"), *fields))
        )
        .select(
            post_id.alias("post_id"),
            "project",
            messages.parse_epoch_millis(timestamp).alias("created_at"),
            "lang",
            "text",
            to_bigint(js.get_path(user, "id")).alias("author_id"),
            js.scalar_text(js.get_path(user, "screen_name")).alias("author_name"),
            to_bigint(reply_to).alias("reply_to_id"),
            to_bigint(js.get_path(original, "id")).alias("repost_of_id"),
            to_bigint(js.get_path(original, "user", "id")).alias("repost_author_id"),
            messages.extract_hashtags(entities).alias("hashtags"),
            F.when(js.json_type(place) == "object", F.struct(*place_fields)).alias(
                "place"
            ),
        )
    )


def reconcile(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the ids found only in the topic, only in the store, or in both, per project.

    Ids in both are split by whether the topic's first message matches the stored text. Texts are
    compared by SHA-256 digest to avoid shuffling them.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    topic_digest = F.col("on_topic")
    store_digest = F.col("in_store")
    records_with_id = messages.parse_records(records).where(messages.has_id())
    topic_rows = records_with_id.select(
        *_KEY, *messages.ARRIVAL_ORDER, digest.alias("on_topic")
    )
    store_rows = posts.select(
        "project",
        F.col("post_id").cast("string").alias("tweet_id"),
        digest.alias("in_store"),
    )
    return (
        first_per_key(topic_rows, _KEY, messages.ARRIVAL_ORDER)
        .join(store_rows, _KEY, "full")
        .groupBy("project")
        .agg(
            F.count_if(store_digest.isNull()).alias("only_in_topic"),
            F.count_if(topic_digest.isNull()).alias("only_in_store"),
            F.count_if(topic_digest == store_digest).alias("same_text"),
            F.count_if(topic_digest != store_digest).alias("other_text"),
        )
    )


def get_delete_notice_ids(records: DataFrame) -> DataFrame:
    """Return the distinct (project, tweet_id) keys referenced by delete notices in the topics."""
    # Only parse payloads that contain the "delete" key or a Unicode escape that could be part of it.
    text = F.col("payload").cast("string")
    has_escapes = text.contains(r"\u006") | text.contains(r"\u007")
    candidates = records.where(text.contains('"delete"') | has_escapes)
    notices = messages.parse_records(candidates).where(F.col("deleted_id").isNotNull())
    return notices.select("project", F.col("deleted_id").alias("tweet_id")).distinct()


def apply_delete_notices(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Remove posts with a delete notice from the raw stores; save and return a per-project summary.

    A tombstone is kept for the id in each notice, so that neither a replay nor a late-arriving
    post can restore it. The raw loader must be stopped while this job rewrites the stores.
    """
    store = workspace.store(RAW_ONLINE_STORE)
    notices = materialize(get_delete_notice_ids(records))
    can_broadcast = notices.count() <= MAX_BROADCAST_ROWS
    is_stored = F.col("held").isNotNull()
    has_notice = F.col("noticed").isNotNull()
    summary = (
        store.read(*_KEY)
        .withColumn("held", F.lit(True))
        .join(notices.withColumn("noticed", F.lit(True)), _KEY, "full")
        .groupBy("project")
        .agg(
            F.count_if(is_stored).alias("documents_before"),
            F.count_if(has_notice).alias("notices"),
            F.count_if(is_stored & has_notice).alias("deleted"),
            F.count_if(~is_stored).alias("unknown_ids"),
            F.count_if(~has_notice).alias("documents_after"),
        )
    )
    tombstones = notices.select(
        "*", F.lit("deleted").alias("status"), earliest_version()
    )

    def replace_with_tombstones(versions: DataFrame) -> DataFrame:
        retained = versions.join(
            F.broadcast(notices) if can_broadcast else notices, _KEY, "left_anti"
        )
        return retained.unionByName(
            tombstones.hint("rebalance", "project"), allowMissingColumns=True
        )

    store.rewrite(replace_with_tombstones, regroup=not can_broadcast)
    # The lazily evaluated summary reads the previous generation, which the rewrite leaves intact.
    return workspace.save_output(DELETION_SUMMARY, summary)
