"""Parse provider messages from broker records.

A record on a project's topic is a *message* if its payload is valid UTF-8 and contains exactly one
JSON object. Anything else is a *bad record*, which is tagged with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions import json_values as js
from moodmill.functions.columns import evaluate_once, bind_once

TOPIC_PREFIX = "tweets_"
RECORD_KEY = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("appended_at", "partition_no", "offset_no")
# Fallback id the classifier uses for messages without one, such as notices.
DEFAULT_ID = "0"

_MESSAGE_FIELD_NAMES = (
    "id",
    "text",
    "extended_tweet",
    "lang",
    "user",
    "timestamp_ms",
    "in_reply_to_status_id",
    "entities",
    "delete",
)


def project_topic_name(project: Column | str, prefix: str = TOPIC_PREFIX) -> Column:
    """Return the topic name for a project."""
    return F.concat(F.lit(prefix), project)


def is_project_topic(projects: Sequence[str] | None = None) -> Column:
    """Check whether a record's topic belongs to one of ``projects``, or to any project if None."""
    if projects is None:
        return F.col("topic").startswith(TOPIC_PREFIX)
    return F.col("topic").isin([TOPIC_PREFIX + name for name in projects])


def filter_project_records(records: DataFrame) -> DataFrame:
    """Filter to records on project topics and add a ``project`` column."""
    project = F.substr("topic", F.lit(len(TOPIC_PREFIX) + 1))
    return records.where(is_project_topic()).withColumn("project", project)


def payload_text() -> Column:
    """Decode a record's payload as text, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def parse_epoch_millis(value: Column) -> Column:
    """Parse a JSON value in epoch milliseconds to a timestamp, returning null if invalid."""
    digits = F.regexp_extract(js.scalar_text(value), r"\A[0-9]{1,13}\z", 0)
    return F.timestamp_millis(digits.try_cast("bigint"))


def extract_hashtags(entities: Column) -> Column:
    """Extract ``hashtags[].text`` from a message's entities. Non-string values become null."""
    hashtags = js.elements(js.get_path(entities, "hashtags"))
    return F.transform(
        hashtags,
        lambda hashtag: bind_once(js.get_path(hashtag, "text"), js.string_text),
    )


def _bad_record_reason() -> Column:
    text = payload_text()
    return (
        F.when(F.col("payload").isNull() | text.rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(text.isNull(), "not_utf8")
        .when(js.is_json(text), "not_object")
        .otherwise("malformed")
    )


@cache
def _parsed_message() -> Column:
    return evaluate_once(js.parse_members(payload_text(), *_MESSAGE_FIELD_NAMES))


@cache
def _parsed_post() -> Column:
    return evaluate_once(js.parse_members_fast(payload_text(), "id", "text", "lang"))


@cache
def _message_field_exprs() -> dict[str, Column]:
    """Build the field expressions. Cached because they are large and used in every micro-batch."""
    message = F.col("_message")
    members = {name: js.get_member(message, name) for name in _MESSAGE_FIELD_NAMES}
    return {
        "reason": F.when(message.isNull(), _bad_record_reason()),
        "tweet_id": js.scalar_text(members["id"]),
        "text": js.scalar_text(members["text"]),
        "full_text": js.scalar_text(
            js.get_path(members["extended_tweet"], "full_text")
        ),
        "lang": js.scalar_text(members["lang"]),
        "author_id": js.scalar_text(js.get_path(members["user"], "id")),
        "event_time": parse_epoch_millis(members["timestamp_ms"]),
        "reply_to_id": js.scalar_text(members["in_reply_to_status_id"]),
        "hashtags": extract_hashtags(members["entities"]),
        "deleted_id": js.scalar_text(js.get_path(members["delete"], "status", "id")),
    }


def parse_records(records: DataFrame) -> DataFrame:
    """Parse project records into message fields, setting ``reason`` for bad records.

    A field is null if its JSON member is missing, null or not a scalar. Redelivered records are
    not deduplicated.
    """
    parsed = filter_project_records(records).withColumn("_message", _parsed_message())
    return parsed.withColumns(_message_field_exprs()).drop("_message")


def parse_posts(records: DataFrame) -> DataFrame:
    """Parse only ``tweet_id``, ``text`` and ``lang``. A cheaper version of ``parse_records``."""
    fields = {
        name: _message_field_exprs()[name]
        for name in ("reason", "tweet_id", "text", "lang")
    }
    parsed = filter_project_records(records).withColumn("_message", _parsed_post())
    return parsed.withColumns(fields).drop("_message")


def is_message() -> Column:
    """Check whether a parsed record is a valid message."""
    return F.col("reason").isNull()


def has_id() -> Column:
    """Check whether a parsed record is a message with an id. Posts have one; notices do not."""
    return F.col("tweet_id").isNotNull()


def with_classifier_defaults(messages: DataFrame) -> DataFrame:
    """Add ``has_id`` and fill null ``tweet_id`` and ``tweet_text`` with the classifier defaults."""
    return messages.withColumns(
        {
            "has_id": has_id(),
            "tweet_id": F.coalesce("tweet_id", F.lit(DEFAULT_ID)),
            "tweet_text": F.coalesce("text", F.lit("")),
        }
    )


def message_fields(records: DataFrame) -> DataFrame:
    """Extract the main fields of each message, deduplicating redelivered records."""
    messages = with_classifier_defaults(parse_records(records).where(is_message()))
    fields = ["tweet_id", "has_id", "tweet_text", "lang", "author_id", "event_time"]
    return messages.select("project", "partition_no", "offset_no", *fields).distinct()


def message_members(records: DataFrame) -> DataFrame:
    """Explode each message into one row per top-level JSON member, without assuming a schema."""
    key = ["project", "partition_no", "offset_no"]
    deduplicated = filter_project_records(records).select(*key, "payload").distinct()
    value = F.col("value")
    return deduplicated.select(*key, F.inline(js.parse_entries(payload_text()))).select(
        *key,
        F.col("name").alias("member"),
        js.json_type(value).alias("json_type"),
        js.scalar_text(value).alias("scalar_text"),
        js.nested_json(value).alias("nested_json"),
    )
