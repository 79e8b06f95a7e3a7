"""Specs for the stores shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.cells import TYPED_CELL
from moodmill.functions.emotions import SCORE_COLUMNS
from moodmill.operators.messages import RECORD_KEY
from moodmill.stores.keyed import StoreSpec

# Defines one ordering for writes from topics, files and batch jobs. Messages have a null file
# name, so an uploaded file takes precedence when timestamps tie.
_VERSION_SCHEMA = """
    STRUCT<written_at: TIMESTAMP, file_name: STRING, partition_no: BIGINT, offset_no: BIGINT>
"""

EMOTIONS_STORE = StoreSpec(
    "emotions",
    f"""project STRING, tweet_id STRING, tweet_text STRING, collection_source STRING,
    {SCORE_COLUMNS}""",
    key=("project", "tweet_id"),
    version=_VERSION_SCHEMA,
    per_project=True,
    history_by=("collection_source",),
)
# ``status`` is 'imported', 'inserted' or 'deleted'; ``document`` is the message's JSON text.
RAW_ONLINE_STORE = StoreSpec(
    "raw_online",
    "project STRING, tweet_id STRING, status STRING, text STRING, lang STRING, document STRING",
    key=("project", "tweet_id"),
    keep="first",
    version=_VERSION_SCHEMA,
    per_project=True,
    removed="status = 'deleted'",
    probed=("tweet_id",),
)
# In the next two stores, ``document`` maps a file's column names to the row's raw cell values.
# ``text_column`` names the column with the post text. Uploads also store ``typed`` cell values.
RAW_OFFLINE_STORE = StoreSpec(
    "raw_offline",
    f"""project STRING, tweet_id STRING, document MAP<STRING, STRING>, text_column STRING,
    typed ARRAY<{TYPED_CELL}>""",
    key=("project", "tweet_id"),
    version=_VERSION_SCHEMA,
    per_project=True,
    probed=("tweet_id",),
)
TOPIC_STORE = StoreSpec(
    "topic_emotions",
    "project STRING, x STRING, document MAP<STRING, STRING>",
    key=("project", "x"),
    version=_VERSION_SCHEMA,
    per_project=True,
    probed=("x",),
)
PROJECT_STORES = (EMOTIONS_STORE, RAW_ONLINE_STORE, RAW_OFFLINE_STORE, TOPIC_STORE)

BAD_RECORDS = StoreSpec(
    "bad_records",
    "topic STRING, partition_no BIGINT, offset_no BIGINT, reason STRING, payload BINARY",
    key=RECORD_KEY,
    keep="first",
)
BAD_UPLOAD_ROWS = StoreSpec(
    "bad_upload_rows",
    "project STRING, file_name STRING, reason STRING, record STRING, copies BIGINT",
    key=("project", "file_name", "reason", "record"),
    keep="first",
)


def to_bad_upload_rows(df: DataFrame, reason: str, record: Column) -> DataFrame:
    """Convert rejected upload rows to the quarantine schema, counting duplicates."""
    return df.groupBy("project", "file_name", record.alias("record")).agg(
        F.lit(reason).alias("reason"), F.count("*").alias("copies")
    )


def _build_version(written_at: Column, **source: Column) -> Column:
    fields = (
        source.get(name, F.lit(None))
        for name in ("file_name", "partition_no", "offset_no")
    )
    return F.struct(written_at, *fields).cast(_VERSION_SCHEMA).alias("version")


def message_version() -> Column:
    """Return the version column for broker records, which sorts in arrival order."""
    return _build_version(
        F.col("appended_at"),
        partition_no=F.col("partition_no"),
        offset_no=F.col("offset_no"),
    )


def upload_version() -> Column:
    """Return the version column for rows from uploaded files, which sorts in upload order."""
    return _build_version(F.col("uploaded_at"), file_name=F.col("file_name"))


def current_time_version() -> Column:
    """Return the version column for batch writes, based on the current timestamp."""
    return _build_version(F.current_timestamp())


def earliest_version() -> Column:
    """Return a version that sorts before all others."""
    return _build_version(F.lit(None))
