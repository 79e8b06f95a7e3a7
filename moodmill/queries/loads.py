"""Batch loads, rescoring, and inspection of topics, uploads and configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS
from moodmill.jobs import (
    archive,
    raw_store,
    rescore,
    search_terms,
    topic_export,
    topic_inspection,
)
from moodmill.operators import messages
from moodmill.operators.tracking import terms_with_uploads
from moodmill.plans.projects import build_job_plan
from moodmill.reports.upload_audit import audit_files
from moodmill.sources.tables import Tables
from moodmill.stores.layouts import BAD_RECORDS, EMOTIONS_STORE, RAW_OFFLINE_STORE
from moodmill.stores.workspace import Workspace

TRIAL_ROWS = 100


def message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the id, text and other core fields from every message on the project topics."""
    return messages.message_fields(Tables(spark, folder)["broker_records"])


def message_members(spark: SparkSession, folder: str) -> DataFrame:
    """Explode every message into name-value pairs without assuming a fixed schema."""
    return messages.message_members(Tables(spark, folder)["broker_records"])


def bad_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed broker records and return each one's key, reason and payload size."""
    workspace = Workspace.scratch(spark)
    topic_inspection.quarantine_bad_records(
        Tables(spark, folder)["broker_records"], workspace
    )
    payload_size = (
        F.zeroifnull(F.octet_length("payload")).cast("bigint").alias("payload_bytes")
    )
    return (
        workspace.store(BAD_RECORDS)
        .read()
        .select(*BAD_RECORDS.key, "reason", payload_size)
    )


def message_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Discover the nested fields in each project's messages, with the frequency of each type."""
    records_df = Tables(spark, folder)["broker_records"]
    return topic_inspection.discover_schemas(records_df, Workspace.scratch(spark))


def broker_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first two records of every broker partition."""
    records_df = Tables(spark, folder)["broker_records"]
    return topic_inspection.sample_topics(records_df, Workspace.scratch(spark))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every uploaded file against its folder's columns."""
    return audit_files(Tables(spark, folder)["landing_records"])


def archive_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ``TRIAL_ROWS`` rows of the archive export for a trial load."""
    export_df = archive.cells_to_documents(Tables(spark, folder)["archive_rows"])
    columns = archive.document_columns(
        ["tweetid", "tweet_language", "tweet_text", "tweet_time"]
    )
    return archive.limit_export(export_df, TRIAL_ROWS).select("row_no", *columns)


def archive_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archive export and return the contents of the raw offline store."""
    archive_df = Tables(spark, folder)["archive_rows"]
    workspace = Workspace.scratch(spark)
    archive.load_archive(archive.cells_to_documents(archive_df), workspace)
    columns = archive.document_columns(archive_df.drop("row_no").columns)
    return workspace.store(RAW_OFFLINE_STORE).read("document").select(columns)


def archive_insert_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows rejected by the archive load: duplicates, conflicts and missing ids."""
    export_df = archive.cells_to_documents(Tables(spark, folder)["archive_rows"])
    report = archive.load_archive(export_df, Workspace.scratch(spark))
    return report.refused_rows.withColumnRenamed("tweet_id", archive.ID_COLUMN)


def topic_static_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the topic model export and return the contents of the topic store."""
    workspace = Workspace.scratch(spark)
    topic_export.load_topic_export(Tables(spark, folder)["topic_rows"], workspace)
    return topic_export.read_modelled_posts(workspace)


def batch_rescore_english(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore all stored English posts and return the contents of the emotions stores."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    rescore.rescore_english(tables["stored_posts"], tables.scorer(), workspace)
    post_id = F.col("tweet_id").cast("bigint").alias("post_id")
    scores_df = workspace.store(EMOTIONS_STORE).read()
    return scores_df.select(
        "project", post_id, "tweet_text", "collection_source", *EMOTIONS
    )


def collect_sources_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore English posts from the online stores and the archive into one emotions store."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    archive_df = archive.build_archived_posts(tables["archive_rows"])
    rescore.collect_sources(
        tables["stored_posts"], archive_df, tables.scorer(), workspace
    )
    store = workspace.store(rescore.COLLECTED_EMOTIONS)
    return store.read("tweet_id", "tweet_text", "collection_source", *EMOTIONS)


def lexicon_update_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the lexicon edits and return every stored score that changes."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    posts_df = tables["stored_posts"]
    edits_df = tables["lexicon_edits"]
    return rescore.update_lexicon(posts_df, edits_df, tables.scorer(), workspace)


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each project's topic with its raw store, reporting new, known and changed ids."""
    tables = Tables(spark, folder)
    return raw_store.reconcile(tables["broker_records"], tables["stored_posts"])


def project_job_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's configured jobs with their readiness status and output targets."""
    plan_df = build_job_plan(Tables(spark, folder)["project_configs"])
    return plan_df.withColumn("targets", F.array_join("targets", ","))


def track_terms_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the uploaded search terms and return each project's updated terms."""
    tables = Tables(spark, folder)
    workspace = Workspace.scratch(spark)
    return search_terms.append_terms(
        tables["project_configs"], tables["track_uploads"], workspace
    )


def track_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feed messages that match only the uploaded search terms."""
    tables = Tables(spark, folder)
    terms_df = terms_with_uploads(tables["project_configs"], tables["track_uploads"])
    return search_terms.backfill(tables["provider_feed"], terms_df, tables.scorer())
