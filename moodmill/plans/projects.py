"""Upload settings and job plans derived from project configurations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodmill.functions import json_values as js
from moodmill.functions.text import tokens
from moodmill.operators.messages import TOPIC_PREFIX
from moodmill.stores.layouts import (
    EMOTIONS_STORE,
    RAW_OFFLINE_STORE,
    RAW_ONLINE_STORE,
    TOPIC_STORE,
)

MAX_PROJECTS = 100_000

# Maps each supported (side, job) pair to the prefixes of the topics and stores it writes to.
JOB_TARGETS = {
    ("offline", "offline_classifier"): [
        EMOTIONS_STORE.prefix,
        RAW_OFFLINE_STORE.prefix,
    ],
    ("offline", "topic_loader"): [TOPIC_STORE.prefix],
    ("online", "streaming_service"): [TOPIC_PREFIX],
    ("online", "online_loader"): [RAW_ONLINE_STORE.prefix],
    ("online", "online_classifier"): [EMOTIONS_STORE.prefix],
}


class UploadSettings(NamedTuple):
    """A project's upload location, file type, and field mappings for the post id and text."""

    project: str
    storage: str | None
    folder: str
    file_type: str
    id_field: str
    text_field: str


def filter_projects(configs_df: DataFrame, projects: Sequence[str] | None) -> DataFrame:
    """Return the configs for ``projects``, or all if None. Raise LookupError for unknown names."""
    if projects is None:
        return configs_df
    selected_df = configs_df.where(F.col("project").isin(list(projects)))
    unknown = set(projects) - {
        row.project for row in collect_projects(selected_df.select("project"))
    }
    if unknown:
        raise LookupError(f"No project is configured as: {', '.join(sorted(unknown))}.")
    return selected_df


def collect_projects(df: DataFrame) -> list[Row]:
    """Collect per-project rows, sorted by project. Raise ValueError above ``MAX_PROJECTS`` rows."""
    rows = df.limit(MAX_PROJECTS + 1).collect()
    if len(rows) > MAX_PROJECTS:
        raise ValueError(f"One run serves at most {MAX_PROJECTS} projects; name fewer.")
    return sorted(rows, key=lambda row: row.project)


def get_upload_settings(
    configs_df: DataFrame, file_types: Sequence[str] = ("CSV",), job: str | None = None
) -> list[UploadSettings]:
    """Return settings for projects that upload ``file_types``, optionally filtered by ``job``."""
    filtered_df = configs_df.where(
        F.col("file_type").isin(*file_types) & F.col("folder").isNotNull()
    )
    if job:
        filtered_df = filtered_df.where(F.array_contains("offline_jobs", job))
    parsed_df = filtered_df.withColumn(
        "names", js.parse_members(F.col("field_mappings"), "id", "text")
    )
    field_cols = (
        F.coalesce(
            js.scalar_text(js.get_member(F.col("names"), name)), F.lit(name)
        ).alias(name)
        for name in ("id", "text")
    )
    settings_df = parsed_df.select(
        "project", "storage", "folder", "file_type", *field_cols
    )
    return [UploadSettings(*row) for row in collect_projects(settings_df)]


def build_job_plan(configs_df: DataFrame) -> DataFrame:
    """Return a (project, side, job, status, targets) row for each configured job.

    ``status`` is ``ready`` or the reason the job can't start: ``unknown_job``, ``no_source`` (no
    CSV folder) or ``no_terms`` (no search terms). ``targets`` is the array of topics and stores
    that the job writes to.
    """
    side = F.col("side")
    job = F.col("job")
    prefixes = F.col("prefixes")
    job_cols = {
        name: F.col(name).cast("array<string>")
        for name in ("offline_jobs", "online_jobs")
    }
    jobs_df = configs_df.withColumns(job_cols).selectExpr(
        "*", "stack(2, 'offline', offline_jobs, 'online', online_jobs) AS (side, jobs)"
    )
    jobs_df = jobs_df.withColumn(
        "job", F.explode(F.array_distinct(F.array_compact("jobs")))
    )
    target_prefixes = F.coalesce(
        *(
            F.when((side == side_name) & (job == job_name), F.lit(job_prefixes))
            for (side_name, job_name), job_prefixes in JOB_TARGETS.items()
        )
    )
    has_csv_folder = F.col("folder").isNotNull() & F.col("file_type").eqNullSafe("CSV")
    status = (
        F.when(prefixes.isNull(), "unknown_job")
        .when((side == "offline") & ~has_csv_folder, "no_source")
        .when(
            (job == "streaming_service") & (F.size(tokens("search_terms")) == 0),
            "no_terms",
        )
        .otherwise("ready")
    )
    targets = F.transform(prefixes, lambda prefix: F.concat(prefix, "project"))
    return jobs_df.withColumn("prefixes", target_prefixes).select(
        "project", "side", "job", status.alias("status"), targets.alias("targets")
    )
