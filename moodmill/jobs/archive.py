"""Bulk load a historical CSV export into a raw offline store.

An export is a DataFrame of (row_no, document), as returned by ``sources.exports.read_documents``.
Rows are deduplicated by id, keeping the first occurrence.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.columns import quoted_col
from moodmill.functions.text import null_if_empty
from moodmill.operators.keyed import first_per_key, find_duplicates
from moodmill.session import materialize
from moodmill.sources.exports import read_documents
from moodmill.stores.layouts import RAW_OFFLINE_STORE, current_time_version
from moodmill.stores.workspace import Workspace

log = logging.getLogger(__name__)

ARCHIVE_PROJECT = "archive"
ID_COLUMN = "tweetid"
TEXT_COLUMN = "tweet_text"
REJECTED_ROWS = "archive_refused_rows"
LOAD_SUMMARY = "archive_load_summary"


@dataclass(frozen=True)
class LoadReport:
    """Inserted and rejected row counts for a load, with the output of ``refused_rows()``."""

    inserted: int
    refused: int
    refused_rows: DataFrame

    @property
    def complete(self) -> bool:
        """Whether every row was inserted."""
        return self.refused == 0


def cells_to_documents(df: DataFrame) -> DataFrame:
    """Convert ``row_no`` and string columns to the export schema. Empty strings become null."""
    columns = [name for name in df.columns if name != "row_no"]
    values = F.array(*(null_if_empty(quoted_col(name)) for name in columns))
    return df.select(
        "row_no", F.map_from_arrays(F.lit(columns), values).alias("document")
    )


def document_columns(names: Sequence[str]) -> list[Column]:
    """Extract the named entries of the ``document`` map as top-level columns."""
    return [F.col("document")[name].alias(name) for name in names]


def limit_export(export: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows of an export for a trial load."""
    return export.orderBy("row_no").limit(num_rows)


def build_archived_posts(df: DataFrame) -> DataFrame:
    """Return the first row for each non-empty id, as a load would, without using a store."""
    return first_per_key(df.where(F.col(ID_COLUMN) != ""), [ID_COLUMN], ["row_no"])


def row_digests(df: DataFrame) -> DataFrame:
    """Return (row_no, tweet_id, digest), enough to distinguish exact duplicates from conflicts."""
    digest = F.unhex(F.sha2(F.to_json(F.map_values("document")), 256))
    return df.select("row_no", "tweet_id", digest.alias("digest"))


def refused_rows(digests: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Return (row_no, tweet_id, reason, kept_row_no) for each rejected row in ``digests``.

    Rows without an id are rejected as ``no_id``. A later row with the same id is a ``repeat`` if
    its values match the first row (``kept_row_no``), otherwise a ``conflict``. The first row is
    rejected as ``stored`` if its id is in ``existing_ids``.
    """
    has_id = F.col("tweet_id").isNotNull()
    same_digest = F.col("digest") == F.col("first.digest")
    duplicate_or_no_id = find_duplicates(
        digests, ["tweet_id"], "row_no", keyless=True
    ).select(
        "row_no",
        "tweet_id",
        F.when(~has_id, "no_id")
        .when(same_digest, "repeat")
        .otherwise("conflict")
        .alias("reason"),
        F.col("first.row_no").alias("kept_row_no"),
    )
    already_stored = (
        digests.where(has_id)
        .groupBy("tweet_id")
        .agg(F.min("row_no").alias("row_no"), F.lit("stored").alias("reason"))
        .join(existing_ids, "tweet_id", "left_semi")
    )
    return duplicate_or_no_id.unionByName(already_stored, allowMissingColumns=True)


def load_archive(
    export: DataFrame,
    workspace: Workspace,
    project: str = ARCHIVE_PROJECT,
    id_column: str = ID_COLUMN,
) -> LoadReport:
    """Insert rows whose ids are not yet in the project's store, and save the rejected rows."""
    store = workspace.store(RAW_OFFLINE_STORE)
    existing_ids = store.versions([project]).select("tweet_id").distinct()
    df = export.withColumn("tweet_id", F.col("document")[id_column])

    digests = materialize(row_digests(df))
    rejected_rows = workspace.save_output(
        REJECTED_ROWS, refused_rows(digests, existing_ids)
    )
    deduplicated = first_per_key(
        df.where(F.col("tweet_id").isNotNull()), ["tweet_id"], ["row_no"]
    )
    new_rows = deduplicated.join(existing_ids, "tweet_id", "left_anti")
    metadata = {
        "project": F.lit(project),
        "text_column": F.lit(TEXT_COLUMN),
        "typed": F.lit(None),
    }
    store.write(
        new_rows.withColumns(metadata).select("*", current_time_version()),
        regroup=False,
    )

    rejected_count = rejected_rows.count()
    report = LoadReport(digests.count() - rejected_count, rejected_count, rejected_rows)
    log.info(
        "Inserted %d rows for %s and refused %d.",
        report.inserted,
        project,
        rejected_count,
    )
    workspace.save_records(
        LOAD_SUMMARY,
        [(project, report.inserted, rejected_count, report.complete)],
        "project STRING, inserted BIGINT, refused BIGINT, complete BOOLEAN",
    )
    return report


def load_archive_file(
    path: str,
    workspace: Workspace,
    project: str = ARCHIVE_PROJECT,
    id_column: str = ID_COLUMN,
    trial_rows: int | None = None,
) -> LoadReport:
    """Run ``load_archive`` on a CSV file with a header, or on its first ``trial_rows`` rows."""
    export = read_documents(workspace.spark, path)
    if trial_rows is not None:
        export = limit_export(export, trial_rows)
    return load_archive(export, workspace, project, id_column)
