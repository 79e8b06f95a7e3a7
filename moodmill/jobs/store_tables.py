"""Export the loaded stores as a directory of input tables for the reports and models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from moodmill.jobs.archive import ARCHIVE_PROJECT, document_columns
from moodmill.jobs.raw_store import export_posts
from moodmill.jobs.search_terms import load_current_configs
from moodmill.jobs.topic_export import read_modelled_posts
from moodmill.session import run_in_parallel, parse_schema
from moodmill.sources.tables import SCHEMAS, Tables
from moodmill.stores.layouts import RAW_OFFLINE_STORE
from moodmill.stores.workspace import Workspace


def export_store_tables(
    tables: Tables, workspace: Workspace, output_dir: str
) -> Tables:
    """Write the stored posts, the archive and the topic export to ``output_dir`` as Parquet tables.

    The dictionaries and project configs are copied from ``tables``.
    """
    row_no = F.monotonically_increasing_id().alias("row_no")
    archive = workspace.store(RAW_OFFLINE_STORE).read(
        "document", projects=[ARCHIVE_PROJECT]
    )
    archive_columns = document_columns(parse_schema(SCHEMAS["archive_rows"]).names[1:])
    outputs = {
        "stored_posts": export_posts(workspace),
        "archive_rows": archive.select(row_no, *archive_columns),
        "topic_rows": read_modelled_posts(workspace).select(row_no, "*"),
        "lexicon_entries": tables.lexicon_entries(),
        "stop_words": tables["stop_words"],
        "lemma_forms": tables["lemma_forms"],
    }
    if "project_configs" in tables:
        outputs["project_configs"] = load_current_configs(
            tables["project_configs"], workspace
        )
    writes = (
        partial(df.write.parquet, f"{output_dir}/{n}.parquet")
        for n, df in outputs.items()
    )
    run_in_parallel(tables.spark, writes)
    return Tables(tables.spark, output_dir)
