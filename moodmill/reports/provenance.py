"""Provenance of the records in the emotions stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS
from moodmill.stores.layouts import EMOTIONS_STORE
from moodmill.stores.workspace import Workspace


def emotions_with_provenance(workspace: Workspace) -> DataFrame:
    """Return the latest version of each emotion record with its source and write timestamp.

    ``in_both`` is true if both classifiers have written a record for the ID.
    """
    key_cols = EMOTIONS_STORE.key
    record = F.struct(
        "collection_source", "version.written_at", "tweet_text", *EMOTIONS
    )
    return (
        workspace.store(EMOTIONS_STORE)
        .versions()
        .groupBy(*key_cols)
        .agg(
            F.max_by(record, "version").alias("latest"),
            (F.min("collection_source") != F.max("collection_source")).alias("in_both"),
        )
        .select(*key_cols, "in_both", "latest.*")
        .select(
            *key_cols,
            "collection_source",
            "written_at",
            "in_both",
            "tweet_text",
            *EMOTIONS,
        )
    )
