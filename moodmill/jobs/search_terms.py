"""Jobs that add search terms to projects and backfill posts the previous terms missed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS
from moodmill.operators import tracking
from moodmill.operators.messages import DEFAULT_ID
from moodmill.operators.scoring import Scorer
from moodmill.stores.workspace import Workspace

log = logging.getLogger(__name__)

PROJECT_TERMS = "project_terms"
UPDATED_CONFIGS = "project_configs"
REJECTED_UPLOADS = "refused_term_uploads"


def load_current_configs(configs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the configs with the latest search terms saved by ``append_terms``, if any."""
    if not workspace.has_output(UPDATED_CONFIGS):
        return configs
    saved = workspace.output(UPDATED_CONFIGS).selectExpr(
        "project", "search_terms AS saved_terms"
    )
    terms = F.coalesce("saved_terms", "search_terms")
    updated = configs.join(saved, "project", "left").withColumn("search_terms", terms)
    return updated.select(configs.columns)


def append_terms(
    configs: DataFrame, uploads: DataFrame, workspace: Workspace
) -> DataFrame:
    """Save a new version of the config table with the uploaded terms appended.

    Existing terms are preserved verbatim. Uploads for projects that are unknown or don't collect
    live posts are saved to ``REJECTED_UPLOADS``. Returns (project, term, upload_id) for all terms.
    """
    terms = workspace.save_output(
        PROJECT_TERMS, tracking.terms_with_uploads(configs, uploads)
    )
    added_terms = (
        terms.where(F.col("upload_id").isNotNull())
        .groupBy("project")
        .agg(F.sort_array(F.collect_list("term")).alias("added"))
    )
    updated = configs.join(added_terms, "project", "left").withColumn(
        "search_terms",
        F.when(
            F.col("search_terms").isNotNull(), F.concat_ws(",", "search_terms", "added")
        ),
    )
    workspace.save_output(UPDATED_CONFIGS, updated.select(configs.columns))

    rejected = uploads.join(
        tracking.live_collection_projects(configs), "project", "left_anti"
    )
    if count := workspace.save_output(REJECTED_UPLOADS, rejected).count():
        log.warning(
            "Refused %d uploads for projects that don't collect live posts.", count
        )
    return terms


def backfill(feed: DataFrame, terms: DataFrame, scorer: Scorer) -> DataFrame:
    """Score the feed rows that match a project only through its uploaded ``terms``.

    Returns (project, seq_no, term, tweet_id) and the ten scores; ``term`` is the lowest-sorting match.
    """
    project_matches = F.filter(
        "matches", lambda match: match["project"] == F.col("project")
    )
    newly_matched = (
        tracking.TermMatcher(terms)
        .matching(tracking.parse_feed_posts(feed))
        .withColumn("project", F.explode(F.array_distinct(F.col("matches")["project"])))
        .withColumn("matches", project_matches)
        .where(F.forall("matches", lambda match: match["upload_id"].isNotNull()))
    )
    return scorer.score(newly_matched).select(
        "project",
        "seq_no",
        F.array_min(F.col("matches")["term"]).alias("term"),
        F.coalesce("tweet_id", F.lit(DEFAULT_ID)).alias("tweet_id"),
        *EMOTIONS,
    )
