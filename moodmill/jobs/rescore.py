"""Jobs that rescore stored posts: all English posts, merged sources, or after lexicon edits."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, SCORE_COLUMNS, explode_emotions
from moodmill.functions.text import is_english
from moodmill.operators.keyed import last_per_key
from moodmill.operators.lexicon import apply_edits, to_entries
from moodmill.operators.scoring import Scorer
from moodmill.session import cached, checkpoint, get_shuffle_partitions
from moodmill.sources.exports import write_lexicon
from moodmill.stores.keyed import StoreSpec
from moodmill.stores.layouts import (
    EMOTIONS_STORE,
    RAW_OFFLINE_STORE,
    RAW_ONLINE_STORE,
    current_time_version,
)
from moodmill.stores.workspace import Workspace

log = logging.getLogger(__name__)

COLLECTED_EMOTIONS = StoreSpec(
    "collected_emotions",
    f"""tweet_id STRING, project STRING, collection_source STRING, tweet_text STRING,
    {SCORE_COLUMNS}""",
    key=("tweet_id",),
)
LANGUAGE_COLUMN = "tweet_language"
DOCUMENTS_READ = "rescored_documents"
REVISED_LEXICON = "revised_lexicon"
SCORE_CHANGES = "score_changes"


def unmatched_output_name(spec: StoreSpec) -> str:
    """Return the name of the output listing posts excluded from a store for no lexicon match."""
    return f"{spec.name}_unmatched"


def _online_record_columns() -> list[Column]:
    return [
        F.col("project"),
        F.col("post_id").cast("string").alias("tweet_id"),
        F.col("text").alias("tweet_text"),
        F.lit("online").alias("collection_source"),
    ]


def _upsert_matched(
    records: DataFrame,
    scorer: Scorer,
    spec: StoreSpec,
    workspace: Workspace,
    unique: bool = False,
) -> int:
    """Upsert records that match the lexicon, save the unmatched keys, and return the total count."""
    is_matched = F.col("matched_terms") > 0
    with cached(scorer.score(records, "tweet_text").drop("term_list")) as scored:
        workspace.store(spec).write(scored.where(is_matched), unique=unique)
        workspace.save_output(
            unmatched_output_name(spec), scored.where(~is_matched).select(*spec.key)
        )
        total_count = scored.count()
    log.info("Read %d English posts for the store '%s'.", total_count, spec.name)
    return total_count


def rescore_english(posts: DataFrame, scorer: Scorer, workspace: Workspace) -> int:
    """Score all English posts into their projects' emotions stores; return how many were read."""
    english_posts = posts.where(is_english("lang")).select(
        *_online_record_columns(), current_time_version()
    )
    return _upsert_matched(english_posts, scorer, EMOTIONS_STORE, workspace)


def collect_sources(
    posts: DataFrame, archive: DataFrame, scorer: Scorer, workspace: Workspace
) -> int:
    """Deduplicate the English online and archived posts by id, and score them into one store.

    Archived posts take precedence over online ones, then the project whose name sorts last.
    Scoring runs after deduplication. Returns the number of deduplicated posts.
    """
    online = posts.where(is_english("lang")).select(*_online_record_columns())
    offline = archive.where(is_english("tweet_language")).select(
        F.col("tweetid").alias("tweet_id"),
        "tweet_text",
        F.lit("offline").alias("collection_source"),
    )
    combined = online.unionByName(offline, allowMissingColumns=True)
    flagged = combined.withColumn("is_offline", F.col("collection_source") == "offline")
    deduplicated = last_per_key(flagged, ["tweet_id"], ["is_offline", "project"])
    return _upsert_matched(deduplicated, scorer, COLLECTED_EMOTIONS, workspace)


def rescore_raw_stores(scorer: Scorer, workspace: Workspace) -> DataFrame:
    """Deduplicate the English documents of all raw stores by id, and score them into one store.

    Precedence is uploaded, then archived, then online; ties go to the project whose name sorts
    last. Saves and returns the ``documents`` and ``english`` counts per ``store``.
    """
    # Version resolution and deduplication share one shuffle by id. There are no hot keys, as a
    # write holds an id once per project. The partition count is doubled to cover both stores.
    partitioning = 2 * get_shuffle_partitions(workspace.spark), "tweet_id"
    columns = "project", "tweet_id", "text", "lang"
    cells = F.col("document")
    is_upload = F.isnotnull("version.file_name")
    online = workspace.store(RAW_ONLINE_STORE).read(*columns, partitioning=partitioning)
    online = online.select(
        F.concat(F.lit(RAW_ONLINE_STORE.prefix), "project").alias("store"),
        "tweet_id",
        "project",
        F.lit(0).alias("precedence"),
        F.lit("online").alias("collection_source"),
        F.col("text").alias("tweet_text"),
        is_english("lang").alias("english"),
    )
    offline = workspace.store(RAW_OFFLINE_STORE)
    derived_columns = {
        "text": cells[F.col("text_column")],
        "lang": cells[LANGUAGE_COLUMN],
    }
    offline = offline.read(
        *columns, "version", derived=derived_columns, partitioning=partitioning
    ).select(
        F.concat(F.lit(RAW_OFFLINE_STORE.prefix), "project").alias("store"),
        "tweet_id",
        F.when(is_upload, F.col("project")).alias("project"),
        F.when(is_upload, 2).otherwise(1).alias("precedence"),
        F.lit("offline").alias("collection_source"),
        F.col("text").alias("tweet_text"),
        is_english("lang").alias("english"),
    )
    with cached(online.unionByName(offline)) as documents:
        deduplicated = last_per_key(
            documents.where("english"), ["tweet_id"], ["precedence", "store"]
        )
        _upsert_matched(
            deduplicated, scorer, COLLECTED_EMOTIONS, workspace, unique=True
        )
        counts = F.count("*").alias("documents"), F.count_if("english").alias("english")
        return workspace.save_output(
            DOCUMENTS_READ, documents.groupBy("store").agg(*counts)
        )


def update_lexicon(
    posts: DataFrame, edits: DataFrame, scorer: Scorer, workspace: Workspace
) -> DataFrame:
    """Save the edited lexicon and upsert only the posts whose scores change.

    Texts are preprocessed once for both lexicons. Saves and returns the changes as (project,
    post_id, emotion, old_score, new_score).
    """
    revised_scorer = Scorer(
        scorer.preprocessor, checkpoint(apply_edits(scorer.matrix, edits))
    )
    write_lexicon(
        to_entries(revised_scorer.matrix), workspace.new_output_path(REVISED_LEXICON)
    )

    baseline = scorer.score(posts).withColumn("old", F.struct(*EMOTIONS))
    changed = (
        revised_scorer.score_terms(baseline)
        .where(F.col("old") != F.struct(*EMOTIONS))
        .select("post_id", *_online_record_columns(), *EMOTIONS, "old")
    )
    with cached(changed):
        workspace.store(EMOTIONS_STORE).write(
            changed.select("*", current_time_version())
        )
        scores = explode_emotions(
            old_score=lambda name: F.col("old")[name], new_score=F.col
        )
        score_changes = changed.select("project", "post_id", scores).where(
            "old_score != new_score"
        )
        return workspace.save_output(SCORE_CHANGES, score_changes)
