"""Match texts against project search terms and add new terms to projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions import json_values as js
from moodmill.functions.columns import evaluate_once
from moodmill.functions.text import search_terms, words
from moodmill.operators.keyed import first_per_key
from moodmill.operators.word_table import MAX_INLINE_WORDS, WordTable


def configured_terms(configs: DataFrame, extra_terms: str | None = None) -> DataFrame:
    """Return each project's distinct search terms as (project, term).

    ``extra_terms`` is a comma-separated list of terms to add to every project.
    """
    raw_terms = F.concat_ws(",", "search_terms", F.lit(extra_terms))
    return configs.select("project", F.explode(search_terms(raw_terms)).alias("term"))


def live_collection_projects(configs: DataFrame) -> DataFrame:
    """Return the projects that collect live posts and can therefore accept new search terms."""
    return configs.where(F.col("search_terms").isNotNull()).select("project")


def terms_with_uploads(configs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return (project, term, upload_id) with each term's first upload, or null if preconfigured."""
    uploaded_terms = uploads.join(
        live_collection_projects(configs), "project", "left_semi"
    ).select(
        "project",
        F.explode(search_terms("tracks")).alias("term"),
        "submitted_at",
        "upload_id",
    )
    all_terms = configured_terms(configs).unionByName(
        uploaded_terms, allowMissingColumns=True
    )
    deduplicated = first_per_key(
        all_terms, ["project", "term"], ["submitted_at", "upload_id"]
    )
    return deduplicated.drop("submitted_at")


def parse_feed_posts(feed: DataFrame) -> DataFrame:
    """Parse ``tweet_id`` and ``text`` from the feed, keeping JSON objects with a string ``text``."""
    message = F.col("_message")
    return (
        feed.withColumn(
            "_message", evaluate_once(js.parse_members(F.col("body"), "id", "text"))
        )
        .withColumn("tweet_id", js.scalar_text(js.get_member(message, "id")))
        .withColumn("text", js.string_text(js.get_member(message, "text")))
        .where(F.col("text").isNotNull())
        .drop("_message")
    )


class TermMatcher:
    """Matches texts against search terms. A term matches if all its words occur in the text.

    Terms are indexed by their first word, so a text is only tested against terms that share a
    word with it, rather than the whole list.
    """

    def __init__(self, terms: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        first_word = F.substring_index("term", " ", 1).alias("word")
        index = terms.groupBy(first_word).agg(
            F.collect_list(F.struct("*")).alias("value")
        )
        self._index = WordTable(index, max_inline)

    def matching(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Return rows whose ``text_col`` matches any term, with the term rows as ``matches``."""
        text_words = F.col("_own_words")
        tokenised = df.withColumn(
            "_own_words", evaluate_once(F.array_distinct(words(text_col)))
        )
        matches = F.filter(
            "matches",
            lambda candidate: F.forall(
                F.split(candidate["term"], " "),
                lambda word: F.array_contains(text_words, word),
            ),
        )
        return (
            self._index.translate(tokenised, text_words, "matches")
            .withColumn("matches", F.flatten("matches"))
            .withColumn("matches", evaluate_once(matches))
            .where(F.size("matches") > 0)
            .drop("_own_words")
        )
