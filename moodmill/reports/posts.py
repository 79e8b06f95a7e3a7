"""Post-level reports: emotion scores, word contributions and top-scoring posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS, explode_emotions
from moodmill.functions.text import is_english, tokens
from moodmill.operators.ordering import top_per_group
from moodmill.operators.scoring import Scorer


def post_scores(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each post's ten emotion scores with its total and matched term counts."""
    return scorer.score(posts).select(
        "project", "post_id", "terms", "matched_terms", *EMOTIONS
    )


def word_occurrences(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return (project, post_id, word, occurrences, first_position) per post and lexicon word."""

    def summarize_word(word: Column) -> Column:
        occurrences = F.size("known") - F.size(F.array_remove("known", word))
        return F.struct(
            word.alias("word"),
            occurrences.cast("bigint").alias("occurrences"),
            (F.array_position("term_list", word) - 1)
            .cast("int")
            .alias("first_position"),
        )

    posts_with_known_terms = scorer.with_known_terms(
        scorer.preprocessor.with_terms(posts), "known"
    )
    word_stats = F.transform(F.array_distinct("known"), summarize_word)
    return posts_with_known_terms.select("project", "post_id", F.inline(word_stats))


def word_hits(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return ``word_occurrences`` with each word's contribution to the post's ten scores."""
    hits = scorer.with_word_values(
        word_occurrences(posts, scorer), "word", F.col("occurrences")
    )
    return hits.drop("in_lexicon")


def unmatched_posts(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the English posts with no lexicon match, each with a reason code."""
    reason = (
        F.when(F.coalesce("text", F.lit("")) == "", "no_text")
        .when(F.col("terms") > 0, "no_lexicon_word")
        .when(F.size(tokens("text")) > 0, "only_stop_words")
        .otherwise("no_tokens")
    )
    unmatched = scorer.score(posts.where(is_english("lang"))).where(
        F.col("matched_terms") == 0
    )
    return unmatched.select("project", "post_id", reason.alias("reason"))


def build_emotion_records(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Build each post's document store ``record``: a string map of its scores, ID and text."""
    entries = {name: F.col(name) for name in EMOTIONS}
    entries |= {
        "tweet_id": F.col("post_id"),
        "tweet_text": F.coalesce("text", F.lit("")),
    }
    values = F.array(*(value.cast("string") for value in entries.values()))
    record = F.map_from_arrays(F.lit(list(entries)), values)
    return scorer.score(posts).select("project", "post_id", record.alias("record"))


def top_posts(posts: DataFrame, scorer: Scorer, limit: int = 5) -> DataFrame:
    """Return the top-scoring original English posts per project and emotion.

    Ties are broken by fewest terms, then by post ID.
    """
    originals = posts.where(is_english("lang") & F.col("repost_of_id").isNull())
    candidates = (
        scorer.score(originals)
        .select("project", "post_id", "terms", "text", explode_emotions(score=F.col))
        .where(F.col("score") > 0)
    )
    order_cols = [F.desc("score"), "terms", "post_id"]
    ranked = top_per_group(candidates, ["project", "emotion"], order_cols, limit)
    return ranked.select(
        "project", "emotion", "rank", "post_id", "score", "terms", "text"
    )
