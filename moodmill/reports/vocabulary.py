"""Output tables for each preprocessing step: tokens, stems, lemmas and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.columns import evaluate_once
from moodmill.functions.porter import stem_all
from moodmill.functions.text import tokens
from moodmill.operators.terms import Preprocessor
from moodmill.operators.word_table import WordTable


def post_tokens(posts: DataFrame, stop_words: WordTable) -> DataFrame:
    """Return one row per token in each post, with its position and a stop word flag."""
    token = F.posexplode(tokens("text")).alias("position", "token")
    tokenized = posts.select("project", "post_id", token)
    flagged = stop_words.with_value(tokenized, "token", "is_stop_word")
    return flagged.withColumn("is_stop_word", F.col("is_stop_word").isNotNull())


def post_terms(posts: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Return one row per term in each post, with its position."""
    term = F.posexplode("term_list").alias("position", "term")
    return preprocessor.with_terms(posts).select("project", "post_id", term)


def stem_vocabulary(posts: DataFrame) -> DataFrame:
    """Return each distinct token with its stem and occurrence count, stemming it only once."""
    return (
        posts.select(F.explode(tokens("text")).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
        .select(
            "token",
            evaluate_once(stem_all("array(token)")[0]).alias("stem"),
            "occurrences",
        )
    )


def lemma_vocabulary(posts: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Return each distinct stem with its noun lemma, excluding tokens that are stop words."""
    stems = (
        preprocessor.stop_words.with_value(
            stem_vocabulary(posts), "token", "is_stop_word"
        )
        .where(F.col("is_stop_word").isNull())
        .groupBy("stem")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return preprocessor.lemmas.with_value(stems, "stem", "base_form").select(
        "stem",
        F.coalesce("base_form", "stem").alias("lemma"),
        F.col("base_form").isNotNull().alias("in_dictionary"),
        "occurrences",
    )
