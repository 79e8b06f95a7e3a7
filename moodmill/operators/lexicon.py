"""Pivot the emotion lexicon into a word-by-emotion matrix and build edited or stemmed variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS
from moodmill.functions.text import tokens
from moodmill.operators.keyed import last_per_key
from moodmill.operators.terms import Preprocessor

# Missing-value markers written by spreadsheets and DataFrame libraries. These are not valid words.
MISSING_VALUE_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


def is_valid_word() -> Column:
    """Check that ``word`` is neither null nor a missing-value marker."""
    return F.expr(f"word IS NOT NULL AND word NOT IN {MISSING_VALUE_MARKERS}")


def to_matrix(entries: DataFrame) -> DataFrame:
    """Pivot (word, emotion, association) rows into one row per word with a column per emotion.

    Missing pairs default to 0. A duplicate pair fails the job with an error identifying the pair.
    """
    error_message = F.format_string(
        "The lexicon lists (%s, %s) more than once.", "word", "emotion"
    )
    pairs = (
        entries.where(is_valid_word())
        .groupBy("word", "emotion")
        .agg(F.count("*").alias("listed"), F.max("association").alias("association"))
        .where(F.assert_true(F.col("listed") == 1, error_message).isNull())
    )
    return pairs.groupBy("word").agg(
        *(
            F.expr(
                f"coalesce(max(association) FILTER (WHERE emotion = '{name}'), 0) AS {name}"
            )
            for name in EMOTIONS
        )
    )


def to_entries(matrix: DataFrame) -> DataFrame:
    """Unpivot a matrix to long format, with all ten emotions for every word."""
    return matrix.unpivot("word", list(EMOTIONS), "emotion", "association")


def apply_edits(matrix: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into the matrix, keeping the latest edit per word and emotion.

    Edits may add new words. Edits with an invalid word or an unknown emotion are ignored.
    """
    valid_edits = edits.where(is_valid_word() & F.col("emotion").isin(*EMOTIONS))
    history = to_entries(matrix).unionByName(valid_edits, allowMissingColumns=True)
    return to_matrix(last_per_key(history, ["word", "emotion"], ["edit_no"]))


def stem_matrix(matrix: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Re-key the matrix by preprocessed term, so "happy" matches the stem "happi" in posts.

    Phrases are dropped. When several words map to one term, each emotion takes the maximum value.
    """
    single_words = matrix.where(tokens("word") == F.array("word"))
    return (
        preprocessor.with_term_of(single_words, "word")
        .groupBy(F.col("term").alias("word"))
        .agg(*(F.max(name).alias(name) for name in EMOTIONS))
    )
