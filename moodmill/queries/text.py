"""Queries for text preprocessing, emotion scoring and lexicon analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.emotions import EMOTIONS
from moodmill.functions.text import is_english
from moodmill.operators.lexicon import to_matrix
from moodmill.operators.terms import stop_word_table
from moodmill.reports import blind_spots, lexicon, posts, vocabulary
from moodmill.sources.tables import Tables


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's tokens with their positions and a stop word flag."""
    tables = Tables(spark, folder)
    return vocabulary.post_tokens(
        tables["stored_posts"], stop_word_table(tables["stop_words"])
    )


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct token in the stored posts with its Porter stem."""
    return vocabulary.stem_vocabulary(Tables(spark, folder)["stored_posts"])


def lemma_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stem in the stored posts with its noun lemma."""
    tables = Tables(spark, folder)
    return vocabulary.lemma_vocabulary(tables["stored_posts"], tables.preprocessor())


def post_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's preprocessed terms, which are used as lexicon lookup keys."""
    tables = Tables(spark, folder)
    return vocabulary.post_terms(tables["stored_posts"], tables.preprocessor())


def lexicon_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validated lexicon with one row per word and one column per emotion."""
    return to_matrix(Tables(spark, folder).lexicon_entries())


def lexicon_emotion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listed, associated and missing words for each emotion in the lexicon."""
    return lexicon.emotion_summary(Tables(spark, folder).lexicon_entries())


def post_emotion_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten emotion scores for each stored post."""
    tables = Tables(spark, folder)
    return posts.post_scores(tables["stored_posts"], tables.scorer())


def document_emotion_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten emotion scores for each English long-form document."""
    tables = Tables(spark, folder)
    scored = tables.scorer().score(tables["documents"].where(is_english("lang")))
    return scored.select("doc_id", "source", "terms", "matched_terms", *EMOTIONS)


def emotion_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lexicon words in each post with their score contributions."""
    tables = Tables(spark, folder)
    return posts.word_hits(tables["stored_posts"], tables.scorer())


def unmatched_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the English posts with no lexicon match, each with a reason code."""
    tables = Tables(spark, folder)
    return posts.unmatched_posts(tables["stored_posts"], tables.scorer())


def emotion_record_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each post's emotion record into one row per map entry."""
    tables = Tables(spark, folder)
    records = posts.build_emotion_records(tables["stored_posts"], tables.scorer())
    entry = F.explode_outer("record").alias("entry_name", "entry_value")
    return records.select("project", "post_id", entry)


def stemmed_lexicon_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each post against a lexicon stemmed the same way as the posts."""
    tables = Tables(spark, folder)
    return lexicon.stemmed_lexicon_scores(tables["stored_posts"], tables.scorer())


def unreachable_lexicon_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lexicon words that no longer match their own entry after preprocessing."""
    tables = Tables(spark, folder)
    return lexicon.unreachable_words(tables["stored_posts"], tables.scorer())


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lexicon coverage per project and language."""
    tables = Tables(spark, folder)
    return lexicon.coverage(tables["stored_posts"], tables.scorer())


def lexicon_gap_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent out-of-vocabulary terms as candidates to add to the lexicon."""
    tables = Tables(spark, folder)
    return lexicon.gap_terms(tables["stored_posts"], tables.scorer())


def truncated_text_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the emotion scores lost per project because the provider truncates long posts."""
    tables = Tables(spark, folder)
    return blind_spots.truncation_losses(tables["broker_records"], tables.scorer())


def negated_emotion_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the negated words' share of each emotion score in each project's English posts."""
    tables = Tables(spark, folder)
    english_posts = tables["stored_posts"].where(is_english("lang"))
    return blind_spots.negated_shares(english_posts, tables.scorer())
