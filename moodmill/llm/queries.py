"""Queries that run each corpus operator on its full table with production settings.

Results are summaries that are cheap to store and compare. Call the operators directly to get the
full text, spans or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import language, neighbours, quality, recipes
from moodmill.llm.frames import written
from moodmill.llm.html_extraction import extract_main_text
from moodmill.llm.substring_dedup import remove_repeated_words
from moodmill.llm.suffix_dedup import remove_repeated_bytes
from moodmill.llm.tables import in_fold, read_table

REPEATED_WORDS = 35
REPEATED_BYTES = 400


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours (excluding self) of embeddings with ids divisible by 100."""
    embeddings_df = read_table(spark, folder, "embeddings")
    index_df = written(neighbours.build_index(embeddings_df))
    neighbours_df = neighbours.nearest_neighbours(
        index_df, embeddings_df.where("vec_id % 100 = 0"), k=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document with source weights 5, 2, 1, 5, ..."""
    plan_df = recipes.plan_source_mix(read_table(spark, folder, "documents"))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write new token files and read back each document's offset, length and checksum."""
    return recipes.write_and_summarise_tokens(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third's labels."""
    score = quality.score_quality(recipes.fit_quality_classifier(spark, folder)).score
    docs = read_table(spark, folder, "documents")
    scored_df = docs.select(
        "doc_id", in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(0, 5)
    prediction = language.detect_language(
        language.train_language_model(docs.where(~is_held_out))
    )
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word sequences and summarise each document's remaining text."""
    deduped_df = remove_repeated_words(
        read_table(spark, folder, "documents"), REPEATED_WORDS
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    contamination_df = recipes.find_benchmark_contamination(
        read_table(spark, folder, "documents"), folder
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups_df = recipes.find_near_duplicates(read_table(spark, folder, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups_df.select("doc_id", fingerprint_hex, "component_id")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and summarise each document's remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, folder, "documents"), REPEATED_BYTES
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
