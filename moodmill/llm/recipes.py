"""Operators configured with the production settings shared by the pipeline and the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import decontamination, mixing, quality, simhash
from moodmill.llm.attention import AttentionModel
from moodmill.llm.memory import limit_arrow_batch_size
from moodmill.llm.tables import default_tokenizer, in_fold, read_table
from moodmill.llm.token_files import read_tokens, write_tokens
from moodmill.session import new_scratch_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BENCHMARK_WINDOW = 10
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def fit_quality_classifier(spark: SparkSession, folder: str) -> AttentionModel:
    """Train the classifier on the documents in ``folder``, holding out a third of the labels."""
    limit_arrow_batch_size(spark)
    train_labels_df = read_table(spark, folder, "labels").where(~in_fold(1, 3))
    return quality.train_quality_model(
        read_table(spark, folder, "documents"), train_labels_df
    )


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Find the near-duplicate groups in ``docs`` using SimHash."""
    limit_arrow_batch_size(docs.sparkSession)
    return simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def find_benchmark_contamination(docs: DataFrame, folder: str) -> DataFrame:
    """Find the n-gram overlap between ``docs`` and the benchmark table in ``folder``."""
    limit_arrow_batch_size(docs.sparkSession)
    benchmark_df = read_table(docs.sparkSession, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark_df, BENCHMARK_WINDOW)


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a weighted source mix with the same total word count as ``docs``."""
    return mixing.plan_mix(
        docs, mixing.repeating_weights(SOURCE_WEIGHTS), max_copies=MAX_COPIES
    )


def write_and_summarise_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new token folder on shared storage and return a per-document summary."""
    limit_arrow_batch_size(docs.sparkSession)
    output_path = new_scratch_path(docs.sparkSession, "token-files")
    write_tokens(docs, output_path, default_tokenizer())
    return read_tokens(docs.sparkSession, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
