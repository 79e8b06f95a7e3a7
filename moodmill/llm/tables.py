"""Schemas and readers for the corpus tables, stored as one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources import files

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
TOKENIZER_FILE = "byte_bpe_50k.json"

# Evenly distributed partition keys for tables whose rows cost far more to process than to read.
_TEXT_TABLES = {"documents": "doc_id", "pages": "page_id"}
_SMALL_TABLE_BYTES = 2**28


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a full table, repartitioning text tables that are too small to use all cores."""
    path = f"{folder}/{table_name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if table_name in _TEXT_TABLES and files.is_smaller_than(
        spark, path, parallelism, _SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism, _TEXT_TABLES[table_name])
    return df


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
