"""Five-stage pipeline from raw documents to training tokens, with each stage saved as a table.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last return rows of their input, with every column unchanged. Null, empty and duplicate
values are handled as documented by each operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.llm import recipes
from moodmill.llm.decontamination import drop_contaminated
from moodmill.llm.frames import written
from moodmill.llm.mixing import apply_mix
from moodmill.llm.quality import drop_low_quality
from moodmill.llm.simhash import drop_near_duplicates
from moodmill.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``sf_dir``. Keep all if it has no labels."""
    return drop_low_quality(docs, recipes.fit_quality_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, recipes.find_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark. Documents without words are kept."""
    return drop_contaminated(docs, recipes.find_benchmark_contamination(docs, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, preserving ids. Drop documents without words."""
    return apply_mix(docs, recipes.plan_source_mix(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files and return each row's position, length and checksum."""
    return recipes.write_and_summarise_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = written(stage(spark, df, sf_dir))
    return df
