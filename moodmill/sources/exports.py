"""Delimited file I/O: CSV exports with a header, and the lexicon TSV file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.session import materialize
from moodmill.sources.records import column_names, csv_records, read_lines
from moodmill.stores.log import save_atomically

LEXICON_SCHEMA = "word STRING, emotion STRING, association INT"

_LEXICON_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def cell_named(name: Column) -> Column:
    """Return the value in ``cells`` for the first exact match of ``name`` in ``columns``."""
    return F.get("cells", (F.array_position("columns", name) - 1).cast("int"))


def to_document() -> Column:
    """Build a map from ``columns`` to ``cells``, keeping the first value for duplicate names."""
    names = F.array_distinct("columns")
    return F.map_from_arrays(names, F.transform(names, cell_named)).alias("document")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as (row_no, document). Cells are strings, or null if empty or missing.

    ``row_no`` is the 1-based index of each data record. ``path`` may also be a folder of part
    files. The file is parsed once, in parallel, and materialized on shared storage.
    """
    records = materialize(csv_records(read_lines(spark, [path], F.lit("export"))))
    header = records.where("row_no = 0").select(column_names(F.col("cells"))).first()
    columns = F.lit(header[0] if header else []).cast("array<string>")
    data_rows = records.where("row_no > 0").withColumn("columns", columns)
    return data_rows.select("row_no", to_document())


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read lexicon entries from a headerless TSV file, failing on malformed records."""
    return (
        spark.read.schema(LEXICON_SCHEMA)
        .options(mode="FAILFAST", **_LEXICON_OPTIONS)
        .csv(path)
    )


def write_lexicon(entries: DataFrame, path: str) -> None:
    """Atomically write entries to a new folder in the format that ``read_lexicon`` expects."""
    writer = entries.select("word", "emotion", "association").write.format("csv")
    save_atomically(entries.sparkSession, writer.options(**_LEXICON_OPTIONS), path)
