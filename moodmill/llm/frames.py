"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.ordering import with_range_chunk
from moodmill.session import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to binary, keeping its name and replacing nulls with empty bytes."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b"")).alias(col_name)


def extend_schema(df: DataFrame, keep_cols: Sequence[str], extra_ddl: str) -> str:
    """Build a DDL schema string from the ``keep_cols`` of ``df``, followed by ``extra_ddl``."""
    types = dict(df.dtypes)
    return ", ".join([*(f"{name} {types[name]}" for name in keep_cols), extra_ddl])


def row_key() -> Column:
    """Build a (doc_id, text_hash) key that distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def replicate_rows(df: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """For each (key, copies) in ``copy_counts``, repeat one matching ``df`` row ``copies`` times.

    Struct keys are compared as JSON strings. This makes the join null-safe and lets deduplication
    reuse the join's partitioning, so the rows are shuffled only once.
    """
    return (
        df.select(F.to_json(key).alias("key"), F.struct("*").alias("row"))
        .join(copy_counts.withColumn("key", F.to_json("key")).hint("merge"), "key")
        .dropDuplicates(["key"])
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def written(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files immediately.

    Spark otherwise keeps shuffle files until the next garbage collection, so a multi-step job
    would need enough local disk for all of its steps combined.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        return materialize(df, output_dir)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, output_dir)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Add ``sum_before``, the exclusive running total of ``value_col`` within each group.

    Rows are range-partitioned into evenly sized chunks regardless of group skew. Each chunk is
    summed independently and offset by the totals of earlier chunks. Group columns must not be null.
    """

    def prefix_sum(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value_col).over(running_window) - F.col(value_col)

    chunks = written(with_range_chunk(df, [*group_cols, *order_cols]), output_dir)
    chunk_offsets = (
        chunks.groupBy(*group_cols, "chunk")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            *group_cols,
            "chunk",
            prefix_sum(Window.partitionBy(*group_cols).orderBy("chunk")),
        )
        .toDF(*group_cols, "chunk", "shift")
    )
    chunk_prefix_sum = prefix_sum(
        Window.partitionBy(*group_cols, "chunk").orderBy(*order_cols)
    )
    return chunks.join(chunk_offsets, [*group_cols, "chunk"]).select(
        *df.columns, (F.col("shift") + chunk_prefix_sum).alias("sum_before")
    )


def merge_spans(spans: DataFrame, group_col: str, *aggregates: Column) -> DataFrame:
    """Merge each group's half-open (start, end) rows into a sorted ``spans`` array.

    Overlapping and adjacent spans are merged. Starts and ends are sorted independently: there is
    a gap wherever a start exceeds the previous end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    lower = F.filter(starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1)))
    upper = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    merged = F.zip_with(
        lower, upper, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return (
        spans.groupBy(group_col)
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list("end")).alias("ends"),
            *aggregates,
        )
        .withColumn("spans", merged)
        .drop("starts", "ends")
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
