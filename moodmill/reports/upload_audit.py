"""Validate uploaded files against their folder's schema before a stream pads or truncates rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.session import materialize
from moodmill.sources.records import csv_cells, whole_csv_records

_FILE_KEY = ("folder", "file_name")


def audit_files(records: DataFrame) -> DataFrame:
    """Return each file's ``status`` and its counts of data rows, short rows and long rows.

    ``records`` contains the raw uploaded records. They are aggregated to one row per file and
    field count before the shuffle, so the shuffle volume does not depend on file size.
    """
    is_csv = F.col("file_name").endswith(".csv")
    lines = whole_csv_records(F.col("record_text"))
    record = F.col("record")
    sort_key = F.when(record.isNotNull(), F.struct("record_no", "line_no", "record"))
    file_stats = materialize(
        records.select(
            "*", F.posexplode_outer(F.when(is_csv, lines)).alias("line_no", "record")
        )
        .groupBy(*_FILE_KEY, F.array_size(csv_cells(record)).alias("width"))
        .agg(
            F.max("uploaded_at").alias("uploaded_at"),
            F.min(sort_key).alias("first"),
            F.count(record).alias("records"),
        )
        .groupBy(*_FILE_KEY)
        .agg(
            F.max("uploaded_at").alias("uploaded_at"),
            csv_cells(F.min("first")["record"]).alias("header"),
            F.collect_list(F.struct("width", "records")).alias("widths"),
        )
    )
    folder_schemas = (
        file_stats.where(F.col("header").isNotNull())
        .groupBy("folder")
        .agg(F.min_by("header", F.struct("uploaded_at", "file_name")).alias("columns"))
    )

    def count_data_rows(predicate: Callable[[Column], Column]) -> Column:
        """Count the records whose field count satisfies ``predicate``, excluding the header."""
        record_counts = F.filter("widths", lambda group: predicate(group["width"]))[
            "records"
        ]
        total = F.aggregate(
            record_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        header_count = predicate(F.array_size("header")).cast("bigint")
        return F.when(F.col("header").isNull(), 0).otherwise(total - header_count)

    expected_width = F.array_size("columns")
    metrics = {
        "data_rows": count_data_rows(lambda width: width > 0),
        "short_rows": count_data_rows(lambda width: width < expected_width),
        "long_rows": count_data_rows(lambda width: width > expected_width),
    }
    status = (
        F.when(~is_csv, "not_csv")
        .when(F.col("header").isNull(), "empty")
        .when(F.col("header") != F.col("columns"), "header_differs")
        .when(F.col("data_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    audited = file_stats.join(folder_schemas, "folder", "left").withColumns(metrics)
    return audited.select(*_FILE_KEY, status.alias("status"), *metrics)
