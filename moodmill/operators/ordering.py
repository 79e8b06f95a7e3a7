"""Ranking and row numbering without sorting a whole table or a skewed group in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.session import checkpoint

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``rank`` column.

    Each task shuffles only its local top rows per group. Spark applies this optimisation
    automatically for small limits; for larger ones it is done explicitly.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).where(F.col("rank") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", F.spark_partition_id()), *group_cols, "_task"
        ).drop("_task")
    return rank_and_limit(df, *group_cols)


def with_range_chunk(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition ``df`` evenly by ``order_by`` and add the partition id as ``chunk``.

    Partition boundaries are sampled, so the result must be read only once or be checkpointed.
    """
    return df.repartitionByRange(*order_by).withColumn("chunk", F.spark_partition_id())


def with_row_index(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a 0-based index in sort order, offsetting each partition by the preceding row count."""
    partitioned = checkpoint(
        with_range_chunk(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    # Collects only one row per shuffle partition.
    partition_stats = {
        chunk: (min_id, size)
        for chunk, min_id, size in partitioned.groupBy("chunk")
        .agg(F.min(output_col), F.count("*"))
        .collect()
    }
    ordered_stats = [
        partition_stats.get(chunk, (0, 0))
        for chunk in range(max(partition_stats, default=0) + 1)
    ]
    start_indices = accumulate((size for _, size in ordered_stats), initial=0)
    offsets = [
        start - min_id for start, (min_id, _) in zip(start_indices, ordered_stats)
    ]
    offset = F.from_json(F.lit(json.dumps(offsets)), "ARRAY<BIGINT>")[F.col("chunk")]
    return partitioned.withColumn(output_col, F.col(output_col) + offset).drop("chunk")
