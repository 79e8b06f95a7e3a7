"""Shared helpers for reproducible training: a random seed and deterministic row ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodmill.session import checkpoint, get_shuffle_partitions

SEED = 7


def checkpoint_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` with partitioning and row order determined only by its unique ``key``.

    Seeded sampling depends on row position, so this is required for reproducible training.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
