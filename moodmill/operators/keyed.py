"""Skew-tolerant deduplication and change tracking by key.

Rows are selected with aggregates, so partial aggregation reduces each key to one row per task before
the shuffle and a hot key never overloads a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.lookups import filter_by_batch_keys
from moodmill.session import get_shuffle_partitions

KeepStrategy = Literal["first", "last"]
_KEEP_AGGREGATES = {"first": F.min_by, "last": F.max_by}


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], keep: KeepStrategy
) -> DataFrame:
    """Keep the first or last full row per key, ordered by ``order_by``. Nulls sort first."""
    value_cols = [name for name in df.columns if name not in key]
    selected_row = _KEEP_AGGREGATES[keep](F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*key)
        .agg(selected_row.alias("_row"))
        .select(*key, "_row.*")
        .select(df.columns)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key (insert-if-absent semantics)."""
    return deduplicate_by_key(df, key, order_by, "first")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key (upsert semantics)."""
    return deduplicate_by_key(df, key, order_by, "last")


def find_duplicates(
    df: DataFrame, key: Sequence[str], order_by: str, keyless: bool = False
) -> DataFrame:
    """Return all but the first row per key, with the first row attached as the struct ``first``.

    If ``keyless`` is set, also return all rows with a null in their key, with ``first`` set to null.

    ``order_by`` must be unique and is used to salt the join. Each first row is replicated only to
    the salts its key uses, which spreads hot keys across all tasks at no extra cost for other keys.
    """
    salt = F.pmod(F.xxhash64(order_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    first_rows = (
        df.groupBy(*key)
        .agg(
            F.min_by(F.struct(*df.columns), order_by).alias("first"),
            F.count("*").alias("_rows"),
            F.collect_set(salt).alias("_salts"),
        )
        .where(F.col("_rows") > 1)
        .select(*key, "first", F.explode("_salts").alias("_salt"))
    )
    condition = F.col(order_by) > F.col("first")[order_by]
    if keyless:
        for name in key:
            condition |= F.isnull(name)
    salted = df.withColumn("_salt", salt)
    joined = salted.join(first_rows, [*key, "_salt"], "left" if keyless else "inner")
    return joined.where(condition).drop("_salt")


def compute_changelog(
    batch: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keep: KeepStrategy,
) -> DataFrame:
    """Compute the changes a batch makes to the first or last row per key.

    Newly selected rows get ``weight`` 1 and the rows they replace are retracted with -1, so weighted
    sums over the changelog equal sums over the active rows, regardless of batch order.
    ``history`` is the existing changelog and is pruned on the last key column. Replaying a batch
    that has already been applied produces no changes.
    """
    columns = batch.columns
    prior_inserts = filter_by_batch_keys(history.where(F.col("weight") > 0), batch, key)
    existing = prior_inserts.select(*columns, F.lit(False).alias("_is_new"))
    is_new = F.col("_is_new")
    row = F.struct(*columns)
    sort_key = F.struct(*order_by)
    candidates = (
        batch.withColumn("_is_new", F.lit(True))
        .unionByName(existing)
        .groupBy(*key)
        .agg(
            _KEEP_AGGREGATES[keep](row, F.when(is_new, sort_key)).alias("new"),
            _KEEP_AGGREGATES[keep](row, F.when(~is_new, sort_key)).alias("old"),
        )
    )
    new_order, old_order = (
        F.struct(*(f"{side}.{name}" for name in order_by)) for side in ("new", "old")
    )
    return (
        candidates.where(
            F.col("old").isNull()
            | (new_order < old_order if keep == "first" else new_order > old_order)
        )
        .selectExpr("stack(2, new, 1, old, -1) AS (_row, weight)")
        .where(F.col("_row").isNotNull())
        .select("_row.*", "weight")
    )


def get_active_rows(changelog: DataFrame) -> DataFrame:
    """Return the rows in a weighted changelog that were inserted and not retracted."""
    columns = [name for name in changelog.columns if name != "weight"]
    net_weights = changelog.groupBy(*columns).agg(F.sum("weight").alias("weight"))
    return net_weights.where(F.col("weight") > 0).drop("weight")
