"""Mix sources to target weights by systematic sampling, using only the DataFrame API."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.frames import replicate_rows, with_prefix_sum, written
from moodmill.operators.ordering import with_row_index
from moodmill.session import broadcast_if_small, temporary_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sum expected copy counts as decimals so that results do not depend on partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"

Weights = Callable[[DataFrame], DataFrame]
"""A transform that adds a ``weight`` column to a DataFrame with one row per ``source``."""


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name (which may be None), using ``default`` for unlisted sources."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative.")
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda df: df.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))


def repeating_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling through ``pattern``, with sources in code point order, null last."""
    if not pattern or min(pattern) < 0:
        raise ValueError("The pattern needs at least one weight, and no negative one.")
    weight = F.lit([float(weight) for weight in pattern])[F.col("place") % len(pattern)]

    def add_weights(sources_df: DataFrame) -> DataFrame:
        indexed_df = with_row_index(sources_df, [F.asc_nulls_last("source")], "place")
        return indexed_df.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies to sample of each row of ``docs`` (doc_id, text, source).

    A budget of ``total_share`` times the total word count is split across sources by weight. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed to
    sources below their cap. A document's expected copy count is target / source size. Within each
    source, the cumulative sum of these counts is shifted by one random offset, and a document gets
    one copy per integer that the sum crosses at its row. Rows are sorted by size, so a source
    deviates from its target by less than its longest document. The offset is derived from ``seed``
    and the source name, so results are reproducible.

    Returns one row per input row: doc_id, source, text_hash, size, source_size, target, copies and
    taken (size times copies). Null is treated as a regular source. Null or empty texts have size 0
    and are never sampled. Duplicate rows and rows with a null id count as separate documents.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "total_share must not be negative, and max_copies must be at least 1."
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with temporary_folder(docs.sparkSession, "mix") as temp_dir:
        sizes_df = docs.select("doc_id", "source", F.xxhash64("text"), word_count)
        sizes_df = written(
            sizes_df.toDF("doc_id", "source", "text_hash", "size"), temp_dir
        )
        sources_df = written(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")), temp_dir
        )
        targets_df = _with_targets(weights(sources_df), total_share, max_copies)

        # Wrap the source in a struct to get a null-safe join and grouping key.
        source_key = F.struct("source")
        sampling_rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        expected_copies_df = (
            sizes_df.withColumn("group", source_key)
            .join(
                broadcast_if_small(
                    targets_df.withColumn("group", source_key).drop("source")
                ),
                "group",
            )
            .withColumn("expected", sampling_rate.cast(_DECIMAL_TYPE))
            .withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
        )
        cumulative_df = with_prefix_sum(
            expected_copies_df, "expected", ["group"], ["size", "lot"], temp_dir
        )
        offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), 10**12) / 10**12).cast(
            _DECIMAL_TYPE
        )
        interval_start = F.col("sum_before").cast("decimal(34, 12)") + offset
        copies = (
            F.floor(interval_start + F.col("expected")) - F.floor(interval_start)
        ).cast("int")
        plan_df = cumulative_df.select(
            *sizes_df.columns, "source_size", "target", copies.alias("copies")
        )
        return written(plan_df.withColumn("taken", F.col("size") * F.col("copies")))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate rows of ``docs`` by the copy counts from ``plan_mix``, preserving all columns.

    Rows with the same id, source and text are deduplicated to one row that gets all their copies.
    """
    plan_key = F.struct("doc_id", "source", "text_hash").alias("key")
    doc_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    copies_df = (
        plan.where("copies > 0").groupBy(plan_key).agg(F.sum("copies").alias("copies"))
    )
    return replicate_rows(docs, doc_key, copies_df)


def _with_targets(
    sources_df: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weighted water-filling; return (source, source_size, target)."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * max_copies).cast("double")
    water_level = 0.0
    while True:
        is_capped = cap < weight * water_level
        remaining = F.sum(size) * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= water_level:
            return sources_df.select(
                "source", size, F.least(cap, weight * water_level).alias("target")
            )
        water_level = next_level
