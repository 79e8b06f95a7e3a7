"""Look up a batch in a large history table, at a cost that scales with the batch size.

Ids, offsets and timestamps increase, so a batch is usually one dense range of new values plus a few
older outliers. Ranges are pushed down as bounds checked against file and page statistics, and
outliers as an IN list checked against Bloom filters. These predicates only reduce I/O; the join
removes any false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.times import HOUR, period_number

MAX_BLOCKS = 4096
MAX_RANGES = 32

# A seven-digit post id prefix spans about four minutes of posts.
_ID_DIGITS = 7
_OFFSET_BITS = 10


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``history`` rows whose key is in ``batch``, pruning the scan on the last key column."""
    candidates = filter_by_batch_ranges(history, batch, key[-1])
    return candidates.join(batch.select(*key).distinct(), list(key), "left_semi")


def filter_by_batch_ranges(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter ``history`` to the ranges of ``column`` covered by ``batch``, which should be cached."""
    if not history.inputFiles():
        return history
    value = F.col(column)
    buckets = _collect_bucket_bounds(batch, column)
    point_values = [
        bucket["low"] for bucket in buckets if bucket["low"] == bucket["high"]
    ]
    ranges = _merge_into_ranges(
        [bucket for bucket in buckets if bucket["low"] != bucket["high"]]
    )
    in_ranges = reduce(
        or_, (value.between(low, high) for low, high in ranges), F.lit(False)
    )
    point_values = [
        point
        for point in point_values
        if not any(low <= point <= high for low, high in ranges)
    ]
    return history.where(in_ranges).unionByName(
        history.where(_isin_sql(column, point_values))
    )


def _isin_sql(column: str, values: Sequence[str | int | datetime]) -> Column:
    """Build an IN predicate as one SQL string, avoiding ``Column.isin``'s JVM call per value."""

    def to_sql_literal(value: str | int | datetime) -> str:
        if isinstance(value, datetime):
            return f"TIMESTAMP '{value.astimezone(UTC).isoformat()}'"
        if isinstance(value, str):
            return f"CAST(X'{value.encode().hex()}' AS STRING)"
        return str(value)

    return F.expr(
        f"`{column}` IN ({', '.join(map(to_sql_literal, values))})"
        if values
        else "false"
    )


def _bucket_id(column: str, kind: str) -> Column:
    """Return a bucket id that groups nearby values. Non-numeric ids all share one bucket."""
    if kind == "timestamp":
        return period_number(column, HOUR)
    if kind == "string":
        return F.coalesce(F.rpad(column, _ID_DIGITS, "0").try_cast("bigint"), F.lit(-1))
    return F.shiftright(column, _OFFSET_BITS)


def _collect_bucket_bounds(batch: DataFrame, column: str) -> list[dict]:
    """Collect each non-empty bucket's id and bounds, widening until at most ``MAX_BLOCKS`` remain."""
    non_null = batch.where(F.isnotnull(column))
    bucket_id = _bucket_id(column, dict(batch.dtypes)[column])
    while True:
        bounds = non_null.groupBy(bucket_id.alias("number")).agg(
            F.min(column).alias("low"), F.max(column).alias("high")
        )
        # Arrow keeps timestamps timezone-aware, whereas a Row would hold an ambiguous local time.
        buckets = bounds.orderBy("number").limit(MAX_BLOCKS + 1).toArrow().to_pylist()
        if len(buckets) <= MAX_BLOCKS:
            return buckets
        bucket_id = F.shiftright(bucket_id, 4)


def _merge_into_ranges(blocks: list[dict]) -> list[tuple]:
    """Merge bucket bounds into at most ``MAX_RANGES`` ranges, splitting at the widest gaps."""
    gaps = {
        i: b["number"] - a["number"] for i, (a, b) in enumerate(pairwise(blocks), 1)
    }
    gap_indices = sorted((i for i in gaps if gaps[i] > 1), key=gaps.get, reverse=True)
    boundaries = [0, *sorted(gap_indices[: MAX_RANGES - 1]), len(blocks)]
    groups = (blocks[start:end] for start, end in pairwise(boundaries) if start < end)
    return [
        (min(b["low"] for b in group), max(b["high"] for b in group))
        for group in groups
    ]
