"""Dictionary lookups that avoid shuffling posts when the dictionary is small enough to inline."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StringType

from moodmill.session import run_in_parallel, materialize, get_shuffle_partitions

MAX_INLINE_WORDS = 100_000
_WORDS_PER_MAP = 2
_GROUPS_PER_TASK = 16


class WordTable:
    """A lookup table that maps each distinct ``word`` to a non-null ``value``.

    The lookup strategy is chosen by size at load time. Up to ``max_inline`` words are inlined in
    the query plan as a literal, so looking up all words of a post is a projection that needs no
    explode, shuffle, aggregation or streaming state. Larger tables fall back to a join, with the
    same results for both batch and streaming DataFrames.
    """

    def __init__(self, entries_df: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        self._entries = entries_df.selectExpr("word AS _word", "value AS _value")
        self._max_inline = max_inline

    @staticmethod
    def load(*tables: WordTable) -> None:
        """Load the tables eagerly and in parallel, rather than lazily on first use."""
        spark = tables[0]._entries.sparkSession
        run_in_parallel(spark, [lambda table=table: table._look_up for table in tables])

    def with_value(self, df: DataFrame, word_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the lookup value for ``word_col``, or null if there is none."""
        if self._look_up:
            return df.withColumn(output_col, self._look_up(F.col(word_col)))
        joined_df = df.join(self._written, F.col(word_col) == F.col("_word"), "left")
        return joined_df.withColumn(output_col, F.col("_value")).drop("_word", "_value")

    def translate(
        self,
        df: DataFrame,
        words: Column,
        output_col: str,
        map_fn: Callable[[Column, Column], Column] = lambda word, value: value,
    ) -> DataFrame:
        """Add ``output_col``, an array of ``map_fn(word, value)`` for each of ``words``, in order.

        Unknown words have a null value. Null results are dropped from the array.
        """
        if not self._look_up:
            translate_fn = (
                self._translate_stream if df.isStreaming else self._translate_by_join
            )
            return translate_fn(df.withColumn("_words", words), output_col, map_fn)
        results = F.transform(words, lambda word: map_fn(word, self._look_up(word)))
        return df.withColumn(output_col, F.array_compact(results))

    @cached_property
    def _written(self) -> DataFrame:
        return materialize(self._entries)

    @cached_property
    def _look_up(self) -> Callable[[Column], Column] | None:
        """A function that builds an inline lookup expression, or None if the table is too large.

        Spark map lookups are linear scans, so the words are hash-bucketed into many small maps.
        """
        hashed_df = self._entries.selectExpr(
            "hash(_word)", "to_json(map(_word, _value))"
        )
        entries = hashed_df.limit(self._max_inline + 1).collect()
        if len(entries) > self._max_inline:
            return None
        buckets = [{} for _ in range(len(entries) // _WORDS_PER_MAP + 1)]
        for word_hash, entry_json in entries:
            buckets[word_hash % len(buckets)].update(json.loads(entry_json))
        schema = ArrayType(
            MapType(StringType(), self._entries.schema["_value"].dataType)
        )
        literal = F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), schema)
        return lambda word: F.element_at(
            F.get(literal, F.pmod(F.hash(word), len(buckets))), word
        )

    def _translate_by_join(
        self, df: DataFrame, output_col: str, map_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Translate each distinct word array once, so a group holds at most one post's words.

        Both joins are against materialized tables, which lets Spark split partitions skewed by
        a frequent word or text.
        """
        keyed_df = df.withColumn("_digest", F.sha2(F.to_json("_words"), 256))
        distinct_df = keyed_df.select("_digest", "_words").dropDuplicates(["_digest"])
        exploded_df = distinct_df.select(
            "_digest", F.posexplode("_words").alias("_place", "_word")
        )
        indexed = F.struct(
            "_place", map_fn(F.col("_word"), F.col("_value")).alias("result")
        )
        translated_df = (
            exploded_df.join(self._written, "_word", "left")
            .groupBy("_digest")
            .agg(
                F.array_compact(F.sort_array(F.collect_list(indexed))["result"]).alias(
                    "_results"
                )
            )
        )
        return (
            keyed_df.join(materialize(translated_df), "_digest", "left")
            .withColumn(output_col, F.coalesce("_results", F.array()))
            .drop("_words", "_digest", "_results")
        )

    def _translate_stream(
        self, df: DataFrame, output_col: str, map_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Explode and join the words, then reassemble the rows within each micro-batch.

        Regrouping uses Arrow because a streaming aggregation would keep state across batches.
        """
        num_groups = _GROUPS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        exploded_df = (
            df.select(F.uuid().alias("_id"), F.struct("*").alias("_row"))
            .select("*", F.posexplode_outer("_row._words").alias("_place", "_word"))
            .withColumn("_row", F.when(F.zeroifnull("_place") == 0, F.col("_row")))
            .join(self._written, "_word", "left")
        )
        schema = exploded_df.select(
            "_row", F.array("_value").alias("_values")
        ).schema.toNullable()
        grouped = exploded_df.groupBy(F.pmod(F.hash("_id"), F.lit(num_groups)))
        results = F.transform(
            "_row._words", lambda word, i: map_fn(word, F.col("_values")[i])
        )
        return (
            grouped.applyInArrow(_make_regrouper(to_arrow_schema(schema)), schema)
            .select("_row.*", F.array_compact(results).alias("_results"))
            .withColumn(output_col, F.col("_results"))
            .drop("_words", "_results")
        )


def _make_regrouper(schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    """Return a function that regroups exploded words into their original rows.

    The nested function is serialized by value, so executors don't need this package installed.
    """

    def regroup(table: pa.Table) -> pa.Table:
        ordered = table.sort_by([("_id", "ascending"), ("_place", "ascending")])
        row_starts = np.flatnonzero(ordered["_row"].is_valid())
        offsets = pa.array([*row_starts, len(ordered)], pa.int32())
        values = pa.ListArray.from_arrays(offsets, ordered["_value"].combine_chunks())
        return pa.table(
            {"_row": ordered["_row"].take(row_starts), "_values": values}
        ).cast(schema)

    return regroup
