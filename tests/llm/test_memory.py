"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from moodmill.llm import memory
from tests.compare import collect_rows


def test_limits_batch_size_without_splitting_oversized_text(spark):
    @memory.returning_memory
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    spark.conf.unset(memory.BATCH_BYTES_SETTING)
    memory.limit_arrow_batch_size(spark)
    short_len = memory.BATCH_BYTES // 10
    long_len = 2 * memory.BATCH_BYTES
    text_col = F.repeat(
        F.lit("a"), F.when(F.col("id") == 0, long_len).otherwise(short_len)
    ).alias("text")
    texts_df = spark.range(50, numPartitions=1).select(text_col)
    batches = [
        batch
        for (batch,) in collect_rows(
            texts_df.mapInArrow(get_text_lengths, "lengths ARRAY<BIGINT>")
        )
    ]
    assert [length for batch in batches for length in batch] == [long_len] + [
        short_len
    ] * 49
    assert all(sum(batch[:-1]) <= memory.BATCH_BYTES for batch in batches)


def test_preserves_batch_size_configured_on_session(spark, settings):
    settings({memory.BATCH_BYTES_SETTING: "1000"})
    memory.limit_arrow_batch_size(spark)
    assert spark.conf.get(memory.BATCH_BYTES_SETTING) == "1000"
