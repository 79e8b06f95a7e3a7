"""Helpers for reading input and shuffle metrics of the jobs run in a Spark session."""

from collections import Counter
from contextlib import contextmanager


def _get_status_store(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore()


def get_shuffle_write_bytes(spark):
    return _get_status_store(spark).executorSummary("driver").totalShuffleWrite()


def _iter_stages_newest_first(spark):
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        _get_status_store(spark)
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def counted_rows(spark):
    """Yield a counter of rows ``read`` and ``shuffled`` in the block, populated on exit."""
    counts = Counter()
    last_stage_id = next(
        (stage.stageId() for stage in _iter_stages_newest_first(spark)), -1
    )
    yield counts
    for stage in _iter_stages_newest_first(spark):
        if stage.stageId() <= last_stage_id:
            break
        counts.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
