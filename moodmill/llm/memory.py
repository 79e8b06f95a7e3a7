"""Limit the memory that Python stages use outside the executor heap."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from moodmill.llm.arrays import Batches

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless it is already configured.

    With long texts, Spark's default puts an entire input split into one batch, and both the JVM
    and the Python worker retain buffers of that size. Rows above the limit are still sent intact.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def returning_memory(task: Callable[..., Batches]) -> Callable[..., Batches]:
    """Decorate a ``mapInArrow`` function to release unused memory to the OS when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain that memory across jobs.
    """

    @wraps(task)
    def wrapper(*args: object) -> Batches:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper
