"""Spark session setup and helpers for storing intermediate results in a shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.sources.files import hadoop_path

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
MAX_BROADCAST_ROWS = 1_000_000

# Small row groups limit the writer's buffer size, even when individual rows are large.
_SCRATCH_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "4",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    # Multiple streams in one session reuse more plans than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string into a schema. The result is cached and must not be mutated."""
    return StructType.fromDDL(ddl)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame whose plan lets the optimizer eliminate joins against it."""
    return spark.range(0).drop("id").to(parse_schema(schema)).limit(0)


def create_small_df(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, using Arrow to avoid a Python worker."""
    fields = to_arrow_schema(parse_schema(schema))
    table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in records], fields
    )
    return spark.createDataFrame(table, parse_schema(schema))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. A local session falls back
    to a temporary folder if that is unset.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="moodmill-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    path = new_scratch_path(spark, label)
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    try:
        yield path
    finally:
        fs.delete(fs_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet under ``folder`` (default: the shared folder) and read them back.

    This truncates lineage like ``checkpoint``, but gives Spark accurate size statistics and allows
    column pruning. A checkpoint only inherits a size estimate, which grows without bound in
    iterative joins.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "table")
    )
    rows.write.options(**_SCRATCH_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationMaterializer:
    """Materializes each iteration of a loop, retaining only the last ``keep`` results on disk.

    Use it as a context manager. All remaining tables are deleted on exit.
    """

    def __init__(self, spark: SparkSession, keep: int = 1) -> None:
        self._spark, self._keep = spark, keep
        self._folders: list[ExitStack] = []

    def __call__(self, rows: DataFrame) -> DataFrame:
        self._folders.append(stack := ExitStack())
        materialized = materialize(
            rows, stack.enter_context(temporary_folder(self._spark, "step"))
        )
        while len(self._folders) > self._keep:
            self._folders.pop(0).close()
        return materialized

    def __enter__(self) -> IterationMaterializer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.pop().close()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs use a regular shuffle join, which lets Spark split skewed keys on the other side.
    """
    materialized = materialize(rows)
    return (
        materialized.hint("broadcast")
        if materialized.count() <= max_rows
        else materialized
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
