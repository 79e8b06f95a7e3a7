"""File utilities for any Hadoop-compatible file system that Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Default maximum number of files per micro-batch, which keeps batch sizes bounded when a stream
# processes a backlog.
FILES_PER_BATCH = 256


def _get_jvm_member(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = _get_jvm_member(spark, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, fs_path = hadoop_path(spark, path)
    _, new_fs_path = hadoop_path(spark, new_path)
    if fs.exists(new_fs_path) or not fs.rename(fs_path, new_fs_path):
        raise OSError(f"Could not rename {path} to {new_path}.")


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a small file or folder. The destination must not exist."""
    source = hadoop_path(spark, path)
    target = hadoop_path(spark, new_path)
    conf = spark._jsc.hadoopConfiguration()
    _get_jvm_member(spark, "org.apache.hadoop.fs.FileUtil").copy(
        *source, *target, False, False, conf
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.create(fs_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str, pattern: str = "[!_.]*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob (default: non-hidden entries)."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    statuses = fs.listStatus(
        fs_path, _get_jvm_member(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def is_smaller_than(
    spark: SparkSession, path: str, file_limit: int, byte_limit: int
) -> bool:
    """Return whether ``path`` has no subfolders and is below both the file and byte limits."""
    fs, fs_path = hadoop_path(spark, path)
    statuses = fs.listStatus(fs_path)
    return (
        len(statuses) < file_limit
        and all(status.isFile() for status in statuses)
        and sum(status.getLen() for status in statuses) < byte_limit
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_exact_glob(path: str) -> str:
    """Return a glob matching only ``path``, so it can be streamed even if a file or missing."""
    parent, _, name = escape_glob(path).rpartition("/")
    return parent + "/{" + name.replace(",", r"\,") + "}"


def file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataStreamReader:
    """Create a file stream reader that ingests every new file, regardless of modification time.

    If ``files_per_batch`` is None, each micro-batch processes all pending files.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
