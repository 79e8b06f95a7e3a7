"""Append-only Parquet tables with atomic writes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from moodmill.session import create_empty_df, parse_schema
from moodmill.sources import files

_ROWS_PER_PAGE = 256
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def save_atomically(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write to a hidden staging directory and rename it, so readers never see partial output."""
    staging_path = f"{path.rpartition('/')[0]}/_writing-{uuid.uuid4().hex}"
    writer.save(staging_path)
    files.rename(spark, staging_path, path)


@dataclass(frozen=True)
class AppendLog:
    """An append-only log with one subdirectory per write.

    Jobs can append concurrently, failed writes are never visible, and the log can be read as a
    stream. ``partition`` names the column by which each write is partitioned on disk.
    Files have Bloom filters on the ``probed`` columns, are sorted by the first of them and use
    small pages, so lookups can skip most irrelevant data.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str | None = None
    probed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in ``schema``."""
        return parse_schema(self.schema).names

    def write_ids(self) -> list[str]:
        """Return the sorted IDs of all committed writes."""
        return [
            name.removeprefix("write=")
            for name in files.list_names(self.spark, self.path)
        ]

    def append(
        self, df: DataFrame, write_id: str | None = None, regroup: bool = True
    ) -> None:
        """Append the log's columns from ``df``, unless ``write_id`` is already committed.

        If ``df`` is already clustered by ``partition``, disable ``regroup`` to skip the shuffle.
        """
        target_path = f"{self.path}/write={write_id or uuid.uuid4().hex}"
        try:
            if not files.exists(self.spark, target_path):
                save_atomically(self.spark, self._writer(df, regroup), target_path)
        except OSError:
            # A concurrent job may have committed the same write ID.
            if not files.exists(self.spark, target_path):
                raise

    def read_write(self, write_id: str) -> DataFrame:
        """Read the rows of a single write."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/write={write_id}"
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self._schema_on_disk())
        return reader.parquet(self.path).select(self.columns)

    def stream(self, files_per_batch: int | None = files.FILES_PER_BATCH) -> DataFrame:
        """Read the log as a stream, starting from the earliest write."""
        files.make_folder(self.spark, self.path)
        reader = files.file_stream_reader(
            self.spark, self._schema_on_disk(), files_per_batch
        )
        return reader.parquet(self.path).select(self.columns)

    def _writer(self, df: DataFrame, regroup: bool = True) -> DataFrameWriter:
        df = df.select(self.columns).to(parse_schema(self.schema))
        partition_columns = [self.partition] if self.partition else []
        if partition_columns and regroup:
            # Rebalancing merges small partitions into fewer files and splits skewed ones.
            df = df.hint("rebalance", *partition_columns)
        if not self.probed:
            return df.write.format("parquet").partitionBy(partition_columns)
        options = _COMPRESSION | {
            "parquet.page.row.count.limit": _ROWS_PER_PAGE,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for name in self.probed:
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.candidates.number#{name}"] = 10
        writer = df.sortWithinPartitions(*partition_columns, self.probed[0]).write
        return (
            writer.format("parquet").partitionBy(partition_columns).options(**options)
        )

    def _schema_on_disk(self) -> StructType:
        """Return the schema with data columns first, followed by partition columns."""
        fields = parse_schema(f"{self.schema}, write STRING").fields
        return StructType(
            sorted(fields, key=lambda field: field.name == self.partition)
        )


class SnapshotLog(AppendLog):
    """An unpartitioned log that can be compacted while writers and streams are running.

    A *snapshot* replaces the writes in its manifest, so ``read`` opens few files regardless of the
    number of batches. Streams ignore snapshots. A write in the manifest may be expired once all
    streams have consumed it.
    """

    def read(self) -> DataFrame:
        return self._read(self.write_ids())

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Apply ``merge`` to all rows so far and save the result as a new snapshot."""
        write_ids = self.write_ids()
        staging_path = f"{self._snapshots}/_writing-{uuid.uuid4().hex}"
        snapshot_id = (
            int(max(files.list_names(self.spark, self._snapshots), default=0)) + 1
        )
        merged_df = merge(self._read(write_ids))
        self._writer(merged_df.repartitionByRange(*self.probed or self.columns)).save(
            staging_path
        )
        files.write_text(
            self.spark, f"{staging_path}/_writes.json", json.dumps(write_ids)
        )
        files.rename(self.spark, staging_path, f"{self._snapshots}/{snapshot_id:06d}")

    @property
    def _snapshots(self) -> str:
        return f"{self.path}.snapshots"

    def _read(self, write_ids: list[str]) -> DataFrame:
        paths, compacted = [], set()
        for name in files.list_names(self.spark, self._snapshots)[-1:]:
            paths.append(f"{self._snapshots}/{name}")
            compacted.update(
                json.loads(files.read_text(self.spark, f"{paths[0]}/_writes.json"))
            )
        paths += [
            f"{self.path}/write={name}" for name in write_ids if name not in compacted
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
