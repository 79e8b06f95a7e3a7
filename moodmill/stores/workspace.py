"""The root directory for all data written by a deployment's jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodmill.session import new_scratch_path, create_small_df
from moodmill.sources import files
from moodmill.stores.keyed import KeyedStore, StoreSpec
from moodmill.stores.log import SnapshotLog, save_atomically


@dataclass(frozen=True)
class Workspace:
    """Stores, logs, checkpoints and job outputs under ``root``. Nothing is overwritten."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def store(self, spec: StoreSpec) -> KeyedStore:
        """Return the keyed store for ``spec``."""
        return KeyedStore(self.spark, self.path("stores", spec.name), spec)

    def log(self, name: str, schema: str, *lookup_columns: str) -> SnapshotLog:
        """Return the named append-only log, optimized for lookups on ``lookup_columns``."""
        return SnapshotLog(
            self.spark, self.path("logs", name), schema, probed=lookup_columns
        )

    def new_output_path(self, name: str) -> str:
        """Return a timestamped path for a new version of a report or model."""
        return self.path(
            "outputs", name, datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")
        )

    def has_output(self, name: str) -> bool:
        """Return whether any run has saved this report or model."""
        return bool(files.list_names(self.spark, self.path("outputs", name)))

    def latest_output_path(self, name: str) -> str:
        """Return the path to the latest version of a report or model."""
        versions = files.list_names(self.spark, self.path("outputs", name))
        if not versions:
            raise FileNotFoundError(f"No job has saved '{name}' in {self.root} yet.")
        return self.path("outputs", name, versions[-1])

    def save_output(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as a new version of an output and read it back."""
        path = self.new_output_path(name)
        save_atomically(self.spark, df.write.format("parquet"), path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_records(self, name: str, records: Sequence[tuple], schema: str) -> None:
        """Save a few driver-side records, such as job counts or outcomes, as an output."""
        self.save_output(name, create_small_df(self.spark, records, schema).coalesce(1))

    def output(self, name: str) -> DataFrame:
        """Read the latest version of an output."""
        return self.spark.read.parquet(self.latest_output_path(name))
