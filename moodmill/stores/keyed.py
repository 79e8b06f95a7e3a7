"""Keyed merge-on-read tables backed by plain Parquet.

Writers append versioned rows and readers deduplicate them by key. Versions are derived from the
data, such as a message's position in its topic, so writes are idempotent and order-independent:
retries, replays and concurrent writers all converge to the same state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.keyed import KeepStrategy, deduplicate_by_key
from moodmill.session import cached, parse_schema
from moodmill.sources import files
from moodmill.stores.log import AppendLog, SnapshotLog

# Write ID prefix that marks a write as having no duplicate keys.
_COMPACTED = "compacted"


@dataclass(frozen=True)
class StoreSpec:
    """Schema, key and deduplication strategy of a store.

    A ``per_project`` store is partitioned by project, into directories named after the store and
    the project. ``version`` is the data type of the input's version column; if unset, the write
    timestamp is used, which suits batch jobs and immutable rows. ``removed`` is a SQL predicate
    for tombstones: a key is deleted if its current row matches. Files are optimized for lookups
    on the ``probed`` columns. Compaction keeps one row per key and ``history_by`` value.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    keep: KeepStrategy = "last"
    version: str | None = None
    per_project: bool = False
    removed: str = "false"
    probed: tuple[str, ...] = ()
    history_by: tuple[str, ...] = ()

    @property
    def prefix(self) -> str:
        """The prefix added to a project name to form its partition value."""
        return f"{self.name}_"


@dataclass(frozen=True)
class KeyedStore:
    """A keyed store at ``path``. Each rewrite creates a new generation; the latest is active."""

    spark: SparkSession
    path: str
    layout: StoreSpec

    def write(
        self, df: DataFrame, *, unique: bool = False, regroup: bool = True
    ) -> None:
        """Upsert ``df``, or insert only new keys if the spec keeps the first version.

        Set ``unique`` only if ``df`` has no duplicate keys; it can let ``read`` avoid a shuffle.
        For single-project data, disable ``regroup`` to skip the rebalance shuffle.
        """
        write_id = f"{_COMPACTED}-{uuid.uuid4().hex}" if unique else None
        self._append(self._log(self._generation()), df, write_id, regroup)

    def write_if_any(self, df: DataFrame) -> None:
        """Write ``df`` unless it is empty, so that empty side outputs create no files."""
        with cached(df):
            if df.count():
                self.write(df.hint("rebalance"))

    def versions(self, projects: Sequence[str] | None = None) -> DataFrame:
        """Return all row versions in the active generation, optionally filtered by project."""
        return self._of_projects(self._log(self._generation()).read(), projects)

    def read(
        self,
        *columns: str,
        projects: Sequence[str] | None = None,
        derived: Mapping[str, Column] | None = None,
        partitioning: tuple[int, str] | None = None,
    ) -> DataFrame:
        """Return the current row for each key, pruned to ``columns`` if given.

        ``columns`` may include ``derived`` columns, which are computed before the shuffle.
        ``partitioning`` sets the partition count and one key column for that shuffle, so a
        downstream aggregation can reuse it; the column must not be skewed. The shuffle is skipped
        if the store consists of a single compacted or unique write.
        """
        log = self._log(self._generation())
        df = self._of_projects(log.read(), projects).withColumns(dict(derived or {}))
        output_columns = list(columns) or df.drop("version").columns
        required_columns = dict.fromkeys([*self.layout.key, *output_columns, "version"])
        df = df.select(*required_columns, F.expr(self.layout.removed).alias("_removed"))
        write_ids = log.write_ids()
        if len(write_ids) != 1 or not write_ids[0].startswith(_COMPACTED):
            df = self.current(df.repartition(*partitioning) if partitioning else df)
        return df.where(~F.col("_removed")).select(output_columns)

    def keys(self) -> DataFrame:
        """Update the key index and return the key and version of every row in ``versions``.

        The index has a few narrow files, whereas the store has files for every project and write.
        A store with a single write, such as an import, is not worth indexing and is read directly.
        """
        log = self._log(self._generation())
        columns = [*self.layout.key, "version"]
        fields = parse_schema(log.schema)
        schema = ", ".join(
            f"{name} {fields[name].dataType.simpleString()}" for name in columns
        )
        write_ids = log.write_ids()
        if len(write_ids) == 1:
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            return reader.parquet(f"{log.path}/write={write_ids[0]}")
        index_path = f"{self.path}.keys/{log.path.rpartition('/')[2]}"
        index = SnapshotLog(self.spark, index_path, schema, probed=self.layout.probed)
        for write_id in set(write_ids) - set(index.write_ids()):
            index.append(
                log.read_write(write_id).select(columns).hint("rebalance"), write_id
            )
        return index.read()

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate ``versions_df`` by key, using the spec's keep strategy."""
        return deduplicate_by_key(
            versions_df, self.layout.key, ["version"], self.layout.keep
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], regroup: bool = True
    ) -> None:
        """Apply ``transform`` to all row versions and save the result as a new generation.

        Writers must be stopped first: the rewrite is aborted if a concurrent write is detected.
        The previous generation is retained for active readers until an operator expires it.
        If ``transform`` preserves partitioning, disable ``regroup`` to skip the rebalance shuffle.
        """
        self._rewrite(transform, None, regroup)

    def compact(self) -> None:
        """Drop superseded versions and merge the small files left by streaming writes."""
        spec = self.layout
        key = [*spec.key, *spec.history_by]
        self._rewrite(
            lambda versions_df: deduplicate_by_key(
                versions_df, key, ["version"], spec.keep
            ),
            None if spec.history_by else _COMPACTED,
        )

    def _rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        write_id: str | None,
        regroup: bool = True,
    ) -> None:
        generation = self._generation()
        staging_log = self._log(f"_rewriting-{uuid.uuid4().hex}")
        initial_write_ids = self._log(generation).write_ids()
        self._append(staging_log, transform(self.versions()), write_id, regroup)
        if self._log(generation).write_ids() != initial_write_ids:
            raise RuntimeError(
                f"{self.path} was written to during its rewrite; stop its writers."
            )
        files.rename(
            self.spark, staging_log.path, f"{self.path}/{int(generation) + 1:06d}"
        )

    def _of_projects(self, df: DataFrame, projects: Sequence[str] | None) -> DataFrame:
        if projects is not None:
            df = df.where(
                F.col("store").isin([self.layout.prefix + name for name in projects])
            )
        return df.drop("store")

    def _generation(self) -> str:
        return max(files.list_names(self.spark, self.path), default="000000")

    def _log(self, generation: str) -> AppendLog:
        path = f"{self.path}/{generation}"
        spec = self.layout
        schema = f"{spec.columns}, version {spec.version or 'TIMESTAMP'}"
        if spec.per_project:
            return AppendLog(
                self.spark, path, f"{schema}, store STRING", "store", spec.probed
            )
        return AppendLog(self.spark, path, schema, probed=spec.probed)

    def _append(
        self,
        log: AppendLog,
        df: DataFrame,
        write_id: str | None = None,
        regroup: bool = True,
    ) -> None:
        if self.layout.version is None:
            df = df.withColumn("version", F.current_timestamp())
        if self.layout.per_project:
            df = df.withColumn("store", F.concat(F.lit(self.layout.prefix), "project"))
        log.append(df, write_id, regroup)
