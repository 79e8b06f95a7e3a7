"""Start checkpointed streaming jobs and wait for them to terminate.

Every job takes a trigger interval, ``every``. With a value such as "1 minute" the job runs until
it is stopped; with None it processes the available input and terminates.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodmill.stores.workspace import Workspace

log = logging.getLogger(__name__)

_POLL_SECONDS = 10

StartedQueries = StreamingQuery | Sequence[StreamingQuery] | None


class BatchId(NamedTuple):
    """A micro-batch's ``number`` within its stream, and a ``name`` unique across all jobs."""

    number: int
    name: str


BatchHandler = Callable[[DataFrame, BatchId], None]


def short_hash(*parts: object) -> str:
    """Return a short hash of the given values that is safe to use as a directory name."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:12]


def query_name(job_name: str, scope: str, workspace: Workspace) -> str:
    """Return the streaming query name for a job, scope and workspace."""
    return f"{job_name} {scope} {short_hash(workspace.root)}"


def start_job(
    job_name: str,
    stream: DataFrame,
    handle_batch: BatchHandler,
    workspace: Workspace,
    *,
    scope: str = "all",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``handle_batch``.

    After a crash the last batch is replayed with the same id, so handlers must be idempotent.
    """
    spark_context = workspace.spark.sparkContext

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        batch_name = (
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_number}"
        )
        handle_batch(batch, BatchId(batch_number, batch_name))

    writer = stream.writeStream.foreachBatch(process_batch)
    return start_writer(job_name, writer, workspace, scope=scope, every=every)


def start_writer(
    job_name: str,
    writer: DataStreamWriter,
    workspace: Workspace,
    *,
    scope: str = "all",
    every: str | None = None,
) -> StreamingQuery:
    """Start a writer whose sink is configured. Each ``scope`` of a job has its own checkpoint."""
    query = (
        writer.queryName(query_name(job_name, scope, workspace))
        .option("checkpointLocation", workspace.path("progress", job_name, scope))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    log.info("Started %s for %s as query %s.", job_name, scope, query.id)
    return query


def flatten_queries(*queries: StartedQueries) -> list[StreamingQuery]:
    """Flatten ``start_`` function results (None, a query or a sequence of queries) into a list."""
    groups = (
        [item] if isinstance(item, StreamingQuery) else item or [] for item in queries
    )
    return [query for group in groups for query in group]


def await_queries(*queries: StartedQueries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = flatten_queries(*queries)
    try:
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(
                    math.ceil(_POLL_SECONDS / len(active_queries))
                ):
                    active_queries.remove(query)
    finally:
        for query in active_queries:
            query.stop()
