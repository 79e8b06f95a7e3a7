"""The streaming pipeline from the provider feed to the stores, with a per-message outcome audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import net
from moodmill.operators import messages
from moodmill.operators.scoring import Scorer
from moodmill.sources.broker import Broker, FolderBroker
from moodmill.stores.layouts import EMOTIONS_STORE, RAW_ONLINE_STORE
from moodmill.stores.workspace import Workspace
from moodmill.streaming import consumers, publisher
from moodmill.streaming.runner import await_queries

MESSAGE_OUTCOMES = "message_outcomes"

_OFFSET_KEY = ["project", "partition_no", "offset_no"]


def run_live_path(
    feed_df: DataFrame,
    configs_df: DataFrame,
    scorer: Scorer,
    broker: Broker,
    workspace: Workspace,
    projects: Sequence[str] | None = None,
) -> None:
    """Publish new messages for the given projects, then run both consumers until they catch up."""
    await_queries(
        publisher.start_publisher(
            feed_df, configs_df, broker, workspace, projects=projects
        )
    )
    await_queries(
        consumers.start_raw_loader(broker, workspace, projects=projects),
        consumers.start_classifier(broker, scorer, workspace, projects=projects),
    )


def record_outcomes(broker: FolderBroker, workspace: Workspace) -> DataFrame:
    """Save each published message's partition, offset and outcome in each consumer's store.

    The raw loader's outcome is ``inserted``, ``refused`` or ``no_id``. The classifier's is
    ``kept``, with the stored ``net`` score, or ``replaced``. Both consumers must have caught up.
    """
    offset_cols = "project", "version.partition_no", "version.offset_no"
    inserted_df = (
        workspace.store(RAW_ONLINE_STORE)
        .read("project", "version")
        .select(*offset_cols)
    )
    scores_df = workspace.store(EMOTIONS_STORE).read(
        "project", "version", "positive", "negative"
    )
    raw_outcome = F.when(~F.col("has_id"), "no_id").when(F.col("inserted"), "inserted")
    outcomes_df = (
        messages.with_classifier_defaults(messages.parse_records(broker.published()))
        .join(inserted_df.withColumn("inserted", F.lit(True)), _OFFSET_KEY, "left")
        .join(scores_df.select(*offset_cols, net().alias("net")), _OFFSET_KEY, "left")
        .select(
            "project",
            "seq_no",
            "tweet_id",
            "partition_no",
            "offset_no",
            raw_outcome.otherwise("refused").alias("raw_outcome"),
            F.when(F.isnotnull("net"), "kept")
            .otherwise("replaced")
            .alias("emotion_outcome"),
            "net",
        )
    )
    return workspace.save_output(MESSAGE_OUTCOMES, outcomes_df)
