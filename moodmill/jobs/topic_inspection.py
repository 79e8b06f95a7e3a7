"""Inspect broker topics before starting a stream: sampling, quarantine and schema discovery."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions import json_values as js
from moodmill.functions.columns import evaluate_once
from moodmill.operators import messages
from moodmill.operators.ordering import top_per_group
from moodmill.plans.projects import collect_projects
from moodmill.session import broadcast_if_small, checkpoint
from moodmill.stores.keyed import StoreSpec
from moodmill.stores.layouts import BAD_RECORDS
from moodmill.stores.log import save_atomically
from moodmill.stores.workspace import Workspace

log = logging.getLogger(__name__)

SAMPLED_MESSAGES = "sampled_messages"
SAMPLE_SIZE = 2
# Maximum number of fields per project that the downstream document store accepts.
FIELD_LIMIT = 2000

MESSAGE_SCHEMAS = StoreSpec(
    "message_schemas",
    "project STRING, path STRING, json_type STRING, messages BIGINT",
    key=("project", "path", "json_type"),
)

_BLOCK_BITS = 8
_LEVELS_PER_PASS = 4


def sample_topics(
    records: DataFrame, workspace: Workspace, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``size`` records per partition as ``message``, and save them as text files.

    These records fall within the first ``size`` non-empty offset blocks. Finding those blocks
    reads only the key columns, and leaves few records to deduplicate and rank.
    """
    partition_key = ["topic", "partition_no"]
    with_block = records.withColumn("block", F.shiftright("offset_no", _BLOCK_BITS))
    blocks = with_block.select(*partition_key, "block").distinct()
    first_blocks = broadcast_if_small(
        top_per_group(blocks, partition_key, ["block"], size)
    )
    candidates = (
        with_block.join(first_blocks, [*partition_key, "block"], "left_semi")
        .select(*messages.RECORD_KEY, messages.payload_text().alias("message"))
        .distinct()
    )
    sample = checkpoint(
        top_per_group(candidates, partition_key, ["offset_no"], size).drop("rank")
    )
    lines = sample.select(F.rtrim("message", F.lit("\r\n")).alias("line")).dropna()
    path = workspace.new_output_path(SAMPLED_MESSAGES)
    save_atomically(workspace.spark, lines.write.format("text"), path)
    return sample


def quarantine_bad_records(records: DataFrame, workspace: Workspace) -> None:
    """Write records that aren't valid messages to the quarantine store, with payload and reason."""
    invalid = messages.parse_records(records).where(~messages.is_message())
    workspace.store(BAD_RECORDS).write(
        invalid.select(*BAD_RECORDS.key, "reason", "payload").distinct()
    )


def discover_schemas(
    records: DataFrame, workspace: Workspace, field_limit: int = FIELD_LIMIT
) -> DataFrame:
    """Return (project, path, json_type, messages, project_paths) for each field of each project.

    Each schema is saved once; topics of projects with a saved schema are not parsed again.
    """
    store = workspace.store(MESSAGE_SCHEMAS)
    known_projects = [
        row.project
        for row in collect_projects(store.versions().select("project").distinct())
    ]
    pending_records = records.where(~messages.is_project_topic(known_projects))
    store.write(count_fields(messages.filter_project_records(pending_records)))

    fields = store.read()
    path_counts = fields.groupBy("project").agg(
        F.countDistinct("path").alias("project_paths")
    )
    for project, count in collect_projects(
        path_counts.where(F.col("project_paths") > field_limit)
    ):
        log.warning(
            "Project %s has %d fields; the limit is %d.", project, count, field_limit
        )
    return fields.join(path_counts, "project")


def count_fields(records: DataFrame) -> DataFrame:
    """Count messages by project, JSON path and value type, at any nesting depth.

    Messages are first aggregated by JSON shape, so only the few distinct shapes are traversed,
    one level at a time.
    """
    shape = js.parse_shape(messages.payload_text())
    root = F.struct(
        F.lit(None).cast("string").alias("path"), F.col("shape").alias("value")
    )
    shapes = (
        records.select(
            "project", "partition_no", "offset_no", evaluate_once(shape).alias("shape")
        )
        .where(js.json_type(F.col("shape")) == "object")
        .distinct()
        .groupBy("project", "shape")
        .agg(F.count("*").alias("messages"))
        .select(
            "project",
            "messages",
            F.array().alias("fields"),
            F.array(root).alias("unopened"),
        )
    )
    children = F.array_distinct(F.flatten(F.transform("unopened", _child_nodes)))
    next_level = {
        "fields": F.array_union("fields", F.transform("unopened", _describe_field)),
        "unopened": F.filter("unopened", lambda node: js.is_nested(node["value"])),
    }
    while True:
        for _ in range(_LEVELS_PER_PASS):
            shapes = shapes.withColumn("unopened", children).withColumns(next_level)
        shapes = checkpoint(shapes)
        if shapes.where(F.size("unopened") > 0).isEmpty():
            break
    return (
        shapes.select("project", "messages", F.inline("fields"))
        .groupBy("project", "path", "json_type")
        .agg(F.sum("messages").alias("messages"))
    )


def _child_nodes(node: Column) -> Column:
    """Return the direct children of an object or array node as (path, value) structs."""
    path, value = node["path"], node["value"]

    def make_node(child_path: Column, child_value: Column) -> Column:
        return F.struct(child_path.alias("path"), child_value.alias("value"))

    return F.coalesce(
        F.transform(
            js.object_entries(value),
            lambda entry: make_node(
                F.concat_ws(".", path, entry["name"]), entry["value"]
            ),
        ),
        F.transform(
            js.elements(value),
            lambda item: make_node(F.concat(path, F.lit("[]")), item),
        ),
    )


def _describe_field(node: Column) -> Column:
    """Return (path, json_type) for a shape node, distinguishing integers from floats."""
    base_type = js.json_type(node["value"])
    number_type = F.when(js.scalar_text(node["value"]) == "0", "integer").otherwise(
        "float"
    )
    json_type = F.when(base_type == "number", number_type).otherwise(base_type)
    return F.struct(node["path"].alias("path"), json_type.alias("json_type"))
