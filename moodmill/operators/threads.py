"""Resolve each reply to the root post of its thread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.session import materialize

_JUMPS_PER_PASS = 3


def resolve_thread_roots(posts: DataFrame) -> DataFrame:
    """Return (project, post_id, root_id, depth) for replies that reach a root, and for those roots.

    A root is a post with no parent, or whose parent isn't stored in its project. Replies that lead
    into a cycle are excluded.

    Uses pointer jumping: each reply points to an ancestor and follows that ancestor's pointer,
    multiplying the distance covered, so the number of passes is logarithmic in the depth. Each pass
    rewrites only unresolved replies. Depths are contiguous, so if a pass resolves no replies, the
    remaining ones can never reach a root.
    """
    existing_ids = posts.select("project", F.col("post_id").alias("ancestor"))
    unresolved = materialize(
        posts.withColumn("ancestor", F.col("reply_to_id"))
        .dropna(subset="ancestor")
        .join(existing_ids, ["project", "ancestor"], "left_semi")
        .selectExpr("project", "post_id", "ancestor", "1L AS depth", "false AS at_root")
    )
    resolved = unresolved.limit(0)
    while True:
        all_pointers = resolved.unionByName(unresolved)
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, all_pointers)
        updated = materialize(unresolved)
        resolved = resolved.unionByName(updated.where("at_root"))
        unresolved = updated.where("NOT at_root")
        if updated.select("at_root").distinct().count() < 2:
            break
    replies = resolved.selectExpr("project", "post_id", "ancestor AS root_id", "depth")
    roots = replies.selectExpr(
        "project", "root_id AS post_id", "root_id", "0L AS depth"
    ).distinct()
    return replies.unionByName(roots)


def _jump_pointers(pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's target. An ancestor with no pointer is a root.

    Neither side of the join is an aggregate, so Spark can split partitions skewed by large threads.
    """
    targets = all_pointers.toDF(
        "project", "ancestor", "next_ancestor", "more_depth", "next_is_root"
    )
    return pointers.join(targets, ["project", "ancestor"], "left").selectExpr(
        "project",
        "post_id",
        "coalesce(next_ancestor, ancestor) AS ancestor",
        "depth + coalesce(more_depth, 0) AS depth",
        "coalesce(next_is_root, true) AS at_root",
    )
