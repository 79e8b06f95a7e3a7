"""Rank author influence with PageRank over the negative and positive repost graphs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import net, polarity
from moodmill.operators.scoring import Scorer
from moodmill.reports.authors import score_authored_posts
from moodmill.session import IterationMaterializer, materialize

DAMPING = 0.85
ITERATIONS = 20

_NODE_KEY = ["polarity", "author_id"]


def build_repost_edges(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Count reposts between authors by polarity, as (polarity, author_id, target, reposts)."""
    is_repost = F.col("author_id") != F.col("repost_author_id")
    # Deduplication must see every copy of a post, but only reposts need to be scored.
    candidates = posts.withColumn("text", F.when(is_repost, F.col("text")))
    return (
        score_authored_posts(candidates, scorer, "repost_author_id")
        .where(is_repost & (net() != 0))
        .groupBy(
            polarity().alias("polarity"),
            "author_id",
            F.col("repost_author_id").alias("target"),
        )
        .agg(F.count("*").alias("reposts"))
    )


def _value_by_polarity(values: Mapping[str, float]) -> Column:
    is_negative = F.col("polarity") == "negative"
    return F.when(is_negative, values.get("negative", 0.0)).otherwise(
        values.get("positive", 0.0)
    )


def page_rank(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Run PageRank on both graphs and return (polarity, author_id, reposts_received, influence).

    A node's rank is the sum of its incoming contributions plus a per-graph base rank, which covers
    teleportation and the mass redistributed from dangling nodes. Ranks sum to 1, so the base rank
    follows from the mass not passed along edges. Each iteration therefore writes only the reposted
    authors and collects one total per graph to the driver.
    """
    edges = materialize(edges)
    endpoints_expr = "stack(2, author_id, reposts, 0L, target, 0L, reposts) AS (author_id, sent, received)"
    nodes = materialize(
        edges.selectExpr("polarity", endpoints_expr)
        .groupBy(_NODE_KEY)
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("reposts_received"))
    )
    edge_weight = (DAMPING * F.col("reposts") / F.col("sent")).alias("share")
    weighted_edges = materialize(
        edges.join(nodes, _NODE_KEY).select(*_NODE_KEY, "target", edge_weight)
    )
    node_counts = dict(nodes.groupBy("polarity").count().collect())

    contributions = nodes.select(*_NODE_KEY, F.lit(0.0).alias("inflow")).limit(0)
    rank = _value_by_polarity(
        {graph: 1 / count for graph, count in node_counts.items()}
    )
    with IterationMaterializer(edges.sparkSession) as materialize_iteration:
        for _ in range(iterations):
            contributions = materialize_iteration(
                weighted_edges.join(contributions, _NODE_KEY, "left")
                .groupBy("polarity", F.col("target").alias("author_id"))
                .agg(F.sum(rank * F.col("share")).alias("inflow"))
            )
            totals = contributions.groupBy("polarity").sum("inflow").collect()
            base_rank = _value_by_polarity(
                {graph: (1 - total) / node_counts[graph] for graph, total in totals}
            )
            rank = base_rank + F.zeroifnull("inflow")
        ranked = nodes.join(contributions, _NODE_KEY, "left")
        return materialize(
            ranked.select(*_NODE_KEY, "reposts_received", rank.alias("influence"))
        )
