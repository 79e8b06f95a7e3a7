"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.frames import written


def local_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to its component's minimum, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def find_component_roots(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Return (node, root) for each non-root node, where the root is its component's minimum.

    ``edges`` has (high, low) with high > low. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until only stars are left. Neighbours are reduced to their minimum before any
    shuffle to avoid skew from high-degree nodes. Intermediate tables go to ``checkpoint_dir``.
    """
    edges = written(edges, checkpoint_dir)
    while True:
        edges = written(_small_star(_large_star(edges)).distinct(), checkpoint_dir)
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.where("tangled").count() == 0
