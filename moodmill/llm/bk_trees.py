"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, vectorized across many trees.

A node has at most one child per Hamming distance, and that child's whole subtree is at that
distance from the node. Trees are stored contiguously in flat arrays, each with its root first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from moodmill.llm.arrays import segment_ids, concat_ranges

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits in each pair of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert each tree's nodes in order and return each node's parent index within its tree."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        edges = parents[pending] * _NUM_DISTANCES + hamming_distance(
            nodes[pending], nodes[parents[pending]]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices[inverse]]
        pending, children = pending[children != pending], children[children != pending]
        parents[pending] = children
    return parents - roots


def search(
    nodes: np.ndarray,
    offsets: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    query_offsets: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree level by level, yielding (query, node) pairs within ``radius`` bits.

    By the triangle inequality, only edges within ``radius`` of the query's distance to a node
    can lead to a match, so all other edges are pruned.
    """
    parents = parents + np.repeat(offsets[:-1], np.diff(offsets))
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    edges = parents[children] * _NUM_DISTANCES + hamming_distance(
        nodes[children], nodes[parents[children]]
    )
    order = np.argsort(edges)
    children, edges = children[order], edges[order]
    frontier = np.repeat(offsets[:-1], np.diff(query_offsets))
    while len(frontier):
        distance = hamming_distance(queries, nodes[frontier])
        yield queries[distance <= radius], nodes[frontier[distance <= radius]]
        min_distance = np.maximum(distance - radius, 0)
        max_distance = np.minimum(distance + radius, 64)
        starts = np.searchsorted(edges, frontier * _NUM_DISTANCES + min_distance)
        counts = (
            np.searchsorted(
                edges, frontier * _NUM_DISTANCES + max_distance, side="right"
            )
            - starts
        )
        queries = queries[segment_ids(counts)]
        frontier = children[concat_ranges(starts, counts)]
