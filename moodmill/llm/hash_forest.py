"""LSH Forest (Bawa, Condie and Ganesan, 2005) for nearest-neighbour search in a shard of vectors.

Each tree assigns a vector a 64-bit hash, one bit per random hyperplane through the shard's
centroid. Hashes are kept sorted, so vectors with a common prefix form a contiguous range. A query
descends to its longest matching prefix in every tree, then ascends all trees synchronously, one bit
at a time, computing distances to new candidates. It stops once any vector closer than its current
k-th neighbour would have been found with the target probability (Aumüller et al., 2019).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from moodmill.llm.arrays import concat_ranges, run_starts

HASH_BITS = 64

_VALUES_PER_CHUNK = 2**17


def generate_hyperplanes(dimension: int, n_trees: int, seed: int) -> np.ndarray:
    """Generate random hyperplane normals for all trees, one normal per column."""
    return np.random.default_rng(seed).standard_normal((dimension, n_trees * HASH_BITS))


def sorted_hashes(
    vectors: np.ndarray, planes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their vector indices, with one row per tree."""
    hashes = _hash_strings(vectors - vectors.mean(axis=0), planes)
    order = np.argsort(hashes, axis=1, kind="stable")
    return np.take_along_axis(hashes, order, axis=1), order


class Matches(NamedTuple):
    """Parallel arrays of query indices, vector indices and the distance for each pair."""

    query: np.ndarray
    vector: np.ndarray
    distance: np.ndarray


@dataclass(frozen=True)
class HashForest:
    """A shard's LSH index: vectors in id order and their ``sorted_hashes`` for ``planes``."""

    ids: np.ndarray
    vectors: np.ndarray
    planes: np.ndarray
    hashes: np.ndarray
    members: np.ndarray

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        max_dist: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[Matches, int]:
        """Find each query's approximate ``k`` nearest neighbours within its ``max_dist``.

        Returns the matches and the number of distances computed.
        """
        centroid = self.vectors.mean(axis=0)
        radii = np.linalg.norm(self.vectors - centroid, axis=1)
        query_radii = np.linalg.norm(queries - centroid, axis=1)
        query_hashes = _hash_strings(queries - centroid, self.planes)
        starts, depths = self._descend(query_hashes)
        ends = starts.copy()
        max_depths = depths.max(axis=0)
        max_dist = max_dist.copy()

        top_k = Matches(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        visited = np.zeros(len(queries) * len(self.ids), bool)
        searching = np.ones(len(queries), bool)
        n_comparisons = 0
        for depth in range(max_depths.max(), -1, -1):
            active = np.flatnonzero(searching & (max_depths >= depth))
            if len(active):
                pairs = self._ascend(query_hashes, depth, active, starts, ends)
                pairs = np.sort(pairs[~visited[pairs]])
                visited[pairs] = True
                query_idx, vector_idx = np.divmod(
                    pairs[run_starts(pairs)], len(self.ids)
                )
                dist = self._distances(queries, query_idx, vector_idx)
                valid = (dist <= max_dist[query_idx]) & (
                    query_ids[query_idx] != self.ids[vector_idx]
                )
                top_k = _merge_top_k(
                    top_k,
                    Matches(query_idx[valid], vector_idx[valid], dist[valid]),
                    k,
                    max_dist,
                )
                n_comparisons += len(query_idx)
            collision_prob = _min_collision_probability(
                query_radii, max_dist, radii.min(), radii.max()
            )
            searching &= (1 - collision_prob**depth) ** len(self.hashes) > 1 - recall
        return top_k, n_comparisons

    def _descend(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion point and longest common prefix length for each tree and query."""
        positions = np.array(
            [
                np.searchsorted(tree, keys)
                for tree, keys in zip(self.hashes, query_hashes)
            ]
        )
        adjacent = np.maximum(positions - 1, 0), np.minimum(
            positions, len(self.vectors) - 1
        )
        diff_bits = np.minimum(
            *(
                np.take_along_axis(self.hashes, idx, 1) ^ query_hashes
                for idx in adjacent
            )
        )
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> shift
        return positions, HASH_BITS - np.bitwise_count(diff_bits).astype(int)

    def _ascend(
        self,
        query_hashes: np.ndarray,
        depth: int,
        active: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Widen the active queries' ranges in place to cover prefixes of ``depth`` bits.

        Returns the new candidate pairs, encoded as ``query_idx * shard_size + vector_idx``.
        """
        suffix_mask = np.uint64(2 ** (HASH_BITS - depth) - 1)
        new_pairs = []
        for tree, hashes in enumerate(self.hashes):
            active_hashes = query_hashes[tree, active]
            low = np.searchsorted(hashes, active_hashes & ~suffix_mask)
            high = np.searchsorted(hashes, active_hashes | suffix_mask, side="right")
            for start, stop in (
                (low, starts[tree, active]),
                (ends[tree, active], high),
            ):
                vector_idx = self.members[tree, concat_ranges(start, stop - start)]
                new_pairs.append(
                    np.repeat(active * len(self.ids), stop - start) + vector_idx
                )
            starts[tree, active], ends[tree, active] = low, high
        return np.concatenate(new_pairs)

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        squared_dist = np.empty(len(query_idx))
        step = max(_VALUES_PER_CHUNK // queries.shape[1], 1)
        for i in range(0, len(query_idx), step):
            diffs = (
                self.vectors[vector_idx[i : i + step]]
                - queries[query_idx[i : i + step]]
            )
            squared_dist[i : i + step] = np.square(diffs, out=diffs).sum(axis=1)
        return np.sqrt(squared_dist)


def _merge_top_k(
    current: Matches, candidates: Matches, k: int, max_dist: np.ndarray
) -> Matches:
    """Keep each query's ``k`` nearest matches, breaking ties by lowest id.

    Updates ``max_dist`` in place to the k-th distance for queries that have ``k`` matches.
    """
    query_idx, vector_idx, dist = map(np.concatenate, zip(current, candidates))
    order = np.lexsort((vector_idx, dist, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    kth, top_k = order[rank == k - 1], order[rank < k]
    max_dist[query_idx[kth]] = dist[kth]
    return Matches(query_idx[top_k], vector_idx[top_k], dist[top_k])


def _hash_strings(centred: np.ndarray, planes: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        centred, len(centred) * planes.shape[1] // (8 * _VALUES_PER_CHUNK) + 1
    )
    packed = np.concatenate(
        [np.packbits(chunk @ planes > 0, axis=1) for chunk in chunks]
    )
    return np.ascontiguousarray(packed.view(">u8").T, np.uint64)


def _min_collision_probability(
    radius: np.ndarray, max_dist: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Return the minimum per-bit collision probability for vectors within ``max_dist`` of a query.

    The probability decreases as their angle at the centroid grows. The query is ``radius`` from
    the centroid, and the vector's distance from the centroid is between ``low`` and ``high``.
    """
    worst_radius = np.clip(np.sqrt(np.maximum(radius**2 - max_dist**2, 0)), low, high)
    denom = 2 * radius * worst_radius
    cosine = np.full(len(radius), -1.0)
    np.divide(
        radius**2 + worst_radius**2 - max_dist**2, denom, out=cosine, where=denom > 0
    )
    return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
