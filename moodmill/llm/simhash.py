"""Near-duplicate detection with SimHash (Charikar, 2002) and BK-tree Hamming distance search.

When split into ``max_distance + k`` bit blocks, two fingerprints within ``max_distance`` match in
at least ``k`` blocks (Manku, Jain and Das Sarma, 2007). Fingerprints that match in a given choice
of ``k`` blocks form a *shard*, so every edge falls within some shard. Each shard is indexed by one
BK-tree, or several if it is large, and each tree is joined to the fingerprints that must probe it.

Each fingerprint first probes its own trees. This already connects most of a large near-duplicate
group, and more edges within that component would be redundant. Only fingerprints outside their
shard's largest component therefore probe the shard's other trees. The resulting groups are exact.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm import bk_trees
from moodmill.llm.arrays import Batches, flat_lists, list_array, chunk_slices
from moodmill.llm.components import find_component_roots, local_star_edges
from moodmill.llm.frames import (
    replicate_rows,
    row_key,
    extend_schema,
    utf8_bytes,
    written,
)
from moodmill.session import broadcast_if_small, temporary_folder

HASH_SEED = 42
MAX_BROADCAST_NODES = 250_000

# Shard keys are widened until the expected shard size for random fingerprints is at most this.
_CHANCE_SHARD_SIZE = 128
_SHINGLES_AT_ONCE = 2**15
_PAIRS_AT_ONCE = 2**20

_SHARD = ["mask", "bits"]
_TREE = [*_SHARD, "tree"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_AT_ONCE):
        end = min(start + _SHINGLES_AT_ONCE, n_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : end + i] for i in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tree_size: int = 1024,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into connected components of similar fingerprints.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle
    counts as one shingle. Fingerprints are linked if they differ in at most ``max_distance`` bits.

    Returns one row per input row: doc_id, text_hash, fingerprint, component_id (the group's minimum
    id) and is_first (whether the row has that id, with ties between different texts broken by
    hash). Null or empty text has fingerprint 0, which is matched like any other. Duplicate rows get
    the same result. Null ids sort last, so component_id is null only if all ids in the group are.
    Other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64 or tree_size < 1:
        raise ValueError(
            "Shingles and trees must not be empty, and the distance must be 0 to 63."
        )
    texts_df = docs.select(row_key(), utf8_bytes())
    fingerprints_df = written(
        texts_df.mapInArrow(
            partial(_compute_fingerprints, shingle_words),
            extend_schema(texts_df, ["row_key"], "fingerprint BIGINT"),
        )
    )
    sort_key = F.struct(F.isnull("row_key.doc_id"), "row_key")
    with temporary_folder(docs.sparkSession, "simhash") as folder:
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first")
        )
        distinct_df = written(distinct_df, folder)
        roots = _find_group_roots(distinct_df, max_distance, tree_size, folder)
        with_root_df = distinct_df.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_root_df = with_root_df.withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        first_keys_df = with_root_df.groupBy("root").agg(
            F.min("first").row_key.alias("first")
        )
        groups_df = written(
            with_root_df.drop("first").join(first_keys_df, "root").drop("root")
        )
    return fingerprints_df.join(groups_df, "fingerprint").select(
        "row_key.*",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep one full row for the first document in each group from ``near_duplicate_groups``."""
    first_keys_df = groups_df.where("is_first").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    return replicate_rows(
        docs, row_key(), first_keys_df.distinct().withColumn("copies", F.lit(1))
    )


def shard_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one."""
    n_matching_blocks = 1
    while max_distance + n_matching_blocks < 64 and (
        n_fingerprints
        > _CHANCE_SHARD_SIZE
        * 2 ** (64 * n_matching_blocks / (max_distance + n_matching_blocks))
    ):
        n_matching_blocks += 1
    blocks = np.array_split(
        np.left_shift(1, np.arange(64)), max_distance + n_matching_blocks
    )
    return [
        int(np.concatenate(subset).sum())
        for subset in combinations(blocks, n_matching_blocks)
    ]


def _find_group_roots(
    distinct_df: DataFrame, max_distance: int, tree_size: int, folder: str
) -> DataFrame:
    """Return (node, root) for each non-root fingerprint. The root is its component's minimum."""
    n_fingerprints = distinct_df.count()
    masks = shard_masks(n_fingerprints, max_distance)
    trees = written(_build_shard_trees(distinct_df, masks, tree_size), folder)
    hinted_trees_df = trees.hint(
        "broadcast" if n_fingerprints * len(masks) <= MAX_BROADCAST_NODES else "merge"
    )

    def find_edges(probes_df: DataFrame) -> DataFrame:
        joined_df = probes_df.join(hinted_trees_df, _TREE).select(
            "nodes", "parents", "probes"
        )
        return joined_df.mapInArrow(
            partial(_probe_trees, max_distance), "high BIGINT, low BIGINT"
        )

    roots = find_component_roots(
        find_edges(trees.select(*_TREE, F.col("nodes").alias("probes"))), folder
    )
    split_shards_df = trees.where("trees > 1")
    if split_shards_df.isEmpty():
        return roots
    extra_edges_df = find_edges(
        _stray_probes(split_shards_df, roots, tree_size, folder)
    )
    return find_component_roots(extra_edges_df.union(roots), folder)


def _build_shard_trees(
    distinct_df: DataFrame, masks: list[int], tree_size: int
) -> DataFrame:
    """Build one row per BK-tree: its key, nodes, parents and ``trees`` (its shard's tree count)."""
    masked_bits = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks)
    )
    members_df = distinct_df.select(
        "fingerprint", F.posexplode(masked_bits).alias(*_SHARD)
    )
    tree_counts_df = members_df.groupBy(_SHARD).agg(
        F.ceil(F.count("*") / tree_size).alias("trees")
    )
    # Each mask buckets the fingerprints differently, so its trees connect those of other masks.
    tree_nodes_df = (
        members_df.join(
            broadcast_if_small(tree_counts_df.where("trees > 1")), _SHARD, "left"
        )
        .fillna({"trees": 1})
        .withColumn("tree", F.pmod(F.xxhash64("mask", "fingerprint"), "trees"))
        .repartition(*_TREE)
        .groupBy(*_TREE, "trees")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
        .where("trees > 1 OR size(nodes) > 1")
    )
    return tree_nodes_df.mapInArrow(
        _build_tree_batches,
        extend_schema(tree_nodes_df, tree_nodes_df.columns, "parents ARRAY<INT>"),
    )


def _stray_probes(
    trees: DataFrame, roots: DataFrame, tree_size: int, folder: str
) -> DataFrame:
    """Pair each tree with the fingerprints outside its shard's largest component.

    The fingerprints are grouped into buckets of about ``tree_size`` probes.
    """
    members_df = trees.select(*_SHARD, "trees", F.explode("nodes").alias("node"))
    members_df = members_df.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    members_df = written(members_df, folder)
    component_sizes_df = members_df.groupBy(*_SHARD, "root").count()
    shard_stats_df = component_sizes_df.groupBy(_SHARD).agg(
        F.max(F.struct("count", "root")).root.alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / tree_size).alias("bundles"),
    )
    tree_ids = F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree")
    return (
        members_df.join(broadcast_if_small(shard_stats_df), _SHARD)
        .where("root != largest")
        .withColumn("bundle", F.pmod(F.xxhash64("node"), "bundles"))
        .repartition(*_SHARD, "bundle")
        .groupBy(*_SHARD, "bundle", "trees")
        .agg(F.collect_list("node").alias("probes"))
        .select(*_SHARD, tree_ids, "probes")
    )


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.select(["row_key"]).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _build_tree_batches(batches: Batches) -> Batches:
    for batch in batches:
        nodes, offsets = flat_lists(batch["nodes"])
        parents = bk_trees.build_trees(nodes, offsets).astype(np.int32)
        yield batch.append_column("parents", list_array(parents, offsets))


def _probe_trees(radius: int, batches: Batches) -> Batches:
    """Search the trees and emit star edges, so a dense group costs one edge per fingerprint."""
    for batch in batches:
        node_counts, probe_counts = (
            pc.list_value_length(batch[c]).to_numpy() for c in ("nodes", "probes")
        )
        for chunk in chunk_slices(
            node_counts.astype(np.int64) * probe_counts, _PAIRS_AT_ONCE
        ):
            trees, (parents, _), probes = map(flat_lists, batch[chunk].columns)
            matches = bk_trees.search(*trees, parents, *probes, radius)
            edges = local_star_edges(*map(np.concatenate, zip(*matches)))
            yield pa.record_batch(list(edges), ["high", "low"])
