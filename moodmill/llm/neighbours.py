"""Approximate nearest neighbour search by Euclidean distance, using sharded LSH forests.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew.
Each shard has its own forest. Query blocks are sent to every shard in two passes. The first checks
only the longest prefix matches to get an upper bound on each query's neighbour distance. In the
second, every shard backs off to shorter prefixes only as far as that search radius requires, even
if it has no vectors within the radius.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import Batches
from moodmill.llm.frames import written
from moodmill.llm.hash_forest import HashForest, generate_hyperplanes, sorted_hashes
from moodmill.operators.ordering import top_per_group
from moodmill.session import broadcast_if_small

_INDEX_SCHEMA = """
    dimension INT, part BIGINT, parts BIGINT, seed BIGINT,
    ids BINARY, vectors BINARY, hashes BINARY, members BINARY
"""
_PAIRS_PER_CHUNK = 2**21
_FIRST_PASS_RECALL = 0.1


def build_index(
    vectors: DataFrame, trees: int = 64, shard_size: int = 8192, seed: int = 0
) -> DataFrame:
    """Index the valid rows of ``vectors`` (vec_id, embedding), returning one row per shard.

    Write the result to a table before searching it. Rows are skipped if their id or vector is
    null, or if the vector is empty, zero, or has a null or non-finite component. Vectors of
    different dimensions are indexed separately. Duplicate rows are all indexed, and other columns
    are ignored.
    """
    if trees < 1 or shard_size < 1:
        raise ValueError(
            "An index needs at least one tree, and a shard at least one vector."
        )
    shards_df = _partition_vectors(vectors.select("vec_id", "embedding"), shard_size)
    return shards_df.mapInArrow(
        partial(_build_shard_indexes, trees, seed), _INDEX_SCHEMA
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    block_size: int = 4096,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row of ``queries`` (vec_id, embedding).

    Each true neighbour is found with probability at least ``recall``, regardless of the data
    distribution; harder data only requires more distance computations. A query never matches its
    own id or a vector of a different dimension.

    Returns query_id, rank (1-based, ties broken by ascending id), vec_id and distance, which is
    exact in double precision. Invalid queries (see ``build_index``) produce no rows. Matches are
    deduplicated by query_id and vec_id, keeping the minimum distance. An empty index or query set
    returns an empty DataFrame.
    """
    if k < 1 or not 0 < recall <= 1 or block_size < 1:
        raise ValueError(
            "k and block_size must be at least 1, and recall above 0 and at most 1."
        )
    shard_counts_df = broadcast_if_small(index.select("dimension", "parts").distinct())

    def search(queries_df: DataFrame, target_recall: float) -> DataFrame:
        shard_id = F.explode(F.expr("sequence(0, parts - 1)")).alias("part")
        query_blocks_df = (
            _partition_vectors(
                queries_df.select("vec_id", "embedding", "reach"), block_size
            )
            .select("dimension", F.col("rows").alias("queries"))
            .join(shard_counts_df, "dimension")
            .select("dimension", "queries", shard_id)
        )
        return index.join(query_blocks_df, ["dimension", "part"]).mapInArrow(
            partial(_search_shards, k, target_recall),
            "query_id BIGINT, vec_id BIGINT, distance DOUBLE",
        )

    queries = queries.select("vec_id", "embedding")
    unbounded = float("inf")
    first_pass_df = search(
        queries.withColumn("reach", F.lit(unbounded)), min(_FIRST_PASS_RECALL, recall)
    )
    first_pass_df = written(_rank_top_k(first_pass_df, k))
    radii_df = first_pass_df.where(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "distance AS reach"
    )
    second_pass_df = search(
        queries.join(radii_df, "vec_id", "left").fillna({"reach": unbounded}), recall
    )
    return _rank_top_k(second_pass_df.unionByName(first_pass_df.drop("rank")), k)


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    deduped_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    ranked_df = top_per_group(deduped_df, ["query_id"], ["distance", "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "distance")


def _partition_vectors(vectors: DataFrame, target_size: int) -> DataFrame:
    """Hash-partition valid vectors by id into (dimension, part, parts, rows) of about ``target_size``."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = vectors.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    valid_df = valid_df.withColumns(
        {
            "vec_id": F.col("vec_id").cast("long"),
            "embedding": vector,
            "dimension": F.size(vector),
        }
    )
    partition_counts_df = valid_df.groupBy("dimension").agg(
        F.ceil(F.count("*") / target_size).alias("parts")
    )
    return (
        valid_df.join(broadcast_if_small(partition_counts_df), "dimension")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .repartition("dimension", "part")
        .groupBy("dimension", "part", "parts")
        .agg(F.sort_array(F.collect_list(F.struct(*vectors.columns))).alias("rows"))
    )


def _unpack_vectors(rows: pa.ListScalar) -> tuple[np.ndarray, ...]:
    ids, vectors, *extra_cols = rows.values.flatten()
    return (
        np.array(ids),
        np.array(vectors.flatten()).reshape(len(ids), -1),
        *map(np.array, extra_cols),
    )


def _build_shard_indexes(trees: int, seed: int, batches: Batches) -> Batches:
    for shard in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        ids, vectors = _unpack_vectors(shard["rows"][0])
        hashes, members = sorted_hashes(
            vectors, generate_hyperplanes(vectors.shape[1], trees, seed)
        )
        shard = shard.drop_columns("rows").append_column(
            "seed", pa.array([seed], pa.int64())
        )
        index_arrays = {
            "ids": ids.astype("<i8"),
            "vectors": vectors.astype("<f8"),
            "hashes": hashes.astype("<u8"),
            "members": members.astype("<u4"),
        }
        for name, values in index_arrays.items():
            shard = shard.append_column(name, pa.array([values.tobytes()]))
        yield shard


def _load_forest(shard: pa.StructScalar) -> HashForest:
    ids = np.frombuffer(shard["ids"].as_py(), "<i8")
    vectors = np.frombuffer(shard["vectors"].as_py(), "<f8").reshape(len(ids), -1)
    hashes = np.frombuffer(shard["hashes"].as_py(), "<u8").reshape(-1, len(ids))
    members = np.frombuffer(shard["members"].as_py(), "<u4").reshape(-1, len(ids))
    hyperplanes = generate_hyperplanes(
        vectors.shape[1], len(hashes), shard["seed"].as_py()
    )
    return HashForest(ids, vectors, hyperplanes, hashes, members)


def _search_shards(k: int, recall: float, batches: Batches) -> Batches:
    """For each (shard, query block) pair, yield each query's nearest neighbours in that shard."""
    for joined_row in (row for batch in batches for row in batch.to_struct_array()):
        forest, columns = _load_forest(joined_row), _unpack_vectors(
            joined_row["queries"]
        )
        # Fetch extra candidates so that duplicate ids cannot displace other ids from the top k.
        num_candidates = k + len(forest.ids) - len(np.unique(forest.ids))
        chunk_size = max(_PAIRS_PER_CHUNK // len(forest.ids), 1)
        for start in range(0, len(columns[0]), chunk_size):
            query_ids, queries, radii = (
                column[start : start + chunk_size] for column in columns
            )
            matches, _ = forest.search(
                query_ids, queries, radii, num_candidates, recall
            )
            result_cols = [
                query_ids[matches.query],
                forest.ids[matches.vector],
                matches.distance,
            ]
            yield pa.record_batch(result_cols, ["query_id", "vec_id", "distance"])
