"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Vectors are rows of ``vec_id`` and ``embedding``. They are hash-partitioned into shards by id, so
duplicate vectors are spread across all shards. Queries are partitioned into blocks the same way.
Each task searches one shard for one block, and the per-shard top k are merged for each query.

A row is skipped if its id is null, or its vector is null, empty or zero, or has a null or
non-finite component. Vectors of different dimensions are never compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.frames import compute_num_groups, hash_bucket
from forgelens.llm.vantage import Points, KnnSearch, VantagePointTree, build_tree
from forgelens.operators.ranking import top_per_group
from forgelens.store.scratch import materialize, save

EXACT_RELAXATION = 1.0

_TREE_SCHEMA = "shard bigint, dimension int, ids binary, vectors binary, vantages binary, radii binary"
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A reusable search index. ``trees`` has one row per shard and vector dimension."""

    trees: DataFrame
    shards: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("dimension"),
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return typed_vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_unique_points(table: pa.Table) -> Points:
    """Deduplicate points by id, keeping the lexicographically smallest vector."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    order = np.argsort(ids)
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
    return Points(ids[order], vectors[order])


def build_index(
    vectors: DataFrame, shard_size: int = 8192, leaf_size: int = 128
) -> VectorIndex:
    """Index every valid row, without sampling, in shards of about ``shard_size`` vectors."""
    num_shards = compute_num_groups(vectors.count(), shard_size)

    def build_shard_tree(table: pa.Table) -> pa.Table:
        points = _to_unique_points(table)
        order, vantages, radii = build_tree(points.units, leaf_size)
        arrays = points.ids[order], points.vectors[order], vantages, radii
        tree_table = table.select(["shard", "dimension"]).slice(0, 1)
        for name, array in zip(("ids", "vectors", "vantages", "radii"), arrays):
            tree_table = tree_table.append_column(
                name, pa.array([array.tobytes()], pa.binary())
            )
        return tree_table

    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", hash_bucket(num_shards, "vec_id")
    )
    trees = sharded.groupBy("shard", "dimension").applyInArrow(
        build_shard_tree, _TREE_SCHEMA
    )
    return VectorIndex(materialize(trees), num_shards)


def _tree(tree_table: pa.Table) -> VantagePointTree:
    def read_array(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(tree_table[name][0].as_py(), dtype)

    ids = read_array("ids", np.int64)
    points = Points(ids, read_array("vectors", np.float64).reshape(len(ids), -1))
    return VantagePointTree(
        points, read_array("vantages", np.int64), read_array("radii", np.float64)
    )


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 2.0,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the cosine similarity of the original vectors in double precision. Ties are broken
    by the smaller ``vec_id``, and a query never matches the row with its own id. The search is
    exact when ``relaxation`` is 1. A larger value prunes more of each tree, and the i-th neighbour
    returned is then at most ``relaxation`` times as far away as the true one.

    A query with fewer than ``k`` candidates returns all of them, so an empty index gives no rows.
    Both the queries and the index are deduplicated by id. Rows with a null id or an invalid vector
    are skipped, and other columns are ignored.
    """
    if k < 1 or relaxation < EXACT_RELAXATION:
        raise ValueError("k and relaxation must be at least 1")
    valid_queries = save(_filter_valid_vectors(queries))
    num_blocks = compute_num_groups(valid_queries.count, block_size)

    def search_shard(tree_table: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(tree_table) or not len(query_block):
            empty_ids = np.empty(0, np.int64)
            return pa.table(
                {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
            )
        points = _to_unique_points(query_block)
        top_k = KnnSearch(_tree(tree_table), points, k, relaxation)
        is_found = np.isfinite(top_k.scores)
        query_ids = points.ids[np.nonzero(is_found)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": top_k.ids[is_found],
                "score": top_k.scores[is_found],
            }
        )

    group_keys = ("shard", "block", "dimension")
    trees = index.trees.withColumn("block", _explode_range(num_blocks))
    blocked_queries = valid_queries.rows.withColumn(
        "block", hash_bucket(num_blocks, "vec_id")
    )
    replicated_queries = blocked_queries.withColumn(
        "shard", _explode_range(index.shards)
    )
    candidates = (
        trees.groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
        .applyInArrow(search_shard, _NEIGHBOUR_SCHEMA)
    )
    nearest = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return nearest.select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int, relaxation: float
) -> float:
    """Return recall@k at ``relaxation`` against exact search, or 1 if there are no neighbours."""
    approximate = search_index(index, queries, k, relaxation).select(
        "query_id", "vec_id", "rank"
    )
    exact = search_index(index, queries, k, EXACT_RELAXATION).select(
        "query_id", "vec_id"
    )
    joined = exact.join(approximate, ["query_id", "vec_id"], "left")
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0
