"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vector tables have the columns ``vec_id`` and ``embedding``. A row is skipped if its id is null, or if its vector is
null, all zeros, or contains a null or non-finite component. Vectors are only compared with others of the same
dimension, and ids are deduplicated among vectors of that dimension.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.vantage_tree import VantagePointTree
from gaugecast.relational import (
    derive_columns,
    project,
    repartition_for_compute,
    top_n_per_key,
)
from gaugecast.sources.scratch import materialize

RELAXATION = 1.1


def build_index(
    vectors: DataFrame, values_per_shard: int = 1 << 20, leaf_size: int = 128
) -> DataFrame:
    """Index all valid vectors. The result has one row per tree and can be saved like any other table.

    Shards hold about ``values_per_shard`` components. Rows are hash-partitioned by id, so duplicate vectors do not
    cause skew.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = VantagePointTree.build(*_to_embedding_matrix(shard), leaf_size)
        return (
            shard.select(["width", "shard"])
            .slice(0, 1)
            .append_column("tree", pa.array([tree.to_bytes()]))
        )

    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = ceil(
        (valid_vectors.agg(F.sum("width")).first()[0] or 1) / values_per_shard
    )
    shards = repartition_for_compute(
        derive_columns(valid_vectors, shard=f"int(pmod(xxhash64(vec_id), {n_shards}))"),
        ["width", "shard"],
    )
    return materialize(
        shards.groupBy("width", "shard").applyInArrow(
            build_tree, "width int, shard int, tree binary"
        )
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = RELAXATION,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, excluding itself: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product in double precision, and ties go to the smaller id. A ``relaxation`` of 1 gives exact
    results; larger values prune more. Each tree is searched with blocks of about ``block_rows`` queries, so a task
    holds one tree and one block regardless of table size. Returns no rows if either input is empty.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")

    def search_block(trees: pa.Table, block: pa.Table) -> pa.Table:
        if not (trees.num_rows and block.num_rows):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        nearest = VantagePointTree.from_bytes(trees["tree"][0].as_py()).search(
            *_to_embedding_matrix(block), k, relaxation
        )
        hit_indices = np.nonzero(np.isfinite(nearest.scores))
        query_ids = nearest.query_ids[hit_indices[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": nearest.ids[hit_indices],
                "score": nearest.scores[hit_indices],
            }
        )

    queries = _filter_valid_vectors(queries)
    group_keys = ["width", "shard", "block"]
    n_blocks = max(ceil(queries.count() / block_rows), 1)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    trees = derive_columns(index, block=f"explode(sequence(0, {n_blocks - 1}))")
    blocks = derive_columns(
        queries,
        block=f"int(pmod(hash(vec_id), {n_blocks}))",
        shard=f"explode(sequence(0, {last_shard}))",
    )
    cogrouped = (
        repartition_for_compute(trees, group_keys)
        .groupBy(group_keys)
        .cogroup(repartition_for_compute(blocks, group_keys).groupBy(group_keys))
    )
    candidates = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    return top_n_per_key(
        candidates, ["query_id"], "score DESC, vec_id", k, "rank"
    ).select("query_id", "rank", "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if ``exact`` is empty. Use it to tune ``relaxation``."""
    hits = exact.join(
        project(retrieved, "query_id", "vec_id", hit="1"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    invalid_expr = "x IS NULL OR isnan(x) OR abs(x) = double('inf')"
    valid_vectors = project(vectors, "embedding", vec_id="bigint(vec_id)").filter(
        f"vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND NOT exists(embedding, x -> {invalid_expr})"
    )
    return derive_columns(
        valid_vectors, width="size(embedding)", content="xxhash64(embedding)"
    )


def _to_embedding_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("content")
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return ids, components.reshape(table.num_rows, -1)[first_indices].astype(np.float64)
