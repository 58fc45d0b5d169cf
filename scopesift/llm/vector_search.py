"""Approximate maximum inner product search (MIPS) on sharded, robust-pruned graphs.

Rows are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors cannot cause skew.
The index is a table that can be persisted. Every query block searches every shard, and Spark merges the top results.

Input tables have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null, or if
its vector is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Only vectors of the same dimension are compared. Empty input gives empty output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopesift.llm.arrays import (
    sizes_to_offsets,
    list_sizes,
    make_list_array,
    mix64,
    parent_indices,
    local_indices,
)
from scopesift.llm.graph import Graph, iter_batches, build_graph, augment_for_mips
from scopesift.operators.relational import get_parallelism
from scopesift.scratch import materialize

_INDEX_SCHEMA = (
    "n_components int, shard int, node bigint, vec_ids array<bigint>, embedding array<double>, "
    "neighbors array<int>, is_entry boolean"
)
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_N_PROBES = 64


@dataclass(frozen=True)
class GraphSettings:
    """Graph index settings. The beam starts at ``search_width`` and widens until it reaches ``recall`` on a shard."""

    shard_rows: int = 8192
    degree: int = 32
    build_width: int = 48
    alpha: float = 1.2
    block_rows: int = 8192
    search_width: int = 64
    recall: float = 0.95
    seed: int = 42


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    df = df.groupBy("vec_id").agg(
        F.min("embedding").cast("array<double>").alias("embedding")
    )
    return df.withColumn("n_components", F.size("embedding"))


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[Column, int]:
    """Return the partition id column and the partition count, targeting at most about ``rows_per_partition`` each."""
    n_partitions = max(math.ceil(vectors.count() / rows_per_partition), 1)
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)), n_partitions


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return make_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build the graph index, with one row per node, and materialize it in the shared directory.

    Identical vectors within a shard are merged into one node that lists all their ids.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        matrix = _to_matrix(shard["embedding"]) + 0.0
        _, first_rows, inverse = np.unique(
            matrix.view(f"V{matrix.strides[0]}").ravel(), True, True
        )
        # Number the nodes in order of their smallest vec_id.
        row_to_node = np.argsort(np.argsort(first_rows))[inverse]
        distinct = matrix[np.sort(first_rows)]
        graph = build_graph(
            augment_for_mips(distinct),
            settings.degree,
            settings.build_width,
            settings.alpha,
            settings.seed,
        )
        ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        nodes = np.arange(len(distinct))
        return pa.table(
            {
                "n_components": shard["n_components"][: len(nodes)],
                "shard": shard["shard"][: len(nodes)],
                "node": nodes,
                "vec_ids": make_list_array(
                    ids, sizes_to_offsets(np.bincount(row_to_node))
                ),
                "embedding": _to_list_array(distinct),
                "neighbors": _to_list_array(graph.edges.astype(np.int32)),
                "is_entry": np.isin(nodes, graph.entries),
            }
        )

    shard_id, n_shards = _assign_partitions(vectors, settings.shard_rows)
    # Shards are small but slow to build, so their partitions must not be coalesced by size.
    sharded = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", shard_id.cast("int"))
        .repartitionById(n_shards, "shard")
    )
    index = sharded.groupBy("n_components", "shard").applyInArrow(
        build_shard, _INDEX_SCHEMA
    )
    return materialize(index, "graph-index")


def _tune_beam_width(
    graph: Graph, sample_queries: np.ndarray, k: int, settings: GraphSettings
) -> int:
    """Return the first beam width at which the sample queries reach the target recall against a brute-force scan."""
    products = sample_queries @ graph.points.T
    k = min(k, len(graph.points))
    kth_score = np.partition(products, -k, axis=1)[:, -k, None]
    width = max(settings.search_width, 2 * k)
    while width < len(graph.points):
        candidates = graph.search(sample_queries, width)[0]
        n_correct = (
            (np.take_along_axis(products, candidates, axis=1) >= kth_score)
            & (candidates >= 0)
        ).sum(axis=1)
        if np.minimum(n_correct, k).mean() >= settings.recall * k:
            break
        width = width * 3 // 2
    return width


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: GraphSettings
) -> list[np.ndarray]:
    shard = shard.sort_by("node")
    vectors = _to_matrix(shard["embedding"])
    id_lists = shard["vec_ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    n_ids = list_sizes(id_lists)
    entry_points = np.flatnonzero(shard["is_entry"].to_numpy())
    graph = Graph(
        augment_for_mips(vectors),
        _to_matrix(shard["neighbors"]).astype(np.int64),
        entry_points,
    )

    block = block.take(np.argsort(mix64(block["vec_id"].to_numpy().view(np.uint64))))
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"])
    mips_queries = np.pad(
        queries / np.abs(queries).max(axis=1, keepdims=True), [(0, 0), (0, 1)]
    ).astype(np.float32)
    width = _tune_beam_width(graph, mips_queries[:_N_PROBES], k + 1, settings)

    # Rerank the beam in double precision. Its top k + 1 nodes contain the top k rows other than the query itself.
    top_hits = []
    for rows in iter_batches(np.arange(len(queries))):
        for row, candidates in zip(rows, graph.search(mips_queries[rows], width)[0]):
            candidates = np.sort(candidates[candidates >= 0])
            scores = np.cumsum(vectors[candidates] * queries[row], axis=1)[:, -1]
            top = np.argsort(-scores, kind="stable")[: k + 1]
            top_hits.append((np.full(len(top), row), candidates[top], scores[top]))
    rows, nodes, scores = map(np.concatenate, zip(*top_hits))

    n_copies = np.minimum(n_ids[nodes], k + 1)
    hit = parent_indices(n_copies)
    rows = rows[hit]
    hit_ids = ids[sizes_to_offsets(n_ids)[nodes[hit]] + local_indices(n_copies)]
    scores = scores[hit]
    order = np.lexsort((hit_ids, -scores, rows))
    order = order[hit_ids[order] != query_ids[rows[order]]]
    order = order[local_indices(np.bincount(rows[order])) < k]
    return [query_ids[rows[order]], hit_ids[order], scores[order]]


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top ``k`` rows, excluding its own id.

    The score is the exact inner product in double precision, and ties are broken by the smaller vec_id.
    """

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty_hits = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        hits = (
            _search_shard(shard, block, k, settings)
            if len(shard) and len(block)
            else empty_hits
        )
        return pa.table(hits, names=["query_id", "vec_id", "score"])

    def explode_range(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    block_id, n_blocks = _assign_partitions(queries, settings.block_rows)
    blocks = (
        _filter_valid_vectors(queries)
        .withColumn("block", block_id.cast("int"))
        .withColumn("shard", explode_range(n_shards))
    )
    keys = ["n_components", "shard", "block"]
    n_tasks = 4 * min(n_shards * n_blocks, get_parallelism(index.sparkSession))
    shards = (
        index.withColumn("block", explode_range(n_blocks))
        .repartition(n_tasks, *keys)
        .groupBy(*keys)
    )
    hits = shards.cogroup(
        blocks.repartition(n_tasks, *keys).groupBy(*keys)
    ).applyInArrow(search_cogroup, _HITS_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
