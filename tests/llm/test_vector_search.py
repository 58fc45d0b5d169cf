"""Tests for graph-based approximate nearest neighbor search against a brute-force scan."""

from collections import defaultdict

import numpy as np
import pytest

from scopesift.llm import queries
from scopesift.llm.graph import Graph, build_graph, augment_for_mips
from scopesift.llm.vector_search import GraphSettings, build_index, search_index
from scopesift.operators.relational import create_local_table
from tests.support import load


def embeddings(spark, rows):
    return create_local_table(spark, rows, "vec_id bigint, embedding array<float>")


def recall(rows, vectors: dict, query_ids, k):
    """Validate result ordering and scores, then return the mean recall@k."""
    hits_by_query = defaultdict(list)
    for row in sorted(rows):
        hits_by_query[row.query_id].append(row)
    assert set(hits_by_query) == set(query_ids)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    n_correct = 0
    for query_id, hits in hits_by_query.items():
        scores = np.cumsum(matrix * np.array(vectors[query_id], float), axis=1)[:, -1]
        ranked, exact = ids[np.lexsort((ids, -scores))], dict(zip(ids, scores))
        assert [hit.rank for hit in hits] == list(range(1, k + 1))
        assert [(-hit.score, hit.vec_id) for hit in hits] == sorted(
            {(-exact[h.vec_id], h.vec_id) for h in hits}
        )
        assert query_id not in [hit.vec_id for hit in hits]
        n_correct += len(
            set(ranked[ranked != query_id][:k]) & {hit.vec_id for hit in hits}
        )
    return n_correct / k / len(hits_by_query)


def make_vector_datasets():
    rng = np.random.default_rng(0)
    noise, with_duplicates = rng.normal(size=(2, 3000, 32))
    with_duplicates[::3] = with_duplicates[0]
    return {
        "no structure": noise,
        "a third of the rows copies": with_duplicates,
        "lengths that differ a thousandfold": noise
        * 10 ** rng.uniform(-3, 0, (3000, 1)),
        "tight clusters": rng.normal(size=(60, 32))[np.arange(3000) % 60] + noise / 100,
        "a grid full of ties": rng.integers(1, 4, (3000, 6)),
    }


@pytest.mark.parametrize("name", make_vector_datasets())
def test_recall_across_multiple_shards_and_blocks(spark, name):
    vectors = dict(enumerate(make_vector_datasets()[name].astype(np.float32).tolist()))
    df = embeddings(spark, vectors.items())
    settings = GraphSettings(shard_rows=1200, block_rows=80)
    results = search_index(
        build_index(df, settings), df.filter("vec_id % 20 = 0"), 20, settings
    ).collect()
    assert recall(results, vectors, range(0, 3000, 20), 20) >= 0.9


def test_query_meets_recall_target_on_sample(spark, sample):
    vectors = {
        row.vec_id: row.embedding for row in load(sample, "embeddings") if row.embedding
    }
    result_df = queries.nearest_neighbors(spark, sample)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result_df.collect(),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 20 == 0],
            20,
        )
        >= 0.9
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (9, [2.0, 5.0]),
        (8, [2.0, 5.0]),
        (7, [2.0, -1.0]),
        (6, [-3e38, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    edge_cases = [
        (None, [9.0, 9.0]),
        (30, [1.0, 1.0, 1.0]),
        (31, [1.0, 2.0, 3.0]),
        (32, [1.0]),
    ]
    df = embeddings(spark, [*valid, *enumerate(invalid, 10), *edge_cases]).selectExpr(
        "*", "'x' shard", "'x' block"
    )
    results = search_index(
        build_index(df), df.filter("vec_id not in (6, 7, 8, 9, 31)"), 20
    ).collect()
    largest = float(np.float32(3e38))
    assert sorted(results) == [
        (0, 1, 7, 2.0),
        (0, 2, 8, 2.0),
        (0, 3, 9, 2.0),
        (0, 4, 6, -largest),
        (30, 1, 31, 6.0),
    ]


def test_empty_input_returns_no_results(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0])])
    assert search_index(build_index(empty_df), single_row_df, 20).collect() == []
    assert search_index(build_index(single_row_df), empty_df, 20).collect() == []


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, {1, 3}), (3.0, {1, 2, 3})])
def test_pruning_drops_edge_occluded_by_closer_neighbor(alpha, kept):
    angles = np.array([0.0, 0.1, 0.2, -0.3])
    graph = Graph(
        np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32),
        np.zeros((4, 3), int),
        [0],
    )
    graph.prune(np.array([0]), np.array([[1, 2, 3, -1]]), alpha)
    assert set(graph.edges[0]) - {0} == kept


def test_wide_beam_finds_all_nodes_and_narrow_beam_limits_expansion():
    points = augment_for_mips(
        make_vector_datasets()["lengths that differ a thousandfold"][:600]
    )
    graph = build_graph(points, degree=4, width=8, alpha=1.2, seed=0)
    assert sorted(graph.search(points[:1], 600)[0][0]) == list(range(600))
    assert graph.search(points[:1], 8)[1].size < 60
