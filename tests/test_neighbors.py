"""Tests for nearest-neighbor search and the SMOTE oversampling built on it."""

import numpy as np
import pytest
from scopesift.functions.distances import nearest_points
from scopesift.operators.relational import create_local_table
from scopesift.queries import features
from tests import plain
from tests.support import assert_same_rows, find_shuffles, to_tuples

COLUMNS = ("id", "neighbor_rank", "label", "neighbor_id", "distance")


def points(spark, labels, vectors):
    rows = zip(range(len(labels)), labels.tolist(), vectors.tolist())
    return create_local_table(spark, rows, "id bigint, label int, vector array<double>")


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a function that builds a DataFrame and lists its shuffle schemas, including those in checkpointed plans."""
    dataframe_cls, schemas = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_shuffles(df):
        schemas.extend(node.schema().catalogString() for node in find_shuffles(df))
        return df

    def get_shuffle_schemas(build_df):
        schemas.clear()
        record_shuffles(build_df())
        return list(schemas)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_shuffles(df))
    )
    return get_shuffle_schemas


def check_approximate_neighbors(approximate, exact, vectors):
    """Validate approximate neighbors and return, per label, the fraction within 10% of the exact distance."""
    approximate, exact = sorted(approximate), sorted(exact)
    assert [row[:3] for row in approximate] == [row[:3] for row in exact]
    labels = {row[0]: row[2] for row in exact}
    for key, _, label, neighbor_id, distance in approximate:
        assert neighbor_id != key and labels[neighbor_id] == label
        assert distance == pytest.approx(
            np.linalg.norm(vectors[key] - vectors[neighbor_id])
        )
    assert all(
        (a[4], a[3]) < (b[4], b[3]) for a, b in zip(approximate[::2], approximate[1::2])
    )
    within_tolerance = np.array(
        [(a[2], a[4] <= 1.1 * b[4]) for a, b in zip(approximate, exact)]
    )
    return [
        within_tolerance[within_tolerance[:, 0] == label, 1].mean() for label in (0, 1)
    ]


def test_exact_and_approximate_class_neighbors_match_reference(spark, tables):
    train = plain.load_valid_vectors(tables, "train")
    exact = plain.neighbors(train.ids, train.labels, train.vectors)
    assert_same_rows(features.class_neighbors(spark, tables), exact)
    approximate = to_tuples(features.approx_class_neighbors(spark, tables))
    assert (
        min(
            check_approximate_neighbors(
                approximate, exact, dict(zip(train.ids, train.vectors))
            )
        )
        >= 0.9
    )


def make_vector_datasets():
    rng = np.random.default_rng(0)
    with_duplicates = rng.normal(size=(900, 8))
    with_duplicates[::3] = with_duplicates[0]
    with_outliers = rng.normal(size=(400, 4)) + 1e6
    with_outliers[:3] = [[3e38] * 4, [-3e38] * 4, [0.0] * 4]
    return {
        "a grid full of ties": rng.integers(0, 5, size=(900, 4)).astype(float),
        "a third of the rows copies": with_duplicates,
        "far from the origin, with outliers": with_outliers,
        "all equally far apart": np.eye(150),
    }


@pytest.mark.parametrize("seed", range(6))
def test_nearest_points_preserves_neighbors_and_ties_despite_rounding(seed):
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(2300, 12))
    vectors = [
        np.round(noise) / 10 + 0.1,
        noise * 0.5 ** np.arange(12),
        noise * 10.0 ** rng.integers(-12, 12, size=(2300, 1)),
        noise * 1e-5 + 1000 * rng.integers(0, 3, size=(2300, 1)),
        noise + 100 * rng.normal(size=(4, 12))[np.arange(2300) % 4],
        np.round(noise[:, :1], 2),
    ][seed]
    ids = rng.permutation(2300)
    expected = plain.neighbors(ids, np.zeros(2300, int), vectors)
    for radius in (np.full(2300, np.inf), np.array([row[4] for row in expected[1::2]])):
        _, neighbor_ids, distances = nearest_points(
            vectors, ids, vectors, ids, 2, radius
        )
        assert list(zip(neighbor_ids, distances)) == [row[3:] for row in expected]


def to_sparse_vector_df(spark, vectors):
    rows = [
        (n, 0, True, {"indices": np.flatnonzero(v), "values": v[v != 0]})
        for n, v in enumerate(vectors)
    ]
    schema = "id bigint, label int, wanted boolean, vector struct<indices: array<int>, values: array<double>>"
    return create_local_table(spark, rows, schema)


@pytest.mark.parametrize(
    ("query", "factor", "share"),
    [
        (features.smote_oversample, 1.0, 1.0),
        (features.approx_smote_oversample, 1.1, 0.9),
    ],
)
def test_smote_interpolates_between_row_and_one_of_two_nearest_neighbors(
    spark, tables, query, factor, share
):
    train = plain.compute_tfidf(tables, "train")
    class_counts = np.bincount(train.labels)
    minority_label = class_counts.argmin()
    minority_mask = train.labels == minority_label
    vectors = dict(zip(train.ids[minority_mask], train.vectors[minority_mask]))
    exact_neighbors = plain.neighbors(
        train.ids[minority_mask],
        train.labels[minority_mask],
        train.vectors[minority_mask],
    )
    radius_by_id = {
        key: distance for key, rank, _, _, distance in exact_neighbors if rank == 2
    }

    rows = query(spark, tables).collect()
    within_radius = []
    assert sorted(row.synthetic_no for row in rows) == list(
        range(1, np.ptp(class_counts) + 1)
    )
    for row in rows:
        base = vectors[row.base_id]
        neighbor = vectors[row.neighbor_id]
        assert (
            row.label == minority_label
            and row.base_id != row.neighbor_id
            and 0 <= row.gap < 1
        )
        within_radius.append(
            np.linalg.norm(base - neighbor) <= factor * radius_by_id[row.base_id] + 1e-6
        )
        interpolated = base + row.gap * (neighbor - base)
        assert row.term_indexes == np.flatnonzero(interpolated).tolist()
        assert row.weights == pytest.approx(interpolated[row.term_indexes])
    assert np.mean(within_radius) >= share


def make_labeled_sparse_df(spark, n_negatives, n_positives, n_partitions=2):
    return spark.range(0, n_negatives + n_positives, 1, n_partitions).selectExpr(
        "id as key",
        f"int(id >= {n_negatives}) as label",
        "named_struct('indices', array(int(id % 3)), 'values', array(sqrt(id + 1))) as features",
    )
