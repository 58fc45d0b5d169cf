"""Tests for the linear classifiers and their tuning, checked against exact NumPy solutions."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.operators import blocks, linear
from scopesift.operators.classifiers import TextClassifier
from scopesift.operators.linear import FitSpec, fit_linear
from scopesift.operators.relational import create_local_table
from scopesift.operators.terms import Vectorizer
from scopesift.settings import TokenizerSettings
from tests import plain
from tests.support import load, to_tuples

# Maximum relative gap between a fitted model's objective and the optimum.
OBJECTIVE_TOLERANCE = {"logistic_regression": 1e-4, "svm": 1e-2}


def assert_near_minimum(model, coefficients, vectors, labels, c):
    min_objective = plain.objective(
        model, plain.solve_linear_model(model, vectors, labels, c), vectors, labels, c
    )
    actual_objective = plain.objective(model, coefficients, vectors, labels, c)
    assert (
        min_objective * (1 - 1e-3)
        <= actual_objective
        <= min_objective * (1 + OBJECTIVE_TOLERANCE[model])
    )


def make_classification_datasets():
    rng = np.random.default_rng(2)
    noisy_vectors = rng.random((600, 10)) * (rng.random((600, 10)) < 0.4)
    return {
        "noisy": (
            noisy_vectors,
            (noisy_vectors[:, 0] + 0.3 * rng.normal(size=600) > 0.4).astype(int),
        ),
        "two texts repeated": (np.eye(2)[np.arange(900) // 600], np.arange(900) // 600),
        "one positive": (noisy_vectors, (np.arange(600) == 0).astype(int)),
        "no signal": (np.zeros((30, 2)), np.arange(30) % 2),
    }


def make_training_df(spark, vectors, labels):
    rows = [
        (
            key,
            int(label),
            {"indices": np.flatnonzero(vector), "values": vector[vector != 0]},
        )
        for key, (vector, label) in enumerate(zip(vectors, labels))
    ]
    schema = "key bigint, label int, features struct<indices: array<int>, values: array<double>>"
    return create_local_table(spark, rows, schema)


@pytest.mark.parametrize("name", make_classification_datasets())
def test_models_trained_in_shared_passes_each_converge(spark, name):
    vectors, labels = make_classification_datasets()[name]
    specs = [
        FitSpec(model, c) for model in OBJECTIVE_TOLERANCE for c in (0.01, 1.0, 10.0)
    ]
    for spec, coefficients in fit_linear(
        make_training_df(spark, vectors, labels), "key", vectors.shape[1], specs
    ).items():
        assert_near_minimum(spec.model, coefficients, vectors, labels, spec.c)


@pytest.mark.parametrize("width", [10, 3000, 200_000])
def test_solver_converges_across_feature_dimensions(spark, width):
    vectors, labels = make_classification_datasets()["noisy"]
    reindexed_features = F.col("features").withField(
        "indices", F.expr(f"transform(features.indices, i -> i * {width // 10})")
    )
    train_df = make_training_df(spark, vectors, labels).withColumns(
        {"part": F.expr("key div 500"), "features": reindexed_features}
    )
    for spec, coefficients in fit_linear(
        train_df,
        "key",
        width,
        [FitSpec(model, 0.5, "part", 1) for model in OBJECTIVE_TOLERANCE],
    ).items():
        assert np.count_nonzero(coefficients) == 11
        assert_near_minimum(
            spec.model, coefficients[:: width // 10], vectors[:500], labels[:500], 0.5
        )


def test_gradient_is_near_zero_with_thousands_of_active_features(spark):
    rng = np.random.default_rng(4)
    vectors = rng.random((800, 2500)) * (rng.random((800, 2500)) < 0.01)
    labels = (vectors @ rng.normal(size=2500) > 0.5).astype(int)
    spec = FitSpec("logistic_regression")
    *weights, intercept = fit_linear(
        make_training_df(spark, vectors, labels), "key", 2500, [spec]
    )[spec]
    residuals = (1 / (1 + np.exp(-(vectors @ weights + intercept))) - labels) * (
        400 / np.bincount(labels)
    )[labels]
    assert (
        np.abs([*(weights + residuals @ vectors), residuals.sum() / 100]).max() < 0.01
    )


@pytest.mark.parametrize(
    ("model", "most_passes"), [("logistic_regression", 25), ("svm", 150)]
)
def test_converges_in_few_passes_with_correlated_features(
    spark, monkeypatch, model, most_passes
):
    rng = np.random.default_rng(5)
    passes = []
    original_total = blocks.Blocks.total
    latent_features = rng.random((4000, 20)) * (rng.random((4000, 20)) < 0.3)
    vectors = latent_features.repeat(5, axis=1) * (
        rng.random((4000, 100)) > np.geomspace(1e-3, 0.3, 100)
    )
    labels = (vectors @ rng.normal(size=100) + 3 * rng.normal(size=4000) > 0).astype(
        int
    )
    monkeypatch.setattr(
        blocks.Blocks,
        "total",
        lambda self, func: passes.append(func) or original_total(self, func),
    )
    # A large c weights the loss as if there were c times as many rows.
    spec = FitSpec(model, 100.0)
    coefficients = fit_linear(
        make_training_df(spark, vectors, labels), "key", 100, [spec]
    )[spec]
    assert len(passes) <= most_passes
    assert_near_minimum(model, coefficients, vectors, labels, spec.c)


def test_single_fit_computes_same_loss_sums_without_densifying(spark):
    rng = np.random.default_rng(6)
    vectors = rng.random((400, 600)) * (rng.random((400, 600)) < 0.02)
    coefficients = rng.normal(size=(601, 1))
    vectors[[0, 7, -1]] = 0
    batches = (
        make_training_df(spark, vectors, np.arange(400) % 2)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )

    def compute_sums(n_fits):
        specs = [FitSpec("svm")] * n_fits
        costs = np.ones((2, n_fits))
        return linear._compute_loss_sums(
            specs,
            costs,
            coefficients.repeat(n_fits, axis=1),
            np.full(n_fits, 0.03),
            batches,
        )[:, 0]

    tracemalloc.start()
    single_fit_sums, (_, peak_bytes) = compute_sums(1), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert single_fit_sums == pytest.approx(compute_sums(8), abs=1e-9)
    assert peak_bytes < vectors.nbytes / 4


def test_raises_when_class_has_no_training_rows(spark):
    with pytest.raises(InputError, match="no training rows with label 1"):
        fit_linear(
            make_training_df(spark, np.eye(2), [0, 0]), "key", 2, [FitSpec("svm")]
        )


def test_tree_aggregation_sums_partial_results(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_ROWS_PER_TASK", 10)
    monkeypatch.setattr(blocks, "_FAN_IN", 3)
    with blocks.Blocks(spark.range(120), 120, F.xxhash64("id")) as cached_blocks:
        total = cached_blocks.total(
            lambda batches: np.array(
                [sum(b["id"].to_numpy().sum() for b in batches), 1]
            )
        )
    assert total.tolist() == [sum(range(120)), 12]


def compute_cv_f1_scores(model, c, train, folds):
    scores = []
    for fold in range(5):
        train_mask = folds != fold
        *weights, intercept = plain.solve_linear_model(
            model, train.vectors[train_mask], train.labels[train_mask], c
        )
        scores.append(
            plain.macro_f1(
                train.labels[~train_mask],
                train.vectors[~train_mask] @ weights + intercept > 0,
            )
        )
    return scores


def make_instrumented_excerpts(spark):
    """Return 40 synthetic excerpts and an accumulator that counts evaluations of their text UDF."""
    read_count = spark.sparkContext.accumulator(0)

    def generate_text(key):
        read_count.add(1)
        return f"{('boiler fuel', 'supplier freight')[key % 2]} at site{key % 7}"

    df = spark.range(0, 40, 1, 2).selectExpr("id as excerpt_id", "int(id % 2) as label")
    return df.withColumn("text_excerpt", F.udf(generate_text)("excerpt_id")), read_count


def test_classifier_fit_reads_each_text_once(spark):
    excerpts_df, read_count = make_instrumented_excerpts(spark)
    model = TextClassifier.fit(excerpts_df, "excerpt_id", TokenizerSettings())
    assert read_count.value == 40
    assert all(
        row.prediction == row.label for row in model.score(excerpts_df).collect()
    )


@pytest.mark.parametrize(
    "rules",
    [
        TokenizerSettings(),
        TokenizerSettings((), min_token_chars=1, max_words=3, vocabulary_size=5),
    ],
)
def test_fit_transform_matches_fit_then_transform(spark, rules):
    texts = [
        None,
        "",
        "?!",
        "the and",
        "fuel",
        "Fuel, fuel\u00a0and a CO2-tax",
        "café fuel\nfuel tax",
    ]
    texts_df = create_local_table(
        spark, enumerate(texts), "key bigint, text_excerpt string"
    )
    vectorizer, features_df = Vectorizer.fit_transform(texts_df, rules, "key")
    assert vectorizer == Vectorizer.fit(texts_df, rules)
    assert sorted(features_df.collect()) == sorted(
        vectorizer.transform(texts_df).drop("text_excerpt").collect()
    )
