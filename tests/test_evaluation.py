"""Tests for calibration, run summaries and extreme losses. The other metrics are checked against reference SQL."""

import json
from collections import defaultdict

import numpy as np
import pytest

from scopesift.operators.calibration import calibrate
from scopesift.operators.relational import create_local_table
from scopesift.queries import evaluation, evaluation_sql
from tests.support import assert_same_rows, at, run_sql, query_records, write_tables


def sigmoid(values):
    return np.exp(-np.logaddexp(0, -values))


def root(increasing_fn, low, high):
    for _ in range(60):
        midpoint = (low + high) / 2
        low, high = (low, midpoint) if increasing_fn(midpoint) > 0 else (midpoint, high)
    return midpoint


def fit_reference_sigmoid(scores, labels):
    """Fit Platt scaling by solving for a zero gradient: bisect on the slope and, for each slope, on the intercept."""
    scores, labels = np.array(scores), np.array(labels)
    center = np.median(scores)
    scores = scores - center
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / (np.sum(labels == 0) + 2)
    )

    def solve_intercept(slope):
        return root(lambda b: np.sum(sigmoid(slope * scores + b) - targets), -1e7, 1e7)

    def compute_slope_gradient(slope):
        return (sigmoid(slope * scores + solve_intercept(slope)) - targets) @ scores

    slope = root(compute_slope_gradient, -1e4, 1e4) if np.ptp(scores) else 0.0
    intercept = solve_intercept(slope)
    return lambda score: float(sigmoid(slope * (score - center) + intercept))


def test_calibration_minimizes_cross_entropy_per_run(spark, tables):
    predictions = query_records(
        tables,
        "SELECT DISTINCT * FROM prediction_log WHERE model = 'svm' AND isfinite(score)",
    )
    held_out = defaultdict(list)
    for row in predictions:
        if row.stage == "cv" and row.label in (0, 1):
            held_out[row.run_id].append((row.score, row.label))
    calibrators = {
        run_id: fit_reference_sigmoid(*zip(*rows)) for run_id, rows in held_out.items()
    }
    final_rows = [
        row for row in predictions if row.stage == "final" and row.run_id in calibrators
    ]
    expected = [
        (row.log_id, row.run_id, row.score, calibrators[row.run_id](row.score))
        for row in final_rows
    ]
    assert_same_rows(
        evaluation.calibrate_svm_scores(spark, tables), expected, tolerance=1e-8
    )


def test_calibration_handles_large_shifted_separable_and_extreme_groups(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 30_000)
    scores = rng.normal(size=30_000) + labels
    groups = {
        "huge": (scores, labels),
        "shifted": (1000 + scores[:200] / 1000, labels[:200]),
        "separable": (labels[:200] + scores[:200] / 100, labels[:200]),
        "outlier": (np.append(scores[:200], 1e6), labels[:201]),
    }
    rows = [
        (name, int(y), float(x)) for name, pair in groups.items() for x, y in zip(*pair)
    ]
    rows += [("extreme", 0, -1.7e308), ("extreme", 1, 1.7e308)] * 2
    scores_df = create_local_table(spark, rows, "name string, label int, score double")
    calibrators = {name: fit_reference_sigmoid(*pair) for name, pair in groups.items()}
    calibrators["extreme"] = lambda score: 0.75 if score > 0 else 0.25
    actual = calibrate(scores_df, scores_df, "name", key="score").collect()
    assert len(actual) == len(rows)
    assert [row.probability for row in actual] == pytest.approx(
        [calibrators[r.name](r.score) for r in actual], abs=1e-7
    )


def test_run_summaries_match_reference_sql_and_serialize_to_json(spark, tables):
    summaries_df = evaluation.run_summaries(spark, tables)
    assert_same_rows(
        summaries_df.drop("summary"), run_sql(tables, evaluation_sql.RUN_SUMMARY_FIELDS)
    )
    for row in summaries_df.collect():
        summary = json.loads(row.summary)
        assert list(summary) == summaries_df.columns[1:-1]
        count, exchanges, *metrics = summary.values()
        assert (count, exchanges) == row[1:3]
        assert (
            metrics
            == [round(metric, 3) for metric in metrics]
            == pytest.approx(row[3:7], abs=5.0001e-4)
        )


def test_mean_loss_does_not_overflow_for_extreme_scores(spark, tmp_path):
    log_rows = [
        (n, 1, "network", "epoch_train", None, None, 1, 1, 0, 1, 1.5e308, at(0))
        for n in range(3)
    ]
    losses_df = evaluation.epoch_losses(
        spark, write_tables(tmp_path, prediction_log=log_rows)
    )
    assert_same_rows(losses_df, [(1, 1, 3, 0, 1.5e308, None)])
