"""Platt scaling: convert margins to probabilities with a sigmoid fitted to held-out rows (Platt 1999)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.functions.scores import sigmoid
from scopesift.operators.relational import join_lookup
from scopesift.scratch import checkpoint

# Scores are binned by their distance from the group's median, with a relative bin width of 1 / _RESOLUTION.
# Each bin is represented by its mean, so the error in the fit is only the square of that: about 1e-9.
_RESOLUTION = 1 << 14
_MAX_NEWTON_STEPS = 200


def _fit_histograms(histograms: pa.Array) -> pa.Array:
    """Return the (slope, offset) that minimizes each histogram's cross-entropy against its smoothed labels.

    Newton's method is vectorized across all histograms: every array has one entry per bin.
    """
    sizes = pc.list_value_length(histograms).to_numpy()
    starts = np.cumsum(sizes) - sizes
    scores, labels, counts = (
        field.to_numpy() for field in histograms.flatten().flatten()
    )

    def group_agg(values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, starts), sizes)

    def loss(log_odds: np.ndarray) -> np.ndarray:
        return group_agg(weights * (np.logaddexp(0, log_odds) - targets * log_odds))

    positives = group_agg(counts * labels)
    negatives = group_agg(counts * (1 - labels))
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    weights = counts / group_agg(counts)
    has_variance = group_agg(scores, np.minimum) < group_agg(scores, np.maximum)
    scale = np.where(has_variance, group_agg(np.abs(scores), np.maximum), np.inf)
    scores = scores / scale
    slope = np.zeros(len(scores))
    offset = np.log(group_agg(weights * targets) / group_agg(weights * (1 - targets)))
    for _ in range(_MAX_NEWTON_STEPS):
        log_odds = slope * scores + offset
        probs = np.exp(-np.logaddexp(0, -log_odds))
        gradient = weights * (probs - targets)
        hessian = weights * (probs * (1 - probs) + 1e-14)
        # Centering the scores on this mean decouples slope and offset, so they are solved for separately.
        weighted_mean = group_agg(hessian * scores) / group_agg(hessian)
        slope_hessian = np.where(
            has_variance, group_agg(hessian * (scores - weighted_mean) ** 2), 1.0
        )
        slope_step = group_agg(gradient * (scores - weighted_mean)) / slope_hessian
        offset_step = (
            group_agg(gradient) / group_agg(hessian) - weighted_mean * slope_step
        )
        log_odds_step = slope_step * scores + offset_step
        step_size = np.ones(len(scores))
        max_loss = loss(log_odds) + 1e-14
        while (
            loss_increased := loss(log_odds - step_size * log_odds_step) > max_loss
        ).any():
            step_size[loss_increased] /= 2
        slope = slope - step_size * slope_step
        offset = offset - step_size * offset_step
        if np.abs(log_odds_step).max(initial=0) < 1e-7:
            break
    return pa.StructArray.from_arrays(
        [(slope / scale)[starts], offset[starts]], ["slope", "offset"]
    )


def fit_sigmoids(held_out: DataFrame, group_col: str) -> DataFrame:
    """Return (group_col, center, slope, offset), fitted to rows with a finite ``score`` and a ``label`` of 0 or 1.

    Each group, however large, is first aggregated into a histogram whose size depends only on how many
    orders of magnitude its scores span. Only that histogram is collected into a single row.
    """
    held_out = checkpoint(held_out.groupBy(group_col, "label", "score").count())
    # Checkpoint the approximate median, because it may change when a task is retried.
    centers = checkpoint(
        held_out.groupBy(group_col).agg(
            F.percentile_approx("score", 0.5, 100).alias("center")
        )
    )
    fit_udf = F.arrow_udf(_fit_histograms, "slope double, offset double")
    return (
        join_lookup(held_out, centers, [group_col], spread=["score"])
        .withColumn("half_distance", F.expr("score / 2 - center / 2"))
        .withColumn(
            "magnitude", F.expr(f"floor(ln(abs(half_distance)) * {_RESOLUTION})")
        )
        .withColumn(
            "pool",
            F.expr(f"nvl(signum(half_distance) * exp(magnitude / {_RESOLUTION}), 0)"),
        )
        .groupBy(group_col, "center", "label", "pool")
        .agg(
            F.sum("count").alias("count"),
            F.expr(
                "nvl(pool * (sum(count * try_divide(half_distance, pool)) / sum(count)), 0) as mean"
            ),
        )
        .groupBy(group_col, "center")
        .agg(F.collect_list(F.struct("mean", "label", "count")).alias("histogram"))
        .withColumn("fit", fit_udf("histogram"))
        .selectExpr(group_col, "center", "fit.slope / 2 as slope", "fit.offset")
    )


def apply_sigmoid(
    score: Column, center: Column | float, slope: Column | float, offset: Column | float
) -> Column:
    """Apply the fitted sigmoid to ``score``. Halving before subtracting avoids overflow for extreme scores."""
    return sigmoid((score / 2 - center / 2) * slope * 2 + offset)


def calibrate(
    held_out: DataFrame, df: DataFrame, group_col: str, key: str
) -> DataFrame:
    """Add a calibrated ``probability``, keeping only groups with held-out rows. ``key`` identifies each row."""
    probability = apply_sigmoid(*map(F.col, ("score", "center", "slope", "offset")))
    joined = join_lookup(
        df, checkpoint(fit_sigmoids(held_out, group_col)), [group_col], spread=[key]
    )
    return joined.select(*df.columns, probability.alias("probability"))
