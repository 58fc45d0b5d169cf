"""Losses, probabilities and classification metrics as column expressions.

All metrics are derived from the confusion matrix columns tn, fp, fn and tp, so a group of any size
is reduced to four counts before the shuffle. 0/0 is treated as 0, and averages cover only the
classes present in a group's labels or predictions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CLASS_METRICS = ("precision", "recall", "f1")


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def cross_entropy(log_odds: Column, label: Column) -> Column:
    """Compute the log loss (base e) of one prediction. The result is finite for any finite log-odds."""
    neg_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN gives false, as Spark orders it above infinity; null gives null."""
    return F.abs(value) < float("inf")


def confusion_count_aggs(prediction_col: str = "prediction") -> list[Column]:
    """Return aggregations that count each confusion matrix cell from ``label`` and ``prediction_col``."""
    return [
        F.expr(f"count_if(label = {label} and {prediction_col} = {predicted})").alias(
            cell
        )
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_total() -> Column:
    return F.expr("tn + fp + fn + tp")


def class_support(label: int) -> Column:
    return F.expr("tp + fn" if label else "tn + fp")


def is_class_present(label: int) -> Column:
    return F.expr(f"{'tp' if label else 'tn'} + fp + fn > 0")


def class_metric(metric: str, label: int) -> Column:
    """Compute precision, recall or F1 for one class."""
    tp_col, fp_col, fn_col = ("tp", "fp", "fn") if label else ("tn", "fn", "fp")
    errors_expr = {"precision": fp_col, "recall": fn_col, "f1": "(fp + fn) / 2"}[metric]
    return F.expr(f"if({tp_col} = 0, 0, {tp_col} / ({tp_col} + {errors_expr}))")


def accuracy() -> Column:
    return F.expr("if(tn + tp = 0, 0, (tn + tp) / (tn + fp + fn + tp))")


def macro_average(metric: str) -> Column:
    """Compute the unweighted mean over classes. Macro F1 is not the harmonic mean of macro precision and recall."""
    n_classes = F.when(is_class_present(0) & is_class_present(1), 2).otherwise(1)
    return (class_metric(metric, 0) + class_metric(metric, 1)) / n_classes


def weighted_average(metric: str) -> Column:
    """Compute the support-weighted mean over classes."""
    negative, positive = (
        class_metric(metric, label) * class_support(label) for label in (0, 1)
    )
    return (negative + positive) / confusion_total()


def macro_metrics() -> dict[str, Column]:
    """Return columns for accuracy and macro-averaged precision, recall and F1."""
    return {"accuracy": accuracy()} | {
        metric: macro_average(metric) for metric in CLASS_METRICS
    }
