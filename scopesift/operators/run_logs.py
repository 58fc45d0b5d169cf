"""Metrics and summaries of past training runs, computed from their prediction log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopesift.functions import scores
from scopesift.operators import metrics
from scopesift.operators.labeling import with_rule_label
from scopesift.operators.relational import broadcast_if_small
from scopesift.scratch import checkpoint
from scopesift.settings import (
    LOGISTIC_REGRESSION,
    NETWORK,
    MODEL_TIE_TOLERANCE,
    NetworkSettings,
)

# Scale losses by an exact power of two before averaging, so that summing very large values can't overflow.
_LOSS_SCALE = 2.0**-64


def is_scored(stage: str) -> Column:
    """Return whether a row belongs to ``stage`` and both its label and prediction are 0 or 1."""
    return (F.col("stage") == stage) & F.expr(
        "label in (0, 1) and prediction in (0, 1)"
    )


def deduplicate_log(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of ``log_id`` and ``columns``, deduplicating map-side before the shuffle."""
    return log_df.select("log_id", *columns).distinct()


def compute_stage_confusion(
    log_df: DataFrame, stage: str, *group_cols: str
) -> DataFrame:
    """Compute the confusion matrix counts of one stage for each group."""
    return metrics.confusion(
        deduplicate_log(
            log_df.filter(is_scored(stage)), *group_cols, "label", "prediction"
        ),
        group_cols,
    )


def summarize_grid_search(log_df: DataFrame) -> DataFrame:
    """Compute the mean held-out macro F1 for each ``c`` in a run's grid and select the value to refit with."""
    trials = log_df.filter(scores.is_finite(F.col("c")) & F.col("fold").isNotNull())
    confusion = compute_stage_confusion(trials, "grid", "run_id", "model", "c", "fold")
    mean_scores = metrics.fold_summary(confusion, ["run_id", "model", "c"])
    return metrics.with_chosen_c(mean_scores, ["run_id", "model"])


def summarize_cross_validations(log_df: DataFrame) -> DataFrame:
    """Summarise each logged cross-validation as mean macro F1, plus or minus two standard deviations."""
    confusion = compute_stage_confusion(
        log_df.filter("fold is not null"), "cv", "run_id", "model", "fold"
    )
    f1_bounds = {
        "low_f1": F.expr("mean_f1 - spread"),
        "high_f1": F.expr("mean_f1 + spread"),
    }
    return metrics.fold_summary(confusion, ["run_id", "model"]).withColumns(f1_bounds)


def compute_epoch_losses(log_df: DataFrame) -> DataFrame:
    """Compute the network's mean training and validation cross-entropy per run and epoch."""
    valid_rows = log_df.filter(
        (F.col("model") == NETWORK)
        & F.expr("stage in ('epoch_train', 'epoch_validation')")
        & F.expr("epoch is not null and label in (0, 1)")
        & scores.is_finite(F.col("score"))
    ).withColumn("trains", F.col("stage") == "epoch_train")
    is_train = F.col("trains")

    def mean_loss(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("loss") * _LOSS_SCALE)) / _LOSS_SCALE

    return (
        deduplicate_log(valid_rows, "run_id", "epoch", "trains", "label", "score")
        .withColumn("loss", scores.cross_entropy(F.col("score"), F.col("label")))
        .groupBy("run_id", "epoch")
        .agg(
            F.count_if(is_train).alias("n_train"),
            F.count_if(~is_train).alias("n_validation"),
            mean_loss(is_train).alias("train_loss"),
            mean_loss(~is_train).alias("validation_loss"),
        )
    )


def find_early_stopping_epochs(
    losses: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Find each run's stopping epoch and the best epoch to restore, given ``compute_epoch_losses`` output."""
    run_window = Window.partitionBy("run_id")
    epoch_window = run_window.orderBy("epoch")
    loss = F.col("validation_loss")
    epoch = F.col("epoch")
    is_improvement = F.col("improves")
    previous_min_loss = F.min(loss).over(
        epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    recently_improved = F.bool_or(is_improvement).over(
        epoch_window.rowsBetween(1 - settings.patience, 0)
    )
    return (
        losses.filter((epoch <= settings.max_epochs) & loss.isNotNull())
        .withColumn(
            "improves",
            F.coalesce(previous_min_loss - loss > MODEL_TIE_TOLERANCE, F.lit(True)),
        )
        .withColumn("stalled_at", F.when(~recently_improved, epoch))
        .withColumn("first_stall", F.min("stalled_at").over(run_window))
        .filter("first_stall is null or epoch <= first_stall")
        .groupBy("run_id")
        .agg(
            F.max(epoch).alias("stop_epoch"),
            F.max("first_stall").isNotNull().alias("stopped_early"),
            F.max(F.when(is_improvement, epoch)).alias("best_epoch"),
            F.max_by(loss, F.when(is_improvement, epoch)).alias("best_loss"),
        )
    )


def summary_json() -> Column:
    """Serialise a run's final summary as a JSON object, with metrics rounded to three decimals."""
    metric_cols = [
        F.bround(name, 3).alias(name) for name in ("accuracy", *scores.CLASS_METRICS)
    ]
    return F.to_json(
        F.struct("files_used_for_training", "exchanges_in_dataset", *metric_cols)
    )


def summarize_runs(log_df: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Return each run's training row count, training exchanges, best model's metrics and JSON summary.

    Cross-validation holds out every training row once, so a single model's ``cv`` rows make up the
    run's training set.
    """
    held_out = log_df.filter(
        (F.col("stage") == "cv") & (F.col("model") == LOGISTIC_REGRESSION)
    )
    training_stats = (
        deduplicate_log(held_out, "run_id", "excerpt_id")
        .groupBy("run_id", "excerpt_id")
        .count()
        .join(excerpts.select("excerpt_id", "exchange"), "excerpt_id", "left")
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("n_rows"), F.collect_set("exchange").alias("exchanges")
        )
    )
    best_models = metrics.best_models(
        compute_stage_confusion(log_df, "final", "run_id", "model"), ["run_id"]
    )
    return (
        best_models.join(training_stats, "run_id", "left")
        .selectExpr(
            "run_id",
            "nvl(n_rows, 0) as files_used_for_training",
            "nvl(sort_array(exchanges), array()) as exchanges_in_dataset",
            "accuracy",
            *scores.CLASS_METRICS,
        )
        .withColumn("summary", summary_json())
    )


def compute_metrics_by_exchange(log_df: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Compute each model's validation metrics per exchange and its overall macro F1, pooled across runs.

    Predictions are aggregated per excerpt before the join, so an excerpt used by every run doesn't cause skew.
    """
    confusion = (
        compute_stage_confusion(log_df, "final", "model", "excerpt_id")
        .join(excerpts.select("excerpt_id", "exchange"), "excerpt_id", "left")
        .groupBy("model", F.coalesce("exchange", F.lit("(none)")).alias("exchange"))
        .agg(*(F.sum(cell).alias(cell) for cell in scores.CONFUSION_CELLS))
    )
    model_window = Window.partitionBy("model")
    return (
        metrics.with_macro_metrics(
            confusion.withColumn("n_rows", scores.confusion_total())
        )
        .withColumns(
            {cell: F.sum(cell).over(model_window) for cell in scores.CONFUSION_CELLS}
        )
        .withColumn("overall_f1", scores.macro_average("f1"))
        .drop(*scores.CONFUSION_CELLS)
    )


def find_top_misclassified(
    log_df: DataFrame, excerpts: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` most often misclassified excerpts per model and label, with their rule labels."""
    rank_window = Window.partitionBy("model", "label").orderBy(
        F.desc("n_wrong"), "n_predictions", "excerpt_id"
    )
    # Filtering the rank by a literal lets each task shuffle only its own top rows per group.
    top_errors = checkpoint(
        deduplicate_log(
            log_df.filter(is_scored("final")),
            "model",
            "label",
            "prediction",
            "excerpt_id",
        )
        .groupBy("model", "label", "excerpt_id")
        .agg(
            F.count("*").alias("n_predictions"),
            F.expr("count_if(prediction != label) as n_wrong"),
        )
        .filter("n_wrong > 0")
        .withColumn("error_rank", F.row_number().over(rank_window))
        .filter(F.col("error_rank") <= top_n)
    )
    excerpt_ids = broadcast_if_small(top_errors.select("excerpt_id"))
    texts = excerpts.select("excerpt_id", "text_excerpt").join(
        excerpt_ids, "excerpt_id", "left_semi"
    )
    return with_rule_label(
        top_errors.join(texts, "excerpt_id", "left"), label="rule_label"
    )
