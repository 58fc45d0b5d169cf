"""Queries that evaluate past training runs from the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions.scores import is_finite
from scopesift.operators import metrics, run_logs
from scopesift.operators.calibration import calibrate
from scopesift.operators.sampling import has_valid_label
from scopesift.scratch import checkpoint, new_scratch_path
from scopesift.settings import SVM
from scopesift.sources.outputs import VersionedOutput
from scopesift.sources.tables import read_table

_RUN_AND_MODEL = ("run_id", "model")


def _read_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def _read_log_and_excerpts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return _read_prediction_log(spark, folder), read_table(
        spark, folder, "labeled_excerpts"
    )


def _compute_final_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return run_logs.compute_stage_confusion(
        _read_prediction_log(spark, folder), "final", *_RUN_AND_MODEL
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count validation predictions by true and predicted class for each run and model."""
    return metrics.confusion_matrix(
        _compute_final_confusion(spark, folder), _RUN_AND_MODEL
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and averages, by run and model."""
    return metrics.classification_report(
        _compute_final_confusion(spark, folder), _RUN_AND_MODEL
    )


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's best model by validation macro F1, along with the runner-up's F1."""
    best_models_df = metrics.best_models(
        _compute_final_confusion(spark, folder), ["run_id"]
    )
    return best_models_df.select(*_RUN_AND_MODEL, "f1", "n_models", "runner_up_f1")


def run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's final summary as a JSON line and return the summaries with their fields."""
    summaries_df = checkpoint(
        run_logs.summarize_runs(*_read_log_and_excerpts(spark, folder))
    )
    json_lines_df = summaries_df.select(
        F.format_string('{"run_id":%d,"summary":%s}', "run_id", "summary")
    )
    VersionedOutput(spark, new_scratch_path(spark, "summaries")).write_lines(
        json_lines_df
    )
    return summaries_df


def metrics_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model type's validation metrics across stock exchanges."""
    return run_logs.compute_metrics_by_exchange(*_read_log_and_excerpts(spark, folder))


def misclassified_excerpts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 false positives and top 100 false negatives by frequency for each model type."""
    misclassified_df = run_logs.find_top_misclassified(
        *_read_log_and_excerpts(spark, folder)
    )
    detail_columns = (
        "excerpt_id",
        "n_predictions",
        "n_wrong",
        "text_excerpt",
        "reason",
    )
    return misclassified_df.select("model", "label", "error_rank", *detail_columns)


def grid_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regularisation values in each run's grid search, flagging the one selected for refitting."""
    grid_results_df = run_logs.summarize_grid_search(
        _read_prediction_log(spark, folder)
    )
    return grid_results_df.select(*_RUN_AND_MODEL, "c", "n_folds", "mean_f1", "chosen")


def cross_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each logged cross-validation as mean macro F1 plus or minus two standard deviations."""
    metric_columns = ("n_folds", "n_rows", "mean_f1", "worst_f1", "low_f1", "high_f1")
    return run_logs.summarize_cross_validations(
        _read_prediction_log(spark, folder)
    ).select(*_RUN_AND_MODEL, *metric_columns)


def epoch_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the network's training and validation cross-entropy loss for each run and epoch."""
    return run_logs.compute_epoch_losses(_read_prediction_log(spark, folder))


def early_stopping_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's early stopping epoch and the best checkpoint to restore."""
    return run_logs.find_early_stopping_epochs(epoch_losses(spark, folder))


def calibrate_svm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each run's SVM validation margins to probabilities with a sigmoid fitted on held-out margins."""
    margins_df = _read_prediction_log(spark, folder).filter(
        (F.col("model") == SVM) & is_finite(F.col("score"))
    )
    held_out_df = margins_df.filter("stage = 'cv'").filter(has_valid_label())
    validation_df = run_logs.deduplicate_log(
        margins_df.filter("stage = 'final'"), "run_id", "score"
    )
    return calibrate(
        run_logs.deduplicate_log(held_out_df, "run_id", "label", "score"),
        validation_df,
        "run_id",
        "log_id",
    )
