"""Queries on hand-labelled excerpts: ingestion, keyword rule evaluation and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.operators import metrics, sampling, uploads
from scopesift.operators.labeling import with_rule_label
from scopesift.operators.relational import get_parallelism
from scopesift.plans.intake import load_uploads
from scopesift.queries import inputs
from scopesift.queries.inputs import KEY, TRAIN
from scopesift.scratch import new_scratch_path
from scopesift.settings import Lexicon
from scopesift.sources.labeled_csv import read_dataset, write_dataset
from scopesift.sources.tables import read_table


def _read_train_split(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labeled_excerpts").filter(F.col("split") == TRAIN)


def validate_label_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the format and required columns of each uploaded CSV, and count its rows per class."""
    parsed = uploads.parse_uploads(read_table(spark, folder, "label_uploads"))
    return uploads.class_counts(parsed, "upload_id")


def load_labeled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the records of all valid uploads into one typed table, regardless of header differences."""
    files = read_table(spark, folder, "label_uploads")
    return load_uploads(files, "upload_id", new_scratch_path(spark, "uploads"))


def evaluate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved classifier's confusion matrix and macro metrics, using each upload as a validation set."""
    parsed = uploads.parse_uploads(read_table(spark, folder, "label_uploads"))
    # Repartition before scoring to avoid skew, since one upload may hold most of the records.
    df = uploads.labeled_rows(parsed, "upload_id").repartition(
        get_parallelism(spark), "upload_id", "record_no"
    )
    predictions = inputs.load_saved_classifier(spark, folder).score(
        df.filter(sampling.has_valid_label())
    )
    return metrics.with_macro_metrics(metrics.confusion(predictions, ["upload_id"]))


def export_dataset_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training split as CSV and read it back."""
    path = new_scratch_path(spark, "export")
    write_dataset(_read_train_split(spark, folder), path)
    return read_dataset(spark, path)


def rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each excerpt's keyword flags with the resulting rule label and reason."""
    labeled = with_rule_label(
        inputs.excerpts(spark, folder), label="rule_label", show_flags=True
    )
    return labeled.select(KEY, *Lexicon().by_flag(), "rule_label", "reason")


def rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the keyword rule against the manual labels, as the baseline that models must beat."""
    excerpts = inputs.excerpts(spark, folder).filter(sampling.has_valid_label())
    predictions = with_rule_label(excerpts, label="prediction")
    return metrics.with_macro_metrics(metrics.confusion(predictions, ["split"]))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class distribution and balanced class weights for each split."""
    return sampling.compute_class_weights(
        read_table(spark, folder, "labeled_excerpts"), "split"
    )


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the training set into a class-balanced sample of the same size."""
    sampled = sampling.balanced_sample(
        inputs.load_labeled_excerpts(spark, folder, TRAIN), KEY
    )
    return sampled.select("label", "draw_no", KEY)


def random_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Undersample the training set's majority class to the size of the minority class."""
    undersampled = sampling.undersample(
        inputs.load_labeled_excerpts(spark, folder, TRAIN), KEY
    )
    return undersampled.select("label", "draw_no", KEY)


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the training split deterministically and number the rows consecutively."""
    return sampling.shuffle(
        _read_train_split(spark, folder).select(KEY, "label"), [KEY]
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training rows to stratified folds, both in ID order and shuffled."""
    train = inputs.load_labeled_excerpts(spark, folder, TRAIN).select(KEY, "label")
    return sampling.with_shuffled_folds(sampling.with_ordered_folds(train, KEY), KEY)
