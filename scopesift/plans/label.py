"""Labelling jobs: build labelled records and a balanced training set from text files (filename, content)."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.operators import sampling
from scopesift.operators.labeling import (
    RECORD_COLUMNS,
    label_files,
    build_labeled_records,
)
from scopesift.scratch import checkpoint, materialize
from scopesift.settings import DatasetSettings, LabelingSettings
from scopesift.sources.labeled_csv import write_dataset
from scopesift.sources.outputs import VersionedOutput
from scopesift.sources.stores import open_label_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """The sampled rows and the number of records per label before sampling."""

    rows: DataFrame
    class_sizes: dict[int, int]
    rows_per_label: int


def label_corpus(
    files: DataFrame, output_dir: str, settings: LabelingSettings = LabelingSettings()
) -> DataFrame:
    """Write each report's labelled record to ``<output_dir>/records``. Unreadable files go to rejects."""
    labeled_files = label_files(files, settings).select(*RECORD_COLUMNS, "error")
    records, _ = VersionedOutput(
        files.sparkSession, f"{output_dir}/records"
    ).write_with_rejects(labeled_files)
    return records


def refresh_labels(
    changed_files: DataFrame,
    output_dir: str,
    settings: LabelingSettings = LabelingSettings(),
) -> DataFrame:
    """Label only new and changed files, and upsert their records into ``<output_dir>/labels``.

    Returns the full table with each record's ``previous_label`` and a ``change`` of 'new', 'flipped' or
    'same'. A file that is no longer readable keeps its existing record.
    """
    store = open_label_store(changed_files.sparkSession, f"{output_dir}/labels")
    existing_labels = store.read().selectExpr("filename", "label as previous_label")
    store.upsert(build_labeled_records(changed_files, settings))
    previous_label = F.col("previous_label")
    change = F.when(previous_label.isNull(), "new").when(
        previous_label != F.col("label"), "flipped"
    )
    return (
        store.read()
        .join(existing_labels, "filename", "left")
        .withColumn("change", change.otherwise("same"))
    )


def build_dataset(
    files: DataFrame,
    output_dir: str,
    settings: DatasetSettings = DatasetSettings(),
    labeling_settings: LabelingSettings = LabelingSettings(),
    skip_if_one_sided: bool = False,
) -> Dataset:
    """Overwrite ``<output_dir>/dataset`` with a class-balanced, shuffled CSV of rule-labelled excerpts.

    Unreadable files are listed in ``<output_dir>/skipped``. With too few files, the result is empty and
    nothing is written. A missing class raises an error, unless ``skip_if_one_sided`` is set, in which case
    it is handled like too few files. Texts are read once, and only candidates for the sample are shuffled.
    """
    labeled_files = materialize(
        label_files(files, labeling_settings).select(*RECORD_COLUMNS, "error"),
        "records",
    )
    counts = labeled_files.selectExpr(
        "count(*)", "count_if(label = 0)", "count_if(label = 1)"
    )
    n_files, *n_records = counts.first()
    class_counts = dict(enumerate(n_records))
    n_per_label = sampling.balanced_size(class_counts, settings.cap)
    if n_files < settings.min_files:
        log.error(
            "Found only %d text files; a dataset needs %d", n_files, settings.min_files
        )
        n_per_label = 0
    elif not n_per_label or (skip_if_one_sided and not all(n_records)):
        log.error(
            "No dataset can be drawn from records whose labels number %s", class_counts
        )
        n_per_label = 0

    sample = sampling.sample_per_class(
        labeled_files.drop("error"),
        "filename",
        class_counts,
        n_per_label,
        settings.seed,
    )
    shuffled = checkpoint(
        sampling.shuffle(checkpoint(sample), ["label", "draw_no"], settings.seed)
    )
    if n_per_label:
        unreadable = labeled_files.filter("error is not null").select(
            "filename", "error"
        )
        VersionedOutput(files.sparkSession, f"{output_dir}/skipped").write_table(
            unreadable
        )
        write_dataset(shuffled.orderBy("position"), f"{output_dir}/dataset")
        log.info(
            "Wrote %d rows of label 0 and %d of label 1 to %s/dataset",
            n_per_label,
            n_per_label,
            output_dir,
        )
    return Dataset(shuffled, class_counts, n_per_label)
