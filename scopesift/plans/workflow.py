"""Resumable pipeline for collection, labelling and training.

Each stage reads the previous stage's output and finishes by writing a completion marker under
``<output_dir>/stages``. A rerun skips a stage if its marker matches the same upstream version, settings,
extractor, encoder and validation rows. An interrupted stage writes no marker, so its partial output is
never treated as complete. Use a new output folder or a new ``run`` number for new crawl inputs.
"""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions.pdf import PageExtractor, extractor_name, simple_pages
from scopesift.operators.embedding import Encoder
from scopesift.plans.collect import CrawlInputs, collect
from scopesift.plans.label import build_dataset
from scopesift.plans.train import METRICS, train_and_evaluate, used_columns
from scopesift.settings import (
    CrawlSettings,
    DatasetSettings,
    LabelingSettings,
    TrainingSettings,
)
from scopesift.sources.labeled_csv import read_dataset
from scopesift.sources.outputs import VersionedOutput
from scopesift.sources.stores import text_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkflowSettings:
    crawl: CrawlSettings = CrawlSettings()
    labels: LabelingSettings = LabelingSettings()
    dataset: DatasetSettings = DatasetSettings()
    training: TrainingSettings = TrainingSettings()
    run: int = 1


class _StageRunner:
    """Runs stages in order, skipping completed ones and accumulating their results in ``facts``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.facts = {}
        self._lineage = hashlib.sha256()

    def run(self, name: str, settings: object, stage_fn: Callable[[], dict]) -> None:
        marker = VersionedOutput(self.spark, f"{self.folder}/{name}")
        self._lineage.update(repr(settings).encode())
        lineage_hash = self._lineage.hexdigest()
        if marker.live() and marker.read_json("stage")["lineage"] == lineage_hash:
            log.info("Stage %s is already finished", name)
        else:
            marker.write_json("stage", {"lineage": lineage_hash, "facts": stage_fn()})
        self.facts |= marker.read_json("stage")["facts"]
        self._lineage.update(marker.current().rpartition("/")[2].encode())


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())


def crawl_to_classifier(
    crawl_inputs: CrawlInputs,
    validation: DataFrame,
    output_dir: str,
    settings: WorkflowSettings = WorkflowSettings(),
    encoder: Encoder | None = None,
    extractor: PageExtractor = simple_pages,
) -> dict:
    """Run the pending stages and return all stage counts and the best model's validation metrics.

    If there are too few texts or a class is missing, training is skipped and the metrics are None.
    """
    spark = validation.sparkSession

    def run_collection() -> dict:
        collection = collect(
            crawl_inputs, output_dir, settings.crawl, extractor, settings.run
        )
        return {
            "n_links": collection.n_links,
            "n_texts": collection.texts.read().count(),
        }

    def run_labeling() -> dict:
        texts = text_store(spark, f"{output_dir}/texts").read()
        dataset = build_dataset(
            texts, output_dir, settings.dataset, settings.labels, skip_if_one_sided=True
        )
        n_rows = len(dataset.class_sizes) * dataset.rows_per_label
        return {"n_positive": dataset.class_sizes[1], "files_used_for_training": n_rows}

    def run_training() -> dict:
        dataset = read_dataset(spark, f"{output_dir}/dataset")
        result = train_and_evaluate(
            dataset, validation, output_dir, settings.training, encoder
        )
        return {"best_model": result.best_model} | {
            name: result.summary[name] for name in METRICS
        }

    runner = _StageRunner(spark, f"{output_dir}/stages")
    runner.run(
        "collect",
        (settings.crawl, settings.run, extractor_name(extractor)),
        run_collection,
    )
    runner.run("label", (settings.labels, settings.dataset), run_labeling)
    if not runner.facts["files_used_for_training"]:
        return runner.facts | dict.fromkeys(("best_model", *METRICS))
    input_fingerprints = (
        _compute_checksum(used_columns(validation)),
        encoder and encoder.fingerprint,
    )
    runner.run("train", (settings.training, *input_fingerprints), run_training)
    return runner.facts
