"""Retrain the classifier with uploaded labels and release it only if it outperforms the current model.

The job writes these outputs under its output folder: ``labeled`` (the uploads, with rejected files quarantined),
``set_aside`` (rows with invalid labels), ``model`` (the released classifier), ``scores`` and ``report``.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.operators import metrics, sampling
from scopesift.operators.classifiers import TextClassifier
from scopesift.plans.intake import load_uploads
from scopesift.plans.train import KEY
from scopesift.scratch import checkpoint
from scopesift.settings import MODEL_TIE_TOLERANCE
from scopesift.sources.models import save_model
from scopesift.sources.outputs import VersionedOutput

log = logging.getLogger(__name__)

SAVED, RETRAINED = "saved", "retrained"


@dataclass(frozen=True)
class Release:
    """Retraining result: the JSON report and both models' scores on the validation set."""

    report: dict
    scores: DataFrame


def _load_labeled_rows(
    excerpts: DataFrame, uploads: DataFrame, output_dir: str
) -> DataFrame:
    """Union the train and validation excerpts with the uploaded records, quarantining rows with invalid labels."""
    existing = excerpts.filter("split in ('train', 'validation')")
    existing = existing.selectExpr(
        f"concat('excerpt ', {KEY}) as origin", KEY, "split", "label", "text_excerpt"
    )
    uploaded = load_uploads(uploads, "upload_id", output_dir).selectExpr(
        "concat('upload ', upload_id, ' record ', record_no) as origin",
        "'train' as split",
        "label",
        "text_excerpt",
    )
    df = existing.unionByName(uploaded, allowMissingColumns=True)
    is_valid = sampling.has_valid_label().eqNullSafe(True)
    VersionedOutput(df.sparkSession, f"{output_dir}/set_aside").write_table(
        df.filter(~is_valid)
    )
    return df.filter(is_valid)


def _score_validation(
    validation: DataFrame, models: dict[str, TextClassifier]
) -> DataFrame:
    """Score the validation set in one pass, adding ``<name>_probability`` and ``<name>`` (prediction) per model."""
    df = validation.select(KEY, "label", "text_excerpt")
    for name, model in models.items():
        score_exprs = f"probability as {name}_probability", f"prediction as {name}"
        df = model.score(df).selectExpr(*df.columns, *score_exprs)
    return checkpoint(df.drop("text_excerpt"))


def retrain(
    excerpts: DataFrame,
    uploads: DataFrame,
    current_model: TextClassifier,
    output_dir: str,
) -> Release:
    """Fit a logistic regression on the training excerpts and uploads, using the current model's term rules.

    The new model is released only if its validation macro F1 is higher; ties keep the current model.
    """
    spark = excerpts.sparkSession
    labeled_df = _load_labeled_rows(excerpts, uploads, output_dir)
    train = labeled_df.filter("split = 'train'")
    validation = labeled_df.filter("split = 'validation'")
    class_sizes = sampling.class_sizes(train)
    sampling.require_both_labels(class_sizes, "training rows")
    if validation.isEmpty():
        raise InputError("There are no validation rows with label 0 or 1")

    models = {
        SAVED: current_model,
        RETRAINED: TextClassifier.fit(train, "origin", current_model.vectorizer.rules),
    }
    scored = _score_validation(validation, models)
    confusion = checkpoint(
        metrics.confusion(
            scored.unpivot("label", list(models), "model", "prediction"), ["model"]
        )
    )
    macro_f1 = dict(
        sorted(metrics.with_macro_metrics(confusion).select("model", "f1").collect())
    )
    released = (
        RETRAINED
        if macro_f1[RETRAINED] > macro_f1[SAVED] + MODEL_TIE_TOLERANCE
        else SAVED
    )
    log.info(
        "Releasing the %s model; the validation macro F1 values are %s",
        released,
        macro_f1,
    )

    n_train = sum(class_sizes.values())
    scores = scored.select(
        KEY,
        "label",
        F.lit(n_train).cast("bigint").alias("n_train"),
        *(f"{name}_probability" for name in models),
        F.lit(released).alias("released"),
        F.col(released).alias("prediction"),
    )
    classification = [
        row.asDict()
        for row in sorted(metrics.classification_report(confusion, ["model"]).collect())
    ]
    report = {
        "released": released,
        "n_train": n_train,
        "macro_f1": macro_f1,
        "classification": classification,
    }
    scores = VersionedOutput(spark, f"{output_dir}/scores").write_table(scores)
    save_model(spark, models[released], f"{output_dir}/model")
    VersionedOutput(spark, f"{output_dir}/report").write_json("report", report)
    return Release(report, scores)
