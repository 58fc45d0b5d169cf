"""Shared classifier utilities: labeled sampling, the holdout split and calibration targets."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.llm.texts import doc_id, select_id_and_text


def held_out(modulus: int, remainder: int) -> Column:
    """Return a predicate for rows held out from training, based on the CRC-32 of doc_id cast to a string."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus
    ).eqNullSafe(remainder)


def sample_labeled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most ``max_rows`` documents, sampled by a hash of the id.

    ``labels`` has doc_id and label. Labels other than 0 and 1 are ignored, as are documents with conflicting
    labels. The row limit makes the ids safe to broadcast, so no text is shuffled.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def platt_targets(labels: np.ndarray) -> np.ndarray:
    """Return smoothed targets for Platt scaling, which keep the fit finite even if the classes are separable."""
    n_positive = labels.sum()
    return np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
