"""Score texts for toxicity after deobfuscating their words.

*Cues* are words and word prefixes that occur almost exclusively in toxic documents. A text is scored by its most
toxic passage: the score is a calibrated function of the maximum cue density over a sliding window of words, so
abuse at the end of a long text counts as much as a short abusive text. Scoring requires no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.llm.arrays import (
    Words,
    buffers,
    hash_ranges,
    hash_windows,
    mix64,
    parent_indices,
)
from scopesift.llm.deobfuscation import Channel, Restorer, fit_restorer
from scopesift.llm.supervision import sample_labeled_documents, sigmoid, platt_targets
from scopesift.llm.texts import BatchIterator, doc_id, map_slices, map_text_column
from scopesift.scratch import materialize

_STEM_BYTES = (4, 5, 6, 7, 8, 1 << 31)
_SHINGLE_WORDS = 5
_N_FOLDS = 5
# Weights are quantized to integers up to this value, so that sums don't depend on a text's position in its batch.
_FULL_WEIGHT = 1000


@dataclass(frozen=True)
class ToxicitySettings:
    """Toxicity model settings. ``max_training_rows`` limits the labeled sample and ``max_cues`` the model size.

    ``cue_prior`` is the prior probability that a feature is a cue. ``cue_lift`` is the factor by which a cue is
    assumed to multiply the baseline odds that a document is toxic.
    """

    max_training_rows: int = 30_000
    max_cues: int = 100_000
    cue_prior: float = 0.001
    cue_lift: float = 70.0
    window_words: int = 256
    smoothing_words: int = 128
    threshold: float = 0.5
    channel: Channel = Channel()


@dataclass(frozen=True)
class Features:
    """Dictionary-encoded words of deobfuscated texts, with hashes of each distinct word and its stems."""

    words: Words
    kinds: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, deobfuscated: pa.Array) -> "Features":
        words = Words.of(deobfuscated)
        # Keep the trailing space to distinguish a short word from a stem with the same letters.
        encoded = words.spaced().dictionary_encode()
        data, offsets = buffers(encoded.dictionary)
        stems = [
            hash_ranges(data, offsets[:-1], np.minimum(np.diff(offsets), size))
            for size in _STEM_BYTES
        ]
        return cls(
            words, encoded.indices.to_numpy(), np.column_stack(stems).view(np.int64)
        )

    def peak_density(
        self, cues: np.ndarray, weights: np.ndarray, settings: ToxicitySettings
    ) -> np.ndarray:
        """Return each text's maximum weight per word over a sliding window. A word takes its highest cue weight."""
        counts = self.words.counts
        peaks = np.zeros(len(self.words.counts), np.int64)
        if len(cues):
            cue_indices = np.minimum(np.searchsorted(cues, self.stems), len(cues) - 1)
            word_weights = (
                weights[cue_indices] * (cues[cue_indices] == self.stems)
            ).max(axis=1)[self.kinds]
            hits = np.flatnonzero(word_weights)
            rows = np.searchsorted(self.words.bounds, hits, "right") - 1
            weight_cumsum = np.append(0, np.cumsum(word_weights[hits], dtype=np.int64))
            ends = np.searchsorted(
                hits,
                np.minimum(hits + settings.window_words, self.words.bounds[rows + 1]),
            )
            np.maximum.at(peaks, rows, weight_cumsum[ends] - weight_cumsum[:-1])
        return (
            peaks
            / _FULL_WEIGHT
            / (np.minimum(counts, settings.window_words) + settings.smoothing_words)
        )


@dataclass(frozen=True)
class ToxicityModel:
    restorer: Restorer
    cues: Broadcast
    intercept: float
    slope: float
    settings: ToxicitySettings

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like any text without cues."""

        def score_batch(texts: pa.Array) -> pa.Array:
            density = Features.of(self.restorer.restore(texts)).peak_density(
                *self.cues.value, self.settings
            )
            return pa.array(sigmoid(self.intercept + self.slope * np.sqrt(density)))

        return map_text_column(text, score_batch, "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score, predicted) for every row. Identical texts get identical scores."""
        scored = docs.select(doc_id(), self.probability().alias("score"))
        return scored.withColumn(
            "predicted", (F.col("score") >= self.settings.threshold).cast("int")
        )


def _prepare_training_data(sample: DataFrame, restorer: Restorer) -> DataFrame:
    """Return (label, fold, text) with deobfuscated texts, deduplicated by label and MinHash.

    Without deduplication, every rare word in a toxic text with many near-duplicates would be mistaken for a cue.
    """

    def deobfuscate_and_hash(slices: BatchIterator) -> Iterator[Sequence]:
        for batch in slices:
            deobfuscated = restorer.restore(batch["text"])
            words = Words.of(deobfuscated)
            minhashes = [
                mix64(hash_windows(hashes, min(len(hashes), _SHINGLE_WORDS))).min(
                    initial=(1 << 64) - 1
                )
                for hashes in np.split(words.hashes(), words.bounds[1:-1])
            ]
            yield batch["label"], np.array(minhashes, np.uint64).view(
                np.int64
            ), deobfuscated

    deobfuscated = map_slices(
        sample, deobfuscate_and_hash, "label int, sketch bigint, text string"
    )
    deduplicated = deobfuscated.groupBy("label", "sketch").agg(
        F.min("text").alias("text")
    )
    return deduplicated.select(
        "label", F.pmod("sketch", F.lit(_N_FOLDS)).alias("fold"), "text"
    )


def _count_features(training: DataFrame) -> DataFrame:
    """Return (feature, counts) with per-fold document frequencies, first for clean texts and then for toxic ones.

    A stem shared by several distinct words in a text is stronger evidence, so the text is weighted by the square
    root of the number of those words.
    """
    count_cols = [f"n{bucket}" for bucket in range(2 * _N_FOLDS)]

    def count_partition(slices: BatchIterator) -> Iterator[Sequence]:
        for batch in slices:
            features = Features.of(batch["text"])
            unique_stems, stem_ids = np.unique(features.stems, return_inverse=True)
            word_doc_pairs = np.unique_counts(
                features.kinds.astype(np.int64) * len(batch)
                + parent_indices(features.words.counts)
            )
            word_id, row = np.divmod(word_doc_pairs.values, len(batch))
            stem_ids = stem_ids.reshape(features.stems.shape)[word_id]
            stem_doc_pairs = np.unique_counts(
                (stem_ids * len(batch) + row[:, None])[
                    np.diff(stem_ids, prepend=-1) != 0
                ]
            )
            stem_id, row = np.divmod(stem_doc_pairs.values, len(batch))
            counts = np.zeros((len(count_cols), len(unique_stems)))
            buckets = batch["label"].to_numpy() * _N_FOLDS + batch["fold"].to_numpy()
            np.add.at(counts, (buckets[row], stem_id), np.sqrt(stem_doc_pairs.counts))
            yield unique_stems, *counts

    partial_counts = map_slices(
        training,
        count_partition,
        ", ".join(["feature bigint", *(f"{name} double" for name in count_cols)]),
    )
    return partial_counts.groupBy("feature").agg(
        F.array(*map(F.sum, count_cols)).alias("counts")
    )


def _fit_cue_weights(
    training: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cues and their weights, the quantized posterior probabilities of being a cue.

    The weights have one row per held-out fold, followed by a row fitted on all folds.
    """
    class_sizes = dict(
        training.groupBy("label").agg(F.sum(F.sqrt(F.octet_length("text")))).collect()
    )
    odds = (class_sizes.get(1, 0) + 1) / (class_sizes.get(0, 0) + 1)
    clean_log_ratio = math.log((1 + odds) / (1 + settings.cue_lift * odds))
    toxic_log_ratio = math.log(settings.cue_lift) + clean_log_ratio

    n_clean, n_toxic = (
        sum(F.col("counts")[offset + fold] for fold in range(_N_FOLDS))
        for offset in (0, _N_FOLDS)
    )
    evidence = n_clean * clean_log_ratio + n_toxic * toxic_log_ratio
    candidates = _count_features(training).filter((n_toxic > 1) & (evidence > 0))
    candidates = (
        candidates.orderBy(evidence.desc(), "feature")
        .limit(settings.max_cues)
        .toArrow()
        .sort_by("feature")
    )

    counts = (
        candidates["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2, _N_FOLDS)
    )
    fold_evidence = np.pad(
        counts[:, 0] * clean_log_ratio + counts[:, 1] * toxic_log_ratio,
        [(0, 0), (0, 1)],
    ).T
    weights = sigmoid(
        math.log(settings.cue_prior) + fold_evidence.sum(axis=0) - fold_evidence
    )
    return candidates["feature"].to_numpy(), np.rint(_FULL_WEIGHT * weights).astype(
        np.int16
    )


def _fit_sigmoid(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to Platt's targets with Newton's method and return (intercept, slope)."""
    if labels.all() or not labels.any():
        return math.inf if labels.any() else -math.inf, 0.0
    design = np.column_stack([np.ones(len(values)), values])
    targets = platt_targets(labels)
    weights = np.zeros(2)
    for _ in range(100):
        fitted = sigmoid(design @ weights)
        hessian = design.T @ (
            design * (fitted * (1 - fitted))[:, None]
        ) + 1e-9 * np.eye(2)
        weights -= 0.5 * np.linalg.solve(hessian, design.T @ (fitted - targets))
    return float(weights[0]), float(weights[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the character model on all texts, and the cues on a sample of ``labels`` (doc_id, label).

    Calibration uses out-of-fold scores. A model trained without toxic texts, or with no labels at all, always
    scores 0; one trained only on toxic texts always scores 1.
    """
    restorer = fit_restorer(docs, settings.channel)
    sample = sample_labeled_documents(docs, labels, settings.max_training_rows)
    training = materialize(_prepare_training_data(sample, restorer), "restored-sample")
    cues, weights = _fit_cue_weights(training, settings)

    def score_out_of_fold(slices: BatchIterator) -> Iterator[Sequence]:
        for batch in slices:
            for fold in range(_N_FOLDS):
                if len(fold_rows := batch.filter(batch["fold"].to_numpy() == fold)):
                    yield fold_rows["label"], Features.of(
                        fold_rows["text"]
                    ).peak_density(cues, weights[fold], settings)

    scores = map_slices(
        training, score_out_of_fold, "label int, density double"
    ).toArrow()
    scores = scores.sort_by([("density", "ascending"), ("label", "ascending")])
    intercept, slope = _fit_sigmoid(
        np.sqrt(scores["density"].to_numpy()), scores["label"].to_numpy()
    )
    broadcast_cues = docs.sparkSession.sparkContext.broadcast((cues, weights[-1]))
    return ToxicityModel(restorer, broadcast_cues, intercept, slope, settings)
