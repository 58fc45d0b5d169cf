"""Text quality classifier based on random-indexing word vectors.

Every word has a sparse random *index vector*. Its *context vector* is the sum of its neighbours' index vectors
over the whole corpus, so words used in similar contexts get similar vectors. Its *word shape vector* is the sum
of random vectors for its first character, last character and length, and provides a signal for rare words. These
vectors are pooled per document and scored by a small neural network.

Words are hashed to a fixed number of slots, which bounds the aggregation and broadcast size. No text is shuffled.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    make_list_array,
    mix64,
    parent_indices,
)
from scopesift.llm.quality_network import Network, TrainingParams, fit_network
from scopesift.llm.supervision import sample_labeled_documents
from scopesift.llm.texts import (
    aggregate_corpus_counts,
    doc_id,
    map_text_column,
    sanitize_text,
)

_N_NONZEROS = 4
# Lowercase letters and non-ASCII characters are class 0; the remaining classes are listed here.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 1
_N_LENGTHS = 8
_N_SHAPE_FEATURES = 2 * _N_CLASSES + _N_LENGTHS


@dataclass(frozen=True)
class QualitySettings:
    """Classifier settings. ``max_training_rows`` caps the labelled sample, since training on its pooled vectors runs in memory."""

    n_slots: int = 1 << 16
    width: int = 32
    max_training_rows: int = 20_000
    threshold: float = 0.7
    training: TrainingParams = TrainingParams()


def _index_entries(keys: np.ndarray, dim: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (positions, signs) for each non-zero entry of the keys' index vectors."""
    hashes = (
        mix64(keys.astype(np.uint64) + GOLDEN_GAMMA)
        .view(np.uint16)
        .reshape(-1, _N_NONZEROS)
        .T
    )
    return [((bits >> 1) % dim, (bits & 1).astype(np.int64) * 2 - 1) for bits in hashes]


def index_vectors(n_keys: int, dim: int) -> np.ndarray:
    vectors = np.zeros((n_keys, dim), np.float32)
    for positions, signs in _index_entries(np.arange(n_keys), dim):
        vectors[np.arange(n_keys), positions] += signs
    return vectors


def hash_words_to_slots(words: Words, n_slots: int) -> np.ndarray:
    return ((words.hashes() >> 32) * np.uint64(n_slots) >> 32).astype(np.int64)


def context_vectors(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> np.ndarray:
    """Compute each slot's context vector by summing the index vectors of its words' immediate neighbours."""

    def accumulate_contexts(sums: np.ndarray, texts: pa.Array) -> None:
        words = Words.of(texts)
        slots = hash_words_to_slots(words, settings.n_slots)
        slot_offsets = slots * settings.width
        is_same_doc = np.diff(parent_indices(words.counts)) == 0
        for positions, signs in _index_entries(slots, settings.width):
            np.add.at(
                sums.reshape(-1),
                slot_offsets[1:] + positions[:-1],
                signs[:-1] * is_same_doc,
            )
            np.add.at(
                sums.reshape(-1),
                slot_offsets[:-1] + positions[1:],
                signs[1:] * is_same_doc,
            )

    return aggregate_corpus_counts(
        docs, accumulate_contexts, (settings.n_slots, settings.width)
    )


def _sum_word_shape_vectors(words: Words, rows: np.ndarray, dim: int) -> np.ndarray:
    shape_features = (
        _CLASS_OF_BYTE[words.data[words.starts]],
        _CLASS_OF_BYTE[words.data[words.ends - 1]] + _N_CLASSES,
        np.minimum(words.lengths // 2, _N_LENGTHS - 1) + 2 * _N_CLASSES,
    )
    counts = sum(
        np.bincount(
            rows * _N_SHAPE_FEATURES + feature,
            minlength=len(words.counts) * _N_SHAPE_FEATURES,
        )
        for feature in shape_features
    )
    return counts.reshape(-1, _N_SHAPE_FEATURES) @ index_vectors(_N_SHAPE_FEATURES, dim)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text. Each row of ``vectors`` concatenates a slot's context and index vectors.

    The features are the mean context vector, the mean word shape vector, the norm of the mean index vector (large
    when lexical diversity is low), the rate of consecutive words in the same slot, and the log word count.
    """
    words = Words.of(texts)
    dim = vectors.shape[1] // 2
    slots = hash_words_to_slots(words, len(vectors)).astype(np.int32)
    rows = parent_indices(words.counts)
    sums = np.zeros((len(texts), 2 * dim))
    for row, (start, end) in enumerate(pairwise(words.bounds)):
        unique_slots, counts = np.unique(slots[start:end], return_counts=True)
        sums[row] = counts.astype(np.float32) @ vectors.take(unique_slots, axis=0)
    repeat_counts = np.bincount(
        rows[1:][(np.diff(slots) == 0) & (np.diff(rows) == 0)], minlength=len(texts)
    )
    totals = [
        sums[:, :dim],
        _sum_word_shape_vectors(words, rows, dim),
        np.linalg.norm(sums[:, dim:], axis=1),
        repeat_counts,
    ]
    return np.column_stack(
        [
            np.column_stack(totals) / np.maximum(words.counts, 1)[:, None],
            np.log1p(words.counts),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier. ``network`` is a constant score if the training labels did not include both classes."""

    vectors: Broadcast
    network: Network | float
    threshold: float

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        vectors, network = self.vectors, self.network
        if isinstance(network, Network):
            score = map_text_column(
                text,
                lambda texts: pa.array(
                    network.probabilities(pool(texts, vectors.value))
                ),
                "double",
            )
        else:
            score = F.lit(network)
        return F.when(
            sanitize_text(text).rlike(r"[^\x20\x09-\x0D]"), F.round(score, 9)
        ).otherwise(0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score, predicted) for every row. Identical texts get identical scores."""
        scored = docs.select(doc_id(), self.probability().alias("score"))
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to rows that score at or above the threshold, preserving all columns."""
        return docs.filter(self.probability() >= self.threshold)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Learn word vectors from all texts and train the network on a sample of ``labels`` (doc_id, label; 1 is good).

    Duplicate rows count once in the sample. With no negative examples, or no labels at all, the model scores
    every text that has words as 1. With only negative examples, it scores every text as 0.
    """
    contexts = context_vectors(docs, settings).astype(np.float32)
    contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    vectors = docs.sparkSession.sparkContext.broadcast(
        np.hstack([contexts, index_vectors(*contexts.shape)])
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        features = pool(texts, vectors.value).astype(np.float32)
        return make_list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )

    sample = (
        sample_labeled_documents(docs, labels, settings.max_training_rows)
        .select(
            "doc_id",
            "label",
            map_text_column("text", extract_features, "array<float>").alias("features"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = sample["label"].to_numpy()
    if targets.all() or not targets.any():
        return QualityModel(vectors, float(targets.all()), settings.threshold)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(targets), -1)
        .astype(float)
    )
    return QualityModel(
        vectors, fit_network(features, targets, settings.training), settings.threshold
    )
