"""Trained classifiers together with their fitted feature stages.

``score`` adds ``probability`` and ``prediction`` row by row, without a shuffle or join, so it works
the same on batch and streaming DataFrames.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.functions import vectors
from scopesift.functions.scores import sigmoid
from scopesift.operators.calibration import apply_sigmoid
from scopesift.operators.embedding import Encoder
from scopesift.operators.linear import FitSpec, fit_linear
from scopesift.operators.network import Network
from scopesift.operators.pca import Projection
from scopesift.operators.relational import collect_bounded, create_local_table
from scopesift.operators.terms import Vectorizer
from scopesift.settings import LOGISTIC_REGRESSION, TokenizerSettings

INTERCEPT = "<intercept>"


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over TF-IDF features. ``calibration`` is the center, slope and offset of a sigmoid."""

    vectorizer: Vectorizer
    weights: tuple[float, ...]
    intercept: float
    calibration: tuple[float, float, float] | None = None

    @classmethod
    def from_coefficients(
        cls, vectorizer: Vectorizer, coefficients: np.ndarray
    ) -> "TextClassifier":
        *weights, intercept = coefficients.tolist()
        return cls(vectorizer, tuple(weights), intercept)

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        settings: TokenizerSettings,
        model: str = LOGISTIC_REGRESSION,
        c: float = 1.0,
    ) -> "TextClassifier":
        """Fit the vocabulary and model in one scan of rows with a unique ``key``, ``text_excerpt`` and ``label``."""
        spec = FitSpec(model, c)
        vectorizer, features = Vectorizer.fit_transform(train, settings, key, "label")
        coefficients_by_spec = fit_linear(features, key, vectorizer.width, [spec])
        return cls.from_coefficients(vectorizer, coefficients_by_spec[spec])

    @classmethod
    def from_table(
        cls, table: DataFrame, settings: TokenizerSettings
    ) -> "TextClassifier":
        """Load a model from a (term, idf, weight) table. Terms without an idf are ignored."""
        rows = sorted(
            collect_bounded(table.select("term", "idf", "weight"), "model table")
        )
        intercept = next((row.weight for row in rows if row.term == INTERCEPT), 0.0)
        term_rows = [row for row in rows if row.idf is not None]
        terms, idf, weights = (
            tuple(row[field] for row in term_rows) for field in range(3)
        )
        return cls(Vectorizer(settings, terms, idf), weights, intercept)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the model in the format that ``from_table`` reads: one row per term, plus the intercept."""
        term_rows = zip(
            self.vectorizer.terms, self.vectorizer.idf, self.weights, strict=True
        )
        rows = [*term_rows, (INTERCEPT, None, self.intercept)]
        return create_local_table(spark, rows, "term string, idf double, weight double")

    def score(self, df: DataFrame) -> DataFrame:
        """Score ``text_excerpt``, also adding ``margin`` and ``n_known_terms``."""
        features = F.col("features")
        margin = F.col("margin")
        dot_product = vectors.sparse_dot(
            features, vectors.constant_vector(self.weights)
        )
        probability = (
            apply_sigmoid(margin, *self.calibration)
            if self.calibration
            else sigmoid(margin)
        )
        return (
            self.vectorizer.transform(df)
            .withColumns(
                {
                    "margin": dot_product + self.intercept,
                    "n_known_terms": F.size(features["indices"]),
                }
            )
            .withColumns(
                {"probability": probability, "prediction": (margin > 0).cast("int")}
            )
            .drop("features")
        )


@dataclass(frozen=True)
class VectorClassifier:
    """A neural network together with the dimensionality reduction applied to its training inputs.

    ``encoder`` is the fingerprint of the encoder that produced its embeddings, or None if they were precomputed.
    """

    projection: Projection
    network: Network
    encoder: str | None = None

    def require_encoder(self, encoder: Encoder | None) -> None:
        """Raise ``InputError`` if the encoder is missing or incompatible with this model."""
        if encoder is None:
            raise InputError("This model scores embeddings, so it needs an encoder")
        if encoder.width != self.projection.width:
            raise InputError(
                f"The model needs vectors of width {self.projection.width}, not {encoder.width}"
            )
        if self.encoder not in (None, encoder.fingerprint):
            raise InputError("The model was trained with another encoder")

    def score(self, df: DataFrame) -> DataFrame:
        """Score ``embedding``, also adding ``margin`` and ``has_vector``. Rows with no embedding are predicted 0."""

        def log_odds(coordinates: pa.Array) -> pa.Array:
            is_valid = np.asarray(coordinates.is_valid())
            inputs = vectors.to_matrix(coordinates.drop_null(), self.network.n_inputs)
            margins = np.zeros(len(is_valid))
            margins[is_valid] = self.network.log_odds(inputs)
            return pa.array(margins, mask=~is_valid)

        return (
            self.projection.transform(df)
            .withColumn("margin", F.arrow_udf(log_odds, "double")("coordinates"))
            .withColumn("has_vector", F.col("margin").isNotNull())
            .drop("coordinates")
            .withColumn("probability", sigmoid(F.col("margin")))
            .withColumn("prediction", F.expr("if(probability > 0.5, 1, 0)"))
        )


Classifier = TextClassifier | VectorClassifier
