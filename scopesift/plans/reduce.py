"""Dimensionality reduction of embeddings with PCA."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.operators.pca import Projection
from scopesift.scratch import checkpoint
from scopesift.settings import NetworkSettings
from scopesift.sources.models import save_model
from scopesift.sources.outputs import VersionedOutput


def fit_projection(
    train_df: DataFrame, output_dir: str, k: int = NetworkSettings.components
) -> Projection:
    """Fit ``k`` principal components on rows with a valid ``embedding`` and save to ``<output_dir>/projection``."""
    projection = Projection.fit(checkpoint(train_df.select("embedding")), k)
    save_model(train_df.sparkSession, projection, f"{output_dir}/projection")
    return projection


def reduce_embeddings(
    df: DataFrame, projection: Projection, output_dir: str
) -> DataFrame:
    """Write the projected coordinates to ``<output_dir>/reduced``. Rows without a valid vector go to rejects."""
    error = F.when(F.col("coordinates").isNull(), "no_usable_vector")
    projected = projection.transform(df).withColumn("error", error)
    reduced, _ = VersionedOutput(
        df.sparkSession, f"{output_dir}/reduced"
    ).write_with_rejects(projected)
    return reduced
