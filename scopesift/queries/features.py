"""Feature engineering queries: tokenisation, vectorisation, nearest-neighbour search and SMOTE."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions.text import normalize
from scopesift.operators import terms
from scopesift.operators.neighbors import NeighborSearch
from scopesift.operators.pca import Projection
from scopesift.operators.smote import synthetic_rows
from scopesift.plans.reduce import fit_projection, reduce_embeddings
from scopesift.queries import inputs
from scopesift.queries.inputs import KEY, TRAIN, VALIDATION
from scopesift.scratch import checkpoint, new_scratch_path
from scopesift.settings import TrainingSettings


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each excerpt with the same preprocessing that the classifiers use."""
    normalized = normalize(F.col("text_excerpt")).alias("normalized")
    return inputs.excerpts(spark, folder).select(KEY, normalized)


def excerpt_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigrams and bigrams in each excerpt after removing stop words."""
    return terms.count_terms(
        inputs.excerpts(spark, folder), KEY, inputs.load_term_rules(spark, folder)
    )


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent training terms with their inverse document frequencies."""
    train_df = inputs.load_labeled_excerpts(spark, folder, TRAIN, spread=True)
    return terms.build_vocabulary(train_df, inputs.load_term_rules(spark, folder))


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights for training and validation excerpts, fitting on the training split only."""
    excerpts_df = inputs.load_labeled_excerpts(
        spark, folder, TRAIN, VALIDATION, spread=True
    )
    weights_df = inputs.vectorizer(spark, folder).entries(excerpts_df)
    return weights_df.select(KEY, "term_index", "split", "term", "weight")


def embed_excerpts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a dense embedding for each excerpt from the supplied token vector table."""
    embeddings_df = inputs.load_token_encoder(spark, folder).embed(
        inputs.excerpts(spark, folder)
    )
    return embeddings_df.select(KEY, "n_tokens", "n_unknown", "truncated", "embedding")


def _fit_train_projection(spark: SparkSession, folder: str, output: str) -> Projection:
    return fit_projection(inputs.load_valid_vectors(spark, folder, TRAIN), output)


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a PCA model on the training embeddings, and return each component with its variance."""
    return _fit_train_projection(
        spark, folder, new_scratch_path(spark, "pca")
    ).loadings(spark)


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project training and validation embeddings onto the principal components of the training split."""
    output = new_scratch_path(spark, "pca")
    embeddings_df = inputs.load_embedded_excerpts(
        spark, folder, TRAIN, VALIDATION
    ).select(KEY, "split", "embedding")
    reduced_df = reduce_embeddings(
        embeddings_df, _fit_train_projection(spark, folder, output), output
    )
    coordinates_df = reduced_df.select(
        KEY, "split", F.posexplode("coordinates").alias("index", "coordinate")
    )
    return coordinates_df.selectExpr(
        KEY, "index + 1 as component", "split", "coordinate"
    )


def _find_class_neighbors(spark: SparkSession, folder: str, exact: bool) -> DataFrame:
    train_df = inputs.load_valid_vectors(spark, folder, TRAIN)
    vectors_df = checkpoint(
        train_df.selectExpr(f"{KEY} as id", "label", "embedding as vector")
    )
    neighbors_df = NeighborSearch(TrainingSettings.embedding_width, exact=exact).run(
        vectors_df
    )
    return neighbors_df.selectExpr(
        f"id as {KEY}", "neighbor_rank", "label", "neighbor_id", "distance"
    )


def class_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the two nearest same-class neighbours of each training embedding."""
    return _find_class_neighbors(spark, folder, exact=True)


def approx_class_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find two approximate nearest same-class neighbours per row, for classes too large for exact search."""
    return _find_class_neighbors(spark, folder, exact=False)


def _generate_synthetic_rows(
    spark: SparkSession, folder: str, exact: bool
) -> DataFrame:
    vectorizer = inputs.vectorizer(spark, folder)
    features_df = vectorizer.transform(
        inputs.load_labeled_excerpts(spark, folder, TRAIN, spread=True)
    )
    synthetic_df = synthetic_rows(
        features_df, KEY, NeighborSearch(vectorizer.width, exact=exact)
    )
    sparse_columns = {
        "term_indexes": F.col("features.indices"),
        "weights": F.col("features.values"),
    }
    return synthetic_df.withColumns(sparse_columns).drop("features")


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic minority-class TF-IDF rows with SMOTE to balance the training classes."""
    return _generate_synthetic_rows(spark, folder, exact=True)


def approx_smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic TF-IDF rows using approximate neighbours, for a class too large for exact search."""
    return _generate_synthetic_rows(spark, folder, exact=False)
