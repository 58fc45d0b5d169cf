"""Shared helpers that load query inputs from the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions.vectors import is_valid_vector
from scopesift.operators.classifiers import TextClassifier
from scopesift.operators.embedding import TokenEncoder
from scopesift.operators.sampling import has_valid_label
from scopesift.operators.terms import Vectorizer, rules_from_table
from scopesift.plans.collect import CrawlInputs
from scopesift.settings import TokenizerSettings, TrainingSettings
from scopesift.sources.tables import read_table

KEY = "excerpt_id"
TRAIN, VALIDATION = "train", "validation"


def load_crawl_inputs(spark: SparkSession, folder: str) -> CrawlInputs:
    table_names = ("crawl_sites", "page_fetches", "pdf_downloads")
    return CrawlInputs(*(read_table(spark, folder, name) for name in table_names))


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files", spread=True)


def excerpts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labeled_excerpts", spread=True)


def load_labeled_excerpts(
    spark: SparkSession, folder: str, *splits: str, spread: bool = False
) -> DataFrame:
    """Load the excerpts in the given splits that are labelled 0 or 1."""
    excerpts_df = read_table(spark, folder, "labeled_excerpts", spread)
    return excerpts_df.filter(F.col("split").isin(*splits) & has_valid_label())


def load_embedded_excerpts(spark: SparkSession, folder: str, *splits: str) -> DataFrame:
    """Load labelled excerpts and left-join their ``embedding``, which may be null or invalid."""
    vectors_df = read_table(spark, folder, "excerpt_vectors")
    return load_labeled_excerpts(spark, folder, *splits, spread=True).join(
        vectors_df, KEY, "left"
    )


def load_valid_vectors(spark: SparkSession, folder: str, *splits: str) -> DataFrame:
    is_valid = is_valid_vector(F.col("embedding"), TrainingSettings.embedding_width)
    vectors_df = read_table(spark, folder, "excerpt_vectors").filter(is_valid)
    return vectors_df.join(
        load_labeled_excerpts(spark, folder, *splits).select(KEY, "split", "label"), KEY
    )


def load_term_rules(spark: SparkSession, folder: str) -> TokenizerSettings:
    return rules_from_table(read_table(spark, folder, "stop_words"))


def vectorizer(spark: SparkSession, folder: str) -> Vectorizer:
    """Fit a TF-IDF ``Vectorizer`` on the training split."""
    return Vectorizer.fit(
        load_labeled_excerpts(spark, folder, TRAIN, spread=True),
        load_term_rules(spark, folder),
    )


def load_saved_classifier(spark: SparkSession, folder: str) -> TextClassifier:
    return TextClassifier.from_table(
        read_table(spark, folder, "saved_model"), load_term_rules(spark, folder)
    )


def load_token_encoder(spark: SparkSession, folder: str) -> TokenEncoder:
    return TokenEncoder.from_table(read_table(spark, folder, "encoder_tokens"))
