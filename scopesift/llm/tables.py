"""Loaders for the tables in a corpus directory and for the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.llm.supervision import held_out
from scopesift.llm.vocabulary import Vocabulary
from scopesift.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# The (modulus, remainder) that selects the evaluation holdout for each label column.
HELD_OUT = {"quality": (4, 2), "toxic": (5, 0)}
TOKENIZER_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(
        spark, corpus_dir, "documents", spread=True, schema=SCHEMAS["documents"]
    )


def embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "embeddings", schema=SCHEMAS["embeddings"])


def load_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Load (doc_id, label) for one label column, excluding the held-out rows."""
    labels = read_table(spark, corpus_dir, "labels", schema=SCHEMAS["labels"])
    return labels.filter(~held_out(*HELD_OUT[label_col])).select(
        "doc_id", F.col(label_col).alias("label")
    )


def load_default_vocabulary(spark: SparkSession) -> Vocabulary:
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary.load(spark, os.path.join(tokenizer_dir, TOKENIZER_FILE))
