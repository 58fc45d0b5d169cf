"""Load an input from a path in any of the supported formats."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scopesift.sources import storage
from scopesift.sources.folders import FILES_SCHEMA, read_folder
from scopesift.sources.labeled_csv import read_dataset
from scopesift.sources.stores import UpsertStore, pdf_store, text_store


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def load_parquet_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    storage.require_path_exists(spark, path, description)
    return spark.read.parquet(path)


def _load_files(
    spark: SparkSession,
    path: str,
    suffix: str,
    open_store: Callable[[SparkSession, str], UpsertStore],
) -> DataFrame:
    storage.require_path_exists(spark, path, f"'{suffix}' files")
    if is_parquet(path):
        return spark.read.schema(FILES_SCHEMA).parquet(path)
    if not (store := open_store(spark, path)).is_new():
        store.require_schema()
        return store.read().select("filename", "content")
    return read_folder(spark, path, suffix)


def load_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Load (filename, content) rows from a '.parquet' table, a text store, or a folder of '.txt' files."""
    return _load_files(spark, path, ".txt", text_store)


def load_pdfs(spark: SparkSession, path: str) -> DataFrame:
    """Load (filename, content) rows from a '.parquet' table, a PDF store, or a folder of '.pdf' files."""
    return _load_files(spark, path, ".pdf", pdf_store)


def load_labeled_excerpts(spark: SparkSession, path: str) -> DataFrame:
    """Load labelled excerpts from a '.parquet' table or from CSV."""
    if is_parquet(path):
        return load_parquet_table(spark, path, "labelled table")
    return read_dataset(spark, path)
