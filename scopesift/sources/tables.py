"""Batch and streaming readers for the standard input tables, with explicit schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from scopesift.sources import storage

SCHEMAS = {
    "crawl_sites": "site_id bigint, base_url string",
    "page_fetches": (
        "fetch_id bigint, site_id bigint, url string, fetched_at timestamp, status int, "
        "failure string, html string"
    ),
    "pdf_downloads": (
        "download_id bigint, site_id bigint, url string, fetched_at timestamp, status int, "
        "failure string, content_type string, content binary"
    ),
    "report_pages": (
        "record_id bigint, filename string, page_no int, page_count int, extracted_at timestamp, "
        "page_text string"
    ),
    "text_files": "filename string, modified_at timestamp, content binary",
    "labeled_excerpts": (
        "excerpt_id bigint, split string, company_name string, exchange string, year string, "
        "text_excerpt string, label int, original_filename string"
    ),
    "excerpt_vectors": "excerpt_id bigint, embedding array<float>",
    "label_uploads": "upload_id bigint, filename string, uploaded_at timestamp, csv_text string",
    "prediction_log": (
        "log_id bigint, run_id bigint, model string, stage string, c double, fold int, epoch int, "
        "excerpt_id bigint, label int, prediction int, score double, logged_at timestamp"
    ),
    "stop_words": "word string",
    "saved_model": "term string, idf double, weight double",
    "encoder_tokens": "token string, weights array<float>",
}

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20


def _resolve_table_path(spark: SparkSession, input_dir: str, table_name: str) -> str:
    path = f"{input_dir.rstrip('/')}/{table_name}.parquet"
    storage.require_path_exists(spark, path, f"{table_name} table")
    return path


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    is_small = storage.holds_less_than(
        spark, path, parallelism * _MIN_SPLIT_BYTES // 2, parallelism
    )
    return df.repartition(parallelism) if is_small else df


def read_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    spread: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read the file or directory ``<input_dir>/<table_name>.parquet``. Standard tables need no ``schema``.

    Set ``spread`` when expensive per-row work follows: a table too small to give every core a scan
    task is then repartitioned evenly. Larger tables are never repartitioned.
    """
    path = _resolve_table_path(spark, input_dir, table_name)
    df = spark.read.schema(schema or SCHEMAS[table_name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    spread: bool = False,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read a table as a file stream that processes each file once."""
    path = _resolve_table_path(spark, input_dir, table_name)
    # File streams require a directory or a glob, so convert a single file's path to a glob.
    source_path = (
        re.sub(r"(.)\Z", r"[\1]", path) if storage.is_file(spark, path) else path
    )
    # The default maxFileAge would skip files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    stream_df = (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(source_path)
    )
    return _repartition_if_small(stream_df, path) if spread else stream_df
