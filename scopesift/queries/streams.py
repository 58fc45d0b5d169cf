"""Queries that read a table as a stream, process all available data, and return the streaming job's result."""

from pyspark.sql import DataFrame, SparkSession

from scopesift.queries import inputs
from scopesift.scratch import new_scratch_path
from scopesift.sources.tables import read_table, stream_table
from scopesift.streaming.collection import LinkDiscovery, PdfIngestion, ReportAssembly
from scopesift.streaming.labeling import DownloadClassification, ReportLabeling
from scopesift.streaming.monitoring import (
    FetchHealth,
    ModelMetrics,
    union_fetch_attempts,
)


def stream_report_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return report links and the time each was first reachable through a listing and a company page."""
    job = LinkDiscovery(
        read_table(spark, folder, "crawl_sites"), new_scratch_path(spark, "links")
    )
    return job.catch_up(stream_table(spark, folder, "page_fetches"))


def stream_pdf_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest successful download per filename into a PDF store and return the file metadata."""
    job = PdfIngestion(spark, new_scratch_path(spark, "pdfs"))
    return job.catch_up(stream_table(spark, folder, "pdf_downloads")).drop("content")


def stream_assemble_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the reports whose pages have all arrived, using the latest text of each page."""
    job = ReportAssembly(spark, new_scratch_path(spark, "reports"))
    return job.catch_up(stream_table(spark, folder, "report_pages"))


def stream_label_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Label incoming report texts and count disclosures by exchange and year."""
    job = ReportLabeling(spark, new_scratch_path(spark, "labels"))
    return job.catch_up(stream_table(spark, folder, "text_files"))


def stream_classify_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each incoming PDF download with both the labelling rule and the saved classifier."""
    model = inputs.load_saved_classifier(spark, folder)
    job = DownloadClassification(spark, new_scratch_path(spark, "verdicts"), model)
    return job.catch_up(stream_table(spark, folder, "pdf_downloads", spread=True))


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count page fetches and downloads by outcome for each site and hour."""
    log_streams = (
        stream_table(spark, folder, name) for name in ("page_fetches", "pdf_downloads")
    )
    return FetchHealth(spark, new_scratch_path(spark, "health")).catch_up(
        union_fetch_attempts(*log_streams)
    )


def stream_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation accuracy and macro F1 per model type over a seven-day sliding window."""
    job = ModelMetrics(spark, new_scratch_path(spark, "metrics"))
    return job.catch_up(stream_table(spark, folder, "prediction_log"))
