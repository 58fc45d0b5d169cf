"""Select the latest successful download per link or file name, and extract text from PDFs.

Deduplication always uses the narrow columns of the download log. Content is looked up
afterwards, by id, so superseded downloads are never parsed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from scopesift.functions.filenames import text_name
from scopesift.functions.pdf import PageExtractor, simple_pages
from scopesift.functions.text import join_pages
from scopesift.functions.urls import is_successful_response, url_filename
from scopesift.operators import links
from scopesift.operators.relational import fits_broadcast, get_latest_per_key
from scopesift.operators.screening import bloom_semi_join
from scopesift.scratch import checkpoint
from scopesift.session import limit_arrow_batch_size

RECENCY_COLUMNS = ("fetched_at", "download_id")


def _content_or_empty() -> Column:
    return F.coalesce("content", F.lit(b""))


def get_successful_downloads(downloads: DataFrame) -> DataFrame:
    """Return the successful downloads with their ``filename``, treating null content as empty."""
    successful = downloads.filter(is_successful_response()).withColumn(
        "filename", url_filename(F.col("url"))
    )
    return successful.withColumn("content", _content_or_empty())


def get_downloads_by_id(downloads: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the successful downloads whose download_id is in ``requested_ids``. Duplicate log entries may remain."""
    ids = checkpoint(requested_ids.select("download_id"))
    successful = get_successful_downloads(downloads)
    if fits_broadcast(ids):
        return successful.join(F.broadcast(ids), "download_id", "left_semi")
    # A Bloom filter on the ids drops unrequested downloads at the scan. The remaining content is shuffled by id
    # for the exact join, and deduplicated along the way to avoid hot keys.
    candidates = bloom_semi_join(successful, ids, "download_id").dropDuplicates(
        ["download_id"]
    )
    return candidates.join(ids.distinct().hint("merge"), "download_id").select(
        successful.columns
    )


def get_latest_per_filename(downloads: DataFrame) -> DataFrame:
    """Return (filename, fetched_at, download_id) of the latest successful download for each file name."""
    successful = downloads.filter(is_successful_response()).select(
        url_filename(F.col("url")).alias("filename"), *RECENCY_COLUMNS
    )
    return get_latest_per_key(successful, ["filename"], RECENCY_COLUMNS)


def match_downloads(
    link_urls: DataFrame, downloads: DataFrame, sizes: bool = False
) -> DataFrame:
    """Add attempt statistics, filename, the latest successful download_id and an outcome to each link.

    Among links that share a file name, the one downloaded last is 'stored' and the others are
    'overwritten'. Links with no successful download are 'failed' or 'missing'. ``sizes`` adds n_bytes,
    at the cost of reading every download's content.
    """
    success_order = F.when(is_successful_response(), F.struct(*RECENCY_COLUMNS))
    download_columns = ["download_id", "fetched_at", *(["n_bytes"] if sizes else [])]
    latest_success_aggs = [
        F.max_by(name, success_order).alias(name) for name in download_columns
    ]
    download_log = downloads.withColumn(
        "n_bytes", F.octet_length(_content_or_empty()).cast("bigint")
    )
    link_attempts = links.with_attempts(
        link_urls, download_log, "download_id", *latest_success_aggs
    )
    link_attempts = checkpoint(
        link_attempts.withColumn("filename", url_filename(F.col("url")))
    )

    # Thousands of links can share one file name, so join back on URL instead to avoid skew.
    latest_urls = (
        link_attempts.filter("download_id is not null")
        .groupBy("filename")
        .agg(F.max_by("url", F.struct(*RECENCY_COLUMNS)).alias("url"))
        .selectExpr("url", "true as wins")
    )
    outcome = (
        F.when(F.col("wins"), "stored")
        .when(F.col("successes") > 0, "overwritten")
        .when(F.col("attempts") > 0, "failed")
        .otherwise("missing")
    )
    return (
        link_attempts.join(latest_urls, "url", "left")
        .withColumn("outcome", outcome)
        .drop("wins")
    )


def find_filename_collisions(downloads: DataFrame) -> DataFrame:
    """Find file names shared by multiple URLs. Content is compared by SHA-256 to avoid shuffling it."""
    hashed = get_successful_downloads(downloads).withColumn(
        "digest", F.unhex(F.sha2("content", 256))
    )
    return (
        hashed.groupBy("filename", "url", "site_id", "digest")
        .agg(F.max(F.struct(*RECENCY_COLUMNS, "url")).alias("latest"))
        .groupBy("filename")
        .agg(
            F.count_distinct("url").alias("n_urls"),
            F.count_distinct("site_id").alias("n_sites"),
            F.count_distinct("digest").alias("n_contents"),
            F.max("latest")["url"].alias("kept_url"),
        )
        .filter("n_urls > 1")
    )


def extract_pages(
    pdfs: DataFrame, extractor: PageExtractor = simple_pages
) -> DataFrame:
    """Replace ``content`` with pages, n_pages and error; other columns pass through.

    If any page fails to parse, the file gets null pages and the reason in ``error`` instead of failing the job.
    """

    def parse_pdf(content: bytes | None) -> tuple[list[bytes] | None, str | None]:
        if content is None:
            return None, "no content"
        try:
            return [page.encode() for page in extractor(content)], None
        except (ImportError, MemoryError):
            # These indicate a problem with the executor, not with the file.
            raise
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [parse_pdf(content) for content in batch["content"].to_pylist()]
            pages = pa.array([pages for pages, _ in results], pa.list_(pa.string()))
            errors = pa.array([error for _, error in results], pa.string())
            parsed_batch = batch.append_column("pages", pages).append_column(
                "error", errors
            )
            yield parsed_batch.drop_columns("content")

    limit_arrow_batch_size(pdfs.sparkSession)
    schema = StructType([field for field in pdfs.schema if field.name != "content"])
    schema = schema.add("pages", ArrayType(StringType())).add("error", StringType())
    return pdfs.mapInArrow(parse_batches, schema).withColumn(
        "n_pages", F.array_size("pages")
    )


def text_files(pdfs: DataFrame, extractor: PageExtractor = simple_pages) -> DataFrame:
    """Convert PDF files (filename, content, ...) to text files with the same columns.

    Adds pdf_name, n_pages and error. The content of an unreadable file is null.
    """
    extracted = extract_pages(pdfs, extractor).withColumnRenamed("filename", "pdf_name")
    content = join_pages(F.col("pages")).cast("binary")
    converted = extracted.withColumns(
        {"filename": text_name(F.col("pdf_name")), "content": content}
    )
    return converted.drop("pages")


def extract_download_texts(
    downloads: DataFrame,
    requested_ids: DataFrame,
    extractor: PageExtractor = simple_pages,
) -> DataFrame:
    """Apply ``text_files`` to the requested downloads, parsing each in the task that reads it.

    Duplicate log entries may remain: deduplicate by download_id once the rows are small.
    """
    pdfs = get_downloads_by_id(downloads, requested_ids).select(
        "filename", "download_id", "url", "content"
    )
    return text_files(pdfs, extractor)


def get_rejected_links(matched_links: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the links from ``match_downloads`` with no successful download or an extraction error in ``texts``."""
    failed_ids = texts.filter("error is not null").select("download_id").distinct()
    stored = matched_links.filter("outcome = 'stored'")
    unreadable = stored.join(failed_ids, "download_id").withColumn(
        "error", F.lit("bad_pdf")
    )
    return links.rejects(matched_links, "download").union(
        links.rejects(unreadable, "extract")
    )
