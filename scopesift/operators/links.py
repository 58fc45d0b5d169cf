"""Extract links from captured pages and summarise the fetch attempts for each URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.functions.anchors import decode_hrefs, raw_hrefs
from scopesift.functions.urls import response_error, is_successful_response
from scopesift.session import limit_arrow_batch_size


def with_hrefs(pages: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``hrefs``, the links in ``html`` in document order.

    Pages are parsed in the task that reads them, so joins and aggregations shuffle links and never HTML.
    Pages that already have ``hrefs`` are not parsed again.
    """
    if "hrefs" in pages.columns:
        return pages.select(*columns, "hrefs")
    limit_arrow_batch_size(pages.sparkSession)
    parsed = pages.select(*columns, raw_hrefs(F.col("html")).alias("hrefs"))
    return parsed.withColumn("hrefs", decode_hrefs(F.col("hrefs")))


def extract_distinct_hrefs(pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct ``href`` on each page, along with the given ``columns``."""
    return with_hrefs(pages, *columns).select(
        *columns, F.explode(F.array_distinct("hrefs")).alias("href")
    )


def extract_numbered_links(fetches: DataFrame) -> DataFrame:
    """Return (fetch_id, link_no, href) for every anchor, deduplicating fetches by fetch_id."""
    pages = with_hrefs(fetches, "fetch_id").dropDuplicates(["fetch_id"])
    links = pages.select("fetch_id", F.posexplode("hrefs").alias("index", "href"))
    return links.selectExpr("fetch_id", "index + 1 as link_no", "href")


def get_captured_urls(attempts: DataFrame) -> DataFrame:
    """Return the distinct URLs with at least one successful attempt."""
    return attempts.filter(is_successful_response()).select("url").distinct()


def with_captured(
    df: DataFrame, attempts: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add ``captured``: whether any attempt to fetch the row's URL succeeded."""
    captured_urls = get_captured_urls(attempts).select(
        F.col("url").alias(url_column), F.lit(True).alias("captured")
    )
    return df.join(captured_urls, url_column, "left").fillna({"captured": False})


def with_attempts(
    urls: DataFrame, attempts: DataFrame, id_column: str, *extra_aggs: Column
) -> DataFrame:
    """Add attempts, successes, last_status, last_attempt_at, error and any ``extra_aggs``.

    ``error`` is null if any attempt succeeded, 'missing' if there were no attempts, and otherwise
    the latest failure reason. Attempts are aggregated to one row per URL before the join, so a
    frequently polled URL does not cause skew.
    """
    summary = (
        attempts.dropDuplicates([id_column, "url"])
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_successful_response()).alias("successes"),
            F.max_by("status", F.struct("fetched_at", id_column)).alias("last_status"),
            F.max("fetched_at").alias("last_attempt_at"),
            *extra_aggs,
        )
    )
    joined = urls.join(summary, "url", "left").fillna({"attempts": 0, "successes": 0})
    last_error = response_error(F.col("last_status"))
    error = F.when(F.col("attempts") == 0, "missing").when(
        F.col("successes") == 0, last_error
    )
    return joined.withColumn("error", error)


def rejects(link_attempts: DataFrame, stage: Column | str) -> DataFrame:
    """Return the rows from ``with_attempts`` that have an error, in the quarantine table's schema."""
    failed = link_attempts.filter(F.col("error").isNotNull())
    return failed.select(
        F.lit(stage).alias("stage"), "url", "error", "attempts", "last_attempt_at"
    )
