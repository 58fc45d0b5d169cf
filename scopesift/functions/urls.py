"""Check HTTP responses, resolve hrefs and derive download file names. URLs are never canonicalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopesift.functions.text import contains_any
from scopesift.settings import CrawlSettings


def is_successful_response() -> Column:
    """Check whether ``status`` is below 400. The result is null if there was no response."""
    return F.col("status") < 400


def response_error(status: Column) -> Column:
    """Return the error code for a failed request: 'no_response' or 'http_<status>'."""
    return F.coalesce(
        F.concat(F.lit("http_"), status.cast("string")), F.lit("no_response")
    )


def resolve_href(href: Column, base_url: Column) -> Column:
    """Prepend the base URL to an href that starts with '/'; leave other hrefs unchanged."""
    return F.when(href.startswith("/"), F.concat(base_url, href)).otherwise(href)


def is_report_link(url: Column, settings: CrawlSettings = CrawlSettings()) -> Column:
    lower_url = F.lower(url)
    return lower_url.endswith(settings.report_suffix) | lower_url.contains(
        settings.report_marker
    )


def mentions_year(url: Column, settings: CrawlSettings = CrawlSettings()) -> Column:
    """Check whether a configured year occurs anywhere in the URL, even in the host or a longer number."""
    return contains_any(url, [str(year) for year in settings.years])


def is_wanted_report(url: Column, settings: CrawlSettings = CrawlSettings()) -> Column:
    return mentions_year(url, settings) & is_report_link(url, settings)


def url_filename(url: Column) -> Column:
    """Return a download's file name: the last path segment if it is a PDF name, otherwise a hash-based name."""
    segment = F.substring_index(url, "/", -1)
    fallback = F.concat(F.lit("report_"), F.md5(url), F.lit(".pdf"))
    return F.when(url.contains("/") & segment.like("_%.pdf"), segment).otherwise(
        fallback
    )
