"""Traverse the crawl from industry directories through company pages to report links, by joining captured pages.

``sites`` has site_id and base_url; ``fetches`` is the log of page fetch attempts. Fetches are
joined to URLs by exact string match, and only successful ones contribute links.
"""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.functions import urls
from scopesift.operators import links
from scopesift.operators.relational import join_lookup
from scopesift.scratch import checkpoint
from scopesift.settings import CrawlSettings


def _list_directory_pages(settings: CrawlSettings) -> list[dict]:
    return [
        {
            "industry": industry,
            "page": page,
            "path": settings.directory_path % (industry, page),
        }
        for industry in settings.industries
        for page in range(1, settings.pages_per_industry + 1)
    ]


def build_seed_urls(
    sites: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return (site_id, base_url, industry, page, url) for each directory page that the crawl starts from."""
    schema = "array<struct<industry: string, page: int, path: string>>"
    directory_pages = F.inline(
        F.from_json(F.lit(json.dumps(_list_directory_pages(settings))), schema)
    )
    seeds = sites.select("site_id", "base_url", directory_pages)
    return seeds.withColumn("url", F.concat("base_url", "path")).drop("path")


def extract_company_listings(
    sites: DataFrame, fetches: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Return the seed columns, fetch_id, fetched_at and company_url for each company in each directory fetch."""
    path_pattern = "|".join(
        re.escape(page["path"]) for page in _list_directory_pages(settings)
    )
    url = F.col("url")
    is_seed_candidate = url.contains(settings.directory_marker) & url.rlike(
        rf"(?:{path_pattern})\z"
    )
    directories = fetches.filter(urls.is_successful_response() & is_seed_candidate)
    hrefs = links.extract_distinct_hrefs(directories, "url", "fetch_id", "fetched_at")
    companies = hrefs.filter(F.col("href").contains(settings.company_marker))
    listings = join_lookup(
        companies,
        build_seed_urls(sites, settings),
        ["url"],
        spread=["fetch_id", "href"],
    )
    return listings.withColumn("company_url", F.concat("base_url", "href")).drop(
        "url", "href"
    )


def _filter_company_pages(fetches: DataFrame, settings: CrawlSettings) -> DataFrame:
    return fetches.filter(
        urls.is_successful_response() & F.col("url").contains(settings.company_marker)
    )


def extract_report_candidates(fetches: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Return (company_url, fetched_at, href) for each href on a company page that may be a report link.

    The base URL needed to resolve an href is known only after the join with the listings. However, the
    page's own URL starts with that base URL, so an href that fails the filters even when prefixed with the
    full page URL can be dropped before any shuffle. This keeps navigation links out of the join.
    """
    hrefs = links.extract_distinct_hrefs(
        _filter_company_pages(fetches, settings), "url", "fetched_at"
    )
    is_candidate = urls.is_wanted_report(
        urls.resolve_href(F.col("href"), F.col("url")), settings
    )
    return hrefs.filter(is_candidate).withColumnRenamed("url", "company_url")


def build_link_paths(
    listings: DataFrame, candidates: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Join deduplicated listings and report candidates on company_url, adding the report link as ``url``."""
    link = urls.resolve_href(F.col("href"), F.col("base_url"))
    joined = join_lookup(
        candidates, listings, ["company_url"], spread=["href"]
    ).withColumn("url", link)
    return joined.filter(urls.is_wanted_report(F.col("url"), settings)).drop(
        "href", "base_url"
    )


@dataclass(frozen=True)
class CrawlResult:
    """The URLs discovered at each hop of the crawl."""

    seeds: DataFrame  # site_id, base_url, industry, page, url
    companies: DataFrame  # site_id, base_url, industry, company_url
    paths: DataFrame  # site_id, industry, company_url, url

    def report_links(self) -> DataFrame:
        """Return each distinct report URL with the number of companies that link to it."""
        return self.paths.groupBy("url").agg(
            F.count_distinct("company_url").alias("n_companies")
        )

    def link_urls(self) -> DataFrame:
        return self.paths.select("url").distinct()

    def page_urls(self) -> DataFrame:
        """Return (site_id, stage, url) for the pages that the crawl requires. Companies are not deduplicated."""
        directories = self.seeds.selectExpr("site_id", "'directory' as stage", "url")
        return directories.union(
            self.companies.selectExpr("site_id", "'company'", "company_url")
        )

    def page_rejects(self, fetches: DataFrame) -> DataFrame:
        """Return the required pages that were never captured."""
        required_pages = self.page_urls().select("stage", "url").distinct()
        return links.rejects(
            links.with_attempts(required_pages, fetches, "fetch_id"), F.col("stage")
        )


def traverse_crawl(
    sites: DataFrame, fetches: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> CrawlResult:
    """Follow both hops and checkpoint the results, so no page is parsed twice.

    Both sides of the second join are deduplicated first. A company that is listed and fetched
    repeatedly therefore contributes its links once, not once per pair of fetches.
    """
    listings = extract_company_listings(sites, fetches, settings)
    companies = listings.select(
        "site_id", "base_url", "industry", "company_url"
    ).distinct()
    companies = checkpoint(companies)
    candidates = (
        extract_report_candidates(fetches, settings)
        .select("company_url", "href")
        .distinct()
    )
    return CrawlResult(
        build_seed_urls(sites, settings),
        companies,
        checkpoint(build_link_paths(companies, candidates, settings)),
    )


def get_seed_outcomes(
    sites: DataFrame, fetches: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return every seed with its fetch attempts and an outcome of 'ok', 'failed' or 'missing'."""
    seeds = build_seed_urls(sites, settings)
    directories = fetches.filter(F.col("url").contains(settings.directory_marker))
    error = F.col("error")
    outcome = (
        F.when(error.isNull(), "ok")
        .when(error == "missing", "missing")
        .otherwise("failed")
    )
    return (
        links.with_attempts(seeds, directories, "fetch_id")
        .withColumn("outcome", outcome)
        .select(
            "site_id",
            "industry",
            "page",
            "url",
            "attempts",
            "successes",
            "outcome",
            "last_status",
        )
    )


def build_company_registry(
    sites: DataFrame, fetches: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Summarize listings by site, industry and company: first page, count, first and last seen, and capture status."""
    group_cols = ["site_id", "industry", "company_url"]
    registry = (
        extract_company_listings(sites, fetches, settings)
        .select(*group_cols, "page", "fetch_id", "fetched_at")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.min("page").alias("first_page"),
            F.count("*").alias("n_listings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return links.with_captured(registry, fetches, "company_url").select(
        *registry.columns, "captured"
    )


def evaluate_link_filters(
    sites: DataFrame, fetches: DataFrame, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Return each report filter's result for every link on a site's company pages, including unlisted companies."""
    link = F.col("link")
    hrefs = links.extract_distinct_hrefs(
        _filter_company_pages(fetches, settings), "site_id", "url"
    )
    return (
        join_lookup(hrefs, sites, ["site_id"], spread=["url", "href"])
        .groupBy(
            "site_id", urls.resolve_href(F.col("href"), F.col("base_url")).alias("link")
        )
        .agg(F.count_distinct("url").alias("n_pages"))
        .withColumn("is_report", urls.is_report_link(link, settings))
        .withColumn("has_year", urls.mentions_year(link, settings))
        .withColumn("kept", F.col("is_report") & F.col("has_year"))
        .select("site_id", "link", "is_report", "has_year", "kept", "n_pages")
    )


def compute_crawl_funnel(
    crawl: CrawlResult,
    fetches: DataFrame,
    downloads: DataFrame,
    settings: CrawlSettings = CrawlSettings(),
) -> DataFrame:
    """Count the seeds, companies and links that were discovered and captured for each site."""
    pages = links.with_captured(crawl.page_urls().distinct(), fetches)
    reports = crawl.paths.selectExpr("site_id", "'download' as stage", "url").distinct()
    return (
        pages.unionByName(links.with_captured(reports, downloads))
        .groupBy("site_id")
        .agg(
            F.expr("count_if(stage = 'directory' and captured) as seeds_captured"),
            F.expr("count_if(stage = 'company') as companies"),
            F.expr("count_if(stage = 'company' and captured) as companies_captured"),
            F.expr("count_if(stage = 'download') as links"),
            F.expr("count_if(stage = 'download' and captured) as links_captured"),
        )
        .withColumn("enough_links", F.col("links") >= settings.min_links)
    )
