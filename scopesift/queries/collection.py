"""Queries on crawled pages, downloads and extracted texts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions.urls import is_successful_response
from scopesift.operators import crawl, disclosure, downloads, estimates, links, pages
from scopesift.operators.coverage import report_coverage
from scopesift.operators.labeling import label_files
from scopesift.operators.reachability import find_reachable_pages
from scopesift.plans import collect, texts
from scopesift.queries import inputs
from scopesift.scratch import new_scratch_path
from scopesift.sources.tables import read_table


def _read_sites_and_fetches(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "crawl_sites"), read_table(
        spark, folder, "page_fetches"
    )


def seed_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seed directory page and whether its fetch succeeded, failed or was never attempted."""
    return crawl.get_seed_outcomes(*_read_sites_and_fetches(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the href of every anchor on every fetched page, in document order."""
    return links.extract_numbered_links(read_table(spark, folder, "page_fetches"))


def directory_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the companies that each site lists under each industry."""
    return crawl.build_company_registry(*_read_sites_and_fetches(spark, folder))


def screen_report_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return every link on company pages with its filter results, to show what the crawl drops."""
    return crawl.evaluate_link_filters(*_read_sites_and_fetches(spark, folder))


def discover_report_links(spark: SparkSession, folder: str) -> DataFrame:
    """Traverse from directories to company pages and write the distinct report links."""
    crawl_result = crawl.traverse_crawl(*_read_sites_and_fetches(spark, folder))
    report_links, _ = collect.write_links(
        crawl_result, new_scratch_path(spark, "links")
    )
    return report_links


def crawl_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count seeds, companies, links and downloads per site."""
    crawl_inputs = inputs.load_crawl_inputs(spark, folder)
    crawl_result = crawl.traverse_crawl(crawl_inputs.sites, crawl_inputs.fetches)
    return crawl.compute_crawl_funnel(
        crawl_result, crawl_inputs.fetches, crawl_inputs.downloads
    )


def crawl_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pages reachable from the seeds at any depth, to show what the two-hop crawl misses."""
    return find_reachable_pages(*_read_sites_and_fetches(spark, folder))


def approx_distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct page and link counts per site and month, to size the next crawl."""
    return estimates.distinct_links(read_table(spark, folder, "page_fetches"))


def download_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store each report link's latest download by filename and return the outcome for each link."""
    crawl_inputs = inputs.load_crawl_inputs(spark, folder)
    report_links = crawl.traverse_crawl(
        crawl_inputs.sites, crawl_inputs.fetches
    ).link_urls()
    outcomes = collect.download(
        report_links, crawl_inputs.downloads, new_scratch_path(spark, "downloads")
    )
    return outcomes.select("url", "filename", "outcome", "download_id", "n_bytes")


def filename_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find filenames shared by multiple URLs, where storing one download overwrites another."""
    return downloads.find_filename_collisions(
        read_table(spark, folder, "pdf_downloads")
    )


def extract_pdf_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the page texts of every downloaded PDF, flagging unreadable files without failing the job."""
    pdfs = read_table(spark, folder, "pdf_downloads", spread=True).filter(
        is_successful_response()
    )
    extracted = downloads.extract_pages(pdfs.select("download_id", "content"))
    result = extracted.selectExpr(
        "download_id", "error is null as readable", "n_pages", "pages"
    )
    return result.dropDuplicates(["download_id"])


def extract_report_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and store the text of the latest download per PDF filename, including unlinked PDFs."""
    download_log = read_table(spark, folder, "pdf_downloads", spread=True)
    latest_downloads = downloads.get_latest_per_filename(
        read_table(spark, folder, "pdf_downloads")
    )
    extracted = downloads.extract_download_texts(
        download_log, latest_downloads
    ).dropDuplicates(["download_id"])
    return texts.store_extracted(
        extracted, new_scratch_path(spark, "texts")
    ).selectExpr(
        "pdf_name",
        "filename as text_name",
        "error is null as readable",
        "string(content) as text",
    )


def collect_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full collection job against empty stores and return the collected texts."""
    collection = collect.collect(
        inputs.load_crawl_inputs(spark, folder), new_scratch_path(spark, "collection")
    )
    return collection.texts.read().selectExpr(
        "filename", "url", "n_pages", "string(content) as text"
    )


def collection_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return a retry list of the pages, downloads and files that the collection job needs but can't use."""
    return collect.quarantine(
        inputs.load_crawl_inputs(spark, folder), new_scratch_path(spark, "quarantine")
    )


def resume_collection(
    spark: SparkSession,
    folder: str,
    first_run_at: datetime = datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Run collection twice on a store seeded with the corpus and return the run that last changed each file.

    The first run processes data fetched before ``first_run_at``; the second processes all data.
    """
    output_dir = new_scratch_path(spark, "collection")
    store = texts.upsert_texts(
        read_table(spark, folder, "text_files"), output_dir, run=0
    )
    full = inputs.load_crawl_inputs(spark, folder)
    before_cutoff = F.col("fetched_at") < first_run_at
    partial = collect.CrawlInputs(
        full.sites,
        full.fetches.filter(before_cutoff),
        full.downloads.filter(before_cutoff),
    )
    collect.collect(partial, output_dir, run=1)
    collect.collect(full, output_dir, run=2)
    return store.read().select("filename", "n_bytes", "content_md5", "changed_in")


def _crawl_to_labels(
    spark: SparkSession, folder: str
) -> tuple[crawl.CrawlResult, DataFrame, DataFrame]:
    """Return the crawl result, the download outcome for each link, and the labelled texts."""
    crawl_inputs = inputs.load_crawl_inputs(spark, folder)
    crawl_result = crawl.traverse_crawl(crawl_inputs.sites, crawl_inputs.fetches)
    outcomes = downloads.match_downloads(
        crawl_result.link_urls(), crawl_inputs.downloads
    )
    download_log = read_table(spark, folder, "pdf_downloads", spread=True)
    extracted = downloads.extract_download_texts(
        download_log, outcomes.filter("outcome = 'stored'")
    )
    return crawl_result, outcomes, label_files(extracted.filter("error is null"))


def disclosure_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Scope 3 disclosure rates by industry and year, tracing each report back to its directories."""
    crawl_result, _, labeled = _crawl_to_labels(spark, folder)
    return disclosure.compute_rates_by_industry(labeled, crawl_result.paths)


def company_report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Scope 3 disclosure status per listed company and year, or the stage that dropped the report."""
    return report_coverage(
        *_crawl_to_labels(spark, folder), read_table(spark, folder, "page_fetches")
    )


def concat_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each report's extracted pages and flag whether the report is complete."""
    reports = pages.assemble_reports(read_table(spark, folder, "report_pages"))
    return reports.select("filename", "n_pages", "complete", "text")


def upsert_text_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newly extracted reports into a store seeded with the corpus."""
    output_dir = new_scratch_path(spark, "texts")
    texts.upsert_texts(read_table(spark, folder, "text_files"), output_dir, run=0)
    return texts.merge_pages(read_table(spark, folder, "report_pages"), output_dir)
