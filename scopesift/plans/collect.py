"""Collection job: build a link list, a PDF store and a text store from captured pages and downloads.

The job writes ``links``, ``pdfs``, ``texts``, ``unreadable`` and ``rejects`` under its output directory.
Processing is incremental: each step derives its pending work from the stores, so a rerun after an
interruption or with newer captures copies and parses only new data. If the extractor has changed since
the last run, every PDF is parsed again.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scopesift.functions.pdf import PageExtractor, extractor_name, simple_pages
from scopesift.operators.crawl import CrawlResult, traverse_crawl
from scopesift.operators.downloads import (
    extract_download_texts,
    get_downloads_by_id,
    get_rejected_links,
    match_downloads,
)
from scopesift.operators.links import rejects
from scopesift.plans.texts import extract_texts
from scopesift.scratch import checkpoint
from scopesift.settings import CrawlSettings
from scopesift.sources.outputs import VersionedOutput
from scopesift.sources.stores import (
    UpsertStore,
    pdf_store,
    text_store,
    with_fingerprint,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrawlInputs:
    """Data recorded by a crawler: sites, page fetch attempts and report download attempts."""

    sites: DataFrame
    fetches: DataFrame
    downloads: DataFrame


@dataclass(frozen=True)
class CollectionResult:
    n_links: int
    pdfs: UpsertStore
    texts: UpsertStore
    rejects: DataFrame


def write_links(
    crawl: CrawlResult, output_dir: str, settings: CrawlSettings = CrawlSettings()
) -> tuple[DataFrame, int]:
    """Overwrite ``<output_dir>/links`` with the report links, one per line. Return the links and their count."""
    links = checkpoint(crawl.report_links())
    if (n_links := links.count()) < settings.min_links:
        log.warning(
            "Found only %d report links; at least %d are expected",
            n_links,
            settings.min_links,
        )
    VersionedOutput(links.sparkSession, f"{output_dir}/links").write_lines(
        links.select("url")
    )
    return links, n_links


def _store_pdfs(
    matched: DataFrame, downloads: DataFrame, output_dir: str
) -> UpsertStore:
    store = pdf_store(downloads.sparkSession, f"{output_dir}/pdfs")
    new_downloads = matched.filter("outcome = 'stored'").join(
        store.history(), "download_id", "left_anti"
    )
    store.upsert(
        with_fingerprint(
            get_downloads_by_id(downloads, new_downloads).dropDuplicates(
                ["download_id"]
            )
        )
    )
    return store


def download(links: DataFrame, downloads: DataFrame, output_dir: str) -> DataFrame:
    """Store each link's latest download, write links without one to rejects, and return all outcomes."""
    matched = checkpoint(match_downloads(links.select("url"), downloads, sizes=True))
    _store_pdfs(matched, downloads, output_dir)
    VersionedOutput(links.sparkSession, f"{output_dir}/rejects").write_table(
        rejects(matched, "download")
    )
    return matched


def _find_unextracted_pdfs(pdfs: UpsertStore, texts: UpsertStore) -> DataFrame:
    """Return the current PDFs that have no extracted text in the text store."""
    extracted = texts.read().filter("download_id is not null")
    pending = (
        pdfs.read().select("download_id").join(extracted, "download_id", "left_anti")
    )
    return pdfs.history(pending)


def collect(
    inputs: CrawlInputs,
    output_dir: str,
    settings: CrawlSettings = CrawlSettings(),
    extractor: PageExtractor = simple_pages,
    run: int = 1,
) -> CollectionResult:
    """Run the full collection job. Failed pages, downloads and files are recorded without failing the job."""
    spark = inputs.sites.sparkSession
    crawl = traverse_crawl(inputs.sites, inputs.fetches, settings)
    links, n_links = write_links(crawl, output_dir, settings)
    matched = checkpoint(match_downloads(links.select("url"), inputs.downloads))
    pdfs = _store_pdfs(matched, inputs.downloads, output_dir)
    texts = text_store(spark, f"{output_dir}/texts")
    extractor_state = VersionedOutput(spark, f"{output_dir}/extractor")
    current_extractor = {"name": extractor_name(extractor)}
    previous_extractor = (
        extractor_state.read_json("extractor") if extractor_state.live() else None
    )
    pending = (
        _find_unextracted_pdfs(pdfs, texts)
        if previous_extractor in (None, current_extractor)
        else pdfs.read()
    )
    extracted = extract_texts(
        pending.select("filename", "download_id", "url", "content"),
        output_dir,
        extractor,
        run,
    )
    if previous_extractor != current_extractor:
        extractor_state.write_json("extractor", current_extractor)
    failures = crawl.page_rejects(inputs.fetches).union(
        get_rejected_links(matched, extracted)
    )
    return CollectionResult(
        n_links,
        pdfs,
        texts,
        VersionedOutput(spark, f"{output_dir}/rejects").write_table(failures),
    )


def quarantine(
    inputs: CrawlInputs,
    output_dir: str,
    settings: CrawlSettings = CrawlSettings(),
    extractor: PageExtractor = simple_pages,
) -> DataFrame:
    """Write only the ``rejects`` output of ``collect``, as a retry list, without storing any PDFs or texts."""
    crawl = traverse_crawl(inputs.sites, inputs.fetches, settings)
    matched = checkpoint(match_downloads(crawl.link_urls(), inputs.downloads))
    texts = extract_download_texts(
        inputs.downloads, matched.filter("outcome = 'stored'"), extractor
    )
    failures = crawl.page_rejects(inputs.fetches).union(
        get_rejected_links(matched, texts)
    )
    return VersionedOutput(matched.sparkSession, f"{output_dir}/rejects").write_table(
        failures
    )
