"""Streaming jobs for link discovery, PDF ingestion and report assembly during a crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions.urls import response_error, is_successful_response
from scopesift.operators import crawl, downloads, links, pages
from scopesift.plans.texts import upsert_texts
from scopesift.scratch import checkpoint
from scopesift.settings import CrawlSettings
from scopesift.sources.stores import (
    UpsertStore,
    pdf_store,
    text_store,
    with_fingerprint,
)
from scopesift.sources.tables import SCHEMAS
from scopesift.streaming.job import StreamJob


class LinkDiscovery(StreamJob):
    """Finds report links in a stream of page fetches and records when each first became reachable.

    A listing and the company page that it links to may arrive in either order and months apart. A
    stream-stream join would have to keep every fetch in state and join them many-to-many. Instead,
    both hops are stored as deduplicated tables with first-seen timestamps, and each micro-batch
    recomputes the join only for the companies that it affects.
    """

    def __init__(
        self, sites_df: DataFrame, output: str, rules: CrawlSettings = CrawlSettings()
    ):
        super().__init__(sites_df.sparkSession, output)
        self.sites, self.rules = sites_df, rules
        self.listings = self._first_sightings(
            "listings", ["company_url", "base_url"], "listed_at"
        )
        self.offers = self._first_sightings(
            "offers", ["company_url", "href"], "offered_at"
        )
        self.links = self._first_sightings("links", ["url"], "discovered_at")

    def _first_sightings(
        self, name: str, key_cols: list[str], timestamp_col: str
    ) -> UpsertStore:
        schema = ", ".join(
            [*(f"{column} string" for column in key_cols), f"{timestamp_col} timestamp"]
        )
        return UpsertStore(
            self.spark,
            f"{self.output}/{name}",
            schema,
            key_cols,
            prefer=[F.asc(timestamp_col)],
        )

    @staticmethod
    def _earliest(df: DataFrame, store: UpsertStore, timestamp_col: str) -> DataFrame:
        return df.groupBy(*store.key).agg(
            F.min(timestamp_col).alias(store.schema.names[-1])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        url = F.col("url")
        is_relevant = is_successful_response() & (
            url.contains(self.rules.directory_marker)
            | url.contains(self.rules.company_marker)
        )
        parsed_df = checkpoint(
            links.with_hrefs(
                batch_df.filter(is_relevant), "fetch_id", "url", "fetched_at", "status"
            )
        )
        new_listings_df = crawl.extract_company_listings(
            self.sites, parsed_df, self.rules
        )
        new_listings_df = self.listings.upsert(
            self._earliest(new_listings_df, self.listings, "fetched_at")
        )
        candidates_df = crawl.extract_report_candidates(parsed_df, self.rules)
        candidates_df = self.offers.upsert(
            self._earliest(candidates_df, self.offers, "fetched_at")
        )

        affected_companies_df = (
            new_listings_df.select("company_url")
            .union(candidates_df.select("company_url"))
            .distinct()
        )
        listings_df = checkpoint(self.listings.read(affected_companies_df))
        paths_df = crawl.build_link_paths(
            listings_df, self.offers.read(affected_companies_df), self.rules
        )
        paths_df = paths_df.withColumn(
            "complete_at", F.greatest("listed_at", "offered_at")
        )
        self.links.upsert(self._earliest(paths_df, self.links, "complete_at"))

    def current(self) -> DataFrame:
        return self.links.read()


class PdfIngestion(StreamJob):
    """Stores the latest successful download per file name and records failures in a separate table."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.pdfs = pdf_store(spark, f"{output}/pdfs")
        schema = "download_id bigint, url string, fetched_at timestamp, error string"
        self.failures = UpsertStore(
            spark, f"{output}/failures", schema, ["download_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        attempts_df = checkpoint(
            batch_df.select("url", "status", *downloads.RECENCY_COLUMNS)
        )
        latest_df = downloads.get_downloads_by_id(
            batch_df, downloads.get_latest_per_filename(attempts_df)
        )
        self.pdfs.upsert(with_fingerprint(latest_df.dropDuplicates(["download_id"])))
        failed_df = attempts_df.filter(~is_successful_response().eqNullSafe(True))
        failed_df = failed_df.withColumn("error", response_error(F.col("status")))
        self.failures.upsert(failed_df.select(*self.failures.schema.names).distinct())

    def current(self) -> DataFrame:
        return self.pdfs.read()


class ReportAssembly(StreamJob):
    """Publishes a report once all its pages have arrived, and again whenever one is corrected.

    Corrections may arrive at any time, so all pages must be retained. They are stored in a table rather
    than in streaming state, and each micro-batch assembles only the reports that it affects. A report that
    is incomplete, or becomes so because its page count increased, appears in ``reports`` with null text.
    Complete reports are also upserted into ``texts``, which keeps each report's last complete text.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.pages = UpsertStore(
            spark, f"{output}/pages", SCHEMAS["report_pages"], ["record_id"]
        )
        schema = "filename string, n_pages int, text string, completed_at timestamp, n_superseded bigint"
        self.reports = UpsertStore(spark, f"{output}/reports", schema, ["filename"])
        self.texts = text_store(spark, f"{output}/texts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_pages_df = self.pages.upsert(batch_df.dropDuplicates(["record_id"]))
        page_history_df = self.pages.history(new_pages_df.select("filename").distinct())
        record_counts_df = page_history_df.groupBy("filename").agg(
            F.count_distinct("record_id").alias("n_records")
        )
        reports_df = self.reports.upsert(
            pages.assemble_reports(page_history_df)
            .join(record_counts_df, "filename")
            .withColumn("n_superseded", F.col("n_records") - F.col("n_pages"))
            .withColumn("text", F.when(F.col("complete"), F.col("text")))
        )
        flagged_reports_df = reports_df.withColumn(
            "complete", F.col("text").isNotNull()
        )
        upsert_texts(
            pages.as_text_files(flagged_reports_df), self.output, run=batch_id + 1
        )

    def current(self) -> DataFrame:
        return self.reports.read().filter("text is not null")
