"""Track the collection status of each listed company's reports by year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.operators import links
from scopesift.operators.crawl import CrawlResult
from scopesift.operators.relational import join_lookup
from scopesift.scratch import checkpoint
from scopesift.settings import CrawlSettings

# Maps a link's outcome to the reason it produced no text, ordered from the latest pipeline stage to the earliest.
_STATUS_BY_OUTCOME = {
    "stored": "bad_pdf",
    "overwritten": "overwritten",
    "failed": "failed",
    "missing": "missing",
}


def report_coverage(
    crawl: CrawlResult,
    matched: DataFrame,
    labeled: DataFrame,
    fetches: DataFrame,
    settings: CrawlSettings = CrawlSettings(),
) -> DataFrame:
    """Return (company_url, year, n_links, n_texts, label, status) for every listed company and target year.

    ``matched`` has each link's outcome, and ``labeled`` has the url and label of each collected text. A link
    is assigned to the last target year in its URL. The status is 'collected', or else the failure reason of the
    link that progressed furthest. A year with no links is 'no_link' if the company's page was captured and
    'no_page' otherwise.
    """
    labels = labeled.groupBy("url").agg(F.max("label").alias("label"))
    link_outcomes = checkpoint(
        matched.select("url", "outcome").join(labels, "url", "left")
    )
    company_links = crawl.paths.select("company_url", "url").distinct()
    year = F.regexp_extract(
        "url", f"(?s)^.*({'|'.join(map(str, settings.years))})", 1
    ).cast("int")
    outcome_rank = F.array_position(
        F.lit(list(_STATUS_BY_OUTCOME)), F.col("outcome")
    ).cast("int")
    yearly_stats = (
        join_lookup(company_links, link_outcomes, ["url"], spread=["company_url"])
        .groupBy("company_url", year.alias("year"))
        .agg(
            F.count("*").alias("n_links"),
            F.count("label").alias("n_texts"),
            F.max("label").alias("label"),
            F.element_at(
                F.lit(list(_STATUS_BY_OUTCOME.values())), F.min(outcome_rank)
            ).alias("loss"),
        )
    )
    companies = links.with_captured(
        crawl.companies.select("company_url").distinct(), fetches, "company_url"
    )
    status = F.expr(
        "case when n_texts > 0 then 'collected' else nvl(loss, if(captured, 'no_link', 'no_page')) end"
    )
    return (
        companies.withColumn("year", F.explode(F.lit(list(settings.years))))
        .join(yearly_stats, ["company_url", "year"], "left")
        .fillna(0, ["n_links", "n_texts"])
        .select(
            "company_url", "year", "n_links", "n_texts", "label", status.alias("status")
        )
    )
