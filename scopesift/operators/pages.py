"""Assemble reports from a log of extracted pages that contains out-of-order and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.functions.filenames import text_name
from scopesift.functions.rule import to_search_text
from scopesift.functions.text import contains_any, join_pages
from scopesift.operators.labeling import with_excerpts, with_rule_label
from scopesift.settings import LabelingSettings

# A report is skewed if its record count exceeds either 2 * pages + _SPARE_RECORDS or _MAX_RECORDS.
_SPARE_RECORDS = 64
_MAX_RECORDS = 4096
_MAX_CROWDED_REPORTS = 100_000


def _get_latest_pages(records: DataFrame) -> DataFrame:
    """Deduplicate to one row per report page, keeping the latest text.

    Unless the records are already partitioned by report, this uses partial aggregation, so superseded
    and duplicate records of a page are dropped map-side, however many there are.
    """
    return records.groupBy("filename", "page_no").agg(
        F.max_by("page_text", F.struct("extracted_at", "record_id")).alias("page_text"),
        F.max("page_count").alias("page_count"),
        F.min("extracted_at").alias("first_extracted_at"),
    )


def _find_skewed_reports(records: DataFrame) -> DataFrame:
    """Return the file names, as ``_crowded``, of a bounded number of very long or repeatedly extracted reports.

    Any skewed report excluded by the limit holds less than 1 / ``_MAX_CROWDED_REPORTS`` of the records.
    """
    report_sizes = records.groupBy("filename").agg(
        F.count("*").alias("n"), F.max("page_no").alias("last_page")
    )
    skewed = report_sizes.filter(
        f"n > least(2L * last_page + {_SPARE_RECORDS}, {_MAX_RECORDS})"
    )
    return (
        skewed.orderBy(F.desc("n"), "filename")
        .limit(_MAX_CROWDED_REPORTS)
        .selectExpr("filename as _crowded")
    )


def assemble_reports(records: DataFrame) -> DataFrame:
    """Return one row per report: filename, n_pages, complete, completed_at, pages and text.

    A report is complete when it has every page from 1 to the maximum page count in any of its
    records. ``completed_at`` is the latest of its pages' first extraction times. Only the latest
    pages of one report are ever collected into a group, and that group is the output row itself.

    A non-skewed report's records are shuffled once, by file name. Those of a skewed report would overload
    one task, so they are deduplicated per page first. Detecting skew takes one extra scan of the records.
    """
    skewed = F.broadcast(_find_skewed_reports(records))
    join_condition = F.expr("filename <=> _crowded")
    non_skewed_records = records.join(skewed, join_condition, "left_anti").repartition(
        "filename"
    )
    return _assemble(non_skewed_records).union(
        _assemble(records.join(skewed, join_condition, "left_semi"))
    )


def _assemble(records: DataFrame) -> DataFrame:
    pages_in_range_sql = (
        "filter(pages.page_no, number -> number between 1 and page_count)"
    )
    return (
        _get_latest_pages(records)
        .groupBy("filename")
        .agg(
            F.sort_array(F.collect_list(F.struct("page_no", "page_text"))).alias(
                "pages"
            ),
            F.max("page_count").alias("page_count"),
            F.max("first_extracted_at").alias("completed_at"),
        )
        .select(
            "filename",
            F.size("pages").alias("n_pages"),
            F.expr(f"size({pages_in_range_sql}) >= page_count").alias("complete"),
            "completed_at",
            "pages",
            join_pages(F.col("pages.page_text")).alias("text"),
        )
    )


def as_text_files(reports: DataFrame) -> DataFrame:
    """Convert complete reports named '*.pdf' to text files: filename, n_pages and UTF-8 content."""
    return reports.filter(
        F.col("complete") & F.col("filename").endswith(".pdf")
    ).select(
        text_name(F.col("filename")).alias("filename"),
        "n_pages",
        F.col("text").cast("binary").alias("content"),
    )


def locate_evidence(
    reports: DataFrame, rules: LabelingSettings = LabelingSettings()
) -> DataFrame:
    """Label assembled reports, and find the first page with the anchor and the pages that mention Scope 3."""
    labeled = with_rule_label(with_excerpts(reports, rules.excerpt), rules.lexicon)
    normalized_pages = F.transform(
        "pages",
        lambda page: page.withField("page_text", to_search_text(page.page_text)),
    )
    anchor_pages = F.filter(
        "pages", lambda page: page.page_text.contains(F.col("anchor"))
    )
    scope3_pages = F.filter(
        "pages", lambda page: contains_any(page.page_text, rules.lexicon.scope3)
    )
    return (
        labeled.withColumn("pages", normalized_pages)
        .withColumn("first_hit", F.get(anchor_pages, 0))
        .select(
            "filename",
            "anchor",
            F.col("first_hit.page_no").alias("anchor_page"),
            F.instr("first_hit.page_text", F.col("anchor")).alias("page_position"),
            "label",
            scope3_pages["page_no"].alias("scope3_pages"),
        )
    )
