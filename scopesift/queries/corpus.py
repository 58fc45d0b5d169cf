"""Queries on the corpus of report texts: excerpts, rule labels, datasets and disclosure statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions.filenames import (
    parse_filename_metadata,
    detect_filename_pattern,
)
from scopesift.operators import disclosure, estimates, labeling, pages, rule_audit
from scopesift.plans import label
from scopesift.plans.classify import classify_corpus
from scopesift.queries import inputs
from scopesift.scratch import new_scratch_path
from scopesift.sources.tables import read_table


def _load_texts(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.decode_corpus(inputs.corpus(spark, folder)).filter("error is null")


def _load_records(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.build_labeled_records(inputs.corpus(spark, folder))


def scan_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly decode each text file and return its text or the decoding error."""
    decoded = labeling.decode_corpus(read_table(spark, folder, "text_files"))
    return decoded.selectExpr(
        "filename", "text", "bigint(length(text)) as n_chars", "error"
    )


def parse_filenames(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the company, exchange and year from each filename."""
    filename = F.col("filename")
    metadata_cols = parse_filename_metadata(filename) | {
        "pattern": detect_filename_pattern(filename)
    }
    files = read_table(spark, folder, "text_files").withColumns(metadata_cols)
    return files.select(
        "filename", "company_name", "exchange", "year", "pattern", "original_filename"
    )


def extract_excerpts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the excerpt at each report's highest-priority emissions keyword."""
    excerpts = labeling.with_excerpts(_load_texts(spark, folder))
    return excerpts.select("filename", "anchor", "position", "text_excerpt")


def label_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write every report's metadata, excerpt and rule label as a table."""
    return label.label_corpus(
        inputs.corpus(spark, folder), new_scratch_path(spark, "labels")
    )


def build_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write a class-balanced, shuffled, rule-labelled CSV of excerpts and return its rows."""
    dataset = label.build_dataset(
        inputs.corpus(spark, folder), new_scratch_path(spark, "dataset")
    )
    record_cols = (
        "company_name",
        "exchange",
        "year",
        "text_excerpt",
        "original_filename",
    )
    return dataset.rows.select("label", "draw_no", "position", *record_cols)


def refresh_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label the corpus, relabel only the newly extracted reports, and show which labels changed."""
    output_dir = new_scratch_path(spark, "labels")
    label.refresh_labels(inputs.corpus(spark, folder), output_dir)
    reports = pages.assemble_reports(read_table(spark, folder, "report_pages"))
    refreshed = label.refresh_labels(pages.as_text_files(reports), output_dir)
    return refreshed.select("filename", "label", "reason", "previous_label", "change")


def labeling_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count all text files by outcome and anchor, and flag whether the minimum file count is met."""
    return rule_audit.count_outcomes(labeling.label_files(inputs.corpus(spark, folder)))


def missed_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Flag reports labelled 0 only because the disclosure appears after their first 'scope' passage."""
    return rule_audit.find_missed_disclosures(_load_texts(spark, folder))


def lexicon_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each lexicon phrase matches, matches only inside words, and determines the label."""
    return rule_audit.count_phrase_hits(
        labeling.with_excerpts(_load_texts(spark, folder))
    )


def evidence_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Label reports directly from their extracted pages and locate the pages containing the evidence."""
    return pages.locate_evidence(
        pages.assemble_reports(read_table(spark, folder, "report_pages"))
    )


def disclosure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of reports that disclose Scope 3 emissions by exchange and year, with totals."""
    return disclosure.compute_disclosure_rates(_load_records(spark, folder))


def company_disclosure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's disclosure status, first disclosure year and number of missing years."""
    return disclosure.compute_company_history(_load_records(spark, folder))


def disclosure_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """The companies that start, keep or drop Scope 3 reporting, per exchange and year."""
    return disclosure.compute_transitions(_load_records(spark, folder))


def classify_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Score every report with the saved classifier and write the predictions as a table."""
    model = inputs.load_saved_classifier(spark, folder)
    return classify_corpus(
        inputs.corpus(spark, folder), model, new_scratch_path(spark, "predictions")
    )


def rule_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the saved classifier and the keyword rule, by exchange and rule reason."""
    scored = inputs.load_saved_classifier(spark, folder).score(
        _load_records(spark, folder)
    )
    return rule_audit.compute_model_agreement(scored)


def approx_report_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of report length, anchor position and excerpt length per exchange."""
    excerpts = labeling.extract_file_excerpts(inputs.corpus(spark, folder))
    return estimates.estimate_length_percentiles(excerpts.filter("error is null"))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent unigrams and bigrams in the full text of all reports using a sketch."""
    return estimates.estimate_frequent_terms(
        _load_texts(spark, folder), inputs.load_term_rules(spark, folder)
    )
