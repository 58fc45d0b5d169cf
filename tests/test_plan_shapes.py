"""Tests for physical plan properties that determine whether a query scales to large data."""

import re

import pytest

from scopesift.operators import relational
from scopesift.queries.catalog import QUERIES
from scopesift.sources import storage
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def plan(spark, awkward, monkeypatch):
    """Return a function that gets a query's physical plan with small-table repartitioning disabled."""
    monkeypatch.setattr(storage, "holds_less_than", lambda *_: False)
    return lambda name: get_physical_plan(QUERIES[name](spark, awkward))


@pytest.mark.parametrize(
    "name",
    [
        "scan_text_corpus",
        "parse_filenames",
        "extract_excerpts",
        "rule_labels",
        "normalize_text",
        "excerpt_terms",
        "tfidf_features",
        "validate_label_files",
    ],
)
def test_row_level_queries_have_no_shuffle_or_python_udf(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("extract_excerpts", "lower("),
        ("extract_links", "regexp_extract_all("),
        ("screen_report_links", "ArrowEvalPython"),
        ("excerpt_terms", "regexp_extract_all("),
        ("tfidf_vocabulary", "regexp_extract_all("),
        ("tfidf_features", "regexp_extract_all("),
        ("rule_model_agreement", "regexp_extract_all("),
        ("embed_excerpts", "regexp_extract_all("),
    ],
)
def test_optimiser_does_not_duplicate_expensive_expressions(plan, name, step):
    assert plan(name).count(step) == 1


def test_passage_extraction_has_no_python_udf(plan):
    assert not re.search("Python|Arrow", plan("missed_disclosures"))


@pytest.mark.parametrize(
    "name",
    ["parse_filenames", "seed_fetch_outcomes", "crawl_funnel", "balanced_sample"],
)
def test_metadata_queries_prune_document_columns(plan, name):
    assert not re.search("(content|html|text_excerpt)#", plan(name))


@pytest.mark.parametrize(
    "name",
    ["balanced_sample", "random_undersample", "shuffle_rows", "stratified_folds"],
)
def test_row_number_windows_are_partitioned_by_bucket(plan, name):
    windows = re.findall(
        r"row_number\(\) windowspecdefinition\((.*?)specifiedwindowframe", plan(name)
    )
    assert windows and all("_bucket" in window for window in windows)


@pytest.mark.parametrize(
    "name",
    [
        "collect_reports",
        "download_reports",
        "extract_report_texts",
        "collection_rejects",
        "resume_collection",
        "disclosure_by_industry",
        "balanced_sample",
        "screen_report_links",
        "crawl_reachability",
        "smote_oversample",
        "calibrate_svm_scores",
        "misclassified_excerpts",
    ],
)
def test_results_are_unchanged_when_broadcast_is_disabled(
    spark, awkward, monkeypatch, name
):
    expected = QUERIES[name](spark, awkward).toArrow()
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    assert_same_rows(QUERIES[name](spark, awkward), expected)
