"""Tests for assembling reports from extracted pages. All page texts are synthetic."""

import pytest

from scopesift.operators import pages
from scopesift.operators.relational import create_local_table
from scopesift.queries import corpus, corpus_sql
from scopesift.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    get_shuffle_row_counts,
    run_sql,
    write_tables,
)


def make_page_records():
    return [
        (10 * n + page, f"{n}.pdf", page, 3, at(n), f"scope {page}")
        for n in range(20)
        for page in (1, 2, 3)
    ]


def make_repeated_page_records(n_records):
    """Return page records for a two-page report that was extracted repeatedly."""
    return [
        (1000 + i, "polled.pdf", 1 + i % 2, 2, at(i // 4), f"take {i} of scope 3")
        for i in range(n_records)
    ]


def count_shuffled_text_rows(df) -> list[int]:
    df.collect()
    return get_shuffle_row_counts(df, "page_text|valueWith|buf:")


def test_pages_of_unskewed_reports_are_shuffled_once(spark, tmp_path):
    folder = write_tables(tmp_path, report_pages=make_page_records())
    evidence_df = corpus.evidence_pages(spark, folder)
    assert count_shuffled_text_rows(evidence_df) == [60]
    assert (
        "Union" not in get_physical_plan(evidence_df).partition("== Initial Plan ==")[0]
    )


def test_repeatedly_extracted_pages_are_deduplicated_before_shuffle(spark, tmp_path):
    folder = write_tables(
        tmp_path, report_pages=make_page_records() + make_repeated_page_records(3000)
    )
    evidence_df = corpus.evidence_pages(spark, folder)
    assert sorted(count_shuffled_text_rows(evidence_df)) == [1, 2, 60]
    assert_same_rows(evidence_df, run_sql(folder, corpus_sql.EVIDENCE_PAGES))


@pytest.mark.parametrize("n_crowded", [0, 1, 100])
def test_edge_case_records_produce_same_reports_regardless_of_skew_handling(
    spark, monkeypatch, n_crowded
):
    monkeypatch.setattr(pages, "_MAX_RECORDS", 0)
    monkeypatch.setattr(pages, "_MAX_CROWDED_REPORTS", n_crowded)
    records = [
        (1, "a.pdf", 1, 2, at(0), "old"),
        (2, "a.pdf", 1, 2, at(3), None),
        (3, "a.pdf", 2, 2, at(1), "twice"),
        (3, "a.pdf", 2, 2, at(1), "twice"),
        (4, None, 1, 1, at(2), "loses the tie"),
        (5, None, 1, 1, at(2), "nameless"),
        (6, "", None, None, at(4), "unnumbered"),
        (7, "b.pdf", 2**31 - 1, 1, at(5), ""),
    ]
    reports_df = pages.assemble_reports(
        create_local_table(spark, records, SCHEMAS["report_pages"])
    )
    expected = [
        ("a.pdf", 2, True, at(1), "\ntwice\n"),
        (None, 1, True, at(2), "nameless\n"),
        ("", 1, None, at(4), "unnumbered\n"),
        ("b.pdf", 1, False, at(5), "\n"),
    ]
    assert_same_rows(reports_df.drop("pages"), expected)
    assert (
        pages.assemble_reports(
            create_local_table(spark, [], SCHEMAS["report_pages"])
        ).count()
        == 0
    )
