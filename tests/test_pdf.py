import importlib.util
import tracemalloc

import pytest

from scopesift.errors import InputError
from scopesift.functions.pdf import layout_extractor, simple_pages
from scopesift.operators.downloads import extract_pages
from scopesift.operators.relational import create_local_table
from tests.support import make_pdf

PAGES = [["(a) \\ b ) Tj", " é – €5 ", ""], [], ["endstream", "3 0 obj", "[x] TJ"]]
EXPECTED_TEXTS = ["(a) \\ b ) Tj\n é – €5 \n", "", "endstream\n3 0 obj\n[x] TJ"]

# Synthetic, deliberately corrupted files.
INVALID_PDFS = {
    "null": None,
    "empty": b"",
    "html": b"<html>Sign in</html>",
    "prefixed": b" " + make_pdf(PAGES),
    "cut off": make_pdf(PAGES)[:-7],
    "bad deflate": make_pdf(PAGES, deflate=True).replace(b"x\x9c", b"x\x00", 1),
    "bad length": make_pdf([["a"]]).replace(b"/Length 12", b"/Length 99"),
    "lost page": make_pdf([["a"]]).replace(b"[3 0 R]", b"[9 0 R]"),
    "cycle": make_pdf([["a"]]).replace(b"[3 0 R]", b"[2 0 R]"),
    "kerned": make_pdf([["abc"]]).replace(b"(abc) Tj", b"[(a)] TJ"),
}


@pytest.mark.parametrize("deflate", [False, True])
@pytest.mark.parametrize("backwards", [False, True])
def test_extracts_unescaped_text_in_page_tree_order(deflate, backwards):
    assert simple_pages(make_pdf(PAGES, deflate, backwards)) == EXPECTED_TEXTS


def test_parses_octal_escapes_and_balanced_parentheses():
    assert simple_pages(
        make_pdf([["12345678"]]).replace(b"12345678", rb"\351(ok)")
    ) == ["é(ok)"]


def test_pdf_without_pages_returns_empty_list():
    assert simple_pages(make_pdf([])) == []


def test_invalid_pdf_produces_error_row_without_failing_job(spark):
    files_df = create_local_table(
        spark,
        [*INVALID_PDFS.items(), ("fine", make_pdf(PAGES))],
        "name string, content binary",
    )
    rows_by_name = {row.name: row for row in extract_pages(files_df).collect()}
    assert tuple(rows_by_name.pop("fine")) == ("fine", EXPECTED_TEXTS, None, 3)
    assert {
        name
        for name, row in rows_by_name.items()
        if row.error and row.pages is row.n_pages is None
    } == set(INVALID_PDFS)


def test_worker_memory_is_bounded_during_extraction(spark):
    def report_memory_usage(content):
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if content.startswith(b"more"):
            tracemalloc.start()
        else:
            tracemalloc.stop()
        return [str(allocated_bytes)]

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    files_df = spark.range(0, 600, 1, 1).selectExpr(
        "binary(repeat(if(id < 599, 'more', 'last'), 1 << 16)) as content"
    )
    assert (
        max(
            int(row.pages[0])
            for row in extract_pages(files_df, report_memory_usage).collect()
        )
        < 32 << 20
    )


def test_supports_custom_extractor(spark):
    files_df = create_local_table(spark, [(b"one\ftwo",)], "content binary")
    assert extract_pages(
        files_df, lambda data: data.decode().split("\f")
    ).first().pages == ["one", "two"]


def test_invalid_unicode_fails_only_affected_file(spark):
    files_df = create_local_table(spark, [(b"fine",), (b"\xff",)], "content binary")
    extracted_df = extract_pages(
        files_df, lambda data: [data.decode(errors="surrogateescape")]
    )
    assert [row.pages for row in extracted_df.collect()] == [["fine"], None]


def test_layout_extractor_raises_when_pdfplumber_is_missing(monkeypatch):
    monkeypatch.setattr(importlib.util, "find_spec", lambda name: None)
    with pytest.raises(InputError, match="pdfplumber"):
        layout_extractor()


def test_ignores_long_padding_after_trailer():
    assert (
        simple_pages(make_pdf(PAGES) + b"\n" * 100_000 + b"startxref") == EXPECTED_TEXTS
    )
