"""Tests for all text operators on null, empty and very long texts, duplicate rows, column conflicts and empty input."""

from collections import Counter

import pytest

from scopesift.llm.encoding import encode_documents
from scopesift.llm.licenses import scan_licenses
from scopesift.llm.packing import pack_documents
from scopesift.llm.passages import deduplicate_passages
from scopesift.llm.personal_data import find_personal_data
from scopesift.llm.quality_classifier import fit_quality
from scopesift.llm.quality_rules import apply_quality_rules
from scopesift.llm.simhash import near_duplicate_groups
from scopesift.llm.toxicity import fit_toxicity
from tests.llm.support import (
    collect_sorted_by_id,
    unpack_token_ids,
    labels,
    generate_text,
    table,
    with_conflicting_columns,
)

NULL, EMPTY, BLANK, REPEATED = 1, 2, 3, 4
EDGE_CASE_ROWS = [
    (NULL, None, "en", "web", None),
    (EMPTY, "", None, None, 0),
    (BLANK, " \n\t", "en", "web", 3),
    *[(REPEATED, generate_text(1, 80), "en", "web", 1)] * 2,
    (5, generate_text(2, 200_000), "en", None, None),
    (6, "x" * 1_200_000, None, "web", 1),
    (7, "İß漢字 😀\u00a0\u2003\x00\x85 <|endoftext|> " * 30, "zh", "web", 1),
    (-(1 << 63), generate_text(3, 80), "en", "web", 1),
    ((1 << 63) - 1, "### " * 80, "en", "web", 1),
    (None, generate_text(4, 80), None, None, None),
    (None, None, None, None, None),
]
EDGE_CASE_LABELS = [
    *[(REPEATED, 1)] * 2,
    (5, 1),
    (6, 0),
    (7, None),
    (NULL, 0),
    ((1 << 63) - 1, 0),
    (None, 1),
    (99, 0),
]

# Each operator, paired with its expected output for null or empty text.
OPERATORS = {
    "personal data": (
        lambda docs_df, *_: find_personal_data(docs_df),
        {"spans": [], "redacted": None},
    ),
    "quality": (
        lambda docs_df, labels_df, _: fit_quality(docs_df, labels_df).score(docs_df),
        {"score": 0.0, "predicted": 0},
    ),
    "encoding": (
        lambda docs_df, _, vocabulary: encode_documents(docs_df, vocabulary),
        {"ids": [], "n_chunks": 0},
    ),
    "passages": (
        lambda docs_df, *_: deduplicate_passages(docs_df),
        {"passages": [], "n_removed_words": 0},
    ),
    "simhash": (
        lambda docs_df, *_: near_duplicate_groups(docs_df),
        {"fingerprint": 0, "component_id": NULL},
    ),
    "toxicity": (
        lambda docs_df, labels_df, _: fit_toxicity(docs_df, labels_df).score(docs_df),
        {"predicted": 0},
    ),
    "rules": (
        lambda docs_df, *_: apply_quality_rules(docs_df),
        {"n_words": 0, "base_failed": True, "kept": False},
    ),
    "licences": (
        lambda docs_df, *_: scan_licenses(docs_df),
        {"license": None, "coverage": 0.0, "matches": []},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_input_row(spark, vocabulary, name):
    operator, expected_defaults = OPERATORS[name]
    rows = collect_sorted_by_id(
        operator(
            with_conflicting_columns(table(spark, EDGE_CASE_ROWS)),
            labels(spark, EDGE_CASE_LABELS),
            vocabulary,
        )
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    null_row, empty_row, _, first_duplicate, second_duplicate = rows[1:6]
    assert (
        {key: null_row[key] for key in expected_defaults}
        == {key: empty_row[key] for key in expected_defaults}
        == expected_defaults
    )
    assert first_duplicate == second_duplicate


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, vocabulary, name):
    assert (
        OPERATORS[name][0](table(spark, []), labels(spark, []), vocabulary).collect()
        == []
    )


def test_every_row_is_packed(spark, vocabulary):
    pieces = pack_documents(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), vocabulary
    ).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert [
        unpack_token_ids(piece) for piece in pieces if piece.doc_id in (NULL, EMPTY)
    ] == [[1], [1]]
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )
    assert pack_documents(table(spark, []), vocabulary).collect() == []


def test_invalid_utf8_is_encoded_as_replacement_characters(
    spark, vocabulary, tokenizer
):
    # Synthetic test data: deliberately malformed UTF-8.
    docs_df = spark.sql("select 1 as doc_id, cast(x'61ff20c3' as string) as text")
    assert (
        encode_documents(docs_df, vocabulary).first().ids
        == tokenizer.encode("a\ufffd \ufffd").ids
    )
