"""Unit tests for excerpt extraction, filename parsing, rule-based labelling and text normalisation."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scopesift.functions.filenames import parse_filename_metadata, parse_year
from scopesift.functions.text import decode_utf8, normalize, tokenize
from scopesift.functions.urls import url_filename
from scopesift.operators.labeling import with_excerpts, with_rule_label
from scopesift.operators.relational import create_local_table
from scopesift.operators.rule_audit import extract_all_passages
from scopesift.operators.terms import with_terms
from scopesift.queries.text_sql import PHRASES
from scopesift.settings import ExcerptSettings, Lexicon, TokenizerSettings


def table(spark, values, schema="text string"):
    return create_local_table(spark, [(value,) for value in values], schema)


def evaluate_expression(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_excerpt_extraction_edge_cases(spark):
    cases = {
        "Climate first, then Scope 3": "Scope 3",
        "scope" + "x" * 2000: "scope" + "x" * 495,
        "scope"
        + "x" * 100
        + "\n\n"
        + "x" * 600
        + "\n\nmore": "scope"
        + "x" * 100
        + "\n\n"
        + "x" * 600,
        "scope"
        + "x" * 494
        + "\n\n"
        + "y" * 50
        + "\n\n": "scope"
        + "x" * 494
        + "\n\n"
        + "y" * 50,
        "scope" + "x" * 495 + "\n\n" + "y" * 50 + "\n\n": "scope" + "x" * 495,
        "scope" + "x" * 990 + " " * 20 + "y\n\n": "scope" + "x" * 990 + " " * 5,
        "x" * 1000: "x" * 1000,
        "x" * 1001: "x" * 1000 + "...",
        "İİ scope of it\x1f\xa0": "ope of it",
        "": "",
    }
    assert evaluate_expression(
        with_excerpts(table(spark, cases)), "text_excerpt"
    ) == list(cases.values())


WORDS = st.sampled_from(
    ["scope", "SCOPE", "İ", "𝔸", "x", " ", "\n", "\n\n", "\x85", "\x1c"]
)


def collect_passages(spark, texts, settings):
    files_df = create_local_table(spark, enumerate(texts), "filename int, text string")
    passages_by_file = [[] for _ in texts]
    for row in sorted(extract_all_passages(files_df, settings).collect()):
        passages_by_file[row.filename].append(row[1:])
    return passages_by_file


def find_reference_passages(text, settings):
    lower_text = text.lower()
    for start in (
        offset
        for offset in range(len(lower_text))
        if lower_text.startswith("scope", offset)
    ):
        end = max(
            lower_text.find("\n\n", start + settings.min_chars),
            start + settings.min_chars,
        )
        yield start + 1, text[start:end].strip()[: settings.max_chars]


@given(
    st.lists(
        st.lists(WORDS, min_size=3, max_size=14).map("".join),
        min_size=100,
        max_size=100,
    )
)
def test_first_passage_matches_excerpt(spark, texts):
    settings = ExcerptSettings(min_chars=7, max_chars=11)
    for row, passages in zip(
        with_excerpts(table(spark, texts), settings).collect(),
        collect_passages(spark, texts, settings),
    ):
        assert passages[:1] == (
            [(row.position, row.text_excerpt)] if row.anchor else []
        )


@pytest.mark.parametrize(("min_chars", "max_chars"), [(0, 1), (3, 12), (9, 4), (7, 8)])
@given(
    texts=st.lists(
        st.lists(WORDS, min_size=4, max_size=30).map("".join),
        min_size=100,
        max_size=100,
    )
)
def test_passages_match_reference_implementation(spark, texts, min_chars, max_chars):
    settings = ExcerptSettings(min_chars=min_chars, max_chars=max_chars)
    assert collect_passages(spark, texts, settings) == [
        list(find_reference_passages(text, settings)) for text in texts
    ]


def test_long_text_passages_match_reference_across_block_boundaries(spark):
    rng = random.Random(0)
    fragments = [
        "scope",
        "İ" * 9,
        "𝔸",
        "\ufeff" * 30,
        "x" * 90,
        " " * 40,
        " " * 1500,
        "\n",
        "\n\n",
    ]
    texts = [
        "".join(rng.choices(fragments, [20, n % 2, 20, 9, 30, 9, 0.3, 3, n % 3], k=300))
        for n in range(60)
    ]
    for text, actual in zip(texts, collect_passages(spark, texts, ExcerptSettings())):
        expected = find_reference_passages(text, ExcerptSettings())
        assert [(pos, passage.rstrip()) for pos, passage in actual] == [
            (pos, passage.rstrip()) for pos, passage in expected
        ]


def test_many_anchors_before_distant_paragraph_break_take_linear_time(spark):
    (passages,) = collect_passages(
        spark, ["scope " * 20_000 + " " * 5_000_000 + "\n\n"], ExcerptSettings()
    )
    assert (len(passages), passages[-1][1]) == (20_000, "scope")


def test_default_lexicon_matches_reference_phrases():
    assert Lexicon().by_flag() == PHRASES and sum(map(len, PHRASES.values())) == 25


ALPHABET = "aZ09_ -.\t\n\x0b\x1c\x85\xa0\u2003\u2028\u200b\ufeffÉßİΣς½٣漢𝔸\u0301"


@given(st.lists(st.text(ALPHABET, min_size=1, max_size=12), min_size=100, max_size=100))
def test_normalize_and_tokenize_handle_unicode(spark, texts):
    collapsed = [" ".join(text.lower().split()) for text in texts]
    expected = [
        "".join(c for c in text if c.isalnum() or c in "_ ") for text in collapsed
    ]
    df = table(spark, texts)
    assert evaluate_expression(df, normalize(F.col("text"))) == expected
    assert evaluate_expression(df, tokenize(F.col("text"))) == [
        text.split() for text in expected
    ]


# Synthetic test data: valid and deliberately malformed UTF-8 byte sequences.
BYTE_FRAGMENTS = st.sampled_from(
    [
        b"a",
        b"\r",
        b"\n",
        b"\x00",
        b"\xc3\xa9",
        b"\xc3",
        b"\xc0\x80",
        b"\xf4\x90\x80\x80",
    ]
)


@given(
    st.lists(
        st.lists(BYTE_FRAGMENTS, max_size=4).map(b"".join), min_size=100, max_size=100
    )
)
def test_decode_utf8_matches_python_strict_decoding(spark, contents):
    def reference_decode(content):
        try:
            return content.decode().replace("\r\n", "\n").replace("\r", "\n")
        except UnicodeDecodeError:
            return None

    decoded = evaluate_expression(
        table(spark, contents, "content binary"), decode_utf8(F.col("content"))
    )
    assert decoded == [reference_decode(content) for content in contents]


@pytest.mark.parametrize(
    ("exchange_first", "expected"),
    [(True, ("ABC", "NYSE", "2020")), (False, ("NYSE", "ABC", "2020"))],
)
def test_exchange_and_ticker_order_is_configurable(spark, exchange_first, expected):
    filenames_df = table(spark, ["NYSE_ABC_2020.txt", "report_12_LSE_2021.txt"])
    parsed = filenames_df.withColumns(
        parse_filename_metadata(F.col("text"), exchange_first)
    ).collect()
    assert [row[1:4] for row in parsed] == [expected, ("UNK_12", "LSE", "2021")]


def test_parse_year_handles_unicode_digits(spark):
    filenames_df = table(
        spark, ["A_B_٢٠٢١.txt", "A_B_𝟐𝟎𝟐𝟐.txt", "A_B_0007.txt", "A_B_21.txt"]
    )
    assert evaluate_expression(
        filenames_df, parse_year(parse_filename_metadata(F.col("text"))["year"])
    ) == [2021, 2022, 7, None]


def test_url_filename_uses_last_segment_only_with_lowercase_pdf_extension(spark):
    urls = ["h/d/a%20b.pdf", "h/X.PDF", "h/.pdf", "x.pdf", "h/x.pdf\n", "h/x.pdf/"]
    filenames = evaluate_expression(table(spark, urls), url_filename(F.col("text")))
    assert filenames[0] == "a%20b.pdf"
    assert all(filename.startswith("report_") for filename in filenames[1:])


def test_rule_label_accepts_custom_lexicon(spark):
    excerpts_df = table(
        spark, ["Scope 1, 2, and 3 were reported"], "text_excerpt string"
    )
    assert evaluate_expression(with_rule_label(excerpts_df), "reason") == [
        "scope12_only"
    ]
    assert evaluate_expression(
        with_rule_label(excerpts_df, Lexicon(scope3=("and 3",), future=())), "label"
    ) == [1]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (TokenizerSettings(), ["scope", "emissions", "scope emissions"]),
        (
            TokenizerSettings(min_token_chars=1, max_words=1),
            ["scope", "3", "emissions"],
        ),
        (TokenizerSettings(stop_words=(), max_words=1), ["scope", "and", "emissions"]),
    ],
)
def test_term_extraction_respects_tokenizer_settings(spark, rules, expected):
    excerpts_df = table(spark, ["Scope 3 and emissions"], "text_excerpt string")
    assert evaluate_expression(with_terms(excerpts_df, rules), "terms") == [expected]
