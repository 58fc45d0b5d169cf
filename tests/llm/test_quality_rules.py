"""Tests for the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scopesift.llm import quality_rules, queries
from scopesift.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    jensen_shannon,
)
from scopesift.operators.relational import create_local_table
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.support import load, get_physical_plan


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeats > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


@settings(max_examples=2)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "b ", "A ", *"a\n\n\r\x0b\xa0#<😀"]), max_size=25
        ),
        min_size=150,
    )
)
def test_counts_match_reference(spark, fragment_lists):
    texts = ["".join(parts) for parts in fragment_lists] + [
        "a b c a b c",
        "a a a a",
        "ab c d x a bc d",
        "x\nx\r\n \n \nx",
    ]
    assert [
        row[1:7]
        for row in collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    ] == list(map(plain_counts, texts))


def test_base_rules_at_threshold_boundaries(spark):
    distinct = [f"w{n}" for n in range(100)]
    texts = [
        distinct[:49],
        distinct[:50],
        distinct[:75] + distinct[:25],
        distinct[:74] + distinct[:26],
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, map(" ".join, texts)))
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    df = create_local_table(spark, pairs, "p array<double>, q array<double>").select(
        jensen_shannon(F.col("p"), F.col("q"))
    )
    assert [row[0] for row in df.collect()] == pytest.approx(
        [0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5]
    )


def test_rejects_language_outliers_even_at_one_third_of_corpus(spark):
    words = generate_text(1000, 300).split()
    # Synthetic data: deliberately corrupted text, and valid text with a wrong, missing or rare language label.
    cases = [
        (" | ".join(words), "en", False),
        (" ".join(words).upper(), "en", False),
        (" ".join(word for word in words if len(word) > 5), "en", False),
        (" ".join(f"{word}{n}" for n, word in enumerate(words)), None, False),
        *[(" ".join(f"{word}###" for word in words), "en", False)] * 40,
        (generate_text(1001, 300, "de"), "en", True),
        (generate_text(1002, 300), None, True),
        (" ".join(chr(0x4E00 + n) * 2 for n in range(60)), "zh", True),
        *[
            (generate_text(n, 50 + 5 * n, lang), lang, True)
            for n in range(40)
            for lang in ("en", "de")
        ],
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(
            table(spark, [(n, *case[:2], None, None) for n, case in enumerate(cases)])
        )
    )
    assert [row.kept for row in rows] == [should_keep for *_, should_keep in cases]
    assert [row.nearest_lang for row in rows[44:46]] == ["de", "en"]


def test_text_profiling_runs_in_single_jvm_pass(spark):
    docs = spark.range(3).selectExpr(
        "id as doc_id", "'en' as lang", "string(id) as text"
    )
    plan = get_physical_plan(
        quality_rules._compute_text_profiles(docs, ["the"], QualityRules())
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("array_remove(split(") == 1 and plan.count("sort_array(") == 2


def test_query_matches_reference_counts_and_agrees_with_labels(spark, sample):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, sample))
    assert [row[:7] for row in rows] == sorted(
        (r.doc_id, *plain_counts(r.text)) for r in load(sample, "documents")
    )
    assert not any(row.kept and row.base_failed for row in rows)
    true_labels = {row.doc_id: row.quality for row in load(sample, "labels")}
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        class_rows = [
            row
            for row in rows
            if not row.base_failed and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.kept == label for row in class_rows]) >= min_recall
