"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from scopesift.llm import queries
from scopesift.llm.personal_data import find_personal_data, redact
from tests.llm.support import collect_sorted_by_id, documents
from tests.support import load, get_physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    luhn = sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    if kind == "ip":
        return max(map(int, span.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *m.span()) for kind, m in matches if is_valid(kind, m[0])),
        key=lambda span: span[1],
    )


TEXT_FRAGMENTS = st.sampled_from(
    [
        *"a_@.-+ (0😀\n",
        "b.c",
        "x@y.z",
        "1.2.3",
        "255",
        "256",
        "0007",
        "4111111111111111",
        "+1 555",
        "010-9999",
        "000000",
    ]
)


@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, min_size=4, max_size=12).map("".join),
        min_size=300,
        max_size=300,
    )
)
def test_base_spans_match_reference_patterns(spark, texts):
    for text, row in zip(
        texts, collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    ):
        assert [
            tuple(span[:3]) for span in row.spans if span.kind in REFERENCE_PATTERNS
        ] == find_reference_spans(text)


def test_query_counts_and_hashes_base_spans(spark, sample):
    texts = {row.doc_id: row.text for row in load(sample, "documents")}
    rows = queries.personal_data(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_matches_are_validated_by_checksum_and_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": "to [IBAN] now",
        "to GB83 WEST 1234 5698 7654 32 now": None,
        "DE89370400440532013000.": "[IBAN].",
        "pay 4111-1111-1111-1111": "pay [CARD]",
        "pay 4111-1111-1111-1112": None,
        "10.0.0.99 4111111111111111": "[IP] [ADJOINING_CARD]",
        "routing 111000025": "routing [ROUTING]",
        "routing 111000026": None,
        "some 111000025": None,
        "call 202-555-0143": "call [LOCAL_PHONE]",
        "item 202-555-0143": None,
        "mine is 078-05-1120": "mine is [SSN]",
        "serial 078-05-1120": None,
        "at 2001:db8::8a2e:370:7334, 12:30:45": "at [IPV6], 12:30:45",
        "😀 +1 (202) 555-0143 or a.b@example.org": "😀 [PHONE] or [EMAIL]",
        "u@10.0.0.1 overlaps": "[EMAIL] overlaps",
    }
    assert [
        row.redacted
        for row in collect_sorted_by_id(find_personal_data(documents(spark, cases)))
    ] == list(cases.values())


def test_detects_pii_adjacent_to_numbers_or_uppercase_words(spark):
    cases = {
        "BE68 5390 0754 7034 BIC follows": "[IBAN] BIC follows",
        "ES91 2100 0418 4502 0005 1332 1600 euros": "[IBAN] 1600 euros",
        "AT61 1904 3002 3457 3201 BE68 5390 0754 7034": "[IBAN] [IBAN]",
        "FY24 GB82 WEST 1234 5698 7654 32": "FY24 [IBAN]",
        "room 5022 4111 1111 1111 1111": "room 5022 [ADJOINING_CARD]",
        "3782 822463 10005 12 2031": "[ADJOINING_CARD] 12 2031",
        "+44 20 7946 0958 10.0.0.99": "[ADJOINING_PHONE] [IP]",
        "+44-20-7946-0958 4111-1111-1111-1111": "[ADJOINING_PHONE] [ADJOINING_CARD]",
        "+1 (202) 555-0143 123456": "[AREA_PHONE] 123456",
        "+3.14159265358979323846 and +12345678901234567890": None,
    }
    rows = collect_sorted_by_id(find_personal_data(documents(spark, cases)))
    assert [row.redacted for row in rows] == list(cases.values())
    assert [len(row.spans) for row in rows] == [
        (text or "").count("[") for text in cases.values()
    ]


def test_card_is_fully_redacted_when_overlapping_span_also_passes_checksum(spark):
    (row,) = find_personal_data(
        documents(spark, ["room 5021 4111 1111 1111 1111"])
    ).collect()
    assert (row.redacted, [span[1:3] for span in row.spans]) == (
        "room [ADJOINING_CARD]",
        [(5, 24), (10, 29)],
    )


def test_context_adjusts_score_without_dropping_base_spans(spark):
    rows = collect_sorted_by_id(
        find_personal_data(
            documents(spark, ["host 1.2.3.4", "see 1.2.3.4", "version 1.2.3.4"])
        )
    )
    assert [span.score for row in rows for span in row.spans] == [0.9, 0.6, 0.3]


def test_long_repetitive_inputs_take_linear_time(spark):
    runs = [
        fragment * 300_000
        for fragment in ("a", "7", "7 ", "7.", "a@", "+1", "a.", "f:", "4000 ", "+1 ")
    ]
    rows = collect_sorted_by_id(
        find_personal_data(
            documents(spark, [f"{run} ; 9.9.9.9 z@example.org" for run in runs])
        )
    )
    assert all(row.redacted.endswith("; [IP] [EMAIL]") for row in rows)


def test_redaction_preserves_columns_and_avoids_shuffle(spark):
    docs = documents(spark, ["write to z@example.org", "nothing here", None])
    assert collect_sorted_by_id(redact(docs)) == [
        (0, "write to [EMAIL]", "en", "web", 16),
        *collect_sorted_by_id(docs)[1:],
    ]
    plan = get_physical_plan(
        redact(spark.range(3).selectExpr("id as doc_id", "string(id) as text"))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
