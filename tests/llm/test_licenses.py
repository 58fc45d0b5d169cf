"""Tests for patience alignment and license detection."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scopesift.errors import InputError
from scopesift.llm import queries
from scopesift.llm.license_templates import TEMPLATES, Template
from scopesift.llm.licenses import (
    LicenseRules,
    align,
    longest_increasing_subsequence,
    scan_licenses,
)
from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tests.support import load

MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def is_increasing(pairs):
    return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


@settings(max_examples=200)
@given(st.permutations(range(8)))
def test_patience_sorting_finds_a_longest_increasing_subsequence(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert set(subsequence) <= set(pairs) and is_increasing(subsequence)
    assert not any(map(is_increasing, combinations(pairs, len(subsequence) + 1)))


@settings(max_examples=300)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_align_pairs_equal_words_in_order(template, text):
    pairs = align(template, text)
    assert is_increasing(pairs) and all(template[i] == text[j] for i, j in pairs)
    assert align(text, text) == [(n, n) for n in range(len(text))]


def test_align_matches_locally_unique_words_between_anchors():
    assert align("abXab", "-a-b-X-a-b-") == [(0, 1), (1, 3), (2, 5), (3, 7), (4, 9)]


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(n, 200)} 😀\n{template.text}\n{generate_text(-n, 200)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for template, text, row in zip(
        TEMPLATES, texts, collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ):
        assert (row.license, row.category, row.coverage) == (
            template.license,
            template.category,
            1.0,
        )
        assert [text[match.start : match.end] for match in row.matches] == [
            template.text.rstrip("./")
        ]


def test_match_spans_full_license_and_edited_ending_lowers_coverage(spark):
    endings = {
        "MIT": "DEALINGS IN THE SOFTWARE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "BSD-2-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "Zlib": "altered from any source\ndistribution",
        "BSL-1.0": "DEALINGS IN THE SOFTWARE",
        "Unlicense": "refer to https://unlicense.org",
    }
    texts = [
        max(
            (template.text for template in TEMPLATES if template.license == name),
            key=len,
        )
        for name in endings
    ]
    # The edited endings are synthetic test data.
    edited_texts = [
        text.replace(ending, "something else")
        for text, ending in zip(texts, endings.values())
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts + edited_texts)))
    for (name, ending), text, original, edited in zip(
        endings.items(), texts, rows, rows[len(texts) :]
    ):
        assert (
            original.license == edited.license == name
            and 0.9 < edited.coverage < original.coverage == 1
        )
        assert text[: original.matches[0].end].endswith(ending)


def test_detects_edited_licenses_and_ignores_incidental_mentions(spark):
    words = MIT_TEXT.split()
    cases = {
        "\n".join(f" * {line.upper()}" for line in MIT_TEXT.splitlines()): ["MIT"],
        " ".join(
            "changed words" if n % 12 == 5 else word for n, word in enumerate(words)
        ): ["MIT"],
        " ".join(words[:45]): [],
        " ".join(reversed(words)): [],
        f"{MIT_TEXT} {MIT_TEXT}": ["MIT", "MIT"],
        f"{generate_text(1, 100_000)} Distributed under the MIT licence": ["MIT"],
        "Licensed under the GPLv3.": ["GPL-3.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0": [
            "CC-BY-SA-3.0"
        ],
        "Photo: CC BY-NC-ND 2.0. Map: CC BY 2.5": ["CC-BY-NC-ND-2.0", "CC-BY-2.5"],
        "Licensed under the Example License, Version 2.0": [],
        "Studied at MIT, and holds a license to drive under the rules.": [],
        "All seats are reserved, and all their rights respected.": [],
    }
    rows = collect_sorted_by_id(scan_licenses(documents(spark, cases)))
    assert [[match.license for match in row.matches] for row in rows] == list(
        cases.values()
    )
    assert rows[0].coverage == 1 and 0.85 < rows[1].coverage < 0.95


def test_uses_longest_match_for_license_and_strictest_for_category(spark):
    (row,) = scan_licenses(
        documents(spark, [f"All rights reserved. {MIT_TEXT}"])
    ).collect()
    assert (row.license, row.category, len(row.matches)) == ("MIT", "proprietary", 2)


def test_custom_templates_are_validated_and_ties_break_by_name(spark):
    docs_df = documents(spark, ["For house use only."])
    tied_templates = tuple(
        Template(name, "restricted", "house", "for house use only") for name in "BA"
    )
    assert scan_licenses(docs_df, LicenseRules(tied_templates)).first().license == "A"
    with pytest.raises(InputError):
        scan_licenses(
            docs_df,
            LicenseRules(
                (Template("A", "restricted", "absent", "for house use only"),)
            ),
        )


def test_license_matches_query_finds_exactly_the_sample_licenses(spark, sample):
    license_by_phrase = {
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    texts = {row.doc_id: row.text or "" for row in load(sample, "documents")}
    expected = {
        doc_id: {name for phrase, name in license_by_phrase.items() if phrase in text}
        for doc_id, text in texts.items()
    }
    rows = queries.license_matches(spark, sample).collect()
    assert {
        row.doc_id: {match.license for match in row.matches} for row in rows
    } == expected
