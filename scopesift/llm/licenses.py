"""Licence detection by aligning texts against templates with the patience diff algorithm.

Anchors are words that occur exactly once in both the text and the template. The longest increasing subsequence of
the anchors is aligned first, then the gaps between them are aligned recursively. Coverage is the fraction of
template words that are aligned. Scanning is a narrow transformation and needs no shuffle.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scopesift.errors import InputError
from scopesift.llm.license_templates import CATEGORIES, TEMPLATES, Template
from scopesift.llm.texts import doc_id, map_text_column

# Matches dotted version numbers and runs of letters, splitting before a version prefix "v", as in GPLv3.
_WORD = re.compile(r"\d+(?:\.\d+)*+|[^\W\d_]+?(?=[vV]\d|[\W\d_]|$)")
# Maps words that are equivalent in a licence statement to a canonical form.
_SYNONYMS = {"licence": "license", "v": "version"} | dict.fromkeys(
    ("licenced", "released", "distributed", "published", "available"), "licensed"
)
_MATCHES_SCHEMA = "array<struct<license: string, category: string, start: int, end: int, n_words: int, coverage: double>>"


@dataclass(frozen=True)
class LicenseRules:
    """Match thresholds: aligned words must make up ``min_coverage`` of the template and ``min_density`` of the span."""

    templates: tuple[Template, ...] = TEMPLATES
    min_coverage: float = 0.8
    min_density: float = 0.7


class Match(NamedTuple):
    license: str
    category: str
    start: int
    end: int
    n_words: int
    coverage: float


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _SYNONYMS.get(word, word)


def _words(text: str) -> list[str]:
    return [_normalize_word(word) for word in _WORD.findall(text)]


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence whose second elements increase, using patience sorting."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1], piles[pile : pile + 1] = [pair[1]], [
            (pair, piles[pile - 1] if pile else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def align(template: Sequence[str], text: Sequence[str]) -> list[tuple[int, int]]:
    """Return index pairs of matching words, increasing in both. Gaps without anchors are matched from their ends."""
    aligned = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        if a == a_end or b == b_end:
            continue
        a_unique, b_unique = _unique_word_positions(
            template, a, a_end
        ), _unique_word_positions(text, b, b_end)
        anchors = longest_increasing_subsequence(
            [
                (pos, b_unique[word])
                for word, pos in a_unique.items()
                if word in b_unique
            ]
        )
        if not anchors:
            anchors = [
                (i, j)
                for i, j in ((a, b), (a_end - 1, b_end - 1))
                if template[i] == text[j]
            ]
            anchors = anchors[:1] if a else anchors[-1:]
        for i, j in anchors:
            gaps.append((a, i, b, j))
            a, b = i + 1, j + 1
        if anchors:
            gaps.append((a, a_end, b, b_end))
        aligned += anchors
    return sorted(aligned)


def _best_local_alignment(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the highest-scoring segment of an alignment, scoring +2 per pair and -1 per skipped text word."""
    best, score, start = (0, 0, 0), 0, 0
    for index, (_, text_pos) in enumerate(pairs):
        score -= text_pos - pairs[index - 1][1] - 1 if index else 0
        if score < 0:
            score, start = 0, index
        score += 2
        best = max(best, (score, start, index + 1))
    return pairs[best[1] : best[2]]


class _CompiledTemplate:
    """A template prepared for matching."""

    def __init__(self, template: Template, rules: LicenseRules):
        self.template = template
        self.words = _words(template.text)
        self.keys = _words(template.keys)
        if (
            not self.words
            or not set(self.keys) <= set(self.words)
            or template.category not in CATEGORIES
        ):
            raise InputError(
                f"A template of {template.license} needs a text with its keys and a known category"
            )
        self.rules, self.counts = rules, Counter(self.words)
        # Every match contains the first keyword and at least one of the max_missing + 1 longest words.
        max_missing = math.ceil((1 - rules.min_coverage) * len(self.words))
        self.seeds = set(
            self.keys[:1]
            or sorted(self.words, key=len, reverse=True)[: max_missing + 1]
        )

    def may_be_in(self, counts: Counter) -> bool:
        """Check whether the word counts meet the keyword and coverage requirements, ignoring word order."""
        has_keywords = all(keyword in counts for keyword in self.keys)
        return (
            has_keywords
            and (self.counts & counts).total() / len(self.words)
            >= self.rules.min_coverage
        )

    def matches(self, words: list[str]) -> Iterator[Match]:
        """Yield the matches found around each seed word, with start and end as word offsets.

        A narrow search region avoids matching an adjacent notice, while a wide one tolerates inserted words.
        """
        rules = self.rules
        size = len(self.words)
        prev_end = 0
        for seed_pos in (pos for pos, word in enumerate(words) if word in self.seeds):
            if seed_pos < prev_end:
                continue
            seed_offset = self.words.index(words[seed_pos])
            candidates = []
            for margin in (0, size // 4 + 3):
                region_start = max(seed_pos - seed_offset - margin, prev_end)
                region = words[region_start : seed_pos - seed_offset + size + margin]
                if not self.may_be_in(Counter(region)):
                    continue
                pairs = _best_local_alignment(align(self.words, region))
                if len(pairs) / size >= rules.min_coverage and {
                    self.words[i] for i, _ in pairs
                } >= set(self.keys):
                    start = region_start + pairs[0][1]
                    end = region_start + pairs[-1][1] + 1
                    if len(pairs) / (end - start) >= rules.min_density:
                        candidates.append((len(pairs), start, end))
            if candidates:
                n_words, start, prev_end = max(candidates)
                yield Match(
                    self.template.license,
                    self.template.category,
                    start,
                    prev_end,
                    n_words,
                    n_words / size,
                )


def _scan(text: str, patterns: list[_CompiledTemplate]) -> list[Match]:
    words = _words(text)
    counts = Counter(words)
    candidates = [
        match
        for pattern in patterns
        if pattern.may_be_in(counts)
        for match in pattern.matches(words)
    ]
    if not candidates:
        return []

    spans = [word.span() for word in _WORD.finditer(text)]
    is_matched = bytearray(len(words))
    matches = []
    for match in sorted(
        candidates,
        key=lambda match: (-match.n_words, -match.coverage, match.license, match.start),
    ):
        if not any(is_matched[match.start : match.end]):
            is_matched[match.start : match.end] = b"\1" * (match.end - match.start)
            matches.append(
                match._replace(start=spans[match.start][0], end=spans[match.end - 1][1])
            )
    return matches


def scan_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Return (doc_id, license, coverage, category, matches) for every row, including duplicates and null ids.

    ``matches`` lists (license, category, start, end, n_words, coverage) with code point offsets, end exclusive.
    Matches are ranked by aligned word count, then coverage, then name, and any that overlaps a higher-ranked match
    is dropped. license and coverage come from the top match, and category is the most restrictive of all matches.
    Texts with no match, including null or empty ones, have a coverage of 0 and a null license and category.
    """
    patterns = [_CompiledTemplate(template, rules) for template in rules.templates]
    seeds = {seed for pattern in patterns for seed in pattern.seeds}
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
    seed_variants = sorted(
        seeds | {word for word, canonical in _SYNONYMS.items() if canonical in seeds}
    )
    seed_regex = rf"(?i)(?:^|[^a-z])(?:{'|'.join(map(re.escape, seed_variants))})(?:$|[^a-z]|v\d)"

    def scan_batch(texts: pa.Array) -> pa.Array:
        matches = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, seed_regex)
        ).to_pylist():
            matches[row] = _scan(texts[row].as_py(), patterns)
        return pa.array(matches, arrow_type)

    best_match = F.get("matches", 0)
    strictest_category = F.get(
        F.array_intersect(F.lit(list(reversed(CATEGORIES))), "matches.category"), 0
    )
    return docs.select(
        doc_id(), map_text_column("text", scan_batch, _MATCHES_SCHEMA).alias("matches")
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        strictest_category.alias("category"),
        "matches",
    )
