"""Tests for passage deduplication, checking compact windows and removal against brute-force references."""

import random

import numpy as np
import pyarrow as pa

from scopesift.llm import phrases, queries, stretches
from scopesift.llm.arrays import mix64
from scopesift.llm.compact_windows import (
    PassageRules,
    Tokens,
    compact_windows,
    find_matching_passages,
    find_interval_overlaps,
    candidate_match_mask,
)
from scopesift.llm.passages import deduplicate_passages, drop_repeated_passages
from scopesift.llm.source_blocks import SourceBlock
from scopesift.operators.relational import join_skewed
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.support import load, get_physical_plan


def unique(prefix, n_words):
    return [f"{prefix}{n}" for n in range(n_words)]


def replace_words(words, *positions):
    return [f"edit{n}" if n in positions else word for n, word in enumerate(words)]


def run_passage_deduplication(spark, word_lists):
    return collect_sorted_by_id(
        deduplicate_passages(documents(spark, map(" ".join, word_lists)))
    )


def get_ngrams(words, size):
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def assert_sound_and_complete(texts: dict, rows):
    """Assert that removed passages mostly match an earlier source and no 50-gram is retained in two documents."""
    ngram_doc_ids = {}
    for row in rows:
        text, segments, offset = texts[row.doc_id] or "", [], 0
        for passage in row.passages:
            removed_ngrams = get_ngrams(
                split_words(text[passage.start : passage.end].lower()), 5
            )
            source_ngrams = get_ngrams(split_words(texts[passage.source_id].lower()), 5)
            assert passage.source_id < row.doc_id and passage.similarity >= 0.8
            assert len(removed_ngrams) < 46 or len(
                removed_ngrams & source_ngrams
            ) >= 0.6 * len(removed_ngrams)
            segments.append(split_words(text[offset : passage.start]))
            offset = passage.end
        segments.append(split_words(text[offset:]))
        assert split_words(row.text) == sum(segments, [])
        assert row.n_removed_words == len(split_words(text)) - len(
            split_words(row.text)
        )
        assert all(
            ngram_doc_ids.setdefault(hash(ngram), row.doc_id) == row.doc_id
            for s in segments
            for ngram in get_ngrams(s, 50)
        )


def test_compact_windows_assign_each_run_its_minhash_exactly_once():
    rules = PassageRules(min_words=12, n_hashes=1, min_agreeing=1)
    texts = [
        generate_text(1, 300),
        "",
        "too short",
        "echo " * 200,
        generate_text(2, 12),
        "a b " * 40,
        "end",
    ]
    tokens = Tokens.of(pa.array(texts), rules)
    actual = [
        (r, pos, s)
        for r, s, _, a, b in zip(*compact_windows(tokens, rules))
        for pos in range(a, b + 1)
    ]
    expected = []
    for row in range(len(texts)):
        signatures = (
            mix64(tokens[row] ^ mix64(np.ones(1, np.uint64))).view(np.int64).tolist()
        )
        runs = (
            signatures[pos : pos + rules.run]
            for pos in range(len(signatures) - rules.run + 1)
        )
        expected += [
            (row, pos, min(run, key=lambda value: value % (1 << 32)))
            for pos, run in enumerate(runs)
        ]
    assert sorted(actual) == expected


def test_interval_join_finds_positions_with_minimum_overlap_depth():
    rng = np.random.default_rng(0)
    groups = rng.integers(0, 3, 60)
    first = rng.integers(0, 100, 60)
    last = first + rng.integers(0, 9, 60)
    covered = [
        group << 32 | pos
        for group, a, b in zip(groups, first, last)
        for pos in range(a, b + 1)
    ]
    positions, depths = np.unique(covered, return_counts=True)
    for depth in (1, 2, 3):
        actual = [
            pos
            for start, end in zip(*find_interval_overlaps(groups, first, last, depth))
            for pos in range(start, end)
        ]
        assert actual == positions[depths >= depth].tolist()


def test_candidate_mask_keeps_all_hits_in_passages_with_an_open_token():
    rng = np.random.default_rng(0)
    rules = PassageRules(min_words=14, max_gap=3)
    n_passages = 0
    for _ in range(300):
        source = rng.integers(0, rng.choice([20, 1000]), 100).astype(np.uint64)
        positions = np.arange(100)
        tokens = np.where(
            rng.random(100) < 0.2,
            rng.integers(1000, 1010, 100).astype(np.uint64),
            source,
        )
        is_hit = np.isin(tokens, source)
        is_open = rng.random(100) < 0.1
        is_first_occurrence = np.isin(
            positions, np.unique(tokens, return_index=True)[1]
        )
        is_pruned = is_hit & ~candidate_match_mask(
            is_hit, is_first_occurrence, is_open, positions, rules
        )
        for first, last, _ in find_matching_passages(tokens, source, positions, rules):
            n_passages += 1
            assert not (
                is_open[first : last + 1].any() and is_pruned[first : last + 1].any()
            )
    assert n_passages > 100


def test_removes_only_duplicate_passages(spark):
    shared, short = unique("p", 120), unique("q", 49)
    cases = [
        (unique("a", 30) + shared + ["and"] + short, 0),
        (unique("b", 70) + shared + unique("c", 5), 120),
        (unique("d", 9) + shared[10:60] + unique("e", 200), 50),
        (unique("f", 60) + short + unique("g", 60), 0),
        (unique("h", 60) + replace_words(shared, 30, 80) + unique("i", 60), 120),
        (replace_words(shared, *range(0, 120, 10)), 0),
        ([word.upper() for word in shared], 120),
        (shared[:60] + unique("j", 40) + shared[60:], 120),
        (unique("k", 70) * 3, 0),
    ]
    rows = run_passage_deduplication(spark, [words for words, _ in cases])
    assert [row.n_removed_words for row in rows] == [
        n_removed for _, n_removed in cases
    ]
    assert rows[1].text == " ".join(unique("b", 70) + unique("c", 5))
    assert [
        (p.source_id, round(p.similarity, 3))
        for p in rows[1].passages + rows[4].passages
    ] == [(0, 1), (0, 0.841)]


def test_finds_source_despite_earlier_partial_matches(spark):
    passages = [unique(f"p{n}x", 51) for n in range(30)]
    fragments = [
        unique(f"f{n}x{i}x", 40) + p[i : i + 30]
        for n, p in enumerate(passages)
        for i in (0, 10, 21)
    ]
    copies = [
        unique(f"c{n}x{copy}x", 20) + p
        for copy in (0, 1)
        for n, p in enumerate(passages)
    ]
    assert [
        row.n_removed_words
        for row in run_passage_deduplication(spark, fragments + copies)
    ] == [0] * 120 + [51] * 30


def test_near_duplicates_match_brute_force_despite_fragments_and_frequent_lines(spark):
    rules, line = PassageRules(), unique("line", 30)
    passages = [unique(f"p{n}x", 60) for n in range(30)] + [
        line + unique(f"q{n}x", 30) for n in range(30)
    ]
    fragments = [part for words in passages for part in (words[:45], words[25:])]
    lines = [unique(f"a{n}x", 30) + line + unique(f"b{n}x", 30) for n in range(60)]
    word_lists = (
        fragments + lines + passages + [replace_words(words, 45) for words in passages]
    )
    word_lists[: len(fragments)] = [
        unique(f"f{n}x", 5) + words + [f"g{n}"] * 10
        for n, words in enumerate(fragments)
    ]
    tokens = Tokens.of(pa.array(map(" ".join, word_lists)), rules)
    expected = []
    for row in range(len(word_lists)):
        pairs = (
            find_matching_passages(
                tokens[row], tokens[n], np.arange(len(tokens[n])), rules
            )
            for n in range(row)
        )
        expected.append(
            len(
                {
                    pos
                    for matches in pairs
                    for first, last, _ in matches
                    for pos in range(first, last + 5)
                }
            )
        )
    assert expected == [0] * 240 + [60] * 60
    removed = [
        row.n_removed_words for row in run_passage_deduplication(spark, word_lists)
    ]
    assert removed == expected, f"{removed.count(60)} of 60 near copies found"


def test_checks_all_candidates_until_source_is_found(spark):
    passages = [unique(f"p{n}x", 60) for n in range(5)]
    # Each false candidate has every shingle of a passage and its near-duplicate, but in fragments too short to match.
    false_candidates = [
        p[:40]
        + unique(f"d{n}x", 20)
        + p[30:]
        + unique(f"e{n}x", 20)
        + replace_words(p, 45)[35:]
        for p in passages
        for n in range(300)
    ]
    rows = run_passage_deduplication(
        spark, false_candidates + passages + [replace_words(p, 45) for p in passages]
    )
    assert [row.n_removed_words for row in rows[-10:]] == [0] * 5 + [60] * 5
    assert [[p.source_id for p in row.passages] for row in rows[-5:]] == [
        [row.doc_id] for row in rows[-10:-5]
    ]


def test_source_block_matches_per_source_results():
    rng = np.random.default_rng(1)
    rules = PassageRules(min_words=14, max_gap=3)
    n_passages = 0

    def make_variant(base):
        tokens = np.where(
            rng.random(len(base)) < 0.08, rng.integers(1000, 1030, len(base)), base
        )
        parts = np.split(tokens, np.sort(rng.integers(1, len(base), 3)))
        part_order = [0, *rng.choice([[1, 2, 3], [2, 1, 3], [2, 3, 3], [3, 0, 1]])]
        return np.concatenate([parts[n] for n in part_order]).astype(np.uint64)

    for _ in range(300):
        base = rng.integers(0, rng.choice([3, 20, 300, 1000, 10**9]), 100)
        tokens, *sources = (make_variant(base) for _ in range(7))
        is_open, n_sources = rng.random(len(tokens)) < 0.1, rng.integers(0, 7)
        expected = [
            (first, last, n, similarity)
            for n, source in enumerate(sources[:n_sources])
            for first, last, similarity in find_matching_passages(
                tokens, source, np.arange(len(source)), rules
            )
            if is_open[first : last + 1].any()
        ]
        block = SourceBlock(
            np.concatenate(sources), np.array(list(map(len, sources))), rules
        )
        assert sorted(block.passages(tokens, is_open, n_sources)) == sorted(expected)
        n_passages += len(expected)
    assert n_passages > 500


def test_frequent_lines_and_near_duplicates_avoid_quadratic_join(spark, monkeypatch):
    rng, join_row_counts = random.Random(1), []
    lines = [unique(f"l{n}x", 24) for n in range(30)]
    original = unique("p", 150)
    word_lists = [
        unique(f"a{n}x", 9) + sum(rng.sample(lines, 3), []) for n in range(400)
    ]
    word_lists += [
        [f"e{n}{word}" if rng.random() < 0.04 else word for word in original]
        for n in range(400)
    ]

    def join_spy(*args):
        join_row_counts.append((joined_df := join_skewed(*args)).count())
        return joined_df

    monkeypatch.setattr(stretches, "join_skewed", join_spy)
    assert_sound_and_complete(
        dict(enumerate(map(" ".join, word_lists))),
        run_passage_deduplication(spark, word_lists),
    )
    assert max(join_row_counts) < 50 * len(word_lists)


def test_output_text_is_independent_of_shard_and_block_size(spark, monkeypatch):
    rng, original = random.Random(2), unique("p", 150)
    word_lists = [
        [f"e{n % 9}{word}" if rng.random() < 0.04 else word for word in original]
        for n in range(80)
    ]
    expected = [row.text for row in run_passage_deduplication(spark, word_lists)]
    monkeypatch.setattr(phrases, "_SHARD_TOKENS", 1000)
    monkeypatch.setattr(stretches, "_BLOCK_TOKENS", 600)
    monkeypatch.setattr(stretches, "_GROWTH", 5)
    assert [
        row.text for row in run_passage_deduplication(spark, word_lists)
    ] == expected


def test_recall_at_minimum_length_and_similarity(spark):
    passages = [unique(f"p{n}x", 50) for n in range(200)]
    rows = run_passage_deduplication(
        spark, passages + [replace_words(words, 25) for words in passages]
    )
    assert np.mean([row.n_removed_words == 50 for row in rows[200:]]) >= 0.93


def test_frequent_passage_is_kept_only_in_first_document(spark):
    texts = [
        f"{generate_text(n, 30)} only{n}\n{generate_text(-1000, 80)}\nonly{n} é😀"
        for n in range(600)
    ] + [generate_text(-1000, 80)]
    rows = collect_sorted_by_id(drop_repeated_passages(documents(spark, texts)))
    assert [row.text for row in rows] == [
        texts[0],
        *(f"{generate_text(n, 30)} only{n}\nonly{n} é😀" for n in range(1, 600)),
    ]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_rows_with_duplicate_ids_are_deduplicated_independently(spark):
    early = unique("p", 80)
    late = unique("q", 70)
    other = unique("r", 60)
    cases = [
        (1, early, 0),
        *[(2, early + unique("a", 10), 80)] * 3,
        (2, unique("b", 90), 0),
        *[(2, late, 0)] * 200,
        (2, unique("c", 5) + late, 0),
        (2, other, 0),
        (3, replace_words(late, 35), 70),
        (4, other, 60),
        (None, early, 0),
    ]
    docs = table(
        spark,
        [
            (doc_id, " ".join(words), "en", str(n), 0)
            for n, (doc_id, words, _) in enumerate(cases)
        ],
    )
    remaining = {
        int(row.source): split_words(row.text)
        for row in drop_repeated_passages(docs).collect()
    }
    assert [remaining.get(n, []) for n in range(len(cases))] == [
        words[n_removed:] for _, words, n_removed in cases
    ]


def test_passage_removal_plan_has_single_arrow_udf_evaluation(spark):
    assert (
        get_physical_plan(
            drop_repeated_passages(documents(spark, [generate_text(1, 60)] * 2))
        ).count("ArrowEvalPython")
        == 1
    )


def test_deduplicates_overlapping_and_repetitive_segments(spark):
    rng = random.Random(0)
    pool = unique("p", 500) + ["echo"] * 70 + ["tick", "tock"] * 40 + unique("p", 60)

    def make_text(n):
        starts = rng.choices(range(len(pool)), k=rng.randint(1, 4))
        segments = [
            pool[i : i + rng.randint(10, 90)] + unique(f"d{n}x{i}x", rng.randint(0, 20))
            for i in starts
        ]
        return " ".join(sum(segments, []))

    texts = [make_text(n) for n in range(150)]
    rows = collect_sorted_by_id(deduplicate_passages(documents(spark, texts)))
    assert_sound_and_complete(dict(enumerate(texts)), rows)
    assert rows == collect_sorted_by_id(
        deduplicate_passages(documents(spark, texts).repartition(7))
    )


def test_query_removes_all_long_duplicate_passages_from_sample(spark, sample):
    texts = {row.doc_id: row.text for row in load(sample, "documents")}
    rows = queries.passage_duplicates(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.passages for row in rows)
    assert_sound_and_complete(texts, rows)
