"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from scopesift.llm import deobfuscation, queries, tables
from scopesift.llm.deobfuscation import character_costs, fit_restorer, viterbi
from scopesift.llm.toxicity import fit_toxicity
from tests.llm.support import collect_sorted_by_id, documents, labels, generate_text
from tests.support import load

INSULTS = ("idiot", "stupid", "loser", "nitwit", "buffoon")
OBFUSCATIONS = {
    "lookalikes": lambda word: word.translate(str.maketrans("ioest", "103$7")),
    "symbols": lambda word: word.translate(str.maketrans("ist", "!$+")),
    "a masked vowel": lambda word: word[0] + re.sub("[aeiou]", "*", word[1:], count=1),
    "another script": lambda word: word.translate(
        str.maketrans("eio", "\u0435\u0456\u03bf")
    ),
    "full width": lambda word: "".join(
        chr(ord(letter) + 0xFEE0) for letter in word.title()
    ),
    "struck through": "\u0336".join,
    "emphasis": "**{}**".format,
    "stars": "*".join,
    "spaces": " ".join,
    "dots": ".".join,
    "invisible spacers": "\u200b".join,
    "stretching": lambda word: word[0] + word[1] * 5 + word[2:].upper(),
    "all at once": lambda word: "-".join(word.replace("i", "1").replace("o", "0"))
    + "!!!",
}


def make_toxic_text(seed, obfuscate=str):
    words = generate_text(seed, 120).split()
    rng = random.Random(seed)
    for pos in (10, 40, 70, 100):
        words[pos] = f"the {obfuscate(rng.choice(INSULTS))} and"
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n) if n % 8 == 0 else generate_text(n, 130) for n in range(400)
    ]
    return fit_toxicity(
        documents(spark, texts),
        labels(spark, [(n, int(n % 8 == 0)) for n in range(400)]),
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    transition_costs = rng.integers(0, 200, (29**3, 29)).astype(np.int16)
    data = rng.choice(np.frombuffer(b"ab1$*. ", np.uint8), 150)
    is_candidate = deobfuscation._DECODING_CANDIDATES[data] > 0
    emission_costs = np.where(is_candidate, rng.integers(0, 99, is_candidate.shape), -1)
    emission_costs[::2, -1] = 40
    lengths = np.tile([1, 2, 3, 4, 5], 10)
    starts = np.cumsum(lengths) - lengths

    def compute_cost(start, path):
        total, context = 0, 0
        for i, choice in enumerate(path, start):
            total += emission_costs[i, choice]
            if (byte := deobfuscation._DECODING_CANDIDATES[data[i], choice]) and (
                context or byte != 32
            ):
                symbol = int(deobfuscation._SYMBOLS[byte])
                total = total + transition_costs[context, symbol]
                context = (context * 29 + symbol) % 29**3 if symbol else 0
        return total

    decoded = viterbi(data, emission_costs, starts, lengths, transition_costs)
    for start, length in zip(starts, lengths):
        options = [
            np.flatnonzero(row >= 0) for row in emission_costs[start : start + length]
        ]
        decoded_path = [
            o[deobfuscation._DECODING_CANDIDATES[data[i], o] == decoded[i]][0]
            for i, o in enumerate(options, start)
        ]
        assert compute_cost(start, decoded_path) == min(
            compute_cost(start, path) for path in itertools.product(*options)
        )


def test_character_model_is_normalized_and_fitted_on_full_corpus(spark):
    counts = np.random.default_rng(0).poisson(0.1, (29**3, 29))
    assert np.exp(-character_costs(counts)).sum(axis=1) == pytest.approx(1)
    for last_word in ("mill", "mili"):
        restorer = fit_restorer(
            documents(
                spark,
                [
                    generate_text(1, 50),
                    f"{generate_text(2, 50_000)} {f'{last_word} ' * 9}",
                ],
            )
        )
        assert restorer.restore(pa.array(["mil1"])).to_pylist() == [last_word]


@pytest.mark.parametrize("name", OBFUSCATIONS)
def test_obfuscated_words_are_restored(model, name):
    restored = model.restorer.restore(
        pa.array([f"The {OBFUSCATIONS[name](word)} was" for word in INSULTS])
    )
    assert restored.to_pylist() == [f"the {word} was" for word in INSULTS]


def test_plain_text_is_only_lowercased_and_stripped_of_punctuation(spark, model):
    texts = [
        generate_text(1000, 300),
        "In 2024, a buffoon!",
        "Über “the”",
        None,
        " ... ",
    ]
    expected = [
        texts[0].lower().replace(".", "").replace(",", ""),
        "in 2024 a buffoon",
        "über the",
        "",
        "",
    ]
    assert [
        row[1]
        for row in collect_sorted_by_id(
            documents(spark, texts).select("doc_id", model.restorer.restored())
        )
    ] == expected


def test_restorer_preserves_non_latin_scripts_and_processes_rows_independently(model):
    assert model.restorer.restore(pa.array(["Сорока και café"])).to_pylist() == [
        "сорока και café"
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aeinst1$@!*|( \u0435", k=rng.randrange(12)))
        for _ in range(300)
    ]
    per_row_results = [
        model.restorer.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.restorer.restore(pa.array(texts)).to_pylist() == per_row_results


def test_detects_unseen_obfuscations_without_flagging_clean_text(spark, model):
    toxic = [
        make_toxic_text(1000 + n, obfuscate)
        for n, obfuscate in enumerate(OBFUSCATIONS.values())
    ]
    toxic.append(
        f"{generate_text(2000, 50_000)} {make_toxic_text(2001)} {make_toxic_text(2002)}"
    )
    clean = [generate_text(3000, 50_000), generate_text(3001, 5), "", None]
    rows = collect_sorted_by_id(model.score(documents(spark, toxic + clean)))
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)


@pytest.mark.parametrize(("known", "score"), [([], 0.0), ([(0, 1)], 1.0)])
def test_score_is_constant_when_training_class_is_missing(spark, known, score):
    docs = documents(spark, ["some words", None])
    assert [
        row.score
        for row in fit_toxicity(docs, labels(spark, known)).score(docs).collect()
    ] == [score] * 2


def test_query_meets_recall_targets_on_held_out_labels(spark, sample):
    true_labels = {
        row.doc_id: row.toxic for row in load(sample, "labels") if row.toxic is not None
    }
    rows = queries.toxicity_scores(spark, sample).collect()
    assert len(rows) == len(load(sample, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert not {row.doc_id for row in held_out} & set(
        dict(tables.load_training_labels(spark, sample, "toxic").collect())
    )
    for label, min_recall in ((0, 0.95), (1, 0.7)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if true_labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )
