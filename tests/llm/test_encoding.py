"""Tests for encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scopesift.errors import InputError
from scopesift.llm import encoding, queries
from scopesift.llm.encoding import (
    Chunks,
    decode,
    encode_documents,
    repair_chunk_boundaries,
)
from scopesift.llm.vocabulary import Vocabulary
from scopesift.operators.relational import create_local_table
from tests.llm.support import collect_sorted_by_id, documents, generate_text, table
from tests.support import load

TEXT_FRAGMENTS = st.sampled_from(
    [*"aZ7.,'<\n\t\r\x1c\x00\x85\xa0\xad\u1680\u2003\u2028\u3000’éÿЖ漢😀\u0301"]
    + [
        " ",
        "  ",
        "'s",
        "'ll",
        "the",
        "2024",
        "<|endoftext|>",
        "unbelievably",
        " " * 40,
        "ab" * 30,
    ]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=60).map("".join), min_size=1, max_size=5
)


@settings(max_examples=400)
@given(TEXTS, st.sampled_from([24, 40, 64]))
def test_repaired_chunks_match_reference_tokenizer(
    vocabulary, tokenizer, texts, chunk_bytes
):
    chunks = Chunks(pa.array(texts), chunk_bytes)
    encoder = vocabulary.encoder()
    repaired = repair_chunk_boundaries(chunks, encoder.encode(chunks.texts()), encoder)
    assert repaired.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_bpe_merges_match_reference_for_all_tokens_and_common_characters(
    vocabulary, tokenizer
):
    texts = [
        " " + tokenizer.decode([token_id]).strip()
        for token_id in range(vocabulary.size)
    ]
    texts += [f" a{c}a 1{c}1 !{c}! {c}{c}" for c in map(chr, range(0x600))]
    expected = [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert vocabulary.encoder().encode(pa.array(texts)).to_pylist() == expected


def test_chunking_is_shift_invariant_and_boundaries_need_repair(vocabulary):
    passage = generate_text(1, 3000)
    original, shifted = (
        Chunks(pa.array([text]), 256)
        for text in (passage, generate_text(2, 77) + passage)
    )
    assert len(original.digests()) > 30 and set(original.digests()[2:]) <= set(
        shifted.digests()
    )
    encoder = vocabulary.encoder()
    assert (
        encoder.encode(original.texts()).flatten()
        != encoder.encode(pa.array([passage])).flatten()
    )


def test_reuses_shared_chunks_without_changing_token_ids(spark, vocabulary, tokenizer):
    passage = generate_text(0, 600, "de")
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 50)}"
        for n in range(1, 200)
    ] + [generate_text(999, 300), "", None]
    encoded_df = encode_documents(documents(spark, texts), vocabulary, chunk_bytes=128)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", decode("ids", vocabulary))
    )
    assert [row.ids for row in rows] == [
        tokenizer.encode(text or "").ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert (
        min(row.n_shared_chunks for row in rows[:199]) >= 10
        and rows[199].n_shared_chunks == 0
    )


def test_encodes_different_texts_with_same_doc_id_independently(
    spark, vocabulary, tokenizer
):
    texts = [generate_text(1, 400), generate_text(2, 400)] * 2
    docs_df = table(
        spark, [(n // 2, text, None, None, None) for n, text in enumerate(texts)]
    )
    actual = [
        row.ids
        for row in encode_documents(docs_df, vocabulary, chunk_bytes=128).collect()
    ]
    assert sorted(actual) == sorted(tokenizer.encode(text).ids for text in texts)


def test_decode_matches_reference_for_arbitrary_token_ids(spark, vocabulary, tokenizer):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(94, 256), 50256, 60000, 262], k=n % 12) for n in range(3000)
    ]
    df = create_local_table(
        spark, [(ids,) for ids in [*id_lists, None, [64, None, -1]]], "ids array<int>"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row[0] for row in df.select(decode("ids", vocabulary)).collect()] == [
        *expected,
        "",
        "a",
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "absent.json"])
def test_rejects_unsupported_or_missing_tokenizer(spark, name):
    with pytest.raises(InputError):
        Vocabulary.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_digests_query_hashes_ids_and_decoded_text(spark, sample, tokenizer):
    expected = []
    for row in load(sample, "documents"):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert [
        row[:4] for row in collect_sorted_by_id(queries.token_digests(spark, sample))
    ] == sorted(expected)


def test_duplicate_doc_ids_do_not_fan_out_chunk_join(
    spark, vocabulary, tokenizer, monkeypatch
):
    chunk_counts = []
    original_attach = encoding.attach

    def attach_spy(df, chunks_df, *args, **kwargs):
        chunk_counts.extend(
            size for (size,) in chunks_df.selectExpr("size(ready)").collect()
        )
        return original_attach(df, chunks_df, *args, **kwargs)

    monkeypatch.setattr(encoding, "attach", attach_spy)
    texts = [generate_text(n // 2, 200) for n in range(200)]
    rows = encode_documents(
        table(spark, [(7, text, "en", "web", 1) for text in texts]), vocabulary
    ).collect()
    assert sorted(row.ids for row in rows) == sorted(
        tokenizer.encode(text).ids for text in texts
    )
    assert max(chunk_counts) <= max(row.n_chunks for row in rows)
