"""Tests for sequence packing: sum-of-squares bin packing and reconstructing documents from their pieces."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from scopesift.llm import queries
from scopesift.llm.packing import (
    Packer,
    PackingRules,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import documents, unpack_token_ids, generate_text
from tests.support import load


def assert_contiguous(pieces, group_col: str, offset_col: str) -> dict:
    """Assert that each group's pieces are contiguous from offset 0, and return the total length per group."""
    spans_by_group = defaultdict(list)
    for piece in pieces:
        spans_by_group[piece[group_col]].append((piece[offset_col], piece.length))
    for spans in spans_by_group.values():
        starts, lengths = zip(*sorted(spans))
        assert min(lengths) > 0 and list(starts) == list(
            accumulate(lengths[:-1], initial=0)
        )
    return {
        key: sum(length for _, length in spans) for key, spans in spans_by_group.items()
    }


def test_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = (
        random.Random(0),
        Packer(PackingRules(length=20)),
        Counter(),
    )

    def simulate_placement(level, size):
        updated_counts = level_counts - Counter([level]) + Counter([level + size])
        return Counter({fill: n for fill, n in updated_counts.items() if fill < 20})

    for doc_id in range(2000):
        size = rng.randint(1, 20)
        candidate_levels = [level for level in (0, *level_counts) if level + size <= 20]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best_level
        packer.add(doc_id, np.zeros(size))
        level_counts = simulate_placement(best_level, size)
    assert packer.counts.tolist() == [level_counts[level] for level in range(21)]
    assert all(
        sum(len(piece.ids) for piece in window) == 20 for window in packer.closed
    )
    assert all(
        len(piece.ids) == piece.doc_tokens
        for window in packer.closed
        for piece in window
    )


def test_splits_documents_that_cannot_share_a_window_to_limit_open_windows():
    packer = Packer(PackingRules(length=100, max_padding=0, max_open_windows=50))
    for doc_id in range(1000):
        packer.add(doc_id, np.zeros(60))
        assert packer.n_open < 50
    packer.close_all()
    assert len(packer.closed) == 600


def test_packing_round_trips_and_is_independent_of_partitioning(
    spark, vocabulary, tokenizer
):
    texts = (
        [generate_text(n, n * n % 170) for n in range(300)]
        + [generate_text(0, 25)] * 150
        + [None, "a" + " a" * 126]
    )
    docs_df = documents(spark, texts)
    rules = PackingRules(length=128, max_padding=2, shard_bytes=50_000)
    packed_df = pack_documents(docs_df, vocabulary, rules)
    pieces = sorted(packed_df.collect())
    assert pieces == sorted(
        pack_documents(docs_df.repartition(7), vocabulary, rules).collect()
    )

    expected = [[*tokenizer.encode(text or "").ids, 1] for text in texts]
    assert assert_contiguous(pieces, "doc_id", "start") == dict(
        enumerate(map(len, expected))
    )
    assert all(
        unpack_token_ids(p) == expected[p.doc_id][p.start : p.start + p.length]
        for p in pieces
    )
    sequence_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    n_shards = len({sequence_id >> 32 for sequence_id in sequence_lengths})
    assert (
        max(sequence_lengths.values()) == 128
        and sum(length < 126 for length in sequence_lengths.values()) <= n_shards > 1
    )

    sequences = {
        row.sequence_id: unpack_token_ids(row)
        for row in assemble_sequences(packed_df, 70_000, rules).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length] == unpack_token_ids(p)
        for p in pieces
    )
    for sequence_id, length in sequence_lengths.items():
        assert sequences[sequence_id][length:] == (
            [] if length.bit_count() == 1 else [70_000] * (128 - length)
        )


def test_packed_pieces_query_packs_every_token_once_with_little_padding(
    spark, sample, tokenizer
):
    token_ids_by_doc = {
        row.doc_id: np.array([*tokenizer.encode(row.text or "").ids, 1], "<u4")
        for row in load(sample, "documents")
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    assert assert_contiguous(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    sequence_lengths = sorted(
        assert_contiguous(pieces, "sequence_id", "offset").values()
    )
    assert sequence_lengths[-1] == 2048 and np.mean(sequence_lengths) > 0.99 * 2048
