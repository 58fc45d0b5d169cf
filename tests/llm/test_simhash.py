"""Tests for SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from scopesift.llm import queries, simhash
from scopesift.llm.components import connected_components
from scopesift.llm.simhash import (
    SimHashRules,
    drop_near_duplicates,
    fingerprints,
    grid_masks,
    group_fingerprints,
)
from scopesift.operators import relational
from scopesift.operators.relational import create_local_table
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import load


def compute_reference_fingerprint(text, size=4):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_reference_components(hashes, max_distance=4):
    """Return the smallest index in each fingerprint's connected component. Expects fingerprints sorted by ID."""
    hashes, roots = np.array(hashes, np.uint64), np.arange(len(hashes))
    for fingerprint in hashes:
        neighbor_roots = roots[np.bitwise_count(hashes ^ fingerprint) <= max_distance]
        roots[np.isin(roots, neighbor_roots)] = neighbor_roots.min()
    return roots.tolist()


def make_fingerprint_df(spark, hashes):
    signed = np.array(hashes, np.uint64).view(np.int64).tolist()
    return create_local_table(
        spark, enumerate(signed), "doc_id bigint, fingerprint bigint"
    )


def generate_bit_flip_walk(rng, start, n_steps, max_flips):
    for _ in range(n_steps):
        yield (
            start := start
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        )


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference(spark, size):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a b",
        "A\tB\r\n c\x0bd ",
        "a b c d e",
        "É é İ\xa0x y z",
        "x " * 50,
        generate_text(1, 500),
    ]
    rows = collect_sorted_by_id(
        fingerprints(documents(spark, texts), SimHashRules(shingle_words=size))
    )
    assert [row.fingerprint % (1 << 64) for row in rows] == [
        compute_reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 1024), (4, 16), (0, 1024), (6, 64)]
)
def test_grid_join_matches_reference_components(spark, max_distance, block_size):
    rng = random.Random(max_distance)
    center = rng.getrandbits(64)
    chains = [
        step
        for _ in range(20)
        for step in generate_bit_flip_walk(
            rng, rng.getrandbits(64), 20, max_distance + 2
        )
    ]
    cluster = [
        next(generate_bit_flip_walk(rng, center, 1, 2 * max_distance + 1))
        for _ in range(300)
    ]
    # These have the same bit count in every segment but are far apart in Hamming distance.
    collisions = [
        sum(rng.choice([1, 2]) << 2 * segment for segment in range(32))
        for _ in range(100)
    ]
    hashes = [*chains, *cluster, *collisions, *[center] * 400, 0, (1 << 64) - 1]
    rng.shuffle(hashes)
    rules = SimHashRules(max_distance=max_distance, block_size=block_size)
    rows = collect_sorted_by_id(
        group_fingerprints(make_fingerprint_df(spark, hashes), rules)
    )
    assert [row.component_id for row in rows] == find_reference_components(
        hashes, max_distance
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Return a list that records the number of points in each tile passed to ``simhash._links``."""
    sizes, original_links = [], simhash._links

    def links_spy(tiles, rules):
        sizes.extend(size for (size,) in tiles.selectExpr("size(members)").collect())
        return original_links(tiles, rules)

    monkeypatch.setattr(simhash, "_links", links_spy)
    return sizes


def test_skewed_cell_is_split_into_bounded_tiles(spark, tile_sizes):
    rng = random.Random(0)
    # All fingerprints share every cell. Each has a single near-duplicate, usually in another block.
    numbers = [
        number ^ flip_mask
        for number in rng.sample(range(1 << 32), 500)
        for flip_mask in (0, 3)
    ]
    hashes = [
        sum((1 + (n >> segment & 1)) << 2 * segment for segment in range(32))
        for n in numbers
    ]
    rows = collect_sorted_by_id(
        group_fingerprints(
            make_fingerprint_df(spark, hashes), SimHashRules(block_size=100)
        )
    )
    assert [row.component_id for row in rows] == find_reference_components(hashes)
    assert max(tile_sizes) < 300


def test_work_scales_linearly_with_near_duplicate_cluster_size(spark, tile_sizes):
    hashes = [
        sum((1 + (n >> segment & 1)) << 2 * segment for segment in range(32))
        for n in range(4096)
    ]
    outlier = hashes[0] ^ ((1 << 64) - 1)
    rows = collect_sorted_by_id(
        group_fingerprints(
            make_fingerprint_df(spark, [*hashes, outlier]), SimHashRules(block_size=64)
        )
    )
    assert [row.component_id for row in rows] == [0] * len(hashes) + [len(hashes)]
    # In each grid, a point is compared with its own block and the outlier, rather than all 63 other blocks.
    assert sum(tile_sizes) < 3 * len(hashes) * len(grid_masks(len(hashes), 4))


def test_larger_corpora_get_finer_grids():
    widths = [
        np.bitwise_count(np.array(grid_masks(n, 4)).view(np.uint64)).mean()
        for n in (10**5, 10**8, 10**11)
    ]
    assert widths[0] < widths[1] < widths[2]


@pytest.mark.parametrize("broadcast_limit", [1 << 20, -1])
def test_connected_components_on_shuffled_path_and_star_graphs(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", broadcast_limit)
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (None, 3),
        (2000, 2000),
    ]
    roots = dict(
        connected_components(
            create_local_table(spark, edges * 2, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_deduplication_keeps_first_document_per_group(spark):
    long_text = generate_text(1, 5000)
    docs = documents(
        spark,
        [
            generate_text(2, 100),
            long_text,
            long_text.upper(),
            f"{long_text} One more.",
            generate_text(3, 100),
            None,
            "",
        ],
    )
    assert [row.doc_id for row in collect_sorted_by_id(drop_near_duplicates(docs))] == [
        0,
        1,
        4,
        5,
    ]


def test_query_matches_brute_force_reference(spark, sample):
    ids, hashes = zip(
        *sorted(
            (row.doc_id, compute_reference_fingerprint(row.text))
            for row in load(sample, "documents")
        )
    )
    expected = [
        (doc_id, f"{bits:016x}", ids[root])
        for doc_id, bits, root in zip(ids, hashes, find_reference_components(hashes))
    ]
    assert collect_sorted_by_id(queries.simhash_groups(spark, sample)) == expected
