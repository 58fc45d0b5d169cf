"""Near-duplicate document detection with SimHash.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit segments. The Manhattan
distance between two points is a lower bound on the Hamming distance between their fingerprints, so a range join on
the points misses no edges. The join is grid-based: coordinates are split into groups, and points within distance
``d`` differ in at most ``d`` groups, so they share a cell in at least one grid that omits ``d`` groups. Within a
cell, candidate pairs are filtered by Manhattan distance and then verified by Hamming distance.

Only distinct fingerprints are joined, in tiles of bounded size, and each tile emits a spanning forest instead of
all its edges. Oversized cells are first processed block by block. This connects most of a large near-duplicate
cluster, and points already connected need no comparison, so only the remainder is compared across blocks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.llm.arrays import (
    Words,
    buffers,
    list_sizes,
    parent_indices,
    local_indices,
)
from scopesift.llm.components import connected_components
from scopesift.llm.texts import (
    BatchIterator,
    pack_row_struct,
    doc_id,
    map_batches,
    map_text_column,
)
from scopesift.operators.relational import join_lookup, join_skewed
from scopesift.operators.screening import attach, bloom_semi_join
from scopesift.scratch import checkpoint, materialize

_N_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# Probability that two random segments have the same popcount.
_CHANCE_AGREEMENT = 3 / 8
# Shuffling one point costs about as much as this many comparisons.
_COMPARISONS_PER_ROW = 200


@dataclass(frozen=True)
class SimHashRules:
    """SimHash settings. ``block_size`` is the mean number of points per tile side and does not affect the result."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    block_size: int = 1024

    def __post_init__(self):
        if not 0 <= self.max_distance < _N_SEGMENTS or self.shingle_words < 1:
            raise InputError(
                f"SimHash needs shingles of a word or more and a distance under {_N_SEGMENTS}"
            )


def _compute_fingerprints(texts: pa.Array, rules: SimHashRules) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    data, offsets = buffers(words.spaced())
    text_bytes = data.tobytes()

    n_shingles = np.maximum(words.counts - rules.shingle_words + 1, words.counts > 0)
    row_ids = parent_indices(n_shingles)
    start_word = words.bounds[row_ids] + local_indices(n_shingles)
    end_word = np.minimum(start_word + rules.shingle_words, words.bounds[row_ids + 1])
    shingles = map(
        text_bytes.__getitem__,
        map(slice, memoryview(offsets[start_word]), memoryview(offsets[end_word] - 1)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(rules.seed)), "<u8", len(row_ids)
    )

    bit_counts = [
        np.bincount(row_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprints(docs: DataFrame, rules: SimHashRules = SimHashRules()) -> DataFrame:
    """Return (doc_id, fingerprint), where each bit is a strict majority vote over the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle; a text with no words gets 0.
    """
    fingerprint = map_text_column(
        "text", lambda texts: _compute_fingerprints(texts, rules), "bigint"
    )
    return docs.select(doc_id(), fingerprint.alias("fingerprint"))


def _with_unary_embedding(nodes: DataFrame) -> DataFrame:
    """Add ``point``, the segment popcounts in unary (00, 01, 11), so Manhattan distance is the popcount of an XOR."""
    low = F.col("fingerprint").bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(_LOW_BITS)
    return nodes.withColumn(
        "point", low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    )


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting that grid's coordinates from a point.

    Any number of groups finds the same edges, but more groups give more and finer grids. The number with the lowest
    estimated cost is used, so cells stay small at any corpus size.
    """

    def estimate_cost(n_groups: int) -> float:
        collision_prob = _CHANCE_AGREEMENT ** (
            _N_SEGMENTS * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            _COMPARISONS_PER_ROW + n_points * collision_prob / 2
        )

    n_groups = min(
        range(min(max_distance + 2, _N_SEGMENTS), _N_SEGMENTS + 1), key=estimate_cost
    )
    group_masks = [
        sum(3 << 2 * segment for segment in range(first, _N_SEGMENTS, n_groups))
        for first in range(n_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_grid_cells(nodes: DataFrame, rules: SimHashRules) -> DataFrame:
    """Return one (cell, node, fingerprint, point) row per node and grid."""
    masks = F.lit(grid_masks(nodes.count(), rules.max_distance)).cast("array<bigint>")
    exploded = _with_unary_embedding(nodes).withColumn("mask", F.explode(masks))
    return exploded.selectExpr(
        "xxhash64(mask, point & mask) as cell", "node", "fingerprint", "point"
    )


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("cell", "fingerprint"), n_blocks_col)


def _group_into_tiles(cell_points: DataFrame, *block_keys: Column) -> DataFrame:
    """Collect points into one list per cell and block keys, dropping single-point groups."""
    members = F.collect_list(F.struct("node", "fingerprint", "point")).alias("members")
    return (
        cell_points.groupBy("cell", *block_keys)
        .agg(members)
        .filter("size(members) > 1")
        .select("members")
    )


def _build_cross_tiles(cell_points: DataFrame, rules: SimHashRules) -> DataFrame:
    """Build tiles covering every pair of points in a cell, except where both have the cell's most frequent node."""
    cell_stats = (
        cell_points.groupBy("cell", "node")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("node", "count").alias("main"),
            F.ceil(F.max("count") / rules.block_size).alias("n_inner"),
            F.ceil((F.sum("count") - F.max("count")) / rules.block_size).alias(
                "n_outer"
            ),
        )
        .filter("n_outer > 0")
    )
    # Outer blocks are numbered first and pair with every block. Inner (main node) blocks pair only with outer ones.
    is_inner = F.col("node") == F.col("main")
    block = F.when(is_inner, F.col("n_outer") + _block_id("n_inner")).otherwise(
        _block_id("n_outer")
    )
    n_paired_blocks = F.col("n_outer") + F.when(is_inner, 0).otherwise(F.col("n_inner"))
    paired = (
        join_lookup(cell_points, checkpoint(cell_stats), ["cell"], ["fingerprint"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .filter("other != block")
    )
    return _group_into_tiles(
        paired, F.least("block", "other"), F.greatest("block", "other")
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps each element directly to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(
    tiles: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    nodes, simhashes, points = (
        column.to_numpy() for column in tiles.flatten().flatten()
    )
    simhashes = simhashes.view(np.uint64)
    points = points.view(np.uint64)
    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    tile_sizes = list_sizes(tiles)
    n_following = np.repeat(tile_sizes, tile_sizes) - local_indices(tile_sizes) - 1
    left = np.arange(len(nodes))
    for offset in range(1, tile_sizes.max(initial=0)):
        left = left[n_following[left] >= offset]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(simhashes[candidates] ^ simhashes[candidates + offset])
            <= max_distance
        ]
        _union_sets(roots, node_idx[matches], node_idx[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return unique_nodes[non_roots], unique_nodes[roots[non_roots]]


def _links(tiles: DataFrame, rules: SimHashRules) -> DataFrame:
    def find_edges(batches: BatchIterator) -> Iterator[Sequence]:
        return (
            _find_spanning_edges(batch["members"], rules.max_distance)
            for batch in batches
        )

    return map_batches(tiles, find_edges, "a bigint, b bigint")


def _find_component_roots(nodes: DataFrame, rules: SimHashRules) -> DataFrame:
    """Given (node, fingerprint) rows, return (node, root) for each node connected to a smaller node."""
    cell_points = _assign_grid_cells(nodes, rules)
    block_counts = cell_points.groupBy("cell").agg(
        F.ceil(F.count("*") / rules.block_size).alias("n_blocks")
    )
    oversized_cells = checkpoint(block_counts.filter("n_blocks > 1"))
    cell_points = join_lookup(
        cell_points, oversized_cells, ["cell"], ["fingerprint"], "left"
    )
    roots = connected_components(
        _links(_group_into_tiles(cell_points, _block_id("n_blocks")), rules)
    )
    if oversized_cells.isEmpty():
        return roots
    skewed_points = join_lookup(
        cell_points.filter("n_blocks is not null"),
        roots,
        ["node"],
        ["fingerprint"],
        "left",
    )
    skewed_points = materialize(
        skewed_points.selectExpr(
            "cell", "nvl(root, node) as node", "fingerprint", "point"
        ),
        "crowded-cells",
    )
    return connected_components(
        _links(_build_cross_tiles(skewed_points, rules), rules).union(roots)
    )


def group_fingerprints(
    doc_fingerprints: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Add component_id, the minimum doc_id in the connected component, to materialized (doc_id, fingerprint) rows."""
    with_id = doc_fingerprints.filter("doc_id is not null")
    nodes = with_id.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    components = nodes.join(
        _find_component_roots(nodes.drop("n"), rules), "node", "left"
    )
    components = components.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    grouped = join_skewed(with_id, components, ["fingerprint"], ["doc_id"], nodes)
    return doc_fingerprints.filter("doc_id is null").unionByName(
        grouped, allowMissingColumns=True
    )


def near_duplicate_groups(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are connected. Null texts and texts with no words share
    fingerprint 0 and therefore one component. Rows with a null doc_id add no edges and get a null component_id.
    """
    return group_fingerprints(
        materialize(fingerprints(docs, rules), "fingerprints"), rules
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep the row with the minimum doc_id in each component, preserving all columns.

    Ties between rows with that id are broken deterministically. Rows with a null doc_id are all kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, rules)
        .filter("doc_id is not null")
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.expr("doc_id = component_id")).alias("leads"),
            F.count("*").alias("n_rows"),
        )
        .filter("not leads or n_rows > 1")
    )
    duplicate_ids = materialize(duplicate_ids.drop("n_rows"), "near-duplicates")
    rows = pack_row_struct(docs)
    unique_rows = (
        attach(rows, duplicate_ids, "doc_id").filter("leads is null").select("row")
    )
    tied_ids = duplicate_ids.filter("leads")
    deduplicated = (
        bloom_semi_join(rows, tied_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_rows.union(
        deduplicated.join(tied_ids, "doc_id").select("row")
    ).select("row.*")
