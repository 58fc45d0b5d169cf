"""Match stretches (contiguous spans of shingles) against every earlier stretch that could cover more of their words.

1. Identical stretches are deduplicated, keeping the one with the smallest doc_id.
2. Shared tokens are grouped into phrases. A passage is longer than a single recurring line, so sources are looked
   up by *probes*: pairs of phrases that a source must contain. A frequent line therefore only matches sources
   that also contain its surrounding context.
3. Candidate sources are packed into blocks of bounded size, with near-duplicates co-located. A stretch is sent to
   a block once and compared with all of its sources, so candidate pairs are never materialized as rows.
4. Blocks are searched in passes of increasing size, until a stretch has nothing left to match or no candidates
   remain. A passage shared by many documents is therefore resolved after checking a few of them. A near-duplicate
   whose remaining words never match is compared with its whole cluster: that work is quadratic in the cluster
   size, at a few microseconds per pair.

None of these steps skips a source that ``find_matching_passages`` would accept for a word that is still uncovered.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scopesift.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    list_sizes,
    make_list_array,
    parent_indices,
    local_indices,
)
from scopesift.llm.compact_windows import PassageRules, candidate_match_mask
from scopesift.llm.phrases import map_phrases
from scopesift.llm.source_blocks import SourceBlock
from scopesift.llm.texts import BatchIterator, map_batches
from scopesift.operators.cells import choose_num_partitions
from scopesift.operators.relational import join_skewed
from scopesift.operators.screening import bloom_semi_join, anti_join
from scopesift.scratch import materialize

PASSAGES = "doc_id bigint, text_id bigint, first bigint, last bigint, source_id bigint, similarity double"
# Each pass checks this many times as many candidate sources as all previous passes combined.
_GROWTH = 16
_BLOCK_TOKENS = 1 << 18
_GUESTS_PER_SHARE = 128
_MAX_SHARES = 12
_PENDING = {
    "stretch": "bigint",
    "doc_id": "bigint",
    "text_id": "bigint",
    "first": "bigint",
    "n_tokens": "bigint",
    "tokens": "array<bigint>",
    "settled": "array<bigint>",
    "hits": "array<bigint>",
}
_PROBING = ", ".join(
    [
        *map(" ".join, _PENDING.items()),
        "probes array<struct<lead: bigint, partner: bigint>>",
    ]
)


def _to_numpy_arrays(values: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        values.flatten().to_numpy(), sizes_to_offsets(list_sizes(values))[1:]
    )[:-1]


def uncovered_token_mask(
    n_tokens: int, settled: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return a mask of tokens with an uncovered word. ``settled`` holds flattened (first, last) passage bounds."""
    is_uncovered = np.ones(n_tokens + rules.shingle_words - 1, bool)
    for first, last in settled.reshape(-1, 2).tolist():
        is_uncovered[max(first, 0) : max(last + rules.shingle_words, 0)] = False
    uncovered_cumsum = sizes_to_offsets(is_uncovered)
    return uncovered_cumsum[rules.shingle_words :] > uncovered_cumsum[:n_tokens]


def _compute_token_states(
    stretches: pa.RecordBatch, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (is_new, is_uncovered, positions) for all tokens, with a gap between rows that no passage can span."""
    sizes = list_sizes(stretches["tokens"])
    salted = pa.array(
        stretches["tokens"].flatten().to_numpy()
        + parent_indices(sizes) * GOLDEN_GAMMA.view(np.int64)
    )
    is_new = (
        np.diff(
            np.maximum.accumulate(salted.dictionary_encode().indices.to_numpy()),
            prepend=-1,
        )
        > 0
    )
    rows = zip(
        sizes.tolist(),
        _to_numpy_arrays(stretches["settled"]),
        stretches["first"].to_pylist(),
    )
    is_uncovered = np.concatenate(
        [
            uncovered_token_mask(size, settled - first, rules)
            for size, settled, first in rows
        ]
    )
    is_uncovered &= np.repeat(np.asarray(stretches["settled"].is_valid()), sizes)
    return (
        is_new,
        is_uncovered,
        np.arange(len(is_new)) + parent_indices(sizes) * (rules.max_gap + 1),
    )


def _distinct_per_row(
    n_rows: int, rows: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate and sort the entries within each row. Return the row offsets followed by the columns."""
    entries = np.stack([rows, *columns])[:, np.lexsort([*columns[::-1], rows])]
    rows, *columns = entries[:, np.diff(entries, prepend=-1).any(axis=0)]
    return np.searchsorted(rows, np.arange(n_rows + 1)), *columns


def _find_phrase_pairs(
    phrases: np.ndarray,
    is_hit: np.ndarray,
    is_uncovered: np.ndarray,
    positions: np.ndarray,
    rules: PassageRules,
) -> tuple[np.ndarray, ...]:
    """Return (left, right, is_adjacent, is_spanning) for pairs of nearby segments (consecutive hits of one phrase).

    A segment is identified by its first token. Adjacent segments can be consecutive in a passage. Spanning segments
    can bound a part of a passage that has an uncovered token and is ``rules.run`` long, or at most one gap longer.
    """
    hits = np.flatnonzero(is_hit)
    max_span = rules.run + rules.max_gap
    deltas = np.diff(positions[hits], prepend=-max_span - 1)
    is_first = (deltas > 1) | (np.diff(phrases[hits], prepend=0) != 0)
    first = hits[is_first]
    last = hits[np.roll(is_first, -1)]
    chain_ids = np.cumsum(deltas[is_first] > rules.max_gap + 1)
    ends = np.minimum(
        np.searchsorted(first, last + max_span, "right"),
        np.searchsorted(chain_ids, chain_ids, "right"),
    )
    n_neighbors = ends - np.arange(len(first))
    left = parent_indices(n_neighbors)
    right = left + local_indices(n_neighbors)
    uncovered_cumsum = sizes_to_offsets(is_uncovered)
    low = np.maximum(first[left], first[right] - max_span)
    high = np.minimum(last[right], last[left] + max_span)
    is_spanning = (high - low + 1 >= rules.run) & (
        uncovered_cumsum[high + 1] > uncovered_cumsum[low]
    )
    return (
        first[left],
        first[right],
        first[right] - last[left] <= rules.max_gap + 1,
        is_spanning,
    )


def _build_probes(
    stretches: pa.RecordBatch, hits: np.ndarray, rules: PassageRules
) -> pa.ListArray:
    """Build each row's (lead, partner) phrase pairs. Any source of a passage with an uncovered token contains one.

    ``hits`` holds the phrase of each token that occurs in an earlier document, else 0. A rare phrase has few sources
    and either borders another phrase or spans the passage alone. A passage of frequent phrases is identified by two
    that are far apart.
    """
    states = _compute_token_states(stretches, rules)
    is_hit = candidate_match_mask(hits != 0, *states, rules)
    left, right, is_adjacent, is_spanning = _find_phrase_pairs(
        hits, is_hit, *states[1:], rules
    )
    has_rare = np.maximum(hits[left], hits[right]) > 0
    rare_pairs = np.stack([left, right])[
        :, has_rare & np.where(hits[left] == hits[right], is_spanning, is_adjacent)
    ]

    is_hit = candidate_match_mask(is_hit & (hits < 0), *states, rules)
    left, right, _, is_spanning = _find_phrase_pairs(hits, is_hit, *states[1:], rules)
    endpoints = np.hstack([rare_pairs, np.stack([left, right])[:, is_spanning]])
    rows = parent_indices(list_sizes(stretches["tokens"]))[endpoints[0]]
    offsets, *pairs = _distinct_per_row(
        len(stretches), rows, hits[endpoints].max(axis=0), hits[endpoints].min(axis=0)
    )
    return make_list_array(
        pa.StructArray.from_arrays(pairs, ["lead", "partner"]), offsets
    )


def _build_phrase_profiles(stretches: DataFrame, rules: PassageRules) -> DataFrame:
    """Add probes and sorted phrases (``held``) to each stretch. Tokens and hits are kept only if it has probes."""

    def build_profiles(
        shard: pa.RecordBatch, phrases: np.ndarray, is_hit: np.ndarray
    ) -> Sequence:
        sizes = list_sizes(shard["tokens"])
        hits = phrases * is_hit
        rows = parent_indices(sizes)
        probes = _build_probes(shard, hits, rules)
        is_pending = list_sizes(probes) > 0
        flat = {"tokens": shard["tokens"].flatten().to_numpy(), "hits": hits}
        pruned = {
            name: make_list_array(
                values[is_pending[rows]], sizes_to_offsets(sizes * is_pending)
            )
            for name, values in flat.items()
        }
        is_first = (phrases != 0) & (
            (np.diff(phrases, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0)
        )
        offsets, phrase_ids = _distinct_per_row(
            len(shard), rows[is_first], phrases[is_first]
        )
        return (
            *(pruned[name] if name in pruned else shard[name] for name in _PENDING),
            probes,
            make_list_array(phrase_ids, offsets),
        )

    stretches = stretches.withColumn("n_tokens", F.expr("last - first + 1"))
    return materialize(
        map_phrases(stretches, build_profiles, f"{_PROBING}, held array<bigint>"),
        "stretch-profiles",
    )


def _probe_key() -> Column:
    return F.xxhash64("lead", "partner").alias("probe")


def _explode_probes(pending: DataFrame) -> DataFrame:
    return pending.select("*", F.inline("probes")).select(
        "stretch", "doc_id", "n_tokens", _probe_key()
    )


def _filter_pending(
    pending: DataFrame, passages: DataFrame, candidates: DataFrame, rules: PassageRules
) -> DataFrame:
    """Apply ``passages`` and return the stretches that ``candidates`` could still match, with rebuilt probes."""

    def rebuild_probes(batches: BatchIterator) -> Iterator[Sequence]:
        for batch in filter(len, batches):
            probes = _build_probes(batch, batch["hits"].flatten().to_numpy(), rules)
            yield batch.append_column("probes", probes).filter(
                list_sizes(probes) > 0
            ).columns

    new_ranges = passages.groupBy("stretch").agg(
        F.flatten(F.collect_set(F.array("first", "last"))).alias("gained")
    )
    pending = bloom_semi_join(
        pending,
        bloom_semi_join(_explode_probes(pending), candidates, "probe"),
        "stretch",
    )
    pending = pending.join(new_ranges.hint("merge"), "stretch", "left")
    pending = pending.withColumn(
        "settled", F.concat("settled", F.coalesce("gained", F.array()))
    )
    return materialize(
        map_batches(pending.select(*_PENDING), rebuild_probes, _PROBING),
        "pending-stretches",
    )


def _build_probe_index(profiles: DataFrame) -> DataFrame:
    """Build an inverted index (probe, source, source_id, n_tokens, first_id, n) of probes with ``n`` > 1 sources.

    A rare lead has few sources, which are checked for its partner. Frequent leads and partners are paired within
    each stretch instead, so neither path depends on how many sources contain the frequent phrases.
    """
    probes = profiles.select(F.inline("probes"))
    source_cols = ("source", "source_id", "n_tokens")
    sources = profiles.selectExpr(
        "stretch as source", "doc_id as source_id", "n_tokens", "held"
    )
    leads, partners = (
        sources.select(*source_cols, F.explode("held").alias(name))
        for name in ("lead", "partner")
    )
    rare = probes.where("lead > 0").distinct().join(leads.hint("merge"), "lead")
    rare = rare.join(partners.hint("merge"), ["source", "partner"], "left_semi")
    probes = probes.where("lead < 0")
    leads = bloom_semi_join(leads, probes, "lead")
    partners = bloom_semi_join(partners, probes, "partner").select("source", "partner")
    frequent = leads.join(partners.hint("merge"), "source").where("partner <= lead")
    postings = rare.unionByName(bloom_semi_join(frequent, probes, "lead", "partner"))
    postings = materialize(postings.select(_probe_key(), *source_cols), "probe-holders")
    shared = (
        postings.groupBy("probe")
        .agg(F.min("source_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return materialize(
        join_skewed(postings, shared, ["probe"], ["source"], shared), "shared-probes"
    )


def _blocks(probe_index: DataFrame, stretches: DataFrame) -> DataFrame:
    """Return (source, block, source_id, source_tokens), co-locating sources that share their most frequent probe."""
    top_probes = probe_index.groupBy("source", "n_tokens").agg(
        F.max(F.struct("n", "probe"))["probe"].alias("home")
    )
    sizes = top_probes.groupBy("home").agg(
        F.sum("n_tokens").alias("size"), F.count("*").alias("n")
    )
    n_blocks = 4 * (sizes.agg(F.sum("size")).first()[0] or 0) // _BLOCK_TOKENS + 1
    block_expr = f"pmod(pmod(home, {n_blocks}) + pmod(source, ceil(size / {_BLOCK_TOKENS})), {n_blocks}) as block"
    assignments = join_skewed(
        top_probes, sizes, ["home"], ["source"], sizes
    ).selectExpr("source", block_expr)
    sources = stretches.selectExpr(
        "stretch as source", "doc_id as source_id", "tokens as source_tokens"
    )
    blocks = assignments.join(
        bloom_semi_join(sources, probe_index, "source").hint("merge"), "source"
    )
    return materialize(blocks.dropDuplicates(["source"]), "source-blocks")


def _schedule_blocks(probe_index: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return (probe, block, turn, source_id) with each probe's earliest source in each block.

    ``turn`` sets the search order and is spread over [0, n), where n is the probe's number of sources.
    """
    probe_counts = probe_index.groupBy("source").agg(F.count("*").alias("n"))
    assignments = join_skewed(
        probe_index,
        blocks.select("source", "block"),
        ["source"],
        ["probe"],
        probe_counts,
    )
    earliest_sources = assignments.groupBy("probe", "block", "first_id", "n").agg(
        F.min("source_id").alias("source_id")
    )
    turn_expr = "if(source_id = first_id, 0, pmod(xxhash64(block), n)) as turn"
    return materialize(
        earliest_sources.selectExpr("probe", "block", turn_expr, "source_id"),
        "block-turns",
    )


def _find_candidate_blocks(
    pending: DataFrame, schedule: DataFrame, visited: list[DataFrame]
) -> DataFrame:
    """Return (stretch, n_tokens, block) for each unvisited block with an earlier source of a stretch's probe."""
    lookups = _explode_probes(pending)
    lookup_counts = lookups.groupBy("probe").agg(F.count("*").alias("n"))
    candidates = join_skewed(
        lookups, schedule, ["probe"], ["stretch"], lookup_counts
    ).where("source_id < doc_id")
    candidates = reduce(
        DataFrame.subtract,
        visited,
        candidates.select("stretch", "n_tokens", "block").distinct(),
    )
    return materialize(candidates, "block-visits")


def _compare_with_blocks(
    candidates: DataFrame, pending: DataFrame, blocks: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find the passages that cover additional words, each with its earliest source in the block."""
    schema = f"stretch bigint, {PASSAGES}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def match_block(queries: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("source_id")
        matches = []
        source_ids = sources["source_id"].to_pylist()
        source_tokens = sources["source_tokens"].combine_chunks()
        block = SourceBlock(
            source_tokens.flatten().to_numpy().view(np.uint64),
            list_sizes(source_tokens),
            rules,
        )
        ids = (
            queries[name].to_pylist()
            for name in ("stretch", "doc_id", "text_id", "first")
        )
        arrays = (
            _to_numpy_arrays(queries[name].combine_chunks())
            for name in ("tokens", "settled")
        )
        for stretch, doc_id, text_id, first, tokens, settled in zip(*ids, *arrays):
            is_uncovered, earliest = (
                uncovered_token_mask(len(tokens), settled - first, rules),
                {},
            )
            passages = block.passages(
                tokens.view(np.uint64), is_uncovered, bisect_left(source_ids, doc_id)
            )
            for a, b, source_idx, similarity in passages:
                match = source_ids[source_idx], similarity
                earliest[a, b] = min(match, earliest.get((a, b), match))
            matches += [
                (stretch, doc_id, text_id, first + a, first + b, *match)
                for (a, b), match in earliest.items()
            ]
        return (
            pa.table(list(map(list, zip(*matches))), schema=arrow_schema)
            if matches
            else arrow_schema.empty_table()
        )

    # A block of near-duplicates costs far more per query than its size suggests, so split hot blocks across tasks.
    n_splits = F.least(F.ceil(F.count("*") / _GUESTS_PER_SHARE), F.lit(_MAX_SHARES))
    n_batches = F.greatest(F.ceil(F.sum("n_tokens") / _BLOCK_TOKENS), n_splits)
    sizes = candidates.groupBy("block").agg(
        n_batches.alias("n_batches"), F.count("*").alias("n")
    )
    n_tasks = choose_num_partitions(
        candidates, sizes.agg(F.sum("n_batches")).first()[0] or 0
    )
    batched = join_skewed(candidates, sizes, ["block"], ["stretch"], sizes)
    batched = batched.selectExpr(
        "stretch", "block", "pmod(stretch, n_batches) as batch"
    )
    queries = bloom_semi_join(
        pending.drop("hits", "probes"), candidates, "stretch"
    ).join(batched.hint("merge"), "stretch")
    sources = blocks.join(sizes, "block").selectExpr(
        *blocks.columns, "explode(sequence(0, n_batches - 1)) as batch"
    )
    queries, sources = (
        df.repartition(n_tasks, "block", "batch").groupBy("block", "batch")
        for df in (queries, sources)
    )
    return materialize(
        queries.cogroup(sources).applyInArrow(match_block, schema), "stretch-passages"
    )


def _iter_near_duplicates(
    stretches: DataFrame, profiles: DataFrame, rules: PassageRules
) -> Iterator[DataFrame]:
    """Yield the near-duplicate passages found in each pass."""
    if (pending := profiles.where("size(probes) > 0").drop("held")).isEmpty():
        return
    probe_index = _build_probe_index(profiles)
    blocks = _blocks(probe_index, stretches)
    schedule = _schedule_blocks(probe_index, blocks)
    visited = []
    while (
        next_turn := schedule.agg(F.min("turn")).first()[0]
    ) is not None and not pending.isEmpty():
        in_current_pass = F.col("turn") < _GROWTH * max(next_turn, _GROWTH)
        visited.append(
            _find_candidate_blocks(pending, schedule.where(in_current_pass), visited)
        )
        yield (passages := _compare_with_blocks(visited[-1], pending, blocks, rules))
        if not (schedule := schedule.where(~in_current_pass)).isEmpty():
            pending = _filter_pending(pending, passages, schedule, rules)


def find_remaining_passages(stretches: DataFrame, rules: PassageRules) -> DataFrame:
    """Find duplicate passages beyond those already in ``settled``. The result has the ``PASSAGES`` schema.

    ``stretches`` has doc_id, text_id, the ``tokens`` from ``first`` to ``last``, and ``settled``, which is null
    if every word is already covered. Any stretch can be a source. The input is read more than once.
    """
    stretches = stretches.withColumn("stretch", F.xxhash64("text_id", "first"))
    fingerprints = stretches.selectExpr(
        "*", "xxhash64(tokens) as fingerprint", "settled is not null as is_open"
    )
    fingerprints = fingerprints.drop("tokens", "settled")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("source_id"), F.count("*").alias("n")
    )
    groups = groups.where("n > 1")
    duplicates = join_skewed(
        fingerprints, groups.drop("n"), ["fingerprint"], ["stretch"], groups
    ).where("doc_id > source_id")
    duplicates = materialize(duplicates.drop("fingerprint"), "stretch-copies")
    matches = [
        duplicates.where("is_open").drop("is_open").withColumn("similarity", F.lit(1.0))
    ]

    matches += _iter_near_duplicates(
        stretches,
        _build_phrase_profiles(
            anti_join(stretches, duplicates.select("stretch")), rules
        ),
        rules,
    )
    return reduce(lambda left, right: left.unionByName(right), matches).drop("stretch")
