"""Remove passages that are exact or near duplicates of text in a document with a smaller doc_id.

1. Group compact windows by signature and link each to the first window in its group. This yields one link per
   window, regardless of how many documents share a passage.
2. Within each document, use an interval join to find the spans where enough hash functions agree on one source.
3. Fetch the source's tokens around those links in blocks and compute the similarity.
4. A link may point to a document that contains only a fragment, masking the true source. To handle this, search
   the spans that share enough signatures with any document for exact and near duplicates of each other.

As a result, when several documents share ``min_words`` consecutive words, at most one keeps them. Duplicates
within a single document are not removed. Texts without a candidate are never shuffled.

Because doc_id may not be unique, rows are identified by ``text_id``. A link's ``source`` is also a ``text_id``.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scopesift.llm.arrays import (
    sizes_to_offsets,
    is_space,
    list_sizes,
    make_list_array,
    parent_indices,
    local_indices,
)
from scopesift.llm.compact_windows import (
    PassageRules,
    Tokens,
    compact_windows,
    find_matching_passages,
    find_interval_overlaps,
)
from scopesift.llm.stretches import (
    PASSAGES,
    uncovered_token_mask,
    find_remaining_passages,
)
from scopesift.llm.texts import (
    BatchIterator,
    pack_row_struct,
    select_id_and_text,
    map_batches,
    map_slices,
    text_id,
    unpack_row_struct,
    sanitize_text,
)
from scopesift.operators.relational import join_skewed
from scopesift.operators.screening import attach, bloom_semi_join
from scopesift.scratch import materialize

_BLOCK_TOKENS = 64
_POSITION_MASK = (1 << 32) - 1
_VERIFIED_SCHEMA = f"{PASSAGES}, tokens array<bigint>, settled array<bigint>"
_REMOVAL_SCHEMA = (
    "struct<passages: array<struct<start: int, end: int, source_id: bigint, similarity: double>>, "
    "n_removed_words: bigint, text: string>"
)


def _link_matching_windows(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return (text_id, first, last, source, source_center) for each window whose signature occurs in multiple rows.

    Windows are computed twice, which is cheaper than materializing them because most occur in only one document.
    """

    def compute_signatures(slices: BatchIterator) -> Iterator[Sequence]:
        for batch in slices:
            rows, signature, center, _, _ = compact_windows(
                Tokens.of(batch["text"], rules), rules
            )
            windows = pa.table({"row": rows, "signature": signature, "center": center})
            first_windows = windows.group_by(
                ["row", "signature"], use_threads=False
            ).aggregate([("center", "min")])
            rows, *columns = (
                first_windows[name].combine_chunks()
                for name in ("row", "signature", "center_min")
            )
            yield batch["doc_id"].take(rows), batch["text_id"].take(rows), *columns

    def compute_windows(slices: BatchIterator) -> Iterator[Sequence]:
        for batch in slices:
            rows, *columns = compact_windows(Tokens.of(batch["text"], rules), rules)
            yield batch["doc_id"].take(rows), batch["text_id"].take(rows), *columns

    schema = "doc_id bigint, text_id bigint, signature bigint, center int"
    shared_signatures = (
        map_slices(texts, compute_signatures, schema)
        .groupBy("signature")
        .agg(
            F.min("doc_id"),
            F.min_by("text_id", "doc_id"),
            F.min_by("center", "doc_id"),
            F.count("*"),
        )
        .toDF("signature", "source_id", "source", "source_center", "n")
    )
    shared_signatures = materialize(
        shared_signatures.where("n > 1"), "shared-signatures"
    )
    all_windows = map_slices(texts, compute_windows, f"{schema}, first int, last int")
    links = join_skewed(
        bloom_semi_join(all_windows, shared_signatures, "signature"),
        shared_signatures.drop("n"),
        ["signature"],
        ["text_id"],
        shared_signatures,
    )
    # Rows with the same doc_id are not deduplicated against each other, so treat a link between them as a self-link.
    source_expr = "if(doc_id = source_id, text_id, source) as source"
    return links.selectExpr("text_id", "first", "last", source_expr, "source_center")


def _generate_candidates(
    links: pa.ListArray, text_ids: np.ndarray, rules: PassageRules
) -> Iterator[Sequence]:
    first, last, source, center = (
        column.to_numpy().astype(np.int64) for column in links.flatten().flatten()
    )
    rows = parent_indices(list_sizes(links))

    # Wherever at least min_agreeing signatures are shared, a document other than the linked source may match them all.
    starts, ends = find_interval_overlaps(rows, first, last, rules.min_agreeing)
    null_column = pa.nulls(len(starts), pa.int64())
    yield text_ids[
        starts >> 32
    ], starts & _POSITION_MASK, ends & _POSITION_MASK, null_column, null_column

    order = np.lexsort((source, rows))
    order = order[source[order] != text_ids[rows[order]]]
    rows = rows[order]
    first = first[order]
    last = last[order]
    source = source[order]
    center = center[order]
    pair_ids = np.cumsum(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(source, prepend=0) != 0)
    )
    starts, ends = find_interval_overlaps(pair_ids, first, last, 1)
    candidate_spans = (
        np.searchsorted(
            starts,
            find_interval_overlaps(pair_ids, first, last, rules.min_agreeing)[0],
            "right",
        )
        - 1
    )
    span_idx = np.searchsorted(starts, pair_ids << 32 | first, "right") - 1

    first_block = np.maximum(center - rules.run, 0) // _BLOCK_TOKENS
    n_blocks = ((center + rules.run) // _BLOCK_TOKENS - first_block + 1) * np.isin(
        span_idx, candidate_spans
    )
    link_idx = parent_indices(n_blocks)
    blocks = first_block[link_idx] + local_indices(n_blocks)
    unique_idx = np.unique(span_idx[link_idx] << 32 | blocks, return_index=True)[1]
    link_idx, span_idx = link_idx[unique_idx], span_idx[link_idx[unique_idx]]
    yield text_ids[rows[link_idx]], starts[span_idx] & _POSITION_MASK, ends[
        span_idx
    ] & _POSITION_MASK, source[link_idx], blocks[unique_idx]


def _find_candidates(links: DataFrame, rules: PassageRules) -> DataFrame:
    """Return (text_id, first, end, source, block), pairing each span of run starts with the source blocks to compare.

    A span with a null source contains runs that may match those of any other span with a null source.
    """

    def generate_batch_candidates(batches: BatchIterator) -> Iterator[Sequence]:
        for batch in batches:
            yield from _generate_candidates(
                batch["links"], batch["text_id"].to_numpy(), rules
            )

    links_agg = F.collect_list(
        F.struct("first", "last", "source", "source_center")
    ).alias("links")
    schema = "text_id bigint, first bigint, end bigint, source bigint, block bigint"
    return map_batches(
        links.repartition("text_id").distinct().groupBy("text_id").agg(links_agg),
        generate_batch_candidates,
        schema,
    )


def _with_source_tokens(
    candidates: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Add the ``source_id`` and ``tokens`` of each candidate's block. Texts are split into blocks map-side."""

    def split_into_blocks(slices: BatchIterator) -> Iterator[Sequence]:
        for batch in slices:
            tokens = Tokens.of(batch["text"], rules)
            n_blocks = -((tokens.starts - tokens.ends) // _BLOCK_TOKENS)
            rows = parent_indices(n_blocks)
            blocks = local_indices(n_blocks)
            starts = tokens.starts[rows] + blocks * _BLOCK_TOKENS
            ends = np.minimum(starts + _BLOCK_TOKENS, tokens.ends[rows])
            block_bytes = [
                tokens.hashes[start:end].tobytes() for start, end in zip(starts, ends)
            ]
            yield batch["text_id"].take(rows), blocks, batch["doc_id"].take(
                rows
            ), block_bytes

    join_keys = ["source", "block"]
    key_hash = F.xxhash64("source", "block")
    requests = candidates.where("source is not null")
    source_texts = bloom_semi_join(
        texts, requests.select(F.col("source").alias("text_id")), "text_id"
    )
    blocks = map_slices(
        source_texts,
        split_into_blocks,
        "source bigint, block bigint, source_id bigint, tokens binary",
    )
    blocks = bloom_semi_join(
        blocks.withColumn("address", key_hash),
        requests.select(key_hash.alias("address")),
        "address",
    )
    key_counts = requests.groupBy(join_keys).agg(F.count("*").alias("n"))
    # Deduplicate the blocks so that duplicate source rows don't fan out the join.
    joined = join_skewed(
        requests, blocks.drop("address").distinct(), join_keys, ["text_id"], key_counts
    )
    return joined.unionByName(
        candidates.where("source is null"), allowMissingColumns=True
    )


def _verify_document(
    tokens: np.ndarray, candidates: list[tuple], rules: PassageRules
) -> tuple[list[tuple], list[tuple]]:
    """Return a document's passages as (first, last, source_id, similarity) and shared spans as (first, last, settled)."""
    passages = []
    spans = []
    is_shared = np.zeros(len(tokens), bool)
    for (source_id, _, first, end), group in groupby(
        candidates, itemgetter(0, 1, 2, 3)
    ):
        start = max(first - rules.run, 0)
        if source_id is None:
            is_shared[start : end + 2 * rules.run] = True
            continue
        blocks = {
            block: np.frombuffer(block_bytes, np.uint64)
            for *_, block, block_bytes in group
        }
        source_tokens = np.concatenate(list(blocks.values()))
        source_positions = (
            np.array(list(blocks))[:, None] * _BLOCK_TOKENS + np.arange(_BLOCK_TOKENS)
        ).ravel()
        for match_first, match_last, similarity in find_matching_passages(
            tokens[start : end + 2 * rules.run], source_tokens, source_positions, rules
        ):
            passages.append(
                (start + match_first, start + match_last, source_id, similarity)
            )
    passage_bounds = np.array([passage[:2] for passage in passages], np.int64).reshape(
        -1, 2
    )
    for start, end in (
        np.flatnonzero(np.diff(is_shared, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        matched_bounds = passage_bounds[
            (passage_bounds[:, 0] < end) & (passage_bounds[:, 1] >= start)
        ].ravel()
        has_uncovered_tokens = (
            not len(matched_bounds)
            or uncovered_token_mask(end - start, matched_bounds - start, rules).any()
        )
        spans.append(
            (start, end - 1, matched_bounds.tolist() if has_uncovered_tokens else None)
        )
    return passages, spans


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return one row per verified passage (with source and similarity) and one per shared span (with tokens)."""

    def verify_batches(slices: BatchIterator) -> Iterator[Sequence]:
        for batch in slices:
            tokens, offsets = Tokens.of(batch["text"], rules), sizes_to_offsets(
                list_sizes(batch["candidates"])
            )
            flat_candidates = list(
                zip(
                    *(
                        column.to_pylist()
                        for column in batch["candidates"].flatten().flatten()
                    )
                )
            )
            passage_rows, span_rows, span_tokens = [], [], []
            for row, ids in enumerate(
                zip(batch["doc_id"].to_pylist(), batch["text_id"].to_pylist())
            ):
                passages, spans = _verify_document(
                    tokens[row], flat_candidates[offsets[row] : offsets[row + 1]], rules
                )
                passage_rows += [(*ids, *passage, None, None) for passage in passages]
                span_rows += [
                    (*ids, first, last, None, None, matched_bounds)
                    for first, last, matched_bounds in spans
                ]
                span_tokens += [
                    tokens[row][first : last + 1].view(np.int64)
                    for first, last, _ in spans
                ]
            if passage_rows:
                yield map(list, zip(*passage_rows))
            if span_rows:
                *columns, matched_bounds = map(list, zip(*span_rows))
                yield *columns, make_list_array(
                    np.concatenate(span_tokens),
                    sizes_to_offsets(list(map(len, span_tokens))),
                ), matched_bounds

    candidates_agg = F.sort_array(
        F.collect_set(
            F.struct("source_id", "source", "first", "end", "block", "tokens")
        )
    )
    candidates_by_text = (
        _with_source_tokens(candidates, texts, rules)
        .groupBy("text_id")
        .agg(candidates_agg.alias("candidates"))
    )
    return map_slices(
        bloom_semi_join(texts, candidates, "text_id").join(
            candidates_by_text.hint("merge"), "text_id"
        ),
        verify_batches,
        _VERIFIED_SCHEMA,
    )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return (doc_id, text_id, first_word, end_word, source_id, similarity) per duplicate passage. Passages may overlap."""
    texts = (
        select_id_and_text(docs)
        .where("doc_id is not null")
        .withColumn("text_id", text_id())
    )
    candidates = materialize(
        _find_candidates(_link_matching_windows(texts, rules), rules),
        "passage-candidates",
    )
    verified = materialize(
        _verify_candidates(candidates, texts, rules), "verified-passages"
    )

    remaining = find_remaining_passages(
        verified.where("source_id is null").drop("source_id", "similarity"), rules
    )
    passages = (
        verified.where("source_id is not null")
        .drop("tokens", "settled")
        .unionByName(remaining)
    )
    word_range_cols = F.col("first").alias("first_word"), (
        F.col("last") + rules.shingle_words
    ).alias("end_word")
    return passages.select(
        "doc_id", "text_id", *word_range_cols, "source_id", "similarity"
    )


def _remove_passages(text: str, duplicates: list[dict]) -> tuple[list[tuple], int, str]:
    """Remove the sorted duplicates and their trailing whitespace. Overlapping passages are reported as adjacent spans."""
    code_points = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), 255
    ).astype(np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(is_space(code_points), prepend=True, append=True))
        .reshape(-1, 2)
        .T
    )
    starts = np.append(starts, len(text))
    passages = []
    parts = []
    n_removed = 0
    word_cursor = 0
    char_cursor = 0
    for duplicate in duplicates:
        first = max(duplicate["first_word"], word_cursor)
        end = min(duplicate["end_word"], len(ends))
        if first >= end:
            continue
        source_match = (duplicate["source_id"], duplicate["similarity"])
        start = int(starts[first])
        parts.append(text[char_cursor:start])
        if passages and first == word_cursor and passages[-1][2:] == source_match:
            start = passages.pop()[0]
        passages.append((start, int(ends[end - 1]), *source_match))
        n_removed = n_removed + end - first
        word_cursor = end
        char_cursor = starts[end]
    return passages, n_removed, "".join([*parts, text[char_cursor:]])


def _with_removal(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Pack rows with ``pack_row_struct`` and add a ``removal`` column, which is null for texts without duplicates."""
    arrow_type = to_arrow_type(DataType.fromDDL(_REMOVAL_SCHEMA))

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_passages_udf(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), duplicates.to_pylist())
        return pa.array(
            [
                _remove_passages(text, passages) if passages else None
                for text, passages in rows
            ],
            arrow_type,
        )

    duplicates_agg = F.sort_array(
        F.collect_set(F.struct("first_word", "end_word", "source_id", "similarity"))
    )
    duplicates = materialize(
        find_repeated_passages(docs, rules)
        .groupBy("text_id")
        .agg(duplicates_agg.alias("repeats")),
        "repeats",
    )
    affected_text = F.when(F.col("repeats").isNotNull(), sanitize_text("row.text"))
    rows = pack_row_struct(docs).withColumn(
        "text_id", text_id(sanitize_text("row.text"))
    )
    # Mark the UDF nondeterministic so the optimiser won't copy it into a later filter, costing a second worker per task.
    removal = remove_passages_udf.asNondeterministic()(affected_text, "repeats")
    return attach(rows, duplicates, "text_id").withColumn("removal", removal)


def deduplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return (doc_id, n_removed_words, passages, text) for every row, with duplicate passages removed from the text.

    ``passages`` lists (start, end, source_id, similarity) in code points of the original text, end exclusive.
    Null, empty and short texts are returned unchanged, as are rows with a null doc_id. Rows with the same
    doc_id are not deduplicated against each other; each is processed on its own text, and each can be a source.
    """
    return _with_removal(docs.select("doc_id", "text"), rules).select(
        "doc_id",
        F.coalesce("removal.n_removed_words", F.lit(0)).alias("n_removed_words"),
        F.coalesce("removal.passages", F.array()).alias("passages"),
        F.coalesce("removal.text", "row.text").alias("text"),
    )


def drop_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove duplicate passages from ``docs``, preserving all columns. Drop documents whose words are all removed."""
    rows = _with_removal(docs, rules)
    has_words_left = F.coalesce(
        F.col("removal.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True)
    )
    return unpack_row_struct(rows.where(has_words_left), F.col("removal.text"))
