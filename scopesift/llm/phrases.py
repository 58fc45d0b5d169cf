"""Group the tokens shared between spans into phrases: sets of tokens that occur in roughly the same spans.

A token's phrase ID is derived from the minimum doc_id and maximum hash of the spans containing it, so the tokens
of a duplicated line mostly get the same ID. Results rely only on a span that contains a token containing its phrase.

Spans are hash-partitioned into shards of bounded size. Each shard pre-aggregates its totals per distinct token and
packs them into one row per token range, so even a token that occurs in every span does not create a skewed group.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scopesift.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    list_sizes,
    make_list_array,
    mix64,
    local_indices,
)

_SHARD_TOKENS = 1 << 19
# Tokens with more occurrences than this are considered frequent.
_MAX_RARE = 16
_TOTALS = {
    "first_ids": "array<bigint>",
    "draws": "array<int>",
    "counts": "array<tinyint>",
}


def _flatten_column(rows: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(rows[name]).to_numpy()


def _aggregate_token_totals(
    tokens: np.ndarray, first_ids: np.ndarray, draws: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct tokens, each input token's index into them, and their ``_TOTALS`` aggregates."""
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    min_doc_ids = np.full(len(unique_tokens), np.iinfo(np.int64).max)
    max_hashes = np.full(len(unique_tokens), np.iinfo(np.int32).min, np.int32)
    np.minimum.at(min_doc_ids, inverse, first_ids)
    np.maximum.at(max_hashes, inverse, draws)
    return (
        unique_tokens,
        inverse,
        [
            min_doc_ids,
            max_hashes,
            np.minimum(np.bincount(inverse, counts), _MAX_RARE + 1).astype(np.int8),
        ],
    )


def _merge_shared_token_totals(parts: pa.Table) -> pa.Table:
    """Merge a token range's partial aggregates and return, per shard, the global totals of tokens seen more than once."""
    _, inverse, totals = _aggregate_token_totals(
        *(_flatten_column(parts, name) for name in ("tokens", *_TOTALS))
    )
    sizes = list_sizes(parts["tokens"])
    is_shared = totals[-1][inverse] > 1
    token_indices = (
        np.repeat(parts["start"].to_numpy(), sizes) + local_indices(sizes)
    ).astype(np.int32)
    columns = token_indices[is_shared], *(total[inverse[is_shared]] for total in totals)
    offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
    return pa.table(
        [parts["shard"], *(make_list_array(column, offsets) for column in columns)],
        ["shard", "numbers", *_TOTALS],
    )


def map_phrases(
    spans: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Build output columns by calling ``func`` on each shard, its per-token phrase IDs and a mask of tokens seen in an earlier document.

    Phrase IDs are positive for rare tokens, negative for frequent tokens, and 0 for tokens that occur only once.
    """
    n_shards = (
        spans.selectExpr("sum(last - first + 1)").first()[0] or 0
    ) // _SHARD_TOKENS + 1
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        tokens = _flatten_column(shard, "tokens")
        sizes = list_sizes(shard["tokens"])
        span_keys = shard["doc_id"].to_numpy(), (
            shard["stretch"].to_numpy() >> 32
        ).astype(np.int32)
        unique_tokens, _, totals = _aggregate_token_totals(
            tokens, *(np.repeat(ids, sizes) for ids in span_keys), np.ones(len(tokens))
        )
        ranges, starts = np.unique(
            ((unique_tokens >> 32) + (1 << 31)) * n_shards >> 32, return_index=True
        )
        list_columns = (
            make_list_array(column, np.append(starts, len(unique_tokens)))
            for column in (unique_tokens, *totals)
        )
        shard_ids = np.full(len(ranges), shard["shard"][0].as_py())
        return pa.table(
            [ranges, shard_ids, starts, *list_columns],
            ["range", "shard", "start", "tokens", *_TOTALS],
        )

    def apply_to_shard(shard: pa.Table, global_totals: pa.Table) -> pa.Table:
        min_doc_ids, max_hashes, counts = (
            _flatten_column(global_totals, name) for name in _TOTALS
        )
        phrase_hashes = (
            mix64(
                min_doc_ids.view(np.uint64) * GOLDEN_GAMMA
                + max_hashes.astype(np.uint64)
            )
            >> 1
            | 1
        ).view(np.int64)
        unique_tokens, inverse = np.unique(
            _flatten_column(shard, "tokens"), return_inverse=True
        )
        lookup = np.zeros((2, len(unique_tokens)), np.int64)
        lookup[:, _flatten_column(global_totals, "numbers")] = (
            np.where(counts > _MAX_RARE, -phrase_hashes, phrase_hashes),
            min_doc_ids,
        )
        phrase_ids = lookup[0][inverse]
        doc_ids = np.repeat(shard["doc_id"].to_numpy(), list_sizes(shard["tokens"]))
        in_earlier_doc = (phrase_ids != 0) & (lookup[1][inverse] < doc_ids)
        return pa.table(
            list(
                func(shard.combine_chunks().to_batches()[0], phrase_ids, in_earlier_doc)
            ),
            schema=arrow_schema,
        )

    totals_ddl = ", ".join(f"{name} {data_type}" for name, data_type in _TOTALS.items())
    sharded_spans = spans.withColumn(
        "shard", F.pmod("stretch", F.lit(n_shards))
    ).repartition("shard")
    # Duplicate rows produce identical spans, which must not count as additional occurrences.
    shards = sharded_spans.dropDuplicates(["shard", "stretch"]).groupBy("shard")
    partial_totals = shards.applyInArrow(
        aggregate_shard,
        f"range bigint, shard bigint, start bigint, tokens array<bigint>, {totals_ddl}",
    )
    shared_totals = partial_totals.groupBy("range").applyInArrow(
        _merge_shared_token_totals, f"shard bigint, numbers array<int>, {totals_ddl}"
    )
    return shards.cogroup(shared_totals.groupBy("shard")).applyInArrow(
        apply_to_shard, schema
    )
