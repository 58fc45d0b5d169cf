"""BPE encoding with chunk-level deduplication across documents, and decoding.

Content-defined chunking with a rolling hash splits a passage the same way wherever it appears. Chunks are counted
by digest across the corpus. Each shared chunk is encoded once, and its token ids are joined back to the documents
that contain it; only those documents are shuffled. Chunk boundaries can fall inside words, so the text around each
boundary is then re-encoded in an expanding window until the result agrees with the ids on both sides.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.llm.arrays import (
    sizes_to_offsets,
    buffers,
    list_sizes,
    make_list_array,
    parent_indices,
    make_string_array,
)
from scopesift.llm.texts import BatchIterator, select_id_and_text, map_slices, text_id
from scopesift.llm.vocabulary import Encoder, Vocabulary, find_word_boundaries
from scopesift.operators.relational import join_skewed
from scopesift.operators.screening import attach, bloom_semi_join
from scopesift.scratch import materialize

CHUNK_BYTES = 512
_HASHED_BYTES = 16
_BASE = 0x9E3779B1


class Chunks:
    """Content-defined chunks of a batch of texts. Chunks average ``chunk_bytes`` and never split a character."""

    def __init__(self, texts: pa.Array, chunk_bytes: int):
        self.data, self.text_bounds = buffers(texts)
        # Compute a polynomial rolling hash of the bytes before each position by doubling the window width.
        hashes, width = self.data * np.uint32(_BASE), 1
        while width < _HASHED_BYTES:
            hashes = (
                hashes[:-width] * np.uint32(pow(_BASE, width, 1 << 32)) + hashes[width:]
            )
            width = 2 * width
        splits = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + _HASHED_BYTES
        splits = np.union1d(splits[self.data[splits] & 0xC0 != 0x80], self.text_bounds)
        self.bounds = np.union1d(
            splits[np.diff(splits, prepend=0) >= 2 * _HASHED_BYTES], self.text_bounds
        )
        self.rows = parent_indices(
            np.diff(np.searchsorted(self.bounds, self.text_bounds))
        )

    def texts(self) -> pa.StringArray:
        return make_string_array(self.data, self.bounds)

    def digests(self) -> list[bytes]:
        data = memoryview(self.data)
        return [
            xxhash.xxh3_128_digest(data[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]


def _replace_alternating(kept: pa.Array, replacements: pa.Array) -> pa.Array:
    """Return ``kept`` with its odd-indexed elements replaced by ``replacements``."""
    indices = np.arange(len(kept))
    indices[1::2] = len(kept) + np.arange(len(replacements))
    return pa.concat_arrays([kept, replacements]).take(indices)


def repair_chunk_boundaries(
    chunks: Chunks, chunk_ids: pa.ListArray, encoder: Encoder
) -> pa.ListArray:
    """Reconstruct the exact token ids of each text from its independently encoded chunks.

    A window around each chunk boundary is re-encoded. It is aligned to word boundaries, so its ids are correct, and
    it is expanded until its first and last tokens match those of the per-chunk encoding.
    """
    ids = chunk_ids.flatten().to_numpy()
    token_starts = sizes_to_offsets(encoder.token_lengths[ids])
    inner_bounds = np.setdiff1d(chunks.bounds, chunks.text_bounds, assume_unique=True)
    if not len(inner_bounds):
        return make_list_array(ids, np.searchsorted(token_starts, chunks.text_bounds))

    word_bounds = find_word_boundaries(chunks.data, chunks.text_bounds)
    left_idx = np.searchsorted(word_bounds, inner_bounds)
    right_idx = np.searchsorted(word_bounds, inner_bounds, "right") - 1
    text_idx = np.searchsorted(chunks.text_bounds, inner_bounds)
    min_idx, max_idx = (
        np.searchsorted(word_bounds, chunks.text_bounds[idx])
        for idx in (text_idx - 1, text_idx)
    )
    radius = np.ones(len(inner_bounds), np.int64)
    while True:
        starts = np.minimum.accumulate(
            word_bounds[np.maximum(left_idx - radius, min_idx)][::-1]
        )[::-1]
        ends = np.maximum.accumulate(
            word_bounds[np.minimum(right_idx + radius, max_idx)]
        )
        is_new_window = np.append(True, starts[1:] >= ends[:-1])
        starts = starts[is_new_window]
        ends = ends[np.append(is_new_window[1:], True)]
        splits = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(chunks.data)]]
        )
        reencoded = encoder.encode(make_string_array(chunks.data, splits)[1::2])
        new_ids = reencoded.values.to_numpy()
        new_offsets = reencoded.offsets.to_numpy()
        old_offsets = np.searchsorted(token_starts, splits)
        left_ok = (new_ids[new_offsets[:-1]] == ids[old_offsets[1:-1:2]]) | np.isin(
            starts, chunks.text_bounds
        )
        right_ok = (
            new_ids[new_offsets[1:] - 1] == ids[old_offsets[2::2] - 1]
        ) | np.isin(ends, chunks.text_bounds)
        if np.all(left_ok & right_ok):
            break
        radius[~(left_ok & right_ok)[np.cumsum(is_new_window) - 1]] *= 2

    repaired = _replace_alternating(
        make_list_array(ids, old_offsets), reencoded
    ).flatten()
    cumulative_deltas = sizes_to_offsets(
        np.diff(new_offsets) - np.diff(old_offsets)[1::2]
    )
    shifts = cumulative_deltas[np.searchsorted(ends, chunks.text_bounds, "right")]
    return make_list_array(
        repaired, np.searchsorted(token_starts, chunks.text_bounds) + shifts
    )


def chunk_occurrences(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return (text_id, chunk) rows with the digest of each distinct chunk in each document."""

    def hash_chunks(batches: BatchIterator) -> Iterator[Sequence]:
        for batch in batches:
            chunks = Chunks(batch["text"], chunk_bytes)
            if unique_pairs := dict.fromkeys(
                zip(batch["text_id"].to_numpy()[chunks.rows].tolist(), chunks.digests())
            ):
                yield map(list, zip(*unique_pairs))

    texts = (
        select_id_and_text(docs)
        .filter("doc_id is not null")
        .select(text_id().alias("text_id"), "text")
    )
    return map_slices(texts, hash_chunks, "text_id bigint, chunk binary")


def _encode_shared_chunks(
    texts: DataFrame, shared: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return (chunk, packed ids) for each chunk in ``shared``, read from the text identified by its text_id."""
    id_type = np.min_scalar_type(vocabulary.size - 1)

    def encode_chunks(batches: BatchIterator) -> Iterator[Sequence]:
        encoder = vocabulary.encoder()
        for batch in batches:
            chunks, requested = Chunks(batch["text"], chunk_bytes), set(
                batch["wanted"].flatten().to_pylist()
            )
            digest_to_idx = {
                digest: idx
                for idx, digest in enumerate(chunks.digests())
                if digest in requested
            }
            ids = encoder.encode(
                chunks.texts().take(np.fromiter(digest_to_idx.values(), int))
            )
            yield list(digest_to_idx), _pack_ids(ids, id_type)

    requests = shared.groupBy("text_id").agg(F.collect_list("chunk").alias("wanted"))
    source_texts = (
        bloom_semi_join(texts, shared, "text_id")
        .join(requests.hint("merge"), "text_id")
        .dropDuplicates(["text_id"])
    )
    return map_slices(source_texts, encode_chunks, "chunk binary, ids binary")


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize each row into (doc_id, ids, n_chunks, n_shared_chunks). ``chunk_bytes`` doesn't affect the ids.

    Null or empty text produces no ids. Rows with a duplicate or null doc_id are also encoded correctly, since
    chunks are identified by content and encoded locally when no precomputed ids are available.
    """
    texts = select_id_and_text(docs).withColumn("text_id", text_id())
    id_type = np.min_scalar_type(vocabulary.size - 1)
    occurrences = materialize(chunk_occurrences(docs, chunk_bytes), "chunks")
    shared = occurrences.groupBy("chunk").agg(
        F.min("text_id").alias("text_id"), F.count("*").alias("n")
    )
    shared = materialize(shared.filter("n > 1"), "shared-chunks")
    shared_occurrences = bloom_semi_join(occurrences, shared, "chunk")
    encoded = _encode_shared_chunks(texts, shared, vocabulary, chunk_bytes)
    precomputed = join_skewed(
        shared_occurrences, encoded, ["chunk"], ["text_id"], shared
    )
    precomputed = precomputed.groupBy("text_id").agg(
        F.collect_set(F.struct("chunk", "ids")).alias("ready")
    )

    def assemble_ids(batches: BatchIterator) -> Iterator[Sequence]:
        encoder = vocabulary.encoder()
        for batch in batches:
            chunks = Chunks(batch["text"], chunk_bytes)
            digests, packed = batch["ready"].flatten().flatten()
            digest_to_idx = {
                digest: idx for idx, digest in enumerate(digests.to_pylist())
            }
            indices = np.array(
                [digest_to_idx.get(digest, -1) for digest in chunks.digests()], np.int64
            )
            is_miss = indices < 0
            indices[is_miss] = len(packed) + np.arange(is_miss.sum())
            lookup = pa.concat_arrays(
                [
                    _unpack_ids(packed, id_type),
                    encoder.encode(chunks.texts().filter(is_miss)),
                ]
            )
            counts = (
                np.bincount(rows, minlength=len(batch))
                for rows in (chunks.rows, chunks.rows[~is_miss])
            )
            yield batch["doc_id"], repair_chunk_boundaries(
                chunks, lookup.take(indices), encoder
            ), *counts

    schema = "doc_id bigint, ids array<int>, n_chunks bigint, n_shared_chunks bigint"
    return map_slices(
        attach(texts, precomputed, "text_id", keys=shared_occurrences),
        assemble_ids,
        schema,
    )


def _pack_ids(ids: pa.ListArray, id_type: np.dtype) -> pa.BinaryArray:
    data = ids.flatten().to_numpy().astype(id_type).view(np.uint8)
    return make_string_array(
        data, sizes_to_offsets(list_sizes(ids)) * id_type.itemsize, pa.binary()
    )


def _unpack_ids(packed: pa.BinaryArray, id_type: np.dtype) -> pa.ListArray:
    data, offsets = buffers(packed)
    return make_list_array(
        data.view(id_type).astype(np.int32), offsets // id_type.itemsize
    )


def ids_to_bytes(ids: Column | str) -> Column:
    """Serialize an array of token ids as little-endian unsigned 32-bit integers, the token file format."""

    @F.arrow_udf("binary")
    def pack_ids(values: pa.Array) -> pa.Array:
        return _pack_ids(values, np.dtype("<u4"))

    return pack_ids(ids)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens. Invalid UTF-8 becomes replacement characters.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """

    @F.arrow_udf("binary")
    def decode_ids(values: pa.Array) -> pa.Array:
        return vocabulary.to_bytes(values)

    return F.make_valid_utf8(decode_ids(ids).cast("string"))
