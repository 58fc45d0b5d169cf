"""Pack documents into training sequences using Sum-of-Squares online bin packing (Csirik et al., 2006).

A histogram counts the open windows at each fill level. Each document is assigned to the level that minimizes the
sum of squared counts, which keeps a range of gap sizes available for later documents.

Documents are hash-partitioned into shards and packed in id order within each shard, so the result is deterministic
regardless of cluster configuration, input partitioning or task retries.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.llm.texts import BatchIterator, select_id_and_text, map_slices
from scopesift.llm.vocabulary import Vocabulary

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_INFINITY = 1 << 30


@dataclass(frozen=True)
class PackingRules:
    """Sequence packing settings. ``separator`` is the end-of-document token id.

    Open windows are flushed at the end of a shard or when their count reaches ``max_open_windows``. Those that
    would need more than ``max_padding`` padding tokens are filled with pieces split from the emptiest windows.
    """

    length: int = 2048
    separator: int = 1
    max_padding: int = 8
    max_open_windows: int = 8192
    shard_bytes: int = 24 << 20


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:size]), self._replace(
            start=self.start + size, ids=self.ids[size:]
        )


class Packer:
    """Online bin packer for documents. Completed windows, each a list of pieces, accumulate in ``closed``."""

    def __init__(self, rules: PackingRules):
        self.rules = rules
        self.counts = np.zeros(rules.length + 1, np.int32)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(rules.length)]
        self.n_open = 0
        self.closed: list[list[Piece]] = []

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares.

        Ties go to the highest level. Level 0 opens a new window. Empty and full windows are excluded from the sum.
        """
        source_counts = self.counts[: self.rules.length - size + 1]
        delta = 2 * (self.counts[size:] - source_counts + 1)
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = _INFINITY
        return len(delta) - 1 - int(delta[::-1].argmin())

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Pack a document, first splitting it into full windows and a remainder if it exceeds the window length."""
        piece = Piece(doc_id, 0, len(token_ids), token_ids)
        while len(piece.ids) > self.rules.length:
            full_piece, piece = piece.cut(self.rules.length)
            self.closed.append([full_piece])
        window = []
        if level := self.best_level(len(piece.ids)):
            window = self.windows[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        # Copy the slice so that an open window doesn't keep the whole batch's token array in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.rules.length:
            self.closed.append(window)
            return
        self.windows[level].append(window)
        self.counts[level] += 1
        self.n_open += 1
        if self.n_open >= self.rules.max_open_windows:
            self.close_all()

    def close_all(self) -> None:
        """Flush open windows, fullest first, filling all but the last to within ``max_padding`` tokens of capacity."""
        pending = deque(window for level in self.windows for window in level)
        while pending:
            window = pending.pop()
            gap = self.rules.length - sum(len(piece.ids) for piece in window)
            while gap > self.rules.max_padding and pending:
                piece, remainder = pending[0].pop().cut(gap)
                window.append(piece)
                gap -= len(piece.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            self.closed.append(window)
        self.windows, self.counts[:], self.n_open = [[] for _ in self.windows], 0, 0


def _iter_packed_windows(
    batches: BatchIterator, vocabulary: Vocabulary, rules: PackingRules
) -> Iterator[list[list[Piece]]]:
    encoder = vocabulary.encoder()
    packer = Packer(rules)
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], rules.separator)
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets + np.arange(len(offsets)))
        ):
            packer.add(doc_id, token_ids[start:end])
        yield packer.closed
        packer.closed = []
    packer.close_all()
    yield packer.closed


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize and pack documents, returning (doc_id, start, length, doc_tokens, sequence_id, offset, ids) per piece.

    Token ids are stored as contiguous little-endian uint32 values, matching the token file format.
    Every input token belongs to exactly one piece, and the pieces of a sequence are contiguous.
    Sequence ids are unique but not consecutive. Null or empty text produces only the separator token. Duplicate
    rows and rows with a null doc_id are packed like any other row.
    """

    def pack_partition(batches: BatchIterator) -> Iterator[Sequence]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for windows in filter(None, _iter_packed_windows(batches, vocabulary, rules)):
            piece_metadata = [
                (
                    piece.doc_id,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
                for sequence_id, window in enumerate(windows, next_sequence_id)
                for piece, offset in zip(
                    window, accumulate((len(piece.ids) for piece in window), initial=0)
                )
            ]
            token_bytes = [
                piece.ids.astype("<u4").tobytes()
                for window in windows
                for piece in window
            ]
            next_sequence_id += len(windows)
            yield *map(list, zip(*piece_metadata)), token_bytes

    # Add a fixed per-row overhead so that rows with empty text still count towards the shard size.
    n_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / rules.shard_bytes)
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).cast("int")
    sharded_docs = (
        select_id_and_text(docs)
        .repartitionById(n_shards, shard_id)
        .sortWithinPartitions("doc_id", "text")
    )
    return map_slices(sharded_docs, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Concatenate pieces into (sequence_id, n_tokens, ids), padded to full length unless n_tokens is a power of two."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    ids = F.aggregate(sorted_parts, F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").cast("int").alias("n_tokens"), ids.alias("ids")
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        rules.length
    )
    return sequences.withColumn(
        "ids", F.rpad("ids", 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    )
