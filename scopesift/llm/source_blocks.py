"""Vectorized equivalent of ``find_matching_passages`` that matches one query span against many sources at once.

Matching operates on *pieces*: runs of consecutive source tokens that appear in the same order in the query. Near
duplicates have far fewer pieces than tokens. A token repeated on either side forms its own piece.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from scopesift.llm.arrays import sizes_to_offsets, parent_indices
from scopesift.llm.compact_windows import PassageRules, find_matching_passages

_POSITION_MASK = (1 << 32) - 1
_PIECE_BATCH_SIZE = 1 << 18


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.arange(len(sizes)).repeat(sizes)
    return range_ids, (ends - sizes.cumsum())[range_ids] + np.arange(len(range_ids))


class _RepeatIndex:
    """Index of repeated tokens.

    ``previous`` holds the position of each token's previous occurrence in the same text, or -1. ``places`` lists the
    positions that have a previous occurrence.
    """

    def __init__(self, tokens: np.ndarray, text_starts: np.ndarray | int = 0):
        order = np.argsort(tokens, kind="stable")
        repeat_idx = np.flatnonzero(np.diff(tokens[order]) == 0)
        previous = np.full(len(tokens), -1)
        previous[order[repeat_idx + 1]] = order[repeat_idx]
        self.previous = np.where(previous >= text_starts, previous, -1)
        self.places = np.flatnonzero(self.previous >= 0)

    def n_distinct(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(self.places):
            return ends - starts
        range_ids, idx = _expand_ranges(
            self.places.searchsorted(starts), self.places.searchsorted(ends)
        )
        return (
            ends
            - starts
            - np.bincount(
                range_ids,
                self.previous[self.places[idx]] >= starts[range_ids],
                len(starts),
            )
        )


class _MatchedPieces(NamedTuple):
    """Piece ``i`` spans ``starts[i]:ends[i]`` in the block and first occurs in the query at ``places[i]``.

    ``firsts`` holds the position of each query token's first occurrence. ``occurrences`` holds a sorted key for every
    query position, with that first occurrence in the upper 32 bits and the position itself in the lower 32.
    """

    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    occurrences: np.ndarray


def _find_widest_gap(gaps: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the index of the widest gap in each ``gaps[low:high]``, choosing the middle one on ties."""
    range_ids, idx = _expand_ranges(low, high)
    is_widest = (
        gaps[idx]
        == np.maximum.reduceat(gaps[idx], sizes_to_offsets(high - low)[:-1])[range_ids]
    )
    tie_counts = np.bincount(range_ids[is_widest], minlength=len(low))
    return idx[is_widest][sizes_to_offsets(tie_counts)[:-1] + tie_counts // 2]


class SourceBlock:
    """The concatenated tokens of several sources. Every source must be non-empty."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, rules: PassageRules):
        self.tokens = tokens
        self.bounds = sizes_to_offsets(sizes)
        self.sources = parent_indices(sizes)
        self.rules = rules
        self.distinct, self.codes = np.unique(tokens, return_inverse=True)
        self.repeats = _RepeatIndex(self.codes, self.bounds[self.sources])
        self.is_repeated = (
            np.bincount(self.codes[self.repeats.places], minlength=len(self.distinct))
            > 0
        )

    def _pieces(self, tokens: np.ndarray, n_sources: int) -> _MatchedPieces:
        unique_tokens, query_codes, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        first_pos = np.full(len(unique_tokens), len(tokens))
        np.minimum.at(first_pos, query_codes, np.arange(len(tokens)))
        block_codes = np.minimum(
            self.distinct.searchsorted(unique_tokens), len(self.distinct) - 1
        )
        in_block = self.distinct[block_codes] == unique_tokens
        needs_split = ((counts > 1) | self.is_repeated[block_codes])[query_codes]
        # Tokens get consecutive sequence numbers only if they can belong to the same piece.
        needs_split[1:] = needs_split[1:] | needs_split[:-1]
        query_seq = (1 + needs_split).cumsum()
        seq_by_code = np.full(len(self.distinct), -1, np.int32)
        seq_by_code[block_codes[in_block]] = query_seq[first_pos[in_block]]
        block_seq = seq_by_code.take(self.codes[: self.bounds[n_sources]])
        is_boundary = np.ones(len(block_seq) + 1, bool)
        is_hit = block_seq > 0
        is_boundary[1:-1] = np.diff(block_seq) != 1
        is_boundary[self.bounds[:n_sources]] = True
        starts = np.flatnonzero(is_hit & is_boundary[:-1])
        ends = np.flatnonzero(is_hit & is_boundary[1:]) + 1
        query_pos = parent_indices(np.diff(query_seq, prepend=-1))[block_seq[starts]]
        return _MatchedPieces(
            starts,
            ends,
            query_pos,
            first_pos[query_codes],
            np.sort(first_pos[query_codes] << 32 | np.arange(len(tokens))),
        )

    def _matched(self, pieces: _MatchedPieces) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of contiguous matched runs in the query, with the source in the upper 32 bits."""
        unique_idx = np.flatnonzero(self.repeats.previous[pieces.starts] < 0)
        offsets = sizes_to_offsets(np.bincount(pieces.occurrences >> 32))
        range_ids, idx = _expand_ranges(
            offsets[pieces.places[unique_idx]], offsets[pieces.places[unique_idx] + 1]
        )
        starts = (
            self.sources[pieces.starts[unique_idx]][range_ids] << 32
            | pieces.occurrences[idx] & _POSITION_MASK
        )
        starts, ends = np.sort(starts), np.sort(
            starts + (pieces.ends - pieces.starts)[unique_idx][range_ids]
        )
        is_run_start = starts != np.roll(ends, 1)
        return starts[is_run_start], ends[np.roll(is_run_start, -1)]

    def _similarities(
        self, pieces: _MatchedPieces, query_repeats: _RepeatIndex, chains: np.ndarray
    ) -> np.ndarray:
        """Return each chain's Jaccard similarity with the largest cluster of matching pieces in its source.

        The rows of ``chains`` are the query start and end, then the start and end of the source's piece range.
        """
        start, end, *piece_range = chains
        chain_ids, piece_ids = _expand_ranges(*piece_range)
        keys = pieces.places[piece_ids] << 32
        occurrences = np.append(pieces.occurrences, np.iinfo(np.int64).max)
        in_chain = (
            occurrences[np.searchsorted(occurrences, keys | start[chain_ids])]
            < keys | end[chain_ids]
        )
        chain_ids = chain_ids[in_chain]
        starts = pieces.starts[piece_ids[in_chain]]
        ends = pieces.ends[piece_ids[in_chain]]

        is_cluster_start = np.append(
            True,
            (chain_ids[1:] != chain_ids[:-1])
            | (starts[1:] - ends[:-1] > self.rules.max_gap),
        )
        cluster_offsets = np.flatnonzero(is_cluster_start)
        cluster_ids = np.cumsum(is_cluster_start) - 1
        size_order = np.argsort(
            (chain_ids[cluster_offsets] << 32)
            - np.add.reduceat(ends - starts, cluster_offsets),
            kind="stable",
        )
        largest = size_order[
            np.searchsorted(chain_ids[cluster_offsets], np.arange(len(start)))
        ]
        is_first_occurrence = (
            self.repeats.previous[starts] < starts[cluster_offsets][cluster_ids]
        )
        n_intersection = np.add.reduceat(
            (ends - starts) * is_first_occurrence, cluster_offsets
        )[largest]
        source_start = starts[cluster_offsets[largest]]
        source_end = np.maximum.reduceat(ends, cluster_offsets)[largest]
        n_union = (
            query_repeats.n_distinct(start, end)
            + self.repeats.n_distinct(source_start, source_end)
            - n_intersection
        )
        return np.where(
            source_end - source_start >= self.rules.run, n_intersection / n_union, 0.0
        )

    def _exact_runs(
        self, tokens: np.ndarray, source: int, start: int, end: int
    ) -> Iterator[tuple]:
        source_tokens = self.tokens[self.bounds[source] : self.bounds[source + 1]]
        for first, last, similarity in find_matching_passages(
            tokens[start:end], source_tokens, np.arange(len(source_tokens)), self.rules
        ):
            yield start + first, start + last, source, similarity

    def passages(
        self, tokens: np.ndarray, is_pending: np.ndarray, n_sources: int
    ) -> Iterator[tuple]:
        """Yield (first, last, source, similarity) for passages that match one of the first ``n_sources`` sources.

        Only passages containing a token flagged in ``is_pending`` are included.
        """
        pieces = self._pieces(tokens, n_sources)
        rules = self.rules
        if not len(pieces.starts):
            return
        query_repeats = _RepeatIndex(pieces.firsts)
        n_pending = sizes_to_offsets(is_pending)
        piece_offsets = pieces.starts.searchsorted(self.bounds)
        starts, ends = self._matched(pieces)
        gaps = starts[1:] - ends[:-1]
        batch_size = _PIECE_BATCH_SIZE // np.diff(piece_offsets).max() + 1
        breaks = np.flatnonzero(gaps > rules.max_gap)
        low = np.append(0, breaks + 1)
        high = np.append(breaks, len(gaps))
        while True:
            source, start, end = (
                starts[low] >> 32,
                starts[low] & _POSITION_MASK,
                ends[high] & _POSITION_MASK,
            )
            if not (
                is_candidate := (end - start >= rules.run)
                & (n_pending[end] > n_pending[start])
            ).any():
                return
            chains = np.array(
                [
                    start,
                    end,
                    piece_offsets[source],
                    piece_offsets[source + 1],
                    source,
                    low,
                    high,
                ]
            )[:, is_candidate]
            start, end, _, _, source, low, high = chains
            batches = (
                chains[:4, i : i + batch_size] for i in range(0, len(start), batch_size)
            )
            similarity = np.concatenate(
                [self._similarities(pieces, query_repeats, batch) for batch in batches]
            )
            is_match = similarity >= rules.similarity
            yield from zip(
                *(
                    column[is_match].tolist()
                    for column in (start, end - 1, source, similarity)
                )
            )
            for chain in (
                chains[[4, 0, 1]]
                .T[~is_match & (low == high) & (similarity > 0)]
                .tolist()
            ):
                yield from (
                    run
                    for run in self._exact_runs(tokens, *chain)
                    if is_pending[run[0] : run[1] + 1].any()
                )
            if not (needs_split := ~is_match & (low < high)).any():
                return
            split_idx = _find_widest_gap(gaps, low[needs_split], high[needs_split])
            low = np.concatenate([low[needs_split], split_idx + 1])
            high = np.concatenate([split_idx, high[needs_split]])
