"""Compact windows (Peng, Wang and Deng, 2023), interval joins, and verification of candidate matches.

Tokens are word shingles, and a *run* is a token sequence of the minimum passage length. Each node of the Cartesian
tree over a text's token hashes represents all subsequences that have it as their minimum. Such a node is a
compact window: a set of runs that start within one interval and share a MinHash signature.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scopesift.errors import InputError
from scopesift.llm.arrays import Words, sizes_to_offsets, hash_windows, mix64

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))
_ROUNDING_TOLERANCE = 0.01


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for near-duplicate passage matching.

    Two passages of at least ``min_words`` match if the Jaccard similarity of their shingles reaches ``similarity``.
    They become candidates if a run from each has the same signature under ``min_agreeing`` of ``n_hashes`` hash
    functions. The defaults give 97% recall for single runs at a similarity of 0.8, and higher recall for longer or
    more similar passages. A passage never spans more than ``max_gap`` consecutive unmatched shingles.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 4
    min_agreeing: int = 2
    max_gap: int = 15

    def __post_init__(self):
        if not (
            1 < self.shingle_words <= self.min_words
            and 0 < self.min_agreeing <= self.n_hashes
        ):
            raise InputError(
                "A passage must hold a shingle of several words, and some of the hashes must agree"
            )

    @property
    def run(self) -> int:
        return self.min_words - self.shingle_words + 1


@dataclass(frozen=True)
class Tokens:
    """Shingle hashes for a batch of ASCII-lowercased texts. Text ``t`` spans ``hashes[starts[t]:ends[t]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rules: PassageRules) -> "Tokens":
        words = Words.of(pc.ascii_lower(texts))
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - rules.shingle_words + 1
        return cls(
            hash_windows(words.hashes(), rules.shingle_words),
            starts,
            np.maximum(starts, ends),
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.starts[row] : self.ends[row]]


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()


def compact_windows(tokens: Tokens, rules: PassageRules) -> tuple[np.ndarray, ...]:
    """Return the compact windows as (row, signature, center, first, last) arrays.

    Runs starting in [first, last] have their minimum hash at center. The Cartesian trees of all texts are built
    together, level by level, stopping at subtrees shorter than a run. Ties are broken by hashed position, so the
    tree stays balanced even for a text of one repeated word.
    """
    n_tokens = len(tokens.hashes)
    sizes = np.diff(np.minimum(tokens.starts, n_tokens), append=n_tokens)
    tiebreakers = (np.arange(n_tokens) - np.repeat(tokens.starts, sizes)).astype(
        np.uint32
    ) * _HASH_MULTIPLIER
    windows = [(np.empty(0, np.int64),) * 5]
    for seed in mix64(np.arange(1, rules.n_hashes + 1, dtype=np.uint64)):
        signatures = mix64(tokens.hashes ^ seed)
        keys = np.append(signatures << 32 | tiebreakers, np.uint64(0))
        rows = np.arange(len(sizes))
        low = tokens.starts
        high = tokens.ends
        while (fits_run := high - low >= rules.run).any():
            rows = rows[fits_run]
            low = low[fits_run]
            high = high[fits_run]
            min_keys = np.minimum.reduceat(
                keys[: high[-1] + 1], _interleave(low, high)
            )[::2]
            offset = tokens.starts[rows]
            center = offset + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
            first = np.maximum(low, center - rules.run + 1)
            last = np.minimum(center, high - rules.run)
            windows.append(
                (
                    rows,
                    signatures[center].view(np.int64),
                    center - offset,
                    first - offset,
                    last - offset,
                )
            )
            rows = np.repeat(rows, 2)
            low = _interleave(low, center + 1)
            high = _interleave(center, high)
    return tuple(map(np.concatenate, zip(*windows)))


def find_interval_overlaps(
    groups: np.ndarray, first: np.ndarray, last: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the maximal ranges covered by at least ``min_depth`` intervals of the same group.

    Returns sorted starts and exclusive ends, with the group in the upper 32 bits and the position in the lower 32.
    """
    events = np.sort(
        np.concatenate(
            [(groups << 32 | first) << 1, (groups << 32 | last + 1) << 1 | 1]
        )
    )
    is_covered = np.cumsum(1 - 2 * (events & 1)) >= min_depth
    starts, ends = (events[np.diff(is_covered, prepend=False)] >> 1).reshape(-1, 2).T
    return starts[starts < ends], ends[starts < ends]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _split_on_gaps(
    indices: np.ndarray, positions: np.ndarray, max_gap: int
) -> list[np.ndarray]:
    splits = (positions[1:] - positions[:-1] > max_gap + 1).nonzero()[0] + 1
    return [
        indices[start:end]
        for start, end in pairwise([0, *splits.tolist(), len(indices)])
        if start < end
    ]


def _jaccard_similarity(
    passage: np.ndarray, source: np.ndarray, positions: np.ndarray, rules: PassageRules
) -> float:
    """Return the Jaccard similarity to the source span with the most matches, or 0 if it is shorter than a run."""
    passage_tokens = _sorted_unique(passage)
    matched = np.flatnonzero(_isin_sorted(source, passage_tokens))
    longest_chain = max(
        _split_on_gaps(matched, positions[matched], rules.max_gap), key=len
    )
    if longest_chain[-1] - longest_chain[0] + 1 < rules.run:
        return 0.0
    source_tokens = _sorted_unique(source[longest_chain[0] : longest_chain[-1] + 1])
    n_common = int(_isin_sorted(source_tokens, passage_tokens).sum())
    return n_common / (len(passage_tokens) + len(source_tokens) - n_common)


def candidate_match_mask(
    is_hit: np.ndarray,
    is_first_seen: np.ndarray,
    is_pending: np.ndarray,
    positions: np.ndarray,
    rules: PassageRules,
) -> np.ndarray:
    """Return a mask of the hits that could belong to a matching passage with at least one pending token.

    Assumes that only the hits can occur in a source. A matching passage is a chain of hits, at least one run long,
    in which the fraction of distinct tokens that are hits reaches ``similarity``. ``is_first_seen`` marks the
    first occurrence of each token, so that a miss is never counted twice.
    """
    hits = np.flatnonzero(is_hit)
    mask = np.zeros(len(is_hit), bool)
    n_pending = sizes_to_offsets(is_pending)
    margin = sizes_to_offsets(is_hit) - rules.similarity * sizes_to_offsets(
        is_hit | is_first_seen
    )
    # Shift each chain's margins below those of all earlier chains, so that no passage ends in a later chain.
    shift = np.cumsum(np.diff(positions[hits], prepend=0) > rules.max_gap + 1) * (
        len(is_hit) + 1
    )
    suffix_max = np.maximum.accumulate((margin[hits + 1] - shift)[::-1])
    last = hits[::-1].take(
        np.searchsorted(suffix_max, margin[hits] - shift - _ROUNDING_TOLERANCE),
        mode="clip",
    )
    is_start = (last - hits + 1 >= rules.run) & (n_pending[last + 1] > n_pending[hits])
    mask[hits] = np.maximum.accumulate(np.where(is_start, last, -1)) >= hits
    return mask


def find_matching_passages(
    tokens: np.ndarray, source: np.ndarray, positions: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, int, float]]:
    """Yield (first token, last token, similarity) for each passage matching the source tokens at ``positions``.

    Matched tokens are chained, and a chain below the similarity threshold is split at its widest gap. Every run
    with an exact match in the source is covered by some passage.
    """
    hits = np.flatnonzero(_isin_sorted(tokens, np.sort(source)))
    chains = _split_on_gaps(hits, hits, rules.max_gap)
    while chains:
        chain = chains.pop()
        first, last = int(chain[0]), int(chain[-1])
        if len(passage := tokens[first : last + 1]) < rules.run:
            continue
        if (
            similarity := _jaccard_similarity(passage, source, positions, rules)
        ) >= rules.similarity:
            yield first, last, similarity
        elif len(chain) < len(passage):
            gaps = chain[1:] - chain[:-1]
            widest_gaps = (gaps == gaps.max()).nonzero()[0]
            split = widest_gaps[len(widest_gaps) // 2] + 1
            chains += chain[:split], chain[split:]
        elif similarity > 0:
            exact = first + np.flatnonzero(
                np.isin(
                    hash_windows(passage, rules.run), hash_windows(source, rules.run)
                )
            )
            yield from (
                (int(span[0]), int(span[-1]) + rules.run - 1, 1.0)
                for span in _split_on_gaps(exact, exact, 0)
            )
