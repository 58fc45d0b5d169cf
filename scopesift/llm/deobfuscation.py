"""Restore obfuscated words, such as "1d10t", "id*ot", "i d i o t" and "idiiiiot", with a noisy-channel model.

Each character has a few candidate decodings: it can be kept, replaced with a letter it resembles, or deleted
(a repeat or a separator). Viterbi decoding finds the lowest-cost path through this lattice, summing the channel
cost of each candidate and the cost of the output under a character language model fitted on the whole corpus.
"""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from scopesift.llm.arrays import (
    Words,
    sizes_to_offsets,
    buffers,
    parent_indices,
    local_indices,
    make_string_array,
)
from scopesift.llm.texts import aggregate_corpus_counts, map_text_column

# Maps each character to the letters it may substitute for.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"},
}
# Maps Cyrillic and Greek homoglyphs to Latin letters and strips combining marks.
_TO_LATIN_TABLE = str.maketrans(
    "асеіјкорѕху" + "αεικνορτυ", "aceijkopsxy" + "aeikvoptu"
) | dict.fromkeys(range(0x300, 0x370))
# Circled, full-width or mathematical letters, or a Latin letter next to a combining mark or Greek/Cyrillic letter.
_STYLED = r"[\x{24B6}-\x{24E9}\x{FF41}-\x{FF5A}\x{1D400}-\x{1D7FF}]|[a-z][\x{300}-\x{4FF}]|[\x{300}-\x{4FF}][a-z]"
# Non-ASCII punctuation and invisible characters, which can also be used as separators.
_UNICODE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}\x{FEFF}]"

# The 4-gram model's alphabet: end of word (0), a to z, any other letter and any digit.
_SILENT = -1
_OTHER_LETTER = 27
_DIGIT = 28
_N_SYMBOLS = 29
_N_CONTEXTS = _N_SYMBOLS**3
_STEPS_PER_NAT = 16
_MAX_SPAN_BYTES = 256
_SPACE = ord(" ")


def _byte_to_symbol(byte: int) -> int:
    if byte >= 0x80:
        return _OTHER_LETTER if byte >= 0xC0 else _SILENT
    return (
        _DIGIT
        if chr(byte).isdigit()
        else string.ascii_lowercase.find(chr(byte).lower()) + 1
    )


_SYMBOLS = np.array([_byte_to_symbol(byte) for byte in range(256)], np.int8)
_LITERAL = np.where(_SYMBOLS == 0, _SPACE, np.arange(256)).astype(np.uint8)
# Candidate outputs for each byte: its literal value, up to five letters, or deletion (0).
_DECODING_CANDIDATES = np.array(
    [
        [_LITERAL[byte], *LOOKALIKES.get(chr(byte), "").ljust(6, "\0").encode()]
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Channel:
    """Channel cost of each type of obfuscation, in nats.

    A doubled letter is often legitimate, though less so the more a word has; three or more in a row never are.
    ``stray`` is the cost of not decoding a symbol as a letter where punctuation is implausible, as in "st!nk".
    """

    lookalike: float = 3.0
    doubled: float = 6.0
    stretched: float = 0.5
    spacer: float = 1.0
    stray: float = 6.0


def _count_characters(counts: np.ndarray, texts: pa.Array) -> None:
    data, _ = buffers(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))
    symbol_bytes = data.tobytes().translate(
        _SYMBOLS.tobytes(), bytes(range(0x80, 0xC0))
    )
    symbols = np.frombuffer(b"\0\0\0" + symbol_bytes, np.uint8).astype(np.int32)
    # The context resets at each word boundary.
    prev3 = symbols[:-3]
    prev2 = symbols[1:-2]
    prev1 = symbols[2:-1]
    current = symbols[3:]
    context = ((prev3 * _N_SYMBOLS + prev2) * (prev2 > 0) * _N_SYMBOLS + prev1) * (
        prev1 > 0
    )
    np.add.at(counts.reshape(-1), context * _N_SYMBOLS + current, 1)


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Return the negative log-probability of each symbol given each context, with Witten-Bell smoothing."""
    counts = counts.reshape((_N_SYMBOLS,) * 4).astype(float)
    counts[0, 0, 0, 0] = 0
    probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for n_marginalized in (3, 2, 1, 0):
        ngram_counts = counts.sum(axis=tuple(range(n_marginalized)))
        n_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (ngram_counts + n_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probabilities).reshape(_N_CONTEXTS, _N_SYMBOLS)


def viterbi(
    data: np.ndarray,
    channel_costs: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    lm_costs: np.ndarray,
) -> np.ndarray:
    """Return the lowest-cost decoding of each byte, or 0 if deleted. Bytes outside the spans are decoded literally.

    ``channel_costs`` holds the cost of each byte's candidates, negative for unavailable ones. All spans are decoded
    in one vectorized pass. A path's state is its last three symbols, and only the best path per state is kept.
    """
    spans, backpointers = np.arange(len(starts)), []
    contexts, path_costs = np.zeros((2, len(starts)), np.int64)
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths[spans] > step)
        paths, candidates = np.nonzero(
            channel_costs.take(starts[spans[active]] + step, axis=0) >= 0
        )
        parents = active[paths]
        spans = spans[parents]
        contexts = contexts[parents]
        pos = starts[spans] + step
        emitted = _DECODING_CANDIDATES[data[pos], candidates]
        symbols = _SYMBOLS[emitted]
        is_scored = (symbols > 0) | (emitted == _SPACE) & (contexts > 0)
        path_costs = (
            path_costs[parents]
            + channel_costs[pos, candidates]
            + lm_costs[contexts, symbols] * is_scored
        )
        contexts = np.where(
            is_scored,
            (contexts * _N_SYMBOLS + symbols) % _N_CONTEXTS * (symbols > 0),
            contexts,
        )
        is_last = lengths[spans] == step + 1
        states = spans * _N_CONTEXTS + contexts * ~is_last
        order = np.argsort(states << 20 | path_costs, kind="stable")
        best = order[np.diff(states[order], prepend=-1) != 0]
        spans = spans[best]
        contexts = contexts[best]
        path_costs = path_costs[best]
        backpointers.append(
            (parents[best], pos[best], emitted[best], np.flatnonzero(is_last[best]))
        )

    decoded = _LITERAL[data]
    paths = np.empty(0, np.int64)
    for parents, pos, emitted, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        decoded[pos[paths]] = emitted[paths]
        paths = parents[paths]
    return decoded


def _normalize_homoglyphs(units: pa.StringArray) -> pa.StringArray:
    """Units in ordinary Latin letters where they only imitate them. Words wholly in another script stay."""
    is_styled = pc.match_substring_regex(units, _STYLED)
    styled = units.filter(is_styled).to_pylist()
    normalized = [
        unicodedata.normalize("NFKC", unit).lower().translate(_TO_LATIN_TABLE)
        for unit in styled
    ]
    return pc.replace_with_mask(units, is_styled, pa.array(normalized, units.type))


def _is_stray(data: np.ndarray) -> np.ndarray:
    """Flag lookalike symbols that aren't used as a bracket, exclamation mark, emphasis or repeated separator."""
    may_be_letter = (_DECODING_CANDIDATES[:, 1] > 0) | (_SYMBOLS > 0)
    padded = np.pad(data, 2, constant_values=_SPACE)
    prev_byte, next_byte = padded[1:-3], padded[3:-1]
    ends_word = ~may_be_letter[next_byte] | (next_byte == data)
    is_punctuation = (
        (data == ord("("))
        | (data == ord("!")) & ends_word
        | (data == ord("*")) & (ends_word | (_SYMBOLS[prev_byte] == 0))
        | (padded[:-4] == data) & may_be_letter[prev_byte]
        | (padded[4:] == data) & may_be_letter[next_byte]
    )
    return may_be_letter[data] & (_SYMBOLS[data] == 0) & ~is_punctuation


def _restore_units(
    units: pa.StringArray, lm_costs: np.ndarray, channel: Channel
) -> pa.StringArray:
    """Decode whitespace-terminated units. Each output word is followed by a single space."""
    data, offsets = buffers(_normalize_homoglyphs(units))
    symbols = _SYMBOLS[data]
    unit_ids = parent_indices(np.diff(offsets))
    has_letter = np.logical_or.reduceat(
        (symbols > 0) & (symbols < _DIGIT), offsets[:-1]
    )
    has_next = np.append(unit_ids[1:] == unit_ids[:-1], False)
    is_lookalike = _DECODING_CANDIDATES[:, 1][data] > 0
    is_repeat = np.append(False, (data[1:] == data[:-1]) & has_next[:-1]) & (
        (symbols > 0) | is_lookalike
    )
    is_sep = (symbols == 0) & has_next

    costs = np.full((len(data), _DECODING_CANDIDATES.shape[1]), -1, np.int16)
    literal_cost = costs[:, 0]
    sub_cost = costs[:, 1:-1]
    del_cost = costs[:, -1]
    literal_cost[:] = _is_stray(data) * channel.stray * _STEPS_PER_NAT
    sub_cost[is_lookalike] = np.where(
        _DECODING_CANDIDATES[data[is_lookalike], 1:-1],
        channel.lookalike * _STEPS_PER_NAT,
        -1,
    )
    del_cost[is_repeat] = (
        channel.doubled
        * _STEPS_PER_NAT
        / np.sqrt(np.bincount(unit_ids[is_repeat])[unit_ids[is_repeat]])
    )
    del_cost[is_sep] = np.maximum(channel.spacer * _STEPS_PER_NAT, literal_cost[is_sep])
    del_cost[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        channel.stretched * _STEPS_PER_NAT
    )

    # Skip units with only one possible decoding, and split very long units into separately decoded spans.
    is_ambiguous = np.logical_or.reduceat(
        is_lookalike | is_repeat | is_sep & (np.roll(symbols, -1) > 0), offsets[:-1]
    )
    n_spans = -(-np.diff(offsets) // _MAX_SPAN_BYTES) * (has_letter & is_ambiguous)
    span_units = parent_indices(n_spans)
    starts = offsets[span_units] + local_indices(n_spans) * _MAX_SPAN_BYTES
    decoded = viterbi(
        data,
        costs,
        starts,
        np.minimum(offsets[span_units + 1] - starts, _MAX_SPAN_BYTES),
        lm_costs,
    )

    keep_indices = np.flatnonzero(decoded)
    is_space = decoded[keep_indices] == _SPACE
    keep_indices = keep_indices[~(is_space & np.append(True, is_space[:-1]))]
    return make_string_array(
        decoded[keep_indices],
        sizes_to_offsets(np.bincount(unit_ids[keep_indices], minlength=len(units))),
    )


def _find_unit_starts(words: Words) -> np.ndarray:
    """Return the index of the first word in each decoding unit.

    Three or more consecutive single-character words form one unit; every other word is its own unit.
    """
    first_byte = words.data[words.starts]
    last_byte = words.data[words.ends - 1]
    n_extra_bytes = words.lengths - 1 - (first_byte >= 0xC0)
    is_single = (n_extra_bytes == 0) | (n_extra_bytes == 1) & (
        (first_byte == last_byte) | (_SYMBOLS[last_byte] == 0)
    )
    continues_run = np.concatenate([[False], is_single[1:] & is_single[:-1], [False]])
    continues_run[words.bounds] = False
    return np.flatnonzero(
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))[:-1]
    )


@dataclass(frozen=True)
class Restorer:
    costs: Broadcast
    channel: Channel

    def restore(self, texts: pa.Array) -> pa.StringArray:
        """Decode texts to lowercase, single-spaced words without punctuation. Each distinct unit is decoded once."""
        words = Words.of(
            pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_SEPARATORS, ".")
        )
        if not len(words.starts):
            return pa.array([""] * len(texts))
        unit_starts = _find_unit_starts(words)
        units = make_string_array(
            words.data, np.append(words.starts[unit_starts], len(words.data))
        ).dictionary_encode()
        data, offsets = buffers(
            _restore_units(units.dictionary, self.costs.value, self.channel).take(
                units.indices
            )
        )
        return pc.ascii_rtrim(
            make_string_array(
                data, offsets[np.searchsorted(unit_starts, words.bounds)]
            ),
            " ",
        )

    def restored(self, text: Column | str = "text") -> Column:
        """Return the deobfuscated text as a column. Null becomes an empty string, and numbers are left unchanged."""
        return map_text_column(text, self.restore, "string")


def fit_restorer(docs: DataFrame, channel: Channel = Channel()) -> Restorer:
    """Fit the character language model on the full text of every document. The alphabet fixes its size at 1.4 MB."""
    lm_costs = character_costs(
        aggregate_corpus_counts(docs, _count_characters, (_N_CONTEXTS, _N_SYMBOLS))
    )
    quantized_costs = np.rint(lm_costs * _STEPS_PER_NAT).astype(np.int16)
    return Restorer(docs.sparkSession.sparkContext.broadcast(quantized_costs), channel)
