"""A byte-level BPE vocabulary that encodes and decodes whole Arrow arrays.

A byte-level BPE tokenizer never merges a visible character with the whitespace after it, or a letter with a following
period or comma. Texts are split into words at these boundaries, so a task encodes each distinct word only once.
"""

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scopesift.errors import InputError
from scopesift.llm.arrays import (
    sizes_to_offsets,
    buffers,
    is_space,
    list_sizes,
    make_list_array,
    make_string_array,
)
from scopesift.operators.relational import MAX_BROADCAST_BYTES

_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 140
# A space or newline, then visible Latin, Greek or Cyrillic characters, whose classes match in all Unicode versions.
_PLAIN_WORD_PATTERN = r"^[ \n][!-~\x{A1}-\x{52F}]+$"
_PLAIN_WORD_BYTES = 128


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte positions that no token spans, including the text offsets."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    ends_word = ((prev_bytes | 32) - np.uint8(ord("a")) < 26) & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (prev_bytes > 32) & is_space(next_bytes) | ends_word
    # Characters with these UTF-8 lead bytes may themselves be whitespace.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes of each token id. The tokenizer file maps non-printable bytes to characters from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    added = tokenizer.get_added_tokens_decoder()
    return [
        (
            added[i].content.encode()
            if i in added
            else tokenizer.id_to_token(i).translate(byte_decoder).encode("latin-1")
        )
        for i in range(tokenizer.get_vocab_size())
    ]


def _is_supported(tokenizer: Tokenizer) -> bool:
    """Check that ``find_word_boundaries`` applies and that merging by token rank matches the listed merge pairs."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merged_tokens = [left + right for left, right in model["merges"]]
    return (
        pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or re.search(r"[\s.,]", t["content"])
            for t in config["added_tokens"]
        )
        and bool(
            np.all(np.diff([model["vocab"][token] for token in merged_tokens]) > 0)
        )
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


class Encoder:
    """Encodes text exactly as the tokenizers library does. Words are cached, so reuse one instance per task.

    Plain words are encoded by tiktoken with the same vocabulary, which is several times faster.
    """

    def __init__(
        self, tokenizer: Tokenizer, merger: tiktoken.Encoding, tokens: pa.BinaryArray
    ):
        self.tokenizer, self.merger = tokenizer, merger
        self.token_lengths = pc.binary_length(tokens).to_numpy()
        self.memo: dict[str, bytes] = {}
        self.memo_bytes = 0

    def _learn(self, words: pa.StringArray) -> None:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        is_plain = pc.and_(
            is_plain, pc.less_equal(pc.binary_length(words), _PLAIN_WORD_BYTES)
        )
        for token in self.tokenizer.get_added_tokens_decoder().values():
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token.content))

        # Concatenating plain words preserves their boundaries, so they can be encoded in one call.
        plain_words = words.filter(is_plain)
        data, byte_offsets = buffers(plain_words)
        ids = np.array(self.merger.encode_ordinary(data.tobytes().decode()), np.int32)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.token_lengths[ids]), byte_offsets
        )
        packed_ids = make_string_array(
            ids.view(np.uint8), 4 * token_offsets, pa.binary()
        )
        self.memo.update(
            zip(
                plain_words.to_numpy(zero_copy_only=False),
                packed_ids.to_numpy(zero_copy_only=False),
            )
        )

        fallback_words = words.filter(pc.invert(is_plain)).to_pylist()
        for word in fallback_words:
            self.memo[word] = np.array(
                self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32
            ).tobytes()
        self.memo_bytes += _CACHE_ENTRY_BYTES * len(words) + 2 * words.nbytes

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text. Special token strings are encoded as special tokens."""
        if self.memo_bytes > _CACHE_BYTES:
            self.memo, self.memo_bytes = {}, 0
        data, text_offsets = buffers(texts)
        boundaries = find_word_boundaries(data, text_offsets)
        words = make_string_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self.memo.get, distinct_words), object, len(distinct_words)
        )
        if len(uncached := np.flatnonzero(~packed_ids.astype(bool))):
            self._learn(words.dictionary.take(uncached))
            packed_ids[uncached] = np.fromiter(
                map(self.memo.get, distinct_words[uncached]), object, len(uncached)
            )
        ids, word_offsets = buffers(
            pa.array(packed_ids, pa.binary()).take(words.indices)
        )
        return make_list_array(
            ids.view(np.int32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that is loaded once and broadcast, so executors don't need a copy of the file."""

    engines: Broadcast
    tokens: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a byte-level BPE tokenizer from a local tokenizer.json, with truncation and padding disabled."""
        if not os.path.isfile(path) or os.path.getsize(path) > MAX_BROADCAST_BYTES:
            raise InputError(
                f"No tokenizer file of at most {MAX_BROADCAST_BYTES} bytes at {path}"
            )
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _is_supported(tokenizer):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
        tokens = _token_bytes(tokenizer)
        added = tokenizer.get_added_tokens_decoder()
        merger = tiktoken.Encoding(
            "plain words",
            pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s",
            mergeable_ranks={
                token: i for i, token in enumerate(tokens) if i not in added
            },
            special_tokens={},
        )
        broadcast = spark.sparkContext.broadcast
        return cls(
            broadcast((tokenizer, merger)),
            broadcast(pa.array(tokens, pa.binary())),
            len(tokens),
        )

    def encoder(self) -> Encoder:
        return Encoder(*self.engines.value, self.tokens.value)

    def to_bytes(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        data, token_offsets = buffers(self.tokens.value.take(valid_ids).fill_null(b""))
        return make_string_array(
            data, token_offsets[sizes_to_offsets(list_sizes(ids))], pa.binary()
        )
