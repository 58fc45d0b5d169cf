"""Vectorized helpers for byte access, word splitting and hashing over batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    _, offset_buffer, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def make_string_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array without copying the data bytes. Inverse of ``buffers``."""
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(values: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(values).fill_null(0).to_numpy()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_block(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[pos] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)])
            + n_left.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_block(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra_blocks)
    block_offsets = 8 * (local_indices(n_extra_blocks) + 1)
    np.add.at(
        hashes,
        range_ids,
        hash_block(
            starts[range_ids] + block_offsets, lengths[range_ids] - block_offsets
        ),
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + n_windows]
    return windows


@dataclass(frozen=True)
class Words:
    """The whitespace-separated words of a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    Each text in ``data`` is followed by a space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_space(data), prepend=True))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.lengths)

    def spaced(self) -> pa.StringArray:
        """Return the words in one contiguous buffer, each followed by a single space."""
        data = self.data.copy()
        keep_mask = ~is_space(self.data)
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return make_string_array(data[keep_mask], sizes_to_offsets(self.lengths + 1))
