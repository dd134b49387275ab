"""Vectorised helpers for flat arrays of concatenated segments."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to boundary offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def bit_width(values: np.ndarray) -> int:
    """Return the bit length of the largest value in an array of non-negative integers."""
    return int(values.max(initial=0)).bit_length()


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest signed dtype that holds them."""
    return values.astype(np.min_scalar_type(-int(values.max(initial=0)) - 1))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit keys, returning the sorted keys and their original indices.

    Indices are packed into the keys' low bits, because numpy's sort is several times faster than its argsort.
    """
    index_bits = len(keys).bit_length()
    key_bits = 63 - index_bits
    if bit_width(keys) > key_bits:
        order = sort_with_indices(keys & ((1 << key_bits) - 1))[1]
        order = order[sort_with_indices(keys[order] >> key_bits)[1]]
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    sorted_keys = packed >> index_bits
    packed &= (1 << index_bits) - 1
    return sorted_keys, packed


class KeyGroups:
    """A group-by over non-negative 64-bit keys. `keys` holds the sorted distinct keys and `sizes` their counts."""

    def __init__(self, keys: np.ndarray):
        sorted_keys, self._order = sort_with_indices(keys)
        self._starts = np.flatnonzero(is_run_start(sorted_keys))
        self.keys, self.sizes = sorted_keys[self._starts], np.diff(
            self._starts, append=len(keys)
        )

    def firsts(self, values: np.ndarray) -> np.ndarray:
        """Return the first value in each group, given one value per input key."""
        return values[self._order[self._starts]]

    def reduced(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each group with `ufunc`, given one value per input key."""
        aggregated = self.firsts(values)
        duplicate_indices = np.delete(np.arange(len(values)), self._starts)
        ufunc.at(
            aggregated,
            duplicate_indices - np.arange(1, len(duplicate_indices) + 1),
            values[self._order[duplicate_indices]],
        )
        return aggregated

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per group to one value per input key, in input order."""
        expanded = np.empty(len(self._order), values.dtype)
        expanded[self._order] = np.repeat(values, self.sizes)
        return expanded

    def numbers(self) -> np.ndarray:
        """Return the group index of each input key."""
        return self.spread(np.arange(len(self.keys), dtype=np.int32)).astype(np.int64)
