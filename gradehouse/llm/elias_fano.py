"""Elias-Fano encoding of non-decreasing integers, with vectorised random access and successor search.

Each value is split in two. The low bits are stored verbatim. The high bits of the i-th value set bit high + i of a
bit vector, which takes about two bits per value. Queries read only the words they need, so the arrays can stay
memory-mapped.
"""

from typing import NamedTuple

import numpy as np

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)
# At this query density, scanning all bits in the spanned words is faster than searching for each rank.
_RANKS_PER_WORD_TO_SCAN = 2


def _build_bit_vector(
    bit_offsets: np.ndarray, fields: np.ndarray, num_bits: int
) -> np.ndarray:
    """Pack fields at the given offsets into `num_bits` bits plus a padding word. Fields must not overlap."""
    words = np.zeros(num_bits // 64 + 2, np.uint64)
    shifts = (bit_offsets & 63).view(np.uint64)
    np.add.at(words, bit_offsets >> 6, fields << shifts)
    np.add.at(words[1:], bit_offsets >> 6, fields >> 1 >> (63 - shifts))
    return words


def _select(
    words: np.ndarray, bit: bool, rank_directory: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the bits equal to `bit` that have the given 0-based ranks.

    `rank_directory` holds the number of such bits before each word.
    """
    if not len(ranks):
        return ranks
    first, last = (
        np.searchsorted(
            rank_directory,
            np.array([ranks.min(), ranks.max()], rank_directory.dtype),
            side="right",
        )
        - 1
    )
    if last - first < len(ranks) // _RANKS_PER_WORD_TO_SCAN:
        spanned_words = words[first : last + 1] if bit else ~words[first : last + 1]
        positions = np.flatnonzero(
            np.unpackbits(spanned_words.view(np.uint8), bitorder="little").view(bool)
        )
        return positions[ranks - rank_directory[first]] + 64 * first

    index = (
        np.searchsorted(
            rank_directory, ranks.astype(rank_directory.dtype), side="right"
        )
        - 1
    )
    remaining_bits = words[index] if bit else ~words[index]
    ranks = (ranks - rank_directory[index]).astype(np.uint8)
    bit_offsets = np.zeros(len(ranks), np.uint8)
    for half_dtype in (np.uint32, np.uint16, np.uint8):
        lower_popcount = np.bitwise_count(remaining_bits.astype(half_dtype))
        in_upper_half = (ranks >= lower_popcount).view(np.uint8)
        shifts = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
        ranks -= in_upper_half * lower_popcount
        remaining_bits = (remaining_bits >> shifts).astype(half_dtype)
        bit_offsets += shifts
    return (index << 6) + bit_offsets + _SET_BIT_POSITIONS[remaining_bits, ranks]


class EliasFano(NamedTuple):
    """An encoded sequence. `shape` holds its length, the bit width of the low part and the maximum value."""

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of non-negative 64-bit integers."""
        length, max_value = len(values), int(values[-1])
        width = max((max_value // length).bit_length() - 1, 0)
        index = np.arange(length)
        low = _build_bit_vector(
            index * width, (values & ((1 << width) - 1)).view(np.uint64), length * width
        )
        high = _build_bit_vector(
            (values >> width) + index,
            np.ones(length, np.uint64),
            (max_value >> width) + length,
        )
        directories = (
            np.cumsum(counts, dtype=np.uint32) - counts
            for counts in map(np.bitwise_count, (high, ~high))
        )
        return cls(np.array([length, width, max_value]), low, high, *directories)

    def _low_bits(self, index: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        bit_offsets = index * width
        word_index = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        combined_bits = self.low[word_index] >> shifts | self.low[
            word_index + 1
        ] << 1 << (63 - shifts)
        return combined_bits.view(np.int64) & ((1 << width) - 1)

    def at(self, index: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (_select(self.high, True, self.ones_before, index) - index) << int(
            self.shape[1]
        ) | self._low_bits(index)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the length if none), and whether it is an exact match."""
        _, width, max_value = self.shape.tolist()
        targets = np.minimum(targets, max_value + 1)
        high = targets >> width
        low = targets & ((1 << width) - 1)
        # The values with high part h lie between the zeros of rank h - 1 and h in the bit vector.
        index = np.where(
            high > 0,
            _select(self.high, False, self.zeros_before, np.maximum(high - 1, 0))
            - high
            + 1,
            0,
        )
        bucket_end = _select(self.high, False, self.zeros_before, high) - high
        search_end = bucket_end.copy()
        active = np.flatnonzero(index < search_end)
        while len(active):
            left, right = index[active], search_end[active]
            middle = (left + right) >> 1
            too_small = self._low_bits(middle) < low[active]
            index[active] = left = np.where(too_small, middle + 1, left)
            search_end[active] = right = np.where(too_small, right, middle)
            active = active[left < right]
        return index, (index < bucket_end) & (self._low_bits(index) == low)
