"""Compressed integer sequences with vectorised random access.

Elias-Fano encoding splits each value of a non-decreasing sequence into low and high bits. The low
bits are bit-packed. The high bits are unary coded: each bucket is a zero followed by a one for each
value in it. This takes about `2 + log2(max_value / count)` bits per value.
"""

from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from martmill.llm.arrays import lengths_to_offsets

NOT_FOUND = -1

_BISECT_STEPS_PER_PASS = 3
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Entry `8 * byte + n` is the position of the byte's n-th set bit.
_SELECT_IN_BYTE_TABLE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), stable=True
).ravel()


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack values of `width` bits each (at most 56) into a byte array."""
    words = np.zeros(len(values) * width // 64 + 2, "<u8")
    values, offsets = values.astype(np.uint64), np.arange(len(values)) * width
    shift = (offsets & 63).astype(np.uint8)
    offsets >>= 6
    np.add.at(words, offsets, values << shift)
    np.add.at(words[1:], offsets, values >> 1 >> 63 - shift)
    return words.view(np.uint8)


def read_bits(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Return the bit-packed values at the given indices."""
    return (
        _read_uint64_at_bits(packed.view("<u8"), indices * width) & ((1 << width) - 1)
    ).view(np.int64)


def _read_uint64_at_bits(words: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    """Read 64 bits starting at each bit offset. Bits past the last word are undefined."""
    word_idx = bit_offsets >> 6
    shift = (bit_offsets & 63).astype(np.uint64)
    bits = words.take(word_idx, mode="clip") >> shift
    return bits | words[1:].take(word_idx, mode="clip") << 64 - shift


class EliasFano(NamedTuple):
    """An encoded non-decreasing sequence. All fields are flat arrays, so it can be memory-mapped."""

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted array of fewer than 2^29 non-negative values."""
        max_value = int(values[-1]) if len(values) else 0
        width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        bits = np.zeros(((max_value >> width) + len(values)) // 64 * 64 + 128, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones, zeros = (
            lengths_to_offsets(np.bitwise_count(x)).astype(np.int32)
            for x in (high, ~high)
        )
        low = pack_bits(values & ((1 << width) - 1), width)
        return cls(np.array([len(values), width, max_value]), low, high, ones, zeros)

    @property
    def size(self) -> int:
        """The number of values."""
        return int(self.shape[0])

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        width = int(self.shape[1])
        return (self._select(indices, 1) - indices - 1) << width | read_bits(
            self.low, width, indices
        )

    def find(self, values: np.ndarray, begin: ArrayLike, end: ArrayLike) -> np.ndarray:
        """Return the index of each value, searching its range `[begin, end)`, or `NOT_FOUND`.

        This is a successor search: the high bits identify the bucket, and a binary search over the
        part of the bucket within the range finds the first value that is not smaller.
        """
        _, width, max_value = self.shape.tolist()
        bucket = np.minimum(values, max_value) >> width
        low = values & ((1 << width) - 1)
        bucket_start = self._select(bucket, 0)
        # A bucket is the run of ones after its zero. Only runs of 64 or more need a second select.
        next_bits = _read_uint64_at_bits(self.high, bucket_start + 1)
        run_length = np.bitwise_count(next_bits & ~(next_bits + 1))
        bucket_end = bucket_start + run_length
        long_runs = np.flatnonzero(run_length == 64)
        bucket_end[long_runs] = self._select(bucket[long_runs] + 1, 0) - 1
        first = np.maximum(bucket_start - bucket, begin)
        end = np.minimum(bucket_end - bucket, end)
        active = np.flatnonzero(end - first > 1)
        size = (end - first)[active]
        while len(active):
            start, target = first[active], low[active]
            for _ in range(_BISECT_STEPS_PER_PASS):
                half = size >> 1
                start += half * (read_bits(self.low, width, start + half - 1) < target)
                size -= half
            first[active], remaining = start, np.flatnonzero(size > 1)
            active, size = active[remaining], size[remaining]
        found = (
            (first < end)
            & (values <= max_value)
            & (read_bits(self.low, width, first) == low)
        )
        return np.where(found, first, NOT_FOUND)

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Return the positions in `high` of the ones or zeros, per `bit`, with the given ranks."""
        rank_table = self.ones_before if bit else self.zeros_before
        word_idx = np.searchsorted(rank_table, rank.astype(np.int32), "right") - 1
        word = self.high[word_idx] if bit else ~self.high[word_idx]
        rank = (rank - rank_table[word_idx]).view(np.uint64)
        # Each byte of `byte_sums` holds a cumulative popcount, and all eight are compared at once.
        byte_sums = np.bitwise_count(word.view(np.uint8)).view("<u8") * _BYTE_LSB_MASK
        shift = (
            np.bitwise_count(
                ((rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - byte_sums) & _BYTE_MSB_MASK
            )
            << 3
        )
        rank -= byte_sums << 8 >> shift & 255
        bit_in_byte = _SELECT_IN_BYTE_TABLE[
            ((word >> shift & 255) << 3 | rank).view(np.int64)
        ]
        return (word_idx << 6) + shift + bit_in_byte
