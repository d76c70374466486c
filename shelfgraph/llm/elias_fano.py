"""Elias-Fano encoding of non-decreasing integers, using about 2 + log2(mean gap) bits per value.

The low bits of each value are stored verbatim. The high bits are stored in unary: value i sets bit
``(value >> width) + i``. Everything is stored in one byte array, which may be memory-mapped.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-decreasing, non-negative integers as a byte array."""
    size = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(size, 1)).bit_length() - 1, 0), 56)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    low = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    high = np.zeros(size + (max_value >> width) + 64, bool)
    high[(values >> width) + np.arange(size)] = True
    header = np.array([size, width], "<i8").view(np.uint8)
    return np.concatenate(
        [header, *(np.packbits(bits, bitorder="little") for bits in (low, high))]
    )


class EliasFano:
    """Vectorized random access to the output of `encode`, without decoding the whole sequence."""

    def __init__(self, data: np.ndarray):
        self._size, self._width = map(int, data[:_HEADER_BYTES].view("<i8"))
        low_bytes = (self._size * self._width + 7) // 8
        # Overlapping 64-bit words at every byte offset; the last ones extend into the high bits.
        self._low_words = np.ndarray(
            low_bytes + 1, "<i8", data, _HEADER_BYTES, strides=(1,)
        )
        self._high = data[_HEADER_BYTES + low_bytes :]

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._width | self._low(indices)

    def successor(
        self, values: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose element is >= the value, or ``end`` if none.

        The high bits select a small bucket, which is then binary searched on the low bits.
        """
        bucket = values >> self._width
        low = np.clip(self._bucket_starts.take(bucket, mode="clip"), start, end)
        high = np.clip(self._bucket_starts.take(bucket + 1, mode="clip"), start, end)
        target_low_bits = values & ((1 << self._width) - 1)
        active = np.flatnonzero(low < high)
        while len(active):
            left, right = low[active], high[active]
            middle = (left + right) >> 1
            is_below = self._low(middle) < target_low_bits[active]
            low[active] = left = left + is_below * (middle + 1 - left)
            high[active] = right = middle + is_below * (right - middle)
            active = active[np.flatnonzero(left < right)]
        return low

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    # The two select indexes over the high bits are built lazily and are not serialized.

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._high, bitorder="little").view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zero_positions = np.flatnonzero(
            np.unpackbits(~self._high, bitorder="little").view(bool)
        )
        return np.append(0, zero_positions - np.arange(len(zero_positions)))
