"""Utilities for sorting, grouping and hashing integer arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a collision-free bit mixer to unsigned 64-bit values in place."""
    values *= 0x9E3779B97F4A7C15
    values ^= values >> 32
    return values


def hash_rows(*columns: np.ndarray, bits: int = 63) -> np.ndarray:
    """Compute a non-negative hash for each row."""
    state = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        state += _to_uint64(column)
        mix_bits(state)
    return (mix_bits(state) >> (64 - bits)).view(np.int64)


def _to_uint64(column: np.ndarray) -> np.ndarray:
    return column.astype(np.int64, copy=False).view(np.uint64)


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers in lexicographic order.

    Each radix pass sorts 64-bit words with a key digit in the high bits and the row index in the
    low bits. In NumPy, this is several times faster than an indirect sort (argsort).
    """
    num_rows = len(columns[0])
    index_bits = num_rows.bit_length()
    indices = np.arange(num_rows, dtype=np.uint64)
    order = None
    for digit in _iter_radix_digits(columns, 64 - index_bits):
        keys = (digit if order is None else digit.take(order)) << index_bits
        keys |= indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return indices.view(np.int64) if order is None else order


def _iter_radix_digits(
    columns: Sequence[np.ndarray], width: int
) -> Iterator[np.ndarray]:
    """Yield packed key digits, least significant first, in the low ``width`` bits of each word."""
    digit, bits_filled = None, 0
    for column in map(_to_uint64, reversed(columns)):
        bits_left = int(column.max(initial=0)).bit_length()
        while bits_left:
            digit = digit | column << bits_filled if bits_filled else column
            bits_taken = min(bits_left, width - bits_filled)
            bits_left = bits_left - bits_taken
            bits_filled = (bits_filled + bits_taken) % width
            if not bits_filled:
                yield digit
                column = column >> bits_taken
    if bits_filled:
        yield digit


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


class Groups:
    """Sort-based group-by over key columns, with groups numbered in key order."""

    def __init__(self, *columns: np.ndarray):
        self._order = sort_order(*columns)
        sorted_columns = [column.take(self._order) for column in columns]
        self._starts = np.flatnonzero(is_run_start(*sorted_columns))
        self.keys = [column.take(self._starts) for column in sorted_columns]

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def first_rows(self) -> np.ndarray:
        """The index of the first row in each group."""
        return self._order.take(self._starts)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of rows in each group."""
        return np.diff(self._starts, append=len(self._order))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row values into one value per group using ``ufunc``."""
        return ufunc.reduceat(values.take(self._order), self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast per-group values back to the rows of each group."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes)
        return result

    def over(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Return the group aggregate for each row, like a window function."""
        return self.spread(self.reduce(ufunc, values))


def count_by_key(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return sorted distinct keys and their counts. Keys that fit one word are sorted packed."""
    widths = [int(column.max(initial=0)).bit_length() for column in columns]
    if sum(widths) > 63:
        groups = Groups(*columns)
        return groups.keys, groups.sizes
    packed_keys = np.zeros(len(columns[0]), np.int64)
    for column, width in zip(columns, widths):
        packed_keys <<= width
        packed_keys |= column
    packed_keys.sort()
    starts = np.flatnonzero(is_run_start(packed_keys))
    distinct, keys = packed_keys.take(starts), []
    for width in reversed(widths):
        keys.append(distinct & ((1 << width) - 1))
        distinct >>= width
    return keys[::-1], np.diff(starts, append=len(packed_keys))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = sort_order(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_gap = starts[1:] > max_ends[:-1]
    return np.append(starts[:1], starts[1:][is_gap]), np.append(
        max_ends[:-1][is_gap], max_ends[-1:]
    )
