"""Extract bytes and words from a text column without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shelfgraph.llm.arrays import lengths_to_offsets


def _build_byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of the bytes allowed in a word. Both classes include all non-ASCII bytes.
NON_SPACE = _build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return concatenated UTF-8 bytes and per-text offsets. Null texts are treated as empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text i has ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_class: bytes = NON_SPACE, fold_case: bool = True
    ) -> Words:
        """Split texts into maximal runs of bytes in ``byte_class``. Case folding is ASCII-only."""
        data, text_offsets = text_bytes(texts)
        in_word = np.frombuffer(data.translate(byte_class), bool)
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[text_offsets] = False
        is_start = in_word & ~prev_in_word[:-1]
        delimiters = bytes(byte for byte in range(256) if not byte_class[byte])
        word_bytes = (data.lower() if fold_case else data).translate(None, delimiters)
        word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        encoded = to_binary_array(
            np.frombuffer(word_bytes, np.uint8), word_offsets
        ).dictionary_encode()
        offsets = np.searchsorted(np.flatnonzero(is_start), text_offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a non-negative 63-bit hash of each distinct word, deterministic across tasks."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return (np.fromiter(digests, np.uint64, len(self.distinct)) >> 1).view(np.int64)

    def terminated(self, sentinels: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes with a sentinel appended to each text, and the updated offsets."""
        return np.insert(self.codes, self.offsets[1:], sentinels), lengths_to_offsets(
            self.lengths + 1
        )
