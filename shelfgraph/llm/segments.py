"""Content-defined segmentation of texts, to avoid sorting duplicate and unique text.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the minimum
hash of its substrings of about half that length, so equal windows have equal anchors regardless of
position. A *segment* is a maximal run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfgraph.llm.arrays import concat_ranges, mix_bits, is_run_start

# Number of windows hashed per chunk, sized to fit in the CPU cache.
_STRIDE = 1 << 15

# Bit width of the anchor hash and of the content hash, which together identify a segment.
HASH_BITS = 48


@dataclass(frozen=True)
class Segments:
    """Segment i contains the windows whose start position is in ``[starts[i], ends[i])``."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, data: bytes, offsets: np.ndarray, window_size: int) -> Segments:
        """Split concatenated texts into segments that never cross a text boundary."""
        text_bounds = np.unique(
            np.append(offsets, np.maximum(offsets - window_size + 1, 0))
        )
        n_windows = max(len(data) - window_size + 1, 0)
        starts = [np.empty(0, np.int64)]
        anchors = []
        prefix_sums = []
        hash_sum = np.zeros(1, np.uint64)
        prev_anchor = None
        for pos in range(0, n_windows, _STRIDE):
            chunk_anchors, hashes = _hash_windows(
                data[pos : pos + _STRIDE + window_size - 1], window_size
            )
            is_start = is_run_start(chunk_anchors)
            is_start[0] = chunk_anchors[0] != prev_anchor
            low, high = np.searchsorted(text_bounds, [pos, pos + len(chunk_anchors)])
            is_start[text_bounds[low:high] - pos] = True
            local_starts = np.flatnonzero(is_start)
            running_sum = np.cumsum(np.append(hash_sum, hashes))
            starts.append(local_starts + pos)
            anchors.append(chunk_anchors[local_starts])
            prefix_sums.append(running_sum[local_starts])
            hash_sum = running_sum[-1:]
            prev_anchor = chunk_anchors[-1]
        bounds = np.concatenate([*starts, [n_windows]])
        first_indices = np.searchsorted(bounds[:-1], offsets[:-1])
        counts = np.maximum(
            np.searchsorted(bounds[:-1], offsets[1:] - window_size + 1) - first_indices,
            0,
        )
        valid_indices = concat_ranges(first_indices, counts)
        return cls(
            bounds[valid_indices],
            bounds[valid_indices + 1],
            _truncate_hashes(np.concatenate([*anchors, hash_sum])[valid_indices]),
            _truncate_hashes(
                np.diff(np.concatenate([*prefix_sums, hash_sum]))[valid_indices]
            ),
            np.repeat(np.arange(len(counts)), counts),
        )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (mix_bits(hashes) >> (64 - HASH_BITS)).view(np.int64)


def leading_bytes(data: bytes, width: int, positions: np.ndarray | slice) -> np.ndarray:
    """Pack the ``width`` bytes (at most 8) at each position into an order-preserving integer."""
    words = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))
    return words[positions].astype(np.uint64) >> (64 - 8 * width)


def _hash_windows(data: bytes, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and hash of every window."""
    half_size = max(window_size // 2, 1)
    width = min(half_size, 8)
    base_hashes = mix_bits(leading_bytes(data, width, slice(len(data) - width + 1)) + 1)
    anchors = half_hashes = _extend_hashes(base_hashes, width, half_size)
    span = half_size
    while span < window_size:
        step = min(span - half_size + 1, window_size - span)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step
    return anchors, _extend_hashes(half_hashes, half_size, window_size)


def _extend_hashes(hashes: np.ndarray, width: int, target_width: int) -> np.ndarray:
    while width < target_width:
        step = min(width, target_width - width)
        combined = hashes[:-step] * 0xD6E8FEB86659FD93
        combined += hashes[step:]
        hashes, width = mix_bits(combined), width + step
    return hashes
