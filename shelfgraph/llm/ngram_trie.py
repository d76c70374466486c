"""Trie for one shard of an n-gram model, read in place from a memory-mapped file.

Each level has two Elias-Fano sequences. ``pointers`` holds the start offset of each parent's
children. ``words`` holds the children's word ids, offset by the last value under the preceding
parents so that the whole level is monotonic. A child is found by a successor search within its
parent's range. Each node stores its weight as a one-byte index into the level's codebook.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfgraph.llm import elias_fano, shared_files
from shelfgraph.llm.arrays import lengths_to_offsets, sort_order, is_run_start
from shelfgraph.llm.elias_fano import EliasFano

_CODEBOOK_SIZE = 256

# Sized so that a batch of paths and its intermediate results fit in the CPU cache.
_PATHS_PER_BATCH = 1 << 15


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to an uncompressed Arrow file."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(a)], a)
        for name, a in arrays.items()
    }
    batch = pa.record_batch(columns)
    with shared_files.create(uri) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return the arrays saved by `write_arrays` as views of the memory-mapped file."""
    with shared_files.open_file(uri) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def quantise(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise weights into 256 equal-width bins; return byte codes and a codebook of bin means."""
    low = weights.min(initial=0)
    high = weights.max(initial=0)
    codes = np.rint(
        (weights - low) * ((_CODEBOOK_SIZE - 1) / (high - low or 1))
    ).astype(np.uint8)
    counts = np.bincount(codes, minlength=_CODEBOOK_SIZE)
    return codes, np.bincount(codes, weights, _CODEBOOK_SIZE) / np.maximum(counts, 1)


def build_levels(
    *levels: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> dict[str, np.ndarray]:
    """Build trie arrays from each level's (parents, words, weights), sorted by parent and word."""
    arrays, n_parents = {}, 1
    for depth, (parents, words, weights) in enumerate(levels):
        pointers = lengths_to_offsets(np.bincount(parents, minlength=n_parents))
        last_words = np.append(0, words)[pointers[1:]] * (np.diff(pointers) > 0)
        monotonic_ids = np.append(0, words + lengths_to_offsets(last_words)[parents])
        arrays[f"pointers{depth}"] = elias_fano.encode(pointers)
        arrays[f"words{depth}"] = elias_fano.encode(monotonic_ids)
        arrays[f"codes{depth}"], arrays[f"codebook{depth}"] = quantise(weights)
        n_parents = len(words)
    return arrays


def sum_path_weights(
    arrays: dict[str, np.ndarray], paths: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the node weights along the longest matching prefix of each path (one word per level).

    Paths are traversed in sorted order, so a shared prefix is searched once and the file is read
    sequentially.
    """
    levels = [_TrieLevel(arrays, depth) for depth in range(len(paths))]
    order = sort_order(*paths)
    totals = np.zeros(len(paths[0]))
    for start in range(0, len(order), _PATHS_PER_BATCH):
        active_paths = order[start : start + _PATHS_PER_BATCH]
        nodes = np.zeros_like(active_paths)
        for level, words in zip(levels, paths):
            query_words = words[active_paths]
            is_new_prefix = is_run_start(nodes, query_words)
            nodes = level.children(nodes[is_new_prefix], query_words[is_new_prefix])[
                np.cumsum(is_new_prefix) - 1
            ]
            matched = np.flatnonzero(nodes >= 0)
            active_paths = active_paths[matched]
            nodes = nodes[matched]
            totals[active_paths] += level.weights(nodes)
    return totals


class _TrieLevel:
    def __init__(self, arrays: dict[str, np.ndarray], depth: int):
        self._pointers = EliasFano(arrays[f"pointers{depth}"])
        self._words = EliasFano(arrays[f"words{depth}"])
        self._codes = arrays[f"codes{depth}"]
        self._codebook = arrays[f"codebook{depth}"]

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none."""
        # Node n is stored at index n + 1, so the value preceding a range is its base offset.
        base_idx = self._pointers[parents]
        last_idx = self._pointers[parents + 1]
        targets = self._words[base_idx] + words
        indices = self._words.successor(targets, base_idx + 1, last_idx + 1)
        is_found = (indices <= last_idx) & (
            self._words[np.minimum(indices, last_idx)] == targets
        )
        return indices * is_found - 1

    def weights(self, nodes: np.ndarray) -> np.ndarray:
        return self._codebook[self._codes[nodes]]
