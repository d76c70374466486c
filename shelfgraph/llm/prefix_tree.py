"""A prefix tree of sorted sets for batched set similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np


@dataclass
class _TrieNode:
    """A node with its incoming ``edge``, the sets ending here, and min/max subtree set sizes."""

    edge: np.ndarray
    smallest: int
    largest: int
    members: list[int] = field(default_factory=list)
    children: dict[int, _TrieNode] = field(default_factory=dict)


class PrefixTree:
    """A compressed trie of non-empty sets, each given as an array in ascending order."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._roots: dict[int, _TrieNode] = {}
        for set_index, elements in enumerate(sets):
            self._insert(set_index, elements)

    def _insert(self, set_index: int, suffix: np.ndarray) -> None:
        size, children = len(suffix), self._roots
        while len(suffix):
            node = children.setdefault(int(suffix[0]), _TrieNode(suffix, size, size))
            prefix_len = min(len(node.edge), len(suffix))
            prefix_len = int(
                np.append(node.edge[:prefix_len] != suffix[:prefix_len], True).argmax()
            )
            if prefix_len < len(node.edge):
                child = _TrieNode(
                    node.edge[prefix_len:],
                    node.smallest,
                    node.largest,
                    node.members,
                    node.children,
                )
                node.edge, node.members = node.edge[:prefix_len], []
                node.children = {int(child.edge[0]): child}
            node.smallest, node.largest = min(node.smallest, size), max(
                node.largest, size
            )
            suffix = suffix[prefix_len:]
            children = node.children
        node.members.append(set_index)

    def similar(
        self, probes: Sequence[np.ndarray], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices with the probes whose Jaccard similarity meets ``threshold``.

        Overlap with a shared prefix is computed once for the whole subtree. A probe's maximum
        overlap is its current overlap plus the elements remaining in it or in the subtree's largest
        set, whichever is fewer. It is pruned if that is too low even for the smallest set there.
        """
        bitmap = _ProbeBitmap(probes)
        sizes = np.array([len(probe) for probe in probes])

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        initial_state = np.arange(len(probes)), np.zeros_like(sizes), sizes
        stack = [(node, 0, -1, *initial_state) for node in self._roots.values()]
        while stack:
            node, depth, previous, active, overlap, remaining = stack.pop()
            shared, consumed = bitmap.count(active, previous, node.edge)
            depth, overlap, remaining = (
                depth + len(node.edge),
                overlap + shared,
                remaining - consumed,
            )
            max_overlap = overlap + np.minimum(remaining, node.largest - depth)
            can_match = meets_threshold(max_overlap, sizes[active] + node.smallest)
            if not can_match.any():
                continue
            active, overlap, remaining = (
                active[can_match],
                overlap[can_match],
                remaining[can_match],
            )
            for set_index in node.members:
                yield set_index, active[meets_threshold(overlap, sizes[active] + depth)]
            for child in node.children.values():
                stack.append((child, depth, node.edge[-1], active, overlap, remaining))


class _ProbeBitmap:
    """A bitmap with one row per probe and one bit per distinct element, in ascending order."""

    def __init__(self, probes: Sequence[np.ndarray]):
        self._elements, columns = np.unique(np.concatenate(probes), return_inverse=True)
        rows = np.repeat(np.arange(len(probes)), [len(probe) for probe in probes])
        self._bits = np.zeros((len(probes), len(self._elements) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bits, (rows, columns // 64), 1 << (columns % 64).astype(np.uint64)
        )

    def count(self, rows: np.ndarray, after: int, edge: np.ndarray) -> np.ndarray:
        """Count each row's elements in ``edge`` and in the interval ``(after, edge[-1]]``."""
        start, end = np.searchsorted(self._elements, [after, edge[-1]], "right")
        first_word, end_word = start // 64, end // 64 + 1
        columns = np.searchsorted(self._elements, edge)
        columns = columns[self._elements.take(columns, mode="clip") == edge]
        mask_bits = np.zeros((2, 1, 64 * (end_word - first_word)), bool)
        mask_bits[0, 0, columns - 64 * first_word] = True
        mask_bits[1, 0, start - 64 * first_word : end - 64 * first_word] = True
        masks = np.packbits(mask_bits, axis=2, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._bits[rows, first_word:end_word] & masks)
        return popcounts.sum(axis=2, dtype=np.int64)
