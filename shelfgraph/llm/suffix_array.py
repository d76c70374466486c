"""Suffix array over one shard of training text, used to find matches with test text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfgraph.llm.arrays import concat_ranges, sort_order, is_run_start


class SuffixArray:
    """Suffix array over non-negative ``tokens``. Each text must end with a unique sentinel."""

    def __init__(self, tokens: np.ndarray):
        self._tokens = tokens
        self.order = np.arange(len(tokens))
        ranks = tokens.copy()
        tied_indices = np.arange(len(tokens))
        prefix_length = 1
        while len(tied_indices):
            suffixes = self.order[tied_indices]
            next_ranks = ranks.take(suffixes + prefix_length, mode="clip")
            sort_keys = ranks[suffixes] * (next_ranks.max() + 1) + next_ranks
            permutation = sort_order(sort_keys)
            self.order[tied_indices] = suffixes = suffixes[permutation]
            is_first = is_run_start(sort_keys[permutation])
            ranks[suffixes] = np.maximum.accumulate(tied_indices * is_first)
            tied_indices = tied_indices[~(is_first & np.append(is_first[1:], True))]
            prefix_length *= 2

    def matches(
        self, query_tokens: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Search for every query suffix and yield (length, query positions, training positions).

        Each text in ``query_tokens`` must end with a negative sentinel. Results come in increasing
        length and include every maximal match that meets ``min_lengths`` at its query position.
        """
        suffixes = np.flatnonzero(query_tokens >= 0)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            targets = query_tokens[suffixes + length]
            next_low = self._first_reaching(targets, length, low, high)
            next_high = self._first_reaching(targets + 1, length, next_low, high)
            n_ended = np.array([next_low - low, high - next_high]) * (
                length >= min_lengths[suffixes]
            )
            if n_ended.any():
                indices = concat_ranges(np.append(low, next_high), n_ended.ravel())
                yield length, np.repeat(
                    np.tile(suffixes, 2), n_ended.ravel()
                ), self.order[indices]
            # Prune a suffix if the preceding suffix covers all of its occurrences.
            is_active = next_high > next_low
            is_covered = (next_high - next_low)[:-1] == (high - low)[1:]
            is_active[1:] &= ~(is_covered & (np.diff(suffixes) == 1))
            suffixes = suffixes[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length += 1

    def _first_reaching(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose token at ``depth`` is >= target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self._tokens[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low
