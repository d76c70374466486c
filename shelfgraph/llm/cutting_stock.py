"""Solve the cutting-stock problem by column generation.

A *pattern* specifies how many pieces of each length are packed into one sequence. The linear
program (LP) minimizes the number of sequences needed to meet the demand. Its size depends only on
the number of distinct lengths, not on the number of pieces.
"""

from __future__ import annotations

import numpy as np

# The LP has converged once its objective is provably within this relative gap of the optimum, or
# within one sequence. Every basis is feasible, so hitting the round limit only adds padding.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 300

# Weight of the best duals so far when pricing new columns. Smoothing dampens dual oscillation.
_SMOOTHING = 0.95

_EPSILON = 1e-9


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, use count) pairs that exactly meet the demand for the ascending lengths.

    The LP solution is rounded down. Patterns with the largest fractional parts are then used once
    more if the remaining demand allows, and leftover pieces are packed first-fit decreasing.
    """
    if not len(lengths):
        return []
    patterns, uses = solve_relaxation(lengths, demand, capacity)
    remaining = demand.copy()
    integer_uses = np.zeros(len(uses), np.int64)
    for target in (np.floor(uses), np.ceil(uses - 0.5)):
        for i in np.argsort(np.floor(uses) - uses, kind="stable"):
            extra_uses = min(
                int(target[i]) - integer_uses[i],
                _max_pattern_uses(patterns[i], remaining),
            )
            integer_uses[i] += extra_uses
            remaining -= extra_uses * patterns[i]
    plan = [
        (pattern, int(count)) for pattern, count in zip(patterns, integer_uses) if count
    ]
    while remaining.any():
        pattern = _build_greedy_pattern(lengths, remaining, capacity)
        plan.append((pattern, _max_pattern_uses(pattern, remaining)))
        remaining -= plan[-1][1] * pattern
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Returns one pattern per length and their fractional use counts. A knapsack subproblem finds the
    highest-value patterns at the dual prices, and they enter the basis while any has a negative
    reduced cost, i.e. a value above its cost of one sequence.
    """
    max_counts = np.minimum(capacity // lengths, demand)
    basis = _Basis(lengths, demand, capacity)
    # Dual-feasible prices (no pattern valued above one sequence) give a lower bound.
    best_prices = lengths / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        prices = _SMOOTHING * best_prices + (1 - _SMOOTHING) * basis.prices
        candidates = _solve_pricing_knapsack(lengths, max_counts, prices, capacity)
        prices = np.maximum(prices, 0) / _price_patterns(candidates, prices).max()
        best_prices = max(best_prices, prices, key=demand.dot)
        while (
            values := _price_patterns(candidates, basis.prices)
        ).max() > 1 + _OPTIMALITY_GAP / 2:
            basis.enter(candidates[values.argmax()])
            candidates[values.argmax()] = 0
        if basis.uses.sum() <= (1 + _OPTIMALITY_GAP) * (best_prices @ demand) + 1:
            break
    return basis.patterns, basis.uses


class _Basis:
    """Simplex basis: ``patterns`` (one per length), feasible ``uses``, and dual ``prices``."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        """Initialize with greedy patterns, each used until the demand for one length is met."""
        # Perturb the demand to prevent cycling among degenerate bases.
        remaining = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
        available = demand.copy()
        self.patterns = np.diag(demand)
        self.uses = np.zeros(len(demand))
        # Build the inverse by pivoting, because multithreaded LAPACK can hang after a fork.
        self._inverse = np.eye(len(demand))
        self.prices = np.ones(len(demand))
        while available.any():
            pattern = _build_greedy_pattern(lengths, available, capacity)
            length_idx, uses = _min_ratio_test(remaining, pattern)
            self._pivot(length_idx, pattern, self._in_terms_of_basis(pattern))
            remaining = np.maximum(remaining - uses * pattern, 0)
            self.uses[length_idx], available[length_idx] = uses, 0

    def enter(self, pattern: np.ndarray) -> None:
        """Pivot a pattern into the basis, choosing the leaving one by the minimum ratio test."""
        direction = self._in_terms_of_basis(pattern)
        row, step = _min_ratio_test(self.uses, direction)
        self._pivot(row, pattern, direction)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.uses[row] = step

    def _in_terms_of_basis(self, pattern: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(pattern)
        return (self._inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)

    def _pivot(self, row: int, pattern: np.ndarray, direction: np.ndarray) -> None:
        pivot_row = self._inverse[row] / direction[row]
        self.prices -= (direction.sum() - 1) * pivot_row
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.patterns[row], self._inverse[row] = pattern, pivot_row


def _min_ratio_test(values: np.ndarray, direction: np.ndarray) -> tuple[int, float]:
    """Return the index of the first value to reach zero along the direction, and the step size."""
    eligible = np.flatnonzero(direction > 1e-6)
    ratios = values[eligible] / direction[eligible]
    return eligible[ratios.argmin()], ratios.min()


def _price_patterns(patterns: np.ndarray, prices: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j", patterns, prices)


def _solve_pricing_knapsack(
    lengths: np.ndarray, max_counts: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern seeded with each length, plus the best pattern overall.

    Solves a bounded knapsack by dynamic programming, with binary splitting of counts (1, 2, 4, ...).
    """
    best_values, bundles = np.zeros(capacity + 1), []
    for length_idx in np.flatnonzero(prices > _EPSILON):
        remaining, count = max_counts[length_idx], 1
        while remaining:
            size = count * lengths[length_idx]
            values_if_taken = (
                best_values[: len(best_values) - size] + count * prices[length_idx]
            )
            is_taken = np.append(
                np.zeros(size, bool), values_if_taken > best_values[size:]
            )
            np.maximum(best_values[size:], values_if_taken, out=best_values[size:])
            bundles.append((length_idx, count, size, is_taken))
            remaining -= count
            count = min(2 * count, remaining)
    patterns = np.eye(len(lengths) + 1, len(lengths))
    free_capacity = capacity - np.append(lengths, 0)
    for length_idx, count, size, is_taken in reversed(bundles):
        selected = is_taken[free_capacity]
        patterns[:, length_idx] += count * selected
        free_capacity -= size * selected
    return np.minimum(patterns, max_counts)


def _max_pattern_uses(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())


def _build_greedy_pattern(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    for length_idx in np.flatnonzero(remaining)[::-1]:
        pattern[length_idx] = min(
            remaining[length_idx], capacity // lengths[length_idx]
        )
        capacity -= pattern[length_idx] * lengths[length_idx]
    return pattern
