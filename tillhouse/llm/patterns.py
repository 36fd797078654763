"""Planning sequence packing from the length histogram alone (after Krell et al., 2021).

A pattern lists the lengths that share a sequence. Patterns of up to three lengths that fill a
sequence exactly are enumerated, and non-negative least squares finds the repeat counts that
reproduce the histogram. The counts are rounded, and the remaining pieces are packed with best-fit
decreasing. The cost depends on the capacity, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

Pattern = tuple[int, ...]

# About capacity**2 / 12 patterns fill a sequence. Above this limit, the triples are subsampled.
_MAX_PATTERNS = 400_000
# Number of times the solver expands its working set of patterns, and gradient steps per round.
_MAX_WORKING_SET_ROUNDS = 30
_GRADIENT_STEPS = 150


def plan_packing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return patterns and repeat counts that cover exactly ``histogram[n]`` pieces of length n.

    The histogram is indexed by length, from 0 up to the capacity. ``histogram[0]`` must be zero.
    """
    remaining = np.array(histogram, np.int64)
    patterns = enumerate_full_patterns(remaining)
    repeats = fit_repeat_counts(patterns, remaining)
    plan = []
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 0.5)]:
        pattern = patterns[idx][patterns[idx] > 0]
        lengths, copies = np.unique(pattern, return_counts=True)
        count = min(round(repeats[idx]), int((remaining[lengths] // copies).min()))
        if count:
            remaining[lengths] -= count * copies
            plan.append((tuple(pattern.tolist()), count))
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return descending triples of observed lengths that sum to the capacity; 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    patterns = [np.zeros((0, 3), np.int64)]
    stride = capacity**2 // (12 * _MAX_PATTERNS) + 1
    for shortest in np.flatnonzero(is_present[: capacity // 3 + 1])[::stride]:
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        triples = np.column_stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        patterns.append(triples[is_present[triples].all(axis=1)])
    return np.concatenate(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the squared per-length residuals, in tokens.

    Few patterns are needed, so the problem is solved on a working set. Each round adds the
    patterns that would reduce the error most, which keeps the counts large enough to round.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    repeats = np.zeros(len(patterns))
    for _ in range(_MAX_WORKING_SET_ROUNDS):
        active = np.flatnonzero(repeats)
        residual = histogram - _coverage(
            patterns[active], repeats[active], len(histogram)
        )
        gains = (weights * residual)[patterns].sum(axis=1)
        max_gains = np.zeros(len(histogram))
        np.maximum.at(max_gains, patterns.ravel(), np.repeat(gains, 3))
        is_candidate = (gains > 1e-9) & (gains >= max_gains[patterns].min(axis=1))
        working_set = np.flatnonzero(is_candidate | (repeats > 0))
        repeats[working_set] = _projected_gradient_descent(
            patterns[working_set], repeats[working_set], histogram, weights
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack with best-fit decreasing, filling all sequences with the same pattern in one step."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, Pattern, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            idx = bisect_left(groups, (length,))
            free_space, pattern, count = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(count, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    pattern + (length,) * copies,
                    num_filled,
                ),
            )
            if pattern and num_filled < count:
                insort(groups, (free_space, pattern, count - num_filled))
            remaining -= copies * num_filled
    return [(pattern, count) for _, pattern, count in groups]


def _coverage(
    patterns: np.ndarray, repeats: np.ndarray, num_lengths: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), num_lengths)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling steps by per-pattern curvature bounds."""
    num_lengths = len(histogram)
    curvature = (weights * _coverage(patterns, np.ones(len(patterns)), num_lengths))[
        patterns
    ].sum(axis=1)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        residual = histogram - _coverage(patterns, lookahead, num_lengths)
        updated = np.maximum(
            lookahead + (weights * residual)[patterns].sum(axis=1) / curvature, 0
        )
        lookahead = updated + (updated - repeats) * step / (step + 3)
        repeats = updated
    return repeats
