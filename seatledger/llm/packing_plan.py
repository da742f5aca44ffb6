"""Select packing patterns for a histogram of chunk lengths using non-negative least squares.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination"
(2021). The cost depends on the sequence capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np

_PRICING_ROUNDS = 30
_GRADIENT_STEPS = 150


class PackingPattern(NamedTuple):
    """The chunk `lengths` in one sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns with exactly `histogram[n]` slots of length n; the last n is the capacity."""
    candidates = enumerate_full_patterns(histogram)
    fitted, residual = _round_repeat_counts(
        candidates, fit_repeat_counts(candidates, histogram), histogram
    )
    return fitted + _best_fit_decreasing(residual)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all zero-padded patterns of up to three observed lengths that exactly fill a sequence."""
    capacity = len(histogram) - 1
    is_available = np.r_[True, histogram[1:] > 0]
    lengths = np.flatnonzero(is_available).astype(np.int32)
    patterns = []
    for shortest in lengths[lengths * 3 <= capacity]:
        middle = lengths[(lengths >= shortest) & (lengths * 2 <= capacity - shortest)]
        middle = middle[is_available[capacity - shortest - middle]]
        patterns.append(
            np.stack(
                [capacity - shortest - middle, middle, np.full_like(middle, shortest)],
                1,
            )
        )
    return np.concatenate(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise weighted squared error against `histogram`.

    Slot count errors are weighted by length, since short chunks are easy to place afterwards.
    Patterns enter the working set based on their gradient and leave it when their count is zero.
    This keeps the solution sparse and the rounding error small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    repeats = np.zeros(len(patterns))
    working_set = np.flatnonzero(patterns[:, 2] == 0)
    for _ in range(_PRICING_ROUNDS):
        repeats[working_set] = _run_gradient_descent(
            patterns[working_set], repeats[working_set], histogram, weights
        )
        working_set = working_set[repeats[working_set] > 0]
        errors = weights * (
            _count_slots(patterns[working_set], repeats[working_set], len(weights))
            - histogram
        )
        gradient = errors[patterns].sum(axis=1)
        gradient[working_set] = 0
        candidates = np.flatnonzero(gradient < -1e-3)
        if not len(candidates):
            break
        for lengths in patterns[candidates].T:
            min_gradient = np.zeros(len(weights))
            np.minimum.at(min_gradient, lengths, gradient[candidates])
            working_set = np.union1d(
                working_set, candidates[gradient[candidates] == min_gradient[lengths]]
            )
    return repeats


def _count_slots(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), size)


def _run_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, with steps bounded by the Hessian's row sums."""
    columns = np.ascontiguousarray(patterns.T, np.int64)
    curvature = (
        weights * _count_slots(patterns, np.ones(len(patterns)), len(weights))
    )[columns].sum(0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        errors = weights * (_count_slots(patterns, lookahead, len(weights)) - histogram)
        updated = np.maximum(lookahead - errors[columns].sum(0) / curvature, 0)
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def _round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], list[int]]:
    """Round repeat counts down, then up by largest remainder, limited by the available chunks.

    Returns the patterns and a histogram of the unassigned chunks.
    """
    remaining = histogram.tolist()
    active = np.flatnonzero(repeats)
    requests = [(index, int(repeats[index])) for index in active]
    requests += [
        (index, 1)
        for index in active[np.argsort(-(repeats[active] % 1), kind="stable")]
    ]
    allocated = Counter()
    for index, requested in requests:
        lengths = tuple(length for length in patterns[index].tolist() if length)
        count = min(
            requested,
            *(remaining[length] // lengths.count(length) for length in lengths)
        )
        allocated[lengths] += count
        for length in lengths:
            remaining[length] -= count
    return [
        PackingPattern(lengths, count) for lengths, count in allocated.items() if count
    ], remaining


def _best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Run best-fit decreasing on groups of identical sequences instead of one chunk at a time."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, PackingPattern]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_idx = bisect_left(bins, length, key=itemgetter(0))
            empty_bin = (capacity, PackingPattern((), remaining))
            free_space, (lengths, repeats) = (
                bins.pop(best_idx) if best_idx < len(bins) else empty_bin
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            extended = PackingPattern(lengths + (length,) * per_sequence, num_filled)
            insort(
                bins, (free_space - per_sequence * length, extended), key=itemgetter(0)
            )
            if lengths and num_filled < repeats:
                insort(
                    bins,
                    (free_space, PackingPattern(lengths, repeats - num_filled)),
                    key=itemgetter(0),
                )
    return [pattern for _, pattern in bins]
