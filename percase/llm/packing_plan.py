"""Plan sequence packing from a histogram of chunk lengths alone (Krell et al., 2021).

Runtime and plan size depend on the context window, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Each entry is (chunk lengths packed into one sequence, number of such sequences).
Plan = list[tuple[tuple[int, ...], int]]

_MAX_ENTERING_PER_STEP = 64
_GRADIENT_STEPS = 60
# Absolute gradient tolerance. Repeat counts are rounded, so a fraction of a chunk is negligible.
_TOLERANCE = 0.25
# Gradient tolerance relative to the mean chunk count per length.
_RELATIVE_TOLERANCE = 1e-4


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return a packing plan that uses every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length n, up to the window size. Repeat counts are
    rounded to the nearest integer or floored, whichever needs fewer sequences.
    """
    combinations = find_exact_fit_combinations(histogram > 0)
    repeats = non_negative_least_squares(combinations, histogram)
    roundings = np.rint(repeats), np.floor(repeats)
    plans = [_complete_plan(combinations, counts, histogram) for counts in roundings]
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _complete_plan(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Plan:
    """Apply the repeat counts, capped by the available chunks, then best-fit pack the remainder."""
    remaining, plan = histogram.copy(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = tuple(int(length) for length in combinations[index] if length)
        usage = Counter(lengths)
        count = min(
            int(repeats[index]), *(int(remaining[n]) // usage[n] for n in usage)
        )
        if count:
            plan.append((lengths, count))
            np.subtract.at(remaining, list(lengths), count)
    return plan + _pack_best_fit(remaining, len(histogram) - 1)


def find_exact_fit_combinations(present: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three present lengths that fill the window exactly.

    Unused slots are padded with 0.
    """
    window = len(present) - 1
    usable = np.append(True, present[1:])
    matches = [np.empty((0, 3), np.int64)]
    for longest in np.flatnonzero(present):
        rest = window - longest
        middle = np.arange((rest + 1) // 2, min(longest, rest) + 1)
        middle = middle[usable[middle] & usable[rest - middle]]
        matches.append(
            np.column_stack([np.full(len(middle), longest), middle, rest - middle])
        )
    return np.concatenate(matches)


def non_negative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts whose length usage best fits the histogram.

    Uses an active-set method: combinations with the steepest gradient enter the set, conjugate
    gradients solve for the active ones, and those that reach zero leave. The solution is sparse,
    so little is lost in rounding.
    """
    repeats = np.zeros(len(combinations))
    residual = histogram.astype(float)
    tolerance = max(_TOLERANCE, _RELATIVE_TOLERANCE * histogram[:-1].mean())
    while True:
        neg_grad = sum(residual[lengths] for lengths in combinations.T)
        if (
            np.where(repeats > 0, np.abs(neg_grad), neg_grad).max(initial=0)
            <= tolerance
        ):
            break
        entering = _select_steepest_disjoint(
            combinations, np.where(repeats > 0, 0, neg_grad - tolerance)
        )
        active = np.append(np.flatnonzero(repeats), entering)
        selected = combinations[active]
        current = repeats[active]
        direction = _least_squares_step(selected, residual)
        # Fall back to steepest descent, where a small enough step always reduces the error.
        for step in (
            vector * 0.5**n
            for vector in (direction, neg_grad[active])
            for n in range(12)
        ):
            updated = np.maximum(current + step, 0)
            new_residual = residual - _compute_length_usage(
                selected, updated - current, len(histogram)
            )
            if (new_residual - residual) @ (new_residual + residual) < 0:
                repeats[active], residual = updated, new_residual
                break
        else:
            break
    return repeats


def _compute_length_usage(
    combinations: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    usage = np.bincount(combinations.ravel(), np.repeat(repeats, 3), size)
    usage[0] = 0
    return usage


def _select_steepest_disjoint(
    combinations: np.ndarray, neg_grad: np.ndarray
) -> np.ndarray:
    candidates = np.flatnonzero(neg_grad > 0)
    candidates = candidates[np.argsort(-neg_grad[candidates])][
        : 64 * _MAX_ENTERING_PER_STEP
    ]
    used_lengths, entering = set(), []
    for index, lengths in zip(
        candidates.tolist(), combinations[candidates].tolist(), strict=True
    ):
        if used_lengths.isdisjoint(lengths) and len(entering) < _MAX_ENTERING_PER_STEP:
            used_lengths.update(filter(None, lengths))
            entering.append(index)
    return np.array(entering, np.int64)


def _least_squares_step(combinations: np.ndarray, residual: np.ndarray) -> np.ndarray:
    step = np.zeros(len(combinations))
    direction = neg_grad = residual[combinations].sum(axis=1)
    for _ in range(_GRADIENT_STEPS):
        grad_norm_sq = neg_grad @ neg_grad
        if grad_norm_sq < 1e-9:
            break
        usage_delta = _compute_length_usage(combinations, direction, len(residual))
        step_size = grad_norm_sq / (usage_delta @ usage_delta)
        step = step + step_size * direction
        residual = residual - step_size * usage_delta
        neg_grad = residual[combinations].sum(axis=1)
        direction = neg_grad + (neg_grad @ neg_grad) / grad_norm_sq * direction
    return step


def _pack_best_fit(histogram: np.ndarray, window: int) -> Plan:
    """Pack chunks using best-fit decreasing, placing chunks of equal length in bulk."""
    by_capacity: list[Plan] = [[] for _ in range(window + 1)]
    by_capacity[window].append(((), int(histogram.sum())))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                free for free in range(length, window + 1) if by_capacity[free]
            )
            lengths, count = by_capacity[capacity].pop()
            per_seq = min(capacity // length, remaining)
            filled = min(count, remaining // per_seq)
            if filled < count:
                by_capacity[capacity].append((lengths, count - filled))
            by_capacity[capacity - per_seq * length].append(
                (lengths + (length,) * per_seq, filled)
            )
            remaining -= per_seq * filled
    return [entry for entries in by_capacity[:window] for entry in entries]
