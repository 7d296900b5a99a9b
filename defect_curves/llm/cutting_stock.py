"""Column generation solver for the cutting-stock problem on a histogram of widths.

A pattern gives the number of items of each width in one bin. The linear program (Gilmore and
Gomory, 1961) chooses how often to use each pattern. Its size depends on the number of distinct
widths, not on the number of items.
"""

from bisect import bisect_right

import numpy as np

_OPTIMALITY_GAP = 1e-7
_EPSILON = 1e-9
_TIE_TOLERANCE = 1e-12
_MAX_PRICING_ROUNDS = 300
_PIVOTS_PER_PRICING = 40
# Weight of the best duals so far when pricing columns. This damps oscillation (Wentges, 1997).
_DUAL_SMOOTHING = 0.9


def merge_widths(
    widths: np.ndarray, demand: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a histogram of ascending widths to at most `max_buckets` by rounding widths up.

    Each step picks the bucket that adds the least padding when merged into the next wider one, so
    frequent widths stay exact.
    """
    demand = demand.copy()
    while len(widths) > max_buckets:
        merge_idx = (demand[:-1] * np.diff(widths)).argmin()
        demand[merge_idx + 1] += demand[merge_idx]
        widths = np.delete(widths, merge_idx)
        demand = np.delete(demand, merge_idx)
    return widths, demand


def plan_patterns(
    widths: np.ndarray, demand: np.ndarray, capacity: int, slack: float = 0.0
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that cover the demand exactly.

    The fractional solution is rounded down, then up where the remaining demand allows. The residual
    demand is less than one bin per width, and is packed with best-fit decreasing.
    """
    if not len(widths):
        return []
    patterns, usage = solve_relaxation(widths, demand, capacity, slack)
    remaining, bin_counts = demand.copy(), np.zeros(len(usage), np.int64)
    for target_counts in (np.floor(usage + 1e-3), np.ceil(usage - 1e-3)):
        for i in np.argsort(bin_counts - usage, kind="stable"):
            in_pattern = patterns[i] > 0
            extra_bins = min(
                int(target_counts[i]) - bin_counts[i],
                (remaining[in_pattern] // patterns[i][in_pattern]).min(),
            )
            bin_counts[i] += extra_bins
            remaining -= extra_bins * patterns[i]
    rounded = [
        (pattern, int(count)) for pattern, count in zip(patterns, bin_counts) if count
    ]
    return rounded + [
        (pattern, 1) for pattern in _pack_best_fit(widths, remaining, capacity)
    ]


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int, slack: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Returns the patterns, one per row, and their fractional usage. Every intermediate solution
    covers the demand. The search stops once the bin count is within `slack` of a lower bound, or
    after a fixed number of pricing rounds.
    """
    num_widths = len(widths)
    # Perturb the demand slightly to prevent cycling on degenerate solutions.
    demand = demand + 1e-6 * np.random.default_rng(0).random(num_widths)
    patterns, usage = _build_initial_basis(widths, demand, capacity)
    basis_inv = np.linalg.inv(patterns)
    # Feasible duals, under which no pattern's value exceeds one bin, give a lower bound.
    best_duals = widths / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        duals = basis_inv.sum(axis=1)
        smoothed_duals = _DUAL_SMOOTHING * best_duals + (1 - _DUAL_SMOOTHING) * duals
        candidates = solve_pricing_knapsack(widths, smoothed_duals, capacity)
        smoothed_duals /= (candidates @ smoothed_duals).max()
        best_duals = max(best_duals, smoothed_duals, key=demand.dot)
        if usage.sum() <= (1 + _OPTIMALITY_GAP) * (best_duals @ demand) + slack:
            break
        for _ in range(_PIVOTS_PER_PRICING):
            entering = candidates[(candidates @ duals).argmax()]
            gain = entering @ duals - 1
            nonzero_idx = np.flatnonzero(entering)
            if gain < _EPSILON:
                break
            direction = entering[nonzero_idx] @ basis_inv[nonzero_idx]
            eligible_idx = np.flatnonzero(direction > 1e-7)
            leaving = eligible_idx[
                (usage[eligible_idx] / direction[eligible_idx]).argmin()
            ]
            pivot_col = basis_inv[:, leaving] / direction[leaving]
            step = usage[leaving]
            step /= direction[leaving]
            direction[leaving] -= 1
            affected_rows = np.flatnonzero(np.abs(pivot_col) > 1e-12)
            basis_inv[affected_rows] -= np.outer(pivot_col[affected_rows], direction)
            usage = np.maximum(usage - step * direction, 0)
            duals -= gain * pivot_col
            patterns[leaving] = entering
    return patterns, usage


def solve_pricing_knapsack(
    widths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each width, return the highest-value pattern that contains it.

    Solves an unbounded knapsack by dynamic programming. `widths` must be in ascending order.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for i, (width, value) in enumerate(zip(widths.tolist(), duals.tolist())):
        if value <= 0 or value < best_value[width] - _TIE_TOLERANCE:
            continue
        # Adding items in groups of 1, 2, 4, ... covers every count. Ties go to the wider item,
        # which favours patterns with fewer items.
        while width <= capacity:
            candidate_value = best_value[:-width] + value
            last_item[width:][
                candidate_value >= best_value[width:] - _TIE_TOLERANCE
            ] = i
            np.maximum(best_value[width:], candidate_value, out=best_value[width:])
            width, value = 2 * width, 2 * value
    patterns = np.eye(len(widths))
    free_space = capacity - widths
    while (active_rows := np.flatnonzero(last_item[free_space] >= 0)).size:
        added_items = last_item[free_space[active_rows]]
        patterns[active_rows, added_items] += 1
        free_space[active_rows] -= widths[added_items]
    return patterns


def _build_initial_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build patterns greedily, widest item first, using each until one of its widths runs out."""
    patterns = np.zeros((len(widths), len(widths)), np.int64)
    usage = np.zeros(len(widths))
    remaining = demand.copy()
    available_widths = widths.tolist()
    width_to_idx = {width: i for i, width in enumerate(available_widths)}
    for row, pattern in enumerate(patterns):
        free_space = capacity
        while num_fitting := bisect_right(available_widths, free_space):
            width = available_widths[num_fitting - 1]
            pattern[width_to_idx[width]], free_space = divmod(free_space, width)
        nonzero_idx = np.flatnonzero(pattern)
        limiting_idx = nonzero_idx[
            (remaining[nonzero_idx] / pattern[nonzero_idx]).argmin()
        ]
        usage[row] = max(0.0, remaining[limiting_idx] / pattern[limiting_idx])
        remaining -= usage[row] * pattern
        available_widths.remove(widths[limiting_idx])
    return patterns, usage


def _pack_best_fit(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[np.ndarray]:
    patterns, free_space = [], np.empty(0, np.int64)
    for i in np.flatnonzero(demand)[::-1]:
        remaining = demand[i]
        while remaining:
            if not (free_space >= widths[i]).any():
                patterns.append(np.zeros(len(widths), np.int64))
                free_space = np.append(free_space, capacity)
            best_bin = np.where(
                free_space >= widths[i], free_space, capacity + 1
            ).argmin()
            num_packed = min(remaining, free_space[best_bin] // widths[i])
            patterns[best_bin][i] += num_packed
            free_space[best_bin] -= num_packed * widths[i]
            remaining -= num_packed
    return patterns
