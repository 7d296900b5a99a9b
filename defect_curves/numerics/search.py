"""Global minimization over one bounded parameter, vectorized across many problems."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Takes problem indices and one row of parameter values per problem, or a single shared row.
# Returns the error at those values and its derivative.
Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class SearchConfig(NamedTuple):
    """Settings for the search: log-spaced grid `points` and relative bracket width `tolerance`."""

    points: int
    tolerance: float


def find_global_minimum(
    objective: Objective,
    num_problems: int,
    bounds: tuple[float, float],
    search: SearchConfig,
) -> np.ndarray:
    """Return the parameter that minimizes each problem's error, taking the smallest on ties.

    Fit errors often have several local minima, so every one that could be global is refined.
    """
    grid = np.geomspace(*bounds, search.points)
    errors, gradients = objective(np.arange(num_problems), grid[None, :])
    rows, bracket_idx = _bracket_candidate_minima(grid, errors, gradients)
    minima = _refine_brackets(
        objective,
        rows,
        grid[bracket_idx],
        gradients[rows[:, None], bracket_idx],
        search,
    )
    if len(rows) == num_problems:
        return minima
    order = np.lexsort((objective(rows, minima[:, None])[0][:, 0], rows))
    return minima[order[np.searchsorted(rows, np.arange(num_problems))]]


def _bracket_candidate_minima(
    grid: np.ndarray, errors: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the problem index and the two grid indices that bracket each candidate minimum.

    The two grid indices are equal for a minimum at a bound.
    """
    padding = np.ones((len(gradients), 1), bool)
    is_decreasing = np.hstack([padding, gradients < 0, ~padding])
    rows, upper_idx = np.nonzero(is_decreasing[:, :-1] & ~is_decreasing[:, 1:])
    bracket_idx = np.clip(upper_idx[:, None] + [-1, 0], 0, len(grid) - 1)

    bracket_error = errors[rows[:, None], bracket_idx].min(axis=1)
    max_improvement = (
        np.abs(gradients[rows[:, None], bracket_idx]).sum(axis=1)
        * np.diff(grid[bracket_idx])[:, 0]
    )
    best_error = np.minimum.reduceat(
        bracket_error, np.searchsorted(rows, np.arange(len(gradients)))
    )
    is_pruned = bracket_error - max_improvement > best_error[rows]
    return rows[~is_pruned], bracket_idx[~is_pruned]


def _refine_brackets(
    objective: Objective,
    rows: np.ndarray,
    brackets: np.ndarray,
    gradients: np.ndarray,
    search: SearchConfig,
) -> np.ndarray:
    """Find the root of the derivative within each bracket.

    The derivative's sign stays reliable long after error differences are lost to rounding.
    Probing on both sides of the secant estimate usually converges quadratically, and probing the
    midpoint guarantees that the bracket is at least halved.
    """
    while True:
        is_unconverged = (
            brackets[:, 1] - brackets[:, 0] > search.tolerance * brackets[:, 1]
        )
        active = np.flatnonzero(is_unconverged & (gradients[:, 1] > 0))
        if not len(active):
            return _secant_root(brackets, gradients)
        low, high = brackets[active].T
        estimate = _secant_root(brackets[active], gradients[active])
        margin = (high - low) ** 2 / high
        probes = np.sort(
            np.clip(
                [estimate - margin, estimate + margin, (low + high) / 2], low, high
            ).T
        )
        points = np.column_stack([low, probes, high])
        probe_gradients = objective(rows[active], probes)[1]
        point_gradients = np.column_stack(
            [gradients[active, 0], probe_gradients, gradients[active, 1]]
        )
        sign_change_idx = np.arange(len(active))[:, None], np.argmin(
            point_gradients < 0, axis=1
        )[:, None] + [-1, 0]
        brackets[active], gradients[active] = (
            points[sign_change_idx],
            point_gradients[sign_change_idx],
        )


def _secant_root(brackets: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Estimate the derivative's root by linear interpolation between the bracket endpoints."""
    gradient_diff = gradients[:, 1] - gradients[:, 0]
    is_valid = (gradient_diff > 0) & (gradient_diff < np.inf)
    fraction = np.divide(
        -gradients[:, 0],
        gradient_diff,
        out=np.zeros(len(gradient_diff)),
        where=is_valid,
    )
    return brackets[:, 0] + fraction * (brackets[:, 1] - brackets[:, 0])
