"""Least-squares curve fitting for a block of series.

Each curve is linear in its scale, so the optimal scale has a closed form and only the other
parameters are searched (variable projection; Golub and Pereyra, 1973). The error is a convex
quadratic in the scale, so clipping the scale to its bounds gives the exact constrained optimum.
"""

from typing import NamedTuple

import numpy as np

from defect_curves.numerics.blocks import Block, weighted_month_sums
from defect_curves.numerics.search import SearchConfig, find_global_minimum

Range = tuple[float, float]

# Relative tolerance below which two sums are treated as equal.
_FLOAT_TOLERANCE = 1e-14
# Beyond this u, a Weibull curve is below floating-point precision relative to its peak.
_DECAY_CUTOFF = 45
_SHAPE_SEARCH = SearchConfig(points=33, tolerance=1e-9)
_WIDTH_SEARCH = SearchConfig(points=193, tolerance=1e-9)


class ErrorProfile(NamedTuple):
    """SSE - sum(y^2) at the optimal scale, its derivative and that scale, per series and candidate."""

    error: np.ndarray
    slope: np.ndarray
    scale: np.ndarray


def unit_rayleigh(t: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """Evaluate the unit-area Rayleigh curve, indexed by [series, month, candidate]."""
    inv_sigma_sq = sigma[:, None, :] ** -2
    return t * inv_sigma_sq * np.exp(-0.5 * t * t * inv_sigma_sq)


def rayleigh_profile(block: Block, sigma: np.ndarray, scales: Range) -> ErrorProfile:
    """Compute the Rayleigh error profile for each series and candidate sigma."""
    t, sigma_3d = block.months, sigma[:, None, :]
    curve = unit_rayleigh(t, sigma)
    return _compute_error_profile(
        block, curve, curve * ((t / sigma_3d) ** 2 - 2) / sigma_3d, scales
    )


def fit_rayleigh(
    block: Block, sigmas: Range, scales: Range, search: SearchConfig
) -> tuple:
    """Fit a Rayleigh curve to each series and return its sigma, scale and sum of squared errors."""

    def objective(rows, sigma):
        return rayleigh_profile(block.take(rows), sigma, scales)[:2]

    sigma = find_global_minimum(objective, len(block.counts), sigmas, search)[:, None]
    scale = rayleigh_profile(block, sigma, scales).scale
    fitted = scale * unit_rayleigh(block.months, sigma)[..., 0]
    return sigma[:, 0], scale[:, 0], squared_error(block, fitted)


def fit_weibull(block: Block, shapes: Range, widths: Range, scales: Range) -> tuple:
    """Fit a Weibull curve to each series and return its shape, width, scale and SSE.

    Each candidate shape is evaluated at its optimal width, so each search is one-dimensional.
    """

    def optimize_width(sub_block: Block, shape: np.ndarray) -> np.ndarray:
        sub_block = sub_block.through(
            int(widths[1] * _DECAY_CUTOFF ** (1 / shape.min())) + 1
        )

        def objective(rows, width):
            row_shape = shape if len(shape) == 1 else shape[rows]
            curve, log_u = _unit_weibull(sub_block.months, row_shape, width)
            derivative = curve * np.expm1(log_u) * (row_shape / width)[:, None, :]
            return _compute_error_profile(
                sub_block.take(rows), curve, derivative, scales
            )[:2]

        return find_global_minimum(
            objective, len(sub_block.counts), widths, _WIDTH_SEARCH
        )[:, None]

    def evaluate_shape(
        sub_block: Block, shape: np.ndarray, width: np.ndarray
    ) -> ErrorProfile:
        curve, log_u = _unit_weibull(sub_block.months, shape, width)
        derivative = curve * (1 - log_u * np.expm1(log_u)) / shape[:, None, :]
        return _compute_error_profile(sub_block, curve, derivative, scales)

    def objective(rows, candidates):
        sub_block = block.take(rows)
        columns = np.hsplit(candidates, candidates.shape[1])
        errors, gradients, _ = zip(
            *(
                evaluate_shape(sub_block, s, optimize_width(sub_block, s))
                for s in columns
            )
        )
        return np.hstack(errors), np.hstack(gradients)

    shape = find_global_minimum(objective, len(block.counts), shapes, _SHAPE_SEARCH)[
        :, None
    ]
    width = optimize_width(block, shape)
    scale = evaluate_shape(block, shape, width).scale
    fitted = scale * _unit_weibull(block.months, shape, width)[0][..., 0]
    return shape[:, 0], width[:, 0], scale[:, 0], squared_error(block, fitted)


def squared_error(block: Block, fitted: np.ndarray) -> np.ndarray:
    """Return the sum of squared errors over the observed months of each series."""
    return (block.seen * (block.counts - fitted) ** 2).sum(axis=1)


def _unit_weibull(t: np.ndarray, shape: np.ndarray, width: np.ndarray) -> tuple:
    """Return the Weibull density shape/t * u * exp(-u) and log(u), where u = (t/width)^shape."""
    log_u = shape[:, None, :] * (np.log(t) - np.log(width)[:, None, :])
    return shape[:, None, :] / t * np.exp(log_u - np.exp(log_u)), log_u


def _compute_error_profile(
    block: Block, curve: np.ndarray, derivative: np.ndarray, scales: Range
) -> ErrorProfile:
    y_dot_curve = weighted_month_sums(block.counts, curve)
    norm_sq = weighted_month_sums(block.seen, curve * curve)
    scale = np.divide(
        y_dot_curve, norm_sq, out=np.zeros_like(y_dot_curve), where=norm_sq > 0
    ).clip(*scales)
    fitted_term = scale * weighted_month_sums(block.seen, curve * derivative)
    actual_term = weighted_month_sums(block.counts, derivative)
    # Zero the gradient where the error is flat, so rounding noise cannot make reruns disagree.
    diff = (fitted_term - actual_term) * (
        np.abs(fitted_term - actual_term) > _FLOAT_TOLERANCE * np.abs(actual_term)
    )
    return ErrorProfile(
        scale * (scale * norm_sq - 2 * y_dot_curve), 2 * scale * diff, scale
    )
