"""Fit a sum of two Rayleigh curves, the second with a delayed onset, to a block of series."""

import numpy as np

from defect_curves.numerics.blocks import Block, weighted_month_sums
from defect_curves.numerics.curves import Range, unit_rayleigh

FIT_FIELDS = ("sse", "onset_2", "sigma_1", "scale_1", "sigma_2", "scale_2")
_SSE, _ONSET, _SIGMAS = 0, 1, [2, 4]

_GRID_POINTS = 16
_TRIAL_CELLS = 16_384


def fit_two_waves(block: Block, sigmas: Range) -> np.ndarray:
    """Return the `FIT_FIELDS` of each series' best two-wave fit; SSE is infinite if none exists.

    Like a project, a wave must start in a month with defects. Each such month is evaluated as a
    candidate onset on a coarse grid over both sigmas, and every candidate is then refined.
    """
    grid = np.geomspace(*sigmas, _GRID_POINTS)[None, :]
    fits = np.ones((len(FIT_FIELDS), *block.counts.shape))
    fits[_SSE] = np.inf
    for onset_idx in np.flatnonzero(block.counts[:, 1:].any(axis=0)) + 1:
        rows = np.flatnonzero(block.counts[:, onset_idx])
        fits[:, rows, onset_idx] = _find_best_sigma_pair(
            block.take(rows), np.array([onset_idx + 1]), grid, grid
        )

    candidates = np.argwhere(np.isfinite(fits[_SSE]))
    batch_size = max(1, _TRIAL_CELLS // block.counts.shape[1])
    for start in range(0, len(candidates), batch_size):
        rows, onset_indices = candidates[start : start + batch_size].T
        fits[:, rows, onset_indices] = _refine_sigmas(
            block.take(rows), fits[:, rows, onset_indices], sigmas
        )
    return fits[:, np.arange(len(block.counts)), fits[_SSE].argmin(axis=1)]


def _refine_sigmas(block: Block, fits: np.ndarray, sigmas: Range) -> np.ndarray:
    """Refine both sigmas locally, rescan the full range of each, then refine again.

    On the coarse grid, the error from a large wave can mask the optimal sigma of a small one.
    """
    grid_ratio = (sigmas[1] / sigmas[0]) ** (1 / (_GRID_POINTS - 1))

    def refine_locally(fits: np.ndarray, levels: range) -> np.ndarray:
        for level in levels:
            multipliers = grid_ratio ** (np.linspace(-1, 1, 5) / 2**level)
            sigma_1, sigma_2 = (
                np.clip(sigma[:, None] * multipliers, *sigmas)
                for sigma in fits[_SIGMAS]
            )
            fits = _find_best_sigma_pair(block, fits[_ONSET], sigma_1, sigma_2)
        return fits

    fits = refine_locally(fits, range(4))
    full_grid = np.tile(np.geomspace(*sigmas, 2 * _GRID_POINTS), (len(block.counts), 1))
    for wave in range(2):
        candidates = [sigma[:, None] for sigma in fits[_SIGMAS]]
        candidates[wave] = np.hstack([candidates[wave], full_grid])
        fits = _find_best_sigma_pair(block, fits[_ONSET], *candidates)
    return refine_locally(fits, range(1, 10))


def _find_best_sigma_pair(
    block: Block, onset: np.ndarray, sigma_1: np.ndarray, sigma_2: np.ndarray
) -> np.ndarray:
    """Return the best fit over all candidate sigma pairs for which both scales are positive.

    The second wave must peak within the series, since its total is not identifiable while it is
    still rising.
    """
    curve_1 = unit_rayleigh(block.months, sigma_1)
    curve_2 = unit_rayleigh(
        np.maximum(block.months - onset[:, None, None] + 1, 0), sigma_2
    )
    rhs_1 = weighted_month_sums(block.counts, curve_1)
    rhs_2 = weighted_month_sums(block.counts, curve_2)
    rhs_1 = rhs_1[:, :, None]
    rhs_2 = rhs_2[:, None, :]
    gram_11 = weighted_month_sums(block.seen, curve_1 * curve_1)[:, :, None]
    gram_22 = weighted_month_sums(block.seen, curve_2 * curve_2)[:, None, :]
    gram_12 = (curve_1 * block.seen[:, :, None]).swapaxes(1, 2) @ curve_2

    # Solve the 2x2 normal equations for the two scales.
    determinant = gram_11 * gram_22 - gram_12**2
    determinant[determinant <= 1e-9 * gram_11 * gram_22] = np.inf
    scale_1 = (rhs_1 * gram_22 - rhs_2 * gram_12) / determinant
    scale_2 = (rhs_2 * gram_11 - rhs_1 * gram_12) / determinant
    explained_ss = scale_1 * rhs_1 + scale_2 * rhs_2

    onset = onset[:, None, None]
    sigma_1 = sigma_1[:, :, None]
    sigma_2 = sigma_2[:, None, :]
    has_peaked = onset - 1 + sigma_2 <= block.seen.sum(axis=1)[:, None, None]
    explained_ss[~((scale_1 > 0) & (scale_2 > 0) & (onset > 1) & has_peaked)] = -np.inf
    rows = np.arange(len(explained_ss))
    i, j = np.divmod(
        explained_ss.reshape(len(rows), -1).argmax(axis=1), explained_ss.shape[2]
    )
    fields = (onset, sigma_1, scale_1, sigma_2, scale_2)
    sse = np.maximum((block.counts**2).sum(axis=1) - explained_ss[rows, i, j], 0)
    return np.array(
        [sse, *(np.broadcast_to(f, explained_ss.shape)[rows, i, j] for f in fields)]
    )
