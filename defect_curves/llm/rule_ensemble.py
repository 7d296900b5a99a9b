"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) to an in-memory sample."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.1
_MIN_SAMPLES_LEAF = 2
_NEWTON_STEPS, _SWEEPS = 25, 30


class Condition(NamedTuple):
    """A threshold test on one feature: `> cut` if `above` is true, otherwise `<= cut`."""

    feature: int
    above: bool
    cut: float


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy all conditions of the rule."""
    mask = np.ones(len(features), bool)
    for feature, above, threshold in rule:
        mask &= (features[:, feature] > threshold) == above
    return mask


def generate_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Fit gradient-boosted trees and return the path to each non-root node as a candidate rule.

    Rules that match the same rows are deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    sample_size = min(n_rows, 100 + int(12 * np.sqrt(n_rows)))
    residuals = labels - labels.mean()
    rules = set()
    for _ in range(trees):
        row_indices = rng.choice(n_rows, sample_size, replace=False)
        feature_indices = rng.choice(n_features, (n_features + 1) // 2, replace=False)
        for rule, leaf_value in list(
            _grow_tree_nodes(
                features[row_indices],
                residuals[row_indices],
                feature_indices,
                (),
                depth,
            )
        ):
            rules.add(rule)
            if leaf_value is not None:
                residuals[evaluate_rule(rule, features)] -= _LEARNING_RATE * leaf_value
    rules_by_mask = {}
    for rule in sorted(rules - {()}, key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    return list(rules_by_mask.values())


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L1-regularized logistic regression and return the intercept followed by the weights.

    Minimizes the total log loss plus `penalty` * sum(|weight|). Each Newton step solves its
    penalized quadratic approximation by coordinate descent.
    """
    packed = np.packbits(np.column_stack([rule_matrix, labels > 0]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design, labels = (
        np.column_stack([np.ones(len(unique_indices)), rule_matrix[unique_indices]]),
        labels[unique_indices],
    )
    penalties = np.r_[0, np.full(rule_matrix.shape[1], penalty)]

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        weighted_design = (
            design * np.sqrt(counts * (probs * (1 - probs) + 1e-9))[:, None]
        )
        gradient = design.T @ (counts * (probs - labels))
        step = (
            _run_coordinate_descent(
                weighted_design.T @ weighted_design, gradient, weights.copy(), penalties
            )
            - weights
        )
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights + step)) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - new_loss < 1e-4 * previous_loss:
            break
    return weights


def _run_coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(_SWEEPS):
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = weights[j] * hessian[j, j] - gradient[j]
            new_weight = (rho - min(max(rho, -penalties[j]), penalties[j])) / hessian[
                j, j
            ]
            gradient += (new_weight - weights[j]) * hessian[j]
            weights[j] = new_weight
    return weights


def _grow_tree_nodes(
    features: np.ndarray,
    residuals: np.ndarray,
    feature_indices: np.ndarray,
    path: Rule,
    depth: int,
) -> Iterator[tuple[Rule, float | None]]:
    """Grow a least-squares tree, yielding each node's path and, for leaves, the mean residual."""
    split = _find_best_split(features[:, feature_indices], residuals) if depth else None
    yield path, None if split else residuals.mean()
    if split:
        feature = int(feature_indices[split[0]])
        threshold = split[1]
        for above in (False, True):
            mask = (features[:, feature] > threshold) == above
            other_conditions = (
                condition for condition in path if condition[:2] != (feature, above)
            )
            child_path = tuple(
                sorted([*other_conditions, Condition(feature, above, threshold)])
            )
            yield from _grow_tree_nodes(
                features[mask], residuals[mask], feature_indices, child_path, depth - 1
            )


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray
) -> tuple[int, float] | None:
    n_rows = len(residuals)
    if n_rows < 2 * _MIN_SAMPLES_LEAF:
        return None
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    n_left = np.arange(1, n_rows)[:, None]
    left_sums = np.cumsum((residuals - residuals.mean())[order], axis=0)[:-1]
    has_min_samples = np.minimum(n_left, n_rows - n_left) >= _MIN_SAMPLES_LEAF
    is_valid_split = has_min_samples & (np.diff(sorted_values, axis=0) > 1e-9)
    gain = np.where(
        is_valid_split, left_sums**2 * n_rows / (n_left * (n_rows - n_left)), 0
    )
    split_index, feature = np.unravel_index(gain.argmax(), gain.shape)
    if gain[split_index, feature] < 1e-9:
        return None
    return int(feature), float(
        sorted_values[split_index : split_index + 2, feature].mean()
    )
