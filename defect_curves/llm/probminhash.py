"""Weighted word shingles, ProbMinHash signatures and exact similarity.

The similarity is the probability Jaccard index (Moulton and Jiang, 2018). It equals the ordinary
Jaccard index for texts in which no shingle repeats. The signature follows Ertl (2020).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 generator constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_SHIFT_1 = np.uint64(30)
_SHIFT_2 = np.uint64(27)
_SHIFT_3 = np.uint64(31)

_COLUMN_BATCH_SIZE = 4096


class Shingles(NamedTuple):
    """Distinct shingle hashes in ascending order, with weights normalized to sum to 1."""

    keys: np.ndarray
    weights: np.ndarray


def weighted_shingles(text: str, shingle_size: int) -> Shingles:
    """Hash the lowercased word n-grams of length `shingle_size`, weighted by 1 + ln(frequency).

    Shorter text, including empty text, is padded to a single shingle.
    """
    words = text.lower().encode().split()
    words += [b""] * (shingle_size - len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = len(words) - shingle_size + 1
    keys = hashes[:n_shingles]
    for offset in range(1, shingle_size):
        keys = keys * _GAMMA + hashes[offset : offset + n_shingles]
    keys, frequencies = np.unique(keys, return_counts=True)
    weights = 1 + np.log(frequencies)
    return Shingles(keys, weights / weights.sum())


def generate_poisson_arrivals(
    keys: np.ndarray, start: int, n_steps: int, n_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return inter-arrival times and registers for each key's Poisson process from step `start`."""
    bits = (
        keys
        + (np.arange(start + 1, start + n_steps + 1, dtype=np.uint64) * _GAMMA)[:, None]
    )
    bits = (bits ^ (bits >> _SHIFT_1)) * _MIX_1
    bits = (bits ^ (bits >> _SHIFT_2)) * _MIX_2
    halves = (bits ^ (bits >> _SHIFT_3)).view(np.uint32)
    return -np.log((halves[:, 1::2] + 0.5) / 2.0**32), halves[:, ::2] % np.uint32(
        n_registers
    )


def compute_signature(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature: the earliest-arriving shingle for each register.

    A shingle's arrival rate is its weight, so the probability that two texts match on a register
    equals their similarity. A shingle is pruned once it can no longer lower any register's minimum.
    """
    keys, weights = shingles
    min_times = np.full(n_registers, np.inf)
    signature = np.zeros(n_registers, np.uint64)
    elapsed, steps_done = np.zeros(len(keys)), 0
    n_steps = math.ceil(n_registers * (math.log(n_registers) + 1) / len(keys))
    while len(keys):
        intervals, registers = generate_poisson_arrivals(
            keys, steps_done, n_steps, n_registers
        )
        arrival_times = elapsed + np.cumsum(intervals, axis=0) / weights
        np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
        step_indices, key_indices = np.nonzero(arrival_times == min_times[registers])
        signature[registers[step_indices, key_indices]] = keys[key_indices]
        is_active = arrival_times[-1] < min_times.max()
        keys = keys[is_active]
        weights = weights[is_active]
        elapsed = arrival_times[-1][is_active]
        steps_done = steps_done + n_steps
        n_steps = n_steps + 2
    return signature


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Split a signature into equal-sized LSH bands and hash each to a 64-bit key."""
    bands = signature.reshape(n_bands, -1)
    multipliers = np.cumprod(np.full(bands.shape[1], _MIX_1))
    return (bands @ multipliers + np.arange(n_bands, dtype=np.uint64)).view(np.int64)


def similarity(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard index of two weighted shingle sets.

    This is the sum over shared shingles i of 1 / sum_j max(x_j/x_i, y_j/y_i), evaluated by
    sorting on x/y.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    x = left.weights[left_indices]
    y = right.weights[right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bounds(shingle_sets: Sequence[Shingles]) -> np.ndarray:
    """Return a matrix of pairwise similarity upper bounds, which are tight if no shingle repeats.

    If shared shingles make up fractions a and b of two texts' weight, the bound is
    1 / (1/a + 1/b - 1).
    """
    keys = np.concatenate([shingles.keys for shingles in shingle_sets])
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    equals_prev = np.r_[False, is_duplicate]
    equals_next = np.r_[is_duplicate, False]
    columns = (np.cumsum(equals_next & ~equals_prev) - 1)[equals_prev | equals_next]
    order = order[equals_prev | equals_next]
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles.keys) for shingles in shingle_sets]
    )[order]
    weights = np.concatenate([shingles.weights for shingles in shingle_sets])[order]

    shared_weight = np.full((len(shingle_sets), len(shingle_sets)), 1e-30)
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    for batch_start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        block = np.zeros(
            (len(shingle_sets), min(_COLUMN_BATCH_SIZE, n_columns - batch_start))
        )
        block[rows[batch], columns[batch] - batch_start] = weights[batch]
        shared_weight += block @ np.sign(block).T
    return 1 / (1 / shared_weight + 1 / shared_weight.T - 1)
