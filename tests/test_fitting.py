"""Curve-fitting tests on series with known results, plus property-based solver tests."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from defect_curves.numerics.blocks import iter_dense_blocks
from defect_curves.numerics.curves import fit_rayleigh, fit_weibull
from defect_curves.operators.fitting import (
    FREE_SCALE_BOUNDS,
    CAPPED_BOUNDS,
    QUICK_SEARCH,
    THOROUGH_SEARCH,
    UNCAPPED_BOUNDS,
    Bounds,
    validate_and_fit_counts,
)
from tests import brute_force
from tests.compare import assert_rows_equal

CLEAN_COUNTS = [12, 22, 28, 30, 29, 24, 19, 14, 9, 5, 3, 2, 1]
SERIES = {
    "clean": CLEAN_COUNTS,
    "large": [10 * count for count in CLEAN_COUNTS],
    "ramp": list(range(1, 13)),
    "two_minima": [
        60,
        4,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        9,
        9,
        9,
        9,
        8,
        8,
        7,
        6,
        5,
        4,
        3,
        2,
        1,
    ],
    "exact": [3, 1],
    "spike": [9, 0, 0, 0, 0, 1],
    "single": [5],
}

series_strategy = st.lists(
    st.one_of(st.just(0), st.integers(0, 9), st.integers(0, 3000)),
    min_size=1,
    max_size=70,
).filter(any)
hypothesis_settings = settings(max_examples=200, deadline=None, database=None)


def fit_rows(spark, rows, bounds=CAPPED_BOUNDS):
    counts_df = spark.createDataFrame(
        rows, "name string, rel_month bigint, defects double"
    )
    return validate_and_fit_counts(counts_df, ["name"], bounds)


def fit_named_series(spark, names, bounds=CAPPED_BOUNDS):
    rows = [
        (name, t, float(y)) for name in names for t, y in enumerate(SERIES[name], 1)
    ]
    return fit_rows(spark, rows, bounds)


def run_solver(batch, solver, *solver_args) -> np.ndarray:
    counts = pa.array(
        [list(enumerate(y, 1)) for y in batch], pa.map_(pa.int64(), pa.float64())
    )
    results = {}
    for indices, block in iter_dense_blocks(counts, np.array([len(y) for y in batch])):
        results.update(zip(indices, np.transpose(solver(block, *solver_args))))
    return np.array([results[index] for index in range(len(batch))])


def fit_rayleigh_batch(
    batch, bounds=CAPPED_BOUNDS, search=THOROUGH_SEARCH
) -> np.ndarray:
    return run_solver(batch, fit_rayleigh, bounds.sigma, bounds.scale, search)


def test_known_fits_with_capped_bounds(spark):
    assert_rows_equal(
        fit_named_series(spark, SERIES).select(
            "name", "sigma", "scale", "sse", "fit_status"
        ),
        [
            ("clean", 4.01259, 199.727, 1.0120, "ok"),
            ("large", 3.45091, 1000.0, 101389.5061, "at_bound"),
            ("ramp", 30.87552, 1000.0, 0.2955, "at_bound"),
            ("two_minima", 0.66443, 82.210, 859.9588, "ok"),
            ("exact", 0.91497, 4.5636, 0.0, "ok"),
            ("spike", None, None, 1.0, "unidentified"),
            ("single", None, None, 0.0, "unidentified"),
        ],
        rel=1e-5,
        absolute=1e-4,
    )


def test_known_fits_with_uncapped_bounds(spark):
    fits = fit_named_series(spark, ["large", "ramp"], UNCAPPED_BOUNDS)
    assert_rows_equal(
        fits.select("name", "sigma", "scale", "fit_status"),
        [("large", 4.01259, 1997.270, "ok"), ("ramp", 50.0, 2546.888, "at_bound")],
        rel=1e-5,
    )


def test_handles_extreme_months_and_counts(spark):
    rows = [("far", t, float(y)) for t, y in enumerate(CLEAN_COUNTS, 1)] + [
        ("far", 2**63 - 1, 3.0)
    ]
    rows += [
        ("only_far", 10**12, 5.0),
        ("huge", 1, 1e308),
        ("huge", 2, 1e308),
        ("huge", 2, 1e308),
    ]
    fits = {row["name"]: row for row in fit_rows(spark, rows).collect()}
    expected = brute_force.fit((*CLEAN_COUNTS, *[0] * 200, 3))
    assert (fits["far"].sigma, fits["far"].sse) == pytest.approx(
        (expected.sigma, expected.sse)
    )
    assert (fits["far"].max_month, fits["far"].observed) == (
        2**63 - 1,
        sum(CLEAN_COUNTS) + 3,
    )
    assert fits["only_far"].fit_status == "unidentified"
    assert fits["huge"].max_month == 2


def test_handles_curve_underflow_at_low_bounds(spark):
    fit = fit_named_series(
        spark, ["clean"], Bounds(sigma=(0.001, 3.0), scale=(0.0, 1e6))
    ).first()
    assert (fit.sigma, fit.fit_status) == (3.0, "at_bound")


@pytest.mark.parametrize(
    "bounds", [{"sigma": (0, 1)}, {"sigma": (2, 1)}, {"scale": (-1, 1)}]
)
def test_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        Bounds(**bounds)


@hypothesis_settings
@given(series_strategy, st.sampled_from([CAPPED_BOUNDS, UNCAPPED_BOUNDS]))
def test_solver_is_no_worse_than_brute_force(y, bounds):
    min_sse = brute_force.fit(tuple(y), bounds.scale[1]).sse
    assert fit_rayleigh_batch([y], bounds)[0, 2] <= min_sse + 1e-12 * np.dot(y, y)


@hypothesis_settings
@given(series_strategy)
def test_quick_search_is_within_tolerance_of_thorough_search(y):
    assert fit_rayleigh_batch([y], search=QUICK_SEARCH)[0, 2] <= fit_rayleigh_batch(
        [y]
    )[0, 2] + 0.01 * np.dot(y, y)


@hypothesis_settings
@given(series_strategy, st.sampled_from([2, 8, 1024]))
def test_multiplying_counts_multiplies_only_scale(y, factor):
    baseline, scaled = fit_rayleigh_batch(
        [y, [factor * count for count in y]], FREE_SCALE_BOUNDS
    )
    assert scaled[:2] == pytest.approx(baseline[:2] * [1, factor], rel=1e-7)


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.lists(series_strategy, min_size=2, max_size=12),
    st.sampled_from([THOROUGH_SEARCH, QUICK_SEARCH]),
)
def test_batched_fits_match_individual_fits(batch, search):
    individual_fits = np.vstack([fit_rayleigh_batch([y], search=search) for y in batch])
    assert fit_rayleigh_batch(batch, search=search) == pytest.approx(
        individual_fits, rel=1e-7, abs=1e-7
    )


@pytest.mark.parametrize(
    "shape, width", [(0.7, 3.0), (2.0, 4 * math.sqrt(2)), (5.5, 21.0)]
)
def test_weibull_fit_recovers_exact_parameters(shape, width):
    t = np.arange(1, 41)
    y = 5000 * shape / t * (t / width) ** shape * np.exp(-((t / width) ** shape))
    (fit,) = run_solver([y], fit_weibull, (0.5, 6), (0.5, 70), UNCAPPED_BOUNDS.scale)
    assert fit == pytest.approx([shape, width, 5000, 0], abs=1e-6)
