"""Check the curve-fitting jobs against an independent brute-force parameter search."""

import numpy as np
import pytest

from defect_curves.plans import fits, outlook, validation
from tests import brute_force, made_up
from tests.compare import assert_rows_equal


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_single_spike_has_counts_but_no_estimates(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, **made_up.make_star_tables({"Alfa": [9, 0, 1]})
    )
    assert_rows_equal(
        validation.pooled_fit_residuals(spark, data_dir),
        [
            (t, y, None, None, total, None)
            for t, y, total in [(1, 9, 9), (2, 0, 9), (3, 1, 10)]
        ],
    )
    assert validation.portfolio_fit_uncertainty(spark, data_dir).isEmpty()
    assert validation.portfolio_holdout_validation(spark, data_dir).isEmpty()


def test_outlook_is_empty_without_finished_projects(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, **made_up.make_star_tables({"Alfa": [1, 2]}, "Activo")
    )
    assert outlook.running_project_outlook(spark, data_dir).isEmpty()


def test_quick_fits_are_within_tolerance_of_brute_force(spark, data_dir):
    series = dict(brute_force.series(brute_force.joined(data_dir), "name"))
    rows = fits.quick_project_fits(spark, data_dir).collect()
    assert len(rows) == len(series)
    for row in rows:
        y = series[row.project_name,]
        fitted = brute_force.rayleigh_curve(
            np.arange(1, len(y) + 1), row.sigma, row.scale
        )
        assert (row.max_month, row.observed) == (len(y), sum(y))
        assert 0.1 <= row.sigma <= 50 and 0.1 <= row.scale <= 1000
        assert row.sse == pytest.approx(((y - fitted) ** 2).sum(), abs=1e-9)
        assert row.sse <= brute_force.fit(y, 1000).sse + 0.01 * np.dot(y, y)


def weibull_errors(y, shapes, widths):
    t = np.arange(1, len(y) + 1)
    shape = np.reshape(shapes, (-1, 1, 1))
    width = np.reshape(widths, (1, -1, 1))
    pdf = shape / t * (t / width) ** shape * np.exp(-((t / width) ** shape))
    scale = np.maximum((pdf * y).sum(axis=2) / (pdf * pdf).sum(axis=2), 0.1)
    return scale, ((y - scale[..., None] * pdf) ** 2).sum(axis=2)


def test_free_shape_fit_is_no_worse_than_grid_search(spark, data_dir):
    all_series = brute_force.series(brute_force.joined(data_dir), "portfolio")
    series = {
        portfolio: y for (portfolio,), y in all_series if np.count_nonzero(y) >= 6
    }
    rows = fits.free_shape_fits(spark, data_dir).collect()
    assert {row.portfolio for row in rows} == set(series)
    for row in rows:
        y, perturbations = series[row.portfolio], 1 + np.linspace(-1e-5, 1e-5, 11)
        scale, sse = weibull_errors(y, row.shape, row.width)
        assert (row.scale, row.sse) == pytest.approx((scale.item(), sse.item()))
        _, global_sse = weibull_errors(
            y, np.linspace(0.5, 6, 111), np.geomspace(0.5, 70, 300)
        )
        _, local_sse = weibull_errors(
            y,
            (row.shape * perturbations).clip(0.5, 6),
            (row.width * perturbations).clip(0.5, 70),
        )
        assert row.sse <= min(global_sse.min(), local_sse.min()) * (1 + 1e-13)
