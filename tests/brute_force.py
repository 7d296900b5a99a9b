"""Brute-force reference implementations of the model jobs, using row loops and grid search.

These are independent of the package's own alignment logic and solver.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date
from functools import cache
from typing import NamedTuple

import numpy as np

from defect_curves.plans.legacy import LEGACY_ARRIVAL_SERIES_SQL
from defect_curves.plans.maintenance import PROJECT_UPDATES_MERGE_SQL
from tests.compare import connect_duckdb

FINISHED_STATUSES_SQL = "'Completado', 'Terminado'"


class Defect(NamedTuple):
    name: str
    month: int
    portfolio: str | None
    severity: str | None
    load_year: int
    t: int = 0


class Fit(NamedTuple):
    """Fit result. `sigma` and `scale` are None if unidentified; `any_sigma` is always set."""

    sigma: float | None
    scale: float | None
    status: str
    sse: float
    any_sigma: float


def rayleigh_curve(t, sigma, scale=1.0):
    return scale * t / sigma**2 * np.exp(-(t**2) / (2 * sigma**2))


def scan_sigmas(y, sigmas, least, most):
    """Return the optimal scale and its SSE for each sigma, in the precision of `sigmas`."""
    basis = rayleigh_curve(np.arange(1, len(y) + 1), sigmas[:, None])
    scales = np.clip((basis * y).sum(axis=1) / (basis * basis).sum(axis=1), least, most)
    return scales, ((y - scales[:, None] * basis) ** 2).sum(axis=1)


def refine_sigma(
    loss_fn: Callable, points: int = 1500, within: tuple = (0.1, 50)
) -> np.ndarray:
    """Find the sigma that minimizes `loss_fn` by coarse-to-fine grid search in extended precision."""
    sigmas = np.geomspace(*within, points)
    for _ in range(10):
        best_idx = int(np.argmin(loss_fn(sigmas)))
        low = sigmas[max(best_idx - 1, 0)]
        high = sigmas[min(best_idx + 1, len(sigmas) - 1)]
        sigmas = np.linspace(low, high, 17, dtype=np.longdouble)
    return sigmas[[np.argmin(loss_fn(sigmas))]]


@cache
def fit(
    y: tuple, most: float = 1000, least: float = 0.1, within: tuple = (0.1, 50)
) -> Fit:
    best_sigma = refine_sigma(
        lambda sigmas: scan_sigmas(y, sigmas, least, most)[1], within=within
    )
    sigma, scale, sse = (
        float(value[0])
        for value in (best_sigma, *scan_sigmas(y, best_sigma, least, most))
    )
    sum_squares = sum(count**2 for count in y)
    if (
        len(y) == 1
        or sum_squares == 0
        or abs(sum_squares - y[0] ** 2 - sse) <= 1e-9 * sum_squares
    ):
        return Fit(None, None, "unidentified", sse, sigma)
    bound_checks = [(sigma, 0.1), (sigma, 50), (scale, 0.1), (scale, most)]
    at_bound = any(abs(value / bound - 1) <= 0.001 for value, bound in bound_checks)
    return Fit(sigma, scale, "at_bound" if at_bound else "ok", sse, sigma)


def fit_scale(y: tuple, sigma: float, least: float = 0) -> tuple[float, float]:
    return tuple(
        float(value[0]) for value in scan_sigmas(y, np.array([sigma]), least, math.inf)
    )


@cache
def joined(
    data_dir: str, statuses: str = FINISHED_STATUSES_SQL, projects: str = "projects"
) -> list[Defect]:
    sql = f"""
        SELECT project_name, year(event_date) * 12 + month(event_date) - 1, portfolio, severity,
               year(loaded_at)
        FROM defects JOIN {projects} USING (project_key) JOIN calendar USING (date_key)
        WHERE status IN ({statuses}) AND project_name IS NOT NULL AND event_date IS NOT NULL
    """
    return align_defects(
        [Defect(*row) for row in connect_duckdb(data_dir).execute(sql).fetchall()]
    )


def align_defects(defects: list[Defect]) -> list[Defect]:
    start_months = {}
    for defect in defects:
        start_months[defect.name] = min(
            defect.month, start_months.get(defect.name, defect.month)
        )
    return [
        defect._replace(t=defect.month - start_months[defect.name] + 1)
        for defect in defects
    ]


def counts(defects: list[Defect], num_months: int | None = None) -> tuple[int, ...]:
    monthly_counts = Counter(defect.t for defect in defects)
    return tuple(
        monthly_counts[t]
        for t in range(1, (num_months or max(monthly_counts, default=0)) + 1)
    )


def groups(defects: list[Defect], *group_by: str) -> dict[tuple, list[Defect]]:
    grouped = defaultdict(list)
    for defect in defects:
        grouped[tuple(getattr(defect, field) for field in group_by)].append(defect)
    return grouped


def series(defects: list[Defect], *group_by: str) -> list[tuple[tuple, tuple]]:
    return [(key, counts(group)) for key, group in groups(defects, *group_by).items()]


def build_fit_row(y: tuple, most: float = 1000) -> tuple:
    return (len(y), sum(y), *fit(y, most)[:3])


def build_chart_rows(y: tuple, *bounds, horizon: int = 2, points: int = 100):
    for t, count in enumerate(y, 1):
        yield "observed", t, float(t), float(count)
    sigma, scale, *_ = fit(y, *bounds)
    if sigma is not None:
        for point, t in enumerate(np.linspace(0, len(y) + horizon, points)):
            yield "predicted", point, t, rayleigh_curve(t, sigma, scale)


def pooled_chart(data_dir):
    return [row for _, y in series(joined(data_dir)) for row in build_chart_rows(y)]


def scenario_forecast_reports(data_dir):
    scenarios = [
        ("original", FINISHED_STATUSES_SQL, (), 2, 100),
        (
            "ended",
            f"{FINISHED_STATUSES_SQL}, 'Cancelado'",
            (math.inf, 1, (0.5, 36)),
            6,
            200,
        ),
        ("stopped", "'Cancelado', 'En pausa'", (math.inf, 1, (4, 24)), 12, 25),
    ]
    for name, statuses, bounds, horizon, points in scenarios:
        for _, y in series(joined(data_dir, statuses)):
            yield from (
                (name, *row)
                for row in build_chart_rows(y, *bounds, horizon=horizon, points=points)
            )


def portfolio_forecast_reports(data_dir):
    return [
        k + row
        for k, y in series(joined(data_dir), "portfolio")
        for row in build_chart_rows(y, math.inf)
    ]


def project_forecast_reports(data_dir):
    return [
        key + row
        for key, y in series(joined(data_dir), "name")
        for row in build_chart_rows(y, 1000)
    ]


def pooled_fit_uncapped(data_dir):
    return [build_fit_row(y, math.inf) for _, y in series(joined(data_dir))]


def project_fits(data_dir):
    return [
        (*key, *build_fit_row(y), fit(y, 1000).sse)
        for key, y in series(joined(data_dir), "name")
    ]


def segment_fits(data_dir):
    return [
        k + build_fit_row(y, math.inf)
        for k, y in series(joined(data_dir), "portfolio", "severity")
    ]


def start_year_fits(data_dir):
    cohorts = defaultdict(list)
    for defect in joined(data_dir):
        cohorts[(defect.month - defect.t + 1) // 12].append(defect)
    for year, defects in cohorts.items():
        yield year, len(groups(defects, "name")), *build_fit_row(
            counts(defects), math.inf
        )


def tracker_comparison_fits(data_dir):
    legacy = Counter(
        dict(connect_duckdb(data_dir).execute(LEGACY_ARRIVAL_SERIES_SQL).fetchall())
    )
    current = Counter(defect.t for defect in joined(data_dir))
    for source, monthly_counts in {
        "legacy": legacy,
        "warehouse": current,
        "both": legacy + current,
    }.items():
        if monthly_counts:
            yield source, *build_fit_row(
                tuple(monthly_counts[t] for t in range(1, max(monthly_counts) + 1)),
                math.inf,
            )


def reported_series_fits(data_dir):
    sql = "SELECT series_id, list(rel_month), list(defects) FROM reported_counts GROUP BY 1"
    for key, months, values in connect_duckdb(data_dir).execute(sql).fetchall():
        rows = list(zip(months, values))
        if key is None:
            continue
        if all(
            None not in (t, count) and t >= 1 and 0 <= count < math.inf
            for t, count in rows
        ):
            y = (
                math.fsum(c for t, c in rows if t == m)
                for m in range(1, max(months) + 1)
            )
            yield key, *build_fit_row(tuple(y))
        else:
            yield key, None, None, None, None, "invalid"


def project_latent_defects(data_dir):
    for (name,), y in series(joined(data_dir), "name"):
        sigma, scale, *_ = fit(y, 1000)
        if sigma is None:
            yield name, sum(y), None, None, None
        else:
            latent = scale * math.exp(-(len(y) ** 2) / (2 * sigma**2))
            yield name, sum(y), latent, 1 - latent / scale, sigma * math.sqrt(
                2 * math.log(20)
            )


def shared_peak_fit(data_dir):
    projects = series(joined(data_dir), "name")

    def sum_normalized_sse(sigmas):
        return sum(
            scan_sigmas(y, sigmas, 0.1, math.inf)[1] / np.dot(y, y) for _, y in projects
        )

    sigma = float(refine_sigma(sum_normalized_sse, points=300)[0])
    for (name,), y in projects:
        scale, sse = fit_scale(y, sigma, least=0.1)
        yield name, sigma, scale, sse / np.dot(y, y)


def pooled_fit_residuals(data_dir):
    for _, y in series(joined(data_dir)):
        fitted = rayleigh_curve(np.arange(1, len(y) + 1), *fit(y, math.inf)[:2])
        for t in range(1, len(y) + 1):
            yield t, y[t - 1], fitted[t - 1], y[t - 1] - fitted[t - 1], sum(
                y[:t]
            ), fitted[:t].sum()


def project_fit_quality(data_dir):
    for (name,), y in series(joined(data_dir), "name"):
        if len(y) >= 3:
            sse = fit(y, 1000).sse
            r_squared = 1 - sse / (np.var(y) * len(y)) if len(set(y)) > 1 else None
            yield name, math.sqrt(sse / len(y)), r_squared, y.index(max(y)) + 1, max(y)


def project_rival_minima(data_dir):
    sigmas = 0.1 * 500 ** (np.arange(65) / 64)
    for (name,), y in series(joined(data_dir), "name"):
        scales, sse = scan_sigmas(y, sigmas, 0.1, 1000)
        for i in range(65 if len(y) >= 2 else 0):
            adjacent_sse = [sse[j] for j in (i - 1, i + 1) if 0 <= j < 65]
            if min(adjacent_sse) - sse[i] > 1e-9 * np.dot(y, y):
                yield name, i, sigmas[i], scales[i], sse[i]


def portfolio_fit_uncertainty(data_dir):
    for (portfolio,), y in series(joined(data_dir), "portfolio"):
        sigma, scale, _, sse, _ = fit(y, math.inf)
        if len(y) >= 3 and sigma is not None:
            t = np.arange(1, len(y) + 1)
            d_sigma = (
                rayleigh_curve(t, sigma + 1e-6, scale)
                - rayleigh_curve(t, sigma - 1e-6, scale)
            ) / 2e-6
            jacobian = np.column_stack([d_sigma, rayleigh_curve(t, sigma)])
            covariance = np.linalg.inv(jacobian.T @ jacobian) * sse / (len(y) - 2)
            yield portfolio, sigma, scale, *np.sqrt(np.diag(covariance))


def project_backtest(data_dir):
    for (name,), y in series(joined(data_dir), "name"):
        if len(y) >= 6:
            cutoff = len(y) // 2
            sigma, scale, *_ = fit(y[:cutoff], 1000)
            predicted = (
                sigma
                and rayleigh_curve(
                    np.arange(cutoff + 1, len(y) + 1), sigma, scale
                ).sum()
            )
            yield name, cutoff, sigma, scale, predicted, sum(y[cutoff:])


def portfolio_holdout_validation(data_dir):
    for (portfolio,), y in series(joined(data_dir), "portfolio"):
        if train_counts := counts(
            [d for d in joined(data_dir) if d.portfolio != portfolio]
        ):
            sigma = fit(train_counts, math.inf, 0).any_sigma
            scale, sse = fit_scale(y, sigma)
            yield portfolio, sigma, scale, 1 - sse / np.dot(y, y)


def project_influence(data_dir):
    pooled_counts = counts(joined(data_dir))
    for (name,), defects in groups(joined(data_dir), "name").items():
        remaining_counts = np.trim_zeros(
            np.subtract(pooled_counts, counts(defects, len(pooled_counts))), "b"
        )
        full_fit = fit(pooled_counts, math.inf)
        leave_one_out_fit = fit(tuple(remaining_counts.tolist()), math.inf)
        deltas = (
            full_fit.sigma - leave_one_out_fit.sigma,
            full_fit.scale - leave_one_out_fit.scale,
        )
        yield name, len(
            defects
        ), leave_one_out_fit.sigma, leave_one_out_fit.scale, *deltas


def fit_history_by_load_year(data_dir):
    years = (
        connect_duckdb(data_dir)
        .execute("SELECT DISTINCT year(loaded_at) FROM defects")
        .fetchall()
    )
    for (year,) in years:
        if y := counts(
            align_defects([d for d in joined(data_dir) if d.load_year <= year])
        ):
            yield year, *build_fit_row(y, math.inf)[:4]


def _fit_running_projects(data_dir, *group_by):
    history = counts(joined(data_dir))
    running = joined(data_dir, "'Activo'")
    for key, defects in groups(running if history else [], "name", *group_by).items():
        sigma = fit(history, math.inf, 0).any_sigma
        latest_month = max(d.month for d in running)
        y = counts(defects, defects[0].t + latest_month - defects[0].month)
        yield key, y, sigma, fit_scale(y, sigma)[0], latest_month


def running_project_outlook(data_dir):
    for (name,), y, sigma, scale, _ in _fit_running_projects(data_dir):
        yield name, len(y), sum(y), sigma, scale, scale * math.exp(
            -(len(y) ** 2) / (2 * sigma**2)
        )


def running_project_release_dates(data_dir):
    for (name,), y, sigma, scale, latest_month in _fit_running_projects(data_dir):
        t = 1
        while scale * math.exp(-(t**2) / (2 * sigma**2)) > 1:
            t += 1
        year, month = divmod(latest_month + t - len(y), 12)
        yield name, date(year, month + 1, 1), max(t - len(y), 0)


def running_project_alerts(data_dir):
    for (name,), y, sigma, scale, _ in _fit_running_projects(data_dir):
        for t, count in enumerate(y, 1):
            expected = float(rayleigh_curve(t, sigma, scale))
            threshold = expected + 3 * math.sqrt(expected)
            yield name, t, count, expected, threshold, count > threshold


def portfolio_workload_forecast(data_dir):
    totals = Counter()
    for (_, portfolio), y, sigma, scale, latest_month in _fit_running_projects(
        data_dir, "portfolio"
    ):
        for months_ahead in (1, 2):
            year, month = divmod(latest_month + months_ahead, 12)
            totals[portfolio, date(year, month + 1, 1)] += rayleigh_curve(
                len(y) + months_ahead, sigma, scale
            )
    return [(*key, total) for key, total in totals.items()]


def late_defect_nowcast(data_dir):
    sql = """
        SELECT portfolio, event_date, greatest(loaded_at::DATE - event_date, 0),
               max(loaded_at::DATE) OVER () - event_date
        FROM defects JOIN projects USING (project_key) JOIN calendar USING (date_key)
        WHERE event_date IS NOT NULL
    """
    if not (rows := connect_duckdb(data_dir).execute(sql).fetchall()):
        return []
    portfolios, event_dates, delays, ages = map(np.array, zip(*rows))
    unique_delays = np.unique(delays[ages >= 0])
    prior_weight = 20 + len(rows) / 10
    weights = defaultdict(list)
    at_delay = delays == unique_delays[:, None]
    at_risk = (delays <= unique_delays[:, None]) & (unique_delays[:, None] <= ages)
    pooled_hazards = at_delay.sum(axis=1) / np.maximum(
        at_risk.sum(axis=1), prior_weight
    )
    for portfolio in {row[0] for row in rows}:
        mask = portfolios == portfolio
        hazards = (at_delay[:, mask].sum(1) + prior_weight * pooled_hazards) / (
            at_risk[:, mask].sum(1) + prior_weight
        )
        for event_date, age in zip(event_dates[mask], ages[mask]):
            completeness = (
                (1 - hazards[unique_delays > age]).prod() if age >= 0 else 1.0
            )
            weights[portfolio, event_date.replace(day=1)].append(1 / completeness)
    return [(*key, len(values), sum(values)) for key, values in weights.items()]


def running_fits(data_dir):
    return [
        key + build_fit_row(y)
        for key, y in series(joined(data_dir, "'Activo'"), "name")
    ]


def project_fits_refresh(data_dir):
    updated = joined(data_dir, projects=f"({PROJECT_UPDATES_MERGE_SQL})")
    return [key + build_fit_row(y)[:4] for key, y in series(updated, "name")]


def updated_pooled_fit(data_dir):
    updated = joined(data_dir, projects=f"({PROJECT_UPDATES_MERGE_SQL})")
    return [
        (len(groups(updated, "name")), *build_fit_row(y, math.inf)[:4])
        for _, y in series(updated)
    ]


def updated_pooled_chart(data_dir):
    updated = joined(data_dir, projects=f"({PROJECT_UPDATES_MERGE_SQL})")
    return [row for _, y in series(updated) for row in build_chart_rows(y)]
