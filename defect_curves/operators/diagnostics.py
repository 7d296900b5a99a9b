"""Diagnostics for fitted curves: residuals, goodness of fit, standard errors and local minima."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, sqrt, try_divide

from defect_curves.functions.curve import rayleigh, sigma_derivative, sum_along_curve
from defect_curves.numerics.blocks import Block
from defect_curves.numerics.curves import rayleigh_profile
from defect_curves.operators.fitting import (
    CAPPED_BOUNDS,
    ERROR_TOLERANCE,
    Bounds,
    tail_squared_error,
    apply_solver,
)
from defect_curves.operators.series import fill_gaps, sum_over_counts


def compute_residuals(fits: DataFrame, *keep_cols: str) -> DataFrame:
    """Return monthly actual and fitted counts with their residuals and running totals."""
    fitted = rayleigh("rel_month", "sigma", "scale")
    cumulative_window = Window.partitionBy(*keep_cols, "max_month").orderBy("rel_month")
    return fill_gaps(fits, *keep_cols, "max_month", "sigma", "scale").select(
        *keep_cols,
        "rel_month",
        "defects",
        fitted.alias("fitted"),
        (col("defects") - fitted).alias("residual"),
        F.sum("defects").over(cumulative_window).alias("cumulative_defects"),
        F.sum(fitted).over(cumulative_window).alias("cumulative_fitted"),
    )


def with_goodness_of_fit(fits: DataFrame) -> DataFrame:
    """Add `rmse`, `r_squared`, `peak_month` and `peak_defects`.

    `r_squared` is null for a constant series. Ties for the peak go to the earliest month.
    """
    mean = expr("observed / max_month")
    empty_months = expr("max_month - size(counts)")
    total_ss = sum_over_counts(lambda _, y: (y - mean) ** 2) + empty_months * mean**2
    peak_count_sql = "array_max(map_values(counts))"
    peak_entries_sql = f"map_filter(counts, (t, y) -> y = {peak_count_sql})"
    return fits.withColumns(
        {
            "rmse": expr("sqrt(sse / max_month)"),
            "r_squared": 1 - try_divide("sse", total_ss),
            "peak_month": expr(f"array_min(map_keys({peak_entries_sql}))"),
            "peak_defects": expr(peak_count_sql),
        }
    )


def with_standard_errors(fits: DataFrame) -> DataFrame:
    """Add the standard errors `sigma_error` and `scale_error`.

    These are sqrt(diag(inv(J^T J) * sse / (max_month - 2))), where J is the Jacobian. Its two
    columns can be nearly collinear, which makes the determinant numerically unstable, so the
    sigma column is first orthogonalized against the scale column.
    """

    def d_scale(t: Column) -> Column:
        return rayleigh(t, "sigma")

    def d_sigma(t: Column) -> Column:
        return sigma_derivative(t, "sigma", "scale")

    def sum_over_months(term) -> Column:
        return sum_along_curve(1, "max_month", "sigma", term)

    return (
        fits.withColumn("energy", sum_over_months(lambda t: d_scale(t) ** 2))
        .withColumn(
            "mimicked",
            sum_over_months(lambda t: d_scale(t) * d_sigma(t)) / col("energy"),
        )
        .withColumn(
            "distinct",
            sum_over_months(lambda t: (d_sigma(t) - col("mimicked") * d_scale(t)) ** 2),
        )
        .withColumn("noise", expr("if(max_month > 2, sse / (max_month - 2), NULL)"))
        .withColumn("sigma_error", sqrt(try_divide("noise", "distinct")))
        .withColumn(
            "scale_error", expr("sqrt(noise / energy + pow(mimicked * sigma_error, 2))")
        )
        .drop("energy", "mimicked", "distinct", "noise")
    )


def find_local_minima(
    series: DataFrame,
    *keep_cols: str,
    bounds: Bounds = CAPPED_BOUNDS,
    num_candidates: int = 65,
) -> DataFrame:
    """Return the log-spaced sigma candidates whose SSE is below their neighbors' by a tolerance."""
    grid = np.geomspace(*bounds.sigma, num_candidates)
    scale_bounds = bounds.scale

    def evaluate_grid(block: Block) -> tuple[np.ndarray, np.ndarray]:
        profile = rayleigh_profile(block, grid[None, :], scale_bounds)
        return profile.scale, profile.error + (block.counts**2).sum(
            axis=1, keepdims=True
        )

    min_neighbor_sql = "least(get(errors, candidate - 1), get(errors, candidate + 1))"
    return (
        apply_solver(
            series,
            evaluate_grid,
            ["scales", "errors"],
            bounds.reach,
            length=num_candidates,
        )
        .selectExpr("*", "posexplode(errors) AS (candidate, sse)")
        .filter(f"{min_neighbor_sql} - sse > {ERROR_TOLERANCE} * squares")
        .select(
            *keep_cols,
            "candidate",
            lit(grid)[col("candidate")].alias("sigma"),
            expr("scales[candidate] AS scale"),
            (greatest("sse", lit(0)) + tail_squared_error(bounds.reach)).alias("sse"),
        )
    )
