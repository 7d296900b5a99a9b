"""Fit curves to the defect history: pooled, per project, per segment and with alternative models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from defect_curves.functions.curve import rayleigh_quantile, remaining_share
from defect_curves.functions.status import FINISHED_STATUSES
from defect_curves.numerics.curves import fit_weibull
from defect_curves.operators.fitting import (
    CAPPED_BOUNDS,
    QUICK_SEARCH,
    UNCAPPED_BOUNDS,
    Bounds,
    fit_best_curves,
    fit_curves,
    apply_solver,
)
from defect_curves.operators.series import (
    collect_series,
    pool_counts,
    pooled_series,
    count_by_project,
    project_series,
)
from defect_curves.operators.shared_peak import fit_shared_peak
from defect_curves.operators.waves import split_waves
from defect_curves.plans.history import read_history

FIT_COLUMNS = ("max_month", "observed", "sigma", "scale", "fit_status")

# Parameter bounds for the Weibull fit, and the minimum number of months with defects it requires.
SHAPE_BOUNDS = (0.5, 6.0)
WIDTH_BOUNDS = (0.5, 70.0)
MIN_FREE_SHAPE_MONTHS = 6


def pooled_fit_uncapped(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = FINISHED_STATUSES,
    bounds: Bounds = UNCAPPED_BOUNDS,
) -> DataFrame:
    """Fit the pooled series' peak month and total, without the cap that large histories exceed."""
    series = pooled_series(read_history(spark, data_dir, statuses))
    return fit_curves(series, bounds).select(*FIT_COLUMNS)


def project_fits(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = FINISHED_STATUSES,
    bounds: Bounds = CAPPED_BOUNDS,
) -> DataFrame:
    """Fit each finished project's peak month and total, and report whether the fit is reliable."""
    fits = fit_curves(project_series(read_history(spark, data_dir, statuses)), bounds)
    return fits.select("project_name", *FIT_COLUMNS, "sse")


def quick_project_fits(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = FINISHED_STATUSES,
    bounds: Bounds = CAPPED_BOUNDS,
) -> DataFrame:
    """Run a cheaper fit for screening. It is never null, and its SSE is within 1% of Σy² of the minimum."""
    fits = fit_best_curves(
        project_series(read_history(spark, data_dir, statuses)), bounds, QUICK_SEARCH
    )
    return fits.select("project_name", "max_month", "observed", "sigma", "scale", "sse")


def segment_fits(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = FINISHED_STATUSES,
    bounds: Bounds = UNCAPPED_BOUNDS,
) -> DataFrame:
    """Fit an uncapped curve per portfolio and severity, to compare peak months across segments."""
    segment_cols = ["portfolio", "severity"]
    series = pooled_series(read_history(spark, data_dir, statuses), segment_cols)
    return fit_curves(series, bounds).select(*segment_cols, *FIT_COLUMNS)


def start_year_fits(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = FINISHED_STATUSES,
    bounds: Bounds = UNCAPPED_BOUNDS,
) -> DataFrame:
    """Fit an uncapped curve per project start year, to show whether newer projects peak earlier."""
    counts = count_by_project(read_history(spark, data_dir, statuses))
    cohorts = pool_counts(
        counts.selectExpr("*", "int(start_month div 12) AS start_year"), ["start_year"]
    )
    # Every project has a defect in month 1, so the maximum monthly project count is the cohort size.
    series = collect_series(cohorts, ["start_year"], projects=F.max("projects"))
    return fit_curves(series, bounds).select("start_year", "projects", *FIT_COLUMNS)


def project_latent_defects(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = FINISHED_STATUSES,
    bounds: Bounds = CAPPED_BOUNDS,
) -> DataFrame:
    """Estimate each finished project's latent defects and the month by which 95% are found."""
    latent_share = remaining_share("max_month", "sigma")
    return fit_curves(
        project_series(read_history(spark, data_dir, statuses)), bounds
    ).select(
        "project_name",
        "observed",
        (col("scale") * latent_share).alias("latent"),
        (1 - latent_share).alias("found_share"),
        rayleigh_quantile(0.95, "sigma").alias("month_95"),
    )


def shared_peak_fit(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Fit a shared peak month and per-project totals, so no large project dominates the shape."""
    fits = fit_shared_peak(project_series(read_history(spark, data_dir, statuses)))
    return fits.select("project_name", "sigma", "scale", "misfit")


def free_shape_fits(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Fit a Weibull curve per portfolio: scale · shape/t · u · exp(−u), with u = (t/width)^shape.

    The Rayleigh curve is the special case shape = 2, so a shape far from 2 means it fits poorly.
    """
    series = pooled_series(read_history(spark, data_dir, statuses), ["portfolio"])
    solver = partial(
        fit_weibull,
        shapes=SHAPE_BOUNDS,
        widths=WIDTH_BOUNDS,
        scales=UNCAPPED_BOUNDS.scale,
    )
    output_cols = ["shape", "width", "scale", "sse"]
    fits = apply_solver(
        series.filter(size("counts") >= MIN_FREE_SHAPE_MONTHS), solver, output_cols
    )
    return fits.select("portfolio", *output_cols)


def two_wave_project_fits(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return the onset, peak and total of each wave for projects with two waves of defects.

    Typical causes are an early import or a second release. Every other project gets one row,
    whose `verdict` says whether a single curve fits about as well or there is too little data.
    """
    return split_waves(
        project_series(read_history(spark, data_dir, statuses)), "project_name"
    )
