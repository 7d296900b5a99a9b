"""Model validation: goodness of fit on historical data and uncertainty of the estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, map_filter, struct, year

from defect_curves.functions.curve import expected_defects_between
from defect_curves.functions.status import FINISHED_STATUSES
from defect_curves.operators.diagnostics import (
    find_local_minima,
    with_goodness_of_fit,
    compute_residuals,
    with_standard_errors,
)
from defect_curves.operators.fitting import (
    FREE_SCALE_BOUNDS,
    UNCAPPED_BOUNDS,
    fit_best_curves,
    fit_curves,
    fit_scale,
)
from defect_curves.operators.growth import compare_growth_models
from defect_curves.operators.resampling import resample_projects
from defect_curves.operators.series import (
    align_to_project_start,
    pool_leave_one_out,
    collect_series,
    pool_counts,
    pooled_series,
    project_series,
    explode_series,
    with_counts,
)
from defect_curves.plans.history import read_history
from defect_curves.sources.workspace import checkpoint

BOOTSTRAP_RESAMPLES = 1000
INTERVAL_QUANTILES = (0.05, 0.95)


def pooled_fit_residuals(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return the monthly residuals of the uncapped pooled fit against the observed counts."""
    return compute_residuals(
        fit_curves(
            pooled_series(read_history(spark, data_dir, statuses)), UNCAPPED_BOUNDS
        )
    )


def project_fit_quality(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return goodness-of-fit metrics for each project spanning at least three months."""
    series = project_series(read_history(spark, data_dir, statuses)).filter(
        "max_month >= 3"
    )
    scored = with_goodness_of_fit(fit_best_curves(series))
    return scored.select(
        "project_name", "rmse", "r_squared", "peak_month", "peak_defects"
    )


def growth_model_comparison(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Compare Rayleigh with two classic growth models for each project of at least three months.

    Shows which model the counts support, and how sensitive the estimated total is to that choice.
    """
    series = project_series(read_history(spark, data_dir, statuses)).filter(
        "max_month >= 3"
    )
    return compare_growth_models(series, "project_name")


def project_rival_minima(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Find the local minima of each project's fit error. Several imply an ambiguous peak month."""
    series = project_series(read_history(spark, data_dir, statuses)).filter(
        "max_month >= 2"
    )
    return find_local_minima(series, "project_name")


def portfolio_fit_uncertainty(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return standard errors of the uncapped peak month and total for each portfolio with a fit."""
    series = pooled_series(read_history(spark, data_dir, statuses), ["portfolio"])
    fits = fit_curves(series.filter("max_month >= 3"), UNCAPPED_BOUNDS)
    fits = with_standard_errors(fits.filter("sigma IS NOT NULL"))
    return fits.select("portfolio", "sigma", "scale", "sigma_error", "scale_error")


def project_backtest(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Fit the first half of each project of six months or more, and predict its second half."""
    series = (
        project_series(read_history(spark, data_dir, statuses))
        .filter("max_month >= 6")
        .selectExpr(
            "*",
            "max_month div 2 AS cut",
            "max_month AS last_month",
            "observed AS total",
        )
    )
    cutoff = col("cut")
    first_half = with_counts(
        series, map_filter("counts", lambda month, _: month <= cutoff), max_month=cutoff
    )
    return fit_curves(first_half).select(
        "project_name",
        "cut",
        "sigma",
        "scale",
        expected_defects_between(cutoff + 1, "last_month", "sigma", "scale").alias(
            "predicted"
        ),
        expr("total - observed AS actual"),
    )


def portfolio_holdout_validation(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Measure how well a peak month fitted on all other portfolios explains each held-out one."""
    series = checkpoint(
        pooled_series(read_history(spark, data_dir, statuses), ["portfolio"])
    )
    training_series = pool_leave_one_out(
        series.withColumn("own", struct("counts", "max_month", "squares"))
    )
    holdout_series = fit_best_curves(training_series, FREE_SCALE_BOUNDS).select(
        "portfolio", "sigma", "own.*"
    )
    fits = fit_scale(holdout_series, FREE_SCALE_BOUNDS)
    return fits.selectExpr(
        "portfolio", "sigma", "scale", "1 - sse / squares AS explained"
    )


def project_influence(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Refit the uncapped pooled curve with each project left out, to find influential projects.

    `sigma_shift` and `scale_shift` are the pooled estimates minus the leave-one-out estimates.
    """
    series = checkpoint(project_series(read_history(spark, data_dir, statuses)))
    pooled_fit = (
        fit_curves(collect_series(pool_counts(explode_series(series))), UNCAPPED_BOUNDS)
        .select("sigma", "scale")
        .first()
    )
    leave_one_out_fits = fit_curves(
        pool_leave_one_out(series.withColumn("own", col("observed"))), UNCAPPED_BOUNDS
    )
    return leave_one_out_fits.select(
        "project_name",
        col("own").alias("defects"),
        "sigma",
        "scale",
        (lit(pooled_fit["sigma"]) - col("sigma")).alias("sigma_shift"),
        (lit(pooled_fit["scale"]) - col("scale")).alias("scale_shift"),
    )


def fit_history_by_load_year(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Fit the uncapped pooled curve on the defects loaded by each year end, to show convergence.

    Project start months are recomputed per year, since a late-arriving defect can shift them.
    """
    history = read_history(spark, data_dir, statuses).usable()
    star = history.with_defect_columns(loaded_in=year("loaded_at"))
    years = (
        star.defects.select("loaded_in")
        .distinct()
        .agg(collect_list("loaded_in"))
        .scalar()
    )
    # Repartition by project first so that rows are exploded by year after the last large shuffle.
    yearly_snapshots = (
        star.tally("project_name", "month", "loaded_in")
        .repartition("project_name")
        .withColumn("years", years)
        .selectExpr("*", "explode(years) AS load_year")
        .filter("loaded_in <= load_year")
    )
    series = collect_series(
        pool_counts(
            align_to_project_start(yearly_snapshots, within=["load_year"]),
            ["load_year"],
        ),
        ["load_year"],
    )
    fits = fit_curves(series, UNCAPPED_BOUNDS)
    return fits.select("load_year", "max_month", "observed", "sigma", "scale")


def bootstrap_fit_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = BOOTSTRAP_RESAMPLES,
    statuses: Sequence[str] = FINISHED_STATUSES,
) -> DataFrame:
    """Bootstrap over projects for a 90% confidence interval on uncapped pooled sigma and scale."""
    series = project_series(read_history(spark, data_dir, statuses))
    resampled = resample_projects(series, resamples)
    fits = fit_best_curves(resampled.filter("max_month > 1"), UNCAPPED_BOUNDS)
    low_expr, high_expr = (
        f"percentile(value, {quantile}) FILTER (WHERE resample > 0)"
        for quantile in INTERVAL_QUANTILES
    )
    return (
        fits.unpivot("resample", ["sigma", "scale"], "parameter", "value")
        .groupBy("parameter")
        .agg(
            expr("max(value) FILTER (WHERE resample = 0) AS estimate"),
            expr(f"{low_expr} AS low"),
            expr(f"{high_expr} AS high"),
        )
    )
