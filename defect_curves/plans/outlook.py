"""Forecasts for running projects and late-arriving defects, based on historical data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, to_date, trunc

from defect_curves.functions.curve import rayleigh_quantile, rayleigh, remaining_share
from defect_curves.functions.months import month_start
from defect_curves.functions.status import FINISHED_STATUSES, RUNNING_STATUSES
from defect_curves.operators.charts import HORIZON
from defect_curves.operators.delays import nowcast_daily_counts
from defect_curves.operators.running import fit_running_projects
from defect_curves.operators.series import fill_gaps
from defect_curves.operators.star import Star

# Counts are assumed to be Poisson, so the standard deviation is the square root of the mean.
ALERT_THRESHOLD_STDDEVS = 3


def running_project_outlook(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = FINISHED_STATUSES,
    running: Sequence[str] = RUNNING_STATUSES,
) -> DataFrame:
    """Estimate each running project's total (`scale`) and undiscovered (`remaining`) defects."""
    remaining = col("scale") * remaining_share("age", "sigma")
    return fit_running_projects(
        Star.read(spark, data_dir), [], statuses, running
    ).select(
        "project_name",
        "age",
        "observed",
        "sigma",
        "scale",
        remaining.alias("remaining"),
    )


def running_project_release_dates(
    spark: SparkSession,
    data_dir: str,
    tolerated: float = 1.0,
    statuses: Sequence[str] = FINISHED_STATUSES,
    running: Sequence[str] = RUNNING_STATUSES,
) -> DataFrame:
    """Estimate the month by whose end each running project has at most `tolerated` defects left.

    `months_to_go` counts from the current month, and is 0 once a project meets the threshold.
    """
    projects = fit_running_projects(Star.read(spark, data_dir), [], statuses, running)
    required_share = greatest(1 - tolerated / col("scale"), lit(0))
    ready_rel_month = greatest(ceil(rayleigh_quantile(required_share, "sigma")), lit(1))
    return projects.select(
        "project_name",
        month_start(col("start_month") + ready_rel_month - 1).alias("ready_month"),
        greatest(ready_rel_month - col("age"), lit(0)).alias("months_to_go"),
    )


def running_project_alerts(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = FINISHED_STATUSES,
    running: Sequence[str] = RUNNING_STATUSES,
) -> DataFrame:
    """Compare running projects' monthly counts with expected counts and flag high outliers."""
    projects = fit_running_projects(Star.read(spark, data_dir), [], statuses, running)
    return (
        fill_gaps(projects, "project_name", "sigma", "scale", through="age")
        .withColumn("expected", rayleigh("rel_month", "sigma", "scale"))
        .withColumn(
            "upper_limit",
            expr(f"expected + {ALERT_THRESHOLD_STDDEVS} * sqrt(expected)"),
        )
        .withColumn("alert", expr("defects > upper_limit"))
        .drop("sigma", "scale")
    )


def portfolio_workload_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    statuses: Sequence[str] = FINISHED_STATUSES,
    running: Sequence[str] = RUNNING_STATUSES,
) -> DataFrame:
    """Forecast running projects' defects per portfolio for the next `horizon` calendar months."""
    star = Star.read(spark, data_dir)
    projects = fit_running_projects(star, ["portfolio"], statuses, running)
    future_months = projects.selectExpr(
        "*", f"explode(sequence(age + 1, age + {horizon:d}, 1)) AS t"
    )
    month = month_start(expr("start_month + t - 1"))
    return future_months.groupBy("portfolio", month.alias("month_start")).agg(
        F.sum(rayleigh("t", "sigma", "scale")).alias("expected")
    )


def late_defect_nowcast(
    spark: SparkSession, data_dir: str, as_of: date | str | None = None
) -> DataFrame:
    """Nowcast defects per portfolio and calendar month: `known` so far, `expected` once all load.

    Some defects reach the warehouse months after they were found, so recent months are always
    undercounted. All dated defects are included, regardless of project status or name.
    `as_of` is the cutoff date and defaults to the date of the latest load.
    """
    star = Star.read(spark, data_dir).with_defect_columns(load_day=to_date("loaded_at"))
    counts = star.tally("portfolio", "event_date", "load_day").filter(
        "event_date IS NOT NULL"
    )
    daily_nowcast = nowcast_daily_counts(counts, ["portfolio"], as_of)
    return daily_nowcast.groupBy(
        "portfolio", trunc("day", "month").alias("month_start")
    ).agg(expr("sum(known) AS known"), expr("sum(expected) AS expected"))
