"""Fit running projects using the peak month estimated from finished projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from defect_curves.functions.status import (
    FINISHED_STATUSES,
    RUNNING_STATUSES,
    has_status,
)
from defect_curves.operators.fitting import (
    FREE_SCALE_BOUNDS,
    fit_best_curves,
    fit_scale,
)
from defect_curves.operators.series import (
    align_to_project_start,
    collect_series,
    pool_counts,
)
from defect_curves.operators.star import Star
from defect_curves.sources.workspace import checkpoint


def fit_running_projects(
    star: Star,
    by: Sequence[str] = (),
    finished_statuses: Sequence[str] = FINISHED_STATUSES,
    running_statuses: Sequence[str] = RUNNING_STATUSES,
) -> DataFrame:
    """Fit a `scale` per running project and `by` group, using the historical `sigma`.

    A new project has too few months to estimate its peak, but enough to estimate its scale. The
    as-of month is the latest month in which any running project had a defect. `age` is a project's
    relative month at that point, and months without defects until then count as 0. Returns no rows
    if there is no history.
    """
    monthly_counts = (
        star.usable()
        .where_project(has_status([*finished_statuses, *running_statuses]))
        .with_project_columns(is_running=has_status(running_statuses))
        .tally("is_running", "project_name", *by, "month")
    )
    counts = checkpoint(align_to_project_start(monthly_counts, within=["is_running"]))
    finished_counts = counts.filter("NOT is_running")
    running_counts = counts.filter("is_running")
    sigma = (
        fit_best_curves(collect_series(pool_counts(finished_counts)), FREE_SCALE_BOUNDS)
        .select("sigma")
        .first()[0]
    )
    as_of_month = running_counts.agg(F.max("month")).scalar()
    series = collect_series(
        running_counts, ["project_name", *by, "start_month"]
    ).withColumns(
        {
            "age": (as_of_month - col("start_month") + 1).cast("long"),
            "sigma": lit(sigma).cast("double"),
        }
    )
    return fit_scale(
        series.filter("sigma IS NOT NULL"), FREE_SCALE_BOUNDS, through="age"
    )
