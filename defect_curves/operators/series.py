"""Convert defect counts per calendar month into time series aligned to each project's start.

A project is identified by its exact name, and its month 1 is the calendar month of its first
defect. Two table schemas are used throughout the package:

* *counts* have one row of `rel_month` and `defects` for each month with defects;
* *series* have one row per series, with those counts in the map `counts`, plus the last month
  `max_month`, the total `observed` and the sum of squared counts `squares`.

Missing months up to `max_month` are observations of 0. Later months are unobserved.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    map_entries,
    transform,
    when,
)

from defect_curves.operators.joins import skew_safe_join
from defect_curves.operators.star import Star, roll_up, with_dates

SERIES_SCHEMA = (
    "max_month bigint, observed bigint, squares double, counts map<bigint, bigint>"
)


def align_to_project_start(
    monthly_counts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add `start_month` and `rel_month` to defect counts by `project_name` and `month`.

    The input is pre-aggregated, so a window partition grows with a project's months, not its
    defects. A project gets a separate start month for each value of the `within` columns.
    """
    start_month = F.min("month").over(Window.partitionBy("project_name", *within))
    with_start = monthly_counts.withColumn("start_month", start_month)
    return with_start.selectExpr("*", "bigint(month - start_month + 1) AS rel_month")


def count_by_project(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Count monthly defects per project and `by` group. A project's groups share its start month."""
    return align_to_project_start(star.usable().tally("project_name", *by, "month"))


def pool_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum counts across projects; `projects` is the number contributing to each month."""
    return counts.groupBy(*by, "rel_month").agg(
        expr("sum(defects) AS defects"), expr("count(*) AS projects")
    )


def collect_series(
    counts: DataFrame,
    by: Sequence[str] = (),
    through: int | None = None,
    **measures: Column,
) -> DataFrame:
    """Aggregate counts into one series per `by` group, with any additional `measures`.

    Months derived from dates are bounded by the calendar. For unvalidated month numbers, `through`
    limits the map size: later months contribute only to `max_month`, `observed` and `squares`.
    Rows with a null month contribute only to the `measures`.
    """
    month_filter = (
        "rel_month IS NOT NULL" if through is None else f"rel_month <= {through:d}"
    )
    entries = f"collect_list(struct(rel_month, defects)) FILTER (WHERE {month_filter})"
    return counts.groupBy(*by).agg(
        expr("max(rel_month) AS max_month"),
        expr("sum(defects) FILTER (WHERE rel_month IS NOT NULL) AS observed"),
        expr("sum(pow(defects, 2)) FILTER (WHERE rel_month IS NOT NULL) AS squares"),
        expr(f"map_from_entries(sort_array({entries})) AS counts"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def explode_series(series: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode each series into rows of `rel_month` and `defects`, retaining `keep_cols`."""
    return series.select(*keep_cols, expr("explode(counts) AS (rel_month, defects)"))


def project_series(star: Star) -> DataFrame:
    """Build one series per project."""
    return collect_series(count_by_project(star), ["project_name"])


def pooled_series(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Build one series across all projects per `by` group, omitting groups with no defects."""
    return collect_series(pool_counts(count_by_project(star, by), by), by).filter(
        "max_month IS NOT NULL"
    )


def merge_start_cohorts(star: Star) -> Star:
    """Merge projects with the same start month into one cohort, named by that month's index.

    They share a time axis, so `pooled_series` gives the same result, but the counts that it
    shuffles by name no longer grow with the number of projects. Finding the start months takes an
    extra scan of the fact keys, which pays off when grouping by a fact column yields several counts
    per month. The project dimension retains only the key and the new name.
    """
    star = star.usable()
    projects = star.projects.select("project_key", "project_name").filter(
        "project_key IS NOT NULL"
    )
    key_counts = (
        with_dates(star.defects, star.calendar)
        .groupBy("project_key")
        .agg(expr("count(*) AS defects"), expr("min(month) AS first_month"))
    )
    start_month = expr("min(first_month) AS start_month")
    # One narrow row per key can't be skewed, and a shuffle hash join avoids sorting both sides.
    start_months = roll_up(
        key_counts.hint("shuffle_hash"), projects, ["project_name"], [start_month]
    )
    projects_with_start = skew_safe_join(
        projects, start_months, "project_name", no_larger_than=projects
    )
    cohorts = projects_with_start.selectExpr(
        "project_key", "start_month AS project_name"
    )
    # However many names a key has, it is in at most one cohort per calendar month.
    return replace(star, projects=cohorts, few_rows_per_key=True)


def extend_series(series: DataFrame, monthly_counts: DataFrame) -> DataFrame:
    """Merge defect counts by `project_name` and `month` into series that have a `start_month`.

    A month before a project's start becomes its new start month and shifts all relative months.
    """
    existing_counts = explode_series(series, "project_name", "start_month").selectExpr(
        "project_name", "int(start_month + rel_month - 1) AS month", "defects"
    )
    # Both sides are pre-aggregated, so one shuffle by name covers the sum, window and collect steps.
    combined = existing_counts.unionByName(monthly_counts).repartition("project_name")
    summed = combined.groupBy("project_name", "month").agg(
        expr("sum(defects) AS defects")
    )
    return collect_series(
        align_to_project_start(summed), ["project_name", "start_month"]
    )


def fill_gaps(
    series: DataFrame, *keep_cols: str, through: str = "max_month"
) -> DataFrame:
    """Return `keep_cols`, `rel_month` and zero-filled `defects` for months 1 to `through`."""
    months = series.selectExpr("*", f"explode(sequence(1L, {through})) AS rel_month")
    return months.select(
        *keep_cols, "rel_month", expr("coalesce(counts[rel_month], 0) AS defects")
    )


def to_dense_vectors(series: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert each series to the parallel dense arrays `months` and `counts`."""
    months = expr("sequence(1L, max_month)")
    counts = transform(months, lambda t: coalesce(col("counts")[t], lit(0)))
    return series.select(*keep_cols, months.alias("months"), counts.alias("counts"))


def with_counts(
    series: DataFrame, counts: Column, max_month: Column | None = None
) -> DataFrame:
    """Replace `counts` and recompute the totals. `max_month` defaults to the largest map key."""
    last_month = expr("array_max(map_keys(counts))") if max_month is None else max_month
    return series.withColumn("counts", counts).withColumns(
        {
            "max_month": last_month,
            "observed": cumulative_defects(last_month),
            "squares": sum_over_counts(lambda _, defects: F.pow(defects, 2)),
        }
    )


def pool_leave_one_out(series: DataFrame) -> DataFrame:
    """Replace each series' counts with the pooled counts of all other series.

    If there is only one series, it is dropped. `series` is read twice, so checkpoint it if it is
    expensive to compute.
    """
    pooled_counts = (
        collect_series(pool_counts(explode_series(series))).select("counts").scalar()
    )
    other_counts = (
        "map_zip_with(everyone, counts, (t, total, part) -> total - coalesce(part, 0))"
    )
    leave_one_out = with_counts(
        series.withColumn("everyone", pooled_counts),
        expr(f"map_filter({other_counts}, (t, y) -> y > 0)"),
    )
    return leave_one_out.drop("everyone").filter("max_month IS NOT NULL")


def cumulative_defects(month: Column) -> Column:
    """Sum the defects of a series up to and including `month`."""
    return sum_over_counts(lambda t, y: when(t <= month, y).otherwise(0)).cast("long")


def sum_over_counts(term: Callable[[Column, Column], Column]) -> Column:
    """Sum `term(month, defects)` over the entries of a series' `counts` map."""
    return aggregate(
        map_entries("counts"),
        lit(0.0),
        lambda acc, entry: acc + term(entry["key"], entry["value"]),
    )
