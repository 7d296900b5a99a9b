"""Empirical defect arrival series and statistics for finished projects, without curve fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, rtrim

from defect_curves.functions.status import FINISHED_STATUSES, matches_ignoring_case
from defect_curves.operators.series import (
    to_dense_vectors,
    fill_gaps,
    pool_counts,
    pooled_series,
    count_by_project,
    project_series,
    merge_start_cohorts,
)
from defect_curves.operators.star import Star
from defect_curves.plans.history import HISTORY_CTE_SQL, read_history

PERCENTILES = (50, 90, 95)

# Final SELECT for gap-filled pooled counts. Requires a `history` CTE with a `rel_month` column.
SELECT_POOLED = """
SELECT month AS rel_month, count(rel_month) AS defects
FROM (SELECT unnest(generate_series(1, max(rel_month))) AS month FROM history)
LEFT JOIN history ON month = rel_month GROUP BY month
"""

_WITH_PROJECT_MONTHS = f"""{HISTORY_CTE_SQL}, project_months AS (
    SELECT project_name, rel_month, count(event_date) AS defects
    FROM (SELECT project_name, unnest(generate_series(1, max(rel_month))) AS rel_month
          FROM history GROUP BY project_name)
    LEFT JOIN history USING (project_name, rel_month) GROUP BY project_name, rel_month
)"""


def pooled_arrival_series(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Count defects per relative month across all finished projects, filling gaps with zero."""
    return fill_gaps(pooled_series(read_history(spark, data_dir, statuses)))


POOLED_ARRIVAL_SERIES_SQL = HISTORY_CTE_SQL + SELECT_POOLED


def pooled_series_case_blind(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return the pooled series as a database ignoring status case and trailing spaces would."""
    is_finished = matches_ignoring_case(rtrim("status"), statuses)
    return fill_gaps(
        pooled_series(Star.read(spark, data_dir).where_project(is_finished))
    )


POOLED_SERIES_CASE_BLIND_SQL = f"""
WITH history AS (
    SELECT 1 + date_diff('month', min(event_date) OVER (PARTITION BY project_name), event_date)
           AS rel_month
    FROM defects JOIN projects USING (project_key) JOIN calendar USING (date_key)
    WHERE regexp_full_match(status, '(completado|terminado) *', 'i')
      AND project_name IS NOT NULL AND event_date IS NOT NULL
){SELECT_POOLED}"""


def severity_arrival_series(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return the pooled series per raw severity value, to show if severe defects arrive earlier."""
    history = read_history(spark, data_dir, statuses)
    series = pooled_series(merge_start_cohorts(history), ["severity"])
    return fill_gaps(series, "severity")


SEVERITY_ARRIVAL_SERIES_SQL = f"""{HISTORY_CTE_SQL}
SELECT m.severity, m.rel_month, count(h.rel_month) AS defects
FROM (SELECT severity, unnest(generate_series(1, max(rel_month))) AS rel_month
      FROM history GROUP BY severity) m
LEFT JOIN history h ON m.severity IS NOT DISTINCT FROM h.severity AND m.rel_month = h.rel_month
GROUP BY m.severity, m.rel_month
"""


def project_arrival_series(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return gap-filled monthly defect counts and a running total for each finished project."""
    monthly_counts = fill_gaps(
        project_series(read_history(spark, data_dir, statuses)), "project_name"
    )
    cumulative_window = Window.partitionBy("project_name").orderBy("rel_month")
    return monthly_counts.withColumn(
        "cumulative", F.sum("defects").over(cumulative_window)
    )


PROJECT_ARRIVAL_SERIES_SQL = f"""{_WITH_PROJECT_MONTHS}
SELECT *, (sum(defects) OVER (PARTITION BY project_name ORDER BY rel_month))::BIGINT AS cumulative
FROM project_months
"""


def project_series_vectors(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return each finished project's series as two parallel arrays for external modelling tools."""
    return to_dense_vectors(
        project_series(read_history(spark, data_dir, statuses)), "project_name"
    )


PROJECT_SERIES_VECTORS_SQL = f"""{_WITH_PROJECT_MONTHS}
SELECT project_name, list(rel_month ORDER BY rel_month) AS months,
       list(defects ORDER BY rel_month) AS counts
FROM project_months GROUP BY project_name
"""


def typical_project_profile(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Compute a typical project's monthly profile, since large projects dominate the pooled series.

    The mean and median cover the projects whose series reach that month. `mean_share` is the
    month's share of a project's defects, averaged over all projects, and sums to 1.
    """
    monthly_counts = fill_gaps(
        project_series(read_history(spark, data_dir, statuses)), "observed"
    )
    # N defects yield fewer than √(2N) distinct counts, so the exact median reads few rows.
    histogram = monthly_counts.groupBy("rel_month", "defects").agg(
        expr("count(*) AS projects"), expr("sum(defects / observed) AS shares")
    )
    profile = histogram.groupBy("rel_month").agg(
        expr("sum(projects) AS projects"),
        expr("sum(defects * projects) / sum(projects) AS mean_defects"),
        expr("percentile(defects, 0.5, projects) AS median_defects"),
        expr("sum(shares) AS shares"),
    )
    nested_profile = profile.selectExpr(
        "collect_list(struct(*)) AS months", "max(projects) AS total"
    )
    with_total = nested_profile.selectExpr("inline(months)", "total")
    return with_total.withColumn("mean_share", expr("shares / total")).drop(
        "shares", "total"
    )


TYPICAL_PROJECT_PROFILE_SQL = f"""{_WITH_PROJECT_MONTHS}
SELECT rel_month, count(*) AS projects, avg(defects) AS mean_defects,
       median(defects) AS median_defects,
       sum(share) / (SELECT count(DISTINCT project_name) FROM history) AS mean_share
FROM (SELECT *, defects / sum(defects) OVER (PARTITION BY project_name) AS share
      FROM project_months)
GROUP BY rel_month
"""


def projects_per_month(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Count the projects contributing to each non-empty month of the pooled series.

    Alignment already yields one row per project and month, so the count is exact and no
    approximate distinct count is needed.
    """
    return pool_counts(count_by_project(read_history(spark, data_dir, statuses)))


PROJECTS_PER_MONTH_SQL = f"""{HISTORY_CTE_SQL}
SELECT rel_month, count(*) AS defects, count(DISTINCT project_name) AS projects
FROM history GROUP BY rel_month
"""


def arrival_percentiles(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Compute p50, p90 and p95 of the days from project start to defect discovery, per portfolio.

    Ages are whole days bounded by the calendar's date range, so their histogram is as small as
    a quantile sketch and gives exact results.
    """
    history = read_history(spark, data_dir, statuses).usable()
    daily_counts = history.tally("project_name", "portfolio", "event_date")
    start_date = F.min("event_date").over(Window.partitionBy("project_name"))
    with_age = daily_counts.withColumn(
        "age", datediff("event_date", start_date).cast("long")
    )
    age_histogram = with_age.groupBy("portfolio", "age").agg(
        F.sum("defects").alias("defects")
    )
    portfolio_window = Window.partitionBy("portfolio")
    cumulative_counts = age_histogram.withColumns(
        {
            "so_far": F.sum("defects").over(portfolio_window.orderBy("age")),
            "total": F.sum("defects").over(portfolio_window),
        }
    )
    percentile_exprs = (
        f"min(age) FILTER (WHERE 100 * so_far >= {p} * total) AS p{p}"
        for p in PERCENTILES
    )
    return cumulative_counts.groupBy("portfolio").agg(
        F.sum("defects").alias("defects"), *map(expr, percentile_exprs)
    )


ARRIVAL_PERCENTILES_SQL = f"""{HISTORY_CTE_SQL}
SELECT portfolio, count(*) AS defects, quantile_disc(age, 0.5) AS p50,
       quantile_disc(age, 0.9) AS p90, quantile_disc(age, 0.95) AS p95
FROM (SELECT portfolio, date_diff('day', start_date, event_date) AS age FROM history)
GROUP BY portfolio
"""
