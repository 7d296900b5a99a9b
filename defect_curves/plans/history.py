"""Extract and summarize the defect-level history of finished projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from defect_curves.functions.months import month_index, months_apart
from defect_curves.functions.status import FINISHED_STATUSES
from defect_curves.operators.events import align_defects, compute_project_spans
from defect_curves.operators.star import Star

# Shared CTEs for the reference queries: `extracted` is the star join for finished projects, and
# `history` keeps its rows with a non-null name and date, aligned to each project's start.
HISTORY_CTE_SQL = """
WITH extracted AS (
    SELECT defect_id, project_key, project_name, portfolio, severity, loaded_at,
           CAST(event_date AS TIMESTAMP) AS event_date
    FROM defects JOIN projects USING (project_key) JOIN calendar USING (date_key)
    WHERE status IN ('Completado', 'Terminado')
), history AS (
    SELECT *, min(event_date) OVER (PARTITION BY project_name) AS start_date,
           date_diff('month', start_date, event_date) + 1 AS rel_month
    FROM extracted
    WHERE project_name IS NOT NULL AND event_date IS NOT NULL
)"""


def read_history(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> Star:
    """Read the star schema from `data_dir` and filter it to finished projects."""
    return Star.read(spark, data_dir).finished(statuses)


def finished_defect_extract(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return the project name and date of every defect in a finished project, including nulls."""
    return read_history(spark, data_dir, statuses).rows("project_name", "event_date")


FINISHED_DEFECT_EXTRACT_SQL = (
    f"{HISTORY_CTE_SQL} SELECT project_name, event_date FROM extracted"
)


def finished_defect_count(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return the extract's row count as one row, a cheap check that there is history to model."""
    total = read_history(spark, data_dir, statuses).tally()
    return total.selectExpr(
        "coalesce(defects, 0) AS loaded", "defects IS NULL AS is_empty"
    )


FINISHED_DEFECT_COUNT_SQL = f"""{HISTORY_CTE_SQL}
SELECT count(*) AS loaded, count(*) = 0 AS is_empty FROM extracted
"""


def project_starts(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return the first and last defect dates and the defect count for each finished project."""
    return compute_project_spans(read_history(spark, data_dir, statuses))


PROJECT_STARTS_SQL = f"""{HISTORY_CTE_SQL}
SELECT project_name, start_date, max(event_date) AS last_date, count(*) AS defects
FROM history GROUP BY project_name, start_date
"""


def aligned_defects(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return each valid defect with its project's start date and its month relative to that date."""
    return align_defects(read_history(spark, data_dir, statuses), "defect_id")


ALIGNED_DEFECTS_SQL = f"""{HISTORY_CTE_SQL}
SELECT defect_id, project_name, event_date, start_date, rel_month FROM history
"""


def late_start_shifts(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Find projects whose start month moved earlier because of late-arriving defects.

    `first_start` is the start date as of the project's first load day, and `late_rows` counts
    the defects dated before that month that were loaded later.
    """
    # Pack load day and event day into one sortable bigint so Spark can use a hash aggregation.
    load_day = "unix_date(date(loaded_at))"
    event_day = "unix_date(date(event_date))"
    arrival_key = expr(f"shiftleft(bigint({load_day}), 32) + {event_day} + {2**31}")
    monthly_counts = (
        read_history(spark, data_dir, statuses)
        .usable()
        .tally(
            "project_name",
            "month",
            arrival=(F.min, arrival_key),
            earliest=(F.min, "event_date"),
        )
    )
    first_arrival_key = F.min("arrival").over(Window.partitionBy("project_name"))
    with_first_load = monthly_counts.withColumn(
        "arrival", first_arrival_key
    ).withColumns(
        {
            "first_load_day": expr("date_from_unix_date(int(shiftright(arrival, 32)))"),
            "first_start": expr(
                f"date_from_unix_date(int(pmod(arrival, {2**32}) - {2**31}))"
            ),
        }
    )
    return (
        with_first_load.filter(col("month") < month_index("first_start"))
        .groupBy("project_name", "first_load_day", "first_start")
        .agg(
            expr("date(min(earliest)) AS final_start"),
            expr("sum(defects) AS late_rows"),
        )
        .select(
            "project_name",
            "first_load_day",
            "first_start",
            "final_start",
            months_apart("final_start", "first_start").alias("month_shift"),
            "late_rows",
        )
    )


LATE_START_SHIFTS_SQL = f"""{HISTORY_CTE_SQL}, as_first_seen AS (
    SELECT *, first(loaded_at::DATE) OVER arrivals AS first_load_day,
           first(event_date::DATE) OVER arrivals AS first_start
    FROM history
    WINDOW arrivals AS (PARTITION BY project_name ORDER BY loaded_at::DATE, event_date)
)
SELECT project_name, first_load_day, first_start, start_date::DATE AS final_start,
       date_diff('month', start_date, first_start) AS month_shift, count(*) AS late_rows
FROM as_first_seen WHERE event_date < date_trunc('month', first_start) GROUP BY ALL
"""
