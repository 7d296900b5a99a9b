"""Process the legacy tracker's defect export, where each line has a project name and date string."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from defect_curves.functions.months import month_index
from defect_curves.functions.status import FINISHED_STATUSES
from defect_curves.functions.text import parse_timestamp
from defect_curves.operators.fitting import UNCAPPED_BOUNDS, fit_curves
from defect_curves.operators.series import (
    align_to_project_start,
    fill_gaps,
    collect_series,
    pool_counts,
    count_by_project,
)
from defect_curves.plans.arrivals import SELECT_POOLED
from defect_curves.plans.fits import FIT_COLUMNS
from defect_curves.plans.history import read_history
from defect_curves.sources.results import save_result
from defect_curves.sources.tables import read_table
from defect_curves.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def legacy_date_conversion(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each line's date as a timestamp, setting `outcome` to `ok`, `missing` or `bad`.

    If `strict` is true, raise a ValueError when any date is malformed.
    """
    lines = parse_event_dates(read_table(spark, data_dir, "legacy_defects"))
    if strict:
        bad_count, first_bad_id = (
            lines.filter("outcome = 'bad'").agg(count("*"), F.min("line_id")).first()
        )
        if bad_count:
            raise ValueError(
                f"{bad_count} lines have a bad date; the first is line {first_bad_id}."
            )
    return lines.select("line_id", "project_name", "event_date", "outcome")


LEGACY_DATE_CONVERSION_SQL = r"""
SELECT line_id, project_name,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
                 AND text >= '0001' AND text[12:13] < '24'
            THEN try_cast(text AS TIMESTAMP) END AS event_date,
       CASE WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN event_date IS NULL THEN 'bad' ELSE 'ok' END AS outcome
FROM (SELECT *, trim(date_text, ' ') AS text FROM legacy_defects)
"""


def legacy_arrival_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the export's gap-filled pooled series, and save rejected lines with their reasons."""
    lines = validate_lines(read_table(spark, data_dir, "legacy_defects"))
    rejected_lines = lines.filter("reason IS NOT NULL").drop("event_date", "outcome")
    saved_tables = save_result(
        spark, output_dir, "legacy_arrival_series", set_aside=rejected_lines
    )
    series = checkpoint(collect_series(pool_counts(count_lines_by_project(lines))))
    valid_count = series.first().observed or 0
    rejected_count = saved_tables["set_aside"].count()
    log.info(
        "Read %d lines: %d used, %d set aside.",
        valid_count + rejected_count,
        valid_count,
        rejected_count,
    )
    return fill_gaps(series)


LEGACY_ARRIVAL_SERIES_SQL = f"""
WITH history AS (
    SELECT 1 + date_diff('month', min(event_date) OVER (PARTITION BY project_name), event_date)
           AS rel_month
    FROM ({LEGACY_DATE_CONVERSION_SQL}) WHERE project_name IS NOT NULL AND outcome = 'ok'
){SELECT_POOLED}"""


def tracker_comparison_fits(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Fit uncapped pooled curves to the `warehouse`, the `legacy` export and `both` combined.

    Similar peak months indicate that the legacy projects can be added to the history.
    """
    lines = validate_lines(read_table(spark, data_dir, "legacy_defects"))
    legacy_counts = pool_counts(count_lines_by_project(lines)).withColumn(
        "source", lit("legacy")
    )
    warehouse_counts = pool_counts(
        count_by_project(read_history(spark, data_dir, statuses))
    )
    counts = legacy_counts.unionByName(
        warehouse_counts.withColumn("source", lit("warehouse"))
    ).withColumn("source", expr("explode(array(source, 'both'))"))
    series = collect_series(pool_counts(counts, ["source"]), ["source"])
    return fit_curves(series, UNCAPPED_BOUNDS).select("source", *FIT_COLUMNS)


def parse_event_dates(lines: DataFrame) -> DataFrame:
    """Parse `date_text` into `event_date` and record the parse status in `outcome`."""
    outcome = (
        when(expr("coalesce(trim(date_text), '') = ''"), "missing")
        .when(isnull("event_date"), "bad")
        .otherwise("ok")
    )
    return lines.withColumn("event_date", parse_timestamp("date_text")).withColumn(
        "outcome", outcome
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the dates and add a rejection `reason`, which is null for valid lines."""
    reason = (
        when(isnull("project_name"), "no_name")
        .when(col("outcome") == "missing", "missing_date")
        .when(col("outcome") == "bad", "bad_date")
    )
    return parse_event_dates(lines).withColumn("reason", reason)


def count_lines_by_project(lines: DataFrame) -> DataFrame:
    """Count parsed lines per project and relative month, excluding null names and dates."""
    monthly_counts = lines.groupBy(
        "project_name", month_index("event_date").alias("month")
    ).agg(count("*").alias("defects"))
    return align_to_project_start(
        monthly_counts.filter("project_name IS NOT NULL")
    ).filter("rel_month IS NOT NULL")
