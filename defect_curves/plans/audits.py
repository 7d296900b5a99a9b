"""Data quality audits for rows the star join silently drops, duplicates or merges before fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr, isnotnull, lit, trim

from defect_curves.functions.months import months_apart
from defect_curves.functions.status import (
    FINISHED_STATUSES,
    has_status,
    matches_ignoring_case,
)
from defect_curves.functions.text import with_normalized_name
from defect_curves.operators.events import (
    align_defects,
    aggregate_first_days,
    compute_project_spans,
)
from defect_curves.operators.joins import skew_safe_join
from defect_curves.operators.series import (
    align_to_project_start,
    fill_gaps,
    collect_series,
)
from defect_curves.operators.star import CALENDAR_BYTES, Star, roll_up
from defect_curves.plans.arrivals import SELECT_POOLED
from defect_curves.plans.history import HISTORY_CTE_SQL, read_history
from defect_curves.sources.results import save_result
from defect_curves.sources.tables import read_table
from defect_curves.sources.workspace import checkpoint, materialize, table_scope

# Reasons for excluding a fact row from the model. The first matching condition takes precedence.
EXCLUSION_CONDITIONS = {
    "no_project": "finished_rows IS NULL",
    "no_day": "day_rows IS NULL",
    "not_finished": "finished_rows = 0",
    "no_name": "NOT has_name",
    "no_date": "NOT has_date",
}
# Broadcast threshold for the excluded project keys, as size on disk (about a million keys).
LOSING_KEYS_BYTES = 8 << 20


def defect_row_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statuses: Sequence[str] = FINISHED_STATUSES,
) -> DataFrame:
    """Count the fact rows that are `used` and those excluded for each reason.

    `extracted_rows` is their row count after the join. Excluded rows are saved as `unused`.
    """
    star = Star.read(spark, data_dir)
    is_finished = has_status(statuses)
    project_stats = star.projects.groupBy("project_key").agg(
        count_if(is_finished).alias("finished_rows"),
        (count_if(is_finished & isnotnull("project_name")) > 0).alias("has_name"),
    )
    date_stats = star.calendar.groupBy("date_key").agg(
        expr("count(*) AS day_rows"), expr("count(event_date) > 0 AS has_date")
    )
    dated_facts = skew_safe_join(
        star.defects, date_stats, "date_key", "left", broadcast_bytes=CALENDAR_BYTES
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for label, condition in EXCLUSION_CONDITIONS.items()
    )
    reason_expr = f"CASE {when_clauses} ELSE 'used' END AS reason"
    fact_counts = dated_facts.groupBy("project_key", "day_rows", "has_date").count()
    fact_counts = checkpoint(fact_counts.join(project_stats, "project_key", "left"))

    # Look up only keys whose facts are all excluded. Other keys are treated as finished and named.
    excluded_keys = fact_counts.filter("has_name IS NOT TRUE").selectExpr(
        "project_key", "finished_rows AS finished", "true AS loses"
    )
    key_counts = fact_counts.groupBy("project_key").agg(F.sum("count").alias("count"))
    with table_scope(spark):
        excluded_keys = materialize(excluded_keys.distinct())
        facts = skew_safe_join(
            dated_facts,
            excluded_keys,
            "project_key",
            "left",
            broadcast_bytes=LOSING_KEYS_BYTES,
            sizes=key_counts,
        ).selectExpr(
            "*",
            "if(project_key IS NULL OR loses, finished, 1) AS finished_rows",
            "loses IS NULL AS has_name",
        )
        excluded_rows = facts.selectExpr(*star.defects.columns, reason_expr).filter(
            "reason <> 'used'"
        )
        save_result(spark, output_dir, "defect_row_audit", unused=excluded_rows)

    zero_counts = spark.range(1).select(
        explode(lit([*EXCLUSION_CONDITIONS, "used"])), lit(0), lit(0)
    )
    return (
        fact_counts.selectExpr(
            reason_expr, "count", "count * finished_rows * day_rows AS extracted"
        )
        .union(zero_counts)
        .groupBy("reason")
        .agg(expr("sum(count) AS fact_rows"), expr("sum(extracted) AS extracted_rows"))
    )


DEFECT_ROW_AUDIT_SQL = """
WITH finished AS (SELECT * FROM projects WHERE status IN ('Completado', 'Terminado')),
explained AS (
    SELECT CASE
        WHEN NOT EXISTS (FROM projects WHERE project_key = d.project_key) THEN 'no_project'
        WHEN NOT EXISTS (FROM calendar WHERE date_key = d.date_key) THEN 'no_day'
        WHEN NOT EXISTS (FROM finished WHERE project_key = d.project_key) THEN 'not_finished'
        WHEN NOT EXISTS (FROM finished WHERE project_key = d.project_key
                         AND project_name IS NOT NULL) THEN 'no_name'
        WHEN NOT EXISTS (FROM calendar WHERE date_key = d.date_key
                         AND event_date IS NOT NULL) THEN 'no_date'
        ELSE 'used' END AS reason,
        (SELECT count(*) FROM finished WHERE project_key = d.project_key)
        * (SELECT count(*) FROM calendar WHERE date_key = d.date_key) AS matches
    FROM defects d
)
SELECT reason, count(matches) AS fact_rows, coalesce(sum(matches), 0)::BIGINT AS extracted_rows
FROM unnest(['no_project', 'no_day', 'not_finished', 'no_name', 'no_date', 'used']) r(reason)
LEFT JOIN explained USING (reason) GROUP BY reason
"""


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project and date keys that facts reference but that are missing from their dimension.

    `fact_rows` counts the orphaned facts that adding the key would recover, and `last_loaded_at`
    shows whether the key is still in use.
    """
    star = Star.read(spark, data_dir)

    def find_missing_keys(dimension: DataFrame, name: str, key: str) -> DataFrame:
        fact_counts = star.defects.groupBy(key).agg(
            expr("count(*) AS fact_rows"), expr("max(loaded_at) AS last_loaded_at")
        )
        # Avoid an anti join: Spark could push it below the aggregation and shuffle raw fact rows.
        dimension_keys = dimension.selectExpr(key, "true AS listed").distinct()
        unmatched_keys = fact_counts.join(dimension_keys, key, "left").filter(
            f"listed IS NULL AND {key} IS NOT NULL"
        )
        return unmatched_keys.selectExpr(
            f"'{name}' AS dimension",
            f"{key} AS key_value",
            "fact_rows",
            "last_loaded_at",
        )

    missing_project_keys = find_missing_keys(star.projects, "projects", "project_key")
    return missing_project_keys.unionByName(
        find_missing_keys(star.calendar, "calendar", "date_key")
    )


MISSING_DIMENSION_KEYS_SQL = """
SELECT dimension, key_value, count(*) AS fact_rows, max(loaded_at) AS last_loaded_at
FROM (SELECT 'projects' AS dimension, project_key AS key_value, loaded_at
      FROM defects ANTI JOIN projects USING (project_key)
      UNION ALL
      SELECT 'calendar', date_key, loaded_at FROM defects ANTI JOIN calendar USING (date_key))
WHERE key_value IS NOT NULL GROUP BY dimension, key_value
"""


def status_census(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Count project rows and joined defects per raw status, to diagnose an empty or small extract.

    `near_miss` flags statuses that would be `selected` as finished if case and leading or
    trailing spaces were ignored.
    """
    star = Star.read(spark, data_dir)
    status_counts = (
        star.projects.selectExpr("status", "1 AS project_rows", "0 AS defects")
        .unionByName(star.tally("status").withColumn("project_rows", lit(0)))
        .groupBy("status")
        .agg(expr("sum(project_rows) AS project_rows"), expr("sum(defects) AS defects"))
    )
    is_exact_match = has_status(statuses).eqNullSafe(True)
    is_normalized_match = matches_ignoring_case(trim("status"), statuses).eqNullSafe(
        True
    )
    return status_counts.withColumns(
        {
            "is_empty": expr("defects = 0"),
            "selected": is_exact_match,
            "near_miss": is_normalized_match & ~is_exact_match,
        }
    )


STATUS_CENSUS_SQL = """
SELECT status, count(*) AS project_rows, sum(matches)::BIGINT AS defects,
       sum(matches) = 0 AS is_empty,
       coalesce(status IN ('Completado', 'Terminado'), false) AS selected,
       coalesce(regexp_full_match(status, ' *(completado|terminado) *', 'i'), false)
       AND NOT selected AS near_miss
FROM (SELECT status, (SELECT count(*) FROM defects JOIN calendar USING (date_key)
                      WHERE project_key = p.project_key) AS matches
      FROM projects p)
GROUP BY status
"""


def repeated_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate project and date keys, and the `extra_rows` they add through join fan-out.

    `copies` is the number of rows with the key, and `versions` is the number of distinct ones.
    """
    star = Star.read(spark, data_dir)
    duplicate_project_keys = _find_duplicate_keys(
        star.defects, star.projects, "projects", "project_key"
    )
    return duplicate_project_keys.unionByName(
        _find_duplicate_keys(star.defects, star.calendar, "calendar", "date_key")
    )


REPEATED_DIMENSION_KEYS_SQL = """
SELECT *, fact_rows * (copies - 1) AS extra_rows
FROM (
    SELECT 'projects' AS dimension, project_key AS key_value, count(*) AS copies,
           count(DISTINCT p) AS versions,
           (SELECT count(*) FROM defects WHERE project_key = p.project_key) AS fact_rows
    FROM projects p GROUP BY project_key
    UNION ALL
    SELECT 'calendar', date_key, count(*), count(DISTINCT c),
           (SELECT count(*) FROM defects WHERE date_key = c.date_key)
    FROM calendar c GROUP BY date_key
)
WHERE key_value IS NOT NULL AND copies > 1
"""


def _find_duplicate_keys(
    defects: DataFrame, dimension: DataFrame, name: str, key: str
) -> DataFrame:
    duplicate_keys = (
        dimension.filter(isnotnull(key))
        .groupBy(*dimension.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter("copies > 1")
    )
    fact_counts = defects.groupBy(key).agg(count("*").alias("uses"))
    return duplicate_keys.join(fact_counts, key, "left").selectExpr(
        f"'{name}' AS dimension",
        f"{key} AS key_value",
        "copies",
        "versions",
        "coalesce(uses, 0) AS fact_rows",
        "coalesce(uses, 0) * (copies - 1) AS extra_rows",
    )


def repeat_inflation_series(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Measure how much duplicate fact and dimension rows inflate each month of the pooled series.

    `distinct_defects` counts each `defect_id` once, in the earliest month in which it occurs.
    """
    history = read_history(spark, data_dir, statuses)
    fact_counts = aggregate_first_days(history)
    first_occurrences = (
        align_defects(history, "defect_id", counted=fact_counts)
        .groupBy("defect_id")
        .agg(F.min("rel_month").alias("rel_month"))
        .selectExpr("rel_month", "0 AS defects", "1 AS firsts")
    )
    monthly_counts = (
        align_to_project_start(
            roll_up(fact_counts, history.usable().projects, ["project_name", "month"])
        )
        .selectExpr("rel_month", "defects", "0 AS firsts")
        .unionByName(first_occurrences)
        .groupBy("rel_month")
        .agg(expr("sum(defects) AS defects"), expr("sum(firsts) AS firsts"))
    )
    distinct_by_month = expr(
        "map_from_entries(collect_list(struct(rel_month, firsts)))"
    )
    return fill_gaps(
        collect_series(monthly_counts, firsts=distinct_by_month), "firsts"
    ).selectExpr(
        "rel_month",
        "defects AS counted",
        "coalesce(firsts[rel_month], 0) AS distinct_defects",
        "defects - coalesce(firsts[rel_month], 0) AS surplus",
    )


REPEAT_INFLATION_SERIES_SQL = f"""{HISTORY_CTE_SQL}
SELECT rel_month, defects AS counted, count(defect_id) AS distinct_defects,
       defects - count(defect_id) AS surplus
FROM ({SELECT_POOLED})
LEFT JOIN (SELECT defect_id, min(rel_month) AS rel_month FROM history GROUP BY defect_id)
USING (rel_month) GROUP BY rel_month, defects
"""


def shared_project_names(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Find project keys that are merged into one series because they share a name.

    `month_shift` is the number of months by which the merge shifts a key's defects later.
    """
    history = read_history(spark, data_dir, statuses)
    key_starts = checkpoint(
        compute_project_spans(history, "project_key").selectExpr(
            "project_name", "project_key", "defects", "date(start_date) AS own_start"
        )
    )
    shared_names = (
        key_starts.groupBy("project_name")
        .agg(F.min("own_start").alias("shared_start"), count("*").alias("keys"))
        .filter("keys > 1")
        .drop("keys")
    )
    merged_keys = skew_safe_join(
        key_starts, shared_names, "project_name", no_larger_than=history.projects
    )
    return merged_keys.withColumn(
        "month_shift", months_apart("shared_start", "own_start")
    )


SHARED_PROJECT_NAMES_SQL = f"""{HISTORY_CTE_SQL}
SELECT project_name, project_key, count(*) AS defects, min(event_date)::DATE AS own_start,
       start_date::DATE AS shared_start,
       date_diff('month', start_date, min(event_date)) AS month_shift
FROM history GROUP BY project_name, project_key, start_date
QUALIFY count(*) OVER (PARTITION BY project_name) > 1
"""


def project_name_variants(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Find finished projects whose names differ only in case, whitespace or Unicode normalization."""
    projects = read_table(spark, data_dir, "projects")
    finished_projects = projects.filter(
        has_status(statuses) & isnotnull("project_name")
    )
    names = finished_projects.groupBy("project_name").agg(
        count("*").alias("project_rows")
    )
    names = checkpoint(with_normalized_name(names, "project_name", "folded_name"))
    variant_counts = names.groupBy("folded_name").agg(count("*").alias("variants"))
    variants = skew_safe_join(
        names,
        variant_counts.filter("variants > 1"),
        "folded_name",
        no_larger_than=projects,
    )
    return variants.select("project_name", "folded_name", "project_rows", "variants")


PROJECT_NAME_VARIANTS_SQL = r"""
SELECT *, count(*) OVER (PARTITION BY folded_name) AS variants
FROM (SELECT project_name,
             trim(regexp_replace(lower(nfc_normalize(project_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
             AS folded_name,
             count(*) AS project_rows
      FROM projects WHERE status IN ('Completado', 'Terminado') AND project_name IS NOT NULL
      GROUP BY project_name)
QUALIFY variants > 1
"""
