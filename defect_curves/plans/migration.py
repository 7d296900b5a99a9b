"""Migrate the legacy tracker's export into the star schema so that all other jobs can read it."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, isnull, lit, to_date, xxhash64

from defect_curves.operators.joins import KeySet, skew_safe_join
from defect_curves.operators.star import CALENDAR_BYTES, Star
from defect_curves.plans.legacy import validate_lines
from defect_curves.sources.results import result_folder, save_result
from defect_curves.sources.tables import read_table
from defect_curves.sources.workspace import get_file_system, materialize

log = logging.getLogger(__name__)

RESULT_NAME = "legacy_star_load"
# A migrated fact's description is this prefix plus its line number. Its ID hashes the whole line.
DESCRIPTION_PREFIX = "Older tracker's export, line "
_IDENTITY_COLUMNS = ["defect_id", "description"]
_DIMENSION_KEY_COLUMNS = ["project_key", "date_key"]


def legacy_star_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    status: str = "Terminado",
    loaded_at: str | None = None,
) -> DataFrame:
    """Save the star schema with the export added, and return each valid line with its keys.

    Each valid line becomes a fact, and each project name becomes a separate project, even if a
    non-migrated project has the same name. A date maps to its smallest unambiguous date key, or to
    a new calendar row if it has none.

    The output directory can be the `data_dir` of other jobs, and quarantines invalid lines in
    `set_aside`. It can also be the `data_dir` of a later load from `export_dir`, which skips lines
    that are already loaded. New facts are timestamped with `loaded_at`. To keep reruns
    deterministic, this defaults to the latest existing load time, or to each fact's event date if
    the fact table is empty.
    """
    star = Star.read(spark, data_dir)
    lines = materialize(
        validate_lines(read_table(spark, export_dir or data_dir, "legacy_defects"))
    )
    valid_lines = lines.filter("reason IS NULL").select(
        "line_id",
        "project_name",
        to_date("event_date").alias("event_date"),
        xxhash64("line_id", "project_name", "date_text").alias("defect_id"),
        concat(lit(DESCRIPTION_PREFIX), "line_id").alias("description"),
    )
    loaded_facts = star.defects.filter(
        F.col("description").startswith(DESCRIPTION_PREFIX)
    )
    loaded_facts = materialize(
        loaded_facts.select(*_IDENTITY_COLUMNS, *_DIMENSION_KEY_COLUMNS).dropDuplicates(
            _IDENTITY_COLUMNS
        )
    )
    pending_lines = valid_lines.join(loaded_facts, _IDENTITY_COLUMNS, "left_anti")

    existing_projects = (
        KeySet(loaded_facts, "project_key")
        .select(star.projects)
        .groupBy("project_name")
    )
    existing_projects = existing_projects.agg(F.min("project_key").alias("project_key"))
    new_projects = _generate_surrogate_keys(
        pending_lines, existing_projects, "project_name", "project_key", star
    )
    existing_dates = materialize(_get_unique_date_keys(star.calendar))
    new_dates = _generate_surrogate_keys(
        pending_lines, existing_dates, "event_date", "date_key", star
    )
    dated_lines = skew_safe_join(
        pending_lines,
        existing_dates.unionByName(new_dates),
        "event_date",
        broadcast_bytes=CALENDAR_BYTES,
    )
    new_lines = materialize(
        skew_safe_join(
            dated_lines, existing_projects.union(new_projects), "project_name"
        )
    )

    line_count, rejected_count = lines.agg(F.count("*"), F.count("reason")).first()
    added_counts = [df.count() for df in (new_lines, new_projects, new_dates)]
    log.info("Read %d lines and set %d aside.", line_count, rejected_count)
    log.info("Added %d facts, %d projects and %d days.", *added_counts)
    if not _is_same_path(
        spark, data_dir, result_folder(spark, output_dir, RESULT_NAME)
    ):
        max_loaded_at = star.defects.agg(F.max("loaded_at")).scalar()
        timestamps = (
            col.cast("timestamp_ntz")
            for col in (lit(loaded_at), max_loaded_at, new_lines.event_date)
        )
        new_facts = new_lines.select(
            *_IDENTITY_COLUMNS,
            *_DIMENSION_KEY_COLUMNS,
            coalesce(*timestamps).alias("loaded_at")
        )
        new_projects = new_projects.withColumn("status", lit(status))
        output_tables = {
            "defects.parquet": star.defects.unionByName(
                new_facts, allowMissingColumns=True
            ),
            "projects.parquet": star.projects.unionByName(
                new_projects, allowMissingColumns=True
            ),
            "calendar.parquet": star.calendar.unionByName(new_dates),
            "set_aside": lines.filter("reason IS NOT NULL").drop(
                "event_date", "outcome"
            ),
        }
        save_result(spark, output_dir, RESULT_NAME, **output_tables)
    elif any(added_counts):
        raise ValueError(
            "New lines need an output folder other than the star that is read."
        )
    return new_lines.unionByName(
        valid_lines.join(loaded_facts, _IDENTITY_COLUMNS)
    ).select(
        "line_id",
        *_DIMENSION_KEY_COLUMNS,
        "project_name",
        lit(status).alias("status"),
        "event_date"
    )


def _get_unique_date_keys(calendar: DataFrame) -> DataFrame:
    """Return each date's smallest non-duplicated key, so that a join matches only that date."""
    key_counts = calendar.groupBy("date_key").agg(
        expr("count(*) AS copies"), expr("max(event_date) AS event_date")
    )
    unique_keys = key_counts.filter("copies = 1").dropna()
    return unique_keys.groupBy("event_date").agg(F.min("date_key").alias("date_key"))


def _generate_surrogate_keys(
    lines: DataFrame, existing: DataFrame, value_col: str, key_col: str, star: Star
) -> DataFrame:
    """Generate a key for each value not in `existing`, unused by both the dimension and the facts.

    Keys are hashes, which avoids numbering rows in a single task and keeps reruns deterministic.
    On any collision, all keys are regenerated with the next seed.
    """
    new_values = (
        lines.select(value_col)
        .distinct()
        .join(existing, value_col, "left")
        .filter(isnull(key_col))
    )
    dimensions = (
        table for table in (star.projects, star.calendar) if key_col in table.columns
    )
    used_keys = star.defects.select(key_col).union(next(dimensions).select(key_col))
    for seed in count():
        candidate_keys = materialize(
            new_values.select(value_col, xxhash64(lit(seed), value_col).alias(key_col))
        )
        grouped_by_key = used_keys.unionByName(
            candidate_keys, allowMissingColumns=True
        ).groupBy(key_col)
        collisions = grouped_by_key.agg(
            ((F.count(value_col) > 0) & (F.count("*") > 1)).alias("clash")
        )
        if collisions.filter("clash").isEmpty():
            return candidate_keys


def _is_same_path(spark: SparkSession, *paths: str) -> bool:
    resolved_paths = (get_file_system(spark, path) for path in paths)
    return (
        len(
            {
                fs.makeQualified(hadoop_path).toString()
                for fs, hadoop_path in resolved_paths
            }
        )
        == 1
    )
