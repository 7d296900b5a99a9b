"""Upsert updates into the project dimension. Each update contains the full new row for its key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from defect_curves.functions.status import FINISHED_STATUSES, has_status
from defect_curves.operators.joins import KeySet, skew_safe_join

PROJECT_COLUMNS = ("project_key", "project_name", "status", "portfolio")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per non-null key by `changed_at`, breaking ties by `update_id`."""
    latest_update = max_by(struct(*updates.columns), struct("changed_at", "update_id"))
    valid_updates = updates.filter("project_key IS NOT NULL")
    return (
        valid_updates.groupBy("project_key")
        .agg(latest_update.alias("winner"))
        .select("winner.*")
    )


def upsert_projects(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert into the dimension, setting `action` to `kept`, `updated` or `inserted`.

    The latest update for a key replaces all existing rows with that key. Other rows are
    preserved, including duplicates and null keys.
    """
    latest_updates = get_latest_updates(updates).select(*PROJECT_COLUMNS)
    changed_keys = updates.select("project_key").distinct()
    unchanged_rows = skew_safe_join(
        projects.select(*PROJECT_COLUMNS), changed_keys, "project_key", "left_anti"
    )
    existing_keys = (
        projects.select("project_key").distinct().withColumn("action", lit("updated"))
    )
    upserted_rows = latest_updates.join(existing_keys, "project_key", "left").fillna(
        {"action": "inserted"}
    )
    return unchanged_rows.withColumn("action", lit("kept")).unionByName(upserted_rows)


def get_affected_project_names(old_rows: DataFrame, new_rows: DataFrame) -> KeySet:
    """Return the project names whose series may change when `new_rows` replace `old_rows`."""
    names = old_rows.select("project_name").unionByName(new_rows.select("project_name"))
    return KeySet(names, "project_name")


def filter_historical_projects(
    projects: DataFrame, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Filter to finished projects with a non-null key and name; only these feed the history."""
    return projects.filter(has_status(statuses)).dropna(
        subset=["project_key", "project_name"]
    )
