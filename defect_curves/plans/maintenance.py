"""Jobs that maintain stored tables incrementally instead of rebuilding them.

Given a `state_dir`, a job resumes from the state stored there. Otherwise it starts from empty
state in a new directory.
"""

import logging
import posixpath
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr

from defect_curves.functions.months import month_index, month_start
from defect_curves.functions.status import FINISHED_STATUSES
from defect_curves.operators.fitting import CAPPED_BOUNDS, Bounds, fit_curves
from defect_curves.operators.joins import KeySet
from defect_curves.operators.series import align_to_project_start, collect_series
from defect_curves.operators.star import (
    Star,
    count_by_key_and_month,
    roll_up,
    with_dates,
)
from defect_curves.operators.updates import (
    filter_historical_projects,
    get_latest_updates,
    upsert_projects,
    get_affected_project_names,
)
from defect_curves.sources.results import save_result
from defect_curves.sources.stored import KeyedTable
from defect_curves.sources.tables import read_table
from defect_curves.sources.workspace import materialize, new_scratch_path, table_scope

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("project_key", "month_start", "defects", "last_loaded_at")
_IDS_PER_YEAR = 10**14


class LoadYearStats(NamedTuple):
    """Statistics for one `loaded_at` year: defect count, aggregated row count and event years."""

    year: int
    defects: int
    rows: int | None = None
    found_in: Collection[int] | None = None

    @property
    def number(self) -> int:
        """The batch number, which increases if the year has gained defects since it was applied."""
        return self.year * _IDS_PER_YEAR + self.defects


def monthly_counts_upsert(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain defect counts per project key and calendar month, so refits avoid a fact scan.

    The fact table grows by one load per calendar year of `loaded_at`. Pending loads are aggregated
    in a single scan and upserted oldest first. The last applied year may have been incomplete: if
    it has gained rows at any point in the year, it is recounted and its previous count replaced.
    """
    table = monthly_counts_table(
        spark, state_dir or new_scratch_path(spark, "monthly-counts")
    )
    star = Star.read(spark, data_dir).with_defect_columns(load_year=F.year("loaded_at"))
    with table_scope(spark):
        pending_counts = aggregate_load_counts(
            _get_pending_facts(table, star), star.calendar, "load_year"
        )
        counts = materialize(pending_counts, partition_by="load_year")
        load_stats = counts.groupBy("load_year").agg(
            F.sum("defects"), count("*"), collect_set(F.year("month_start"))
        )
        for load in map(LoadYearStats._make, sorted(load_stats.collect())):
            upsert_load(table, counts.filter(col("load_year") == load.year), load)
            log.info(
                "Applied the %d defects that were loaded in %d.",
                load.defects,
                load.year,
            )
    return table.read().select(*COUNT_COLUMNS)


MONTHLY_COUNTS_SQL = """
SELECT project_key, date_trunc('month', event_date)::DATE AS month_start, count(*) AS defects,
       max(loaded_at) AS last_loaded_at
FROM defects JOIN calendar USING (date_key)
WHERE project_key IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
"""


def monthly_counts_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the monthly counts table, partitioned by year.

    `from_last_load` holds the number of defects that a row's latest load contributed.
    """
    return KeyedTable(
        spark,
        posixpath.join(state_dir, "monthly_counts"),
        "project_key bigint, month_start date, defects bigint, last_loaded_at timestamp_ntz, "
        "from_last_load bigint",
        key=["project_key", "month_start"],
        partition="year(month_start)",
    )


def aggregate_load_counts(
    defects: DataFrame, calendar: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate new facts into rows for the monthly counts table."""
    counts = count_by_key_and_month(
        defects, calendar, *group_cols, last_loaded_at=F.max("loaded_at")
    )
    return counts.withColumn("month_start", month_start(col("month"))).drop("month")


def upsert_load(table: KeyedTable, counts: DataFrame, load: LoadYearStats) -> None:
    """Add a load's counts to the table, replacing any previous contribution from that load year.

    Only the affected year partitions and project keys are read. Reapplying a load is a no-op,
    even after later loads have been applied.
    """
    stored = table.read(
        load.number, KeySet(counts, "project_key", load.rows), load.found_in
    )
    prior_count_expr = f"defects - if(year(last_loaded_at) = {load.year:d}, from_last_load, 0) AS earlier"
    prior_counts = stored.selectExpr(*table.key, prior_count_expr).hint("shuffle_hash")
    totals = counts.join(prior_counts, list(table.key), "left").withColumns(
        {
            "from_last_load": col("defects"),
            "defects": expr("defects + coalesce(earlier, 0)"),
        }
    )
    table.upsert(load.number, totals)


def fit_from_stored_counts(
    table: KeyedTable,
    projects: DataFrame,
    statuses: Sequence[str] = FINISHED_STATUSES,
    bounds: Bounds = CAPPED_BOUNDS,
) -> DataFrame:
    """Fit every finished project from the stored monthly counts, without reading the fact table."""
    counts = table.read().withColumn("month", month_index("month_start"))
    return _fit_project_curves(
        counts, filter_historical_projects(projects, statuses), bounds
    )


def project_updates_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending updates into the project dimension, save it as `projects` and return it.

    Updates with a null key are quarantined in the `set_aside` table. The inputs are not modified.
    """
    updates = read_table(spark, data_dir, "project_updates")
    merged = upsert_projects(read_table(spark, data_dir, "projects"), updates)
    tables = {"projects": merged, "set_aside": updates.filter("project_key IS NULL")}
    return save_result(spark, output_dir, "project_updates_merge", **tables)["projects"]


PROJECT_UPDATES_MERGE_SQL = """
SELECT *, 'kept' AS action FROM projects ANTI JOIN project_updates USING (project_key)
UNION ALL
SELECT project_key, project_name, status, portfolio,
       CASE WHEN project_key IN (SELECT project_key FROM projects)
            THEN 'updated' ELSE 'inserted' END
FROM project_updates WHERE project_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_key ORDER BY changed_at DESC, update_id DESC) = 1
"""


def project_fits_refresh(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    statuses: Sequence[str] = FINISHED_STATUSES,
    bounds: Bounds = CAPPED_BOUNDS,
) -> DataFrame:
    """Store each finished project's fit, then refit only the projects affected by updates.

    The facts are aggregated once, and the counts are stored with the initial fits. A refresh reads
    the affected projects' stored counts, so it picks up changes to projects but not to facts. It
    writes complete fits rather than deltas, which makes it idempotent.
    """
    state_dir = state_dir or new_scratch_path(spark, "project-fits")
    fits_table = project_fits_table(spark, state_dir)
    counts_table = key_months_table(spark, state_dir)
    projects = read_table(spark, data_dir, "projects")
    if fits_table.last_batch() is None:
        star = Star.read(spark, data_dir)
        counts_table.replace(0, count_by_key_and_month(star.defects, star.calendar))
        fits_table.replace(
            0,
            _fit_project_curves(
                counts_table.read(),
                filter_historical_projects(projects, statuses),
                bounds,
            ),
        )

    batch_id = fits_table.last_batch() + 1
    updates = read_table(spark, data_dir, "project_updates")
    replaced_projects = KeySet(updates, "project_key").select(projects)
    # An earlier refresh may have stored a name from an update that has since been superseded.
    affected_names = get_affected_project_names(
        replaced_projects, updates if batch_id > 1 else get_latest_updates(updates)
    )
    with table_scope(spark):
        merged = upsert_projects(affected_names.select(projects), updates).drop(
            "action"
        )
        affected_projects = materialize(
            filter_historical_projects(affected_names.select(merged), statuses)
        )
        affected_counts = counts_table.read(
            keys=KeySet(affected_projects, "project_key")
        )
        fits_table.upsert(
            batch_id,
            _fit_project_curves(affected_counts, affected_projects, bounds),
            retire=affected_names.rows,
        )
    return fits_table.read()


def key_months_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of `count_by_key_and_month` results, used to refit without reading facts."""
    return KeyedTable(
        spark,
        posixpath.join(state_dir, "key_months"),
        "project_key bigint, month int, defects bigint",
        key=["project_key", "month"],
    )


def project_fits_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table that stores each finished project's fit."""
    return KeyedTable(
        spark,
        posixpath.join(state_dir, "project_fits"),
        "project_name string, max_month bigint, observed bigint, sigma double, scale double",
        key=["project_name"],
    )


def _get_pending_facts(table: KeyedTable, star: Star) -> DataFrame:
    """Return the facts from load years that have not been fully applied to the table."""
    if (last_batch_id := table.last_batch()) is None:
        return star.defects
    year, applied_count = divmod(last_batch_id, _IDS_PER_YEAR)
    since_year_start, after_year_end = (
        f"loaded_at >= TIMESTAMP_NTZ '{y:04d}-01-01'" for y in (year, year + 1)
    )
    last_load = star.defects.filter(
        f"{since_year_start} AND NOT {after_year_end} AND project_key IS NOT NULL"
    )
    current_count = (
        with_dates(last_load, star.calendar).filter("month IS NOT NULL").count()
    )
    if current_count < applied_count:
        raise ValueError(
            f"The facts loaded in {year} have shrunk from {applied_count} to {current_count}."
        )
    return star.defects.filter(
        after_year_end if current_count == applied_count else since_year_start
    )


def _fit_project_curves(
    counts: DataFrame, projects: DataFrame, bounds: Bounds
) -> DataFrame:
    monthly_counts = roll_up(counts, projects, ["project_name", "month"])
    return fit_curves(
        collect_series(align_to_project_start(monthly_counts), ["project_name"]), bounds
    )
