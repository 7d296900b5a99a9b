"""Streaming jobs that update the pooled fit as projects are closed, reopened or renamed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from defect_curves.functions.status import FINISHED_STATUSES
from defect_curves.operators.fitting import UNCAPPED_BOUNDS, Bounds, fit_curves
from defect_curves.operators.joins import KeySet
from defect_curves.operators.series import (
    SERIES_SCHEMA,
    align_to_project_start,
    collect_series,
    explode_series,
)
from defect_curves.operators.star import Star, count_by_key_and_month, roll_up
from defect_curves.operators.updates import (
    filter_historical_projects,
    get_latest_updates,
    get_affected_project_names,
)
from defect_curves.plans.maintenance import key_months_table
from defect_curves.sources.stored import KeyedTable, StoredTable
from defect_curves.sources.tables import SCHEMAS
from defect_curves.sources.workspace import materialize, table_scope
from defect_curves.streaming.job import StreamJob

_FIT_SCHEMA = (
    f"projects bigint, {SERIES_SCHEMA}, sigma double, scale double, fit_status string"
)


class IncrementalPooledFitJob(StreamJob):
    """Maintain the project dimension, defect counts for all project keys, and the pooled fit.

    Each micro-batch subtracts the affected projects' previous counts from the pooled series and
    adds their current counts. Scans of the state tables are filtered to those projects. Project
    rows store their update timestamp, so a late, older update cannot overwrite them. Version 0 of
    each table is the initial snapshot of the star schema, and batch n writes version n + 1.

    If a batch affects too many projects to broadcast, filtering would shuffle the state tables
    several times. The pooled series is then fully recomputed from the stored counts in one pass.
    """

    def __init__(
        self,
        star: Star,
        stream: DataFrame,
        state_dir: str,
        statuses: Sequence[str],
        bounds: Bounds,
    ) -> None:
        super().__init__(stream, state_dir)
        self.star = star
        self.statuses = statuses
        self.bounds = bounds
        self.counts = key_months_table(self.spark, state_dir)
        self.projects = KeyedTable(
            self.spark,
            self.folder("projects"),
            SCHEMAS["project_updates"],
            key=["project_key"],
            unique=False,
        )
        self.fit = StoredTable(self.spark, self.folder("pooled_fit"), _FIT_SCHEMA)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        if self.fit.last_batch() is None:
            if not self.star.defects.isStreaming:
                self.counts.replace(
                    0, count_by_key_and_month(self.star.defects, self.star.calendar)
                )
            null_update_columns = {"update_id": lit(None), "changed_at": lit(None)}
            self.projects.replace(
                0, self.star.projects.withColumns(null_update_columns)
            )
            self._refit(
                0, self._monthly(self.counts.read(), self.projects.read(), sign=1)
            )
        return super().start(trigger_interval)

    def _update_projects(
        self, version: int, updates: DataFrame, changed_keys: KeySet
    ) -> None:
        """Upsert project updates and refit for the keys whose rows or counts change in `version`."""
        stored = self.projects.read_with_replaced(before=version)
        existing = changed_keys.select(stored) if changed_keys.small else stored
        candidates = updates.withColumn("is_new", lit(True)).unionByName(
            existing.withColumn("is_new", lit(False))
        )
        self.projects.upsert(version, get_latest_updates(candidates).filter("is_new"))

        deltas = (
            self._changes(version, existing, updates) if changed_keys.small else None
        )
        if deltas is None:
            self._refit_all(version)
        else:
            self._refit(version, deltas)

    def _changes(
        self, version: int, existing: DataFrame, updates: DataFrame
    ) -> DataFrame | None:
        """Return signed monthly counts, or None if too many projects are affected to broadcast."""
        # May include a key's former names. Their counts are subtracted and re-added unchanged.
        names = get_affected_project_names(
            *(
                filter_historical_projects(df, self.statuses)
                for df in (existing, updates)
            )
        )
        if not names.small:
            return None
        all_versions = self.projects.read_with_replaced(before=version).unionByName(
            updates
        )
        affected_keys = KeySet(names.select(all_versions), "project_key")
        if not affected_keys.small:
            return None

        def read_monthly_counts(before: int, sign: int) -> DataFrame:
            projects = names.select(self.projects.read(before, affected_keys))
            return self._monthly(
                self.counts.read(before, affected_keys), projects, sign
            )

        return read_monthly_counts(version, -1).union(
            read_monthly_counts(version + 1, 1)
        )

    def _refit_all(self, version: int) -> None:
        """Recompute the pooled fit from all historical projects as of `version`."""
        history = filter_historical_projects(
            self.projects.read(version + 1), self.statuses
        )
        with table_scope(self.spark):
            # Materialize because the roll-up may scan the projects repeatedly and needs their size.
            projects = materialize(
                history.select("project_key", "project_name", "status")
            )
            monthly_counts = self._monthly(
                self.counts.read(version + 1), projects, sign=1
            )
            self._refit(version, monthly_counts, afresh=True)

    def _monthly(self, counts: DataFrame, projects: DataFrame, sign: int) -> DataFrame:
        history = filter_historical_projects(projects, self.statuses)
        return roll_up(counts, history, ["project_name", "month"]).withColumn(
            "sign", lit(sign)
        )

    def _refit(
        self, version: int, monthly_counts: DataFrame, afresh: bool = False
    ) -> None:
        """Update the pooled series and refit, adding counts with `sign` 1 and subtracting -1.

        If `afresh` is true, start from an empty series instead of the stored one.
        """
        deltas = align_to_project_start(monthly_counts, within=["sign"]).selectExpr(
            "sign AS projects", "rel_month", "sign * defects AS defects"
        )
        if not afresh:
            deltas = deltas.unionByName(
                explode_series(self.fit.read(before=version), "projects")
            )
        counts = (
            deltas.groupBy("rel_month")
            .agg(expr("sum(defects) AS defects"), expr("sum(projects) AS projects"))
            .filter("defects > 0")
        )
        # Every project has exactly one row with rel_month = 1, so this sum is the project count.
        series = collect_series(
            counts, projects=expr("sum(projects) FILTER (WHERE rel_month = 1)")
        )
        self.fit.replace(version, fit_curves(series, self.bounds))


class ClosureRefitStream(IncrementalPooledFitJob):
    """Refit the uncapped pooled curve as project updates arrive, reading the fact table only once."""

    def __init__(
        self,
        star: Star,
        updates: DataFrame,
        state_dir: str,
        statuses: Sequence[str] = FINISHED_STATUSES,
        bounds: Bounds = UNCAPPED_BOUNDS,
    ) -> None:
        super().__init__(star, updates, state_dir, statuses, bounds)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._update_projects(batch_id + 1, batch_df, KeySet(batch_df, "project_key"))

    def result(self) -> DataFrame:
        fit = self.fit.read().filter("max_month IS NOT NULL")
        return fit.drop("squares", "counts", "fit_status")
