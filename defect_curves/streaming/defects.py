"""Streaming jobs over a star schema with a streaming `defects` fact table and static dimensions."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from defect_curves.functions.status import FINISHED_STATUSES, RUNNING_STATUSES
from defect_curves.operators.fitting import CAPPED_BOUNDS, Bounds, fit_curves
from defect_curves.operators.joins import KeySet
from defect_curves.operators.series import (
    SERIES_SCHEMA,
    extend_series,
    fill_gaps,
    collect_series,
    pool_counts,
    explode_series,
)
from defect_curves.operators.star import Star
from defect_curves.plans.history import HISTORY_CTE_SQL
from defect_curves.sources.stored import AppendOnlyTable, KeyedTable, StoredTable
from defect_curves.sources.workspace import materialize
from defect_curves.streaming.job import StreamJob

FINISHED_DEFECT_FEED_SQL = f"""{HISTORY_CTE_SQL}
SELECT defect_id, project_name, event_date, loaded_at FROM extracted
"""


class FinishedDefectFeed(StreamJob):
    """Enrich finished projects' defects with project name and event date, and append to a table."""

    def __init__(
        self, star: Star, state_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
    ) -> None:
        facts = star.defects.select("defect_id", "project_key", "date_key", "loaded_at")
        super().__init__(facts, state_dir)
        self.star = star.finished(statuses)
        self.table = AppendOnlyTable(
            self.spark,
            self.folder("finished_defects"),
            "defect_id bigint, project_name string, event_date timestamp_ntz, "
            "loaded_at timestamp_ntz",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_projects = KeySet(batch_df, "project_key").select(self.star.projects)
        star = Star(batch_df, batch_projects, self.star.calendar)
        self.table.append(
            batch_id, star.rows("defect_id", "project_name", "event_date", "loaded_at")
        )

    def result(self) -> DataFrame:
        return self.table.read()


class _ProjectSeriesJob(StreamJob):
    """Maintain one stored series per project, upserting only the projects each batch affects.

    Each micro-batch is pre-aggregated by project and month before it is merged with the stored
    series. Per-key streaming state would instead route every defect of a hot key through one task.
    """

    def __init__(self, star: Star, state_dir: str, *extra_columns: str) -> None:
        super().__init__(star.defects.select("project_key", "date_key"), state_dir)
        self.star = star.usable()
        columns = [
            "project_name string",
            "start_month int",
            SERIES_SCHEMA,
            *extra_columns,
        ]
        self.series = KeyedTable(
            self.spark,
            self.folder("project_series"),
            ", ".join(columns),
            ["project_name"],
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_projects = KeySet(batch_df, "project_key").select(self._owners)
        names = KeySet(batch_projects, "project_name")
        new_counts = Star(batch_df, batch_projects, self.star.calendar).tally(
            "project_name", "month"
        )
        self._save(
            batch_id,
            names,
            extend_series(self.series.read(batch_id, names), new_counts),
        )

    @cached_property
    def _owners(self) -> DataFrame:
        """Project key-to-name lookup table, materialized once and sorted for fast key lookups."""
        project_lookup = self.star.projects.select(
            "project_key", "project_name"
        ).dropna()
        return materialize(project_lookup.sortWithinPartitions("project_key"))

    @abstractmethod
    def _save(self, batch_id: int, names: KeySet, updated_series: DataFrame) -> None:
        """Write the updated series of the projects affected by the batch."""


class PooledSeriesStream(_ProjectSeriesJob):
    """Incrementally maintain the gap-filled pooled series of finished projects.

    A late-arriving defect can change its project's start month and shift all its relative months.
    Each affected project's previous series is therefore subtracted and its updated series added.
    """

    def __init__(
        self, star: Star, state_dir: str, statuses: Sequence[str] = FINISHED_STATUSES
    ) -> None:
        super().__init__(star.finished(statuses), state_dir)
        self.pooled = StoredTable(
            self.spark, self.folder("pooled_series"), "rel_month bigint, defects bigint"
        )

    def result(self) -> DataFrame:
        return self.pooled.read()

    def _save(self, batch_id: int, names: KeySet, updated_series: DataFrame) -> None:
        self.series.upsert(batch_id, updated_series)
        retractions, additions = (
            explode_series(self.series.read(before, names))
            for before in (batch_id, batch_id + 1)
        )
        retractions = retractions.withColumn("defects", -col("defects"))
        counts = self.pooled.read(before=batch_id).union(retractions).union(additions)
        self.pooled.replace(
            batch_id,
            fill_gaps(collect_series(pool_counts(counts).filter("defects > 0"))),
        )


class RunningFitsStream(_ProjectSeriesJob):
    """Refit each running project's curve whenever new defects arrive for it."""

    def __init__(
        self,
        star: Star,
        state_dir: str,
        running_statuses: Sequence[str] = RUNNING_STATUSES,
        bounds: Bounds = CAPPED_BOUNDS,
    ) -> None:
        fit_columns = ("sigma double", "scale double", "fit_status string")
        super().__init__(star.running(running_statuses), state_dir, *fit_columns)
        self.bounds = bounds

    def result(self) -> DataFrame:
        return self.series.read().drop("start_month", "squares", "counts")

    def _save(self, batch_id: int, names: KeySet, updated_series: DataFrame) -> None:
        self.series.upsert(batch_id, fit_curves(updated_series, self.bounds))
