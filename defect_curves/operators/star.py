"""The defect star schema: a fact table with project and calendar dimensions.

Each joined row is one defect. Nothing is deduplicated: duplicate facts count twice, duplicate
dimension keys multiply rows, and rows with null or unmatched join keys are dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from defect_curves.functions.months import month_index
from defect_curves.functions.status import (
    FINISHED_STATUSES,
    RUNNING_STATUSES,
    has_status,
)
from defect_curves.operators.joins import (
    estimate_size_bytes,
    salted_join,
    skew_safe_join,
)
from defect_curves.sources.tables import read_table

# The calendar doesn't grow with the fact table. Up to this size, which covers many centuries, it is
# broadcast even if automatic broadcast joins are disabled.
CALENDAR_BYTES = 8 << 20
# Above this project dimension size, one key could have too many rows for a task, so salt the join.
UNSALTED_PROJECTS_BYTES = 64 << 20

# An aggregate function (`F.min` or `F.max`) and the fact or calendar column to apply it to.
MinMaxAggregate = tuple[Callable[[Column | str], Column], Column | str]


@dataclass(frozen=True)
class Star:
    """The three tables, kept separate so that facts can be aggregated before the project join.

    `calendar.event_date` may be a date, a timestamp or an ISO string. Facts pre-aggregated at the
    source have a `facts` column with the number of facts per row; only `tally` uses it.
    `few_rows_per_key` is a performance hint for `roll_up` and doesn't affect results.
    """

    defects: DataFrame
    projects: DataFrame
    calendar: DataFrame
    few_rows_per_key: bool = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Read the star schema from a directory of Parquet tables."""
        return cls(
            *(
                read_table(spark, data_dir, t)
                for t in ("defects", "projects", "calendar")
            )
        )

    def where_project(self, condition: Column) -> "Star":
        """Filter the project dimension by `condition`."""
        return replace(self, projects=self.projects.filter(condition))

    def finished(self, statuses: Sequence[str] = FINISHED_STATUSES) -> "Star":
        """Filter to finished projects, the historical data that curves are fitted on."""
        return self.where_project(has_status(statuses))

    def running(self, statuses: Sequence[str] = RUNNING_STATUSES) -> "Star":
        """Filter to projects that are still in progress."""
        return self.where_project(has_status(statuses))

    def usable(self) -> "Star":
        """Filter to defects with a project name and a date, which time alignment requires."""
        return replace(
            self,
            projects=self.projects.filter("project_name IS NOT NULL"),
            calendar=self.calendar.filter("event_date IS NOT NULL"),
        )

    def with_defect_columns(self, **columns: Column) -> "Star":
        """Add computed columns to the fact table."""
        return replace(self, defects=self.defects.withColumns(columns))

    def with_project_columns(self, **columns: Column) -> "Star":
        """Add computed columns to the project dimension."""
        return replace(self, projects=self.projects.withColumns(columns))

    def rows(self, *columns: str) -> DataFrame:
        """Return one row per defect, with the given columns from any of the three tables."""
        facts = select_existing_columns(
            with_dates(self.defects, self.calendar), "project_key", *columns
        )
        project_dim = select_existing_columns(self.projects, "project_key", *columns)
        return skew_safe_join(facts, project_dim, "project_key").select(*columns)

    def tally(self, *by: str, **aggregates: MinMaxAggregate) -> DataFrame:
        """Count `defects` per group. Equivalent to grouping `rows`, without the row-level join.

        Facts are partially aggregated by project key on the map side, so even a project with a
        third of all defects shuffles only one row per group from each task.
        """
        defect_count = F.sum("facts") if "facts" in self.defects.columns else count("*")
        key_counts = (
            with_dates(self.defects, self.calendar)
            .groupBy(
                "project_key",
                *(name for name in by if name not in self.projects.columns),
            )
            .agg(
                defect_count.alias("defects"),
                *(
                    agg_fn(column).alias(name)
                    for name, (agg_fn, column) in aggregates.items()
                ),
            )
        )
        measures = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
        ]
        return roll_up(key_counts, self.projects, by, measures, self.few_rows_per_key)


def with_dates(defects: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar to add `event_date`, as `timestamp_ntz`, and its `month` index to each fact."""
    event_ts = col("event_date").cast("timestamp_ntz")
    date_dim = calendar.withColumns(
        {"event_date": event_ts, "month": month_index(event_ts)}
    )
    return skew_safe_join(defects, date_dim, "date_key", broadcast_bytes=CALENDAR_BYTES)


def count_by_key_and_month(
    defects: DataFrame, calendar: DataFrame, *by: str, **measures: Column
) -> DataFrame:
    """Count dated `defects` per `project_key` and `month`, independent of the project dimension."""
    return (
        with_dates(defects, calendar)
        .filter("project_key IS NOT NULL AND month IS NOT NULL")
        .groupBy("project_key", "month", *by)
        .agg(
            count("*").alias("defects"),
            *(m.alias(name) for name, m in measures.items()),
        )
    )


def roll_up(
    key_counts: DataFrame,
    projects: DataFrame,
    by: Sequence[str],
    measures: Sequence[Column] = (),
    few_rows_per_key: bool = False,
) -> DataFrame:
    """Roll up `defects` per project key to `defects` per group of project and fact columns.

    Set `few_rows_per_key` to skip hot key detection when `projects` is known to have few distinct
    rows per key.
    """
    project_dim = select_existing_columns(projects, "project_key", *by)
    distinct_projects = project_dim.groupBy(*project_dim.columns).agg(
        count("*").alias("copies")
    )
    total_defects = expr("sum(defects * copies) AS defects")
    if few_rows_per_key or estimate_size_bytes(project_dim) <= UNSALTED_PROJECTS_BYTES:
        joined = key_counts.join(distinct_projects, "project_key")
    else:
        joined = salted_join(
            distinct_projects.filter("project_key IS NOT NULL"),
            key_counts,
            "project_key",
        )
    return joined.groupBy(*by).agg(total_defects, *measures)


def select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, ignoring any that `df` doesn't have."""
    return df.select([name for name in df.columns if name in columns])
