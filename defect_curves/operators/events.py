"""Project timelines at the grain of individual defects and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defect_curves.functions.months import relative_month
from defect_curves.operators.joins import skew_safe_join
from defect_curves.operators.star import (
    Star,
    count_by_key_and_month,
    roll_up,
    select_existing_columns,
    with_dates,
)
from defect_curves.sources.workspace import checkpoint


def compute_project_spans(star: Star, *by: str) -> DataFrame:
    """Return `start_date`, `last_date` and `defects`, grouped by project and the `by` columns."""
    spans = star.usable().tally(
        "project_name",
        *by,
        start_date=(F.min, "event_date"),
        last_date=(F.max, "event_date"),
    )
    return spans.select("project_name", *by, "start_date", "last_date", "defects")


def aggregate_first_days(star: Star) -> DataFrame:
    """Aggregate `defects` and `first_day` per project key and month in one fact table scan."""
    return checkpoint(
        count_by_key_and_month(
            star.defects, star.calendar, first_day=F.min("event_date")
        )
    )


def align_defects(
    star: Star, *columns: str, counted: DataFrame | None = None
) -> DataFrame:
    """Return each usable defect's `columns`, its project's `start_date` and its `rel_month`.

    Start dates and hot keys both come from `aggregate_first_days`; pass its result as `counted` to
    reuse it. Start dates are joined to the project dimension first, so the facts are joined once
    and never grouped by project name.
    """
    star = star.usable()
    counted = aggregate_first_days(star) if counted is None else counted
    projects = select_existing_columns(
        star.projects, "project_key", "project_name", *columns
    )
    start_date = F.min("first_day").alias("start_date")
    start_dates = roll_up(counted, projects, ["project_name"], [start_date]).drop(
        "defects"
    )
    projects_with_start = skew_safe_join(
        projects, start_dates, "project_name", no_larger_than=projects
    )
    dated_defects = with_dates(star.defects, star.calendar)
    facts = select_existing_columns(
        dated_defects, "project_key", "event_date", *columns
    )
    key_counts = counted.groupBy("project_key").agg(F.sum("defects").alias("count"))
    valid_facts = facts.filter("project_key IS NOT NULL")
    joined = skew_safe_join(
        valid_facts,
        projects_with_start,
        "project_key",
        no_larger_than=projects,
        sizes=key_counts,
    )
    return joined.select(
        *columns,
        "project_name",
        "event_date",
        "start_date",
        relative_month("event_date", "start_date").alias("rel_month"),
    )
