"""Adjust recent counts for reporting delay: defects that have been found but not yet loaded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from defect_curves.sources.workspace import checkpoint

# Each delay rate has a denominator of at least PRIOR_DEFECTS + PRIOR_SHARE * total defects.
PRIOR_DEFECTS = 20
PRIOR_SHARE = 0.1


def nowcast_daily_counts(
    counts: DataFrame, group_cols: Sequence[str], as_of: date | str | None = None
) -> DataFrame:
    """Return the defects `known` so far and `expected` in total, per group and `day` with defects.

    `counts` holds `defects` per `event_date` and `load_day`. Loads after `as_of` (default: the
    latest load day) are excluded. Event dates after it are treated as complete.

    Recent days are right-truncated, so a plain histogram would underestimate delays. Instead, the
    reverse-time hazard (the fraction of defects with delay exactly d among those with delay at
    most d) is estimated from days that are at least d days old. The product of (1 - hazard) over
    longer delays gives the completeness of a day of any age (Lagakos, Barraj and De Gruttola,
    1988). The longest delays have very small risk sets, so their pooled hazards are shrunk toward
    0, and each group's hazards are shrunk toward the pooled ones. A single outlier row then adds
    at most about 2 / `PRIOR_SHARE` expected defects.
    """
    if as_of is None:
        counts = checkpoint(counts)
        as_of_date = counts.agg(F.max("load_day")).scalar()
    else:
        as_of_date = lit(str(as_of)).cast("date")
    # Emit each count twice: at its delay, where it enters the risk set, and at its age, after
    # which it leaves.
    stacked_df = (
        counts.withColumn("today", as_of_date)
        .filter("load_day <= today")
        .withColumn("age", datediff("today", "event_date"))
        .withColumn(
            "delay", expr("least(greatest(datediff(load_day, event_date), 0), age)")
        )
        .selectExpr(
            *group_cols,
            "today",
            "stack(2, delay, defects, 0L, age, 0L, defects) AS (days, delayed, known)"
        )
    )
    sum_exprs = expr("sum(delayed) AS delayed"), expr("sum(known) AS known")
    lag_counts_df = checkpoint(
        stacked_df.groupBy(*group_cols, "today", "days").agg(*sum_exprs)
    )

    pooled_window = Window.partitionBy("today")
    pooled_df = (
        lag_counts_df.groupBy("today", "days")
        .agg(*sum_exprs)
        .withColumn(
            "prior", PRIOR_DEFECTS + PRIOR_SHARE * F.sum("known").over(pooled_window)
        )
        .withColumn(
            "common",
            col("delayed") / greatest(_comparable_defects(pooled_window), "prior"),
        )
        .filter("days > 0 AND delayed > 0")
    )
    # One entry per distinct delay, so the list size is bounded by the date range.
    pooled_hazards = pooled_df.agg(
        collect_list(struct("days", "common", "prior"))
    ).scalar()
    group_priors_df = (
        lag_counts_df.select(*group_cols, "today")
        .distinct()
        .withColumn("delays", pooled_hazards)
    )
    group_priors_df = group_priors_df.selectExpr(
        *group_cols, "today", "inline(delays)", "0L delayed", "0L known"
    )

    group_window = Window.partitionBy(*group_cols)
    longer_delays_window = group_window.orderBy(desc("days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hazard = expr("(delayed + prior * common) / (comparable + prior)")
    log_completeness = when(
        col("days") >= 0, F.sum(log1p(-hazard)).over(longer_delays_window)
    )
    return (
        lag_counts_df.unionByName(group_priors_df, allowMissingColumns=True)
        .groupBy(*group_cols, "today", "days")
        .agg(*sum_exprs, expr("max(common) AS common"), expr("max(prior) AS prior"))
        .withColumn("comparable", _comparable_defects(group_window))
        .withColumn("expected", col("known") / exp(coalesce(log_completeness, lit(0))))
        .filter("known > 0")
        .selectExpr(*group_cols, "date_sub(today, days) AS day", "known", "expected")
    )


def _comparable_defects(window: WindowSpec) -> Column:
    """Return the risk set size: defects at least `days` old with a delay of at most `days`."""
    return expr("sum(delayed - known)").over(window.orderBy("days")) + col("known")
