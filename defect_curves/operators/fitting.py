"""Fit one bounded least-squares curve per series.

Spark aggregates, aligns and partitions the series. Expressed as joins and aggregations, every step
of the search for sigma would multiply and shuffle the rows, so each task instead runs the search in
NumPy on an Arrow batch of its series. This adds no shuffle, and the cost depends on the number of
months in a series, not on its number of defects.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from defect_curves.functions.curve import SUPPORT_SIGMAS, rayleigh, sum_along_curve
from defect_curves.numerics.blocks import Block, iter_dense_blocks
from defect_curves.numerics.curves import Range, fit_rayleigh
from defect_curves.numerics.search import SearchConfig
from defect_curves.operators.series import collect_series, sum_over_counts

# Tolerance for treating two errors as equal, relative to the sum of squared counts.
ERROR_TOLERANCE = 1e-9
# Relative tolerance for treating a parameter as lying on a bound.
BOUND_TOLERANCE = 1e-3

# Finds sigma to at least nine digits, and usually to full double precision.
THOROUGH_SEARCH = SearchConfig(points=97, tolerance=1e-9)
# Exceeds the minimum error by at most 1% of the sum of squared counts, at about a third of the cost.
QUICK_SEARCH = SearchConfig(points=33, tolerance=0.05)


@dataclass(frozen=True)
class Bounds:
    """Search ranges for the peak month (`sigma`) and the expected total (`scale`)."""

    sigma: Range = (0.1, 50.0)
    scale: Range = (0.1, 1000.0)

    def __post_init__(self) -> None:
        if not 0 < self.sigma[0] < self.sigma[1] < math.inf:
            raise ValueError(
                f"The range of sigma must be positive and finite: {self.sigma}"
            )
        if not 0 <= self.scale[0] < self.scale[1]:
            raise ValueError(
                f"The range of scale must rise from 0 or above: {self.scale}"
            )

    @classmethod
    def parse(cls, ranges: Mapping[str, Sequence[float | None]]) -> "Bounds":
        """Parse bounds from config such as `{"scale": [1, null]}`, where null means no limit."""
        return cls(
            **{
                name: (low, math.inf if high is None else high)
                for name, (low, high) in ranges.items()
            }
        )

    def uncapped(self) -> "Bounds":
        """Return a copy with no upper limit on the total."""
        return Bounds(self.sigma, (self.scale[0], math.inf))

    @property
    def reach(self) -> int:
        """The month after which every curve within these bounds is exactly 0."""
        return math.ceil(self.sigma[1] * SUPPORT_SIGMAS)


# Default bounds, intended for single projects: the estimated total is capped at 1000 defects.
CAPPED_BOUNDS = Bounds()
UNCAPPED_BOUNDS = CAPPED_BOUNDS.uncapped()
# For estimating sigma only, with the scale unconstrained.
FREE_SCALE_BOUNDS = Bounds(scale=(0.0, math.inf))


def fit_curves(series: DataFrame, bounds: Bounds = CAPPED_BOUNDS) -> DataFrame:
    """Add `sigma`, `scale`, `sse` and `fit_status` to each series. A bad fit never fails the job.

    * `empty`: the series has no months.
    * `unidentified`: the best curve explains only month 1, so the solution is not unique.
    * `at_bound`: a parameter lies on a bound, so the unconstrained optimum is outside the bounds.
    * `ok`: none of the above.

    `sigma` and `scale` are null for `empty` and `unidentified` series.
    """
    first_month_only = expr(
        "max_month = 1 OR squares = 0 OR "
        f"abs(squares - pow(coalesce(counts[1], 0), 2) - sse) <= {ERROR_TOLERANCE} * squares"
    )
    at_bound = " OR ".join(
        f"abs({name} - {bound}D) <= {bound * BOUND_TOLERANCE}D"
        for name, limits in (("sigma", bounds.sigma), ("scale", bounds.scale))
        for bound in limits
        if math.isfinite(bound)
    )
    status = (
        when(isnull("max_month"), "empty")
        .when(first_month_only, "unidentified")
        .when(expr(at_bound), "at_bound")
        .otherwise("ok")
    )
    fits = fit_best_curves(series, bounds).withColumn("fit_status", status)
    return fits.withColumns(
        {
            name: expr(f"if(fit_status IN ('ok', 'at_bound'), {name}, NULL)")
            for name in ("sigma", "scale")
        }
    )


def validate_and_fit_counts(
    df: DataFrame, by: Sequence[str], bounds: Bounds = CAPPED_BOUNDS
) -> DataFrame:
    """Validate and fit pre-aggregated rows of `rel_month` and `defects`.

    Duplicate months are summed. A series gets the status `invalid` and null results if any month
    is null or below 1, or any count is null, NaN, infinite or negative.
    """
    is_valid = expr("rel_month >= 1 AND defects >= 0 AND defects < double('Infinity')")
    counts = df.groupBy(*by, when(is_valid, col("rel_month")).alias("rel_month")).agg(
        F.sum("defects").alias("defects")
    )
    series = collect_series(
        counts, by, through=bounds.reach, valid=expr("every(rel_month IS NOT NULL)")
    )
    validated = series.withColumns(
        {name: when(col("valid"), col(name)) for name in ("max_month", "observed")}
    )
    status = when(~col("valid"), "invalid").otherwise(col("fit_status"))
    return fit_curves(validated, bounds).withColumn("fit_status", status).drop("valid")


def fit_best_curves(
    series: DataFrame,
    bounds: Bounds = CAPPED_BOUNDS,
    search: SearchConfig = THOROUGH_SEARCH,
) -> DataFrame:
    """Add the `sigma`, `scale` and `sse` of a best-fit curve, even if it is not unique."""
    solver = partial(
        fit_rayleigh, sigmas=bounds.sigma, scales=bounds.scale, search=search
    )
    fits = apply_solver(series, solver, ["sigma", "scale", "sse"], bounds.reach)
    return fits.withColumn("sse", col("sse") + tail_squared_error(bounds.reach))


def tail_squared_error(cutoff_month: int) -> Column:
    """Sum the squared counts after `cutoff_month`, where every curve is 0 and they are all error."""
    head_counts = f"map_values(map_filter(counts, (t, y) -> t <= {cutoff_month:d}))"
    head_squares = f"aggregate({head_counts}, 0D, (total, y) -> total + pow(y, 2))"
    return expr(f"if(max_month > {cutoff_month:d}, squares - {head_squares}, 0)")


def fit_scale(
    series: DataFrame, bounds: Bounds, through: str = "max_month"
) -> DataFrame:
    """Add the least-squares `scale` and its `sse` to series that already have a `sigma`."""
    sums = series.withColumns(
        {
            "overlap": sum_over_counts(
                lambda t, defects: rayleigh(t, "sigma", defects)
            ),
            "energy": sum_along_curve(
                1, through, "sigma", lambda t: rayleigh(t, "sigma") ** 2
            ),
        }
    )
    min_scale, max_scale = map(lit, bounds.scale)
    scaled = sums.withColumn(
        "scale", least(greatest(expr("overlap / energy"), min_scale), max_scale)
    )
    sse = expr("greatest(squares + scale * (scale * energy - 2 * overlap), 0)")
    return scaled.withColumn("sse", sse).drop("overlap", "energy")


def apply_solver(
    series: DataFrame,
    solver: Callable[[Block], Sequence[np.ndarray]],
    output_cols: Sequence[str],
    cutoff_month: int | None = None,
    length: int | None = None,
) -> DataFrame:
    """Run `solver` on each series and add its outputs as doubles, or as arrays of `length`.

    The solver receives the months up to `cutoff_month`, or all months if that is None. Empty
    series get nulls.
    """

    def solve_batch(counts: pa.Array, max_month: pa.Array) -> pa.Array:
        months = max_month.fill_null(1).to_numpy().clip(1, cutoff_month)
        results = np.empty((len(output_cols), len(months), length or 1))
        with np.errstate(over="ignore", invalid="ignore"):
            for positions, block in iter_dense_blocks(counts, months):
                results[:, positions] = np.atleast_3d(solver(block))
        columns = [pa.array(result.ravel()) for result in results]
        if length:
            offsets = np.arange(len(months) + 1, dtype=np.int32) * length
            columns = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        return pa.StructArray.from_arrays(
            columns, output_cols, mask=max_month.is_null()
        )

    output_type = ArrayType(DoubleType()) if length else DoubleType()
    solver_udf = arrow_udf(
        solve_batch,
        StructType([StructField(name, output_type) for name in output_cols]),
    )
    # Filters aren't pushed down through `inline`, so filtering on an output doesn't rerun the UDF.
    return series.select("*", inline(array(solver_udf("counts", "max_month"))))
