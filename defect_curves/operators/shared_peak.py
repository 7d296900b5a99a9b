"""A joint fit in which all series share one sigma and each has its own scale."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from defect_curves.numerics.blocks import iter_dense_blocks
from defect_curves.numerics.curves import rayleigh_profile
from defect_curves.numerics.search import SearchConfig, find_global_minimum
from defect_curves.operators.fitting import UNCAPPED_BOUNDS, Bounds, fit_scale
from defect_curves.sources.workspace import checkpoint

# Each objective evaluation is a pass over all series. This search usually needs three, and its
# final interpolation gives twice as many digits of precision as the tolerance.
_SHARED_PEAK_SEARCH = SearchConfig(points=257, tolerance=1e-5)


def fit_shared_peak(series: DataFrame, bounds: Bounds = UNCAPPED_BOUNDS) -> DataFrame:
    """Add the shared `sigma` and each series' `scale` and `misfit` (`sse` / `squares`).

    `sigma` minimizes the sum of the misfits, which weights all series equally regardless of size.
    """
    series = checkpoint(series)

    def objective(_, sigma: np.ndarray) -> np.ndarray:
        return _total_misfit(series, sigma.ravel(), bounds).reshape(2, *sigma.shape)

    (sigma,) = find_global_minimum(objective, 1, bounds.sigma, _SHARED_PEAK_SEARCH)
    fits = fit_scale(series.withColumn("sigma", lit(float(sigma))), bounds)
    return fits.withColumn("misfit", try_divide("sse", "squares"))


def _total_misfit(series: DataFrame, sigmas: np.ndarray, bounds: Bounds) -> np.ndarray:
    """Return the total misfit, up to a constant, and its derivative for each candidate sigma."""
    cutoff_month = bounds.reach
    scale_range = bounds.scale

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        error, slope = np.zeros((2, len(sigmas)))
        for batch in batches:
            weights = 1 / batch["squares"].to_numpy()
            months = batch["max_month"].to_numpy().clip(1, cutoff_month)
            for positions, block in iter_dense_blocks(batch["counts"], months):
                profile = rayleigh_profile(block, sigmas[None, :], scale_range)
                error += weights[positions] @ profile.error
                slope += weights[positions] @ profile.slope
        yield pa.record_batch(
            {"candidate": np.arange(len(sigmas)), "error": error, "slope": slope}
        )

    sums = (
        series.filter("squares > 0")
        .select("counts", "max_month", "squares")
        .mapInArrow(sum_partition, "candidate bigint, error double, slope double")
        .groupBy("candidate")
        .sum("error", "slope")
    )
    totals = np.zeros((2, len(sigmas)))
    for candidate, error, slope in sums.collect():
        totals[:, candidate] = error, slope
    return totals
