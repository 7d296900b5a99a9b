"""Detect series with two waves of defects and estimate the parameters of each wave."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from defect_curves.functions.curve import expected_defects_between, rayleigh
from defect_curves.numerics.waves import FIT_FIELDS, fit_two_waves
from defect_curves.operators.fitting import (
    UNCAPPED_BOUNDS,
    fit_best_curves,
    apply_solver,
)

# At the lower bound a wave falls within one month, so smaller σ values are indistinguishable.
WAVE_SIGMA_BOUNDS = (0.4, 50.0)
# The second wave's onset, plus σ and scale for each wave.
NUM_PARAMETERS = 5
# The 99.9% quantile of χ² with 3 degrees of freedom, one per parameter the second wave adds.
MIN_TEST_STATISTIC = 16.27
# Minimum count and share of the observed defects that each wave must explain.
MIN_WAVE_DEFECTS = 5
MIN_WAVE_SHARE = 0.05
# Between the peaks, the combined curve must drop to this fraction of the lower peak.
MAX_TROUGH_RATIO = 0.75


def split_waves(series: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assign each series a `verdict` and return one row per `wave` for `two_waves` series.

    A wave is a Rayleigh curve shifted to start at `onset_month`. `peak_month` is on the series'
    time axis, and `total` sums the wave over all its months, including future ones. `sse` and
    `single_sse` are the squared errors of the two-wave fit and the best single-curve fit.

    Every other series gets one row with a null `wave`. Its verdict is `too_short` if it has no
    more months than the model has parameters, `too_few_defects` if it has too few defects for
    two waves, and `one_wave` otherwise.
    """
    verdict = (
        when(col("max_month") <= NUM_PARAMETERS, "too_short")
        .when(col("observed") < 2 * MIN_WAVE_DEFECTS, "too_few_defects")
        .otherwise("one_wave")
    )
    # The single-curve error is an upper bound on the test statistic, so most series skip the search.
    is_candidate = (col("verdict") == "one_wave") & (
        col("single_misfit") > MIN_TEST_STATISTIC
    )
    single_fits = (
        fit_best_curves(series, UNCAPPED_BOUNDS)
        .withColumnRenamed("sse", "single_sse")
        .withColumn(
            "single_misfit", _anscombe_sse(lambda t: rayleigh(t, "sigma", "scale"))
        )
        .withColumn("verdict", verdict)
        .withColumn("max_month", when(is_candidate, col("max_month")))
    )
    two_wave_fits = (
        apply_solver(
            single_fits, partial(fit_two_waves, sigmas=WAVE_SIGMA_BOUNDS), FIT_FIELDS
        )
        .withColumns({"onset_1": expr("1L"), "onset_2": expr("bigint(onset_2)")})
        .withColumn(
            "heights", transform(expr("sequence(0L, max_month)"), _two_wave_curve)
        )
    )
    improves_fit = expr("sse < single_sse") & (_test_statistic() > MIN_TEST_STATISTIC)
    has_two_waves = (
        improves_fit & _has_trough() & _meets_min_size(1) & _meets_min_size(2)
    )
    # Avoid a filter here: Spark would recompute `heights` for every reference to it.
    waves = inline_outer(when(has_two_waves, array(_wave_summary(1), _wave_summary(2))))
    return two_wave_fits.select(
        *passthrough_cols, "verdict", waves, "sse", "single_sse"
    ).withColumns(
        {
            "verdict": expr("nvl2(wave, 'two_waves', verdict)"),
            "sse": expr("nvl2(wave, sse, NULL)"),
        }
    )


def _wave_summary(wave: int) -> Column:
    sigma = col(f"sigma_{wave}")
    scale = col(f"scale_{wave}")
    return struct(
        lit(wave).alias("wave"),
        col(f"onset_{wave}").alias("onset_month"),
        _peak_month(wave).alias("peak_month"),
        expected_defects_between(1, UNCAPPED_BOUNDS.reach, sigma, scale).alias("total"),
        sigma.alias("sigma"),
        scale.alias("scale"),
    )


def _peak_month(wave: int) -> Column:
    return expr(f"onset_{wave} - 1 + greatest(sigma_{wave}, 1)")


def _two_wave_curve(t: Column) -> Column:
    shifted_t = greatest(t - col("onset_2") + 1, lit(0))
    return rayleigh(t, "sigma_1", "scale_1") + rayleigh(shifted_t, "sigma_2", "scale_2")


def _height_at(t: Column) -> Column:
    return col("heights")[t]


def _meets_min_size(wave: int) -> Column:
    num_months = expr(f"max_month - onset_{wave} + 1")
    expected_defects = expected_defects_between(
        1, num_months, f"sigma_{wave}", f"scale_{wave}"
    )
    return expected_defects >= greatest(
        col("observed") * MIN_WAVE_SHARE, lit(MIN_WAVE_DEFECTS)
    )


def _has_trough() -> Column:
    """Check for a trough between the peaks, as two curves also fit a single skewed peak better."""
    peak_1, peak_2 = (
        least(F.round(_peak_month(wave)), "max_month").cast("int") for wave in (1, 2)
    )
    trough = array_min(transform(sequence(peak_1, peak_2), _height_at))
    return (peak_1 < peak_2) & (
        trough <= MAX_TROUGH_RATIO * least(_height_at(peak_1), _height_at(peak_2))
    )


def _test_statistic() -> Column:
    """Return the error reduction from the second wave, divided by the residual variance."""
    residual_sse = _anscombe_sse(_height_at)
    residual_variance = greatest(
        residual_sse / (col("max_month") - NUM_PARAMETERS), lit(1)
    )
    return (col("single_misfit") - residual_sse) / residual_variance


def _anscombe_sse(curve: Callable[[Column], Column]) -> Column:
    """Return the SSE after the Anscombe transform, which stabilizes each count's variance at 1."""

    def add_squared_error(acc: Column, t: Column) -> Column:
        count = coalesce(col("counts")[t], lit(0))
        return acc + 4 * F.pow(sqrt(count + 3 / 8) - sqrt(curve(t) + 3 / 8), 2)

    return aggregate(expr("sequence(1L, max_month)"), lit(0.0), add_squared_error)
