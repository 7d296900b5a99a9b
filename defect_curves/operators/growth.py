"""Classic reliability growth curves, fitted by maximum likelihood with built-in Spark functions.

Monthly counts are modeled as Poisson counts. Given a curve's `width`, the optimal total has a
closed form, so only the width is searched. Each series is fitted within its row, without a shuffle.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    lit,
    log,
    log1p,
    struct,
    transform,
)

from defect_curves.operators.series import sum_over_counts

# Log survival function per model: the log of the fraction of defects remaining after x widths.
GROWTH_MODELS: dict[str, Callable[[Column], Column]] = {
    "exponential": lambda x: -x,
    "delayed_s": lambda x: log1p(x) - x,
    "rayleigh": lambda x: -x * x / 2,
}
WIDTH_BOUNDS = (0.1, 50.0)
_BISECTION_STEPS = 20


def compare_growth_models(series: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per series and `model` with `width`, `total`, `log_likelihood` and `weight`.

    All models have two parameters, so their Akaike weights are the normalized likelihoods.
    A width that is `at_bound` means that the counts don't determine where that curve plateaus.
    """
    fits = array(
        *(
            _fit_growth_model(name, log_survival)
            for name, log_survival in GROWTH_MODELS.items()
        )
    )
    # Wrapping the search in a generator evaluates it once, however its fields are used downstream.
    fitted = series.select(*keep_cols, explode(array(fits)).alias("fits"))
    model_fits = fitted.select("*", inline("fits"))
    max_log_likelihood = array_max("fits.log_likelihood")
    normalizer = aggregate(
        "fits.log_likelihood",
        lit(0.0),
        lambda acc, x: acc + exp(x - max_log_likelihood),
    )
    return model_fits.withColumn(
        "weight", exp(col("log_likelihood") - max_log_likelihood) / normalizer
    ).drop("fits")


def _fit_growth_model(name: str, log_survival: Callable[[Column], Column]) -> Column:
    """Fit the width by probing both sides of the current best, halving the log step each time."""
    low, high = map(math.log, WIDTH_BOUNDS)

    def observed_fraction(width: Column) -> Column:
        return -expm1(log_survival(col("max_month") / width))

    def evaluate_width(width: Column) -> Column:
        def log_likelihood_term(month: Column, defects: Column) -> Column:
            before = log_survival((month - 1) / width)
            after = log_survival(month / width)
            return defects * (before + log(-expm1(after - before)))

        log_likelihood = sum_over_counts(log_likelihood_term) - col("observed") * log(
            observed_fraction(width)
        )
        return struct(log_likelihood.alias("log_likelihood"), width.alias("width"))

    def refine_width(best: Column, factor: Column) -> Column:
        candidates = transform(
            array(best["width"] / factor, best["width"] * factor), evaluate_width
        )
        return greatest(best, array_max(candidates))

    def build_result(best: Column) -> Column:
        margin = (high - low) / 2**_BISECTION_STEPS
        return struct(
            lit(name).alias("model"),
            best["width"].alias("width"),
            (col("observed") / observed_fraction(best["width"])).alias("total"),
            (~log(best["width"]).between(low + margin, high - margin)).alias(
                "at_bound"
            ),
            best["log_likelihood"].alias("log_likelihood"),
        )

    factors = lit(
        [math.exp((high - low) / 2 ** (step + 2)) for step in range(_BISECTION_STEPS)]
    )
    return aggregate(
        factors,
        evaluate_width(lit(math.exp((low + high) / 2))),
        refine_width,
        build_result,
    )
