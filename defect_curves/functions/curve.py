"""The scaled Rayleigh curve as native Spark expressions.

    f(t) = scale * t / sigma^2 * exp(-t^2 / (2 * sigma^2))

The curve rises from 0, peaks in month `sigma` and then decays. The area under it is `scale`, the
expected total number of defects.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
)

Number = Column | str | float

# Beyond this many sigmas, exp(-t^2 / (2 * sigma^2)) underflows to exactly 0 in double precision.
SUPPORT_SIGMAS = 39


def rayleigh(t: Number, sigma: Number, scale: Number = 1.0) -> Column:
    """Evaluate the curve at month `t`."""
    t, sigma = _to_double(t), _to_double(sigma)
    return _to_double(scale) * t / (sigma * sigma) * remaining_share(t, sigma)


def remaining_share(t: Number, sigma: Number) -> Column:
    """Return the fraction of defects expected after month `t` (the survival function)."""
    return exp(F.pow(_to_double(t) / _to_double(sigma), 2) * -0.5)


def rayleigh_quantile(fraction: Number, sigma: Number) -> Column:
    """Return the month by which the given fraction of all defects has been found."""
    return _to_double(sigma) * sqrt(log1p(-_to_double(fraction)) * -2)


def sigma_derivative(t: Number, sigma: Number, scale: Number) -> Column:
    """Return the partial derivative of the curve with respect to `sigma`."""
    t, sigma = _to_double(t), _to_double(sigma)
    return rayleigh(t, sigma, scale) * (F.pow(t / sigma, 2) - 2) / sigma


def sum_along_curve(
    first_month: Number,
    last_month: Number,
    sigma: Number,
    term: Callable[[Column], Column],
) -> Column:
    """Sum `term(t)` from `first_month` to `last_month`, inclusive.

    `term` must be 0 wherever the curve is 0.
    """
    first_month = _to_column(first_month).cast("long")
    last_month = greatest(
        first_month,
        least(_to_column(last_month), ceil(_to_double(sigma) * SUPPORT_SIGMAS)),
    )
    return aggregate(
        sequence(first_month, last_month), lit(0.0), lambda acc, t: acc + term(t)
    )


def expected_defects_between(
    first_month: Number, last_month: Number, sigma: Number, scale: Number
) -> Column:
    """Return the expected number of defects from `first_month` to `last_month`, inclusive."""
    return sum_along_curve(
        first_month, last_month, sigma, lambda t: rayleigh(t, sigma, scale)
    )


def _to_column(value: Number) -> Column:
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def _to_double(value: Number) -> Column:
    return _to_column(value).cast("double")
