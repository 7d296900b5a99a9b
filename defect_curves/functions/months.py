"""Calendar-month arithmetic. Days are ignored: 1 February is one month after 31 January."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_date, month, year


def month_index(date: Column | str) -> Column:
    """Return the zero-based index of a date's month, counting from January of year 0."""
    return year(date) * 12 + month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries between two dates."""
    return (month_index(end) - month_index(start)).cast("long")


def relative_month(date: Column | str, start: Column | str) -> Column:
    """Return the project month that a date falls in, where the month of `start` is 1."""
    return months_apart(start, date) + 1
