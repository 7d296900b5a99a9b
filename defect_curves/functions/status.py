"""Predicates on a project's status."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, translate

# Status values that the warehouse uses for finished and running projects.
FINISHED_STATUSES = ("Completado", "Terminado")
RUNNING_STATUSES = ("Activo",)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def has_status(statuses: Sequence[str]) -> Column:
    """Check whether `status` exactly matches one of `statuses`. A null status returns null."""
    return col("status").isin(statuses if isinstance(statuses, str) else list(statuses))


def matches_ignoring_case(status: Column, statuses: Sequence[str]) -> Column:
    """Check whether `status` matches one of `statuses`, ignoring case for ASCII letters only."""
    lowercased = translate(status, string.ascii_uppercase, string.ascii_lowercase)
    return lowercased.isin([value.translate(_ASCII_LOWER) for value in statuses])
