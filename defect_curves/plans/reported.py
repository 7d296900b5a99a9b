"""Jobs for monthly defect counts reported by external teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from defect_curves.functions.curve import rayleigh
from defect_curves.operators.fitting import validate_and_fit_counts
from defect_curves.plans.fits import FIT_COLUMNS
from defect_curves.sources.tables import read_table

# Target curve for a project: 200 defects in total, peaking in month 4.
TARGET_SIGMA = 4.0
TARGET_SCALE = 200.0


def reported_series_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fit and status per reported series, flagging invalid ones without failing others."""
    counts = read_table(spark, data_dir, "reported_counts").filter(
        "series_id IS NOT NULL"
    )
    return validate_and_fit_counts(counts, ["series_id"]).select(
        "series_id", *FIT_COLUMNS
    )


def reported_counts_against_target(
    spark: SparkSession,
    data_dir: str,
    sigma: float = TARGET_SIGMA,
    scale: float = TARGET_SCALE,
) -> DataFrame:
    """Return each reported count with the target curve's value for its month and the `excess`."""
    counts = read_table(spark, data_dir, "reported_counts").select(
        "series_id",
        "rel_month",
        expr("if(abs(defects) < double('Infinity'), defects, NULL) AS reported"),
        rayleigh("rel_month", sigma, scale).alias("target"),
    )
    return counts.withColumn("excess", expr("reported - target"))


REPORTED_COUNTS_AGAINST_TARGET_SQL = """
SELECT series_id, rel_month, CASE WHEN isfinite(defects) THEN defects END AS reported,
       200 * rel_month::DOUBLE / 16 * exp(-pow(rel_month, 2) / 32) AS target,
       reported - target AS excess
FROM reported_counts
"""
