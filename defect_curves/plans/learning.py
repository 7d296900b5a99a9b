"""Machine learning jobs on finished projects: total defect prediction and profile clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from defect_curves.functions.status import FINISHED_STATUSES
from defect_curves.operators.clustering import arrival_profile, cluster_profiles
from defect_curves.operators.early_totals import build_early_features, predict_totals
from defect_curves.operators.series import project_series
from defect_curves.plans.history import read_history

# Profile length in months, and the defect count below which a profile is too noisy to use.
PROFILE_MONTHS = 24
MIN_PROFILE_DEFECTS = 20


def early_total_prediction(
    spark: SparkSession,
    data_dir: str,
    from_year: int = 2022,
    statuses: Sequence[str] = FINISHED_STATUSES,
) -> DataFrame:
    """Predict each project's total defects from its first three months.

    Projects that started before `from_year` form the training set. The rest are returned with
    their `early` and `actual` defect counts so that the predictions can be evaluated.
    """
    features = build_early_features(read_history(spark, data_dir, statuses))
    predictions = predict_totals(
        features, is_training=col("start_month") < from_year * 12
    )
    return predictions.select("project_name", "early", "actual", "predicted")


def arrival_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    statuses: Sequence[str] = FINISHED_STATUSES,
) -> DataFrame:
    """Cluster projects by defect arrival profile, to reveal patterns a single curve would mask."""
    profiles = (
        project_series(read_history(spark, data_dir, statuses))
        .filter(col("observed") >= MIN_PROFILE_DEFECTS)
        .select(
            "project_name",
            col("observed").alias("defects"),
            arrival_profile(PROFILE_MONTHS).alias("profile"),
        )
    )
    return cluster_profiles(profiles, clusters).drop("profile")
