"""Predict a project's total defects from its first months, before a curve can be fitted.

The model is a ridge regression of the growth, ln(total / early), on the size and trend of the early
counts and on target-encoded portfolio and severity labels. Each distinct label gets its own
effect. Effects are stored in a DataFrame and joined, so label cardinality is not limited.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    expr,
    greatest,
    lit,
    median,
)

from defect_curves.operators.joins import skew_safe_join
from defect_curves.operators.series import count_by_project
from defect_curves.operators.star import Star
from defect_curves.sources.workspace import checkpoint, materialize

EARLY_MONTHS = 3
LABEL_KINDS = ("portfolio", "severity")
# Prior strength, in projects, for both the ridge penalty and the shrinkage of label effects to 0.
_PRIOR_PROJECTS = 30


def build_early_features(star: Star, months: int = EARLY_MONTHS) -> DataFrame:
    """Return each project's `start_month`, `early` and `actual` defect counts, and features.

    The features cover the early months only: the numeric `trend` array, and `cells` with the
    defect counts by label combination.
    """
    early_filter = f"FILTER (WHERE rel_month <= {months:d})"
    monthly_sums = [
        f"sum(if(rel_month = {t}, defects, 0))" for t in range(1, months + 1)
    ]
    projects = (
        count_by_project(star, LABEL_KINDS)
        .groupBy("project_name", "start_month")
        .agg(
            expr(f"sum(defects) {early_filter} AS early"),
            expr("sum(defects) AS actual"),
            expr(f"array({', '.join(monthly_sums)}) AS by_month"),
            expr(
                f"collect_list(struct({', '.join(LABEL_KINDS)}, defects)) {early_filter} AS cells"
            ),
        )
    )
    trend_exprs = [
        "array(ln(early))",
        "transform(by_month, y -> log1p(y))",
        "transform(by_month, y -> y / early)",
        "transform(by_month, y -> double(y = 0))",
    ]
    return projects.withColumn("trend", concat(*map(expr, trend_exprs))).drop(
        "by_month"
    )


def predict_totals(projects: DataFrame, is_training: Column) -> DataFrame:
    """Fit on the training projects and return the remaining projects with a `predicted` total.

    A prediction is never below the early count, and equals it if the training set is empty.
    """
    projects = checkpoint(projects).withColumn("growth", expr("ln(actual / early)"))
    train_df = projects.filter(is_training)
    test_df = projects.filter(~is_training)
    n_train, min_growth, max_growth = train_df.agg(
        count("*"), F.min("growth"), F.max("growth")
    ).first()
    if n_train == 0 or min_growth == max_growth:
        growth = lit(max_growth or 0.0)
    else:
        train_df = train_df.withColumn("features", array_to_vector("trend"))
        effects = estimate_label_effects(
            _fit_ridge(train_df, n_train).transform(train_df)
        )
        projects = checkpoint(_with_effects(projects, materialize(effects)))
        train_df = projects.filter(is_training)
        test_df = projects.filter(~is_training)
        model = _fit_ridge(train_df, n_train)
        # Growth is skewed, so correct by the median residual, which minimizes the ratio error.
        # Rounding limits the distinct residuals, which keeps the exact median cheap at any scale.
        residuals = model.transform(train_df).selectExpr(
            "round(growth - prediction, 3) AS miss"
        )
        median_residual = residuals.agg(median("miss")).first()[0]
        test_df = model.transform(test_df)
        # Round for reproducibility: the last digits depend on task completion order.
        growth = greatest(F.round(col("prediction") + median_residual, 4), lit(0.0))
    predictions = test_df.withColumn("predicted", col("early") * exp(growth))
    return predictions.select(
        "project_name", "start_month", "early", "actual", "predicted"
    )


def estimate_label_effects(train_df: DataFrame) -> DataFrame:
    """Estimate each `label`'s effect as the smoothed mean residual of the trend `prediction`."""
    return (
        _compute_label_shares(train_df, "growth - prediction AS miss")
        .groupBy("label")
        .agg(expr(f"sum(share * miss) / (sum(share) + {_PRIOR_PROJECTS}) AS effect"))
    )


def _compute_label_shares(projects: DataFrame, *keep_exprs: str) -> DataFrame:
    """Return one row per cell and label kind. Labels are structs, so null values can be joined."""
    label_exprs = (
        f"named_struct('kind', '{kind}', 'value', cell.{kind})" for kind in LABEL_KINDS
    )
    return projects.selectExpr("*", "explode(cells) AS cell").selectExpr(
        *keep_exprs,
        f"explode(array({', '.join(label_exprs)})) AS label",
        "cell.defects / early AS share",
    )


def _with_effects(projects: DataFrame, effects: DataFrame) -> DataFrame:
    """Add `features`: the trend and the mean effect per label kind. Unseen labels contribute 0."""
    shares = skew_safe_join(
        _compute_label_shares(projects, "project_name"), effects, "label", "left"
    )
    effect_exprs = (
        f"sum(if(label.kind = '{k}', share * coalesce(effect, 0), 0))"
        for k in LABEL_KINDS
    )
    mean_effects = shares.groupBy("project_name").agg(
        array(*map(expr, effect_exprs)).alias("effects")
    )
    features = array_to_vector(
        expr("concat(trend, transform(effects, it -> round(it, 9)))")
    )
    return projects.join(mean_effects, "project_name").withColumn("features", features)


def _fit_ridge(train_df: DataFrame, n_train: int) -> LinearRegressionModel:
    penalty = _PRIOR_PROJECTS / n_train
    return LinearRegression(labelCol="growth", solver="normal", regParam=penalty).fit(
        train_df
    )
