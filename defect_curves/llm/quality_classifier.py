"""An interpretable rule-based quality classifier over text statistics.

Spark computes features for a bounded sample of labelled texts, boosted trees generate candidate
rules, and a lasso selects a subset. The model compiles to a single column expression, so scoring
needs no Python UDF and no shuffle.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    struct,
    when,
    xxhash64,
)

from defect_curves.llm.frames import with_struct_fields
from defect_curves.llm.rule_ensemble import (
    Rule,
    evaluate_rule,
    generate_rules,
    fit_lasso_logistic,
)
from defect_curves.llm.text_statistics import ratio_columns, with_statistics

MAX_TRAINING_ROWS = 20_000
SCORE_THRESHOLD = 0.3


@dataclass(frozen=True)
class RuleModel:
    """A logistic model: the log odds of good quality are the intercept plus matching rule weights."""

    intercept: float
    rules: Sequence[tuple[Rule, float]] = ()

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        feature_names = list(_feature_columns())
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{feature_names[index]} {'>' if above else '<='} {threshold:.4g}"
                for index, above, threshold in rule
            )
            for rule, weight in sorted(self.rules, key=lambda pair: -abs(pair[1]))
        ]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the `with_statistics` columns."""
        features = list(_feature_columns().values())
        terms = [lit(self.intercept)]
        for rule, weight in self.rules:
            conditions = (
                features[index] > threshold if above else features[index] <= threshold
                for index, above, threshold in rule
            )
            terms.append(when(reduce(operator.and_, conditions), weight).otherwise(0.0))
        # Sum a flat array, since chained additions would deepen the expression tree with every rule.
        log_odds = aggregate(array(*terms), lit(0.0), lambda acc, term: acc + term)
        return 1 / (1 + exp(-log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.3,
    seed: int = 0,
) -> RuleModel:
    """Train a classifier for `labels.quality` on up to `max_rows` documents, sampled by ID hash.

    Rows with a null ID or a label other than 0 or 1 are ignored. A document with conflicting labels
    is treated as bad, and duplicate rows count once. If either class is missing, the model predicts
    the smoothed fraction of good labels for every text, or 0.5 if there are no labels.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    texts = texts.repartition(n_partitions, "doc_id").groupBy("doc_id", "label")
    sample = with_statistics(texts.agg(F.min("text").alias("text")))
    rows = sorted(
        sample.select(
            col("label").cast("double"), *_feature_columns().values()
        ).collect()
    )

    n_positive = sum(row[0] for row in rows)
    if n_positive in (0, len(rows)):
        return RuleModel(math.log((n_positive + 1) / (len(rows) - n_positive + 1)))
    training_data = np.array(rows, order="F")
    features = training_data[:, 1:]
    targets = training_data[:, 0]
    rules = generate_rules(features, targets, n_trees, max_depth, seed)
    rule_matrix = (
        np.array([evaluate_rule(rule, features) for rule in rules], bool)
        .reshape(-1, len(rows))
        .T
    )
    intercept, *weights = fit_lasso_logistic(rule_matrix, targets, l1_penalty).tolist()
    return RuleModel(intercept, [pair for pair in zip(rules, weights) if pair[1] != 0])


def score_quality(
    docs: DataFrame, model: RuleModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add the `with_statistics` counts, a `score` between 0 and 1, and a `predicted` label.

    `predicted` is 1 if the score is at least `threshold`, else 0. The score depends only on the
    text. Null or empty text is scored with all statistics set to 0.

    Rows are processed independently and in full, including duplicates. Empty input returns an
    empty DataFrame. Other columns are preserved unless they share a name with an output column.
    """
    scored = with_struct_fields(
        with_statistics(docs), struct(model.probability().alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _feature_columns() -> dict[str, Column]:
    features = ratio_columns() | {"n_words": col("n_words")}
    return {name: coalesce(column, lit(0.0)) for name, column in features.items()}
