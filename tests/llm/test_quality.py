"""Test text statistics against a Python reference and both quality models on unseen labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from defect_curves.llm.corpus import read_table
from defect_curves.llm.quality_classifier import fit_quality_model, score_quality
from defect_curves.llm.quality_rules import fit_label_model, judge_quality
from defect_curves.llm.queries import (
    fit_corpus_quality_model,
    held_out,
    quality_scores,
    quality_verdicts,
)
from defect_curves.llm.rule_ensemble import (
    evaluate_rule,
    generate_rules,
    fit_lasso_logistic,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    table,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_base_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [*filter(word_pattern.search, (text or "").split("\n"))]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def junk(seed: int) -> str:
    # Synthetic text, deliberately corrupted for these tests.
    words = prose(seed).split()
    return " | ".join(words) if seed % 2 else "!! ".join(words).upper()


def test_base_counts_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d a b c",
        "a b a b a",
        "spam " * 60_000,
        prose(1, 49),
        prose(1, 50),
    ]
    verdicts_df = judge_quality(make_documents_df(spark, texts)).select(
        "doc_id", *BASE_COLUMNS, "kept"
    )
    assert collect_sorted_by_id(verdicts_df) == [
        (i, *reference_base_counts(text), i == len(texts) - 1)
        for i, text in enumerate(texts)
    ]


def test_em_recovers_rule_accuracies(spark):
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    accuracies = [0.97, 0.9, 0.8, 0.6, 0.55]
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    votes = (
        true_labels[:, None]
        * np.where(is_correct, 1, -1)
        * (rng.random(is_correct.shape) < 0.7)
    )
    votes_df = table(spark, [(row,) for row in votes.tolist()], "votes array<int>")
    model = fit_label_model(votes_df, list("abcde"))
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.04)
    posterior_df = spark.range(1).select(model.posterior(lit([1, 0, 0, -1, -1])))
    assert posterior_df.first()[0] > 0.9


@pytest.mark.parametrize("n_junk", [0, 1, 30, 300])
def test_tolerates_one_failed_rule_but_rejects_junk(spark, n_junk):
    clean_texts = [prose(seed) + "\nthe end." * 6 * (seed < 10) for seed in range(100)]
    rows = collect_sorted_by_id(
        judge_quality(
            make_documents_df(
                spark, clean_texts + [junk(seed) for seed in range(n_junk)]
            )
        )
    )
    assert all(-1 in row.votes for row in rows[:10])
    assert [row.kept for row in rows] == [True] * 100 + [False] * n_junk


def test_sample_verdicts_match_reference_counts_and_labels(
    spark, sample_dir, sample_texts
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    expected = [
        (doc_id, *reference_base_counts(text)) for doc_id, text in sample_texts.items()
    ]
    assert collect_sorted_by_id(verdicts_df.select("doc_id", *BASE_COLUMNS)) == expected
    labeled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.98


def test_lasso_is_sparse_and_optimal_and_rules_capture_feature_interaction():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 4))
    true_labels = (features[:, 0] > 0.5) & (features[:, 2] <= 0.4)
    noisy_labels = (true_labels ^ (rng.random(2000) < 0.05)).astype(float)
    rules = generate_rules(features, noisy_labels, trees=30, depth=3, seed=0)
    rule_matrix = np.column_stack([evaluate_rule(rule, features) for rule in rules])
    intercept, *weights = fit_lasso_logistic(rule_matrix, noisy_labels, penalty=5)
    probabilities = 1 / (1 + np.exp(-intercept - rule_matrix @ weights))
    assert np.abs(rule_matrix.T @ (probabilities - noisy_labels)).max() <= 5 * 1.05
    assert np.count_nonzero(weights) < len(rules) / 4
    assert ((probabilities > 0.5) == true_labels).mean() > 0.99


def test_classifier_recall_on_held_out_labels(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scores_df.filter("held_out").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_quality = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert fit_corpus_quality_model(spark, str(tmp_path)) == fit_corpus_quality_model(
        spark, sample_dir
    )


def test_classifier_handles_edge_case_labels_and_empty_texts(spark):
    texts = [*map(prose, range(20)), *map(junk, range(20)), None, ""]
    docs = make_documents_df(spark, texts)
    labels = [(i, int(i < 20)) for i in range(40)] + [
        (25, 1),
        (3, None),
        (None, 0),
        (99, 0),
    ]
    model = fit_quality_model(docs.union(docs), table(spark, labels, LABELS_SCHEMA))
    rows = collect_sorted_by_id(score_quality(docs, model))
    assert [row.predicted for row in rows[:40]] == [1] * 20 + [0] * 20
    assert 0 < rows[40].score == rows[41].score < 1
    assert all(" if " in line for line in model.describe())


@pytest.mark.parametrize(
    "labels, max_rows, score", [(0, 9, 1 / 2), (8, 9, 9 / 10), (8, 2, 3 / 4)]
)
def test_single_class_yields_constant_score_from_capped_sample(
    spark, labels, max_rows, score
):
    docs = make_documents_df(spark, [prose(seed) for seed in range(8)])
    positive_labels_df = table(spark, [(i, 1) for i in range(labels)], LABELS_SCHEMA)
    rows = score_quality(
        docs, fit_quality_model(docs, positive_labels_df, max_rows)
    ).collect()
    assert [row.score for row in rows] == pytest.approx([score] * 8)
