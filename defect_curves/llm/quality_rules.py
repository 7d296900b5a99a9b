"""Quality filtering by weak supervision, using built-in Spark functions.

Each rule is a labelling function that votes good or bad, or abstains. Expectation-maximisation (EM)
estimates each rule's per-class accuracy from the whole corpus, without labels (Dawid and Skene,
1979). Documents are then filtered on posterior probability, so one unreliable rule can't reject
a document on its own.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from defect_curves.llm.text_statistics import ratio_columns, with_statistics
from defect_curves.sources.workspace import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting collects one row per vote combination to the driver, at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Prior probabilities of (bad, abstain, good) votes, given a bad text and given a good text.
_PRIOR_VOTE_PROBS = np.array([[0.40, 0.55, 0.05], [0.01, 0.49, 0.50]])
_PRIOR_GOOD_PROB = 0.7
# The prior's pseudo-count is this many documents plus this fraction of the corpus. This keeps the
# two latent classes anchored to bad and good when the corpus contains only one of them.
_PRIOR_DOCUMENTS, _PRIOR_SHARE = 10, 0.02
_MAX_STEPS, _TOLERANCE = 500, 1e-10


def rule_vote(bad: Column, good: Column | None = None) -> Column:
    """Build a rule's vote column: BAD or GOOD where that condition holds, otherwise ABSTAIN."""
    votes = when(bad, BAD)
    return (votes if good is None else votes.when(good, GOOD)).otherwise(ABSTAIN)


def standard_rules() -> dict[str, Column]:
    """Return the default rules for prose, as vote expressions over the `with_statistics` columns."""
    ratios = ratio_columns()
    sentence_rate = ratios["sentences_per_word"]
    return {
        "word_length": rule_vote(bad=~ratios["word_length"].between(3, 10)),
        "symbols": rule_vote(bad=ratios["symbols_per_word"] > 0.1),
        "capitals": rule_vote(bad=ratios["capital_share"] > 0.3),
        "digits": rule_vote(bad=ratios["digit_share"] > 0.3),
        "exclamations": rule_vote(bad=ratios["exclamations_per_word"] > 0.2),
        "duplicate_lines": rule_vote(bad=ratios["dup_line_share"] > 0.3),
        "repeated_phrases": rule_vote(bad=ratios["repeat_share"] > 0.4),
        "variety": rule_vote(
            bad=(ratios["variety"] < 4) & (ratios["distinct_share"] < 0.5)
        ),
        "letters": rule_vote(
            bad=ratios["non_letter_share"] > 0.25, good=ratios["non_letter_share"] < 0.1
        ),
        "stop_words": rule_vote(
            bad=ratios["stop_word_share"] < 0.05, good=ratios["stop_word_share"] > 0.15
        ),
        "sentences": rule_vote(
            bad=~sentence_rate.between(0.005, 0.6),
            good=sentence_rate.between(0.02, 0.3),
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene label model, where `chances[rule, class, vote + 1]` is P(vote | class)."""

    rules: Sequence[str]
    good_share: float
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return dict(zip(self.rules, (correct / (correct + incorrect)).tolist()))

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a good text and the log-likelihood ratios per rule and vote."""
        weights = np.log(self.chances[:, 1] / self.chances[:, 0])
        # Assume rules are no worse than chance: relative to abstaining, a vote never favours the
        # opposite class.
        weights[:, 0] = np.minimum(weights[:, 0], weights[:, 1])
        weights[:, 2] = np.maximum(weights[:, 2], weights[:, 1])
        return float(np.log(self.good_share / (1 - self.good_share))), weights

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        prior, weights = self.evidence()
        terms = (
            lit(rule_weights)[votes[index] + 1]
            for index, rule_weights in enumerate(weights.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(prior))))


def fit_label_model(votes_df: DataFrame, rules: Sequence[str]) -> LabelModel:
    """Fit a label model to `votes`. EM needs only the count per combination, which Spark computes."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    vote_counts = sorted(votes_df.groupBy("votes").count().collect())
    counts = np.array([count for _, count in vote_counts], float)
    one_hot_votes = np.eye(3)[
        np.array([votes for votes, _ in vote_counts], int).reshape(-1, len(rules)) + 1
    ]

    prior_strength = _PRIOR_DOCUMENTS + _PRIOR_SHARE * counts.sum()
    model = LabelModel(
        rules, _PRIOR_GOOD_PROB, np.tile(_PRIOR_VOTE_PROBS, (len(rules), 1, 1))
    )
    for _ in range(_MAX_STEPS):
        prior, weights = model.evidence()
        expected_good = counts / (
            1 + np.exp(-prior - np.einsum("prv,rv->p", one_hot_votes, weights))
        )
        expected_votes = np.einsum(
            "prv,cp->rcv",
            one_hot_votes,
            np.stack([counts - expected_good, expected_good]),
        )
        expected_votes += prior_strength * _PRIOR_VOTE_PROBS
        good_share = (expected_good.sum() + prior_strength * _PRIOR_GOOD_PROB) / (
            counts.sum() + prior_strength
        )
        previous_model = model
        model = LabelModel(
            rules,
            good_share,
            expected_votes / expected_votes.sum(axis=2, keepdims=True),
        )
        if np.abs(model.chances - previous_model.chances).max() < _TOLERANCE:
            break
    return model


def judge_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add the `with_statistics` counts, `votes`, `posterior`, `base_failed` and `kept`.

    A text fails the base filter if it has fewer than 50 words (including null or empty text), or if
    over half its words are in repeated phrases. Any other text is kept if its posterior is at least
    `threshold`. Duplicate rows each count towards the fit. Statistics are computed once and
    materialized in the shared directory; `keep_text=False` drops `text` from both that table and
    the result. Other columns are preserved unless they share a name with an output column. Empty
    input returns an empty DataFrame.
    """
    rules = standard_rules() if rules is None else rules
    votes_df = with_statistics(docs).withColumn("votes", array(*rules.values()))
    votes_df = materialize(votes_df if keep_text else votes_df.drop("text"))
    model = fit_label_model(votes_df, list(rules))

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = votes_df.withColumns(
        {"posterior": model.posterior(col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("posterior") >= threshold)
    )
