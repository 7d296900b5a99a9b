"""Tests for closed syncmer selection, fingerprint similarity and shared passage detection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from defect_curves.llm.fingerprints import (
    K,
    S,
    closed_syncmers,
    fingerprint,
    likeness,
    shared_passages,
    substring_hashes,
)
from tests.llm.texts import prose, table


@given(st.text("abé😀", max_size=80), st.integers(1, 4), st.integers(1, 12))
@settings(max_examples=200, deadline=None)
def test_syncmer_selection_is_context_independent(text, s, span):
    k, expected = s + span, []
    for start in range(len(text) - k + 1):
        smer_hashes = substring_hashes(text[start : start + k], s)
        if smer_hashes.min() in (smer_hashes[0], smer_hashes[-1]):
            expected.append(
                (start, closed_syncmers(text[start : start + k], k, s)[1][0])
            )
    positions, hashes = closed_syncmers(text, k, s)
    assert list(zip(positions, hashes)) == expected
    assert np.diff(positions, prepend=0).max(initial=0) <= span


def test_syncmer_density_matches_theoretical_value():
    text = prose(1, 20_000)
    assert len(closed_syncmers(text)[0]) / len(text) == pytest.approx(
        2 / (K - S + 1), rel=0.1
    )


def compare_fingerprints(spark, pairs, compare_fn) -> list:
    df = table(spark, pairs, "one string, other string")
    return [
        row[0] for row in df.select(compare_fn(*map(fingerprint, df.columns))).collect()
    ]


def test_fingerprint_similarity(spark):
    a, b, c = (prose(seed, 400) for seed in range(3))
    expected = {
        (a, a): 1,
        (a, b): 0,
        (a + b, a + c): 0.5,
        (a + b, c + a): 0.5,
        (a + b, b + a): 1,
        ("x" * 200_000, "x" * 100_000): 2 / 3,
        (None, ""): 1,
        (None, a): 0,
        ("short", "short"): 1,
        ("short", "other"): 0,
    }
    actual = compare_fingerprints(spark, list(expected), likeness)
    assert actual == pytest.approx(list(expected.values()), abs=0.04)


def test_locates_shared_passage_in_both_texts(spark):
    passage = prose(1, 60)
    left, right = f"😀{prose(2, 40)}#{passage}#{prose(3)}", f"{prose(4)}%{passage}"
    matches, null_matches = compare_fingerprints(
        spark, [(left, right), (None, left)], shared_passages
    )
    ((left_start, right_start, length),) = matches
    assert (
        left[left_start : left_start + length]
        == right[right_start : right_start + length]
    )
    assert length >= len(passage) - 2 * (K - S) and null_matches == []
