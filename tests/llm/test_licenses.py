"""Tests for license detection, including template pruning against a brute-force comparison."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from defect_curves.llm.license_templates import (
    LICENSE_TEXTS,
    LicenseTemplate,
    build_standard_templates,
)
from defect_curves.llm.licenses import scan_licenses
from defect_curves.llm.queries import license_findings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
)


def dice(left: str, right: str) -> float:
    left_bigrams, right_bigrams = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (left, right)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def test_detects_every_template_embedded_in_prose(spark):
    templates = build_standard_templates()
    texts = [
        f"{prose(1, 30)}\n\n{template.text}\n\n{prose(2, 30)}" for template in templates
    ]
    actual = [
        (row.license, row.dice)
        for row in collect_sorted_by_id(scan_licenses(make_documents_df(spark, texts)))
    ]
    assert actual == [(template.license, 1.0) for template in templates]


def test_detects_common_notice_variants(spark):
    commented = textwrap.indent(
        LICENSE_TEXTS["MIT"].replace("AUTHORS", "WRITERS"), "# ", bool
    )
    expected = {
        f"# Copyright 2020 Nobody\n#\n{commented}\n\n{prose(1, 900)}": ["MIT"],
        f"{prose(1, 24)} RELEASED under the MIT licence! {prose(2, 24)}": ["MIT"],
        "Licensed under CC BY 4.0.\nLicensed under CC-BY-NC 4.0": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "Released under the Homemade License.": [],
        "They argued about whether the MIT License reserved all rights.": [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    rows = collect_sorted_by_id(scan_licenses(make_documents_df(spark, list(expected))))
    assert [row.licenses for row in rows] == list(expected.values())
    assert (
        0.95 < rows[0].dice < 1 and rows[1].passage == "RELEASED under the MIT licence!"
    )
    assert {(row.license, row.category, row.dice, row.passage) for row in rows[3:]} == {
        (None,) * 4
    }


def test_detects_line_wrapped_and_inline_notices(spark):
    wrapped = "The work is licensed under the GNU General\nPublic License, version 3."
    expected = {
        "Copyright 2020 Nobody, all rights reserved": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "This project is released under the MIT License, see the file for details.": [
            "MIT"
        ],
        f"{prose(1, 24)} {wrapped} {prose(2, 24)}": ["GPL-3.0"],
        "This work is licensed under the Homemade License.": [],
        "The hall rights reserved for members have lapsed, as all rights do.": [],
    }
    rows = collect_sorted_by_id(scan_licenses(make_documents_df(spark, list(expected))))
    assert [row.licenses for row in rows] == list(expected.values())


def test_detects_modified_license_among_many_paragraphs_and_blank_lines(spark):
    modified_license = LICENSE_TEXTS["MIT"].replace("AUTHORS", "WRITERS")
    filler = "".join(f"paragraph {i}\n\n" for i in range(20_000))
    padded_license = modified_license.replace("\n\n", "\n" * 500_000)
    texts = [filler + modified_license, f"{prose(1)}\n\n{padded_license}"]
    for row in collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, texts)).drop("text")
    ):
        assert row.licenses == ["MIT"] and 0.95 < row.dice < 1


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(30)]

    def sample_word_span() -> str:
        start = rng.randrange(28)
        return " ".join(words[start : rng.randint(start + 2, 30)])

    templates = [LicenseTemplate(f"L{i}", "any", sample_word_span()) for i in range(8)]
    texts = [sample_word_span() for _ in range(300)]
    texts += [re.sub(r"(w\d?[16]) ", r"\1 and ", text) for text in texts]
    best_scores = [
        max(
            1.0 if f" {template.text} " in f" {text} " else dice(text, template.text)
            for template in templates
        )
        for text in texts
    ]
    rows = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, texts), templates, threshold)
    )
    assert [row.dice for row in rows] == [
        score if score >= threshold else None for score in best_scores
    ]


def test_breaks_ties_by_smallest_license_id(spark):
    templates = [LicenseTemplate(name, "any", "free for all") for name in "BAC"]
    assert (
        scan_licenses(make_documents_df(spark, ["Free for all"]), templates)
        .first()
        .license
        == "A"
    )


def test_sample_findings_match_reference_regex(spark, sample_dir, sample_texts):
    notice_pattern = re.compile(
        r"^(This work is licensed|Licensed|Released) under|^All rights", re.MULTILINE
    )
    detected_ids = {
        row.doc_id
        for row in license_findings(spark, sample_dir).collect()
        if row.license
    }
    assert (
        detected_ids
        == {
            doc_id
            for doc_id, text in sample_texts.items()
            if notice_pattern.search(text)
        }
        != set()
    )
