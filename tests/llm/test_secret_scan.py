"""Tests for secret detection against reference regexes and for ownership-based classification."""

import hashlib
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from defect_curves.llm.queries import secret_findings
from defect_curves.llm.secret_scan import find_candidates, scan_secrets
from tests.llm.texts import collect_sorted_by_id, table

# All credentials in this file are fake test values.
COPIED = "q7Rv2LmX9tZb4KwN"
OWN = "h3Yp8DsJ5fGc1VuE6nA0"
SERVICE_TOKEN = "ghp_" + "m4Tq9Xz2Lb7Wc5Rk8Nd1Hs6Jv3"
SECRET_KINDS = ["assign", "access", "hex"]
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ":",
    " ",
    "'",
    "AKIA",
    "AB12CD3",
    "0a1b2c3d",
    "é😀",
]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m) for m in re.finditer(assignment_pattern, text) if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    spans = [(kind, *match.span()) for kind, match in matches]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@settings(max_examples=500, deadline=None)
def test_base_spans_match_reference(text):
    assert [
        candidate[:3] for candidate in find_candidates(text) if candidate[3]
    ] == reference_base_spans(text)


def test_detects_additional_secret_kinds():
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{OWN * 2}\n{COPIED}\n-----END RSA PRIVATE KEY-----"
    text = f"{key} db://user:{OWN}@host {SERVICE_TOKEN} eyJ{OWN}.{OWN}.{OWN}"
    text += f" {OWN}{COPIED} token={SERVICE_TOKEN}"
    expected_kinds = [
        "private_key",
        "url_password",
        "service_token",
        "jwt",
        "random",
        "assign",
    ]
    assert [candidate[0] for candidate in find_candidates(text)] == expected_kinds
    assert (
        find_candidates(
            "2 AbstractSingletonProxyFactoryBean /usr/share/doc/python3/examples"
        )
        == []
    )


def test_detects_quoted_passwords_and_authorization_headers():
    text = f"""DB_PASS = "Xk9!mQ2#vL8@pR4z" 'pwd': '${{DB_PASSWORD}}' Authorization: Basic {OWN}"""
    actual = [(kind, is_random) for kind, *_, is_random in find_candidates(text)]
    assert actual == [("quoted", True), ("quoted", False), ("authorization", True)]


def test_json_escaped_private_key_matches_unescaped_value():
    key = f"-----BEGIN PRIVATE KEY-----\n{OWN * 2}\n{COPIED}\n-----END PRIVATE KEY-----"
    plain, escaped = find_candidates(f"{key} {json.dumps(key)}")
    assert plain[0] == escaped[0] == "private_key" and plain[4] == escaped[4]


def test_owner_count_separates_examples_from_live_credentials(spark):
    rows = [(i, f'token = "{COPIED}"', f"owner{i % 3}") for i in range(30)]
    rows += [(i, f"😀 password: {OWN}", "careless") for i in range(30, 60)]
    rows += [
        (60, "secret=changeme-changeme", "other"),
        (61, None, None),
        (62, "plain", "other"),
    ]
    rows += [
        (63, SERVICE_TOKEN, None),
        (63, SERVICE_TOKEN, None),
        (64, SERVICE_TOKEN, None),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    actual = [
        [tuple(finding) for finding in row.findings]
        for row in collect_sorted_by_id(scan_secrets(docs))
    ]
    assert actual == (
        [[("assign", 0, 25, True, 3, 30, "example")]] * 30
        + [[("assign", 2, 32, True, 1, 30, "live")]] * 30
        + [[("assign", 0, 24, True, 1, 1, "weak")], [], []]
        + [[("service_token", 0, 30, False, 1, 2, "live")]] * 3
    )


def test_secret_findings_keeps_base_spans_and_adds_only_live_ones(spark, tmp_path):
    rows = [(i, f"{SERVICE_TOKEN} token={COPIED}", f"owner{i}") for i in range(3)]
    rows.append((3, OWN + COPIED, "one"))
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = [
        row.spans for row in collect_sorted_by_id(secret_findings(spark, str(tmp_path)))
    ]
    assert spans == ["assign:31:53"] * 3 + ["random:0:36"]


def test_sample_findings_match_reference(spark, sample_dir, sample_texts):
    rows = collect_sorted_by_id(secret_findings(spark, sample_dir))
    for row, text in zip(rows, sample_texts.values(), strict=True):
        spans = reference_base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in SECRET_KINDS] == [
            [s[0] for s in spans].count(k) for k in SECRET_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
