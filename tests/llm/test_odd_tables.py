"""Test every operator on empty tables, nulls, duplicates, long text and column name conflicts."""

import pytest
from pyspark.sql.functions import col, lit

from defect_curves.llm import bpe, packing, warc
from defect_curves.llm.corpus import SCHEMAS
from defect_curves.llm.fingerprints import fingerprint
from defect_curves.llm.licenses import scan_licenses
from defect_curves.llm.near_duplicates import duplicate_classes
from defect_curves.llm.pii import find_personal_data, redact_personal_data
from defect_curves.llm.quality_classifier import (
    RuleModel,
    fit_quality_model,
    score_quality,
)
from defect_curves.llm.quality_rules import judge_quality
from defect_curves.llm.secret_scan import scan_secrets
from defect_curves.llm.text_statistics import with_statistics
from defect_curves.sources.workspace import new_scratch_path
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, make_documents_df, prose, table


def archive(docs):
    archive_dir = new_scratch_path(docs.sparkSession, "archive")
    column_mapping = {"doc_id": "page_id", "source": "url", "text": "html"}
    warc.write_archive(docs.withColumnsRenamed(column_mapping), archive_dir)
    return warc.read_archive(docs.sparkSession, archive_dir)


def classify(docs):
    labels_df = docs.select("doc_id", (col("doc_id") % 2).alias("quality"))
    return score_quality(docs, fit_quality_model(docs, labels_df))


OPERATORS = {
    "bpe": bpe.round_trip,
    "near_duplicates": duplicate_classes,
    "quality_rules": judge_quality,
    "secrets": scan_secrets,
    "quality_classifier": classify,
    "licenses": scan_licenses,
    "packing": lambda docs: packing.assign_chunks_to_sequences(
        packing.split_into_chunks(bpe.encode(docs))
    ),
    "warc": archive,
    "pii": find_personal_data,
    "fingerprints": lambda docs: docs.withColumn("fingerprint", fingerprint("text")),
}
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "a", 0),
    (1, prose(1), "en", "a", 0),
    (2, prose(1), None, None, None),
    (3, None, "en", "a", 5),
    (4, "", "en", "a", 0),
    (5, prose(2, 100_000), "en", "b", 1),
    (None, "no id", "en", "b", 1),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, name):
    docs = table(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    baseline_df = OPERATORS[name](docs)
    conflicting_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))
    )
    rows = sorted(baseline_df.collect(), key=repr)
    assert rows == sorted(
        conflicting_df.select(baseline_df.columns).collect(), key=repr
    )
    document_rows = [row for row in rows if name != "packing" or row.start == 0]
    assert len(document_rows) == (
        5 if name == "near_duplicates" else len(EDGE_CASE_ROWS)
    )

    empty_df = OPERATORS[name](docs.limit(0))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("operator", [*OPERATORS.values(), redact_personal_data])
def test_invalid_utf8_is_read_as_replacement_characters(spark, operator):
    def run_operator(inserted_bytes: bytes) -> list:
        # Synthetic text, deliberately corrupted for this test.
        raw_df = table(
            spark,
            [(1, b"caf" + inserted_bytes + b" a@example.org")],
            "doc_id long, raw binary",
        )
        docs = raw_df.selectExpr(
            "doc_id", "string(raw) AS text", "string(raw) AS source"
        )
        # Archives preserve raw payload bytes, so exclude columns that depend on them.
        excluded_columns = [
            "source",
            "payload",
            "payload_bytes",
            "payload_digest",
            "record_id",
        ]
        excluded_columns += [] if operator is redact_personal_data else ["text"]
        return operator(docs).drop(*excluded_columns).collect()

    assert run_operator(b"\xe9") == run_operator("\ufffd".encode())


def test_native_operator_plans_have_no_python_udf_or_shuffle(spark):
    docs = make_documents_df(spark, ["text"])
    for df in (
        with_statistics(docs),
        scan_licenses(docs),
        score_quality(docs, RuleModel(0.0)),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Exchange" not in plan
