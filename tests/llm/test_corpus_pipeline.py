"""Test the corpus pipeline stages on a synthetic corpus, edge-case tables and the sample data."""

import struct

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from defect_curves.llm.__main__ import main as run_job
from defect_curves.llm.corpus import SCHEMAS, read_table
from defect_curves.sources.workspace import materialize
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    replace_random_words,
    prose,
    table,
)


def save_corpus(spark, data_dir, docs, labels) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, SCHEMAS["labels"]).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_stages_filter_redact_and_pack_while_preserving_clean_documents(
    spark, tmp_path, tokenizer
):
    # The low-quality documents and the email address are synthetic.
    texts = {i: prose(i, 100 + 10 * i) for i in range(30)} | {30: prose(30, 50_000)}
    texts |= {i: " | ".join(prose(i).split()) for i in range(40, 45)} | {
        45: None,
        46: "",
    }
    texts |= {i: prose(i).replace(" ", "\n") for i in range(50, 60)}
    texts |= {
        60: texts[1],
        61: replace_random_words(texts[20], 2, 0),
        70: f"{prose(70)} ann@example.org",
    }
    ids = [*texts, 2, None]
    docs = make_documents_df(spark, [*texts.values(), texts[2], prose(80)], ids)
    labels = [(i, int(i < 40), 0) for i in texts if i < 40 or 50 <= i < 58]
    data_dir = save_corpus(spark, tmp_path, docs, labels)

    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))
    dropped_ids_by_stage = [[*range(40, 47)], [*range(50, 60)], [2, 60, 61], []]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            ids.remove(doc_id)
        rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes and {row.score for row in rows} == {
            "other"
        }
        assert sorted((row.doc_id for row in rows), key=str) == sorted(ids, key=str)

    texts |= {70: f"{prose(70)} [EMAIL]", None: prose(80)}
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text)) for row in rows
    )
    chunks = corpus_pipeline.pack(spark, docs, data_dir).orderBy("start").collect()
    for doc_id in ids:
        tokens = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [2]
        packed_ids = b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        assert packed_ids == struct.pack(f"<{len(tokens)}I", *tokens)


def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path):
    docs = table(
        spark,
        [(1, None, None, None, None), (2, "", "en", "a", 0)],
        SCHEMAS["documents"],
    )
    data_dir = save_corpus(spark, tmp_path, docs, [])
    counts = [
        len(stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 2, 1, 2, 2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = save_corpus(spark, tmp_path, make_documents_df(spark, []), [])
    assert corpus_pipeline.run_pipeline(spark, data_dir).collect() == []


def test_removes_low_quality_and_duplicate_documents_from_sample(
    spark, sample_dir, sample_texts
):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run_pipeline(spark, sample_dir)
        .select("doc_id")
        .collect()
    }
    low_quality_ids = {
        row.doc_id
        for row in read_table(spark, sample_dir, "labels")
        .filter("quality = 0")
        .collect()
    }
    assert not retained_ids & low_quality_ids
    assert (
        len({sample_texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.65 * len(sample_texts)
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise InterruptedError("stopped by the test")

    data_dir = save_corpus(
        spark, tmp_path, make_documents_df(spark, [prose(n) for n in range(30)]), []
    )
    stages = corpus_pipeline.STAGES
    argv = ["--data", data_dir, "--output", data_dir]
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(argv)
    sequences = spark.read.parquet(f"{data_dir}/training/sequences").collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(30)
    )


def test_appending_documents_invalidates_stage_checkpoints(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pii", corpus_pipeline.redact)])
    data_dir = save_corpus(spark, tmp_path, make_documents_df(spark, ["one"]), [])
    assert (
        corpus_pipeline.run_pipeline(spark, data_dir, f"{data_dir}/work").count() == 1
    )
    make_documents_df(spark, ["two"], [1]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert (
        corpus_pipeline.run_pipeline(spark, data_dir, f"{data_dir}/work").count() == 2
    )


def test_cli_runs_single_job(spark, tmp_path):
    data_dir = save_corpus(
        spark, tmp_path, make_documents_df(spark, ["same", "same", None]), []
    )
    run_job(["document_fingerprints", "--data", data_dir, "--output", data_dir])
    rows = (
        spark.read.parquet(f"{data_dir}/document_fingerprints/rows")
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint == ""
