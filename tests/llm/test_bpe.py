"""Test BPE encoding and decoding against the tokenizers library and a naive BPE implementation."""

import hashlib
import itertools
import struct
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from defect_curves.llm import bpe
from defect_curves.llm.backtracking import BacktrackingEncoder
from defect_curves.llm.queries import token_round_trip
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    table,
)

SPECIAL_TOKEN_TEXTS = [
    "<|endoftext|>",
    "a<|startoftext|>b <|ENDOFTEXT|> <<|endoftext|>>",
    "x</w> </w>",
]


def encode_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_like_library(request, vocabularies):
    tokenizer_json = (vocabularies / request.param).read_text(encoding="utf-8")
    codec = bpe.Codec(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    def assert_matches_reference(text: str) -> None:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert codec.encode(pa.array([text])).to_pylist() == [encode_token_ids(ids)]
        assert codec.decode(encode_token_ids(ids)) == reference.decode(
            ids, skip_special_tokens=False
        )

    return assert_matches_reference


def test_edge_case_texts_match_reference(assert_like_library):
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *SPECIAL_TOKEN_TEXTS,
        "ab" * 20_000,
        "!" * 30_001,
        prose(1, 2000),
    ]:
        assert_like_library(text)


def test_long_word_peak_memory_is_bounded(vocabularies):
    codec = bpe.Codec(
        (vocabularies / bpe.DEFAULT_VOCABULARY).read_text(encoding="utf-8")
    )
    word = "a" * 50_000
    tracemalloc.start()
    try:
        codec.encode(pa.array([word]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * len(word)


def test_all_latin_1_pairs_match_reference(assert_like_library):
    assert_like_library(
        " ".join(map("".join, itertools.product(map(chr, range(256)), repeat=2)))
    )


@given(st.text() | st.text("ab 'st!\n<|>É"))
@settings(max_examples=400, deadline=None)
def test_arbitrary_text_matches_reference(assert_like_library, text):
    assert_like_library(text)


def test_cache_eviction_does_not_change_output(assert_like_library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 10)
    monkeypatch.setattr("defect_curves.llm.backtracking._REMEMBERED_PAIRS", 10)
    assert_like_library(prose(2, 1000).title())


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.text("ab"),
)
@settings(max_examples=500, deadline=None)
def test_backtracking_matches_naive_bpe_for_any_merge_list(candidate_pairs, text):
    vocab, merges = ["a", "b"], []
    for left, right in candidate_pairs:
        left = left % len(vocab)
        right = right % len(vocab)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    tokens = [vocab.index(symbol) for symbol in text]
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    assert (
        BacktrackingEncoder(len(vocab), {"a": 0, "b": 1}, merges).encode(text) == tokens
    )


def test_dataframe_encode_then_decode_matches_reference(spark, tokenizer):
    texts = EDGE_CASE_TEXTS + SPECIAL_TOKEN_TEXTS
    for row, text in zip(
        collect_sorted_by_id(bpe.decode(bpe.encode(make_documents_df(spark, texts)))),
        texts,
        strict=True,
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens) == (encode_token_ids(ids), len(ids))
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    df = table(
        spark,
        [(0, None), (1, encode_token_ids([9, 10**9, 7]))],
        "doc_id bigint, ids binary",
    )
    assert [row.decoded for row in collect_sorted_by_id(bpe.decode(df))] == [
        "",
        tokenizer.decode([9, 7]),
    ]


def test_sample_round_trip_digests_match_reference(
    spark, sample_dir, sample_texts, tokenizer
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            encode_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_by_id(token_round_trip(spark, sample_dir)) == expected
