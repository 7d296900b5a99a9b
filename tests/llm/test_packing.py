"""Tests for the cutting-stock solver against known optima and for sequence packing round trips."""

import itertools
import math
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from defect_curves.llm.cutting_stock import (
    solve_pricing_knapsack,
    merge_widths,
    plan_patterns,
    solve_relaxation,
)
from defect_curves.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from defect_curves.llm.queries import packed_pieces
from tests.llm.texts import table


def encode_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def check_sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Assert contiguous sequence IDs and offsets within capacity; return the sequence lengths."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11 bins for every 9 in the optimal packing.
    plan = plan_patterns(
        np.array([23, 26, 27, 51]), np.array([12, 6, 6, 6]) * 10**9, 100
    )
    assert sum(count for _, count in plan) == 9 * 10**9


def test_lp_relaxation_matches_textbook_optimum():
    _, pattern_counts = solve_relaxation(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100
    )
    assert pattern_counts.sum() == pytest.approx(452.25)


def test_pricing_finds_highest_value_pattern_for_each_width():
    widths = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.26, -0.2, 0.5])
    feasible_patterns = np.array(
        [p for p in itertools.product(range(8), repeat=4) if p @ widths <= 23]
    )
    max_values = [
        (feasible_patterns[feasible_patterns[:, i] > 0] @ prices).max()
        for i in range(4)
    ]
    assert solve_pricing_knapsack(widths, prices, 23) @ prices == pytest.approx(
        max_values
    )


@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 20) | st.integers(1, 10**11), min_size=1
    )
)
@settings(max_examples=150, deadline=None)
def test_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    widths, demand = np.array(sorted(histogram.items())).T
    plan = plan_patterns(widths, demand, 64)
    assert all(pattern @ widths <= 64 and count > 0 for pattern, count in plan)
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()


@pytest.mark.parametrize("capacity, classes", [(64, 512), (100, 7), (10_000, 1024)])
def test_documents_round_trip_through_packed_sequences(spark, capacity, classes):
    sizes = [0, 1, capacity - 1, capacity, 5 * capacity + 3, *range(40), *[9] * 200]
    docs = [
        (i, encode_token_ids(range(1000 * i + 5, 1000 * i + 5 + size)))
        for i, size in enumerate(sizes)
    ]
    docs += [docs[4], (None, encode_token_ids([7, 8])), (999, None)]
    encoded_df = table(spark, docs, "doc_id bigint, ids binary")
    assigned_df = assign_chunks_to_sequences(
        split_into_chunks(encoded_df, capacity), capacity, classes
    )
    chunks = assigned_df.collect()
    check_sequence_lengths(chunks, capacity)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, capacity, 3).collect()
    }
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else capacity - row.n_tokens
        assert row.ids[4 * row.n_tokens :] == encode_token_ids([3] * padding)
    unpacked_chunks = Counter(
        (
            chunk.doc_id,
            chunk.start,
            sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in chunks
    )
    docs_with_eos = [
        (doc_id, (ids or b"") + encode_token_ids([2])) for doc_id, ids in docs
    ]
    assert unpacked_chunks == Counter(
        (doc_id, byte_offset // 4, ids[byte_offset : byte_offset + 4 * capacity])
        for doc_id, ids in docs_with_eos
        for byte_offset in range(0, len(ids), 4 * capacity)
    )


def test_merge_widths_rounds_up_rare_widths_and_keeps_common_ones():
    widths, demand = merge_widths(
        np.array([3, 4, 9, 10, 50]), np.array([900, 1, 2, 700, 1]), 3
    )
    assert (widths.tolist(), demand.tolist()) == ([3, 10, 50], [900, 703, 1])


@pytest.mark.parametrize("length", ["1", "1 + id % 29"])
def test_short_documents_use_minimum_number_of_sequences(spark, length):
    short_chunks_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS start", f"{length} AS length"
    )
    lengths = check_sequence_lengths(
        assign_chunks_to_sequences(short_chunks_df).collect(), 4096
    )
    assert len(lengths) == math.ceil(sum(lengths) / 4096)


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        assign_chunks_to_sequences(
            table(spark, [(1, 0, 9)], "doc_id bigint, start bigint, length bigint"), 8
        )


def test_sample_packs_losslessly_with_little_padding(
    spark, sample_dir, sample_texts, tokenizer
):
    chunks = packed_pieces(spark, sample_dir).collect()
    expected = []
    for doc_id, text in sample_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for start in range(0, len(ids), 4096):
            chunk_ids = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk_ids),
                    zlib.crc32(encode_token_ids(chunk_ids)),
                    len(ids),
                )
            )
    assert sorted(chunk[:5] for chunk in chunks) == expected
    lengths = check_sequence_lengths(chunks, 4096)
    assert len(lengths) <= math.ceil(1.003 * sum(lengths) / 4096)
