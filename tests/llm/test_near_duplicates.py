"""Tests for ProbMinHash signatures and near-duplicate classes against brute-force references."""

import hashlib
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from defect_curves.llm import probminhash
from defect_curves.llm.components import connected_components
from defect_curves.llm.frames import MAX_SALTS, salt_column
from defect_curves.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from defect_curves.llm.queries import near_duplicate_classes
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    prose,
    table,
)
from tests.work import measured


def weights(text: str) -> dict:
    words = text.lower().encode().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    pair_counts = Counter((x.get(key, 0), y.get(key, 0)) for key in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi) for (xj, yj), count_j in pair_counts.items()
        )
        for (xi, yi), count_i in pair_counts.items()
        if xi and yi
    )


def least_connected(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_duplicate_classes(texts: dict[int, str]) -> dict[int, int]:
    shingles = {doc_id: weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in inverted_index.values()
        for pair in itertools.combinations(doc_ids, 2)
    }
    similar_pairs = (
        p
        for p in pairs
        if probability_jaccard(shingles[p[0]], shingles[p[1]]) >= 0.8 - 1e-9
    )
    return least_connected(texts, similar_pairs)


def make_repetitive_pair() -> tuple[str, str]:
    return (
        prose(1, 40) + f" {prose(2, 20)}" * 9,
        f"{prose(1, 40)} {prose(2, 20)} {prose(3, 15)}",
    )


@pytest.mark.parametrize(
    "text", ["", "two words", prose(1, 12), make_repetitive_pair()[0], prose(2, 900)]
)
def test_early_stopping_does_not_change_signature(text):
    shingles = probminhash.weighted_shingles(text, 5)
    interarrival_times, registers = probminhash.generate_poisson_arrivals(
        shingles.keys, 0, 1500, 64
    )
    arrival_times = np.cumsum(interarrival_times, axis=0) / shingles.weights
    earliest_indices = [
        np.where(registers == i, arrival_times, np.inf).min(axis=0).argmin()
        for i in range(64)
    ]
    assert (
        probminhash.compute_signature(shingles, 64).tolist()
        == shingles.keys[earliest_indices].tolist()
    )


def test_exact_similarity_upper_bound_and_signature_estimate():
    texts = make_repetitive_pair()
    left, right = (probminhash.weighted_shingles(text, 5) for text in texts)
    exact = probability_jaccard(*map(weights, texts))
    assert probminhash.similarity(left, right) == pytest.approx(exact)
    assert exact <= probminhash.similarity_upper_bounds([left, right])[0, 1] < 1
    register_matches = probminhash.compute_signature(
        left, 20_000
    ) == probminhash.compute_signature(right, 20_000)
    assert register_matches.mean() == pytest.approx(exact, abs=0.012)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    assert [
        row.class_id
        for row in collect_sorted_by_id(
            duplicate_classes(make_documents_df(spark, texts))
        )
    ] == [0, 0, 2, 3]


@pytest.mark.parametrize("block_texts, huge_blocks", [(256, 12), (6, 1000), (3, 1)])
def test_large_cluster_chain_and_shared_passage_match_brute_force(
    spark, block_texts, huge_blocks
):
    base, chain = prose(1), [prose(2)]
    for seed in range(15):
        chain.append(replace_random_words(chain[-1], 3, 1000 + seed))
    variants = [replace_random_words(base, seed % 7, seed) for seed in range(90)]
    near_copies = [
        replace_random_words(text, 1, 500 + i) for i, text in enumerate(variants[::5])
    ]
    shared_prefix_texts = [
        f"{prose(3, 60)} {prose(100 + seed, 12)}" for seed in range(30)
    ]
    varied_length_texts = [
        f"{text} {text[:150]}"[4 * i :] for i, text in enumerate(variants[3::3])
    ]
    texts = [
        *chain,
        *variants,
        *near_copies,
        *shared_prefix_texts,
        *varied_length_texts,
        base.upper(),
    ]
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    config = NearDuplicateConfig(block_texts=block_texts, huge_blocks=huge_blocks)
    classes_df = duplicate_classes(make_documents_df(spark, texts, ids), config)
    expected = brute_force_duplicate_classes(dict(zip(ids, texts)))
    assert collect_sorted_by_id(classes_df) == sorted(
        (doc_id, label, doc_id == label) for doc_id, label in expected.items()
    )


@pytest.mark.parametrize(
    "variant",
    [
        lambda base, n: f"{base} {prose(n, 20)}",
        lambda base, n: replace_random_words(base, 1 + n % 4, n),
    ],
    ids=["shared passage", "loose copies"],
)
def test_shuffled_rows_scale_linearly_with_bucket_size(spark, tmp_path, variant):
    base, shuffled_row_counts = prose(-1, 100), []
    for size in (500, 2000):
        docs = make_documents_df(spark, [variant(base, 10 + n) for n in range(size)])
        with measured(spark, tmp_path) as metrics:
            duplicate_classes(docs, NearDuplicateConfig(block_texts=8)).collect()
        shuffled_row_counts.append(metrics.rows_shuffled)
    assert shuffled_row_counts[1] < 5 * shuffled_row_counts[0]


def test_deduplicates_null_blank_and_repeated_rows(spark):
    text = prose(1)
    rows = [
        (5, text),
        (5, text),
        (7, text),
        (None, text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "hi"),
    ]
    docs = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, None, 1, 4]
    )


@pytest.mark.parametrize("step", [1, -1])
def test_duplicate_id_keeps_text_used_for_comparison(spark, step):
    texts = prose(1), prose(2)
    compared_text, other_text = sorted(
        texts, key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    rows = [
        ("a", 1, other_text),
        ("c", 1, compared_text),
        ("b", 1, compared_text),
        ("a", 2, other_text),
    ]
    docs = table(spark, rows[::step], "`site.name` string, doc_id bigint, text string")
    deduplicated_df = drop_near_duplicates(
        docs.withColumn("tags", create_map(lit("k"), "doc_id"))
    )
    assert collect_sorted_by_id(deduplicated_df) == [
        ("b", 1, compared_text, {"k": 1}),
        ("a", 2, other_text, {"k": 2}),
    ]


def test_salt_count_is_capped_regardless_of_shuffle_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 200_000)
    df = spark.range(100_000)
    assert set(df.select(salt_column(df, "id")).toArrow()[0].to_pylist()) == set(
        range(MAX_SALTS)
    )


def test_connected_components_of_chain_and_star_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain_nodes = random.Random(0).sample(range(120), 120)
    edges = [
        *itertools.pairwise(chain_nodes),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    labels = least_connected({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        table(spark, edges, "node bigint, parent bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_sample_classes_match_brute_force(spark, sample_dir, sample_texts):
    actual = {
        row.doc_id: row.class_id
        for row in near_duplicate_classes(spark, sample_dir).collect()
    }
    assert actual == brute_force_duplicate_classes(sample_texts)
