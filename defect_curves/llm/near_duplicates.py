"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Each text is sketched before any shuffle. Exact duplicates are then collapsed into one node.
2. Nodes whose signatures match on a band share an LSH bucket. Buckets with the same minimum node
   are merged into one `cell`, so a text is shuffled to a few cells instead of once per band.
3. Cells are split into tiles of bounded size. A task verifies a tile exactly and emits only the
   spanning edges needed to connect its similar texts, rather than every similar pair.
4. In a cell with several tiles, texts outside the largest cluster are then compared with all texts
   in the cell, again tile by tile, so no candidate is skipped. In a huge cell, few texts reach this
   step: most are pruned because they overlap too little with other clusters, and most of the rest
   find a match in an initial sample of block pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from defect_curves.llm.components import connected_components
from defect_curves.llm.frames import (
    hint_shuffle_hash,
    make_row_udf,
    text_or_empty,
    with_struct_fields,
    with_group_aggregates,
)
from defect_curves.llm.probminhash import (
    compute_band_keys,
    compute_signature,
    similarity,
    similarity_upper_bounds,
    weighted_shingles,
)
from defect_curves.operators.joins import skew_safe_join
from defect_curves.sources.workspace import materialize

_FLOAT_TOLERANCE = 1e-9
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, LSH and blocking parameters for near-duplicate detection.

    Banding misses a pair of similarity s with probability (1 - s^band_size)^bands: by default 6 in
    100,000 at 0.8 and under 1 in 10^10 at 0.9. A block holds about `block_texts` texts or
    `block_chars` characters, whichever limit is reached first, and a tile is one or two blocks.
    Cells with more than `huge_blocks` blocks get extra pruning and sampling passes. These three
    settings affect only performance, never the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_texts: int = 256
    block_chars: int = 2_000_000
    huge_blocks: int = 12


def duplicate_classes(
    docs: DataFrame, near: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per distinct `doc_id` with its cluster's `class_id` and a `kept` flag.

    A cluster is a connected component of documents linked by a similarity of at least the
    threshold. Its minimum id is the `class_id` and identifies the document to keep. Null, empty and
    blank texts are duplicates of each other. Rows with a null id are excluded, and an id with
    several texts is represented by the one with the smallest SHA-256. Other columns are ignored,
    texts are never truncated, and empty input gives empty output.
    """
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        _text_digest().alias("digest"),
    )
    sketches_df = _compute_sketches(texts_df, near)
    exact_dups_df = with_group_aggregates(
        sketches_df.select("doc_id", "digest"),
        "digest",
        spread_by="doc_id",
        values={"parent": F.min("doc_id"), "copies": count("*")},
        having=col("copies") > 1,
    )
    exact_dups_df = materialize(
        exact_dups_df.filter("doc_id > parent").select("doc_id", "parent")
    )
    members_df = _get_bucket_members(
        sketches_df.join(hint_shuffle_hash(exact_dups_df), "doc_id", "left_anti")
    )

    member_ids_df = hint_shuffle_hash(members_df.select(col("node").alias("doc_id")))
    member_keys_df = sketches_df.select("doc_id", "digest").join(
        member_ids_df, "doc_id", "left_semi"
    )
    member_texts_df = texts_df.join(
        hint_shuffle_hash(member_keys_df), ["doc_id", "digest"]
    )
    candidates_df = materialize(
        member_texts_df.select(col("doc_id").alias("node"), "text")
    )

    edges_df = _verify_candidates(
        _build_intra_block_tiles(members_df), candidates_df, near
    )
    clusters_df = _merge_across_blocks(
        members_df,
        connected_components(edges_df.union(exact_dups_df)),
        candidates_df,
        near,
    )

    labeled_df = sketches_df.join(
        hint_shuffle_hash(clusters_df.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    return labeled_df.select(
        "doc_id",
        coalesce("parent", "doc_id").alias("class_id"),
        col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, near: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per cluster, with all its columns. Rows with a null id pass through.

    Among rows that share an id, keep one whose text represented that id during clustering. Ties
    are broken by the other columns, so the result does not depend on input order.
    """
    duplicate_ids_df = hint_shuffle_hash(
        duplicate_classes(docs, near).filter("NOT kept").select("doc_id")
    )
    has_id = col("doc_id").isNotNull()
    retained_df = docs.filter(has_id).join(duplicate_ids_df, "doc_id", "left_anti")
    rows_df = retained_df.select(
        "doc_id", struct("*").alias("row"), _text_digest().alias("digest")
    )
    sort_key = struct(
        "digest", isnull("row.text"), to_json(col("row").dropFields("text"))
    )
    grouped = rows_df.withColumn("order", sort_key).groupBy("doc_id")
    deduplicated_df = grouped.agg(min_by("row", "order").alias("row"))
    return docs.filter(~has_id).unionByName(deduplicated_df.select("row.*"))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _compute_sketches(texts_df: DataFrame, near: NearDuplicateConfig) -> DataFrame:
    """Return each document's digest, band keys and `load` (the fraction of a block it fills)."""

    def sketch(text: str) -> tuple[np.ndarray, float]:
        shingles = weighted_shingles(text, near.shingle_words)
        band_keys = compute_band_keys(
            compute_signature(shingles, near.bands * near.band_size), near.bands
        )
        return band_keys, min(
            1.0, max(1 / near.block_texts, len(text) / near.block_chars)
        )

    sketches_df = with_struct_fields(
        texts_df, make_row_udf(sketch, "bands array<bigint>, load double")("text")
    )
    deduplicated_df = sketches_df.groupBy("doc_id").agg(
        F.min(struct("digest", "bands", "load")).alias("it")
    )
    return materialize(deduplicated_df.select("doc_id", "it.*"))


def _get_bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Return each cell's nodes and block count. A cell is identified by its minimum node."""
    banded_df = sketches_df.select(
        col("doc_id").alias("node"), "load", explode("bands").alias("band")
    )
    bucketed_df = with_group_aggregates(
        banded_df,
        "band",
        spread_by="node",
        values={"cell": F.min("node"), "nodes": count("*")},
        having=col("nodes") > 1,
    )
    members_df = materialize(bucketed_df.select("cell", "node", "load").distinct())
    agg_exprs = {"blocks": ceil(F.sum("load"))}
    return materialize(
        with_group_aggregates(members_df, "cell", spread_by="node", values=agg_exprs)
    )


def _block_id(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("cell", "node"), num_blocks)


def _build_intra_block_tiles(members_df: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a cell's minimum node to all its blocks to link them."""
    all_block_ids = sequence(lit(0).cast("long"), col("blocks") - 1)
    block_ids = when(col("node") == col("cell"), all_block_ids).otherwise(
        array(_block_id("blocks"))
    )
    assigned_df = members_df.select("cell", "node", explode(block_ids).alias("row"))
    return assigned_df.withColumns({"column": col("row"), "label": col("node")})


def _merge_across_blocks(
    members_df: DataFrame,
    clusters_df: DataFrame,
    texts_df: DataFrame,
    near: NearDuplicateConfig,
) -> DataFrame:
    """Merge clusters that are connected by edges between different blocks of a cell."""

    def with_cluster_labels(df: DataFrame, components_df: DataFrame) -> DataFrame:
        joined_df = df.select(members_df.columns).join(
            hint_shuffle_hash(components_df), "node", "left"
        )
        return materialize(joined_df.withColumn("label", coalesce("parent", "node")))

    def verify_and_merge(tiles_df: DataFrame, components_df: DataFrame) -> DataFrame:
        edges_df = materialize(_verify_candidates(tiles_df, texts_df, near))
        return (
            components_df
            if edges_df.isEmpty()
            else connected_components(components_df.union(edges_df))
        )

    max_blocks = members_df.agg(F.max("blocks")).first()[0] or 0
    if max_blocks <= 1:
        return clusters_df
    multi_block_df = with_cluster_labels(members_df.filter("blocks > 1"), clusters_df)
    if max_blocks > near.huge_blocks:
        is_huge = col("blocks") > near.huge_blocks
        candidates_df = materialize(
            _filter_cross_cluster_candidates(
                multi_block_df.filter(is_huge), texts_df, near
            )
        )
        clusters_df = verify_and_merge(
            _sample_block_pairs(candidates_df, near.huge_blocks), clusters_df
        )
        multi_block_df = with_cluster_labels(
            multi_block_df.filter(~is_huge).union(candidates_df), clusters_df
        )
    return verify_and_merge(_enumerate_block_pairs(multi_block_df), clusters_df)


def _filter_cross_cluster_candidates(
    members_df: DataFrame, texts_df: DataFrame, near: NearDuplicateConfig
) -> DataFrame:
    """Keep the members that could match a text in another cluster, with no false negatives.

    `share` is the fraction of a text's weight on shingles that also occur in another cluster. Its
    overlap with any text in another cluster cannot exceed those shingles, in weight or in count,
    which gives the same bound as `similarity_upper_bounds`.
    """

    def shingle(text: str) -> tuple:
        keys, weights = weighted_shingles(text, near.shingle_words)
        return keys.view(np.int64), weights, len(keys), len(keys) * weights.min()

    def filter_multi_cluster_groups(df: DataFrame, key: str) -> DataFrame:
        agg_exprs = {"mixed": F.min("label") < F.max("label")}
        return with_group_aggregates(df, key, "node", agg_exprs, having=col("mixed"))

    shingle_schema = (
        "key array<bigint>, weight array<double>, size int, evenness double"
    )
    nodes_df = (
        filter_multi_cluster_groups(members_df, "cell")
        .select("node", "label")
        .distinct()
    )
    shingled_df = with_struct_fields(
        texts_df.join(hint_shuffle_hash(nodes_df), "node"),
        make_row_udf(shingle, shingle_schema)("text"),
    )
    exploded_df = shingled_df.select(
        "node", "label", "size", "evenness", inline(arrays_zip("key", "weight"))
    )
    overlaps = filter_multi_cluster_groups(exploded_df, "key").groupBy(
        "node", "size", "evenness"
    )
    overlaps = overlaps.agg(F.sum("weight").alias("share"), count("*").alias("shared"))

    min_similarity = near.threshold - 2 * _FLOAT_TOLERANCE
    candidates_df = materialize(
        members_df.join(
            hint_shuffle_hash(overlaps.filter(col("share") >= min_similarity)), "node"
        )
    )
    cell_stats = {
        "top": F.max("share"),
        "fewest": F.min("size"),
        "least_even": F.min("evenness"),
    }
    max_other_share = expr("least(top, 1 - (1 - shared / fewest) * least_even)")
    upper_bound = 1 / (1 / col("share") + 1 / max_other_share - 1)
    with_stats_df = with_group_aggregates(candidates_df, "cell", "node", cell_stats)
    return with_stats_df.filter(upper_bound >= min_similarity).select(
        members_df.columns
    )


def _split_buckets_into_blocks(labeled_df: DataFrame) -> DataFrame:
    """Assign a `block` to each member of a multi-cluster cell.

    `inside` flags members of the cell's largest cluster. The other clusters fill the first `outer`
    blocks, and the largest cluster fills the `inner` blocks that follow.
    """
    cluster_loads_df = labeled_df.groupBy("cell", "label").agg(
        F.sum("load").alias("load")
    )
    cells_df = cluster_loads_df.groupBy("cell").agg(
        max_by("label", struct("load", "label")).alias("largest"),
        ceil(F.max("load")).alias("inner"),
        ceil(F.sum("load") - F.max("load")).alias("outer"),
    )
    in_largest_cluster = col("label") == col("largest")
    num_outer = col("outer")
    block = when(in_largest_cluster, num_outer + _block_id("inner")).otherwise(
        _block_id(num_outer)
    )
    multi_cluster_df = skew_safe_join(
        labeled_df, materialize(cells_df.filter(num_outer > 0)), "cell"
    )
    return multi_cluster_df.withColumns({"inside": in_largest_cluster, "block": block})


def _sample_block_pairs(labeled_df: DataFrame, num_samples: int) -> DataFrame:
    """Build tiles that pair each outer block with up to `num_samples` inner blocks, round-robin."""
    block, num_outer, num_inner = map(col, ("block", "outer", "inner"))
    outer_pair_ids = sequence(
        block * num_samples, block * num_samples + num_samples - 1
    )
    inner_pair_ids = when(
        block - num_outer < num_outer * num_samples,
        sequence(block - num_outer, num_outer * num_samples - 1, num_inner),
    )
    paired_blocks = when(
        col("inside"),
        transform(inner_pair_ids, lambda pair_id: floor(pair_id / num_samples)),
    )
    paired_blocks = paired_blocks.otherwise(
        transform(outer_pair_ids, lambda pair_id: num_outer + pair_id % num_inner)
    )
    return _build_tiles(
        _split_buckets_into_blocks(labeled_df), array_distinct(paired_blocks)
    )


def _enumerate_block_pairs(labeled_df: DataFrame) -> DataFrame:
    """Build tiles that pair each outer block with every block in its cell."""
    num_paired_blocks = col("outer") + when(col("inside"), 0).otherwise(col("inner"))
    return _build_tiles(
        _split_buckets_into_blocks(labeled_df),
        sequence(lit(0).cast("long"), num_paired_blocks - 1),
    )


def _build_tiles(members_df: DataFrame, paired_blocks: Column) -> DataFrame:
    paired_df = members_df.withColumn("other", explode(paired_blocks))
    return paired_df.withColumns(
        {"row": least("block", "other"), "column": greatest("block", "other")}
    )


def _verify_candidates(
    tiles_df: DataFrame, texts_df: DataFrame, near: NearDuplicateConfig
) -> DataFrame:
    """Return edges between the labels of similar texts. Each task processes one tile at a time."""
    tile_keys = ["cell", "row", "column"]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        edges = []
        for _, tile_rows in groupby(rows, key=lambda row: row[: len(tile_keys)]):
            label_by_text = {text: label for *_, label, text in tile_rows}
            edges += _find_spanning_edges(label_by_text, near)
            if len(edges) >= _EDGES_PER_BATCH:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    tile_texts_df = texts_df.join(hint_shuffle_hash(tiles_df), "node").select(
        *tile_keys, "label", "text"
    )
    sorted_df = tile_texts_df.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "label"
    )
    return sorted_df.mapInArrow(verify_partition, "node bigint, parent bigint")


def _find_spanning_edges(
    label_by_text: dict[str, int], near: NearDuplicateConfig
) -> Iterator[tuple[int, int]]:
    shingles = [weighted_shingles(text, near.shingle_words) for text in label_by_text]
    min_similarity = near.threshold - _FLOAT_TOLERANCE
    candidate_mask = np.triu(similarity_upper_bounds(shingles) >= min_similarity, 1)
    initial_labels = np.fromiter(label_by_text.values(), np.int64)
    labels = initial_labels.copy()
    for i in np.flatnonzero(candidate_mask.any(axis=1)):
        for j in np.flatnonzero(candidate_mask[i] & (labels != labels[i])):
            low, high = sorted((labels[i], labels[j]))
            if low != high and similarity(shingles[i], shingles[j]) >= min_similarity:
                labels[labels == high] = low
    changed = labels != initial_labels
    yield from set(zip(initial_labels[changed].tolist(), labels[changed].tolist()))


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [*np.array(edges, np.int64).reshape(-1, 2).T], ["node", "parent"]
    )
