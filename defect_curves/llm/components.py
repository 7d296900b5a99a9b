"""Distributed connected components, without collecting a whole component in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from defect_curves.llm.frames import salt_column
from defect_curves.sources.workspace import materialize

_MAX_BUFFERED_EDGES = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `parent`) edges, map each node to the smallest node in its component.

    That root node has no output row. Each iteration merges the edges within each partition and
    then points every node at its grandparent (pointer jumping), which halves long chains.
    Iteration stops when every component is a star. A parent may have any number of children. All
    parents of a node are grouped in one task, and each iteration gives a node at most one parent
    per batch of edges.
    """
    edges_df = edges_df.select("node", "parent")
    while True:
        parents_df = edges_df.groupBy("node").agg(collect_set("parent").alias("parent"))
        colocated_df = parents_df.withColumn("parent", explode("parent"))
        stars_df = materialize(
            colocated_df.mapInArrow(
                _merge_partition_edges, "node bigint, parent bigint"
            )
        )
        stars_df = stars_df.withColumn("salt", salt_column(stars_df, "node"))
        grandparents_df = stars_df.select(
            col("node").alias("parent"), col("parent").alias("above")
        )
        endpoints_df = grandparents_df.unionByName(
            stars_df.select("parent", "salt"), allowMissingColumns=True
        )
        nodes_df = endpoints_df.groupBy("parent").agg(
            F.min("above").alias("lowest"),
            F.max("above").alias("highest"),
            collect_set("salt").alias("salts"),
        )
        unconverged_df = materialize(
            nodes_df.filter(
                "lowest < highest OR (lowest IS NOT NULL AND size(salts) > 0)"
            )
        )
        if unconverged_df.isEmpty():
            return stars_df.select("node", "parent").distinct()
        updates_df = unconverged_df.select(
            "parent", explode("salts").alias("salt"), "lowest"
        )
        joined_df = stars_df.join(updates_df, ["parent", "salt"], "left")
        edges_df = joined_df.select(
            "node", coalesce("lowest", "parent").alias("parent")
        )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= _MAX_BUFFERED_EDGES:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_child], nodes[roots[is_child]]], ["node", "parent"]
    )
