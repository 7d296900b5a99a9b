"""Pack encoded documents into training sequences with little padding and no unnecessary splits.

A document is split only if it is longer than a sequence. Spark counts the chunks per length class,
the cutting-stock solver turns that histogram into packing patterns, and the n-th chunk of each
class is assigned to the n-th slot that the patterns allocate to that class.
"""

import math
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    substring,
    when,
    xxhash64,
)

from defect_curves.llm.bpe import ID_BYTES
from defect_curves.llm.cutting_stock import merge_widths, plan_patterns
from defect_curves.llm.frames import hint_shuffle_hash
from defect_curves.sources.workspace import materialize

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
LENGTH_CLASSES = 1024
# Capacity is quantized to at most this many units, which bounds the histogram and knapsack sizes.
MAX_UNITS = 4096
# Optimality gap: the solver stops once no plan could save more than this fraction of the sequences.
TOLERANCE = 0.0005
_SLOT_COLUMNS = ["class", "first_rank", "end_rank", "per_sequence", "first_sequence"]


def split_into_chunks(
    encoded_df: DataFrame, capacity: int = SEQUENCE_TOKENS, eos_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Append `eos_id` to each row's `ids` and split them into chunks of up to `capacity` tokens.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens` and `ids`. Null or empty ids produce
    one chunk containing only the EOS token. Duplicate rows are each split, and other columns are
    ignored.
    """
    ids_with_eos = concat(coalesce("ids", lit(b"")), lit(struct.pack("<I", eos_id)))
    docs_df = encoded_df.select("doc_id", ids_with_eos.alias("ids"))
    docs_df = docs_df.withColumn("doc_tokens", (length("ids") / ID_BYTES).cast("long"))
    start = col("start")
    doc_tokens = col("doc_tokens")
    starts = sequence(lit(0).cast("long"), doc_tokens - 1, lit(capacity).cast("long"))
    return docs_df.withColumn("start", explode(starts)).select(
        "doc_id",
        "start",
        least(doc_tokens - start, lit(capacity)).alias("length"),
        "doc_tokens",
        substring("ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES).alias(
            "ids"
        ),
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Add each chunk's zero-based `sequence_id` and its `offset`, leaving no gaps between chunks.

    Chunks require `doc_id`, `start` and a `length` from 1 to `capacity`. Lengths are rounded up to
    at most `max_classes` sizes to bound the optimization problem, with finer spacing where chunks
    are most frequent. Within a class, chunks are ranked by a hash of id and start, which also
    randomizes document order. Other columns are materialized once and joined back, so ranking
    shuffles only numeric columns. The two output columns replace existing columns with the same
    names. Duplicate chunks each get a slot, and empty input gives empty output.
    """
    tokens_per_unit = -(-capacity // MAX_UNITS)
    capacity_units = capacity // tokens_per_unit
    size = when(
        col("length").between(1, capacity),
        least(ceil(col("length") / tokens_per_unit), lit(capacity_units)),
    )
    row_id = monotonically_increasing_id().alias("row")
    materialized_df = materialize(
        chunks_df.select(F.struct("*").alias("piece"), size.alias("size"), row_id)
    )
    histogram = dict(materialized_df.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    sizes, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    widths, demand = merge_widths(sizes, counts, max_classes)

    length_class = _lookup_by_index(
        np.searchsorted(widths, np.arange(capacity_units + 1)), "size"
    ).alias("class")
    sort_key = xxhash64(coalesce("piece.doc_id", "row"), "piece.start")
    metadata_df = materialized_df.select(
        "row", length_class, "piece.length", sort_key.alias("order")
    )
    ranked_df = _with_rank(metadata_df, demand)
    slots_df = _build_pattern_slots(
        chunks_df.sparkSession, widths, demand, capacity_units
    )
    matched_df = ranked_df.join(broadcast(slots_df), "class").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned_df = matched_df.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("class"), "rank")
    offset = F.sum("length").over(sequence_window) - col("length")
    positions_df = assigned_df.select("row", "sequence_id", offset.alias("offset"))
    passthrough_names = (
        name
        for name in chunks_df.columns
        if name.lower() not in ("sequence_id", "offset")
    )
    passthrough_cols = (col("piece")[name].alias(name) for name in passthrough_names)
    return materialized_df.join(hint_shuffle_hash(positions_df), "row").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `ids`, `n_tokens`, and its chunks' `doc_ids` and `offsets`.

    The ids are padded to `capacity` unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        concatenated_ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(struct.pack("<I", pad_id)),
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _lookup_by_index(values: Iterable[int], index_col: str) -> Column:
    """Return `values[index_col]`. The array is built as SQL so it takes a single JVM call."""
    return expr(
        f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)[int({index_col})]"
    )


def _with_rank(chunks_df: DataFrame, demand: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` per class: the count in earlier buckets plus the in-bucket position.

    A class with n chunks is hashed into sqrt(n) buckets (`part`), so neither window has a
    partition of more than about sqrt(n) rows.
    """
    chunks_df = chunks_df.withColumn(
        "part", pmod("order", _lookup_by_index(map(math.isqrt, demand), "class"))
    )
    running_count = F.sum("count").over(Window.partitionBy("class").orderBy("part"))
    offsets_df = (
        chunks_df.groupBy("class", "part")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("class", "part").orderBy("order", "row")
    )
    joined_df = chunks_df.join(hint_shuffle_hash(offsets_df), ["class", "part"])
    return joined_df.withColumn("rank", col("before") + row_number - 1)


def _build_pattern_slots(
    spark: SparkSession, widths: np.ndarray, demand: np.ndarray, capacity_units: int
) -> DataFrame:
    """Return each pattern's rank range per class. The number of classes bounds the row count."""
    max_gap = max(0.5, TOLERANCE * (widths @ demand) / capacity_units)
    slots = []
    next_rank = np.zeros_like(demand)
    next_sequence_id = 0
    for pattern, count in plan_patterns(widths, demand, capacity_units, max_gap):
        for class_idx in np.flatnonzero(pattern):
            end_rank = next_rank[class_idx] + count * pattern[class_idx]
            slots.append(
                (
                    class_idx,
                    next_rank[class_idx],
                    end_rank,
                    pattern[class_idx],
                    next_sequence_id,
                )
            )
            next_rank[class_idx] = end_rank
        next_sequence_id += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table([*columns], _SLOT_COLUMNS))
