"""Building blocks that the text operators share."""

import uuid
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from defect_curves.sources.workspace import materialize

Built = TypeVar("Built")

# Enough to spread one key over thousands of cores. Every task reports the salts that it saw of a
# key, so with many more salts that report would be as long as the rows themselves.
MAX_SALTS = 4096


def text_or_empty(text: Column | str = "text") -> Column:
    """A text column in which null reads as the empty text, and bytes that aren't UTF-8 as U+FFFD.

    Parquet and Spark let such bytes through, but Python would refuse the whole batch.
    """
    return coalesce(make_valid_utf8(text), lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once per row even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any that have the same names.

    The struct goes through a generator. Spark would otherwise copy its expression into every
    later filter on one of the fields.
    """
    name = f"_{uuid.uuid4().hex}"
    rows = rows.select("*", explode(array(record)).alias(name))
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def make_row_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """A column function that calls `function` on each row of an Arrow batch."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def over_batch(*columns: pa.Array) -> pa.Array:
        values = map(function, *(column.to_pylist() for column in columns))
        return pa.array(list(values), arrow_type)

    over_batch.__name__ = function.__name__
    return arrow_udf(over_batch, spark_type)


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], Built], source: str
) -> Callable[[], Built]:
    """A function for tasks that gives `build(source)`, built once in each Python worker."""
    shared = spark.sparkContext.broadcast({"source": source})

    def built() -> Built:
        held = shared.value
        if "built" not in held:
            held["built"] = build(held["source"])
        return held["built"]

    return built


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Mark the narrow side of a join as one that grows with the corpus.

    It is hashed partition by partition at every size: never broadcast, and the wide side is
    never sorted.
    """
    return rows.hint("shuffle_hash")


def salt_column(rows: DataFrame, spread_by: Column | str) -> Column:
    """A number that deals the rows of one key out over the shuffle partitions."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(spread_by), lit(min(partitions, MAX_SALTS))).cast("int")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    values: dict[str, Column],
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Give each row aggregates of its group, without gathering any group in one task.

    Groups are aggregated before the shuffle and note which salts their rows have. Those that
    pass `having` are repeated once per salt and joined back. `rows` is read twice.
    """
    salted = rows.withColumn("_salt", salt_column(rows, spread_by))
    aggregates = [value.alias(name) for name, value in values.items()]
    groups = salted.groupBy(key).agg(*aggregates, collect_set("_salt").alias("_salt"))
    if having is not None:
        groups = groups.where(having)
    lookup = materialize(groups.withColumn("_salt", explode("_salt")))
    return salted.join(hint_shuffle_hash(lookup), [key, "_salt"], how).drop("_salt")
