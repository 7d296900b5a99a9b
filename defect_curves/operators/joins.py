"""Joins for skewed data, where a single key or null may account for a large share of the rows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
)

from defect_curves.sources.workspace import checkpoint

_SALTS_PER_PARTITION = 4
# Maximum number of keys for a pushed-down IN filter and for a broadcast join, respectively.
LISTED_KEYS = 200
BROADCAST_KEYS = 100_000


class KeySet:
    """The non-null keys in a batch, used to filter tables before any shuffle.

    Up to `LISTED_KEYS` keys are pushed down to the scan, which then skips most of a table sorted by
    that key. Larger sets are broadcast. Above `BROADCAST_KEYS` the set is no longer `small`, and
    `select` shuffles the whole table with its hot keys salted. Passing a known row count as
    `n_rows` can avoid the job that collects the keys.
    """

    def __init__(self, rows: DataFrame, key: str, n_rows: int | None = None) -> None:
        self._key = key
        self._listed = None
        self.small = True
        self._rows = rows.select(key).dropna()
        if n_rows is not None and LISTED_KEYS < n_rows <= BROADCAST_KEYS:
            return
        collected_keys = self._rows.distinct().limit(BROADCAST_KEYS + 1).toArrow()
        if len(collected_keys) > BROADCAST_KEYS:
            self.small = False
        else:
            self._rows = rows.sparkSession.createDataFrame(collected_keys)
            self._listed = (
                collected_keys[key].to_pylist()
                if len(collected_keys) <= LISTED_KEYS
                else None
            )

    @cached_property
    def rows(self) -> DataFrame:
        """The keys as a DataFrame. A large set is deduplicated and checkpointed on first access."""
        return self._rows if self.small else checkpoint(self._rows.distinct())

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        if self._listed is not None:
            return rows.filter(col(self._key).isin(self._listed))
        if self.small:
            return rows.join(broadcast(self.rows), self._key, "left_semi").select(
                rows.columns
            )
        non_null_rows = rows.filter(isnotnull(self._key))
        # Collect the hot keys eagerly, or each nested `select` adds `rows` to the plan four more times.
        collected_hot_keys = _find_hot_keys(
            non_null_rows.groupBy(self._key).count(), self._key
        ).toArrow()
        if not len(collected_hot_keys):
            return non_null_rows.join(self.rows, self._key, "left_semi").select(
                rows.columns
            )
        hot_keys = rows.sparkSession.createDataFrame(collected_hot_keys)
        return _join_with_salts(
            non_null_rows, self.rows, self._key, "left_semi", hot_keys
        ).select(rows.columns)


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    no_larger_than: DataFrame | None = None,
    broadcast_bytes: int = -1,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table without sending all rows of a hot key to one task.

    The lookup is broadcast if its estimated size is within the session's broadcast threshold or
    within `broadcast_bytes`. Otherwise a salted join is used. Spark can't estimate the size of a
    lookup produced by a join, so pass a table that bounds its size as `no_larger_than`. `how` must
    be inner or one of the left joins, and `sizes` is forwarded to `salted_join`.
    """
    size_bytes = estimate_size_bytes(
        lookup if no_larger_than is None else no_larger_than
    )
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    if size_bytes <= max(sql_conf.autoBroadcastJoinThreshold(), broadcast_bytes):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how, sizes)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key and replicates its lookup rows once per salt.

    A key is hot if it has more than 1/N of the rows, where N is `_SALTS_PER_PARTITION` times the
    number of shuffle partitions. There are fewer than N such keys at any data size, so they are
    safe to broadcast. Finding them takes a pass over `rows`, unless `sizes` gives a `count` per key.
    """
    sizes = rows.groupBy(key).count() if sizes is None else sizes
    return _join_with_salts(rows, lookup, key, how, _find_hot_keys(sizes, key))


def _find_hot_keys(sizes: DataFrame, key: str) -> DataFrame:
    """Return each `_hot_key` with its number of salt buckets in `_pieces`."""
    n_buckets = _SALTS_PER_PARTITION * int(
        sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sizes = sizes.select(col(key).alias("_hot_key"), "count")
    share = col("count") / sizes.agg(F.sum("count")).scalar()
    return sizes.select("_hot_key", ceil(share * n_buckets).alias("_pieces")).filter(
        "_pieces > 1"
    )


def _join_with_salts(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: DataFrame
) -> DataFrame:
    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    n_salts = coalesce("_pieces", lit(1))
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_rows = with_salt(rows, spark_partition_id() % n_salts)
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when statistics are unavailable."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
