"""Bootstrap resampling of the pooled series at the project level.

Each resample draws exactly as many projects as exist, uniformly with replacement. Projects are
hashed into buckets of a few thousand, the draws are allocated multinomially by bucket size, and
each bucket samples from its own projects. This has the same distribution as one global draw, but
each project is shuffled once rather than once per resample, and task size doesn't grow with the
data. Random generators are seeded per bucket, so reruns and task retries are deterministic.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from defect_curves.numerics.blocks import flatten_map_entries
from defect_curves.operators.series import collect_series, pool_counts
from defect_curves.sources.workspace import checkpoint


def resample_projects(
    series: DataFrame, n_resamples: int, seed: int = 0, bucket_size: int = 4096
) -> DataFrame:
    """Return one pooled series per `resample`. Resample 0 includes every project exactly once.

    All resamples span the same months, even those that omit the longest project.
    """
    series = checkpoint(series.select("project_name", "counts"))
    n_projects = series.count()
    n_buckets = max(1, math.ceil(n_projects / bucket_size))
    bucketed = series.withColumn(
        "bundle", pmod(xxhash64("project_name"), lit(n_buckets))
    )
    bucket_sizes = bucketed.groupBy("bundle").agg(F.count("*").alias("projects"))
    draws = _allocate_draws(bucket_sizes, n_buckets, n_resamples, seed, bucket_size)

    def resample_bucket(
        key: tuple, members: pa.Table, allocation: pa.Table
    ) -> pa.Table:
        size = len(members)
        row, month, count = flatten_map_entries(
            members.sort_by("project_name")["counts"].combine_chunks()
        )
        months, column = np.unique(month, return_inverse=True)
        counts = np.zeros((size, len(months)))
        counts[row, column] = count
        rng = np.random.default_rng([seed, 0, key[0].as_py()])
        samples = (
            rng.integers(size, size=n_draws)
            for n_draws in allocation["draws"][0].as_py()
        )
        weights = np.array(
            [
                np.ones(size),
                *(np.bincount(sample, minlength=size) for sample in samples),
            ]
        )
        return pa.table(
            {
                "resample": np.repeat(np.arange(len(weights)), len(months)),
                "rel_month": np.tile(months, len(weights)),
                "defects": (weights @ counts).astype(np.int64).ravel(),
            }
        )

    resampled = (
        bucketed.groupBy("bundle")
        .cogroup(draws.groupBy("holder"))
        .applyInArrow(
            resample_bucket, "resample bigint, rel_month bigint, defects bigint"
        )
    )
    return collect_series(pool_counts(resampled, ["resample"]), ["resample"])


def _allocate_draws(
    bucket_sizes: DataFrame, n_buckets: int, n_resamples: int, seed: int, fan_out: int
) -> DataFrame:
    """Return the number of `draws` per resample for each bucket, identified by `holder`.

    Buckets are grouped recursively into a tree. The root gets all draws, and each parent splits
    its draws among its children.
    """
    if n_buckets == 1:
        return bucket_sizes.selectExpr(
            "bundle AS holder", f"array_repeat(projects, {n_resamples:d}) draws"
        )
    children = bucket_sizes.withColumn("parent", expr(f"bundle div {fan_out:d}"))
    parents = children.groupBy(col("parent").alias("bundle")).agg(
        F.sum("projects").alias("projects")
    )
    parent_draws = _allocate_draws(
        parents, math.ceil(n_buckets / fan_out), n_resamples, seed, fan_out
    )

    def allocate_to_children(
        key: tuple, members: pa.Table, allocation: pa.Table
    ) -> pa.Table:
        members = members.sort_by("bundle")
        project_counts = members["projects"].to_numpy()
        rng = np.random.default_rng([seed, n_buckets, key[0].as_py()])
        child_draws = rng.multinomial(
            allocation["draws"][0].as_py(), project_counts / project_counts.sum()
        )
        return pa.table({"holder": members["bundle"], "draws": list(child_draws.T)})

    return (
        children.groupBy("parent")
        .cogroup(parent_draws.groupBy("holder"))
        .applyInArrow(allocate_to_children, "holder bigint, draws array<bigint>")
    )
