"""Shared storage under `spark.checkpoint.dir` for data that must survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_scope_dir: ContextVar[str | None] = ContextVar(
    "folder of the open table scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It may only be unset in local mode, where it falls back to a temporary directory that is
    deleted when Spark exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(temp_dir := tempfile.mkdtemp(prefix="defect-curves-"))
        fs, hadoop_path = get_file_system(spark, temp_dir)
        fs.deleteOnExit(hadoop_path)
        return sc.getCheckpointDir()
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return posixpath.join(
        get_shared_dir(spark), "defect_curves", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table supports partitioning and column pruning, and has size statistics
    for planning broadcast joins. It is deleted when its `table_scope` ends, or when Spark exits.
    """
    spark = df.sparkSession
    scope_dir = _scope_dir.get()
    path = (
        posixpath.join(scope_dir, uuid.uuid4().hex)
        if scope_dir
        else create_temp_dir(spark) + "/rows"
    )
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def table_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within the block when it exits."""
    scope_dir = new_scratch_path(spark, "scratch")
    token = _scope_dir.set(scope_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs, hadoop_path = get_file_system(spark, scope_dir)
        fs.delete(hadoop_path, True)


def create_temp_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted when Spark exits."""
    fs, hadoop_path = get_file_system(
        spark, temp_dir := new_scratch_path(spark, "temporary")
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
