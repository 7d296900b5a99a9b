"""Parquet readers for the corpus tables, which are always read with an explicit schema."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from defect_curves.operators.joins import estimate_size_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        _table_path(data_dir, table_name)
    )


def get_tables_version(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a short hash that changes when a file in these tables is added, removed or rewritten."""
    paths = [_table_path(data_dir, table_name) for table_name in table_names]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(coalesce(checksum, lit(0)))).first()[0]


def read_text_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table and prepare it for text processing on every row."""
    return prepare_for_text_processing(read_table(spark, data_dir, table_name))


def prepare_for_text_processing(df: DataFrame) -> DataFrame:
    """Tune batching and partitioning for processing that costs far more than the scan.

    Limits Arrow batches to 4 MB unless the session already sets a limit. A table that is too small
    to give each core an input split is repartitioned across all cores. The rows are unchanged.
    """
    spark = df.sparkSession
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, _ARROW_BATCH_BYTES)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES
    return df.repartition(num_cores) if is_small else df


def _table_path(data_dir: str, table_name: str) -> str:
    return posixpath.join(data_dir, f"{table_name}.parquet")
