"""Readers for the Parquet input tables, which always use an explicit schema."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "defects": (
        "defect_id bigint, project_key bigint, date_key bigint, severity string, "
        "description string, loaded_at timestamp_ntz"
    ),
    "projects": "project_key bigint, project_name string, status string, portfolio string",
    "calendar": "date_key bigint, event_date date",
    "project_updates": (
        "update_id bigint, project_key bigint, project_name string, status string, "
        "portfolio string, changed_at timestamp_ntz"
    ),
    "legacy_defects": "line_id bigint, project_name string, date_text string",
    "reported_counts": "series_id bigint, rel_month bigint, defects double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def query_tables(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL, binding placeholders like `{defects}` and `{projects}` to the input tables."""
    referenced_tables = (name for name in SCHEMAS if f"{{{name}}}" in sql)
    return spark.sql(
        sql, **{name: read_table(spark, data_dir, name) for name in referenced_tables}
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in `input_dir` or its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
