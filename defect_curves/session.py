"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Aggregated rows are small but costly to fit, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use a shuffled hash join, which avoids sorting facts, if every dimension partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2000 partitions Spark averages block sizes, hiding hot keys from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unattended jobs don't need the web UI. The Spark event log records the same metrics.
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every column slows down plan construction for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with `SPARK_CONF` applied. Master and sizing are left to the cluster."""
    return SparkSession.builder.appName("defect-curves").config(map=SPARK_CONF)
