"""Spark session setup with defaults tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Readings compress about 20x, so even a small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few months of partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A single micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. ``settings`` override the defaults."""
    return (
        SparkSession.builder.appName("gridtide")
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
