"""Build a Spark session with the recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # A speculative copy of a task would post its requests a second time.
    "spark.speculation": "false",
    # Joins rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Requests compress 10x and are costly to parse, so small shuffle partitions are worthwhile.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streams plan the same dozens of stages in every micro-batch, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Checkpoints can contain decrypted email addresses, and every micro-batch creates new ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ledgermend", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and similar settings come from `spark-submit`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
