"""SparkSession configuration for the CLI. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this has statistics for predicate pushdown, and other tools read it as UTC.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # Data can be heavily skewed towards one agency; split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables are several times larger in memory than on disk; scale size estimates for broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Trip heads explode into stop times and ways into points, so even small shuffles need full parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Iterative and streaming jobs rerun the same query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; the master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("routeloom")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession with one shuffle partition per core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing local files on the driver is faster than launching a parallel partition discovery job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
