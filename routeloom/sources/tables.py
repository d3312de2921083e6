"""Batch and streaming readers for the Parquet tables in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.schemas import TABLES, to_ddl
from routeloom.workspace import exists


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist."""
    if exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], to_ddl(TABLES[name])).limit(0)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(to_ddl(TABLES[name])).options(**options)
    # A streaming source's literal path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a batch input before expensive parsing if it has fewer files than there are cores.

    Large inputs are already scanned in parallel and are returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < len(df.inputFiles()) < parallelism:
        return df
    return df.repartition(parallelism, "file_id")
