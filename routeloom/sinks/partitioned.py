"""Idempotent appends to Parquet tables whose first partition column is ``day``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.sinks.tables import read_stored_table, build_table_writer
from routeloom.workspace import exists


def append_new(
    rows: DataFrame, path: str, keys: Sequence[str], subfolders: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose key is new to their day partition, and return the table. Other days aren't scanned."""
    spark, schema = rows.sparkSession, rows.schema
    if exists(spark, path):
        days = rows.select(F.col("day").cast("string")).distinct().collect()
        existing_df = read_stored_table(
            spark, path, schema, [f"day={day}" for (day,) in days]
        )
        rows = rows.join(existing_df, list(keys), "left_anti")
    build_table_writer(rows, ["day", *subfolders]).mode("append").parquet(path)
    return read_stored_table(spark, path, schema)
