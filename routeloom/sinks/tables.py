"""Write and read Parquet tables that are overwritten in full or by feed partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from routeloom.workspace import exists, stage

BY_FEED = ("feed_id",)

# Dynamic partition overwrite only replaces partitions that receive rows. To clear a partition,
# write a single row with this column set, which readers filter out.
PLACEHOLDER = "_placeholder"


def build_table_writer(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    in_ranges: bool = False,
) -> DataFrameWriter:
    """Build a writer for evenly sized, sorted files, coalescing small partitions and splitting skewed ones.

    Set ``in_ranges`` to skip the rebalance when ``rows`` is already range-partitioned on ``partition_by``.
    """
    if partition_by and not in_ranges:
        rows = rows.hint("rebalance", *partition_by)
    if order_by:
        rows = rows.sortWithinPartitions(*partition_by, *order_by)
    return rows.write.partitionBy(*partition_by) if partition_by else rows.write


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    writer = build_table_writer(rows, partition_by, order_by, in_ranges)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = BY_FEED,
    order_by: Sequence[str] = (),
) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
    writer = build_table_writer(rows, partition_by, order_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_feeds(rows: DataFrame, path: str, loaded: DataFrame) -> None:
    """Overwrite the partition of every feed in ``loaded``, clearing those with no data in ``rows``."""
    if exists(rows.sparkSession, path):
        rows = with_placeholders(rows, loaded.select(*BY_FEED).distinct())
    replace_partitions(rows, path)


def replace_snapshot(rows: DataFrame, path: str, key: str = "record_id") -> None:
    """Keep only the latest ``snapshot_at`` of each feed in the table at ``path``.

    A newer snapshot overwrites its feed's partition, and an older one is ignored. Rows belonging to the
    stored snapshot are appended if their ``key`` is new, so a snapshot can arrive in parts or be replayed.
    """
    snapshot_keys = [*BY_FEED, "snapshot_at"]
    incoming_snapshots = rows.groupBy(*BY_FEED).agg(
        F.max("snapshot_at").alias("snapshot_at")
    )
    existing_df = read_stored_table(rows.sparkSession, path, rows.schema)
    existing_snapshots = existing_df.groupBy(*BY_FEED).agg(
        F.max("snapshot_at").alias("held_at")
    )
    candidate_snapshots = stage(
        incoming_snapshots.join(existing_snapshots, list(BY_FEED), "left")
    )

    def get_snapshot_rows(snapshots: DataFrame) -> DataFrame:
        return rows.join(snapshots, snapshot_keys, "left_semi").distinct()

    matching_snapshots = candidate_snapshots.filter(
        F.col("snapshot_at") == F.col("held_at")
    )
    if not matching_snapshots.isEmpty():
        new_rows = get_snapshot_rows(matching_snapshots).join(
            existing_df, [*BY_FEED, key], "left_anti"
        )
        build_table_writer(new_rows, BY_FEED).mode("append").parquet(path)
    is_newer = F.col("held_at").isNull() | (F.col("snapshot_at") > F.col("held_at"))
    replace_partitions(get_snapshot_rows(candidate_snapshots.filter(is_newer)), path)


def with_placeholders(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Add a placeholder row for each of ``partitions`` that has no data in ``rows``."""
    non_empty_partitions = rows.select(*partitions.columns).distinct()
    empty_partitions = partitions.join(
        non_empty_partitions, partitions.columns, "left_anti"
    )
    return rows.unionByName(
        empty_partitions.withColumn(PLACEHOLDER, F.lit(True)), allowMissingColumns=True
    )


def get_storage_schema(schema: StructType) -> StructType:
    """Return ``schema`` with the placeholder flag column appended."""
    return StructType([*schema.fields, StructField(PLACEHOLDER, BooleanType())])


def read_stored_table(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Read a table or selected partition folders, returning an empty DataFrame if none exist yet."""
    existing_paths = [
        f"{path}/{folder}" for folder in folders if exists(spark, f"{path}/{folder}")
    ]
    if not existing_paths:
        return spark.createDataFrame([], schema).limit(0)
    df = (
        spark.read.schema(get_storage_schema(schema))
        .option("basePath", path)
        .parquet(*existing_paths)
    )
    return df.filter(F.col(PLACEHOLDER).isNull()).select(*schema.names)
