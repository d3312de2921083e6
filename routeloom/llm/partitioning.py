"""Joins, prefix sums and sampling that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.workspace import stage

# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT_BUCKET = 128
MAX_SALT_BUCKETS = 1_024
_BYTES_PER_CORE = 16 << 20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to parallelize expensive work. Larger inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size_bytes < cores * _BYTES_PER_CORE and 0 < len(df.inputFiles()) < cores:
        return df.repartition(cores)
    return df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted. ``right`` has one row per key, whose ``count_col`` is the key's row count in ``left``.

    Left rows with a hot key are hashed into buckets by the ``salt`` column, and the matching right row is
    replicated to every bucket. Only the list of hot keys, at most ``MAX_HOT_KEYS`` long, is broadcast.
    """
    keys = list(keys)
    n_hot_buckets = F.least(
        F.ceil(F.col(count_col) / ROWS_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
    ).alias("_lanes")
    hot_keys = (
        right.filter(F.col(count_col) > ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(hot_keys.select(*keys, n_hot_buckets))
    n_buckets = F.coalesce("_lanes", F.lit(1))
    salted = left.join(hot_keys, keys, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(salt), n_buckets)
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a column with the sum of ``value`` over the preceding rows in each group. Group keys must not be null.

    Rows are range-partitioned, so a large group spans many tasks. One window runs within each
    range, and another over a group's range totals, of which there is at most one per partition.
    """
    partitioned = stage(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]

    def sum_preceding(
        amount: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    totals = partitioned.groupBy(*range_keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *range_keys,
        sum_preceding(F.col("_total"), group_cols, ["_range"]).alias("_offset"),
    )
    summed = partitioned.join(offsets, range_keys).withColumn(
        output_col, F.col("_offset") + sum_preceding(value, range_keys, order_cols)
    )
    return summed.drop("_range", "_offset")


def downsample_by_hash(df: DataFrame, target_rows: int, *hash_cols: str) -> DataFrame:
    """Sample approximately ``target_rows`` rows using a hash of ``hash_cols``."""
    return df.filter(
        F.pmod(F.xxhash64(*hash_cols), F.lit(max(df.count(), 1))) < target_rows
    )


def bounded_sample(df: DataFrame, limit: int, *hash_cols: str) -> DataFrame:
    """Return at most ``limit`` rows for model fitting, selected and ordered by a hash of ``hash_cols``.

    The input is downsampled first, so the task that selects the final rows sees about twice the limit.
    """
    return (
        downsample_by_hash(df, 2 * limit, *hash_cols)
        .orderBy(F.xxhash64(*hash_cols), *df.columns)
        .limit(limit)
    )
