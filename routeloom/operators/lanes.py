"""Salting for skewed keys that have few rows but are expensive to process.

Spark detects skew by input bytes, so it misses keys with a high join fan-out or many searches.
Such a key is split into *salt buckets* (the ``lane`` column): its rows are distributed across them,
and shared data is replicated to each. A ``salt_counts`` DataFrame holds the key columns and the
bucket count (``lanes``); keys missing from it get one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import ColumnOrName
from routeloom.workspace import stage

MATCHES_PER_SALT_BUCKET = 100


def join_in_lanes(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a salted many-to-many join, with one bucket per ``MATCHES_PER_SALT_BUCKET`` matches of a key.

    Rows are salted by a materialized unique ID, so even duplicate rows are spread across buckets.
    """
    num_buckets = F.least(
        F.count("*") / MATCHES_PER_SALT_BUCKET, F.lit(4 * _get_shuffle_partitions(rows))
    )
    salt_counts = count_salt_buckets(partners, keys, num_buckets)
    if salt_counts.isEmpty():
        return rows.join(partners, list(keys))
    salted = deal_to_lanes(
        stage(rows.withColumn("serial", F.monotonically_increasing_id())),
        salt_counts,
        "serial",
    )
    return salted.join(
        replicate_to_salt_buckets(partners, salt_counts), [*keys, "lane"]
    ).drop("lane", "serial")


def count_salt_buckets(
    rows: DataFrame, keys: Sequence[str], num_buckets: Column
) -> DataFrame:
    """Return the keys needing multiple buckets, with the aggregate ``num_buckets`` rounded up as ``lanes``."""
    return stage(
        rows.groupBy(*keys)
        .agg(F.ceil(num_buckets).alias("lanes"))
        .filter(F.col("lanes") > 1)
    )


def with_salt_bucket(
    rows: DataFrame, salt_counts: DataFrame, *salt_cols: ColumnOrName
) -> DataFrame:
    """Assign each row a salt bucket (``lane``) by hashing ``salt_cols``, without repartitioning by it."""
    return _join_salt_counts(
        rows, salt_counts, F.pmod(F.xxhash64(*salt_cols), F.coalesce("lanes", F.lit(1)))
    )


def deal_to_lanes(
    rows: DataFrame, salt_counts: DataFrame, *salt_cols: ColumnOrName
) -> DataFrame:
    """Assign each row a salt bucket (``lane``) by hashing ``salt_cols``, then repartition by key and bucket."""
    return _repartition_by_salt(
        with_salt_bucket(rows, salt_counts, *salt_cols), salt_counts
    )


def replicate_to_salt_buckets(rows: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Replicate each row to every salt bucket (``lane``) of its key."""
    all_buckets = F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
    return _repartition_by_salt(
        _join_salt_counts(rows, salt_counts, all_buckets), salt_counts
    )


def estimate_partition_count(rows_per_task: int, *staged_dfs: DataFrame) -> int:
    """Estimate a partition count from row counts, as byte size misleads Spark if rows fan out after a shuffle."""
    cores = staged_dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        cores,
        _get_shuffle_partitions(staged_dfs[0]),
        sum(rows.count() for rows in staged_dfs) // rows_per_task,
    )


def _join_salt_counts(
    rows: DataFrame, salt_counts: DataFrame, bucket: Column
) -> DataFrame:
    return rows.join(salt_counts, salt_counts.drop("lanes").columns, "left").select(
        *rows.columns, bucket.alias("lane")
    )


def _repartition_by_salt(salted: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Repartition by key and bucket, with an explicit partition count so AQE does not coalesce small buckets."""
    return salted.repartition(
        _get_shuffle_partitions(salted), *salt_counts.drop("lanes").columns, "lane"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
