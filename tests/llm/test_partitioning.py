"""Tests for the partitioning helpers that mitigate data skew from hot keys."""

from itertools import accumulate

from pyspark.sql import functions as F

from routeloom.llm.partitioning import (
    bounded_sample,
    salted_join,
    add_exclusive_prefix_sum,
)
from tests.comparison import values


def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    key_counts_df = skewed_df.groupBy("key").count().filter("key < 20000")

    joined_df = salted_join(
        skewed_df, key_counts_df, ["key"], "count", salt="id", how="left"
    )
    assert values(joined_df, "id", "count") == values(
        skewed_df.join(key_counts_df, "key", "left"), "id", "count"
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in values(partition_counts_df)) < 3_000


def test_exclusive_prefix_sum_accumulates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3_000).select(
        "id", F.least(F.col("id") % 5, F.lit(2)).alias("group")
    )
    prefix_sums = dict(
        values(
            add_exclusive_prefix_sum(df, ["group"], ["id"], F.col("id"), "before"),
            "id",
            "before",
        )
    )
    for group in range(3):
        ids = [n for n in range(3_000) if min(n % 5, 2) == group]
        assert [prefix_sums[n] for n in ids] == list(accumulate(ids[:-1], initial=0))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = values(bounded_sample(spark.range(5_000), 100, "id"))
    assert len(sample) == 100
    assert sample == values(
        bounded_sample(spark.range(5_000).repartition(3), 100, "id")
    )
    assert bounded_sample(spark.range(70), 100, "id").count() == 70
