"""Key-based deduplication helpers.

Deduplication uses aggregations with map-side combine, so even a heavily skewed key sends only one
row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import ColumnOrName, all_not_null


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct values of ``keys`` per feed, excluding rows where any key is null."""
    return df.filter(all_not_null(*keys)).select("feed_id", *keys).distinct()


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, treating null keys as equal.

    ``order_by`` must never be null, and rows with the same key that tie on it must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # One aggregate per column lets the optimiser prune unused columns.
        deduplicated = grouped.agg(
            *(F.min_by(name, order_by[0]).alias(name) for name in value_cols)
        )
    else:
        first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
        deduplicated = grouped.agg(first_row.alias("first")).select(*keys, "first.*")
    return deduplicated.select(*df.columns)


def dedup_by_id(df: DataFrame, *id_cols: str) -> DataFrame:
    """Keep the first loaded row per feed and ID in a static table, dropping rows with a null ID."""
    return dedup_keep_first(
        df.filter(all_not_null(*id_cols)), ["feed_id", *id_cols], ["row_id"]
    )


def get_latest_records(
    records: DataFrame, keys: Sequence[str], load_order_col: str = "record_id"
) -> DataFrame:
    """Return the record with the latest ``observed_at`` per key, keeping the first loaded on ties."""
    return dedup_keep_first(
        records, keys, [-F.unix_micros("observed_at"), load_order_col]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
