"""Time series window operations that stay parallel on skewed keys.

A window partitioned only by key sorts all of a key's rows in one task. These helpers partition by
key *and* time bucket, then reconcile the boundaries using a few rows per bucket, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import ColumnOrName
from routeloom.functions.times import DAY_SEC, HOUR_SEC, seconds_between, time_bucket

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_sec: int,
    columns: Sequence[ColumnOrName] = (),
    bucket_sec: int = HOUR_SEC,
    lag_cols: Sequence[str] = ("previous",),
) -> DataFrame:
    """Add ``previous``: the timestamp and ``columns`` of the key's preceding row, if within ``lookback_sec``.

    Each additional name in ``lag_cols`` lags by one more row. Timestamps must be unique per key.
    Rows near the end of a ``bucket`` are replicated to the next one.
    """
    replicated = replicate_to_buckets(df, time_col, lookback_sec, bucket_sec)
    return lag_within_buckets(
        replicated, keys, time_col, lookback_sec, columns, lag_cols
    ).filter(is_own_bucket(time_col, bucket_sec))


def replicate_to_buckets(
    df: DataFrame, time_col: str, lookback_sec: int, bucket_sec: int = HOUR_SEC
) -> DataFrame:
    """Replicate each row to its own ``bucket`` and any that start within ``lookback_sec`` after it."""
    buckets = F.sequence(
        time_bucket(time_col, bucket_sec),
        time_bucket(time_col, bucket_sec, lookback_sec),
    )
    return df.withColumn("bucket", F.explode(buckets))


def is_own_bucket(time_col: str, bucket_sec: int = HOUR_SEC) -> Column:
    """Check whether a row's timestamp falls in its ``bucket``; false for replicas from earlier buckets."""
    return F.col("bucket") == time_bucket(time_col, bucket_sec)


def lag_within_buckets(
    replicated: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_sec: int,
    columns: Sequence[ColumnOrName] = (),
    lag_cols: Sequence[str] = ("previous",),
) -> DataFrame:
    """Add the lag columns of :func:`with_previous` within each ``bucket``.

    Replicated rows are retained, so a subsequent lag needs no shuffle.
    """
    window = Window.partitionBy(*keys, "bucket").orderBy(time_col)
    row = F.struct(time_col, *columns)
    lags = {
        name: F.lag(row, offset).over(window) for offset, name in enumerate(lag_cols, 1)
    }
    bounded_lags = {
        name: F.when(
            seconds_between(F.col(name)[time_col], time_col) <= lookback_sec,
            F.col(name),
        )
        for name in lag_cols
    }
    return replicated.withColumns(lags).withColumns(bounded_lags)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_sec: int,
    *,
    member: Column | None = None,
    compare: Sequence[str] = (),
    restarts: Column | None = None,
    measures: Mapping[str, Measure] | None = None,
    bucket_sec: int = HOUR_SEC,
) -> DataFrame:
    """Sessionize each key's rows into maximal runs with gaps of at most ``max_gap_sec``.

    A row that fails ``member`` is excluded and ends the preceding run. A row that matches
    ``restarts`` begins a new run; this predicate may reference the ``compare`` columns of ``previous``.
    Returns one row per run with ``started_at``, ``ended_at``, ``row_count`` and the given ``measures``.
    """
    measures = {
        "ended_at": (F.max, time_col),
        "row_count": (F.sum, F.lit(1)),
        **(measures or {}),
    }
    flagged = df.withColumn(
        "is_member", F.lit(True) if member is None else member.eqNullSafe(True)
    )
    continues_run = F.col("previous.is_member").eqNullSafe(True)
    if restarts is not None:
        continues_run &= ~restarts

    def cumulative_window(partition_col: str, order_col: str):
        window = Window.partitionBy(*keys, partition_col).orderBy(order_col)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Aggregate each run per bucket. started_at is null if the run began in an earlier bucket.
    partial_runs = (
        with_previous(
            flagged, keys, time_col, max_gap_sec, ["is_member", *compare], bucket_sec
        )
        .filter("is_member")
        .withColumn(
            "started_at",
            F.max(F.when(~continues_run, F.col(time_col))).over(
                cumulative_window("bucket", time_col)
            ),
        )
        .groupBy(*keys, "bucket", "started_at")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            )
        )
    )
    # Only partial runs at a bucket boundary share one partition per key (a null lane);
    # the rest stay partitioned by bucket.
    at_boundary = F.col("started_at").isNull() | (
        time_bucket("ended_at", bucket_sec, max_gap_sec) > F.col("bucket")
    )
    return (
        partial_runs.withColumn("lane", F.when(~at_boundary, F.col("bucket")))
        .withColumn(
            "started_at",
            F.max("started_at").over(cumulative_window("lane", "ended_at")),
        )
        .groupBy(*keys, "lane", "started_at")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .drop("lane")
    )


def attach_runs(
    df: DataFrame,
    runs: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_sec: int = 600,
) -> DataFrame:
    """Range join each row to the run of its key that contains its timestamp, dropping unmatched rows."""
    run_buckets = F.sequence(
        time_bucket("started_at", bucket_sec), time_bucket("ended_at", bucket_sec)
    )
    return (
        df.withColumn("bucket", time_bucket(time_col, bucket_sec))
        .join(runs.withColumn("bucket", F.explode(run_buckets)), [*keys, "bucket"])
        .filter(F.col(time_col).between(F.col("started_at"), F.col("ended_at")))
        .drop("bucket")
    )


def with_adjacent_times(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket_sec: int = DAY_SEC
) -> DataFrame:
    """Add ``previous_at`` and ``next_at``: the key's adjacent timestamps, with no limit on the gap."""

    def lag_and_lead(partition_col: str) -> dict[str, Column]:
        window = Window.partitionBy(*keys, partition_col).orderBy(time_col)
        return {
            "previous_at": F.lag(time_col).over(window),
            "next_at": F.lead(time_col).over(window),
        }

    is_interior = F.col("previous_at").isNotNull() & F.col("next_at").isNotNull()
    return (
        df.withColumn("bucket", time_bucket(time_col, bucket_sec))
        .withColumns(lag_and_lead("bucket"))
        .withColumn("lane", F.when(is_interior, F.col("bucket")))
        .withColumns(
            {
                name: F.coalesce(name, cross_bucket)
                for name, cross_bucket in lag_and_lead("lane").items()
            }
        )
        .drop("bucket", "lane")
    )


def latest_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """As-of join each distinct key and timestamp in ``df`` to the latest event at or before it.

    The event's timestamp is returned as ``output_col``. Each day is processed independently, and
    events from earlier days are forward-filled using one summary row per day.
    """
    lookups = (
        df.select(*keys, time_col)
        .distinct()
        .withColumn("event", F.lit(None).cast("timestamp"))
    )
    combined = lookups.unionByName(
        events.select(*keys, time_col, F.col(time_col).alias("event"))
    )
    combined = combined.withColumn("day", time_bucket(time_col, DAY_SEC))
    sorted_days = F.sort_array(F.collect_list(F.struct("day", "event"))).alias("days")
    days = (
        combined.groupBy(*keys, "day")
        .agg(F.max("event").alias("event"))
        .groupBy(*keys)
        .agg(sorted_days)
    )

    def forward_fill(acc: Column, day: Column) -> Column:
        return F.array_append(acc, F.greatest(F.element_at(acc, -1), day["event"]))

    prior_events = F.reduce(
        "days", F.array(F.lit(None).cast("timestamp")), forward_fill
    ).alias("carried")
    days = days.select(
        *keys, F.inline(F.arrays_zip(F.col("days.day").alias("day"), prior_events))
    )
    same_day_latest = F.max("event").over(
        Window.partitionBy(*keys, "day").orderBy(time_col)
    )
    filled = combined.join(days, [*keys, "day"]).withColumn(
        output_col, F.greatest("carried", same_day_latest)
    )
    return filled.filter(F.col("event").isNull()).select(*keys, time_col, output_col)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 1, ordered by ``bucket`` and then ``order_by``. ``df`` is read twice."""
    df = df.withColumn("bucket", bucket)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys, "bucket")
        .count()
        .select(
            *keys,
            "bucket",
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias("offset"),
        )
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*keys, "bucket").orderBy(*order_by)
    )
    numbered = df.join(offsets, [*keys, "bucket"]).withColumn(
        output_col, F.col("offset") + bucket_row_number
    )
    return numbered.drop("bucket", "offset")
