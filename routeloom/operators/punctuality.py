"""Compare the duty schedule with observed vehicle positions.

Events are matched to positions with equi-joins on time buckets, plus grid cells for spatial
matches, so a busy duty or a long archive never degenerates into a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.times import (
    scheduled_timestamp,
    service_date,
    add_seconds,
    time_bucket,
    time_buckets,
)
from routeloom.operators.entities import SNAPSHOT_KEY
from routeloom.operators.fixes import deduplicate_fixes
from routeloom.operators.matching import (
    DUTY_KEYS,
    TIMING_POINT_EVENT,
    filter_scheduled_events,
    with_duty,
)
from routeloom.operators.spatial import join_within
from routeloom.operators.stops import get_located_stops

# A passage counts as on time from one minute early to three minutes late.
EARLY_SEC = -60
LATE_SEC = 180


def compute_trip_coverage(
    schedule: DataFrame, positions: DataFrame, window_sec: int = 600
) -> DataFrame:
    """For each scheduled trip start, count the vehicles reporting on its duty and the feed snapshots.

    Both are counted in the ``window_sec`` after the scheduled start. A trip with no vehicle is
    ``unserved`` only if the feed was being polled, and ``not_polled`` otherwise.
    """
    start_keys = [*DUTY_KEYS, "trip_id", "due_at"]
    trip_starts = (
        filter_scheduled_events(schedule.filter(F.col("trip_id").isNotNull()))
        .withColumn("due_at", scheduled_timestamp("modified_at", "sched_sec"))
        .select(*start_keys)
        .distinct()
    )
    due_at = F.col("due_at")
    window_end = add_seconds("due_at", window_sec)
    window_buckets = F.explode(time_buckets("due_at", window_sec, 0, window_sec))

    # A window covers the end of one bucket and the start of the next, so a vehicle's first and
    # last report in each bucket determine whether any report falls inside it.
    reports = (
        with_duty(positions.filter(all_not_null("vehicle_id", "observed_at")))
        .groupBy(
            *DUTY_KEYS,
            "vehicle_id",
            time_bucket("observed_at", window_sec).alias("bucket"),
        )
        .agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
    )
    active_vehicle = F.when(
        (F.col("last_at") >= due_at) & (F.col("first_at") <= window_end),
        F.col("vehicle_id"),
    )
    vehicle_counts = (
        trip_starts.withColumn("bucket", window_buckets)
        .join(reports, [*DUTY_KEYS, "bucket"], "left")
        .groupBy(*start_keys)
        .agg(F.count_distinct(active_vehicle).alias("vehicle_count"))
    )

    snapshots = positions.select(
        *SNAPSHOT_KEY, time_bucket("snapshot_at", window_sec).alias("bucket")
    )
    snapshot_counts = (
        trip_starts.select("feed_id", "due_at")
        .distinct()
        .withColumn("bucket", window_buckets)
        .join(snapshots.distinct(), ["feed_id", "bucket"], "left")
        .groupBy("feed_id", "due_at")
        .agg(
            F.count_if(F.col("snapshot_at").between(due_at, window_end)).alias(
                "snapshot_count"
            )
        )
    )
    status = (
        F.when(F.col("vehicle_count") > 0, "served")
        .when(F.col("snapshot_count") > 0, "unserved")
        .otherwise("not_polled")
    )
    return (
        vehicle_counts.join(snapshot_counts, ["feed_id", "due_at"])
        .select(*start_keys, "vehicle_count", "snapshot_count", status.alias("status"))
        .withColumnRenamed("duty", "service")
    )


def detect_timing_point_passages(
    schedule: DataFrame,
    positions: DataFrame,
    stops: DataFrame,
    radius_m: float = 150,
    delay_range_sec: tuple[int, int] = (-180, 900),
) -> DataFrame:
    """Find when a vehicle on the scheduled duty passed each timing point, and its delay.

    Among the fixes within ``radius_m`` of the stop and within the delay range, the one closest to
    the scheduled time is used as the passage. Timing points with no matching fix are dropped.
    """
    min_delay, max_delay = delay_range_sec
    bucket_sec = 2 * (max_delay - min_delay)
    event_keys = [*DUTY_KEYS, "trip_id", "stop_id", "due_at"]
    locations = get_located_stops(stops, "stop_code").select(
        "feed_id", F.col("stop_code").alias("stop_id"), "place"
    )
    events = (
        filter_scheduled_events(
            schedule.filter(all_not_null("trip_id", "stop_id")), [TIMING_POINT_EVENT]
        )
        .withColumn("due_at", scheduled_timestamp("modified_at", "sched_sec"))
        .groupBy(*event_keys)
        .agg(F.min("line").alias("line"))
        .join(locations, ["feed_id", "stop_id"])
        .withColumn(
            "bucket",
            F.explode(time_buckets("due_at", bucket_sec, min_delay, max_delay)),
        )
    )
    fixes = with_duty(deduplicate_fixes(positions)).select(
        *DUTY_KEYS,
        "vehicle_id",
        "observed_at",
        "point",
        time_bucket("observed_at", bucket_sec).alias("bucket"),
    )
    delay = F.unix_seconds("observed_at") - F.unix_seconds("due_at")
    passage = F.struct(
        F.abs(delay),
        F.col("observed_at").alias("passed_at"),
        "vehicle_id",
        delay.alias("delay_sec"),
    )
    return (
        join_within(
            events,
            fixes,
            [*DUTY_KEYS, "bucket"],
            "place",
            "point",
            radius_m,
            radii_per_cell=20,
        )
        .filter(delay.between(min_delay, max_delay))
        .groupBy(*event_keys, "line")
        .agg(F.min(passage).alias("best"))
        .select(
            *event_keys, "line", "best.vehicle_id", "best.passed_at", "best.delay_sec"
        )
        .withColumnRenamed("duty", "service")
    )


def summarize_line_punctuality(passages: DataFrame) -> DataFrame:
    """Aggregate punctuality metrics by line and service date.

    The percentile is exact: Spark keeps a count per distinct delay, and delays have a narrow range.
    """
    delay = F.col("delay_sec")
    p90 = F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay_sec)")
    return (
        passages.filter(F.col("line").isNotNull())
        .groupBy("feed_id", "line", service_date("due_at").alias("service_date"))
        .agg(
            F.count("*").alias("passage_count"),
            F.count_if(delay < EARLY_SEC).alias("early_count"),
            F.count_if(delay > LATE_SEC).alias("late_count"),
            F.avg(delay.between(EARLY_SEC, LATE_SEC).cast("double")).alias(
                "on_time_share"
            ),
            F.avg(delay).alias("mean_delay_sec"),
            p90.cast("bigint").alias("p90_delay_sec"),
        )
    )
