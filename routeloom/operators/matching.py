"""Labelling vehicle positions with the trip that their duty is running."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.text import parse_integer
from routeloom.functions.times import (
    DAY_SEC,
    HOUR_SEC,
    NIGHT_END_SEC,
    valid_timezone_or_null,
    second_of_day,
    service_weekday,
)
from routeloom.operators.lanes import join_in_lanes

DUTY_KEYS = ["feed_id", "duty"]

# Event codes of the duty schedule.
TRIP_START_EVENTS = (3, 11)
TIMING_POINT_EVENT = 5

# Range join bin size: a position is joined only to the trip starts that are active in its time slot.
_SLOT_SEC = 3 * HOUR_SEC


def with_duty(positions: DataFrame) -> DataFrame:
    """Add ``duty``, the integer parsed from a position's ``service`` text, and drop rows that have none."""
    return positions.withColumn("duty", parse_integer("service")).filter(
        F.col("duty").isNotNull()
    )


def filter_latest_fixes(positions: DataFrame) -> DataFrame:
    """Keep rows that a poll marks as a vehicle's latest fix and that have a non-null ``observed_at``."""
    return positions.filter(
        (F.col("fix_index") == 0) & F.col("observed_at").isNotNull()
    )


def filter_scheduled_events(
    schedule: DataFrame, event_codes: Sequence[int] = TRIP_START_EVENTS
) -> DataFrame:
    """Keep schedule rows with the given event codes and a non-null ``duty``, day and time."""
    is_valid = F.col("event_code").isin(*event_codes) & all_not_null(
        "service", "modified_at", "sched_sec"
    )
    return schedule.filter(is_valid).withColumnRenamed("service", "duty")


def filter_match_inputs(
    positions: DataFrame,
    schedule: DataFrame,
    event_codes: Sequence[int] = TRIP_START_EVENTS,
) -> tuple[DataFrame, DataFrame]:
    """Return the positions and trip starts that are eligible for matching."""
    return with_duty(filter_latest_fixes(positions)), filter_scheduled_events(
        schedule, event_codes
    )


def match_trips(
    positions: DataFrame, schedule: DataFrame, compat: bool = False
) -> DataFrame:
    """Join each position to *every* trip that its duty started earlier on the same weekday.

    The result is not deduplicated. With ``compat``, positions after midnight are not also matched
    against the previous day's trips, which reproduces how legacy matching missed night services.
    """
    fixes, trip_starts = filter_match_inputs(positions, schedule)
    return _join_on_clock(
        fixes, _eligible_spans(trip_starts, compat), "observed_at", join_in_lanes
    )


def duty_timeline(schedule: DataFrame) -> DataFrame:
    """Split each duty's weekday into non-overlapping intervals, each with its most recent trip start.

    Ties between simultaneous starts are broken by the lowest trip id, event code and scheduled time.
    Starts are deduplicated across weeks first, so the window has at most one row per second of the day.
    """
    trip_starts = filter_scheduled_events(schedule).filter(F.col("trip_id").isNotNull())
    interval_keys = [*DUTY_KEYS, "weekday", "opens_sec", "until_sec"]
    next_start = F.lead("start_sec").over(
        Window.partitionBy(*interval_keys).orderBy("start_sec")
    )
    return (
        _eligible_spans(trip_starts)
        .groupBy(*interval_keys, "start_sec")
        .agg(F.min("start").alias("start"))
        .withColumn("until_sec", F.least(next_start, "until_sec"))
    )


def match_timeline(
    positions: DataFrame, timeline: DataFrame, time_col: str = "observed_at"
) -> DataFrame:
    """Look up positions in a :func:`duty_timeline` by ``time_col``, interpreted in UTC.

    Intervals don't overlap, so this is a plain join with at most one match per row, and supports streaming.
    """
    return _join_on_clock(with_duty(filter_latest_fixes(positions)), timeline, time_col)


def match_current_trip(positions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Match each position to the trip that its duty started most recently, including night services.

    Adds ``trip_id``, ``event_code``, ``sched_sec`` and ``elapsed_sec``; unmatched rows are dropped.
    """
    return match_timeline(positions, duty_timeline(schedule))


def match_editions(
    positions: DataFrame, schedule_snapshots: DataFrame, default_timeline: DataFrame
) -> DataFrame:
    """Match each position to the schedule snapshot whose ``snapshot_at`` equals its ``schedule_at``.

    Positions with a null ``schedule_at`` fall back to ``default_timeline``, a :func:`duty_timeline`.
    Each snapshot is treated as a separate feed.
    """

    def with_versioned_feed_id(df: DataFrame, version: Column) -> DataFrame:
        return df.withColumn(
            "feed_id", F.struct("feed_id", version.cast("timestamp").alias("edition"))
        )

    timeline = duty_timeline(
        with_versioned_feed_id(schedule_snapshots, F.col("snapshot_at"))
    )
    timeline = timeline.unionByName(
        with_versioned_feed_id(default_timeline, F.lit(None))
    )
    matched = match_timeline(
        with_versioned_feed_id(positions, F.col("schedule_at")), timeline
    )
    return matched.withColumn("feed_id", F.col("feed_id.feed_id"))


def match_on_local_clock(
    positions: DataFrame, schedule: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Match like :func:`match_current_trip`, for schedules expressed in the feed's ``time_zone``."""
    time_zones = feeds.select(
        "feed_id", valid_timezone_or_null("time_zone").alias("zone")
    )
    local_time = F.from_utc_timestamp("observed_at", F.coalesce("zone", F.lit("UTC")))
    local_positions = positions.join(time_zones, "feed_id", "left").withColumn(
        "wall_clock", local_time
    )
    return (
        match_timeline(local_positions, duty_timeline(schedule), "wall_clock")
        .withColumn("local_sec", second_of_day("wall_clock").cast("int"))
        .drop("zone", "wall_clock")
    )


def _eligible_spans(trip_starts: DataFrame, compat: bool = False) -> DataFrame:
    """Explode each trip start into the intervals, ``opens_sec`` to ``until_sec``, in which it can be matched.

    These are the night and daytime of its own weekday and, unless ``compat`` is set, the following night.
    ``start_sec`` is the start time relative to midnight of the interval's day.
    """
    intervals = [(0, 0, NIGHT_END_SEC), (0, NIGHT_END_SEC, DAY_SEC)]
    if not compat:
        intervals.append((1, 0, NIGHT_END_SEC))
    exploded_intervals = F.inline(
        F.array(*(F.struct(*map(F.lit, interval)) for interval in intervals))
    )
    day_offset = F.col("days_later").cast("bigint")
    return (
        trip_starts.select(
            "*", exploded_intervals.alias("days_later", "opens_sec", "until_sec")
        )
        .select(
            *DUTY_KEYS,
            (
                (service_weekday("modified_at", "sched_sec", compat) + day_offset) % 7
            ).alias("weekday"),
            "opens_sec",
            "until_sec",
            (F.col("sched_sec") - day_offset * DAY_SEC).alias("start_sec"),
            F.struct("trip_id", "event_code", "sched_sec").alias("start"),
        )
        .filter(F.col("start_sec") < F.col("until_sec"))
    )


def _join_on_clock(
    fixes: DataFrame,
    intervals: DataFrame,
    time_col: str,
    join_fn: Callable = DataFrame.join,
) -> DataFrame:
    first_sec = F.greatest("start_sec", "opens_sec")
    last_sec = F.col("until_sec") - 1
    covered_slots = F.sequence(
        F.floor(first_sec / _SLOT_SEC), F.floor(last_sec / _SLOT_SEC)
    )
    binned_intervals = intervals.filter(first_sec <= last_sec).withColumn(
        "slot", F.explode(covered_slots)
    )
    fix_sec = second_of_day(time_col)
    binned_fixes = fixes.withColumns(
        {"weekday": service_weekday(time_col), "slot": F.floor(fix_sec / _SLOT_SEC)}
    )
    return (
        join_fn(binned_fixes, binned_intervals, [*DUTY_KEYS, "weekday", "slot"])
        .filter(fix_sec.between(first_sec, last_sec))
        .select(
            *fixes.columns,
            "start.*",
            (fix_sec - F.col("start_sec")).alias("elapsed_sec"),
        )
    )
