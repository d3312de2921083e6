"""Column expressions for service times and timestamps.

A service time is the number of seconds since the start of a service day and may exceed 24 hours.
Timestamp fields are extracted with Unix time arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.columns import ColumnOrName, to_column, floor_div
from routeloom.functions.text import parse_timestamp

HOUR_SEC = 3600
DAY_SEC = 24 * HOUR_SEC
MICROS_PER_SEC = 1_000_000

# Night services before 06:00 belong to the previous service day.
NIGHT_END_SEC = 6 * HOUR_SEC

_SERVICE_TIME_PATTERN = r"\A *[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])? *\z"
_EPOCH_WEEKDAY = 4


def parse_service_time(text: ColumnOrName) -> Column:
    """Parse ``H:MM`` or ``H:MM:SS`` into seconds, returning null for any other format."""
    text = to_column(text)
    parts = F.when(text.rlike(_SERVICE_TIME_PATTERN), F.split(text, ":")).try_cast(
        "array<int>"
    )
    seconds = F.coalesce(F.get(parts, 2), F.lit(0))
    return F.get(parts, 0) * HOUR_SEC + F.get(parts, 1) * 60 + seconds


def format_service_time(seconds: ColumnOrName) -> Column:
    """Format seconds as ``HH:MM:SS``, with no upper limit on the hours."""
    seconds = to_column(seconds)
    hours = (seconds / HOUR_SEC).cast("int")
    minutes = (seconds / 60).cast("int")
    # An array lookup is three times as fast as zero-padding, and this runs for every stop time.
    two_digits = F.split(F.lit(" ".join(f"{number:02}" for number in range(60))), " ")
    return F.concat(
        F.coalesce(F.get(two_digits, hours), hours.cast("string")),
        F.lit(":"),
        F.get(two_digits, minutes % 60),
        F.lit(":"),
        F.get(two_digits, (seconds % 60).cast("int")),
    )


def add_offset(
    seconds: ColumnOrName, offset: ColumnOrName, wrap: bool = False
) -> Column:
    """Add an offset to a service time, wrapping around at midnight if ``wrap`` is set."""
    total = to_column(seconds) + to_column(offset)
    return F.pmod(total, F.lit(DAY_SEC)) if wrap else total


def to_epoch(text: ColumnOrName) -> Column:
    """Parse a timestamp string into Unix seconds, dropping fractional seconds."""
    return F.unix_seconds(parse_timestamp(text))


def eta_epoch(timestamp: ColumnOrName, remaining_sec: ColumnOrName) -> Column:
    """Return the ETA in Unix seconds, given the seconds remaining as of ``timestamp``."""
    return F.unix_seconds(timestamp) + to_column(remaining_sec)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SEC)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SEC


def time_bucket(timestamp: ColumnOrName, width_sec: int, offset_sec: int = 0) -> Column:
    """Return the index of the ``width_sec`` bucket containing ``timestamp`` plus ``offset_sec``."""
    return floor_div(F.unix_seconds(timestamp) + offset_sec, width_sec)


def time_buckets(
    timestamp: ColumnOrName, width_sec: int, from_sec: int, to_sec: int
) -> Column:
    """Return all buckets overlapping the range ``from_sec`` to ``to_sec``, relative to ``timestamp``."""
    return F.sequence(
        time_bucket(timestamp, width_sec, from_sec),
        time_bucket(timestamp, width_sec, to_sec),
    )


def utc_date(timestamp: ColumnOrName, offset_sec: int = 0) -> Column:
    """Return the UTC date of ``timestamp`` plus ``offset_sec``."""
    return F.date_from_unix_date(
        time_bucket(timestamp, DAY_SEC, offset_sec).cast("int")
    )


def service_date(timestamp: ColumnOrName, cutoff: int = NIGHT_END_SEC) -> Column:
    """Return a timestamp's service date. Times before ``cutoff`` belong to the previous day."""
    return utc_date(timestamp, -cutoff)


def second_of_day(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since midnight UTC."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY_SEC))


def service_weekday(
    timestamp: ColumnOrName, sched_sec: ColumnOrName | None = None, compat: bool = False
) -> Column:
    """Return the UTC weekday (Sunday = 0), or the previous one for events scheduled at or after 24:00.

    ``compat`` uses the legacy numbering: exactly 24:00 is not shifted, and the day before Sunday is -1.
    """
    day = time_bucket(timestamp, DAY_SEC) + _EPOCH_WEEKDAY
    if sched_sec is None:
        weekday = F.pmod(day, F.lit(7))
    elif compat:
        weekday = F.pmod(day, F.lit(7)) - F.when(
            to_column(sched_sec) > DAY_SEC, 1
        ).otherwise(0)
    else:
        weekday = F.pmod(
            day - F.when(to_column(sched_sec) >= DAY_SEC, 1).otherwise(0), F.lit(7)
        )
    return weekday.cast("int")


def scheduled_timestamp(timestamp: ColumnOrName, sched_sec: ColumnOrName) -> Column:
    """Return a scheduled event's timestamp, given any timestamp on the same UTC calendar day."""
    midnight = time_bucket(timestamp, DAY_SEC) * DAY_SEC
    return F.timestamp_seconds(midnight + F.pmod(sched_sec, F.lit(DAY_SEC)))


def valid_timezone_or_null(name: ColumnOrName) -> Column:
    """Return the IANA time zone name if Spark supports it, otherwise null."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    return F.when(F.find_in_set(name, F.lit(zone_ids)) > 0, to_column(name))
