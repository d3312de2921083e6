"""Vehicle movement metrics derived from GPS fixes.

A *fix* is a single position measurement for one vehicle. Successive polls can return the same
measurement, so the positions archive contains many duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.geo import (
    is_valid_point,
    point,
    point_distance,
    to_web_mercator,
)
from routeloom.functions.times import (
    HOUR_SEC,
    second_of_day,
    seconds_between,
    service_date,
)
from routeloom.operators.keys import dedup_keep_first
from routeloom.operators.series import find_runs, with_previous
from routeloom.operators.spatial import join_within
from routeloom.workspace import stage

VEHICLE_KEY = ["feed_id", "vehicle_id"]
FIX_KEY = [*VEHICLE_KEY, "observed_at"]

# A longer interval between consecutive fixes is treated as a gap in tracking.
MAX_FIX_GAP_SEC = 300
# No vehicle in these fleets exceeds this speed; higher reported or implied speeds are errors.
MAX_SPEED_KMH = 120

_HISTORY_VALUE_COLUMNS = ["line", "service", "lat", "lon", "speed_kmh"]
_MERCATOR_MAX_LAT = 85


def is_usable_fix() -> Column:
    """Return true for positions with a vehicle ID, a timestamp and valid coordinates."""
    return all_not_null("vehicle_id", "observed_at") & is_valid_point()


def has_plausible_speed() -> Column:
    """Check that the speed is in range, rejecting the -1 and 255 sentinels for a missing reading."""
    return F.col("speed_kmh").between(0, MAX_SPEED_KMH)


def is_jump(
    start_col: str = "previous",
    end_col: str | None = None,
    max_kmh: float = MAX_SPEED_KMH,
) -> Column:
    """Check whether the implied speed between two fixes exceeds ``max_kmh``.

    If ``end_col`` is omitted, the current row is used as the second fix.
    """
    start = F.col(start_col)
    end = F.col(end_col) if end_col else F.struct("observed_at", "point")
    max_distance_m = (
        seconds_between(start["observed_at"], end["observed_at"]) * max_kmh / 3.6
    )
    return point_distance(start["point"], end["point"]) > max_distance_m


def deduplicate_fixes(positions: DataFrame) -> DataFrame:
    """Keep the first loaded record for each usable fix and add its coordinates as ``point``."""
    deduplicated = dedup_keep_first(
        positions.filter(is_usable_fix()), FIX_KEY, ["record_id"]
    )
    return deduplicated.withColumn("point", point())


def to_history_rows(positions: DataFrame) -> DataFrame:
    """Convert usable positions to the fix history schema, with ``snapshot_at`` as first and last seen."""
    seen_at_cols = [
        F.col("snapshot_at").alias(name) for name in ("first_seen_at", "last_seen_at")
    ]
    return positions.filter(is_usable_fix()).select(
        *FIX_KEY, "record_id", *_HISTORY_VALUE_COLUMNS, *seen_at_cols
    )


def merge_history(history: DataFrame) -> DataFrame:
    """Merge history rows into one row per fix. The merge is order-independent and idempotent."""
    return history.groupBy(*FIX_KEY).agg(
        F.min("record_id").alias("record_id"),
        *(F.min_by(name, "record_id").alias(name) for name in _HISTORY_VALUE_COLUMNS),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def compute_daily_distance(fixes: DataFrame) -> DataFrame:
    """Compute distance and tracked time per vehicle and service date, excluding gaps and GPS jumps."""
    vehicle_day_key = [*VEHICLE_KEY, "service_date"]
    dated_fixes = fixes.select(
        *FIX_KEY, "point", service_date("observed_at").alias("service_date")
    )
    segments = with_previous(
        dated_fixes, vehicle_day_key, "observed_at", MAX_FIX_GAP_SEC, ["point"]
    )

    def sum_excluding_jumps(value: Column) -> Column:
        return F.sum(F.when(~F.col("is_jump"), value).otherwise(0.0))

    return (
        segments.withColumn("is_jump", is_jump())
        .groupBy(*vehicle_day_key)
        .agg(
            F.count("*").alias("fix_count"),
            (F.count("*") - F.count("previous") - 1).alias("gap_count"),
            F.count_if("is_jump").alias("jump_count"),
            sum_excluding_jumps(point_distance("previous.point", "point")).alias(
                "distance_m"
            ),
            sum_excluding_jumps(
                seconds_between("previous.observed_at", "observed_at")
            ).alias("tracked_sec"),
        )
    )


def dwells(
    fixes: DataFrame, stops: DataFrame, min_sec: int = 60, radius_m: float = 50
) -> DataFrame:
    """Find stationary periods of at least ``min_sec``, with the nearest stop within ``radius_m``, if any."""
    stationary_runs = find_runs(
        fixes.select(*FIX_KEY, "point", "speed_kmh"),
        VEHICLE_KEY,
        "observed_at",
        MAX_FIX_GAP_SEC,
        member=F.col("speed_kmh") == 0,
        measures={"first_fix": (F.min, F.struct("observed_at", "point"))},
    )
    dwell_periods = stage(
        stationary_runs.filter(
            seconds_between("started_at", "ended_at") >= min_sec
        ).select(
            *VEHICLE_KEY,
            "started_at",
            "ended_at",
            F.col("row_count").alias("fix_count"),
            "first_fix.point",
        )
    )
    stop_locations = stops.groupBy("feed_id", "place").agg(
        F.min("stop_id").alias("stop_id")
    )
    nearest_stops = (
        join_within(
            stop_locations, dwell_periods, ["feed_id"], "place", "point", radius_m
        )
        .groupBy(*VEHICLE_KEY, "started_at")
        .agg(F.min(F.struct("distance_m", "stop_id"))["stop_id"].alias("stop_id"))
    )
    return dwell_periods.drop("point").join(
        nearest_stops, [*VEHICLE_KEY, "started_at"], "left"
    )


def aggregate_speeds_by_cell(fixes: DataFrame, cell_size_m: float = 250) -> DataFrame:
    """Aggregate speed statistics per feed and Web Mercator grid cell."""
    x, y = to_web_mercator("lon", "lat")
    cell_cols = {"cell_x": F.floor(x / cell_size_m), "cell_y": F.floor(y / cell_size_m)}
    return (
        fixes.filter(has_plausible_speed() & (F.abs("lat") <= _MERCATOR_MAX_LAT))
        .withColumns(cell_cols)
        .groupBy("feed_id", *cell_cols)
        .agg(
            F.count("*").alias("fix_count"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            F.avg("speed_kmh").alias("mean_speed_kmh"),
            F.avg((F.col("speed_kmh") == 0).cast("double")).alias("standing_share"),
        )
    )


def estimate_speed_quantiles(
    fixes: DataFrame, percentiles: tuple[int, ...] = (50, 85, 95)
) -> DataFrame:
    """Estimate speed quantiles per line and UTC hour, using mergeable sketches with 0.1% rank error."""
    hour = (
        F.floor(second_of_day("observed_at") / HOUR_SEC)
        .cast("int")
        .alias("hour_of_day")
    )
    quantiles = F.percentile_approx(
        "speed_kmh", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        fixes.filter(F.col("line").isNotNull() & has_plausible_speed())
        .groupBy("feed_id", "line", hour)
        .agg(F.count("*").alias("fix_count"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_kmh": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def estimate_fleet_counts(positions: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct vehicles and measurements per feed, by service date and overall (``all``).

    The archive is scanned once; the overall counts come from merging the daily HyperLogLog
    sketches. The standard error is under 1% at the default precision.
    """
    daily_sketches = (
        positions.filter(all_not_null("vehicle_id", "observed_at"))
        .groupBy("feed_id", service_date("observed_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("vehicle_id", precision_bits).alias("vehicles"),
            F.hll_sketch_agg(
                F.xxhash64("vehicle_id", "observed_at"), precision_bits
            ).alias("fixes"),
        )
    )
    return (
        daily_sketches.withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy("feed_id", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicle_count"),
            F.hll_sketch_estimate(F.hll_union_agg("fixes")).alias("measurement_count"),
        )
    )
