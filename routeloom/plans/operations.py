"""Operational performance metrics computed from archived positions and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.functions.geo import is_valid_point
from routeloom.jobs import job
from routeloom.operators import (
    countdowns,
    fixes,
    matching,
    polylines,
    punctuality,
    snapshots,
)
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.stops import get_boarding_stops
from routeloom.plans.realtime import read_distinct_positions
from routeloom.plans.service import read_trip_details
from routeloom.plans.shapes import build_published_shapes
from routeloom.sources.tables import read_table, read_tables


def read_archived_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated GPS fixes from the position archive."""
    return fixes.deduplicate_fixes(read_table(spark, data_dir, "positions"))


@job
def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, staleness, invalid record count and polling gap of each position snapshot."""
    return snapshots.summarize_snapshot_health(read_table(spark, data_dir, "positions"))


@job
def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of vehicles that appear, disappear, or change line or duty between snapshots."""
    return snapshots.diff_snapshots(read_table(spark, data_dir, "positions"))


@job
def unserved_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scheduled trips with no reporting vehicle, distinguishing them from trips in a polling gap."""
    return punctuality.compute_trip_coverage(
        *read_tables(spark, data_dir, "duty_schedule", "positions")
    )


@job
def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how early or late vehicles passed each scheduled timing point."""
    inputs = read_tables(spark, data_dir, "duty_schedule", "positions", "stops")
    return punctuality.detect_timing_point_passages(*inputs)


@job
def line_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize punctuality per line and service date."""
    return punctuality.summarize_line_punctuality(schedule_adherence(spark, data_dir))


@job
def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published arrival estimate with the arrival inferred from its countdown's final reading."""
    errors = countdowns.compute_estimate_errors(
        read_table(spark, data_dir, "estimates")
    )
    return errors.select(
        "record_id",
        *countdowns.LINE_STOP_KEY,
        "observed_at",
        "eta1_sec",
        "actual_sec",
        "error_sec",
    )


@job
def bunching_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when two vehicles on the same line approached a stop at nearly the same time."""
    return countdowns.bunching_episodes(read_table(spark, data_dir, "estimates"))


@job
def off_route_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions over 100 metres from their trip's shape, indicating detours, bad GPS fixes or wrong shapes."""
    valid_positions = read_distinct_positions(spark, data_dir, "lat", "lon").filter(
        is_valid_point()
    )
    matched = matching.match_current_trip(
        valid_positions, read_table(spark, data_dir, "duty_schedule")
    )
    trip_positions = matched.join(read_trip_details(spark, data_dir), TRIP_KEY).select(
        "record_id",
        "feed_id",
        "vehicle_id",
        "observed_at",
        "trip_id",
        "shape_id",
        "lat",
        "lon",
    )
    return polylines.find_off_shape_positions(
        trip_positions, build_published_shapes(spark, data_dir)
    ).drop("lat", "lon")


@job
def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance driven per vehicle and service date, excluding GPS jumps and reporting gaps."""
    return fixes.compute_daily_distance(read_archived_fixes(spark, data_dir))


@job
def vehicle_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when vehicles were stationary and match each to a nearby stop, if any."""
    stops = get_boarding_stops(read_table(spark, data_dir, "stops"))
    return fixes.dwells(read_archived_fixes(spark, data_dir), stops)


@job
def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet speeds on a 250-metre Web Mercator grid to locate congestion."""
    return fixes.aggregate_speeds_by_cell(read_archived_fixes(spark, data_dir))


@job
def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per line and hour of day over the whole archive."""
    return fixes.estimate_speed_quantiles(read_archived_fixes(spark, data_dir))


@job
def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of vehicles and GPS fixes per feed, by service date and overall."""
    return fixes.estimate_fleet_counts(read_table(spark, data_dir, "positions"))
