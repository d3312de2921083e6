"""Jobs that compute service levels, transfers and reachability from the published timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.jobs import job
from routeloom.operators import journeys, service, stops
from routeloom.operators.keys import dedup_by_id
from routeloom.operators.timetable import (
    Timetable,
    build_timetable,
    filter_sheets_by_trips,
)
from routeloom.plans.shapes import build_published_shapes
from routeloom.plans.timetable import published_timetable
from routeloom.sources.csv_files import read_gtfs_table
from routeloom.sources.tables import read_table, read_tables
from routeloom.workspace import run_concurrently, stage


def build_valid_timetable(spark: SparkSession, data_dir: str) -> Timetable:
    """Return the published stop times that have a stop, arrival and departure times, and an unambiguous sequence."""
    return service.filter_valid_calls(published_timetable(spark, data_dir))


def read_trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet row per trip. Cancelled trips have no stop times, so they need no filtering here."""
    return dedup_by_id(read_table(spark, data_dir, "trips"), "trip_id")


@job
def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand weekly calendars and their exceptions into the dates on which each service runs."""
    files = read_table(spark, data_dir, "landed_files")
    return service.expand_service_days(
        read_gtfs_table(files, "calendar"), read_gtfs_table(files, "calendar_dates")
    )


@job
def expand_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand headway-based trips into individual runs with explicit stop times."""
    frequencies = stage(
        read_gtfs_table(read_table(spark, data_dir, "landed_files"), "frequencies")
    )
    trip_heads, templates, rules = read_tables(
        spark, data_dir, "trip_heads", "templates", "edit_rules"
    )
    timetable = build_timetable(
        *filter_sheets_by_trips(trip_heads, templates, frequencies), rules
    )
    return service.expand_frequencies(
        service.filter_valid_calls(timetable), frequencies
    )


@job
def route_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, running time and distance by route and service date."""
    timetable, shapes = run_concurrently(
        spark,
        lambda: build_valid_timetable(spark, data_dir),
        lambda: build_published_shapes(spark, data_dir),
    )
    trips = read_trip_details(spark, data_dir)
    service_dates = service_days(spark, data_dir)
    return service.summarize_route_daily_service(
        timetable, trips, service_dates, shapes.catalog
    )


@job
def feed_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's date range, the number of days in it without service, and daily trip statistics."""
    trips = read_trip_details(spark, data_dir)
    service_dates = service_days(spark, data_dir)
    return service.compute_feed_validity(
        build_valid_timetable(spark, data_dir), trips, service_dates
    )


@job
def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled headways at each stop by route, direction and service."""
    return service.stop_headways(
        build_valid_timetable(spark, data_dir), read_trip_details(spark, data_dir)
    )


@job
def trip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each route's trips by exact stop sequence to identify short turns and express runs."""
    return service.trip_patterns(
        build_valid_timetable(spark, data_dir), read_trip_details(spark, data_dir)
    )


@job
def timed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each arrival, find every other route's next departure from the same stop, 2 to 15 minutes later."""
    return service.timed_connections(
        build_valid_timetable(spark, data_dir), read_trip_details(spark, data_dir)
    )


@job
def walking_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of stops within 250 metres of each other, in both directions."""
    return stops.walking_transfers(
        stops.get_boarding_stops(read_table(spark, data_dir, "stops"))
    )


@job
def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into interchanges, the connected components of walking links of at most 150 metres."""
    return stops.stop_clusters(
        stops.get_boarding_stops(read_table(spark, data_dir, "stops"))
    )


@job
def fewest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from each station to every reachable stop."""
    platforms = stops.get_station_platforms(read_table(spark, data_dir, "stops"))
    return journeys.fewest_rides(platforms, read_table(spark, data_dir, "templates"))


@job
def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a travel-time matrix of the earliest arrival at every stop when leaving each station at 08:00."""
    platforms = stops.get_station_platforms(read_table(spark, data_dir, "stops"))
    timetable = build_valid_timetable(spark, data_dir)
    trips = read_trip_details(spark, data_dir)
    return journeys.find_earliest_arrivals(platforms, timetable, trips)
