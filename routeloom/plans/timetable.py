"""Jobs that build stop times and trips from the planners' trip heads, templates and edit rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeloom.jobs import job
from routeloom.operators import edits, timetable
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.timetable import CALL, TIMES, Timetable
from routeloom.schemas import GTFS_FILES
from routeloom.sinks.gtfs import STOP_TIME_ORDER, project_gtfs, write_gtfs_table
from routeloom.sinks.tables import write_table
from routeloom.sources.tables import read_table, read_tables
from routeloom.workspace import resolve_output_folder, run_concurrently, stage


def unedited_timetable(
    spark: SparkSession, data_dir: str, *targeted_trips: DataFrame
) -> Timetable:
    """Build the timetable for all trips without applying edit rules."""
    trip_heads, templates = read_tables(spark, data_dir, "trip_heads", "templates")
    return timetable.expand_timetable(trip_heads, templates, *targeted_trips)


def published_timetable(spark: SparkSession, data_dir: str) -> Timetable:
    """The timetable of ``stop_times.txt``."""
    return timetable.build_timetable(
        *read_tables(spark, data_dir, "trip_heads", "templates", "edit_rules")
    )


def published_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``trips.txt``, each with its ``row_id``."""
    trips = edits.publish_trips(*read_tables(spark, data_dir, "trips", "edit_rules"))
    return trips.select("feed_id", "row_id", *GTFS_FILES["trips"])


def export_stop_times(final_timetable: Timetable, gtfs_dir: str) -> None:
    """Write ``stop_times.txt``, putting the trips in order before their calls are spelled out."""
    write_gtfs_table(
        final_timetable.in_trip_ranges(STOP_TIME_ORDER),
        gtfs_dir,
        "stop_times",
        in_ranges=True,
    )


def report_sheet_faults(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write data quality reports for planners on duplicate trip heads and first offsets reset to zero."""
    zeroed_offset_counts = timetable.count_zeroed_offsets(
        read_table(spark, data_dir, "templates")
    )
    write_table(
        duplicate_trip_heads(spark, data_dir), f"{out_dir}/reports/duplicate_trip_heads"
    )
    write_table(zeroed_offset_counts, f"{out_dir}/reports/zeroed_first_offsets")


@job
def build_stop_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand each departure with its template, apply service edits and publish ``stop_times.txt``."""
    out_dir = resolve_output_folder(spark, out_dir)
    final_timetable, _ = run_concurrently(
        spark,
        lambda: published_timetable(spark, data_dir).transform(stage),
        lambda: report_sheet_faults(spark, data_dir, out_dir),
    )
    export_stop_times(final_timetable, f"{out_dir}/gtfs")
    return project_gtfs(final_timetable.calls(), "stop_times")


@job
def build_stop_times_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build legacy-compatible stop times for row-by-row comparison during a migration."""
    inputs = read_tables(spark, data_dir, "trip_heads", "templates", "edit_rules")
    return project_gtfs(timetable.build_stop_times(*inputs, compat=True), "stop_times")


@job
def build_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``trips.txt`` after applying cancellations and headsign overrides."""
    trips = stage(published_trips(spark, data_dir))
    write_gtfs_table(trips, f"{resolve_output_folder(spark, out_dir)}/gtfs", "trips")
    return trips


@job
def repair_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel-time templates in seconds, with each first offset set to zero."""
    return timetable.zero_first_offset(read_table(spark, data_dir, "templates")).select(
        "row_id",
        "feed_id",
        "template_id",
        "stop_sequence",
        "stop_id",
        "offset_sec",
        "original_sec",
        "computed_sec",
        "is_repaired",
    )


@job
def expand_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop times of every trip before edit rules are applied."""
    return (
        unedited_timetable(spark, data_dir)
        .calls()
        .select(*CALL, "stop_headsign", "is_head")
    )


@job
def duplicate_trip_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with multiple ``trip_heads`` rows and report whether those rows conflict."""
    return timetable.find_duplicate_trips(read_table(spark, data_dir, "trip_heads"))


@job
def tied_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate arrival times within a trip, which feed validators reject."""
    base_timetable = unedited_timetable(spark, data_dir)
    return base_timetable.for_every_trip(
        timetable.find_tied_arrivals(base_timetable.model_calls), ["arrival_sec"]
    )


@job
def remap_stop_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply truncate, skip and manual remap rules to stop times, and flag duplicate stop sequences."""
    rules = read_table(spark, data_dir, "edit_rules")

    def apply_edits(stop_times: DataFrame) -> DataFrame:
        filtered_stop_times = timetable.shorten_trips(stop_times, rules).withColumn(
            "old_sequence", F.col("stop_sequence")
        )
        rows_per_sequence = F.count("*").over(
            Window.partitionBy(*TRIP_KEY, "stop_sequence")
        )
        return edits.remap_stop_sequence(filtered_stop_times, rules).select(
            *TRIP_KEY,
            "old_sequence",
            "stop_sequence",
            "stop_id",
            *TIMES,
            (rows_per_sequence > 1).alias("has_clash"),
        )

    targeted_trips = edits.get_targeted_trips(rules, "truncate", "skip", "remap")
    return (
        unedited_timetable(spark, data_dir, targeted_trips)
        .transform(apply_edits)
        .calls()
    )
