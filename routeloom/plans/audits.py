"""Audit reports for the maintainers of a feed's source sheets, edit rules and map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.jobs import job
from routeloom.operators import audits, edits, polylines, timetable, validation
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.entities import (
    SNAPSHOT_KEY,
    TRIP_UPDATE_FIELDS,
    VEHICLE_FIELDS,
    entity_columns,
)
from routeloom.operators.keys import union_all
from routeloom.operators.messages import TRIP_UPDATES, VEHICLE_POSITIONS
from routeloom.plans.realtime import (
    build_archived_trip_updates,
    build_archived_vehicle_entities,
)
from routeloom.plans.service import build_valid_timetable, read_trip_details
from routeloom.plans.shapes import build_oriented_ways, build_published_shapes
from routeloom.plans.timetable import published_timetable, published_trips
from routeloom.sources.csv_files import apply_schema, parse_csv_records, read_gtfs_table
from routeloom.sources.tables import read_table, read_tables
from routeloom.workspace import run_concurrently, stage


@job
def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zeroed first offsets per template and reversed ways per route."""
    return audits.count_repairs(
        read_table(spark, data_dir, "templates"), build_oriented_ways(spark, data_dir)
    )


@job
def edit_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manual edit rule's matches in isolation, to reveal stale, duplicate and overly broad rules."""
    rules, heads, templates = read_tables(
        spark, data_dir, "edit_rules", "trip_heads", "templates"
    )
    unique_rules = stage(audits.deduplicate_rules(rules))
    targeted_trips = edits.get_targeted_trips(unique_rules, "truncate", "skip", "remap")
    expanded = timetable.expand_timetable(
        *timetable.filter_sheets_by_trips(heads, templates, targeted_trips)
    )
    hit_counts = [
        audits.count_call_rule_hits(unique_rules, expanded.calls()),
        audits.count_trip_rule_hits(unique_rules, read_table(spark, data_dir, "trips")),
        audits.count_shape_rule_hits(
            unique_rules, read_table(spark, data_dir, "route_relations")
        ),
        audits.count_variant_rule_hits(
            unique_rules, read_table(spark, data_dir, "estimates")
        ),
    ]
    return audits.summarize_rule_impact(rules, unique_rules, union_all(hit_counts))


@job
def unused_feed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops, templates, shapes and trips that the edited timetable never uses."""
    stops, templates, heads, route_relations = read_tables(
        spark, data_dir, "stops", "templates", "trip_heads", "route_relations"
    )
    published, trips = run_concurrently(
        spark,
        lambda: published_timetable(spark, data_dir).transform(
            lambda df: stage(df.select(*TRIP_KEY, "stop_id"))
        ),
        lambda: stage(published_trips(spark, data_dir).select(*TRIP_KEY, "shape_id")),
    )
    unused_by_type = {
        "stop": audits.find_unused_stops(stops, published),
        "template": audits.find_unused_templates(templates, heads, published),
        "shape": audits.find_unused_shapes(route_relations, trips),
        "trip": audits.find_unused_trips(trips, published),
    }
    return union_all(
        ids.select(
            "feed_id",
            F.lit(object_type).alias("object_type"),
            F.col(f"{object_type}_id").alias("object_id"),
        )
        for object_type, ids in unused_by_type.items()
    )


@job
def implausible_hop_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find template hops with negative travel time or speed over 100 km/h, indicating bad offsets or coordinates."""
    return audits.find_implausible_hops(
        *read_tables(spark, data_dir, "templates", "stops")
    )


@job
def stray_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops over 100 metres from the shape of a trip serving them, indicating a misplaced stop or shape."""
    published, shapes = run_concurrently(
        spark,
        lambda: published_timetable(spark, data_dir),
        lambda: build_published_shapes(spark, data_dir),
    )
    trips = read_trip_details(spark, data_dir)
    stops = read_table(spark, data_dir, "stops")
    return polylines.find_off_shape_positions(
        audits.count_calls_by_shape_stop(published, trips, stops), shapes
    )


@job
def dangling_sheet_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agencies, stations, fares, zones, routes and trips referenced by a sheet but missing from the feed."""
    sheet_names = ("agency", "routes", "frequencies", "fare_attributes", "fare_rules")
    records = stage(
        parse_csv_records(read_table(spark, data_dir, "landed_files"), *sheet_names)
    )
    tables = {name: apply_schema(records, name) for name in sheet_names}
    tables |= {
        "trips": published_trips(spark, data_dir),
        "stops": read_table(spark, data_dir, "stops"),
    }
    return validation.find_dangling_references(tables)


@job
def block_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips in the same vehicle block that overlap in time."""
    return audits.block_overlaps(
        build_valid_timetable(spark, data_dir), read_trip_details(spark, data_dir)
    )


@job
def realtime_static_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route, trip and stop ids in the realtime feeds that are missing from the static feed."""
    vehicles = build_archived_vehicle_entities(spark, data_dir)
    trip_updates = build_archived_trip_updates(spark, data_dir)
    realtime_entities = {
        VEHICLE_POSITIONS: vehicles.select(
            *SNAPSHOT_KEY, *entity_columns(VEHICLE_FIELDS)
        ),
        TRIP_UPDATES: trip_updates.select(
            *SNAPSHOT_KEY, *entity_columns(TRIP_UPDATE_FIELDS)
        ),
    }
    static_tables = {
        "route_id": read_gtfs_table(
            read_table(spark, data_dir, "landed_files"), "routes"
        ),
        "trip_id": published_trips(spark, data_dir),
        "stop_id": read_table(spark, data_dir, "stops"),
    }
    return audits.find_unknown_realtime_ids(realtime_entities, static_tables)


@job
def cancelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source trips excluded from the published feed, each with the first rule that cancels it."""
    return audits.find_cancelled_trips(
        *read_tables(spark, data_dir, "trips", "edit_rules")
    )


@job
def removed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calls removed by short turns and express runs, for notices at the affected stops."""
    rules, heads, templates = read_tables(
        spark, data_dir, "edit_rules", "trip_heads", "templates"
    )
    active_trips = edits.cancel_trips(
        edits.get_targeted_trips(rules, "truncate", "skip"), rules
    )
    filtered_sheets = timetable.filter_sheets_by_trips(heads, templates, active_trips)
    return audits.removed_calls(
        stage(timetable.expand_timetable(*filtered_sheets).calls()), rules
    )


@job
def legacy_timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that differ between the legacy and current timetables, with kept, removed and added call counts."""
    inputs = read_tables(spark, data_dir, "trip_heads", "templates", "edit_rules")
    legacy, current = run_concurrently(
        spark,
        lambda: timetable.build_legacy_timetable(*inputs),
        lambda: timetable.build_timetable(*inputs),
    )
    return audits.find_changed_trips(legacy, current)
