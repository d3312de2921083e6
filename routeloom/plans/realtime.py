"""Batch GTFS Realtime jobs that match positions to trips and publish a feed for each snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.jobs import job
from routeloom.operators import entities, loading, matching, messages
from routeloom.operators.entities import (
    SNAPSHOT_KEY,
    TRIP_UPDATE_FIELDS,
    VEHICLE_FIELDS,
    VEHICLE_STATES,
)
from routeloom.operators.keys import union_all
from routeloom.operators.messages import TRIP_UPDATES, VEHICLE_POSITIONS
from routeloom.sinks.tables import BY_FEED, build_table_writer, write_table
from routeloom.sources.json_files import read_fleet_json
from routeloom.sources.tables import read_table, read_tables
from routeloom.workspace import resolve_output_folder, run_concurrently, stage

_MATCH_COLUMNS = [
    "record_id",
    "feed_id",
    "vehicle_id",
    "trip_id",
    "event_code",
    "sched_sec",
    "elapsed_sec",
]


def read_distinct_positions(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read deduplicated archived positions with the columns needed for trip matching, plus ``extra_cols``."""
    required_cols = [
        "record_id",
        "feed_id",
        "vehicle_id",
        "fix_index",
        "service",
        "observed_at",
    ]
    return (
        read_table(spark, data_dir, "positions")
        .select(*required_cols, *extra_cols)
        .distinct()
    )


def build_archived_vehicle_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle entities for every archived snapshot."""
    positions, schedule, feeds = read_tables(
        spark, data_dir, "positions", "duty_schedule", "feeds"
    )
    return entities.build_snapshot_vehicles(
        positions, matching.duty_timeline(schedule), feeds
    )


def build_archived_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip update entities for every archived snapshot."""
    return entities.build_snapshot_trip_updates(
        *read_tables(spark, data_dir, "estimates", "edit_rules", "feeds")
    )


def build_archived_message_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all vehicle and trip update entities, and one header per kind for each snapshot in either archive."""
    entities_by_kind = {
        VEHICLE_POSITIONS: build_archived_vehicle_entities(spark, data_dir),
        TRIP_UPDATES: build_archived_trip_updates(spark, data_dir),
    }
    all_entities = union_all(
        entities_df.select(*SNAPSHOT_KEY, F.lit(kind).alias("kind"), "entity")
        for kind, entities_df in entities_by_kind.items()
    )
    archives = read_tables(spark, data_dir, "positions", "estimates")
    snapshots = union_all(
        archive.select(*SNAPSHOT_KEY) for archive in archives
    ).distinct()
    return all_entities, snapshots.withColumn(
        "kind", F.explode(F.lit(list(entities_by_kind)))
    )


@job
def match_current_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived position to the most recently started trip of its duty."""
    schedule = read_table(spark, data_dir, "duty_schedule")
    return matching.match_current_trip(
        read_distinct_positions(spark, data_dir), schedule
    ).select(*_MATCH_COLUMNS)


@job
def match_earlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each position to every earlier trip start of its duty (legacy behaviour)."""
    inputs = read_tables(spark, data_dir, "positions", "duty_schedule")
    return matching.match_trips(*inputs, compat=True).select(*_MATCH_COLUMNS)


@job
def match_trips_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match positions to trips in each agency's local time, accounting for DST transitions."""
    schedule, feeds = read_tables(spark, data_dir, "duty_schedule", "feeds")
    matched = matching.match_on_local_clock(
        read_distinct_positions(spark, data_dir), schedule, feeds
    )
    return matched.select(*_MATCH_COLUMNS, "local_sec")


@job
def vehicle_position_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the trip-matched vehicle entities for every archived snapshot."""
    written_df = _write_entities(
        build_archived_vehicle_entities(spark, data_dir), VEHICLE_POSITIONS, out_dir
    )
    return written_df.select(
        *SNAPSHOT_KEY, *entities.entity_columns(VEHICLE_FIELDS | VEHICLE_STATES)
    )


@job
def trip_update_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the trip updates for every archived snapshot, with route variants."""
    written_df = _write_entities(
        build_archived_trip_updates(spark, data_dir), TRIP_UPDATES, out_dir
    )
    return written_df.select(
        *SNAPSHOT_KEY, *entities.entity_columns(TRIP_UPDATE_FIELDS)
    )


@job
def build_realtime_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both GTFS Realtime payloads for every archived snapshot, overwriting previous output."""
    payloads = messages.encode_feed(*build_archived_message_inputs(spark, data_dir))
    path = f"{resolve_output_folder(spark, out_dir)}/payloads"
    return write_table(payloads, path, BY_FEED, ["snapshot_at", "kind"]).drop("payload")


@job
def render_feed_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write all realtime messages as JSON Lines for debugging.

    The files are compressed because plain-text dumps are many times larger than the archive.
    """
    dumps = stage(
        messages.render_feed(
            messages.build_feed_messages(
                *build_archived_message_inputs(spark, data_dir)
            )
        )
    )
    partition_cols = ["feed_id", "kind"]
    writer = build_table_writer(
        dumps.select(*partition_cols, "message_json"), partition_cols, ["message_json"]
    )
    writer.mode("overwrite").text(
        f"{resolve_output_folder(spark, out_dir)}/dumps", compression=compression
    )
    return dumps


@job
def direct_vehicle_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each landed JSON position document without trip matching, using the duty as the trip ID."""
    files, feeds = read_tables(spark, data_dir, "landed_files", "feeds")
    records = _parse_and_validate_documents(
        files, "positions", loading.position_validation_status()
    )
    inputs = entities.select_position_inputs(records, "file_id", "record_no")
    latest_positions = entities.latest_per_vehicle(inputs, ["file_id"], "record_no")
    entities_df = entities.build_vehicle_position_entities(
        latest_positions, feeds, trip_col="service"
    )
    _publish_documents(
        records, entities_df, VEHICLE_POSITIONS, resolve_output_folder(spark, out_dir)
    )
    return entities_df.select(
        "feed_id", "file_id", *entities.entity_columns(VEHICLE_FIELDS | VEHICLE_STATES)
    )


@job
def direct_trip_update_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each landed JSON estimate document as a trip update feed, without start dates."""
    files, rules, feeds = read_tables(
        spark, data_dir, "landed_files", "edit_rules", "feeds"
    )
    records = _parse_and_validate_documents(
        files, "estimates", loading.estimate_validation_status(allow_overdue=True)
    )
    inputs = entities.select_estimate_inputs(records, "file_id", "record_no")
    latest_estimates = entities.latest_per_estimate(inputs, ["file_id"], "record_no")
    entities_df = entities.build_trip_update_entities(
        latest_estimates, rules, feeds, start_date=False
    )
    _publish_documents(
        records, entities_df, TRIP_UPDATES, resolve_output_folder(spark, out_dir)
    )
    return entities_df.select(
        "feed_id", "file_id", *entities.entity_columns(TRIP_UPDATE_FIELDS)
    ).drop("start_date")


def _write_entities(
    entities_df: DataFrame, kind: str, out_dir: str | None
) -> DataFrame:
    """Write entities partitioned by feed and sorted by snapshot. Partitioning by snapshot would create small files."""
    path = f"{resolve_output_folder(entities_df.sparkSession, out_dir)}/entities/{kind}"
    return write_table(
        entities_df.select(*SNAPSHOT_KEY, "entity"),
        path,
        BY_FEED,
        ["snapshot_at", "entity.id"],
    )


def _parse_and_validate_documents(
    files: DataFrame, dataset: str, status: Column
) -> DataFrame:
    return stage(
        loading.with_validation_status(read_fleet_json(files, dataset), status)
    )


def _publish_documents(
    records: DataFrame, entities_df: DataFrame, kind: str, out_dir: str
) -> None:
    """Write one message per valid file, and quarantine malformed files and invalid records."""
    status = F.col("verdict")
    valid_files = (
        records.filter(~status.eqNullSafe(loading.BROKEN_FILE))
        .select(*SNAPSHOT_KEY, "file_id")
        .distinct()
    )
    payloads = messages.encode_feed(entities_df, valid_files)
    run_concurrently(
        records.sparkSession,
        lambda: write_table(
            payloads, f"{out_dir}/direct/{kind}", order_by=SNAPSHOT_KEY
        ),
        lambda: write_table(
            records.filter(status != loading.OK), f"{out_dir}/quarantine/direct_{kind}"
        ),
    )
