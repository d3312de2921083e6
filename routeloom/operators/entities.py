"""Build GTFS Realtime entities from positions and estimates.

The ``*_entities`` functions add a nested ``entity`` struct that follows the GTFS Realtime
schema. They neither aggregate nor sort, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import ColumnOrName, all_not_null, to_column
from routeloom.functions.geo import kmh_to_ms
from routeloom.functions.text import make_id
from routeloom.functions.times import eta_epoch, service_date
from routeloom.operators.fixes import is_usable_fix
from routeloom.operators.keys import dedup_keep_first, get_latest_records
from routeloom.operators.matching import match_timeline, filter_latest_fixes

SNAPSHOT_KEY = ["feed_id", "snapshot_at"]

# Flat column names mapped to nested field paths, for each entity type.
VEHICLE_FIELDS = {
    "entity_id": "id",
    "trip_id": "vehicle.trip.trip_id",
    "route_id": "vehicle.trip.route_id",
    "vehicle_id": "vehicle.vehicle.id",
    "vehicle_label": "vehicle.vehicle.label",
    "latitude": "vehicle.position.latitude",
    "longitude": "vehicle.position.longitude",
    "speed": "vehicle.position.speed",
    "observed_epoch": "vehicle.timestamp",
}
VEHICLE_STATES = {
    "schedule_relationship": "vehicle.trip.schedule_relationship",
    "current_status": "vehicle.current_status",
    "congestion_level": "vehicle.congestion_level",
}
TRIP_UPDATE_FIELDS = {
    "entity_id": "id",
    "route_id": "trip_update.trip.route_id",
    "start_date": "trip_update.trip.start_date",
    "stop_id": "trip_update.stop_time_update[0].stop_id",
    "arrival_epoch": "trip_update.stop_time_update[0].arrival.time",
    "vehicle_label": "trip_update.vehicle.label",
}

# GTFS Realtime enum values used for every vehicle, because the source does not provide these fields.
_SCHEDULED = 0
_IN_TRANSIT_TO = 2
_UNKNOWN_CONGESTION_LEVEL = 0


def entity_columns(fields: Mapping[str, str]) -> list[Column]:
    """Flatten the given fields of the nested ``entity`` struct into columns."""
    return [F.expr(f"entity.{path}").alias(name) for name, path in fields.items()]


def is_publishable_estimate() -> Column:
    """Check whether an estimate has all the fields required for a trip update."""
    return all_not_null("estimate_id", "line", "observed_at", "eta1_sec", "stop_id")


def latest_per_vehicle(
    positions: DataFrame,
    message_key: Sequence[str] = SNAPSHOT_KEY,
    sequence_col: str = "record_id",
) -> DataFrame:
    """Return the latest valid record for each vehicle in a message."""
    return get_latest_records(
        positions.filter(is_usable_fix()), [*message_key, "vehicle_id"], sequence_col
    )


def latest_per_estimate(
    estimates: DataFrame,
    message_key: Sequence[str] = SNAPSHOT_KEY,
    sequence_col: str = "record_id",
) -> DataFrame:
    """Return the latest valid record for each line and estimate id in a message."""
    valid_estimates = estimates.filter(is_publishable_estimate())
    return get_latest_records(
        valid_estimates, [*message_key, "line", "estimate_id"], sequence_col
    )


def destination_contains(phrase: ColumnOrName) -> Column:
    """Check whether an estimate's first destination contains a phrase, ignoring case but not accents."""
    return F.contains(F.lower("destination1"), F.lower(phrase))


def resolve_route_variant(
    estimates: DataFrame, rules: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Add ``route_id``, built from the feed's prefix, the line, and the suffix from the line's variant rule.

    The source uses the same label for all branches of a line, so only the destination distinguishes them.
    """
    variant_rules = rules.filter(
        (F.col("kind") == "variant") & F.col("phrase").isNotNull()
    ).select(
        "feed_id",
        F.col("target").alias("line"),
        "rule_id",
        "phrase",
        "hit_suffix",
        "miss_suffix",
    )
    first_rules = dedup_keep_first(variant_rules, ["feed_id", "line"], ["rule_id"])
    suffix = F.when(destination_contains("phrase"), F.col("hit_suffix")).otherwise(
        F.col("miss_suffix")
    )
    return (
        _with_route_id(estimates, feeds)
        .join(first_rules, ["feed_id", "line"], "left")
        .select(
            *estimates.columns,
            F.concat("route_id", F.coalesce(suffix, F.lit(""))).alias("route_id"),
        )
    )


def build_vehicle_position_entities(
    positions: DataFrame, feeds: DataFrame, trip_col: str = "trip_id"
) -> DataFrame:
    """Add a VehiclePosition entity to each row, taking the trip id from ``trip_col``."""
    vehicle = message_struct(
        trip=message_struct(
            trip_id=trip_col,
            schedule_relationship=F.lit(_SCHEDULED),
            route_id="route_id",
        ),
        position=message_struct(
            latitude=F.col("lat").cast("float"),
            longitude=F.col("lon").cast("float"),
            speed=kmh_to_ms("speed_kmh"),
        ),
        current_status=F.lit(_IN_TRANSIT_TO),
        timestamp=F.unix_seconds("observed_at"),
        congestion_level=F.lit(_UNKNOWN_CONGESTION_LEVEL),
        vehicle=message_struct(
            id=F.col("vehicle_id").cast("string"), label=F.col("run").cast("string")
        ),
    )
    entity = message_struct(
        id=make_id("vehicle_position", "vehicle_id"), vehicle=vehicle
    )
    return _with_route_id(positions, feeds).withColumn("entity", entity)


def build_trip_update_entities(
    estimates: DataFrame, rules: DataFrame, feeds: DataFrame, start_date: bool = True
) -> DataFrame:
    """Add a TripUpdate entity to each row, describing the next vehicle's arrival at one stop."""
    compact_date = F.replace(
        service_date("observed_at").cast("string"), F.lit("-"), F.lit("")
    )
    stop_time = message_struct(
        arrival=message_struct(time=eta_epoch("observed_at", "eta1_sec")),
        stop_id=F.col("stop_id").cast("string"),
    )
    trip_update = message_struct(
        trip=message_struct(
            start_date=F.when(F.lit(start_date), compact_date), route_id="route_id"
        ),
        stop_time_update=F.array(stop_time),
        vehicle=message_struct(label="line"),
    )
    entity = message_struct(
        id=make_id("trip_update", "line", "estimate_id"), trip_update=trip_update
    )
    return resolve_route_variant(estimates, rules, feeds).withColumn("entity", entity)


def select_position_inputs(positions: DataFrame, *id_cols: str) -> DataFrame:
    """Select the snapshot key, ``id_cols`` and the position columns needed to build an entity."""
    value_cols = [
        "vehicle_id",
        "fix_index",
        "line",
        "run",
        "service",
        "lat",
        "lon",
        "speed_kmh",
    ]
    return positions.select(*SNAPSHOT_KEY, *id_cols, "observed_at", *value_cols)


def select_estimate_inputs(estimates: DataFrame, *id_cols: str) -> DataFrame:
    """Select the snapshot key, ``id_cols`` and the estimate columns needed to build an entity."""
    value_cols = ["estimate_id", "line", "eta1_sec", "stop_id", "destination1"]
    return estimates.select(*SNAPSHOT_KEY, *id_cols, "observed_at", *value_cols)


def build_snapshot_vehicles(
    positions: DataFrame, timeline: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Build VehiclePosition entities per snapshot, excluding vehicles whose latest fix matches no trip."""
    latest_positions = latest_per_vehicle(
        filter_latest_fixes(select_position_inputs(positions, "record_id"))
    )
    return build_vehicle_position_entities(
        match_timeline(latest_positions, timeline), feeds
    )


def build_snapshot_trip_updates(
    estimates: DataFrame, rules: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Build TripUpdate entities from each snapshot's arrival estimates."""
    return build_trip_update_entities(
        latest_per_estimate(select_estimate_inputs(estimates, "record_id")),
        rules,
        feeds,
    )


def message_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(to_column(value).alias(name) for name, value in fields.items()))


def _with_route_id(df: DataFrame, feeds: DataFrame) -> DataFrame:
    route_id = F.concat(
        F.coalesce("route_prefix", F.lit("")), F.col("line").cast("string")
    )
    with_prefix = df.join(feeds.select("feed_id", "route_prefix"), "feed_id", "left")
    return with_prefix.select(*df.columns, route_id.alias("route_id"))
