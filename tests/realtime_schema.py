"""GTFS Realtime message definitions for the protobuf library, used as an independent reference encoder and decoder."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

from routeloom.plans.realtime_sql import TRIP_UPDATE_FEED, VEHICLE_POSITION_FEED
from tests.comparison import group_rows, run_sql

# Each field is written as "number type name"; a "*" before the type marks a repeated field.
_MESSAGES = {
    "FeedMessage": "1 FeedHeader header, 2 *FeedEntity entity",
    "FeedHeader": "1 string gtfs_realtime_version, 2 int32 incrementality, 3 uint64 timestamp",
    "FeedEntity": "1 string id, 3 TripUpdate trip_update, 4 VehiclePosition vehicle",
    "TripUpdate": "1 TripDescriptor trip, 2 *StopTimeUpdate stop_time_update, 3 VehicleDescriptor vehicle",
    "StopTimeUpdate": "2 StopTimeEvent arrival, 4 string stop_id",
    "StopTimeEvent": "2 int64 time",
    "VehiclePosition": """1 TripDescriptor trip, 2 Position position, 4 int32 current_status,
        5 uint64 timestamp, 6 int32 congestion_level, 8 VehicleDescriptor vehicle""",
    "Position": "1 float latitude, 2 float longitude, 5 float speed",
    "TripDescriptor": """1 string trip_id, 3 string start_date, 4 int32 schedule_relationship,
        5 string route_id""",
    "VehicleDescriptor": "1 string id, 2 string label",
}


def _feed_message_class():
    field_proto = descriptor_pb2.FieldDescriptorProto
    schema = descriptor_pb2.FileDescriptorProto(name="realtime.proto", syntax="proto2")
    for message_name, fields in _MESSAGES.items():
        message = schema.message_type.add(name=message_name)
        for number, type_spec, name in map(str.split, fields.split(",")):
            label = (
                field_proto.LABEL_REPEATED
                if type_spec.startswith("*")
                else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(name=name, number=int(number), label=label)
            if type_spec.lstrip("*") in _MESSAGES:
                field.type, field.type_name = (
                    field_proto.TYPE_MESSAGE,
                    f".{type_spec.lstrip('*')}",
                )
            else:
                field.type = getattr(field_proto, f"TYPE_{type_spec.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(schema)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("FeedMessage"))


FeedMessage = _feed_message_class()


def expected_messages(data_dir: str) -> dict[tuple, FeedMessage]:
    """Build the expected archived messages from the reference SQL, keyed by (feed_id, snapshot_at, kind)."""
    snapshots_sql = "SELECT feed_id, snapshot_at FROM positions UNION SELECT feed_id, snapshot_at FROM estimates"
    messages = {}
    for kind, query in (
        ("vehicle_positions", VEHICLE_POSITION_FEED),
        ("trip_updates", TRIP_UPDATE_FEED),
    ):
        entities = group_rows(
            run_sql(data_dir, query).to_pylist(), "feed_id", "snapshot_at"
        )
        for feed_id, snapshot_at in map(
            dict.values, run_sql(data_dir, snapshots_sql).to_pylist()
        ):
            messages[feed_id, snapshot_at, kind] = build_feed_message(
                kind, snapshot_at, entities[feed_id, snapshot_at]
            )
    return messages


def build_feed_message(
    kind: str, snapshot_at: datetime, rows: Iterable[dict]
) -> FeedMessage:
    """Build a FeedMessage of the given kind from flat entity rows."""
    header = {
        "gtfs_realtime_version": "1.0",
        "incrementality": 0,
        "timestamp": int(snapshot_at.timestamp()),
    }
    build_entity = (
        _build_vehicle_entity
        if kind == "vehicle_positions"
        else _build_trip_update_entity
    )
    return FeedMessage(
        header=header,
        entity=[
            build_entity(row) for row in sorted(rows, key=lambda row: row["entity_id"])
        ],
    )


def _build_vehicle_entity(row: dict) -> dict:
    vehicle = {
        "trip": _pick(row, "trip_id", "route_id", "schedule_relationship"),
        "position": _pick(row, "latitude", "longitude", "speed"),
        "vehicle": {"id": row["vehicle_id"], "label": row["vehicle_label"]},
        "timestamp": row["observed_epoch"],
        **_pick(row, "current_status", "congestion_level"),
    }
    return {"id": row["entity_id"], "vehicle": vehicle}


def _build_trip_update_entity(row: dict) -> dict:
    update = {
        "trip": {"route_id": row["route_id"], "start_date": row.get("start_date")},
        "stop_time_update": [
            {"stop_id": row["stop_id"], "arrival": {"time": row["arrival_epoch"]}}
        ],
        "vehicle": {"label": row["vehicle_label"]},
    }
    return {"id": row["entity_id"], "trip_update": update}


def _pick(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}
