"""Protobuf encoding of struct columns that match the GTFS Realtime message schema.

Spark's ``to_protobuf`` requires a JAR that default installations lack, so this module encodes whole
Arrow batches column by column, with no Python loop over rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Field numbers and types for the subset of the public GTFS Realtime schema in use.
GTFS_REALTIME = {
    "FeedMessage": {"header": (1, "FeedHeader"), "entity": (2, "FeedEntity")},
    "FeedHeader": {
        "gtfs_realtime_version": (1, "string"),
        "incrementality": (2, "integer"),
        "timestamp": (3, "integer"),
    },
    "FeedEntity": {
        "id": (1, "string"),
        "trip_update": (3, "TripUpdate"),
        "vehicle": (4, "VehiclePosition"),
    },
    "TripUpdate": {
        "trip": (1, "TripDescriptor"),
        "stop_time_update": (2, "StopTimeUpdate"),
        "vehicle": (3, "VehicleDescriptor"),
    },
    "StopTimeUpdate": {"arrival": (2, "StopTimeEvent"), "stop_id": (4, "string")},
    "StopTimeEvent": {"time": (2, "integer")},
    "VehiclePosition": {
        "trip": (1, "TripDescriptor"),
        "position": (2, "Position"),
        "current_status": (4, "integer"),
        "timestamp": (5, "integer"),
        "congestion_level": (6, "integer"),
        "vehicle": (8, "VehicleDescriptor"),
    },
    "Position": {
        "latitude": (1, "float"),
        "longitude": (2, "float"),
        "speed": (5, "float"),
    },
    "TripDescriptor": {
        "trip_id": (1, "string"),
        "start_date": (3, "string"),
        "schedule_relationship": (4, "integer"),
        "route_id": (5, "string"),
    },
    "VehicleDescriptor": {"id": (1, "string"), "label": (2, "string")},
}

_VARINT, _LENGTH_DELIMITED, _FIXED32 = 0, 2, 5


def encode_feed_message(message: Column) -> Column:
    """Serialize a struct containing any subset of the ``FeedMessage`` fields to protobuf bytes.

    Fields are written in field-number order. Nulls are left unset; default values are still written.
    """

    @F.arrow_udf("binary")
    def encode(messages: pa.Array) -> pa.Array:
        return encode_messages(messages, "FeedMessage")

    return encode(message)


def encode_messages(messages: pa.StructArray, message_type: str) -> pa.Array:
    """Encode an Arrow struct array as protobuf messages of type ``message_type``."""
    fields = GTFS_REALTIME[message_type]
    children = dict(zip(messages.type.names, messages.flatten()))
    parts = [
        _encode_field(children[name], *fields[name])
        for name in sorted(children, key=fields.get)
    ]
    encoded = pc.binary_join_element_wise(*parts, b"", null_handling="replace")
    return pc.if_else(messages.is_valid(), encoded, None)


def _encode_field(values: pa.Array, field_number: int, field_type: str) -> pa.Array:
    if pa.types.is_list(values.type):
        items = _encode_field(values.values, field_number, field_type).fill_null(b"")
        return pc.binary_join(pa.ListArray.from_arrays(values.offsets, items), b"")
    if field_type == "integer":
        wire_type = _VARINT
        parts = [_encode_varints(values)]
    elif field_type == "float":
        wire_type = _FIXED32
        parts = [values.view(pa.binary(4)).cast(pa.binary())]
    else:
        is_string = field_type == "string"
        payload = (
            values.cast(pa.binary())
            if is_string
            else encode_messages(values, field_type)
        )
        wire_type = _LENGTH_DELIMITED
        parts = [_encode_varints(pc.binary_length(payload)), payload]
    return pc.binary_join_element_wise(
        bytes([field_number << 3 | wire_type]), *parts, b""
    )


def _encode_varints(numbers: pa.Array) -> pa.Array:
    """Encode little-endian base-128 varints, setting the continuation bit on all but the last byte."""
    values = numbers.fill_null(0).to_numpy().astype(np.int64).view(np.uint64)
    shifts = np.arange(0, int(values.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = values[:, None] >> shifts
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    byte_mask = (shifted > 0) | (shifts == 0)
    offsets = np.concatenate([[0], byte_mask.sum(axis=1).cumsum()]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(varint_bytes[byte_mask])]
    encoded = pa.Array.from_buffers(pa.binary(), len(values), buffers)
    return pc.if_else(numbers.is_valid(), encoded, None)
