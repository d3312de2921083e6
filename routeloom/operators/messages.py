"""Aggregation of entities into GTFS Realtime messages.

``headers`` has one row per message to publish. Its columns, which include ``snapshot_at``, form
the message key, and entities have the same columns. A message is by definition a single value; it
holds one agency's fleet at one instant, so its size doesn't grow with the archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.wire import encode_feed_message
from routeloom.operators.entities import message_struct

VEHICLE_POSITIONS = "vehicle_positions"
TRIP_UPDATES = "trip_updates"

GTFS_REALTIME_VERSION = "1.0"
FULL_DATASET = 0


def feed_header() -> Column:
    """Build the message header for a row's ``snapshot_at``."""
    return message_struct(
        gtfs_realtime_version=F.lit(GTFS_REALTIME_VERSION),
        incrementality=F.lit(FULL_DATASET),
        timestamp=F.unix_seconds("snapshot_at"),
    )


def build_feed_messages(
    entities: DataFrame, headers: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build one nested ``message`` per header, with its entities sorted by id, or an empty list if it has none.

    If ``keys`` is given, only those columns identify a message; other ``headers`` columns are passed through.
    """
    keys = keys or headers.columns
    passthrough_cols = [
        F.max(name).alias(name) for name in headers.columns if name not in keys
    ]
    sorted_entities = F.sort_array(F.collect_list("entity"))
    return (
        entities.select(*keys, "entity")
        .unionByName(headers, allowMissingColumns=True)
        # Repartition first: map-side partial aggregation would not shrink the data, and would add a sort.
        .repartition(*keys)
        .groupBy(*keys)
        .agg(
            *passthrough_cols,
            message_struct(header=feed_header(), entity=sorted_entities).alias(
                "message"
            ),
        )
    )


def render_feed(messages: DataFrame) -> DataFrame:
    """Replace each ``message`` with summary columns and single-line JSON that omits unset fields."""
    entity_ids = F.col("message.entity.id")
    return messages.withColumns(
        {
            "header_epoch": F.col("message.header.timestamp"),
            "entity_count": F.array_size(entity_ids).cast("bigint"),
            "first_entity_id": F.try_element_at(entity_ids, F.lit(1)),
            "last_entity_id": F.try_element_at(entity_ids, F.lit(-1)),
            "message_json": F.to_json("message", {"ignoreNullFields": "true"}),
        }
    ).drop("message")


def encode_feed(
    entities: DataFrame, headers: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Encode each :func:`build_feed_messages` message as a binary ``payload``, with ``entity_count``, size and SHA-256.

    A protobuf message is the concatenation of its encoded fields. Entities are therefore encoded before
    aggregation, so Python workers hold a batch of entities rather than a batch of whole messages.
    """
    encoded_field = encode_feed_message(message_struct(entity="entity"))
    encoded = entities.withColumn(
        "entity", message_struct(id="entity.id", field=encoded_field)
    )
    # Casting between binary and string preserves the bytes.
    entity_bytes = F.array_join(
        F.col("message.entity.field").cast("array<string>"), ""
    ).cast("binary")
    payload_cols = {
        "entity_count": F.array_size("message.entity").cast("bigint"),
        "payload": F.concat(
            encode_feed_message(message_struct(header="message.header")), entity_bytes
        ),
    }
    digest_cols = {
        "payload_size": F.octet_length("payload").cast("bigint"),
        "payload_sha256": F.sha2("payload", 256),
    }
    return (
        build_feed_messages(encoded, headers, keys)
        .withColumns(payload_cols)
        .withColumns(digest_cols)
        .drop("message")
    )
