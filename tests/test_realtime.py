"""Test position-to-trip matching and GTFS Realtime message generation."""

import hashlib
import json
import random
from datetime import UTC, datetime

import pytest
from google.protobuf import json_format

from routeloom.operators import entities, matching
from routeloom.plans import realtime
from routeloom.plans.realtime_sql import MATCH_CURRENT_TRIP, MATCH_EARLIER_TRIPS
from tests.comparison import assert_same_rows, records, run_sql, values
from tests.inputs import MONDAY, at, position_row, landed_file_row, rule, write_inputs
from tests.realtime_schema import FeedMessage, expected_messages


def start(trip_id, sched_sec, event_code=3, **overrides):
    event = {"trip_id": trip_id, "sched_sec": sched_sec, "event_code": event_code}
    return {"service": 100, "modified_at": MONDAY, **event, **overrides}


def test_positions_match_trip_starts_by_duty_and_weekday(table):
    schedule_df = table(
        "duty_schedule",
        start("A", 28800),
        start("B", 32400, 11),
        start("C", 33000, 5),
        start("N", 90000),
    )
    positions_df = table(
        "positions",
        position_row(34200, service="0100"),
        position_row(28800 + 7 * 86400),
        position_row(28799.9),
        position_row(7200),
        position_row(34200, fix_index=1),
        position_row(34200, feed_id="g"),
        position_row(34200 + 86400),
    )
    columns = ["record_id", "trip_id", "elapsed_sec"]
    same_day_matches = [(1, "A", 5400), (1, "B", 1800), (2, "A", 0)]
    overnight_match = (4, "N", 3600)
    assert (
        values(matching.match_trips(positions_df, schedule_df, compat=True), *columns)
        == same_day_matches
    )
    assert values(matching.match_trips(positions_df, schedule_df), *columns) == [
        *same_day_matches,
        overnight_match,
    ]
    assert values(matching.match_current_trip(positions_df, schedule_df), *columns) == [
        *same_day_matches[1:],
        overnight_match,
    ]


def test_trip_matching_handles_time_of_day_boundaries(spark, tmp_path):
    rng = random.Random(9)
    boundary_secs = [
        hours * 3600 + offset
        for hours in (-1, 0, 3, 6, 12, 24, 27, 30, 48)
        for offset in (-1, 0, 1)
    ]
    schedule = [
        start(
            rng.choice("ABC"),
            rng.choice(boundary_secs),
            rng.choice([3, 11]),
            service=rng.randrange(40),
            modified_at=at(86400 * rng.randrange(-2, 3)),
        )
        for _ in range(600)
    ]
    positions = [
        position_row(day * 86400 + s, service=str(duty))
        for day in (-1, 0)
        for s in boundary_secs
        for duty in range(40)
    ]
    data_dir = write_inputs(tmp_path, duty_schedule=schedule, positions=positions)
    assert_same_rows(
        realtime.match_current_trip(spark, data_dir).toArrow(),
        run_sql(data_dir, MATCH_CURRENT_TRIP),
    )
    assert_same_rows(
        realtime.match_earlier_trips(spark, data_dir).toArrow(),
        run_sql(data_dir, MATCH_EARLIER_TRIPS),
    )


def test_local_time_matching_handles_dst_transition(table):
    before_dst, after_dst = (
        datetime(2024, 3, 31, hour, 30, tzinfo=UTC) for hour in (0, 1)
    )
    time_zones = {"lisbon": "Europe/Lisbon", "nowhere": "Mars/Olympus"}
    feeds = [*time_zones, "unlisted"]
    matched_df = matching.match_on_local_clock(
        table(
            "positions",
            *(
                position_row(0, feed_id=feed, observed_at=t)
                for feed in feeds
                for t in (before_dst, after_dst)
            ),
        ),
        table(
            "duty_schedule",
            *(start("A", 0, feed_id=feed, modified_at=before_dst) for feed in feeds),
        ),
        table(
            "feeds",
            *(
                {"feed_id": feed, "time_zone": zone}
                for feed, zone in time_zones.items()
            ),
        ),
    )
    assert [sec for _, sec in values(matched_df, "feed_id", "local_sec")] == [
        1800,
        9000,
        1800,
        5400,
        1800,
        5400,
    ]


def test_builds_vehicle_position_entity(table):
    positions_df = table(
        "positions",
        position_row(
            34200, vehicle_id=42, line=17, run=3, speed_kmh=36, lat=43.5, lon=-3.75
        ),
    )
    entities_df = entities.build_vehicle_position_entities(
        positions_df, table("feeds", {"route_prefix": "AG-"}), "service"
    )
    assert records(entities_df)[0]["entity"] == {
        "id": "vehicle_position_42",
        "vehicle": {
            "trip": {"trip_id": "100", "schedule_relationship": 0, "route_id": "AG-17"},
            "position": {"latitude": 43.5, "longitude": -3.75, "speed": 10.0},
            "current_status": 2,
            "timestamp": 1488792600,
            "congestion_level": 0,
            "vehicle": {"id": "42", "label": "3"},
        },
    }


def test_trip_updates_resolve_route_variant_by_destination(table):
    cases = [
        ("17", "Bº DEL MOLINO", 34200, "AG-17-2", "20170306"),
        ("17", "CENTRO", 7200, "AG-17-1", "20170305"),
        ("18", "MONTE POR LA RÍA", 21600, "AG-18-1", "20170306"),
        ("18", "POR LA RIA", 21600, "AG-18", "20170306"),
        ("17", None, 34200, "AG-17-1", "20170306"),
        ("3", "Bº DEL MOLINO", 34200, "AG-3", "20170306"),
    ]
    rules_df = table(
        "edit_rules",
        rule("variant", "17", hit_suffix="-no-phrase"),
        rule(
            "variant", "17", phrase="bº del molino", hit_suffix="-2", miss_suffix="-1"
        ),
        rule("variant", "17", phrase="centro", hit_suffix="-too-late"),
        rule("variant", "18", phrase="Por la Ría", hit_suffix="-1"),
    )
    estimates = (
        {
            "estimate_id": 1,
            "line": line,
            "destination1": destination,
            "observed_at": at(sec),
            "eta1_sec": 120,
            "stop_id": 5,
        }
        for line, destination, sec, _, _ in cases
    )
    entities_df = entities.build_trip_update_entities(
        table("estimates", *estimates),
        rules_df,
        table("feeds", {"route_prefix": "AG-"}),
    )
    flattened_df = entities_df.select(
        "record_id", *entities.entity_columns(entities.TRIP_UPDATE_FIELDS)
    )
    assert values(
        flattened_df, "record_id", "route_id", "start_date", "arrival_epoch"
    ) == [
        (record_id, route_id, start_date, MONDAY.timestamp() + sec + 120)
        for record_id, (_, _, sec, route_id, start_date) in enumerate(cases, 1)
    ]


@pytest.fixture(scope="module")
def messages(rough_dir):
    return expected_messages(rough_dir)


def test_payloads_match_protobuf_library_serialization(
    spark, rough_dir, messages, tmp_path
):
    payloads = {key: message.SerializeToString() for key, message in messages.items()}
    realtime.build_realtime_feeds(spark, rough_dir, str(tmp_path))
    assert values(realtime.build_realtime_feeds(spark, rough_dir, str(tmp_path))) == [
        (
            *key,
            len(messages[key].entity),
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        for key, payload in sorted(payloads.items())
    ]
    stored_rows = values(
        spark.read.parquet(f"{tmp_path}/payloads"),
        "feed_id",
        "snapshot_at",
        "kind",
        "payload",
    )
    assert stored_rows == [(*key, payload) for key, payload in sorted(payloads.items())]


def test_json_dumps_match_protobuf_messages(spark, rough_dir, messages, tmp_path):
    dumps = records(realtime.render_feed_dumps(spark, rough_dir, str(tmp_path)))
    assert len(dumps) == len(messages)
    for dump in dumps:
        message = messages[dump["feed_id"], dump["snapshot_at"], dump["kind"]]
        entity_ids = [entity.id for entity in message.entity] or [None]
        assert json_format.Parse(dump["message_json"], FeedMessage()) == message
        assert len(json.loads(dump["message_json"])["entity"]) == dump["entity_count"]
        assert ":null" not in dump["message_json"]
        assert (dump["first_entity_id"], dump["last_entity_id"]) == (
            entity_ids[0],
            entity_ids[-1],
        )
        assert dump["header_epoch"] == message.header.timestamp
    lines = values(spark.read.text(f"{tmp_path}/dumps"), "feed_id", "kind", "value")
    assert lines == sorted(
        (dump["feed_id"], dump["kind"], dump["message_json"]) for dump in dumps
    )


def test_each_valid_document_produces_one_message(spark, tmp_path):
    valid_record = {
        "ayto:vehiculo": 7,
        "wgs84_pos:lat": 1,
        "wgs84_pos:long": 2,
        "ayto:instante": "2017-03-06T09:30:00",
    }
    # Synthetic documents: one complete but containing an invalid record, one empty, and one truncated.
    bodies = [
        json.dumps({"resources": [valid_record, valid_record, {"ayto:vehiculo": 8}]}),
        '{"resources": []}',
        '{"reso',
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        landed_files=[landed_file_row("positions", "json", body) for body in bodies],
    )

    realtime.direct_vehicle_feed(spark, data_dir, str(tmp_path))

    published_rows = values(
        spark.read.parquet(f"{tmp_path}/direct/vehicle_positions"), "file_id", "payload"
    )
    assert [
        (file_id, [e.id for e in FeedMessage.FromString(payload).entity])
        for file_id, payload in published_rows
    ] == [
        (1, ["vehicle_position_7"]),
        (2, []),
    ]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/quarantine/direct_vehicle_positions"
    )
    assert values(quarantine_df, "file_id", "record_no", "verdict") == [
        (1, 3, "no_time"),
        (3, None, "broken_file"),
    ]
