"""End-to-end tests from raw files to the published static and realtime feeds. All input files are synthetic."""

import pytest

from routeloom import cli
from routeloom.plans.inputs import prepare_inputs
from routeloom.plans.terms_sql import csv_records, json_records
from tests.comparison import run_sql, read_zipped_csvs, values
from tests.inputs import landed_file_row, write_inputs
from tests.realtime_schema import FeedMessage

RAW_FILES = {
    "100/trip_heads.csv": "trip_id\nt0,06:00,06:00,A,1,,,,,T\nt1,07:00,07:00,A,1,,,,,T",
    "200/stop_times.txt": "trip_id\nt1,23:58,23:58,A,1,,,,,T",
    "100/templates.csv": "line\n1,1,A,,0:00,,,,,T\n1,2,B,,0:05,,,,,T",
    "100/trips.csv": "route_id\nR,WD,t1,Harbour,0,,S",
    "200/trips.txt": "route_id\nR,WD,t0,Harbour,0,,S",
    "100/stops.csv": "stop_id\nA,1,Square,,1,1\nB,2,Harbour,,1.001,1",
    "200/stops.csv": "<html>Busy</html>",
    "100/routes.csv": 'route_id\nR,,old\nQ,,"a ""quoted"", long\nname"',
    "200/routes.csv": "route_id\nR,,new",
    "100/calendar.csv": "service_id\nWD,1,1,1,1,1,0,0,20170301,20170331",
    "100/route_relations.csv": "S,Square to Harbour,7\nS,Listed again,8",
    "100/map.osm": """<osm>
        <node id="1" version="1" lat="1" lon="1"/><node id="2" version="2" lat="1.001" lon="1"/>
        <way id="3" version="1"><nd ref="1"/><nd ref="2"/><tag k="highway" v="primary"/></way></osm>""",
    "200/map-r7.xml": """<osm><node id="2" version="1" lat="9" lon="9"/>
        <relation id="7" version="1"><member type="way" ref="3"/></relation></osm>""",
    "300/duty_schedule.csv": "dc:identifier\nt1,2017-03-06T00:00:05Z,,,100,,,,,3,,86280",
    "300/positions.csv": "ayto:vehiculo\n42,0,1,1,0100,,,1.0005,1,,2017-03-06T23:59:00",
}


def test_builds_valid_static_archive_and_matched_vehicle_feed_from_raw_files(
    spark, tmp_path, monkeypatch
):
    for name, body in RAW_FILES.items():
        path = tmp_path / "landing" / "town" / "buses" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for command, source, target in [
        ("register_landed_files", "landing", "raw"),
        ("prepare_inputs", "raw", "tables"),
        ("build_static_feed", "tables", "out"),
        ("stream_publish_feeds", "tables", "out"),
    ]:
        cli.main(
            [
                command,
                "--input",
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{target}",
            ]
        )

    feed = read_zipped_csvs(tmp_path / "out" / "archives" / "town.zip")
    tables = ["calendar", "routes", "shapes", "stop_times", "stops", "trips"]
    assert sorted(feed) == [f"{table}.txt" for table in tables]
    expected_times = [
        ["t0", "06:00:00"],
        ["t0", "06:05:00"],
        ["t1", "23:58:00"],
        ["t1", "24:03:00"],
    ]
    assert [stop_time[:2] for stop_time in feed["stop_times.txt"][1:]] == expected_times
    assert [stop[0] for stop in feed["stops.txt"][1:]] == ["A", "B"]
    assert [route[:3] for route in feed["routes.txt"][1:]] == [
        ["Q", "", 'a "quoted", long\nname'],
        ["R", "", "new"],
    ]
    assert feed["shapes.txt"][1:] == [
        ["S", "1.0", "1.0", "1", "0"],
        ["S", "1.001", "1.0", "2", "111"],
    ]
    assert not list((tmp_path / "out" / "reports" / "findings").glob("feed_id=*"))

    live_feed_path = (
        tmp_path / "out" / "published" / "vehicle_positions" / "live" / "town.pb"
    )
    (entity,) = FeedMessage.FromString(live_feed_path.read_bytes()).entity
    assert (entity.id, entity.vehicle.trip.trip_id) == ("vehicle_position_42", "t1")


def test_prepared_tables_contain_all_trips_and_each_position_exactly_once(
    spark, rough_dir, tmp_path
):
    counts_df = prepare_inputs(spark, rough_dir, str(tmp_path)).filter(
        "table_name = 'positions'"
    )
    trips_sql = "SELECT DISTINCT feed_id, trip_id FROM {} WHERE trip_id IS NOT NULL ORDER BY ALL"
    assert run_sql(str(tmp_path), trips_sql.format("trips")).equals(
        run_sql(rough_dir, trips_sql.format(csv_records("trips")))
    )

    columns = "feed_id, snapshot_at, vehicle_id, observed_at, lat"
    raw_positions_sql = f"""
        SELECT {columns} FROM (FROM {csv_records("positions")} UNION ALL FROM {json_records("positions")})
        WHERE file_id IN (SELECT min(file_id) FROM landed_files GROUP BY feed_id, path)
        ORDER BY file_id, record_no"""
    prepared_positions = run_sql(
        str(tmp_path), f"SELECT {columns} FROM positions ORDER BY record_id"
    )
    assert prepared_positions.equals(run_sql(rough_dir, raw_positions_sql))
    assert (
        sum(count for (count,) in values(counts_df, "row_count"))
        == prepared_positions.num_rows
        > 0
    )


def test_record_ids_are_stable_when_rebuilding_with_more_files(spark, tmp_path):
    def build_record_ids(run_name, *vehicle_ids):
        files = [
            landed_file_row(
                "positions", "csv", f"header\n{v}\n{v + 1}", file_id=v, path=str(v)
            )
            for v in vehicle_ids
        ]
        prepare_inputs(
            spark,
            write_inputs(tmp_path / run_name, landed_files=files),
            f"{tmp_path}/{run_name}-out",
        )
        return values(
            spark.read.parquet(f"{tmp_path}/{run_name}-out/positions.parquet"),
            "vehicle_id",
            "record_id",
        )

    assert build_record_ids("first", 20) == build_record_ids("second", 10, 20)[2:]


def test_prepare_inputs_rejects_same_input_and_output_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="another output folder"):
        prepare_inputs(spark, str(tmp_path), f"{tmp_path}/")
