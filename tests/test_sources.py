"""Tests for reading landed files. All file contents, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from routeloom.sources.csv_files import (
    drop_header_rows,
    read_fleet_csv,
    read_gtfs_table,
    read_route_relations,
)
from routeloom.sources.json_files import read_fleet_json
from routeloom.sources.landing import register_landed_files
from routeloom.sources.osm_files import read_osm, read_osm_relations, scan_osm
from routeloom.sources.tables import read_table
from tests.comparison import records, values
from tests.inputs import at, landed_file_row


def test_csv_skips_headers_and_empty_lines_and_maps_columns_by_position(table):
    body = '﻿service_id,date\r\nA,20240101,1,extra\r\n\r\n"SERVICE_ID",x\r\n B \r\n,n/a, 2 '
    files_df = table(
        "landed_files",
        landed_file_row("calendar_dates", "csv", body),
        landed_file_row("calendar_dates", "csv", None),
    )
    assert values(
        read_gtfs_table(files_df, "calendar_dates"),
        "record_no",
        "service_id",
        "date",
        "exception_type",
    ) == [
        (1, "A", 20240101, 1),
        (2, " B ", None, None),
        (3, None, None, 2),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_quoting_round_trips(table, line_end):
    rng = random.Random(1)
    tokens = ['"', ",", "\n", "\r\n", " ", "\\", "$1", "#", "ñ", "🚌", "a"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2)]
        for _ in range(500)
    ]
    rows.append(['x"' * 50_000, "long"])
    body = io.StringIO()
    csv.writer(body, lineterminator=line_end).writerows(rows)
    parsed_df = read_route_relations(
        table(
            "landed_files", landed_file_row("route_relations", "csv", body.getvalue())
        )
    )
    assert values(parsed_df, "record_no", "shape_id", "name") == [
        (n, a or None, b or None) for n, (a, b) in enumerate(rows, 1)
    ]


def test_unescaped_and_unclosed_quotes_do_not_affect_other_records(table):
    body = 'S1,5" gauge,1\nS2,fine,2\nS3,"cut, off'
    parsed_df = read_route_relations(
        table("landed_files", landed_file_row("route_relations", "csv", body))
    )
    assert values(parsed_df, "name", "relation_id") == [
        ('5" gauge', 1),
        ("cut, off", None),
        ("fine", 2),
    ]


def test_rejects_unknown_dataset(table):
    with pytest.raises(ValueError, match="unknown dataset"):
        read_fleet_csv(table("landed_files"), "stops")


def test_drops_header_rows_loaded_as_data(table):
    stops_df = table(
        "stops", {"stop_id": "Stop_ID"}, {"stop_id": "7"}, {"stop_id": None}
    )
    assert values(drop_header_rows(stops_df, "stop_id"), "stop_id") == [(None,), ("7",)]


def test_json_and_csv_parse_to_same_record(table):
    json_body = """{"note": "a \\" 1, 2", "resources": [{
        "ayto:vehiculo": 7, "ayto:indice": 1.0, "ayto:linea": "",
        "ayto:coche": null, "ayto:servicio": 12.50, "gn:coordX": 12345678.5, "wgs84_pos:lat": -0.00012,
        "ayto:instante": "2017-03-06T01:00:00.5+01:00"}]}"""
    csv_body = (
        "header\n7,1.0,,,12.50,12345678.5,,-0.00012,,,2017-03-06T01:00:00.5+01:00"
    )
    files_df = table(
        "landed_files",
        landed_file_row("positions", "json", json_body),
        landed_file_row("positions", "csv", csv_body),
    )
    columns = [
        "vehicle_id",
        "fix_index",
        "line",
        "run",
        "service",
        "x",
        "lat",
        "observed_at",
    ]
    expected = [(7, None, None, None, "12.50", 12345678.5, -0.00012, at(0.5))]
    assert values(read_fleet_json(files_df, "positions"), *columns) == expected
    assert values(read_fleet_csv(files_df, "positions"), *columns) == expected


def test_invalid_json_marks_entire_file_as_broken(table):
    invalid_bodies = [
        None,
        "",
        "<html>Busy</html>",
        '{"resources": [{"uri": "a"}, {"uri": "b"',
        '{"resources": [{"uri": "a"}], "summary": ',
        '{"resources": [{"uri": "a"}]} trailing',
        '{"resources": [{"uri": "a"}]}}',
        "{'resources': []}",
        '{"resources": [{"uri": 01}]}',
        '{"resources": {"uri": "a"}}',
        '{"resources": null}',
        '[{"resources": []}]',
        '{"resources":[{"uri":"a"}]},"summary":{"items":1}',
        '{"resources": [{"uri": "a"}]}, {"seal": "0"}',
        '{"resources": [{"uri": "a"}]}] trailing',
    ]
    bodies = [
        '{"resources": []}',
        '{"resources": [null, 3, {"uri": "c"}]}',
        *invalid_bodies,
    ]
    parsed_df = read_fleet_json(
        table(
            "landed_files", *(landed_file_row("estimates", "json", b) for b in bodies)
        ),
        "estimates",
    )
    assert values(parsed_df, "file_id", "is_broken", "record_no", "uri") == [
        (1, False, None, None),
        (2, False, 1, None),
        (2, False, 2, None),
        (2, False, 3, "c"),
        *((n, True, None, None) for n in range(3, len(bodies) + 1)),
    ]


def test_osm_keeps_first_entry_per_element_if_visible(table):
    body = """<?xml version="1.0" encoding="UTF-8"?><osm><bounds><node id="9"/></bounds>
        <node id="1" lat="1.5" lon="x"/><node id="1" lat="2" lon="2"/><node id="one"/>
        <node id="2" visible="false"/><node id="2" lat="3" lon="3"/>
        <way id="1"><nd ref="2"/><nd ref="?"/><tag k="name" v=" A &amp; Ñ "/></way>
        <relation id="1"><member type="way" ref="1" role=""/></relation></osm>"""
    scanned_df = scan_osm(table("landed_files", landed_file_row("map", "xml", body)))
    assert values(read_osm(scanned_df, "node"), "element_id", "lat", "lon") == [
        (1, 1.5, None)
    ]
    assert values(read_osm(scanned_df, "way"), "node_refs", "tags") == [
        ([2, None], [{"k": "name", "v": " A & Ñ "}])
    ]
    assert values(read_osm_relations(scanned_df), "members") == [
        ([{"type": "way", "ref": 1, "role": ""}],)
    ]


def test_invalid_osm_marks_entire_file_as_broken(table):
    invalid_bodies = [
        None,
        "",
        '<osm><node id="1"/>',
        '<osm><node id="1"/></osm>x',
        '<html><node id="1"/></html>',
    ]
    files_df = table(
        "landed_files",
        *(landed_file_row("map", "xml", body) for body in [*invalid_bodies, "<osm/>"]),
    )
    assert values(scan_osm(files_df), "file_id", "is_broken", "element_id") == [
        (n, True, None) for n in range(1, 6)
    ]


def test_registers_landed_files_once_in_fetch_order(spark, tmp_path):
    def write_landing_file(path, body):
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / path).write_text(body)

    def register():
        return register_landed_files(
            spark, str(tmp_path / "landing"), str(tmp_path / "data")
        ).count()

    write_landing_file("north/op0/1488762000/trip_heads.csv", "later")
    write_landing_file("south/op1/1488758400/map-r14.xml", "earlier ñ")
    for skipped_path in (
        "south/notes.txt",
        "south/op1/5/notes.txt",
        "south/op1/5/stops.ods",
    ):
        write_landing_file(skipped_path, "ignored")
    assert register() == 2
    skip_reasons = values(
        spark.read.parquet(f"{tmp_path}/data/reports/skipped_files"), "fault"
    )
    assert skip_reasons == [
        ("unknown_dataset",),
        ("unknown_format",),
        ("unknown_layout",),
    ]
    write_landing_file("north/op0/1488758460/positions.json", "late")
    assert (register(), register()) == (1, 0)

    files_df = read_table(spark, str(tmp_path / "data"), "landed_files")
    assert values(
        files_df, "file_id", "feed_id", "dataset", "file_format", "snapshot_at", "body"
    ) == [
        (1, "south", "map", "xml", at(0), "earlier ñ"),
        (2, "north", "trip_heads", "csv", at(3600), "later"),
        (3, "north", "positions", "json", at(60), "late"),
    ]
    assert (
        records(files_df.filter("file_id = 1"))[0]["path"]
        == "south/op1/1488758400/map-r14.xml"
    )
