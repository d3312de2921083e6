"""Edge-case tests that run jobs on small inputs and compare the output with hand-computed rows.

Each case is named after its job and returns the input tables and the expected rows, excluding feed_id.
All file contents are synthetic.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pytest import approx

from routeloom.jobs import get_all_jobs
from tests.comparison import values
from tests.inputs import (
    MONDAY,
    at,
    position_row,
    landed_file_row,
    node,
    relation,
    rule,
    way,
    write_inputs,
)
from tests.realtime_schema import FeedMessage

# Metres per 0.001 degrees of latitude.
STEP_M = 111.19508
EIGHT_AM_SEC = 8 * 3600
CASES = {}


def case(function):
    CASES[function.__name__] = function
    return function


def head(trip_id, time="8:00", template_id="T", stop_id="A", **others):
    call = {
        "arrival_time": time,
        "departure_time": time,
        "stop_sequence": 1,
        "stop_id": stop_id,
    }
    return {"trip_id": trip_id, "template_id": template_id, **call, **others}


def template(template_id="T", **minutes_by_stop):
    return [
        {
            "template_id": template_id,
            "stop_sequence": sequence,
            "stop_id": stop_id,
            "offset_time": f"0:{minute:02}",
        }
        for sequence, (stop_id, minute) in enumerate(minutes_by_stop.items(), 1)
    ]


def trip(trip_id, **others):
    return {
        "trip_id": trip_id,
        "route_id": "1",
        "service_id": "WD",
        "direction_id": 0,
        **others,
    }


def stop(stop_id, steps_north, **others):
    return {
        "stop_id": stop_id,
        "stop_lon": 0.0,
        "stop_lat": 1 + steps_north / 1000,
        **others,
    }


def meridian_nodes(count):
    return [node(node_id, 0.0, 1 + node_id / 1000) for node_id in range(count)]


def position_row_at(seconds, steps_north=0, **others):
    return position_row(seconds, lon=0.0, lat=1 + steps_north / 1000, **others)


def estimate_row(seconds, eta1_sec, **others):
    defaults = {
        "estimate_id": 1,
        "line": "1",
        "stop_id": 7,
        "observed_at": at(seconds),
        "snapshot_at": at(seconds),
    }
    return {**defaults, "eta1_sec": eta1_sec, **others}


def event(trip_id, sched_sec, event_code=3, **others):
    defaults = {"service": 100, "modified_at": MONDAY, "line": 1, "stop_id": 7}
    return {
        **defaults,
        "trip_id": trip_id,
        "sched_sec": sched_sec,
        "event_code": event_code,
        **others,
    }


def landed_csv_row(dataset, *records, **others):
    return landed_file_row(dataset, "csv", "\n".join(["header", *records]), **others)


def estimate_document(*records):
    defaults = {
        "dc:identifier": 1,
        "ayto:etiqLinea": "17",
        "ayto:fechActual": "2017-03-06T01:00:00+01:00",
    }
    resources = [
        defaults | {"ayto:tiempo1": 60, "ayto:paradaId": 7} | record
        for record in records
    ]
    return landed_file_row("estimates", "json", json.dumps({"resources": resources}))


MONDAY_CALENDAR = landed_csv_row("calendar", "WD,1,0,0,0,0,0,0,20170306,20170313")


@case
def duplicate_trip_heads():
    heads = [
        head("a", "7:05"),
        head("a", "07:05:00"),
        head("b", "x"),
        head("b", None),
        head("b"),
        head("B"),
    ]
    return {"trip_heads": [*heads, head(None), head(None)]}, [
        ("a", 2, 1, 1),
        ("b", 3, 2, 3),
    ]


@case
def tied_arrivals():
    heads = [
        head("t"),
        head("t"),
        head("unread", "x"),
        head("n", "0:10", None),
        head("n", "24:10", None),
    ]
    return {"trip_heads": heads, "templates": template(A=0, B=1, C=2, D=1, E=1)}, [
        ("t", EIGHT_AM_SEC + 60, 3, 2, 5, 19)
    ]


@case
def repair_counts():
    templates = [
        *template(A=2, B=3),
        *template(A=2),
        *template("U", A=0),
        *template(None, A=5),
    ]
    elements = [
        *meridian_nodes(4),
        way(1, 0, 1),
        way(2, 2, 1),
        way(3, 3, 2),
        relation(9, 1, 2, 3),
        relation(8, 1),
    ]
    tables = {
        "templates": [*templates, {"template_id": "V", "stop_sequence": 1}],
        "map_elements": elements,
    }
    return tables, [
        ("first_offset", "T", 2),
        ("first_offset", "V", 1),
        ("reversed_way", "9", 2),
    ]


@case
def misoriented_ways():
    ways = [way(1, 0, 1), way(2, 2, 1), way(3, 3, 2)]
    routes = [relation(9, 1, 2, 3), relation(9, 1, 2, 3), relation(8, 1, 404, 2)]
    return {"map_elements": meridian_nodes(4) + ways + routes}, [
        (9, 2, 2, 1, 1.001, 0.0)
    ]


@case
def shape_lengths_and_ends():
    return {
        "map_elements": [
            *meridian_nodes(11),
            way(1, 0, 10),
            way(2, 10, 9),
            relation(9, 1, 2),
        ],
        "route_relations": [
            {"shape_id": "S", "relation_id": 9},
            {"shape_id": "lost", "relation_id": 404},
        ],
        "edit_rules": [rule("return_shape", "S")],
    }, [
        ("S", 3, 1223, 1113, 1.0, 0.0, 1.009, 0.0),
        ("S-V", 3, 1223, 1113, 1.009, 0.0, 1.0, 0.0),
    ]


@case
def service_days():
    exceptions = [
        "WD,20170313,2",
        "WD,20170313,1",
        "WD,20170306,1",
        "X,20170307,1",
        "X,20170230,1",
        "X,20170308,3",
    ]
    files = [MONDAY_CALENDAR, landed_csv_row("calendar_dates", *exceptions)]
    return {"landed_files": files}, [
        ("WD", date(2017, 3, 6), False),
        ("X", date(2017, 3, 7), True),
    ]


@case
def expand_frequencies():
    files = [
        landed_csv_row(
            "frequencies", "t,9:00,9:20,600", "t,9:10,9:11,60", "t,10:00,11:00,0"
        )
    ]
    calls = [
        (start, n + 1, stop_id, start + 300 * n)
        for start in (32_400, 33_000)
        for n, stop_id in enumerate("AB")
    ]
    tables = {
        "trip_heads": [head("t"), head("u")],
        "templates": template(A=0, B=5),
        "landed_files": files,
    }
    return tables, [("t", *call, call[-1]) for call in calls]


def two_trips_on_mondays():
    heads = [head("t"), head("u", "24:30")]
    trips = [trip("t"), trip("u"), trip("without calls")]
    return {
        "trip_heads": heads,
        "trips": trips,
        "templates": template(A=0, B=5),
        "landed_files": [MONDAY_CALENDAR],
    }


@case
def route_daily_service():
    return two_trips_on_mondays(), [
        ("1", date(2017, 3, day), 2, EIGHT_AM_SEC, 88_500, 600, 0) for day in (6, 13)
    ]


@case
def feed_validity():
    return two_trips_on_mondays(), [(date(2017, 3, 6), date(2017, 3, 13), 6, 2, 2.0, 2)]


@case
def stop_headways():
    times = dict(zip("abcdef", ["8:00", "8:00", "8:10", "8:30", "9:30", "7:00"]))
    trips = [*map(trip, "abcde"), trip("f", direction_id=1)]
    tables = {
        "trip_heads": [head(*item) for item in times.items()],
        "trips": trips,
        "templates": template(A=0, B=5),
    }
    return tables, [
        ("1", 0, "WD", "A", 5, EIGHT_AM_SEC, 34_200, 0, 3_600, 900.0),
        ("1", 1, "WD", "A", 1, 25_200, 25_200, None, None, None),
    ]


@case
def trip_patterns():
    return {
        "trip_heads": [
            head("a"),
            head("b"),
            head("c", "9:00"),
            head("d"),
            head("d", "9:00"),
        ],
        "trips": list(map(trip, "abcd")),
        "templates": template(A=0, B=5, C=9),
        "edit_rules": [rule("truncate", "a", 2)],
    }, [("1", "a", 2, 1, 2, "A", "B"), ("1", "b", 1, 2, 3, "A", "C")]


@case
def timed_connections():
    departures = {
        "early": ("8:06:59", "2"),
        "x": ("8:07", "2"),
        "y": ("8:07", "2"),
        "z": ("8:20", "3"),
    }
    departures |= {"late": ("8:20:01", "4"), "same route": ("8:10", "1")}
    return {
        "trip_heads": [
            head("t"),
            *(
                head(trip_id, time, "U", "B")
                for trip_id, (time, _) in departures.items()
            ),
        ],
        "trips": [
            trip("t"),
            *(
                trip(trip_id, route_id=route)
                for trip_id, (_, route) in departures.items()
            ),
        ],
        "templates": template(A=0, B=5) + template("U", B=0, C=5),
    }, [("t", 2, "2", "B", "x", 120), ("t", 2, "3", "B", "z", 900)]


@case
def block_overlaps():
    return {
        "trip_heads": [
            head("c"),
            head("b", "8:09:59"),
            head("a", "8:19:59"),
            head("d"),
            head("e"),
        ],
        "trips": [
            *(trip(trip_id, block_id="K") for trip_id in "abc"),
            trip("d", block_id="K", service_id="SU"),
            trip("e"),
        ],
        "templates": template(A=0, B=10),
    }, [("b", "c", "WD", "K", 1)]


@case
def implausible_hop_speeds():
    stops = [stop("A", 0), stop("B", 14), stop("C", 29), stop("D", 30)]
    return {"stops": stops, "templates": template(A=9, B=0, unknown=0, C=1, D=0)}, [
        ("T", 4, "B", "C", 60, approx(15 * STEP_M), approx(0.9 * STEP_M), "too_fast"),
        ("T", 5, "C", "D", -60, approx(STEP_M), None, "backwards"),
    ]


@case
def unused_feed_objects():
    return {
        "stops": [
            stop("A", 0, parent_station="P"),
            stop("B", 1),
            stop("P", 0),
            stop("Z", 2),
        ],
        "templates": template(A=0, B=5) + template("U", A=0, Z=5),
        "trip_heads": [
            head("t"),
            head("gone", template_id="U"),
            head("short", template_id=None),
        ],
        "trips": [trip("t", shape_id="S-V"), trip("gone", shape_id="R"), trip("short")],
        "route_relations": [{"shape_id": "S"}, {"shape_id": "R"}],
        "edit_rules": [rule("cancel", "gone")],
    }, [("shape", "R"), ("stop", "Z"), ("template", "U"), ("trip", "short")]


@case
def edit_rule_impact():
    rules = [
        rule("skip", "t1", 2, 3),
        rule("skip", "t1", 2, 3),
        rule("truncate", "t1"),
        rule("cancel_like", "T_"),
    ]
    tables = {
        "trip_heads": [head("t1")],
        "trips": list(map(trip, ["t1", "t1", "t2", "t22"])),
    }
    return tables | {"templates": template(A=0, B=1, C=2), "edit_rules": rules}, [
        (1, "skip", "t1", 2, False),
        (2, "skip", "t1", 2, True),
        (3, "truncate", "t1", 0, False),
        (4, "cancel_like", "T_", 2, False),
    ]


@case
def removed_calls():
    rules = [
        *(rule("truncate", trip_id, 2) for trip_id in ("t", "u", "v1")),
        rule("cancel", "u"),
        rule("cancel_like", "V%"),
    ]
    tables = {
        "trip_heads": list(map(head, ["t", "u", "v1"])),
        "templates": template(A=0, B=1, C=2),
    }
    return tables | {"edit_rules": rules}, [
        ("t", 3, "C", EIGHT_AM_SEC + 120, EIGHT_AM_SEC + 120, 1, "truncate")
    ]


@case
def snapshot_changes():
    positions = [
        position_row(0),
        position_row(0, vehicle_id=2),
        position_row(60, service="0100"),
        position_row(60, vehicle_id=2, fix_index=1),
    ]
    return {"positions": positions}, [
        (at(0), 1, "appeared", None, 1, None, "100"),
        (at(0), 2, "appeared", None, 1, None, "100"),
        (at(60), 1, "reassigned", 1, 1, "100", "0100"),
        (at(60), 2, "vanished", 1, None, "100", None),
    ]


@case
def snapshot_health():
    first_snapshot = [
        position_row(-120, record_id=9),
        position_row(-120, record_id=9),
        position_row(-121, vehicle_id=2),
        position_row(0, vehicle_id=None),
    ]
    positions = [row | {"snapshot_at": at(0)} for row in first_snapshot] + [
        position_row(90_005, snapshot_at=at(90_000))
    ]
    return {"positions": positions}, [
        (at(0), 3, 1, 2, 1, 1, 121, None),
        (at(90_000), 1, 0, 1, 0, 0, -5, 90_000),
    ]


@case
def vehicle_dwells():
    speeds = {0: 0, 60: 0, 70: None, 80: 0, 139: 0, 440: 0, 740: 0}
    positions = [
        position_row_at(seconds, 0 if seconds < 400 else 5, speed_kmh=speed)
        for seconds, speed in speeds.items()
    ]
    stops = [
        stop("B", 0.4),
        stop("A", 0.4),
        stop("far", 5.5),
        stop("station", 5, location_type=1),
    ]
    return {"positions": positions, "stops": stops}, [
        (1, at(0), at(60), 2, "A"),
        (1, at(440), at(740), 2, None),
    ]


@case
def vehicle_daily_distance():
    positions = [
        position_row_at(21_599),
        position_row_at(21_600),
        position_row_at(21_900, 2),
        position_row_at(21_903, 3),
        position_row_at(22_203.5, 4),
    ]
    return {"positions": positions}, [
        (1, date(2017, 3, 5), 1, 0, 0, 0.0, 0.0),
        (1, date(2017, 3, 6), 4, 1, 1, approx(2 * STEP_M), 300.0),
    ]


@case
def estimate_accuracy():
    observations = [
        (0, 200, 900),
        (180, 60, 900),
        (200, 99, 901),
        (230, 61, 10),
        (411, 5, 5),
    ]
    estimates = [
        estimate_row(seconds, eta, distance1=distance_m)
        for seconds, eta, distance_m in observations
    ]
    return {"estimates": estimates}, [(1, "1", 7, at(0), 200, 240, 40)]


@case
def bunching_episodes():
    gaps = {0: 120, 300: 0, 360: 121, 420: 30, 721: 40}
    estimates = [
        estimate_row(s, 5, eta2_sec=5 + gap, destination1="Port", destination2="Port")
        for s, gap in gaps.items()
    ]
    episodes = [(0, 300, 2, 0), (420, 420, 1, 30), (721, 721, 1, 40)]
    return {"estimates": estimates}, [
        ("1", 7, at(start), at(end), *metrics) for start, end, *metrics in episodes
    ]


@case
def unserved_trips():
    start_events = [
        event("a", 1_000),
        event("a", 1_000, 11),
        event("b", 1_600, service=5),
        event("c", 1_601),
    ]
    return {
        "duty_schedule": start_events,
        "positions": [position_row(1_600, service="0100", fix_index=2)],
    }, [
        (5, "b", at(1_600), 0, 1, "unserved"),
        (100, "a", at(1_000), 1, 1, "served"),
        (100, "c", at(1_601), 0, 0, "not_polled"),
    ]


def four_timing_points():
    events = [
        event(trip_id, sched_sec, 5)
        for trip_id, sched_sec in zip("abcd", (30_000, 40_000, 50_000, 60_000))
    ]
    positions = [
        position_row_at(29_940),
        position_row_at(30_060),
        position_row_at(30_000, 2),
        position_row_at(40_900),
        position_row_at(49_819),
        position_row_at(59_820),
    ]
    return {
        "duty_schedule": events,
        "positions": positions,
        "stops": [stop("A", 0, stop_code=7)],
    }


@case
def schedule_adherence():
    passages = [("a", 30_000, -60), ("b", 40_000, 900), ("d", 60_000, -180)]
    return four_timing_points(), [
        (100, trip_id, 7, at(sched_sec), 1, 1, at(sched_sec + delay), delay)
        for trip_id, sched_sec, delay in passages
    ]


@case
def line_punctuality():
    return four_timing_points(), [
        (1, date(2017, 3, 6), 3, 1, 1, approx(1 / 3), 220.0, 900)
    ]


@case
def build_planner_graph():
    tables = {
        "map_elements": [
            *meridian_nodes(7),
            way(1, 0, 1, 404, 2, 3, 4),
            way(2, 3, 5, 4),
            way(3, 1, 6, layer="railway"),
        ],
        "stops": [stop("A", 2.25), stop("B", 7.3)],
        "trip_heads": [head("t"), head("u", template_id="U"), head("unlisted")],
        "trips": [trip("t"), trip("u", route_id=None)],
        "templates": template(A=0, B=5, C=4) + template("U", A=0, B=3),
    }
    walk_segments = [
        ("node:0", "node:2", 2),
        ("node:2", "node:3", 1),
        ("node:3", "node:4", 1),
        ("node:2", "stop:A", 0.25),
    ]
    edges = [
        (
            *endpoints,
            "street" if steps >= 1 else "link",
            approx(steps * STEP_M),
            None,
            None,
        )
        for a, b, steps in walk_segments
        for endpoints in ((a, b), (b, a))
    ]
    return tables, sorted(
        [*edges, ("stop:A", "stop:B", "ride", None, 180, 2)], key=lambda edge: edge[:2]
    )


@case
def match_estimates_to_trips():
    # Madrid is UTC+1 on this date, so the calls at B are scheduled for 07:05, 07:25 and 23:35 UTC.
    matches_by_eta = {
        25_500 - 1_800: ("t", -1_800),
        26_100: ("t", 600),
        26_700 + 1_801: None,
        84_900 + 1_800: ("n", 1_800),
    }
    tables = {
        "feeds": [{"route_prefix": "", "time_zone": "Europe/Madrid"}],
        "estimates": [
            estimate_row(0, eta, estimate_id=n) for n, eta in enumerate(matches_by_eta)
        ],
        "stops": [stop("B", 0, stop_code=7), stop("A", 0, stop_code=7)],
        "trip_heads": [
            head("t"),
            head("s", "8:20"),
            head("n", "24:30"),
            head("sunday", "8:10"),
        ],
        "trips": [*map(trip, "tsn"), trip("sunday", service_id="SU")],
        "templates": template(A=0, B=5),
        "landed_files": [MONDAY_CALENDAR],
    }
    calls = [
        (call[0], 2, date(2017, 3, 6), call[1]) if call else (None,) * 4
        for call in matches_by_eta.values()
    ]
    updates = [
        (at(0), f"trip_update_1_{n}", "1", at(eta).timestamp(), "B")
        for n, eta in enumerate(matches_by_eta)
    ]
    return tables, [update + call for update, call in zip(updates, calls)]


@case
def upsert_trip_sheets():
    latest_sheet = landed_csv_row("trips", "2,WD,b,,0", "3,WD,b,,0", snapshot_at=at(9))
    sheets = [latest_sheet, landed_csv_row("trips", "4,WD,b", "1,WD,c,,0", ",,d")]
    nulls = (None,) * 4
    return {"trips": list(map(trip, "abc")), "landed_files": sheets}, [
        ("a", "kept", "1", "WD", None, 0, *nulls),
        ("b", "updated", "2", "WD", None, 0, *nulls),
        ("c", "unchanged", "1", "WD", None, 0, *nulls),
        ("d", "inserted", *nulls, *nulls),
    ]


@case
def ingest_estimate_files():
    document = estimate_document(
        {}, {"ayto:paradaId": "x"}, {"ayto:fechActual": ""}, {"ayto:tiempo1": -1}
    )
    files = [
        document | {"path": "twice"},
        document | {"path": "twice"},
        landed_file_row("estimates", "json", "<html>"),
    ]
    validated = [
        (7, at(0), 60, "ok"),
        (None, at(0), 60, "no_key"),
        (7, None, 60, "no_time"),
        (7, at(0), -1, "no_eta"),
    ]
    expected = [
        (1, n, at(0), 1, "17", *fields, *[None] * 4, verdict)
        for n, (*fields, verdict) in enumerate(validated, 1)
    ]
    return {"landed_files": files}, expected


@case
def direct_trip_update_feed():
    document = estimate_document(
        {"ayto:destino1": "El PUERTO"}, {"ayto:tiempo1": 5}, {"dc:identifier": ""}
    )
    return {
        "landed_files": [
            document,
            estimate_document(),
            landed_file_row("estimates", "json", "{"),
        ],
        "edit_rules": [
            rule("variant", "17", phrase="puerto", hit_suffix="-2", miss_suffix="-1")
        ],
    }, [(1, "trip_update_17_1", "17-2", "7", at(60).timestamp(), "17")]


@case
def assemble_ways():
    nodes = [*meridian_nodes(2), node(7, 0.0, 0.0), node(8, None, None)]
    valid_ways = [
        way(1, 0, 7, 1, 404),
        way(1, 0, 7, 1, 404),
        way(2, 0, 1, 0, layer="railway"),
    ]
    south = "POINT(0.0000000 1.0000000)"
    north = "POINT(0.0000000 1.0010000)"
    return {
        "map_elements": [
            *nodes,
            *valid_ways,
            way(3, 0, 8),
            way(4, 0, 1, layer="building"),
        ]
    }, [
        (1, "highway", "main", None, 2, south, north, False, approx(STEP_M)),
        (2, "railway", "main", None, 3, south, south, True, approx(2 * STEP_M)),
    ]


@case
def clip_map_to_box():
    feed = {
        "route_prefix": "",
        "time_zone": "UTC",
        "west": -1.0,
        "south": 1.0,
        "east": 0.0,
        "north": 1.001,
    }
    ways = [way(1, 1, 2, 8), way(2, 2, 3)]
    routes = [relation(9, 1), relation(8, 2), relation(7, 0)]
    return {
        "feeds": [feed],
        "map_elements": [*meridian_nodes(4), node(8, None, None), *ways, *routes],
    }, [
        ("node", 0, "inside"),
        ("node", 1, "inside"),
        ("node", 2, "completes"),
        ("node", 8, "completes"),
        ("relation", 9, "member"),
        ("way", 1, "touches"),
    ]


@case
def street_network_components():
    roads = [way(1, 0, 1, 404), way(2, 2, 3, 404), way(3, 4, 5, 405), way(5, 3, 405)]
    return {
        "map_elements": [*meridian_nodes(6), *roads, way(4, 1, 4, layer="railway")]
    }, [
        (1, "highway", 1, 2),
        (2, "highway", 1, 2),
        (3, "highway", 3, 1),
        (4, "railway", 4, 1),
    ]


@case
def relation_line_refs():
    tags = [{"k": "ref", "v": "5"}, {"k": "ref", "v": "6"}, {"k": "route", "v": "bus"}]
    return {
        "map_elements": [
            relation(9, 1, 1, 404) | {"tags": tags},
            relation(8, 1),
            relation(8, 1),
            relation(7),
        ],
        "route_relations": [
            {"shape_id": shape_id, "relation_id": 9}
            for shape_id in ("a", "a", "b", None)
        ],
    }, [(8, None, None, 1, 0), (9, "5", "bus", 3, 2)]


REVERSED_WAYS_MAP = [
    *meridian_nodes(4),
    way(1, 1, 0),
    way(2, 2, 1),
    way(3, 3, 2),
    relation(9, 1, 2, 404, 3, 405),
]


@case
def orient_route_ways():
    return {"map_elements": REVERSED_WAYS_MAP}, [
        (9, 1, 1, True, 1.0, 0.0, 1.001, 0.0),
        (9, 2, 2, True, 1.001, 0.0, 1.002, 0.0),
        (9, 4, 3, False, 1.003, 0.0, 1.002, 0.0),
    ]


@case
def route_breaks():
    return {"map_elements": REVERSED_WAYS_MAP}, [(9, 4, 3, 2, 1, approx(STEP_M))]


@case
def merge_route_lines():
    return {
        "map_elements": [
            *meridian_nodes(5),
            way(1, 0, 1),
            way(2, 1, 2),
            way(3, 3, 4),
            relation(9, 1, 404, 2, 3),
        ]
    }, [
        (
            9,
            1,
            1,
            2,
            3,
            "LINESTRING(0.0000000 1.0000000, 0.0000000 1.0010000, 0.0000000 1.0020000)",
        ),
        (9, 2, 4, 1, 2, "LINESTRING(0.0000000 1.0030000, 0.0000000 1.0040000)"),
    ]


@case
def build_shapes_legacy():
    return {
        "map_elements": [
            *meridian_nodes(12),
            way(1, 0, 10),
            way(2, 11, 10),
            relation(9, 1, 2),
        ],
        "route_relations": [{"shape_id": "S", "relation_id": 9}],
    }, [("S", 1.0, 0.0, 1, 0), ("S", 1.01, 0.0, 2, 1113)]


@case
def read_route_lists():
    route_list_file = landed_file_row(
        "route_relations", "csv", '\ufeffs1,"A, B",9\r\n\r\ns2,,9\ns3,C,x'
    )
    return {"landed_files": [route_list_file]}, [
        (1, 1, "s1", "A, B", 9, True),
        (1, 2, "s2", None, 9, False),
        (1, 3, "s3", "C", None, False),
    ]


@case
def build_trips():
    trips = [
        trip(trip_id, trip_headsign="Own")
        for trip_id in ("a", "a", "A", "Night1", "night", None)
    ]
    headsign_rules = [
        rule("headsign", "a", phrase=phrase) for phrase in ("First", "Last", None)
    ]
    return {
        "trips": trips,
        "edit_rules": [
            rule("cancel", "A"),
            rule("cancel_like", "nIGHT_"),
            *headsign_rules,
        ],
    }, [
        (1, "1", "WD", "a", "Last", 0, None, None, None),
        (2, "1", "WD", "a", "Last", 0, None, None, None),
        (5, "1", "WD", "night", "Own", 0, None, None, None),
    ]


@case
def repair_templates():
    offsets = [(1, "0:02"), (1, "0:00"), (1, "x"), (2, "x"), (None, "0:01")]
    rows = [
        {"stop_sequence": sequence, "offset_time": time, "original_time": "0:07"}
        for sequence, time in offsets
    ]
    return {"templates": rows}, [
        (1, None, 1, None, 0, 0, 0, True),
        (2, None, 1, None, 0, 420, None, False),
        (3, None, 1, None, 0, 0, 0, True),
        (4, None, 2, None, None, 420, None, False),
        (5, None, None, None, 60, 420, None, False),
    ]


@case
def expand_stop_times():
    heads = [
        head("t", "23:59", stop_headsign="H"),
        head("t", "23:59"),
        head("alone", template_id=None),
        head(None),
    ]
    return {"trip_heads": heads, "templates": template(A=5, B=2)}, [
        ("alone", 1, "A", EIGHT_AM_SEC, EIGHT_AM_SEC, None, True),
        ("t", 1, "A", 86_340, 86_340, "H", True),
        ("t", 2, "B", 86_460, 86_460, None, False),
    ]


@case
def remap_stop_sequences():
    remap_rules = [
        rule("remap", "t", old, new) for old, new in ((4, 3), (3, 2), (3, 1), (3, None))
    ]
    return {
        "trip_heads": [head("t")],
        "templates": template(A=0, B=1, C=2, D=3, E=4),
        "edit_rules": [
            rule("truncate", "t", 4),
            rule("skip", "t", 2, 2),
            rule("cancel", "t"),
            *remap_rules,
        ],
    }, [
        ("t", 1, 1, "A", EIGHT_AM_SEC, EIGHT_AM_SEC, True),
        ("t", 3, 1, "C", EIGHT_AM_SEC + 120, EIGHT_AM_SEC + 120, True),
        ("t", 4, 3, "D", EIGHT_AM_SEC + 180, EIGHT_AM_SEC + 180, False),
    ]


@case
def build_stop_times_legacy():
    calls = [
        ("23:59:00", "A", 1),
        ("24:01:00", "B", 2),
        ("24:01:19", "C", 3),
        ("24:01:19", "D", 4),
    ]
    return {
        "trip_heads": [head("t", "23:59"), head("skipped")],
        "templates": template(A=0, B=2, C=2, D=2),
        "edit_rules": [rule("truncate", "t", 2), rule("skip", "skipped", 1, 1)],
    }, [
        ("t", time, time, stop_id, sequence, None, None, None, None)
        for time, stop_id, sequence in calls
    ]


@case
def match_trips_local_time():
    winter_position = position_row(7 * 3600)
    summer_position = position_row(21 * 86_400 + 7 * 3600)
    return {
        "feeds": [{"route_prefix": "", "time_zone": "Europe/Paris"}],
        "positions": [winter_position, summer_position, position_row(7 * 3600 - 1)],
        "duty_schedule": [
            event("eight", EIGHT_AM_SEC),
            event("nine", EIGHT_AM_SEC + 3600),
        ],
    }, [
        (1, 1, "eight", 3, EIGHT_AM_SEC, 0, EIGHT_AM_SEC),
        (2, 1, "nine", 3, EIGHT_AM_SEC + 3600, 0, EIGHT_AM_SEC + 3600),
    ]


@case
def off_route_positions():
    near_midpoint = position_row(EIGHT_AM_SEC, lon=0.0008, lat=1.005)
    past_endpoint = position_row_at(EIGHT_AM_SEC + 60, 10)
    return {
        "map_elements": [*meridian_nodes(10), way(1, 0, 9), relation(9, 1)],
        "route_relations": [{"shape_id": "S", "relation_id": 9}],
        "trips": [trip("t", shape_id="S"), trip("t", shape_id="other")],
        "duty_schedule": [event("t", EIGHT_AM_SEC)],
        "positions": [near_midpoint, past_endpoint],
    }, [(2, 1, at(EIGHT_AM_SEC + 60), "t", "S", approx(STEP_M))]


@case
def speed_grid():
    speeds = [(0, 0.0), (0, 50.0), (60, 120.0), (120, 121.0), (180, -1.0)]
    fixes = [
        position_row(seconds, lon=-0.001, lat=0.001, speed_kmh=speed)
        for seconds, speed in speeds
    ]
    return {"positions": [*fixes, position_row(240, lat=85.1, speed_kmh=9.0)]}, [
        (-1, 0, 2, 1, 60.0, 0.5)
    ]


@case
def realtime_static_mismatches():
    return {
        "positions": [position_row(EIGHT_AM_SEC), position_row(EIGHT_AM_SEC + 60)],
        "duty_schedule": [event("t", EIGHT_AM_SEC)],
        "estimates": [estimate_row(0, 60, line="N2")],
        "trips": [trip("t")],
        "edit_rules": [rule("cancel", "t")],
        "stops": [stop("7", 0)],
        "landed_files": [landed_csv_row("routes", "1", "n2")],
    }, [
        ("trip_updates", "route_id", "N2", 1, at(0), at(0)),
        (
            "vehicle_positions",
            "trip_id",
            "t",
            2,
            at(EIGHT_AM_SEC),
            at(EIGHT_AM_SEC + 60),
        ),
    ]


@case
def merge_fix_history():
    duplicates = [
        position_row_at(0, snapshot_at=at(120)),
        position_row_at(0, 5, snapshot_at=at(60), speed_kmh=9.0, fix_index=1),
    ]
    invalid_rows = [position_row(5, lat=91.0), position_row(5, vehicle_id=None)]
    return {"positions": duplicates + invalid_rows}, [
        (1, at(0), 1, 1, "100", 1.0, 0.0, None, at(60), at(120))
    ]


@case
def replace_current_snapshot():
    latest_snapshot = [
        position_row_at(60, record_id=5),
        position_row_at(60, record_id=5),
        position_row_at(60, record_id=6, vehicle_id=None, fix_index=1),
    ]
    return {
        "positions": [*latest_snapshot, position_row_at(0, vehicle_id=2, record_id=7)]
    }, [
        (5, at(60), 1, 0, 1, "100", 1.0, 0.0, at(60)),
        (6, at(60), None, 1, 1, "100", 1.0, 0.0, at(60)),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("worked")


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_case(name):
        job = get_all_jobs()[name]
        out_dir_args = [f"{folder}/out"] * ("out_dir" in job.__annotations__)
        return values(
            job(
                spark, write_inputs(folder / name, **CASES[name]()[0]), *out_dir_args
            ).drop("feed_id")
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in CASES}


@pytest.fixture
def written(spark, folder, results):
    return lambda path, *columns: values(
        spark.read.parquet(f"{folder}/out/{path}"), *columns
    )


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(name, results):
    assert results[name].result() == CASES[name]()[1]


def test_writes_merged_trips_and_ingested_estimates(written):
    assert written("sheets/merged_trips", "trip_id", "route_id") == [
        ("a", "1"),
        ("b", "2"),
        ("c", "1"),
        ("d", None),
    ]
    assert written("archive/estimates", "record_no", "eta1_sec") == [(1, 60)]
    assert written("quarantine/estimates", "verdict") == [
        ("broken_file",),
        ("no_eta",),
        ("no_key",),
        ("no_time",),
    ]


def test_writes_one_message_per_valid_document(written):
    payloads = written("direct/trip_updates", "file_id", "payload")
    assert {
        file_id: len(FeedMessage.FromString(payload).entity)
        for file_id, payload in payloads
    } == {1: 1, 2: 0}
    assert written("quarantine/direct_trip_updates", "file_id", "verdict") == [
        (1, "no_key"),
        (3, "broken_file"),
    ]


def test_writes_graph_vertices_ride_times_and_unlinked_stops(written):
    assert written("graph/unlinked_stops", "stop_id") == [("B",)]
    vertices = written("graph/vertices", "vertex_id", "lat")
    assert vertices[3:] == [("node:4", 1.004), ("stop:A", 1.00225), ("stop:B", 1.0073)]
    ride_times = written(
        "graph/ride_times",
        "trip_id",
        "service_id",
        "to_id",
        "departure_sec",
        "arrival_sec",
    )
    assert ride_times == [
        ("t", "WD", "stop:B", EIGHT_AM_SEC, EIGHT_AM_SEC + 300),
        ("u", "WD", "stop:B", EIGHT_AM_SEC, EIGHT_AM_SEC + 180),
    ]
