"""Tests that estimate-to-trip matching increases task count rather than task size as the archive grows."""

import re
from datetime import timedelta

from routeloom.operators import planner
from routeloom.operators.timetable import Timetable
from routeloom.plans.planner import match_estimates_to_trips
from routeloom.plans.planner_sql import MATCH_ESTIMATES_TO_TRIPS
from tests.comparison import assert_same_rows, recorded_plans, run_sql, values
from tests.inputs import MONDAY


def test_calendar_is_not_broadcast_and_partitions_scale_with_row_count(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(planner, "_ROWS_PER_TASK", 50, raising=False)
    with recorded_plans() as plans:
        matched = match_estimates_to_trips(spark, small_dir)
    assert not re.search(
        r"BroadcastHashJoin \[feed_id#\d+, service_id#", "".join(plans)
    )
    assert (
        int(re.search(r"Exchange hashpartitioning\(.*hour#\d+L, (\d+)\)", plans[-1])[1])
        > 8
    )
    assert_same_rows(matched.toArrow(), run_sql(small_dir, MATCH_ESTIMATES_TO_TRIPS))


def test_arrivals_are_shuffled_once_for_matching_and_writing(
    spark, small_dir, as_if_large
):
    with recorded_plans() as plans:
        match_estimates_to_trips(spark, small_dir)
    assert not re.search(r"Exchange .*(arrival_epoch#|REBALANCE)", "".join(plans))
    assert len(re.findall(r"Exchange rangepartitioning\(feed_id#", plans[-1])) == 1


def test_match_arrivals_handles_ties_duplicates_and_nulls(spark, table):
    monday = MONDAY.date()
    midnight = int(MONDAY.timestamp())
    sunday = monday - timedelta(days=1)
    scheduled = [
        ("b", 1, 7_000),
        ("a", 2, 7_000),
        ("a", 3, 7_000),
        ("c", 1, 8_000),
        ("night", 1, 86_500),
    ]
    unmatched = (None,) * 4
    cases = [
        (("R", 7, 6_999), ("S", "a", 2, monday, -1)),
        (("R", 7, 7_000), ("S", "a", 2, monday, 0)),
        (("R", 7, 7_500), ("S", "a", 2, monday, 500)),
        (("R", 7, 7_500), ("S", "a", 2, monday, 500)),
        (("R", 8, 7_501), ("S", "c", 1, monday, -499)),
        (("R", 7, 9_800), ("S", "c", 1, monday, 1_800)),
        (("R", 7, 9_801), ("S", *unmatched)),
        (("R", 7, -1_700), ("S", "night", 1, sunday, -1_800)),
        (("R", 7, -1_701), ("S", *unmatched)),
        (("R", 7, 86_400 + 7_000), ("S", *unmatched)),
        (("R", 7, None), ("S", *unmatched)),
        ((None, 7, 7_000), ("S", *unmatched)),
        (("R", None, 7_000), (None, *unmatched)),
        (("R", 9, 7_000), (None, *unmatched)),
        (("R", 10, 7_000), (None, *unmatched)),
    ]
    arrivals = spark.createDataFrame(
        [
            ("f", n, route, code, sec and midnight + sec)
            for n, ((route, code, sec), _) in enumerate(cases)
        ],
        "feed_id string, n int, route_id string, stop_code bigint, arrival_epoch bigint",
    )
    calls = spark.createDataFrame(
        [("f", trip, sequence, "S", sec, sec) for trip, sequence, sec in scheduled],
        "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_sec int, departure_sec int",
    )
    stop_codes = [("S", 7), ("T", 7), ("S", 8), (None, 9), ("S", None)]
    stops = table(
        "stops", *({"stop_id": stop, "stop_code": code} for stop, code in stop_codes)
    )
    trips = table(
        "trips",
        *(
            {"trip_id": trip, "route_id": "R", "service_id": "D"}
            for trip in [*"abc", "night"]
        ),
    )
    days = spark.createDataFrame(
        [("f", "D", sunday), ("f", "D", monday)],
        ["feed_id", "service_id", "service_date"],
    )
    matched = planner.match_arrivals(
        arrivals, stops, Timetable.of(calls), trips, days, table("feeds")
    )
    actual = values(
        matched, "n", "stop_id", "trip_id", "stop_sequence", "service_date", "delay_sec"
    )
    assert actual == [(n, *expected) for n, (_, expected) in enumerate(cases)]
