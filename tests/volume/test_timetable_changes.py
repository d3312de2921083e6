"""Tests that timetable comparison shuffles narrow rows."""

import re

from routeloom.operators.audits import find_changed_trips
from routeloom.operators.timetable import CALL, Timetable
from tests.comparison import physical_plan, values


def test_compares_calls_on_numeric_trip_key_unique_across_feeds(spark):
    def build_timetable(end_times_by_feed):
        calls = [
            (feed, "t", seq, "A", sec, sec)
            for feed, end in end_times_by_feed.items()
            for seq, sec in ((1, 0), (2, end))
        ]
        return Timetable.of(spark.createDataFrame(calls, CALL))

    changed_df = find_changed_trips(
        build_timetable({"f": 60, "g": 90, "h": 30}),
        build_timetable({"f": 90, "g": 60, "h": 30}),
    )
    assert re.search(
        r"Exchange hashpartitioning\(trip_id#\d+L, stop_sequence#",
        physical_plan(changed_df),
    )
    counts = values(
        changed_df, "feed_id", "trip_id", "kept_calls", "removed_calls", "added_calls"
    )
    assert counts == [("f", "t", 1, 1, 1), ("g", "t", 1, 1, 1)]
