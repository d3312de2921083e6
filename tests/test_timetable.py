"""Tests for timetable expansion and edit rules, using hand-computed expected results."""

import random
import re

import pytest

from routeloom.operators import edits, timetable
from routeloom.sinks.gtfs import project_gtfs
from tests.comparison import group_rows, records, values
from tests.inputs import rule


def head(trip_id, time, **overrides):
    defaults = {"stop_id": "A", "stop_sequence": 1, "template_id": "T"}
    return {
        **defaults,
        "trip_id": trip_id,
        "arrival_time": time,
        "departure_time": time,
        **overrides,
    }


def template(*offsets):
    return [
        {
            "template_id": "T",
            "stop_sequence": n + 1,
            "stop_id": "ABCDEFGH"[n],
            "offset_time": offset,
        }
        for n, offset in enumerate(offsets)
    ]


EIGHT_STOPS = template(*(f"0:0{minute}" for minute in range(8)))


@pytest.fixture
def build(table):
    def run(heads, templates, rules=(), compat=False):
        inputs = (
            table("trip_heads", *heads),
            table("templates", *templates),
            table("edit_rules", *rules),
        )
        return project_gtfs(
            timetable.build_stop_times(*inputs, compat=compat), "stop_times"
        )

    return run


def test_heads_expand_past_midnight_and_preserve_attributes(build):
    heads = [
        head("late", "23:50:00", stop_headsign="X"),
        head("late", "23:50", stop_headsign="repeated"),
        head("lone", "08:00", template_id=None),
        head("odd", "09:00", stop_id="Z"),
        head("unread", "#REF!"),
        head(None, "10:00"),
        head("unsequenced", "10:00", stop_sequence=None),
    ]
    calls = build(heads, template("00:01:00", "00:05:00", "00:20:00"))
    assert values(
        calls, "trip_id", "stop_sequence", "stop_id", "arrival_time", "stop_headsign"
    ) == [
        ("late", 1, "A", "23:50:00", "X"),
        ("late", 2, "B", "23:55:00", None),
        ("late", 3, "C", "24:10:00", None),
        ("lone", 1, "A", "08:00:00", None),
        ("odd", 1, "A", "09:00:00", None),
        ("odd", 1, "Z", "09:00:00", None),
        ("odd", 2, "B", "09:05:00", None),
        ("odd", 3, "C", "09:20:00", None),
        ("unread", 1, "A", None, None),
        ("unread", 2, "B", None, None),
        ("unread", 3, "C", None, None),
    ]


def test_trips_share_model_only_if_identical_except_for_start_time(table):
    heads = table(
        "trip_heads",
        head("a", "08:00"),
        head("b", "07:30"),
        head("dwells", "09:00", departure_time="09:01"),
        head("edited", "10:00"),
        head("signed", "11:00", stop_headsign="X"),
        head("twice", "12:00"),
        head("twice", "12:05"),
        head("elsewhere", "08:00", feed_id="g"),
    )
    edited_trips = edits.get_targeted_trips(
        table("edit_rules", rule("skip", "edited"), rule("skip", "gone")), "skip"
    )
    trips = records(
        timetable.assign_models(timetable.parse_head_times(heads), edited_trips).filter(
            "is_first"
        )
    )
    model_groups = [
        sorted((trip["trip_id"], trip["shift_sec"] / 3600) for trip in group)
        for group in group_rows(trips, "feed_id", "model_id").values()
    ]
    singletons = [
        ("dwells", 3),
        ("edited", 0),
        ("elsewhere", 2),
        ("signed", 5),
        ("twice", 0),
    ]
    assert sorted(model_groups) == [
        [("a", 2), ("b", 1.5)],
        *([trip] for trip in singletons),
    ]


@pytest.mark.parametrize(
    ("compat", "arrivals", "departures"),
    [
        (
            False,
            ["08:00:00", "08:00:19", "08:00:38"],
            ["08:01:00", "08:01:19", "08:01:38"],
        ),
        (
            True,
            ["08:00:00", "08:00:19", "08:00:19"],
            ["08:01:00", "08:00:19", "08:00:19"],
        ),
    ],
)
def test_tied_arrivals_are_spread_within_the_minute(
    build, compat, arrivals, departures
):
    calls = build(
        [head("t", "08:00", departure_time="08:01")],
        template("0:00", "0:00", "0:00"),
        compat=compat,
    )
    assert values(calls, "stop_sequence", "arrival_time", "departure_time") == list(
        zip([1, 2, 3], arrivals, departures)
    )


def test_wrapped_times_roll_past_midnight_unless_trip_starts_after_midnight(spark):
    cases = {
        (85800, 600): 87000,
        (85800, 21599): 107999,
        (85800, 21600): 21600,
        (1800, 2700): 2700,
    }
    rows = [
        ("f", str(times), n + 1, sec, sec)
        for times in cases
        for n, sec in enumerate(times)
    ]
    calls = spark.createDataFrame(
        rows, ["feed_id", "trip_id", "stop_sequence", "arrival_sec", "departure_sec"]
    )
    adjusted_calls = timetable.roll_past_midnight(calls).filter("stop_sequence = 2")
    assert dict(values(adjusted_calls, "trip_id", "departure_sec")) == {
        str(times): sec for times, sec in cases.items()
    }


def test_edits_use_template_sequences_and_renumber_stops(build):
    rules = [
        rule("truncate", "short", 6),
        rule("truncate", "short", 5),
        rule("skip", "express", 3, 4),
        rule("skip", "express", 3, 4),
        rule("skip", "whole", 2),
        rule("truncate", "whole", 1, feed_id="g"),
        rule("cancel", "gone"),
        rule("cancel_like", "R1%OUT"),
    ]
    heads = [
        head(trip_id, "08:00")
        for trip_id in ("short", "express", "whole", "gone", "r1-0700-out")
    ]
    assert values(
        build(heads, EIGHT_STOPS, rules), "trip_id", "stop_sequence", "stop_id"
    ) == [
        (trip, n, stop)
        for trip, stops in {
            "express": "ABEFGH",
            "short": "ABCDE",
            "whole": "ABCDEFGH",
        }.items()
        for n, stop in enumerate(stops, 1)
    ]


def test_legacy_edits_apply_only_to_trip_heads(build):
    rules = [rule("truncate", "short", 5), rule("skip", "headless", 1, 1)]
    calls = build(
        [head("short", "08:00"), head("headless", "08:00")],
        EIGHT_STOPS,
        rules,
        compat=True,
    )
    assert values(calls.groupBy("trip_id").count()) == [("short", 8)]


def test_remaps_apply_simultaneously_and_last_rule_takes_precedence(spark, table):
    calls = spark.createDataFrame(
        [("f", "t", n, stop) for n, stop in enumerate("ABC", 1)],
        ["feed_id", "trip_id", "stop_sequence", "stop_id"],
    )
    mappings = [(1, 9), (1, 2), (2, 3), (1, None)]
    remapped = edits.remap_stop_sequence(
        calls, table("edit_rules", *(rule("remap", "t", *m) for m in mappings))
    )
    assert values(remapped, "stop_id", "stop_sequence") == [
        ("A", 2),
        ("B", 3),
        ("C", 3),
    ]


def test_publish_trips_keeps_duplicates_and_applies_last_headsign(table):
    trips = table(
        "trips",
        *(
            {"trip_id": trip_id, "trip_headsign": " own "}
            for trip_id in ("a", "a", "b", "c", None)
        ),
    )
    rules = [
        rule("headsign", "a", phrase=phrase) for phrase in ("first", "last", None)
    ] + [rule("cancel", "c")]
    published = edits.publish_trips(trips, table("edit_rules", *rules))
    assert values(published, "trip_id", "trip_headsign") == [
        ("a", "last"),
        ("a", "last"),
        ("b", " own "),
    ]


def test_cancel_pattern_lookup_matches_brute_force(table):
    rng = random.Random(3)
    ids = {
        "".join(rng.choices("abABéÉ\\.\n🚌", k=rng.randrange(30))) for _ in range(200)
    }
    patterns = ["", "%", "_", "%_%"] + [
        "".join(
            rng.choices([char, char.swapcase(), "_", "%"], [20, 2, 1, 2])[0]
            for char in trip_id
        )
        for trip_id in sorted(ids)
    ]

    def matches_pattern(trip_id, pattern):
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        return re.fullmatch(regex, trip_id, re.ASCII | re.IGNORECASE | re.DOTALL)

    matches = edits.match_cancel_patterns(
        table("trips", *({"trip_id": trip_id} for trip_id in ids)),
        table("edit_rules", *(rule("cancel_like", pattern) for pattern in patterns)),
    )
    expected = sorted(
        (n, t)
        for n, pattern in enumerate(patterns, 1)
        for t in ids
        if matches_pattern(t, pattern)
    )
    assert values(matches, "rule_id", "trip_id") == expected
