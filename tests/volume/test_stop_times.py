"""Tests that stop times are built with minimal shuffles and exploded as late as possible."""

import re

import pytest

from routeloom.operators import timetable
from routeloom.operators.timetable import CALL
from routeloom.plans.timetable import published_timetable
from routeloom.sinks.gtfs import STOP_TIME_ORDER, sort_for_export
from routeloom.workspace import stage
from tests.comparison import physical_plan, recorded_plans, records, values


def test_merging_calls_and_spreading_ties_share_one_shuffle(
    spark, small_dir, as_if_large
):
    with recorded_plans() as plans:
        published_timetable(spark, small_dir).transform(stage)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(feed_id#\d+, trip_id#\d+, (?!seq1)\D",
                "".join(plans),
            )
        )
        == 1
    )


@pytest.mark.parametrize("longest_list", [12, 1_000])
def test_trips_are_range_partitioned_before_calls_are_exploded(
    spark, small_dir, monkeypatch, longest_list
):
    monkeypatch.setattr(timetable, "_MAX_LISTED_CALLS", longest_list)
    published = published_timetable(spark, small_dir).transform(stage)
    ordered = sort_for_export(
        published.in_trip_ranges(STOP_TIME_ORDER), "stop_times", in_ranges=True
    )
    assert "Generate inline" in physical_plan(ordered).partition("Exchange")[0]
    assert records(ordered.select(*CALL)) == records(
        sort_for_export(published.calls(), "stop_times").select(*CALL)
    )


def test_template_rows_are_shuffled_once_and_only_duplicates_are_dropped(
    table, as_if_large
):
    rows = [
        ("T", 2, "B", "0:05"),
        ("T", 2, "B", "0:06"),
        ("T", 2, None, None),
        ("T", None, "C", "0:09"),
    ]
    rows += [*rows, ("T", 2, "B", "00:05:00"), (None, 2, "B", "0:05")]
    columns = ["template_id", "stop_sequence", "stop_id", "offset_time"]
    templates = table("templates", *(dict(zip(columns, row)) for row in rows))
    heads = table(
        "trip_heads",
        *(
            {"trip_id": "t", "template_id": t, "arrival_time": "1:00"}
            for t in ("T", "T", None)
        ),
    )
    calls = timetable.expand_stop_times(timetable.parse_head_times(heads), templates)
    assert not re.search(r"Exchange .*offset_sec#", physical_plan(calls))
    assert values(calls, "stop_sequence", "stop_id", "arrival_sec") == [
        (2, None, None),
        (2, "B", 3900),
        (2, "B", 3960),
    ]
