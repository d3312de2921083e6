"""Test that journey results are independent of how the network is partitioned into districts."""

import random

import pytest

from routeloom.operators import journeys
from routeloom.operators.stops import get_station_platforms
from routeloom.plans.service import build_valid_timetable, read_trip_details
from routeloom.plans.service_sql import EARLIEST_ARRIVALS, FEWEST_RIDES
from routeloom.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.inputs import write_inputs


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write a network with cycles, duplicate stop sequences, unknown stops and non-monotonic times."""
    rng = random.Random(12)
    stop_ids = [f"s{n}" for n in range(60)]
    templates = [
        {
            "template_id": f"T{line}",
            "stop_sequence": n - (rng.random() < 0.02),
            "stop_id": rng.choice([*stop_ids, None]),
            "offset_time": f"0:{5 * n + rng.randrange(-4, 5):02}",
        }
        for line in range(30)
        for n in range(1, 7)
    ]
    trip_heads = [
        {
            "trip_id": f"t{n}",
            "template_id": f"T{n % 30}",
            "stop_sequence": 1,
            "stop_id": templates[n % 30 * 6]["stop_id"],
            "arrival_time": f"{hour}:{minute:02}",
            "departure_time": f"{hour}:{minute + n % 2:02}",
        }
        for n in range(240)
        for hour, minute in [(rng.randrange(7, 11), rng.randrange(59))]
    ]
    return write_inputs(
        tmp_path_factory.mktemp("tangled"),
        stops=[
            {"stop_id": stop_id, "parent_station": f"P{n // 2}"}
            for n, stop_id in enumerate(["x", *stop_ids[:19]])
        ],
        trips=[
            {
                "trip_id": trip_head["trip_id"],
                "service_id": rng.choice(["WD", "WD", "SU", None]),
            }
            for trip_head in trip_heads
        ],
        templates=templates,
        trip_heads=trip_heads,
    )


@pytest.fixture
def platforms(spark, tangled_dir, monkeypatch):
    """Return station platforms, with limits lowered to force multiple tasks and small search batches."""
    monkeypatch.setattr(journeys, "_WORK_PER_LANE", 400)
    monkeypatch.setattr(journeys, "_CELLS_IN_MEMORY", 100)
    return get_station_platforms(read_table(spark, tangled_dir, "stops"))


def test_fewest_rides_are_exact_across_partitions(spark, tangled_dir, platforms):
    actual_df = journeys.fewest_rides(
        platforms, read_table(spark, tangled_dir, "templates"), district_size=11
    )
    assert_same_rows(actual_df.toArrow(), run_sql(tangled_dir, FEWEST_RIDES))


def test_earliest_arrivals_are_exact_across_partitions(spark, tangled_dir, platforms):
    timetable_df = build_valid_timetable(spark, tangled_dir)
    trips_df = read_trip_details(spark, tangled_dir)
    expected = run_sql(tangled_dir, EARLIEST_ARRIVALS)
    assert expected.num_rows > 300
    assert_same_rows(
        journeys.find_earliest_arrivals(
            platforms, timetable_df, trips_df, district_size=11
        ).toArrow(),
        expected,
    )
