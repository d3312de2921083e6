"""Tests for shuffle volume in timed connections.

Each trip is shuffled once per lane (a bucket of stops), and each call at a skewed stop is shuffled once.
Arrivals and departures share the same shuffle.
"""

import re

import pytest
from pyspark.sql import functions as F

from routeloom.operators import service
from routeloom.plans.service import timed_connections
from routeloom.plans.service_sql import TIMED_CONNECTIONS
from tests.comparison import assert_same_rows, physical_plan, run_sql, values
from tests.inputs import write_inputs


def test_arrivals_and_departures_share_one_shuffle(spark, small_dir, as_if_large):
    connections = timed_connections(spark, small_dir)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*slot#", physical_plan(connections)
            )
        )
        == 1
    )
    assert_same_rows(connections.toArrow(), run_sql(small_dir, TIMED_CONNECTIONS))


def test_trips_are_partitioned_by_lane_before_calls_are_exploded(
    spark, small_dir, monkeypatch, as_if_large
):
    monkeypatch.setattr(service, "_CALLS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(service, "_CALLS_PER_LANE", 25, raising=False)
    connections = timed_connections(spark, small_dir)
    downstream_plan, _, shuffle_plan = physical_plan(connections).partition("Exchange ")
    assert "Generate inline(calls#" in downstream_plan
    assert (
        int(
            re.match(
                r"hashpartitioning\(feed_id#\d+, lane#\d+L, (\d+)\)", shuffle_plan
            )[1]
        )
        > 8
    )
    assert_same_rows(connections.toArrow(), run_sql(small_dir, TIMED_CONNECTIONS))


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Write three all-day routes that share one hub and meet pairwise elsewhere, including null and duplicate IDs."""
    patterns = {
        "1": ["A", "hub", "B", "A"],
        "2": ["B", "hub", None, "C"],
        "3": ["D", "C", "hub", "E"],
    }
    departures = [
        (route, f"{hour}:{minute}{route}")
        for route in patterns
        for hour in range(5, 26)
        for minute in (0, 5)
    ]
    trips = [
        {"trip_id": time, "route_id": route, "service_id": "WD"}
        for route, time in departures
    ]
    heads = [
        {"trip_id": time, "arrival_time": time, "departure_time": time}
        | {"template_id": route, "stop_id": patterns[route][0], "stop_sequence": 1}
        for route, time in departures
    ]
    for n, column in enumerate(["trip_id", "route_id", "service_id"]):
        trips[n][column] = None
    for n, column in enumerate(
        ["trip_id", "arrival_time", "template_id", "stop_id"], 50
    ):
        heads[n][column] = None
    return write_inputs(
        tmp_path_factory.mktemp("hub"),
        trips=[*trips, trips[9], trips[10] | {"route_id": "3"}],
        trip_heads=[*heads, heads[9], heads[11] | {"template_id": "3"}],
        templates=[
            {
                "template_id": route,
                "stop_sequence": n + 1,
                "stop_id": stop,
                "offset_time": f"0:{4 * n:02}",
            }
            for route, stops in patterns.items()
            for n, stop in enumerate(stops)
        ],
    )


@pytest.mark.parametrize("calls_per_task", [100, 100_000])
def test_nulls_and_duplicates_match_sql_with_and_without_skew_handling(
    spark, hub_dir, monkeypatch, calls_per_task
):
    monkeypatch.setattr(service, "_CALLS_PER_TASK", calls_per_task, raising=False)
    monkeypatch.setattr(service, "_CALLS_PER_LANE", calls_per_task // 4, raising=False)
    assert_same_rows(
        timed_connections(spark, hub_dir).toArrow(), run_sql(hub_dir, TIMED_CONNECTIONS)
    )


def test_skewed_stop_is_split_across_partitions(spark, hub_dir, monkeypatch):
    monkeypatch.setattr(service, "_CALLS_PER_TASK", 100, raising=False)
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    connections = timed_connections(no_coalesce_session, hub_dir).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        len(
            {
                task
                for stop, task in values(connections, "stop_id", "task")
                if stop == "hub"
            }
        )
        > 3
    )
