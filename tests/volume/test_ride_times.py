"""Tests that the planner graph's ride times are exploded only at write time."""

from routeloom.plans.planner import build_planner_graph
from tests.comparison import recorded_plans, values


def test_ride_times_are_not_shuffled_and_cover_every_trip(spark, small_dir, tmp_path):
    with recorded_plans() as plans:
        edges = build_planner_graph(spark, small_dir, str(tmp_path))
    assert any(
        "Generate inline(calls" in plan.partition("Exchange")[0] for plan in plans
    )
    edge_key = ["feed_id", "from_id", "to_id"]
    rides = (
        spark.read.parquet(f"{tmp_path}/graph/ride_times")
        .select(*edge_key, "trip_id")
        .distinct()
    )
    assert values(rides.groupBy(*edge_key).count()) == values(
        edges.filter("edge_type = 'ride'"), *edge_key, "trip_count"
    )
