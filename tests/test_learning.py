"""Test the accuracy of ML and approximate jobs, evaluating trained models on holdout data."""

import math
from datetime import UTC, datetime
from itertools import combinations, pairwise
from statistics import mean

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from routeloom.operators.fixes import deduplicate_fixes
from routeloom.operators.map_matching import MatchLimits, match_tracks, drop_gps_jumps
from routeloom.operators.street_map import build_way_lines
from routeloom.plans import learning, operations
from routeloom.plans.operations_sql import ESTIMATE_ACCURACY, SCHEDULE_ADHERENCE
from routeloom.plans.street_map_sql import WAY_LINES, WAY_MEMBERS
from routeloom.plans.terms_sql import (
    BOARDING_STOPS,
    DEDUPLICATED_POSITIONS,
    service_date,
)
from tests.comparison import group_rows, haversine, records, run_sql, values
from tests.inputs import at, position_row, node, way

HOLDOUT_FROM = datetime(2024, 4, 4, tzinfo=UTC)


def place(row):
    return row["lon"], row["lat"]


def error_ratio(rows, baseline_col):
    def mean_absolute_error(prediction_col):
        return mean(abs(row[prediction_col] - row["actual_sec"]) for row in rows)

    return mean_absolute_error("predicted_sec") / mean_absolute_error(baseline_col)


def reported_ratio(spark, path):
    (report,) = records(spark.read.parquet(path))
    return report["model_error"] / report["baseline_error"]


@pytest.fixture(scope="module")
def runs(medium_dir):
    stop_events_sql = f"""
        SELECT *, {service_date("due_at")} AS day FROM ({SCHEDULE_ADHERENCE}) ORDER BY due_at, stop_id"""
    return group_rows(
        run_sql(medium_dir, stop_events_sql).to_pylist(),
        "feed_id",
        "service",
        "trip_id",
        "day",
    )


def test_arrival_correction_outperforms_published_etas(spark, medium_dir, tmp_path):
    scored_df = learning.learn_arrival_correction(spark, medium_dir, str(tmp_path))
    labelled_rows = run_sql(medium_dir, ESTIMATE_ACCURACY).to_pylist()
    assert values(scored_df, "record_id", "eta1_sec", "actual_sec") == sorted(
        (row["record_id"], row["eta1_sec"], row["actual_sec"])
        for row in labelled_rows
        if row["observed_at"] >= HOLDOUT_FROM
    )
    ratio = error_ratio(records(scored_df), "eta1_sec")
    assert ratio <= 0.6
    assert reported_ratio(
        spark, f"{tmp_path}/reports/arrival_correction"
    ) == pytest.approx(ratio)
    training_row_count = (
        spark.read.parquet(f"{tmp_path}/models/arrival_correction")
        .filter("depth = 0")
        .first()
        .row_count
    )
    assert training_row_count == sum(
        row["observed_at"] < HOLDOUT_FROM for row in labelled_rows
    )


def test_running_time_model_outperforms_schedule(spark, medium_dir, runs, tmp_path):
    legs = [
        (*run_key[:3], a["due_at"], a["stop_id"], b["stop_id"])
        + tuple(
            int(b[time_col].timestamp()) - int(a[time_col].timestamp())
            for time_col in ("due_at", "passed_at")
        )
        for run_key, stop_events in runs.items()
        for a, b in pairwise(stop_events)
    ]
    scored_df = learning.learn_running_times(spark, medium_dir, str(tmp_path))
    assert values(scored_df.drop("predicted_sec")) == sorted(
        leg for leg in legs if leg[3] >= HOLDOUT_FROM and min(leg[-2:]) > 0
    )
    assert error_ratio(records(scored_df), "scheduled_sec") <= 0.9


def test_late_trip_classifier_outperforms_base_rate(spark, medium_dir, runs, tmp_path):
    outcomes = [
        (
            *run_key[:3],
            stop_events[0]["due_at"],
            stop_events[0]["delay_sec"],
            stop_events[-1]["delay_sec"] > 180,
        )
        for run_key, stop_events in runs.items()
        if len(stop_events) > 1
    ]
    scored_df = learning.learn_late_trips(spark, medium_dir, str(tmp_path))
    assert values(scored_df.drop("late_probability")) == sorted(
        o for o in outcomes if o[3] >= HOLDOUT_FROM
    )

    base_rate = mean(outcome[-1] for outcome in outcomes if outcome[3] < HOLDOUT_FROM)
    predictions = values(scored_df, "late_probability", "is_late")
    brier_ratio = mean((p - late) ** 2 for p, late in predictions) / mean(
        (base_rate - late) ** 2 for _, late in predictions
    )
    assert brier_ratio <= 0.8
    assert reported_ratio(spark, f"{tmp_path}/reports/late_trips") == pytest.approx(
        brier_ratio
    )
    assert (
        LogisticRegressionModel.load(
            f"{tmp_path}/models/late_trips/classifier"
        ).coefficients[0]
        > 0
    )


@pytest.mark.parametrize(
    ("job", "fallback"),
    [
        (learning.learn_arrival_correction, "predicted_sec = eta1_sec"),
        (learning.learn_running_times, "predicted_sec = scheduled_sec"),
        (learning.learn_late_trips, "late_probability = 0.5"),
    ],
)
def test_falls_back_to_baseline_without_training_data(spark, small_dir, job, fallback):
    scored_df = job(spark, small_dir, holdout_from="2000-01-01T00:00:00Z")
    assert set(values(scored_df.selectExpr(fallback))) == {(True,)}


def test_stop_discovery_finds_busy_stops(spark, rough_dir):
    discovered_stops = group_rows(
        records(learning.discover_stops(spark, rough_dir)), "feed_id"
    )
    stationary_fixes = group_rows(
        run_sql(
            rough_dir, f"FROM {DEDUPLICATED_POSITIONS} WHERE speed_kmh = 0"
        ).to_pylist(),
        "feed_id",
    )
    known_stops = group_rows(
        run_sql(rough_dir, f"FROM {BOARDING_STOPS}").to_pylist(), "feed_id"
    )

    def count_nearby(row, rows_by_feed, radius_m):
        return sum(
            haversine(place(row), place(other)) <= radius_m
            for other in rows_by_feed[row["feed_id"],]
        )

    for rows in discovered_stops.values():
        assert sorted(row["place_no"] for row in rows) == list(range(1, len(rows) + 1))
        assert all(
            haversine(place(a), place(b)) >= 25 for a, b in combinations(rows, 2)
        )
        assert all(
            row["fix_count"] == count_nearby(row, stationary_fixes, 30) >= 5
            for row in rows
        )
    busy_stops = [
        stop
        for rows in known_stops.values()
        for stop in rows
        if count_nearby(stop, stationary_fixes, 30) >= 10
    ]
    assert len(busy_stops) >= 100
    assert (
        mean(count_nearby(stop, discovered_stops, 40) > 0 for stop in busy_stops) >= 0.9
    )
    assert (
        mean(
            count_nearby(row, known_stops, 40) > 0
            for rows in discovered_stops.values()
            for row in rows
        )
        >= 0.9
    )


def test_map_matching_stays_on_the_connected_road_and_fills_gaps(table):
    road = [node(n, 10 + n * 0.002, 1.0) for n in range(5)] + [
        way(n, n - 1, n) for n in range(1, 5)
    ]
    service_lane = [
        node(10, 10.0025, 1.0002),
        node(11, 10.0035, 1.0002),
        way(10, 10, 11),
    ]
    side_street = [node(20, 10.002, 1.002), way(20, 1, 20)]
    positions_df = table(
        "positions",
        position_row(0, lon=10.0005, lat=1.0),
        position_row(30, lon=10.00199, lat=1.00008),
        position_row(60, lon=10.003, lat=1.00015),
        position_row(62, lon=10.0075, lat=1.0),
        position_row(75, lon=50.0, lat=50.0),
        position_row(90, lon=10.0075, lat=1.0),
        position_row(90, lon=10.0075, lat=1.0),
        position_row(99, lat=None),
        position_row(1000, lon=10.005, lat=1.0),
    )
    way_lines_df = build_way_lines(
        table("map_elements", *road, *service_lane, *side_street)
    )
    result = match_tracks(deduplicate_fixes(positions_df), way_lines_df)
    ways = values(result.ways, "track_started_at", "way_order", "way_id", "fix_count")
    assert [row[1:] for row in ways] == [
        (1, 1, 2),
        (2, 2, 1),
        (3, 3, 0),
        (4, 4, 1),
        (1, 3, 1),
    ]
    assert values(result.unmatched, "observed_at", "reason") == [
        (at(62), "jump"),
        (at(75), "no_way_in_reach"),
    ]
    assert values(result.breaks, "last_fix_at", "track_started_at", "reason") == [
        (at(90), at(1000), "silence")
    ]


def test_detour_splits_track_only_when_limit_is_exceeded(table):
    hairpin = [
        node(1, 10.0, 1.0),
        node(2, 10.0, 1.008),
        node(3, 10.002, 1.008),
        node(4, 10.002, 1.0),
    ]
    way_lines_df = build_way_lines(
        table("map_elements", *hairpin, way(1, 1, 2), way(2, 2, 3), way(3, 3, 4))
    )
    fixes_df = deduplicate_fixes(
        table(
            "positions",
            position_row(0, lon=10.0, lat=1.0),
            position_row(200, lon=10.002, lat=1.0),
        )
    )
    assert values(match_tracks(fixes_df, way_lines_df).breaks, "reason") == [
        ("no_path_within_limits",)
    ]
    unlimited_result = match_tracks(
        fixes_df, way_lines_df, MatchLimits(detour_allowance_m=math.inf)
    )
    assert values(unlimited_result.ways, "way_order", "way_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_drops_gps_jumps_when_two_devices_share_a_vehicle_id(table):
    positions_df = table(
        "positions", *(position_row(10 * n, lon=10 + n % 2 / 50) for n in range(8))
    )
    assert set(
        values(drop_gps_jumps(deduplicate_fixes(positions_df)), "point.lon")
    ) == {(10,)}


def test_matched_ways_connect_and_belong_to_the_vehicles_line(
    spark, medium_dir, tmp_path
):
    matched = learning.map_match_tracks(spark, medium_dir, str(tmp_path)).toArrow()
    unmatched_count = spark.read.parquet(f"{tmp_path}/reports/unmatched_fixes").count()
    assert (
        sum(matched["fix_count"].to_pylist()) + unmatched_count
        == run_sql(medium_dir, f"FROM {DEDUPLICATED_POSITIONS}").num_rows
    )
    metrics_sql = f"""
        WITH own AS (
            SELECT DISTINCT feed_id, vehicle_id, way_id, true AS is_own
            FROM (SELECT DISTINCT feed_id, vehicle_id, CAST(line AS TEXT) AS line_ref FROM positions)
            JOIN ({WAY_MEMBERS}) USING (feed_id, line_ref)),
        steps AS (
            SELECT *, lag(line) OVER (
                PARTITION BY feed_id, vehicle_id, track_started_at ORDER BY way_order) AS before
            FROM matched JOIN ({WAY_LINES}) USING (feed_id, way_id)
            LEFT JOIN own USING (feed_id, vehicle_id, way_id))
        SELECT bool_and(list_has_any(line, before)) AS connected, count(is_own) / count(*) AS on_own_line,
            sum(fix_count) / (SELECT count(*) FROM {DEDUPLICATED_POSITIONS}) AS fixes_used
        FROM steps"""
    (metrics,) = run_sql(medium_dir, metrics_sql, matched=matched).to_pylist()
    assert metrics["connected"]
    assert metrics["on_own_line"] >= 0.97
    assert metrics["fixes_used"] >= 0.95


def test_speed_quantiles_are_within_one_percent_in_rank(spark, rough_dir):
    valid_speeds_sql = f"""
        SELECT *, hour(observed_at) AS hour FROM {DEDUPLICATED_POSITIONS}
        WHERE speed_kmh BETWEEN 0 AND 120 AND line IS NOT NULL"""
    groups = group_rows(
        run_sql(rough_dir, valid_speeds_sql).to_pylist(), "feed_id", "line", "hour"
    )
    summaries = values(operations.approx_speed_quantiles(spark, rough_dir))
    assert [summary[:4] for summary in summaries] == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for summary in summaries:
        speeds = [row["speed_kmh"] for row in groups[summary[:3]]]
        for probability, quantile in zip((0.5, 0.85, 0.95), summary[4:]):
            assert quantile in speeds
            assert (
                mean(s < quantile for s in speeds) - 0.01
                <= probability
                <= mean(s <= quantile for s in speeds) + 0.01
            )


def test_fleet_counts_are_within_five_percent(spark, rough_dir):
    observations_sql = f"""
        SELECT feed_id, unnest([CAST({service_date("observed_at")} AS TEXT), 'all']) AS period,
            vehicle_id, observed_at
        FROM positions WHERE vehicle_id IS NOT NULL AND observed_at IS NOT NULL"""
    expected = [
        (*key, len(rows))
        + tuple(
            pytest.approx(len(group_rows(rows, *distinct_cols)), rel=0.05, abs=1)
            for distinct_cols in (["vehicle_id"], ["vehicle_id", "observed_at"])
        )
        for key, rows in sorted(
            group_rows(
                run_sql(rough_dir, observations_sql).to_pylist(), "feed_id", "period"
            ).items()
        )
    ]
    assert values(operations.approx_fleet_counts(spark, rough_dir)) == expected
