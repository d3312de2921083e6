"""Tests for learning shapes from vehicle GPS tracks."""

import random
from statistics import mean

import numpy as np
import pytest

from routeloom.plans.learning import learn_shapes_from_tracks
from routeloom.plans.realtime_sql import current_trips_sql
from routeloom.plans.shapes_sql import BUILD_SHAPES, ROUTE_BREAKS
from routeloom.plans.terms_sql import (
    haversine_distance,
    first_row_per_key,
    is_valid_point,
)
from tests.comparison import group_rows, haversine, records, run_sql, values
from tests.inputs import MONDAY, position_row, write_inputs

# Route vertices in thousandths of a degree (about 111 metres per unit).
ROUTES = {
    "corner": [(0, 0), (10, 0), (10, 10)],
    "spur": [(0, 0), (10, 0), (10, 6), (10, 0), (20, 0)],
    "out, loop and back": [(0, 0), (10, 0), (10, 5), (15, 5), (15, 0), (10, 0), (0, 0)],
}
SHAPE_POSITIONS = f"""(
    SELECT feed_id, shape_id, lat, lon FROM {current_trips_sql("positions")}
    JOIN {first_row_per_key("trips", "trip_id")} USING (feed_id, trip_id) WHERE shape_id IS NOT NULL AND {is_valid_point()})"""


def build_polylines(points):
    points_by_shape = group_rows(
        sorted(points, key=lambda row: row["shape_pt_sequence"]), "feed_id", "shape_id"
    )
    return {
        key: [(row["shape_pt_lon"], row["shape_pt_lat"]) for row in rows]
        for key, rows in points_by_shape.items()
    }


def cumulative_metres(line):
    return np.cumsum([0, *map(haversine, line, line[1:])])


def interpolate_along(line, fractions):
    distances = cumulative_metres(line)
    return np.stack(
        [np.interp(fractions * distances[-1], distances, axis) for axis in zip(*line)],
        axis=-1,
    )


def fraction_near_line(line, reference):
    samples, reference_samples = (
        interpolate_along(
            polyline, np.linspace(0, 1, 2 + int(cumulative_metres(polyline)[-1] / 8))
        )
        for polyline in (line, reference)
    )
    scale = 111_195 * np.array([np.cos(np.radians(line[0][1])), 1j])
    return (
        np.abs((samples @ scale)[:, None] - reference_samples @ scale).min(axis=1) <= 30
    ).mean()


def test_preserves_spurs_loops_and_repeated_segments_and_reports_outliers(
    spark, tmp_path
):
    rng, positions = random.Random(11), []
    routes = {
        name: [(10 + x / 1000, 1 + y / 1000) for x, y in vertices]
        for name, vertices in ROUTES.items()
    }
    for duty, route in enumerate(routes.values()):
        for vehicle, step in np.ndindex(12, 40):
            fraction = (step + rng.random()) / 40
            lon, lat = (
                rng.gauss(coord, 0.00004)
                for coord in interpolate_along(route, fraction)
            )
            seconds = 28800 + 20 * vehicle + 900 * fraction
            positions.append(
                position_row(
                    seconds, vehicle_id=vehicle, service=str(duty), lon=lon, lat=lat
                )
            )
    outliers = [
        position_row(29000, service="0", lon=10.004, lat=1.003),
        position_row(29900, service="0", lon=10.01, lat=1.05),
    ]
    stationary = [position_row(29000 + n, service="3") for n in (0, 1)]
    stationary += [
        position_row(29000 + n, service="4", lat=43.46 - n * 1e-5) for n in (0, 1)
    ]
    names = [*routes, "still", "tiny"]
    start_event = {"modified_at": MONDAY, "event_code": 3, "sched_sec": 28800}
    data_dir = write_inputs(
        tmp_path,
        positions=outliers + stationary + positions,
        trips=[{"trip_id": name, "shape_id": name} for name in names],
        duty_schedule=[
            start_event | {"trip_id": name, "service": duty}
            for duty, name in enumerate(names)
        ],
    )
    points = records(learn_shapes_from_tracks(spark, data_dir, f"{tmp_path}/out"))

    assert {row["map_status"] for row in points} == {"missing"}
    lines = build_polylines(points)
    for name, route in routes.items():
        line = lines["f", name]
        assert cumulative_metres(line)[-1] == pytest.approx(
            cumulative_metres(route)[-1], rel=0.05
        ), name
        fractions = np.linspace(0, 1, 20)
        assert (
            max(
                map(
                    haversine,
                    interpolate_along(line, fractions),
                    interpolate_along(route, fractions),
                )
            )
            < 90
        ), name
    assert lines["f", "tiny"] == [(-3.8, 43.46), (-3.8, 43.46 - 1e-5)]
    reports_dir = f"{tmp_path}/out/reports"
    assert values(
        spark.read.parquet(f"{reports_dir}/undrawn_shapes"), "shape_id", "reason"
    ) == [("still", "single_place")]
    excluded_fixes = values(
        spark.read.parquet(f"{reports_dir}/fixes_left_out"), "record_id", "reason"
    )
    assert excluded_fixes == [
        (1, "rarely_driven"),
        (2, "rarely_driven"),
        (3, "shape_not_drawn"),
        (4, "shape_not_drawn"),
    ]


def test_learns_all_tracked_shapes_and_matches_valid_map_routes(
    spark, medium_dir, tmp_path
):
    learned_points = learn_shapes_from_tracks(
        spark, medium_dir, str(tmp_path)
    ).toArrow()
    fix_counts_sql = f"""
        SELECT feed_id, shape_id, count(*) AS fixes FROM {SHAPE_POSITIONS}
        GROUP BY ALL HAVING count(DISTINCT (lat, lon)) >= 2"""
    fix_counts = {
        (row["feed_id"], row["shape_id"]): row["fixes"]
        for row in run_sql(medium_dir, fix_counts_sql).to_pylist()
    }
    learned_lines = build_polylines(learned_points.to_pylist())
    map_lines = build_polylines(run_sql(medium_dir, BUILD_SHAPES).to_pylist())
    assert (
        set(learned_lines) == set(fix_counts)
        and min(map(len, learned_lines.values())) >= 2
    )

    mismatches_sql = f"""
        WITH points AS (SELECT *, shape_pt_lat AS lat, shape_pt_lon AS lon FROM drawn)
        SELECT shape_id FROM points p JOIN {SHAPE_POSITIONS} f USING (feed_id, shape_id)
        GROUP BY feed_id, shape_id, shape_pt_sequence, fix_count
        HAVING fix_count <> count(*) FILTER ({haversine_distance("p", "f")} <= 50)
        UNION ALL
        SELECT shape_id
        FROM drawn JOIN {first_row_per_key("route_relations", "shape_id", "relation_id")} USING (feed_id, shape_id)
        WHERE map_status <> 'missing' AND (map_status = 'broken')
            <> ((feed_id, relation_id) IN (SELECT (feed_id, relation_id) FROM ({ROUTE_BREAKS})))"""
    assert run_sql(medium_dir, mismatches_sql, drawn=learned_points).num_rows == 0
    map_status = {
        (row["feed_id"], row["shape_id"]): row["map_status"]
        for row in learned_points.to_pylist()
    }
    assert {key for key in learned_lines if map_status[key] == "missing"} == set(
        learned_lines
    ) - set(map_lines)

    pairs = [
        (learned_lines[key], map_lines[key])
        for key in learned_lines
        if map_status[key] == "sound" and fix_counts[key] >= 100
    ]
    assert len(pairs) >= 30
    agreement_rows = records(
        spark.read.parquet(f"{tmp_path}/reports/shape_agreement").filter(
            "fix_count >= 100"
        )
    )
    for name, ordered_pairs in (
        ("drawn", pairs),
        ("mapped", [pair[::-1] for pair in pairs]),
    ):
        overlap = np.average(
            [fraction_near_line(*pair) for pair in ordered_pairs],
            weights=[cumulative_metres(a)[-1] for a, _ in ordered_pairs],
        )
        reported_overlap = sum(row[f"{name}_near_m"] for row in agreement_rows) / sum(
            row[f"{name}_m"] for row in agreement_rows
        )
        assert overlap >= 0.95 and reported_overlap == pytest.approx(overlap, abs=0.005)

    def matches_direction_and_length(line, reference):
        same_direction = haversine(line[0], reference[0]) <= haversine(
            line[0], reference[-1]
        )
        return bool(
            same_direction
            and abs(cumulative_metres(line)[-1] / cumulative_metres(reference)[-1] - 1)
            <= 0.1
        )

    assert mean(matches_direction_and_length(*pair) for pair in pairs) >= 0.85
