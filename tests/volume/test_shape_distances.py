"""Tests that position-to-shape distance calculations shuffle each position and shape only once."""

import pytest

from routeloom.functions.geo import METRES_PER_DEGREE
from routeloom.operators.polylines import find_off_shape_positions
from routeloom.operators.shape_tracing import compare_shapes
from routeloom.operators.shapes import Shapes
from tests.comparison import physical_plan, recorded_plans, values

POINT_COLUMNS = [
    "feed_id",
    "shape_id",
    "shape_pt_lon",
    "shape_pt_lat",
    "shape_pt_sequence",
    "shape_dist_traveled",
]


def make_equator_shape(spark, num_segments):
    return spark.createDataFrame(
        [("f", "s", n / 1000, 0.0, n + 1, 0) for n in range(num_segments + 1)],
        POINT_COLUMNS,
    )


def test_positions_join_shapes_once_and_all_segments_are_checked(spark, as_if_large):
    rows = [
        ("f", "s", (n + 0.5) / 1000, lat)
        for n in range(33)
        for lat in (0.0001, 0.0008, 0.002, None)
    ]
    positions = spark.createDataFrame(rows * 2, ["feed_id", "shape_id", "lon", "lat"])
    off_shape = find_off_shape_positions(
        positions, Shapes.of(make_equator_shape(spark, 33))
    )
    assert physical_plan(off_shape).count("Exchange hashpartitioning") <= 5
    assert (
        values(off_shape, "lat", "offset_m")
        == [(0.002, pytest.approx(0.002 * METRES_PER_DEGREE))] * 33
    )


def test_compare_shapes_does_not_materialize_sample_points(spark):
    with recorded_plans() as plans:
        comparison = compare_shapes(
            make_equator_shape(spark, 40), make_equator_shape(spark, 20)
        )
    [(drawn_m, drawn_near_m, mapped_m, mapped_near_m)] = values(
        comparison.drop("feed_id", "shape_id")
    )
    assert not plans
    assert (
        drawn_near_m == pytest.approx(drawn_m / 2 + 30, abs=20)
        and mapped_near_m == mapped_m
    )
