"""Tests for building shapes, snapping stops to them and simplifying them."""

import math
import random
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.operators import shapes, street_map
from routeloom.operators.polylines import monotone_assignment
from routeloom.plans.shapes import simplify_shapes, stops_along_shapes
from routeloom.plans.shapes_sql import BUILD_SHAPES
from routeloom.plans.terms_sql import LOCATED_STOPS, first_row_per_key
from tests.comparison import group_rows, haversine, records, run_sql, values
from tests.inputs import node, relation, rule, way

STAIRS = [
    (-3.800, 43.460),
    (-3.799, 43.460),
    (-3.799, 43.461),
    (-3.798, 43.461),
    (-3.798, 43.462),
]
STAIRS_MAP = [
    *(node(n, *coords) for n, coords in enumerate(STAIRS, 1)),
    way(1, 1, 2, 99, 3),
    way(2, 5, 4, 3, layer="railway"),
    relation(1, 1, 2),
    relation(2, 1),
]


def test_way_members_are_numbered_after_filtering_other_types(table):
    members = [
        {"type": member_type, "ref": ref}
        for member_type, ref in [("node", 1), ("way", 9), ("way", 8), ("way", 9)]
    ]
    elements_df = table(
        "map_elements", *[relation(1) | {"members": members}] * 2, relation(2)
    )
    members_df = street_map.explode_way_members(
        street_map.extract_way_relations(elements_df)
    )
    assert values(members_df, "way_order", "way_id") == [(1, 9), (2, 8), (3, 9)]


def test_union_of_layers_restores_original_way_lines(table):
    lines_df = street_map.build_way_lines(table("map_elements", *STAIRS_MAP))
    layer_dfs = (
        lines_df.filter(lines_df.layer == layer).drop("layer")
        for layer in street_map.LAYERS
    )
    union_df = street_map.union_way_layers(*layer_dfs)
    assert values(union_df, "way_id", "layer", "missing_nodes") == [
        (1, "highway", 1),
        (2, "railway", 0),
    ]


@pytest.mark.parametrize("compat", [False, True])
def test_way_orientation_matches_sequential_reference(table, compat):
    rng = random.Random(5)
    endpoints = {10 * a + b: (a, b) for a in range(1, 4) for b in range(1, 4)}
    routes = {
        n: rng.choices([*endpoints, 0], k=rng.randrange(1, 12)) for n in range(300)
    }
    elements_df = table(
        "map_elements",
        *(node(n, n, 1) for n in range(1, 5)),
        *(way(way_id, a, 4, b) for way_id, (a, b) in endpoints.items()),
        *(relation(n, *way_ids) for n, way_ids in routes.items()),
    )

    expected = []
    for relation_id, way_ids in routes.items():
        last_endpoint = None
        for order, (way_id, next_id) in enumerate(pairwise([*way_ids, 0]), 1):
            if way_id not in endpoints:
                last_endpoint = None
                continue
            (start, end), next_endpoints = endpoints[way_id], endpoints.get(next_id, ())
            only_start_connects = (
                not compat and start in next_endpoints and end not in next_endpoints
            )
            is_reversed = start != end and (
                end == last_endpoint if last_endpoint else only_start_connects
            )
            last_endpoint = start if is_reversed else end
            expected.append((relation_id, order, is_reversed, last_endpoint))

    oriented_df = shapes.orient_ways(shapes.get_route_ways(elements_df), compat)
    assert (
        values(oriented_df, "relation_id", "way_order", "is_reversed", "end.lon")
        == expected
    )


@pytest.mark.parametrize(
    ("compat", "metres"), [(False, [0, 80, 191, 272, 383]), (True, [0, 111, 222, 333])]
)
def test_computes_cumulative_distance_for_forward_and_return_shapes(
    table, compat, metres
):
    route_relations_df = table(
        "route_relations", *({"shape_id": "S", "relation_id": n} for n in (None, 1, 2))
    )
    rules_df = table(
        "edit_rules",
        rule("return_shape", "S"),
        rule("return_shape", "S"),
        rule("return_shape", "S-V"),
    )
    points_df = shapes.build_shapes(
        table("map_elements", *STAIRS_MAP * 2), route_relations_df, rules_df, compat
    ).points()
    forward_points = list(zip(STAIRS, metres))
    assert values(
        points_df,
        "shape_id",
        "shape_pt_sequence",
        "shape_pt_lon",
        "shape_pt_lat",
        "shape_dist_traveled",
    ) == [
        *(("S", n, *coords, m) for n, (coords, m) in enumerate(forward_points, 1)),
        *(
            ("S-V", n, *coords, metres[-1] - m)
            for n, (coords, m) in enumerate(reversed(forward_points), 1)
        ),
    ]


def test_return_shape_is_generated_unless_existing_shape_has_points(table):
    relation_ids = {"A": 1, "A-V": 2, "B": 1, "B-V": 404}
    route_relations_df = table(
        "route_relations",
        *({"shape_id": s, "relation_id": r} for s, r in relation_ids.items()),
    )
    rules_df = table("edit_rules", rule("return_shape", "A"), rule("return_shape", "B"))
    catalog_df = shapes.build_shapes(
        table("map_elements", *STAIRS_MAP), route_relations_df, rules_df
    ).catalog
    assert values(catalog_df, "shape_id", "is_return", "point_count") == [
        ("A", False, 5),
        ("A-V", False, 3),
        ("B", False, 5),
        ("B-V", True, 5),
    ]


_COORDINATES = st.tuples(
    st.sampled_from([1.0, 1.001, 1.002]), st.sampled_from([50.0, 50.001])
)


@settings(deadline=None, database=None)
@given(
    st.lists(_COORDINATES, min_size=1, max_size=4),
    st.lists(_COORDINATES, min_size=1, max_size=6),
)
def test_monotone_assignment_returns_first_minimum_cost_solution(stops, points):
    def total_cost(assignment):
        return sum(
            round(haversine(stop, points[i]) * 1000)
            for stop, i in zip(stops, assignment)
        )

    expected = min(
        combinations_with_replacement(range(len(points)), len(stops)), key=total_cost
    )
    complex_coords = (
        np.array([complex(*location) for location in locations])
        for locations in (stops, points)
    )
    assert monotone_assignment(*complex_coords) == list(expected)


def build_reference_shapes(data_dir):
    return group_rows(
        run_sql(data_dir, BUILD_SHAPES).sort_by("shape_pt_sequence").to_pylist(),
        "feed_id",
        "shape_id",
    )


def test_snaps_stops_for_every_template_shape_pair(spark, rough_dir):
    template_stops_sql = f"""
        SELECT DISTINCT feed_id, shape_id, template_id, t.stop_sequence, t.stop_id, lon, lat
        FROM {first_row_per_key("templates", "template_id", "stop_sequence")} t
        JOIN {LOCATED_STOPS} USING (feed_id, stop_id)
        JOIN {first_row_per_key("trip_heads", "trip_id")} USING (feed_id, template_id)
        JOIN {first_row_per_key("trips", "trip_id")} USING (feed_id, trip_id) ORDER BY t.stop_sequence"""
    reference_shapes = build_reference_shapes(rough_dir)
    expected = []
    stops_by_key = group_rows(
        run_sql(rough_dir, template_stops_sql).to_pylist(),
        "feed_id",
        "shape_id",
        "template_id",
    )
    for key, stops in stops_by_key.items():
        if points := reference_shapes.get(key[:2]):
            locations = [(stop["lon"], stop["lat"]) for stop in stops]
            line = [(point["shape_pt_lon"], point["shape_pt_lat"]) for point in points]
            assignment = monotone_assignment(
                np.array(locations) @ [1, 1j], np.array(line) @ [1, 1j]
            )
            for stop, location, i in zip(stops, locations, assignment):
                snapped_point = (
                    i + 1,
                    points[i]["shape_dist_traveled"],
                    pytest.approx(haversine(location, line[i])),
                )
                expected.append(
                    (*key, stop["stop_sequence"], stop["stop_id"], *snapped_point)
                )
    assert values(stops_along_shapes(spark, rough_dir)) == sorted(expected)


def test_simplified_shapes_stay_within_ten_metres_with_few_points(spark, rough_dir):
    simplified = records(simplify_shapes(spark, rough_dir).orderBy("shape_pt_sequence"))
    simplified_by_shape = group_rows(simplified, "feed_id", "shape_id")
    optimal_point_count = 0
    for shape_key, points in build_reference_shapes(rough_dir).items():
        lon_scale = math.cos(math.radians(points[0]["shape_pt_lat"]))
        projected = (
            np.radians(
                [(p["shape_pt_lon"] * lon_scale, p["shape_pt_lat"]) for p in points]
            )
            * 6_371_008.8
        )
        retained_indices = [
            points.index(point) for point in simplified_by_shape[shape_key]
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(points) - 1)
        assert all(
            is_within_chord_tolerance(projected[i : j + 1])
            for i, j in pairwise(retained_indices)
        )

        min_point_counts = [1]
        for j in range(1, len(points)):
            candidates = sorted(range(j), key=min_point_counts.__getitem__)
            min_point_counts.append(
                1
                + next(
                    min_point_counts[i]
                    for i in candidates
                    if is_within_chord_tolerance(projected[i : j + 1])
                )
            )
        optimal_point_count += min_point_counts[-1]
    assert len(simplified) <= 1.5 * optimal_point_count


def is_within_chord_tolerance(points):
    offsets = points - points[0]
    chord = points[-1] - points[0]
    fractions = (offsets @ chord / max(chord @ chord, 1e-12)).clip(0, 1)
    return np.hypot(*(offsets - np.outer(fractions, chord)).T).max() <= 10
