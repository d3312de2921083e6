"""Tests that route ways are shuffled by relation once, without columns that can be derived afterwards."""

from routeloom.operators import shapes
from routeloom.workspace import stage
from tests.comparison import physical_plan, values
from tests.inputs import node, relation, way


def test_endpoints_are_derived_after_shuffle_with_missing_and_duplicate_elements(
    table, as_if_large
):
    nodes = [
        node(1, 1.0, 1.0),
        node(2, 2.0, 1.0),
        node(3, 3.0, 1.0),
        node(4, None, None),
    ]
    elements = [
        *nodes,
        way(1, 1, 2),
        way(2, 3, 4, 2),
        way(3),
        relation(1, 1, 2, 3, 9),
        relation(2),
    ]
    points = shapes.relation_points(
        stage(shapes.get_route_ways(table("map_elements", *elements, *elements)))
    )
    _, shuffle_plan = physical_plan(points).split("Exchange ")
    assert "start#" not in shuffle_plan
    assert values(points, "relation_id", "shape_pt_sequence", "shape_pt_lon") == [
        (1, 1, 1.0),
        (1, 2, 2.0),
        (1, 3, 3.0),
    ]
