"""Test connected components, shortest paths and distance joins against single-node references."""

import heapq
import random
from collections import defaultdict
from itertools import pairwise, permutations

import pytest

from routeloom.operators import stops
from routeloom.operators.components import connected_components
from routeloom.operators.street_map import build_way_lines
from routeloom.operators.street_network import build_network_edges, find_shortest_paths
from routeloom.plans.shapes_sql import ORIENT_ROUTE_WAYS
from routeloom.plans.street_map import bridge_route_breaks
from routeloom.plans.street_map_sql import WAY_LINES
from routeloom.workspace import stage
from tests.comparison import group_rows, haversine, records, run_sql, values
from tests.inputs import node, way


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_distances_from(source, adjacency, weight_fn=haversine):
    distances, queue = {}, [(0, source)]
    while queue:
        distance, vertex = heapq.heappop(queue)
        if vertex not in distances:
            distances[vertex] = distance
            for neighbour in adjacency[vertex]:
                heapq.heappush(
                    queue, (distance + weight_fn(vertex, neighbour), neighbour)
                )
    return distances


def reachable(source, adjacency):
    return shortest_distances_from(source, adjacency, lambda a, b: 1).keys()


def test_connected_components_are_exact_across_partitions(spark):
    rng = random.Random(2)
    ids = rng.sample(range(2**60, 2**60 + 10_000), 240)
    edges = {
        "chain": list(pairwise(ids)),
        "islands": [tuple(rng.choices(ids, k=2)) for _ in range(130)],
        "star": [(max(ids), leaf) for leaf in ids[:90]] * 2,
    }
    rows = [(feed, *edge) for feed, feed_edges in edges.items() for edge in feed_edges]
    components_df = connected_components(
        spark.createDataFrame(rows, ["feed_id", "a", "b"]), links_per_chunk=40
    )
    graphs = {feed: build_adjacency(feed_edges) for feed, feed_edges in edges.items()}
    assert values(components_df, "feed_id", "node", "component") == sorted(
        (feed, vertex, min(reachable(vertex, graph)))
        for feed, graph in graphs.items()
        for vertex in graph
    )


def test_shortest_paths_are_exact_across_many_tiles(spark, table):
    rng = random.Random(4)
    coords = {
        12 * x
        + y: (
            round(x * 0.003 - 0.01 + rng.random() / 1000, 7),
            round(50 + y * 0.003, 7),
        )
        for x in range(12)
        for y in range(12)
    }
    streets = [
        (n, n + step)
        for n in coords
        for step in (1, 12)
        if n + step in coords and (step > 1 or n % 12 < 11)
    ]
    streets = dict(enumerate(rng.sample(streets, 150)))
    elements_df = table(
        "map_elements",
        *(node(n, *p) for n, p in coords.items()),
        *(way(n, *s) for n, s in streets.items()),
    )
    graph = build_adjacency((coords[a], coords[b]) for a, b in streets.values())
    pairs = {tuple(rng.choices(sorted(graph), k=2)) for _ in range(80)} | {
        (min(graph), min(graph))
    }
    point_type = "struct<lon: double, lat: double>"
    queries_df = spark.createDataFrame(
        [("f", *p) for p in pairs],
        f"feed_id string, source {point_type}, target {point_type}",
    )

    paths = records(
        find_shortest_paths(
            build_network_edges(stage(build_way_lines(elements_df))),
            queries_df,
            tile_deg=0.012,
        )
    )

    assert len(paths) == len(pairs)
    assert 0 < sum(row["path_m"] is None for row in paths) < len(paths) - 10
    for row in paths:
        source = tuple(row["source"].values())
        target = tuple(row["target"].values())
        assert row["path_m"] == pytest.approx(
            shortest_distances_from(source, graph).get(target)
        )
        lengths = (
            haversine(*map(coords.get, streets[way_id])) for way_id in row["ways"] or []
        )
        assert sum(lengths) == pytest.approx(row["path_m"] or 0)


def test_route_breaks_are_bridged_by_the_shortest_path(spark, rough_dir):
    graphs = {
        feed: build_adjacency(
            edge
            for row in rows
            for edge in pairwise((v["lon"], v["lat"]) for v in row["line"])
        )
        for (feed,), rows in group_rows(
            run_sql(rough_dir, WAY_LINES).to_pylist(), "feed_id"
        ).items()
    }
    oriented_ways = (
        run_sql(rough_dir, ORIENT_ROUTE_WAYS).sort_by("way_order").to_pylist()
    )
    expected = []
    for (feed, relation_id), ways in group_rows(
        oriented_ways, "feed_id", "relation_id"
    ).items():
        for prev_way, next_way in pairwise(ways):
            endpoints = (prev_way["end_lon"], prev_way["end_lat"]), (
                next_way["start_lon"],
                next_way["start_lat"],
            )
            if endpoints[0] != endpoints[1]:
                distances_m = haversine(*endpoints), shortest_distances_from(
                    endpoints[0], graphs[feed]
                ).get(endpoints[1])
                expected.append(
                    (
                        feed,
                        relation_id,
                        next_way["way_order"],
                        *map(pytest.approx, distances_m),
                    )
                )
    assert values(bridge_route_breaks(spark, rough_dir)) == sorted(expected)


@pytest.fixture
def awkward_places():
    """Return edge-case stop coordinates: near a pole, across the antimeridian, at the equator, and co-located."""
    rng = random.Random(6)
    coords = [(rng.uniform(-180, 180), rng.uniform(89.992, 90)) for _ in range(60)]
    coords += [
        (rng.choice([-1, 1]) * rng.uniform(179.99, 180), rng.uniform(60, 60.01))
        for _ in range(60)
    ]
    coords += [
        (rng.uniform(-0.005, 0.005), rng.uniform(-0.005, 0.005)) for _ in range(60)
    ]
    return {f"s{n}": point for n, point in enumerate(coords + [(5.0, 5.0)] * 20)}


def make_boarding_stops(table, coords):
    rows = (
        {"stop_id": stop_id, "stop_lon": lon, "stop_lat": lat}
        for stop_id, (lon, lat) in coords.items()
    )
    return stops.get_boarding_stops(table("stops", *rows))


def pairs_within(coords, radius_m):
    return [
        (a, b)
        for a, b in permutations(sorted(coords), 2)
        if haversine(coords[a], coords[b]) <= radius_m
    ]


def test_walking_transfers_are_complete_for_edge_case_coordinates(
    table, awkward_places
):
    transfers_df = stops.walking_transfers(make_boarding_stops(table, awkward_places))
    assert values(transfers_df, "from_stop_id", "to_stop_id") == pairs_within(
        awkward_places, 250
    )


def test_stop_clusters_are_transitive_for_edge_case_coordinates(table, awkward_places):
    graph = build_adjacency(pairs_within(awkward_places, 150))
    clusters = {
        stop_id: reachable(stop_id, graph) for stop_id in sorted(awkward_places)
    }
    assert values(
        stops.stop_clusters(make_boarding_stops(table, awkward_places)),
        "stop_id",
        "cluster_id",
        "stop_count",
    ) == [
        (stop_id, min(cluster), len(cluster)) for stop_id, cluster in clusters.items()
    ]
