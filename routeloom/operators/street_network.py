"""Graph operations on the street network: connected components and shortest paths."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.functions.geo import EARTH_RADIUS_M, line_segments, point, point_distance
from routeloom.operators.components import connected_components, label_components
from routeloom.operators.keys import dedup_keep_first, union_all
from routeloom.operators.lanes import (
    replicate_to_salt_buckets,
    count_salt_buckets,
    deal_to_lanes,
)
from routeloom.operators.street_map import (
    WAY_KEYS,
    extract_layer_ways,
    get_located_nodes,
)
from routeloom.workspace import stage

# A task searches one tile of the map at a time. Tiles overlap by a tenth of their width.
TILE_DEG = 0.2
_TILE = ["feed_id", "tile_lon", "tile_lat"]
_ENDS = ["source", "target"]
# Target labels per salt bucket. Skewed tiles are split across tasks, each with a copy of the tile's edges.
_LABELS_PER_LANE = 2_000

# Searches still running after this many passes are checked for reachability.
_PASSES_BEFORE_CHECK = 3

LonLat = tuple[float, float]


def label_connected_components(elements: DataFrame) -> DataFrame:
    """Label each way that has at least two valid vertices with its connected component within its layer.

    Ways are connected by shared node ids. Each way at a node is linked only to the node's minimum
    way id, so the number of links per junction is linear rather than quadratic in its ways.
    """
    node_keys = ["feed_id", "layer", "node_id"]
    way_nodes = extract_layer_ways(elements).select(
        *WAY_KEYS, "layer", F.explode("node_refs").alias("node_id")
    )
    vertex_count = F.count("lon").over(Window.partitionBy(*WAY_KEYS))
    valid_way_nodes = stage(
        way_nodes.filter(F.col("node_id").isNotNull())
        .join(get_located_nodes(elements), ["feed_id", "node_id"], "left")
        .withColumn("vertex_count", vertex_count)
        .filter(F.col("vertex_count") >= 2)
        .select(*node_keys, "way_id")
    )
    junctions = valid_way_nodes.groupBy(*node_keys).agg(F.min("way_id").alias("a"))
    links = (
        valid_way_nodes.withColumnRenamed("way_id", "b")
        .join(junctions, node_keys)
        .filter(F.col("a") != F.col("b"))
    )
    return label_components(
        valid_way_nodes.select(*WAY_KEYS, "layer").distinct(), links, "way_id"
    ).select(
        *WAY_KEYS,
        "layer",
        F.col("component").alias("component_id"),
        F.col("component_size").alias("component_ways"),
    )


def build_network_edges(lines: DataFrame) -> DataFrame:
    """Build an edge in each direction between consecutive vertices, with its length."""
    segments = lines.select(*WAY_KEYS, F.inline(line_segments("geometry"))).filter(
        F.col("start") != F.col("end")
    )
    directions = F.array(F.array("start", "end"), F.array("end", "start"))
    endpoints = F.col("ends")
    return segments.select(
        *WAY_KEYS,
        point_distance("start", "end").alias("length_m"),
        F.explode(directions).alias("ends"),
    ).select(
        *WAY_KEYS,
        "length_m",
        endpoints[0]["lon"].alias("lon"),
        endpoints[0]["lat"].alias("lat"),
        endpoints[1]["lon"].alias("to_lon"),
        endpoints[1]["lat"].alias("to_lat"),
    )


def find_shortest_paths(
    edges: DataFrame, searches: DataFrame, tile_deg: float = TILE_DEG
) -> DataFrame:
    """Find each search's shortest path from ``source`` to ``target``, adding ``path_m`` and ``ways``.

    Both are null if no path exists, or none exists within the optional ``limit_m`` column.
    Vertices with equal coordinates are treated as one node.

    The network is partitioned into tiles. In each pass, a task runs A* within one tile for a batch
    of searches and emits candidate exit nodes, which are expanded in their own tiles in the next
    pass. Each pass therefore advances by a whole tile rather than one edge, no task holds more than
    one tile, and paths of any length are exact. Most searches finish in their source tile and are
    resolved there without merging any labels.
    """
    searches = stage(searches)
    tiled_edges = _assign_tiles(edges, tile_deg, margin_deg=tile_deg / 10)
    source_tile = {
        f"tile_{axis}": F.floor(F.col("source")[axis] / tile_deg)
        for axis in ("lon", "lat")
    }
    schema = f"{searches.schema.toDDL()}, path_m double, ways array<bigint>, leaves_tile boolean"
    results = stage(
        _search_tiles(
            searches.withColumns(source_tile),
            tiled_edges,
            _search_source_tile,
            schema,
            *_ENDS,
        )
    )
    resolved = results.filter(~F.col("leaves_tile")).drop("leaves_tile")
    cross_tile_searches = results.filter("leaves_tile").select(*searches.columns)
    if cross_tile_searches.isEmpty():
        return resolved
    return resolved.unionByName(
        _find_paths_across_tiles(edges, tiled_edges, cross_tile_searches, tile_deg)
    )


def _find_paths_across_tiles(
    edges: DataFrame, tiled_edges: DataFrame, searches: DataFrame, tile_deg: float
) -> DataFrame:
    searches = stage(searches.withColumn("search_id", F.monotonically_increasing_id()))
    limit = F.col("limit_m") if "limit_m" in searches.columns else F.lit(math.inf)
    labels = searches.select(
        "feed_id",
        "search_id",
        "source.lon",
        "source.lat",
        F.col("target.lon").alias("to_lon"),
        F.col("target.lat").alias("to_lat"),
        limit.alias("limit_m"),
        F.lit(0.0).alias("path_m"),
        F.array().cast("array<bigint>").alias("ways"),
        F.lit(True).alias("is_open"),
    )
    at_target = point() == point("to_lon", "to_lat")
    completed_paths = []
    for pass_number in count(1):
        labels = stage(_advance_frontier(labels, tiled_edges, tile_deg))
        completed_paths.append(
            labels.filter(at_target & ~F.col("is_running")).select(
                "search_id", "path_m", "ways"
            )
        )
        if labels.filter("is_open").isEmpty():
            return searches.join(union_all(completed_paths), "search_id", "left").drop(
                "search_id"
            )
        labels = labels.filter("is_running").drop("is_running")
        if pass_number == _PASSES_BEFORE_CHECK:
            labels = _drop_unreachable_searches(labels, edges)


def _assign_tiles(df: DataFrame, tile_deg: float, margin_deg: float = 0) -> DataFrame:
    for axis in ("lon", "lat"):
        low, high = (
            F.floor((F.col(axis) + offset) / tile_deg)
            for offset in (-margin_deg, margin_deg)
        )
        df = df.withColumn(f"tile_{axis}", F.explode(F.sequence(low, high)))
    return df


def _search_tiles(
    frontier: DataFrame,
    tiled_edges: DataFrame,
    search_fn: Callable,
    schema: StructType | str,
    *salt: str,
) -> DataFrame:
    """Apply ``search_fn`` to each salt bucket of a tile's frontier, cogrouped with that tile's edges."""
    active_edges = tiled_edges.join(
        stage(frontier.select(*_TILE).distinct()), _TILE, "left_semi"
    )
    bucket_counts = count_salt_buckets(frontier, _TILE, F.count("*") / _LABELS_PER_LANE)
    replicated_edges = replicate_to_salt_buckets(active_edges, bucket_counts)
    return (
        deal_to_lanes(frontier, bucket_counts, *salt)
        .groupBy(*_TILE, "lane")
        .cogroup(
            replicated_edges.toDF(*replicated_edges.columns).groupBy(*_TILE, "lane")
        )
        .applyInArrow(search_fn, schema)
    )


def _advance_frontier(
    labels: DataFrame, tiled_edges: DataFrame, tile_deg: float
) -> DataFrame:
    """Expand the open labels, keep the best label per node, and reopen those that may give a shorter path."""
    frontier = _assign_tiles(labels.filter("is_open"), tile_deg)
    new_labels = _search_tiles(
        frontier, tiled_edges, _search_tile, labels.schema.toNullable(), "search_id"
    )
    all_labels = (
        labels.withColumn("is_open", F.lit(False))
        .unionByName(new_labels)
        .repartition("search_id")
    )
    best_labels = dedup_keep_first(
        all_labels, ["search_id", "lon", "lat"], ["path_m", "is_open", "ways"]
    )

    search_window = Window.partitionBy("search_id")
    target = point("to_lon", "to_lat")
    best_path_m = F.min(F.when(point() == target, F.col("path_m"))).over(search_window)
    may_improve = F.col("path_m") + point_distance(point(), target) < F.col("limit_m")
    return (
        best_labels.withColumn("limit_m", F.least("limit_m", best_path_m))
        .withColumn("is_open", F.col("is_open") & may_improve)
        .withColumn("is_running", F.max("is_open").over(search_window))
    )


def _drop_unreachable_searches(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop searches with unreachable targets, which would otherwise traverse their whole connected component."""
    node_keys = ["feed_id", "lon", "lat"]
    edges = edges.join(labels.select("feed_id").distinct(), "feed_id", "left_semi")
    min_way_ids = edges.groupBy(*node_keys).agg(F.min("way_id").alias("node"))
    links = (
        edges.join(min_way_ids, node_keys)
        .select("feed_id", "node", "way_id")
        .toDF("feed_id", "a", "b")
    )
    components = min_way_ids.join(
        connected_components(links), ["feed_id", "node"]
    ).select(*node_keys, "component")
    targets = components.toDF("feed_id", "to_lon", "to_lat", "component")
    return stage(
        labels.join(components, node_keys)
        .join(targets, targets.columns)
        .select(*labels.columns)
    )


class _AdjacencyIndex(dict):
    """Outgoing edges for each node in a tile, stored in arrays and materialized on first lookup."""

    def __init__(self, edges: pa.Table):
        starts = edges["lon"].to_numpy() + 1j * edges["lat"].to_numpy()
        order = np.argsort(starts)
        self.starts = starts[order]
        self.columns = [
            edges[name].to_numpy()[order]
            for name in ("to_lon", "to_lat", "length_m", "way_id")
        ]

    def __missing__(self, node: LonLat) -> list[tuple]:
        start, end = (
            self.starts.searchsorted(complex(*node), side) for side in ("left", "right")
        )
        rows = zip(*(column[start:end].tolist() for column in self.columns))
        self[node] = [
            ((lon, lat), _lon_lat_to_ecef(lon, lat), length_m, way_id)
            for lon, lat, length_m, way_id in rows
        ]
        return self[node]


def _search_source_tile(searches: pa.Table, edges: pa.Table) -> pa.Table:
    """Run searches in their source tile, memoizing duplicates, and flag those that may need other tiles."""
    adjacency = _AdjacencyIndex(edges)

    @cache
    def find_path(
        lon: float, lat: float, to_lon: float, to_lat: float, limit_m: float
    ) -> tuple:
        seed = {
            "lon": lon,
            "lat": lat,
            "to_lon": to_lon,
            "to_lat": to_lat,
            "limit_m": limit_m,
        }
        label = (
            None
            if None in (lon, lat)
            else next(_a_star(adjacency, [seed | {"path_m": 0.0, "ways": []}]), None)
        )
        if label and (label["lon"], label["lat"]) == (to_lon, to_lat):
            return label["path_m"], label["ways"], False
        return None, None, label is not None

    coords = [
        searches.flatten()[f"{end}.{axis}"].to_pylist()
        for end in _ENDS
        for axis in ("lon", "lat")
    ]
    limits = (
        searches["limit_m"].to_pylist()
        if "limit_m" in searches.column_names
        else [math.inf] * len(searches)
    )
    path_m, ways, leaves_tile = (
        zip(*map(find_path, *coords, limits)) if limits else ((), (), ())
    )
    return (
        searches.drop_columns(["tile_lon", "tile_lat", "lane"])
        .append_column("path_m", pa.array(path_m, pa.float64()))
        .append_column("ways", pa.array(ways, pa.list_(pa.int64())))
        .append_column("leaves_tile", pa.array(leaves_tile, pa.bool_()))
    )


def _search_tile(frontier: pa.Table, edges: pa.Table) -> pa.Table:
    adjacency = _AdjacencyIndex(edges)
    labels = frontier.drop_columns(["tile_lon", "tile_lat", "lane"]).sort_by(
        "search_id"
    )
    new_labels = [
        label
        for _, seeds in groupby(labels.to_pylist(), itemgetter("search_id"))
        for label in _a_star(adjacency, list(seeds))
    ]
    return pa.Table.from_pylist(
        new_labels, pa.schema(field.with_nullable(True) for field in labels.schema)
    )


def _a_star(adjacency: _AdjacencyIndex, seeds: list[dict]) -> Iterator[dict]:
    """Yield labels for the target and for nodes outside the tile that could lead to a shorter path.

    Paths are stored as linked lists of ``(way_id, previous_path)`` so that they share common prefixes.
    """
    search = seeds[0]
    target = (search["to_lon"], search["to_lat"])
    limit_m = search["limit_m"]
    target_ecef = _lon_lat_to_ecef(*target)
    queue, visited = [], set()
    for seed in seeds:
        node = (seed["lon"], seed["lat"])
        path = reduce(lambda acc, way_id: (way_id, acc), seed["ways"], ())
        heapq.heappush(
            queue,
            (
                seed["path_m"] + math.dist(_lon_lat_to_ecef(*node), target_ecef),
                seed["path_m"],
                node,
                path,
            ),
        )
    while queue and target not in visited:
        _, path_m, node, path = heapq.heappop(queue)
        if node in visited:
            continue
        visited.add(node)
        if node == target or not adjacency[node]:
            yield search | {
                "lon": node[0],
                "lat": node[1],
                "path_m": path_m,
                "ways": _reconstruct_path(path),
            }
            continue
        for neighbour, ecef, length_m, way_id in adjacency[node]:
            if (
                neighbour not in visited
                and (f_score := path_m + length_m + math.dist(ecef, target_ecef))
                <= limit_m
            ):
                next_path = path if path and path[0] == way_id else (way_id, path)
                heapq.heappush(
                    queue, (f_score, path_m + length_m, neighbour, next_path)
                )


def _reconstruct_path(path: tuple) -> list[int]:
    ways = []
    while path:
        way_id, path = path
        ways.append(way_id)
    return ways[::-1]


def _lon_lat_to_ecef(lon: float, lat: float) -> tuple[float, float, float]:
    """Convert to earth-centred (ECEF) coordinates, where Euclidean distance is a lower bound on path length."""
    lon, lat = math.radians(lon), math.radians(lat)
    xy_radius = EARTH_RADIUS_M * math.cos(lat)
    return (
        xy_radius * math.cos(lon),
        xy_radius * math.sin(lon),
        EARTH_RADIUS_M * math.sin(lat),
    )
