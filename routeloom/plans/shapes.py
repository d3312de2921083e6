"""Jobs that build and inspect GTFS shapes from the map's route relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.geo import line_num_vertices, line_wkt
from routeloom.jobs import job
from routeloom.operators import polylines, routes, shapes
from routeloom.operators.audits import locate_template_stops
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.keys import distinct_keys, dedup_by_id
from routeloom.operators.shapes import SHAPE_KEYS, Shapes
from routeloom.operators.street_map import RELATION_KEYS
from routeloom.sinks.gtfs import write_gtfs_table
from routeloom.sources.tables import read_table, read_tables
from routeloom.workspace import resolve_output_folder, run_concurrently, stage


def build_published_shapes(
    spark: SparkSession, data_dir: str, compat: bool = False
) -> Shapes:
    """Build the shapes published in ``shapes.txt``."""
    inputs = read_tables(
        spark, data_dir, "map_elements", "route_relations", "edit_rules"
    )
    return shapes.build_shapes(*inputs, compat=compat)


def build_oriented_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orient the ways of every map relation so that consecutive ways connect end to start."""
    return shapes.orient_ways(
        shapes.get_route_ways(read_table(spark, data_dir, "map_elements"))
    )


@job
def build_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert map relations to points with cumulative distances, add return shapes and publish ``shapes.txt``."""
    points = build_published_shapes(spark, data_dir).points()
    write_gtfs_table(points, f"{resolve_output_folder(spark, out_dir)}/gtfs", "shapes")
    return points


@job
def build_shapes_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shapes in legacy compatibility mode for point-by-point comparison during a migration."""
    return build_published_shapes(spark, data_dir, compat=True).points()


@job
def misoriented_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route ways that, as stored, end at the same point as the previous way."""
    return shapes.find_misoriented_ways(
        shapes.get_route_ways(read_table(spark, data_dir, "map_elements"))
    )


@job
def orient_route_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route way's reversal flag and its endpoints after orientation."""
    endpoint_cols = [
        F.col(end)[axis].alias(f"{end}_{axis}")
        for end in ("start", "end")
        for axis in ("lat", "lon")
    ]
    return build_oriented_ways(spark, data_dir).select(
        *RELATION_KEYS, "way_order", "way_id", "is_reversed", *endpoint_cols
    )


@job
def merge_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each route's connected ways into continuous WKT linestrings."""
    route_lines = routes.build_route_pieces(build_oriented_ways(spark, data_dir))
    geometry_cols = {
        "vertex_count": line_num_vertices("geometry"),
        "line_wkt": line_wkt("geometry"),
    }
    return route_lines.withColumns(geometry_cols).drop("geometry")


@job
def route_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps that remain in each route after its ways are oriented, for map editors to repair."""
    return routes.find_route_breaks(build_oriented_ways(spark, data_dir)).drop(
        "source", "target"
    )


@job
def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count and length of every route on the map, including those that no shape uses yet."""
    ways = shapes.get_route_ways(read_table(spark, data_dir, "map_elements"))
    return shapes.compute_shape_lengths(shapes.relation_points(ways))


@job
def shape_lengths_and_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape's length and endpoints, along with its length in legacy feeds."""
    elements, route_relations, rules = read_tables(
        spark, data_dir, "map_elements", "route_relations", "edit_rules"
    )
    ways = stage(shapes.get_route_ways(elements, route_relations))
    current_shapes, legacy_lengths = run_concurrently(
        spark,
        lambda: shapes.shapes_from_ways(ways, route_relations, rules),
        lambda: stage(
            shapes.compute_shape_lengths(shapes.relation_points(ways, compat=True))
        ),
    )
    endpoint_names = ["first_lat", "first_lon", "last_lat", "last_lon"]
    endpoint_cols = [
        F.when(F.col("is_return"), F.col(opposite_name))
        .otherwise(F.col(name))
        .alias(name)
        for name, opposite_name in zip(
            endpoint_names, endpoint_names[2:] + endpoint_names[:2]
        )
    ]
    return (
        current_shapes.catalog.join(
            shapes.get_shape_endpoints(current_shapes.relation_points, RELATION_KEYS),
            RELATION_KEYS,
        )
        .join(
            legacy_lengths.select(
                *RELATION_KEYS, F.col("length_m").alias("legacy_length_m")
            ),
            RELATION_KEYS,
        )
        .select(
            *SHAPE_KEYS, "point_count", "length_m", "legacy_length_m", *endpoint_cols
        )
    )


@job
def stops_along_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each template's stops to the shapes its trips use and compute their distance along the shape."""
    trips, trip_heads, templates, stops = read_tables(
        spark, data_dir, "trips", "trip_heads", "templates", "stops"
    )
    trip_templates = dedup_by_id(trips, "trip_id").join(
        dedup_by_id(trip_heads, "trip_id"), TRIP_KEY
    )
    return polylines.snap_stops_to_shapes(
        build_published_shapes(spark, data_dir).lines(),
        locate_template_stops(templates, stops),
        distinct_keys(trip_templates, "shape_id", "template_id"),
    )


@job
def simplify_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the published shapes with a tolerance of ten metres."""
    return polylines.simplify_shapes(build_published_shapes(spark, data_dir).lines())
