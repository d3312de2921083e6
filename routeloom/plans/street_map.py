"""Jobs that import and update the street map and analyze its ways and routes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.geo import line_endpoints, line_length, point_wkt
from routeloom.jobs import job
from routeloom.operators import routes, shapes, street_map, street_network
from routeloom.operators.street_map import ELEMENT_KEYS, LAYERS, RELATION_KEYS, WAY_KEYS
from routeloom.sinks.tables import write_table
from routeloom.sources.osm_files import read_osm, read_osm_relations, scan_osm
from routeloom.sources.tables import read_table, read_tables
from routeloom.workspace import resolve_output_folder, run_concurrently, stage

_FILE_KEYS = ("feed_id", "file_id")
_ELEMENT_CONTENT = {
    "node": ["lat", "lon"],
    "way": ["node_refs"],
    "relation": ["members"],
}


def scan_extracts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse landed OSM extracts once, report malformed files and return the elements of valid files."""
    files = read_table(spark, data_dir, "landed_files")
    parsed_elements = stage(scan_osm(files))
    malformed_files = files.drop("body").join(
        parsed_elements.filter("is_broken"), "file_id", "left_semi"
    )
    write_table(malformed_files, f"{out_dir}/reports/broken_map_files")
    return parsed_elements.filter(~F.col("is_broken"))


@job
def import_map_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import landed OSM XML into node, way and relation tables and the road and rail layers.

    Files are processed independently: a way's node references are resolved within the same file.
    Any previous import is overwritten.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    parsed_elements = scan_extracts(spark, data_dir, out_dir)
    lines = stage(street_map.build_way_lines(read_osm(parsed_elements), _FILE_KEYS))
    layer_tables = {
        f"{layer}_lines": lines.filter(F.col("layer") == layer).drop("layer")
        for layer in LAYERS
    }
    element_tables = {
        f"{kind}s": read_osm(parsed_elements, kind).select(
            *_FILE_KEYS, "element_id", "version", *columns, "tags"
        )
        for kind, columns in _ELEMENT_CONTENT.items()
    }
    tables = layer_tables | element_tables
    write_tasks = (
        partial(write_table, df, f"{out_dir}/map/{name}") for name, df in tables.items()
    )
    highways, railways, *_ = run_concurrently(spark, *write_tasks)
    attribute_columns = lines.drop("geometry").columns
    stored_lines = street_map.union_way_layers(highways, railways)
    return stored_lines.select(
        *attribute_columns, line_length("geometry").alias("length_m")
    )


@job
def read_relation_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a table of the ordered way members of each relation in the landed OSM XML."""
    out_dir = resolve_output_folder(spark, out_dir)
    parsed_elements = scan_extracts(spark, data_dir, out_dir)
    relations = street_map.extract_way_relations(
        read_osm_relations(parsed_elements), _FILE_KEYS
    )
    members = street_map.explode_way_members(relations).select(
        *_FILE_KEYS, "relation_id", "way_order", "way_id", "role", "line_ref"
    )
    return write_table(members, f"{out_dir}/map/relation_members")


@job
def upsert_map_elements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed extracts into the stored map by version and return the merge action per element."""
    out_dir = resolve_output_folder(spark, out_dir)
    existing_elements = read_table(spark, data_dir, "map_elements")
    merged = stage(
        street_map.merge_map_versions(
            existing_elements, scan_extracts(spark, data_dir, out_dir)
        )
    )
    active_elements = merged.filter(F.col("action") != "deleted").select(
        *existing_elements.columns
    )
    write_table(active_elements, f"{out_dir}/map_elements.parquet")
    element_type = F.col("element_type")
    child_count = F.when(element_type == "way", F.array_size("node_refs")).when(
        element_type == "relation", F.array_size("members")
    )
    return merged.select(
        *ELEMENT_KEYS,
        "action",
        "version",
        "lat",
        "lon",
        F.coalesce(child_count, F.lit(0)).alias("child_count"),
        F.coalesce(F.array_size("tags"), F.lit(0)).alias("tag_count"),
    )


@job
def clip_map_to_box(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip each feed's map to its bounding box, keeping complete ways that have a node inside it."""
    clipped = street_map.clip_map(
        *read_tables(spark, data_dir, "map_elements", "feeds")
    )
    path = f"{resolve_output_folder(spark, out_dir)}/map/clipped"
    return write_table(clipped, path, order_by=ELEMENT_KEYS).select(
        *ELEMENT_KEYS, "reason"
    )


@job
def assemble_ways(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write line geometries for road and rail ways, and return their endpoints and lengths."""
    lines = street_map.build_way_lines(read_table(spark, data_dir, "map_elements"))
    lines_with_length = lines.withColumn("length_m", line_length("geometry"))
    stored_lines = write_table(
        lines_with_length, f"{resolve_output_folder(spark, out_dir)}/map/lines"
    )
    start, end = line_endpoints("geometry")
    return stored_lines.select(
        *WAY_KEYS,
        "layer",
        "sub_type",
        "name",
        "vertex_count",
        point_wkt(start).alias("start_wkt"),
        point_wkt(end).alias("end_wkt"),
        (start == end).alias("is_closed"),
        "length_m",
    )


@job
def relation_line_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route relation's public line number and the number of shapes that use it."""
    elements, route_relations = read_tables(
        spark, data_dir, "map_elements", "route_relations"
    )
    shape_counts = route_relations.groupBy(*RELATION_KEYS).agg(
        F.count_distinct("shape_id").alias("shape_count")
    )
    line_refs = street_map.summarize_relations(
        street_map.extract_way_relations(elements)
    )
    return line_refs.join(shape_counts, RELATION_KEYS, "left").fillna(
        {"shape_count": 0}
    )


@job
def shared_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and total length of the ways shared by each pair of transit lines."""
    elements = read_table(spark, data_dir, "map_elements")
    members = street_map.explode_way_members(street_map.extract_way_relations(elements))
    return routes.find_shared_corridors(
        members, street_map.build_member_lines(elements, members)
    )


@job
def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relation pairs with similar sets of ways, such as opposite directions, short turns and duplicates."""
    return routes.find_similar_routes(
        street_map.extract_way_relations(read_table(spark, data_dir, "map_elements"))
    )


@job
def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components of each road and rail layer to identify disconnected subnetworks."""
    return street_network.label_connected_components(
        read_table(spark, data_dir, "map_elements")
    )


@job
def bridge_route_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of the shortest network path across each gap in a route."""
    elements = read_table(spark, data_dir, "map_elements")
    lines = stage(street_map.build_way_lines(elements).select(*WAY_KEYS, "geometry"))
    members = street_map.explode_way_members(street_map.extract_way_relations(elements))
    breaks = stage(
        routes.find_route_breaks(
            shapes.orient_ways(street_map.attach_way_geometry(members, lines))
        )
    )
    join_keys = ["feed_id", "source", "target"]
    paths = street_network.find_shortest_paths(
        street_network.build_network_edges(lines), breaks.select(*join_keys).distinct()
    )
    return breaks.join(paths, join_keys).select(
        *RELATION_KEYS, "way_order", "gap_m", "path_m"
    )
