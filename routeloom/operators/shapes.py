"""Build shapes from route relations as ordered points with cumulative distance.

Route ways are shuffled once, by relation. Orientation, point extraction and distance accumulation
all reuse that partitioning. Each relation is built once, regardless of how many shapes use it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routeloom.functions.geo import (
    line_endpoints,
    line_reverse,
    line_num_vertices,
    point,
    point_distance,
)
from routeloom.operators import street_map
from routeloom.operators.edits import select_rules_by_kind
from routeloom.operators.keys import dedup_keep_first, distinct_keys, dedup_by_id
from routeloom.operators.street_map import RELATION_KEYS
from routeloom.workspace import stage

SHAPE_KEYS = ["feed_id", "shape_id"]

# Suffix appended to a shape id to identify its return (reversed) shape.
RETURN_SUFFIX = "-V"


def route_way_window() -> WindowSpec:
    """Return a window partitioned by relation and ordered by ``way_order``."""
    return Window.partitionBy(*RELATION_KEYS).orderBy("way_order")


def get_route_ways(
    elements: DataFrame, relation_filter: DataFrame | None = None
) -> DataFrame:
    """Return each relation's ways with their stored geometry, optionally limited to ``relation_filter``."""
    relations = street_map.extract_way_relations(elements)
    if relation_filter is not None:
        relations = relations.join(
            distinct_keys(relation_filter, "relation_id"), RELATION_KEYS, "left_semi"
        )
    members = street_map.explode_way_members(relations)
    return street_map.attach_way_geometry(
        members, street_map.build_member_lines(elements, members)
    )


def find_misoriented_ways(ways: DataFrame) -> DataFrame:
    """Return route ways that have the same end point as the immediately preceding way."""
    previous = F.lag(F.struct("way_order", "way_id", "end")).over(route_way_window())
    return (
        _with_endpoints(ways)
        .withColumn("previous", previous)
        .filter(_is_neighbour("previous", -1) & (F.col("end") == F.col("previous.end")))
        .select(
            *RELATION_KEYS,
            "way_order",
            "way_id",
            F.col("previous.way_id").alias("previous_way_id"),
            "end.lat",
            "end.lon",
        )
    )


def orient_ways(ways: DataFrame, compat: bool = False) -> DataFrame:
    """Orient route ways so that each starts where the previous one ends.

    A way is reversed when its stored end equals its predecessor's oriented end. A way without a
    predecessor is reversed when only its start touches the next way, and never with ``compat``.
    Closed ways are unchanged. Adds ``is_reversed`` and the oriented ``start`` and ``end``.

    Each way's reversal flag is either independent of the previous flag, equal to it, or its
    inverse. The flag is therefore that of the last independent way, flipped once per inverting
    way since then, so two running window functions can compute it without iteration.
    """
    start, end = F.col("start"), F.col("end")
    endpoints = F.struct("way_order", "start", "end")
    running_window = route_way_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def touches_next(vertex: Column) -> Column:
        return (vertex == F.col("next.start")) | (vertex == F.col("next.end"))

    def should_reverse(previous_end_col: str) -> Column:
        only_start_touches_next = (
            _is_neighbour("next", 1) & touches_next(start) & ~touches_next(end)
        )
        reverse_if_first = F.lit(False) if compat else only_start_touches_next
        ends_match = F.when(
            _is_neighbour("previous", -1), end == F.col(previous_end_col)
        )
        return (start != end) & ends_match.otherwise(reverse_if_first)

    after_kept = F.col("after_kept")
    after_reversed = F.col("after_reversed")
    inversions = F.col("inversions")
    parity_offset = F.when(
        after_kept == after_reversed, after_kept.cast("int") + inversions
    )
    is_reversed = (
        F.last(parity_offset, ignorenulls=True).over(running_window) + inversions
    ) % 2 == 1
    reversed_cols = {"geometry": line_reverse("geometry"), "start": end, "end": start}
    return (
        _with_endpoints(ways)
        .withColumns(
            {
                "previous": F.lag(endpoints).over(route_way_window()),
                "next": F.lead(endpoints).over(route_way_window()),
            }
        )
        .withColumns(
            {
                "after_kept": should_reverse("previous.end"),
                "after_reversed": should_reverse("previous.start"),
            }
        )
        .withColumn(
            "inversions", F.count_if(after_kept & ~after_reversed).over(running_window)
        )
        .withColumn("is_reversed", is_reversed)
        .withColumns(
            {
                name: F.when(F.col("is_reversed"), expr).otherwise(F.col(name))
                for name, expr in reversed_cols.items()
            }
        )
        .select(*ways.columns, "is_reversed", "start", "end")
    )


def extract_shape_points(oriented_ways: DataFrame, compat: bool = False) -> DataFrame:
    """Explode each relation's vertices into ``point`` rows, numbered from 1.

    An endpoint shared by consecutive ways is emitted once. With ``compat``, the last vertex of
    every way is dropped, including the route's terminus.
    """
    drop_last_vertex = (
        F.lit(True)
        if compat
        else F.lead("start").over(route_way_window()).eqNullSafe(F.col("end"))
    )
    vertices = F.slice(
        "geometry", 1, line_num_vertices("geometry") - drop_last_vertex.cast("int")
    )
    return (
        oriented_ways.select(*RELATION_KEYS, "way_order", vertices.alias("kept"))
        .select(
            *RELATION_KEYS, "way_order", F.posexplode("kept").alias("position", "point")
        )
        .withColumn("shape_pt_sequence", F.row_number().over(_route_point_window()))
    )


def with_segment_distances(points: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``step_m``, the distance from the previous point (0 for the first point)."""
    segment_distance = point_distance("previous", "point", compat)
    return (
        points.withColumn("previous", F.lag("point").over(_route_point_window()))
        .withColumn("step_m", F.coalesce(segment_distance, F.lit(0.0)))
        .drop("previous")
    )


def with_cumulative_distance(segments: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``shape_dist_traveled`` in whole metres.

    Segment distances are summed as integer millimetres to avoid accumulating floating-point error.
    With ``compat``, each distance is first truncated to whole metres.
    """
    step_m = F.col("step_m")
    step_mm = F.floor(step_m) * 1000 if compat else F.floor(step_m * 1000 + 0.5)
    running_window = _route_point_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return segments.withColumn(
        "shape_dist_traveled", F.floor(F.sum(step_mm).over(running_window) / 1000)
    )


def relation_points(ways: DataFrame, compat: bool = False) -> DataFrame:
    """Build each relation's ordered points and cumulative distances from its unoriented ways."""
    # Repartition up front; the first window's shuffle would also carry three copies of each way's endpoints.
    points = extract_shape_points(
        orient_ways(ways.repartition(*RELATION_KEYS), compat), compat
    )
    return with_cumulative_distance(
        with_segment_distances(points, compat), compat
    ).select(
        *RELATION_KEYS,
        F.col("point.lat").alias("shape_pt_lat"),
        F.col("point.lon").alias("shape_pt_lon"),
        "shape_pt_sequence",
        "shape_dist_traveled",
    )


def compute_shape_lengths(
    points: DataFrame, keys: list[str] = RELATION_KEYS
) -> DataFrame:
    """Compute ``point_count`` and ``length_m`` grouped by ``keys`` (per relation by default)."""
    return points.groupBy(*keys).agg(
        F.max("shape_pt_sequence").alias("point_count"),
        F.max("shape_dist_traveled").alias("length_m"),
    )


def get_shape_endpoints(points: DataFrame, keys: list[str] = SHAPE_KEYS) -> DataFrame:
    """Return the coordinates of the first and last point of each shape."""
    return points.groupBy(*keys).agg(
        *(
            agg_fn(f"shape_pt_{axis}", "shape_pt_sequence").alias(f"{prefix}_{axis}")
            for prefix, agg_fn in (("first", F.min_by), ("last", F.max_by))
            for axis in ("lat", "lon")
        )
    )


def resolve_shape_relations(route_relations: DataFrame) -> DataFrame:
    """Map each shape to the first non-null relation listed for it."""
    with_relation = route_relations.filter(F.col("relation_id").isNotNull())
    return dedup_by_id(with_relation, "shape_id").select(*SHAPE_KEYS, "relation_id")


def append_return_shapes(
    catalog: DataFrame, rules: DataFrame, suffix: str = RETURN_SUFFIX
) -> DataFrame:
    """Append an entry flagged ``is_return`` for each shape that has a ``return_shape`` rule.

    ``catalog`` has one row per non-empty shape. On an id collision, the existing shape takes precedence.
    """
    shapes_to_reverse = distinct_keys(
        select_rules_by_kind(rules, "return_shape", "shape_id"), "shape_id"
    )
    shape_id = F.when(
        F.col("is_return"), F.concat("shape_id", F.lit(suffix))
    ).otherwise(F.col("shape_id"))
    entries = (
        catalog.join(
            shapes_to_reverse.withColumn("directions", F.lit([False, True])),
            SHAPE_KEYS,
            "left",
        )
        .select(
            *catalog.columns,
            F.explode(F.coalesce("directions", F.lit([False]))).alias("is_return"),
        )
        .withColumn("shape_id", shape_id)
    )
    return dedup_keep_first(entries, SHAPE_KEYS, ["is_return"])


def reverse_shapes(points: DataFrame) -> DataFrame:
    """Reverse the sequence and distance of ``is_return`` points using ``point_count`` and ``length_m``."""
    upper_bounds = {
        "shape_pt_sequence": F.col("point_count") + 1,
        "shape_dist_traveled": F.col("length_m"),
    }
    return points.withColumns(
        {
            c: F.when(F.col("is_return"), bound - F.col(c)).otherwise(F.col(c))
            for c, bound in upper_bounds.items()
        }
    )


def attach_shape_ids(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each relation's points to the shapes that use it, reversing them for return shapes."""
    columns = [
        "shape_pt_lat",
        "shape_pt_lon",
        "shape_pt_sequence",
        "shape_dist_traveled",
    ]
    return reverse_shapes(points.join(catalog, RELATION_KEYS)).select(
        *SHAPE_KEYS, *columns
    )


@dataclass(frozen=True)
class Shapes:
    """Shape points stored once per relation, with a catalog that maps shapes to relations.

    The catalog has one row per non-empty shape, with its ``relation_id``, ``is_return``,
    ``point_count`` and ``length_m``.
    """

    relation_points: DataFrame
    catalog: DataFrame

    @classmethod
    def of(cls, points: DataFrame) -> Shapes:
        """Create shapes from existing ``shapes.txt`` rows, treating each shape as its own relation."""
        keyed = points.withColumn("relation_id", F.col("shape_id"))
        catalog = compute_shape_lengths(keyed).withColumns(
            {"shape_id": F.col("relation_id"), "is_return": F.lit(False)}
        )
        return cls(keyed.drop("shape_id"), catalog)

    def points(self) -> DataFrame:
        """Return the rows of ``shapes.txt``."""
        return attach_shape_ids(self.relation_points, self.catalog)

    def lines(self) -> DataFrame:
        """Return one row per shape with an ordered ``points`` array, bounded by the size of one route."""
        vertex = F.struct(
            "shape_pt_sequence",
            "shape_dist_traveled",
            point("shape_pt_lon", "shape_pt_lat").alias("point"),
        )
        return (
            self.points()
            .groupBy(*SHAPE_KEYS)
            .agg(F.sort_array(F.collect_list(vertex)).alias("points"))
        )


def shapes_from_ways(
    ways: DataFrame, route_relations: DataFrame, rules: DataFrame, compat: bool = False
) -> Shapes:
    """Build the shapes in ``route_relations``, and their return shapes, from unoriented route ways."""
    points = stage(relation_points(ways, compat))
    forward_shapes = resolve_shape_relations(route_relations).join(
        compute_shape_lengths(points), RELATION_KEYS
    )
    return Shapes(points, stage(append_return_shapes(forward_shapes, rules)))


def build_shapes(
    elements: DataFrame,
    route_relations: DataFrame,
    rules: DataFrame,
    compat: bool = False,
) -> Shapes:
    """Build the shapes in ``route_relations`` from map elements; ``compat`` reproduces legacy feed output."""
    return shapes_from_ways(
        get_route_ways(elements, route_relations), route_relations, rules, compat
    )


def _with_endpoints(ways: DataFrame) -> DataFrame:
    start, end = line_endpoints("geometry")
    return ways.withColumns({"start": start, "end": end})


def _is_neighbour(other_col: str, offset: int) -> Column:
    return F.col(other_col)["way_order"].eqNullSafe(F.col("way_order") + offset)


def _route_point_window() -> WindowSpec:
    return Window.partitionBy(*RELATION_KEYS).orderBy("way_order", "position")
