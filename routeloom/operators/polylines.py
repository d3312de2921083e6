"""Polyline operations on shapes: stop snapping, simplification and off-route detection."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.geo import (
    EARTH_RADIUS_M,
    METRES_PER_DEGREE,
    point,
    point_distance,
    distance_to_segment,
)
from routeloom.operators.shapes import SHAPE_KEYS, Shapes
from routeloom.operators.street_map import RELATION_KEYS
from routeloom.operators.timetable import TEMPLATE

# A position is first tested against the segments whose bounding box, padded by this margin, contains it.
_MARGIN_DEG = 0.0005
_SEGMENTS_PER_CHUNK = 16


def snap_stops_to_shapes(
    shape_lines: DataFrame, template_stops: DataFrame, template_shapes: DataFrame
) -> DataFrame:
    """Snap each stop of a template to a point of the shape that the template is paired with.

    Minimises the total stop-to-point distance while keeping point indices non-decreasing in stop order.
    Unlike nearest-point snapping, this handles loops and out-and-back routes correctly.
    """

    @F.arrow_udf("array<int>")
    def assign_point_indices(stops: pa.Array, points: pa.Array) -> pa.Array:
        assignments = map(
            monotone_assignment,
            _iter_complex_coordinates(stops),
            _iter_complex_coordinates(points),
        )
        return pa.array(list(assignments), pa.list_(pa.int32()))

    stop_lists = template_stops.groupBy(*TEMPLATE).agg(
        F.sort_array(
            F.collect_list(F.struct("stop_sequence", "stop_id", "place"))
        ).alias("stops")
    )
    matched = F.zip_with(
        "stops",
        "chosen",
        lambda stop, i: F.struct(stop.alias("stop"), F.get("points", i).alias("at")),
    )
    return (
        template_shapes.join(stop_lists, TEMPLATE)
        .join(shape_lines, SHAPE_KEYS)
        .withColumn("chosen", assign_point_indices("stops.place", "points.point"))
        .select(*SHAPE_KEYS, "template_id", F.inline_outer(matched))
        .select(
            *SHAPE_KEYS,
            "template_id",
            "stop.stop_sequence",
            "stop.stop_id",
            "at.shape_pt_sequence",
            "at.shape_dist_traveled",
            point_distance("stop.place", "at.point").alias("offset_m"),
        )
    )


def simplify_shapes(shape_lines: DataFrame, tolerance_m: float = 10) -> DataFrame:
    """Simplify each shape with Douglas-Peucker, staying within ``tolerance_m`` of every original point."""

    @F.arrow_udf("array<int>")
    def find_retained_indices(points: pa.Array) -> pa.Array:
        indices = [
            douglas_peucker(line, tolerance_m)
            for line in _iter_complex_coordinates(points)
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    return (
        shape_lines.withColumn("kept", find_retained_indices("points.point"))
        .select(
            *SHAPE_KEYS,
            F.inline_outer(F.transform("kept", lambda i: F.get("points", i))),
        )
        .select(
            *SHAPE_KEYS,
            F.col("point.lat").alias("shape_pt_lat"),
            F.col("point.lon").alias("shape_pt_lon"),
            "shape_pt_sequence",
            "shape_dist_traveled",
        )
    )


def find_off_shape_positions(
    positions: DataFrame, shapes: Shapes, max_offset_m: float = 100
) -> DataFrame:
    """Return positions more than ``max_offset_m`` from their ``shape_id``, with the distance as ``offset_m``.

    Each shape is one row, with a bounding box per chunk of its polyline, so positions need only one
    join. Most positions are on route and are filtered out by checking a few nearby segments. For the
    rest, the exact distance is computed against the chunks whose bounding box is no further away
    than a known nearby vertex.
    """

    def segment_distance(segment: Column) -> Column:
        return distance_to_segment(point(), _vertex(segment), _vertex(segment + 1))

    def is_near_segment(segment: Column) -> Column:
        bounds = {
            axis: [F.get(f"{axis}s", segment + step) for step in (0, 1)]
            for axis in ("lon", "lat")
        }
        return (
            _is_within_bounds("lon", *bounds["lon"])
            & _is_within_bounds("lat", *bounds["lat"])
            & (segment_distance(segment) <= max_offset_m)
        )

    def has_nearby_segment(bbox: Column) -> Column:
        in_lon_range, in_lat_range = (
            _is_within_bounds(axis, bbox["low"][axis], bbox["high"][axis])
            for axis in ("lon", "lat")
        )
        return (
            in_lon_range
            & in_lat_range
            & F.exists(_segment_indices(bbox["chunk"]), is_near_segment)
        )

    distances = F.transform(
        F.flatten(F.transform(_candidate_chunks(), _segment_indices)), segment_distance
    )
    off_shape_distance = F.filter(
        F.array(F.array_min(distances)), lambda distance: distance > max_offset_m
    )
    lines = shapes.catalog.select(*SHAPE_KEYS, "relation_id").join(
        _build_chunk_bboxes(shapes.relation_points), RELATION_KEYS
    )
    return (
        positions.join(lines.drop("relation_id").hint("shuffle_hash"), SHAPE_KEYS)
        .filter(~F.exists("boxes", has_nearby_segment).eqNullSafe(True))
        .select(*positions.columns, F.explode(off_shape_distance).alias("offset_m"))
        .distinct()
    )


def _build_chunk_bboxes(points: DataFrame) -> DataFrame:
    """Collect each relation's ``lons`` and ``lats``, plus ``boxes`` with each ``chunk``'s start index and corners."""
    line = F.sort_array(
        F.collect_list(F.struct("shape_pt_sequence", "shape_pt_lon", "shape_pt_lat"))
    )

    def build_bbox(chunk: Column) -> Column:
        axes = [
            F.slice(name, chunk + 1, _SEGMENTS_PER_CHUNK + 1)
            for name in ("lons", "lats")
        ]
        low, high = (point(*map(agg_fn, axes)) for agg_fn in (F.array_min, F.array_max))
        return F.struct(chunk.alias("chunk"), low.alias("low"), high.alias("high"))

    chunk_starts = F.sequence(
        F.lit(0),
        F.greatest(F.array_size("lons") - 2, F.lit(0)),
        F.lit(_SEGMENTS_PER_CHUNK),
    )
    return (
        points.groupBy(*RELATION_KEYS)
        .agg(line["shape_pt_lon"].alias("lons"), line["shape_pt_lat"].alias("lats"))
        .filter(F.array_size("lons") >= 2)
        .withColumn("boxes", F.transform(chunk_starts, build_bbox))
    )


def _vertex(index: Column) -> Column:
    return point(F.get("lons", index), F.get("lats", index))


def _segment_indices(chunk: Column) -> Column:
    """Return the start vertex index of each segment in a chunk."""
    return F.sequence(
        chunk, F.least(chunk + _SEGMENTS_PER_CHUNK, F.array_size("lons") - 1) - 1
    )


def _is_within_bounds(axis: str, start: Column, end: Column) -> Column:
    return F.col(axis).between(
        F.least(start, end) - _MARGIN_DEG, F.greatest(start, end) + _MARGIN_DEG
    )


def _candidate_chunks() -> Column:
    """Return the chunks in a row's ``boxes`` that could contain the segment nearest to its position."""
    lon, lat = F.col("lon"), F.col("lat")

    def degrees_to_bbox(low: Column, high: Column) -> Column:
        dx = F.greatest(low["lon"] - lon, lon - high["lon"], F.lit(0.0)) * F.cos(
            F.radians(lat)
        )
        return F.hypot(dx, F.greatest(low["lat"] - lat, lat - high["lat"], F.lit(0.0)))

    def filter_chunks(upper_bound: Column) -> Column:
        return F.filter(
            "boxes",
            lambda bbox: degrees_to_bbox(bbox["low"], bbox["high"]) <= upper_bound,
        )["chunk"]

    def tighten_bound(upper_bound: Column, bbox: Column) -> Column:
        return F.least(
            upper_bound, degrees_to_bbox(_vertex(bbox["chunk"]), _vertex(bbox["chunk"]))
        )

    return F.reduce("boxes", F.lit(math.inf), tighten_bound, filter_chunks)


def monotone_assignment(stops: np.ndarray, points: np.ndarray) -> list[int]:
    """Return the index of the point assigned to each stop; ties go to the lower index at the earliest stop.

    Both arguments hold ``lon + 1j * lat``. Costs are integer millimetres, so ties are exact.
    """
    half_delta = (points[None, :] - stops[:, None]) * (np.pi / 360)
    cos_lat_product = np.outer(
        np.cos(np.radians(stops.imag)), np.cos(np.radians(points.imag))
    )
    half_chord = np.sqrt(
        np.sin(half_delta.imag) ** 2 + cos_lat_product * np.sin(half_delta.real) ** 2
    )
    distances_m = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(half_chord, 1))
    cost = np.floor(distances_m * 1000 + 0.5).astype(np.int64)
    for stop_index in range(len(stops) - 2, -1, -1):
        cost[stop_index] += np.minimum.accumulate(cost[stop_index + 1, ::-1])[::-1]

    assignment, point_index = [], 0
    for cost_to_go in cost:
        point_index += int(cost_to_go[point_index:].argmin())
        assignment.append(point_index)
    return assignment


def douglas_peucker(line: np.ndarray, tolerance_m: float) -> list[int]:
    """Return the indices retained by Douglas-Peucker simplification of a line of ``lon + 1j * lat``."""
    delta_deg = line - line[0]
    projected = (
        delta_deg.real * np.cos(np.radians(line[0].imag)) + 1j * delta_deg.imag
    ) * METRES_PER_DEGREE
    retained = {0, len(line) - 1}
    stack = [(0, len(line) - 1)]
    while stack:
        first, last = stack.pop()
        if last - first < 2:
            continue
        interior = projected[first + 1 : last] - projected[first]
        chord = projected[last] - projected[first]
        fractions = (interior / chord).real.clip(0, 1) if chord else 0
        distances = np.abs(interior - fractions * chord)
        farthest = int(distances.argmax())
        if distances[farthest] > tolerance_m:
            split = first + 1 + farthest
            retained.add(split)
            stack += [(first, split), (split, last)]
    return sorted(retained)


def _iter_complex_coordinates(lines: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over the lines of an Arrow column as arrays of complex numbers, ``lon + 1j * lat``."""
    lon, lat = (axis.to_numpy() for axis in lines.flatten().flatten())
    end_offsets = np.cumsum(lines.value_lengths().to_numpy())
    return iter(np.split(lon + 1j * lat, end_offsets)[:-1])
