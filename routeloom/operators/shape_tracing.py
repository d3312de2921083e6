"""Infer shapes from vehicle positions alone.

Input fixes must have a ``shape_id``, a ``point``, the ``elapsed_sec`` since their trip's scheduled
start, and a ``run`` that identifies that trip on that day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.geo import point, point_distance
from routeloom.operators.lanes import estimate_partition_count
from routeloom.operators.polylines import find_off_shape_positions
from routeloom.operators.shapes import (
    SHAPE_KEYS,
    Shapes,
    with_cumulative_distance,
    with_segment_distances,
)
from routeloom.operators.spatial import (
    CELL_KEYS,
    centroid,
    to_ecef,
    join_within,
    with_grid_cell,
)
from routeloom.operators.street_map import RELATION_KEYS
from routeloom.operators.waypoint_order import infer_driving_order
from routeloom.workspace import stage

NEAR_M = 50
_WAYPOINT_M = 50
# Fixes in the same cell more than this many minutes of trip time apart belong to different visits.
_VISIT_GAP_MIN = 4
_SAMPLE_M = 20
_FIXES_PER_TASK = 250_000
_POINT_KEYS = [*SHAPE_KEYS, "shape_pt_sequence"]


def trace_shapes(fixes: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Build ``shapes.txt`` rows, with the ``fix_count`` near each, for shapes with at least two distinct points.

    Fixes are aggregated into *waypoints*, one per visit to a 50 m grid cell, so their number scales with
    route length rather than archive size. Waypoints with less than ``min_support`` of the shape's typical
    run count are dropped as outliers. The rest are sorted into driving order.
    """

    @F.arrow_udf("array<int>")
    def order_waypoints(shapes: pa.Array) -> pa.Array:
        features = shapes.flatten().flatten().to_numpy().reshape(-1, 5)
        per_shape = np.split(features, np.cumsum(shapes.value_lengths().to_numpy()))[
            :-1
        ]
        return pa.array(
            [infer_driving_order(rows[:, :3], *rows[:, 3:].T) for rows in per_shape],
            pa.list_(pa.int32()),
        )

    waypoint = F.struct(
        "point", F.array(*to_ecef("point"), "elapsed_sec", "runs").alias("features")
    )
    traced = (
        _aggregate_waypoints(fixes, min_support)
        .groupBy(*SHAPE_KEYS)
        .agg(F.sort_array(F.collect_list(waypoint)).alias("waypoints"))
        .withColumn("path", order_waypoints("waypoints.features"))
        .select(
            *SHAPE_KEYS,
            F.transform("path", lambda i: F.get("waypoints", i)["point"]).alias("line"),
        )
    )
    line = F.when(F.size(F.array_distinct("line")) >= 2, F.col("line")).otherwise(
        F.col("extremes")
    )
    vertices = traced.join(_find_fallback_endpoints(fixes), SHAPE_KEYS).select(
        *SHAPE_KEYS, F.posexplode(line).alias("position", "point")
    )
    route_vertices = vertices.withColumns(
        {"relation_id": F.col("shape_id"), "way_order": F.lit(1)}
    )
    with_distances = with_cumulative_distance(with_segment_distances(route_vertices))
    points = stage(
        with_distances.withColumn("shape_pt_sequence", F.col("position") + 1)
    )

    fix_points = fixes.select(*SHAPE_KEYS, F.col("point").alias("spot"))
    pairs = join_within(
        points.select(*_POINT_KEYS, "point"),
        fix_points,
        SHAPE_KEYS,
        "point",
        "spot",
        NEAR_M,
        radii_per_cell=24,
    )
    fix_counts = pairs.groupBy(*_POINT_KEYS).count()
    return points.join(fix_counts, _POINT_KEYS, "left").select(
        *SHAPE_KEYS,
        F.col("point.lat").alias("shape_pt_lat"),
        F.col("point.lon").alias("shape_pt_lon"),
        "shape_pt_sequence",
        "shape_dist_traveled",
        F.zeroifnull("count").alias("fix_count"),
    )


def map_status(catalog: DataFrame, breaks: DataFrame) -> DataFrame:
    """Label each catalog shape ``broken`` if its relation has a break, and ``sound`` otherwise."""
    broken = breaks.select(
        *RELATION_KEYS, F.lit("broken").alias("map_status")
    ).distinct()
    return (
        catalog.join(broken, RELATION_KEYS, "left")
        .select(*SHAPE_KEYS, "map_status")
        .fillna("sound", "map_status")
    )


def fixes_left_out(fixes: DataFrame, traced: DataFrame) -> DataFrame:
    """Return the fixes that are far from their traced shape or have none, with the ``reason``."""
    positions = fixes.select("record_id", *SHAPE_KEYS, "point.*")
    missing_shapes = stage(
        positions.select(*SHAPE_KEYS)
        .distinct()
        .join(traced.select(*SHAPE_KEYS).distinct(), SHAPE_KEYS, "left_anti")
    )
    untraced = positions.join(missing_shapes, SHAPE_KEYS, "left_semi").withColumn(
        "reason", F.lit("shape_not_drawn")
    )
    off_shape = find_off_shape_positions(
        positions, Shapes.of(traced), NEAR_M
    ).withColumn("reason", F.lit("rarely_driven"))
    return off_shape.unionByName(untraced, allowMissingColumns=True)


def compare_shapes(
    traced: DataFrame, mapped: DataFrame, tolerance_m: float = 30
) -> DataFrame:
    """For shapes in both inputs, compute each line's length and how much is within ``tolerance_m`` of the other."""

    def measure_overlap(points: DataFrame, other: DataFrame, prefix: str) -> DataFrame:
        # Samples are generated within their shape's partition, so they are neither shuffled nor materialized.
        samples = _resample_lines(
            points.join(other.select(*SHAPE_KEYS).distinct(), SHAPE_KEYS, "left_semi")
        )
        off_shape = (
            find_off_shape_positions(samples, Shapes.of(other), tolerance_m)
            .groupBy(*SHAPE_KEYS)
            .agg(F.sum("m").alias("far"))
        )
        lengths = (
            samples.groupBy(*SHAPE_KEYS)
            .agg(F.sum("m").alias(f"{prefix}_m"))
            .join(off_shape, SHAPE_KEYS, "left")
        )
        return lengths.withColumn(
            f"{prefix}_near_m", F.col(f"{prefix}_m") - F.zeroifnull("far")
        ).drop("far")

    return measure_overlap(traced, mapped, "drawn").join(
        measure_overlap(mapped, traced, "mapped"), SHAPE_KEYS
    )


def _aggregate_waypoints(fixes: DataFrame, min_support: float) -> DataFrame:
    """Aggregate fixes into one waypoint per shape, grid cell and visit, dropping those with low support.

    Pre-aggregating limits a cell to one row per minute of a day, however many fixes it contains.
    """
    cell_keys = [*SHAPE_KEYS, *CELL_KEYS]
    minute = F.col("minute")
    cell_window = Window.partitionBy(*cell_keys).orderBy(minute)
    num_partitions = estimate_partition_count(_FIXES_PER_TASK, fixes)
    cell_visits = (
        with_grid_cell(
            fixes.repartition(num_partitions, *SHAPE_KEYS, "run"), "point", _WAYPOINT_M
        )
        .groupBy(*cell_keys, "run", F.floor(F.col("elapsed_sec") / 60).alias("minute"))
        .agg(
            centroid("point").alias("point"), F.min("elapsed_sec").alias("elapsed_sec")
        )
        .withColumn(
            "waited",
            minute
            - F.lag(minute).over(Window.partitionBy(*cell_keys, "run").orderBy(minute)),
        )
        .filter(F.col("waited").isNull() | (F.col("waited") > _VISIT_GAP_MIN))
    )

    def build_weighted_aggs(weight: Column) -> list[Column]:
        mean_elapsed = (F.sum(F.col("elapsed_sec") * weight) / F.sum(weight)).alias(
            "elapsed_sec"
        )
        return [
            centroid("point", weight).alias("point"),
            mean_elapsed,
            F.sum(weight).alias("runs"),
        ]

    return (
        cell_visits.groupBy(*cell_keys, minute)
        .agg(*build_weighted_aggs(F.lit(1)))
        .repartition(num_partitions, *SHAPE_KEYS)
        .withColumn("is_new", minute - F.lag(minute).over(cell_window) > _VISIT_GAP_MIN)
        .withColumn("visit", F.count_if("is_new").over(cell_window))
        .groupBy(*cell_keys, "visit")
        .agg(*build_weighted_aggs(F.col("runs")))
        .withColumn(
            "usual",
            F.percentile("runs", 0.25, F.col("runs")).over(
                Window.partitionBy(*SHAPE_KEYS)
            ),
        )
        .filter(F.col("runs") >= F.col("usual") * min_support)
    )


def _find_fallback_endpoints(fixes: DataFrame) -> DataFrame:
    """Return each shape's westernmost and easternmost points, in time order, as a minimal fallback line.

    Shapes with only one distinct point are dropped.
    """
    west, east = (
        agg_func(F.struct("point", "elapsed_sec")) for agg_func in (F.min, F.max)
    )
    endpoints = F.sort_array(
        F.array(
            *(
                F.struct(end["elapsed_sec"], end["point"].alias("point"))
                for end in (west, east)
            )
        )
    )
    extremes = fixes.groupBy(*SHAPE_KEYS).agg(endpoints["point"].alias("extremes"))
    return extremes.filter(F.col("extremes")[0] != F.col("extremes")[1])


def _resample_lines(points: DataFrame) -> DataFrame:
    """Sample evenly spaced points along each line segment, each representing ``m`` metres of it."""
    start = point("shape_pt_lon", "shape_pt_lat")
    end = F.col("end")
    next_point = F.lead(start).over(
        Window.partitionBy(*SHAPE_KEYS).orderBy("shape_pt_sequence")
    )
    sample_count = F.ceil(F.col("step_m") / _SAMPLE_M)
    fraction = (F.col("sample") - 0.5) / sample_count
    return (
        points.withColumn("end", next_point)
        .withColumn("step_m", point_distance(start, end))
        .filter(F.col("step_m") > 0)
        .withColumn("sample", F.explode(F.sequence(F.lit(1), sample_count)))
        .withColumns(
            {
                axis: start[axis] + fraction * (end[axis] - start[axis])
                for axis in ("lon", "lat")
            }
        )
        .select(
            *_POINT_KEYS,
            "sample",
            "lon",
            "lat",
            (F.col("step_m") / sample_count).alias("m"),
        )
    )
