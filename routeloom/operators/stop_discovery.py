"""Infer stop locations from the GPS fixes of stationary vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.operators.series import number_rows
from routeloom.operators.spatial import CELL_KEYS, centroid, join_within, with_grid_cell
from routeloom.workspace import stage

_GRID_CELL_M = 10
_SMOOTHING_M = 20


def detect_stop_locations(
    fixes: DataFrame, radius_m: float = 30, min_fixes: int = 5
) -> DataFrame:
    """Find density peaks of stationary fixes, more than ``radius_m`` apart and numbered per feed.

    ``fix_count`` is the number of stationary fixes within ``radius_m`` and must be at least ``min_fixes``.
    Fixes are pre-aggregated into ten-metre grid cells before any comparison, so the cost of peak
    detection does not depend on the length of the archive or the traffic at a terminus.
    """
    stationary_counts = stage(
        fixes.filter(F.col("speed_kmh") == 0).groupBy("feed_id", "point").count()
    )
    cells = stage(
        with_grid_cell(stationary_counts, "point", _GRID_CELL_M)
        .groupBy("feed_id", *CELL_KEYS)
        .agg(centroid("point", "count").alias("point"), F.sum("count").alias("count"))
        .drop(*CELL_KEYS)
    )
    seeds = cells.select("feed_id", F.col("point").alias("seed"))
    candidates = stage(
        join_within(seeds, cells, ["feed_id"], "seed", "point", _SMOOTHING_M)
        .groupBy("feed_id", "seed")
        .agg(F.sum("count").alias("density"), centroid("point", "count").alias("place"))
        .select("feed_id", "place", F.struct("density", "seed").alias("rank"))
    )
    neighbours = candidates.toDF("feed_id", "rival_place", "rival_rank")
    peaks = (
        join_within(
            candidates, neighbours, ["feed_id"], "place", "rival_place", radius_m
        )
        .groupBy("feed_id", "place", "rank")
        .agg(F.max("rival_rank").alias("best"))
        .filter(F.col("rank") == F.col("best"))
    )
    locations = stage(
        join_within(peaks, stationary_counts, ["feed_id"], "place", "point", radius_m)
        .groupBy("feed_id", "place.lat", "place.lon")
        .agg(F.sum("count").alias("fix_count"))
        .filter(F.col("fix_count") >= min_fixes)
    )
    numbered = number_rows(
        locations, ["feed_id"], F.floor(F.col("lat") * 100), ["lat", "lon"], "place_no"
    )
    return numbered.select(
        "feed_id", F.col("place_no").cast("int"), "lat", "lon", "fix_count"
    )
