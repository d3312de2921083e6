"""Stop locations, station platforms, walking transfers and proximity clustering."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.geo import is_valid_point, point, point_distance
from routeloom.operators.components import label_components
from routeloom.operators.keys import dedup_by_id
from routeloom.operators.lanes import join_in_lanes
from routeloom.operators.spatial import CELL_KEYS, join_within, with_grid_cell
from routeloom.workspace import stage

STOP_KEYS = ["feed_id", "stop_id"]


def get_located_stops(stops: DataFrame, id_col: str = "stop_id") -> DataFrame:
    """Keep the first row per stop id or code if its coordinates are valid, adding them as ``place``."""
    valid_stops = dedup_by_id(stops, id_col).filter(
        is_valid_point("stop_lon", "stop_lat")
    )
    return valid_stops.withColumn("place", point("stop_lon", "stop_lat"))


def get_boarding_stops(stops: DataFrame) -> DataFrame:
    """Return boarding stops with valid coordinates, excluding stations and their entrances."""
    boarding_stops = get_located_stops(stops).filter(
        F.coalesce("location_type", F.lit(0)) == 0
    )
    return boarding_stops.select(*STOP_KEYS, "parent_station", "place")


def get_station_platforms(stops: DataFrame) -> DataFrame:
    """Map each parent ``station_id`` to its child stops."""
    platforms = dedup_by_id(stops, "stop_id").filter(
        F.col("parent_station").isNotNull()
    )
    return platforms.select(
        "feed_id", F.col("parent_station").alias("station_id"), "stop_id"
    )


def walking_transfers(boarding_stops: DataFrame, max_walk_m: float = 250) -> DataFrame:
    """Return every ordered pair of distinct stops at most ``max_walk_m`` apart."""
    origins = boarding_stops.toDF(
        "feed_id", "from_stop_id", "from_station", "from_place"
    )
    targets = boarding_stops.toDF("feed_id", "to_stop_id", "to_station", "to_place")
    same_station = F.coalesce(
        F.col("from_station") == F.col("to_station"), F.lit(False)
    )
    return (
        join_within(
            origins,
            targets,
            ["feed_id"],
            "from_place",
            "to_place",
            max_walk_m,
            join=join_in_lanes,
        )
        .filter(F.col("from_stop_id") != F.col("to_stop_id"))
        .select(
            "feed_id",
            "from_stop_id",
            "to_stop_id",
            "distance_m",
            same_station.alias("same_station"),
        )
    )


def stop_clusters(boarding_stops: DataFrame, max_distance_m: float = 150) -> DataFrame:
    """Group stops by single-linkage clustering with a threshold of ``max_distance_m``.

    Stops are first bucketed into grid cells small enough that all stops in a cell are linked. Each
    cell is represented by its minimum stop id (``hub``). One pair within the threshold is enough to
    connect two cells, which avoids generating all pairs of co-located stops.
    """
    cell_size_m = 0.999 * max_distance_m / math.sqrt(3)
    stop_cells = with_grid_cell(
        boarding_stops.drop("parent_station"), "place", cell_size_m
    )
    cell_hubs = stop_cells.groupBy("feed_id", *CELL_KEYS).agg(
        F.min("stop_id").alias("hub")
    )
    members = stage(
        stop_cells.join(cell_hubs, ["feed_id", *CELL_KEYS]).drop(*CELL_KEYS)
    )

    locations = members.select("feed_id", "hub", "place").distinct()
    hubs = members.filter(F.col("stop_id") == F.col("hub")).select(
        "feed_id", "hub", "place"
    )
    candidate_edges = join_within(
        hubs.toDF("feed_id", "a", "hub_place"),
        locations.toDF("feed_id", "b", "place"),
        ["feed_id"],
        "hub_place",
        "place",
        2 * max_distance_m,
    ).filter(F.col("a") < F.col("b"))
    member_locations = locations.toDF("witness_feed", "witness_hub", "witness_place")
    is_member_in_range = (
        (F.col("feed_id") == F.col("witness_feed"))
        & (F.col("a") == F.col("witness_hub"))
        & (point_distance("place", "witness_place") <= max_distance_m)
    )
    edges = candidate_edges.join(member_locations, is_member_in_range, "left_semi")
    return label_components(members, edges, "hub").select(
        *STOP_KEYS,
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("stop_count"),
    )
