"""Build journey planner inputs: the routing graph and real-time trip delays."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.jobs import job
from routeloom.operators import planner
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.entities import (
    SNAPSHOT_KEY,
    TRIP_UPDATE_FIELDS,
    entity_columns,
)
from routeloom.operators.keys import union_all
from routeloom.operators.planner import EDGE
from routeloom.operators.stops import STOP_KEYS, get_boarding_stops, get_located_stops
from routeloom.operators.timetable import Timetable
from routeloom.plans.realtime import build_archived_trip_updates
from routeloom.plans.service import (
    service_days,
    build_valid_timetable,
    read_trip_details,
)
from routeloom.sinks.tables import BY_FEED, write_table
from routeloom.sources.tables import read_tables
from routeloom.workspace import (
    resolve_output_folder,
    run_concurrently,
    stage,
    stage_all,
)


@job
def build_planner_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a routing graph per feed from streets, stops and the published timetable, and return its edges.

    An edge is a ``street`` between junctions, a ``link`` between a stop and its nearest street vertex, or
    a ``ride`` between consecutive stops. The edges, vertices, per-trip ride times and unlinked stops
    are all written under ``graph``.
    """
    elements, stops = read_tables(spark, data_dir, "map_elements", "stops")

    def build_street_network() -> tuple[DataFrame, DataFrame]:
        vertices = stage(planner.extract_street_vertices(elements))
        return vertices, stage(
            planner.link_stops_to_streets(get_boarding_stops(stops), vertices)
        )

    def build_ride_timetable() -> Timetable:
        services = read_trip_details(spark, data_dir).select(*TRIP_KEY, "service_id")
        timetable = build_valid_timetable(spark, data_dir).with_details(services)
        return Timetable(
            *stage_all(planner.build_hops(timetable.model_calls), timetable.trips)
        )

    (vertices, links), hops = run_concurrently(
        spark, build_street_network, build_ride_timetable
    )
    edges_by_type = {
        "street": planner.build_street_edges(vertices, links),
        "link": planner.build_link_edges(links),
        "ride": planner.build_ride_edges(hops.model_calls, hops),
    }
    edges = union_all(
        df.withColumn("edge_type", F.lit(edge_type))
        for edge_type, df in edges_by_type.items()
    )
    graph_dir = f"{resolve_output_folder(spark, out_dir)}/graph"
    edges = edges.select(*EDGE, "edge_type", "length_m", "ride_sec", "trip_count")
    edges = write_table(edges, f"{graph_dir}/edges", BY_FEED, ["from_id"])
    auxiliary_tables = {
        "vertices": planner.build_graph_vertices(
            edges, vertices, get_located_stops(stops)
        ),
        "unlinked_stops": get_boarding_stops(stops)
        .join(links, STOP_KEYS, "left_anti")
        .select(*STOP_KEYS, "place.*"),
    }
    run_concurrently(
        spark,
        lambda: write_table(
            hops.in_trip_ranges(["stop_sequence"]),
            f"{graph_dir}/ride_times",
            BY_FEED,
            in_ranges=True,
        ),
        *(
            partial(write_table, df, f"{graph_dir}/{name}", BY_FEED)
            for name, df in auxiliary_tables.items()
        ),
    )
    return edges


@job
def match_estimates_to_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each published arrival estimate to a scheduled stop time within 30 minutes and compute its delay.

    Service days are interpreted in the agency's time zone. Unmatched estimates are kept in the output.
    """
    stops, feeds = read_tables(spark, data_dir, "stops", "feeds")
    updates = build_archived_trip_updates(spark, data_dir).select(
        *SNAPSHOT_KEY, *entity_columns(TRIP_UPDATE_FIELDS)
    )
    update_cols = [*SNAPSHOT_KEY, "entity_id", "route_id", "arrival_epoch"]
    arrivals = updates.select(
        *update_cols, F.col("stop_id").cast("bigint").alias("stop_code")
    )
    timetable, days = run_concurrently(
        spark,
        lambda: build_valid_timetable(spark, data_dir),
        lambda: stage(service_days(spark, data_dir)),
    )
    matched = planner.match_arrivals(
        arrivals, stops, timetable, read_trip_details(spark, data_dir), days, feeds
    )
    match_cols = [
        F.col("stop_id").alias("static_stop_id"),
        "trip_id",
        "stop_sequence",
        "service_date",
        "delay_sec",
    ]
    path = f"{resolve_output_folder(spark, out_dir)}/matched_updates"
    return write_table(
        matched.select(*update_cols, *match_cols),
        path,
        BY_FEED,
        ["snapshot_at", "entity_id"],
        in_ranges=True,
    )
