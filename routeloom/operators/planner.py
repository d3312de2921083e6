"""Journey planner inputs: a street and transit graph, and delays matched to scheduled trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import floor_div
from routeloom.functions.geo import point, point_distance
from routeloom.functions.times import DAY_SEC, HOUR_SEC, valid_timezone_or_null
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.keys import distinct_keys, dedup_by_id, union_all
from routeloom.operators.lanes import estimate_partition_count
from routeloom.operators.service import ROUTE, SERVICE, select_complete_trips
from routeloom.operators.spatial import join_within
from routeloom.operators.stops import STOP_KEYS
from routeloom.operators.street_map import (
    WAY_KEYS,
    extract_layer_ways,
    get_located_nodes,
)
from routeloom.operators.timetable import Timetable
from routeloom.workspace import stage

NODE = ["feed_id", "node_id"]
EDGE = ["feed_id", "from_id", "to_id"]

_ROWS_PER_TASK = 125_000
# Partition key for the arrivals of one route at one stop within one hour of Unix time.
_PERIOD = ["feed_id", "period", "route_id", "stop_code"]


def extract_street_vertices(elements: DataFrame) -> DataFrame:
    """Return the vertices with coordinates of each road that has at least two; ``is_end`` flags its endpoints."""
    roads = extract_layer_ways(elements).filter(F.col("layer") == "highway")
    way_window = Window.partitionBy(*WAY_KEYS).orderBy("position")
    is_first = F.col("previous").isNull()
    is_last = F.col("next").isNull()
    return (
        roads.select(*WAY_KEYS, F.posexplode("node_refs").alias("position", "node_id"))
        .join(get_located_nodes(elements), NODE)
        .withColumn("point", point())
        .withColumns(
            {
                "previous": F.lag("point").over(way_window),
                "next": F.lead("node_id").over(way_window),
            }
        )
        .filter(~(is_first & is_last))
        .withColumns(
            {
                "step_m": point_distance("previous", "point"),
                "is_end": is_first | is_last,
            }
        )
        .select(*WAY_KEYS, "position", "node_id", "point", "step_m", "is_end")
    )


def link_stops_to_streets(
    boarding_stops: DataFrame, vertices: DataFrame, radius_m: float = 250
) -> DataFrame:
    """Find each stop's nearest street vertex within ``radius_m`` and its ``length_m``; ties go to the lowest node id."""
    candidates = join_within(
        boarding_stops,
        vertices.select(*NODE, "point"),
        ["feed_id"],
        "place",
        "point",
        radius_m,
    )
    nearest = F.min(F.struct(F.col("distance_m").alias("length_m"), "node_id")).alias(
        "nearest"
    )
    return candidates.groupBy(*STOP_KEYS).agg(nearest).select(*STOP_KEYS, "nearest.*")


def build_link_edges(links: DataFrame) -> DataFrame:
    """Build bidirectional edges between stops and their linked street vertices."""
    return _make_bidirectional(
        links, vertex_id("stop", "stop_id"), vertex_id("node", "node_id")
    )


def build_street_edges(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Build bidirectional edges between consecutive junctions on a street, keeping the shortest per pair.

    A junction is a vertex at which a street ends, a stop is linked, or streets meet.
    """
    node_refs = vertices.select(*NODE, "is_end").unionByName(
        links.select(*NODE, F.lit(True).alias("is_end"))
    )
    nodes = node_refs.groupBy(*NODE).agg(
        (F.bool_or("is_end") | (F.count("*") > 1)).alias("is_junction")
    )
    preceding_window = (
        Window.partitionBy(*WAY_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    junction = F.when(F.col("is_junction"), F.struct("position", "node_id"))
    segments = (
        vertices.join(nodes.filter("is_junction"), NODE, "left")
        .withColumn("start", F.max(junction).over(preceding_window))
        .groupBy(*WAY_KEYS, "start")
        .agg(
            F.max_by("node_id", "position").alias("end"),
            F.sum("step_m").alias("length_m"),
        )
        .filter(F.col("start.node_id") != F.col("end"))
    )
    edges = _make_bidirectional(
        segments, vertex_id("node", "start.node_id"), vertex_id("node", "end")
    )
    return edges.groupBy(*EDGE).agg(F.min("length_m").alias("length_m"))


def build_hops(calls: DataFrame) -> DataFrame:
    """Pair each departure with the trip's next arrival, unless that arrival is earlier or at the same stop."""
    next_call = F.lead(F.struct("stop_id", "arrival_sec")).over(
        Window.partitionBy(*TRIP_KEY).orderBy("stop_sequence")
    )
    endpoints = [
        vertex_id("stop", "stop_id").alias("from_id"),
        vertex_id("stop", "next.stop_id").alias("to_id"),
    ]
    return (
        calls.withColumn("next", next_call)
        .select(
            *TRIP_KEY, "stop_sequence", *endpoints, "departure_sec", "next.arrival_sec"
        )
        .filter(
            (F.col("from_id") != F.col("to_id"))
            & (F.col("departure_sec") <= F.col("arrival_sec"))
        )
    )


def build_ride_edges(model_hops: DataFrame, timetable: Timetable) -> DataFrame:
    """Compute the minimum ride time and the trip count between consecutive stops, pre-aggregating by model trip."""
    trip_counts = timetable.trips.groupBy(
        "feed_id", F.col("model_id").alias("trip_id")
    ).count()
    return (
        model_hops.join(trip_counts.hint("merge"), TRIP_KEY)
        .groupBy(*EDGE, "trip_id", "count")
        .agg(F.min(F.col("arrival_sec") - F.col("departure_sec")).alias("ride_sec"))
        .groupBy(*EDGE)
        .agg(F.min("ride_sec").alias("ride_sec"), F.sum("count").alias("trip_count"))
    )


def build_graph_vertices(
    edges: DataFrame, vertices: DataFrame, located_stops: DataFrame
) -> DataFrame:
    """Return the distinct edge endpoints with their coordinates, which are null for stops without a location."""
    endpoints = edges.select(
        "feed_id", F.explode(F.array("from_id", "to_id")).alias("vertex_id")
    ).distinct()
    nodes = vertices.select(
        "feed_id", vertex_id("node", "node_id"), "point.*"
    ).distinct()
    coordinates = nodes.union(
        located_stops.select("feed_id", vertex_id("stop", "stop_id"), "place.*")
    )
    return endpoints.join(
        coordinates.toDF(*endpoints.columns, "lon", "lat"), endpoints.columns, "left"
    )


def vertex_id(kind: str, name: str) -> Column:
    """Build the graph vertex id of a ``node`` or ``stop``."""
    return F.concat(F.lit(f"{kind}:"), F.col(name).cast("string"))


def match_arrivals(
    arrivals: DataFrame,
    stops: DataFrame,
    timetable: Timetable,
    trips: DataFrame,
    days: DataFrame,
    feeds: DataFrame,
    max_delay_sec: int = 1800,
) -> DataFrame:
    """Match each ``arrival_epoch`` of a route at a ``stop_code`` to the scheduled call nearest in time.

    Ties go to the earlier call, then the lowest trip, sequence and date. Calls are expanded to dates only
    for the hours that have an arrival on their route at their stop. Arrivals are shuffled once, to
    co-locate them with those calls, and the result is range-partitioned by feed and hour.
    """
    stop_codes = dedup_by_id(stops, "stop_code").select(
        "feed_id", "stop_code", "stop_id"
    )
    hourly_arrivals = stage(
        arrivals.withColumn("period", floor_div(F.col("arrival_epoch"), HOUR_SEC))
    )
    periods = stage(
        hourly_arrivals.select(*_PERIOD)
        .distinct()
        .join(stop_codes, ["feed_id", "stop_code"])
    )
    route_trips = select_complete_trips(trips, "route_id", "service_id").join(
        periods.select(*ROUTE).distinct().hint("merge"), ROUTE
    )
    arrival_stops = stage(distinct_keys(periods, "stop_id"))
    calls = stage(
        timetable.transform(lambda df: df.join(arrival_stops, STOP_KEYS, "left_semi"))
        .with_details(route_trips)
        .calls()
    )
    due_calls = _find_due_calls(periods, calls, days, feeds, max_delay_sec)

    epoch = F.col("arrival_epoch")
    period_window = Window.partitionBy(*_PERIOD).orderBy(
        F.coalesce(epoch, "call.due"), "call"
    )
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_first_key = F.when(F.isnotnull("call"), F.struct(-F.col("call.due"), "call"))
    window_cols = {
        "stop_id": F.max("stop_id").over(full_window),
        "before": F.min(latest_first_key).over(running_window)["call"],
        "after": F.expr("lead(call) IGNORE NULLS").over(period_window),
    }
    is_previous_closer = F.isnull("after") | (
        epoch - F.col("before.due") <= F.col("after.due") - epoch
    )
    delay = (epoch - F.col("call.due")).alias("delay_sec")
    return (
        # Include the period rows so that arrivals get a stop_id even when no call is scheduled.
        union_all(
            [hourly_arrivals.withColumn("is_arrival", F.lit(True)), periods, due_calls]
        )
        .repartitionByRange(
            estimate_partition_count(_ROWS_PER_TASK, hourly_arrivals, periods, calls),
            *_PERIOD,
        )
        .withColumns(window_cols)
        .filter("is_arrival")
        .withColumn(
            "call",
            F.when(is_previous_closer, F.col("before")).otherwise(F.col("after")),
        )
        .withColumn("call", F.when(F.abs(delay) <= max_delay_sec, F.col("call")))
        .select(
            *arrivals.columns,
            "stop_id",
            "call.trip_id",
            "call.stop_sequence",
            "call.service_date",
            delay,
        )
    )


def _find_due_calls(
    periods: DataFrame,
    calls: DataFrame,
    days: DataFrame,
    feeds: DataFrame,
    max_delay_sec: int,
) -> DataFrame:
    """Return each ``call`` whose ``due`` time, in Unix seconds, is in a period or within ``max_delay_sec`` of it.

    Each period is converted to schedule time for the few service days that can overlap it, then joined
    to calls on route, stop and hour.
    """
    latest_arrivals = calls.groupBy(*ROUTE, "stop_id").agg(
        F.max("arrival_sec").alias("latest_sec")
    )
    start = F.col("period") * HOUR_SEC - max_delay_sec
    end = (F.col("period") + 1) * HOUR_SEC - 1 + max_delay_sec
    candidate_days = F.sequence(
        floor_div(start - F.col("latest_sec"), DAY_SEC) - 1, floor_div(end, DAY_SEC) + 1
    )
    time_zone = F.coalesce("zone", F.lit("UTC"))
    noon = F.to_utc_timestamp(
        F.timestamp_seconds(F.col("day") * DAY_SEC + DAY_SEC // 2), time_zone
    )
    start_sec = start - F.col("origin")
    end_sec = end - F.col("origin")
    dated_periods = stage(
        periods.join(latest_arrivals.hint("merge"), [*ROUTE, "stop_id"])
        .join(
            feeds.select("feed_id", valid_timezone_or_null("time_zone").alias("zone")),
            "feed_id",
            "left",
        )
        .withColumn("day", F.explode(candidate_days))
        .withColumn("origin", F.unix_seconds(noon) - DAY_SEC // 2)
        .filter((end_sec >= 0) & (start_sec <= F.col("latest_sec")))
        .withColumn("service_date", F.date_from_unix_date(F.col("day").cast("int")))
        .select(*periods.columns, "origin", "service_date")
    )
    # Calendars are tiny on disk but large in memory, so Spark must not auto-broadcast them based on file size.
    date_keys = ["feed_id", "service_date"]
    active_services = (
        days.join(
            stage(dated_periods.select(*date_keys).distinct()), date_keys, "left_semi"
        )
        .hint("merge")
        .join(calls.select(*ROUTE, "service_id").distinct(), SERVICE)
        .groupBy(*ROUTE, "service_date")
        .agg(F.collect_set("service_id").alias("services"))
    )
    join_keys = [*ROUTE, "stop_id", "hour"]
    num_partitions = estimate_partition_count(_ROWS_PER_TASK, dated_periods, calls)
    due_epoch = (F.col("origin") + F.col("arrival_sec")).alias("due")
    return (
        dated_periods.join(active_services.hint("merge"), [*ROUTE, "service_date"])
        .withColumn(
            "hour",
            F.explode(
                F.sequence(floor_div(start_sec, HOUR_SEC), floor_div(end_sec, HOUR_SEC))
            ),
        )
        .repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(
            calls.withColumn(
                "hour", floor_div(F.col("arrival_sec"), HOUR_SEC)
            ).repartition(num_partitions, *join_keys),
            join_keys,
        )
        .filter(
            F.col("arrival_sec").between(start_sec, end_sec)
            & F.array_contains("services", F.col("service_id"))
        )
        .select(
            *_PERIOD,
            F.struct(due_epoch, "trip_id", "stop_sequence", "service_date").alias(
                "call"
            ),
        )
    )


def _make_bidirectional(df: DataFrame, source: Column, target: Column) -> DataFrame:
    directions = F.array(
        *(
            F.struct(a.alias("from_id"), b.alias("to_id"))
            for a, b in ((source, target), (target, source))
        )
    )
    return df.select("feed_id", F.inline(directions), "length_m")
