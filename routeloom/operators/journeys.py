"""Distributed transit routing from every station to all reachable stops.

A *line* is a sequence of stop calls operated at one or more times. Connected lines are split into
graph partitions of bounded size (the ``district`` column), and each partition's origin stations are
salted across tasks according to the estimated work. Costs at boundary stops are propagated to adjacent
partitions until convergence. Partitioning affects the number of iterations, usually one, but not the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null, floor_div
from routeloom.functions.times import HOUR_SEC
from routeloom.operators.components import connected_components
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.keys import union_all
from routeloom.operators.lanes import (
    replicate_to_salt_buckets,
    count_salt_buckets,
    deal_to_lanes,
)
from routeloom.operators.series import number_rows
from routeloom.operators.service import SERVICE, select_complete_trips
from routeloom.operators.stops import STOP_KEYS
from routeloom.operators.timetable import TEMPLATE, Timetable
from routeloom.workspace import stage

LINES_PER_DISTRICT = 30_000
# Target work per salt bucket, measured as seed count times the number of calls in the graph partition.
_WORK_PER_LANE = 500_000
# Stations are searched in batches sized to keep stations times calls around this limit.
_CELLS_IN_MEMORY = 4_000_000
# Larger than any time value, so a group index and a time can be packed into one integer.
_SPAN = 2**32
_NEVER = _SPAN // 4


def fewest_rides(
    platforms: DataFrame, templates: DataFrame, district_size: int = LINES_PER_DISTRICT
) -> DataFrame:
    """Return the minimum ``ride_count`` from each station to every reachable stop.

    This is an earliest-arrival search where lines run on demand, rides cost 0 and boarding costs 1.
    """
    lines = (
        templates.filter(all_not_null("template_id", "stop_sequence", "stop_id"))
        .groupBy(*TEMPLATE)
        .agg(_collect_sorted_calls(F.lit(0), F.lit(0)))
        .drop("template_id")
    )
    min_costs = _find_min_costs(
        platforms.withColumn("cost", F.lit(0)), lines, ["feed_id"], 1, district_size
    )
    ride_counts = min_costs.filter(F.col("cost") > 0).withColumnRenamed(
        "cost", "ride_count"
    )
    return platforms.withColumn("ride_count", F.lit(0)).unionByName(ride_counts)


def find_earliest_arrivals(
    platforms: DataFrame,
    timetable: Timetable,
    trips: DataFrame,
    departure_sec: int = 8 * HOUR_SEC,
    transfer_sec: int = 120,
    district_size: int = LINES_PER_DISTRICT,
) -> DataFrame:
    """Return the earliest ``arrival_sec`` at every other reachable stop, per station and service.

    Riders depart at or after ``departure_sec`` and need ``transfer_sec`` to transfer at a stop.
    Trips that share a model never overtake each other, so they form one line with a list of time
    offsets (``shifts``), whose length is bounded by the number of seconds in a service day.
    """
    calls = timetable.model_calls.groupBy(*TRIP_KEY).agg(
        _collect_sorted_calls(F.col("arrival_sec"), F.col("departure_sec"))
    )
    lines = (
        timetable.trips.join(select_complete_trips(trips, "service_id"), TRIP_KEY)
        .groupBy(*SERVICE, F.col("model_id").alias("trip_id"))
        .agg(F.sort_array(F.collect_set("shift_sec")).alias("shifts"))
        .join(calls, TRIP_KEY)
        .drop("trip_id")
    )
    origins = platforms.withColumn("cost", F.lit(departure_sec - transfer_sec))
    return (
        _find_min_costs(origins, lines, SERVICE, transfer_sec, district_size)
        .join(platforms, platforms.columns, "left_anti")
        .select(
            "feed_id",
            "station_id",
            "service_id",
            "stop_id",
            F.col("cost").alias("arrival_sec"),
        )
    )


def _collect_sorted_calls(arrival: Column, departure: Column) -> Column:
    call = F.struct(
        "stop_sequence", "stop_id", arrival.alias("arrives"), departure.alias("departs")
    )
    return F.sort_array(F.collect_set(call)).alias("calls")


def _find_min_costs(
    origins: DataFrame,
    lines: DataFrame,
    network_keys: list[str],
    change: int,
    size: int,
) -> DataFrame:
    """Return the minimum ``cost`` from each station to every reachable stop, per ``network_keys``."""
    lines = _partition_lines(stage(lines), network_keys, size)
    stop_keys = [*network_keys, "stop_id"]
    origin_keys = [*network_keys, "station_id"]
    partition_stops = stage(
        lines.select(
            *network_keys, "district", F.explode("calls.stop_id").alias("stop_id")
        )
        .groupBy(*stop_keys, "district")
        .count()
        .withColumn(
            "district_calls",
            F.sum("count").over(Window.partitionBy(*network_keys, "district")),
        )
        .withColumn("is_border", F.count("*").over(Window.partitionBy(*stop_keys)) > 1)
    )
    labels = improved = stage(
        _search_within_partitions(
            stage(origins.join(partition_stops, STOP_KEYS)), lines, network_keys, change
        )
    )
    converged = []
    while True:
        boundary_labels = improved.join(partition_stops.filter("is_border"), stop_keys)
        seeds = stage(boundary_labels.filter(F.col("district") != F.col("found_in")))
        if seeds.isEmpty():
            return union_all([labels, *converged]).select(
                *origin_keys, "stop_id", "cost"
            )
        active_origins = seeds.select(*origin_keys).distinct()
        converged.append(labels.join(active_origins, origin_keys, "left_anti"))
        previous_labels = labels.join(
            active_origins, origin_keys, "left_semi"
        ).withColumn("known", F.col("cost"))
        labels = stage(
            union_all(
                [
                    previous_labels,
                    _search_within_partitions(seeds, lines, network_keys, change),
                ]
            )
            .groupBy(*origin_keys, "stop_id")
            .agg(
                F.min("cost").alias("cost"),
                F.min("known").alias("known"),
                F.min_by("found_in", "cost").alias("found_in"),
            )
        )
        improved = labels.filter(~F.col("cost").eqNullSafe(F.col("known")))


def _partition_lines(lines: DataFrame, network_keys: list[str], size: int) -> DataFrame:
    """Split lines by connected component, then into partitions of at most ``size`` lines.

    Components share no stops, so separating them adds no iterations.
    """
    min_stop_id = F.array_min("calls.stop_id")
    edges = lines.select(
        "feed_id", min_stop_id.alias("a"), F.explode("calls.stop_id").alias("b")
    )
    component_lines = lines.withColumn("node", min_stop_id).join(
        connected_components(edges), ["feed_id", "node"]
    )
    numbered = number_rows(
        component_lines,
        [*network_keys, "component"],
        F.col("node"),
        ["calls"],
        "number",
    )
    partition_id = F.xxhash64("component", floor_div(F.col("number") - 1, size)).alias(
        "district"
    )
    return stage(numbered.select(*lines.columns, partition_id))


def _search_within_partitions(
    seeds: DataFrame, lines: DataFrame, network_keys: list[str], change: int
) -> DataFrame:
    """Find the stops reachable from the seeds within their graph partition, recorded as ``found_in``."""
    partition_keys = [*network_keys, "district"]
    columns = [*partition_keys, "station_id", "stop_id", "cost"]
    salt_counts = count_salt_buckets(
        seeds,
        partition_keys,
        F.least(F.sum("district_calls") / _WORK_PER_LANE, F.count("*")),
    )
    seeds = seeds.select(*columns)
    salted_seeds = deal_to_lanes(seeds, salt_counts, "station_id")
    replicated_lines = replicate_to_salt_buckets(lines, salt_counts)

    def search_bucket(bucket_seeds: pa.Table, partition_lines: pa.Table) -> pa.Table:
        origins = bucket_seeds.select(columns)
        return (
            _RaptorPartition(partition_lines, change).reach(origins)
            if len(origins)
            else origins
        )

    return (
        salted_seeds.groupBy(*partition_keys, "lane")
        .cogroup(
            replicated_lines.toDF(*replicated_lines.columns).groupBy(
                *partition_keys, "lane"
            )
        )
        .applyInArrow(search_bucket, seeds.schema.toNullable())
        .withColumnRenamed("district", "found_in")
    )


class _RaptorPartition:
    """A partition's lines stored as flat arrays and searched in rounds, as in RAPTOR (Delling et al., 2012)."""

    def __init__(self, lines: pa.Table, change: int):
        calls = lines["calls"].combine_chunks()
        sequence, stop_id, arrivals, departures = calls.flatten().flatten()
        self.change = change
        self.stop_ids = stop_id.unique()
        self.sequence, self.arrives, self.departs = map(
            np.asarray, (sequence, arrivals, departures)
        )
        self.stop = pc.index_in(stop_id, self.stop_ids).to_numpy()
        self.line = calls.value_parent_indices().to_numpy()
        self.line_end = np.searchsorted(self.line, self.line, "right")
        self.by_stop = np.argsort(self.stop)
        self.stop_start = np.searchsorted(
            self.stop[self.by_stop], np.arange(len(self.stop_ids) + 1)
        )
        self.runs = None
        if "shifts" in lines.column_names:
            shifts = lines["shifts"].combine_chunks()
            runs = (
                shifts.value_parent_indices().to_numpy() * _SPAN
                + shifts.flatten().to_numpy()
            )
            self.runs = np.append(runs, len(lines) * _SPAN)

    def reach(self, seeds: pa.Table) -> pa.Table:
        """Return the minimum ``cost`` from each seed station to every reachable stop, in the seeds' schema."""
        station = pc.index_in(
            seeds["station_id"], seeds["station_id"].unique()
        ).to_numpy()
        stop = pc.index_in(seeds["stop_id"], self.stop_ids).to_numpy()
        cost = seeds["cost"].to_numpy()
        batch_size = min(_CELLS_IN_MEMORY // len(self.stop), station.max()) + 1
        results = []
        for batch_start in range(0, station.max() + 1, batch_size):
            in_batch = (station >= batch_start) & (station < batch_start + batch_size)
            min_costs = np.full((batch_size, len(self.stop_ids)), _NEVER)
            improved = station[in_batch] - batch_start, stop[in_batch]
            np.minimum.at(min_costs, improved, cost[in_batch])
            while len(improved[0]):
                improved = self._ride(min_costs, *self._board(min_costs, *improved))
            origin, destination = np.nonzero(min_costs < _NEVER)
            results.append(
                (origin + batch_start, destination, min_costs[origin, destination])
            )
        origin, destination, cost = map(np.concatenate, zip(*results))
        rows = seeds.drop_columns(["stop_id", "cost"]).take(
            np.unique(station, return_index=True)[1][origin]
        )
        rows = rows.append_column("stop_id", self.stop_ids.take(destination))
        return rows.append_column("cost", pa.array(cost, pa.int32()))

    def _board(
        self, min_costs: np.ndarray, origin: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """For each (origin, stop) pair, find the earliest run that can be boarded at each of the stop's calls.

        A boarding is pruned if the same run can already be caught at an upstream call.
        """
        pair_index, position = _expand_ranges(
            self.stop_start[stop], self.stop_start[stop + 1]
        )
        order = np.lexsort((self.by_stop[position], origin[pair_index]))
        origin = origin[pair_index][order]
        call = self.by_stop[position][order]
        shift = min_costs[origin, self.stop[call]] + self.change - self.departs[call]
        if self.runs is not None:
            line_offset = self.line[call] * _SPAN
            shift = np.minimum(
                self.runs[np.searchsorted(self.runs, line_offset + shift)]
                - line_offset,
                _NEVER,
            )

        is_group_start = (np.diff(origin, prepend=-1) != 0) | (
            np.diff(self.line[call], prepend=-1) != 0
        )
        group_offset = np.cumsum(is_group_start) * _SPAN
        is_earlier_run = (
            np.diff(np.minimum.accumulate(shift - group_offset), prepend=0) < 0
        )
        is_out_of_order = (
            np.maximum.accumulate(self.departs[call] + group_offset)
            > self.departs[call] + group_offset
        )
        keep = (is_earlier_run | is_out_of_order) & (shift < _NEVER)
        return origin[keep], call[keep], shift[keep]

    def _ride(
        self,
        min_costs: np.ndarray,
        origin: np.ndarray,
        call: np.ndarray,
        shift: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan downstream calls, update ``min_costs`` in place and return the improved (origin, stop) indices."""
        boarding, later_call = _expand_ranges(call + 1, self.line_end[call])
        origin = origin[boarding]
        call = call[boarding]
        stop = self.stop[later_call]
        cost = shift[boarding] + self.arrives[later_call]
        is_downstream = (self.sequence[later_call] > self.sequence[call]) & (
            self.arrives[later_call] >= self.departs[call]
        )
        is_improved = is_downstream & (cost < min_costs[origin, stop])
        flat_indices = np.ravel_multi_index(
            (origin[is_improved], stop[is_improved]), min_costs.shape
        )
        np.minimum.at(min_costs.reshape(-1), flat_indices, cost[is_improved])
        return np.unravel_index(np.unique(flat_indices), min_costs.shape)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_index = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_index,
        np.arange(len(range_index)) + (ends - np.cumsum(sizes))[range_index],
    )
