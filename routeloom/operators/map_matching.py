"""Map matching of noisy vehicle GPS tracks to street map ways.

Implements the hidden Markov model of Newson and Krumm (2009). Every way near a GPS fix is a
candidate, with an emission probability that decreases with distance. The transition probability
between candidates of consecutive fixes decreases as the network path exceeds the straight-line
distance. Candidates come from a spatial join, and each distinct transition is routed once,
regardless of how many vehicles make it. Only the final Viterbi decoding of a vehicle's day is
sequential. Each fix is one row with an array of candidates; candidate pairs of consecutive fixes
are never shuffled or stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.geo import (
    METRES_PER_DEGREE,
    line_segments,
    point,
    point_distance,
    distance_to_segment,
)
from routeloom.functions.times import seconds_between, service_date
from routeloom.operators.fixes import (
    FIX_KEY,
    MAX_FIX_GAP_SEC,
    MAX_SPEED_KMH,
    VEHICLE_KEY,
    is_jump,
)
from routeloom.operators.lanes import (
    replicate_to_salt_buckets,
    count_salt_buckets,
    estimate_partition_count,
    with_salt_bucket,
)
from routeloom.operators.series import (
    is_own_bucket,
    replicate_to_buckets,
    lag_within_buckets,
    with_adjacent_times,
)
from routeloom.operators.spatial import (
    CELL_KEYS,
    explode_cells_in_radius,
    with_grid_cell,
)
from routeloom.operators.street_map import WAY_KEYS
from routeloom.operators.street_network import build_network_edges, find_shortest_paths
from routeloom.workspace import stage, stage_all

TRACK = [*VEHICLE_KEY, "track_started_at"]

# Costs are negative log-likelihoods: a fix _NOISE_M from its way costs 1/2, a detour of
# _DETOUR_M costs 1, and each turn onto another way costs 1.
_NOISE_M = 15
_DETOUR_M = 150

# Grid cell size as a multiple of the search radius. At this size a subsegment lands in about two cells.
_REACHES_PER_CELL = 16
# Target number of fixes per salt bucket when splitting a hot cell or a large feed's vehicle days.
_FIXES_PER_LANE = 50_000
_FIXES_PER_TASK = 150_000


@dataclass(frozen=True)
class MatchLimits:
    """Thresholds for rejecting implausible matches.

    A fix needs a way within ``reach_m`` and must not imply a speed above ``max_speed_kmh``. A path between two
    fixes is limited to ``detour_factor`` times their distance plus ``detour_allowance_m``, which may be infinite.
    """

    reach_m: float = 50.0
    max_speed_kmh: float = float(MAX_SPEED_KMH)
    detour_factor: float = 2.0
    detour_allowance_m: float = 600.0


@dataclass(frozen=True)
class MatchResult:
    """The matched ``ways`` of all tracks, plus ``unmatched`` fixes and track ``breaks``, each with a ``reason``."""

    ways: DataFrame
    unmatched: DataFrame
    breaks: DataFrame


def match_tracks(
    fixes: DataFrame, lines: DataFrame, limits: MatchLimits = MatchLimits()
) -> MatchResult:
    """Find the most likely sequence of ways driven by each vehicle; consecutive ways share a vertex.

    A *track* ends at a reporting gap, at the end of the service day, or where the map has no plausible
    path to the next fix. Ways traversed between two fixes have a ``fix_count`` of 0 and null timestamps.
    Every fix is either counted on exactly one way or reported as unmatched.
    """
    lines, fixes = stage_all(
        lines.select(*WAY_KEYS, "geometry"), fixes.select(*FIX_KEY, "point")
    )
    num_partitions = estimate_partition_count(_FIXES_PER_TASK, fixes)
    classified = stage(
        _classify_fixes(
            _find_candidate_ways(fixes, lines, limits.reach_m, num_partitions),
            limits.max_speed_kmh,
            num_partitions,
        )
    )
    valid_fixes = classified.filter(F.col("reason").isNull())
    salt_counts = count_salt_buckets(
        valid_fixes, ["feed_id"], F.count("*") / _FIXES_PER_LANE
    )
    salted = with_salt_bucket(
        valid_fixes, salt_counts, "vehicle_id", service_date("observed_at")
    ).withColumnRenamed("lane", "day_lane")
    group_keys = ["feed_id", "day_lane"]

    straight_line_m = point_distance("source", "target")
    path_queries = (
        salted.withColumn("source", F.explode("sources"))
        .select(
            *group_keys,
            "source",
            F.explode(_candidate_vertices("candidates")).alias("target"),
        )
        .distinct()
        .withColumn(
            "limit_m",
            limits.detour_factor * straight_line_m + limits.detour_allowance_m,
        )
    )
    paths = (
        find_shortest_paths(build_network_edges(lines), path_queries)
        .filter(F.col("path_m").isNotNull())
        .select(
            *group_keys,
            "source.*",
            "target.*",
            (F.col("path_m") - straight_line_m) / _DETOUR_M,
            "ways",
        )
        .toDF(*group_keys, "lon", "lat", "to_lon", "to_lat", "detour_cost", "ways")
    )
    has_previous_fix = F.col("sources").isNotNull().alias("goes_on")
    observations = salted.select(
        *group_keys,
        "vehicle_id",
        F.unix_micros("observed_at").alias("fix_time"),
        has_previous_fix,
        "candidates",
    )
    key_schema = observations.select(*VEHICLE_KEY, "fix_time").schema.toDDL()
    output_schema = (
        f"{key_schema}, track_time bigint, way_id bigint, between array<bigint>"
    )
    matched = stage(
        observations.groupBy(*group_keys)
        .cogroup(paths.groupBy(*group_keys))
        .applyInArrow(_choose_steps, output_schema)
    )
    unmatched = classified.filter(F.col("reason").isNotNull()).select(
        *FIX_KEY, "point.*", "reason"
    )
    return MatchResult(
        _build_way_sequences(matched), unmatched, _find_track_breaks(matched)
    )


def drop_gps_jumps(fixes: DataFrame, max_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Drop GPS jumps, except those that return to a valid position after a single outlier.

    Two devices reporting as the same vehicle cause constant jumps back and forth, so those fixes are dropped.
    """
    flagged = _flag_outliers(
        replicate_to_buckets(fixes, "observed_at", MAX_FIX_GAP_SEC),
        VEHICLE_KEY,
        max_kmh,
    )
    return flagged.filter(is_own_bucket("observed_at") & ~F.col("is_stray")).select(
        *fixes.columns
    )


def _flag_outliers(bucketed: DataFrame, keys: list[str], max_kmh: float) -> DataFrame:
    lag_names = ("previous", "second_last", "third_last")
    lagged = lag_within_buckets(
        bucketed, keys, "observed_at", MAX_FIX_GAP_SEC, ["point"], lag_names
    )
    was_valid = ~is_jump("third_last", "second_last", max_kmh).eqNullSafe(True)
    is_recovery = (
        was_valid
        & is_jump("second_last", "previous", max_kmh)
        & ~is_jump("second_last", None, max_kmh)
    )
    is_outlier = is_jump("previous", None, max_kmh).eqNullSafe(
        True
    ) & ~is_recovery.eqNullSafe(True)
    return lagged.select(*bucketed.columns, is_outlier.alias("is_stray"))


def _find_candidate_ways(
    fixes: DataFrame, lines: DataFrame, radius_m: float, num_partitions: int
) -> DataFrame:
    """Return each fix with the ways within ``radius_m``, if any, and their emission costs and routing vertices."""
    start, end = F.col("start"), F.col("end")
    num_subsegments = F.greatest(
        F.ceil(point_distance(start, end) / (2 * radius_m)), F.lit(1)
    )
    midpoint = point(
        *(
            start[axis] + F.col("share") * (end[axis] - start[axis])
            for axis in ("lon", "lat")
        )
    )
    subsegments = (
        lines.select(*WAY_KEYS, F.inline(line_segments("geometry")))
        .withColumn("stretch", F.explode(F.sequence(F.lit(1), num_subsegments)))
        .select(
            *WAY_KEYS,
            "start",
            "end",
            ((F.col("stretch") - 0.5) / num_subsegments).alias("share"),
        )
    )
    cell_size_m = _REACHES_PER_CELL * radius_m
    join_keys = ["feed_id", *CELL_KEYS, "lane"]
    gridded_fixes = with_grid_cell(fixes, "point", cell_size_m)
    salt_counts = count_salt_buckets(
        gridded_fixes, ["feed_id", *CELL_KEYS], F.count("*") / _FIXES_PER_LANE
    )
    probes = replicate_to_salt_buckets(
        explode_cells_in_radius(subsegments, midpoint, 2 * radius_m, cell_size_m),
        salt_counts,
    ).repartition(num_partitions, *join_keys)
    offset = distance_to_segment("point", start, end)
    # A cheap latitude check rules out most of a cell's subsegments before any trigonometry.
    in_lat_range = (
        F.abs(midpoint["lat"] - F.col("point.lat")) * METRES_PER_DEGREE <= 2 * radius_m
    )
    distance_conditions = [
        in_lat_range,
        point_distance(midpoint, "point") <= 2 * radius_m,
        offset <= radius_m,
    ]
    key_conditions = [F.col(name) == F.col(f"probe_{name}") for name in join_keys]

    nearest_endpoint = F.when(
        point_distance("point", start) <= point_distance("point", end), start
    ).otherwise(end)
    emission_cost = (F.pow(F.col("near.offset_m") / _NOISE_M, 2) / 2).alias("fix_cost")
    candidate = F.struct("way_id", emission_cost, "near.vertex.lon", "near.vertex.lat")
    # All join matches for a fix are in its own salt bucket, so grouping them needs no extra shuffle.
    return (
        with_salt_bucket(gridded_fixes, salt_counts, *FIX_KEY)
        .repartition(num_partitions, *join_keys)
        .join(
            probes.withColumnsRenamed({name: f"probe_{name}" for name in join_keys}),
            key_conditions + distance_conditions,
            "left",
        )
        .groupBy(*join_keys, "vehicle_id", "observed_at", "point", "way_id")
        .agg(
            F.min(
                F.struct(offset.alias("offset_m"), nearest_endpoint.alias("vertex"))
            ).alias("near")
        )
        .groupBy(*join_keys, "vehicle_id", "observed_at", "point")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("way_id").isNotNull(), candidate))
            ).alias("candidates")
        )
        .select(*FIX_KEY, "point", "candidates")
    )


def _classify_fixes(fixes: DataFrame, max_kmh: float, num_partitions: int) -> DataFrame:
    """Add a ``reason`` to unmatchable fixes, and the previous valid fix's vertices as ``sources`` to the rest.

    Time buckets overlap by twice the maximum fix gap: once to find the previous fix, and once more to
    check whether that fix is an outlier.
    """
    bucketed = replicate_to_buckets(
        fixes, "observed_at", 2 * MAX_FIX_GAP_SEC
    ).repartition(num_partitions, *VEHICLE_KEY, "bucket")
    bucketed = bucketed.withColumn("in_reach", F.array_size("candidates") > 0)
    reason = F.when(~F.col("in_reach"), "no_way_in_reach").when(
        F.col("is_stray"), "jump"
    )
    flagged = _flag_outliers(bucketed, [*VEHICLE_KEY, "in_reach"], max_kmh)
    classified = flagged.withColumns(
        {"reason": reason, "service_date": service_date("observed_at")}
    )
    return (
        lag_within_buckets(
            classified,
            [*VEHICLE_KEY, "service_date", "reason"],
            "observed_at",
            MAX_FIX_GAP_SEC,
            ["candidates"],
        )
        .filter(is_own_bucket("observed_at"))
        .withColumn("point", F.when(F.col("reason").isNotNull(), F.col("point")))
        .select(
            *FIX_KEY,
            "point",
            "reason",
            "candidates",
            _candidate_vertices("previous.candidates").alias("sources"),
        )
    )


def _candidate_vertices(candidates_col: str) -> Column:
    return F.arrays_zip(
        *(F.col(f"{candidates_col}.{axis}").alias(axis) for axis in ("lon", "lat"))
    )


def _find_track_breaks(matched: DataFrame) -> DataFrame:
    """Return the breaks between consecutive tracks of each vehicle, with a ``reason``."""
    endpoints = (
        matched.groupBy(*VEHICLE_KEY, "track_time")
        .agg(F.array_distinct(F.array("track_time", F.max("fix_time"))).alias("ends"))
        .select(*VEHICLE_KEY, "track_time", F.explode("ends").alias("fix_time"))
        .withColumn("observed_at", F.timestamp_micros("fix_time"))
    )
    reason = (
        F.when(
            seconds_between("previous_at", "observed_at") > MAX_FIX_GAP_SEC, "silence"
        )
        .when(
            service_date("previous_at") != service_date("observed_at"),
            "new_service_day",
        )
        .otherwise("no_path_within_limits")
    )
    return (
        with_adjacent_times(endpoints, VEHICLE_KEY, "observed_at")
        .filter(
            (F.col("fix_time") == F.col("track_time"))
            & F.col("previous_at").isNotNull()
        )
        .withColumn("reason", reason)
        .withColumnsRenamed(
            {"previous_at": "last_fix_at", "observed_at": "track_started_at"}
        )
        .select(*TRACK, "last_fix_at", "reason")
    )


def _build_way_sequences(matched: DataFrame) -> DataFrame:
    """Explode matched fixes into one row per traversed way, merging consecutive duplicates."""
    track_window = Window.partitionBy(*TRACK).orderBy("fix_time", "position")
    fix_at = F.when(
        F.col("position") == F.col("skipped"), F.timestamp_micros("fix_time")
    )
    intermediate_ways = F.when(
        F.col("fix_time") > F.col("track_time"), F.col("between")
    ).otherwise(F.array())
    return (
        matched.withColumn("between", intermediate_ways)
        .select(
            *VEHICLE_KEY,
            F.timestamp_micros("track_time").alias("track_started_at"),
            "fix_time",
            F.array_size("between").alias("skipped"),
            F.posexplode(F.array_append("between", F.col("way_id"))).alias(
                "position", "way_id"
            ),
        )
        .withColumn(
            "turns", ~F.lag("way_id").over(track_window).eqNullSafe(F.col("way_id"))
        )
        .withColumn("way_order", F.count_if("turns").over(track_window).cast("int"))
        .groupBy(*TRACK, "way_order", "way_id")
        .agg(
            F.count(fix_at).alias("fix_count"),
            F.min(fix_at).alias("first_fix_at"),
            F.max(fix_at).alias("last_fix_at"),
        )
    )


def _choose_steps(fixes: pa.Table, paths: pa.Table) -> pa.Table:
    """Return the most likely way, intermediate ways and track start time for each fix in a salt bucket."""
    transitions = zip(
        *(
            paths[name].to_numpy().tolist()
            for name in ("lon", "lat", "to_lon", "to_lat")
        )
    )
    routes = dict(
        zip(
            transitions,
            zip(paths["detour_cost"].to_numpy().tolist(), paths["ways"].to_pylist()),
        )
    )
    fixes = fixes.sort_by([("vehicle_id", "ascending"), ("fix_time", "ascending")])
    candidate_lists = fixes["candidates"].combine_chunks()
    flat_candidates = zip(
        *(field.to_numpy().tolist() for field in candidate_lists.flatten().flatten())
    )
    candidates = [
        list(islice(flat_candidates, size))
        for size in candidate_lists.value_lengths().to_numpy()
    ]

    matches = []
    for first, end in pairwise(
        [*np.flatnonzero(~fixes["goes_on"].to_numpy()), len(fixes)]
    ):
        matches += [
            (first + start, *step)
            for start, *step in _decode_way_sequence(candidates[first:end], routes)
        ]
    track_starts, ways, intermediate_ways = zip(*matches)
    return (
        fixes.select([*VEHICLE_KEY, "fix_time"])
        .append_column("track_time", fixes["fix_time"].take(list(track_starts)))
        .append_column("way_id", pa.array(ways, pa.int64()))
        .append_column("between", pa.array(intermediate_ways, pa.list_(pa.int64())))
    )


def _decode_way_sequence(
    candidates_per_fix: list[list[tuple]], routes: dict[tuple, tuple]
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield the track start index, matched way and intermediate ways for each fix in a consecutive run."""
    steps = [
        (0, [], way, way, math.inf, emission_cost)
        for way, emission_cost, _, _ in candidates_per_fix[0]
    ]
    fix_offsets = [0]
    for fix_index, (prev_candidates, candidates) in enumerate(
        pairwise(candidates_per_fix), 1
    ):
        fix_offsets.append(len(steps))
        for (way, emission_cost, to_lon, to_lat), (from_way, _, lon, lat) in product(
            candidates, prev_candidates
        ):
            detour_cost, path = routes.get((lon, lat, to_lon, to_lat), (math.inf, ()))
            intermediate_ways = [
                way_id
                for way_id in dict.fromkeys(path)
                if way_id not in (from_way, way)
            ]
            turns = len(intermediate_ways) + (from_way != way)
            steps.append(
                (
                    fix_index,
                    intermediate_ways,
                    from_way,
                    way,
                    detour_cost + turns,
                    emission_cost,
                )
            )
    fix_indices, intermediate_way_lists, from_ways, ways, *costs = zip(*steps)
    for step, track_start in sorted(
        viterbi_decode(fix_offsets + [len(steps)], from_ways, ways, *costs)
    ):
        yield fix_indices[track_start], ways[step], intermediate_way_lists[step]


def viterbi_decode(
    fix_offsets: list[int],
    from_way: list[int],
    way: list[int],
    transition_cost: list[float],
    emission_cost: list[float],
) -> Iterator[tuple[int, int]]:
    """Run the Viterbi algorithm, yielding each step on a track's lowest-cost path with that path's first step.

    Steps are indices into the parallel lists; ``fix_offsets`` delimits the steps that belong to each fix.
    """
    best_paths: dict[int, tuple] = {}
    for first, end in pairwise([*fix_offsets, len(way)]):
        candidate_paths = [
            (path[0] + transition_cost[step] + emission_cost[step], step, path[2], path)
            for step in range(first, end)
            if transition_cost[step] < math.inf
            and (path := best_paths.get(from_way[step]))
        ]
        if not candidate_paths:
            path = min(best_paths.values(), default=None)
            while path:
                _, step, track_start, path = path
                yield step, track_start
            candidate_paths = [
                (emission_cost[step], step, step, None) for step in range(first, end)
            ]
        best_paths = {
            way[candidate[1]]: candidate
            for candidate in sorted(candidate_paths, reverse=True)
        }
