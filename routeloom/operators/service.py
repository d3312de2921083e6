"""Timetable service analysis: service days, headways, trip patterns and connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.text import parse_compact_date, parse_integer
from routeloom.functions.times import HOUR_SEC, parse_service_time
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.keys import distinct_keys, union_all
from routeloom.operators.lanes import count_salt_buckets, with_salt_bucket
from routeloom.operators.shapes import SHAPE_KEYS
from routeloom.operators.timetable import CALL, TIMES, Timetable, find_trips_having
from routeloom.workspace import stage, stage_all

SERVICE = ["feed_id", "service_id"]
ROUTE = ["feed_id", "route_id"]

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_CONNECTION_SLOT_SEC = HOUR_SEC

_MODEL = ["feed_id", "model_id"]
_LANE = ["feed_id", "lane"]
# Each task gets several salt buckets (lanes) to even out differences in bucket size.
_CALLS_PER_TASK = 100_000
_CALLS_PER_LANE = _CALLS_PER_TASK // 4


def filter_valid_calls(published: Timetable) -> Timetable:
    """Keep the published calls that are valid for analysis.

    A valid call has a stop and both times, and its trip has no duplicate ``stop_sequence``. Published
    sequences have no gaps, so it is enough to check that a trip's call count equals its highest sequence.
    """

    def drop_invalid(calls: DataFrame) -> DataFrame:
        calls = stage(calls.select(*CALL))
        invalid_trips = find_trips_having(
            calls, ~F.count("*").eqNullSafe(F.max("stop_sequence"))
        )
        return calls.join(invalid_trips, TRIP_KEY, "left_anti").filter(
            all_not_null(*CALL)
        )

    return published.transform(drop_invalid)


def mark_trip_ends(calls: DataFrame) -> DataFrame:
    """Add ``is_first`` and ``is_last`` to flag each trip's first call (no arrivals) and last call (no boarding)."""
    trip_window = Window.partitionBy(*TRIP_KEY)
    sequence = F.col("stop_sequence")
    return calls.withColumns(
        {
            "is_first": sequence == F.min(sequence).over(trip_window),
            "is_last": sequence == F.max(sequence).over(trip_window),
        }
    )


def compute_trip_spans(timetable: Timetable) -> DataFrame:
    """Compute each trip's earliest departure (``start_sec``) and latest arrival (``end_sec``)."""
    spans = timetable.model_calls.groupBy(*TRIP_KEY).agg(
        F.min("departure_sec").alias("start_sec"), F.max("arrival_sec").alias("end_sec")
    )
    return timetable.for_every_trip(spans, ["start_sec", "end_sec"])


def select_complete_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Select the trip key and ``columns``, dropping trips with a null in any of ``columns``."""
    return trips.select(*TRIP_KEY, *columns).filter(all_not_null(*columns))


def expand_service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Expand the two calendar tables into one row per service and active date.

    A removal takes precedence over any addition. ``is_added`` flags dates not in any weekly calendar.
    """
    date = F.col("service_date")
    weekly_dates = (
        calendar.select(
            *SERVICE,
            F.array(*_WEEKDAYS).alias("flags"),
            parse_compact_date("start_date").alias("first"),
            parse_compact_date("end_date").alias("last"),
        )
        .distinct()
        .withColumn(
            "service_date",
            F.explode(
                F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))
            ),
        )
        .filter(F.get("flags", F.weekday(date)) == 1)
        .select(*SERVICE, date, F.lit(0).alias("exception"))
    )
    exceptions = calendar_dates.select(
        *SERVICE,
        parse_compact_date("date").alias("service_date"),
        F.col("exception_type").alias("exception"),
    ).filter(F.col("exception").isin(1, 2))
    return (
        weekly_dates.unionByName(exceptions)
        .filter(all_not_null("service_id", date))
        .groupBy(*SERVICE, date)
        .agg(
            (F.min("exception") > 0).alias("is_added"),
            (F.max("exception") == 2).alias("is_removed"),
        )
        .filter(~F.col("is_removed"))
        .drop("is_removed")
    )


def expand_frequencies(timetable: Timetable, frequencies: DataFrame) -> DataFrame:
    """Expand headway-based trips into runs, each with the trip's calls shifted to its ``start_sec``."""
    start = F.col("first")
    end = F.col("end")
    headway = F.col("headway")
    departures = F.when(
        (headway > 0) & (start < end), F.sequence(start, end - 1, headway)
    )
    runs = (
        frequencies.select(
            *TRIP_KEY,
            parse_service_time("start_time").alias("first"),
            parse_service_time("end_time").alias("end"),
            parse_integer("headway_secs").alias("headway"),
        )
        .select(*TRIP_KEY, F.explode(departures.cast("array<int>")).alias("start_sec"))
        .distinct()
    )
    trip_start = F.min_by("departure_sec", "stop_sequence").over(
        Window.partitionBy(*TRIP_KEY)
    )
    relative_calls = timetable.model_calls.withColumns(
        {name: F.col(name) - trip_start for name in TIMES}
    )
    return (
        timetable.with_details(runs)
        .for_every_trip(relative_calls)
        .withColumns({name: F.col(name) + F.col("start_sec") for name in TIMES})
    )


def summarize_route_daily_service(
    timetable: Timetable, trips: DataFrame, days: DataFrame, shape_lengths: DataFrame
) -> DataFrame:
    """Aggregate trip count, service hours and distance by route and date.

    Trips are pre-aggregated by route and service, so only those totals are replicated for each date.
    """
    measures = {
        "trip_count": (F.sum, F.lit(1)),
        "first_start_sec": (F.min, F.col("start_sec")),
        "last_end_sec": (F.max, F.col("end_sec")),
        "running_sec": (
            F.sum,
            F.greatest(F.col("end_sec") - F.col("start_sec"), F.lit(0)),
        ),
        "distance_m": (F.sum, F.coalesce("length_m", F.lit(0))),
    }
    valid_trips = trips.filter(all_not_null("route_id", "service_id"))
    return (
        compute_trip_spans(timetable)
        .join(
            valid_trips.join(
                shape_lengths.select(*SHAPE_KEYS, "length_m"), SHAPE_KEYS, "left"
            ),
            TRIP_KEY,
        )
        .groupBy(*ROUTE, "service_id")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            )
        )
        .join(days, SERVICE)
        .groupBy(*ROUTE, "service_date")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
    )


def compute_feed_validity(
    timetable: Timetable, trips: DataFrame, days: DataFrame
) -> DataFrame:
    """Compute each feed's first and last date with a trip, the ``idle_days`` between, and daily trip statistics."""
    first_date = F.min("service_date")
    last_date = F.max("service_date")
    return (
        timetable.for_every_trip(distinct_keys(timetable.model_calls, "trip_id"))
        .join(select_complete_trips(trips, "service_id"), TRIP_KEY)
        .groupBy(*SERVICE)
        .count()
        .join(days, SERVICE)
        .groupBy("feed_id", "service_date")
        .agg(F.sum("count").alias("trips"))
        .groupBy("feed_id")
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (F.datediff(last_date, first_date) + 1 - F.count("*")).alias("idle_days"),
            F.min("trips").alias("min_daily_trips"),
            F.avg("trips").alias("mean_daily_trips"),
            F.max("trips").alias("max_daily_trips"),
        )
    )


def stop_headways(timetable: Timetable, trips: DataFrame) -> DataFrame:
    """Compute headway statistics for each stop, by route, direction and service.

    Each group stores only a count and its distinct departure times, which are bounded by the length
    of a service day. Each duplicate departure time contributes a gap of zero.
    """
    group_keys = [*ROUTE, "direction_id", "service_id", "stop_id"]
    times = F.col("times")
    gap_count = F.col("departure_count") - 1
    positive_count = F.array_size(times) - 1
    positive_gaps = F.zip_with(
        F.slice(times, 1, positive_count),
        F.slice(times, 2, positive_count),
        lambda a, b: b - a,
    )

    def get_gap_at_rank(rank: Column) -> Column:
        positive_index = F.greatest(
            rank - (gap_count - positive_count), F.lit(-1)
        ).cast("int")
        return F.when(
            gap_count > 0, F.zeroifnull(F.get("positive_gaps", positive_index))
        )

    median_rank = (gap_count - 1) / 2
    return (
        timetable.with_details(
            select_complete_trips(trips, "route_id", "direction_id", "service_id")
        )
        .transform(mark_trip_ends)
        .calls()
        .filter(~F.col("is_last"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("departure_count"),
            F.sort_array(F.collect_set("departure_sec")).alias("times"),
        )
        .withColumn("positive_gaps", F.sort_array(positive_gaps))
        .select(
            *group_keys,
            "departure_count",
            F.array_min(times).alias("first_sec"),
            F.array_max(times).alias("last_sec"),
            get_gap_at_rank(F.lit(0)).alias("min_gap_sec"),
            get_gap_at_rank(gap_count - 1).alias("max_gap_sec"),
            (
                (
                    get_gap_at_rank(F.floor(median_rank))
                    + get_gap_at_rank(F.ceil(median_rank))
                )
                / 2
            ).alias("median_gap_sec"),
        )
    )


def trip_patterns(timetable: Timetable, trips: DataFrame) -> DataFrame:
    """Return each route's distinct stop patterns, ranked by trip count."""
    stop_list = F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id")))[
        "stop_id"
    ]
    rank_window = Window.partitionBy(*ROUTE).orderBy(
        F.desc("trip_count"), "first_trip_id"
    )
    patterns = timetable.model_calls.groupBy(*TRIP_KEY).agg(stop_list.alias("pattern"))
    return (
        timetable.trips.join(select_complete_trips(trips, "route_id"), TRIP_KEY)
        .groupBy(*ROUTE, F.col("model_id").alias("trip_id"))
        .agg(F.min("trip_id").alias("first_trip_id"), F.count("*").alias("trip_count"))
        .join(patterns, TRIP_KEY)
        .groupBy(*ROUTE, "pattern")
        .agg(
            F.min("first_trip_id").alias("first_trip_id"),
            F.sum("trip_count").alias("trip_count"),
        )
        .select(
            *ROUTE,
            "first_trip_id",
            F.row_number().over(rank_window).alias("pattern_rank"),
            "trip_count",
            F.array_size("pattern").alias("stop_count"),
            F.element_at("pattern", 1).alias("first_stop_id"),
            F.element_at("pattern", -1).alias("last_stop_id"),
        )
    )


def timed_connections(
    timetable: Timetable,
    trips: DataFrame,
    min_wait_sec: int = 120,
    max_wait_sec: int = 900,
) -> DataFrame:
    """For every arrival, find the next departure of each other route from the same stop.

    Each departure is the next one on its route for a known interval of arrival times. The intervals
    don't overlap, so matching arrivals to them yields exactly the required pairs. Only interchange
    stops are considered, in hourly slots.

    Stops along a route share a salt bucket, so a trip is shuffled once for all its calls in that bucket.
    Only calls in oversized buckets are shuffled individually, partitioned by service, stop and hour.
    """
    enriched = timetable.with_details(
        select_complete_trips(trips, "route_id", "service_id")
    )
    interchanges, call_count = _filter_interchange_calls(
        enriched.transform(mark_trip_ends)
    )
    num_partitions = max(
        trips.sparkSession.sparkContext.defaultParallelism,
        call_count // _CALLS_PER_TASK,
    )
    skewed = interchanges.transform(lambda calls: calls.filter(F.isnull("lane")))
    call_dfs = _expand_salted_calls(interchanges, num_partitions), skewed.calls()
    return union_all(
        _find_next_departures(df, min_wait_sec, max_wait_sec) for df in call_dfs
    )


def _find_next_departures(
    calls: DataFrame, min_wait_sec: int, max_wait_sec: int
) -> DataFrame:
    """Find the connections among ``calls``. Input already partitioned by salt bucket is not reshuffled."""
    slot_keys = [*_LANE, "service_id", "stop_id", "slot"]
    arrival = F.col("arrival_sec")
    departure = F.col("departure_sec")

    def to_slot(seconds: Column) -> Column:
        return F.floor(seconds / _CONNECTION_SLOT_SEC)

    first_slot = to_slot(departure - max_wait_sec)
    last_slot = to_slot(departure - min_wait_sec)
    transfer_slots = F.when(
        ~F.col("is_last"), F.sequence(first_slot, last_slot)
    ).otherwise(F.array())
    arrival_slots = F.when(~F.col("is_first"), F.array(to_slot(arrival))).otherwise(
        F.array()
    )
    is_departure = ~F.col("is_last") & F.col("slot").between(first_slot, last_slot)

    slot_window = Window.partitionBy(*slot_keys).orderBy(
        "to_route_id", departure, "trip_id"
    )
    unbounded_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_same_route = F.lag("to_route_id").over(slot_window) == F.col("to_route_id")
    is_candidate = F.col("to_route_id").isNotNull() & ~departure.eqNullSafe(
        F.col("earlier_sec")
    )
    candidate = F.struct(
        "to_route_id", F.col("trip_id").alias("to_trip_id"), departure, "earlier_sec"
    )
    misses_previous = F.col("earlier_sec").isNull() | (
        F.col("earlier_sec") - arrival < min_wait_sec
    )
    wait = (departure - arrival).alias("wait_sec")
    return (
        calls.withColumn(
            "slot", F.explode(F.array_union(transfer_slots, arrival_slots))
        )
        .withColumn("to_route_id", F.when(is_departure, F.col("route_id")))
        .withColumn(
            "earlier_sec", F.when(is_same_route, F.lag(departure).over(slot_window))
        )
        .withColumn(
            "offers",
            F.collect_list(F.when(is_candidate, candidate)).over(unbounded_window),
        )
        .filter(~F.col("is_first") & (F.col("slot") == to_slot(arrival)))
        .select(
            *TRIP_KEY,
            "stop_sequence",
            "stop_id",
            "route_id",
            arrival,
            F.inline("offers"),
        )
        .filter(wait.between(min_wait_sec, max_wait_sec) & misses_previous)
        .filter(F.col("route_id") != F.col("to_route_id"))
        .select(
            *TRIP_KEY, "stop_sequence", "to_route_id", "stop_id", "to_trip_id", wait
        )
    )


def _filter_interchange_calls(timetable: Timetable) -> tuple[Timetable, int]:
    """Keep the calls at stops served by more than one route, and count them across all trips.

    Each call gets a salt bucket (``lane``) based on the lowest route ID at its stop, or null if that
    bucket is too large for one task.
    """
    calls, trips = stage_all(timetable.model_calls, timetable.trips)
    stop_keys = ["feed_id", "stop_id"]
    call_count = F.sum("call_count")
    model_stats = trips.groupBy("feed_id", F.col("model_id").alias("trip_id")).agg(
        F.min("route_id").alias("lowest"),
        F.max("route_id").alias("highest"),
        F.count("*").alias("uses"),
    )
    interchanges = stage(
        calls.join(model_stats, TRIP_KEY)
        .groupBy(*stop_keys)
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum("uses").alias("call_count"),
        )
        .filter(F.col("lowest") < F.col("highest"))
    )
    salted = with_salt_bucket(
        interchanges,
        count_salt_buckets(interchanges, ["feed_id"], call_count / _CALLS_PER_LANE),
        "lowest",
    )
    fits_in_task = call_count.over(Window.partitionBy(*_LANE)) <= _CALLS_PER_TASK
    stop_buckets = salted.select(
        *stop_keys, F.when(fits_in_task, F.col("lane")).alias("lane")
    )
    total_calls = interchanges.agg(F.zeroifnull(call_count)).first()[0]
    return (
        Timetable(stage(calls.join(stop_buckets.hint("merge"), stop_keys)), trips),
        total_calls,
    )


def _expand_salted_calls(timetable: Timetable, num_partitions: int) -> DataFrame:
    """Expand the model calls that have a ``lane`` to every trip, after repartitioning by salt bucket.

    Models and trips are combined with a window, because a join would reshuffle them by model.
    """
    calls = timetable.model_calls.filter(F.isnotnull("lane")).withColumnRenamed(
        "trip_id", "model_id"
    )
    salted_model_keys = [*_LANE, "model_id"]
    call = F.struct(*calls.drop(*salted_model_keys).columns).alias("call")
    trips = timetable.trips.join(
        calls.select(*salted_model_keys).distinct().hint("merge"), _MODEL
    )
    return (
        union_all([trips, calls.select(*salted_model_keys, call)])
        .repartition(num_partitions, *_LANE)
        .withColumn(
            "calls", F.collect_list("call").over(Window.partitionBy(*salted_model_keys))
        )
        .filter(F.isnull("call"))
        .select(*trips.columns, F.inline("calls"))
        .withColumns({name: F.col(name) + F.col("shift_sec") for name in TIMES})
        .drop("model_id", "shift_sec")
    )
