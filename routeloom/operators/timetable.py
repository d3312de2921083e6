"""Expand one departure per trip and shared travel-time templates into stop times.

A *head* is a trip's first call as the planner entered it; a *call* is one visit to a stop, with
``arrival_sec`` and ``departure_sec`` in service seconds.

Most trips differ from another trip only in start time. Each such group shares one *model* trip,
which is expanded, deduplicated, edited and has its tied times spread. Each trip's calls are then
derived by shifting the model's times, using a plain join that needs no sort.

A trip id can have any number of heads, so to avoid skew no step collects a trip's calls in one
task. Trip-level values are aggregated and joined back to the calls with a join Spark can split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null, surrogate_key
from routeloom.functions.times import (
    DAY_SEC,
    NIGHT_END_SEC,
    add_offset,
    parse_service_time,
)
from routeloom.operators import edits
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.keys import dedup_keep_first, distinct_keys, union_all
from routeloom.workspace import stage

TEMPLATE = ["feed_id", "template_id"]
TIMES = ("arrival_sec", "departure_sec")
SEQUENCE = [*TRIP_KEY, "stop_sequence"]
CALL = [*SEQUENCE, "stop_id", *TIMES]
HEAD_ATTRIBUTES = [
    "stop_headsign",
    "pickup_type",
    "drop_off_type",
    "shape_dist_traveled",
]

_HEAD_CONTENT = ["template_id", "stop_sequence", "stop_id", *HEAD_ATTRIBUTES]

# Calls with the same arrival time are spread over the remaining seconds of that minute.
_SPARE_SECONDS = 59
_AFTER_ALL_HEADS = 2**63 - 1
_PERIOD_SEC = 1800
_ROWS_PER_RANGE = 500_000
_MAX_LISTED_CALLS = 1_000


@dataclass(frozen=True)
class Timetable:
    """The calls of the model trips, plus each trip's ``model_id`` and ``shift_sec`` from its model.

    ``model_calls`` stores the model id in ``trip_id``, so any transformation of calls applies to it.
    """

    model_calls: DataFrame
    trips: DataFrame

    @classmethod
    def of(cls, calls: DataFrame) -> Timetable:
        """Create a timetable from existing calls, treating every trip as its own model."""
        model_columns = {"model_id": F.col("trip_id"), "shift_sec": F.lit(0)}
        return cls(calls, distinct_keys(calls, "trip_id").withColumns(model_columns))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timetable:
        """Apply ``func`` to the model calls. It must work per trip and be independent of start time."""
        return replace(self, model_calls=func(self.model_calls))

    def with_details(self, details: DataFrame) -> Timetable:
        """Inner join the trips with ``details``, adding its columns and dropping unmatched trips."""
        return replace(self, trips=self.trips.join(details, TRIP_KEY))

    def for_every_trip(
        self, model_rows: DataFrame, time_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Replicate each model's rows for all of its trips, shifting ``time_columns`` accordingly."""
        return (
            self.trips.join(
                model_rows.withColumnRenamed("trip_id", "model_id"),
                ["feed_id", "model_id"],
            )
            .withColumns(
                {name: F.col(name) + F.col("shift_sec") for name in time_columns}
            )
            .drop("model_id", "shift_sec")
        )

    def in_trip_ranges(self, order_by: Sequence[str]) -> DataFrame:
        """Return :meth:`calls` range-partitioned by trip and ``order_by``, so writing needs no extra shuffle.

        Each trip is shuffled as one row holding an array of its model's calls. Oversized models are
        shuffled as one row per call instead, so that they are also split across partitions.
        """
        calls = self.model_calls
        call_struct = F.struct(*self.model_calls.drop(*TRIP_KEY).columns)
        call_counts = stage(calls.groupBy(*TRIP_KEY).count())
        trip_counts = self.trips.groupBy(
            "feed_id", F.col("model_id").alias("trip_id")
        ).agg(F.count("*").alias("uses"))
        total_rows = (
            call_counts.join(trip_counts, TRIP_KEY)
            .agg(F.zeroifnull(F.sum(F.col("count") * F.col("uses"))))
            .first()[0]
        )
        num_partitions = max(
            calls.sparkSession.sparkContext.defaultParallelism,
            total_rows // _ROWS_PER_RANGE,
        )

        oversized = call_counts.filter(F.col("count") > _MAX_LISTED_CALLS)
        singletons = []
        if not oversized.isEmpty():
            singletons = [
                calls.join(oversized, TRIP_KEY, "left_semi").select(
                    *TRIP_KEY, F.array(call_struct).alias("calls")
                )
            ]
            calls = calls.join(oversized, TRIP_KEY, "left_anti")
        call_arrays = union_all(
            [
                calls.groupBy(*TRIP_KEY).agg(
                    F.sort_array(F.collect_list(call_struct)).alias("calls")
                ),
                *singletons,
            ]
        )
        return (
            self.trips.join(
                call_arrays.withColumnRenamed("trip_id", "model_id").hint("merge"),
                ["feed_id", "model_id"],
            )
            .drop("model_id")
            .repartitionByRange(
                num_partitions,
                *TRIP_KEY,
                *(F.col("calls")[0][name] for name in order_by),
            )
            .select("*", F.inline("calls"))
            .withColumns({name: F.col(name) + F.col("shift_sec") for name in TIMES})
            .drop("calls", "shift_sec")
        )

    def calls(self) -> DataFrame:
        """Return the calls of all trips."""
        return self.for_every_trip(self.model_calls, TIMES)


def zero_first_offset(templates: DataFrame) -> DataFrame:
    """Parse template times to seconds, and reset them to zero where a first stop's offset isn't zero."""
    parsed_times = {
        "offset_sec": parse_service_time("offset_time"),
        "original_sec": parse_service_time("original_time"),
        "computed_sec": parse_service_time("computed_time"),
    }
    needs_repair = F.col("stop_sequence").eqNullSafe(1) & ~F.col(
        "offset_sec"
    ).eqNullSafe(0)
    return (
        templates.withColumns(parsed_times)
        .withColumn("is_repaired", needs_repair)
        .withColumns(
            {
                name: F.when(F.col("is_repaired"), 0).otherwise(F.col(name))
                for name in parsed_times
            }
        )
    )


def parse_head_times(trip_heads: DataFrame) -> DataFrame:
    """Drop heads with a null ``trip_id`` and parse arrival and departure times to seconds."""
    return trip_heads.filter(F.col("trip_id").isNotNull()).withColumns(
        {
            "arrival_sec": parse_service_time("arrival_time"),
            "departure_sec": parse_service_time("departure_time"),
        }
    )


def expand_stop_times(
    heads: DataFrame, templates: DataFrame, compat: bool = False
) -> DataFrame:
    """Return one call per head and template row, adding the row's offset to the head's times.

    Both sides are deduplicated first to prevent join fan-out. With ``compat`` the resulting
    times wrap at 24:00, as they did in legacy timetables.
    """
    departures = heads.select(
        *TRIP_KEY, "template_id", "arrival_sec", "departure_sec"
    ).distinct()
    # Unlike distinct(), deduplicating with a window reuses the shuffle and sort that the join needs anyway.
    template_window = Window.partitionBy(*TEMPLATE).orderBy(
        "stop_sequence", "stop_id", "offset_sec"
    )
    offsets = (
        zero_first_offset(templates.filter(F.col("stop_sequence").isNotNull()))
        .select(*TEMPLATE, "stop_sequence", "stop_id", "offset_sec")
        .withColumn(
            "is_copy",
            F.row_number().over(template_window) > F.rank().over(template_window),
        )
        .filter(~F.col("is_copy"))
    )
    times = {name: add_offset(name, "offset_sec", compat) for name in TIMES}
    return departures.join(offsets, TEMPLATE).withColumns(times).select(*CALL)


def merge_stop_times(heads: DataFrame, expanded: DataFrame) -> DataFrame:
    """Union heads with expanded calls and deduplicate, preferring the first head and its attributes."""
    combined = heads.select(*CALL, *HEAD_ATTRIBUTES, "row_id").unionByName(
        expanded.withColumn("row_id", F.lit(_AFTER_ALL_HEADS)), allowMissingColumns=True
    )
    # Co-locate tied calls in this shuffle, so that spread_tied_times doesn't need another one.
    combined = combined.repartition(*TRIP_KEY, _arrival_bucket()).withColumn(
        "period", _arrival_bucket()
    )
    return (
        dedup_keep_first(combined, [*CALL, "period"], ["row_id"])
        .withColumn("is_head", F.col("row_id") < _AFTER_ALL_HEADS)
        .drop("row_id", "period")
    )


def find_trips_having(calls: DataFrame, condition: Column) -> DataFrame:
    """Return the trips that satisfy an aggregate ``condition``, staged so a small result can be broadcast."""
    return stage(
        calls.groupBy(*TRIP_KEY)
        .agg(condition.alias("holds"))
        .filter("holds")
        .select(*TRIP_KEY)
    )


def roll_past_midnight(calls: DataFrame, cutoff: int = NIGHT_END_SEC) -> DataFrame:
    """Undo midnight wraparound: add a day to calls before ``cutoff``, unless the trip also starts before it."""
    before_cutoff = F.col("arrival_sec") < cutoff
    is_night_start = (F.col("stop_sequence") == 1) & before_cutoff
    is_later_night_call = (F.col("stop_sequence") > 1) & before_cutoff
    wrapped_trips = find_trips_having(
        calls.filter(before_cutoff), F.count_if(is_night_start) == 0
    ).withColumn("has_wrapped", F.lit(True))
    flagged = calls.join(wrapped_trips, TRIP_KEY, "left")
    return _apply_delay(
        flagged,
        F.when(F.col("has_wrapped") & is_later_night_call, DAY_SEC).otherwise(0),
    ).drop("has_wrapped")


def renumber_stops(calls: DataFrame) -> DataFrame:
    """Renumber each trip's calls from 1 without gaps. Duplicate sequences are preserved for validation.

    ``calls`` is read twice, and joined only to the few trips that have gaps.
    """
    sequences = F.col("sequences")
    stop_sequence = F.col("stop_sequence")
    numbered = F.transform(
        sequences,
        lambda sequence, i: F.struct(
            sequence.alias("sequence"), (i + 1).alias("number")
        ),
    )
    gaps = F.filter(
        numbered,
        lambda entry, i: entry["sequence"] != F.zeroifnull(F.get(sequences, i - 1)) + 1,
    )
    trips = calls.groupBy(*TRIP_KEY).agg(
        F.sort_array(F.collect_set(stop_sequence)).alias("sequences")
    )
    trips_with_gaps = stage(
        trips.select(*TRIP_KEY, gaps.alias("gaps")).filter(F.array_size("gaps") > 0)
    )
    last_gap = F.array_max(
        F.filter("gaps", lambda gap: gap["sequence"] <= stop_sequence)
    )
    return (
        calls.join(trips_with_gaps, TRIP_KEY, "left")
        .withColumn("gap", last_gap)
        .withColumn(
            "stop_sequence",
            F.coalesce(
                stop_sequence - F.col("gap.sequence") + F.col("gap.number"),
                stop_sequence,
            ),
        )
        .select(*calls.columns)
    )


def spread_tied_times(calls: DataFrame, compat: bool = False) -> DataFrame:
    """Separate the calls of a trip that share an arrival time, which validators reject.

    The k-th of n tied calls (zero-based) is delayed by k steps of ``59 // n`` seconds. With ``compat``
    all but the first are delayed by a single step, and their departure is set to their arrival.
    """
    tie_window = Window.partitionBy(
        *TRIP_KEY, "arrival_sec", _arrival_bucket()
    ).orderBy("stop_sequence")
    unbounded_window = tie_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_index = F.when(
        F.col("arrival_sec").isNotNull(), F.rank().over(tie_window) - 1
    ).otherwise(0)
    step_sec = _tie_step(F.count("*").over(unbounded_window))
    if not compat:
        return _apply_delay(calls, tie_index * step_sec)
    return (
        calls.withColumn(
            "moved_sec", F.when(tie_index > 0, F.col("arrival_sec") + step_sec)
        )
        .withColumns({name: F.coalesce("moved_sec", name) for name in TIMES})
        .drop("moved_sec")
    )


def assign_models(heads: DataFrame, *standalone_trips: DataFrame) -> DataFrame:
    """Add each head's ``model_id``, and ``shift_sec``, its trip's time offset from that model.

    Trips whose heads differ only in start time share a model, which starts at 06:00. A trip with
    multiple heads, or one listed in ``standalone_trips``, is its own model. ``is_first`` marks one
    head per trip.
    """
    unshared_trips = (
        union_all(
            [
                heads.select(*TRIP_KEY, "row_id"),
                *(df.select(*TRIP_KEY) for df in standalone_trips),
            ]
        )
        .groupBy(*TRIP_KEY)
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("mentions"))
        .filter(F.col("mentions") > 1)
    )
    is_shared = F.col("mentions").isNull()
    dwell = (F.col("departure_sec") - F.col("arrival_sec")).alias("dwell")
    null_flags = [F.isnull(name).alias(name) for name in TIMES]
    model_key = surrogate_key(*_HEAD_CONTENT, dwell, *null_flags)
    return heads.join(unshared_trips, TRIP_KEY, "left").select(
        *heads.columns,
        F.when(is_shared, model_key).otherwise(F.col("trip_id")).alias("model_id"),
        F.zeroifnull(F.when(is_shared, F.least(*TIMES) - NIGHT_END_SEC)).alias(
            "shift_sec"
        ),
        (is_shared | (F.col("row_id") == F.col("first_row_id"))).alias("is_first"),
    )


def filter_sheets_by_trips(
    trip_heads: DataFrame, templates: DataFrame, trips: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter heads and templates to those used by ``trips``, to avoid expanding the rest."""
    heads = stage(
        trip_heads.join(distinct_keys(trips, "trip_id"), TRIP_KEY, "left_semi")
    )
    return heads, templates.join(
        distinct_keys(heads, "template_id"), TEMPLATE, "left_semi"
    )


def expand_timetable(
    trip_heads: DataFrame, templates: DataFrame, *standalone_trips: DataFrame
) -> Timetable:
    """Build every trip's distinct calls before edits. Trips to be edited must be in ``standalone_trips``."""
    heads = assign_models(_parse_sequenced_heads(trip_heads), *standalone_trips)
    return _expand_models(heads, templates)


def build_timetable(
    trip_heads: DataFrame, templates: DataFrame, rules: DataFrame
) -> Timetable:
    """Build the timetable to publish: expanded, edited, renumbered, and with tied times separated."""
    heads = assign_models(
        _parse_sequenced_heads(trip_heads),
        edits.get_targeted_trips(rules, "truncate", "skip"),
    )
    expanded = _expand_models(
        edits.cancel_trips(heads, rules, trip_heads), templates, rules=rules
    )
    return expanded.transform(
        lambda calls: renumber_stops(stage(spread_tied_times(calls)))
    )


def build_legacy_timetable(
    trip_heads: DataFrame, templates: DataFrame, rules: DataFrame
) -> Timetable:
    """Build the timetable with the behaviour of legacy feeds.

    Stop-level rules apply only to the heads, times wrap at midnight and are corrected afterwards,
    and stops are not renumbered. Trips that overlap the night therefore cannot share a model.
    """
    active_heads = _parse_sequenced_heads(edits.cancel_trips(trip_heads, rules))
    heads = stage(edits.remap_stop_sequence(shorten_trips(active_heads, rules), rules))
    durations = (
        zero_first_offset(templates)
        .groupBy(*TEMPLATE)
        .agg(F.max("offset_sec").alias("duration"))
    )
    night_trips = heads.join(durations, TEMPLATE, "left").filter(
        (F.least(*TIMES) < NIGHT_END_SEC)
        | (F.greatest(*TIMES) + F.col("duration") >= DAY_SEC)
    )
    expanded = _expand_models(assign_models(heads, night_trips), templates, compat=True)
    return expanded.transform(
        lambda calls: spread_tied_times(roll_past_midnight(stage(calls)), compat=True)
    )


def build_stop_times(
    trip_heads: DataFrame, templates: DataFrame, rules: DataFrame, compat: bool = False
) -> DataFrame:
    """Return the calls of :func:`build_timetable`, or of :func:`build_legacy_timetable` if ``compat`` is set."""
    build = build_legacy_timetable if compat else build_timetable
    return build(trip_heads, templates, rules).calls()


def shorten_trips(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply short turns and skipped stops."""
    return edits.skip_stops(edits.truncate_trips(calls, rules), rules)


def find_duplicate_trips(trip_heads: DataFrame) -> DataFrame:
    """Return trips with multiple heads, with counts of their heads and distinct variants."""
    variants = (
        parse_head_times(trip_heads)
        .groupBy(*CALL, "template_id")
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("row_id"))
    )
    return (
        variants.groupBy(*TRIP_KEY)
        .agg(
            F.sum("copies").alias("head_count"),
            F.count("*").alias("variant_count"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter(F.col("head_count") > 1)
    )


def find_tied_arrivals(calls: DataFrame) -> DataFrame:
    """Return groups of calls in a trip that share an arrival time, with the step used to separate them."""
    return (
        calls.groupBy(*TRIP_KEY, "arrival_sec")
        .agg(
            F.count("arrival_sec").alias("call_count"),
            F.min("stop_sequence").alias("first_sequence"),
            F.max("stop_sequence").alias("last_sequence"),
        )
        .filter(F.col("call_count") > 1)
        .withColumn("step_sec", _tie_step(F.col("call_count")))
    )


def count_zeroed_offsets(templates: DataFrame) -> DataFrame:
    """Count the rows that :func:`zero_first_offset` repairs in each template."""
    return (
        zero_first_offset(templates.filter(all_not_null("template_id")))
        .filter("is_repaired")
        .groupBy(*TEMPLATE)
        .agg(F.count("*").alias("repair_count"))
    )


def _parse_sequenced_heads(trip_heads: DataFrame) -> DataFrame:
    return parse_head_times(trip_heads.filter(F.col("stop_sequence").isNotNull()))


def _expand_models(
    heads: DataFrame,
    templates: DataFrame,
    compat: bool = False,
    rules: DataFrame | None = None,
) -> Timetable:
    """Expand the heads returned by :func:`assign_models`, and shorten the trips if ``rules`` is given."""
    model_times = [(F.col(name) - F.col("shift_sec")).alias(name) for name in TIMES]
    trip_columns = [*TRIP_KEY, "model_id", "shift_sec"]
    heads = stage(
        heads.select(*trip_columns, "is_first", "row_id", *_HEAD_CONTENT, *model_times)
    )
    model_heads = heads.groupBy(
        "feed_id", F.col("model_id").alias("trip_id"), *_HEAD_CONTENT, *TIMES
    ).agg(F.min("row_id").alias("row_id"))
    merge_inputs = [model_heads, expand_stop_times(model_heads, templates, compat)]
    calls = merge_stop_times(
        *(df if rules is None else shorten_trips(df, rules) for df in merge_inputs)
    )
    return Timetable(calls, heads.filter("is_first").select(*trip_columns))


def _arrival_bucket() -> Column:
    """Bucket arrivals by half hour, which keeps a typical trip together but splits an oversized one."""
    return F.floor(F.col("arrival_sec") / _PERIOD_SEC)


def _tie_step(call_count: Column) -> Column:
    return F.floor(_SPARE_SECONDS / call_count).cast("int")


def _apply_delay(calls: DataFrame, seconds: Column) -> DataFrame:
    delayed_times = {name: F.col(name) + F.col("delay") for name in TIMES}
    return calls.withColumn("delay", seconds).withColumns(delayed_times).drop("delay")
