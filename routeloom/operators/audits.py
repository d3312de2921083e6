"""Data quality checks for problems in planning sheets and edit rules that a feed validator would miss."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null, surrogate_key
from routeloom.functions.geo import point_distance
from routeloom.operators.edits import (
    TRIP_KEY,
    match_cancel_patterns,
    select_rules_by_kind,
)
from routeloom.operators.entities import destination_contains
from routeloom.operators.keys import distinct_keys, dedup_by_id, union_all
from routeloom.operators.lanes import join_in_lanes
from routeloom.operators.service import (
    SERVICE,
    compute_trip_spans,
    select_complete_trips,
)
from routeloom.operators.shapes import RETURN_SUFFIX, SHAPE_KEYS
from routeloom.operators.stops import STOP_KEYS, get_located_stops
from routeloom.operators.street_map import RELATION_KEYS
from routeloom.operators.timetable import (
    CALL,
    SEQUENCE,
    TEMPLATE,
    Timetable,
    zero_first_offset,
    count_zeroed_offsets,
)
from routeloom.workspace import stage

# Offsets have minute precision, so assume each hop takes at least one minute.
_MIN_HOP_SEC = 60
_BLOCK_SLOT_SEC = 900


def locate_template_stops(templates: DataFrame, stops: DataFrame) -> DataFrame:
    """Join the first row per template and sequence to its stop's ``place``, dropping stops without one."""
    stop_locations = get_located_stops(stops).select(*STOP_KEYS, "place")
    return dedup_by_id(templates, "template_id", "stop_sequence").join(
        stop_locations, STOP_KEYS
    )


def find_implausible_hops(
    templates: DataFrame, stops: DataFrame, max_kmh: float = 100
) -> DataFrame:
    """Find hops between consecutive template stops that run ``backwards`` in time or are ``too_fast``."""
    timed_stops = zero_first_offset(locate_template_stops(templates, stops)).filter(
        all_not_null("offset_sec")
    )
    template_window = Window.partitionBy(*TEMPLATE).orderBy("stop_sequence")
    travel_sec = F.col("travel_sec")
    speed_kmh = 3.6 * F.col("distance_m") / F.greatest(travel_sec, F.lit(_MIN_HOP_SEC))
    return (
        timed_stops.withColumn(
            "previous",
            F.lag(F.struct("stop_id", "offset_sec", "place")).over(template_window),
        )
        .select(
            *TEMPLATE,
            "stop_sequence",
            F.col("previous.stop_id").alias("from_stop_id"),
            F.col("stop_id").alias("to_stop_id"),
            (F.col("offset_sec") - F.col("previous.offset_sec")).alias("travel_sec"),
            point_distance("previous.place", "place").alias("distance_m"),
        )
        .withColumn("speed_kmh", F.when(travel_sec >= 0, speed_kmh))
        .withColumn(
            "problem",
            F.when(travel_sec < 0, "backwards").when(
                F.col("speed_kmh") > max_kmh, "too_fast"
            ),
        )
        .filter(F.col("problem").isNotNull())
    )


def count_calls_by_shape_stop(
    timetable: Timetable, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count calls per shape and stop, for stops that have coordinates."""
    return (
        timetable.with_details(select_complete_trips(trips, "shape_id"))
        .trips.groupBy(*SHAPE_KEYS, F.col("model_id").alias("trip_id"))
        .count()
        .join(timetable.model_calls, TRIP_KEY)
        .groupBy(*SHAPE_KEYS, "stop_id")
        .agg(F.sum("count").alias("call_count"))
        .join(get_located_stops(stops), STOP_KEYS)
        .select(*SHAPE_KEYS, "stop_id", "call_count", "place.lat", "place.lon")
    )


def block_overlaps(timetable: Timetable, trips: DataFrame) -> DataFrame:
    """Find pairs of trips in the same vehicle block that overlap in time.

    Two trips overlap when one starts while the other is running. The range join is therefore binned:
    each trip is compared only with trips in its block that start in a 15-minute slot that it covers.
    """
    block_key = [*SERVICE, "block_id"]
    start, end = F.col("start_sec"), F.col("end_sec")
    spans = stage(
        compute_trip_spans(timetable)
        .filter(start < end)
        .join(select_complete_trips(trips, "service_id", "block_id"), TRIP_KEY)
        .select(*block_key, F.struct("start_sec", "trip_id", "end_sec").alias("span"))
    )
    earlier, later = F.col("earlier"), F.col("later")
    covered_slots = F.sequence(
        *(F.floor(earlier[name] / _BLOCK_SLOT_SEC) for name in ("start_sec", "end_sec"))
    )
    running_trips = spans.withColumnRenamed("span", "earlier").withColumn(
        "slot", F.explode(covered_slots)
    )
    starting_trips = spans.withColumnRenamed("span", "later").withColumn(
        "slot", F.floor(later["start_sec"] / _BLOCK_SLOT_SEC)
    )
    return (
        join_in_lanes(running_trips, starting_trips, [*block_key, "slot"])
        .filter((earlier < later) & (later["start_sec"] < earlier["end_sec"]))
        .select(
            "feed_id",
            F.least(earlier["trip_id"], later["trip_id"]).alias("trip_a"),
            F.greatest(earlier["trip_id"], later["trip_id"]).alias("trip_b"),
            "service_id",
            "block_id",
            (F.least(earlier["end_sec"], later["end_sec"]) - later["start_sec"]).alias(
                "overlap_sec"
            ),
        )
    )


def find_cancelled_trips(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each cancelled trip with its first matching rule and the number of matching rules."""
    exact_matches = select_rules_by_kind(rules, "cancel", "trip_id").join(
        trips, TRIP_KEY, "left_semi"
    )
    return (
        union_all([exact_matches, match_cancel_patterns(trips, rules)])
        .groupBy(*TRIP_KEY)
        .agg(F.min("rule_id").alias("first_rule_id"), F.count("*").alias("rule_count"))
    )


def removed_calls(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each call removed by a truncate or skip rule, with the first matching rule."""
    removal_rules = deduplicate_rules(
        rules.filter(F.col("kind").isin("truncate", "skip"))
    )
    first_rules = (
        _match_rules_to_sequences(removal_rules, calls)
        .groupBy(*SEQUENCE)
        .agg(
            F.min("rule_id").alias("rule_id"), F.min_by("kind", "rule_id").alias("kind")
        )
    )
    return calls.select(*CALL).join(first_rules, SEQUENCE)


def find_changed_trips(before: Timetable, after: Timetable) -> DataFrame:
    """Count the unchanged, removed and added calls of each trip that differs between two timetables.

    Trips with the same old model, new model and relative time shift form one case, compared only once.
    """
    old_trips = before.trips.withColumnsRenamed(
        {"model_id": "old_model", "shift_sec": "old_shift"}
    )
    trips = old_trips.join(after.trips, TRIP_KEY, "full").withColumn(
        "shift_sec", F.col("shift_sec") - F.zeroifnull("old_shift")
    )
    trips = stage(
        trips.withColumn("case_id", surrogate_key("old_model", "model_id", "shift_sec"))
    )
    cases = trips.select(
        "feed_id", "case_id", "old_model", "model_id", "shift_sec"
    ).distinct()
    # Key each call by a numeric surrogate id, which is much smaller than the feed and case ids.
    cases = stage(cases.withColumn("trip_id", F.monotonically_increasing_id()))
    old_cases = cases.select(
        *TRIP_KEY, F.col("old_model").alias("model_id"), F.lit(0).alias("shift_sec")
    )
    call_versions = [
        Timetable(before.model_calls, old_cases)
        .calls()
        .select(*CALL, F.lit(1).alias("old")),
        Timetable(after.model_calls, cases)
        .calls()
        .select(*CALL, F.lit(1).alias("new")),
    ]
    unchanged_count = F.least("old", "new")
    changes = (
        union_all(call_versions)
        .groupBy(*(name for name in CALL if name != "feed_id"))
        .agg(F.count("old").alias("old"), F.count("new").alias("new"))
        .groupBy("trip_id")
        .agg(
            F.sum(unchanged_count).alias("kept_calls"),
            F.sum(F.col("old") - unchanged_count).alias("removed_calls"),
            F.sum(F.col("new") - unchanged_count).alias("added_calls"),
        )
        .filter(F.col("removed_calls") + F.col("added_calls") > 0)
        .join(cases.select(*TRIP_KEY, "case_id"), "trip_id")
        .drop("trip_id")
    )
    return (
        trips.select(*TRIP_KEY, "case_id")
        .join(changes, ["feed_id", "case_id"])
        .drop("case_id")
    )


def count_call_rule_hits(rules: DataFrame, calls: DataFrame) -> DataFrame:
    """Return ``hits`` rows counting the calls matched by each truncate, skip or remap rule."""
    return _match_rules_to_sequences(rules, calls).select("rule_id", "hits")


def count_trip_rule_hits(rules: DataFrame, trips: DataFrame) -> DataFrame:
    """Return a ``hits`` row for each distinct trip matched by a cancel, cancel_like or headsign rule."""
    trip_rules = union_all(
        [
            select_rules_by_kind(rules, "cancel", "trip_id"),
            select_rules_by_kind(rules, "headsign", "trip_id", "phrase"),
        ]
    )
    exact_matches = trip_rules.join(distinct_keys(trips, "trip_id"), TRIP_KEY)
    return union_all([exact_matches, match_cancel_patterns(trips, rules)]).select(
        "rule_id", F.lit(1).alias("hits")
    )


def count_shape_rule_hits(rules: DataFrame, route_relations: DataFrame) -> DataFrame:
    """Return a ``hits`` row for each ``route_relations`` row matched by a return_shape rule."""
    matches = select_rules_by_kind(rules, "return_shape", "shape_id").join(
        route_relations, SHAPE_KEYS
    )
    return matches.select("rule_id", F.lit(1).alias("hits"))


def count_variant_rule_hits(rules: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return ``hits`` rows counting the estimates whose destination contains a variant rule's phrase."""
    line_key = ["feed_id", "line"]
    variant_rules = select_rules_by_kind(rules, "variant", "line", "phrase")
    return (
        estimates.join(variant_rules, line_key, "left_semi")
        .groupBy(*line_key, "destination1")
        .agg(F.count_distinct("record_id").alias("hits"))
        .join(variant_rules, line_key)
        .filter(destination_contains("phrase"))
        .select("rule_id", "hits")
    )


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by content, keeping the lowest ``rule_id``."""
    return rules.groupBy(*_rule_content_columns(rules)).agg(
        F.min("rule_id").alias("rule_id")
    )


def summarize_rule_impact(
    rules: DataFrame, unique_rules: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return each rule with the total ``hits`` of its first occurrence, flagging duplicates."""
    content = F.struct(*_rule_content_columns(rules)).alias("content")
    rule_hits = unique_rules.join(
        hits.groupBy("rule_id").agg(F.sum("hits").alias("hits")), "rule_id", "left"
    )
    return (
        rules.select("*", content)
        .join(
            rule_hits.select(content, F.col("rule_id").alias("original_id"), "hits"),
            "content",
        )
        .select(
            "rule_id",
            "feed_id",
            "kind",
            "target",
            F.coalesce("hits", F.lit(0)).alias("hit_count"),
            (F.col("rule_id") > F.col("original_id")).alias("is_repeat"),
        )
    )


def find_unused_stops(stops: DataFrame, timetable: Timetable) -> DataFrame:
    """Find stops that have no calls and are not the parent station of a served stop."""
    served_stops = stops.join(
        distinct_keys(timetable.model_calls, "stop_id"), STOP_KEYS, "left_semi"
    )
    used_stops = served_stops.select(
        "feed_id", F.explode(F.array("stop_id", "parent_station")).alias("stop_id")
    )
    return distinct_keys(stops, "stop_id").join(
        distinct_keys(used_stops, "stop_id"), STOP_KEYS, "left_anti"
    )


def find_unused_templates(
    templates: DataFrame, trip_heads: DataFrame, timetable: Timetable
) -> DataFrame:
    """Find templates that no published trip references in ``trip_heads``."""
    published_trips = timetable.for_every_trip(
        distinct_keys(timetable.model_calls, "trip_id")
    )
    used_templates = distinct_keys(
        trip_heads.join(published_trips, TRIP_KEY, "left_semi"), "template_id"
    )
    return distinct_keys(templates, "template_id").join(
        used_templates, TEMPLATE, "left_anti"
    )


def find_unused_shapes(route_relations: DataFrame, trips: DataFrame) -> DataFrame:
    """Find shapes in ``route_relations`` that no trip uses in either direction."""
    shape_id = F.col("shape_id")
    base_id = F.left(shape_id, F.length(shape_id) - len(RETURN_SUFFIX))
    forward_id = F.when(shape_id.endswith(RETURN_SUFFIX), base_id)
    used_shapes = distinct_keys(trips, "shape_id").withColumn(
        "shape_id", F.explode(F.array(shape_id, forward_id))
    )
    return distinct_keys(route_relations, "shape_id").join(
        used_shapes, SHAPE_KEYS, "left_anti"
    )


def find_unused_trips(trips: DataFrame, timetable: Timetable) -> DataFrame:
    """Find trips with fewer than two calls, which passengers cannot use."""
    usable_models = (
        timetable.model_calls.groupBy(*TRIP_KEY).count().filter(F.col("count") >= 2)
    )
    return distinct_keys(trips, "trip_id").join(
        timetable.for_every_trip(usable_models), TRIP_KEY, "left_anti"
    )


def count_repairs(templates: DataFrame, oriented_ways: DataFrame) -> DataFrame:
    """Count the repairs applied to each template and relation while building the feed."""
    reversals = (
        oriented_ways.filter("is_reversed")
        .groupBy(*RELATION_KEYS)
        .agg(F.count("*").alias("repair_count"))
    )
    counts_by_repair = {
        "first_offset": count_zeroed_offsets(templates).withColumnRenamed(
            "template_id", "subject"
        ),
        "reversed_way": reversals.withColumn(
            "subject", F.col("relation_id").cast("string")
        ),
    }
    return union_all(
        df.select("feed_id", F.lit(repair).alias("repair"), "subject", "repair_count")
        for repair, df in counts_by_repair.items()
    )


def find_unknown_realtime_ids(
    entities_by_kind: Mapping[str, DataFrame], static_by_field: Mapping[str, DataFrame]
) -> DataFrame:
    """Find ids referenced by realtime entities that are missing from the corresponding static table.

    Entities are aggregated by id before the join, so only distinct ids are looked up.
    """
    join_keys = ["feed_id", "field_name", "unknown_id"]

    def unpivot_ids(
        df: DataFrame, id_fields: Iterable[str], *extra_cols: Column | str
    ) -> DataFrame:
        fields = [field for field in id_fields if field in df.columns]
        ids_by_field = F.map_from_arrays(F.lit(fields), F.array(*fields))
        return df.select(
            "feed_id",
            *extra_cols,
            F.explode(ids_by_field).alias("field_name", "unknown_id"),
        )

    realtime_ids = union_all(
        unpivot_ids(df, static_by_field, F.lit(kind).alias("kind"), "snapshot_at")
        for kind, df in entities_by_kind.items()
    )
    static_ids = union_all(
        unpivot_ids(df, [field]) for field, df in static_by_field.items()
    )
    id_stats = (
        realtime_ids.filter(F.col("unknown_id").isNotNull())
        .groupBy("feed_id", "kind", "field_name", "unknown_id")
        .agg(
            F.count("*").alias("entity_count"),
            F.min("snapshot_at").alias("first_seen_at"),
            F.max("snapshot_at").alias("last_seen_at"),
        )
    )
    return id_stats.join(static_ids.distinct(), join_keys, "left_anti").select(
        *id_stats.columns
    )


def _match_rules_to_sequences(rules: DataFrame, calls: DataFrame) -> DataFrame:
    """Join rules to the stop sequences they match, with each sequence's call count as ``hits``."""
    kind, sequence, seq1, seq2 = map(F.col, ("kind", "stop_sequence", "seq1", "seq2"))
    is_match = (
        ((kind == "truncate") & (sequence > seq1))
        | ((kind == "skip") & sequence.between(seq1, seq2))
        | ((kind == "remap") & (sequence == seq1) & seq2.isNotNull())
    )
    call_counts = calls.groupBy(*SEQUENCE).agg(F.count("*").alias("hits"))
    return call_counts.join(
        rules.withColumnRenamed("target", "trip_id"), TRIP_KEY
    ).filter(is_match)


def _rule_content_columns(rules: DataFrame) -> list[str]:
    return [name for name in rules.columns if name != "rule_id"]
