"""Service edits, driven by the ``edit_rules`` table.

Rules missing a required value are ignored, and duplicate rules never produce duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.text import ascii_lower

TRIP_KEY = ["feed_id", "trip_id"]

# Minimum length for a pattern's literal prefix to be used as its join key.
_MIN_PREFIX_LENGTH = 4
# Fragment lengths are rounded down to one of these values to bound the number of lookups per id.
_FRAGMENT_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 12, 16, 24)


def select_rules_by_kind(
    rules: DataFrame, kind: str, target_alias: str, *required_cols: str
) -> DataFrame:
    """Select the ids, aliased target and ``required_cols`` of the valid rules of one kind."""
    is_valid = (F.col("kind") == kind) & all_not_null("target", *required_cols)
    return rules.filter(is_valid).select(
        "feed_id", "rule_id", F.col("target").alias(target_alias), *required_cols
    )


def get_targeted_trips(rules: DataFrame, *kinds: str) -> DataFrame:
    """Return the keys of trips targeted by rules of the given kinds."""
    return rules.filter(F.col("kind").isin(*kinds)).select(
        "feed_id", F.col("target").alias("trip_id")
    )


def truncate_trips(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply short turns by removing a trip's calls after the sequence given in a ``truncate`` rule."""
    truncate_rules = select_rules_by_kind(rules, "truncate", "trip_id", "seq1")
    cutoffs = truncate_rules.groupBy(*TRIP_KEY).agg(F.min("seq1").alias("seq1"))
    return _remove_calls(calls, cutoffs, F.col("stop_sequence") > F.col("seq1"))


def skip_stops(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Create express runs by removing the calls within the range of a ``skip`` rule."""
    ranges = (
        select_rules_by_kind(rules, "skip", "trip_id", "seq1", "seq2")
        .drop("rule_id")
        .distinct()
    )
    return _remove_calls(
        calls, ranges, F.col("stop_sequence").between(F.col("seq1"), F.col("seq2"))
    )


def remap_stop_sequence(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Renumber calls by applying all ``remap`` rules at once. Conflicts resolve to the highest ``rule_id``."""
    sequence_mapping = (
        select_rules_by_kind(rules, "remap", "trip_id", "seq1", "seq2")
        .groupBy(*TRIP_KEY, F.col("seq1").alias("stop_sequence"))
        .agg(F.max_by("seq2", "rule_id").alias("new_sequence"))
    )
    return (
        calls.join(sequence_mapping, [*TRIP_KEY, "stop_sequence"], "left")
        .withColumn("stop_sequence", F.coalesce("new_sequence", "stop_sequence"))
        .select(*calls.columns)
    )


def override_headsigns(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Override each trip's headsign with the phrase from its last ``headsign`` rule, if any."""
    overrides = (
        select_rules_by_kind(rules, "headsign", "trip_id", "phrase")
        .groupBy(*TRIP_KEY)
        .agg(F.max_by("phrase", "rule_id").alias("phrase"))
    )
    return (
        trips.join(overrides, TRIP_KEY, "left")
        .withColumn("trip_headsign", F.coalesce("phrase", "trip_headsign"))
        .select(*trips.columns)
    )


def drop_trips(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Remove the rows of trips targeted by a ``cancel`` rule from any DataFrame of trips or calls."""
    cancelled_trips = select_rules_by_kind(rules, "cancel", "trip_id")
    return df.join(cancelled_trips, TRIP_KEY, "left_anti").select(*df.columns)


def drop_trips_like(
    df: DataFrame, rules: DataFrame, trip_ids: DataFrame | None = None
) -> DataFrame:
    """Remove the rows of trips whose id matches a ``cancel_like`` pattern.

    ``df`` is scanned twice unless ``trip_ids`` provides a cheaper source of the same ids.
    """
    matches = match_cancel_patterns(df if trip_ids is None else trip_ids, rules)
    return df.join(matches, TRIP_KEY, "left_anti").select(*df.columns)


def cancel_trips(
    df: DataFrame, rules: DataFrame, trip_ids: DataFrame | None = None
) -> DataFrame:
    """Apply both ``cancel`` and ``cancel_like`` rules."""
    return drop_trips(drop_trips_like(df, rules, trip_ids), rules)


def publish_trips(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply cancellations and headsign overrides to the trips sheet and drop its season notes."""
    valid_trips = trips.filter(F.col("trip_id").isNotNull()).drop("timetable")
    return override_headsigns(cancel_trips(valid_trips, rules), rules)


def match_cancel_patterns(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct ``(feed_id, rule_id, trip_id)`` where a trip matches a ``cancel_like`` pattern.

    ``%`` matches any substring and ``_`` one character; ASCII case is ignored and there are no escapes.
    Cross joining patterns and trips would be quadratic in the size of a feed. An id can only match
    a pattern if it starts with the pattern's literal prefix and contains its longest literal
    substring, so a fragment of one of these is used as the join key to find candidates.
    """
    literals = F.split("pattern", "[%_]")
    is_prefix = F.length(literals[0]) >= _MIN_PREFIX_LENGTH
    longest_literal = F.array_max(
        F.transform(literals, lambda t: F.struct(F.length(t), t.alias("text")))
    )
    fragment_length = F.array_max(
        F.filter(F.lit(list(_FRAGMENT_LENGTHS)), lambda n: n <= F.length("literal"))
    )
    patterns = (
        select_rules_by_kind(rules, "cancel_like", "pattern")
        .withColumn("pattern", ascii_lower("pattern"))
        .withColumn("is_prefix", is_prefix)
        .withColumn(
            "literal", F.when(is_prefix, literals[0]).otherwise(longest_literal["text"])
        )
        .withColumn("fragment", F.left("literal", fragment_length))
    )
    fragment_specs = patterns.select(
        "feed_id", "is_prefix", F.length("fragment").alias("width")
    ).distinct()
    is_substring_search = ~F.col("is_prefix") & (F.col("width") > 0)
    last_start = F.when(
        is_substring_search, F.length("trip_id") - F.col("width") + 1
    ).otherwise(1)
    fragments = (
        df.select(*TRIP_KEY, ascii_lower("trip_id").alias("folded"))
        .join(fragment_specs, "feed_id")
        .filter(F.length("trip_id") >= F.col("width"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            *TRIP_KEY, "folded", F.substr("folded", "start", "width").alias("fragment")
        )
    )
    like_pattern = F.replace("pattern", F.lit("\\"), F.lit("\\\\"))
    return (
        fragments.join(patterns, ["feed_id", "fragment"])
        .filter(F.like("folded", like_pattern))
        .select("feed_id", "rule_id", "trip_id")
        .distinct()
    )


def _remove_calls(calls: DataFrame, rules: DataFrame, condition: Column) -> DataFrame:
    rules = rules.withColumnsRenamed({"feed_id": "rule_feed", "trip_id": "rule_trip"})
    same_trip = (F.col("feed_id") == F.col("rule_feed")) & (
        F.col("trip_id") == F.col("rule_trip")
    )
    return calls.join(rules, same_trip & condition, "left_anti")
