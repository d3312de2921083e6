"""Connectivity, overlap and similarity of route relations."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.geo import line_length, line_merge, point_distance
from routeloom.operators.keys import distinct_keys
from routeloom.operators.lanes import join_in_lanes
from routeloom.operators.shapes import route_way_window
from routeloom.operators.street_map import RELATION_KEYS, WAY_KEYS
from routeloom.workspace import stage


def build_route_pieces(oriented_ways: DataFrame) -> DataFrame:
    """Merge each relation's connected ways into continuous lines, numbered by ``piece_no``."""
    is_connected = F.lag("end").over(route_way_window()).eqNullSafe(F.col("start"))
    cumulative_window = route_way_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    geometries = F.sort_array(F.collect_list(F.struct("way_order", "geometry")))[
        "geometry"
    ]
    return (
        oriented_ways.withColumn("starts_piece", ~is_connected)
        .withColumn(
            "piece_no", F.count_if("starts_piece").over(cumulative_window).cast("int")
        )
        .groupBy(*RELATION_KEYS, "piece_no")
        .agg(
            F.min("way_order").alias("first_way_order"),
            F.count("*").cast("int").alias("way_count"),
            geometries.alias("geometry"),
        )
        .withColumn("geometry", line_merge("geometry"))
    )


def find_route_breaks(oriented_ways: DataFrame) -> DataFrame:
    """Find ways that don't start where the previous available way ends, with both endpoints of the gap."""
    previous = F.lag(F.struct("way_order", "way_id", "end")).over(route_way_window())
    return (
        oriented_ways.withColumn("previous", previous)
        .filter(F.col("previous.end") != F.col("start"))
        .select(
            *RELATION_KEYS,
            "way_order",
            "way_id",
            F.col("previous.way_id").alias("previous_way_id"),
            (F.col("way_order") - F.col("previous.way_order") - 1).alias(
                "missing_ways"
            ),
            point_distance("previous.end", "start").alias("gap_m"),
            F.col("previous.end").alias("source"),
            F.col("start").alias("target"),
        )
    )


def find_shared_corridors(members: DataFrame, way_geometries: DataFrame) -> DataFrame:
    """Compute the number and total length of the ways shared by each pair of transit lines.

    Ways with the same set of lines are pre-aggregated into one corridor, so pairs for a trunk road
    are generated once rather than once per way. The self-join distributes a corridor's lines
    across tasks, each generating its own pairs; only lines that share a corridor are paired.
    """
    lengths = way_geometries.select(
        *WAY_KEYS, line_length("geometry").alias("length_m")
    )
    corridors = (
        distinct_keys(members, "way_id", "line_ref")
        .groupBy(*WAY_KEYS)
        .agg(F.sort_array(F.collect_list("line_ref")).alias("lines"))
        .filter(F.array_size("lines") > 1)
        .join(lengths, WAY_KEYS)
        .groupBy("feed_id", "lines")
        .agg(
            F.min("way_id").alias("corridor"),
            F.count("*").alias("ways"),
            F.sum("length_m").alias("metres"),
        )
    )
    corridor_lines = stage(corridors.withColumn("lines", F.explode("lines")))
    other_lines = corridor_lines.select(
        "feed_id", "corridor", F.col("lines").alias("line_b")
    )
    return (
        join_in_lanes(
            corridor_lines.withColumnRenamed("lines", "line_a"),
            other_lines,
            ["feed_id", "corridor"],
        )
        .filter(F.col("line_a") < F.col("line_b"))
        .groupBy("feed_id", "line_a", "line_b")
        .agg(F.sum("ways").alias("shared_ways"), F.sum("metres").alias("shared_m"))
    )


def find_similar_routes(
    relations: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Find all pairs of relations whose way sets have a Jaccard similarity of at least ``threshold``.

    The search is exact. Identical way sets are deduplicated first. With every set sorted by
    ascending way frequency, two similar sets must share a way in their prefixes (the prefix
    filter of Bayardo et al., 2007), so heavily used roads produce very few candidates.
    """
    ways = F.sort_array(F.array_distinct(F.array_compact("way_members.ref")))
    routes = relations.select(*RELATION_KEYS, ways.alias("ways")).filter(
        F.array_size("ways") > 0
    )
    way_sets = stage(
        routes.groupBy("feed_id", "ways").agg(F.min("relation_id").alias("set_id"))
    )

    def alias_way_sets(suffix: str) -> DataFrame:
        return way_sets.toDF("feed_id", f"ways_{suffix}", f"set_{suffix}")

    intersection_size = F.col("shared_ways")
    union_size = F.array_size("ways_a") + F.array_size("ways_b") - intersection_size
    self_pairs = way_sets.select(
        "feed_id", F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b")
    )
    similar_pairs = (
        _find_candidate_pairs(way_sets, threshold)
        .unionByName(self_pairs)
        .join(alias_way_sets("a"), ["feed_id", "set_a"])
        .join(alias_way_sets("b"), ["feed_id", "set_b"])
        .withColumn(
            "shared_ways",
            F.array_size(F.array_intersect("ways_a", "ways_b")).cast("bigint"),
        )
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "feed_id",
            "set_a",
            "set_b",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )

    set_relations = stage(
        routes.join(way_sets, ["feed_id", "ways"]).select(
            "feed_id", "set_id", "relation_id"
        )
    )
    left_relations = similar_pairs.join(
        set_relations.toDF("feed_id", "set_a", "a"), ["feed_id", "set_a"]
    )
    a, b = F.col("a"), F.col("b")
    return (
        join_in_lanes(
            left_relations,
            set_relations.toDF("feed_id", "set_b", "b"),
            ["feed_id", "set_b"],
        )
        .filter((F.col("set_a") != F.col("set_b")) | (a < b))
        .select(
            "feed_id",
            F.least(a, b).alias("relation_a"),
            F.greatest(a, b).alias("relation_b"),
            "shared_ways",
            "similarity",
        )
    )


def _find_candidate_pairs(way_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets that pass the prefix and size filters, with the smaller set first."""
    size = F.col("size")
    set_members = way_sets.select(
        "feed_id",
        "set_id",
        F.array_size("ways").alias("size"),
        F.explode("ways").alias("way_id"),
    )
    frequency_window = Window.partitionBy("feed_id", "set_id").orderBy(
        "count", "way_id"
    )
    ranked = set_members.join(
        set_members.groupBy(*WAY_KEYS).count(), WAY_KEYS
    ).withColumn("remaining", size - F.row_number().over(frequency_window) + 1)

    def select_prefix(alias: str, min_overlap: Fraction) -> DataFrame:
        in_prefix = (
            F.col("remaining") * min_overlap.denominator >= size * min_overlap.numerator
        )
        return ranked.filter(in_prefix).select(
            *WAY_KEYS, F.struct("size", "set_id").alias(alias)
        )

    a, b = F.col("a"), F.col("b")
    return (
        select_prefix("a", 2 * threshold / (1 + threshold))
        .join(select_prefix("b", threshold), WAY_KEYS)
        .filter(
            (a < b)
            & (a["size"] * threshold.denominator >= b["size"] * threshold.numerator)
        )
        .select("feed_id", a["set_id"].alias("set_a"), b["set_id"].alias("set_b"))
        .distinct()
    )
