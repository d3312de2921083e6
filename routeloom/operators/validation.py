"""Static feed validation. Each violation is reported as a ``rule``, a ``table_name`` and an ``entity_id``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.geo import is_valid_point
from routeloom.operators.keys import distinct_keys, union_all
from routeloom.operators.shapes import SHAPE_KEYS
from routeloom.operators.timetable import TIMES, Timetable
from routeloom.workspace import stage

# The column of each table that is reported as a violation's entity_id.
_ENTITY_IDS = {
    "stops": "stop_id",
    "routes": "route_id",
    "calendar": "service_id",
    "trips": "trip_id",
    "stop_times": "trip_id",
    "shapes": "shape_id",
}

# Foreign keys outside the timetable: (table, field) -> (referenced table, referenced field).
SHEET_REFERENCES = {
    ("routes", "agency_id"): ("agency", "agency_id"),
    ("stops", "parent_station"): ("stops", "stop_id"),
    ("frequencies", "trip_id"): ("trips", "trip_id"),
    ("fare_rules", "fare_id"): ("fare_attributes", "fare_id"),
    ("fare_rules", "route_id"): ("routes", "route_id"),
    ("fare_rules", "origin_id"): ("stops", "zone_id"),
    ("fare_rules", "destination_id"): ("stops", "zone_id"),
    ("fare_rules", "contains_id"): ("stops", "zone_id"),
}


def validate_feed(
    tables: Mapping[str, DataFrame], timetable: Timetable | None = None
) -> DataFrame:
    """Find duplicate keys, dangling references, and invalid times and coordinates. A valid feed returns no rows.

    ``tables`` maps GTFS table names to DataFrames, with stop times in service seconds. If their
    source ``timetable`` is given, each model is validated once for all of its trips.
    """
    uniqueness_rules = {"duplicate_key": F.count("*") > 1}
    coordinate_rules = {"bad_point": F.bool_or(~is_valid_point("stop_lon", "stop_lat"))}
    results_by_table = {
        "stops": _evaluate_rules(
            tables["stops"], "stops", uniqueness_rules | coordinate_rules
        ),
        "routes": _evaluate_rules(tables["routes"], "routes", uniqueness_rules),
        "calendar": _evaluate_rules(tables["calendar"], "calendar", uniqueness_rules),
        "trips": _validate_trips(tables, uniqueness_rules),
        "stop_times": _validate_stop_times(
            timetable or Timetable.of(tables["stop_times"]), tables
        ),
        "shapes": _validate_shapes(tables["shapes"]),
    }
    return union_all(
        _explode_violations(results, table)
        for table, results in results_by_table.items()
    )


def find_dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return unmatched values of the foreign keys in :data:`SHEET_REFERENCES`, with a row count for each."""

    def select_ids(table: str, field: str, target: tuple[str, str]) -> DataFrame:
        return tables[table].select(
            "feed_id",
            F.lit(table).alias("table_name"),
            F.lit(field).alias("field_name"),
            F.col(field).alias("unknown_id"),
            F.lit(".".join(target)).alias("target"),
        )

    references = union_all(
        select_ids(*source, target) for source, target in SHEET_REFERENCES.items()
    ).dropna()
    known_ids = union_all(
        select_ids(*target, target) for target in sorted(set(SHEET_REFERENCES.values()))
    )
    join_keys = ["feed_id", "target", "unknown_id"]
    return (
        references.groupBy(*references.columns)
        .agg(F.count("*").alias("row_count"))
        .join(known_ids.select(*join_keys).distinct(), join_keys, "left_anti")
        .select("feed_id", "table_name", "field_name", "unknown_id", "row_count")
    )


def _validate_trips(
    tables: Mapping[str, DataFrame], rules: dict[str, Column]
) -> DataFrame:
    services = union_all(
        tables[name].select("feed_id", "service_id")
        for name in ("calendar", "calendar_dates")
    )
    trips = _flag_unknown(
        tables["trips"], tables["routes"], "route_id", "unknown_route"
    )
    trips = _flag_unknown(trips, services, "service_id", "unknown_service")
    trips = _flag_unknown(trips, tables["shapes"], "shape_id", "unknown_shape")
    foreign_key_rules = {
        "unknown_route": F.bool_or("unknown_route"),
        "unknown_service": F.bool_or("unknown_service"),
        "unknown_shape": F.bool_or(
            F.col("unknown_shape") & F.col("shape_id").isNotNull()
        ),
    }
    return _evaluate_rules(trips, "trips", rules | foreign_key_rules)


def _validate_stop_times(
    timetable: Timetable, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate stop times per model. The distinct arrivals collected per sequence are bounded by the service day."""
    stop_key = ["feed_id", "stop_id"]
    calls = timetable.model_calls
    unknown_stops = stage(
        distinct_keys(calls, "stop_id").join(tables["stops"], stop_key, "left_anti")
    )
    arrival_struct = F.when(
        F.col("arrival_sec").isNotNull(), F.struct("stop_sequence", "arrival_sec")
    )
    sequence_count = F.size(F.collect_set("stop_sequence")) + F.bool_or(
        F.isnull("stop_sequence")
    ).cast("int")
    aggregations = {
        "duplicate_key": F.count("*") > sequence_count,
        "missing_time": F.bool_or(~all_not_null(*TIMES)),
        "unknown_stop": F.bool_or(F.isnull("stop_id") | F.isnotnull("is_unknown")),
        "arrivals": F.sort_array(F.collect_set(arrival_struct)),
    }

    def is_not_increasing(call: Column, index: Column) -> Column:
        previous = F.get("arrivals", index - 1)
        is_later_stop = ~call["stop_sequence"].eqNullSafe(previous["stop_sequence"])
        return is_later_stop & (call["arrival_sec"] <= previous["arrival_sec"])

    model_results = (
        _evaluate_rules(
            calls.join(
                unknown_stops.withColumn("is_unknown", F.lit(True)), stop_key, "left"
            ),
            "stop_times",
            aggregations,
        )
        .withColumn(
            "time_not_increasing",
            F.array_size(F.filter("arrivals", is_not_increasing)) > 0,
        )
        .drop("arrivals")
    )
    return _flag_unknown(
        timetable.for_every_trip(model_results),
        tables["trips"],
        "trip_id",
        "unknown_trip",
    )


def _validate_shapes(shapes: DataFrame) -> DataFrame:
    previous_distance = F.lag("shape_dist_traveled").over(
        Window.partitionBy(*SHAPE_KEYS).orderBy("shape_pt_sequence")
    )
    flagged = shapes.withColumn(
        "falls", F.col("shape_dist_traveled") < previous_distance
    )
    return _evaluate_rules(
        flagged, "shapes", {"decreasing_distance": F.bool_or("falls")}
    )


def _flag_unknown(
    df: DataFrame, reference_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    known_keys = distinct_keys(reference_df, key).withColumn(flag_column, F.lit(False))
    return df.join(known_keys, ["feed_id", key], "left").withColumn(
        flag_column, F.col(flag_column).isNull()
    )


def _evaluate_rules(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Return one row per entity, with a boolean column per rule that is true if the rule is violated."""
    entity_id = _ENTITY_IDS[table]
    entities = df.filter(F.col(entity_id).isNotNull()).groupBy("feed_id", entity_id)
    return entities.agg(*(expr.alias(rule) for rule, expr in rules.items()))


def _explode_violations(results: DataFrame, table: str) -> DataFrame:
    entity_id = _ENTITY_IDS[table]
    rules = [name for name in results.columns if name not in ("feed_id", entity_id)]
    violated_rules = F.array_compact(
        F.array(*(F.when(F.col(rule), rule) for rule in rules))
    )
    return results.select(
        "feed_id",
        F.explode(violated_rules).alias("rule"),
        F.lit(table).alias("table_name"),
        F.col(entity_id).alias("entity_id"),
    )
