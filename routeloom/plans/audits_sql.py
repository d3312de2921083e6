"""DuckDB SQL equivalents of the jobs in :mod:`routeloom.plans.audits`."""

from routeloom.plans.realtime_sql import TRIP_UPDATE_FEED, VEHICLE_POSITION_FEED
from routeloom.plans.service_sql import TRIP_SPANS
from routeloom.plans.shapes_sql import ORIENT_ROUTE_WAYS, off_shape_positions_sql
from routeloom.plans.terms_sql import (
    LOCATED_STOPS,
    csv_records,
    haversine_distance,
    first_row_per_key,
    ascii_ilike,
)
from routeloom.plans.timetable_sql import (
    BUILD_STOP_TIMES,
    BUILD_STOP_TIMES_LEGACY,
    BUILD_TRIPS,
    EXPAND_STOP_TIMES,
    NOT_CANCELLED,
    PUBLISHED_STOP_TIMES,
    REPAIR_TEMPLATES,
)

REPAIR_COUNTS = f"""
    SELECT feed_id, 'first_offset' AS repair, template_id AS subject, count(*) AS repair_count
    FROM ({REPAIR_TEMPLATES}) WHERE is_repaired AND template_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT feed_id, 'reversed_way', CAST(relation_id AS TEXT), count(*)
    FROM ({ORIENT_ROUTE_WAYS}) WHERE is_reversed GROUP BY ALL"""

EDIT_RULE_IMPACT = f"""
    SELECT rule_id, feed_id, kind, target,
        (SELECT count(*) FROM ({EXPAND_STOP_TIMES}) c
         WHERE c.feed_id = r.feed_id AND c.trip_id = r.target AND (
             kind = 'truncate' AND stop_sequence > seq1
             OR kind = 'skip' AND stop_sequence BETWEEN seq1 AND seq2
             OR kind = 'remap' AND stop_sequence = seq1 AND seq2 IS NOT NULL))
        + (SELECT count(DISTINCT trip_id) FROM trips t WHERE t.feed_id = r.feed_id AND (
             (kind = 'cancel' OR kind = 'headsign' AND phrase IS NOT NULL) AND trip_id = target
             OR kind = 'cancel_like' AND {ascii_ilike("trip_id", "target")}))
        + (SELECT count(*) FROM route_relations l
           WHERE kind = 'return_shape' AND l.feed_id = r.feed_id AND shape_id = target)
        + (SELECT count(DISTINCT record_id) FROM estimates e
           WHERE kind = 'variant' AND e.feed_id = r.feed_id AND line = target
               AND contains(lower(destination1), lower(phrase))) AS hit_count,
        rule_id > min(rule_id) OVER (
            PARTITION BY feed_id, kind, target, seq1, seq2, phrase, hit_suffix, miss_suffix) AS is_repeat
    FROM edit_rules r"""

UNUSED_FEED_OBJECTS = f"""
    WITH calls AS MATERIALIZED ({PUBLISHED_STOP_TIMES}),
    runs AS MATERIALIZED ({BUILD_TRIPS}),
    listed(feed_id, object_type, object_id) AS (
        SELECT feed_id, 'stop', stop_id FROM stops
        UNION SELECT feed_id, 'template', template_id FROM templates
        UNION SELECT feed_id, 'trip', trip_id FROM runs
        UNION SELECT feed_id, 'shape', shape_id FROM route_relations l WHERE NOT EXISTS (
            SELECT 1 FROM runs t WHERE t.feed_id = l.feed_id AND t.shape_id = l.shape_id || '-V')),
    used AS (
        SELECT feed_id, 'stop', stop_id FROM calls
        UNION SELECT feed_id, 'stop', parent_station FROM stops SEMI JOIN calls USING (feed_id, stop_id)
        UNION SELECT feed_id, 'template', template_id FROM trip_heads SEMI JOIN calls USING (feed_id, trip_id)
        UNION SELECT feed_id, 'trip', trip_id FROM calls GROUP BY ALL HAVING count(*) >= 2
        UNION SELECT feed_id, 'shape', shape_id FROM runs)
    SELECT * FROM listed WHERE object_id IS NOT NULL EXCEPT FROM used"""

IMPLAUSIBLE_HOP_SPEEDS = f"""
    WITH kept AS (
        SELECT feed_id, template_id, stop_sequence, stop_id, offset_sec, lat, lon,
            row_number() OVER (PARTITION BY feed_id, template_id ORDER BY stop_sequence) AS n
        FROM {first_row_per_key(f"({REPAIR_TEMPLATES})", "template_id", "stop_sequence")}
        JOIN {LOCATED_STOPS} USING (feed_id, stop_id) WHERE offset_sec IS NOT NULL)
    SELECT feed_id, template_id, b.stop_sequence, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
        b.offset_sec - a.offset_sec AS travel_sec, {haversine_distance("a", "b")} AS distance_m,
        CASE WHEN travel_sec >= 0 THEN 3.6 * distance_m / greatest(travel_sec, 60) END AS speed_kmh,
        if(travel_sec < 0, 'backwards', 'too_fast') AS problem
    FROM kept a JOIN kept b USING (feed_id, template_id)
    WHERE b.n = a.n + 1 AND (travel_sec < 0 OR speed_kmh > 100)"""

BLOCK_OVERLAPS = f"""
    WITH spans AS MATERIALIZED ({TRIP_SPANS})
    SELECT feed_id, a.trip_id AS trip_a, b.trip_id AS trip_b, service_id, block_id,
        least(a.end_sec, b.end_sec) - greatest(a.start_sec, b.start_sec) AS overlap_sec
    FROM spans a JOIN spans b USING (feed_id, service_id, block_id)
    WHERE a.trip_id < b.trip_id AND overlap_sec > 0"""

REALTIME_STATIC_MISMATCHES = f"""
    WITH vehicles AS MATERIALIZED ({VEHICLE_POSITION_FEED}),
    updates AS MATERIALIZED ({TRIP_UPDATE_FEED}),
    carried(feed_id, snapshot_at, kind, field_name, unknown_id) AS (
        SELECT feed_id, snapshot_at, 'vehicle_positions', 'route_id', route_id FROM vehicles
        UNION ALL SELECT feed_id, snapshot_at, 'vehicle_positions', 'trip_id', trip_id FROM vehicles
        UNION ALL SELECT feed_id, snapshot_at, 'trip_updates', 'route_id', route_id FROM updates
        UNION ALL SELECT feed_id, snapshot_at, 'trip_updates', 'stop_id', stop_id FROM updates),
    known(feed_id, field_name, unknown_id) AS (
        SELECT feed_id, 'route_id', route_id FROM {csv_records("routes")}
        UNION SELECT feed_id, 'trip_id', trip_id FROM ({BUILD_TRIPS})
        UNION SELECT feed_id, 'stop_id', stop_id FROM stops)
    SELECT feed_id, kind, field_name, unknown_id, count(*) AS entity_count,
        min(snapshot_at) AS first_seen_at, max(snapshot_at) AS last_seen_at
    FROM carried ANTI JOIN known USING (feed_id, field_name, unknown_id)
    WHERE unknown_id IS NOT NULL GROUP BY ALL"""

CANCELLED_TRIPS = f"""
    SELECT feed_id, trip_id, min(rule_id) AS first_rule_id, count(DISTINCT rule_id) AS rule_count
    FROM trips JOIN edit_rules USING (feed_id)
    WHERE kind = 'cancel' AND trip_id = target OR kind = 'cancel_like' AND {ascii_ilike("trip_id", "target")}
    GROUP BY ALL"""

REMOVED_CALLS = f"""
    SELECT c.* EXCLUDE (stop_headsign, is_head), min(r.rule_id) AS rule_id, arg_min(r.kind, r.rule_id) AS kind
    FROM (FROM ({EXPAND_STOP_TIMES}) t WHERE {NOT_CANCELLED}) c
    JOIN edit_rules r ON r.feed_id = c.feed_id AND target = trip_id
    WHERE r.kind = 'truncate' AND stop_sequence > seq1
        OR r.kind = 'skip' AND stop_sequence BETWEEN seq1 AND seq2
    GROUP BY ALL"""

_PUBLISHED_CALL_COLUMNS = (
    "feed_id, trip_id, stop_sequence, stop_id, arrival_time, departure_time"
)

LEGACY_TIMETABLE_CHANGES = f"""
    WITH legacy AS MATERIALIZED (SELECT {_PUBLISHED_CALL_COLUMNS} FROM ({BUILD_STOP_TIMES_LEGACY})),
    present AS MATERIALIZED (SELECT {_PUBLISHED_CALL_COLUMNS} FROM ({BUILD_STOP_TIMES})),
    fates AS (
        SELECT *, 'kept' AS fate FROM (FROM legacy INTERSECT ALL FROM present)
        UNION ALL SELECT *, 'removed' FROM (FROM legacy EXCEPT ALL FROM present)
        UNION ALL SELECT *, 'added' FROM (FROM present EXCEPT ALL FROM legacy))
    SELECT feed_id, trip_id, count(*) FILTER (fate = 'kept') AS kept_calls,
        count(*) FILTER (fate = 'removed') AS removed_calls, count(*) FILTER (fate = 'added') AS added_calls
    FROM fates GROUP BY ALL HAVING removed_calls + added_calls > 0"""

STRAY_STOPS = off_shape_positions_sql(
    f"""(SELECT feed_id, shape_id, stop_id, lat, lon, count(*) AS call_count
        FROM ({PUBLISHED_STOP_TIMES}) JOIN {first_row_per_key("trips", "trip_id")} USING (feed_id, trip_id)
        JOIN {LOCATED_STOPS} USING (feed_id, stop_id) GROUP BY ALL)""",
    "feed_id, shape_id, stop_id, call_count, lat, lon",
)


def _dangling_reference_sql(source: str, target: str) -> str:
    (table, field), (target_table, target_field) = source.split("."), target.split(".")
    table_overrides = {"stops": "stops", "trips": f"({BUILD_TRIPS})"}
    source_sql, target_sql = (
        table_overrides.get(name) or csv_records(name) for name in (table, target_table)
    )
    return f"""
        SELECT feed_id, '{table}' AS table_name, '{field}' AS field_name, {field} AS unknown_id,
            count(*) AS row_count
        FROM {source_sql} r WHERE {field} IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM {target_sql} k WHERE k.feed_id = r.feed_id AND k.{target_field} = r.{field})
        GROUP BY ALL"""


DANGLING_SHEET_REFERENCES = " UNION ALL ".join(
    [
        _dangling_reference_sql("routes.agency_id", "agency.agency_id"),
        _dangling_reference_sql("stops.parent_station", "stops.stop_id"),
        _dangling_reference_sql("frequencies.trip_id", "trips.trip_id"),
        _dangling_reference_sql("fare_rules.fare_id", "fare_attributes.fare_id"),
        _dangling_reference_sql("fare_rules.route_id", "routes.route_id"),
        *(
            _dangling_reference_sql(f"fare_rules.{prefix}_id", "stops.zone_id")
            for prefix in ("origin", "destination", "contains")
        ),
    ]
)
