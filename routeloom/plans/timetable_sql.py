"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.timetable`."""

from routeloom.plans.terms_sql import format_gtfs_time, ascii_ilike, seconds

_STOP_TIME_COLUMNS = (
    "feed_id, trip_id, stop_sequence, stop_id, arrival_sec, departure_sec"
)
_ATTRIBUTE_COLUMNS = "stop_headsign, pickup_type, drop_off_type, shape_dist_traveled"

NOT_CANCELLED = f"""NOT EXISTS (
    SELECT 1 FROM edit_rules r WHERE r.feed_id = t.feed_id AND (
        r.kind = 'cancel' AND r.target = t.trip_id
        OR r.kind = 'cancel_like' AND {ascii_ilike("t.trip_id", "r.target")}))"""

_NOT_TRUNCATED = """NOT EXISTS (
    SELECT 1 FROM edit_rules r WHERE r.feed_id = t.feed_id AND r.target = t.trip_id AND (
        r.kind = 'truncate' AND t.stop_sequence > r.seq1
        OR r.kind = 'skip' AND t.stop_sequence BETWEEN r.seq1 AND r.seq2))"""

_REMAPPED_STOP_SEQUENCE = """coalesce((
    SELECT arg_max(r.seq2, r.rule_id) FROM edit_rules r
    WHERE r.kind = 'remap' AND r.feed_id = t.feed_id AND r.target = t.trip_id
        AND r.seq1 = t.stop_sequence AND r.seq2 IS NOT NULL), t.stop_sequence)"""

_TRIP_HEADS = f"""(
    SELECT *, {seconds("arrival_time")} AS arrival_sec, {seconds("departure_time")} AS departure_sec
    FROM trip_heads WHERE trip_id IS NOT NULL)"""


def _expand_trip_heads(trip_heads_sql: str, modulo_sql: str = "") -> str:
    return f"""(
        WITH heads AS (SELECT * FROM {trip_heads_sql} WHERE stop_sequence IS NOT NULL),
        offsets AS (
            SELECT *, CASE WHEN stop_sequence = 1 THEN 0 ELSE {seconds("offset_time")} END AS sec
            FROM templates WHERE stop_sequence IS NOT NULL),
        pooled AS (
            SELECT {_STOP_TIME_COLUMNS}, {_ATTRIBUTE_COLUMNS}, row_id FROM heads
            UNION ALL BY NAME
            SELECT feed_id, trip_id, o.stop_sequence, o.stop_id,
                (h.arrival_sec + sec) {modulo_sql} AS arrival_sec,
                (h.departure_sec + sec) {modulo_sql} AS departure_sec
            FROM heads h JOIN offsets o USING (feed_id, template_id))
        SELECT * FROM pooled
        QUALIFY row_number() OVER (PARTITION BY {_STOP_TIME_COLUMNS} ORDER BY row_id NULLS LAST) = 1)"""


def _format_stop_times(stop_times_sql: str) -> str:
    return f"""
        SELECT feed_id, trip_id, {format_gtfs_time("arrival_sec")} AS arrival_time,
            {format_gtfs_time("departure_sec")} AS departure_time, stop_id, stop_sequence, {_ATTRIBUTE_COLUMNS}
        FROM ({stop_times_sql})"""


REPAIR_TEMPLATES = f"""
    SELECT row_id, feed_id, template_id, stop_sequence, stop_id,
        if(is_repaired, 0, {seconds("offset_time")}) AS offset_sec,
        if(is_repaired, 0, {seconds("original_time")}) AS original_sec,
        if(is_repaired, 0, {seconds("computed_time")}) AS computed_sec,
        is_repaired
    FROM (SELECT *, stop_sequence IS NOT DISTINCT FROM 1
              AND {seconds("offset_time")} IS DISTINCT FROM 0 AS is_repaired FROM templates)"""

EXPAND_STOP_TIMES = f"""
    SELECT {_STOP_TIME_COLUMNS}, stop_headsign, row_id IS NOT NULL AS is_head FROM {_expand_trip_heads(_TRIP_HEADS)}"""

PUBLISHED_STOP_TIMES = f"""
    WITH renumbered AS (
        SELECT * REPLACE (CAST(dense_rank() OVER (PARTITION BY feed_id, trip_id ORDER BY stop_sequence)
            AS INT) AS stop_sequence)
        FROM {_expand_trip_heads(f"(SELECT * FROM {_TRIP_HEADS} t WHERE {NOT_CANCELLED})")} t WHERE {_NOT_TRUNCATED}),
    delayed AS (
        SELECT *, CAST(if(arrival_sec IS NULL, 0,
            (rank() OVER (tied ORDER BY stop_sequence) - 1) * (59 // count(*) OVER tied)) AS INT) AS delay
        FROM renumbered WINDOW tied AS (PARTITION BY feed_id, trip_id, arrival_sec))
    SELECT * REPLACE (arrival_sec + delay AS arrival_sec, departure_sec + delay AS departure_sec)
    FROM delayed"""

BUILD_STOP_TIMES = _format_stop_times(PUBLISHED_STOP_TIMES)

_EDITED_TRIP_HEADS = f"""(
    SELECT * REPLACE ({_REMAPPED_STOP_SEQUENCE} AS stop_sequence) FROM {_TRIP_HEADS} t
    WHERE {NOT_CANCELLED} AND {_NOT_TRUNCATED})"""

BUILD_STOP_TIMES_LEGACY = _format_stop_times(f"""
    WITH judged AS (
        SELECT *, if(stop_sequence > 1 AND arrival_sec < 21600 AND NOT coalesce(bool_or(
            stop_sequence = 1 AND arrival_sec < 21600) OVER (PARTITION BY feed_id, trip_id), false),
            86400, 0) AS patch
        FROM {_expand_trip_heads(_EDITED_TRIP_HEADS, "% 86400")}),
    patched AS (
        SELECT * REPLACE (arrival_sec + patch AS arrival_sec, departure_sec + patch AS departure_sec)
        FROM judged),
    moved AS (
        SELECT *, CASE WHEN stop_sequence > min(stop_sequence) OVER tied
            THEN arrival_sec + 59 // count(*) OVER tied END AS sec
        FROM patched WINDOW tied AS (PARTITION BY feed_id, trip_id, arrival_sec))
    SELECT * REPLACE (
        coalesce(sec, arrival_sec) AS arrival_sec, coalesce(sec, departure_sec) AS departure_sec)
    FROM moved""")

BUILD_TRIPS = f"""
    SELECT feed_id, row_id, route_id, service_id, trip_id,
        coalesce((SELECT arg_max(phrase, rule_id) FROM edit_rules r
                  WHERE kind = 'headsign' AND phrase IS NOT NULL
                      AND r.feed_id = t.feed_id AND r.target = t.trip_id),
            trip_headsign) AS trip_headsign,
        direction_id, block_id, shape_id, wheelchair_accessible
    FROM trips t WHERE trip_id IS NOT NULL AND {NOT_CANCELLED}"""

DUPLICATE_TRIP_HEADS = f"""
    SELECT feed_id, trip_id, count(*) AS head_count,
        count(DISTINCT (arrival_sec, departure_sec, stop_id, stop_sequence, template_id))
            AS variant_count,
        min(row_id) AS first_row_id
    FROM {_TRIP_HEADS} GROUP BY ALL HAVING count(*) > 1"""

TIED_ARRIVALS = f"""
    SELECT feed_id, trip_id, arrival_sec, count(*) AS call_count,
        min(stop_sequence) AS first_sequence, max(stop_sequence) AS last_sequence,
        CAST(59 // count(*) AS INT) AS step_sec
    FROM ({EXPAND_STOP_TIMES}) WHERE arrival_sec IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

REMAP_STOP_SEQUENCES = f"""
    SELECT *, count(*) OVER (PARTITION BY feed_id, trip_id, stop_sequence) > 1 AS has_clash
    FROM (SELECT feed_id, trip_id, t.stop_sequence AS old_sequence, {_REMAPPED_STOP_SEQUENCE} AS stop_sequence,
              stop_id, arrival_sec, departure_sec
          FROM ({EXPAND_STOP_TIMES}) t WHERE {_NOT_TRUNCATED})"""
