"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.realtime`."""

from routeloom.plans.terms_sql import (
    USABLE_POSITIONS,
    epoch_seconds,
    json_records,
    service_date,
    try_cast,
    is_valid_point,
)

_MATCH_COLUMNS = (
    "record_id, feed_id, vehicle_id, trip_id, event_code, sched_sec, elapsed_sec"
)
_DEFAULT_STATUS_COLUMNS = (
    "0 AS schedule_relationship, 2 AS current_status, 0 AS congestion_level"
)

PUBLISHABLE_ESTIMATE = """estimate_id IS NOT NULL AND line IS NOT NULL AND observed_at IS NOT NULL
    AND eta1_sec IS NOT NULL AND stop_id IS NOT NULL"""


def current_trips_sql(
    positions: str,
    schedule: str = "duty_schedule",
    record_key: str = "p.record_id",
    clock: str = epoch_seconds("observed_at"),
) -> str:
    """Return SQL that matches positions to their duty's most recent trip start, one row per ``record_key``."""
    return f"""(
        WITH tries AS (
            SELECT *, (clock // 86400 + 7 - back) % 7 AS weekday, clock % 86400 + back * 86400 AS sec
            FROM (SELECT *, {clock} AS clock FROM {positions}), (VALUES (0), (1)) days(back)
            WHERE fix_index = 0 AND (back = 0 OR clock % 86400 < 21600)),
        starts AS (
            SELECT *, ({epoch_seconds("modified_at")} // 86400 + 7 - if(sched_sec >= 86400, 1, 0)) % 7 AS weekday
            FROM {schedule} WHERE event_code IN (3, 11) AND trip_id IS NOT NULL)
        SELECT p.*, trip_id, event_code, sched_sec, sec - sched_sec AS elapsed_sec
        FROM tries p JOIN starts s ON s.feed_id = p.feed_id AND s.weekday = p.weekday
            AND s.service = {try_cast("p.service", "bigint")} AND sched_sec <= sec
        QUALIFY row_number() OVER (
            PARTITION BY {record_key} ORDER BY elapsed_sec, trip_id, event_code, sched_sec) = 1)"""


def vehicle_entities_sql(
    positions: str, key_cols: str, trip_id: str = "trip_id"
) -> str:
    """Return SQL that builds a flattened vehicle entity for each position."""
    return f"""
        SELECT {key_cols}, 'vehicle_position_' || p.vehicle_id AS entity_id, {trip_id} AS trip_id,
            coalesce(route_prefix, '') || line AS route_id, CAST(p.vehicle_id AS TEXT) AS vehicle_id,
            CAST(run AS TEXT) AS vehicle_label, CAST(lat AS FLOAT) AS latitude,
            CAST(lon AS FLOAT) AS longitude, CAST(speed_kmh * 1000 / 3600 AS FLOAT) AS speed,
            {epoch_seconds("observed_at")} AS observed_epoch
        FROM {positions} p LEFT JOIN feeds USING (feed_id)"""


def trip_update_entities_sql(estimates: str, key_cols: str) -> str:
    """Return SQL that builds a flattened trip update entity for each estimate."""
    return f"""
        WITH variants AS (
            SELECT *, target AS line FROM edit_rules WHERE kind = 'variant' AND phrase IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY feed_id, target ORDER BY rule_id) = 1)
        SELECT {key_cols}, 'trip_update_' || line || '_' || estimate_id AS entity_id,
            concat(route_prefix, line,
                if(contains(lower(destination1), lower(phrase)), hit_suffix, miss_suffix)) AS route_id,
            strftime({service_date("observed_at")}, '%Y%m%d') AS start_date,
            CAST(e.stop_id AS TEXT) AS stop_id, {epoch_seconds("observed_at")} + eta1_sec AS arrival_epoch,
            line AS vehicle_label
        FROM {estimates} e LEFT JOIN feeds USING (feed_id) LEFT JOIN variants USING (feed_id, line)"""


def _latest_records_sql(
    records: str, predicate: str, key_cols: str, tiebreaker: str
) -> str:
    return f"""(
        SELECT * FROM {records} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY observed_at DESC, {tiebreaker}) = 1)"""


MATCH_CURRENT_TRIP = f"SELECT {_MATCH_COLUMNS} FROM {current_trips_sql('positions')}"

_ZONED_POSITIONS = "(SELECT * FROM positions LEFT JOIN feeds USING (feed_id))"
_WALL_CLOCK = epoch_seconds("timezone(coalesce(time_zone, 'UTC'), observed_at)")

MATCH_TRIPS_LOCAL_TIME = f"""
    SELECT {_MATCH_COLUMNS}, CAST(clock % 86400 AS INT) AS local_sec
    FROM {current_trips_sql(_ZONED_POSITIONS, clock=_WALL_CLOCK)}"""

MATCH_EARLIER_TRIPS = f"""
    SELECT record_id, feed_id, vehicle_id, trip_id, event_code, sched_sec,
        {epoch_seconds("observed_at")} % 86400 - sched_sec AS elapsed_sec
    FROM positions p JOIN duty_schedule s USING (feed_id)
    WHERE fix_index = 0 AND event_code IN (3, 11) AND s.service = {try_cast("p.service", "bigint")}
        AND {epoch_seconds("observed_at")} // 86400 % 7 = {epoch_seconds("s.modified_at")} // 86400 % 7
        AND elapsed_sec >= 0"""

_SNAPSHOT_FIXES = _latest_records_sql(
    USABLE_POSITIONS, "fix_index = 0", "feed_id, snapshot_at, vehicle_id", "record_id"
)

VEHICLE_POSITION_FEED = f"""
    SELECT *, {_DEFAULT_STATUS_COLUMNS}
    FROM ({vehicle_entities_sql(current_trips_sql(_SNAPSHOT_FIXES), "feed_id, snapshot_at")})"""

TRIP_UPDATE_FEED = trip_update_entities_sql(
    _latest_records_sql(
        "estimates",
        PUBLISHABLE_ESTIMATE,
        "feed_id, snapshot_at, line, estimate_id",
        "record_id",
    ),
    "feed_id, snapshot_at",
)

_DOCUMENT_FIXES = _latest_records_sql(
    json_records("positions"),
    f"vehicle_id IS NOT NULL AND observed_at IS NOT NULL AND {is_valid_point()}",
    "file_id, vehicle_id",
    "record_no",
)

DIRECT_VEHICLE_FEED = f"""
    SELECT *, {_DEFAULT_STATUS_COLUMNS} FROM ({vehicle_entities_sql(_DOCUMENT_FIXES, "feed_id, file_id", "service")})"""

_DOCUMENT_ESTIMATES = _latest_records_sql(
    json_records("estimates"),
    PUBLISHABLE_ESTIMATE,
    "file_id, line, estimate_id",
    "record_no",
)

DIRECT_TRIP_UPDATE_FEED = f"""
    SELECT * EXCLUDE (start_date)
    FROM ({trip_update_entities_sql(_DOCUMENT_ESTIMATES, "feed_id, file_id")})"""
