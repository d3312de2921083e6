"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.fleet_loads`."""

from routeloom.plans.realtime_sql import current_trips_sql
from routeloom.plans.terms_sql import (
    USABLE_POSITIONS,
    csv_records,
    json_records,
    is_valid_point,
)
from routeloom.schemas import FLEET_DATASETS


def _latest_snapshot_sql(dataset: str) -> str:
    return f"""(
        SELECT * FROM {csv_records(dataset)} SEMI JOIN (
            SELECT feed_id, max(snapshot_at) AS snapshot_at FROM landed_files
            WHERE file_format = 'csv' AND dataset IN {tuple(FLEET_DATASETS)} GROUP BY ALL)
        USING (feed_id, snapshot_at))"""


def _deduped_file_records_sql(dataset: str) -> str:
    return f"""(
        SELECT * FROM ({csv_records(dataset)} UNION ALL {json_records(dataset)})
        WHERE file_id IN (
            SELECT min(file_id) FROM landed_files
            WHERE dataset = '{dataset}' AND file_format IN ('csv', 'json') GROUP BY feed_id, path))"""


RELOAD_AND_MATCH_FLEET = f"""
    SELECT feed_id, file_id, record_no, trip_id, event_code, vehicle_id, line, run, service, lat, lon,
        speed_kmh, observed_at
    FROM {current_trips_sql(_latest_snapshot_sql("positions"), _latest_snapshot_sql("duty_schedule"), "p.file_id, p.record_no")}"""

LANDED_DUTY_SCHEDULE = f"""
    SELECT feed_id, file_id, record_no, trip_id, service, event_code, modified_at, sched_sec,
        CAST((weekday + if(sched_sec >= 86400, 6, 0)) % 7 AS INT) AS service_weekday,
        CAST(weekday - if(sched_sec > 86400, 1, 0) AS INT) AS legacy_weekday
    FROM (SELECT *, dayofweek(timezone('UTC', modified_at)) AS weekday FROM {csv_records("duty_schedule")})"""

INGEST_POSITION_FILES = f"""
    SELECT feed_id, file_id, record_no, snapshot_at, vehicle_id, fix_index, line, run, service, lat,
        lon, observed_at, speed_kmh,
        CASE WHEN vehicle_id IS NULL THEN 'no_vehicle' WHEN observed_at IS NULL THEN 'no_time'
            WHEN NOT {is_valid_point()} THEN 'bad_point' ELSE 'ok' END AS verdict
    FROM {_deduped_file_records_sql("positions")}"""

INGEST_ESTIMATE_FILES = f"""
    SELECT feed_id, file_id, record_no, snapshot_at, estimate_id, line, stop_id, observed_at,
        eta1_sec, distance1, destination1, eta2_sec, destination2,
        CASE WHEN estimate_id IS NULL OR line IS NULL OR stop_id IS NULL THEN 'no_key'
            WHEN observed_at IS NULL THEN 'no_time'
            WHEN eta1_sec IS NULL OR eta1_sec < 0 THEN 'no_eta' ELSE 'ok' END AS verdict
    FROM {_deduped_file_records_sql("estimates")}"""

REPLACE_CURRENT_SNAPSHOT = """
    SELECT DISTINCT record_id, feed_id, snapshot_at, vehicle_id, fix_index, line, service, lat, lon,
        observed_at
    FROM positions QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY feed_id)"""

MERGE_FIX_HISTORY = f"""
    SELECT feed_id, vehicle_id, observed_at, record_id, line, service, lat, lon, speed_kmh,
        min(snapshot_at) OVER fix AS first_seen_at, max(snapshot_at) OVER fix AS last_seen_at
    FROM {USABLE_POSITIONS} WINDOW fix AS (PARTITION BY feed_id, vehicle_id, observed_at)
    QUALIFY row_number() OVER (fix ORDER BY record_id) = 1"""
