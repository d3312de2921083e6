"""DuckDB SQL queries that reproduce the final output of the jobs in :mod:`routeloom.streaming.landed`."""

from routeloom.plans.realtime_sql import current_trips_sql
from routeloom.plans.terms_sql import csv_records, json_records

_VERSIONED_FEED_ID = "REPLACE (concat(feed_id, ' ', epoch_us(schedule_at)) AS feed_id)"

STREAM_FLEET_RELOADS = f"""
    WITH events AS MATERIALIZED (SELECT *, snapshot_at AS schedule_at FROM {csv_records("duty_schedule")}),
    dated AS MATERIALIZED (
        SELECT *, (SELECT max(e.schedule_at) FROM events e
                   WHERE e.feed_id = p.feed_id AND e.schedule_at <= p.snapshot_at) AS schedule_at
        FROM (FROM {csv_records("positions")} UNION ALL FROM {json_records("positions")}) p
        WHERE fix_index = 0),
    versioned AS (SELECT * {_VERSIONED_FEED_ID} FROM dated),
    schedules AS (SELECT * {_VERSIONED_FEED_ID} FROM (FROM events UNION ALL BY NAME FROM duty_schedule))
    SELECT d.feed_id, file_id, record_no, d.snapshot_at, d.vehicle_id, d.observed_at, d.schedule_at,
        trip_id, elapsed_sec
    FROM dated d LEFT JOIN {current_trips_sql("versioned", "schedules", "p.file_id, p.record_no")}
        USING (file_id, record_no)"""
