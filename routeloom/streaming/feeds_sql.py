"""DuckDB SQL queries that reproduce the final output of the jobs in :mod:`routeloom.streaming.feeds`."""

from routeloom.plans.realtime_sql import (
    PUBLISHABLE_ESTIMATE,
    current_trips_sql,
    trip_update_entities_sql,
    vehicle_entities_sql,
)
from routeloom.plans.terms_sql import USABLE_POSITIONS, csv_records, json_records

_RECORDS = " UNION ALL ".join(
    f"SELECT file_id, record_no, observed_at FROM {records_sql(dataset)}"
    for records_sql in (csv_records, json_records)
    for dataset in ("positions", "estimates")
)

STREAM_LANDED_SNAPSHOTS = f"""
    WITH files AS (
        SELECT *, file_format = 'json' AND CASE WHEN json_valid(body)
            THEN json_type(body, '$.resources') END IS DISTINCT FROM 'ARRAY' AS is_broken
        FROM landed_files WHERE dataset IN ('positions', 'estimates') AND file_format IN ('csv', 'json'))
    SELECT file_id, feed_id, dataset, snapshot_at,
        CASE WHEN is_broken THEN 'broken' WHEN count(record_no) = 0 THEN 'empty' ELSE 'loaded' END AS status,
        count(record_no) AS record_count, max(observed_at) AS newest_observed_at
    FROM files LEFT JOIN ({_RECORDS}) USING (file_id)
    GROUP BY file_id, feed_id, dataset, snapshot_at, is_broken"""

STREAM_VEHICLE_POSITIONS = vehicle_entities_sql(
    current_trips_sql(USABLE_POSITIONS), "record_id, feed_id, snapshot_at"
)

STREAM_TRIP_UPDATES = trip_update_entities_sql(
    f"(SELECT DISTINCT * FROM estimates WHERE {PUBLISHABLE_ESTIMATE})",
    "record_id, feed_id, snapshot_at",
)
