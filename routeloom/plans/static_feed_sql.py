"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.static_feed`."""

from routeloom.plans.shapes_sql import BUILD_SHAPES
from routeloom.plans.terms_sql import csv_records, is_valid_point
from routeloom.plans.timetable_sql import (
    BUILD_STOP_TIMES,
    BUILD_TRIPS,
    PUBLISHED_STOP_TIMES,
)
from routeloom.schemas import GTFS_FILES, PASS_THROUGH_TABLES

_TABLES = {
    **{name: csv_records(name, as_text=True) for name in PASS_THROUGH_TABLES},
    "shapes": f"({BUILD_SHAPES})",
    "stop_times": f"({BUILD_STOP_TIMES})",
    "stops": "stops",
    "trips": f"({BUILD_TRIPS})",
}


def _table_summary_sql(table: str) -> str:
    non_empty_count = " + ".join(
        f"""count(nullif(CAST("{name}" AS TEXT), ''))""" for name in GTFS_FILES[table]
    )
    return f"""
        SELECT feed_id, '{table}.txt' AS file_name, '{",".join(GTFS_FILES[table])}' AS header,
            count(*) AS record_count, {non_empty_count} AS filled_fields
        FROM {_TABLES[table]} GROUP BY feed_id"""


BUILD_STATIC_FEED = " UNION ALL ".join(map(_table_summary_sql, _TABLES))

VALIDATE_STATIC_FEED = f"""
    WITH calls AS MATERIALIZED ({PUBLISHED_STOP_TIMES}),
    runs AS MATERIALIZED ({BUILD_TRIPS}),
    shapes AS MATERIALIZED ({BUILD_SHAPES}),
    routes AS MATERIALIZED {_TABLES["routes"]},
    calendar AS MATERIALIZED {_TABLES["calendar"]},
    findings(feed_id, rule, table_name, entity_id) AS (
        SELECT feed_id, 'duplicate_key', 'stops', stop_id FROM stops GROUP BY ALL HAVING count(*) > 1
        UNION SELECT feed_id, 'duplicate_key', 'routes', route_id
            FROM routes GROUP BY ALL HAVING count(*) > 1
        UNION SELECT feed_id, 'duplicate_key', 'calendar', service_id
            FROM calendar GROUP BY ALL HAVING count(*) > 1
        UNION SELECT feed_id, 'duplicate_key', 'trips', trip_id
            FROM runs GROUP BY ALL HAVING count(*) > 1
        UNION SELECT feed_id, 'duplicate_key', 'stop_times', trip_id
            FROM calls GROUP BY feed_id, trip_id, stop_sequence HAVING count(*) > 1
        UNION SELECT feed_id, 'unknown_route', 'trips', trip_id
            FROM runs ANTI JOIN routes USING (feed_id, route_id)
        UNION SELECT feed_id, 'unknown_service', 'trips', trip_id
            FROM runs ANTI JOIN calendar USING (feed_id, service_id)
            ANTI JOIN {_TABLES["calendar_dates"]} USING (feed_id, service_id)
        UNION SELECT feed_id, 'unknown_shape', 'trips', trip_id
            FROM runs ANTI JOIN shapes USING (feed_id, shape_id) WHERE shape_id IS NOT NULL
        UNION SELECT feed_id, 'unknown_trip', 'stop_times', trip_id
            FROM calls ANTI JOIN runs USING (feed_id, trip_id)
        UNION SELECT feed_id, 'unknown_stop', 'stop_times', trip_id
            FROM calls ANTI JOIN stops USING (feed_id, stop_id)
        UNION SELECT feed_id, 'missing_time', 'stop_times', trip_id
            FROM calls WHERE arrival_sec IS NULL OR departure_sec IS NULL
        UNION SELECT feed_id, 'time_not_increasing', 'stop_times', trip_id
            FROM calls a JOIN calls b USING (feed_id, trip_id)
            WHERE a.stop_sequence < b.stop_sequence AND b.arrival_sec <= a.arrival_sec
        UNION SELECT feed_id, 'decreasing_distance', 'shapes', shape_id FROM shapes
            QUALIFY shape_dist_traveled < lag(shape_dist_traveled)
                OVER (PARTITION BY feed_id, shape_id ORDER BY shape_pt_sequence)
        UNION SELECT feed_id, 'bad_point', 'stops', stop_id
            FROM stops WHERE NOT {is_valid_point("stop_lat", "stop_lon")})
    SELECT * FROM findings WHERE entity_id IS NOT NULL"""
