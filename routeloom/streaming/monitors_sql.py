"""DuckDB SQL queries that reproduce the final output of the jobs in :mod:`routeloom.streaming.monitors`."""

from routeloom.plans.terms_sql import USABLE_POSITIONS, epoch_seconds, try_cast

STREAM_LAST_KNOWN_POSITION = f"""
    SELECT feed_id, vehicle_id, record_id, observed_at, line, service, lat, lon, speed_kmh,
        min(observed_at) OVER vehicle AS first_observed_at
    FROM {USABLE_POSITIONS} WHERE observed_at <= snapshot_at
    WINDOW vehicle AS (PARTITION BY feed_id, vehicle_id)
    QUALIFY row_number() OVER (vehicle ORDER BY observed_at DESC, record_id) = 1"""

STREAM_LINE_SPEED_WINDOWS = f"""
    SELECT feed_id, line, to_timestamp(({epoch_seconds("observed_at")} // 300 - back) * 300) AS window_start,
        count(*) AS record_count, count(DISTINCT vehicle_id) AS vehicle_count,
        avg(speed_kmh) AS mean_speed_kmh, max(speed_kmh) AS max_speed_kmh
    FROM (SELECT DISTINCT * FROM positions), (VALUES (0), (1)) slides(back)
    WHERE fix_index = 0 AND line IS NOT NULL AND vehicle_id IS NOT NULL AND speed_kmh BETWEEN 0 AND 120
        AND epoch_us(snapshot_at) - epoch_us(observed_at) BETWEEN 0 AND 600000000
    GROUP BY ALL"""

STREAM_VEHICLE_SESSIONS = """
    WITH marked AS (
        SELECT *, coalesce(epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER (
            PARTITION BY feed_id, vehicle_id ORDER BY observed_at) > 300000000, true) AS is_new
        FROM (SELECT DISTINCT feed_id, vehicle_id, observed_at FROM positions
              WHERE vehicle_id IS NOT NULL AND observed_at IS NOT NULL)),
    numbered AS (
        SELECT *, count_if(is_new) OVER (PARTITION BY feed_id, vehicle_id ORDER BY observed_at) AS spell
        FROM marked)
    SELECT feed_id, vehicle_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
        count(*) AS report_count
    FROM numbered GROUP BY feed_id, vehicle_id, spell"""

STREAM_UNBACKED_ESTIMATES = f"""
    SELECT DISTINCT record_id, feed_id, line, stop_id, observed_at, eta1_sec FROM estimates e
    WHERE line IS NOT NULL AND observed_at IS NOT NULL AND eta1_sec IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM positions p WHERE p.feed_id = e.feed_id AND p.line = {try_cast("e.line", "int")}
            AND abs(epoch_us(p.observed_at) - epoch_us(e.observed_at)) <= 120000000)"""
