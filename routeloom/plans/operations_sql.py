"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.operations`."""

from routeloom.plans.realtime_sql import current_trips_sql
from routeloom.plans.shapes_sql import off_shape_positions_sql
from routeloom.plans.terms_sql import (
    BOARDING_STOPS,
    DEDUPLICATED_POSITIONS,
    haversine_distance,
    epoch_seconds,
    first_row_per_key,
    service_date,
    try_cast,
    is_valid_point,
)

_DUE_AT = f"to_timestamp({epoch_seconds('modified_at')} // 86400 * 86400 + (sched_sec % 86400 + 86400) % 86400)"

SNAPSHOT_HEALTH = f"""
    WITH vehicles AS (
        SELECT feed_id, snapshot_at, vehicle_id, count(*) AS total, count(DISTINCT record_id) AS records,
            count(DISTINCT record_id) FILTER (vehicle_id IS NULL OR observed_at IS NULL OR NOT {is_valid_point()})
                AS bad,
            if(vehicle_id IS NULL, NULL, {epoch_seconds("snapshot_at")} - {epoch_seconds("max(observed_at)")}) AS age
        FROM positions GROUP BY feed_id, snapshot_at, vehicle_id)
    SELECT feed_id, snapshot_at, CAST(sum(records) AS BIGINT) AS record_count,
        CAST(sum(total - records) AS BIGINT) AS repeated_rows, count(vehicle_id) AS vehicle_count,
        CAST(sum(bad) AS BIGINT) AS bad_records, count(*) FILTER (age > 120) AS stale_vehicles,
        max(age) AS max_age_sec,
        {epoch_seconds("snapshot_at")} - lag({epoch_seconds("snapshot_at")})
            OVER (PARTITION BY feed_id ORDER BY snapshot_at) AS gap_sec
    FROM vehicles GROUP BY feed_id, snapshot_at"""

SNAPSHOT_CHANGES = """
    WITH states AS (
        SELECT * FROM positions WHERE fix_index = 0 AND vehicle_id IS NOT NULL AND observed_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY feed_id, snapshot_at, vehicle_id ORDER BY observed_at DESC, record_id) = 1),
    polls AS (
        SELECT *, lead(snapshot_at) OVER (PARTITION BY feed_id ORDER BY snapshot_at) AS next_at
        FROM (SELECT DISTINCT feed_id, snapshot_at FROM positions)),
    carried AS (
        SELECT * REPLACE (next_at AS snapshot_at) FROM states JOIN polls USING (feed_id, snapshot_at)
        WHERE next_at IS NOT NULL)
    SELECT feed_id, snapshot_at, vehicle_id,
        CASE WHEN a.record_id IS NULL THEN 'appeared' WHEN b.record_id IS NULL THEN 'vanished'
            ELSE 'reassigned' END AS change_type,
        a.line AS old_line, b.line AS new_line, a.service AS old_service, b.service AS new_service
    FROM carried a FULL JOIN states b USING (feed_id, snapshot_at, vehicle_id)
    WHERE change_type <> 'reassigned' OR a.line IS DISTINCT FROM b.line
        OR a.service IS DISTINCT FROM b.service"""

UNSERVED_TRIPS = f"""
    WITH starts AS (
        SELECT DISTINCT feed_id, service, trip_id, {_DUE_AT} AS due_at FROM duty_schedule
        WHERE event_code IN (3, 11) AND service IS NOT NULL AND trip_id IS NOT NULL AND due_at IS NOT NULL),
    counted AS (
        SELECT *,
            (SELECT count(DISTINCT vehicle_id) FROM positions p
             WHERE p.feed_id = s.feed_id AND {try_cast("p.service", "bigint")} = s.service
                 AND epoch_us(observed_at) - epoch_us(due_at) BETWEEN 0 AND 600000000) AS vehicle_count,
            (SELECT count(DISTINCT snapshot_at) FROM positions p
             WHERE p.feed_id = s.feed_id
                 AND epoch_us(snapshot_at) - epoch_us(due_at) BETWEEN 0 AND 600000000) AS snapshot_count
        FROM starts s)
    SELECT *, CASE WHEN vehicle_count > 0 THEN 'served' WHEN snapshot_count > 0 THEN 'unserved'
        ELSE 'not_polled' END AS status
    FROM counted"""

SCHEDULE_ADHERENCE = f"""
    WITH timing_points AS (
        SELECT feed_id, service, trip_id, stop_id, {_DUE_AT} AS due_at, min(line) AS line
        FROM duty_schedule WHERE event_code = 5 AND trip_id IS NOT NULL GROUP BY ALL),
    places AS (
        SELECT feed_id, stop_code AS stop_id, stop_lat AS lat, stop_lon AS lon
        FROM {first_row_per_key("stops", "stop_code")} WHERE {is_valid_point("stop_lat", "stop_lon")})
    SELECT e.*, vehicle_id, observed_at AS passed_at,
        {epoch_seconds("observed_at")} - {epoch_seconds("due_at")} AS delay_sec
    FROM timing_points e JOIN places s USING (feed_id, stop_id) JOIN {DEDUPLICATED_POSITIONS} f USING (feed_id)
    WHERE {try_cast("f.service", "bigint")} = e.service AND delay_sec BETWEEN -180 AND 900
        AND {haversine_distance("s", "f")} <= 150
    QUALIFY row_number() OVER (PARTITION BY feed_id, e.service, trip_id, stop_id, due_at
        ORDER BY abs(delay_sec), observed_at, vehicle_id) = 1"""

LINE_PUNCTUALITY = f"""
    SELECT feed_id, line, {service_date("due_at")} AS service_date, count(*) AS passage_count,
        count(*) FILTER (delay_sec < -60) AS early_count, count(*) FILTER (delay_sec > 180) AS late_count,
        count(*) FILTER (delay_sec BETWEEN -60 AND 180) / count(*) AS on_time_share,
        avg(delay_sec) AS mean_delay_sec,
        list(delay_sec ORDER BY delay_sec)[(9 * count(*) + 9) // 10] AS p90_delay_sec
    FROM ({SCHEDULE_ADHERENCE}) WHERE line IS NOT NULL GROUP BY ALL"""

ESTIMATE_ACCURACY = f"""
    WITH readings AS (
        SELECT * FROM estimates
        WHERE line IS NOT NULL AND stop_id IS NOT NULL AND observed_at IS NOT NULL
            AND distance1 IS NOT NULL AND eta1_sec >= 0
        QUALIFY row_number() OVER (PARTITION BY feed_id, line, stop_id, observed_at ORDER BY record_id) = 1),
    marked AS (
        SELECT *, coalesce(distance1 > lag(distance1) OVER w
            OR epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER w > 180000000, true) AS is_new
        FROM readings WINDOW w AS (PARTITION BY feed_id, line, stop_id ORDER BY observed_at)),
    numbered AS (
        SELECT *, count_if(is_new) OVER (PARTITION BY feed_id, line, stop_id ORDER BY observed_at) AS approach
        FROM marked)
    SELECT record_id, feed_id, line, stop_id, observed_at, eta1_sec,
        arg_max({epoch_seconds("observed_at")} + eta1_sec, observed_at) OVER a - {epoch_seconds("observed_at")} AS actual_sec,
        actual_sec - eta1_sec AS error_sec
    FROM numbered WINDOW a AS (PARTITION BY feed_id, line, stop_id, approach)
    QUALIFY arg_max(eta1_sec, observed_at) OVER a <= 60 AND observed_at < max(observed_at) OVER a"""

BUNCHING_EPISODES = """
    WITH readings AS (
        SELECT *, coalesce(eta1_sec >= 0 AND CAST(eta2_sec AS BIGINT) - eta1_sec BETWEEN 0 AND 120
            AND destination1 = destination2, false) AS bunched
        FROM estimates WHERE line IS NOT NULL AND stop_id IS NOT NULL AND observed_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY feed_id, snapshot_at, line, stop_id ORDER BY observed_at DESC, record_id) = 1),
    marked AS (
        SELECT *, coalesce(NOT lag(bunched) OVER w
            OR epoch_us(snapshot_at) - lag(epoch_us(snapshot_at)) OVER w > 300000000, true) AS is_new
        FROM readings WINDOW w AS (PARTITION BY feed_id, line, stop_id ORDER BY snapshot_at)),
    numbered AS (
        SELECT *, count_if(is_new) OVER (PARTITION BY feed_id, line, stop_id ORDER BY snapshot_at) AS episode
        FROM marked WHERE bunched)
    SELECT feed_id, line, stop_id, min(snapshot_at) AS started_at, max(snapshot_at) AS ended_at,
        count(*) AS reading_count, min(eta2_sec - eta1_sec) AS min_gap_sec
    FROM numbered GROUP BY feed_id, line, stop_id, episode"""

OFF_ROUTE_POSITIONS = off_shape_positions_sql(
    f"""(SELECT * FROM {current_trips_sql("positions")}
        JOIN {first_row_per_key("trips", "trip_id")} USING (feed_id, trip_id) WHERE {is_valid_point()})""",
    "record_id, feed_id, vehicle_id, observed_at, trip_id, shape_id",
)

VEHICLE_DAILY_DISTANCE = f"""
    WITH dated AS (
        SELECT *, {service_date("observed_at")} AS service_date, {{'lat': lat, 'lon': lon}} AS b
        FROM {DEDUPLICATED_POSITIONS}),
    pairs AS (
        SELECT *, lag(b) OVER w AS a, (epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER w) / 1e6 AS sec
        FROM dated WINDOW w AS (PARTITION BY feed_id, vehicle_id, service_date ORDER BY observed_at)),
    steps AS (
        SELECT *, {haversine_distance("a", "b")} AS metres, CASE WHEN sec > 300 THEN 'gap'
            WHEN metres / sec * 3.6 > 120 THEN 'jump' WHEN sec > 0 THEN 'driven' END AS step
        FROM pairs)
    SELECT feed_id, vehicle_id, service_date, count(*) AS fix_count,
        count(*) FILTER (step = 'gap') AS gap_count, count(*) FILTER (step = 'jump') AS jump_count,
        sum(if(step = 'driven', metres, 0)) AS distance_m, sum(if(step = 'driven', sec, 0)) AS tracked_sec
    FROM steps GROUP BY ALL"""

VEHICLE_DWELLS = f"""
    WITH marked AS (
        SELECT *, NOT coalesce(lag(speed_kmh) OVER w = 0
            AND epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER w <= 300000000, false) AS is_new
        FROM {DEDUPLICATED_POSITIONS} WINDOW w AS (PARTITION BY feed_id, vehicle_id ORDER BY observed_at)),
    numbered AS (
        SELECT *, count_if(is_new) OVER (PARTITION BY feed_id, vehicle_id ORDER BY observed_at) AS dwell
        FROM marked WHERE speed_kmh = 0),
    dwells AS (
        SELECT feed_id, vehicle_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
            count(*) AS fix_count, arg_min(lat, observed_at) AS lat, arg_min(lon, observed_at) AS lon
        FROM numbered GROUP BY feed_id, vehicle_id, dwell)
    SELECT * EXCLUDE (lat, lon),
        (SELECT stop_id FROM {BOARDING_STOPS} s WHERE s.feed_id = d.feed_id AND {haversine_distance("d", "s")} <= 50
         ORDER BY {haversine_distance("d", "s")}, stop_id LIMIT 1) AS stop_id
    FROM dwells d WHERE epoch_us(ended_at) - epoch_us(started_at) >= 60000000"""

SPEED_GRID = f"""
    SELECT feed_id, CAST(floor(6378137 * radians(lon) / 250) AS BIGINT) AS cell_x,
        CAST(floor(6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) / 250) AS BIGINT) AS cell_y,
        count(*) AS fix_count, count(DISTINCT vehicle_id) AS vehicle_count,
        avg(speed_kmh) AS mean_speed_kmh, count(*) FILTER (speed_kmh = 0) / count(*) AS standing_share
    FROM {DEDUPLICATED_POSITIONS} WHERE speed_kmh BETWEEN 0 AND 120 AND lat BETWEEN -85 AND 85 GROUP BY ALL"""
