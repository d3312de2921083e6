"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.service`."""

from routeloom.plans.shapes_sql import BUILD_SHAPES
from routeloom.plans.terms_sql import (
    BOARDING_STOPS,
    csv_records,
    haversine_distance,
    first_row_per_key,
    seconds,
    try_cast,
)
from routeloom.plans.timetable_sql import BUILD_TRIPS, PUBLISHED_STOP_TIMES

_CALLS = f"""
    SELECT feed_id, trip_id, stop_sequence, stop_id, arrival_sec, departure_sec,
        stop_sequence = min(stop_sequence) OVER trip AS is_first,
        stop_sequence = max(stop_sequence) OVER trip AS is_last
    FROM (SELECT * FROM ({PUBLISHED_STOP_TIMES}) WINDOW whole AS (PARTITION BY feed_id, trip_id)
          QUALIFY count(*) OVER whole = count(DISTINCT stop_sequence) OVER whole)
    WHERE stop_id IS NOT NULL AND arrival_sec IS NOT NULL AND departure_sec IS NOT NULL
    WINDOW trip AS (PARTITION BY feed_id, trip_id)"""

VISITS = f"""
    SELECT * FROM ({_CALLS}) JOIN {first_row_per_key(f"({BUILD_TRIPS})", "trip_id")} USING (feed_id, trip_id)"""

TRIP_SPANS = f"""
    SELECT feed_id, trip_id, route_id, service_id, block_id, shape_id,
        min(departure_sec) AS start_sec, max(arrival_sec) AS end_sec
    FROM ({VISITS}) GROUP BY ALL"""

_PLATFORMS = f"""
    SELECT feed_id, parent_station AS station_id, stop_id FROM {first_row_per_key("stops", "stop_id")}
    WHERE parent_station IS NOT NULL"""


def _parse_date_sql(date_col: str) -> str:
    return f"""CASE WHEN {date_col} BETWEEN 10000000 AND 99999999
        THEN CAST(try_strptime(CAST({date_col} AS TEXT), '%Y%m%d') AS DATE) END"""


SERVICE_DAYS = f"""
    WITH spans AS (
        SELECT *, CAST(unnest(generate_series({_parse_date_sql("start_date")}, {_parse_date_sql("end_date")}, INTERVAL 1 DAY))
            AS DATE) AS service_date
        FROM {csv_records("calendar")}),
    weekly AS (
        SELECT feed_id, service_id, service_date FROM spans
        WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1),
    changes AS (
        SELECT feed_id, service_id, {_parse_date_sql('"date"')} AS service_date, exception_type
        FROM {csv_records("calendar_dates")}),
    running AS (
        FROM weekly UNION SELECT * EXCLUDE (exception_type) FROM changes WHERE exception_type = 1
        EXCEPT SELECT * EXCLUDE (exception_type) FROM changes WHERE exception_type = 2)
    SELECT *, running NOT IN (SELECT weekly FROM weekly WHERE service_id IS NOT NULL) AS is_added
    FROM running WHERE service_id IS NOT NULL AND service_date IS NOT NULL"""

EXPAND_FREQUENCIES = f"""
    WITH periods AS (
        SELECT feed_id, trip_id, {seconds("start_time")} AS from_sec, {seconds("end_time")} AS to_sec,
            {try_cast("headway_secs", "bigint")} AS headway
        FROM {csv_records("frequencies")}),
    runs AS (
        SELECT DISTINCT feed_id, trip_id, CAST(unnest(range(from_sec, to_sec, headway)) AS INT) AS start_sec
        FROM periods WHERE headway > 0),
    calls AS ({_CALLS})
    SELECT feed_id, trip_id, start_sec, c.stop_sequence, c.stop_id,
        c.arrival_sec + start_sec - head.departure_sec AS arrival_sec,
        c.departure_sec + start_sec - head.departure_sec AS departure_sec
    FROM runs JOIN calls c USING (feed_id, trip_id) JOIN calls head USING (feed_id, trip_id)
    WHERE head.is_first"""

ROUTE_DAILY_SERVICE = f"""
    WITH lengths AS (
        SELECT feed_id, shape_id, max(shape_dist_traveled) AS metres FROM ({BUILD_SHAPES}) GROUP BY ALL)
    SELECT feed_id, route_id, service_date, count(*) AS trip_count, min(start_sec) AS first_start_sec,
        max(end_sec) AS last_end_sec,
        CAST(sum(greatest(end_sec - start_sec, 0)) AS BIGINT) AS running_sec,
        CAST(sum(coalesce(metres, 0)) AS BIGINT) AS distance_m
    FROM ({TRIP_SPANS}) JOIN ({SERVICE_DAYS}) USING (feed_id, service_id)
    LEFT JOIN lengths USING (feed_id, shape_id)
    WHERE route_id IS NOT NULL GROUP BY ALL"""

STOP_HEADWAYS = f"""
    WITH gaps AS (
        SELECT *, departure_sec - lag(departure_sec) OVER (
            PARTITION BY feed_id, route_id, direction_id, service_id, stop_id ORDER BY departure_sec) AS gap
        FROM ({VISITS})
        WHERE NOT is_last AND route_id IS NOT NULL AND direction_id IS NOT NULL AND service_id IS NOT NULL)
    SELECT feed_id, route_id, direction_id, service_id, stop_id, count(*) AS departure_count,
        min(departure_sec) AS first_sec, max(departure_sec) AS last_sec, min(gap) AS min_gap_sec,
        max(gap) AS max_gap_sec, median(gap) AS median_gap_sec
    FROM gaps GROUP BY ALL"""

TRIP_PATTERNS = f"""
    WITH lists AS (
        SELECT feed_id, route_id, trip_id, list(stop_id ORDER BY stop_sequence) AS stop_ids
        FROM ({VISITS}) WHERE route_id IS NOT NULL GROUP BY ALL)
    SELECT feed_id, route_id, min(trip_id) AS first_trip_id,
        CAST(row_number() OVER (PARTITION BY feed_id, route_id ORDER BY count(*) DESC, min(trip_id))
            AS INT) AS pattern_rank,
        count(*) AS trip_count, CAST(len(stop_ids) AS INT) AS stop_count,
        stop_ids[1] AS first_stop_id, stop_ids[-1] AS last_stop_id
    FROM lists GROUP BY feed_id, route_id, stop_ids"""

TIMED_CONNECTIONS = f"""
    WITH visits AS MATERIALIZED ({VISITS})
    SELECT feed_id, a.trip_id, a.stop_sequence, d.route_id AS to_route_id, stop_id,
        d.trip_id AS to_trip_id, d.departure_sec - a.arrival_sec AS wait_sec
    FROM visits a JOIN visits d USING (feed_id, service_id, stop_id)
    WHERE NOT a.is_first AND NOT d.is_last AND a.route_id <> d.route_id AND wait_sec BETWEEN 120 AND 900
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, a.trip_id, a.stop_sequence, d.route_id ORDER BY wait_sec, d.trip_id) = 1"""

WALKING_TRANSFERS = f"""
    SELECT feed_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, {haversine_distance("a", "b")} AS distance_m,
        coalesce(a.parent_station = b.parent_station, false) AS same_station
    FROM {BOARDING_STOPS} a JOIN {BOARDING_STOPS} b USING (feed_id)
    WHERE a.stop_id <> b.stop_id AND distance_m <= 250"""

STOP_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT *, from_stop_id AS stop_id FROM ({WALKING_TRANSFERS}) WHERE distance_m <= 150),
    reached AS (
        SELECT feed_id, stop_id, stop_id AS origin FROM {BOARDING_STOPS}
        UNION SELECT feed_id, to_stop_id, origin FROM reached JOIN links USING (feed_id, stop_id))
    SELECT feed_id, stop_id, min(origin) AS cluster_id, count(*) AS stop_count FROM reached GROUP BY ALL"""

FEWEST_RIDES = f"""
    WITH RECURSIVE rides AS MATERIALIZED (
        SELECT DISTINCT feed_id, a.stop_id, b.stop_id AS to_stop_id
        FROM templates a JOIN templates b USING (feed_id, template_id)
        WHERE a.stop_sequence < b.stop_sequence AND b.stop_id IS NOT NULL),
    reached(feed_id, station_id, stop_id, ride_count) USING KEY (feed_id, station_id, stop_id) AS (
        SELECT *, 0 FROM ({_PLATFORMS})
        UNION ALL
        SELECT * FROM (
            SELECT DISTINCT feed_id, station_id, to_stop_id AS stop_id, ride_count + 1
            FROM reached JOIN rides USING (feed_id, stop_id))
        ANTI JOIN recurring.reached USING (feed_id, station_id, stop_id))
    SELECT * FROM reached"""

EARLIEST_ARRIVALS = f"""
    WITH RECURSIVE visits AS MATERIALIZED ({VISITS}),
    platforms AS ({_PLATFORMS}),
    rides AS MATERIALIZED (
        SELECT feed_id, service_id, a.stop_id, a.departure_sec, b.stop_id AS to_stop_id, b.arrival_sec
        FROM visits a JOIN visits b USING (feed_id, trip_id, service_id)
        WHERE a.stop_sequence < b.stop_sequence AND a.departure_sec <= b.arrival_sec),
    reached(feed_id, station_id, service_id, stop_id, sec)
        USING KEY (feed_id, station_id, service_id, stop_id) AS (
        SELECT feed_id, station_id, service_id, to_stop_id, min(arrival_sec)
        FROM platforms JOIN rides USING (feed_id, stop_id) WHERE departure_sec >= 28800 GROUP BY ALL
        UNION ALL
        SELECT offer.* FROM (
            SELECT feed_id, station_id, service_id, to_stop_id AS stop_id, min(arrival_sec) AS sec
            FROM reached r JOIN rides USING (feed_id, service_id, stop_id)
            WHERE departure_sec >= r.sec + 120 GROUP BY ALL) offer
        LEFT JOIN recurring.reached known USING (feed_id, station_id, service_id, stop_id)
        WHERE known.sec IS NULL OR offer.sec < known.sec)
    SELECT * RENAME (sec AS arrival_sec) FROM reached
    ANTI JOIN platforms USING (feed_id, station_id, stop_id)"""

FEED_VALIDITY = f"""
    SELECT feed_id, min(service_date) AS first_date, max(service_date) AS last_date,
        last_date - first_date + 1 - count(*) AS idle_days,
        min(trips) AS min_daily_trips, avg(trips) AS mean_daily_trips, max(trips) AS max_daily_trips
    FROM (SELECT feed_id, service_date, count(*) AS trips
          FROM ({TRIP_SPANS}) JOIN ({SERVICE_DAYS}) USING (feed_id, service_id) GROUP BY ALL)
    GROUP BY feed_id"""
