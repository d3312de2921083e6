"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.planner`."""

from routeloom.plans.realtime_sql import TRIP_UPDATE_FEED
from routeloom.plans.service_sql import SERVICE_DAYS, VISITS
from routeloom.plans.street_map_sql import WAY_LINES
from routeloom.plans.terms_sql import (
    BOARDING_STOPS,
    haversine_distance,
    epoch_seconds,
    first_row_per_key,
    is_valid_point,
)

BUILD_PLANNER_GRAPH = f"""
    WITH nodes AS (
        SELECT DISTINCT feed_id, element_id AS node_id, lat, lon FROM map_elements
        WHERE element_type = 'node' AND {is_valid_point()}),
    vertices AS MATERIALIZED (
        SELECT *, lag({{'lat': lat, 'lon': lon}}) OVER way AS previous,
            lead(n) OVER way IS NULL OR count(*) OVER (PARTITION BY feed_id, node_id) > 1 AS ends_or_meets
        FROM (SELECT feed_id, way_id, node_id, n
              FROM ({WAY_LINES}), unnest(node_refs) WITH ORDINALITY AS r(node_id, n) WHERE layer = 'highway')
        JOIN nodes USING (feed_id, node_id) WINDOW way AS (PARTITION BY feed_id, way_id ORDER BY n)),
    links AS MATERIALIZED (
        SELECT feed_id, stop_id, node_id, {haversine_distance("s", "v")} AS length_m
        FROM {BOARDING_STOPS} s JOIN vertices v USING (feed_id) WHERE length_m <= 250
        QUALIFY row_number() OVER (PARTITION BY feed_id, stop_id ORDER BY length_m, node_id) = 1),
    junctions AS (
        SELECT *, coalesce(sum({haversine_distance("previous", "v")}) OVER (PARTITION BY feed_id, way_id ORDER BY n), 0) AS m
        FROM vertices v
        QUALIFY previous IS NULL OR ends_or_meets OR (feed_id, node_id) IN (SELECT (feed_id, node_id) FROM links)),
    walks AS (
        SELECT feed_id, 'stop:' || stop_id AS a, 'node:' || node_id AS b, 'link' AS edge_type, length_m FROM links
        UNION ALL
        SELECT feed_id, 'node:' || lag(node_id) OVER way, 'node:' || node_id, 'street', m - lag(m) OVER way
        FROM junctions WINDOW way AS (PARTITION BY feed_id, way_id ORDER BY n)),
    rides AS (
        SELECT feed_id, trip_id, 'stop:' || stop_id AS from_id, 'stop:' || lead(stop_id) OVER trip AS to_id,
            lead(arrival_sec) OVER trip - departure_sec AS sec
        FROM ({VISITS}) WINDOW trip AS (PARTITION BY feed_id, trip_id ORDER BY stop_sequence))
    SELECT feed_id, a AS from_id, b AS to_id, edge_type, min(length_m) AS length_m
    FROM (FROM walks UNION ALL SELECT feed_id, b, a, edge_type, length_m FROM walks) WHERE a <> b GROUP BY ALL
    UNION ALL BY NAME
    SELECT feed_id, from_id, to_id, 'ride' AS edge_type, min(sec) AS ride_sec, count(DISTINCT trip_id) AS trip_count
    FROM rides WHERE from_id <> to_id AND sec >= 0 GROUP BY ALL"""

_NOON = "timezone(coalesce(time_zone, 'UTC'), service_date + INTERVAL 12 HOUR)"

MATCH_ESTIMATES_TO_TRIPS = f"""
    WITH updates AS (
        SELECT u.* EXCLUDE (stop_id), s.stop_id
        FROM ({TRIP_UPDATE_FEED}) u LEFT JOIN {first_row_per_key("stops", "stop_code")} s
            ON s.feed_id = u.feed_id AND CAST(stop_code AS TEXT) = u.stop_id),
    days AS MATERIALIZED (
        SELECT *, {epoch_seconds(_NOON)} - 43200 AS origin FROM ({SERVICE_DAYS}) LEFT JOIN feeds USING (feed_id)),
    calls AS (SELECT *, origin + arrival_sec AS due FROM ({VISITS}) JOIN days USING (feed_id, service_id))
    SELECT u.feed_id, snapshot_at, entity_id, u.route_id, arrival_epoch, u.stop_id AS static_stop_id,
        trip_id, stop_sequence, service_date, arrival_epoch - due AS delay_sec
    FROM updates u LEFT JOIN calls c ON c.feed_id = u.feed_id AND c.route_id = u.route_id
        AND c.stop_id = u.stop_id AND due >= arrival_epoch - 1800 AND due <= arrival_epoch + 1800
    QUALIFY row_number() OVER (PARTITION BY u.feed_id, snapshot_at, entity_id
        ORDER BY abs(delay_sec), due, trip_id, stop_sequence, service_date) = 1"""
