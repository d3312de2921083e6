"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.shapes`."""

from routeloom.plans.street_map_sql import WAY_LINES, WAY_MEMBERS
from routeloom.plans.terms_sql import haversine_distance

_ROUTE_WAYS = f"""
    SELECT feed_id, relation_id, way_order, way_id, line, line[1] AS head, line[-1] AS tail
    FROM ({WAY_MEMBERS}) JOIN ({WAY_LINES}) USING (feed_id, way_id)"""

_ROUTE_WAY_WINDOW = (
    "WINDOW along AS (PARTITION BY feed_id, relation_id ORDER BY way_order)"
)


def _oriented_ways_sql(first_is_reversed: str) -> str:
    return f"""
        WITH RECURSIVE stored AS MATERIALIZED ({_ROUTE_WAYS}),
        decided AS (
            SELECT w.*, coalesce(w.head <> w.tail AND {first_is_reversed}, false) AS is_reversed
            FROM stored w
            LEFT JOIN stored n ON (n.feed_id, n.relation_id, n.way_order)
                = (w.feed_id, w.relation_id, w.way_order + 1)
            ANTI JOIN stored p ON (p.feed_id, p.relation_id, p.way_order)
                = (w.feed_id, w.relation_id, w.way_order - 1)
            UNION ALL
            SELECT w.*, w.head <> w.tail AND w.tail = if(p.is_reversed, p.head, p.tail)
            FROM decided p JOIN stored w ON (w.feed_id, w.relation_id, w.way_order)
                = (p.feed_id, p.relation_id, p.way_order + 1))
        SELECT * REPLACE (if(is_reversed, list_reverse(d.line), d.line) AS line,
            if(is_reversed, d.tail, d.head) AS head, if(is_reversed, d.head, d.tail) AS tail)
        FROM decided d"""


def _cumulative_distance_sql(
    ways: str, drop_last_vertex: str, segment_length_mm: str
) -> str:
    return f"""
        WITH trimmed AS (
            SELECT *, if({drop_last_vertex}, line[:-2], line) AS kept FROM ({ways}) {_ROUTE_WAY_WINDOW}),
        points AS (
            SELECT feed_id, relation_id, b, row_number() OVER along AS seq, lag(b) OVER along AS a
            FROM trimmed, unnest(kept) WITH ORDINALITY AS v(b, n)
            WINDOW along AS (PARTITION BY feed_id, relation_id ORDER BY way_order, n))
        SELECT *, CAST(sum(coalesce(CAST({segment_length_mm} AS BIGINT), 0))
            OVER (PARTITION BY feed_id, relation_id ORDER BY seq) // 1000 AS BIGINT) AS dist
        FROM points"""


def _shapes_sql(points: str) -> str:
    return f"""
        WITH measured AS ({points}),
        listed AS (
            SELECT feed_id, shape_id, arg_min(relation_id, row_id) AS relation_id FROM route_relations
            WHERE shape_id IS NOT NULL AND relation_id IS NOT NULL GROUP BY ALL),
        forward AS MATERIALIZED (
            SELECT feed_id, shape_id, b.lat AS shape_pt_lat, b.lon AS shape_pt_lon,
                CAST(seq AS INT) AS shape_pt_sequence, dist AS shape_dist_traveled
            FROM measured JOIN listed USING (feed_id, relation_id))
        SELECT * FROM forward
        UNION ALL
        SELECT feed_id, shape_id || '-V', shape_pt_lat, shape_pt_lon,
            max(shape_pt_sequence) OVER shape + 1 - shape_pt_sequence,
            max(shape_dist_traveled) OVER shape - shape_dist_traveled
        FROM forward
        WHERE (feed_id, shape_id) IN (SELECT (feed_id, target) FROM edit_rules WHERE kind = 'return_shape')
            AND (feed_id, shape_id || '-V') NOT IN (SELECT (feed_id, shape_id) FROM forward)
        WINDOW shape AS (PARTITION BY feed_id, shape_id)"""


_ORIENTED = _oriented_ways_sql(
    "(w.head = n.head OR w.head = n.tail) AND w.tail <> n.head AND w.tail <> n.tail"
)

MISORIENTED_WAYS = f"""
    WITH stored AS ({_ROUTE_WAYS})
    SELECT feed_id, relation_id, w.way_order, w.way_id, p.way_id AS previous_way_id,
        w.tail.lat AS lat, w.tail.lon AS lon
    FROM stored w JOIN stored p USING (feed_id, relation_id)
    WHERE p.way_order = w.way_order - 1 AND p.tail = w.tail"""

ORIENT_ROUTE_WAYS = f"""
    SELECT feed_id, relation_id, way_order, way_id, is_reversed, head.lat AS start_lat,
        head.lon AS start_lon, tail.lat AS end_lat, tail.lon AS end_lon
    FROM ({_ORIENTED})"""

ROUTE_BREAKS = f"""
    SELECT feed_id, relation_id, way_order, way_id, previous_way_id, missing_ways,
        {haversine_distance("loose", "head")} AS gap_m
    FROM (SELECT *, lag(tail) OVER along AS loose, lag(way_id) OVER along AS previous_way_id,
              way_order - lag(way_order) OVER along - 1 AS missing_ways
          FROM ({_ORIENTED}) {_ROUTE_WAY_WINDOW})
    WHERE loose <> head"""

MERGE_ROUTE_LINES = f"""
    WITH joints AS (
        SELECT *, coalesce(lag(tail) OVER along = head, false) AS joined FROM ({_ORIENTED}) {_ROUTE_WAY_WINDOW}),
    numbered AS (
        SELECT *, CAST(count_if(NOT joined) OVER along AS INT) AS piece_no FROM joints {_ROUTE_WAY_WINDOW}),
    pieces AS (
        SELECT feed_id, relation_id, piece_no, min(way_order) AS first_way_order,
            CAST(count(*) AS INT) AS way_count,
            flatten(list(if(joined, line[2:], line) ORDER BY way_order)) AS vertices
        FROM numbered GROUP BY ALL)
    SELECT * EXCLUDE (vertices), CAST(len(vertices) AS INT) AS vertex_count,
        'LINESTRING(' || array_to_string(
            list_transform(vertices, lambda v: printf('%.7f %.7f', v.lon, v.lat)), ', ') || ')' AS line_wkt
    FROM pieces"""

_POINTS = _cumulative_distance_sql(
    _ORIENTED,
    "lead(head) OVER along = tail",
    f"round({haversine_distance('a', 'b')} * 1000)",
)

_LEGACY_POINTS = _cumulative_distance_sql(
    _oriented_ways_sql("false"),
    "true",
    """CASE WHEN abs(a.lon) < 90 AND abs(b.lon) < 90 THEN 1000 * floor(sqrt(
        pow(6378137 * radians(b.lat) - 6378137 * radians(a.lat), 2)
        + pow(6378137 * ln(tan(pi() / 4 + radians(b.lon) / 2))
            - 6378137 * ln(tan(pi() / 4 + radians(a.lon) / 2)), 2))) END""",
)

BUILD_SHAPES = _shapes_sql(_POINTS)

BUILD_SHAPES_LEGACY = _shapes_sql(_LEGACY_POINTS)

ROUTE_LENGTHS = f"""
    SELECT feed_id, relation_id, CAST(count(*) AS INT) AS point_count, max(dist) AS length_m
    FROM ({_POINTS}) GROUP BY ALL"""

SHAPE_LENGTHS_AND_ENDS = f"""
    SELECT feed_id, shape_id, CAST(count(*) AS INT) AS point_count,
        max(shape_dist_traveled) AS length_m, legacy_length_m,
        arg_min(shape_pt_lat, shape_pt_sequence) AS first_lat,
        arg_min(shape_pt_lon, shape_pt_sequence) AS first_lon,
        arg_max(shape_pt_lat, shape_pt_sequence) AS last_lat,
        arg_max(shape_pt_lon, shape_pt_sequence) AS last_lon
    FROM ({BUILD_SHAPES})
    LEFT JOIN (SELECT feed_id, shape_id, max(shape_dist_traveled) AS legacy_length_m
               FROM ({BUILD_SHAPES_LEGACY}) GROUP BY ALL) USING (feed_id, shape_id)
    GROUP BY ALL"""


def off_shape_positions_sql(positions: str, columns: str) -> str:
    """Return SQL that selects ``columns`` and the offset for positions more than 100 metres from their shape."""
    return f"""
        WITH segments AS (
            SELECT *, lead(shape_pt_lat) OVER w AS to_lat, lead(shape_pt_lon) OVER w AS to_lon
            FROM ({BUILD_SHAPES}) WINDOW w AS (PARTITION BY feed_id, shape_id ORDER BY shape_pt_sequence)
            QUALIFY to_lat IS NOT NULL),
        planar AS (
            SELECT {columns},
                6371008.8 * radians(shape_pt_lon - lon) * cos(radians(lat)) AS ax,
                6371008.8 * radians(shape_pt_lat - lat) AS ay,
                6371008.8 * radians(to_lon - lon) * cos(radians(lat)) - ax AS dx,
                6371008.8 * radians(to_lat - lat) - ay AS dy,
                if(dx = 0 AND dy = 0, 0,
                    least(1, greatest(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))) AS t
            FROM {positions} JOIN segments USING (feed_id, shape_id))
        SELECT {columns}, min(sqrt(pow(ax + t * dx, 2) + pow(ay + t * dy, 2))) AS offset_m
        FROM planar GROUP BY ALL HAVING offset_m > 100"""
