"""DuckDB reference queries for the jobs in :mod:`routeloom.plans.street_map`."""

from routeloom.plans.terms_sql import haversine_distance, is_valid_point


def _elements_sql(element_type: str) -> str:
    return (
        f"(SELECT DISTINCT * FROM map_elements WHERE element_type = '{element_type}')"
    )


def _tag_value_sql(key: str) -> str:
    return f"list_filter(e.tags, lambda t: t.k = '{key}')[1].v"


WAY_LINES = f"""
    WITH ways AS (
        SELECT feed_id, element_id AS way_id, node_refs,
            if({_tag_value_sql("highway")} IS NULL, 'railway', 'highway') AS layer,
            coalesce({_tag_value_sql("highway")}, {_tag_value_sql("railway")}) AS sub_type, {_tag_value_sql("name")} AS name
        FROM {_elements_sql("way")} e),
    visits AS (SELECT * FROM ways, unnest(node_refs) WITH ORDINALITY AS r(element_id, n))
    SELECT feed_id, way_id, layer, sub_type, name, v.node_refs,
        list({{'lat': lat, 'lon': lon}} ORDER BY n) AS line
    FROM visits v JOIN {_elements_sql("node")} USING (feed_id, element_id)
    WHERE sub_type IS NOT NULL AND {is_valid_point()} GROUP BY ALL HAVING count(*) >= 2"""

_RELATIONS = f"""
    SELECT feed_id, element_id AS relation_id, {_tag_value_sql("ref")} AS line_ref,
        {_tag_value_sql("route")} AS route_mode, list_filter(members, lambda m: m.type = 'way') AS ways
    FROM {_elements_sql("relation")} e"""

WAY_MEMBERS = f"""
    SELECT feed_id, relation_id, line_ref, CAST(n AS INT) AS way_order, member.ref AS way_id
    FROM ({_RELATIONS}), unnest(ways) WITH ORDINALITY AS m(member, n)"""

ASSEMBLE_WAYS = f"""
    SELECT feed_id, way_id, layer, sub_type, name, CAST(len(line) AS INT) AS vertex_count,
        printf('POINT(%.7f %.7f)', line[1].lon, line[1].lat) AS start_wkt,
        printf('POINT(%.7f %.7f)', line[-1].lon, line[-1].lat) AS end_wkt,
        line[1] = line[-1] AS is_closed,
        list_sum(list_transform(range(1, len(line)), lambda i: {haversine_distance("line[i]", "line[i + 1]")}))
            AS length_m
    FROM ({WAY_LINES})"""

RELATION_LINE_REFS = f"""
    SELECT feed_id, relation_id, line_ref, route_mode, CAST(len(ways) AS INT) AS way_count,
        (SELECT count(DISTINCT shape_id) FROM route_relations l
         WHERE l.feed_id = r.feed_id AND l.relation_id = r.relation_id) AS shape_count
    FROM ({_RELATIONS}) r WHERE len(ways) > 0"""

CLIP_MAP_TO_BOX = f"""
    WITH inside AS (
        SELECT feed_id, element_type, element_id FROM {_elements_sql("node")} JOIN feeds USING (feed_id)
        WHERE {is_valid_point()} AND lon BETWEEN west AND east AND lat BETWEEN south AND north),
    visits AS (SELECT feed_id, element_id AS way_id, unnest(node_refs) AS node_id FROM {_elements_sql("way")}),
    touches AS (
        SELECT DISTINCT v.feed_id, 'way' AS element_type, way_id
        FROM visits v JOIN inside i ON (i.feed_id, i.element_id) = (v.feed_id, v.node_id)),
    completes AS (
        SELECT feed_id, 'node', node_id FROM visits JOIN touches USING (feed_id, way_id)
        INTERSECT SELECT feed_id, element_type, element_id FROM map_elements
        EXCEPT FROM inside),
    kept AS (FROM inside UNION ALL FROM touches)
    SELECT *, 'inside' AS reason FROM inside
    UNION ALL SELECT *, 'touches' FROM touches
    UNION ALL SELECT *, 'completes' FROM completes
    UNION ALL SELECT DISTINCT r.feed_id, r.element_type, r.element_id, 'member'
    FROM (SELECT *, unnest(members) AS m FROM {_elements_sql("relation")}) r
    JOIN kept k ON k.feed_id = r.feed_id AND k.element_type = m.type AND k.element_id = m.ref"""

SHARED_CORRIDORS = f"""
    WITH uses AS (SELECT DISTINCT feed_id, line_ref, way_id FROM ({WAY_MEMBERS}))
    SELECT feed_id, a.line_ref AS line_a, b.line_ref AS line_b, count(*) AS shared_ways,
        sum(length_m) AS shared_m
    FROM uses a JOIN uses b USING (feed_id, way_id) JOIN ({ASSEMBLE_WAYS}) USING (feed_id, way_id)
    WHERE a.line_ref < b.line_ref GROUP BY ALL"""

SIMILAR_ROUTES = f"""
    WITH uses AS (
        SELECT *, count(*) OVER (PARTITION BY feed_id, relation_id) AS size
        FROM (SELECT DISTINCT feed_id, relation_id, way_id FROM ({WAY_MEMBERS}) WHERE way_id IS NOT NULL))
    SELECT feed_id, a.relation_id AS relation_a, b.relation_id AS relation_b, count(*) AS shared_ways,
        count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
    FROM uses a JOIN uses b USING (feed_id, way_id)
    WHERE a.relation_id < b.relation_id GROUP BY ALL HAVING similarity >= 0.6"""

STREET_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE drawn AS MATERIALIZED ({WAY_LINES}),
    passes AS (SELECT feed_id, layer, way_id, unnest(node_refs) AS node_id FROM drawn),
    links AS MATERIALIZED (
        SELECT DISTINCT feed_id, a.way_id, b.way_id AS other
        FROM passes a JOIN passes b USING (feed_id, layer, node_id)),
    reached AS (
        SELECT feed_id, way_id, layer, way_id AS origin FROM drawn
        UNION
        SELECT feed_id, other, layer, origin FROM reached JOIN links USING (feed_id, way_id)
        WHERE origin < other)
    SELECT feed_id, way_id, layer, min(origin) AS component_id,
        count(*) OVER (PARTITION BY feed_id, min(origin)) AS component_ways
    FROM reached GROUP BY feed_id, way_id, layer"""
