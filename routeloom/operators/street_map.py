"""Operators for the OpenStreetMap data model: nodes, ways made of nodes, and relations made of ways.

Overlapping extracts contain duplicate elements, so each reader here deduplicates them. A way or
relation arrives as a single row, which bounds the size of any array rebuilt from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.geo import is_valid_point, line_num_vertices, point
from routeloom.operators.keys import distinct_keys, union_all

ELEMENT_KEYS = ["feed_id", "element_type", "element_id"]
WAY_KEYS = ["feed_id", "way_id"]
RELATION_KEYS = ["feed_id", "relation_id"]

# Tag keys that assign a way to a line layer, in order of precedence.
LAYERS = ("highway", "railway")


def tag_value(key: str) -> Column:
    """Return the value of an element's first tag with the given key."""
    return F.get("tags.v", F.array_position("tags.k", key).cast("int") - 1)


def filter_elements_by_type(elements: DataFrame, element_type: str) -> DataFrame:
    """Filter elements by type, renaming the id to ``node_id``, ``way_id`` or ``relation_id``."""
    filtered = elements.filter(F.col("element_type") == element_type)
    return filtered.withColumnRenamed("element_id", f"{element_type}_id")


def extract_layer_ways(
    elements: DataFrame, scope_keys: Sequence[str] = ("feed_id",)
) -> DataFrame:
    """Extract road and rail ways with their layer, sub-type, name and ``node_refs``."""
    layer = F.coalesce(*(F.when(tag_value(name).isNotNull(), name) for name in LAYERS))
    return (
        filter_elements_by_type(elements, "way")
        .select(
            *scope_keys,
            "way_id",
            layer.alias("layer"),
            F.coalesce(*map(tag_value, LAYERS)).alias("sub_type"),
            tag_value("name").alias("name"),
            "node_refs",
        )
        .filter(F.col("layer").isNotNull())
        .dropDuplicates([*scope_keys, "way_id"])
    )


def get_located_nodes(
    elements: DataFrame, scope_keys: Sequence[str] = ("feed_id",)
) -> DataFrame:
    """Return deduplicated nodes with valid coordinates."""
    nodes = filter_elements_by_type(elements, "node").filter(is_valid_point())
    return nodes.select(*scope_keys, "node_id", "lon", "lat").dropDuplicates(
        [*scope_keys, "node_id"]
    )


def assemble_ways(
    ways: DataFrame, nodes: DataFrame, scope_keys: Sequence[str] = ("feed_id",)
) -> DataFrame:
    """Resolve ways into a ``geometry`` of at least two vertices, skipping unknown nodes.

    Node ids are looked up within ``scope_keys``, which identify a feed's map or one of its files.
    """
    attribute_cols = ["layer", "sub_type", "name", "ref_count"]
    way_nodes = ways.withColumn("ref_count", F.array_size("node_refs")).select(
        *scope_keys,
        "way_id",
        *attribute_cols,
        F.posexplode("node_refs").alias("position", "node_id"),
    )
    sorted_vertices = F.sort_array(
        F.collect_list(F.struct("position", point().alias("vertex")))
    )
    return (
        way_nodes.join(nodes, [*scope_keys, "node_id"])
        .groupBy(*scope_keys, "way_id")
        .agg(
            *(F.first(name).alias(name) for name in attribute_cols),
            sorted_vertices["vertex"].alias("geometry"),
        )
        .withColumn("vertex_count", line_num_vertices("geometry"))
        .withColumn("missing_nodes", F.col("ref_count") - F.col("vertex_count"))
        .filter(F.col("vertex_count") >= 2)
        .drop("ref_count")
    )


def build_way_lines(
    elements: DataFrame, scope_keys: Sequence[str] = ("feed_id",)
) -> DataFrame:
    """Build line geometries for all road and rail ways in a map."""
    return assemble_ways(
        extract_layer_ways(elements, scope_keys),
        get_located_nodes(elements, scope_keys),
        scope_keys,
    )


def build_member_lines(elements: DataFrame, members: DataFrame) -> DataFrame:
    """Build line geometries only for the ways in ``members``, since routes use a small part of a map."""
    member_ways = extract_layer_ways(elements).join(
        distinct_keys(members, "way_id"), WAY_KEYS, "left_semi"
    )
    return assemble_ways(member_ways, get_located_nodes(elements))


def union_way_layers(highways: DataFrame, railways: DataFrame) -> DataFrame:
    """Union the stored highway and railway layers so that a route can use both."""
    return highways.withColumn("layer", F.lit("highway")).unionByName(
        railways.withColumn("layer", F.lit("railway"))
    )


def extract_way_relations(
    elements: DataFrame, scope_keys: Sequence[str] = ("feed_id",)
) -> DataFrame:
    """Extract relations that contain ways, with their ordered ``way_members``, line number and mode."""
    return (
        filter_elements_by_type(elements, "relation")
        .filter(F.array_contains("members.type", "way"))
        .select(
            *scope_keys,
            "relation_id",
            tag_value("ref").alias("line_ref"),
            tag_value("route").alias("route_mode"),
            F.filter("members", lambda member: member["type"] == "way").alias(
                "way_members"
            ),
        )
        .dropDuplicates([*scope_keys, "relation_id"])
    )


def explode_way_members(relations: DataFrame) -> DataFrame:
    """Explode relations into one row per way member, regardless of role, with a 1-based ``way_order``."""
    relation_cols = [name for name in relations.columns if name != "way_members"]
    return relations.select(
        *relation_cols, F.posexplode("way_members").alias("position", "member")
    ).select(
        *relation_cols,
        (F.col("position") + 1).alias("way_order"),
        F.col("member.ref").alias("way_id"),
        F.nullif("member.role", F.lit("")).alias("role"),
    )


def summarize_relations(relations: DataFrame) -> DataFrame:
    """Return the public line number, mode and way member count of each relation."""
    way_count = F.array_size("way_members").alias("way_count")
    return relations.select(*RELATION_KEYS, "line_ref", "route_mode", way_count)


def attach_way_geometry(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Join members to their geometry. Unmatched members are dropped, leaving gaps in ``way_order``."""
    return members.join(lines, WAY_KEYS).select(
        *RELATION_KEYS, "way_order", "way_id", "geometry"
    )


def clip_bbox(nodes: DataFrame, bboxes: DataFrame) -> DataFrame:
    """Filter nodes to their feed's inclusive ``west``, ``south``, ``east`` and ``north`` bounds."""
    in_bbox = F.col("lon").between(F.col("west"), F.col("east")) & F.col("lat").between(
        F.col("south"), F.col("north")
    )
    return (
        nodes.filter(is_valid_point())
        .join(bboxes, "feed_id")
        .filter(in_bbox)
        .select(*nodes.columns)
    )


def clip_map(elements: DataFrame, bboxes: DataFrame) -> DataFrame:
    """Clip each map to its bounding box, keeping complete any way that has a node inside it.

    Adds the ``reason`` each element was retained: ``inside`` or ``completes`` for a node, ``touches``
    for a way, and ``member`` for a relation that references a retained way or a node inside the box.
    """

    def filter_by_type(element_type: str) -> DataFrame:
        return elements.filter(F.col("element_type") == element_type)

    def find_referencing_parents(
        parents: DataFrame, child_refs: Column, targets: DataFrame
    ) -> DataFrame:
        refs = parents.select(*ELEMENT_KEYS, F.inline(child_refs)).select(
            *ELEMENT_KEYS, "type", "ref"
        )
        target_keys = targets.select(*ELEMENT_KEYS).toDF("feed_id", "type", "ref")
        return (
            refs.join(target_keys, ["feed_id", "type", "ref"], "left_semi")
            .select(*ELEMENT_KEYS)
            .distinct()
        )

    node_refs = F.transform(
        "node_refs", lambda n: F.struct(F.lit("node").alias("type"), n.alias("ref"))
    )
    bbox_nodes = clip_bbox(filter_by_type("node"), bboxes).select(*ELEMENT_KEYS)
    bbox_ways = find_referencing_parents(filter_by_type("way"), node_refs, bbox_nodes)
    way_nodes = (
        filter_by_type("way")
        .join(bbox_ways, ELEMENT_KEYS, "left_semi")
        .select("feed_id", F.inline(node_refs))
    )
    routes = find_referencing_parents(
        filter_by_type("relation"), F.col("members"), bbox_nodes.unionByName(bbox_ways)
    )
    keys_by_reason = {
        "inside": bbox_nodes,
        "touches": bbox_ways,
        "completes": way_nodes,
        "member": routes,
    }
    ranked = union_all(
        keys_df.toDF(*ELEMENT_KEYS).withColumn("rank", F.lit(rank))
        for rank, keys_df in enumerate(keys_by_reason.values())
    )
    reasons = ranked.groupBy(*ELEMENT_KEYS).agg(
        F.get(F.lit(list(keys_by_reason)), F.min("rank")).alias("reason")
    )
    return elements.dropDuplicates(ELEMENT_KEYS).join(reasons, ELEMENT_KEYS)


def merge_map_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming extracts into the stored map, recording the ``action`` taken for each element.

    The highest version wins. Ties prefer the stored element, then the latest incoming file.
    Deleted elements remain in the output so that they can be reported.
    """
    versions = union_all(
        [
            stored.withColumns(
                {"is_stored": F.lit(True), "file_id": F.lit(0).cast("bigint")}
            ),
            incoming.filter(F.col("version").isNotNull()).withColumn(
                "is_stored", F.lit(False)
            ),
        ]
    )
    value_cols = [name for name in stored.columns if name not in ELEMENT_KEYS]
    merged = versions.groupBy(*ELEMENT_KEYS).agg(
        F.max_by(
            F.struct(*value_cols, "is_stored", "is_deleted"),
            F.struct("version", "is_stored", "file_id"),
        ).alias("winner"),
        F.max("is_stored").alias("was_stored"),
    )
    action = (
        F.when(F.col("winner.is_stored"), "kept")
        .when(F.col("winner.is_deleted"), "deleted")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged.select(
        *ELEMENT_KEYS,
        action.alias("action"),
        *(f"winner.{name}" for name in value_cols),
    )
