"""Tests for map import, upsert and clipping, using an ElementTree parse of the landed XML as the reference."""

from collections import Counter
from itertools import combinations, pairwise
from xml.etree import ElementTree

import pytest

from routeloom.operators import routes, street_map
from routeloom.plans.street_map import (
    import_map_extracts,
    read_relation_members,
    upsert_map_elements,
)
from routeloom.sources.tables import read_table
from tests.comparison import haversine, records, values
from tests.inputs import node, read_rows, relation, way, write_inputs


@pytest.fixture(scope="module")
def extracts(rough_dir):
    """Return each map file's elements keyed by type and ID, or None for a malformed file."""

    def parse_osm(body):
        try:
            root = ElementTree.fromstring(body or "")
        except ElementTree.ParseError:
            return None
        return (
            {(e.tag, int(e.get("id"))): e for e in reversed(root)}
            if root.tag == "osm"
            else None
        )

    files = [
        file
        for file in read_rows(rough_dir, "landed_files")
        if file["dataset"] == "map"
    ]
    return {
        (file["feed_id"], file["file_id"]): parse_osm(file["body"]) for file in files
    }


def live(elements, element_type):
    entries = (elements or {}).items()
    return {
        key[1]: e
        for key, e in entries
        if key[0] == element_type and e.get("visible") != "false"
    }


def tags(element):
    return {tag.get("k"): tag.get("v") for tag in reversed(element.findall("tag"))}


def test_import_builds_way_lines_from_nodes_in_same_file(
    spark, rough_dir, extracts, tmp_path
):
    expected = []
    for file_key, elements in extracts.items():
        node_coords = {
            n: (float(e.get("lon")), float(e.get("lat")))
            for n, e in live(elements, "node").items()
        }
        for way_id, element in live(elements, "way").items():
            node_refs, way_tags = [
                int(nd.get("ref")) for nd in element.findall("nd")
            ], tags(element)
            line = [node_coords[ref] for ref in node_refs if ref in node_coords]
            layer = "highway" if "highway" in way_tags else "railway"
            if layer in way_tags and len(line) > 1:
                length = pytest.approx(
                    sum(haversine(*segment) for segment in pairwise(line))
                )
                expected.append(
                    (
                        *file_key,
                        way_id,
                        layer,
                        way_tags[layer],
                        way_tags.get("name"),
                        len(line),
                        len(node_refs) - len(line),
                        length,
                    )
                )

    assert values(import_map_extracts(spark, rough_dir, str(tmp_path))) == sorted(
        expected
    )
    for element_type in ("node", "way", "relation"):
        stored_df = spark.read.parquet(f"{tmp_path}/map/{element_type}s")
        assert stored_df.count() == sum(
            len(live(elements, element_type)) for elements in extracts.values()
        )
    reported_files = values(
        spark.read.parquet(f"{tmp_path}/reports/broken_map_files"), "feed_id", "file_id"
    )
    assert reported_files == sorted(
        file_key for file_key, elements in extracts.items() if elements is None
    )


def test_relation_members_keep_document_order(spark, rough_dir, extracts):
    expected = [
        (
            *file_key,
            relation_id,
            order,
            int(member.get("ref")),
            member.get("role") or None,
            tags(element).get("ref"),
        )
        for file_key, elements in extracts.items()
        for relation_id, element in live(elements, "relation").items()
        for order, member in enumerate(element.findall("member[@type='way']"), 1)
    ]
    assert values(read_relation_members(spark, rough_dir)) == sorted(expected)


def test_upsert_keeps_latest_version_and_is_idempotent(
    spark, rough_dir, extracts, tmp_path
):
    existing = {
        (e["feed_id"], e["element_type"], e["element_id"]): e
        for e in read_rows(rough_dir, "map_elements")
    }
    expected = {
        key: (
            "kept",
            e["version"],
            e["lat"],
            e["lon"],
            len(e["node_refs"] or e["members"] or []),
            len(e["tags"] or []),
        )
        for key, e in existing.items()
    }
    incoming = [
        (int(element.get("version")), file_id, (feed_id, *key), element)
        for (feed_id, file_id), elements in extracts.items()
        for key, element in (elements or {}).items()
    ]
    for version, _, key, element in sorted(incoming):
        if key not in existing or version > existing[key]["version"]:
            action = (
                "deleted"
                if element.get("visible") == "false"
                else "updated" if key in existing else "inserted"
            )
            coords = [
                element.get(axis) and float(element.get(axis))
                for axis in ("lat", "lon")
            ]
            child_counts = Counter(child.tag for child in element)
            expected[key] = (
                action,
                version,
                *coords,
                child_counts["nd"] + child_counts["member"],
                child_counts["tag"],
            )

    merged_rows = values(upsert_map_elements(spark, rough_dir, f"{tmp_path}/once"))
    assert merged_rows == sorted((*key, *outcome) for key, outcome in expected.items())
    assert {row[3] for row in merged_rows} == {"kept", "inserted", "updated", "deleted"}

    first_run_df = read_table(spark, f"{tmp_path}/once", "map_elements")
    files = read_rows(rough_dir, "landed_files")
    refreshed_dir = write_inputs(
        tmp_path / "refreshed", map_elements=records(first_run_df), landed_files=files
    )
    upsert_map_elements(spark, refreshed_dir, f"{tmp_path}/twice")
    assert values(read_table(spark, f"{tmp_path}/twice", "map_elements")) == values(
        first_run_df
    )


def test_clipping_keeps_whole_ways_and_is_idempotent(spark, table):
    bounds_df = table("feeds", {"west": 1, "south": 1, "east": 2, "north": 2})
    elements_df = table(
        "map_elements",
        *[node(1, 2, 2), node(2, 3, 3), node(3, None, None), node(4, 4, 4)] * 2,
        way(1, 1, 2, 3, 99),
        way(2, 2, 4),
        relation(1, 1),
        relation(2, 2),
        relation(3)
        | {"members": [{"type": "node", "ref": 2}, {"type": "relation", "ref": 1}]},
        node(1, 2, 2) | {"feed_id": "unboxed"},
    )
    clipped_df = spark.createDataFrame(
        street_map.clip_map(elements_df, bounds_df).toArrow()
    )
    assert values(clipped_df, "element_type", "element_id", "reason") == [
        ("node", 1, "inside"),
        ("node", 2, "completes"),
        ("node", 3, "completes"),
        ("relation", 1, "member"),
        ("way", 1, "touches"),
    ]
    assert values(street_map.clip_map(clipped_df.drop("reason"), bounds_df)) == values(
        clipped_df
    )


def test_many_identical_routes_produce_each_pair_once(table):
    identical_routes = [
        relation(n, 1, 2, 3) | {"tags": [{"k": "ref", "v": f"{n:03}"}]}
        for n in range(230)
    ]
    elements_df = table(
        "map_elements",
        node(1, 1, 1),
        node(2, 1, 2),
        way(1, 1, 2),
        *identical_routes,
        relation(999, 1, 2, 3, 4, 5),
    )
    relations_df = street_map.extract_way_relations(elements_df)

    similar_pairs = values(
        routes.find_similar_routes(relations_df),
        "relation_a",
        "relation_b",
        "similarity",
    )
    assert similar_pairs == [
        (a, b, 0.6 if b == 999 else 1.0) for a, b in combinations([*range(230), 999], 2)
    ]
    corridors_df = routes.find_shared_corridors(
        street_map.explode_way_members(relations_df),
        street_map.build_way_lines(elements_df),
    )
    assert values(corridors_df, "line_a", "line_b", "shared_ways") == [
        (f"{a:03}", f"{b:03}", 1) for a, b in combinations(range(230), 2)
    ]
