"""Parse nodes, ways and relations from landed OpenStreetMap XML extracts.

Spark's ``from_xml`` accepts trailing content after the root element and takes quadratic time in the
number of elements per file, so each task runs a strict streaming parser over its files. The parser
only extracts attribute strings; Spark then casts, validates and deduplicates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeloom.functions.text import parse_double, parse_integer
from routeloom.operators.keys import dedup_keep_first
from routeloom.sources.tables import repartition_if_needed

_ELEMENT_TYPES = ("node", "way", "relation")
_ELEMENTS_PER_BATCH = 500
_RAW_ELEMENT_SCHEMA = """
    feed_id string, file_id bigint, is_broken boolean, position int, element_type string,
    attributes struct<id string, version string, lat string, lon string, visible string>,
    nd array<struct<ref string>>,
    member array<struct<type string, ref string, role string>>,
    tag array<struct<k string, v string>>
"""


def scan_osm(files: DataFrame) -> DataFrame:
    """Parse map files into one row per element, in the stored map's schema, and one per malformed file.

    Elements include ``file_id`` and ``is_deleted``. Those without a valid ID are dropped, and the rest
    are deduplicated by type and ID within each file, keeping the first. A file that is malformed, or
    whose root isn't ``osm``, yields only a single row with ``is_broken`` set.
    """
    schema = StructType.fromDDL(_RAW_ELEMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feed_id, file_id, body in zip(*batch.columns):
                file_metadata = {"feed_id": feed_id.as_py(), "file_id": file_id.as_py()}
                yield from _parse_extract(
                    body.as_py() or "", file_metadata, arrow_schema
                )

    extracts = repartition_if_needed(
        files.where((F.col("file_format") == "xml") & (F.col("dataset") == "map"))
    )
    element_type = F.col("element_type")
    node_refs = F.transform("nd", lambda nd: parse_integer(nd["ref"]))
    members = F.transform(
        "member", lambda m: m.withField("ref", parse_integer(m["ref"]))
    )
    elements = (
        extracts.select("feed_id", "file_id", "body")
        .mapInArrow(parse_batches, schema)
        .select(
            "feed_id",
            "file_id",
            "is_broken",
            "position",
            "element_type",
            parse_integer("attributes.id").alias("element_id"),
            parse_integer("attributes.version", "int").alias("version"),
            F.when(element_type == "node", parse_double("attributes.lat")).alias("lat"),
            F.when(element_type == "node", parse_double("attributes.lon")).alias("lon"),
            F.when(element_type == "way", node_refs).alias("node_refs"),
            F.when(element_type == "relation", members).alias("members"),
            F.col("tag").alias("tags"),
            F.col("attributes.visible").eqNullSafe("false").alias("is_deleted"),
        )
        .where(F.col("element_id").isNotNull() | F.col("is_broken"))
    )
    dedup_keys = ["feed_id", "file_id", "element_type", "element_id"]
    return dedup_keep_first(elements, dedup_keys, ["position"]).drop("position")


def read_osm(elements: DataFrame, *element_types: str) -> DataFrame:
    """Filter the output of :func:`scan_osm` to non-deleted elements of the given types (all by default)."""
    is_requested_type = F.col("element_type").isin(*(element_types or _ELEMENT_TYPES))
    return elements.where(is_requested_type & ~F.col("is_deleted")).drop(
        "is_broken", "is_deleted"
    )


def read_osm_relations(elements: DataFrame) -> DataFrame:
    """Return the non-deleted relations, with their members in document order."""
    return read_osm(elements, "relation").drop("lat", "lon", "node_refs")


def _parse_extract(
    body: str, file_metadata: dict, schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Parse one extract, buffering elements in compact Arrow batches until the whole file is validated."""
    batches: list[pa.RecordBatch] = []
    elements: list[dict] = []
    open_tags: list[str] = []

    def handle_start_element(name: str, attributes: dict) -> None:
        open_tags.append(name)
        if open_tags[0] != "osm":
            raise expat.ExpatError("the root element is not osm")
        if len(open_tags) == 2 and name in _ELEMENT_TYPES:
            if len(elements) == _ELEMENTS_PER_BATCH:
                batches.append(pa.RecordBatch.from_pylist(elements, schema))
                elements.clear()
            position = len(batches) * _ELEMENTS_PER_BATCH + len(elements)
            element = {
                "position": position,
                "element_type": name,
                "attributes": attributes,
            }
            elements.append(
                {
                    **file_metadata,
                    **element,
                    "is_broken": False,
                    "nd": [],
                    "member": [],
                    "tag": [],
                }
            )
        elif (
            len(open_tags) == 3
            and open_tags[1] in _ELEMENT_TYPES
            and name in ("nd", "member", "tag")
        ):
            elements[-1][name].append(attributes)

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: open_tags.pop()
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return [
            pa.RecordBatch.from_pylist(
                [{**file_metadata, "is_broken": True, "position": 0}], schema
            )
        ]
    return [*batches, pa.RecordBatch.from_pylist(elements, schema)]
