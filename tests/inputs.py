"""Helpers for building test input tables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from routeloom.schemas import TABLES

MONDAY = datetime(2017, 3, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "node_refs": pa.list_(pa.int64()),
    "members": pa.list_(
        pa.struct({"type": pa.string(), "ref": pa.int64(), "role": pa.string()})
    ),
    "tags": pa.list_(pa.struct({"k": pa.string(), "v": pa.string()})),
}
_SERIAL_ID_COLUMNS = ("row_id", "rule_id", "record_id", "file_id")
_NON_NULLABLE_COLUMNS = {
    *_SERIAL_ID_COLUMNS,
    *"feed_id element_id element_type version kind target snapshot_at dataset file_format path".split(),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table whose rows default to sequential IDs and feed ``f``."""
    schema = pa.schema(
        {
            c: _ARROW_TYPES.get(c) or _ARROW_TYPES[dtype]
            for c, dtype in TABLES[name].items()
        }
    )
    defaults = {"feed_id": "f", "snapshot_at": MONDAY, "version": 1}
    rows_with_defaults = [
        {**defaults, **dict.fromkeys(_SERIAL_ID_COLUMNS, n), "path": f"file-{n}", **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_inputs(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_dirty_copy(data_dir: str, folder: Path) -> str:
    """Copy an input directory, injecting nulls and duplicate rows to simulate real loads."""
    rng = random.Random(7)

    def generate_dirty_rows(name: str) -> Iterable[dict]:
        rows = read_rows(data_dir, name)
        id_column = next(iter(TABLES[name]))
        is_unique = id_column in ("row_id", "rule_id", "file_id")
        duplicates = [
            row | ({id_column: row[id_column] + 10**6} if is_unique else {})
            for row in rows
        ]
        dirty_row_cache: dict[str, dict] = {}
        for row in rows + rng.sample(duplicates, len(rows) // 40):
            null_fields = {
                c: None
                for c in row
                if c not in _NON_NULLABLE_COLUMNS and rng.random() < 0.015
            }
            yield dirty_row_cache.setdefault(repr(row), row | null_fields)

    dirty_tables = {
        name: generate_dirty_rows(name) for name in TABLES if name != "feeds"
    }
    return write_inputs(folder, feeds=read_rows(data_dir, "feeds")[1:], **dirty_tables)


def landed_file_row(
    dataset: str, file_format: str, body: str | None, **overrides
) -> dict:
    """Build a ``landed_files`` row."""
    return {"dataset": dataset, "file_format": file_format, "body": body, **overrides}


def rule(
    kind: str,
    target: str,
    seq1: int | None = None,
    seq2: int | None = None,
    **overrides,
) -> dict:
    """Build an ``edit_rules`` row."""
    return {"kind": kind, "target": target, "seq1": seq1, "seq2": seq2, **overrides}


def position_row(seconds: float, **overrides) -> dict:
    """Build a ``positions`` row whose snapshot and observation times are equal by default."""
    defaults = {
        "vehicle_id": 1,
        "fix_index": 0,
        "line": 1,
        "service": "100",
        "lat": 43.46,
        "lon": -3.8,
    }
    return {
        **defaults,
        "observed_at": at(seconds),
        "snapshot_at": at(seconds),
        **overrides,
    }


def node(node_id: int, lon: float | None, lat: float | None) -> dict:
    """Build a ``map_elements`` row for a node."""
    return {"element_type": "node", "element_id": node_id, "lon": lon, "lat": lat}


def way(way_id: int, *node_ids: int, layer: str = "highway") -> dict:
    """Build a ``map_elements`` row for a road or rail way."""
    tags = [{"k": layer, "v": "main"}]
    return {
        "element_type": "way",
        "element_id": way_id,
        "node_refs": list(node_ids),
        "tags": tags,
    }


def relation(relation_id: int, *way_ids: int) -> dict:
    """Build a ``map_elements`` row for a route relation."""
    members = [{"type": "way", "ref": way_id} for way_id in way_ids]
    return {"element_type": "relation", "element_id": relation_id, "members": members}
