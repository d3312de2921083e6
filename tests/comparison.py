"""Helpers for running reference SQL on input tables and comparing results regardless of row order."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from routeloom.schemas import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables and any named Arrow tables."""
    with connect(data_dir) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding error in doubles."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_columns = {
        field.name for field in actual.schema if field.type == pa.float64()
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            a, b = actual[name].to_numpy(), expected[name].to_numpy()
            matches = np.isclose(a, b, rtol=1e-9, atol=1e-8, equal_nan=True)
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array([a == b for a, b in zip(actual[name], expected[name])])
        mismatch = np.flatnonzero(np.logical_not(matches))[:1]
        assert (
            matches.all()
        ), f"{name}: {actual.take(mismatch).to_pylist()} != {expected.take(mismatch).to_pylist()}"


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (tuple(row.values()) for row in records(df.select(*columns or "*")))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_zipped_csvs(path: str | Path) -> dict[str, list[list[str]]]:
    """Verify a ZIP archive's checksums and return the CSV rows of each file in it."""
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        texts = {name: archive.read(name).decode() for name in archive.namelist()}
    return {
        name: list(csv.reader(io.StringIO(text, newline="")))
        for name, text in texts.items()
    }


def haversine(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres between two ``(lon, lat)`` pairs."""
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    lat_term = math.sin((lat2 - lat1) / 2) ** 2
    lon_term = math.sin((lon2 - lon1) / 2) ** 2
    hav_angle = lat_term + math.cos(lat1) * math.cos(lat2) * lon_term
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(hav_angle)))


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group row dictionaries by the given keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, if any, by looking up its uppercased name in the sibling ``_sql`` module."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames written inside the context, by both batch and streaming jobs."""
    plans = []

    def wrap_write(write: Callable) -> Callable:
        def record_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "text"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield plans


def find_unscalable_operators(plans: Iterable[str]) -> set[str]:
    """Find physical plan operators that do not scale.

    Matches Cartesian products, nested loop joins, row-at-a-time Python UDFs, single-partition shuffles
    other than for global aggregates, and windows partitioned only by feed.
    """
    patterns = [
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])",
        r"windowspecdefinition\(feed_id#\d+, (?!bucket#)(?:\S+ (?:ASC|DESC)|specifiedwindowframe)",
    ]
    return set(re.findall("|".join(patterns), "\n".join(plans)))
