"""Write and read published GTFS text files.

Each table is a folder ``<table>.txt`` partitioned by feed. Read in part-number order, a feed's
part files contain its rows in export order. Each part file starts with the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.text import format_plain_decimal
from routeloom.functions.times import format_service_time
from routeloom.schemas import GTFS_FILES, to_ddl

# RFC 4180, with whitespace preserved and empty strings written as unquoted empty fields.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
STOP_TIME_ORDER = ("stop_sequence", "arrival_sec", "departure_sec", "stop_id")
_SORT_KEYS_BY_TABLE = {
    "shapes": ("shape_id", "shape_pt_sequence"),
    "stop_times": ("trip_id", *STOP_TIME_ORDER),
}
_LOAD_ORDER = ("row_id", "file_id", "record_no")

# Part files are compressed one at a time when a feed is zipped, so their size bounds task memory.
RECORDS_PER_PART = 250_000


def project_gtfs(rows: DataFrame, table: str) -> DataFrame:
    """Select ``feed_id`` and a table's published columns, formatting service seconds as time strings."""
    if table == "stop_times":
        rows = rows.withColumns(
            {
                "arrival_time": format_service_time("arrival_sec"),
                "departure_time": format_service_time("departure_sec"),
            }
        )
    return rows.select("feed_id", *GTFS_FILES[table])


def sort_for_export(rows: DataFrame, table: str, in_ranges: bool = False) -> DataFrame:
    """Sort shapes and stop times by ID and sequence, and other tables by load order.

    The sort is range-partitioned, so a very large feed is spread over many tasks. Set ``in_ranges``
    to sort only within partitions when ``rows`` is already range-partitioned on the sort keys.
    """
    sort_keys = _SORT_KEYS_BY_TABLE.get(table) or [
        name for name in _LOAD_ORDER if name in rows.columns
    ]
    return (rows.sortWithinPartitions if in_ranges else rows.orderBy)(
        "feed_id", *sort_keys
    )


def write_gtfs_table(
    rows: DataFrame,
    folder: str,
    table: str,
    records_per_part: int = RECORDS_PER_PART,
    in_ranges: bool = False,
) -> None:
    """Write a GTFS table as CSV partitioned by feed, overwriting the previous version."""
    export_df = project_gtfs(sort_for_export(rows, table, in_ranges), table)
    decimal_cols = {
        name: format_plain_decimal(name)
        for name, dtype in export_df.dtypes
        if dtype == "double"
    }
    (
        export_df.withColumns(decimal_cols)
        .write.mode("overwrite")
        .options(
            **_CSV_DIALECT,
            maxRecordsPerFile=records_per_part,
            partitionOverwriteMode="static",
        )
        .partitionBy("feed_id")
        .csv(f"{folder}/{table}.txt", compression="none", lineSep="\n")
    )


def read_published_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table written by :func:`write_gtfs_table`."""
    reader = spark.read.schema(to_ddl({**GTFS_FILES[table], "feed_id": "string"}))
    rows = reader.options(**_CSV_DIALECT, multiLine=True, lineSep="\n").csv(
        f"{folder}/{table}.txt"
    )
    return rows.select(F.col("feed_id"), *GTFS_FILES[table])
