"""Jobs that load the planners' sheets from landed CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.jobs import job
from routeloom.operators import loading
from routeloom.schemas import STATIC_TABLES
from routeloom.sinks.gtfs import read_published_table, write_gtfs_table
from routeloom.sinks.tables import replace_feeds, write_table
from routeloom.sources.csv_files import (
    apply_schema,
    filter_csv_files,
    parse_csv_records,
    drop_header_rows,
    read_gtfs_table,
    read_route_relations,
)
from routeloom.sources.tables import read_table, read_tables
from routeloom.workspace import resolve_output_folder, run_concurrently, stage


@job
def load_static_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the eleven sheets into typed tables and return a profile of each column.

    Landed files overwrite the previous load for the same feed and sheet. Fields that fail to parse
    are reported with their file and record number.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    files = read_table(spark, data_dir, "landed_files")
    records = stage(parse_csv_records(files, *STATIC_TABLES))
    fields = loading.unpivot_sheet_fields(records)
    invalid_fields = fields.filter(F.col("is_unreadable")).drop(
        "amount", "is_unreadable"
    )

    def load_sheet(sheet: str) -> None:
        replace_feeds(
            apply_schema(records, sheet),
            f"{out_dir}/sheets/{sheet}",
            filter_csv_files(files, sheet),
        )

    run_concurrently(
        spark,
        partial(write_table, invalid_fields, f"{out_dir}/reports/unreadable_fields"),
        *(partial(load_sheet, sheet) for sheet in STATIC_TABLES),
    )
    return loading.profile_columns(fields)


@job
def read_route_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the route lists and flag each relation's first occurrence, so a shared route is built only once."""
    files = filter_csv_files(
        read_table(spark, data_dir, "landed_files"), "route_relations"
    )
    route_relations = loading.mark_first_use(
        stage(read_route_relations(files).drop("snapshot_at", "path"))
    )
    replace_feeds(
        route_relations,
        f"{resolve_output_folder(spark, out_dir)}/sheets/route_relations",
        files,
    )
    return route_relations


@job
def upsert_trip_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed versions of the trips sheet into the loaded trips and return each row with its merge action."""
    trips, files = read_tables(spark, data_dir, "trips", "landed_files")
    merged = stage(loading.merge_trip_editions(trips, read_gtfs_table(files, "trips")))
    write_table(
        merged.drop("action"),
        f"{resolve_output_folder(spark, out_dir)}/sheets/merged_trips",
    )
    return merged


@job
def publish_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish only ``stops.txt``, dropping embedded header rows, and read back the published table."""
    gtfs_dir = f"{resolve_output_folder(spark, out_dir)}/gtfs"
    write_gtfs_table(
        drop_header_rows(read_table(spark, data_dir, "stops"), "stop_id"),
        gtfs_dir,
        "stops",
    )
    return read_published_table(spark, gtfs_dir, "stops")
