"""Build, validate and archive the complete static GTFS feed for every agency."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeloom.jobs import job
from routeloom.operators.timetable import Timetable
from routeloom.operators.validation import validate_feed
from routeloom.plans.shapes import build_published_shapes
from routeloom.plans.timetable import (
    export_stop_times,
    published_timetable,
    published_trips,
    report_sheet_faults,
)
from routeloom.schemas import PASS_THROUGH_TABLES
from routeloom.sinks.archives import bundle_feeds, describe_archives
from routeloom.sinks.gtfs import write_gtfs_table
from routeloom.sinks.tables import BY_FEED, write_table
from routeloom.sources.csv_files import apply_schema, parse_csv_records
from routeloom.sources.tables import read_table
from routeloom.workspace import resolve_output_folder, run_concurrently, stage


def build_static_tables(
    spark: SparkSession, data_dir: str, export_to: str | None = None
) -> tuple[dict[str, DataFrame], Timetable]:
    """Return the GTFS tables by name and the timetable, computed once for both export and validation.

    If ``export_to`` is set, each table is written to that directory as soon as it is ready.
    """

    def export_tables(**tables: DataFrame) -> dict[str, DataFrame]:
        if export_to:
            write_tasks = (
                partial(write_gtfs_table, df, export_to, name)
                for name, df in tables.items()
            )
            run_concurrently(spark, *write_tasks)
        return tables

    def build_and_export_timetable() -> Timetable:
        staged_timetable = published_timetable(spark, data_dir).transform(stage)
        if export_to:
            export_stop_times(staged_timetable, export_to)
        return staged_timetable

    def read_and_export_source_tables() -> dict[str, DataFrame]:
        records = stage(
            parse_csv_records(
                read_table(spark, data_dir, "landed_files"), *PASS_THROUGH_TABLES
            )
        )
        pass_through_tables = {
            name: apply_schema(records, name, typed=False)
            for name in PASS_THROUGH_TABLES
        }
        return export_tables(
            stops=read_table(spark, data_dir, "stops"), **pass_through_tables
        )

    timetable, shapes, trips, source_tables = run_concurrently(
        spark,
        build_and_export_timetable,
        lambda: export_tables(shapes=build_published_shapes(spark, data_dir).points()),
        lambda: export_tables(trips=stage(published_trips(spark, data_dir))),
        read_and_export_source_tables,
    )
    return {
        "stop_times": timetable.calls(),
        **shapes,
        **trips,
        **source_tables,
    }, timetable


def report_findings(
    tables: dict[str, DataFrame], timetable: Timetable, out_dir: str
) -> DataFrame:
    """Validate the tables and write the findings, partitioned by feed."""
    sort_columns = ["table_name", "rule", "entity_id"]
    return write_table(
        validate_feed(tables, timetable),
        f"{out_dir}/reports/findings",
        BY_FEED,
        sort_columns,
    )


@job
def build_static_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    validate: bool = True,
) -> DataFrame:
    """Publish one GTFS archive per feed and return a summary of each file read back from it.

    Validation findings are written alongside the archives and never block publication.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables, timetable = build_static_tables(
        spark, data_dir, export_to=f"{out_dir}/gtfs"
    )
    tasks = [
        partial(
            bundle_feeds, spark, f"{out_dir}/gtfs", list(tables), f"{out_dir}/archives"
        ),
        partial(report_sheet_faults, spark, data_dir, out_dir),
    ]
    if validate:
        tasks.append(partial(report_findings, tables, timetable, out_dir))
    archive_blocks, *_ = run_concurrently(spark, *tasks)
    return describe_archives(archive_blocks)


@job
def validate_static_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each built feed for duplicate keys, orphaned foreign keys and invalid times or coordinates."""
    return report_findings(
        *build_static_tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
