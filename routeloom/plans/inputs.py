"""Convert raw files into the input tables that every other job reads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.jobs import job
from routeloom.operators import loading, street_map
from routeloom.operators.keys import union_all
from routeloom.schemas import PASS_THROUGH_TABLES, POLLED_DATASETS, TABLES
from routeloom.sinks.tables import write_table
from routeloom.sources.csv_files import (
    to_csv_files,
    apply_schema,
    parse_csv_records,
    read_fleet_csv,
)
from routeloom.sources.json_files import read_fleet_records
from routeloom.sources.osm_files import scan_osm
from routeloom.sources.tables import read_optional_table, read_table
from routeloom.workspace import (
    absolute_uri,
    resolve_output_folder,
    run_concurrently,
    stage,
)

_LOADED_SHEETS = ("stops", "trips", "trip_heads", "templates", "route_relations")


@job
def prepare_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all input tables from landed files and return row counts per feed and table.

    CSV sheets are merged across versions, keeping the latest version of each key. Polled files are
    deduplicated, and each map element keeps its highest version. Any existing map, feed settings and
    edit rules are carried over.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if absolute_uri(spark, out_dir) == absolute_uri(spark, data_dir):
        raise ValueError(
            "the prepared tables would replace their own input; choose another output folder"
        )
    files = read_table(spark, data_dir, "landed_files")
    sheet_records = stage(
        loading.keep_latest_edition_per_key(
            parse_csv_records(files, *_LOADED_SHEETS, *PASS_THROUGH_TABLES)
        )
    )
    polled_files = loading.dedup_landed_files(
        files.filter(F.col("dataset").isin(*POLLED_DATASETS))
    )
    read_existing = partial(read_optional_table, spark, data_dir)

    def read_sheet(name: str) -> DataFrame:
        return loading.with_load_order_id(apply_schema(sheet_records, name), "row_id")

    def read_polled_records(dataset: str) -> DataFrame:
        records = read_fleet_records(polled_files, dataset).filter(
            F.col("record_no").isNotNull()
        )
        return loading.with_load_order_id(records, "record_id")

    def write_input(name: str, df: DataFrame) -> DataFrame:
        stored = write_table(df.select(*TABLES[name]), f"{out_dir}/{name}.parquet")
        return stored.select("feed_id", F.lit(name).alias("table_name"))

    merged_map = street_map.merge_map_versions(
        read_existing("map_elements"), scan_osm(files)
    )
    tables = {
        **{name: read_sheet(name) for name in _LOADED_SHEETS},
        **{name: read_polled_records(name) for name in POLLED_DATASETS},
        **{name: read_existing(name) for name in ("feeds", "edit_rules")},
        "duty_schedule": read_fleet_csv(files, "duty_schedule")
        .select(*TABLES["duty_schedule"])
        .distinct(),
        "map_elements": merged_map.filter(F.col("action") != "deleted"),
        "landed_files": to_csv_files(sheet_records, *PASS_THROUGH_TABLES),
    }
    stored = union_all(
        run_concurrently(
            spark, *(partial(write_input, *table) for table in tables.items())
        )
    )
    return stored.groupBy("feed_id", "table_name").agg(F.count("*").alias("row_count"))
