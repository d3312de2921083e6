"""Register fetched files in the ``landed_files`` table, the source for all downstream loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.times import time_bucket
from routeloom.operators.series import number_rows
from routeloom.schemas import CSV_DATASETS, TABLES
from routeloom.sinks.files import read_file_content
from routeloom.sinks.tables import write_table
from routeloom.sources.tables import read_optional_table
from routeloom.workspace import stage

# <feed>/<operator>/<fetch time in Unix seconds>/<dataset>[-<anything>].<extension>
_LANDED_PATH_PATTERN = r"([^/]+)/[^/]+/([0-9]{1,11})/([a-z_]*)[^/]*?(?:\.([^./]*))?$"
_FORMATS = {"csv": "csv", "txt": "csv", "json": "json", "xml": "xml", "osm": "xml"}
_DATASETS = {
    **{name: name for name in (*CSV_DATASETS, "map")},
    "stop_times": "trip_heads",
}
_BYTES_PER_TASK = 128 << 20


def list_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List landed files with metadata parsed from their paths, setting ``fault`` for unrecognized paths.

    File contents are not read.
    """

    def extract_path_part(group: int) -> Column:
        return F.regexp_extract("path", _LANDED_PATH_PATTERN, group)

    def lookup(mapping: dict[str, str], key: Column) -> Column:
        return F.try_element_at(
            F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
        )

    files = spark.read.format("binaryFile").load(landing_dir, recursiveFileLookup=True)
    file_metadata = files.select(
        F.col("_metadata.file_path").alias("uri"),
        "length",
        extract_path_part(1).alias("feed_id"),
        lookup(_DATASETS, extract_path_part(3)).alias("dataset"),
        lookup(_FORMATS, F.lower(extract_path_part(4))).alias("file_format"),
        F.timestamp_seconds(extract_path_part(2).try_cast("bigint")).alias(
            "snapshot_at"
        ),
        extract_path_part(0).alias("path"),
    )
    skip_reason = (
        F.when(F.col("snapshot_at").isNull(), "unknown_layout")
        .when(F.col("dataset").isNull(), "unknown_dataset")
        .when(F.col("file_format").isNull(), "unknown_format")
    )
    return file_metadata.withColumn("fault", skip_reason)


def register_landed_files(
    spark: SparkSession, landing_dir: str, data_dir: str
) -> DataFrame:
    """Append new files to ``landed_files``, assigning the next file IDs in order of fetch time.

    Only new files are read. Files with unrecognized paths are listed in ``reports/skipped_files``.
    """
    listed_files = stage(list_landing_folder(spark, landing_dir))
    write_table(
        listed_files.filter("fault IS NOT NULL").select("uri", "fault"),
        f"{data_dir}/reports/skipped_files",
    )
    registered_files = read_optional_table(spark, data_dir, "landed_files")
    max_file_id = registered_files.agg(F.max("file_id")).first()[0] or 0
    new_files = stage(
        listed_files.filter("fault IS NULL").join(registered_files, "path", "left_anti")
    )
    numbered_files = number_rows(
        new_files, [], time_bucket("snapshot_at", 600), ["snapshot_at", "path"], "n"
    )
    numbered_files = stage(
        numbered_files.withColumn("file_id", F.col("n") + max_file_id)
    )

    num_partitions = (
        1 + (numbered_files.agg(F.sum("length")).first()[0] or 0) // _BYTES_PER_TASK
    )
    body = F.make_valid_utf8(read_file_content("uri").cast("string"))
    files = (
        numbered_files.repartition(num_partitions, "file_id")
        .withColumn("body", body)
        .select(*TABLES["landed_files"])
    )
    files.write.mode("append").parquet(f"{data_dir}/landed_files.parquet")
    return numbered_files.select("path", "file_id")
