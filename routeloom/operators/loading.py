"""Validation, profiling and merging of records loaded from landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.geo import is_valid_point
from routeloom.functions.text import parse_as_type
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.keys import dedup_keep_first, dedup_by_id
from routeloom.schemas import CSV_DATASETS, STATIC_TABLE_KEYS, STATIC_TABLES
from routeloom.sources.csv_files import field_at
from routeloom.workspace import stage

OK = "ok"
BROKEN_FILE = "broken_file"

_RECORDS_PER_FILE = 10**8


def position_validation_status() -> Column:
    """Return the first validation failure for a position record, or ``ok``."""
    return (
        F.when(F.col("vehicle_id").isNull(), "no_vehicle")
        .when(F.col("observed_at").isNull(), "no_time")
        .when(~is_valid_point(), "bad_point")
        .otherwise(OK)
    )


def estimate_validation_status(allow_overdue: bool = False) -> Column:
    """Return the first validation failure for an arrival estimate record, or ``ok``.

    A negative ETA fails validation unless ``allow_overdue`` is set.
    """
    has_eta = F.col("eta1_sec").isNotNull() & (
        F.lit(allow_overdue) | (F.col("eta1_sec") >= 0)
    )
    return (
        F.when(~all_not_null("estimate_id", "line", "stop_id"), "no_key")
        .when(F.col("observed_at").isNull(), "no_time")
        .when(~has_eta, "no_eta")
        .otherwise(OK)
    )


def with_validation_status(records: DataFrame, record_status: Column) -> DataFrame:
    """Add the status of records and corrupt files as ``verdict``; it is null for empty-file placeholder rows."""
    status = F.when(F.col("is_broken"), BROKEN_FILE).when(
        F.col("record_no").isNotNull(), record_status
    )
    return records.withColumn("verdict", status).drop("is_broken")


def dedup_landed_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by feed and path, keeping the first one that landed.

    Duplicates are rare and identified from metadata alone, so file contents need not be shuffled.
    """
    first_files = files.groupBy("feed_id", "path").agg(
        F.min("file_id").alias("file_id")
    )
    duplicates = files.select("file_id").join(first_files, "file_id", "left_anti")
    return files.join(stage(duplicates), "file_id", "left_anti")


def keep_latest_edition_per_key(records: DataFrame) -> DataFrame:
    """Merge static table editions, keeping each key's records from the latest file that contains it.

    Editions are partial, so keys missing from a later edition are retained. Duplicates within a file
    are kept for the audits to report. A record without a key is only superseded by an identical record.
    """
    key = F.lit(None).cast("array<string>")
    for dataset, key_cols in STATIC_TABLE_KEYS.items():
        columns = CSV_DATASETS[dataset]
        values = [
            parse_as_type(field_at(list(columns).index(n)), columns[n]).cast("string")
            for n in key_cols
        ]
        key = F.when(
            (F.col("dataset") == dataset) & all_not_null(*values), F.array(*values)
        ).otherwise(key)
    fallback_key = F.when(F.col("key").isNull(), F.col("fields")).alias("content")
    keyed = stage(
        records.withColumn("key", key).withColumn("key", F.struct("key", fallback_key))
    )
    latest_file_id = F.max_by("file_id", F.struct("snapshot_at", "file_id")).alias(
        "file_id"
    )
    latest_files = keyed.groupBy("feed_id", "dataset", "key").agg(latest_file_id)
    return keyed.join(latest_files, ["file_id", "key"], "left_semi").select(
        *records.columns
    )


def with_load_order_id(records: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col``, derived from the file ID and record number so that it is stable across rebuilds."""
    overflow_error = F.raise_error(
        f"a landed file may hold at most {_RECORDS_PER_FILE - 1} records"
    )
    record_no = F.when(
        F.col("record_no") < _RECORDS_PER_FILE, F.col("record_no")
    ).otherwise(overflow_error)
    return records.withColumn(id_col, F.col("file_id") * _RECORDS_PER_FILE + record_no)


def filter_latest_snapshot(files: DataFrame, loaded_snapshots: DataFrame) -> DataFrame:
    """Keep the files from each feed's latest ``snapshot_at``, unless a newer snapshot is already loaded."""
    snapshots = files.select(*loaded_snapshots.columns).unionByName(loaded_snapshots)
    latest = stage(
        snapshots.groupBy("feed_id").agg(F.max("snapshot_at").alias("snapshot_at"))
    )
    return files.join(latest, latest.columns, "left_semi")


def unpivot_sheet_fields(records: DataFrame) -> DataFrame:
    """Unpivot each static table record to one row per schema column, with its ``text`` and ``amount``.

    ``amount`` is the parsed value for numbers and the length for strings. It is null if the field
    is empty or cannot be parsed.
    """
    schema_by_dataset = F.create_map(
        *(
            map_arg
            for dataset, columns in STATIC_TABLES.items()
            for map_arg in (
                F.lit(dataset),
                F.lit([list(column) for column in columns.items()]),
            )
        )
    )
    text, sql_type = F.col("text"), F.col("column")[1]
    amount = F.length(text).cast("double")
    for numeric_type in ("int", "bigint", "double"):
        amount = F.when(
            sql_type == numeric_type, parse_as_type(text, numeric_type).cast("double")
        ).otherwise(amount)
    return (
        records.select(
            "*",
            F.posexplode(schema_by_dataset[F.col("dataset")]).alias(
                "position", "column"
            ),
        )
        .withColumn("text", F.nullif(F.get("fields", F.col("position")), F.lit("")))
        .select(
            "feed_id",
            "dataset",
            F.col("column")[0].alias("column_name"),
            "file_id",
            "path",
            "record_no",
            text,
            amount.alias("amount"),
        )
        .withColumn("is_unreadable", text.isNotNull() & F.col("amount").isNull())
    )


def profile_columns(fields: DataFrame) -> DataFrame:
    """Count total, populated and unparseable values and sum ``amount`` per feed, dataset and column."""
    return fields.groupBy("feed_id", "dataset", "column_name").agg(
        F.count("*").alias("record_count"),
        F.count("amount").alias("filled_count"),
        F.count_if("is_unreadable").alias("unreadable_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
    )


def mark_first_use(route_list: DataFrame) -> DataFrame:
    """Add ``first_use``, flagging the first record that references each ``relation_id`` in a feed."""
    relation_keys = ["feed_id", "relation_id"]
    load_order = F.struct("file_id", "record_no")
    first_records = route_list.groupBy(*relation_keys).agg(
        F.min(load_order).alias("first")
    )
    joined = route_list.join(first_records, relation_keys, "left")
    return joined.select(
        *route_list.columns, load_order.eqNullSafe(F.col("first")).alias("first_use")
    )


def merge_trip_editions(trips: DataFrame, editions: DataFrame) -> DataFrame:
    """Upsert landed editions into the loaded trips table, recording the ``action`` for each trip.

    The latest edition containing a trip overwrites all its values. Editions are partial, so trips
    missing from them are retained.
    """
    values = F.struct(*(name for name in STATIC_TABLES["trips"] if name != "trip_id"))
    stored = dedup_by_id(trips, "trip_id").select(*TRIP_KEY, values.alias("stored"))
    newest_first = [-F.unix_micros("snapshot_at"), -F.col("file_id"), "record_no"]
    incoming = dedup_keep_first(
        editions.filter(all_not_null("trip_id")), TRIP_KEY, newest_first
    )
    old, new = F.col("stored"), F.col("incoming")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        stored.join(
            incoming.select(*TRIP_KEY, values.alias("incoming")), TRIP_KEY, "full"
        )
        .select(*TRIP_KEY, action.alias("action"), F.coalesce(new, old).alias("merged"))
        .select(*TRIP_KEY, "action", "merged.*")
    )
