"""Idempotent jobs that load fleet system data into stored tables."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.times import service_weekday, utc_date
from routeloom.jobs import job
from routeloom.operators import fixes, loading, matching
from routeloom.operators.entities import SNAPSHOT_KEY
from routeloom.operators.loading import OK
from routeloom.schemas import FLEET_DATASETS
from routeloom.sinks.ledger import BatchStateStore
from routeloom.sinks.partitioned import append_new
from routeloom.sinks.tables import read_stored_table, replace_feeds, replace_snapshot
from routeloom.sources.csv_files import (
    apply_schema,
    filter_csv_files,
    parse_csv_records,
    read_fleet_csv,
)
from routeloom.sources.json_files import read_fleet_records
from routeloom.sources.tables import read_table
from routeloom.workspace import resolve_output_folder, run_concurrently, stage

_RECORD = ["feed_id", "file_id", "record_no"]
# Sentinel record number used to quarantine a malformed file.
_WHOLE_FILE = 0


@job
def reload_and_match_fleet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each feed's latest snapshot of the five fleet datasets and match its positions to trips.

    The snapshot overwrites all of the feed's tables, even those for which it has no file. Its
    timestamp is logged first so that a late-arriving older snapshot cannot overwrite it.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    landed = filter_csv_files(
        read_table(spark, data_dir, "landed_files"), *FLEET_DATASETS
    )
    fetch_log_path = f"{out_dir}/fleet/fetches"
    files = loading.filter_latest_snapshot(
        landed,
        read_stored_table(spark, fetch_log_path, landed.select(*SNAPSHOT_KEY).schema),
    )
    files.select(*SNAPSHOT_KEY).distinct().write.mode("append").parquet(fetch_log_path)
    records = stage(parse_csv_records(files, *FLEET_DATASETS))
    tables = {dataset: apply_schema(records, dataset) for dataset in FLEET_DATASETS}
    tables["matched_positions"] = matching.match_current_trip(
        tables["positions"], tables["duty_schedule"]
    )
    tables["duty_schedule"] = tables["duty_schedule"].withColumn(
        "service_weekday", service_weekday("modified_at", "sched_sec")
    )
    run_concurrently(
        spark,
        *(
            partial(replace_feeds, df, f"{out_dir}/fleet/{name}", files)
            for name, df in tables.items()
        ),
    )
    stored = read_stored_table(
        spark, f"{out_dir}/fleet/matched_positions", tables["matched_positions"].schema
    )
    value_cols = [
        "vehicle_id",
        "line",
        "run",
        "service",
        "lat",
        "lon",
        "speed_kmh",
        "observed_at",
    ]
    return stored.select(*_RECORD, "trip_id", "event_code", *value_cols)


@job
def landed_duty_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed schedule event with its service weekday and the weekday used by legacy matching."""
    events = read_fleet_csv(
        read_table(spark, data_dir, "landed_files"), "duty_schedule"
    )
    return events.select(
        *_RECORD,
        "trip_id",
        "service",
        "event_code",
        "modified_at",
        "sched_sec",
        service_weekday("modified_at", "sched_sec").alias("service_weekday"),
        service_weekday("modified_at", "sched_sec", compat=True).alias(
            "legacy_weekday"
        ),
    )


def ingest_files(
    files: DataFrame, dataset: str, verdict: Column, out_dir: str
) -> DataFrame:
    """Append valid records to the archive, quarantine the rest, and return both with their validation status.

    Both tables are partitioned by fetch date, and the archive also by feed. Processed files are
    recorded in a manifest and never parsed again. Records already in a table are skipped, so
    rerunning an interrupted load completes it without creating duplicates.
    """
    spark = files.sparkSession
    manifest_path = f"{out_dir}/manifests/{dataset}"
    file_key = ["feed_id", "path"]
    files = files.filter(
        (F.col("dataset") == dataset) & F.col("file_format").isin("csv", "json")
    )
    processed_files = read_stored_table(
        spark, manifest_path, files.select(*file_key).schema
    )
    new_files = loading.dedup_landed_files(files).join(
        processed_files, file_key, "left_anti"
    )
    records = read_fleet_records(new_files, dataset).withColumn(
        "day", utc_date("snapshot_at")
    )
    validated = stage(
        loading.with_validation_status(records, verdict).fillna(
            {"record_no": _WHOLE_FILE}
        )
    )

    def append_records(df: DataFrame, zone: str, *partition_cols: str) -> DataFrame:
        return append_new(
            df, f"{out_dir}/{zone}/{dataset}", [*file_key, "record_no"], partition_cols
        )

    archive, quarantine = run_concurrently(
        spark,
        lambda: append_records(
            validated.filter(F.col("verdict") == OK), "archive", "feed_id"
        ),
        lambda: append_records(validated.filter(F.col("verdict") != OK), "quarantine"),
    )
    new_files.select(*file_key).write.mode("append").parquet(manifest_path)
    return archive.unionByName(quarantine).filter(F.col("record_no") != _WHOLE_FILE)


@job
def ingest_position_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append landed position files to a typed archive and quarantine invalid records."""
    files = read_table(spark, data_dir, "landed_files")
    records = ingest_files(
        files,
        "positions",
        loading.position_validation_status(),
        resolve_output_folder(spark, out_dir),
    )
    value_cols = [
        "vehicle_id",
        "fix_index",
        "line",
        "run",
        "service",
        "lat",
        "lon",
        "observed_at",
        "speed_kmh",
    ]
    return records.select(*_RECORD, "snapshot_at", *value_cols, "verdict")


@job
def ingest_estimate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append landed estimate files to a typed archive and quarantine invalid records."""
    files = read_table(spark, data_dir, "landed_files")
    records = ingest_files(
        files,
        "estimates",
        loading.estimate_validation_status(),
        resolve_output_folder(spark, out_dir),
    )
    key_cols = ["estimate_id", "line", "stop_id", "observed_at"]
    value_cols = ["eta1_sec", "distance1", "destination1", "eta2_sec", "destination2"]
    return records.select(*_RECORD, "snapshot_at", *key_cols, *value_cols, "verdict")


def load_current_state(positions: DataFrame, out_dir: str) -> DataFrame:
    """Apply one batch of positions to the current positions table and return the updated table."""
    path = f"{out_dir}/current_positions"
    replace_snapshot(positions, path)
    return read_stored_table(positions.sparkSession, path, positions.schema)


def load_fix_history(positions: DataFrame, out_dir: str) -> DataFrame:
    """Upsert one batch of positions into the GPS fix history, writing only the fixes in that batch."""
    updates = fixes.to_history_rows(positions)
    history = BatchStateStore(
        updates, f"{out_dir}/fix_history", "observed_at", fixes.FIX_KEY
    )
    batch_id = history.next_batch_id()
    existing = history.around(updates, batch_id).join(
        updates, fixes.FIX_KEY, "left_semi"
    )
    rejected = (
        positions.filter(~fixes.is_usable_fix())
        .distinct()
        .withColumns(
            {
                "verdict": loading.position_validation_status(),
                "day": utc_date("snapshot_at"),
            }
        )
    )
    run_concurrently(
        positions.sparkSession,
        lambda: history.append(
            fixes.merge_history(existing.unionByName(updates)), batch_id
        ),
        lambda: append_new(rejected, f"{out_dir}/quarantine/fixes", ["record_id"]),
    )
    return history.read()


def split_into_loads(archive: DataFrame, count: int) -> list[DataFrame]:
    """Split an archive into ``count`` batches covering equal time ranges, keeping each snapshot intact."""
    if count < 1:
        raise ValueError("an archive takes at least one load")
    snapshot_epoch = F.unix_seconds("snapshot_at")
    start, end = archive.agg(
        F.zeroifnull(F.min(snapshot_epoch)), F.zeroifnull(F.max(snapshot_epoch))
    ).first()
    bounds = [
        F.timestamp_seconds(F.lit(start + (end + 1 - start) * n // count))
        for n in range(count + 1)
    ]
    return [
        archive.filter((archive.snapshot_at >= lo) & (archive.snapshot_at < hi))
        for lo, hi in pairwise(bounds)
    ]


@job
def replace_current_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Replay the archive in batches into a table that holds each feed's latest snapshot."""
    out_dir = resolve_output_folder(spark, out_dir)
    for batch in split_into_loads(read_table(spark, data_dir, "positions"), loads):
        current = load_current_state(batch, out_dir)
    value_cols = [
        "vehicle_id",
        "fix_index",
        "line",
        "service",
        "lat",
        "lon",
        "observed_at",
    ]
    return current.select("record_id", "feed_id", "snapshot_at", *value_cols)


@job
def merge_fix_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Replay the archive in batches into a deduplicated GPS fix history."""
    out_dir = resolve_output_folder(spark, out_dir)
    for batch in split_into_loads(read_table(spark, data_dir, "positions"), loads):
        history = load_fix_history(batch, out_dir)
    return history
