"""Streaming jobs that read landed files directly, without rebuilding the input tables first."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.jobs import job
from routeloom.operators import entities, loading, matching
from routeloom.operators.entities import SNAPSHOT_KEY
from routeloom.operators.keys import dedup_keep_first, union_all
from routeloom.operators.messages import TRIP_UPDATES, VEHICLE_POSITIONS
from routeloom.operators.series import latest_as_of
from routeloom.sinks.ledger import BatchStateStore
from routeloom.sources.csv_files import read_fleet_csv
from routeloom.sources.json_files import read_fleet_json, read_fleet_records
from routeloom.sources.tables import read_optional_table
from routeloom.streaming.feeds import Build, SnapshotPublisher, stream_snapshots
from routeloom.streaming.runner import Pace, StreamRunner
from routeloom.workspace import run_concurrently, stage, stage_all

_RECORD_KEY = ["file_id", "record_no"]
_LABEL_COLUMNS = {
    "schedule_at": "timestamp",
    "trip_id": "string",
    "elapsed_sec": "bigint",
}


@job
def stream_direct_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish each agency's live feeds from JSON documents as they land, and summarise the live files.

    A snapshot consists of a feed's valid files for one dataset and fetch time. Entities are deduplicated
    across files, keeping the one from the file that landed last. No schedule is needed, as the duty is
    used as the trip ID. Malformed files and invalid records are quarantined, and a late snapshot never
    overwrites a newer one.
    """
    runner = StreamRunner.named(
        "direct_feeds", spark, data_dir, out_dir, restart_dir, pace
    )
    read_config = partial(read_optional_table, spark, data_dir)

    def build_vehicles(records: DataFrame) -> DataFrame:
        latest = entities.latest_per_vehicle(records, ["file_id"], "record_no")
        return entities.build_vehicle_position_entities(
            latest, read_config("feeds"), trip_col="service"
        )

    def build_trip_updates(records: DataFrame) -> DataFrame:
        latest = entities.latest_per_estimate(records, ["file_id"], "record_no")
        return entities.build_trip_update_entities(
            latest, read_config("edit_rules"), read_config("feeds"), start_date=False
        )

    streams = (
        (
            VEHICLE_POSITIONS,
            "positions",
            loading.position_validation_status(),
            build_vehicles,
        ),
        (
            TRIP_UPDATES,
            "estimates",
            loading.estimate_validation_status(allow_overdue=True),
            build_trip_updates,
        ),
    )
    return union_all(
        run_concurrently(
            spark, *(partial(_publish_documents, runner, *stream) for stream in streams)
        )
    )


@job
def stream_fleet_reloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Match each landed position to a trip, using the duty schedule in effect at its fetch time.

    A schedule version consists of a feed's schedule files for one fetch time and is identified by
    ``schedule_at``. It replaces the feed's entire schedule from that time on. Before its first version,
    a feed falls back to the ``duty_schedule`` table. When a version arrives late, the positions it
    covers are matched again. Unmatched positions are kept.
    """
    runner = StreamRunner.named(
        "fleet_reloads", spark, data_dir, out_dir, restart_dir, pace
    )
    stream = stream_snapshots(runner, ("positions", "duty_schedule"))
    get_fallback_timeline = runner.followed("duty_schedule", matching.duty_timeline)

    def parse_positions(files: DataFrame) -> DataFrame:
        latest = read_fleet_records(files, "positions").filter(F.col("fix_index") == 0)
        return latest.select(
            "feed_id",
            *_RECORD_KEY,
            "snapshot_at",
            "vehicle_id",
            "observed_at",
            "fix_index",
            "service",
        )

    def match_positions(positions: DataFrame, batch_id: int) -> DataFrame:
        """Match positions to trips using the schedule versions stored before batch ``batch_id``."""
        effective_versions = stage(
            latest_as_of(
                positions,
                version_store.before(batch_id),
                ["feed_id"],
                "snapshot_at",
                "schedule_at",
            )
        )
        version_keys = effective_versions.select(
            "feed_id", F.col("schedule_at").alias("snapshot_at")
        ).distinct()
        events = schedule_store.around(version_keys, batch_id).join(
            version_keys, SNAPSHOT_KEY, "left_semi"
        )
        versioned_positions = positions.join(effective_versions, SNAPSHOT_KEY).select(
            *positions.columns, "schedule_at"
        )
        matches = matching.match_editions(
            versioned_positions, events, get_fallback_timeline()
        )
        return versioned_positions.join(
            matches.select(*_RECORD_KEY, "trip_id", "elapsed_sec"), _RECORD_KEY, "left"
        )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        new_positions, events = stage_all(
            parse_positions(files), read_fleet_csv(files, "duty_schedule")
        )
        new_versions = events.select(*SNAPSHOT_KEY).distinct()
        run_concurrently(
            spark,
            lambda: version_store.append(new_versions, batch_id),
            lambda: schedule_store.append(events, batch_id),
        )
        version_bounds = new_versions.groupBy("feed_id").agg(
            F.min("snapshot_at").alias("first"), F.max("snapshot_at").alias("last")
        )
        has_newer_version = (F.col("schedule_at") > F.col("last")).eqNullSafe(True)
        affected = position_store.around(new_versions, batch_id, onwards=True).join(
            version_bounds, "feed_id"
        )
        affected = affected.filter(
            (F.col("snapshot_at") >= F.col("first")) & ~has_newer_version
        )
        position_store.append(
            match_positions(
                new_positions.unionByName(affected.select(*new_positions.columns)),
                batch_id + 1,
            ),
            batch_id,
        )

    empty_df = spark.createDataFrame([], stream.schema)
    version_store = BatchStateStore(
        empty_df.select(*SNAPSHOT_KEY), f"{runner.out_dir}/editions", keys=SNAPSHOT_KEY
    )
    schedule_store = BatchStateStore(
        read_fleet_csv(empty_df, "duty_schedule"),
        f"{runner.out_dir}/schedules",
        "snapshot_at",
    )
    template_df = parse_positions(empty_df).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _LABEL_COLUMNS.items()}
    )
    position_store = BatchStateStore(
        template_df, f"{runner.out_dir}/matched_positions", "snapshot_at", _RECORD_KEY
    )
    runner.run(stream, process_batch)
    value_cols = [
        "snapshot_at",
        "vehicle_id",
        "observed_at",
        "schedule_at",
        "trip_id",
        "elapsed_sec",
    ]
    return position_store.read().select("feed_id", *_RECORD_KEY, *value_cols)


def _publish_documents(
    runner: StreamRunner, kind: str, dataset: str, verdict: Column, build: Build
) -> DataFrame:
    runner = runner.branch(kind)
    stream = stream_snapshots(runner, [dataset], ["json"])

    def parse_and_validate(files: DataFrame) -> DataFrame:
        return loading.with_validation_status(read_fleet_json(files, dataset), verdict)

    def build_unique_entities(records: DataFrame) -> DataFrame:
        file_entities = build(records).select(
            *SNAPSHOT_KEY, "entity.id", "file_id", "entity"
        )
        return dedup_keep_first(
            file_entities, [*SNAPSHOT_KEY, "id"], [-F.col("file_id")]
        )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        records = stage(parse_and_validate(files))
        run_concurrently(
            runner.spark,
            lambda: quarantine_store.append(
                records.filter(F.col("verdict") != loading.OK), batch_id
            ),
            lambda: publisher.publish(
                records.filter(~F.col("verdict").eqNullSafe(loading.BROKEN_FILE)),
                batch_id,
            ),
        )

    quarantine_store = BatchStateStore(
        parse_and_validate(stream), f"{runner.out_dir}/quarantine", "snapshot_at"
    )
    publisher = SnapshotPublisher(
        parse_and_validate(stream),
        runner.out_dir,
        build_unique_entities,
        file_count=F.size(F.collect_set("file_id")),
    )
    runner.run(stream, process_batch)
    return publisher.describe(kind)
