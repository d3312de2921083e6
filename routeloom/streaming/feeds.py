"""Streaming jobs that load snapshots and publish realtime feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.jobs import job
from routeloom.operators import entities, matching, messages
from routeloom.operators.entities import (
    SNAPSHOT_KEY,
    TRIP_UPDATE_FIELDS,
    VEHICLE_FIELDS,
)
from routeloom.operators.fixes import is_usable_fix
from routeloom.operators.keys import union_all
from routeloom.operators.messages import TRIP_UPDATES, VEHICLE_POSITIONS
from routeloom.schemas import POLLED_DATASETS
from routeloom.sinks.files import with_feed_files, write_feed_files
from routeloom.sinks.ledger import BatchStateStore
from routeloom.sources.json_files import read_fleet_records
from routeloom.sources.tables import read_table, read_tables
from routeloom.streaming.runner import Pace, StreamRunner
from routeloom.workspace import run_concurrently, stage

# A function that builds realtime entities from records.
Build = Callable[[DataFrame], DataFrame]


def stream_snapshots(
    runner: StreamRunner,
    datasets: Sequence[str] = POLLED_DATASETS,
    formats: Sequence[str] = ("csv", "json"),
) -> DataFrame:
    """Stream the landed files of the given fleet datasets and formats. Each file is one snapshot."""
    files = runner.source("landed_files")
    snapshot_files = files.filter(
        F.col("dataset").isin(*datasets) & F.col("file_format").isin(*formats)
    )
    # This shuffle is cheap compared with parsing, and a batch often comes from a single Parquet file.
    return snapshot_files.repartition(
        runner.spark.sparkContext.defaultParallelism, "file_id"
    )


def load_log(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's status (``broken``, ``empty`` or ``loaded``), record count and latest observation time."""
    file_stats = records.groupBy("file_id").agg(
        F.bool_or("is_broken").alias("is_broken"),
        F.count("record_no").alias("records"),
        F.max("observed_at").alias("newest_observed_at"),
    )
    status = (
        F.when(F.col("is_broken"), "broken")
        .when(F.col("records") > 0, "loaded")
        .otherwise("empty")
    )
    return files.join(file_stats, "file_id", "left").select(
        "file_id",
        "feed_id",
        "dataset",
        "snapshot_at",
        status.alias("status"),
        F.coalesce("records", F.lit(0)).alias("record_count"),
        "newest_observed_at",
    )


@job
def stream_landed_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Load position and estimate files into typed tables as they land, and return the load log."""
    runner = StreamRunner.named(
        "landed_snapshots", spark, data_dir, out_dir, restart_dir, pace
    )
    stream = stream_snapshots(runner)

    def get_store(df: DataFrame, name: str) -> BatchStateStore:
        return BatchStateStore(df, f"{runner.out_dir}/{name}", "snapshot_at")

    def load_dataset(files: DataFrame, batch_id: int, dataset: str) -> DataFrame:
        parsed = stage(read_fleet_records(files, dataset))
        records = parsed.filter(F.col("record_no").isNotNull()).drop("is_broken")
        get_store(records, dataset).append(records, batch_id)
        return parsed.select("file_id", "is_broken", "record_no", "observed_at")

    def process_batch(files: DataFrame, batch_id: int) -> None:
        load_actions = (
            partial(load_dataset, files, batch_id, dataset)
            for dataset in POLLED_DATASETS
        )
        parsed = union_all(run_concurrently(spark, *load_actions))
        outputs = {
            "quarantine": files.join(
                parsed.filter("is_broken"), "file_id", "left_semi"
            ),
            "load_log": load_log(files, parsed),
        }
        run_concurrently(
            spark,
            *(
                partial(get_store(df, name).append, df, batch_id)
                for name, df in outputs.items()
            ),
        )

    runner.run(stream, process_batch)
    return get_store(
        load_log(stream, read_fleet_records(stream, "positions")), "load_log"
    ).read()


@job
def stream_vehicle_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Match incoming positions to trips and append their vehicle entities to a table."""
    runner = StreamRunner.named(
        VEHICLE_POSITIONS, spark, data_dir, out_dir, restart_dir, pace
    )
    get_timeline = runner.followed("duty_schedule", matching.duty_timeline)
    valid_df = matching.filter_latest_fixes(runner.source("positions")).filter(
        is_usable_fix()
    )

    def build(positions: DataFrame) -> DataFrame:
        matched = matching.match_timeline(positions, get_timeline())
        return entities.build_vehicle_position_entities(
            matched, read_table(spark, data_dir, "feeds")
        )

    return _append_entities(
        runner,
        entities.select_position_inputs(valid_df, "record_id"),
        build,
        VEHICLE_FIELDS,
    )


@job
def stream_trip_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Convert incoming estimates to trip update entities and append them to a table."""
    runner = StreamRunner.named(
        TRIP_UPDATES, spark, data_dir, out_dir, restart_dir, pace
    )
    valid_df = runner.source("estimates").filter(entities.is_publishable_estimate())

    def build(estimates: DataFrame) -> DataFrame:
        return entities.build_trip_update_entities(
            estimates, *read_tables(spark, data_dir, "edit_rules", "feeds")
        )

    return _append_entities(
        runner,
        entities.select_estimate_inputs(valid_df, "record_id"),
        build,
        TRIP_UPDATE_FIELDS,
    )


@job
def stream_publish_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish each agency's vehicle position and trip update feeds, and summarise the current payloads.

    Each batch uses the duty schedule, edit rules and feed settings that are current at processing time.
    """
    runner = StreamRunner.named(
        "published", spark, data_dir, out_dir, restart_dir, pace
    )
    get_timeline = runner.followed("duty_schedule", matching.duty_timeline)

    def build_vehicles(positions: DataFrame) -> DataFrame:
        return entities.build_snapshot_vehicles(
            positions, get_timeline(), read_table(spark, data_dir, "feeds")
        )

    def build_trip_updates(estimates: DataFrame) -> DataFrame:
        return entities.build_snapshot_trip_updates(
            estimates, *read_tables(spark, data_dir, "edit_rules", "feeds")
        )

    streams = (
        (
            VEHICLE_POSITIONS,
            entities.select_position_inputs(runner.source("positions"), "record_id"),
            build_vehicles,
        ),
        (
            TRIP_UPDATES,
            entities.select_estimate_inputs(runner.source("estimates"), "record_id"),
            build_trip_updates,
        ),
    )
    return union_all(
        run_concurrently(
            spark, *(partial(publish_snapshots, runner, *stream) for stream in streams)
        )
    )


def publish_snapshots(
    runner: StreamRunner, kind: str, records: DataFrame, build: Build
) -> DataFrame:
    """Publish each snapshot in a stream of records as a full dataset that replaces the previous one."""
    runner = runner.branch(kind)
    publisher = SnapshotPublisher(records, runner.out_dir, build)
    runner.run(records, publisher.publish)
    return publisher.describe(kind)


class SnapshotPublisher:
    """Stores every snapshot's payload and writes each feed's latest payload to ``live/<feed_id>.pb``.

    ``build`` converts the records of whole snapshots to entities, and ``counts`` are aggregates over
    those records. A snapshot can span several batches, so records are kept in a state store from
    which each batch rebuilds the affected snapshots. Nothing is written for feeds not in the batch.
    """

    def __init__(
        self, template_df: DataFrame, folder: str, build: Build, **counts: Column
    ):
        self.build = build
        self.counts = counts
        self.live_folder = f"{folder}/live"
        headers = self._headers(
            template_df.sparkSession.createDataFrame([], template_df.schema)
        )
        self.records = BatchStateStore(template_df, f"{folder}/records", "snapshot_at")
        summary = headers.withColumn("entity_count", F.lit(0).cast("bigint"))
        self.current = BatchStateStore(summary, f"{folder}/current", keys=["feed_id"])
        self.payloads = BatchStateStore(
            summary.withColumn("payload", F.lit(b"")),
            f"{folder}/payloads",
            "snapshot_at",
            SNAPSHOT_KEY,
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of records, rebuild the affected snapshots and update the live files."""

        def encode_snapshots() -> DataFrame:
            existing = self.records.around(batch, batch_id).join(
                batch.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY
            )
            combined = batch.unionByName(existing)
            return stage(
                messages.encode_feed(
                    self.build(combined), self._headers(combined), SNAPSHOT_KEY
                )
            )

        def update_live_feeds() -> None:
            published = self.current.before(batch_id).select(
                "feed_id", F.col("snapshot_at").alias("held_at")
            )
            incoming = payloads.groupBy("feed_id").agg(
                F.max("snapshot_at").alias("snapshot_at")
            )
            is_late = (F.col("snapshot_at") < F.col("held_at")).eqNullSafe(True)
            latest = stage(
                payloads.join(
                    incoming.join(published, "feed_id", "left").filter(~is_late),
                    SNAPSHOT_KEY,
                    "left_semi",
                )
            )
            write_feed_files(latest, "payload", self.live_folder, "pb")
            self.current.append(latest, batch_id)

        payloads, _ = run_concurrently(
            batch.sparkSession,
            encode_snapshots,
            lambda: self.records.append(batch, batch_id),
        )
        run_concurrently(
            batch.sparkSession,
            update_live_feeds,
            lambda: self.payloads.append(payloads, batch_id),
        )

    def describe(self, kind: str) -> DataFrame:
        """Return each feed's current snapshot, its snapshot count and the SHA-256 digest of its live file."""
        snapshot_counts = (
            self.payloads.read()
            .groupBy("feed_id")
            .agg(F.count("*").alias("snapshot_count"))
        )
        live_feeds = with_feed_files(
            self.current.read().join(snapshot_counts, "feed_id"),
            "payload",
            self.live_folder,
            "pb",
        )
        return live_feeds.withColumns(
            {"kind": F.lit(kind), "payload_sha256": F.sha2("payload", 256)}
        ).select(
            "feed_id",
            "kind",
            "snapshot_at",
            *self.counts,
            "snapshot_count",
            "entity_count",
            "payload_sha256",
        )

    def _headers(self, records: DataFrame) -> DataFrame:
        counts = (
            count.cast("bigint").alias(name) for name, count in self.counts.items()
        )
        return (
            records.groupBy(*SNAPSHOT_KEY)
            .agg(F.count("*"), *counts)
            .select(*SNAPSHOT_KEY, *self.counts)
        )


def _append_entities(
    runner: StreamRunner, records: DataFrame, build: Build, fields: dict[str, str]
) -> DataFrame:
    """Deduplicate the stream by ``record_id`` across batches and append the entity of each new record."""

    def build_entities(df: DataFrame) -> DataFrame:
        return build(df).select("record_id", *SNAPSHOT_KEY, "entity")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        entity_store.append(
            build_entities(entity_store.unseen(batch, batch_id, ["record_id"])),
            batch_id,
        )

    entity_store = BatchStateStore(
        build_entities(records), f"{runner.out_dir}/entities", "snapshot_at"
    )
    runner.run(records, process_batch)
    return entity_store.read().select(
        "record_id", *SNAPSHOT_KEY, *entities.entity_columns(fields)
    )
