"""Streaming jobs that monitor the fleet as snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.text import parse_integer
from routeloom.functions.times import seconds_between, add_seconds, time_bucket
from routeloom.jobs import job
from routeloom.operators.fixes import (
    FIX_KEY,
    MAX_FIX_GAP_SEC,
    VEHICLE_KEY,
    has_plausible_speed,
    is_usable_fix,
)
from routeloom.operators.keys import union_all
from routeloom.operators.matching import filter_latest_fixes
from routeloom.operators.series import find_runs
from routeloom.sinks.ledger import BatchStateStore
from routeloom.streaming.runner import Pace, StreamRunner
from routeloom.workspace import run_concurrently, stage

SPEED_WINDOW_SEC = 600
SPEED_SLIDE_SEC = 300
# A reading older than this at poll time is considered stale.
MAX_READING_AGE_SEC = 600
# An estimate matches any position report for its line within this many seconds before or after it.
MATCH_TOLERANCE_SEC = 120

_SESSION_SCHEMA = "feed_id string, vehicle_id bigint, started_at timestamp, ended_at timestamp, report_count bigint"


@job
def stream_last_known_position(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of every vehicle's last known position. The state is one row per vehicle.

    Readings timestamped after their poll time are ignored, so clock skew cannot block later updates.
    """
    runner = StreamRunner.named(
        "last_known_position", spark, data_dir, out_dir, restart_dir, pace
    )
    position_struct = F.struct(
        "record_id", "observed_at", "line", "service", "lat", "lon", "speed_kmh"
    )
    latest_positions = (
        runner.source("positions")
        .filter(is_usable_fix() & (F.col("observed_at") <= F.col("snapshot_at")))
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.max_by(
                position_struct, F.struct("observed_at", -F.col("record_id"))
            ).alias("last"),
            F.min("observed_at").alias("first_observed_at"),
        )
        .select(*VEHICLE_KEY, "last.*", "first_observed_at")
    )
    vehicle_store = BatchStateStore(
        latest_positions, f"{runner.out_dir}/vehicles", keys=VEHICLE_KEY
    )
    runner.run(latest_positions, vehicle_store.append, "update")
    return vehicle_store.read()


@job
def stream_line_speed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate each line's speed and active vehicle count over sliding ten-minute windows.

    Each batch recomputes only the windows that contain its records, however late they arrive.
    """
    runner = StreamRunner.named(
        "line_speeds", spark, data_dir, out_dir, restart_dir, pace
    )
    is_fresh = seconds_between("observed_at", "snapshot_at").between(
        0, MAX_READING_AGE_SEC
    )
    readings = (
        filter_latest_fixes(runner.source("positions"))
        .filter(all_not_null("line", "vehicle_id") & has_plausible_speed() & is_fresh)
        .select("record_id", *FIX_KEY, "line", "speed_kmh")
    )
    window_key = ["feed_id", "line", "window_start"]

    def assign_windows(df: DataFrame) -> DataFrame:
        sliding_window = F.window(
            "observed_at", f"{SPEED_WINDOW_SEC} seconds", f"{SPEED_SLIDE_SEC} seconds"
        )
        return df.withColumn("window_start", sliding_window["start"])

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return df.groupBy(*window_key).agg(
            F.count("*").alias("record_count"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            F.avg("speed_kmh").alias("mean_speed_kmh"),
            F.max("speed_kmh").alias("max_speed_kmh"),
        )

    reading_store = BatchStateStore(
        readings, f"{runner.out_dir}/readings", "observed_at"
    )
    window_store = BatchStateStore(
        aggregate_windows(assign_windows(readings)),
        f"{runner.out_dir}/windows",
        "window_start",
        window_key,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        reading_store.append(
            reading_store.unseen(batch, batch_id, ["record_id"]), batch_id
        )
        affected_windows = assign_windows(batch).select(*window_key).distinct()
        nearby_readings = assign_windows(
            reading_store.around(batch, batch_id + 1, SPEED_WINDOW_SEC)
        )
        window_store.append(
            aggregate_windows(
                nearby_readings.join(affected_windows, window_key, "left_semi")
            ),
            batch_id,
        )

    runner.run(readings, process_batch)
    return window_store.read()


@job
def stream_vehicle_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Group each vehicle's reports into sessions of continuous reporting. A late report may extend or merge them.

    Sessions are partitioned by end date, so a batch without late data reads only the current day's sessions.
    """
    runner = StreamRunner.named(
        "vehicle_sessions", spark, data_dir, out_dir, restart_dir, pace
    )
    reports = (
        runner.source("positions")
        .filter(all_not_null("vehicle_id", "observed_at"))
        .select(*FIX_KEY)
    )
    report_store = BatchStateStore(reports, f"{runner.out_dir}/reports", "observed_at")
    template_df = spark.createDataFrame([], _SESSION_SCHEMA)
    session_store = BatchStateStore(
        template_df,
        f"{runner.out_dir}/sessions",
        "ended_at",
        [*VEHICLE_KEY, "ended_at"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_reports = stage(report_store.unseen(batch, batch_id, FIX_KEY))
        runs = find_runs(
            new_reports, VEHICLE_KEY, "observed_at", MAX_FIX_GAP_SEC
        ).withColumnRenamed("row_count", "report_count")
        runs, _ = run_concurrently(
            spark,
            lambda: stage(runs),
            lambda: report_store.append(new_reports, batch_id),
        )
        time_bounds = runs.groupBy(*VEHICLE_KEY).agg(
            add_seconds(F.min("started_at"), -MAX_FIX_GAP_SEC).alias("from_at"),
            add_seconds(F.max("ended_at"), MAX_FIX_GAP_SEC).alias("until_at"),
        )
        candidates = session_store.around(
            time_bounds.withColumnRenamed("from_at", "ended_at"), batch_id, onwards=True
        )
        overlaps_bounds = (F.col("started_at") <= F.col("until_at")) & (
            F.col("ended_at") >= F.col("from_at")
        )
        affected_sessions = (
            candidates.join(time_bounds, VEHICLE_KEY)
            .filter(overlaps_bounds)
            .select(*candidates.columns)
        )
        session_store.append(
            merge_sessions(affected_sessions.unionByName(runs)),
            batch_id,
            removed=affected_sessions,
        )

    runner.run(reports, process_batch)
    return session_store.read()


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge a vehicle's stored sessions and new runs that are within five minutes of each other.

    Intervals of the same kind are already more than five minutes apart, so a vehicle has at most a few
    hundred per day.
    """
    window = Window.partitionBy(*VEHICLE_KEY).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~(
        seconds_between(prev_max_end, "started_at") <= MAX_FIX_GAP_SEC
    ).eqNullSafe(True)
    return (
        intervals.withColumn("opens", is_session_start)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*VEHICLE_KEY, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("report_count").alias("report_count"),
        )
        .drop("session")
    )


@job
def stream_unbacked_estimates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of estimates for lines on which no vehicle was reporting at the time.

    An unmatched estimate is flagged on arrival and removed if a matching position report arrives later.
    """
    runner = StreamRunner.named(
        "unbacked_estimates", spark, data_dir, out_dir, restart_dir, pace
    )
    estimates = (
        runner.source("estimates")
        .filter(all_not_null("line", "observed_at", "eta1_sec"))
        .select("record_id", "feed_id", "line", "stop_id", "observed_at", "eta1_sec")
    )
    reports = (
        runner.source("positions")
        .filter(all_not_null("line", "observed_at"))
        .select("feed_id", F.col("line").alias("line_number"), "observed_at")
    )
    report_store = BatchStateStore(reports, f"{runner.out_dir}/reports", "observed_at")
    flagged_store = BatchStateStore(
        estimates, f"{runner.out_dir}/flagged", "observed_at", ["record_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_report = F.col("line_number").isNotNull()
        spans = _aggregate_report_spans(batch.filter(is_report))
        span_endpoints = F.explode(
            F.array_distinct(F.array("first_at", "last_at"))
        ).alias("observed_at")
        report_store.append(
            spans.select("feed_id", "line_number", span_endpoints), batch_id
        )
        new_estimates = batch.filter(~is_report).select(*estimates.columns).distinct()
        nearby_reports = report_store.around(batch, batch_id + 1, MATCH_TOLERANCE_SEC)
        flagged = flagged_store.around(
            batch.filter(is_report), batch_id, MATCH_TOLERANCE_SEC
        )
        newly_matched = flagged.join(
            find_unmatched_estimates(flagged, nearby_reports), "record_id", "left_anti"
        )
        flagged_store.append(
            find_unmatched_estimates(new_estimates, nearby_reports),
            batch_id,
            removed=newly_matched,
        )

    runner.run(union_all([estimates, reports]), process_batch)
    return flagged_store.read()


def find_unmatched_estimates(estimates: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the estimates with no position report for their line within ``MATCH_TOLERANCE_SEC``.

    Reports are reduced to the first and last in each time bucket. The bucket width equals the tolerance,
    so any estimate between those two also matches, and each is checked against at most three spans.
    """
    bucket = F.col("bucket")
    spans = _aggregate_report_spans(reports).select(
        F.col("feed_id").alias("reporting_feed"),
        "line_number",
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket"),
        add_seconds("first_at", -MATCH_TOLERANCE_SEC).alias("backs_from"),
        add_seconds("last_at", MATCH_TOLERANCE_SEC).alias("backs_until"),
    )
    join_condition = (
        (F.col("feed_id") == F.col("reporting_feed"))
        & (parse_integer("line", "int") == F.col("line_number"))
        & (time_bucket("observed_at", MATCH_TOLERANCE_SEC) == bucket)
        & F.col("observed_at").between(F.col("backs_from"), F.col("backs_until"))
    )
    return estimates.join(spans, join_condition, "left_anti")


def _aggregate_report_spans(reports: DataFrame) -> DataFrame:
    bucket = time_bucket("observed_at", MATCH_TOLERANCE_SEC).alias("bucket")
    return reports.groupBy("feed_id", "line_number", bucket).agg(
        F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at")
    )
