"""Prediction error and vehicle bunching per line and stop, computed from archived arrival estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import all_not_null
from routeloom.functions.times import eta_epoch
from routeloom.operators.keys import dedup_keep_first, get_latest_records
from routeloom.operators.series import attach_runs, find_runs

LINE_STOP_KEY = ["feed_id", "line", "stop_id"]


def compute_estimate_errors(
    estimates: DataFrame, max_gap_sec: int = 180, max_final_eta_sec: int = 60
) -> DataFrame:
    """Compute each estimate's error relative to the final predicted arrival of its approach.

    An approach is a run of readings in which the vehicle's distance never increases. If its last
    reading has an ETA of at most ``max_final_eta_sec``, that arrival time is the ground truth for
    the earlier readings. ``error_sec`` is positive when the vehicle arrived later than predicted.
    """
    is_valid = all_not_null("line", "stop_id", "observed_at", "distance1") & (
        F.col("eta1_sec") >= 0
    )
    readings = dedup_keep_first(
        estimates.filter(is_valid), [*LINE_STOP_KEY, "observed_at"], ["record_id"]
    )
    approaches = find_runs(
        readings,
        LINE_STOP_KEY,
        "observed_at",
        max_gap_sec,
        compare=["distance1"],
        restarts=F.col("distance1") > F.col("previous.distance1"),
        measures={"last": (F.max, F.struct("observed_at", "eta1_sec"))},
    )
    completed_approaches = approaches.filter(
        (F.col("last.eta1_sec") <= max_final_eta_sec) & (F.col("row_count") > 1)
    )
    actual_sec = eta_epoch("ended_at", "last.eta1_sec") - F.unix_seconds("observed_at")
    return (
        attach_runs(readings, completed_approaches, LINE_STOP_KEY, "observed_at")
        .filter(F.col("observed_at") < F.col("ended_at"))
        .select(
            *estimates.columns,
            actual_sec.alias("actual_sec"),
            (actual_sec - F.col("eta1_sec")).alias("error_sec"),
        )
    )


def bunching_episodes(
    estimates: DataFrame, max_headway_sec: int = 120, max_gap_sec: int = 300
) -> DataFrame:
    """Find periods when two vehicles with the same destination were due at most ``max_headway_sec`` apart."""
    headway = F.col("eta2_sec").cast("bigint") - F.col("eta1_sec")
    is_bunched = (
        (F.col("eta1_sec") >= 0)
        & headway.between(0, max_headway_sec)
        & (F.col("destination1") == F.col("destination2"))
    )
    records = estimates.filter(all_not_null("line", "stop_id", "observed_at")).select(
        *LINE_STOP_KEY,
        "snapshot_at",
        "observed_at",
        "record_id",
        F.when(is_bunched, headway).cast("int").alias("bunched_sec"),
    )
    episodes = find_runs(
        get_latest_records(records, [*LINE_STOP_KEY, "snapshot_at"]),
        LINE_STOP_KEY,
        "snapshot_at",
        max_gap_sec,
        member=F.col("bunched_sec").isNotNull(),
        measures={"min_gap_sec": (F.min, "bunched_sec")},
    )
    return episodes.withColumnRenamed("row_count", "reading_count")
