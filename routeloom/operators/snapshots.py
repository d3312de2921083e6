"""Health metrics and change detection for vehicle position snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.operators.entities import SNAPSHOT_KEY
from routeloom.operators.fixes import is_usable_fix
from routeloom.operators.keys import get_latest_records
from routeloom.operators.matching import filter_latest_fixes
from routeloom.operators.series import with_adjacent_times


def summarize_snapshot_health(
    positions: DataFrame, stale_after_sec: int = 120
) -> DataFrame:
    """Summarize each snapshot's size, duplicates, invalid records, staleness and time since the previous one."""
    vehicle_keys = [*SNAPSHOT_KEY, "vehicle_id"]
    record_stats = positions.groupBy(*vehicle_keys, "record_id").agg(
        F.count("*").alias("copies"),
        F.max("observed_at").alias("observed_at"),
        F.bool_or(~is_usable_fix()).alias("is_bad"),
    )
    age_sec = F.unix_seconds("snapshot_at") - F.unix_seconds(F.max("observed_at"))
    vehicle_stats = record_stats.groupBy(*vehicle_keys).agg(
        F.count("*").alias("records"),
        F.sum("copies").alias("rows"),
        F.count_if("is_bad").alias("bad"),
        F.when(F.col("vehicle_id").isNotNull(), age_sec).alias("age_sec"),
    )
    snapshot_stats = vehicle_stats.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("records").alias("record_count"),
        (F.sum("rows") - F.sum("records")).alias("repeated_rows"),
        F.count("vehicle_id").alias("vehicle_count"),
        F.sum("bad").alias("bad_records"),
        F.count_if(F.col("age_sec") > stale_after_sec).alias("stale_vehicles"),
        F.max("age_sec").alias("max_age_sec"),
    )
    gap_sec = F.unix_seconds("snapshot_at") - F.unix_seconds("previous_at")
    ordered = with_adjacent_times(snapshot_stats, ["feed_id"], "snapshot_at")
    return ordered.select(*snapshot_stats.columns, gap_sec.alias("gap_sec"))


def diff_snapshots(positions: DataFrame) -> DataFrame:
    """Return vehicles that appear, disappear, or change line or service between consecutive snapshots.

    Each vehicle state is exploded into two rows: the new state of its own snapshot and the old
    state of the next snapshot. A single aggregation then pairs the old and new states.
    """
    vehicle_keys = [*SNAPSHOT_KEY, "vehicle_id"]
    snapshots = with_adjacent_times(
        positions.select(*SNAPSHOT_KEY).distinct(), ["feed_id"], "snapshot_at"
    )
    latest_fixes = filter_latest_fixes(positions).filter(
        F.col("vehicle_id").isNotNull()
    )
    states = get_latest_records(
        latest_fixes.select(
            *vehicle_keys,
            "observed_at",
            "record_id",
            F.struct("line", "service").alias("state"),
        ),
        vehicle_keys,
    )
    exploded_states = states.join(snapshots, SNAPSHOT_KEY).select(
        "feed_id",
        "vehicle_id",
        "state",
        F.posexplode(F.array("snapshot_at", "next_at")).alias("age", "snapshot_at"),
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "appeared")
        .when(new.isNull(), "vanished")
        .otherwise("reassigned")
    )
    return (
        exploded_states.filter(F.col("snapshot_at").isNotNull())
        .groupBy(*vehicle_keys)
        .agg(
            F.max(F.when(F.col("age") == 1, F.col("state"))).alias("old"),
            F.max(F.when(F.col("age") == 0, F.col("state"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *vehicle_keys,
            change_type.alias("change_type"),
            old["line"].alias("old_line"),
            new["line"].alias("new_line"),
            old["service"].alias("old_service"),
            new["service"].alias("new_service"),
        )
    )
