"""Streaming jobs match their reference SQL regardless of batching, arrival order, restarts and replays."""

import hashlib
import json
import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from routeloom.jobs import get_all_jobs
from routeloom.plans.fleet_loads import load_fix_history
from routeloom.plans.realtime_sql import DIRECT_TRIP_UPDATE_FEED, DIRECT_VEHICLE_FEED
from routeloom.sinks import ledger
from routeloom.streaming import monitors
from routeloom.streaming.feeds_sql import STREAM_LANDED_SNAPSHOTS
from routeloom.streaming.runner import Pace, StreamRunner
from tests.comparison import (
    assert_same_rows,
    group_rows,
    recorded_plans,
    run_sql,
    get_reference_sql,
    find_unscalable_operators,
    values,
)
from tests.inputs import (
    MONDAY,
    arrow_table,
    at,
    position_row,
    landed_file_row,
    read_rows,
    write_inputs,
)
from tests.realtime_schema import FeedMessage, expected_messages, build_feed_message

STREAMING_JOBS = {
    name: job for name, job in get_all_jobs().items() if ".streaming." in job.__module__
}


def write_part_file(folder, name, part, rows):
    (folder / f"{name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), staging_path := folder / f"{name}.parquet" / "_draft"
    )
    staging_path.rename(staging_path.with_name(f"part-{part}.parquet"))


@contextmanager
def running(name, spark, folder):
    """Run a job in the background, yielding a function that processes pending input and returns the live feed's trip IDs."""

    def get_live_trip_ids():
        while len(spark.streams.active) < 2:
            assert not future.done(), future.result()
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
        (feed_path,) = folder.glob("out/*/vehicle_positions/live/f.pb")
        return [
            entity.vehicle.trip.trip_id
            for entity in FeedMessage.FromString(feed_path.read_bytes()).entity
        ]

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            STREAMING_JOBS[name],
            spark,
            str(folder),
            f"{folder}/out",
            pace=Pace(interval="200 milliseconds"),
        )
        try:
            yield get_live_trip_ids
        finally:
            for query in spark.streams.active:
                query.stop()


@pytest.fixture(scope="module")
def jumbled_dir(rough_dir, tmp_path_factory):
    """Copy the input tables, randomly splitting each streaming source into three files so nearly every row arrives late."""
    folder = tmp_path_factory.mktemp("jumbled")
    rng = random.Random(10)
    for name in ("duty_schedule", "edit_rules", "feeds"):
        write_part_file(folder, name, 0, read_rows(rough_dir, name))
    for name in ("positions", "estimates", "landed_files"):
        rows = read_rows(rough_dir, name)
        rng.shuffle(rows)
        for part in range(3):
            write_part_file(folder, name, part, rows[part::3])
    return str(folder)


@pytest.fixture(scope="module")
def plans():
    return []


@pytest.fixture(scope="module")
def results(spark, jumbled_dir, tmp_path_factory, plans):
    """Return a future per job, each restarted after a crash between writing and committing its second micro-batch."""
    out_dir = str(tmp_path_factory.mktemp("streams"))
    original_run = StreamRunner.run
    crashed_checkpoints = set()

    def run_and_crash_once(runner, stream, batch_handler, *args):
        def handle_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 1 and runner.restart_dir not in crashed_checkpoints:
                crashed_checkpoints.add(runner.restart_dir)
                raise ConnectionError("planned crash")

        original_run(runner, stream, handle_then_crash, *args)

    def crash_and_resume(job):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            job(spark, jumbled_dir, out_dir, pace=Pace(files_per_batch=1))
        return job(spark, jumbled_dir, out_dir, pace=Pace(files_per_batch=1))

    with pytest.MonkeyPatch.context() as patch, recorded_plans() as captured_plans, ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool:
        patch.setattr(StreamRunner, "run", run_and_crash_once)
        patch.setattr(ledger, "BATCHES_PER_COMPACTION", 2)
        futures = {
            name: pool.submit(crash_and_resume, job)
            for name, job in STREAMING_JOBS.items()
        }
    plans += captured_plans
    return futures


def test_micro_batch_plans_have_no_unscalable_operators(results, plans):
    assert plans and not find_unscalable_operators(plans)


@pytest.mark.parametrize(
    "name", [name for name, job in STREAMING_JOBS.items() if get_reference_sql(job)]
)
def test_stream_output_matches_reference_sql(name, results, rough_dir):
    assert_same_rows(
        results[name].result().toArrow(),
        run_sql(rough_dir, get_reference_sql(STREAMING_JOBS[name])),
    )


def test_published_payload_matches_complete_latest_snapshot(results, rough_dir):
    messages = expected_messages(rough_dir)
    expected = []
    for feed_type, source in (
        ("vehicle_positions", "positions"),
        ("trip_updates", "estimates"),
    ):
        snapshots = sorted(
            {
                (row["feed_id"], row["snapshot_at"])
                for row in read_rows(rough_dir, source)
            }
        )
        snapshot_counts = Counter(feed_id for feed_id, _ in snapshots)
        for feed_id, latest_at in dict(snapshots).items():
            message = messages[feed_id, latest_at, feed_type]
            digest = hashlib.sha256(message.SerializeToString()).hexdigest()
            expected.append(
                (
                    feed_id,
                    feed_type,
                    latest_at,
                    snapshot_counts[feed_id],
                    len(message.entity),
                    digest,
                )
            )
    assert values(results["stream_publish_feeds"].result()) == sorted(expected)


def test_direct_feed_merges_files_from_latest_snapshot(results, rough_dir):
    valid_files_sql = f"""
        SELECT l.* FROM ({STREAM_LANDED_SNAPSHOTS}) l JOIN landed_files USING (file_id)
        WHERE file_format = 'json' AND status <> 'broken' ORDER BY file_id"""
    feed_types = {"positions": "vehicle_positions", "estimates": "trip_updates"}
    entities_sql = f"FROM ({DIRECT_VEHICLE_FEED}) UNION ALL BY NAME FROM ({DIRECT_TRIP_UPDATE_FEED})"
    entities_by_file = group_rows(
        run_sql(rough_dir, entities_sql).to_pylist(), "file_id"
    )
    expected = []
    for (feed_id, dataset), files in group_rows(
        run_sql(rough_dir, valid_files_sql).to_pylist(), "feed_id", "dataset"
    ).items():
        feed_type, snapshots = feed_types[dataset], group_rows(files, "snapshot_at")
        (latest_at,) = max(snapshots)
        rows = {
            row["entity_id"]: row
            for file in snapshots[latest_at,]
            for row in entities_by_file[file["file_id"],]
        }
        digest = hashlib.sha256(
            build_feed_message(feed_type, latest_at, rows.values()).SerializeToString()
        ).hexdigest()
        expected.append(
            (
                feed_id,
                feed_type,
                latest_at,
                len(snapshots[latest_at,]),
                len(snapshots),
                len(rows),
                digest,
            )
        )
    assert values(results["stream_direct_feeds"].result()) == sorted(expected) != []


def test_landed_file_updates_live_feed_unless_late_or_malformed(spark, tmp_path):
    def write_landed_file(file_id, seconds, duty, truncated=False):
        record = {
            "ayto:vehiculo": 1,
            "ayto:servicio": duty,
            "ayto:instante": "2017-03-06T09:00:00",
        }
        body = json.dumps(
            {
                "resources": [
                    record | {"wgs84_pos:lat": 1, "wgs84_pos:long": 1},
                    {"uri": "unusable"},
                ]
            }
        )
        file = landed_file_row(
            "positions",
            "json",
            body[:-1] if truncated else body,
            file_id=file_id,
            snapshot_at=at(seconds),
        )
        write_part_file(tmp_path, "landed_files", file_id, [file])

    write_landed_file(1, 60, "first")
    with running("stream_direct_feeds", spark, tmp_path) as get_live_trip_ids:
        assert get_live_trip_ids() == ["first"]
        write_landed_file(2, 120, "second")
        assert get_live_trip_ids() == ["second"]
        write_landed_file(3, 90, "late")
        write_landed_file(4, 180, "broken", truncated=True)
        assert get_live_trip_ids() == ["second"]
    quarantine_df = ledger.BatchStateStore.open(
        spark, f"{tmp_path}/out/direct_feeds/vehicle_positions/quarantine"
    ).read()
    assert values(quarantine_df, "file_id", "verdict") == [
        *((n, "no_vehicle") for n in (1, 2, 3)),
        (4, "broken_file"),
    ]


def test_live_feed_picks_up_schedule_changes(spark, tmp_path):
    def write_schedule_and_position(part, trip_id, seconds):
        start_event = {
            "trip_id": trip_id,
            "service": 100,
            "modified_at": MONDAY,
            "event_code": 3,
            "sched_sec": seconds,
        }
        write_part_file(tmp_path, "duty_schedule", part, [start_event])
        write_part_file(tmp_path, "positions", part, [position_row(seconds + 60)])

    for name in ("estimates", "edit_rules", "feeds"):
        write_part_file(tmp_path, name, 0, [])
    write_schedule_and_position(0, "old", 30_000)
    with running("stream_publish_feeds", spark, tmp_path) as get_live_trip_ids:
        assert get_live_trip_ids() == ["old"]
        write_schedule_and_position(1, "new", 31_000)
        assert get_live_trip_ids() == ["new"]


def test_late_schedule_updates_only_positions_in_its_validity_period(spark, tmp_path):
    def ingest_and_get_trips(part, *files):
        write_part_file(
            tmp_path,
            "landed_files",
            part,
            [file | {"file_id": 10 * part + n} for n, file in enumerate(files)],
        )
        matched_df = STREAMING_JOBS["stream_fleet_reloads"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return [
            row[1:] for row in values(matched_df, "file_id", "schedule_at", "trip_id")
        ]

    def build_schedule_file(day, trip_id, duty=100):
        body = f"header\n{trip_id},2017-03-06T00:00:05Z,,,{duty},,,,,3,,28800"
        return landed_file_row(
            "duty_schedule", "csv", body, snapshot_at=at(86_400 * day)
        )

    body = "header\n1,0,1,1,100,,,43.4,-3.8,,2017-03-06T09:30:00"
    position_files = [
        landed_file_row("positions", "csv", body, snapshot_at=at(86_400 * day))
        for day in (0, 1, 3, 5)
    ]
    start_event = {
        "trip_id": "standing",
        "service": 100,
        "modified_at": MONDAY,
        "event_code": 3,
        "sched_sec": 0,
    }
    write_part_file(tmp_path, "duty_schedule", 0, [start_event])
    baseline = (None, "standing")
    late = (at(86_400), "late")
    other_duty = (at(4 * 86_400), None)
    assert ingest_and_get_trips(
        0, *position_files, build_schedule_file(4, "x", duty=7)
    ) == [baseline, baseline, baseline, other_duty]
    assert ingest_and_get_trips(1, build_schedule_file(1, "late")) == [
        baseline,
        late,
        late,
        other_duty,
    ]


def test_single_new_row_appends_few_rows_without_rewriting_files(spark, tmp_path):
    def count_rows_per_file():
        files = (
            path
            for path in tmp_path.glob("out/**/*.parquet")
            if "restart" not in path.parts
        )
        return {path: pq.read_metadata(path).num_rows for path in files}

    def run_jobs(positions):
        names = [
            "line_speed_windows",
            "vehicle_sessions",
            "unbacked_estimates",
            "last_known_position",
            "publish_feeds",
        ]
        with ThreadPoolExecutor(len(names)) as pool:
            list(
                pool.map(
                    lambda name: STREAMING_JOBS[f"stream_{name}"](
                        spark, str(tmp_path), f"{tmp_path}/out"
                    ),
                    names,
                )
            )
        load_fix_history(
            spark.createDataFrame(arrow_table("positions", positions)),
            f"{tmp_path}/out",
        )

    feed_times = [
        (f"feed {feed}", seconds)
        for feed in range(20)
        for seconds in range(0, 86_400, 900)
    ]
    estimates = [
        {"feed_id": feed, "line": "1", "observed_at": at(s + 200), "eta1_sec": 5}
        for feed, s in feed_times
    ]
    for name in ("duty_schedule", "edit_rules", "feeds"):
        write_part_file(tmp_path, name, 0, [])
    write_part_file(tmp_path, "estimates", 0, estimates)
    write_part_file(
        tmp_path,
        "positions",
        0,
        initial_positions := [
            position_row(seconds, feed_id=feed) for feed, seconds in feed_times
        ],
    )
    run_jobs(initial_positions)
    counts_before = count_rows_per_file()
    write_part_file(
        tmp_path,
        "positions",
        1,
        new_positions := [position_row(85_600, feed_id="feed 3", record_id=0)],
    )
    run_jobs(new_positions)

    counts_after = count_rows_per_file()
    assert (
        counts_before.items() <= counts_after.items()
        and sum(counts_before.values()) > 15_000
    )
    assert 0 < sum(counts_after.values()) - sum(counts_before.values()) <= 15


def test_late_position_merges_two_sessions_across_midnight(spark, tmp_path):
    def ingest_and_get_sessions(part, *seconds):
        write_part_file(
            tmp_path, "positions", part, [position_row(86400 + s) for s in seconds]
        )
        sessions_df = monitors.stream_vehicle_sessions(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return values(sessions_df, "started_at", "ended_at", "report_count")

    assert ingest_and_get_sessions(0, -400, -350, 250) == [
        (at(86000), at(86050), 2),
        (at(86650), at(86650), 1),
    ]
    assert ingest_and_get_sessions(1, -50, -350) == [(at(86000), at(86650), 4)]
    assert ingest_and_get_sessions(2, 250) == [(at(86000), at(86650), 4)]


def test_late_position_clears_last_flagged_estimate_of_previous_day(spark, tmp_path):
    def ingest_and_get_flagged_ids(part, seconds):
        write_part_file(tmp_path, "positions", part, [position_row(seconds)])
        return values(
            monitors.stream_unbacked_estimates(spark, str(tmp_path), f"{tmp_path}/out"),
            "record_id",
        )

    write_part_file(
        tmp_path,
        "estimates",
        0,
        [{"line": "01", "observed_at": at(-20), "eta1_sec": 5}],
    )
    assert ingest_and_get_flagged_ids(0, 100.000001) == [(1,)]
    assert ingest_and_get_flagged_ids(1, 100) == []


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    def run_and_get_vehicle_ids():
        last_positions_df = monitors.stream_last_known_position(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return values(last_positions_df, "vehicle_id")

    write_part_file(tmp_path, "positions", 0, [position_row(0)])
    assert run_and_get_vehicle_ids() == [(1,)]
    write_part_file(
        tmp_path, "positions", 1, [position_row(0, vehicle_id=2, record_id=2)]
    )
    os.utime(tmp_path / "positions.parquet" / "part-1.parquet", (0, 0))
    assert run_and_get_vehicle_ids() == [(1,), (2,)]


def test_long_running_job_terminates_when_one_query_fails(spark, tmp_path):
    data_dir = write_inputs(tmp_path, positions=[position_row(0)])
    # Simulate corruption: the estimates file is not valid Parquet.
    (tmp_path / "estimates.parquet").write_text("cut off")
    with pytest.raises(StreamingQueryException):
        STREAMING_JOBS["stream_publish_feeds"](
            spark, data_dir, f"{tmp_path}/out", pace=Pace(interval="1 second")
        )
    assert not spark.streams.active
