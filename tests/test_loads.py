"""Test load idempotency, out-of-order loads and failure recovery. File contents are synthetic."""

import pytest

from routeloom import workspace
from routeloom.plans import fleet_loads, sheets
from routeloom.sinks import ledger, tables
from routeloom.sinks.tables import read_stored_table
from tests.comparison import values
from tests.inputs import at, position_row, landed_file_row, write_inputs

SCHEDULE = "header\nA,2017-03-06T00:00:05Z,,,100,,,,,3,,28800"


def positions_csv(*vehicle_ids):
    return "header\n" + "".join(
        f"{v},0,1,1,100,,,43.4,-3.8,,2017-03-06T09:30:00\n" for v in vehicle_ids
    )


def stored(spark, path):
    """Read a stored table with its merged schema, excluding the placeholder column."""
    schema = spark.read.parquet(path, mergeSchema=True).drop(tables.PLACEHOLDER).schema
    return read_stored_table(spark, path, schema)


def test_reload_overwrites_all_tables_for_its_feed_only(spark, tmp_path):
    def reload(batch_name, *files):
        data_dir = write_inputs(tmp_path / batch_name, landed_files=files)
        return values(
            fleet_loads.reload_and_match_fleet(spark, data_dir, f"{tmp_path}/out"),
            "feed_id",
            "vehicle_id",
        )

    def make_snapshot(feed, offset_sec, vehicle_id):
        bodies = {"positions": positions_csv(vehicle_id), "duty_schedule": SCHEDULE}
        return [
            landed_file_row(name, "csv", body, feed_id=feed, snapshot_at=at(offset_sec))
            for name, body in bodies.items()
        ]

    assert reload(
        "first",
        *make_snapshot("f", 60, 2),
        *make_snapshot("f", 0, 1),
        *make_snapshot("g", 0, 3),
    ) == [("f", 2), ("g", 3)]
    assert reload(
        "second",
        landed_file_row("duty_cards", "csv", "header\nC1", snapshot_at=at(120)),
    ) == [("g", 3)]
    assert reload("late", *make_snapshot("f", 90, 4), *make_snapshot("g", 0, 3)) == [
        ("g", 3)
    ]
    assert values(
        stored(spark, f"{tmp_path}/out/fleet/duty_cards"), "feed_id", "card_id"
    ) == [("f", "C1")]
    schedule_df = stored(spark, f"{tmp_path}/out/fleet/duty_schedule")
    assert values(schedule_df, "feed_id", "service_weekday") == [("g", 1)]


def test_sheet_load_overwrites_its_feed_and_reports_unparseable_fields(spark, tmp_path):
    def load(batch_name, **bodies):
        files = [
            landed_file_row("fare_attributes", "csv", f"fare_id\n{body}", feed_id=feed)
            for feed, body in bodies.items()
        ]
        sheets.load_static_sheets(
            spark,
            write_inputs(tmp_path / batch_name, landed_files=files),
            f"{tmp_path}/out",
        )
        return values(
            stored(spark, f"{tmp_path}/out/sheets/fare_attributes"),
            "feed_id",
            "fare_id",
            "price",
        )

    load("first", f="old,1", g="kept,2", h="emptied,3")
    assert load("second", f="new,1.5\nfree,gratis", h="") == [
        ("f", "free", None),
        ("f", "new", 1.5),
        ("g", "kept", 2),
    ]
    parse_errors_df = spark.read.parquet(f"{tmp_path}/out/reports/unreadable_fields")
    assert values(parse_errors_df, "file_id", "record_no", "column_name", "text") == [
        (1, 2, "price", "gratis")
    ]


def test_incremental_ingest_appends_only_new_files(spark, tmp_path):
    initial_files = [
        landed_file_row("positions", "csv", positions_csv(1, 1, "?"), path="a"),
        landed_file_row("positions", "csv", positions_csv(9), path="a"),
        landed_file_row("positions", "json", "<html>Busy</html>", path="b"),
    ]
    for batch_name, files in {
        "first": initial_files,
        "more": [*initial_files, landed_file_row("positions", "csv", positions_csv(2))],
    }.items():
        fleet_loads.ingest_position_files(
            spark,
            write_inputs(tmp_path / batch_name, landed_files=files),
            f"{tmp_path}/out",
        )
    archive_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/out/{subdir}/positions")
        for subdir in ("archive", "quarantine")
    )
    assert values(archive_df, "file_id", "record_no", "vehicle_id") == [
        (1, 1, 1),
        (1, 2, 1),
        (4, 1, 2),
    ]
    assert values(quarantine_df, "file_id", "verdict") == [
        (1, "no_vehicle"),
        (3, "broken_file"),
    ]


def test_ingest_recovers_without_duplicates_from_failure_before_manifest_write(
    spark, tmp_path, monkeypatch
):
    data_dir = write_inputs(
        tmp_path,
        landed_files=[landed_file_row("positions", "csv", positions_csv(1, "?"))],
    )
    original_append_new = fleet_loads.append_new

    def fail_on_quarantine_write(df, path, *args):
        if "quarantine" in path:
            raise ConnectionError
        return original_append_new(df, path, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(fleet_loads, "append_new", fail_on_quarantine_write)
        fleet_loads.ingest_position_files(spark, data_dir, f"{tmp_path}/out")
    ingested_df = fleet_loads.ingest_position_files(spark, data_dir, f"{tmp_path}/out")
    assert values(ingested_df, "record_no", "verdict") == [(1, "ok"), (2, "no_vehicle")]


def test_only_a_newer_snapshot_replaces_the_current_one(table, tmp_path):
    def load(*rows):
        return values(
            fleet_loads.load_current_state(table("positions", *rows), str(tmp_path)),
            "feed_id",
            "vehicle_id",
        )

    expected = [("f", 1), ("f", 2), ("g", 1)]
    assert (
        load(
            position_row(0, vehicle_id=9),
            position_row(60),
            position_row(60, vehicle_id=2),
            position_row(60, feed_id="g"),
        )
        == expected
    )
    assert (
        load(position_row(30, vehicle_id=9), position_row(60, feed_id="g", record_id=4))
        == expected
    )
    assert load(position_row(120, vehicle_id=3)) == [("f", 3), ("g", 1)]


def test_snapshot_split_across_two_loads_is_merged(table, tmp_path):
    rows = [position_row(60, vehicle_id=n, record_id=n) for n in range(4)]
    assert (
        fleet_loads.load_current_state(
            table("positions", *rows[:2]), str(tmp_path)
        ).count()
        == 2
    )
    current_df = fleet_loads.load_current_state(
        table("positions", *rows[1:]), str(tmp_path)
    )
    assert values(current_df, "vehicle_id") == [(0,), (1,), (2,), (3,)]


def test_snapshot_load_can_be_retried_after_partial_write(table, tmp_path, monkeypatch):
    fleet_loads.load_current_state(
        table("positions", position_row(0), position_row(0, feed_id="g")), str(tmp_path)
    )
    batch_df = table(
        "positions",
        position_row(0, vehicle_id=2, record_id=3),
        position_row(60, feed_id="g", vehicle_id=3, record_id=4),
    )

    def fail_after_partial_write(df, path):
        df.limit(0).drop("feed_id").write.mode("overwrite").parquet(f"{path}/feed_id=g")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "replace_partitions", fail_after_partial_write)
        fleet_loads.load_current_state(batch_df, str(tmp_path))
    current_df = fleet_loads.load_current_state(batch_df, str(tmp_path))
    assert values(current_df, "feed_id", "vehicle_id") == [("f", 1), ("f", 2), ("g", 3)]


def test_history_load_recovers_from_compaction_failure_without_data_loss(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "BATCHES_PER_COMPACTION", 2)
    initial_df = table(
        "positions",
        position_row(0, record_id=5, line=5),
        position_row(30, record_id=6),
        position_row(86400, record_id=7),
    )
    late_df = table(
        "positions",
        position_row(0, record_id=2, line=None, snapshot_at=at(90)),
        position_row(9, record_id=3, lat=None),
    )
    fleet_loads.load_fix_history(initial_df, str(tmp_path))

    def fail_after_partial_write(df, path, *_):
        df.limit(1).drop("day", "compaction").write.parquet(
            f"{path}/day=2017-03-06/compaction=0"
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ledger, "replace_partitions", fail_after_partial_write)
        fleet_loads.load_fix_history(late_df, str(tmp_path))

    history_df = fleet_loads.load_fix_history(late_df, str(tmp_path))
    assert values(
        history_df, "observed_at", "record_id", "line", "first_seen_at", "last_seen_at"
    ) == [
        (at(0), 2, None, at(0), at(90)),
        (at(30), 6, 1, at(30), at(30)),
        (at(86400), 7, 1, at(86400), at(86400)),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/quarantine/fixes"), "record_id", "verdict"
    ) == [(3, "bad_point")]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df = workspace.stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
    assert values(staged_df) == [(0,), (1,), (2,)]


def test_scratch_scope_cleans_up_only_its_own_staged_files(spark):
    outer_df = workspace.stage(spark.range(3))
    with workspace.scratch_scope():
        files = [
            path
            for staged_df in workspace.stage_all(outer_df, outer_df)
            for path in staged_df.inputFiles()
        ]
        assert files and all(workspace.exists(spark, path) for path in files)
    assert not any(workspace.exists(spark, path) for path in files)
    assert outer_df.count() == workspace.stage(outer_df).count() == 3


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
