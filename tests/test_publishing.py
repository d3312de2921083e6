"""Test GTFS file output, ZIP archives, feed validation and the publishing CLI."""

import struct
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom import cli
from routeloom.jobs import get_all_jobs
from routeloom.operators.validation import validate_feed
from routeloom.plans.static_feed_sql import BUILD_STATIC_FEED
from routeloom.sinks import archives
from routeloom.sinks.archives import bundle_feeds, combine_crc32, describe_archives
from routeloom.sinks.gtfs import read_published_table, write_gtfs_table
from tests.comparison import run_sql, read_zipped_csvs, values


@settings(deadline=None, database=None)
@given(st.binary(), st.binary(), st.integers(1, 5000))
def test_combined_crc32_matches_crc32_of_concatenation(first, second, repeats):
    second *= repeats
    assert combine_crc32(
        zlib.crc32(first), zlib.crc32(second), len(second)
    ) == zlib.crc32(first + second)


def test_special_characters_round_trip_through_part_files_and_archive(
    spark, table, tmp_path
):
    stop_ids = [
        'say "hi"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        " padded ",
        " ",
        "#1",
        "\\",
        "Ñ🚌",
        "NA",
        "",
        None,
    ]
    archive_names = {"007": "007.zip", "a/b c%": "a%2Fb%20c%25.zip"}
    rows = [
        {"feed_id": feed, "stop_id": stop_id, "stop_lat": 0.00012}
        for feed in archive_names
        for stop_id in stop_ids * 3
    ]
    output_dir = f"{tmp_path}/out put"

    write_gtfs_table(table("stops", {"feed_id": "stale"}), output_dir, "stops")
    write_gtfs_table(table("stops", *rows), output_dir, "stops", records_per_part=4)
    summary_df = describe_archives(
        bundle_feeds(spark, output_dir, ["stops"], f"{output_dir}/zips")
    )

    assert sorted(
        path.name for path in (tmp_path / "out put" / "zips").iterdir()
    ) == sorted(archive_names.values())
    for file_name in archive_names.values():
        header, *stops = read_zipped_csvs(f"{output_dir}/zips/{file_name}")["stops.txt"]
        assert header[:2] == ["stop_id", "stop_code"]
        assert [(stop[0], stop[4]) for stop in stops] == [
            (stop_id or "", "0.00012") for stop_id in stop_ids * 3
        ]
    assert values(summary_df, "feed_id", "record_count", "filled_fields") == [
        (feed, 39, 72) for feed in archive_names
    ]
    published_rows = values(
        read_published_table(spark, output_dir, "stops"), "feed_id", "stop_id"
    )
    assert set(published_rows) == {
        (feed, stop_id or None) for feed in archive_names for stop_id in stop_ids
    }


def test_removed_feed_is_deleted_from_archives_and_manifest(spark, table, tmp_path):
    def publish(*feeds):
        write_gtfs_table(
            table("stops", *({"feed_id": feed} for feed in feeds)),
            str(tmp_path),
            "stops",
        )
        bundle_feeds(spark, str(tmp_path), ["stops"], f"{tmp_path}/zips")
        manifest_feeds = values(
            spark.read.parquet(f"{tmp_path}/zips.manifest"), "feed_id"
        )
        return manifest_feeds, {
            path.stem
            for path in (tmp_path / "zips").iterdir()
            if read_zipped_csvs(path)
        }

    assert publish("f", "g") == ([("f",), ("g",)], {"f", "g"})
    assert publish("f") == ([("f",)], {"f"})


def test_large_file_has_zip64_extra_field_in_local_header(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "_ZIP64_FROM_BYTES", 10)
    write_gtfs_table(table("stops", {"stop_id": "A"}), str(tmp_path), "stops")
    bundle_feeds(spark, str(tmp_path), ["stops"], f"{tmp_path}/zips")

    zip_bytes = (tmp_path / "zips" / "f.zip").read_bytes()
    rows = read_zipped_csvs(tmp_path / "zips" / "f.zip")["stops.txt"]
    assert struct.unpack_from("<HH", zip_bytes, 30 + len("stops.txt")) == (1, 16)
    *_, uncompressed_size = struct.unpack_from(
        "<LQQ", zip_bytes, zip_bytes.index(b"PK\x07\x08") + 4
    )
    assert uncompressed_size == sum(len(",".join(row)) + 1 for row in rows)


def test_cli_publishes_sorted_archives_idempotently(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    command = ["build_static_feed", "--input", small_dir, "--output", str(tmp_path)]

    cli.main([*command, "--no-validate"])
    first_run = {
        path.stem: read_zipped_csvs(path) for path in (tmp_path / "archives").iterdir()
    }
    assert not (tmp_path / "reports" / "findings").exists()
    cli.main(command)
    assert {
        path.stem: read_zipped_csvs(path) for path in (tmp_path / "archives").iterdir()
    } == first_run
    assert spark.read.parquet(f"{tmp_path}/reports/findings").count() > 0

    summary = sorted(
        (
            feed,
            file_name,
            ",".join(header),
            len(rows),
            sum(field != "" for row in rows for field in row),
        )
        for feed, files in first_run.items()
        for file_name, (header, *rows) in files.items()
    )
    assert summary == sorted(
        tuple(row.values()) for row in run_sql(small_dir, BUILD_STATIC_FEED).to_pylist()
    )
    assert summary == values(
        spark.read.parquet(f"{tmp_path}/results/build_static_feed")
    )
    for files in first_run.values():
        for file_name, sequence_idx in (("shapes.txt", 3), ("stop_times.txt", 4)):
            sort_keys = [
                (row[0], int(row[sequence_idx])) for row in files[file_name][1:]
            ]
            assert sort_keys == sorted(sort_keys)


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert all(
        name in help_text and job.__doc__ for name, job in get_all_jobs().items()
    )
    assert not [name for name in get_all_jobs() if f"`{name}`" not in readme]


COLUMNS = {
    "stops": "stop_id string, stop_lon double, stop_lat double",
    "routes": "route_id string",
    "calendar": "service_id string",
    "calendar_dates": "service_id string",
    "trips": "trip_id string, route_id string, service_id string, shape_id string",
    "stop_times": "trip_id string, stop_sequence int, stop_id string, arrival_sec int, departure_sec int",
    "shapes": "shape_id string, shape_pt_sequence int, shape_dist_traveled bigint",
}
VALID_ROWS = {
    "stops": [("A", 1.0, 1.0), ("B", 1.0, 2.0), (None, None, None)],
    "routes": [("R",)],
    "calendar": [("WD",)],
    "calendar_dates": [("FAIR",), ("FAIR",)],
    "trips": [("t", "R", "WD", "S"), ("u", "R", "FAIR", None)],
    "stop_times": [("t", 1, "A", 100, 100), ("t", 2, "B", 200, 200)],
    "shapes": [("S", 1, 0), ("S", 2, 0), ("S", 3, 9)],
}
VIOLATION_CASES = [
    ("duplicate_key", "stops", ("A", 1.0, 1.0)),
    ("duplicate_key", "routes", ("R",)),
    ("duplicate_key", "calendar", ("WD",)),
    ("duplicate_key", "trips", ("t", "R", "WD", "S")),
    ("duplicate_key", "stop_times", ("t", 2, "A", 150, 150)),
    ("bad_point", "stops", ("C", 0.0, 0.0)),
    ("unknown_route", "trips", ("v", None, "WD", None)),
    ("unknown_service", "trips", ("v", "R", "wd", None)),
    ("unknown_shape", "trips", ("v", "R", "WD", "S ")),
    ("unknown_trip", "stop_times", ("v", 1, "A", 100, 100)),
    ("unknown_stop", "stop_times", ("t", 3, None, 300, 300)),
    ("missing_time", "stop_times", ("t", 3, "A", 300, None)),
    ("time_not_increasing", "stop_times", ("t", 3, "A", 200, 200)),
    ("decreasing_distance", "shapes", ("S", 4, 8)),
]


@pytest.fixture
def feeds_with_one_fault_each(spark):
    """Build a valid feed plus one invalid copy per violation case, using the case index as feed_id."""

    def build_rows(name):
        valid_rows = [
            (feed, *row)
            for feed in range(-1, len(VIOLATION_CASES))
            for row in VALID_ROWS[name]
        ]
        return valid_rows + [
            (feed, *row)
            for feed, (_, target_table, row) in enumerate(VIOLATION_CASES)
            if target_table == name
        ]

    return {
        name: spark.createDataFrame(build_rows(name), f"feed_id int, {ddl}")
        for name, ddl in COLUMNS.items()
    }


def test_validation_reports_exactly_the_injected_violations(feeds_with_one_fault_each):
    assert values(validate_feed(feeds_with_one_fault_each)) == [
        (feed, rule, table_name, row[0])
        for feed, (rule, table_name, row) in enumerate(VIOLATION_CASES)
    ]
