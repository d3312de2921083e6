"""Tests for jobs on empty inputs and on skewed inputs where a third of the rows share one key."""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from routeloom.jobs import get_all_jobs
from routeloom.operators import journeys, lanes, street_network
from routeloom.schemas import TABLES
from tests.comparison import (
    assert_same_rows,
    physical_plan,
    recorded_plans,
    run_sql,
    get_reference_sql,
    values,
)
from tests.inputs import MONDAY, position_row, read_rows, rule, write_inputs

SKEWED_COLUMNS = {
    "positions": ["vehicle_id", "service", "line"],
    "estimates": ["line", "stop_id"],
    "duty_schedule": ["service"],
    "trips": ["route_id", "service_id", "block_id"],
    "trip_heads": ["template_id", "stop_id"],
    "stops": ["stop_lat", "stop_lon"],
    "route_relations": ["relation_id"],
}
SKEW_SENSITIVE_JOBS = [
    "block_overlaps",
    "build_shapes",
    "build_stop_times",
    "bunching_episodes",
    "estimate_accuracy",
    "match_current_trip",
    "schedule_adherence",
    "stop_clusters",
    "stop_headways",
    "timed_connections",
    "unserved_trips",
    "vehicle_daily_distance",
    "vehicle_dwells",
]


@pytest.fixture(scope="module")
def lopsided_dir(small_dir, tmp_path_factory):
    """Write a skewed copy of the small dataset, where every third row of each skewed table shares a feed and hot key."""

    def build_skewed_rows(name):
        rows = read_rows(small_dir, name)
        template_row = next(row for row in rows if row["feed_id"] == hot_feed_id)
        hot_key = {
            column: template_row[column]
            for column in ["feed_id", *SKEWED_COLUMNS.get(name, [])]
        }
        return [
            row | hot_key if name in SKEWED_COLUMNS and n % 3 == 0 else row
            for n, row in enumerate(rows)
        ]

    hot_feed_id = read_rows(small_dir, "trips")[0]["feed_id"]
    return write_inputs(
        tmp_path_factory.mktemp("lopsided"),
        **{name: build_skewed_rows(name) for name in TABLES},
    )


def assert_jobs_match_reference_sql(spark, data_dir, job_names):
    jobs = [get_all_jobs()[name] for name in job_names]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda job: job(spark, data_dir).toArrow(), jobs))
    for job, result in zip(jobs, results):
        assert result.num_rows > 0, job.__name__
        assert_same_rows(result, run_sql(data_dir, get_reference_sql(job)))


def test_jobs_match_reference_sql_on_skewed_data(spark, lopsided_dir):
    assert_jobs_match_reference_sql(spark, lopsided_dir, SKEW_SENSITIVE_JOBS)


def test_oversized_trip_is_built_without_per_trip_windows(spark, small_dir, tmp_path):
    tables = {name: read_rows(small_dir, name) for name in TABLES}
    heads = tables["trip_heads"]
    hot_trip = {"feed_id": heads[0]["feed_id"], "trip_id": "giant", "stop_sequence": 1}
    repeated_heads = zip(range(2_001), cycle(heads))
    tables["trip_heads"] = heads + [
        head | {"row_id": -n, **hot_trip} for n, head in repeated_heads
    ]
    tables["edit_rules"].append(
        rule("skip", "giant", 3, 4, rule_id=0, feed_id=hot_trip["feed_id"])
    )
    data_dir = write_inputs(tmp_path, **tables)

    with recorded_plans() as plans:
        assert_jobs_match_reference_sql(
            spark, data_dir, ["build_stop_times", "trip_patterns"]
        )
        plans.append(
            physical_plan(get_all_jobs()["build_stop_times_legacy"](spark, data_dir))
        )
    windows = re.findall(
        r"windowspecdefinition\(feed_id#\d+, trip_id#\d+, (\w+)#\d+(,| ASC)",
        "".join(plans),
    )
    assert set(windows) == {("arrival_sec", ",")}
    assert not re.search(r"trip_id#\d+, specifiedwindowframe", "".join(plans))
    assert_jobs_match_reference_sql(
        spark, data_dir, ["build_stop_times_legacy", "validate_static_feed"]
    )


@pytest.mark.parametrize(
    "name", ["match_earlier_trips", "block_overlaps", "walking_transfers"]
)
def test_hot_key_join_is_spread_across_partitions(spark, tmp_path, name):
    keys = [0 if n % 3 == 0 else n for n in range(1_800)]
    start_event = {"modified_at": MONDAY, "event_code": 3, "sched_sec": 30_000}
    head = {
        "arrival_time": "8:00",
        "departure_time": "8:00",
        "stop_sequence": 1,
        "stop_id": "1",
        "template_id": "T",
    }
    data_dir = write_inputs(
        tmp_path,
        positions=[
            position_row(31_000, service=str(key), record_id=key) for key in keys
        ],
        duty_schedule=[
            start_event | {"service": key, "trip_id": str(n)}
            for n, key in enumerate(keys)
        ],
        stops=[
            {"stop_id": str(n), "stop_lon": key / 20, "stop_lat": 1.0}
            for n, key in enumerate(keys)
        ],
        trips=[
            {"trip_id": str(n), "service_id": "WD", "block_id": str(key)}
            for n, key in enumerate(keys)
        ],
        trip_heads=[head | {"trip_id": str(n)} for n in range(len(keys))],
        templates=[
            {
                "template_id": "T",
                "stop_sequence": 2,
                "stop_id": "2",
                "offset_time": "0:05",
            }
        ],
    )
    pairs_df = get_all_jobs()[name](spark, data_dir)
    partition_sizes = [
        count
        for _, count in values(
            pairs_df.select(F.spark_partition_id().alias("n")).groupBy("n").count()
        )
    ]
    assert sum(partition_sizes) > 150_000 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )
    assert_same_rows(
        pairs_df.toArrow(), run_sql(data_dir, get_reference_sql(get_all_jobs()[name]))
    )


@pytest.mark.parametrize(
    ("name", "module", "lane_size"),
    [
        ("fewest_rides", journeys, "_WORK_PER_LANE"),
        ("bridge_route_breaks", street_network, "_LABELS_PER_LANE"),
    ],
)
def test_large_network_search_is_spread_across_partitions(
    spark, medium_dir, monkeypatch, name, module, lane_size
):
    expected = get_all_jobs()[name](spark, medium_dir).toArrow()
    max_partitions_per_key = []

    def salt_and_count_partitions(df, lane_counts_df, *salt):
        salted_df = lanes.deal_to_lanes(df, lane_counts_df, *salt)
        grouped_by_key = salted_df.withColumn("task", F.spark_partition_id()).groupBy(
            *lane_counts_df.drop("lanes").columns
        )
        max_partitions_per_key.append(
            values(
                grouped_by_key.agg(F.count_distinct("task").alias("tasks")), "tasks"
            )[-1][0]
        )
        return salted_df

    monkeypatch.setattr(module, lane_size, 1)
    monkeypatch.setattr(module, "deal_to_lanes", salt_and_count_partitions)
    assert_same_rows(get_all_jobs()[name](spark, medium_dir).toArrow(), expected)
    assert max(max_partitions_per_key) >= 3


def test_all_jobs_return_no_rows_for_empty_inputs(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    jobs = get_all_jobs()
    with ThreadPoolExecutor(6) as pool:
        counts = pool.map(lambda job: job(spark, data_dir).count(), jobs.values())
    assert dict(zip(jobs, counts)) == dict.fromkeys(jobs, 0)
