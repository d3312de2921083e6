"""Bucketed time series operators match a single sequential pass over each key."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from routeloom.operators import series
from tests.comparison import values
from tests.inputs import at


@pytest.fixture(scope="module")
def readings():
    """Return ordered (seconds, level) readings per key, with gaps below, at and above ten seconds."""
    rng = random.Random(8)
    gaps = [0.5, 3, 10, 10.000001, 45, 200]
    levels = [None, 0, 1, 2]
    return {
        key: list(
            zip(
                accumulate(rng.choices(gaps, [9, 9, 9, 1, 1, 1], k=400)),
                rng.choices(levels, [1, 1, 30, 3], k=400),
            )
        )
        for key in "ab"
    }


@pytest.fixture
def frame(spark, readings):
    rows = [
        (key, at(seconds), level)
        for key, timeline in readings.items()
        for seconds, level in timeline
    ]
    return spark.createDataFrame(rows, "key string, time timestamp, level int")


@pytest.mark.parametrize("bucket_sec", [4, 30, 3600])
def test_runs_are_independent_of_bucket_boundaries(frame, readings, bucket_sec):
    expected_runs = []
    for key, timeline in readings.items():
        previous_at, previous_level = None, None
        for seconds, level in timeline:
            if level:
                if (
                    not previous_level
                    or level > previous_level
                    or (at(seconds) - previous_at).total_seconds() > 10
                ):
                    expected_runs.append((key, []))
                expected_runs[-1][1].append((at(seconds), level))
            previous_at, previous_level = at(seconds), level

    runs_df = series.find_runs(
        frame,
        ["key"],
        "time",
        10,
        member=F.col("level") > 0,
        compare=["level"],
        restarts=F.col("level") > F.col("previous.level"),
        measures={"total": (F.sum, "level")},
        bucket_sec=bucket_sec,
    )
    assert values(runs_df) == [
        (key, run[0][0], run[-1][0], len(run), sum(v for _, v in run))
        for key, run in expected_runs
    ]
    attached_df = series.attach_runs(frame, runs_df, ["key"], "time", bucket_sec)
    assert values(attached_df, "key", "time", "started_at") == [
        (key, t, run[0][0]) for key, run in expected_runs for t, _ in run
    ]


def test_adjacent_times_span_empty_buckets(frame, readings):
    expected = []
    for key, timeline in readings.items():
        timestamps = [at(seconds) for seconds, _ in timeline]
        expected += [
            (key, *times)
            for times in zip(timestamps, [None, *timestamps], [*timestamps[1:], None])
        ]
    adjacent_df = series.with_adjacent_times(frame, ["key"], "time", bucket_sec=20)
    assert values(adjacent_df, "key", "time", "previous_at", "next_at") == expected


def test_row_numbers_are_consecutive_across_buckets(frame, readings):
    numbered_df = series.number_rows(
        frame, ["key"], F.floor(F.unix_seconds("time") / 60), ["time"], "n"
    )
    assert values(numbered_df, "key", "time", "n") == [
        (key, at(seconds), n)
        for key, timeline in readings.items()
        for n, (seconds, _) in enumerate(timeline, 1)
    ]
