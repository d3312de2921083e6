"""Tests for source mixing targets, training positions and ordering. The inline texts are synthetic."""

import math

import pytest

from routeloom.llm.curriculum import (
    SCHEDULE_SCHEMA,
    apply_mix_plan,
    add_parquet_row_index,
    plan_mix,
)
from routeloom.llm.queries import source_mix
from tests.comparison import group_rows, records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_documents_df,
    make_documents,
    generate_text,
    read_rows,
    words,
    write_documents,
)


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def test_source_mix_meets_redistributed_targets_and_is_deterministic(
    spark, medium_dir, tmp_path
):
    rows = (
        read_rows(medium_dir)
        + make_documents(EDGE_CASE_TEXTS, None, 5_000)
        + make_documents([None, ""], "Zero", 6_000)
    )
    rows += [
        document(7_000 + n, generate_text(n), source)
        for n, source in enumerate(["", "Ａ", "\U0001f600"] * 9)
    ]
    data_dir = write_documents(tmp_path, rows)
    mix = records(source_mix(spark, data_dir))

    assert {row["doc_id"]: row["size"] for row in mix} == {
        row["doc_id"]: len(words(row["text"])) for row in rows
    }
    rows_by_source = {
        source: source_rows
        for (source,), source_rows in group_rows(mix, "source").items()
    }
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert all(
        row["taken"] == row["size"] * len(row["positions"]) <= 2 * row["size"]
        for row in mix
    )

    first_positions = [min(row["positions"], default=2) for row in mix]
    assert first_positions == sorted(first_positions)
    write_documents(tmp_path, rows[::-1])
    assert records(source_mix(spark, data_dir)) == mix


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    knots = {
        "flat": [(0.0, 1.0), (1.0, 1.0)],
        "rising": [(0.0, 0.0), (1.0, 2.0)],
        None: [(0.0, 0.0), (0.5, 0.0), (0.5, 2.0), (1.0, 2.0)],
    }
    inverse_cdfs = {
        "flat": lambda quantile: quantile,
        "rising": math.sqrt,
        None: lambda quantile: (1 + quantile) / 2,
    }
    rows = [
        document(n, generate_text(n, 10), [*knots, "unscheduled"][n % 4])
        for n in range(80)
    ]
    plan_df = plan_mix(
        make_documents_df(spark, rows),
        spark.createDataFrame(list(knots.items()), SCHEDULE_SCHEMA),
        0.75,
    )
    for (source,), source_rows in group_rows(records(plan_df), "source").items():
        expected = [
            inverse_cdfs[source]((n + 0.5) / 20) for n in range(20) if source in knots
        ]
        assert sorted(
            position for row in source_rows for position in row["positions"]
        ) == pytest.approx(expected)


def test_documents_are_upsampled_and_written_in_order_with_columns_preserved(
    spark, tmp_path
):
    rows = [
        *make_documents([generate_text(n) for n in range(30)]),
        document(None, generate_text(-5)),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0], document(99, None)])
    plan_df = plan_mix(
        docs_df,
        spark.createDataFrame([("web", [(0.0, 1.0), (1.0, 3.0)])], SCHEDULE_SCHEMA),
        2,
        2,
    )
    ordered_df = apply_mix_plan(docs_df, plan_df, "moment")

    assert ordered_df.columns == [*docs_df.columns, "moment"]
    assert values(ordered_df.drop("moment")) == values(
        make_documents_df(spark, rows * 2)
    )
    ordered_df.write.option("maxRecordsPerFile", 7).parquet(str(tmp_path / "mix"))
    written_rows = values(
        add_parquet_row_index(spark.read.parquet(str(tmp_path / "mix")), "step"),
        "moment",
        "step",
    )
    assert [step for _, step in written_rows] == list(range(62))
    assert values(add_parquet_row_index(docs_df, "step"), "step") == [(None,)] * 33


@pytest.mark.parametrize(
    "schedules", [[[(1.0, 1.0), (0.0, 1.0)]], [[(0.0, -1.0), (1.0, 1.0)]], [[], []]]
)
def test_rejects_invalid_schedules(spark, schedules):
    schedules_df = spark.createDataFrame(
        [("web", knots) for knots in schedules], SCHEDULE_SCHEMA
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        plan_mix(make_documents_df(spark, make_documents(["word"])), schedules_df)
