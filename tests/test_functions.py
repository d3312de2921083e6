"""Tests for column expressions."""

import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeloom.functions import geo, text, times
from routeloom.functions.wire import encode_messages
from tests.comparison import records
from tests.inputs import at
from tests.realtime_schema import FeedMessage

POINT_TYPE = "struct<lon: double, lat: double>"


@pytest.fixture
def check(spark):
    """Assert that an expression of column ``x`` maps each input to its expected value."""

    def assert_cases(expression, cases, sql_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        df = spark.createDataFrame(
            [(input_value,) for input_value, _ in cases], f"x {sql_type}"
        ).coalesce(1)
        actual = [row["y"] for row in records(df.select(expression.alias("y")))]
        assert [
            (input_value, result) for (input_value, _), result in zip(cases, actual)
        ] == cases

    return assert_cases


def expect_nulls(*inputs):
    return dict.fromkeys(inputs)


def test_parse_integer_accepts_only_in_range_digits_with_optional_sign(check):
    valid = {"0100": 100, " +7 ": 7, "-2147483648": -(2**31)}
    invalid = expect_nulls(
        "2147483648", "1.0", "1,5", "", "-", "7\n", "\t7", "٣", "1 2", None
    )
    check(text.parse_integer("x", "int"), valid | invalid)


def test_parse_double_rejects_exponents_and_special_values(check):
    invalid = expect_nulls("1e3", "NaN", "Infinity", ".5", "5.", "1d", "9" * 400)
    check(text.parse_double("x"), {" -0.25 ": -0.25, "3": 3.0} | invalid)


def test_parse_timestamp_applies_offset_and_defaults_to_utc(check):
    noon = datetime(2024, 4, 8, 12, tzinfo=UTC)
    valid = {
        " 2024-04-08T12:00:00 ": noon,
        "2024-04-08T12:00:00Z": noon,
        "2024-04-08T14:00:00.25+02:00": noon.replace(microsecond=250_000),
        "2024-04-08T12:00:00.1234569": noon.replace(microsecond=123_456),
    }
    invalid = expect_nulls(
        "2024-04-08",
        "2024-04-08 12:00:00",
        "2024-02-30T12:00:00",
        "2024-04-08T24:00:00",
    )
    check(text.parse_timestamp("x"), valid | invalid)
    check(times.to_epoch("x"), {"2017-03-06T09:30:00.9Z": 1488792600, "soon": None})


def test_parse_compact_date_rejects_invalid_dates(check):
    cases = {20240229: date(2024, 2, 29)} | expect_nulls(
        20230229, 20241301, 2024011, 202401011
    )
    check(text.parse_compact_date("x"), cases, "int")


def test_format_plain_decimal_avoids_scientific_notation(check):
    check(
        text.format_plain_decimal("x"),
        {43.46: "43.46", -0.00012: "-0.00012", 1.5e7: "15000000"},
        "double",
    )


def test_make_id_returns_null_if_any_part_is_null(check):
    check(
        text.make_id("trip_update", "x", F.lit(9)),
        {"N2": "trip_update_N2_9", None: None},
    )


def test_service_times_can_exceed_24_hours(check):
    valid = {"7:05": 25500, " 07:05:09 ": 25509, "25:10:00": 90600}
    invalid = expect_nulls("7:5", "07:60", "100:00", "7", "#REF!", "07:05:", None)
    check(times.parse_service_time("x"), valid | invalid)
    formatted = {
        0: "00:00:00",
        25509: "07:05:09",
        90600: "25:10:00",
        360_610: "100:10:10",
        None: None,
    }
    check(times.format_service_time("x"), formatted, "int")


def test_service_time_format_and_parse_round_trip(spark):
    round_tripped = times.parse_service_time(times.format_service_time("id"))
    assert (
        spark.range(100 * 3600).filter(~round_tripped.eqNullSafe(F.col("id"))).isEmpty()
    )


def test_add_offset_wraps_at_midnight_only_when_enabled(check):
    check(times.add_offset("x", F.lit(1200)), {85800: 87000}, "int")
    check(times.add_offset("x", F.lit(1200), wrap=True), {85800: 600}, "int")


def test_times_before_6am_use_previous_service_date(check):
    check(
        times.service_date("x"),
        {at(21599.9): date(2017, 3, 5), at(21600): date(2017, 3, 6)},
        "timestamp",
    )
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    check(
        times.second_of_day("x"), {at(34200.7): 34200, before_1970: 86399}, "timestamp"
    )


@pytest.mark.parametrize(
    ("compat", "weekdays"), [(False, [0, 6, 6]), (True, [0, 0, -1])]
)
def test_events_after_midnight_use_previous_service_weekday(check, compat, weekdays):
    sunday = F.lit(at(-3600))
    check(
        times.service_weekday(sunday, "x", compat),
        zip([86399, 86400, 86401], weekdays),
        "int",
    )


def test_unknown_time_zones_are_null(check):
    check(
        times.valid_timezone_or_null("x"),
        {"Europe/Lisbon": "Europe/Lisbon", "Mars/Olympus": None, "": None},
    )


def test_is_valid_point_requires_in_range_coordinates_and_rejects_origin(check):
    valid = [(180.0, -90.0), (0.0, 1.0)]
    invalid = [(0.0, 0.0), (181.0, 0.0), (1.0, None), (math.nan, 1.0)]
    cases = [(p, True) for p in valid] + [(p, False) for p in invalid]
    check(geo.is_valid_point("x.lon", "x.lat"), cases, POINT_TYPE)


def test_point_distance_in_default_and_compat_modes(check):
    origin = geo.point(F.lit(-3.8), F.lit(43.46))
    east, antipode = (-3.799, 43.46), (176.2, -43.46)
    default_cases = [
        (east, pytest.approx(80.7, abs=0.05)),
        (antipode, pytest.approx(20_015_114, abs=1)),
        (None, None),
    ]
    check(geo.point_distance(origin, "x"), default_cases, POINT_TYPE)
    compat_cases = [(east, pytest.approx(111.6, abs=0.05)), (antipode, 0)]
    check(geo.point_distance(origin, "x", compat=True), compat_cases, POINT_TYPE)


def test_distance_to_segment_clamps_to_endpoints(check):
    start = geo.point(F.lit(1.0), F.lit(0.0))
    end = geo.point(F.lit(1.01), F.lit(0.0))
    metres = pytest.approx(111.2, abs=0.05)
    check(
        geo.distance_to_segment("x", start, end),
        [((1.005, 0.001), metres), ((1.011, 0.0), metres)],
        POINT_TYPE,
    )
    check(
        geo.distance_to_segment("x", start, start), [((1.0, 0.001), metres)], POINT_TYPE
    )


def test_line_merge_requires_contiguous_lines(check):
    a, b, c = (1.0, 2.0), (1.5, 2.0), (-0.00001, 3.0)
    merged_wkt = (
        "LINESTRING(1.0000000 2.0000000, 1.5000000 2.0000000, -0.0000100 3.0000000)"
    )
    cases = [([[a, b], [b, c]], merged_wkt), ([[a, b], [c, b]], None)]
    check(geo.line_wkt(geo.line_merge("x")), cases, f"array<array<{POINT_TYPE}>>")
    last_point_wkt = geo.point_wkt(geo.line_endpoints(geo.line_reverse("x"))[0])
    check(
        last_point_wkt,
        [([a, b], "POINT(1.5000000 2.0000000)"), ([], None)],
        f"array<{POINT_TYPE}>",
    )


def message_strategy(**fields):
    return st.fixed_dictionaries(
        {name: st.none() | strategy for name, strategy in fields.items()}
    )


_TEXT = st.text(max_size=5) | st.just("é" * 9000)
_STOP_TIME = message_strategy(
    stop_id=_TEXT, arrival=message_strategy(time=st.integers(-(2**63), 2**63 - 1))
)
_ENTITY = message_strategy(
    vehicle=message_strategy(
        position=message_strategy(speed=st.floats(width=32, allow_nan=False))
    ),
    trip_update=message_strategy(stop_time_update=st.lists(_STOP_TIME, max_size=2)),
    id=_TEXT,
)
_STOP_TIME_TYPE = pa.struct(
    {"stop_id": pa.string(), "arrival": pa.struct({"time": pa.int64()})}
)
_ENTITY_TYPE = pa.struct(
    {
        "vehicle": pa.struct({"position": pa.struct({"speed": pa.float32()})}),
        "trip_update": pa.struct({"stop_time_update": pa.list_(_STOP_TIME_TYPE)}),
        "id": pa.string(),
    }
)


@settings(deadline=None, database=None)
@given(
    st.lists(message_strategy(entity=st.lists(_ENTITY, max_size=3)), max_size=4),
    st.integers(0, 1),
)
def test_encode_messages_matches_protobuf_library(messages, offset):
    column = pa.array(messages, pa.struct({"entity": pa.list_(_ENTITY_TYPE)}))[offset:]
    expected = [
        FeedMessage(**message).SerializeToString() for message in messages[offset:]
    ]
    assert encode_messages(column, "FeedMessage").to_pylist() == expected
