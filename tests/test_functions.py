"""Test column functions on hand-picked values."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pedalpulse.functions import geo, labels, text, times, user_defined
from pedalpulse.operators.records import create_local_dataframe
from tests.support.compare import assert_rows, collect_rows
from tests.support.plans import get_physical_plan, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Check a function against a mapping of inputs to results, with and without ANSI casts."""

    def assert_cases(func, cases, input_type="string"):
        input_df = create_local_dataframe(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        # Shuffle so the optimizer cannot evaluate the local rows up front and bypass codegen.
        result_df = input_df.repartition(1).select("value", func(F.col("value")))
        assert_rows(result_df, cases.items())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_parse_minute(check):
    invalid = [
        *(
            None,
            "",
            "junk",
            "8/31/2014",
            "8/31/14 8:05",
            "2014-08-31 08:05",
            "008/31/2014 8:05",
        ),
        *(
            "2/29/2014 1:00",
            "0/1/2014 1:00",
            "8/0/2014 1:00",
            "1/1/0000 1:00",
            "8/31/2014 24:00",
        ),
        *("8/31/2014 8:5", "8/31/2014 8:60", "8/31/2014 8:05:00", "8/31/2014  8:05"),
        *(" 8/31/2014 8:05", "8/31/2014 8:05\n", "٨/31/2014 8:05"),
    ]
    valid = {
        "8/31/2014 22:31": dt.datetime(2014, 8, 31, 22, 31),
        "08/06/2014 09:05": dt.datetime(2014, 8, 6, 9, 5),
        "2/29/2016 0:00": dt.datetime(2016, 2, 29),
        "12/31/1969 23:59": dt.datetime(1969, 12, 31, 23, 59),
        "12/31/9999 23:59": dt.datetime(9999, 12, 31, 23, 59),
    }
    check(times.parse_minute, valid | dict.fromkeys(invalid))


def test_parse_day_accepts_only_listed_date_strings(check):
    day = dt.date(2013, 8, 6)
    assert times.list_date_strings(day) == [
        "08/06/2013",
        "08/6/2013",
        "8/06/2013",
        "8/6/2013",
    ]
    invalid = dict.fromkeys(
        [None, "", "2013-08-06", "2/30/2013", "8/6/2013 0:00", "8/6/13"]
    )
    check(times.parse_day, dict.fromkeys(times.list_date_strings(day), day) | invalid)


def test_parse_epoch_micros_truncates_to_milliseconds(check):
    valid = {
        "1476000000123999": dt.datetime(2016, 10, 9, 8, 0, 0, 123000),
        "0": dt.datetime(1970, 1, 1),
        "9" * 17: dt.datetime(5138, 11, 16, 9, 46, 39, 999000),
    }
    invalid = dict.fromkeys([None, "", "-1", "+1", " 1", "1\n", "1.0", "1" * 18])
    check(times.parse_epoch_micros, valid | invalid)


def test_parse_iso_instant_requires_utc_offset(check):
    noon = dt.datetime(2016, 10, 7, 12)
    valid = {
        "2016-10-07T12:00:00Z": noon,
        "2016-10-07T14:00:00+02:00": noon,
        "2016-10-07T05:00:00-0700": noon,
        "2016-10-07T14:00+02": noon,
        "20161007T120000Z": noon,
        "2016-10-07T12:00:00,5Z": noon.replace(microsecond=500000),
        "2016-10-07T12:00:00.1234567Z": noon.replace(microsecond=123456),
    }
    invalid = [
        *(
            None,
            "",
            "now",
            "2016",
            "2016-10-07",
            "2016-10-07T12:00:00",
            "2016-10-07T12:00:00 PST",
        ),
        *("2016-02-30T12:00:00Z", "2016-10-07T25:00:00Z", "2016-10-07T12:00:00+99:00"),
    ]
    check(times.parse_iso_instant, valid | dict.fromkeys(invalid))


def test_calendar_parts_use_utc_before_and_after_epoch(check):
    def extract_parts(time):
        day = times.utc_day(time)
        hour = times.utc_hour(time)
        return F.struct(
            day, hour, times.is_weekend(time), times.floor_time(time, times.HOUR)
        )

    timestamps = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 500),
        dt.datetime(2014, 8, 31, 23, 30),
    ]
    cases = {
        ts: (ts.date(), 23, ts.weekday() > 4, dt.datetime(*ts.timetuple()[:4]))
        for ts in timestamps
    }
    check(extract_parts, cases, "timestamp")


def test_parse_integer(check):
    valid = {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid = dict.fromkeys([None, "", " 7", "7.0", "1e2", "12 min", "2147483648"])
    check(lambda value: text.parse_integer(value, "int"), valid | invalid)


def test_parse_decimal(check):
    valid = {"100": 100.0, "1e2": 100.0, "-.5": -0.5, "+5.": 5.0, "1E-2": 0.01}
    invalid = [
        None,
        "",
        ".",
        " 1",
        "21,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1e",
    ]
    check(text.parse_decimal, valid | dict.fromkeys(invalid))


def test_case_is_ignored_for_ascii_letters_only(check):
    cases = {
        "lock": True,
        "LoCK": True,
        "lock ": False,
        "loc\u212a": False,
        "": False,
        None: None,
    }
    check(lambda value: text.equals_ignoring_case(value, "Lock"), cases)


def test_first_matching_rule_wins(check):
    def classify(value):
        return labels.first_match(
            [(value > 10, "large"), (value > 0, "small")], default="other"
        )

    check(classify, {11: "large", 1: "small", 0: "other", None: "other"}, "int")
    check(lambda value: labels.first_match([], default=value), {1: 1}, "int")


@pytest.mark.parametrize(
    ("positions", "metres"),
    [
        ((0.0, 0.0, 0.0, 1.0), 111_194.93),
        ((37.33, -121.90, 37.78, -122.39), 66_102.19),
        ((37.78, -122.39, 37.33, -121.90), 66_102.19),
        ((0.0, 0.0, 0.0, 180.0), 20_015_086.80),
        ((37.5, -122.0, 37.5, -122.0), 0.0),
        ((None, 0.0, 0.0, 1.0), None),
        ((0.0, math.nan, 0.0, 1.0), None),
        ((0.0, 0.0, -math.inf, 1.0), None),
    ],
)
def test_distance_as_column_and_in_sql(spark, positions, metres):
    geo.register_distance(spark)
    df = create_local_dataframe(
        spark, [positions], "a double, b double, c double, `d.e` double"
    )
    result_df = df.select(
        geo.great_circle_m("a", "b", "c", "d.e"), F.expr("distance(a, b, c, `d.e`)")
    )
    assert collect_rows(result_df) == [pytest.approx((metres, metres), abs=0.01)]


def test_distance_matches_chord_length_formula(spark):
    def to_unit_vector(lat, lon):
        lat_rad = math.radians(lat)
        lon_rad = math.radians(lon)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    rng = random.Random(7)
    pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180) * 2) for _ in range(500)
    ]
    chords = [
        math.dist(to_unit_vector(*pair[:2]), to_unit_vector(*pair[2:]))
        for pair in pairs
    ]
    arcs = [2 * geo.EARTH_RADIUS_M * math.asin(chord / 2) for chord in chords]
    df = create_local_dataframe(spark, pairs, "a double, b double, c double, d double")
    assert_rows(df.select(geo.great_circle_m(*df.columns)), zip(arcs), ordered=True)


def test_scalar_udf_skips_missing_values(spark):
    # The large id would lose precision if the null caused the column to be coerced to float.
    df = create_local_dataframe(
        spark,
        [(2**62 + 1, 2.0), (None, 2.0), (3, math.nan)],
        "number long, factor double",
    )
    format_udf = user_defined.scalar_function(
        lambda n, factor: f"{n}x{factor:.0f}", "string"
    )
    result_df = df.select(format_udf("number", "factor"))
    assert_rows(result_df, [(f"{2**62 + 1}x2",), (None,), (None,)])


def test_vectorized_udf_runs_once_per_batch_and_skips_missing_values(spark):
    rows = [(2**62 + 1, 2.0), (None, 2.0), (3, math.nan), (4, None), (5, 1.0)]
    df = create_local_dataframe(spark, rows, "number long, factor double").coalesce(1)
    add_batch_size_udf = user_defined.vectorized_function(
        lambda n, _: n + len(n), "long"
    )
    result_df = df.select(add_batch_size_udf("number", "factor"))
    assert_rows(result_df, zip([2**62 + 3, None, None, None, 7]), ordered=True)
    nan_udf = user_defined.vectorized_function(
        lambda factor: factor * math.nan, "double"
    )
    for input_df in (df, df.where("factor IS NULL")):
        assert_rows(input_df.select(nan_udf("factor")).distinct(), [(None,)])


def test_registered_udfs_are_callable_by_name(spark):
    user_defined.register_scalar_udf(spark, "in_python", lambda x: x * x, "long")
    user_defined.register_sql_udf(spark, "in_sql", {"x": "bigint"}, "bigint", "x * x")
    df = create_local_dataframe(spark, [(2**31 - 1,), (-4,), (None,)], "x int")
    squares = [((2**31 - 1) ** 2,), (16,), (None,)]
    for name in ("in_python", "in_sql"):
        assert_rows(df.select(F.call_function(name, "x")), squares)
        assert_rows(spark.sql(f"SELECT {name}(x) FROM {{rows}}", rows=df), squares)
    assert "Python" not in get_physical_plan(spark.range(3).selectExpr("in_sql(id)"))
