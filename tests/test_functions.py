"""Single-column expressions: parsing, ZIPs, duration, speed, calendar features."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.functions import (
    day_of_week,
    duration_minutes,
    hour_of_day,
    normalize_zip,
    parse_instant_text,
    speed_mph,
    weekday_name,
)

D = dt.datetime


def one_column(spark, values, data_type, expression):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", data_type)]))
    return [row[0] for row in df.select(expression(F.col("x")).alias("y")).collect()]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-01T05:46:29", D(2025, 3, 1, 5, 46, 29)),
        ("2025-03-01 05:46:29", D(2025, 3, 1, 5, 46, 29)),
        ("2025-03-01T05:46:29.123", D(2025, 3, 1, 5, 46, 29, 123000)),
        ("2025-03-01 05:46:29.123456", D(2025, 3, 1, 5, 46, 29, 123456)),
        ("2025-03-01T05:46:29Z", D(2025, 3, 1, 5, 46, 29)),
        ("2025-03-01T05:46:29+05:30", D(2025, 3, 1, 0, 16, 29)),
        ("2025-03-01T05:46:29-04:00", D(2025, 3, 1, 9, 46, 29)),
        ("2023-01-01T10:00:00.000+07:00", D(2023, 1, 1, 3, 0, 0)),
        ("2025-03-01", D(2025, 3, 1)),
        ("2025-3-1", D(2025, 3, 1)),
        ("2025-03-01 10:15", D(2025, 3, 1, 10, 15)),
        ("  2025-03-01T10:00:00 ", D(2025, 3, 1, 10, 0)),
        ("2025", D(2025, 1, 1)),
        ("2025-03", D(2025, 3, 1)),
        ("+2025-03-01", D(2025, 3, 1)),
        ("\t2025-03-01\n", D(2025, 3, 1)),
        ("2025-03-01T10", D(2025, 3, 1, 10)),
        ("2025-03-01 5:6", D(2025, 3, 1, 5, 6)),
        ("2025-03-01 5:6:7", D(2025, 3, 1, 5, 6, 7)),
        ("2025-03-01T10:00:00.123456789", D(2025, 3, 1, 10, 0, 0, 123456)),
        ("2025-03-01T10:00:00-4", D(2025, 3, 1, 14)),
        ("2025-03-01T10:00:00UTC+3", D(2025, 3, 1, 7)),
        ("2025-03-01 10:00:00 UTC", D(2025, 3, 1, 10)),
        ("2025-03-01T10:00:00 Europe/Paris", D(2025, 3, 1, 9)),
    ],
)
def test_valid_instant_text(utc, text, expected):
    assert one_column(utc, [text], T.StringType(), parse_instant_text) == [expected]


@pytest.mark.parametrize(
    "text",
    [
        "not-a-time", "N/A", "pending", "", "junk", "03/01/2025 06:53", "01/02/2023 10:00",
        "2025-02-30 08:15:00", "2023-02-30 00:00:00", "2025-04-31", "2025-13-01", "2025-00-10",
        "0000-00-00 00:00:00", "2025-03-01T25:00:00", "2025-03-01  10:00:00", "2025-03-01t10:00:00",
        "2025-03-01T10:00:00z", "2025-03-01T10:00Z", "2025-03-01T10:00+01:00", "1234567-03-01", "T10:30",
        " T10:30", "10", "250-01-01", None,
    ],
)
def test_invalid_instant_text_is_null(utc, text):
    assert one_column(utc, [text], T.StringType(), parse_instant_text) == [None]


def test_years_beyond_four_digits_and_before_christ(utc):
    years = one_column(utc, ["12025-03-01", "123456-03-01", "-0044-03-15"], T.StringType(),
                       lambda x: F.year(parse_instant_text(x)))
    assert years == [12025, 123456, -44]


def test_time_alone_means_today(utc):
    same = one_column(utc, ["10:30", "9:05:07"], T.StringType(),
                      lambda x: F.datediff(F.current_date(), parse_instant_text(x)))
    assert set(same) <= {0, 1}
    times = one_column(utc, ["10:30", "9:05:07"], T.StringType(),
                       lambda x: F.date_format(parse_instant_text(x), "HH:mm:ss"))
    assert times == ["10:30:00", "09:05:07"]


def test_invalid_text_is_null_with_ansi_on_and_off(spark):
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert one_column(spark, ["junk", "2025-02-30"], T.StringType(), parse_instant_text) == [None, None]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_wall_time_follows_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-01T10:00:00",)], "x string")
        epoch = df.select(F.unix_seconds(parse_instant_text(F.col("x")))).first()[0]
        assert epoch == int(dt.datetime(2025, 3, 1, 15, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("60614.0", "60614"), ("00042.0000", "00042"), ("000", "000"),
        ("06616.00", "06616"), (" 11096 ", "11096"), ("7", "7"), ("  10001  ", "10001"),
        ("ABC12", None), ("", None), (None, None), ("12.34", None), ("10245.37", None),
        ("10001-1234", None), ("-1", None), ("10.", None), (".0", None), ("\t10001", None),
        ("10001\n", None), ("１１０９６", None), ("zip", None), ("1 2", None),
    ],
)
def test_zip_text(spark, text, expected):
    assert one_column(spark, [text], T.StringType(), normalize_zip) == [expected]


def test_zip_numbers(spark):
    integers = one_column(spark, [6616, 0, -1, 2134, None], T.IntegerType(), normalize_zip)
    assert integers == ["6616", "0", None, "2134", None]
    doubles = one_column(
        spark,
        [11247.0, 10001.0, 11247.5, 1.2e7, float("nan"), -1.0, float("inf"), None],
        T.DoubleType(),
        normalize_zip,
    )
    assert doubles == ["11247", "10001", None, None, None, None, None, None]


def durations(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    return [row[0] for row in df.select(duration_minutes(F.col("a"), F.col("b"))).collect()]


def test_duration_minutes(utc):
    ten = D(2023, 1, 1, 10, 0)
    pairs = [
        (ten, D(2023, 1, 1, 10, 30)),
        (ten, ten),
        (D(2023, 1, 1, 10, 30), ten),
        (D(2023, 1, 1, 10, 0, 0, 100000), D(2023, 1, 1, 10, 0, 0, 900000)),
        (D(2023, 1, 1, 10, 0, 0, 900000), D(2023, 1, 1, 10, 0, 1, 100000)),
        (None, ten),
        (ten, None),
    ]
    assert durations(utc, pairs) == [30.0, 0.0, -30.0, 0.0, 1 / 60, None, None]


def test_duration_rounds_toward_zero_before_1970(utc):
    pairs = [
        (D(1969, 12, 31, 23, 59, 59, 500000), D(1970, 1, 1, 0, 0, 0, 500000)),
        (D(1969, 12, 31, 23, 59, 58, 500000), D(1970, 1, 1)),
    ]
    assert durations(utc, pairs) == [0.0, 1 / 60]


def test_speed_mph(spark):
    df = spark.createDataFrame(
        [(10.0, 30.0), (10.0, 0.0), (10.0, -30.0), (None, 30.0), (10.0, None),
         (float("nan"), 30.0), (-10.0, 30.0), (float("inf"), 30.0)],
        "d double, m double",
    )
    got = [row[0] for row in df.select(speed_mph(F.col("d"), F.col("m"))).collect()]
    assert got[:5] == [20.0, None, -20.0, None, None]
    assert got[5] != got[5]
    assert got[6] == -20.0
    assert got[7] == float("inf")


def test_hour_and_weekday(utc):
    df = utc.createDataFrame([(D(2023, 1, 1, 14, 30),), (D(2023, 1, 1, 0, 0),), (D(2023, 1, 7, 23, 59),), (None,)],
                             "t timestamp")
    got = [tuple(r) for r in df.select(hour_of_day(F.col("t")), day_of_week(F.col("t"))).collect()]
    assert got == [(14, 1), (0, 1), (23, 7), (None, None)]


def test_weekday_names(spark):
    names = one_column(spark, [1, 2, 3, 4, 5, 6, 7, 0, 8, -1, None], T.LongType(), weekday_name)
    assert names == ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
                     None, None, None, None]


def test_weekday_names_never_raise_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert one_column(spark, [0, 9, 2**40], T.LongType(), weekday_name) == [None, None, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_typed_instants_pass_through_parsing(utc):
    from tripforge.operators import parse_timestamps

    df = utc.createDataFrame(
        [(D(2023, 1, 1, 10, 0, 0, 250000), D(2023, 1, 1, 10, 30)), (None, None)],
        "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp",
    )
    rows = [tuple(r) for r in parse_timestamps(df).collect()]
    assert rows == [(D(2023, 1, 1, 10, 0, 0, 250000), D(2023, 1, 1, 10, 30)), (None, None)]


def test_durations_follow_the_session_zone_across_clock_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2023-03-12T01:50:00", "2023-03-12T03:10:00"), ("2023-11-05T01:50:00", "2023-11-05T01:10:00")],
            "a string, b string",
        )
        got = [r[0] for r in df.select(
            duration_minutes(parse_instant_text(F.col("a")), parse_instant_text(F.col("b")))).collect()]
        assert got == [20.0, -40.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekday_names_of_text_numbers(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert one_column(spark, ["3", "x", "", None], T.StringType(), weekday_name) == ["Tuesday", None, None, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
