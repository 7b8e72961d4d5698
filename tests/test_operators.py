"""DataFrame transforms on small hand-built trips: cleaning, rules, aggregates, report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, spark_rows
from tripforge.operators import (
    add_weekday_name,
    aggregate_trips,
    audit_clean_trips,
    clean_trips,
    defect_counts,
    enrich_trips,
    quality_filter,
    rejected_trip_counts,
    rejected_trips,
    round_metrics,
    sort_by_weekday,
    trip_quality_flags,
    weekday_report,
)
from tripforge.schema import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, REPORT_COLUMNS

D = dt.datetime

RAW_TYPED = (
    "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, pickup_zip string, "
    "dropoff_zip string, trip_distance double, fare_amount double"
)
RAW_TEXT = (
    "trip_id bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, pickup_zip string, "
    "dropoff_zip string, trip_distance double, fare_amount double, ingested_at timestamp"
)


def day(h, m, d=1):
    return D(2023, 1, d, h, m)


@pytest.fixture()
def dirty_raw(utc):
    """Six invented raw trips on Sunday 2023-01-01; the second and the last are valid."""
    return utc.createDataFrame(
        [
            (day(7, 5), day(7, 5), "60614", "60657", 1.2, 9.0),
            (day(8, 0), day(8, 12), "60601.0", "60611.00", 3.0, 14.25),
            (day(9, 40), day(9, 55), "60622", None, 2.1, -14.0),
            (day(16, 1), day(16, 9), "60607", "60605", -0.4, 7.75),
            (day(18, 30), day(18, 2), "60616", "60608", 6.6, 21.0),
            (day(23, 10), day(23, 58), "60666", "60610", 18.0, 44.5),
        ],
        RAW_TYPED,
    )


@pytest.fixture()
def clean_sample(utc):
    """Invented cleaned trips on a Tuesday, a Sunday and twice on a Monday."""
    return utc.createDataFrame(
        [
            (day(6, 0, 3), day(6, 20, 3), "60614", "60657", 4.0, 13.0, 20.0, 12.0, 6, 3),
            (day(20, 0), day(20, 10), "60601", "60611", 1.5, 8.0, 10.0, 9.0, 20, 1),
            (day(9, 15, 2), day(10, 15, 2), "60666", "60610", 21.0, 52.0, 60.0, 21.0, 9, 2),
            (day(17, 0, 2), day(17, 6, 2), "60622", "60622", 0.7, 6.5, 6.0, 7.0, 17, 2),
        ],
        CLEAN_TRIP_SCHEMA,
    )


def test_dirty_trips_keep_two_rows(dirty_raw):
    clean = clean_trips(dirty_raw)
    assert clean.columns == list(CLEAN_TRIP_COLUMNS)
    rows = spark_rows(clean)
    assert_same_rows(rows, [
        (day(8, 0), day(8, 12), "60601", "60611", 3.0, 14.25, 12.0, 15.0, 8, 1),
        (day(23, 10), day(23, 58), "60666", "60610", 18.0, 44.5, 48.0, 22.5, 23, 1),
    ])


def test_dirty_trips_report(dirty_raw):
    rows = spark_rows(weekday_report(clean_trips(dirty_raw)))
    assert rows == [(1, "Sunday", 2, 58.75, 10.5, 29.38, 18.75)]


def test_clean_sample_report_is_sorted(clean_sample):
    report = weekday_report(clean_sample)
    assert report.columns == list(REPORT_COLUMNS)
    assert spark_rows(report) == [
        (1, "Sunday", 1, 8.0, 1.5, 8.0, 9.0),
        (2, "Monday", 2, 58.5, 10.85, 29.25, 14.0),
        (3, "Tuesday", 1, 13.0, 4.0, 13.0, 12.0),
    ]


def test_text_end_to_end(utc):
    raw = utc.createDataFrame(
        [
            (41, "2023-01-03 08:00:00", "2023-01-03T08:20:00Z", " 60614", "60657.0", 5.0, 16.0, None),
            (42, "2023-01-03T09:00:00.500", "2023-01-03T09:10:00.100", "x", None, 2.0, 9.0, None),
            (43, "2023-01-06T22:00:00", "2023-01-06T22:40:00", "60666", "60610", 14.0, 38.5, None),
            (44, "2023-01-06T22:00:00", "pending", "60666", "60610", 14.0, 38.5, None),
        ],
        RAW_TEXT,
    )
    assert spark_rows(weekday_report(clean_trips(raw))) == [
        (3, "Tuesday", 2, 25.0, 3.5, 12.5, 13.5),
        (6, "Friday", 1, 38.5, 14.0, 38.5, 21.0),
    ]


def test_offset_start_lands_on_its_utc_weekday(utc):
    # 23:30 at -05:00 on Saturday is 04:30 UTC on Sunday.
    raw = utc.createDataFrame(
        [(1, "2023-01-07T23:30:00-05:00", "2023-01-08T05:00:00Z", "1", "2", 1.0, 5.0, None)], RAW_TEXT
    )
    rows = spark_rows(clean_trips(raw).select("pickup_hour", "pickup_day_of_week", "trip_duration_minutes"))
    assert rows == [(4, 1, 30.0)]


def test_quality_filter_rules(utc):
    start, end = day(10, 0), day(10, 30)
    df = utc.createDataFrame(
        [
            (start, end, 5.0, -10.0, 30.0),
            (start, end, 0.0, 10.0, 30.0),
            (start, end, 5.0, 0.0, 30.0),
            (start, end, 5.0, None, 30.0),
            (None, end, 5.0, 10.0, 30.0),
            (start, None, 5.0, 10.0, 30.0),
            (end, start, 5.0, 10.0, 30.0),
            (start, end, 5.0, 10.0, 0.0),
            (start, end, 5.0, float("nan"), 30.0),
            (start, end, float("inf"), 10.0, 30.0),
            (start, end, 5.0, 10.0, 30.0),
            (start, end, 5.0, 10.0, 30.0),
        ],
        "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
        "fare_amount double, trip_duration_minutes double",
    )
    kept = spark_rows(quality_filter(df))
    assert len(kept) == 4
    assert sum(1 for row in kept if row[3] != row[3]) == 1
    assert sum(1 for row in kept if row[2] == float("inf")) == 1


def test_sub_second_trips(utc):
    df = utc.createDataFrame(
        [
            (D(2023, 1, 1, 10, 0, 0, 100000), D(2023, 1, 1, 10, 0, 0, 900000), None, None, 1.0, 5.0),
            (D(2023, 1, 1, 10, 0, 0, 900000), D(2023, 1, 1, 10, 0, 1, 100000), None, None, 1.0, 5.0),
        ],
        RAW_TYPED,
    )
    rows = spark_rows(clean_trips(df).select("trip_duration_minutes", "avg_speed_mph"))
    assert rows == [(1 / 60, 1.0 / (1 / 60) * 60)]


def test_null_zip_and_repeats_are_kept(utc):
    row = (day(10, 0), day(10, 30), None, "ABC12", 5.0, 10.0)
    df = utc.createDataFrame([row, row], RAW_TYPED)
    rows = spark_rows(clean_trips(df).select("pickup_zip", "dropoff_zip"))
    assert rows == [(None, None), (None, None)]


def test_cleaning_is_idempotent(dirty_raw):
    once = clean_trips(dirty_raw)
    assert_same_rows(spark_rows(clean_trips(once)), spark_rows(once))


def test_enrich_keeps_every_row(dirty_raw):
    assert enrich_trips(dirty_raw).count() == 6


def test_keep_carries_source_columns(utc):
    raw = utc.createDataFrame(
        [(7, "2023-01-01T10:00:00", "2023-01-01T10:30:00", "1", "2", 1.0, 5.0, None)], RAW_TEXT
    )
    assert clean_trips(raw, keep=("trip_id",)).columns == ["trip_id", *CLEAN_TRIP_COLUMNS]


def test_aggregate_values(utc):
    df = utc.createDataFrame(
        [(6, 1.0, 4.5, 6.0), (6, 2.5, 7.5, 12.0), (6, 7.0, 21.0, 30.0)],
        "pickup_day_of_week int, trip_distance double, fare_amount double, avg_speed_mph double",
    )
    out = aggregate_trips(df)
    assert out.columns == ["pickup_day_of_week", "total_rides", "total_fare", "avg_distance",
                           "avg_fare", "avg_speed"]
    assert spark_rows(out) == [(6, 3, 33.0, 3.5, 11.0, 16.0)]


def test_aggregate_null_key_null_speed_and_empty(utc):
    df = utc.createDataFrame(
        [(1, 5.0, 10.0, None), (1, 3.0, 8.0, 15.0), (None, 1.0, 2.0, 3.0), (3, 1.0, 1.0, 1.0)],
        "pickup_day_of_week int, trip_distance double, fare_amount double, avg_speed_mph double",
    )
    assert_same_rows(spark_rows(aggregate_trips(df)), [
        (1, 2, 18.0, 4.0, 9.0, 15.0),
        (None, 1, 2.0, 1.0, 2.0, 3.0),
        (3, 1, 1.0, 1.0, 1.0, 1.0),
    ])
    assert aggregate_trips(df.limit(0)).count() == 0


def test_aggregate_by_text_key_compares_exactly(utc):
    df = utc.createDataFrame(
        [("06616", 1.0, 2.0, 3.0), ("6616", 1.0, 2.0, 3.0), ("06616", 1.0, 2.0, 3.0)],
        "pickup_zip string, trip_distance double, fare_amount double, avg_speed_mph double",
    )
    counts = {row[0]: row[1] for row in spark_rows(aggregate_trips(df, "pickup_zip"))}
    assert counts == {"06616": 2, "6616": 1}


def test_rounding_half_away_from_zero(utc):
    df = utc.createDataFrame(
        [(1.005, 0.285, -0.125, 123.456789), (0.004, 7.0951, -3.3333, 2.675)],
        "total_fare double, avg_distance double, avg_fare double, avg_speed double",
    )
    assert spark_rows(round_metrics(df)) == [(1.01, 0.29, -0.13, 123.46), (0.0, 7.1, -3.33, 2.68)]


def test_report_null_weekday_first_and_names(utc):
    df = utc.createDataFrame(
        [(7, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0), (1, 1.0, 1.0, 1.0)],
        "pickup_day_of_week int, trip_distance double, fare_amount double, avg_speed_mph double",
    )
    rows = spark_rows(weekday_report(df))
    assert [(r[0], r[1]) for r in rows] == [(None, None), (1, "Sunday"), (7, "Saturday")]


def test_weekday_name_on_trips(clean_sample):
    names = [row[-1] for row in spark_rows(add_weekday_name(clean_sample))]
    assert sorted(names) == ["Monday", "Monday", "Sunday", "Tuesday"]


def test_sort_by_weekday_orders_and_keeps_columns(utc):
    df = utc.createDataFrame(
        [(4, "d"), (2, "b1"), (6, "f"), (None, "n"), (2, "b2"), (4, "d2")], "pickup_day_of_week int, mark string")
    out = sort_by_weekday(df)
    assert out.columns == ["pickup_day_of_week", "mark"]
    assert [row[1] for row in spark_rows(out)] == ["n", "b1", "b2", "d", "d2", "f"]


def test_sort_spreads_a_hot_weekday_over_partitions(utc):
    df = utc.range(0, 4000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.lit(2)).otherwise((F.col("id") % 7 + 1).cast("int")).alias(
            "pickup_day_of_week"
        )
    )
    utc.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ordered = sort_by_weekday(df)
        sizes = ordered.rdd.glom().map(len).collect()
        days = [row[0] for row in ordered.collect()]
    finally:
        utc.conf.unset("spark.sql.adaptive.enabled")
    assert days == sorted(days)
    assert max(sizes) < 0.6 * 4000 / 3


def test_quality_flags_and_rejections(utc):
    raw = utc.createDataFrame(
        [
            (1, "2023-01-01T10:00:00", "2023-01-01T10:30:00", "1", "2", 5.0, 10.0, None),
            (2, "not-a-time", "2023-01-01T10:30:00", "1", "2", 5.0, -1.0, None),
            (3, "2023-01-01T10:30:00", "2023-01-01T10:00:00", "1", "2", 0.0, 10.0, None),
            (4, "2023-01-01T10:00:00", None, None, "2", None, None, None),
            (5, "2023-01-01T10:00:00", "2023-01-01T10:30:00", "bad", "2", 5.0, 10.0, None),
        ],
        RAW_TEXT,
    )
    flags = {row[0]: row[1:] for row in spark_rows(trip_quality_flags(raw))}
    assert flags[1] == (True,) * 7
    assert flags[2] == (False, True, False, False, True, False, False)
    assert flags[3] == (True, False, False, True, True, False, False)
    assert flags[4] == (False, False, False, True, False, False, False)
    rejected = {row[0]: tuple(row[-1]) for row in spark_rows(rejected_trips(raw))}
    assert rejected == {
        2: ("fare", "duration", "start", "order"),
        3: ("distance", "duration", "order"),
        4: ("fare", "distance", "duration", "end", "order"),
    }
    counts = spark_rows(rejected_trip_counts(raw))
    assert counts == [(5, 2, 2, 2, 3, 1, 1, 3, 1)]
    profile = spark_rows(defect_counts(raw))
    assert profile == [(5, 2, 1, 1, 1, 1, 0, 1, 1)]


def test_audit_of_clean_and_broken_tables(clean_sample, utc):
    assert spark_rows(audit_clean_trips(clean_sample)) == [(4, 0, 0, 0)]
    broken = utc.createDataFrame(
        [
            (day(10, 0), day(10, 30), "10001.0", "10002", 5.5, 15.0, 30.0, 11.0, 10, 1),
            (day(10, 30), day(10, 0), "10001", None, 5.5, 15.0, -30.0, -11.0, 10, 1),
            (day(10, 0), day(10, 30), "10001", "10002", 5.5, 15.0, 30.0, None, 10, 1),
        ],
        CLEAN_TRIP_SCHEMA,
    )
    assert spark_rows(audit_clean_trips(broken)) == [(3, 1, 2, 1)]


def test_clean_trips_has_no_shuffle_and_no_python(dirty_raw):
    plan = clean_trips(dirty_raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("table", ["trip_feed", "trip_feed_typed"])
def test_clean_trips_equals_all_six_rules_on_enriched_rows(utc, odd_dir, table):
    raw = utc.read.parquet(f"{odd_dir}/{table}.parquet")
    assert_same_rows(spark_rows(clean_trips(raw)), spark_rows(quality_filter(enrich_trips(raw))))


def test_clean_trips_parses_each_time_once(dirty_raw, utc):
    raw = utc.createDataFrame([(1, "2023-01-01T10:00:00", "2023-01-01T10:30:00", "1", "2", 1.0, 5.0, None)],
                              RAW_TEXT)
    plan = clean_trips(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2


def test_repeat_counts_with_a_hot_record(utc):
    from tripforge.operators import delivery_repeat_counts

    ids = utc.range(0, 3000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 1500).alias("trip_id")
    )
    rows = spark_rows(delivery_repeat_counts(ids))
    hot, others = 1000, 2000
    distinct_others = len({i % 1500 for i in range(3000) if i % 3 != 0})
    repeated_others = sum(1 for k in range(1500) if sum(1 for i in range(3000) if i % 3 and i % 1500 == k) > 1)
    assert rows == [(distinct_others + 1, hot + others, repeated_others + 1, hot + others - distinct_others - 1)]


def test_arrival_lag_days(utc):
    from tripforge.operators import arrival_lag_counts

    arrived = D(2025, 3, 5, 12, 0)
    raw = utc.createDataFrame(
        [
            (1, "2025-03-05T10:00:00", "2025-03-05T11:00:00", "1", "2", 1.0, 5.0, arrived),
            (2, "2025-03-01T10:00:00", "2025-03-01T11:00:00", "1", "2", 1.0, 5.0, arrived),
            (3, "2025-03-01T10:00:00", "2025-03-01T11:00:00", "1", "2", 1.0, -5.0, arrived),
            (4, "2025-03-01T10:00:00", "pending", "1", "2", 1.0, 5.0, arrived),
        ],
        RAW_TEXT,
    )
    assert spark_rows(arrival_lag_counts(raw)) == [(None, 1, 0), (0, 1, 1), (4, 2, 1)]


def test_output_types_follow_the_layer_schemas(utc, sf_small):
    from tripforge.schema import RAW_TEXT_TRIP_SCHEMA, RAW_TYPED_TRIP_SCHEMA, REPORT_SCHEMA

    def types(schema):
        return [(field.name, field.dataType) for field in schema.fields]

    text = utc.read.parquet(f"{sf_small}/trip_feed.parquet")
    typed = utc.read.parquet(f"{sf_small}/trip_feed_typed.parquet")
    assert types(text.schema) == types(RAW_TEXT_TRIP_SCHEMA)
    assert types(typed.schema) == types(RAW_TYPED_TRIP_SCHEMA)
    for raw in (text, typed):
        assert types(clean_trips(raw).schema) == types(CLEAN_TRIP_SCHEMA)
        assert types(enrich_trips(raw).schema) == types(CLEAN_TRIP_SCHEMA)
        assert types(weekday_report(clean_trips(raw)).schema) == types(REPORT_SCHEMA)
