"""Cleaning (text and typed feeds) and aggregation against row-by-row Python versions
of the same rules, on generated dirty trips."""

from __future__ import annotations

import calendar
import datetime as dt
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from support import assert_same_rows, spark_rows
from test_properties import python_instant, python_zip
from tripforge.operators import clean_trips, enrich_trips

RAW_TEXT = (
    "trip_id bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, pickup_zip string, "
    "dropoff_zip string, trip_distance double, fare_amount double, ingested_at timestamp"
)


def whole_seconds(instant):
    return calendar.timegm(instant.timetuple())


def positive(value):
    """Spark's ``value > 0``: NaN sorts above every number; NULL is not positive."""
    return value is not None and (math.isnan(value) or value > 0)


def python_enrich(row):
    _, start_text, end_text, pickup_zip, dropoff_zip, distance, fare, _ = row
    start, end = python_instant(start_text), python_instant(end_text)
    duration = None
    if start is not None and end is not None:
        duration = (whole_seconds(end) - whole_seconds(start)) / 60
    speed = None
    if duration not in (None, 0) and distance is not None:
        speed = distance / duration * 60
    hour = start.hour if start else None
    weekday = start.isoweekday() % 7 + 1 if start else None
    return (start, end, python_zip(pickup_zip), python_zip(dropoff_zip), distance, fare, duration,
            speed, hour, weekday)


def python_clean(rows):
    kept = []
    for enriched in map(python_enrich, rows):
        start, end, _, _, distance, fare, duration = enriched[:7]
        if (positive(fare) and positive(distance) and positive(duration) and start is not None
                and end is not None and end > start):
            kept.append(enriched)
    return kept


# Generated trips are made up for the tests; the broken values are deliberate.
times = st.sampled_from([
    "2025-03-01T10:00:00", "2025-03-01T10:00:00.9", "2025-03-01 10:00:01.1", "2025-03-01T10:30:00Z",
    "2025-03-01T12:00:00+05:30", "2025-02-28T23:59:59-05:00", "2025-03-01", "2025-03", "2025",
    "2025-02-30 08:15:00", "03/01/2025 10:00", "not-a-time", "", " 2025-03-02T00:00:00 ", "\t2025-03-01",
    None,
])
zips = st.sampled_from(["11096", "06616.00", " 10001 ", "7", "10245.37", "11096-1234", "\t01039",
                        "01513\n", "zip", "", None, "１１０９６"])
measures = st.one_of(
    st.none(),
    st.sampled_from([0.0, -3.5, float("nan"), float("inf"), float("-inf"), 70.0, 1e-9, 4321.0]),
    st.floats(min_value=-50, max_value=500, allow_nan=False),
)
rows = st.lists(
    st.tuples(st.integers(1, 5), times, times, zips, zips, measures, measures, st.none()),
    min_size=1,
    max_size=40,
).map(lambda generated: generated + generated[:3])

SETTINGS = settings(max_examples=25, deadline=None, phases=(Phase.explicit, Phase.reuse, Phase.generate),
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_clean_trips_matches_row_by_row_rules(utc, generated):
    df = utc.createDataFrame(generated, RAW_TEXT)
    assert_same_rows(spark_rows(clean_trips(df)), python_clean(generated))


@SETTINGS
@given(rows)
def test_enrich_trips_matches_row_by_row_rules(utc, generated):
    df = utc.createDataFrame(generated, RAW_TEXT)
    assert_same_rows(spark_rows(enrich_trips(df)), [python_enrich(row) for row in generated])


RAW_TYPED = (
    "trip_id bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, pickup_zip int, "
    "dropoff_zip double, trip_distance double, fare_amount double, ingested_at timestamp"
)


def python_zip_number(value):
    """ZIP text of a number as Spark writes it: integers plainly, doubles with a fraction
    digit and in scientific notation from 10^7 up (never a ZIP)."""
    if value is None:
        return None
    if isinstance(value, int):
        return str(value) if value >= 0 else None
    if math.isnan(value) or math.isinf(value) or math.copysign(1.0, value) < 0:
        return None
    if value != int(value) or value >= 1e7:
        return None
    return str(int(value))


def python_enrich_typed(row):
    _, start, end, pickup_zip, dropoff_zip, distance, fare, _ = row
    duration = None
    if start is not None and end is not None:
        duration = (whole_seconds(end) - whole_seconds(start)) / 60
    speed = None
    if duration not in (None, 0) and distance is not None:
        speed = distance / duration * 60
    hour = start.hour if start else None
    weekday = start.isoweekday() % 7 + 1 if start else None
    return (start, end, python_zip_number(pickup_zip), python_zip_number(dropoff_zip), distance, fare,
            duration, speed, hour, weekday)


instants = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2001, 1, 1), max_value=dt.datetime(2025, 6, 1)),
    st.sampled_from([dt.datetime(2025, 3, 1, 10, 0, 0, 900000), dt.datetime(2025, 3, 1, 10, 0, 1, 100000)]),
)
integer_zips = st.one_of(st.none(), st.sampled_from([0, -1, 6616, 11096, 501]), st.integers(-5, 99999))
double_zips = st.one_of(
    st.none(),
    st.sampled_from([11247.0, 11247.5, 1.2e7, 1e7, float("nan"), -1.0, -0.0, 0.0, 0.001, float("inf")]),
    st.integers(0, 99999).map(float),
)
typed_rows = st.lists(
    st.tuples(st.integers(1, 5), instants, instants, integer_zips, double_zips, measures, measures, st.none()),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(typed_rows)
def test_typed_cleaning_matches_row_by_row_rules(utc, generated):
    df = utc.createDataFrame(generated, RAW_TYPED)
    expected = []
    for enriched in map(python_enrich_typed, generated):
        start, end, _, _, distance, fare, duration = enriched[:7]
        if (positive(fare) and positive(distance) and positive(duration) and start is not None
                and end is not None and end > start):
            expected.append(enriched)
    assert_same_rows(spark_rows(clean_trips(df)), expected)


def python_aggregate(rows):
    groups = {}
    for key, distance, fare, speed in rows:
        groups.setdefault(key, []).append((distance, fare, speed))

    def total(values):
        present = [v for v in values if v is not None]
        return sum(present) if present else None

    def mean(values):
        present = [v for v in values if v is not None]
        return sum(present) / len(present) if present else None

    return [
        (key, len(members), total([m[1] for m in members]), mean([m[0] for m in members]),
         mean([m[1] for m in members]), mean([m[2] for m in members]))
        for key, members in groups.items()
    ]


aggregate_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 7)), measures, measures, measures),
    min_size=0,
    max_size=50,
)


@SETTINGS
@given(aggregate_rows)
def test_aggregate_matches_a_python_group_by(utc, generated):
    from tripforge.operators import aggregate_trips

    df = utc.createDataFrame(
        generated,
        "pickup_day_of_week int, trip_distance double, fare_amount double, avg_speed_mph double",
    )
    assert_same_rows(spark_rows(aggregate_trips(df)), python_aggregate(generated), rel=1e-6)
