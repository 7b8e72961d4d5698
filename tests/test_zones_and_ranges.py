"""Zones, date ranges and JSON properties at their edges. All rows are made up for the tests."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from support import spark_rows
from tripforge.functions import is_malformed_json, whole_number_property
from tripforge.operators import (
    idle_time_before_pickup,
    report_date_ranges,
    summarize_dates,
    suspect_speeds,
    trip_subtotals,
    typical_speeds,
)

TRIPS = "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, pickup_zip string, dropoff_zip string"


def at(hours, microseconds=0):
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hours, microseconds=microseconds)


@pytest.mark.parametrize("piece", ["minute", "hour", "month"])
def test_idle_time_looks_back_over_pieces(utc, piece):
    rows = [
        (at(0), at(1), "a", "b"), (at(1), at(2), "b", "b"), (at(1, 1), at(3), "b", None), (at(99), at(99), "b", "a"),
        (at(5), at(6), None, "a"), (at(0, 5), at(0, 6), "06616", "6616"), (at(1), at(2), "6616", "x"),
    ]
    found = {(row[0], row[1]): row[2:] for row in spark_rows(
        idle_time_before_pickup(utc.createDataFrame(rows + rows[:1], TRIPS), piece))}
    assert found == {
        (at(0), "a"): (None, None), (at(1), "b"): (None, None), (at(1, 1), "b"): (at(1), 1 / 60e6),
        (at(99), "b"): (at(2), 97 * 60.0), (at(5), None): (None, None), (at(0, 5), "06616"): (None, None),
        (at(1), "6616"): (at(0, 6), 60 - 6 / 60e6),
    }


def test_medians_match_sorting(utc):
    chance = random.Random(8)
    zones = {zone: [chance.choice([1.0, 2.0, chance.uniform(0, 9), 1e300, float("inf")]) for _ in range(size)]
             for size, zone in enumerate(["a", "b", "c", None, "d", "e"], 1)}
    zones["f"] = [3.0, float("nan"), float("nan")]
    table = utc.createDataFrame([(zone, speed) for zone, speeds in zones.items() for speed in speeds],
                                "pickup_zip string, avg_speed_mph double")
    found = dict(map(tuple, typical_speeds(table).collect()))
    assert str(found.pop("f")) == "nan"
    for zone, speeds in zones.items():
        if zone != "f":
            middle = sorted(speeds)[(len(speeds) - 1) // 2 : len(speeds) // 2 + 1]
            assert found[zone] == sum(middle) / len(middle)


def test_exactly_five_times_the_median_is_not_suspect(utc):
    speeds = [2.0, 10.0, 10.0, 10.0, 50.0, 50.5, 1.9]
    table = utc.createDataFrame([(None, speed, "kept") for speed in speeds],
                                "pickup_zip string, avg_speed_mph double, typical string")
    assert sorted(row["avg_speed_mph"] for row in suspect_speeds(table).collect()) == [1.9, 50.5]
    assert suspect_speeds(table.limit(0)).count() == 0


def test_each_level_of_subtotals_counts_every_trip(utc, sf_small):
    trips = utc.read.parquet(f"{sf_small}/trips_clean.parquet")
    rides = trip_subtotals(trips).groupBy("level").agg(F.sum("total_rides")).collect()
    assert len(rides) == 6 and {row[1] for row in rides} == {trips.count()}


def test_date_ranges_stay_within_their_error(utc, sf_medium):
    trips = utc.read.parquet(f"{sf_medium}/trips_clean.parquet")
    month, spring = (dt.date(2025, 4, 1), dt.date(2025, 4, 30)), (dt.date(2025, 3, 1), dt.date(2025, 5, 31))
    empty = (dt.date(1999, 1, 1), dt.date(1999, 1, 2))
    found = {row[:2]: row[2:] for row in spark_rows(report_date_ranges(summarize_dates(trips), [month, spring, empty]))}
    assert found[empty] == (0, None, None, 0)
    for first, last in (month, spring):
        own = trips.where(F.to_date("tpep_pickup_datetime").between(first, last))
        fares = sorted(row[0] for row in own.where("not isnan(fare_amount)").select("fare_amount").collect())
        routes = own.where("pickup_zip is not null and dropoff_zip is not null").select(
            "pickup_zip", "dropoff_zip").distinct().count()
        rides, median, high, counted = found[first, last]
        assert rides == own.count() and abs(counted - routes) <= 0.05 * routes
        for fare, share in ((median, 0.5), (high, 0.95)):
            assert bisect.bisect_left(fares, fare) <= (share + 0.01) * len(fares)
            assert bisect.bisect_right(fares, fare) >= (share - 0.01) * len(fares)


# Deliberately broken and unusual JSON.
@pytest.mark.parametrize("text,number,malformed", [
    ('{"k": 69}', 69, False), (' {"a": [1], "k" :-7 } ', -7, False), ('{"k": 9223372036854775807}', 2**63 - 1, False),
    ('{"k": 9223372036854775808}', None, False), ('{"k": 6.9}', None, False), ('{"k": "69"}', None, False),
    ('{"k": true}', None, False), ('{"k": null}', None, False), ('{"K": 1}', None, False), ("[69]", None, False),
    ("69", None, False), ("null", None, False), (None, None, False), ("", None, True), ('{"k": 69', None, True),
    ('{"k": 69} x', None, True), ("{'k': 69}", None, True), ("word", None, True), ('{"k": 1}, {"k": 2}', None, True),
    ("1], [2", None, True), ('1}, "a": {"b": 2', None, True), ('{"k": 069}', None, True), ("NaN", None, True),
    ('{"a": {"k": 1}}', None, False), (" ", None, True),
])
def test_json_properties(utc, text, number, malformed):
    row = utc.createDataFrame([(text,)], "x string").select(
        whole_number_property(F.col("x"), "k"), is_malformed_json(F.col("x"))).first()
    assert tuple(row) == (number, malformed)
