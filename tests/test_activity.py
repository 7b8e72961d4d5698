"""Streams that remember earlier events, over several arrivals. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from support import assert_same_rows, spark_rows
from tripforge.sources import TableSource
from tripforge.streaming import silent_zones, user_sessions, views_to_purchases

EVENTS = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"


def at(minutes, microseconds=0):
    return dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minutes, microseconds=microseconds)


@pytest.fixture()
def arrive(utc, tmp_path):
    """Appends rows to a folder of events, and names it as a source."""

    def add(rows, schema=EVENTS):
        utc.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events")
        return TableSource(path=f"{tmp_path}/events")

    return add


def event(number, minutes, user, kind="click", microseconds=0):
    return number, None if minutes is None else at(minutes, microseconds), user, kind, float(number), None


def test_sessions_end_after_more_than_thirty_minutes(utc, arrive, tmp_path):
    source = arrive([event(1, 0, 7), event(2, 30, 7), event(3, 60, 7, microseconds=1), event(4, 5, None),
                     event(5, None, 7), event(1, 0, 8), event(1, 0, 8)])
    found = user_sessions(utc, source, f"{tmp_path}/sessions").close()
    assert_same_rows(spark_rows(found), [(7, at(0), at(30), 2), (7, at(60, 1), at(60, 1), 1), (8, at(0), at(0), 2)])


def test_sessions_go_on_in_a_later_arrival_and_merge(utc, arrive, tmp_path):
    source = arrive([event(1, 600, 7), event(2, 640, 7), event(3, 0, 7), event(4, 645, 9)])
    stream = user_sessions(utc, source, f"{tmp_path}/sessions")
    assert_same_rows(spark_rows(stream.run()), [(7, at(0), at(0), 1)])  # the others may still grow
    arrive([event(5, 620, 7), event(6, 670, 7)])
    assert stream.run().count() == 1
    assert stream.run().count() == 1  # nothing new
    assert_same_rows(spark_rows(stream.close()),
                     [(7, at(0), at(0), 1), (7, at(600), at(670), 4), (9, at(645), at(645), 1)])


def test_views_wait_for_purchases_of_a_later_arrival(utc, arrive, tmp_path):
    source = arrive([event(1, 0, 7, "view"), event(2, 50, 7, "view"), event(3, 10, None, "view"),
                     event(4, 0, 7, "purchase")])
    stream = views_to_purchases(utc, source, f"{tmp_path}/pairs")
    stream.run()
    arrive([event(5, 60, 7, "purchase"), event(6, 60, 8, "purchase"), event(7, 110, 7, "purchase", 1)])
    assert_same_rows(spark_rows(stream.close()), [
        (7, 1, at(0), 4, at(0), 4.0), (7, 1, at(0), 5, at(60), 5.0), (7, 2, at(50), 5, at(60), 5.0)])


def test_a_view_without_purchase_appears_once_no_purchase_can_come(utc, arrive, tmp_path):
    source = arrive([event(1, 0, 7, "view"), event(2, 500, 8, "click")])
    stream = views_to_purchases(utc, source, f"{tmp_path}/pairs")
    stream.run()
    arrive([event(3, 600, 8, "click")])
    assert spark_rows(stream.run()) == [(7, 1, at(0), None, None, None)]


def test_a_zone_gives_its_alert_although_nothing_comes_from_it(utc, arrive, tmp_path):
    schema = "tpep_pickup_datetime timestamp, pickup_zip string"
    source = arrive([(at(0), "a"), (at(720), "a"), (at(0), "b"), (at(10), None)], schema)
    stream = silent_zones(utc, source, f"{tmp_path}/alerts")
    assert stream.run().count() == 0
    arrive([(at(700), "b"), (at(3000), None)], schema)  # the late trip breaks the silence of b
    assert_same_rows(spark_rows(stream.run()), [("a", at(720), at(1440)), ("b", at(700), at(1420))])
    arrive([(at(6000), "b")], schema)
    assert stream.run().count() == 2
