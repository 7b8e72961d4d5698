"""Audits and corrections of stored silver, and trips under way at once."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from support import assert_same_rows, spark_rows
from test_layers import FIRST_ARRIVAL, SECOND_ARRIVAL, append_arrival, make_config, trip
from tripforge.operators import peak_trips_in_progress
from tripforge.plans.corrections import audit_stored_silver, restate_pickup_dates
from tripforge.sources import unique_token
from tripforge.streaming import (
    LayerStore,
    full_refresh,
    incremental_refresh,
    remove_unused_copies,
    unused_layer_copies,
)


@pytest.fixture()
def source_dir(tmp_path):
    return str(tmp_path / "arrivals")


def test_audit_counts_rows_that_differ_from_cleaning(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config)
    total = utc.read.table(config.silver_name).count()
    assert spark_rows(audit_stored_silver(utc, config)) == [(total, 0, 0, 0, 0, 0)]
    # One stored trip gets another fare: its due row is missing, the changed one unexpected.
    silver = utc.read.table(config.silver_name)
    changed = silver.limit(1)
    rest = silver.exceptAll(changed)
    LayerStore(utc, config).overwrite(
        rest.union(changed.withColumn("fare_amount", changed["fare_amount"] + 1)), config.silver_name, "Changed.")
    assert spark_rows(audit_stored_silver(utc, config)) == [(total, 0, 0, 0, 1, 1)]


def test_restating_dates_twice_changes_nothing(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config)
    before = sorted(map(str, spark_rows(utc.read.table(config.silver_name))))
    source = utc.read.parquet(config.source.path)
    days = dt.date(2000, 1, 1), dt.date(2100, 1, 1)
    for _ in range(2):
        assert sorted(map(str, spark_rows(restate_pickup_dates(utc, config, source, *days)))) == before
    assert restate_pickup_dates(utc, config, source.limit(0), *days).count() == 0


def test_peak_counts_trips_from_earlier_dates(utc):
    at = lambda day, hour, minute=0: dt.datetime(2024, 5, day, hour, minute)
    trips = [
        (at(1, 23), at(3, 1)), (at(2, 10), at(2, 11)), (at(2, 11), at(2, 12)), (at(2, 11), at(2, 11)),
        (at(3, 2), at(3, 3)), (None, at(3, 3)), (at(3, 2), None),
    ]
    table = utc.createDataFrame(trips, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp")
    assert sorted(map(tuple, peak_trips_in_progress(table).collect())) == [
        (dt.date(2024, 5, 1), 1, at(1, 23)), (dt.date(2024, 5, 2), 2, at(2, 10)), (dt.date(2024, 5, 3), 1, at(3, 0))]
    assert peak_trips_in_progress(table.limit(0)).count() == 0


def fares(spark, config):
    return sorted(row[0] for row in spark.read.table(config.silver_name).select("fare_amount").collect())


def test_corrections_last_through_refreshes_and_a_lost_catalog(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config)
    assert fares(utc, config) == [10.0, 25.5, 25.5]
    corrected = utc.createDataFrame([trip(90, "2023-01-01T09:00:00", "2023-01-01T09:30:00", fare=50.0),
                                     trip(91, "2023-01-02T09:00:00", "2023-01-02T09:30:00", fare=51.0)],
                                    utc.read.parquet(source_dir).schema)
    restate_pickup_dates(utc, config, corrected, dt.date(2023, 1, 1), dt.date(2023, 1, 1))
    assert fares(utc, config) == [25.5, 25.5, 50.0]
    append_arrival(utc, source_dir, SECOND_ARRIVAL)  # with a late trip of the corrected date
    gold = incremental_refresh(utc, config, incremental_gold=True)
    assert fares(utc, config) == [7.0, 25.5, 25.5, 30.0, 50.0]
    assert sum(row["total_rides"] for row in gold.collect()) == 5
    # A later correction also replaces rows of the first one and the late trip.
    restate_pickup_dates(utc, config, corrected, dt.date(2023, 1, 1), dt.date(2023, 1, 2))
    assert fares(utc, config) == [7.0, 50.0, 51.0]
    utc.sql(f"DROP VIEW {config.silver_name}")
    for name in (f"{config.silver_name}_arrivals", config.bronze_name, config.gold_name):
        utc.sql(f"DROP TABLE {name}")
    incremental_refresh(utc, config)
    assert fares(utc, config) == [7.0, 50.0, 51.0]
    full_refresh(utc, config)  # silver anew from the source
    assert fares(utc, config) == [7.0, 10.0, 25.5, 25.5, 30.0]


def test_copies_of_other_runs_are_listed_but_not_removed(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    full_refresh(utc, config)
    full_refresh(utc, config)
    store = LayerStore(utc, config)
    foreign = f"{store.layer_root(config.bronze_name)}/stream-{unique_token()}"
    utc.read.parquet(source_dir).write.parquet(f"{foreign}/data")
    store.record_generation(config.bronze_name, foreign)
    assert sorted(spark_rows(remove_unused_copies(utc, config))) == [("bronze", 1, 5), ("silver", 1, 3)]
    assert [row["location"] for row in unused_layer_copies(utc, config).collect()] == [f"{foreign}/data"]
    assert sorted(spark_rows(remove_unused_copies(utc, config))) == [("bronze", 0, 0), ("silver", 0, 0)]


def test_copies_of_a_trip_count_once_over_refreshes(utc, source_dir):
    rows = [(*row[:-1], row[-1] + dt.timedelta(hours=row[0])) for row in FIRST_ARRIVAL]
    append_arrival(utc, source_dir, rows + rows[:1])
    config = replace(make_config(utc, source_dir), count_once_within="48 hours")
    incremental_refresh(utc, config)
    append_arrival(utc, source_dir, rows[:2] + [(*SECOND_ARRIVAL[0][:-1], rows[0][-1])])
    for _ in range(2):
        incremental_refresh(utc, config)
        silver = utc.read.table(config.silver_name)
        assert_same_rows(spark_rows(silver.select("trip_id", "fare_amount")), [(1, 10.0), (2, 25.5), (5, 30.0)])
