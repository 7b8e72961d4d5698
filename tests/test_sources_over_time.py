"""Late files, tables stored as folders, new drivers and NaN values."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tripforge.operators import clean_trips
from tripforge.plans import dataset_jobs as jobs
from tripforge.sources import TableSource
from tripforge.streaming import LayerConfig, full_refresh, incremental_refresh, unused_layer_copies


def config_in(folder, name) -> LayerConfig:
    return LayerConfig(
        source=TableSource(path=f"{folder}/source", file_glob="*.parquet"), storage_root=f"{folder}/layers",
        bronze_schema=f"bronze_{name}", silver_schema=f"silver_{name}", gold_schema=f"gold_{name}")


def test_a_late_file_with_an_old_modification_time_is_taken_in(utc, sf_small, tmp_path):
    config, feed = config_in(tmp_path, "late"), f"{sf_small}/trip_feed.parquet"
    rows = pq.read_table(feed)
    os.makedirs(config.source.path)
    pq.write_table(rows.slice(0, 1000), f"{config.source.path}/a.parquet")
    incremental_refresh(utc, config)
    pq.write_table(rows.slice(1000), f"{config.source.path}/b.parquet")
    old = time.time() - 10 * 86400
    os.utime(f"{config.source.path}/b.parquet", (old, old))
    incremental_refresh(utc, config)
    clean = clean_trips(utc.read.parquet(feed)).count()
    assert utc.read.table(config.bronze_name).count() == rows.num_rows
    assert utc.read.table(config.silver_name).count() == clean


def test_a_catalog_without_the_tables_resumes_from_storage(utc, sf_small, tmp_path):
    config, rows = config_in(tmp_path, "resume"), pq.read_table(f"{sf_small}/trip_feed.parquet")
    os.makedirs(config.source.path)
    pq.write_table(rows.slice(0, 1000), f"{config.source.path}/a.parquet")
    incremental_refresh(utc, config)
    # A new driver with an in-memory catalog knows none of the tables.
    for name in (config.bronze_name, config.silver_name, config.gold_name):
        utc.sql(f"DROP TABLE {name}")
    pq.write_table(rows.slice(1000), f"{config.source.path}/b.parquet")
    incremental_refresh(utc, config)
    assert utc.read.table(config.bronze_name).count() == rows.num_rows
    assert unused_layer_copies(utc, config).count() == 0


def test_unused_copies_are_those_that_full_refreshes_replaced(utc, sf_small, tmp_path):
    config, rows = config_in(tmp_path, "unused"), pq.read_table(f"{sf_small}/trip_feed.parquet")
    os.makedirs(config.source.path)
    pq.write_table(rows, f"{config.source.path}/a.parquet")
    for _ in range(3):
        full_refresh(utc, config)
    listed = unused_layer_copies(utc, config).collect()
    assert sorted(row.layer for row in listed) == ["bronze", "bronze", "silver", "silver"]
    assert {row.row_count for row in listed if row.layer == "bronze"} == {rows.num_rows}


def test_a_folder_of_part_files_streams_like_one_file(utc, sf_small, tmp_path):
    rows = pq.read_table(f"{sf_small}/trip_feed.parquet")
    os.makedirs(tmp_path / "trip_feed.parquet")
    for part in range(3):
        pq.write_table(rows.slice(part * 800, 800), tmp_path / "trip_feed.parquet" / f"part-{part}.parquet")
    for job in (jobs.streamed_feed, jobs.feed_bronze_ingest):
        assert job(utc, str(tmp_path)).count() == min(rows.num_rows, 2400)


def test_nan_passes_where_file_statistics_leave_it_out(utc, tmp_path):
    start, end = [pa.array([at] * 2, pa.timestamp("us", "UTC")) for at in (1_700_000_000_000_000, 1_700_000_600_000_000)]
    for column in ("fare_amount", "trip_distance"):
        values = {"fare_amount": [5.0, 5.0], "trip_distance": [1.0, 1.0], column: [float("nan"), -5.0]}
        table = pa.table({"tpep_pickup_datetime": start, "tpep_dropoff_datetime": end, "pickup_zip": ["1", "2"],
                          "dropoff_zip": ["1", "2"], **values})
        pq.write_table(table, tmp_path / f"{column}.parquet")
        raw = utc.read.parquet(str(tmp_path / f"{column}.parquet"))
        assert clean_trips(raw).count() == 1
