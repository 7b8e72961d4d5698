"""Stored layers: streaming appends, triggered and full refreshes, backfill and sinks."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows, spark_rows
from tripforge.operators import clean_trips, weekday_report
from tripforge.plans import backfill_layers, quarantine_rejected, reconcile_layer_counts
from tripforge.sources import (
    TableSource,
    register_table,
    scan_table,
    scan_table_stream,
    shared_root,
    sink_overwrite,
    sink_stream_append,
    table_comment,
    unique_token,
)
from tripforge.streaming import (
    BRONZE_COMMENT,
    GOLD_COMMENT,
    SILVER_COMMENT,
    LayerConfig,
    LayerStore,
    bronze_ingest,
    full_refresh,
    gold_refresh,
    incremental_refresh,
    silver_refine,
)

RAW_TEXT = (
    "trip_id bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, pickup_zip string, "
    "dropoff_zip string, trip_distance double, fare_amount double, ingested_at timestamp"
)

# The trips and arrivals below are made up for the tests; their defects are deliberate.
ARRIVED = dt.datetime(2023, 1, 20, 9, 0)


def trip(trip_id, start, end, fare=10.0, distance=2.0, pickup_zip="10001.0"):
    return (trip_id, start, end, pickup_zip, "10002", distance, fare, ARRIVED)


FIRST_ARRIVAL = [
    trip(1, "2023-01-01T10:00:00", "2023-01-01T10:30:00"),
    trip(2, "2023-01-02T11:00:00", "2023-01-02T11:45:00", fare=25.5),
    trip(2, "2023-01-02T11:00:00", "2023-01-02T11:45:00", fare=25.5),
    trip(3, "not-a-time", "2023-01-02T11:45:00"),
    trip(4, "2023-01-03T12:00:00", "2023-01-03T11:00:00"),
]
SECOND_ARRIVAL = [
    # A late row: an old pickup delivered after the first refresh.
    trip(5, "2023-01-01T18:00:00", "2023-01-01T18:20:00", fare=30.0),
    trip(6, "2023-01-04T08:00:00+05:30", "2023-01-04T03:00:00Z", fare=7.0),
    trip(7, "2023-01-04T08:00:00", "2023-01-04T08:10:00", fare=0.0),
]


@pytest.fixture()
def source_dir(tmp_path):
    return str(tmp_path / "source")


def append_arrival(spark, source_dir, rows):
    spark.createDataFrame(rows, RAW_TEXT).coalesce(1).write.mode("append").parquet(source_dir)


def make_config(spark, source_dir, **names):
    token = unique_token()
    return LayerConfig(
        source=TableSource(path=source_dir, file_glob="*.parquet"),
        storage_root=f"{shared_root(spark)}/layer-tests/{token}",
        bronze_schema=names.get("bronze_schema", f"b_{token}"),
        silver_schema=names.get("silver_schema", f"s_{token}"),
        gold_schema=names.get("gold_schema", f"g_{token}"),
        bronze_table=names.get("bronze_table", "bronze_trips"),
        silver_table=names.get("silver_table", "silver_trips"),
        gold_table=names.get("gold_table", "weekday_trip_metrics"),
    )


def expected_report(spark, rows):
    return spark_rows(weekday_report(clean_trips(spark.createDataFrame(rows, RAW_TEXT))))


def expected_clean(spark, rows):
    return spark_rows(clean_trips(spark.createDataFrame(rows, RAW_TEXT)))


def test_bronze_copies_source_and_idle_rerun_appends_nothing(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    assert bronze_ingest(utc, config) is True
    assert_same_rows(spark_rows(utc.read.table(config.bronze_name)), FIRST_ARRIVAL)
    assert bronze_ingest(utc, config) is False
    assert utc.read.table(config.bronze_name).count() == len(FIRST_ARRIVAL)
    assert table_comment(utc, config.bronze_name) == BRONZE_COMMENT


def test_stream_equals_batch(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL + SECOND_ARRIVAL)
    config = make_config(utc, source_dir)
    bronze_ingest(utc, config)
    silver_refine(utc, config)
    assert_same_rows(
        spark_rows(utc.read.table(config.silver_name)),
        expected_clean(utc, FIRST_ARRIVAL + SECOND_ARRIVAL),
    )
    assert table_comment(utc, config.silver_name) == SILVER_COMMENT


def test_second_arrival_with_late_row_is_counted_once(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    first = spark_rows(incremental_refresh(utc, config))
    assert first == expected_report(utc, FIRST_ARRIVAL)
    append_arrival(utc, source_dir, SECOND_ARRIVAL)
    second = spark_rows(incremental_refresh(utc, config))
    assert second == expected_report(utc, FIRST_ARRIVAL + SECOND_ARRIVAL)
    idle = spark_rows(incremental_refresh(utc, config))
    assert idle == second
    assert utc.read.table(config.bronze_name).count() == len(FIRST_ARRIVAL + SECOND_ARRIVAL)
    assert table_comment(utc, config.gold_name) == GOLD_COMMENT


def test_restart_resumes_from_saved_progress(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config)
    append_arrival(utc, source_dir, SECOND_ARRIVAL)
    # A new run finds its tables and progress through the catalog, as after a restart.
    same_config = LayerConfig(**{**config.__dict__})
    report = spark_rows(incremental_refresh(utc, same_config))
    assert report == expected_report(utc, FIRST_ARRIVAL + SECOND_ARRIVAL)
    assert_same_rows(
        spark_rows(utc.read.table(config.silver_name)),
        expected_clean(utc, FIRST_ARRIVAL + SECOND_ARRIVAL),
    )


def test_full_refresh_equals_first_run_and_resets_together(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config)
    append_arrival(utc, source_dir, SECOND_ARRIVAL)
    incremental_refresh(utc, config)
    store = LayerStore(utc, config)
    old_bronze = store.current_generation(config.bronze_name)
    rebuilt = spark_rows(full_refresh(utc, config))
    again = spark_rows(full_refresh(utc, config))
    everything = FIRST_ARRIVAL + SECOND_ARRIVAL
    assert rebuilt == again == expected_report(utc, everything)
    assert store.current_generation(config.bronze_name) != old_bronze
    assert utc.read.table(config.bronze_name).count() == len(everything)
    assert_same_rows(spark_rows(utc.read.table(config.silver_name)), expected_clean(utc, everything))


def test_non_default_names(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    token = unique_token()
    config = make_config(
        utc, source_dir, bronze_schema=f"raw_{token}", silver_schema=f"refined_{token}",
        gold_schema=f"reports_{token}", bronze_table="trips_in", silver_table="trips_ok",
        gold_table="by_weekday",
    )
    report = spark_rows(incremental_refresh(utc, config))
    assert report == expected_report(utc, FIRST_ARRIVAL)
    assert utc.catalog.tableExists(f"reports_{token}.by_weekday")


def test_backfill_then_stream_never_double_counts(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    gold = spark_rows(backfill_layers(utc, config))
    assert gold == expected_report(utc, FIRST_ARRIVAL)
    assert sum(row[2] for row in gold) == utc.read.table(config.silver_name).count()
    assert spark_rows(incremental_refresh(utc, config)) == gold
    assert utc.read.table(config.bronze_name).count() == len(FIRST_ARRIVAL)
    assert spark_rows(backfill_layers(utc, config)) == gold


def test_reconcile_counts_after_backfill(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    backfill_layers(utc, config)
    rows = {row[0]: row[1:] for row in spark_rows(reconcile_layer_counts(utc, config))}
    clean = len(expected_clean(utc, FIRST_ARRIVAL))
    assert rows == {"bronze": (5, clean), "silver": (clean, clean), "gold": (2, clean)}


def test_quarantine_holds_exactly_the_dropped_rows(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL + SECOND_ARRIVAL)
    config = make_config(utc, source_dir)
    rejected = spark_rows(quarantine_rejected(utc, config).select("trip_id", "failed_rules"))
    assert sorted((row[0], tuple(row[1])) for row in rejected) == [
        (3, ("duration", "start", "order")),
        (4, ("duration", "order")),
        (7, ("fare",)),
    ]


def test_gold_refresh_replaces_and_reads_all_of_silver(utc, source_dir, tmp_path):
    token = unique_token()
    silver = f"silver_{token}.trips"
    rows = expected_clean(utc, FIRST_ARRIVAL)
    clean_df = clean_trips(utc.createDataFrame(FIRST_ARRIVAL, RAW_TEXT))
    clean_df.write.parquet(str(tmp_path / "silver"))
    register_table(utc, silver, str(tmp_path / "silver"), schema=clean_df.schema)
    config = make_config(utc, source_dir, silver_schema=f"silver_{token}", silver_table="trips")
    first = spark_rows(gold_refresh(utc, config))
    second = spark_rows(gold_refresh(utc, config))
    assert first == second
    assert sum(row[2] for row in first) == len(rows)


def test_sink_overwrite_replaces_earlier_contents(utc, tmp_path):
    table = f"sinks_{unique_token()}.trips"
    old = utc.createDataFrame([(1, "old")], "id int, tag string")
    new = utc.createDataFrame([(2, "new"), (2, "new"), (3, "newer")], "id int, tag string")
    sink_overwrite(old, table, str(tmp_path / "v1"), comment="first")
    sink_overwrite(new, table, str(tmp_path / "v2"), comment="trips")
    assert sorted(spark_rows(utc.read.table(table))) == [(2, "new"), (2, "new"), (3, "newer")]
    sink_overwrite(new, table, str(tmp_path / "v3"), comment="trips")
    assert sorted(spark_rows(utc.read.table(table))) == [(2, "new"), (2, "new"), (3, "newer")]
    assert table_comment(utc, table) == "trips"


def test_stream_from_a_catalog_table(utc, tmp_path):
    source = f"src_{unique_token()}.feed"
    rows = [(i, f"r{i}") for i in range(5)]
    data = utc.createDataFrame(rows, "id int, tag string")
    data.write.parquet(str(tmp_path / "feed"))
    register_table(utc, source, str(tmp_path / "feed"), schema=data.schema)
    target = f"dst_{unique_token()}.copy"
    register_table(utc, target, str(tmp_path / "copy"), schema=data.schema, comment="copy")
    stream = scan_table_stream(utc, TableSource(name=source))
    sink_stream_append(stream, target, str(tmp_path / "progress")).awaitTermination()
    assert sorted(spark_rows(utc.read.table(target))) == rows
    assert sorted(spark_rows(scan_table(utc, TableSource(name=target)))) == rows
    data.write.mode("append").parquet(str(tmp_path / "feed"))
    stream = scan_table_stream(utc, TableSource(name=source))
    sink_stream_append(stream, target, str(tmp_path / "progress")).awaitTermination()
    assert sorted(spark_rows(utc.read.table(target))) == sorted(rows + rows)


def test_typed_source_streams_through_both_layers(utc, tmp_path):
    rows = [
        (1, dt.datetime(2023, 1, 1, 10, 0), dt.datetime(2023, 1, 1, 10, 30), 6616, 11247.0, 5.0, 10.0, ARRIVED),
        (2, dt.datetime(2023, 1, 1, 10, 0), dt.datetime(2023, 1, 1, 10, 30), -1, 1.2e7, 5.0, 10.0, ARRIVED),
        (3, None, dt.datetime(2023, 1, 1, 10, 30), 0, float("nan"), 5.0, 10.0, ARRIVED),
    ]
    schema = (
        "trip_id bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
        "pickup_zip int, dropoff_zip double, trip_distance double, fare_amount double, ingested_at timestamp"
    )
    utc.createDataFrame(rows, schema).write.parquet(str(tmp_path / "typed"))
    config = make_config(utc, str(tmp_path / "typed"))
    bronze_ingest(utc, config)
    silver_refine(utc, config)
    got = spark_rows(utc.read.table(config.silver_name).select("pickup_zip", "dropoff_zip"))
    assert sorted(got, key=repr) == sorted([("6616", "11247"), (None, None)], key=repr)


def test_shared_root_uses_the_configured_checkpoint_folder(utc):
    root = shared_root(utc)
    assert root == utc.sparkContext.getCheckpointDir().rstrip("/")


def test_preview_returns_at_most_ten_rows_of_the_table(utc, tmp_path):
    from collections import Counter

    from tripforge.sources import preview_table

    rows = [(i % 7, f"r{i % 7}") for i in range(25)]
    table = f"prev_{unique_token()}.rows"
    data = utc.createDataFrame(rows, "id int, tag string")
    data.write.parquet(str(tmp_path / "rows"))
    register_table(utc, table, str(tmp_path / "rows"), schema=data.schema)
    shown = spark_rows(preview_table(utc, TableSource(name=table)))
    assert len(shown) == 10
    stored = Counter(rows)
    assert all(stored[row] >= count for row, count in Counter(shown).items())
    few = utc.createDataFrame(rows[:3], "id int, tag string")
    few.write.parquet(str(tmp_path / "few"))
    assert len(spark_rows(preview_table(utc, TableSource(path=str(tmp_path / "few"))))) == 3


def test_streamed_quarantine_keeps_each_rejected_row_once(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config, keep_rejected=True)
    append_arrival(utc, source_dir, SECOND_ARRIVAL)
    incremental_refresh(utc, config, keep_rejected=True)
    incremental_refresh(utc, config, keep_rejected=True)
    rejected = sorted(row[0] for row in spark_rows(utc.read.table(config.quarantine_name).select("trip_id")))
    assert rejected == [3, 4, 7]


def test_comment_with_quotes_survives_a_location_swap(utc, tmp_path):
    table = f"sinks_{unique_token()}.quoted"
    rows = utc.createDataFrame([(1,)], "id int")
    sink_overwrite(rows, table, str(tmp_path / "v1"), comment="plain")
    sink_overwrite(rows, table, str(tmp_path / "v2"), comment="it's a \\ test")
    assert table_comment(utc, table) == "it's a \\ test"
    assert spark_rows(utc.read.table(table)) == [(1,)]


def test_config_from_session_settings(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    token = unique_token()
    settings = {
        "tripforge.source_path": source_dir,
        "tripforge.source_glob": "*.parquet",
        "tripforge.bronze_schema": f"conf_b_{token}",
        "tripforge.silver_schema": f"conf_s_{token}",
        "tripforge.gold_schema": f"conf_g_{token}",
        "tripforge.gold_table": "daily_view",
        "tripforge.max_files_per_trigger": "1",
    }
    for key, value in settings.items():
        utc.conf.set(key, value)
    try:
        config = LayerConfig.from_session(utc)
    finally:
        for key in settings:
            utc.conf.unset(key)
    assert config.gold_name == f"conf_g_{token}.daily_view"
    assert config.max_files_per_trigger == 1
    assert config.storage_root.startswith(shared_root(utc))
    assert spark_rows(incremental_refresh(utc, config)) == expected_report(utc, FIRST_ARRIVAL)


def test_first_refresh_over_an_empty_landing_folder(utc, tmp_path):
    from tripforge.schema import RAW_TEXT_TRIP_SCHEMA

    landing = tmp_path / "landing"
    landing.mkdir()
    token = unique_token()
    config = LayerConfig(
        source=TableSource(path=str(landing), file_glob="*.parquet", schema=RAW_TEXT_TRIP_SCHEMA),
        storage_root=f"{shared_root(utc)}/layer-tests/{token}",
        bronze_schema=f"b_{token}", silver_schema=f"s_{token}", gold_schema=f"g_{token}",
    )
    assert incremental_refresh(utc, config).count() == 0
    append_arrival(utc, str(landing), FIRST_ARRIVAL)
    assert spark_rows(incremental_refresh(utc, config)) == expected_report(utc, FIRST_ARRIVAL)
    assert spark_rows(full_refresh(utc, config)) == expected_report(utc, FIRST_ARRIVAL)


def test_bounded_micro_batches_give_the_same_layers(utc, source_dir):
    for row in FIRST_ARRIVAL + SECOND_ARRIVAL:
        append_arrival(utc, source_dir, [row])
    config = LayerConfig(**{**make_config(utc, source_dir).__dict__, "max_files_per_trigger": 2})
    report = spark_rows(incremental_refresh(utc, config))
    everything = FIRST_ARRIVAL + SECOND_ARRIVAL
    assert report == expected_report(utc, everything)
    assert utc.read.table(config.bronze_name).count() == len(everything)


def test_a_managed_table_is_never_replaced(utc):
    import pytest

    table = f"managed_{unique_token()}.kept"
    utc.sql(f"CREATE SCHEMA IF NOT EXISTS {table.split('.')[0]}")
    utc.createDataFrame([(1,)], "x int").write.saveAsTable(table)
    with pytest.raises(ValueError, match="refusing"):
        register_table(utc, table, "/nonexistent/elsewhere", schema=utc.table(table).schema)
    assert spark_rows(utc.read.table(table)) == [(1,)]


def test_refresh_after_a_crash_between_layer_resets_never_doubles_rows(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config)
    # A full refresh that stopped after resetting bronze, before silver was reset.
    bronze_ingest(utc, config, reset=True)
    append_arrival(utc, source_dir, SECOND_ARRIVAL)
    report = spark_rows(incremental_refresh(utc, config))
    everything = FIRST_ARRIVAL + SECOND_ARRIVAL
    assert_same_rows(spark_rows(utc.read.table(config.silver_name)), expected_clean(utc, everything))
    assert report == expected_report(utc, everything)


def test_catalog_qualified_names_pass_through(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    token = unique_token()
    config = make_config(
        utc, source_dir, bronze_schema=f"spark_catalog.qb_{token}", silver_schema=f"spark_catalog.qs_{token}",
        gold_schema=f"spark_catalog.qg_{token}",
    )
    assert spark_rows(incremental_refresh(utc, config)) == expected_report(utc, FIRST_ARRIVAL)
    assert spark_rows(incremental_refresh(utc, config)) == expected_report(utc, FIRST_ARRIVAL)
    assert utc.read.table(f"qb_{token}.bronze_trips").count() == len(FIRST_ARRIVAL)


def test_refreshes_from_a_catalog_source_table(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    token = unique_token()
    source = f"landing_{token}.trips"
    schema = utc.read.parquet(source_dir).schema
    register_table(utc, source, source_dir, schema=schema, comment="landing")
    config = LayerConfig(**{**make_config(utc, source_dir).__dict__, "source": TableSource(name=source)})
    assert spark_rows(incremental_refresh(utc, config)) == expected_report(utc, FIRST_ARRIVAL)
    append_arrival(utc, source_dir, SECOND_ARRIVAL)
    utc.catalog.refreshTable(source)
    everything = FIRST_ARRIVAL + SECOND_ARRIVAL
    assert spark_rows(incremental_refresh(utc, config)) == expected_report(utc, everything)
    assert utc.read.table(config.bronze_name).count() == len(everything)


def test_refresh_logs_new_generations_and_row_counts(utc, source_dir, caplog):
    import logging

    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    with caplog.at_level(logging.INFO, logger="tripforge.streaming.layers"):
        incremental_refresh(utc, config)
    messages = " ".join(record.getMessage() for record in caplog.records)
    assert "new generation" in messages and "no streamed generation yet" in messages
    assert f"{config.bronze_name}: {len(FIRST_ARRIVAL)} rows appended" in messages


def test_incremental_gold_equals_a_recomputation(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    assert spark_rows(incremental_refresh(utc, config, incremental_gold=True)) == expected_report(utc, FIRST_ARRIVAL)
    gold_before = LayerStore(utc, config).current_generation(config.gold_name)
    assert spark_rows(incremental_refresh(utc, config, incremental_gold=True)) == expected_report(utc, FIRST_ARRIVAL)
    assert LayerStore(utc, config).current_generation(config.gold_name) == gold_before
    append_arrival(utc, source_dir, SECOND_ARRIVAL)
    everything = FIRST_ARRIVAL + SECOND_ARRIVAL
    assert spark_rows(incremental_refresh(utc, config, incremental_gold=True)) == expected_report(utc, everything)
    full_refresh(utc, config)
    assert spark_rows(incremental_refresh(utc, config, incremental_gold=True)) == expected_report(utc, everything)


def test_incremental_gold_recovers_a_lost_gold_table(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config, incremental_gold=True)
    utc.sql(f"DROP TABLE {config.gold_name}")
    assert spark_rows(incremental_refresh(utc, config, incremental_gold=True)) == expected_report(utc, FIRST_ARRIVAL)


def test_quarantine_follows_a_replaced_bronze(utc, source_dir):
    append_arrival(utc, source_dir, FIRST_ARRIVAL)
    config = make_config(utc, source_dir)
    incremental_refresh(utc, config, keep_rejected=True)
    # A full refresh that stopped after resetting bronze only.
    bronze_ingest(utc, config, reset=True)
    append_arrival(utc, source_dir, SECOND_ARRIVAL)
    incremental_refresh(utc, config, keep_rejected=True)
    rejected = sorted(row[0] for row in spark_rows(utc.read.table(config.quarantine_name).select("trip_id")))
    assert rejected == [3, 4, 7]
