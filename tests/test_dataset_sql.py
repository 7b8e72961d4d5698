"""Every dataset job against its expected-result SQL run in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duckdb_rows, spark_rows
from tripforge.plans import dataset_jobs as jobs
from tripforge.plans import dataset_sql as sql

CASES = [
    (jobs.parsed_feed_times, sql.PARSED_FEED_TIMES_SQL),
    (jobs.normalized_feed_zips, sql.NORMALIZED_FEED_ZIPS_SQL),
    (jobs.normalized_typed_zips, sql.NORMALIZED_TYPED_ZIPS_SQL),
    (jobs.typed_trip_durations, sql.TYPED_TRIP_DURATIONS_SQL),
    (jobs.typed_trip_speeds, sql.TYPED_TRIP_SPEEDS_SQL),
    (jobs.typed_time_features, sql.TYPED_TIME_FEATURES_SQL),
    (jobs.enriched_feed, sql.ENRICHED_FEED_SQL),
    (jobs.typed_quality_filter, sql.TYPED_QUALITY_FILTER_SQL),
    (jobs.cleaned_feed, sql.CLEANED_FEED_SQL),
    (jobs.cleaned_typed_feed, sql.CLEANED_TYPED_FEED_SQL),
    (jobs.clean_trips_table_scan, sql.CLEAN_TRIPS_ROWS_SQL),
    (jobs.clean_trips_overwritten, sql.CLEAN_TRIPS_ROWS_SQL),
    (jobs.streamed_feed, sql.FEED_ROWS_SQL),
    (jobs.feed_stream_appended, sql.FEED_ROWS_SQL),
    (jobs.feed_bronze_ingest, sql.FEED_ROWS_SQL),
    (jobs.feed_silver_refine, sql.CLEANED_FEED_SQL),
    (jobs.typed_silver_refine, sql.CLEANED_TYPED_FEED_SQL),
    (jobs.clean_trips_gold_refresh, sql.CLEAN_TRIPS_WEEKDAY_REPORT_SQL),
    (jobs.gold_preview, sql.CLEAN_TRIPS_WEEKDAY_REPORT_SQL),
    (jobs.feed_incremental_refresh, sql.FEED_WEEKDAY_REPORT_SQL),
    (jobs.feed_full_refresh, sql.FEED_WEEKDAY_REPORT_SQL),
    (jobs.feed_backfill, sql.FEED_WEEKDAY_REPORT_SQL),
    (jobs.feed_weekday_report, sql.FEED_WEEKDAY_REPORT_SQL),
    (jobs.typed_feed_weekday_report, sql.TYPED_FEED_WEEKDAY_REPORT_SQL),
    (jobs.feed_rejection_counts, sql.FEED_REJECTION_COUNTS_SQL),
    (jobs.feed_quality_flags, sql.FEED_QUALITY_FLAGS_SQL),
    (jobs.quarantined_feed_rows, sql.QUARANTINED_FEED_ROWS_SQL),
    (jobs.audited_clean_trips, sql.AUDITED_CLEAN_TRIPS_SQL),
    (jobs.feed_layer_reconciliation, sql.FEED_LAYER_RECONCILIATION_SQL),
    (jobs.trips_by_weekday, sql.TRIPS_BY_WEEKDAY_SQL),
    (jobs.trips_by_hour, sql.TRIPS_BY_HOUR_SQL),
    (jobs.trips_by_pickup_zip, sql.TRIPS_BY_PICKUP_ZIP_SQL),
    (jobs.trips_by_dropoff_zip, sql.TRIPS_BY_DROPOFF_ZIP_SQL),
    (jobs.named_weekdays, sql.NAMED_WEEKDAYS_SQL),
    (jobs.trips_sorted_by_weekday, sql.TRIPS_SORTED_BY_WEEKDAY_SQL),
    (jobs.clean_trips_weekday_report, sql.CLEAN_TRIPS_WEEKDAY_REPORT_SQL),
    (jobs.trips_per_pickup_date, sql.TRIPS_PER_PICKUP_DATE_SQL),
    (jobs.trips_by_zone_pair, sql.TRIPS_BY_ZONE_PAIR_SQL),
    (jobs.clean_trips_weekday_hour_report, sql.CLEAN_TRIPS_WEEKDAY_HOUR_REPORT_SQL),
    (jobs.projected_feed_columns, sql.ENRICHED_FEED_SQL),
    (jobs.rounded_weekday_metrics, sql.CLEAN_TRIPS_WEEKDAY_REPORT_SQL),
    (jobs.feed_arrival_lags, sql.FEED_ARRIVAL_LAGS_SQL),
    (jobs.clean_trips_dates_restated, sql.CLEAN_TRIPS_DATES_RESTATED_SQL),
    (jobs.clean_trips_daily_peaks, sql.CLEAN_TRIPS_DAILY_PEAKS_SQL),
    (jobs.feed_repeated_deliveries, sql.FEED_REPEATED_DELIVERIES_SQL),
    (jobs.clean_trips_idle_times, sql.CLEAN_TRIPS_IDLE_TIMES_SQL),
    (jobs.clean_trips_zone_balance, sql.CLEAN_TRIPS_ZONE_BALANCE_SQL),
    (jobs.clean_trips_suspect_speeds, sql.CLEAN_TRIPS_SUSPECT_SPEEDS_SQL),
    (jobs.clean_trips_silent_zones, sql.CLEAN_TRIPS_SILENT_ZONES_SQL),
    (jobs.clean_trips_subtotals, sql.CLEAN_TRIPS_SUBTOTALS_SQL),
    (jobs.clean_trips_busiest_routes, sql.CLEAN_TRIPS_BUSIEST_ROUTES_SQL),
    (jobs.event_sessions, sql.EVENT_SESSIONS_SQL),
    (jobs.event_purchases_after_views, sql.EVENT_PURCHASES_AFTER_VIEWS_SQL),
    (jobs.typed_event_properties, sql.TYPED_EVENT_PROPERTIES_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_its_sql(spark, data_root, folder, job, expected_sql):
    data_dir = str(data_root / folder)
    actual = spark_rows(job(spark, data_dir))
    expected = duckdb_rows(expected_sql, data_dir)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job", [jobs.feed_weekday_report, jobs.clean_trips_weekday_report, jobs.trips_sorted_by_weekday]
)
def test_sorted_outputs_are_in_weekday_order(spark, sf_medium, job):
    days = [row[0] for row in job(spark, sf_medium).select("pickup_day_of_week").collect()]
    keys = [-1 if day is None else day for day in days]
    assert keys == sorted(keys)


SPARK_TO_DUCKDB = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
    "timestamp": "TIMESTAMP", "boolean": "BOOLEAN", "date": "DATE", "array<string>": "VARCHAR[]",
}


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_columns_and_types_match_its_sql(spark, sf_small, job, expected_sql):
    import duckdb

    con = duckdb.connect()
    for table in ("trip_feed", "trip_feed_typed", "trips_clean", "events"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf_small}/{table}.parquet')")
    relation = con.sql(expected_sql)
    expected = list(zip(relation.columns, [str(t) for t in relation.types]))
    actual = [(f.name, SPARK_TO_DUCKDB[f.dataType.simpleString()]) for f in job(spark, sf_small).schema.fields]
    assert actual == expected
