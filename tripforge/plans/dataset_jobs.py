"""Ready-to-run jobs over a trip dataset folder.

A dataset folder holds these Parquet tables:

* ``trip_feed.parquet`` - raw trips with times and ZIPs as delivered text,
* ``trip_feed_typed.parquet`` - raw trips from a typed export (timestamps,
  integer pickup ZIP, double dropoff ZIP),
* ``trips_clean.parquet`` - trips already cleaned, as reporting reads them,

and for the jobs on user activity ``events.parquet``: views, purchases and other events of users.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected. Jobs that store layers work in a fresh folder under the session's
shared storage root (``spark.checkpoint.dir``) with uniquely named schemas, and
return a batch read of what they stored. All jobs work in UTC.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions import duration_minutes, instant_column, is_malformed_json, whole_number_property
from tripforge.operators import (
    add_time_features,
    arrival_lag_counts,
    delivery_repeat_counts,
    add_weekday_name,
    aggregate_trips,
    add_avg_speed,
    add_trip_duration,
    audit_clean_trips,
    busiest_routes,
    clean_trips,
    enrich_trips,
    idle_time_before_pickup,
    normalize_zips,
    parse_timestamps,
    peak_trips_in_progress,
    project_trip_columns,
    quality_filter,
    rejected_trip_counts,
    report_date_ranges,
    round_metrics,
    sort_by_weekday,
    summarize_dates,
    suspect_speeds,
    trip_quality_flags,
    trip_subtotals,
    trips_by_pickup_date,
    weekday_hour_report,
    weekday_report,
    zone_vehicle_balance,
)
from tripforge.plans.backfill import backfill_layers, quarantine_rejected, reconcile_layer_counts
from tripforge.plans.corrections import restate_pickup_dates
from tripforge.schema import (
    DISTANCE,
    DROPOFF,
    DROPOFF_ZIP,
    DURATION,
    FARE,
    HOUR,
    PICKUP,
    PICKUP_ZIP,
    REPORT_COLUMNS,
    SPEED,
    WEEKDAY,
)
from tripforge.sources import (
    TableSource,
    preview_table,
    register_table,
    scan_table,
    scan_table_stream,
    shared_root,
    sink_stream_append,
    unique_token,
)
from tripforge.streaming import (
    BRONZE_COMMENT,
    SILVER_COMMENT,
    LayerConfig,
    LayerStore,
    bronze_ingest,
    full_refresh,
    gold_refresh,
    incremental_refresh,
    silent_zones,
    silver_refine,
    user_sessions,
    views_to_purchases,
)

LOG = logging.getLogger(__name__)

TEXT_FEED = "trip_feed"
TYPED_FEED = "trip_feed_typed"
CLEAN_TRIPS = "trips_clean"
EVENTS = "events"

SESSION_TIME_ZONE = "UTC"


def table_file(data_dir: str, table: str) -> str:
    """Path of one table of a dataset folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def table_source(data_dir: str, table: str) -> TableSource:
    """A dataset table, one file or a folder of part files, as a streamable source.

    Streams take folders and patterns, not single files, so the path is a pattern that
    only this table matches.
    """
    return TableSource(path=f"{data_dir.rstrip('/')}/{table}.parque[t]")


def use_session_time_zone(spark: SparkSession) -> None:
    """Work in UTC: parsing, pickup hour and weekday follow the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One dataset table as a batch DataFrame, in UTC."""
    use_session_time_zone(spark)
    return spark.read.parquet(table_file(data_dir, table))


def run_config(spark: SparkSession, source: TableSource) -> LayerConfig:
    """Layer configuration for one run: its own storage folder and schemas."""
    token = unique_token()
    return LayerConfig(
        source=source,
        storage_root=f"{shared_root(spark)}/tripforge-runs/{token}",
        bronze_schema=f"bronze_{token}",
        silver_schema=f"silver_{token}",
        gold_schema=f"gold_{token}",
        time_zone=SESSION_TIME_ZONE,
    )


def register_dataset_table(
    spark: SparkSession, data_dir: str, table: str, config: LayerConfig, table_name: str,
    comment: str | None = None,
) -> str:
    """Register a dataset file under a catalog name of a run, without copying it."""
    use_session_time_zone(spark)
    schema = spark.read.parquet(table_file(data_dir, table)).schema
    register_table(spark, table_name, table_file(data_dir, table), schema=schema, comment=comment,
                   schema_location=config.schema_location(table_name.rsplit(".", 1)[0]))
    return table_name


# Column-level views of the raw feeds -------------------------------------------------


def parsed_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end text of the text feed parsed to instants (invalid text -> NULL)."""
    raw = read_table(spark, data_dir, TEXT_FEED)
    return raw.select("trip_id", instant_column(raw, PICKUP).alias(PICKUP),
                      instant_column(raw, DROPOFF).alias(DROPOFF))


def normalized_feed_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff ZIP text of the text feed as bare digit strings or NULL."""
    raw = read_table(spark, data_dir, TEXT_FEED)
    return normalize_zips(raw.select("trip_id", PICKUP_ZIP, DROPOFF_ZIP))


def normalized_typed_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer and double ZIPs of the typed export as digit strings or NULL."""
    raw = read_table(spark, data_dir, TYPED_FEED)
    return normalize_zips(raw.select("trip_id", PICKUP_ZIP, DROPOFF_ZIP))


def typed_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed whole-second trip duration in minutes for every typed-export row."""
    raw = read_table(spark, data_dir, TYPED_FEED)
    return raw.select("trip_id", duration_minutes(F.col(PICKUP), F.col(DROPOFF)).alias(DURATION))


def typed_trip_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and signed average speed for every typed-export row."""
    raw = read_table(spark, data_dir, TYPED_FEED)
    return (
        raw.transform(add_trip_duration)
        .transform(add_avg_speed)
        .select("trip_id", DURATION, SPEED)
    )


def typed_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC pickup hour and weekday (1 = Sunday) for every typed-export row."""
    raw = read_table(spark, data_dir, TYPED_FEED)
    return raw.transform(add_time_features).select("trip_id", HOUR, WEEKDAY)


def enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text-feed row with all ten cleaned-trip columns derived; none dropped."""
    return enrich_trips(read_table(spark, data_dir, TEXT_FEED))


def projected_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-feed rows with every derived column added next to the source columns, then cut
    down to the ten cleaned-trip columns in their fixed order."""
    derived = (
        read_table(spark, data_dir, TEXT_FEED)
        .transform(parse_timestamps)
        .transform(normalize_zips)
        .transform(add_trip_duration)
        .transform(add_avg_speed)
        .transform(add_time_features)
    )
    return project_trip_columns(derived)


def typed_quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed-export rows, with duration added, that pass all six validity rules."""
    raw = read_table(spark, data_dir, TYPED_FEED)
    return (
        raw.transform(parse_timestamps)
        .transform(add_trip_duration)
        .transform(quality_filter)
        .select("trip_id", PICKUP, DROPOFF, DISTANCE, FARE, DURATION)
    )


def cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips from the text feed."""
    return clean_trips(read_table(spark, data_dir, TEXT_FEED))


def cleaned_typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips from the typed export."""
    return clean_trips(read_table(spark, data_dir, TYPED_FEED))


# Quality views ------------------------------------------------------------------------


def feed_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by cleaning and rows failing each rule, over the text feed."""
    return rejected_trip_counts(read_table(spark, data_dir, TEXT_FEED))


def feed_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule pass flags for every text-feed row."""
    return trip_quality_flags(read_table(spark, data_dir, TEXT_FEED))


def feed_arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-feed rows per whole-day lag between trip end and arrival, with how many are clean."""
    return arrival_lag_counts(read_table(spark, data_dir, TEXT_FEED))


def feed_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many text-feed records were delivered more than once, and the extra copies."""
    return delivery_repeat_counts(read_table(spark, data_dir, TEXT_FEED))


def quarantined_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-feed rows that cleaning drops, stored in a quarantine table and read back."""
    use_session_time_zone(spark)
    config = run_config(spark, table_source(data_dir, TEXT_FEED))
    return quarantine_rejected(spark, config)


def audited_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invariant audit of the cleaned-trips table registered as a silver table."""
    config = run_config(spark, table_source(data_dir, CLEAN_TRIPS))
    name = register_dataset_table(spark, data_dir, CLEAN_TRIPS, config, config.silver_name, SILVER_COMMENT)
    return audit_clean_trips(spark.read.table(name))


# Aggregates and reports over cleaned trips ------------------------------------------


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded measures per pickup weekday."""
    return aggregate_trips(read_table(spark, data_dir, CLEAN_TRIPS), WEEKDAY)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded measures per pickup hour."""
    return aggregate_trips(read_table(spark, data_dir, CLEAN_TRIPS), HOUR)


def trips_by_pickup_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded measures per pickup ZIP."""
    return aggregate_trips(read_table(spark, data_dir, CLEAN_TRIPS), PICKUP_ZIP)


def trips_by_dropoff_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded measures per dropoff ZIP."""
    return aggregate_trips(read_table(spark, data_dir, CLEAN_TRIPS), DROPOFF_ZIP)


def trips_per_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded measures per UTC pickup date of the cleaned trips."""
    return trips_by_pickup_date(read_table(spark, data_dir, CLEAN_TRIPS))


def trips_by_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded measures per pickup and dropoff ZIP pair of the cleaned trips."""
    return aggregate_trips(read_table(spark, data_dir, CLEAN_TRIPS), [PICKUP_ZIP, DROPOFF_ZIP])


def clean_trips_weekday_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded measures per pickup weekday and hour of the cleaned trips."""
    return weekday_hour_report(read_table(spark, data_dir, CLEAN_TRIPS))


def rounded_weekday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday measures of the cleaned trips with names, rounded to two decimals, in the seven
    report columns; unsorted."""
    measures = add_weekday_name(aggregate_trips(read_table(spark, data_dir, CLEAN_TRIPS), WEEKDAY))
    return round_metrics(measures).select(*REPORT_COLUMNS)


def named_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with the English name of their pickup weekday."""
    return add_weekday_name(read_table(spark, data_dir, CLEAN_TRIPS))


def trips_sorted_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips in one global order by pickup weekday, NULL first."""
    return sort_by_weekday(read_table(spark, data_dir, CLEAN_TRIPS))


def clean_trips_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday report over the cleaned-trips table."""
    return weekday_report(read_table(spark, data_dir, CLEAN_TRIPS))


def feed_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text feed to weekday report in one batch, storing nothing."""
    return weekday_report(clean_trips(read_table(spark, data_dir, TEXT_FEED)))


def typed_feed_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed export to weekday report in one batch, storing nothing."""
    return weekday_report(clean_trips(read_table(spark, data_dir, TYPED_FEED)))


# Tables, sinks and previews ---------------------------------------------------------


def clean_trips_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned-trips table registered under a name, read back as a batch."""
    config = run_config(spark, table_source(data_dir, CLEAN_TRIPS))
    name = register_dataset_table(spark, data_dir, CLEAN_TRIPS, config, config.silver_name, SILVER_COMMENT)
    return scan_table(spark, TableSource(name=name))


def streamed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text feed read as a stream until caught up, landed in a run table and read back.

    Every delivered micro-batch is appended to the table, so its contents are
    the union of all batches.
    """
    use_session_time_zone(spark)
    return _append_feed_stream(spark, data_dir, "delivered_trips", "Rows delivered by the trip feed stream.")


def feed_stream_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text feed streamed into a named, commented table and read back."""
    use_session_time_zone(spark)
    return _append_feed_stream(spark, data_dir, "trip_feed_copy", BRONZE_COMMENT)


def _append_feed_stream(spark: SparkSession, data_dir: str, table: str, comment: str) -> DataFrame:
    source = table_source(data_dir, TEXT_FEED)
    config = run_config(spark, source)
    store = LayerStore(spark, config)
    name = f"{config.bronze_schema}.{table}"
    schema = scan_table(spark, source).schema
    generation, _ = store.open_stream_layer(name, schema, comment, reset=False)
    query = sink_stream_append(scan_table_stream(spark, source), name, f"{generation}/progress")
    query.awaitTermination()
    return spark.read.table(name)


def clean_trips_overwritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned-trips table written as a batch over a named, commented table; read back."""
    config = run_config(spark, table_source(data_dir, CLEAN_TRIPS))
    store = LayerStore(spark, config)
    return store.overwrite(read_table(spark, data_dir, CLEAN_TRIPS), config.silver_name, SILVER_COMMENT)


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the text feed registered as the bronze table."""
    config = run_config(spark, table_source(data_dir, TEXT_FEED))
    name = register_dataset_table(spark, data_dir, TEXT_FEED, config, config.bronze_name, BRONZE_COMMENT)
    return preview_table(spark, TableSource(name=name))


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the cleaned-trips table registered as the silver table."""
    config = run_config(spark, table_source(data_dir, CLEAN_TRIPS))
    name = register_dataset_table(spark, data_dir, CLEAN_TRIPS, config, config.silver_name, SILVER_COMMENT)
    return preview_table(spark, TableSource(name=name))


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten rows of gold after a refresh over the cleaned-trips table as silver."""
    config = run_config(spark, table_source(data_dir, CLEAN_TRIPS))
    register_dataset_table(spark, data_dir, CLEAN_TRIPS, config, config.silver_name, SILVER_COMMENT)
    gold_refresh(spark, config)
    return preview_table(spark, TableSource(name=config.gold_name))


# Layer jobs -----------------------------------------------------------------------


def feed_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text feed into bronze; return the bronze table."""
    config = run_config(spark, table_source(data_dir, TEXT_FEED))
    bronze_ingest(spark, config)
    return spark.read.table(config.bronze_name)


def feed_silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text feed through bronze into silver; return the silver table."""
    config = run_config(spark, table_source(data_dir, TEXT_FEED))
    bronze_ingest(spark, config)
    silver_refine(spark, config)
    return spark.read.table(config.silver_name)


def typed_silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed export through bronze into silver; return the silver table."""
    config = run_config(spark, table_source(data_dir, TYPED_FEED))
    bronze_ingest(spark, config)
    silver_refine(spark, config)
    return spark.read.table(config.silver_name)


def clean_trips_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold recomputed from the cleaned-trips table standing in for silver."""
    config = run_config(spark, table_source(data_dir, CLEAN_TRIPS))
    register_dataset_table(spark, data_dir, CLEAN_TRIPS, config, config.silver_name, SILVER_COMMENT)
    return gold_refresh(spark, config)


def feed_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One triggered refresh of all layers over the text feed; returns gold."""
    return incremental_refresh(spark, run_config(spark, table_source(data_dir, TEXT_FEED)))


def feed_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full refresh that builds all layers anew from the text feed; returns gold."""
    return full_refresh(spark, run_config(spark, table_source(data_dir, TEXT_FEED)))


def feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch backfill of all three layers from the text feed; returns gold sorted."""
    return backfill_layers(spark, run_config(spark, table_source(data_dir, TEXT_FEED)))


def feed_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three layers after a batch backfill of the text feed."""
    config = run_config(spark, table_source(data_dir, TEXT_FEED))
    backfill_layers(spark, config)
    return reconcile_layer_counts(spark, config)


def clean_trips_dates_restated(
    spark: SparkSession, data_dir: str, first: date = date(2025, 4, 1), last: date = date(2025, 4, 30)
) -> DataFrame:
    """The cleaned-trips table with some pickup dates replaced by trips cleaned from the text feed."""
    config = run_config(spark, table_source(data_dir, CLEAN_TRIPS))
    register_dataset_table(spark, data_dir, CLEAN_TRIPS, config, config.silver_name, SILVER_COMMENT)
    return restate_pickup_dates(spark, config, read_table(spark, data_dir, TEXT_FEED), first, last)


def clean_trips_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most cleaned trips under way at once on each UTC pickup date, and when."""
    use_session_time_zone(spark)
    return peak_trips_in_progress(read_table(spark, data_dir, CLEAN_TRIPS))


# Demand by zone -----------------------------------------------------------------------


def clean_trips_idle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since a vehicle last became free in the zone of each cleaned trip's pickup."""
    return idle_time_before_pickup(read_table(spark, data_dir, CLEAN_TRIPS))


def clean_trips_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and their balance since midnight UTC per ZIP and hour."""
    return zone_vehicle_balance(read_table(spark, data_dir, CLEAN_TRIPS))


def clean_trips_suspect_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips more than five times as fast or slow as their zone's median."""
    return suspect_speeds(read_table(spark, data_dir, CLEAN_TRIPS))


def clean_trips_silent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each time that a pickup ZIP had no trip for more than 12 hours."""
    use_session_time_zone(spark)
    source = table_source(data_dir, CLEAN_TRIPS)
    alerts = silent_zones(spark, source, _stream_root(spark, "silent-zones")).close()
    latest = scan_table(spark, source).select(F.max(PICKUP).alias("latest"))  # one row
    return alerts.join(F.broadcast(latest), F.col("alert_at") < F.col("latest")).drop("latest")


# Reports over several keys or dates ----------------------------------------------------


def clean_trips_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of the cleaned trips by date, weekday and ZIP, with all subtotals."""
    return trip_subtotals(read_table(spark, data_dir, CLEAN_TRIPS))


def clean_trips_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent dropoff ZIPs per weekday and pickup ZIP."""
    return busiest_routes(read_table(spark, data_dir, CLEAN_TRIPS))


SPRING_2025 = (
    (date(2025, 3, 1), date(2025, 3, 31)),
    (date(2025, 4, 1), date(2025, 4, 30)),
    (date(2025, 5, 1), date(2025, 5, 31)),
    (date(2025, 3, 1), date(2025, 5, 31)),
)


def clean_trips_date_ranges(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[date, date]] = SPRING_2025
) -> DataFrame:
    """Rides, fares and routes of date ranges, from one stored summary per pickup date."""
    config = run_config(spark, table_source(data_dir, CLEAN_TRIPS))
    summaries = LayerStore(spark, config).overwrite(
        summarize_dates(read_table(spark, data_dir, CLEAN_TRIPS)), f"{config.gold_schema}.daily_trip_summaries",
        "Rides, fares and routes per pickup date, as sketches that can be merged for any range of dates.")
    return report_date_ranges(summaries, ranges)


# User activity ------------------------------------------------------------------------


def _stream_root(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/tripforge-runs/{unique_token()}/{name}"


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions, ended by 30 idle minutes, streamed from the events."""
    use_session_time_zone(spark)
    return user_sessions(spark, table_source(data_dir, EVENTS), _stream_root(spark, "sessions")).close()


def event_purchases_after_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with the user's purchases within an hour, streamed from the events."""
    use_session_time_zone(spark)
    return views_to_purchases(spark, table_source(data_dir, EVENTS), _stream_root(spark, "purchases")).close()


def typed_event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number under ``k`` in each event's properties, and whether their text is broken.

    The result is stored first, and the number of broken texts is logged from the stored rows.
    """
    config = run_config(spark, table_source(data_dir, EVENTS))
    events, text = read_table(spark, data_dir, EVENTS), F.col("props")
    typed = LayerStore(spark, config).overwrite(
        events.select("event_id", whole_number_property(text, "k").alias("k"),
                      is_malformed_json(text).alias("malformed")),
        f"{config.silver_schema}.event_properties", "Typed properties of events; broken text is marked.")
    LOG.warning("%d events have malformed properties", typed.where("malformed").count())
    return typed
