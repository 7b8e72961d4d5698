"""Audit stored silver against today's cleaning rules, and restate some of its dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators import audit_clean_trips, clean_trips
from tripforge.schema import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, PICKUP
from tripforge.streaming import LayerConfig, LayerStore, apply_session_settings, gold_refresh


def audit_stored_silver(spark: SparkSession, config: LayerConfig) -> DataFrame:
    """One row: the invariant audit of silver, and where it differs from cleaning bronze today.

    ``missing_rows`` are rows that cleaning makes of stored bronze but silver lacks,
    ``unexpected_rows`` those of silver that it does not make. All columns and the number
    of repeats count; NULL equals NULL and NaN equals NaN. Both tables are only read.
    """
    apply_session_settings(spark, config)
    silver, columns = spark.read.table(config.silver_name), CLEAN_TRIP_SCHEMA.fieldNames()
    due = clean_trips(spark.read.table(config.bronze_name)).select(*columns, F.lit(1).alias("due"))
    surplus = (
        due.union(silver.select(*columns, F.lit(-1).alias("due")))
        .groupBy(*columns).agg(F.sum("due").alias("due"))
        .agg(F.coalesce(F.sum(F.greatest("due", F.lit(0))), F.lit(0)).alias("missing_rows"),
             F.coalesce(F.sum(F.greatest(-F.col("due"), F.lit(0))), F.lit(0)).alias("unexpected_rows"))
    )
    return audit_clean_trips(silver).join(F.broadcast(surplus), F.lit(True))  # one row each


def restate_pickup_dates(
    spark: SparkSession, config: LayerConfig, corrected: DataFrame, first: date, last: date
) -> DataFrame:
    """Replace silver's trips of some pickup dates by freshly cleaned ones; return silver.

    ``corrected`` holds raw trips; those whose start lies from ``first`` to ``last``, both
    included, in the configured time zone take the place of all trips of these dates that
    silver holds now. Other dates stay as they are, and gold is recomputed. Running it again
    changes nothing.

    Only the new trips are written, and silver becomes a view of them and of the stored rest.
    Later refreshes add what arrives, late trips of these dates included, and keep the
    correction. Only a full refresh, which builds silver anew from the source, forgets it.
    """
    apply_session_settings(spark, config)
    start = F.lit(first.isoformat()).cast("timestamp")
    end = F.lit((last + timedelta(days=1)).isoformat()).cast("timestamp")
    bounds = spark.range(1).select(F.unix_micros(start), F.unix_micros(end)).first()
    store = LayerStore(spark, config)
    kept = [name for name in spark.read.table(config.silver_name).columns if name not in CLEAN_TRIP_COLUMNS]
    restated = clean_trips(corrected, keep=kept).where((F.col(PICKUP) >= start) & (F.col(PICKUP) < end))
    store.correct(config.silver_name, restated, PICKUP, *bounds)
    gold_refresh(spark, config)
    return spark.read.table(config.silver_name)
