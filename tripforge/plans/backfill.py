"""Batch runs over the stored layers: a full backfill, a batch quarantine and a
row-count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators import clean_trips, rejected_trips, weekday_report
from tripforge.schema import WEEKDAY
from tripforge.sources import scan_table
from tripforge.streaming.layers import (
    BRONZE_COMMENT,
    GOLD_COMMENT,
    QUARANTINE_COMMENT,
    SILVER_COMMENT,
    LayerConfig,
    LayerStore,
    apply_session_settings,
)


def backfill_layers(spark: SparkSession, config: LayerConfig) -> DataFrame:
    """Batch run of all three layers from the whole source, each stored and read back.

    Earlier layer tables are replaced, never appended to. Backfilled tables are
    batch generations: a later streaming refresh does not append to them but
    starts its own generation, so a backfill and a stream never double-count.
    Returns gold as read back, sorted by weekday.
    """
    apply_session_settings(spark, config)
    store = LayerStore(spark, config)
    bronze = store.overwrite(scan_table(spark, config.source), config.bronze_name, BRONZE_COMMENT)
    silver = store.overwrite(clean_trips(bronze), config.silver_name, SILVER_COMMENT)
    gold = store.overwrite(weekday_report(silver), config.gold_name, GOLD_COMMENT)
    return gold.coalesce(1).orderBy(F.col(WEEKDAY).asc_nulls_first())


def quarantine_rejected(spark: SparkSession, config: LayerConfig) -> DataFrame:
    """Write the source rows that cleaning drops, with their failed rules, to the
    quarantine table (replacing it) and return the stored rows."""
    apply_session_settings(spark, config)
    store = LayerStore(spark, config)
    return store.overwrite(
        rejected_trips(scan_table(spark, config.source)), config.quarantine_name, QUARANTINE_COMMENT
    )


def reconcile_layer_counts(spark: SparkSession, config: LayerConfig) -> DataFrame:
    """One row per layer: its stored row count and the rides total of gold.

    Each count is a single-row aggregate; the gold rides total is attached to
    every row as a scalar subquery over gold (at most eight rows).
    """
    gold = spark.read.table(config.gold_name)
    rides_total = gold.agg(F.coalesce(F.sum("total_rides"), F.lit(0)).cast("bigint")).scalar()
    counts = [
        spark.read.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), "row_count", rides_total.alias("rides_total")
        )
        for layer, table in (
            ("bronze", config.bronze_name),
            ("silver", config.silver_name),
            ("gold", config.gold_name),
        )
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
