"""Streams that remember: user sessions, views and their purchases, and silent zones.

Results leave these streams once the watermark shows that no earlier event is missing, so
at any time some sessions, views or silences are still open. :class:`EventStream` takes in
what has arrived and stops, resuming where it ended; :meth:`EventStream.close` ends a stream
for good and releases everything that is open.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.schema import PICKUP, PICKUP_ZIP
from tripforge.sources import TableSource, folder_exists, scan_table, scan_table_stream

LOG = logging.getLogger(__name__)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CLOSING = "_closing"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which may exceed an executor's memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def warn_of_late_rows(query, name: str) -> None:
    """Log how many rows came too late for a finished stream's watermark and were left out."""
    late = sum(operator.get("numRowsDroppedByWatermark", 0)
               for update in query.recentProgress for operator in update.get("stateOperators", []))
    if late:
        LOG.warning("%s: %d rows came after the watermark had passed them and were left out", name, late)


def _of_events(time_column: str, condition: Column) -> Column:
    """A condition that Spark does not move below the watermark, as it reads the time too.

    So events that it leaves out still move the watermark on.
    """
    return F.when(F.col(time_column).isNotNull(), condition)


class EventStream:
    """A stateful query over a table of events, with its results and progress under one folder.

    ``build`` turns the stream of events, watermarked on ``time_column``, into results; it is
    given a function that streams the events again, for joins of events with each other.
    Each run takes in all new files as one batch, so the order of rows within them does not
    matter. Events more than ``lateness`` older than the newest one of an earlier run are left out.
    """

    def __init__(
        self, spark: SparkSession, source: TableSource, columns: list[str], time_column: str,
        build: Callable[[Callable[[], DataFrame]], DataFrame], root: str, lateness: str = "1 hour",
    ):
        self.spark, self.source, self.columns, self.time_column = spark, source, columns, time_column
        self.build, self.root, self.lateness = build, root, lateness

    def _typed(self, events: DataFrame) -> DataFrame:
        own = [F.col(name) for name in self.columns]
        return events.select(F.col(self.time_column).cast("timestamp").alias(self.time_column), *own).where(
            F.col(self.time_column).isNotNull())

    def _events(self) -> DataFrame:
        """Events with a time. A closing event moves the watermark on, and goes no further."""
        events = self._typed(scan_table_stream(self.spark, self.source)).withColumn(CLOSING, F.lit(False))
        last = self.spark.readStream.schema(events.schema).parquet(f"{self.root}/closing")
        real = _of_events(self.time_column, ~F.col(CLOSING))
        return events.union(last).withWatermark(self.time_column, self.lateness).where(real).drop(CLOSING)

    def _write_closing(self, rows: int) -> None:
        events = self._typed(scan_table(self.spark, self.source)).schema
        kinds = {field.name: field.dataType for field in events.fields}
        # Joins ask for keys that are not NULL before the watermark, hence the zeros.
        filled = [F.lit(0).cast(kinds[name]).alias(name) for name in self.columns]
        (self.spark.range(rows).coalesce(1)
         .select(F.lit("9999-01-01").cast("timestamp").alias(self.time_column), *filled, F.lit(True).alias(CLOSING))
         .write.mode("append").parquet(f"{self.root}/closing"))

    def run(self) -> DataFrame:
        """Take in all events that have arrived; returns all results so far."""
        if not folder_exists(self.spark, f"{self.root}/closing"):
            self._write_closing(0)
        with state_on_disk(self.spark):
            query = (
                self.build(self._events).writeStream.outputMode("append").format("parquet")
                .option("path", f"{self.root}/results").option("checkpointLocation", f"{self.root}/progress")
                .trigger(availableNow=True).start()
            )
            query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        warn_of_late_rows(query, self.root)
        return self.spark.read.parquet(f"{self.root}/results")

    def close(self) -> DataFrame:
        """Take in what has arrived, then release all that is open. Later events come too late."""
        self.run()
        self._write_closing(1)
        return self.run()


def _runs(events: DataFrame, keys: list[str], time_column: str, gap: str, *measures: Column) -> DataFrame:
    """Runs of events of equal ``keys`` that follow each other within ``gap``, ``gap`` included."""
    return events.groupBy(F.session_window(time_column, gap).alias("run"), *keys).agg(
        F.min(time_column).alias("first"), F.max(time_column).alias("last"), *measures)


def user_sessions(
    spark: SparkSession, source: TableSource, root: str, idle: str = "30 minutes", lateness: str = "1 hour"
) -> EventStream:
    """Each user's runs of activity: ``user_id, session_start, session_end, event_count``.

    A session ends when the user does nothing for more than ``idle``. A late event joins its
    session and may merge two. Events without a user or time are left out.
    """

    def sessions(events):
        found = _runs(events().where(_of_events("ts", F.col("user_id").isNotNull())), ["user_id"], "ts", idle,
                      F.count(F.lit(1)).alias("event_count"))
        return found.select("user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"),
                            "event_count")

    return EventStream(spark, source, ["user_id"], "ts", sessions, root, lateness)


def views_to_purchases(
    spark: SparkSession, source: TableSource, root: str, within: str = "60 minutes", lateness: str = "1 hour"
) -> EventStream:
    """Views with the same user's purchases up to ``within`` later; a row each, or one with NULLs.

    Both sides are kept only until the watermark shows that no partner can come any more.
    """

    def pairs(events):
        kind = lambda name: _of_events("ts", F.col("event_type") == name)
        views = events().where(kind("view") & F.col("user_id").isNotNull()).select(
            "user_id", F.col("event_id").alias("view_id"), F.col("ts").alias("viewed_at"))
        purchases = events().where(kind("purchase")).select(
            F.col("user_id").alias("buyer"), F.col("event_id").alias("purchase_id"),
            F.col("ts").alias("purchased_at"), F.col("value").alias("purchase_value"))
        in_time = F.expr(f"purchased_at >= viewed_at and purchased_at <= viewed_at + interval {within}")
        return views.join(purchases, (F.col("user_id") == F.col("buyer")) & in_time, "left").drop("buyer")

    return EventStream(spark, source, ["user_id", "event_id", "event_type", "value"], "ts", pairs, root, lateness)


def silent_zones(
    spark: SparkSession, source: TableSource, root: str, silence: str = "12 hours", lateness: str = "1 hour"
) -> EventStream:
    """Pickup ZIPs without a trip for more than ``silence``: ``pickup_zip, silent_since, alert_at``.

    The watermark follows all zones, so a zone gives its alert although nothing comes from it
    any more. A late trip that breaks a silence prevents the alert. Closing the stream also gives
    alerts for silences that were not over yet; leave out those after the last trip of all.
    """

    def silences(events):
        found = _runs(events().where(_of_events(PICKUP, F.col(PICKUP_ZIP).isNotNull())), [PICKUP_ZIP], PICKUP,
                      silence)
        return found.select(PICKUP_ZIP, F.col("last").alias("silent_since"),
                            F.expr(f"last + interval {silence}").alias("alert_at"))

    return EventStream(spark, source, [PICKUP_ZIP], PICKUP, silences, root, lateness)
