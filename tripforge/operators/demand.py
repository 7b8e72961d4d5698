"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.schema import DROPOFF, PICKUP


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per pickup date the most trips under way at one instant, and the first such instant.

    Returns ``pickup_date, peak_trips, peak_at`` for each date on which a trip starts, in
    the session time zone. A trip is under way from its start up to, not including, its
    end; trips begun on earlier dates count while they last. Rows without an end after
    the start are ignored.

    Changes are added up per instant before anything is ordered. The number under way at an
    instant is the sum of all changes on earlier dates, in earlier minutes of the date and
    earlier in the minute, so that a busy date is spread over many tasks; only the list of
    dates is ordered as a whole.
    """
    start, end = F.col(PICKUP), F.col(DROPOFF)
    event = lambda at, change, starts: F.struct(
        at.alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))
    changes = (
        trips.where(end > start)
        .select(F.inline(F.array(
            event(start, 1, 1), event(end, -1, 0), event(F.date_trunc("day", start), 0, 0))))
        .groupBy("at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
        .withColumn("date", F.to_date("at")).withColumn("minute", F.date_trunc("minute", "at"))
    )
    minutes = changes.groupBy("date", "minute").agg(F.sum("change").alias("change"))
    dates = minutes.groupBy("date").agg(F.sum("change").alias("change"))
    earlier = lambda window: F.coalesce(
        F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_date = dates.select("date", earlier(Window.orderBy("date")).alias("at_midnight"))
    by_minute = minutes.select(
        "date", "minute", earlier(Window.partitionBy("date").orderBy("minute")).alias("since_midnight"))
    in_minute = Window.partitionBy("date", "minute").orderBy("at")
    under_way = F.col("at_midnight") + F.col("since_midnight") + F.col("in_minute")
    return (
        changes.withColumn("in_minute", F.sum("change").over(in_minute.rowsBetween(Window.unboundedPreceding, 0)))
        .join(by_minute, ["date", "minute"]).join(by_date, "date")
        .groupBy(F.col("date").alias("pickup_date"))
        .agg(F.max(F.struct(under_way.alias("trips"), (-F.unix_micros("at")).alias("before"))).alias("peak"),
             F.max("starts").alias("starts"))
        .where("starts > 0")
        .select("pickup_date", F.col("peak.trips").alias("peak_trips"),
                F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))
    )
