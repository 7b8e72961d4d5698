"""Where vehicles wait, where they run short, and which trips look wrong for their zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.schema import DROPOFF, DROPOFF_ZIP, PICKUP, PICKUP_ZIP, SPEED


def idle_time_before_pickup(trips: DataFrame, piece: str = "hour") -> DataFrame:
    """How long before each pickup a vehicle last became free in the same zone.

    One row per trip: its start and pickup ZIP, ``last_dropoff``, the latest dropoff in that
    ZIP strictly before the start, and ``idle_minutes`` since then. Both are NULL without such
    a dropoff or without a ZIP. ZIPs compare as text.

    Pickups and dropoffs of a zone are put in order in pieces of one ``piece`` each, so that
    a busy zone is spread over many tasks. The latest dropoff before each piece is found from
    one row per zone and piece, and enters the piece as its first event.
    """
    pickups = trips.select(F.col(PICKUP_ZIP).alias("zip"), F.col(PICKUP).alias("at"),
                           F.lit(None).cast("timestamp").alias("free"), F.lit(1).alias("kind"))
    # Repeated dropoffs change nothing. At one instant, pickups (1) come before dropoffs (2).
    dropoffs = (
        trips.where(F.col(DROPOFF_ZIP).isNotNull() & F.col(DROPOFF).isNotNull())
        .select(F.col(DROPOFF_ZIP).alias("zip"), F.col(DROPOFF).alias("at")).distinct()
        .select("zip", "at", F.col("at").alias("free"), F.lit(2).alias("kind"))
    )
    events = pickups.union(dropoffs).withColumn("piece", F.date_trunc(piece, "at"))
    earlier = Window.partitionBy("zip").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.where("zip is not null").groupBy("zip", "piece").agg(F.max("free").alias("free"))
        .withColumn("free", F.max("free").over(earlier)).where("free is not null")
        .select("zip", F.col("piece").alias("at"), "free", F.lit(0).alias("kind"), "piece")
    )
    so_far = Window.partitionBy("zip", "piece").orderBy("at", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    idle = (F.unix_micros("at") - F.unix_micros("last_dropoff")) / F.lit(60e6)
    return (
        events.union(carried).withColumn("last_dropoff", F.max("free").over(so_far)).where("kind = 1")
        .select(F.col("at").alias(PICKUP), F.col("zip").alias(PICKUP_ZIP), "last_dropoff",
                idle.alias("idle_minutes"))
    )


def zone_vehicle_balance(trips: DataFrame) -> DataFrame:
    """Pickups and dropoffs per ZIP and hour, and the surplus of dropoffs since midnight.

    Returns ``zip, hour_start, pickups, dropoffs, balance`` for each hour, in the session time
    zone, in which a trip starts or ends in the ZIP. Each end of a trip counts at its own time
    and place; a NULL ZIP leaves out only its own end.
    """
    end = lambda place, at, pickup: F.struct(
        F.col(place).alias("zip"), F.date_trunc("hour", at).alias("hour_start"),
        F.lit(pickup).alias("pickups"), F.lit(1 - pickup).alias("dropoffs"))
    since_midnight = (
        Window.partitionBy("zip", F.to_date("hour_start")).orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        trips.select(F.inline(F.array(end(PICKUP_ZIP, PICKUP, 1), end(DROPOFF_ZIP, DROPOFF, 0))))
        .where("zip is not null and hour_start is not null").groupBy("zip", "hour_start")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
        .withColumn("balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(since_midnight))
    )


def typical_speeds(trips: DataFrame, steps_per_mph: int = 10) -> DataFrame:
    """The exact median speed of each pickup ZIP: ``pickup_zip, typical_speed``; NULL is a ZIP of its own.

    Speeds are first counted in steps. Only those in the steps that hold the middle ones are
    then put in order, so a busy zone is never sorted or held as a whole.
    """
    largest = F.lit((1 << 63) - 1)
    step = F.when(F.isnan(SPEED) | (F.col(SPEED) > 1e15), largest).otherwise(F.floor(F.col(SPEED) * steps_per_mph))
    speeds = trips.where(F.col(SPEED).isNotNull()).select(
        F.col(PICKUP_ZIP).alias("zip"), F.col(SPEED).alias("speed"), step.alias("step"))
    up_to = Window.partitionBy("zip").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = (
        speeds.groupBy("zip", "step").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("until", F.sum("rows").over(up_to)).withColumn("all", F.sum("rows").over(Window.partitionBy("zip")))
        .withColumn("low", F.expr("(all + 1) div 2")).withColumn("high", F.expr("all div 2 + 1"))
        .withColumn("before", F.col("until") - F.col("rows"))
        .where((F.col("until") >= F.col("low")) & (F.col("before") < F.col("high")))
        .select(F.col("zip").alias("_zip"), F.col("step").alias("_step"), "before", "low", "high")
    )
    in_step = Window.partitionBy("zip", "step").orderBy("speed")
    return (
        speeds.join(middle, F.col("zip").eqNullSafe(F.col("_zip")) & (F.col("step") == F.col("_step")))
        .withColumn("place", F.col("before") + F.row_number().over(in_step))
        .where((F.col("place") == F.col("low")) | (F.col("place") == F.col("high")))
        .groupBy(F.col("zip").alias(PICKUP_ZIP)).agg(F.avg("speed").alias("typical_speed"))
    )


def suspect_speeds(trips: DataFrame, factor: float = 5) -> DataFrame:
    """Trips more than ``factor`` times as fast or slow as their pickup ZIP's median, which is added.

    Such trips are mostly position jumps and trips of a second. NaN counts as faster than any number.
    """
    typical = typical_speeds(trips).withColumnRenamed(PICKUP_ZIP, "_zip")
    out_of_line = (F.col(SPEED) > F.col("typical_speed") * factor) | (F.col(SPEED) < F.col("typical_speed") / factor)
    return (
        trips.join(typical, F.col(PICKUP_ZIP).eqNullSafe(F.col("_zip"))).where(out_of_line)
        .select(*[trips[name] for name in trips.columns], "typical_speed")
    )
