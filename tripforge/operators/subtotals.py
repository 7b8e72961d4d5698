"""Reports over several keys at once: subtotals and the busiest routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.schema import DISTANCE, DROPOFF_ZIP, FARE, PICKUP, PICKUP_ZIP, SPEED, WEEKDAY

PICKUP_DATE = "pickup_date"

#: The keys of each level of the subtotals.
LEVELS = {
    "all": (),
    "weekday": (WEEKDAY,),
    "date": (PICKUP_DATE,),
    "zip": (PICKUP_ZIP,),
    "weekday_zip": (WEEKDAY, PICKUP_ZIP),
    "date_zip": (PICKUP_DATE, PICKUP_ZIP),
}


def trip_subtotals(trips: DataFrame) -> DataFrame:
    """Rides, fares, distance and speed by date, weekday and pickup ZIP, with all subtotals.

    ``level`` names the keys a row is for; other keys are NULL. It tells a subtotal from trips
    without a ZIP, which form a group of their own. Measures are those of
    :func:`~tripforge.operators.aggregation.aggregate_trips`.

    Trips are summed once, by all three keys. The levels are grouping sets over those sums,
    so that the trips themselves are not copied for each level.
    """
    keys = [WEEKDAY, PICKUP_DATE, PICKUP_ZIP]
    measured = {"fare": FARE, "distance": DISTANCE, "speed": SPEED}
    finest = trips.groupBy(WEEKDAY, F.to_date(PICKUP).alias(PICKUP_DATE), PICKUP_ZIP).agg(
        F.count(F.lit(1)).alias("rides"),
        *[F.sum(column).alias(name) for name, column in measured.items()],
        *[F.count(column).alias(f"{name}_rows") for name, column in measured.items()],
    )
    level = F.col("grouping")
    names = None
    for name, own in LEVELS.items():
        left_out = sum(1 << place for place, key in enumerate(reversed(keys)) if key not in own)
        names = (F if names is None else names).when(level == left_out, name)
    mean = lambda name: F.try_divide(F.sum(name), F.sum(f"{name}_rows")).alias(f"avg_{name}")
    return (
        finest.groupingSets([[F.col(key) for key in own] for own in LEVELS.values()], *keys)
        .agg(F.grouping_id().alias("grouping"), F.sum("rides").alias("total_rides"), F.sum("fare").alias("total_fare"),
             mean("distance"), mean("fare"), mean("speed"))
        .select(names.alias("level"), PICKUP_DATE, WEEKDAY, PICKUP_ZIP, "total_rides", "total_fare",
                "avg_distance", "avg_fare", "avg_speed")
    )


def busiest_routes(trips: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` frequent dropoff ZIPs of each weekday and pickup ZIP, ranked from 1.

    Equally frequent ones rank by their text. Trips without one of the ZIPs are left out.
    Spark keeps only the first few of each group before it shuffles for the ranking.
    """
    ranking = Window.partitionBy(WEEKDAY, PICKUP_ZIP).orderBy(F.desc("total_rides"), DROPOFF_ZIP)
    return (
        trips.where(F.col(PICKUP_ZIP).isNotNull() & F.col(DROPOFF_ZIP).isNotNull())
        .groupBy(WEEKDAY, PICKUP_ZIP, DROPOFF_ZIP).agg(F.count(F.lit(1)).alias("total_rides"))
        .withColumn("route_rank", F.row_number().over(ranking)).where(F.col("route_rank") <= most)
        .select(WEEKDAY, PICKUP_ZIP, "route_rank", DROPOFF_ZIP, "total_rides")
    )
