"""Small summaries per date that can be merged into figures for any range of dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.schema import DROPOFF_ZIP, FARE, PICKUP, PICKUP_ZIP

#: Size of the fare sketches: quantiles are off by about a third of a percent of the rides.
FARE_DETAIL = 1000
#: Binary logarithm of the size of the route sketches: counts are off by about one percent.
ROUTE_DETAIL = 14


def summarize_dates(trips: DataFrame) -> DataFrame:
    """One row per pickup date in the session time zone: ``pickup_date, total_rides, fares, routes``.

    ``fares`` is a quantile sketch of the fares (NaN left out) and ``routes`` a distinct-count
    sketch of the pairs of ZIPs. Both have a bounded size and are built up in every task
    before the shuffle.
    """
    route = F.concat(F.length(PICKUP_ZIP).cast("string"), F.lit(":"), F.col(PICKUP_ZIP), F.col(DROPOFF_ZIP))
    return trips.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.kll_sketch_agg_double(F.when(~F.isnan(FARE), F.col(FARE)), F.lit(FARE_DETAIL)).alias("fares"),
        F.hll_sketch_agg(route, F.lit(ROUTE_DETAIL)).alias("routes"),
    )


def report_date_ranges(summaries: DataFrame, ranges: Iterable[tuple[date, date]]) -> DataFrame:
    """Rides, median and 95th-percentile fare and distinct routes of ranges of dates, ends included.

    Reads the rows of :func:`summarize_dates` only. Rides are exact; the fares and the number of
    routes are estimates. A range without trips has 0 rides and routes, and NULL fares.
    """
    spark = summaries.sparkSession
    wanted = spark.createDataFrame(sorted(set(ranges)), "first_date date, last_date date")
    dates = wanted.withColumn("pickup_date", F.explode(F.sequence("first_date", "last_date")))
    quantile = lambda share: F.kll_sketch_get_quantile_double("fares", F.lit(share))
    return (
        dates.join(summaries, "pickup_date", "left").groupBy("first_date", "last_date")
        .agg(F.coalesce(F.sum("total_rides"), F.lit(0)).alias("total_rides"),
             F.kll_merge_agg_double("fares").alias("fares"), F.hll_union_agg("routes").alias("routes"),
             F.count("fares").alias("days"))
        .select("first_date", "last_date", "total_rides",
                F.when(F.col("days") > 0, quantile(0.5)).alias("median_fare"),
                F.when(F.col("days") > 0, quantile(0.95)).alias("p95_fare"),
                F.when(F.col("days") > 0, F.hll_sketch_estimate("routes")).otherwise(F.lit(0)).alias("distinct_routes"))
    )
