"""Trip metrics per group and the weekday business report.

The aggregate is a plain ``groupBy().agg()``: Spark runs a partial aggregate in
every task before the shuffle, so each task sends at most one row per key and a
hot key (an airport zone, a busy weekday) costs no more than a quiet one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions import weekday_name
from tripforge.schema import (
    DAY_NAME,
    DISTANCE,
    FARE,
    HOUR,
    MEASURE_COLUMNS,
    PICKUP,
    REPORT_COLUMNS,
    SPEED,
    WEEKDAY,
)

# Report measures that are rounded; total_rides is a count and stays exact.
ROUNDED_MEASURES = ("total_fare", "avg_distance", "avg_fare", "avg_speed")


def aggregate_trips(df: DataFrame, group_cols: str | Column | Sequence = WEEKDAY) -> DataFrame:
    """Ride count, total fare and mean distance, fare and speed per group, unrounded.

    ``group_cols`` is one key or a sequence of keys (names or Columns).
    ``total_rides`` counts every row, NULL measures included; sums and means
    skip NULLs. ``avg_speed`` is the unweighted mean of per-trip speeds, not
    total distance over total time. A NULL key forms its own group.
    """
    keys = [group_cols] if isinstance(group_cols, (str, Column)) else list(group_cols)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.sum(FARE).alias("total_fare"),
        F.avg(DISTANCE).alias("avg_distance"),
        F.avg(FARE).alias("avg_fare"),
        F.avg(SPEED).alias("avg_speed"),
    )


def add_weekday_name(df: DataFrame, day_col: str = WEEKDAY) -> DataFrame:
    """Add ``day_name``, the English name of the weekday number in ``day_col``."""
    return df.withColumn(DAY_NAME, weekday_name(F.col(day_col)))


def round_metrics(df: DataFrame, precision: int = 2, columns=ROUNDED_MEASURES) -> DataFrame:
    """Round measures half away from zero on their decimal value (1.005 -> 1.01)."""
    return df.withColumns({name: F.round(F.col(name), precision) for name in columns})


def sort_by_weekday(df: DataFrame, day_col: str = WEEKDAY) -> DataFrame:
    """Global ascending sort by weekday, NULLs first, every column kept.

    A weekday has only eight possible values, so range partitioning on it
    alone would put each day (and all of a hot day) into one task. Rows are
    therefore also ordered by their position in the input: the sort is stable
    and the range partitioner can split a busy day across many tasks.
    """
    position = "__input_position"
    return (
        df.withColumn(position, F.monotonically_increasing_id())
        .orderBy(F.col(day_col).asc_nulls_first(), F.col(position))
        .drop(position)
    )


def weekday_report(clean: DataFrame, precision: int = 2) -> DataFrame:
    """Cleaned trips to the weekday report, sorted by weekday, NULL first.

    Measures are computed at full precision and rounded once. The aggregated
    result has at most eight rows (seven weekdays and NULL), so it is gathered
    into one partition and sorted there, without a range shuffle and its
    sampling job.
    """
    report = (
        aggregate_trips(clean, WEEKDAY)
        .transform(add_weekday_name)
        .transform(lambda df: round_metrics(df, precision))
        .select(*REPORT_COLUMNS)
    )
    return report.repartition(1).orderBy(F.col(WEEKDAY).asc_nulls_first())


def weekday_hour_report(clean: DataFrame, precision: int = 2) -> DataFrame:
    """The weekday report split by pickup hour: one row per weekday and hour present.

    A grid of at most 8 x 25 rows, sorted by weekday then hour (NULL first) in
    one partition.
    """
    report = (
        aggregate_trips(clean, [WEEKDAY, HOUR])
        .transform(add_weekday_name)
        .transform(lambda df: round_metrics(df, precision))
        .select(WEEKDAY, DAY_NAME, HOUR, *MEASURE_COLUMNS)
    )
    return report.repartition(1).orderBy(F.col(WEEKDAY).asc_nulls_first(), F.col(HOUR).asc_nulls_first())


def trips_by_pickup_date(clean: DataFrame) -> DataFrame:
    """Unrounded measures per pickup date in the session time zone."""
    return aggregate_trips(clean, F.to_date(F.col(PICKUP)).alias("pickup_date"))
