"""Column layouts of the three trip layers.

Raw (bronze) rows keep whatever columns the source delivers; the names below are
the ones the cleaning job reads. Cleaned (silver) rows and the weekday report
(gold) have fixed names and order, enforced by projection.
"""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZIP = "pickup_zip"
DROPOFF_ZIP = "dropoff_zip"
DISTANCE = "trip_distance"
FARE = "fare_amount"
DURATION = "trip_duration_minutes"
SPEED = "avg_speed_mph"
HOUR = "pickup_hour"
WEEKDAY = "pickup_day_of_week"
DAY_NAME = "day_name"

RAW_TRIP_COLUMNS = (PICKUP, DROPOFF, PICKUP_ZIP, DROPOFF_ZIP, DISTANCE, FARE)

CLEAN_TRIP_COLUMNS = (
    PICKUP,
    DROPOFF,
    PICKUP_ZIP,
    DROPOFF_ZIP,
    DISTANCE,
    FARE,
    DURATION,
    SPEED,
    HOUR,
    WEEKDAY,
)

MEASURE_COLUMNS = ("total_rides", "total_fare", "avg_distance", "avg_fare", "avg_speed")

REPORT_COLUMNS = (WEEKDAY, DAY_NAME) + MEASURE_COLUMNS

RAW_TEXT_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField(PICKUP, T.StringType()),
        T.StructField(DROPOFF, T.StringType()),
        T.StructField(PICKUP_ZIP, T.StringType()),
        T.StructField(DROPOFF_ZIP, T.StringType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

RAW_TYPED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField(PICKUP, T.TimestampType()),
        T.StructField(DROPOFF, T.TimestampType()),
        T.StructField(PICKUP_ZIP, T.IntegerType()),
        T.StructField(DROPOFF_ZIP, T.DoubleType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CLEAN_TRIP_SCHEMA = T.StructType(
    [
        T.StructField(PICKUP, T.TimestampType()),
        T.StructField(DROPOFF, T.TimestampType()),
        T.StructField(PICKUP_ZIP, T.StringType()),
        T.StructField(DROPOFF_ZIP, T.StringType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField(DURATION, T.DoubleType()),
        T.StructField(SPEED, T.DoubleType()),
        T.StructField(HOUR, T.IntegerType()),
        T.StructField(WEEKDAY, T.IntegerType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField(WEEKDAY, T.IntegerType()),
        T.StructField(DAY_NAME, T.StringType()),
        T.StructField("total_rides", T.LongType(), False),
        T.StructField("total_fare", T.DoubleType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_speed", T.DoubleType()),
    ]
)
