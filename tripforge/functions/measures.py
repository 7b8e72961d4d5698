"""Trip measures derived from times and distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripforge.functions.timestamps import epoch_seconds


def duration_minutes(start: Column, end: Column) -> Column:
    """Signed minutes between two instants, each first rounded toward zero to its whole second.

    10:00:00.1 to 10:00:00.9 lasts 0 minutes; 10:00:00.9 to 10:00:01.1 lasts
    1/60. NULL when either instant is NULL. Independent of the time zone.
    """
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60)


def speed_mph(distance_miles: Column, minutes: Column) -> Column:
    """Signed miles per hour: distance over minutes, then times 60.

    NULL when the duration is zero or NULL; signs, NaN and infinities follow
    IEEE double arithmetic.
    """
    return F.try_divide(distance_miles, minutes) * F.lit(60)
