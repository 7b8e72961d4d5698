"""Calendar features of trip instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, in Spark's dayofweek numbering: 1 = Sunday ... 7 = Saturday.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def hour_of_day(instant: Column) -> Column:
    """Hour 0 to 23 of an instant in the session time zone."""
    return F.hour(instant)


def day_of_week(instant: Column) -> Column:
    """Weekday of an instant in the session time zone, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(instant)


def weekday_name(day_number: Column) -> Column:
    """English name of a weekday number; NULL for anything outside 1 to 7.

    A literal map lookup: 0, 8, negatives and NULL give NULL, never an error
    and never a wrap-around.
    """
    pairs = []
    for number, name in enumerate(WEEKDAY_NAMES, start=1):
        pairs += [F.lit(number).cast("long"), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), day_number.try_cast("long"))
