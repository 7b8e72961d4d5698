"""Turning trip start and end values into instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A time of day alone may not start with the 'T' that joins it to a date.
TIME_MARK_ALONE = r"^[\x00-\x20\x7F]*T"


def parse_instant_text(text: Column) -> Column:
    """Parse timestamp text into a TIMESTAMP, or NULL when it is not a valid instant.

    White space around the value is ignored. Valid are

    * a date ``yyyy-M-d`` (years of four to six digits, with or without a sign), ``yyyy-M`` or ``yyyy``,
    * a full date followed by ``T`` or one space and a time ``H``, ``H:m`` or ``H:m:s``,
    * ``H:m`` or ``H:m:s`` alone, which mean today.

    After the seconds may stand a fraction, cut to microseconds, and a zone: ``Z``, an
    offset such as ``+05:30``, ``-4`` or ``UTC+3``, or a name such as ``Europe/Paris``.
    Text without a zone is read as wall time in the session time zone. Invalid text never
    raises, whatever ``spark.sql.ansi.enabled`` says.
    """
    return F.when(~text.rlike(TIME_MARK_ALONE), F.try_to_timestamp(text))


def instant_column(df: DataFrame, name: str) -> Column:
    """The column ``name`` of ``df`` as a TIMESTAMP, whatever its stored type.

    Text is parsed with :func:`parse_instant_text`; timestamps pass through
    unchanged, so typed exports lose no precision; dates and zone-less
    timestamps are read in the session time zone.
    """
    data_type = df.schema[name].dataType
    column = F.col(name)
    if isinstance(data_type, T.StringType):
        return parse_instant_text(column)
    if isinstance(data_type, T.TimestampType):
        return column
    return column.cast(T.TimestampType())


def epoch_seconds(instant: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC with the fraction dropped, so rounded toward zero."""
    return F.unix_timestamp(instant)
