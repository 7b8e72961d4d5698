"""Raw trips to cleaned trips.

Every transform here is a narrow projection or filter over built-in
expressions: no shuffle, no Python evaluation, and the same code serves batch
DataFrames and streaming micro-batches. Only the columns named below are read,
so a Parquet scan prunes everything else.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions import (
    day_of_week,
    duration_minutes,
    hour_of_day,
    instant_column,
    normalize_zip,
    speed_mph,
)
from tripforge.schema import (
    CLEAN_TRIP_COLUMNS,
    DISTANCE,
    DROPOFF,
    DROPOFF_ZIP,
    DURATION,
    FARE,
    HOUR,
    PICKUP,
    PICKUP_ZIP,
    SPEED,
    WEEKDAY,
)

# Names of the six validity rules, in reporting order.
RULE_NAMES = ("fare", "distance", "duration", "start", "end", "order")


def parse_timestamps(
    df: DataFrame, pickup_col: str = PICKUP, dropoff_col: str = DROPOFF
) -> DataFrame:
    """Set the start and end columns to parsed instants.

    Reads ``pickup_col`` and ``dropoff_col`` (text or typed) and always writes
    the canonical ``tpep_pickup_datetime`` / ``tpep_dropoff_datetime`` names.
    Unparseable text becomes NULL.
    """
    return df.withColumns(
        {PICKUP: instant_column(df, pickup_col), DROPOFF: instant_column(df, dropoff_col)}
    )


def add_parsed_times(
    df: DataFrame,
    start_name: str,
    end_name: str,
    pickup_col: str = PICKUP,
    dropoff_col: str = DROPOFF,
) -> DataFrame:
    """Add the parsed start and end as ``start_name`` and ``end_name``, parsing each once.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into it, so a filter on parsed times would parse the text again
    for every predicate and once more for the output. A filter cannot move below
    the Generate that produces the columns it reads, so the times are produced
    by a one-row generator: each start and end is parsed exactly once per row.
    Existing columns keep their order; the parsed times come last.
    """
    parsed = F.struct(
        instant_column(df, pickup_col).alias(start_name),
        instant_column(df, dropoff_col).alias(end_name),
    )
    others = [F.col(f"`{name}`") for name in df.columns if name not in (start_name, end_name)]
    return df.select(*others, F.inline(F.array(parsed)))


def parse_timestamps_once(
    df: DataFrame, pickup_col: str = PICKUP, dropoff_col: str = DROPOFF
) -> DataFrame:
    """:func:`parse_timestamps` as a generator step that later filters stay above
    (see :func:`add_parsed_times`)."""
    return add_parsed_times(df, PICKUP, DROPOFF, pickup_col, dropoff_col)


def normalize_zips(df: DataFrame, columns: Iterable[str] = (PICKUP_ZIP, DROPOFF_ZIP)) -> DataFrame:
    """Replace each named ZIP column with its normalized digit string (or NULL)."""
    return df.withColumns({name: normalize_zip(F.col(name)) for name in columns})


def add_trip_duration(
    df: DataFrame, pickup_col: str = PICKUP, dropoff_col: str = DROPOFF
) -> DataFrame:
    """Add ``trip_duration_minutes`` from two timestamp columns."""
    return df.withColumn(DURATION, duration_minutes(F.col(pickup_col), F.col(dropoff_col)))


def add_avg_speed(df: DataFrame, distance_col: str = DISTANCE, duration_col: str = DURATION) -> DataFrame:
    """Add ``avg_speed_mph`` from a distance and a duration column."""
    return df.withColumn(SPEED, speed_mph(F.col(distance_col), F.col(duration_col)))


def add_time_features(df: DataFrame, instant_col: str = PICKUP) -> DataFrame:
    """Add ``pickup_hour`` and ``pickup_day_of_week`` of one timestamp column."""
    instant = F.col(instant_col)
    return df.withColumns({HOUR: hour_of_day(instant), WEEKDAY: day_of_week(instant)})


def project_trip_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep the ten cleaned-trip columns in their fixed order, after any ``keep`` columns."""
    return df.select(*keep, *CLEAN_TRIP_COLUMNS)


def validity_rules(
    fare: Column, distance: Column, duration: Column, start: Column, end: Column
) -> dict[str, Column]:
    """The six rules a trip must pass, by name. A rule on NULL is NULL (fails).

    Spark orders NaN above every number, so NaN and +Infinity pass ``> 0``. NaN is
    named, as a Parquet block may leave it out of the maximum that a pushed filter
    goes by. There are no upper bounds.
    """
    return {
        "fare": (fare > 0) | F.isnan(fare),
        "distance": (distance > 0) | F.isnan(distance),
        "duration": duration > 0,
        "start": start.isNotNull(),
        "end": end.isNotNull(),
        "order": end > start,
    }


def clean_trip_rules() -> dict[str, Column]:
    """The six rules over the columns of an enriched or cleaned trip."""
    return validity_rules(F.col(FARE), F.col(DISTANCE), F.col(DURATION), F.col(PICKUP), F.col(DROPOFF))


PARSED_START = "__parsed_start"
PARSED_END = "__parsed_end"


def with_raw_trip_rules(raw: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Raw rows with their parsed times added, and the six rules over them.

    The raw columns stay untouched; drop ``PARSED_START`` and ``PARSED_END``
    when done.
    """
    parsed = add_parsed_times(raw, PARSED_START, PARSED_END)
    start, end = F.col(PARSED_START), F.col(PARSED_END)
    rules = validity_rules(F.col(FARE), F.col(DISTANCE), duration_minutes(start, end), start, end)
    return parsed, rules


def all_rules_pass(rules: dict[str, Column]) -> Column:
    """Conjunction of the rules; NULL counts as failing when used as a filter."""
    condition = None
    for rule in rules.values():
        condition = rule if condition is None else condition & rule
    return condition


def quality_filter(df: DataFrame) -> DataFrame:
    """Keep only trips that pass all six rules. Other columns are untouched."""
    return df.where(all_rules_pass(clean_trip_rules()))


def enrich_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse, normalize and derive the ten cleaned-trip columns for every raw row.

    Nothing is dropped. Source columns such as ``trip_id`` and ``ingested_at``
    are not kept unless named in ``keep`` (they then come first, unchanged).
    """
    return (
        raw.transform(parse_timestamps)
        .transform(normalize_zips)
        .transform(add_trip_duration)
        .transform(add_avg_speed)
        .transform(add_time_features)
        .transform(lambda df: project_trip_columns(df, keep))
    )


def clean_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw trips (text or typed export) to cleaned trips, batch or stream.

    Keeps exactly the rows of :func:`enrich_trips` that pass all six rules.
    Repeated input rows stay repeated; a NULL or invalid ZIP never drops a row.
    Applying it to its own output changes nothing. ``keep`` carries extra
    source columns (for example a record id) in front of the ten columns.

    Plan: the fare and distance rules read raw columns, so they run right after the
    scan and spare the rest of the work for rows that fail. The times are then parsed once
    (:func:`parse_timestamps_once`). The duration rule completes the check:
    a positive duration computed from the parsed start and end means both are
    present and, since dropping fractions keeps their order, that the end is strictly
    after the start; so the last three rules hold without being evaluated again.
    """
    rules = validity_rules(F.col(FARE), F.col(DISTANCE), F.col(DURATION), F.col(PICKUP), F.col(DROPOFF))
    return (
        raw.where(rules["fare"] & rules["distance"])
        .transform(parse_timestamps_once)
        .transform(normalize_zips)
        .transform(add_trip_duration)
        .transform(add_avg_speed)
        .transform(add_time_features)
        .transform(lambda df: project_trip_columns(df, keep))
        .where(rules["duration"])
    )
