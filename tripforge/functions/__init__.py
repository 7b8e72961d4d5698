"""Column expressions for trip cleaning: built-in Spark functions only, so every
one stays inside whole-stage code generation and works in batch and streaming."""

from tripforge.functions.calendar import WEEKDAY_NAMES, day_of_week, hour_of_day, weekday_name
from tripforge.functions.measures import duration_minutes, speed_mph
from tripforge.functions.properties import is_malformed_json, whole_number_property
from tripforge.functions.timestamps import (
    epoch_seconds,
    instant_column,
    parse_instant_text,
)
from tripforge.functions.zip_codes import ZIP_PATTERN, normalize_zip

__all__ = [
    "WEEKDAY_NAMES",
    "ZIP_PATTERN",
    "day_of_week",
    "duration_minutes",
    "epoch_seconds",
    "hour_of_day",
    "instant_column",
    "is_malformed_json",
    "normalize_zip",
    "parse_instant_text",
    "speed_mph",
    "weekday_name",
    "whole_number_property",
]
