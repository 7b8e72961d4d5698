"""Data-quality views: per-row rule flags, rejected rows, rule failure counts, a
defect profile, an audit of stored cleaned trips, arrival lags and repeated
deliveries.

All rule-based views evaluate the same named rules as cleaning, on times parsed
once per row. Counts are aggregates with a partial step in every task, so each
task sends at most one row per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions import duration_minutes, normalize_zip
from tripforge.operators.cleaning import (
    PARSED_END,
    PARSED_START,
    RULE_NAMES,
    all_rules_pass,
    clean_trip_rules,
    with_raw_trip_rules,
)
from tripforge.schema import DISTANCE, DROPOFF_ZIP, FARE, PICKUP_ZIP, SPEED

# A stored ZIP must be ASCII digits only.
DIGITS_ONLY_PATTERN = r"^[0-9]+\z"


def _passes(rule):
    return F.coalesce(rule, F.lit(False))


def trip_quality_flags(raw: DataFrame, id_col: str = "trip_id") -> DataFrame:
    """One row per raw trip: its id, one never-NULL boolean per rule, and ``is_clean``."""
    parsed, rules = with_raw_trip_rules(raw)
    flags = {f"{name}_ok": _passes(rules[name]) for name in RULE_NAMES}
    return parsed.select(
        F.col(id_col),
        *[flag.alias(name) for name, flag in flags.items()],
        _passes(all_rules_pass(rules)).alias("is_clean"),
    )


def failed_rule_names(rules):
    """Array of the names of failed rules, in rule order; empty for clean rows."""
    return F.array_compact(
        F.array(*[F.when(~_passes(rules[name]), F.lit(name)) for name in RULE_NAMES])
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, all columns unchanged, plus ``failed_rules``."""
    parsed, rules = with_raw_trip_rules(raw)
    return (
        parsed.where(~_passes(all_rules_pass(rules)))
        .withColumn("failed_rules", failed_rule_names(rules))
        .drop(PARSED_START, PARSED_END)
    )


def rejected_trip_counts(raw: DataFrame) -> DataFrame:
    """One row of counts: all rows, clean rows, failures per rule, clean rows without pickup ZIP."""
    parsed, rules = with_raw_trip_rules(raw)
    clean = _passes(all_rules_pass(rules))
    pickup_zip = normalize_zip(F.col(PICKUP_ZIP))
    return parsed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        *[F.count_if(~_passes(rules[name])).alias(f"{name}_failed") for name in RULE_NAMES],
        F.count_if(clean & pickup_zip.isNull()).alias("clean_null_pickup_zip"),
    )


def audit_clean_trips(silver: DataFrame) -> DataFrame:
    """Count stored cleaned trips that break cleaning's promises; never fixes them.

    ``rule_violations``: rows failing any of the six rules. ``bad_speed``: speed
    NULL or not positive. ``bad_zip``: a non-NULL ZIP that is not digits only.
    A correct table gives 0 in all but ``total_rows``.
    """
    rules = clean_trip_rules()
    bad_zip = F.lit(False)
    for name in (PICKUP_ZIP, DROPOFF_ZIP):
        value = F.col(name)
        bad_zip = bad_zip | (value.isNotNull() & ~value.rlike(DIGITS_ONLY_PATTERN))
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~_passes(all_rules_pass(rules))).alias("rule_violations"),
        F.count_if(~_passes(F.col(SPEED) > 0)).alias("bad_speed"),
        F.count_if(bad_zip).alias("bad_zip"),
    )



def defect_counts(raw: DataFrame) -> DataFrame:
    """One row profiling the defects of raw trips and how many survive cleaning.

    Counts overlap: ``bad_start`` and ``null_end`` are times that do not parse
    (or are NULL); ``fare_not_positive`` and ``distance_not_positive`` are
    values <= 0; ``zero_duration`` and ``negative_duration`` count trips whose
    two times both parse; ``clean_null_pickup_zip`` counts surviving rows
    without a usable pickup ZIP.
    """
    parsed, rules = with_raw_trip_rules(raw)
    clean = _passes(all_rules_pass(rules))
    start, end = F.col(PARSED_START), F.col(PARSED_END)
    duration = duration_minutes(start, end)
    return parsed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(start.isNull()).alias("bad_start"),
        F.count_if(end.isNull()).alias("null_end"),
        F.count_if(_passes(F.col(FARE) <= 0)).alias("fare_not_positive"),
        F.count_if(_passes(F.col(DISTANCE) <= 0)).alias("distance_not_positive"),
        F.count_if(_passes(duration == 0)).alias("zero_duration"),
        F.count_if(_passes(duration < 0)).alias("negative_duration"),
        F.count_if(clean & normalize_zip(F.col(PICKUP_ZIP)).isNull()).alias("clean_null_pickup_zip"),
    )


def arrival_lag_counts(raw: DataFrame, arrival_col: str = "ingested_at") -> DataFrame:
    """Rows per whole days between a trip's parsed end and its arrival in the source.

    Late rows are why gold is recomputed from all of silver; this shows how
    late they come. ``lag_days`` is NULL when the end does not parse or the
    arrival is missing; ``clean_rows`` counts the rows that pass cleaning.
    Sorted by lag, NULL first.
    """
    parsed, rules = with_raw_trip_rules(raw)
    seconds = F.unix_seconds(F.col(arrival_col)) - F.unix_seconds(F.col(PARSED_END))
    lag_days = F.floor(seconds / F.lit(86400)).alias("lag_days")
    return (
        parsed.groupBy(lag_days)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_passes(all_rules_pass(rules))).alias("clean_rows"),
        )
        .orderBy(F.col("lag_days").asc_nulls_first())
    )


def delivery_repeat_counts(raw: DataFrame, record_col: str = "trip_id") -> DataFrame:
    """One row: distinct records, delivered rows, records delivered more than once, extra copies.

    Repeats are kept by cleaning (each delivery counts as a ride); this sizes
    them. Grouping by record id is a partial aggregate first, so a record with
    a huge number of copies collapses to one row per task before the shuffle.
    """
    per_record = raw.groupBy(record_col).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("delivered_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_records"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("extra_copies"),
    )
