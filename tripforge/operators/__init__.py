"""DataFrame transforms over trips: cleaning, quality views and aggregation."""

from tripforge.operators.aggregation import (
    ROUNDED_MEASURES,
    add_weekday_name,
    aggregate_trips,
    round_metrics,
    sort_by_weekday,
    trips_by_pickup_date,
    weekday_hour_report,
    weekday_report,
)
from tripforge.operators.cleaning import (
    RULE_NAMES,
    add_avg_speed,
    add_parsed_times,
    add_time_features,
    add_trip_duration,
    all_rules_pass,
    clean_trip_rules,
    clean_trips,
    enrich_trips,
    normalize_zips,
    parse_timestamps,
    parse_timestamps_once,
    project_trip_columns,
    quality_filter,
    validity_rules,
    with_raw_trip_rules,
)
from tripforge.operators.demand import peak_trips_in_progress
from tripforge.operators.quality import (
    arrival_lag_counts,
    audit_clean_trips,
    defect_counts,
    delivery_repeat_counts,
    failed_rule_names,
    rejected_trip_counts,
    rejected_trips,
    trip_quality_flags,
)
from tripforge.operators.subtotals import busiest_routes, trip_subtotals
from tripforge.operators.summaries import report_date_ranges, summarize_dates
from tripforge.operators.zones import (
    idle_time_before_pickup,
    suspect_speeds,
    typical_speeds,
    zone_vehicle_balance,
)

__all__ = [
    "ROUNDED_MEASURES",
    "RULE_NAMES",
    "add_avg_speed",
    "add_parsed_times",
    "add_time_features",
    "add_trip_duration",
    "add_weekday_name",
    "aggregate_trips",
    "all_rules_pass",
    "arrival_lag_counts",
    "audit_clean_trips",
    "busiest_routes",
    "clean_trip_rules",
    "clean_trips",
    "defect_counts",
    "delivery_repeat_counts",
    "enrich_trips",
    "failed_rule_names",
    "idle_time_before_pickup",
    "normalize_zips",
    "parse_timestamps",
    "parse_timestamps_once",
    "peak_trips_in_progress",
    "project_trip_columns",
    "quality_filter",
    "rejected_trip_counts",
    "rejected_trips",
    "report_date_ranges",
    "round_metrics",
    "sort_by_weekday",
    "summarize_dates",
    "suspect_speeds",
    "trip_quality_flags",
    "trip_subtotals",
    "trips_by_pickup_date",
    "typical_speeds",
    "validity_rules",
    "weekday_hour_report",
    "weekday_report",
    "with_raw_trip_rules",
    "zone_vehicle_balance",
]
