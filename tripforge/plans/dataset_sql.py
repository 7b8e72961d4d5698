"""Expected-result SQL, in DuckDB's dialect, for the dataset jobs.

Each constant states independently what one job returns, over views named
after the dataset tables (``trip_feed``, ``trip_feed_typed``,
``trips_clean``). The tests run both and compare. Instants are returned as
naive UTC timestamps. The fragments below restate the trip rules in DuckDB
terms: DuckDB numbers weekdays from 0, prints doubles differently and rounds
binary doubles, so those steps are spelled out by value.
"""

from __future__ import annotations

# Shape of valid instant text (DuckDB/RE2 syntax), but for zone names and times without a
# date. The capturing groups are, in order: year, month, day, hour, minute, second, first six
# fraction digits, offset sign, offset hours, offset minutes.
_INSTANT_SHAPE = (
    r"^[\x00-\x20]*([+-]?[0-9]{4,6})(?:-([0-9]{1,2})(?:-([0-9]{1,2})"
    r"(?:[T ]([0-9]{1,2})(?::([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]{0,6})[0-9]*)?"
    r"(?: ?(?:Z|(?:UTC|GMT|UT)?(?:([+-])([0-9]{1,2})(?::?([0-9]{2}))?)?))?)?)?)?"
    r")?)?[\x00-\x20]*$"
)
_INSTANT_PARTS = ("y", "mo", "d", "h", "mi", "s", "f", "sign", "oh", "om")


def _instant_from_text(text: str) -> str:
    """Naive UTC TIMESTAMP of instant text, NULL when invalid."""
    names = ", ".join(f"'{name}'" for name in _INSTANT_PARTS)
    parts = f"regexp_extract({text}, '{_INSTANT_SHAPE}', [{names}])"

    def number(name: str, default: int) -> str:
        return f"coalesce(CAST(nullif(p.{name}, '') AS INTEGER), {default})"

    wall = (
        "try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', "
        f"{number('y', 0)}, {number('mo', 1)}, {number('d', 1)}, "
        f"{number('h', 0)}, {number('mi', 0)}, {number('s', 0)}), '%Y-%m-%d %H:%M:%S')"
    )
    fraction = "to_microseconds(CAST(rpad(p.f, 6, '0') AS BIGINT))"
    offset_minutes = (
        f"(CASE p.sign WHEN '-' THEN -1 ELSE 1 END) * ({number('oh', 0)} * 60 + {number('om', 0)})"
    )
    return (
        f"CASE WHEN regexp_matches({text}, '{_INSTANT_SHAPE}') THEN "
        f"(SELECT {wall} + {fraction} - to_minutes({offset_minutes}) FROM (SELECT {parts} AS p)) END"
    )


def _naive_utc(instant: str) -> str:
    """A stored instant (DuckDB TIMESTAMPTZ) as a naive UTC TIMESTAMP."""
    return f"make_timestamp(epoch_us({instant}))"


def _zip_from_text(text: str) -> str:
    return rf"nullif(regexp_extract(trim({text}, ' '), '^([0-9]+)(\.0+)?$', 1), '')"


def _zip_from_integer(value: str) -> str:
    return f"CASE WHEN {value} >= 0 THEN CAST({value} AS VARCHAR) END"


def _zip_from_double(value: str) -> str:
    # Spark writes doubles from 1e7 up in scientific notation, which is not a ZIP.
    return (
        f"CASE WHEN isfinite({value}) AND NOT signbit({value}) AND {value} = floor({value}) "
        f"AND {value} < 10000000 THEN CAST(CAST({value} AS BIGINT) AS VARCHAR) END"
    )


def _duration(start: str, end: str) -> str:
    return (
        f"(trunc(epoch_us({end}) / 1000000) - trunc(epoch_us({start}) / 1000000)) / 60.0"
    )


def _speed(distance: str, minutes: str) -> str:
    return f"CASE WHEN {minutes} <> 0 THEN {distance} / {minutes} * 60 END"


def _round2(value: str) -> str:
    # Half away from zero on the shortest decimal form of the double.
    return (
        f"CASE WHEN isfinite({value}) THEN "
        f"CAST(round(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) "
        f"ELSE {value} END"
    )


_WEEKDAY_NAME = (
    "CASE pickup_day_of_week WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' "
    "WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END"
)

_RULES = {
    "fare": "fare_amount > 0",
    "distance": "trip_distance > 0",
    "duration": "trip_duration_minutes > 0",
    "start": "tpep_pickup_datetime IS NOT NULL",
    "end": "tpep_dropoff_datetime IS NOT NULL",
    "order": "tpep_dropoff_datetime > tpep_pickup_datetime",
}


def _passes(rule: str) -> str:
    return f"coalesce({rule}, false)"


ALL_RULES_SQL = " AND ".join(_passes(rule) for rule in _RULES.values())

_CLEAN_COLUMNS = (
    "tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zip, dropoff_zip, trip_distance, "
    "fare_amount, trip_duration_minutes, avg_speed_mph, pickup_hour, pickup_day_of_week"
)


def enriched_trips_sql(table: str, typed: bool, keep: dict[str, str] | None = None) -> str:
    """SELECT of every row of a raw feed with the ten derived columns.

    ``keep`` maps extra output names to raw-column expressions carried alongside.
    """
    if typed:
        start, end = _naive_utc("tpep_pickup_datetime"), _naive_utc("tpep_dropoff_datetime")
        pickup_zip, dropoff_zip = _zip_from_integer("pickup_zip"), _zip_from_double("dropoff_zip")
    else:
        start, end = _instant_from_text("tpep_pickup_datetime"), _instant_from_text("tpep_dropoff_datetime")
        pickup_zip, dropoff_zip = _zip_from_text("pickup_zip"), _zip_from_text("dropoff_zip")
    keep = keep or {}
    carried = "".join(f"{expr} AS {alias}, " for alias, expr in keep.items())
    carried_names = "".join(f"{alias}, " for alias in keep)
    return f"""
SELECT {carried_names}{_CLEAN_COLUMNS} FROM (
  SELECT *, {_speed('trip_distance', 'trip_duration_minutes')} AS avg_speed_mph,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week
  FROM (
    SELECT *, {_duration('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS trip_duration_minutes
    FROM (
      SELECT {carried}{start} AS tpep_pickup_datetime, {end} AS tpep_dropoff_datetime,
             {pickup_zip} AS pickup_zip, {dropoff_zip} AS dropoff_zip,
             trip_distance, fare_amount
      FROM {table}
    )
  )
)"""


def clean_trips_sql(table: str, typed: bool, keep: dict[str, str] | None = None) -> str:
    """SELECT of the rows of a raw feed that pass all six rules, cleaned."""
    return f"SELECT * FROM ({enriched_trips_sql(table, typed, keep)}) WHERE {ALL_RULES_SQL}"


def aggregate_trips_sql(source: str, key: str) -> str:
    return f"""
SELECT {key}, count(*) AS total_rides, sum(fare_amount) AS total_fare,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
       avg(avg_speed_mph) AS avg_speed
FROM ({source}) GROUP BY {key}"""


def weekday_report_sql(source: str) -> str:
    return f"""
SELECT pickup_day_of_week, {_WEEKDAY_NAME} AS day_name, total_rides,
       {_round2('total_fare')} AS total_fare, {_round2('avg_distance')} AS avg_distance,
       {_round2('avg_fare')} AS avg_fare, {_round2('avg_speed')} AS avg_speed
FROM ({aggregate_trips_sql(source, 'pickup_day_of_week')})
ORDER BY pickup_day_of_week NULLS FIRST"""


_CLEAN_TABLE = f"""
SELECT {_naive_utc('tpep_pickup_datetime')} AS tpep_pickup_datetime,
       {_naive_utc('tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
       pickup_zip, dropoff_zip, trip_distance, fare_amount, trip_duration_minutes,
       avg_speed_mph, pickup_hour, pickup_day_of_week
FROM trips_clean"""

_FEED_TABLE = f"""
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zip, dropoff_zip,
       trip_distance, fare_amount, {_naive_utc('ingested_at')} AS ingested_at
FROM trip_feed"""

_FEED_WITH_RULES = f"""
SELECT f.*, {', '.join(f'{_passes(rule)} AS {name}_ok' for name, rule in _RULES.items())},
       {ALL_RULES_SQL} AS is_clean
FROM ({enriched_trips_sql('trip_feed', False, keep={
    'trip_id': 'trip_id',
    'raw_pickup': 'tpep_pickup_datetime',
    'raw_dropoff': 'tpep_dropoff_datetime',
    'raw_pickup_zip': 'pickup_zip',
    'raw_dropoff_zip': 'dropoff_zip',
    'ingested_at': 'ingested_at',
})}) f"""

# Start and end text of trip_feed parsed to instants.
PARSED_FEED_TIMES_SQL = f"""
SELECT trip_id, {_instant_from_text('tpep_pickup_datetime')} AS tpep_pickup_datetime,
       {_instant_from_text('tpep_dropoff_datetime')} AS tpep_dropoff_datetime
FROM trip_feed"""

# ZIP text of trip_feed normalized to digit strings.
NORMALIZED_FEED_ZIPS_SQL = f"""
SELECT trip_id, {_zip_from_text('pickup_zip')} AS pickup_zip,
       {_zip_from_text('dropoff_zip')} AS dropoff_zip
FROM trip_feed"""

# Numeric ZIPs of trip_feed_typed normalized to digit strings.
NORMALIZED_TYPED_ZIPS_SQL = f"""
SELECT trip_id, {_zip_from_integer('pickup_zip')} AS pickup_zip,
       {_zip_from_double('dropoff_zip')} AS dropoff_zip
FROM trip_feed_typed"""

# Whole-second durations of trip_feed_typed rows.
TYPED_TRIP_DURATIONS_SQL = f"""
SELECT trip_id, {_duration('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS trip_duration_minutes
FROM trip_feed_typed"""

# Durations and speeds of trip_feed_typed rows.
TYPED_TRIP_SPEEDS_SQL = f"""
SELECT trip_id, trip_duration_minutes, {_speed('trip_distance', 'trip_duration_minutes')} AS avg_speed_mph
FROM (
  SELECT trip_id, trip_distance,
         {_duration('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS trip_duration_minutes
  FROM trip_feed_typed
)"""

# UTC pickup hour and weekday of trip_feed_typed rows.
TYPED_TIME_FEATURES_SQL = f"""
SELECT trip_id, CAST(hour({_naive_utc('tpep_pickup_datetime')}) AS INTEGER) AS pickup_hour,
       CAST(dayofweek({_naive_utc('tpep_pickup_datetime')}) + 1 AS INTEGER) AS pickup_day_of_week
FROM trip_feed_typed"""

# Every trip_feed row with the ten cleaned-trip columns.
ENRICHED_FEED_SQL = enriched_trips_sql("trip_feed", False)

# trip_feed_typed rows with duration that pass all six rules.
TYPED_QUALITY_FILTER_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       trip_duration_minutes
FROM (
  SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
         {_duration('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS trip_duration_minutes
  FROM (
    SELECT trip_id, {_naive_utc('tpep_pickup_datetime')} AS tpep_pickup_datetime,
           {_naive_utc('tpep_dropoff_datetime')} AS tpep_dropoff_datetime, trip_distance, fare_amount
    FROM trip_feed_typed
  )
)
WHERE {ALL_RULES_SQL}"""

# Cleaned trips of trip_feed.
CLEANED_FEED_SQL = clean_trips_sql("trip_feed", False)

# Cleaned trips of trip_feed_typed.
CLEANED_TYPED_FEED_SQL = clean_trips_sql("trip_feed_typed", True)

# trip_feed exactly as stored.
FEED_ROWS_SQL = _FEED_TABLE

# trips_clean exactly as stored.
CLEAN_TRIPS_ROWS_SQL = _CLEAN_TABLE

# Weekday report over trips_clean.
CLEAN_TRIPS_WEEKDAY_REPORT_SQL = weekday_report_sql(_CLEAN_TABLE)

# Weekday report over cleaned trip_feed.
FEED_WEEKDAY_REPORT_SQL = weekday_report_sql(CLEANED_FEED_SQL)

# Weekday report over cleaned trip_feed_typed.
TYPED_FEED_WEEKDAY_REPORT_SQL = weekday_report_sql(CLEANED_TYPED_FEED_SQL)

# Rule outcomes per trip_feed row.
FEED_QUALITY_FLAGS_SQL = f"""
SELECT trip_id, fare_ok, distance_ok, duration_ok, start_ok, end_ok, order_ok, is_clean
FROM ({_FEED_WITH_RULES})"""

# Rule failure counts over trip_feed.
FEED_REJECTION_COUNTS_SQL = f"""
SELECT count(*) AS raw_rows, count(*) FILTER (WHERE is_clean) AS clean_rows,
       {', '.join(f'count(*) FILTER (WHERE NOT {name}_ok) AS {name}_failed' for name in _RULES)},
       count(*) FILTER (WHERE is_clean AND pickup_zip IS NULL) AS clean_null_pickup_zip
FROM ({_FEED_WITH_RULES})"""

# trip_feed rows that cleaning drops, with the rules they fail.
QUARANTINED_FEED_ROWS_SQL = f"""
SELECT trip_id, raw_pickup AS tpep_pickup_datetime, raw_dropoff AS tpep_dropoff_datetime,
       raw_pickup_zip AS pickup_zip, raw_dropoff_zip AS dropoff_zip, trip_distance, fare_amount,
       {_naive_utc('ingested_at')} AS ingested_at,
       list_filter([{', '.join(f"CASE WHEN NOT {name}_ok THEN '{name}' END" for name in _RULES)}],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM ({_FEED_WITH_RULES})
WHERE NOT is_clean"""

# Invariant audit of trips_clean.
AUDITED_CLEAN_TRIPS_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE NOT ({ALL_RULES_SQL})) AS rule_violations,
       count(*) FILTER (WHERE NOT coalesce(avg_speed_mph > 0, false)) AS bad_speed,
       count(*) FILTER (WHERE (pickup_zip IS NOT NULL AND NOT regexp_full_match(pickup_zip, '[0-9]+'))
                           OR (dropoff_zip IS NOT NULL AND NOT regexp_full_match(dropoff_zip, '[0-9]+')))
         AS bad_zip
FROM ({_CLEAN_TABLE})"""

# Layer row counts after a backfill of trip_feed.
FEED_LAYER_RECONCILIATION_SQL = f"""
WITH silver AS ({CLEANED_FEED_SQL}),
     rides AS (SELECT count(*) AS n FROM silver)
SELECT 'bronze' AS layer, (SELECT count(*) FROM trip_feed) AS row_count, (SELECT n FROM rides) AS rides_total
UNION ALL
SELECT 'silver', (SELECT n FROM rides), (SELECT n FROM rides)
UNION ALL
SELECT 'gold', (SELECT count(DISTINCT coalesce(pickup_day_of_week, -1)) FROM silver), (SELECT n FROM rides)"""

# Unrounded measures of trips_clean per weekday, hour, pickup ZIP and dropoff ZIP.
TRIPS_BY_WEEKDAY_SQL = aggregate_trips_sql(_CLEAN_TABLE, "pickup_day_of_week")
TRIPS_BY_HOUR_SQL = aggregate_trips_sql(_CLEAN_TABLE, "pickup_hour")
TRIPS_BY_PICKUP_ZIP_SQL = aggregate_trips_sql(_CLEAN_TABLE, "pickup_zip")
TRIPS_BY_DROPOFF_ZIP_SQL = aggregate_trips_sql(_CLEAN_TABLE, "dropoff_zip")

# trips_clean with weekday names.
NAMED_WEEKDAYS_SQL = f"SELECT *, {_WEEKDAY_NAME} AS day_name FROM ({_CLEAN_TABLE})"

# trips_clean sorted by weekday, NULL first.
TRIPS_SORTED_BY_WEEKDAY_SQL = f"SELECT * FROM ({_CLEAN_TABLE}) ORDER BY pickup_day_of_week NULLS FIRST"

# Unrounded measures of trips_clean per UTC pickup date.
TRIPS_PER_PICKUP_DATE_SQL = aggregate_trips_sql(
    f"SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, * FROM ({_CLEAN_TABLE})", "pickup_date"
)

# Unrounded measures of trips_clean per pickup and dropoff ZIP pair.
TRIPS_BY_ZONE_PAIR_SQL = aggregate_trips_sql(_CLEAN_TABLE, "pickup_zip, dropoff_zip")

# Rounded measures of trips_clean per weekday and hour.
CLEAN_TRIPS_WEEKDAY_HOUR_REPORT_SQL = f"""
SELECT pickup_day_of_week, {_WEEKDAY_NAME} AS day_name, pickup_hour, total_rides,
       {_round2('total_fare')} AS total_fare, {_round2('avg_distance')} AS avg_distance,
       {_round2('avg_fare')} AS avg_fare, {_round2('avg_speed')} AS avg_speed
FROM ({aggregate_trips_sql(_CLEAN_TABLE, 'pickup_day_of_week, pickup_hour')})
ORDER BY pickup_day_of_week NULLS FIRST, pickup_hour NULLS FIRST"""

# trip_feed rows per whole-day lag between parsed end and arrival.
FEED_ARRIVAL_LAGS_SQL = f"""
SELECT CAST(floor((epoch_us(ingested_at) // 1000000 - floor(epoch_us(tpep_dropoff_datetime) / 1000000))
                  / 86400) AS BIGINT) AS lag_days,
       count(*) AS rows, count(*) FILTER (WHERE is_clean) AS clean_rows
FROM ({_FEED_WITH_RULES})
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

# Repeated deliveries of trip_feed records.
FEED_REPEATED_DELIVERIES_SQL = """
SELECT count(*) AS distinct_records, CAST(coalesce(sum(copies), 0) AS BIGINT) AS delivered_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_records,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS extra_copies
FROM (SELECT trip_id, count(*) AS copies FROM trip_feed GROUP BY trip_id)"""

# trips_clean with the pickup dates of April 2025 taken from cleaned trip_feed rows.
_IN_APRIL = "tpep_pickup_datetime >= TIMESTAMP '2025-04-01' AND tpep_pickup_datetime < TIMESTAMP '2025-05-01'"
CLEAN_TRIPS_DATES_RESTATED_SQL = f"""
SELECT * FROM ({_CLEAN_TABLE}) WHERE NOT ({_IN_APRIL})
UNION ALL
SELECT * FROM ({CLEANED_FEED_SQL}) WHERE {_IN_APRIL}"""

# Most trips of trips_clean under way at once per pickup date, and the first such instant.
CLEAN_TRIPS_DAILY_PEAKS_SQL = f"""
WITH trips AS (
    SELECT tpep_pickup_datetime AS started, tpep_dropoff_datetime AS ended
    FROM ({_CLEAN_TABLE}) WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
changes AS (
    SELECT started AS instant, 1 AS change FROM trips
    UNION ALL SELECT ended, -1 FROM trips
    UNION ALL SELECT DISTINCT CAST(CAST(started AS DATE) AS TIMESTAMP), 0 FROM trips),
levels AS (
    SELECT instant, CAST(sum(sum(change)) OVER (ORDER BY instant) AS BIGINT) AS under_way
    FROM changes GROUP BY instant),
ranked AS (
    SELECT CAST(instant AS DATE) AS pickup_date, under_way AS peak_trips, instant AS peak_at,
           row_number() OVER (PARTITION BY CAST(instant AS DATE) ORDER BY under_way DESC, instant) AS place
    FROM levels)
SELECT pickup_date, peak_trips, peak_at FROM ranked
WHERE place = 1 AND pickup_date IN (SELECT CAST(started AS DATE) FROM trips)"""


# The latest dropoff in its ZIP strictly before each pickup, and the minutes since.
CLEAN_TRIPS_IDLE_TIMES_SQL = f"""
WITH trips AS ({_CLEAN_TABLE}),
free AS (SELECT DISTINCT dropoff_zip AS zip, tpep_dropoff_datetime AS at FROM trips WHERE dropoff_zip IS NOT NULL)
SELECT t.tpep_pickup_datetime, t.pickup_zip, free.at AS last_dropoff,
       (epoch_us(t.tpep_pickup_datetime) - epoch_us(free.at)) / 60e6 AS idle_minutes
FROM trips t ASOF LEFT JOIN free ON t.pickup_zip = free.zip AND t.tpep_pickup_datetime > free.at"""

# Pickups and dropoffs per ZIP and hour, and their balance since midnight.
CLEAN_TRIPS_ZONE_BALANCE_SQL = f"""
WITH trips AS ({_CLEAN_TABLE}),
ends AS (
  SELECT pickup_zip AS zip, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS up, 0 AS down FROM trips
  UNION ALL
  SELECT dropoff_zip, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM trips),
hours AS (
  SELECT zip, hour_start, CAST(sum(up) AS BIGINT) AS pickups, CAST(sum(down) AS BIGINT) AS dropoffs
  FROM ends WHERE zip IS NOT NULL GROUP BY zip, hour_start)
SELECT *, CAST(sum(dropoffs - pickups) OVER (
  PARTITION BY zip, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS balance
FROM hours"""

# Trips more than five times as fast or slow as the median of their pickup ZIP.
CLEAN_TRIPS_SUSPECT_SPEEDS_SQL = f"""
WITH trips AS ({_CLEAN_TABLE}),
places AS (
  SELECT pickup_zip, avg_speed_mph, count(*) OVER (PARTITION BY pickup_zip) AS n,
         row_number() OVER (PARTITION BY pickup_zip ORDER BY avg_speed_mph) AS place
  FROM trips),
typical AS (
  SELECT pickup_zip, avg(avg_speed_mph) AS typical_speed FROM places
  WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY pickup_zip)
SELECT t.*, typical_speed FROM trips t JOIN typical y ON t.pickup_zip IS NOT DISTINCT FROM y.pickup_zip
WHERE avg_speed_mph > typical_speed * 5 OR avg_speed_mph < typical_speed / 5"""

# Starts that are followed by more than 12 hours without a trip from the same ZIP.
CLEAN_TRIPS_SILENT_ZONES_SQL = f"""
WITH starts AS (SELECT DISTINCT pickup_zip, tpep_pickup_datetime AS silent_since FROM ({_CLEAN_TABLE})),
followed AS (
  SELECT *, coalesce(lead(silent_since) OVER (PARTITION BY pickup_zip ORDER BY silent_since),
                     (SELECT max(silent_since) FROM starts)) AS next_start
  FROM starts WHERE pickup_zip IS NOT NULL)
SELECT pickup_zip, silent_since, silent_since + INTERVAL 12 HOURS AS alert_at FROM followed
WHERE next_start > silent_since + INTERVAL 12 HOURS"""


def _subtotals_level(level: str) -> str:
    keys = {"date": "pickup_date", "weekday": "pickup_day_of_week", "zip": "pickup_zip"}
    own = [keys[part] for part in level.split("_") if part in keys]
    shown = [key if key in own else f"CAST(NULL AS {kind}) AS {key}" for key, kind in (
        ("pickup_date", "DATE"), ("pickup_day_of_week", "INTEGER"), ("pickup_zip", "VARCHAR"))]
    return f"""
SELECT '{level}' AS level, {', '.join(shown)}, count(*) AS total_rides, sum(fare_amount) AS total_fare,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare, avg(avg_speed_mph) AS avg_speed
FROM (SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM ({_CLEAN_TABLE}))
{'GROUP BY ' + ', '.join(own) if own else ''}"""


# Measures by date, weekday and ZIP with all subtotals; every level counted from the trips.
CLEAN_TRIPS_SUBTOTALS_SQL = " UNION ALL ".join(
    _subtotals_level(level) for level in ("all", "weekday", "date", "zip", "weekday_zip", "date_zip"))

# The three most frequent dropoff ZIPs per weekday and pickup ZIP.
CLEAN_TRIPS_BUSIEST_ROUTES_SQL = """
SELECT pickup_day_of_week, pickup_zip, CAST(route_rank AS INTEGER) AS route_rank, dropoff_zip, total_rides
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_day_of_week, pickup_zip ORDER BY total_rides DESC, dropoff_zip) AS route_rank
  FROM (
    SELECT pickup_day_of_week, pickup_zip, dropoff_zip, count(*) AS total_rides FROM trips_clean
    WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL GROUP BY ALL))
WHERE route_rank <= 3"""

# Runs of each user's events with at most 30 minutes between neighbours.
EVENT_SESSIONS_SQL = """
WITH marked AS (
  SELECT user_id, ts, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES
                           THEN 0 ELSE 1 END AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
FROM numbered GROUP BY user_id, session"""

# Views with the same user's purchases up to an hour later, if any.
EVENT_PURCHASES_AFTER_VIEWS_SQL = """
SELECT v.user_id, v.event_id AS view_id, v.ts AS viewed_at, p.event_id AS purchase_id, p.ts AS purchased_at,
       p.value AS purchase_value
FROM (SELECT * FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL) v
LEFT JOIN (SELECT * FROM events WHERE event_type = 'purchase') p
  ON p.user_id = v.user_id AND p.ts >= v.ts AND p.ts <= v.ts + INTERVAL 60 MINUTES"""

# The whole number under k in the JSON text of each event, and whether the text is broken.
TYPED_EVENT_PROPERTIES_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k,
       props IS NOT NULL AND NOT json_valid(props) AS malformed
FROM events"""
