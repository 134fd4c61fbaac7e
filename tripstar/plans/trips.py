"""The trip stages as lazy plans: landed lines, cleaned lines and kept trips.

Each function takes landed lines (see :mod:`tripstar.sources.landing`) and
returns a DataFrame; nothing runs until an action.  All stages are narrow
(no shuffle): the only shuffle before them is the landing distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.features import FEATURE_COLUMNS
from tripstar.operators import rules
from tripstar.sources.landing import land_lines
from tripstar.sources.tables import read_table

# Columns carried by cleaned lines and kept trips, in order, when present.
TRIP_COLUMNS = (
    "record_id",
    "page_id",
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "payment_type",
    "pulocationid",
    "dolocationid",
    "tip_amount",
    "total_amount",
    *rules.COORDINATE_COLUMNS,
)

CURRENT = "trip_records"
LEGACY = "legacy_trip_records"
CHECKED = "checked_trip_records"


def _present(df: DataFrame, names) -> list[str]:
    return [c for c in names if c in df.columns]


def landed_table(spark: SparkSession, data_dir: str, table: str = CURRENT) -> DataFrame:
    """Landed lines of one feed table."""
    return land_lines(read_table(spark, data_dir, table))


def cleaned_lines(landed: DataFrame, trip_box: bool | None = None) -> DataFrame:
    """Lines passing fare, distance, (box) and required-value rules.

    Fare and distance become numbers; every other listed column is unchanged.
    """
    parsed = rules.with_parsed_values(landed, times=False)
    kept = parsed.where(rules.clean_condition(parsed, trip_box))
    numbers = {"fare_amount": F.col(rules.FARE), "trip_distance": F.col(rules.DISTANCE)}
    return kept.select(
        *(numbers[c].alias(c) if c in numbers else F.col(c) for c in _present(landed, TRIP_COLUMNS))
    )


def kept_trips_from_assessed(assessed: DataFrame) -> DataFrame:
    """Kept trips (every rule passed) from assessed lines, times parsed."""
    cols = _present(assessed, TRIP_COLUMNS)
    replaced = {
        "fare_amount": F.col(rules.FARE),
        "trip_distance": F.col(rules.DISTANCE),
        "tpep_pickup_datetime": F.col(rules.PICKUP_TS),
        "tpep_dropoff_datetime": F.col(rules.DROPOFF_TS),
    }
    return assessed.where(F.col(rules.STEP) == rules.KEPT_STEP).select(
        *(replaced[c].alias(c) if c in replaced else F.col(c) for c in cols),
        *FEATURE_COLUMNS,
    )


def kept_trips(landed: DataFrame, trip_box: bool | None = None) -> DataFrame:
    """Kept trips: landed lines passing all six rules, with parsed times and features."""
    return kept_trips_from_assessed(rules.assess_lines(landed, trip_box))


def feed_kept_trips(spark: SparkSession, data_dir: str, table: str = CURRENT) -> DataFrame:
    """Kept trips of one feed table; the legacy table runs the trip box."""
    return kept_trips(landed_table(spark, data_dir, table))


def parsed_lines(landed: DataFrame) -> DataFrame:
    """Every landed line with fare/distance as numbers and times parsed, none removed."""
    return rules.assess_lines(landed)


# Cross-check SQL (DuckDB dialect) restating landing, the number rule, the time
# rule, features and the first failed rule; tables are views under their names.
# Queries below build on these common table expressions.
_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
_TIME_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?')"
    " THEN TRY_CAST(replace(trim({c}), 'T', ' ') AS TIMESTAMP)"
    " WHEN regexp_full_match(trim({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]')"
    " THEN try_strptime(upper(trim({c})), '%m/%d/%Y %I:%M:%S %p') END"
)
_TOKENS_SQL = ", ".join("'" + t + "'" for t in (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
))
_BOX_SQL = (
    "pickup_latitude BETWEEN 40.4 AND 41.0 AND dropoff_latitude BETWEEN 40.4 AND 41.0"
    " AND pickup_longitude BETWEEN -74.3 AND -73.5 AND dropoff_longitude BETWEEN -74.3 AND -73.5"
)


def _assessed_cte_sql(table: str, box: bool) -> str:
    box_step = f"WHEN NOT coalesce({_BOX_SQL}, false) THEN 3 " if box else ""
    return f"""
landed AS (SELECT DISTINCT * FROM {table} WHERE overflow IS NULL),
parsed AS (
  SELECT *, {_NUMBER_SQL.format(c='fare_amount')} AS fare_num,
    {_NUMBER_SQL.format(c='trip_distance')} AS distance_num,
    {_TIME_SQL.format(c='tpep_pickup_datetime')} AS pickup_ts,
    {_TIME_SQL.format(c='tpep_dropoff_datetime')} AS dropoff_ts
  FROM landed),
featured AS (
  SELECT *, CAST(date_diff('microsecond', pickup_ts, dropoff_ts) AS DOUBLE) / 1000000 / 60 AS minutes
  FROM parsed),
assessed AS (
  SELECT *, distance_num / NULLIF(minutes / 60, 0) AS speed,
    fare_num / NULLIF(distance_num, 0) AS fpm,
    CAST(hour(pickup_ts) AS BIGINT) AS hr, CAST(isodow(pickup_ts) - 1 AS BIGINT) AS dow,
    coalesce(isodow(pickup_ts) >= 6, false) AS wkend,
    CASE WHEN NOT coalesce(fare_num > 0 AND fare_num <= 500, false) THEN 1
         WHEN NOT coalesce(distance_num > 0 AND distance_num <= 100, false) THEN 2
         {box_step}WHEN fare_num IS NULL OR distance_num IS NULL OR tpep_pickup_datetime IS NULL
              OR length(trim(tpep_pickup_datetime)) = 0
              OR trim(tpep_pickup_datetime) IN ({_TOKENS_SQL}) THEN 4
         WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 5
         WHEN NOT coalesce(distance_num / NULLIF(minutes / 60, 0) <= 80 AND minutes >= 1, false) THEN 6
         ELSE 7 END AS step
  FROM featured),
kept AS (
  SELECT record_id, page_id, vendorid, pickup_ts AS tpep_pickup_datetime,
    dropoff_ts AS tpep_dropoff_datetime, passenger_count, distance_num AS trip_distance,
    fare_num AS fare_amount, payment_type, {{zone_cols}}tip_amount, total_amount,
    minutes AS trip_duration_minutes, speed AS speed_mph, fpm AS fare_per_mile,
    hr AS pickup_hour, dow AS pickup_day_of_week, wkend AS is_weekend
  FROM assessed WHERE step = 7)
"""


CURRENT_TRIPS_CTE_SQL = "WITH " + _assessed_cte_sql(CURRENT, False).replace(
    "{zone_cols}", "pulocationid, dolocationid, "
)
CHECKED_TRIPS_CTE_SQL = CURRENT_TRIPS_CTE_SQL.replace(CURRENT, CHECKED)
LEGACY_TRIPS_CTE_SQL = "WITH " + _assessed_cte_sql(LEGACY, True).replace(
    "{zone_cols}",
    "pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, ",
)
