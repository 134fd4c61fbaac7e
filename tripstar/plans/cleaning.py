"""Jobs over landed lines: landing, cleaning, parsing, features and the rule audit.

Every job takes ``(spark, data_dir)``, reads the feed tables in ``data_dir``
and returns a DataFrame.  Jobs that must write (landing) write under the
session's shared folder (see :mod:`tripstar.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.features import FEATURE_COLUMNS
from tripstar.functions.values import to_number, to_wallclock
from tripstar.operators import rules
from tripstar.plans import trips as tp
from tripstar.session import job_dir, materialize
from tripstar.sinks.tables import write_table
from tripstar.sources.csv import select_columns, write_csv_stage
from tripstar.sources.landing import land_and_count, land_lines, require_min_lines
from tripstar.sources.tables import read_table


def ingest_lines(raw: DataFrame, target: str) -> DataFrame:
    """Land raw lines at ``target``, replacing it, if at least 1,000 land; one row of landing counts."""
    landed, counts = land_and_count(raw)
    try:
        require_min_lines(counts.lines_landed, counts.min_lines)
        write_table(landed, target)
    finally:
        landed.unpersist()
    return counts.to_df(raw.sparkSession)


def ingest_trips(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land current-format lines once each, count them and apply the 1,000-line gate.

    The landed table is written (replacing earlier content) only when the gate
    passes; a rerun writes the same table again, never a second copy.
    Returns one row of landing counts.
    """
    return ingest_lines(read_table(spark, data_dir, tp.CURRENT), target or f"{job_dir(spark, 'ingest_trips', data_dir)}/landed_lines")


INGEST_TRIPS_SQL = """
SELECT COUNT(*) AS lines_read,
  COUNT(overflow) AS long_lines_skipped,
  COUNT(*) - COUNT(overflow) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trip_records WHERE overflow IS NULL)) AS repeat_landings_removed,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trip_records WHERE overflow IS NULL)) AS lines_landed,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trip_records WHERE overflow IS NULL)) >= 1000 AS gate_passed
FROM trip_records
"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines passing the fare, distance and required-value rules."""
    return tp.cleaned_lines(tp.landed_table(spark, data_dir, tp.CURRENT))


CLEAN_TRIPS_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT record_id, page_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, distance_num AS trip_distance, fare_num AS fare_amount, payment_type,
  pulocationid, dolocationid, tip_amount, total_amount
FROM assessed WHERE step >= 5
"""


def transform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips: parsed times, derived features, invalid and implausible trips dropped."""
    return tp.feed_kept_trips(spark, data_dir, tp.CURRENT)


TRANSFORM_TRIPS_SQL = tp.CURRENT_TRIPS_CTE_SQL + "SELECT * FROM kept"


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare and distance text of every landed line as numbers (unreadable: NULL)."""
    landed = tp.landed_table(spark, data_dir, tp.CURRENT)
    return landed.select(
        "record_id",
        to_number(F.col("fare_amount")).alias("fare_amount"),
        to_number(F.col("trip_distance")).alias("trip_distance"),
    )


COERCE_NUMERIC_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT record_id, fare_num AS fare_amount, distance_num AS trip_distance FROM parsed
"""


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff text of every landed line as wall-clock times (unreadable: NULL)."""
    landed = tp.landed_table(spark, data_dir, tp.CURRENT)
    return landed.select(
        "record_id",
        to_wallclock(F.col("tpep_pickup_datetime")).alias("pickup_ts"),
        to_wallclock(F.col("tpep_dropoff_datetime")).alias("dropoff_ts"),
    )


PARSE_TIMESTAMP_LENIENT_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT record_id, pickup_ts, dropoff_ts FROM parsed
"""


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six trip features of every landed line, before any plausibility filter."""
    assessed = tp.parsed_lines(tp.landed_table(spark, data_dir, tp.CURRENT))
    return assessed.select("record_id", *FEATURE_COLUMNS)


TRIP_FEATURES_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT record_id, minutes AS trip_duration_minutes, speed AS speed_mph,
  fpm AS fare_per_mile, hr AS pickup_hour, dow AS pickup_day_of_week, wkend AS is_weekend
FROM assessed
"""


class StrictParseFailed(RuntimeError):
    """Raised when cleaned lines carry pickup text that is not a readable time."""


def pickup_strict_check(cleaned: DataFrame) -> DataFrame:
    """One row: cleaned rows examined and those whose pickup text does not parse."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(to_wallclock(F.col("tpep_pickup_datetime")).isNull()).alias("offenders"),
    )


def pickup_strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict-parse report: cleaned lines examined and those with unreadable pickup text.

    Only lines that passed the earlier rules are checked, so junk pickup text
    on a zero-fare line is no offence.  :func:`write_clean_stage` stops the
    run on such lines.
    """
    return pickup_strict_check(tp.cleaned_lines(tp.landed_table(spark, data_dir, tp.CURRENT)))


PICKUP_STRICT_GATE_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT COUNT(*) AS checked_rows, COUNT(*) FILTER (WHERE pickup_ts IS NULL) AS offenders
FROM assessed WHERE step >= 5
"""


def write_clean_stage(cleaned: DataFrame, target: str) -> DataFrame:
    """Write cleaned lines to ``target`` as a CSV stage, replacing it, if every pickup can be read as a time.

    Otherwise nothing is written there: an earlier stage stays as it was, and the error says how many
    lines are unreadable.  Returns the lines written, pickups as times.
    """
    lines = materialize(cleaned.withColumn("tpep_pickup_datetime", to_wallclock(F.col("tpep_pickup_datetime"))), "clean_lines")
    checked = lines.agg(F.count("*").alias("rows"), F.count_if(F.col("tpep_pickup_datetime").isNull()).alias("offenders")).first()
    if checked["offenders"]:
        raise StrictParseFailed(f"{checked['offenders']} of {checked['rows']} cleaned lines have unreadable pickup text")
    write_csv_stage(lines, target)
    return lines


def strict_clean_trips(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the feed that checks its lines, and write the clean stage only if every pickup is readable.

    Fails before any write when fewer than 1,000 lines land or a cleaned line's pickup text is no time.
    """
    landed, counts = land_and_count(read_table(spark, data_dir, tp.CHECKED))
    try:
        require_min_lines(counts.lines_landed, counts.min_lines)
        return write_clean_stage(tp.cleaned_lines(landed), target or f"{job_dir(spark, 'strict_clean_trips', data_dir)}/clean_csv")
    finally:
        landed.unpersist()


STRICT_CLEAN_TRIPS_SQL = tp.CHECKED_TRIPS_CTE_SQL + """
SELECT record_id, page_id, vendorid, pickup_ts AS tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, distance_num AS trip_distance, fare_num AS fare_amount, payment_type,
  pulocationid, dolocationid, tip_amount, total_amount
FROM assessed WHERE step >= 5
"""


def _funnel_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    landed = tp.landed_table(spark, data_dir, table)
    plan = rules.RulePlan.for_frame(landed)
    return rules.rule_funnel(rules.assess_lines(landed), plan.trip_box)


def rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed by each rule of the current feed, charged to the first failure."""
    return _funnel_job(spark, data_dir, tp.CURRENT)


def legacy_rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel of the older feed format, with the trip box applied."""
    return _funnel_job(spark, data_dir, tp.LEGACY)


_FUNNEL_SQL = """,
steps AS (SELECT * FROM (VALUES (1, 'fare', 'applied'), (2, 'distance', 'applied'),
    (3, 'trip_box', '{box}'), (4, 'required_values', 'applied'),
    (5, 'invalid_timestamps', 'applied'), (6, 'plausibility', 'applied')) v(step, rule, status)),
total AS (SELECT COUNT(*) AS n FROM assessed)
SELECT CAST(s.step AS BIGINT) AS step, s.rule, s.status,
  (SELECT n FROM total) - (SELECT COUNT(*) FROM assessed a WHERE a.step < s.step) AS rows_in,
  (SELECT COUNT(*) FROM assessed a WHERE a.step = s.step) AS rows_removed,
  (SELECT n FROM total) - (SELECT COUNT(*) FROM assessed a WHERE a.step <= s.step) AS rows_out
FROM steps s
"""
RULE_FUNNEL_SQL = tp.CURRENT_TRIPS_CTE_SQL + _FUNNEL_SQL.format(box="skipped")
LEGACY_RULE_FUNNEL_SQL = tp.LEGACY_TRIPS_CTE_SQL + _FUNNEL_SQL.format(box="applied")


def removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial, final and removed line counts of a cleaning run, with the percentage removed."""
    assessed = rules.assess_lines(tp.landed_table(spark, data_dir, tp.CURRENT))
    counts = assessed.agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(F.col(rules.STEP) == rules.KEPT_STEP).alias("final_rows"),
    )
    removed = F.col("initial_rows") - F.col("final_rows")
    return counts.select(
        "initial_rows",
        "final_rows",
        removed.alias("removed_rows"),
        F.try_divide(removed * F.lit(100.0), F.col("initial_rows")).alias("removed_pct"),
    )


REMOVAL_SUMMARY_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT COUNT(*) AS initial_rows, COUNT(*) FILTER (WHERE step = 7) AS final_rows,
  COUNT(*) - COUNT(*) FILTER (WHERE step = 7) AS removed_rows,
  (COUNT(*) - COUNT(*) FILTER (WHERE step = 7)) * 100.0 / NULLIF(COUNT(*), 0) AS removed_pct
FROM assessed
"""


def rule_funnel_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per meter vendor charged to their first failed rule, or to ``kept``.

    One row per vendor and rule, zeros included.  The per-vendor pivot keeps
    this one aggregate (no cross join of vendors and rules).
    """
    assessed = rules.assess_lines(tp.landed_table(spark, data_dir, tp.CURRENT))
    names = [*rules.RULE_NAMES, rules.KEPT]
    wide = (
        assessed.withColumn("_rule", rules.step_name(F.col(rules.STEP)))
        .groupBy("vendorid")
        .pivot("_rule", names)
        .agg(F.count(F.lit(1)))
        .fillna(0, names)
    )
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n))])
    return wide.select("vendorid", stacked.alias("rule", "lines")).select(
        "vendorid", "rule", F.col("lines").cast("long")
    )


RULE_FUNNEL_BY_VENDOR_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
names AS (SELECT * FROM (VALUES (1, 'fare'), (2, 'distance'), (3, 'trip_box'),
  (4, 'required_values'), (5, 'invalid_timestamps'), (6, 'plausibility'), (7, 'kept')) v(step, rule)),
vendors AS (SELECT DISTINCT vendorid FROM assessed)
SELECT v.vendorid, n.rule,
  (SELECT COUNT(*) FROM assessed a WHERE a.vendorid IS NOT DISTINCT FROM v.vendorid AND a.step = n.step) AS lines
FROM vendors v, names n
"""


# --- older feed format -------------------------------------------------------

def clean_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-format lines passing fare, distance, trip box and required-value rules."""
    return tp.cleaned_lines(tp.landed_table(spark, data_dir, tp.LEGACY), trip_box=True)


CLEAN_LEGACY_TRIPS_SQL = tp.LEGACY_TRIPS_CTE_SQL + """
SELECT record_id, page_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, distance_num AS trip_distance, fare_num AS fare_amount, payment_type,
  tip_amount, total_amount, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
FROM assessed WHERE step >= 5
"""


def filter_pickup_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-format lines whose pickup point lies in the city box (dropoff not tested)."""
    landed = tp.landed_table(spark, data_dir, tp.LEGACY)
    missing = [c for c in ("pickup_latitude", "pickup_longitude") if c not in landed.columns]
    if missing:
        raise ValueError(f"pickup box needs columns {missing}")
    kept = landed.where(rules.pickup_box_ok(F.col("pickup_latitude"), F.col("pickup_longitude")))
    return kept.select(
        "record_id", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
    )


FILTER_PICKUP_BBOX_SQL = """
SELECT record_id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
FROM (SELECT DISTINCT * FROM legacy_trip_records WHERE overflow IS NULL)
WHERE pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.5
"""


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare, distance, pickup box and required values as one combined condition."""
    parsed = rules.with_parsed_values(tp.landed_table(spark, data_dir, tp.LEGACY), times=False)
    fare, distance = F.col(rules.FARE), F.col(rules.DISTANCE)
    condition = (
        rules.fare_ok(fare)
        & rules.distance_ok(distance)
        & rules.pickup_box_ok(F.col("pickup_latitude"), F.col("pickup_longitude"))
        & rules.required_ok(fare, distance, F.col("tpep_pickup_datetime"))
    )
    return parsed.where(condition).select(
        "record_id",
        fare.alias("fare_amount"),
        distance.alias("trip_distance"),
        "tpep_pickup_datetime",
        "pickup_latitude",
        "pickup_longitude",
    )


APPLY_RULES_SQL = tp.LEGACY_TRIPS_CTE_SQL + f"""
SELECT record_id, fare_num AS fare_amount, distance_num AS trip_distance,
  tpep_pickup_datetime, pickup_latitude, pickup_longitude
FROM parsed
WHERE fare_num > 0 AND fare_num <= 500 AND distance_num > 0 AND distance_num <= 100
  AND pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.5
  AND length(trim(tpep_pickup_datetime)) > 0 AND trim(tpep_pickup_datetime) NOT IN ({tp._TOKENS_SQL})
"""


def unify_feed_formats(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Landed lines of both formats in one table by column name, tagged with their format.

    The unified table is written (replacing earlier content) and returned as read back.
    """
    current = tp.landed_table(spark, data_dir, tp.CURRENT).withColumn("feed_format", F.lit("current"))
    legacy = tp.landed_table(spark, data_dir, tp.LEGACY).withColumn("feed_format", F.lit("legacy"))
    unified = current.unionByName(legacy, allowMissingColumns=True)
    columns = [c for c in unified.columns if c != "feed_format"] + ["feed_format"]
    path = target or f"{job_dir(spark, 'unify_feed_formats', data_dir)}/unified_lines"
    write_table(unified.select(*columns), path)
    return spark.read.parquet(path)


UNIFY_FEED_FORMATS_SQL = """
SELECT * EXCLUDE (feed_format), feed_format FROM (
  SELECT *, 'current' AS feed_format FROM (SELECT DISTINCT * FROM trip_records WHERE overflow IS NULL)
  UNION ALL BY NAME
  SELECT *, 'legacy' AS feed_format FROM (SELECT DISTINCT * FROM legacy_trip_records WHERE overflow IS NULL))
"""


SOURCE_LIMIT_ROWS = 5000  # lines a single feed request returns


def first_lines(landed: DataFrame, n: int = SOURCE_LIMIT_ROWS) -> DataFrame:
    """The first ``n`` lines in feed order (``record_id``, then every value, NULL first).

    Spark plans this as a per-partition top-n merged in one task, which holds
    at most ``n`` rows per partition.
    """
    order = [F.col("record_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in landed.columns if c != "record_id"
    ]
    return landed.orderBy(*order).limit(n)


def cut_off_id(lines: DataFrame, n: int) -> int | None:
    """A ``record_id`` up to which ``lines`` hold at least ``n`` different ones, or their highest; None without any.

    Only the beginning of the feed is counted: the range of ids grows until it holds enough.
    """
    lowest, highest = lines.agg(F.min("record_id"), F.max("record_id")).first()
    if lowest is None:
        return None
    width = n
    while lowest + width <= highest:
        last = lowest + width - 1
        if lines.where(F.col("record_id") <= last).agg(F.count_distinct("record_id")).first()[0] >= n:
            return last
        width *= 16
    return highest


def source_limit(spark: SparkSession, data_dir: str, n: int = SOURCE_LIMIT_ROWS) -> DataFrame:
    """The first 5,000 landed lines in feed order, as the feed's request limit takes them.

    Only lines up to a cut-off in the feed are landed and sorted; the scan skips the rest.
    """
    raw = read_table(spark, data_dir, tp.CURRENT)
    last = cut_off_id(raw.where(F.col("overflow").isNull()), n)
    early = F.col("record_id").isNull()
    return first_lines(land_lines(raw.where(early if last is None else early | (F.col("record_id") <= last))), n)


SOURCE_LIMIT_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM trip_records WHERE overflow IS NULL)
ORDER BY ALL NULLS FIRST LIMIT 5000
"""


OLDER_CLEANING_COLUMNS = (
    "fare_amount",
    "trip_distance",
    "tpep_pickup_datetime",
    "pickup_latitude",
    "pickup_longitude",
)


def csv_scan_columns(spark: SparkSession, data_dir: str, table: str = tp.LEGACY) -> DataFrame:
    """Only the five columns the older cleaning step reads, all rows; fails when one is absent.

    The projection is pruned into the scan, so the other columns are never read.
    """
    return select_columns(read_table(spark, data_dir, table), OLDER_CLEANING_COLUMNS)


CSV_SCAN_COLUMNS_SQL = """
SELECT fare_amount, trip_distance, tpep_pickup_datetime, pickup_latitude, pickup_longitude
FROM legacy_trip_records
"""
