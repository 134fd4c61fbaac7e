"""Reports over kept trips and landed lines.

Every report is an aggregate of kept trips (or assessed landed lines) by a
small key: Spark aggregates partially in each task, so a hot key (one pickup
zone holds a tenth of all trips) costs one row per task before the shuffle.
Lookups against the zone table happen *after* aggregation, on the small
aggregated rows, never on every trip.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.operators import profile, rules
from tripstar.operators.star import BROADCAST_ROWS
from tripstar.plans import trips as tp
from tripstar.session import materialize
from tripstar.sources.tables import read_table

# --- profiles of kept trips ----------------------------------------------------


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum of the five derived features over kept trips."""
    return profile.feature_summary(tp.feed_kept_trips(spark, data_dir))


FEATURE_SUMMARY_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT 'trip_duration_minutes' AS feature, AVG(trip_duration_minutes) AS mean,
  MIN(trip_duration_minutes) AS min, MAX(trip_duration_minutes) AS max FROM kept
UNION ALL SELECT 'speed_mph', AVG(speed_mph), MIN(speed_mph), MAX(speed_mph) FROM kept
UNION ALL SELECT 'fare_per_mile', AVG(fare_per_mile), MIN(fare_per_mile), MAX(fare_per_mile) FROM kept
UNION ALL SELECT 'pickup_hour', AVG(pickup_hour), MIN(pickup_hour)::DOUBLE, MAX(pickup_hour)::DOUBLE FROM kept
UNION ALL SELECT 'pickup_day_of_week', AVG(pickup_day_of_week), MIN(pickup_day_of_week)::DOUBLE,
  MAX(pickup_day_of_week)::DOUBLE FROM kept
"""


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, exact quartiles and extremes of four features."""
    return profile.feature_describe(tp.feed_kept_trips(spark, data_dir))


_DESCRIBE_ONE = """SELECT '{f}' AS feature, COUNT({f}) AS count, AVG({f}) AS mean,
  STDDEV_SAMP({f}) AS std, MIN({f})::DOUBLE AS min,
  QUANTILE_CONT({f}, 0.25) AS p25, QUANTILE_CONT({f}, 0.5) AS p50,
  QUANTILE_CONT({f}, 0.75) AS p75, MAX({f})::DOUBLE AS max FROM kept"""
FEATURE_DESCRIBE_SQL = tp.CURRENT_TRIPS_CTE_SQL + "\nUNION ALL ".join(
    _DESCRIBE_ONE.format(f=f) for f in profile.DESCRIBE_FEATURES
)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of duration, speed and fare per mile within 0.1% of n ranks."""
    return profile.approx_quartiles(tp.feed_kept_trips(spark, data_dir))


# --- grouped reports -----------------------------------------------------------


def fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, average fare, fare per mile and speed by pickup hour."""
    kept = tp.feed_kept_trips(spark, data_dir)
    return kept.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("fare_per_mile").alias("avg_fare_per_mile"),
        F.avg("speed_mph").alias("avg_speed_mph"),
    )


FARE_BY_HOUR_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT pickup_hour, COUNT(*) AS trips, AVG(fare_amount) AS avg_fare,
  AVG(fare_per_mile) AS avg_fare_per_mile, AVG(speed_mph) AS avg_speed_mph
FROM kept GROUP BY pickup_hour
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean and exact median duration, and mean speed per weekday and hour."""
    kept = tp.feed_kept_trips(spark, data_dir)
    keys = ["pickup_day_of_week", "pickup_hour"]
    profiled = profile.exact_quantiles(
        kept.select(*keys, F.col("trip_duration_minutes").alias("value"), "speed_mph"),
        [0.5],
        keys,
        means=["speed_mph"],
    )
    return profiled.select(
        *keys, "trips", F.col("mean").alias("avg_duration_minutes"),
        F.col("q_0").alias("median_duration_minutes"), F.col("mean_speed_mph").alias("avg_speed_mph"),
    )


WEEKDAY_HOUR_PROFILE_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT pickup_day_of_week, pickup_hour, COUNT(*) AS trips,
  AVG(trip_duration_minutes) AS avg_duration_minutes,
  QUANTILE_CONT(trip_duration_minutes, 0.5) AS median_duration_minutes,
  AVG(speed_mph) AS avg_speed_mph
FROM kept GROUP BY pickup_day_of_week, pickup_hour
"""


def _share(groups: DataFrame, count_col: str) -> F.Column:
    """A group's share of the total over all groups.

    The total is a scalar subquery over the same aggregate: Spark reuses the
    aggregate's shuffle and sums its per-partition partial results, so no
    task ever holds all groups.
    """
    total = groups.select(F.sum(count_col)).scalar()
    return F.col(count_col) / total


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, trip share, total and mean fare and mean tip per payment code (NULL its own)."""
    kept = tp.feed_kept_trips(spark, data_dir)
    per_code = kept.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("total_fare"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
    )
    return per_code.select(
        "payment_type", "trips", _share(per_code, "trips").alias("trip_share"),
        "total_fare", "avg_fare", "avg_tip",
    )


PAYMENT_MIX_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT payment_type, COUNT(*) AS trips, COUNT(*) / SUM(COUNT(*)) OVER () AS trip_share,
  SUM(fare_amount) AS total_fare, AVG(fare_amount) AS avg_fare, AVG(tip_amount) AS avg_tip
FROM kept GROUP BY payment_type
"""


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration, speed and fare per mile for weekend and weekday trips."""
    kept = tp.feed_kept_trips(spark, data_dir)
    return kept.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("fare_per_mile").alias("avg_fare_per_mile"),
    )


WEEKEND_VS_WEEKDAY_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT is_weekend, COUNT(*) AS trips, AVG(trip_duration_minutes) AS avg_duration_minutes,
  AVG(speed_mph) AS avg_speed_mph, AVG(fare_per_mile) AS avg_fare_per_mile
FROM kept GROUP BY is_weekend
"""


def zone_lookup(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """The zone table and whether its counted size allows broadcasting it."""
    zones = read_table(spark, data_dir, "taxi_zones").select("location_id", "borough", "zone_name")
    return zones, zones.count() <= BROADCAST_ROWS


def zone_pickup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips per pickup zone id (NULL its own) with borough and zone names, share and mean fare."""
    kept = tp.feed_kept_trips(spark, data_dir)
    per_zone = kept.groupBy(F.col("pulocationid").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )
    zones, small = zone_lookup(spark, data_dir)
    named = per_zone.join(F.broadcast(zones) if small else zones, "location_id", "left")
    return named.select(
        "location_id", "borough", "zone_name", "trips", _share(per_zone, "trips").alias("share"),
        "avg_fare",
    )


ZONE_PICKUP_DEMAND_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT k.pulocationid AS location_id, z.borough, z.zone_name, COUNT(*) AS trips,
  COUNT(*) / SUM(COUNT(*)) OVER () AS share, AVG(k.fare_amount) AS avg_fare
FROM kept k LEFT JOIN taxi_zones z ON z.location_id = k.pulocationid
GROUP BY k.pulocationid, z.borough, z.zone_name
"""


def borough_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean duration and mean distance between pickup and dropoff boroughs.

    Trips are first summed per (pickup zone, dropoff zone) pair; only those
    pair rows are looked up in the zone table and re-summed per borough pair.
    """
    kept = tp.feed_kept_trips(spark, data_dir)
    pairs = kept.groupBy("pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_duration_minutes").alias("_minutes"),
        F.count("trip_duration_minutes").alias("_n_minutes"),
        F.sum("trip_distance").alias("_distance"),
        F.count("trip_distance").alias("_n_distance"),
    )
    zones, small = zone_lookup(spark, data_dir)
    zones = zones.select("location_id", "borough")
    pu = zones.select(F.col("location_id").alias("pulocationid"), F.col("borough").alias("pickup_borough"))
    do = zones.select(F.col("location_id").alias("dolocationid"), F.col("borough").alias("dropoff_borough"))
    if small:
        pu, do = F.broadcast(pu), F.broadcast(do)
    named = pairs.join(pu, "pulocationid", "left").join(do, "dolocationid", "left")
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("trips"),
        (F.sum("_minutes") / F.sum("_n_minutes")).alias("avg_duration_minutes"),
        (F.sum("_distance") / F.sum("_n_distance")).alias("avg_distance"),
    )


BOROUGH_FLOW_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough, COUNT(*) AS trips,
  AVG(k.trip_duration_minutes) AS avg_duration_minutes, AVG(k.trip_distance) AS avg_distance
FROM kept k
LEFT JOIN taxi_zones pz ON pz.location_id = k.pulocationid
LEFT JOIN taxi_zones dz ON dz.location_id = k.dolocationid
GROUP BY pz.borough, dz.borough
"""


def zone_hour_top3(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """For each pickup hour, the pickup zones with the most kept trips (ties: smaller id)."""
    kept = tp.feed_kept_trips(spark, data_dir)
    counts = (
        kept.where(F.col("pulocationid").isNotNull())
        .groupBy("pickup_hour", "pulocationid")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    rank = F.row_number().over(
        Window.partitionBy("pickup_hour").orderBy(F.desc("trips"), F.asc("pulocationid"))
    )
    return (
        counts.withColumn("zone_rank", rank.cast("long"))
        .where(F.col("zone_rank") <= top)
        .select("pickup_hour", "zone_rank", "pulocationid", "trips")
    )


ZONE_HOUR_TOP3_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
counts AS (SELECT pickup_hour, pulocationid, COUNT(*) AS trips FROM kept
  WHERE pulocationid IS NOT NULL GROUP BY pickup_hour, pulocationid),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY pickup_hour
  ORDER BY trips DESC, pulocationid) AS BIGINT) AS zone_rank FROM counts)
SELECT pickup_hour, zone_rank, pulocationid, trips FROM ranked WHERE zone_rank <= 3
"""


def hourly_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th-percentile speed of kept trips per pickup hour."""
    kept = tp.feed_kept_trips(spark, data_dir)
    q = profile.exact_quantiles(
        kept.select("pickup_hour", F.col("speed_mph").alias("value")),
        [0.5, 0.9],
        ["pickup_hour"],
    )
    return q.select(
        "pickup_hour", "trips", F.col("q_0").alias("p50_speed_mph"), F.col("q_1").alias("p90_speed_mph")
    )


HOURLY_SPEED_PERCENTILES_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT pickup_hour, COUNT(*) AS trips, QUANTILE_CONT(speed_mph, 0.5) AS p50_speed_mph,
  QUANTILE_CONT(speed_mph, 0.9) AS p90_speed_mph
FROM kept GROUP BY pickup_hour
"""


ROUTE_COUNT_RSD = 0.01  # standard error of the distinct-route sketch


def approx_route_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (pickup zone, dropoff zone) routes per pickup date.

    HyperLogLog++ with 1% standard error: per-date state is a few kilobytes
    however many trips a date has.
    """
    kept = tp.feed_kept_trips(spark, data_dir)
    route = F.when(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull(),
        F.struct("pulocationid", "dolocationid"),
    )
    return kept.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.approx_count_distinct(route, ROUTE_COUNT_RSD).alias("routes")
    )


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines and kept trips per parsed pickup date."""
    assessed = rules.assess_lines(tp.landed_table(spark, data_dir))
    dated = assessed.where(F.col(rules.PICKUP_TS).isNotNull())
    return dated.groupBy(F.to_date(rules.PICKUP_TS).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count_if(F.col(rules.STEP) == rules.KEPT_STEP).alias("kept_trips"),
    )


DAILY_TRIP_COUNTS_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, COUNT(*) AS landed_lines,
  COUNT(*) FILTER (WHERE step = 7) AS kept_trips
FROM assessed WHERE pickup_ts IS NOT NULL GROUP BY CAST(pickup_ts AS DATE)
"""


def page_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed page: landed lines, unreadable numbers, unreadable times and kept trips."""
    assessed = rules.assess_lines(tp.landed_table(spark, data_dir))
    return assessed.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count_if(F.col(rules.FARE).isNull() | F.col(rules.DISTANCE).isNull()).alias("bad_numbers"),
        F.count_if(F.col(rules.PICKUP_TS).isNull() | F.col(rules.DROPOFF_TS).isNull()).alias("bad_times"),
        F.count_if(F.col(rules.STEP) == rules.KEPT_STEP).alias("kept_trips"),
    )


PAGE_QUALITY_REPORT_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT page_id, COUNT(*) AS landed_lines,
  COUNT(*) FILTER (WHERE fare_num IS NULL OR distance_num IS NULL) AS bad_numbers,
  COUNT(*) FILTER (WHERE pickup_ts IS NULL OR dropoff_ts IS NULL) AS bad_times,
  COUNT(*) FILTER (WHERE step = 7) AS kept_trips
FROM assessed GROUP BY page_id
"""


def vendor_store_forward_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: landed lines held in the vehicle before sending, and their share."""
    landed = tp.landed_table(spark, data_dir)
    flag = F.upper(F.trim(F.col("store_and_fwd_flag")))
    counts = landed.groupBy("vendorid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(flag == "Y").alias("held"),
        F.count_if(flag == "N").alias("not_held"),
    )
    return counts.select(
        "vendorid", "lines", "held", "not_held",
        (F.col("lines") - F.col("held") - F.col("not_held")).alias("unknown"),
        F.try_divide(F.col("held"), (F.col("held") + F.col("not_held")).cast("double")).alias("held_share"),
    )


VENDOR_STORE_FORWARD_RATE_SQL = """
WITH landed AS (SELECT DISTINCT * FROM trip_records WHERE overflow IS NULL),
flagged AS (SELECT vendorid, upper(trim(store_and_fwd_flag)) AS f FROM landed)
SELECT vendorid, COUNT(*) AS lines, COUNT(*) FILTER (WHERE f = 'Y') AS held,
  COUNT(*) FILTER (WHERE f = 'N') AS not_held,
  COUNT(*) FILTER (WHERE f IS NULL OR f NOT IN ('Y', 'N')) AS unknown,
  COUNT(*) FILTER (WHERE f = 'Y') / NULLIF(COUNT(*) FILTER (WHERE f IN ('Y', 'N')), 0)::DOUBLE AS held_share
FROM flagged GROUP BY vendorid
"""


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered on several landed lines: equal in every field but landing position."""
    landed = tp.landed_table(spark, data_dir)
    content = [c for c in landed.columns if c not in ("record_id", "page_id")]
    groups = landed.groupBy(*content).agg(
        F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("first_record_id", "copies")


DUPLICATE_TRIP_REPORT_SQL = """
WITH landed AS (SELECT DISTINCT * FROM trip_records WHERE overflow IS NULL)
SELECT MIN(record_id) AS first_record_id, COUNT(*) AS copies
FROM landed
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, overflow
HAVING COUNT(*) >= 2
"""


def pickup_grid_density(spark: SparkSession, data_dir: str, cell_degrees: float = 0.01) -> DataFrame:
    """Kept older-format trips per pickup grid cell (south-west corner = cell / 100)."""
    kept = tp.feed_kept_trips(spark, data_dir, tp.LEGACY)
    scale = F.lit(1 / cell_degrees)
    return kept.groupBy(
        F.floor(F.col("pickup_latitude") * scale).cast("long").alias("lat_cell"),
        F.floor(F.col("pickup_longitude") * scale).cast("long").alias("lon_cell"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


PICKUP_GRID_DENSITY_SQL = tp.LEGACY_TRIPS_CTE_SQL + """
SELECT CAST(floor(pickup_latitude * 100) AS BIGINT) AS lat_cell,
  CAST(floor(pickup_longitude * 100) AS BIGINT) AS lon_cell, COUNT(*) AS trips,
  AVG(fare_amount) AS avg_fare, AVG(trip_duration_minutes) AS avg_duration_minutes
FROM kept GROUP BY ALL
"""


# --- fare model ----------------------------------------------------------------

FARE_TERMS = ("intercept", "trip_distance", "trip_duration_minutes")


def fit_fare_model(trips: DataFrame) -> tuple[float, float, float] | None:
    """Least-squares fare ~ b0 + b1 * distance + b2 * minutes over all given trips.

    One aggregate of means, variances and covariances (Spark's numerically
    stable moment aggregates) gives the normal equations; the 2 x 2 system is
    solved on the driver.  Returns None when there are no trips.
    """
    x1, x2, y = F.col("trip_distance"), F.col("trip_duration_minutes"), F.col("fare_amount")
    complete = trips.where(x1.isNotNull() & x2.isNotNull() & y.isNotNull())
    m = complete.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.var_pop(x1).alias("v1"), F.var_pop(x2).alias("v2"),
        F.covar_pop(x1, x2).alias("c12"), F.covar_pop(x1, y).alias("c1y"),
        F.covar_pop(x2, y).alias("c2y"),
    ).first()
    if not m["n"]:
        return None
    a = np.array([[m["v1"], m["c12"]], [m["c12"], m["v2"]]], dtype=float)
    c = np.array([m["c1y"], m["c2y"]], dtype=float)
    b1, b2 = np.linalg.lstsq(a, c, rcond=None)[0]
    b0 = m["my"] - b1 * m["m1"] - b2 * m["m2"]
    return float(b0), float(b1), float(b2)


def fare_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the least-squares fare model over kept trips."""
    coef = fit_fare_model(tp.feed_kept_trips(spark, data_dir))
    values = coef if coef is not None else (None, None, None)
    return spark.createDataFrame(list(zip(FARE_TERMS, values)), "term string, coefficient double")


_MOMENTS_SQL = """
SELECT AVG(trip_distance) AS m1, AVG(trip_duration_minutes) AS m2, AVG(fare_amount) AS my,
  VAR_POP(trip_distance) AS v1, VAR_POP(trip_duration_minutes) AS v2,
  COVAR_POP(trip_distance, trip_duration_minutes) AS c12,
  COVAR_POP(trip_distance, fare_amount) AS c1y, COVAR_POP(trip_duration_minutes, fare_amount) AS c2y
FROM {src}
"""
_COEF_SQL = """
SELECT (c1y * v2 - c2y * c12) / (v1 * v2 - c12 * c12) AS b1,
  (c2y * v1 - c1y * c12) / (v1 * v2 - c12 * c12) AS b2, m1, m2, my FROM moments
"""
FARE_LINEAR_FIT_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
moments AS (""" + _MOMENTS_SQL.format(src="kept") + """),
coef AS (""" + _COEF_SQL + """)
SELECT 'intercept' AS term, my - b1 * m1 - b2 * m2 AS coefficient FROM coef
UNION ALL SELECT 'trip_distance', b1 FROM coef
UNION ALL SELECT 'trip_duration_minutes', b2 FROM coef
"""


def fare_model_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on even record_id kept trips; RMSE and MAE of the fit on odd ones.

    The columns of the model are stored once: fit and errors read them without landing the lines again.
    """
    columns = ("record_id", "trip_distance", "trip_duration_minutes", "fare_amount")
    kept = materialize(tp.feed_kept_trips(spark, data_dir).select(*columns), "fare_model_trips")
    even = F.pmod(F.col("record_id"), F.lit(2)) == 0
    train, test = kept.where(even), kept.where(~even)
    coef = fit_fare_model(train)
    if coef is None:
        predicted = F.lit(None).cast("double")
    else:
        b0, b1, b2 = coef
        predicted = F.lit(b0) + F.lit(b1) * F.col("trip_distance") + F.lit(b2) * F.col("trip_duration_minutes")
    err = F.col("fare_amount") - predicted
    counts = kept.agg(
        F.count_if(even).alias("train_rows"),
        F.count_if(~even).alias("test_rows"),
        F.sqrt(F.avg(F.when(~even, err * err))).alias("rmse"),
        F.avg(F.when(~even, F.abs(err))).alias("mae"),
    )
    return counts


FARE_MODEL_HOLDOUT_ERROR_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
train AS (SELECT * FROM kept WHERE record_id % 2 = 0),
test AS (SELECT * FROM kept WHERE record_id % 2 <> 0),
moments AS (""" + _MOMENTS_SQL.format(src="train") + """),
coef AS (""" + _COEF_SQL + """)
SELECT (SELECT COUNT(*) FROM train) AS train_rows, (SELECT COUNT(*) FROM test) AS test_rows,
  SQRT(AVG(POWER(t.fare_amount - (c.my - c.b1 * c.m1 - c.b2 * c.m2 + c.b1 * t.trip_distance
    + c.b2 * t.trip_duration_minutes), 2))) AS rmse,
  AVG(ABS(t.fare_amount - (c.my - c.b1 * c.m1 - c.b2 * c.m2 + c.b1 * t.trip_distance
    + c.b2 * t.trip_duration_minutes))) AS mae
FROM test t, coef c
"""


# --- further reports -------------------------------------------------------------


def passenger_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips per driver-entered passenger count (NULL its own group), with share and means.

    Passenger counts are never validated by the cleaning rules, so this shows
    how many kept trips carry zero or missing counts and how they compare.
    """
    kept = tp.feed_kept_trips(spark, data_dir)
    per_count = kept.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    return per_count.select(
        "passenger_count", "trips", _share(per_count, "trips").alias("share"), "avg_fare",
        "avg_distance",
    )


PASSENGER_COUNT_PROFILE_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT passenger_count, COUNT(*) AS trips, COUNT(*) / SUM(COUNT(*)) OVER () AS share,
  AVG(fare_amount) AS avg_fare, AVG(trip_distance) AS avg_distance
FROM kept GROUP BY passenger_count
"""


def rate_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines and kept trips per rate code (NULL its own), with mean fare and fare per mile.

    Rate codes separate standard metered trips from flat airport fares and
    negotiated rates, whose fares follow different rules.
    """
    assessed = rules.assess_lines(tp.landed_table(spark, data_dir))
    kept = F.col(rules.STEP) == rules.KEPT_STEP
    return assessed.groupBy("ratecodeid").agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count_if(kept).alias("kept_trips"),
        F.avg(F.when(kept, F.col(rules.FARE))).alias("avg_fare"),
        F.avg(F.when(kept, F.col("fare_per_mile"))).alias("avg_fare_per_mile"),
    )


RATE_CODE_MIX_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT ratecodeid, COUNT(*) AS landed_lines, COUNT(*) FILTER (WHERE step = 7) AS kept_trips,
  AVG(CASE WHEN step = 7 THEN fare_num END) AS avg_fare,
  AVG(CASE WHEN step = 7 THEN fpm END) AS avg_fare_per_mile
FROM assessed GROUP BY ratecodeid
"""
