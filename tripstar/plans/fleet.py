"""Reports for running the fleet: vehicles needed at once, vehicles to move, shared rides, odd fares.

Vehicles under way change only when a trip begins or ends.  The jobs sum these changes per moment
first, so a busy zone or day is at most one row for each moment, then follow the running sum
through time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.operators.profile import exact_quantiles
from tripstar.plans import trips as tp
from tripstar.session import materialize
from tripstar.sources.landing import land_lines
from tripstar.sources.tables import read_table

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
#: Passengers leave together when their pickups are at most this far apart.
SHARING_WAIT = "INTERVAL 5 MINUTES"
#: A fare is an outlier above this many times its route's median, on routes with so many trips.
OUTLIER_FACTOR, OUTLIER_MIN_TRIPS = 3, 10


def busiest_moments(trips: DataFrame, start: str = PICKUP, end: str = DROPOFF) -> DataFrame:
    """For each date on which a trip starts, the most trips under way at once and when that is first so.

    A trip is under way from ``start`` (included) until ``end`` (not included) and counts on every
    date it reaches into.  Sums are carried from hour to hour, so no task follows more than an hour of moments.
    """
    begun = F.struct(F.col(start).alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("starts"))
    over = F.struct(F.col(end).alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("starts"))
    changes = trips.select(F.inline(F.array(begun, over))).groupBy("moment")
    changes = materialize(changes.agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")), "trip_moments")
    dates = changes.groupBy(F.to_date("moment").alias("day")).agg(F.sum("starts").alias("pickups")).where("pickups > 0")
    # Midnight is a moment of its own: trips from the day before may reach the peak.
    midnights = dates.select(F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("long").alias("change"))
    moments = changes.select("moment", "change").union(midnights).groupBy("moment").agg(F.sum("change").alias("change"))
    moments = moments.withColumns({"day": F.to_date("moment"), "hour": F.hour("moment")})
    # One row for each hour with a change: bounded by the calendar, not by the number of trips.
    earlier = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("day", "hour").agg(F.sum("change").alias("change"))
    carried = hours.select("day", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("day", "hour").orderBy("moment")
    active = moments.join(carried, ["day", "hour"]).withColumn("active", F.col("carried") + F.sum("change").over(inside))
    peaks = active.groupBy("day").agg(F.max("active").alias("peak_trips"), F.min_by("moment", F.struct(-F.col("active"), "moment")).alias("peak_at"))
    return dates.join(peaks, "day").select(F.col("day").alias("pickup_date"), "pickups", "peak_trips", "peak_at")


def peak_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet that each pickup date needed: most kept trips under way at once, and when."""
    return busiest_moments(tp.feed_kept_trips(spark, data_dir).select(PICKUP, DROPOFF))


PEAK_ACTIVE_TRIPS_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
days AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS pickups FROM kept GROUP BY 1),
changes AS (
  SELECT tpep_pickup_datetime AS moment, 1 AS change FROM kept
  UNION ALL SELECT tpep_dropoff_datetime, -1 FROM kept
  UNION ALL SELECT CAST(pickup_date AS TIMESTAMP), 0 FROM days),
active AS (
  SELECT moment, SUM(SUM(change)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment)
SELECT pickup_date, pickups, CAST(MAX(n) AS BIGINT) AS peak_trips, ARG_MAX(moment, (n, -epoch_us(moment))) AS peak_at
FROM active JOIN days ON CAST(moment AS DATE) = pickup_date GROUP BY pickup_date, pickups
"""


def vehicles_to_place(trips: DataFrame) -> DataFrame:
    """How many free vehicles each zone and date must begin with to serve its pickups.

    A pickup takes a vehicle from its zone, a dropoff brings one to its zone; those of one moment count together.
    """
    taken = F.struct(F.col("pulocationid").alias("location_id"), F.col(PICKUP).alias("moment"), F.lit(1).alias("taken"), F.lit(0).alias("brought"))
    brought = F.struct(F.col("dolocationid").alias("location_id"), F.col(DROPOFF).alias("moment"), F.lit(0).alias("taken"), F.lit(1).alias("brought"))
    moments = (
        trips.select(F.inline(F.array(taken, brought)))
        .where("location_id is not null")
        .groupBy("location_id", F.to_date("moment").alias("trip_date"), "moment")
        .agg(F.sum("taken").alias("taken"), F.sum("brought").alias("brought"))
    )
    so_far = Window.partitionBy("location_id", "trip_date").orderBy("moment")
    short = moments.withColumn("short", F.sum(F.col("taken") - F.col("brought")).over(so_far))
    found = short.groupBy("location_id", "trip_date").agg(
        F.sum("taken").alias("pickups"),
        F.sum("brought").alias("dropoffs"),
        F.greatest(F.max("short"), F.lit(0)).alias("vehicles_needed"),
        F.min_by("moment", F.struct(-F.col("short"), "moment")).alias("moment"),
    )
    return found.withColumn("needed_at", F.when(F.col("vehicles_needed") > 0, F.col("moment"))).drop("moment")


def zone_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free vehicles that each zone needed at midnight to serve the kept trips of the date."""
    return vehicles_to_place(tp.feed_kept_trips(spark, data_dir))


ZONE_VEHICLE_BALANCE_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
ends AS (
  SELECT pulocationid AS location_id, tpep_pickup_datetime AS moment, 1 AS taken, 0 AS brought FROM kept
  UNION ALL SELECT dolocationid, tpep_dropoff_datetime, 0, 1 FROM kept),
moments AS (
  SELECT location_id, CAST(moment AS DATE) AS trip_date, moment, SUM(taken) AS taken, SUM(brought) AS brought
  FROM ends WHERE location_id IS NOT NULL GROUP BY location_id, moment),
short AS (
  SELECT *, SUM(taken - brought) OVER (PARTITION BY location_id, trip_date ORDER BY moment) AS n FROM moments)
SELECT location_id, trip_date, CAST(SUM(taken) AS BIGINT) AS pickups, CAST(SUM(brought) AS BIGINT) AS dropoffs,
  CAST(GREATEST(MAX(n), 0) AS BIGINT) AS vehicles_needed,
  CASE WHEN MAX(n) > 0 THEN ARG_MAX(moment, (n, -epoch_us(moment))) END AS needed_at
FROM short GROUP BY location_id, trip_date
"""


def shared_vehicles(trips: DataFrame) -> DataFrame:
    """Per pickup zone, its trips and how many vehicles two trips each could have shared.

    Trips of one route are taken in order of pickup.  Wherever none is more than five minutes after the one
    before, every two neighbours can share, so such a row of trips saves half its length, rounded down.
    """
    route = Window.partitionBy("pulocationid", "dolocationid")
    known = trips.where("pulocationid is not null and dolocationid is not null").select("pulocationid", "dolocationid", PICKUP)
    moments = known.groupBy("pulocationid", "dolocationid", PICKUP).agg(F.count("*").alias("n"))
    apart = F.col(PICKUP) > F.lag(PICKUP).over(route.orderBy(PICKUP)) + F.expr(SHARING_WAIT)
    rows = moments.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("row", F.sum("new").over(route.orderBy(PICKUP)))
    rows = rows.groupBy("pulocationid", "dolocationid", "row").agg(F.sum("n").alias("n"))
    return rows.groupBy("pulocationid").agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("rides_saved"))


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that each pickup zone could have saved by sharing; a trip on several lines counts once."""
    landed = land_lines(read_table(spark, data_dir, tp.CURRENT))
    once = landed.dropDuplicates([c for c in landed.columns if c not in ("record_id", "page_id")])
    return shared_vehicles(tp.kept_trips(once))


SHAREABLE_RIDES_SQL = tp.CURRENT_TRIPS_CTE_SQL.replace(
    "landed AS (SELECT DISTINCT * FROM trip_records WHERE overflow IS NULL)",
    "landed AS (SELECT DISTINCT * REPLACE (0 AS record_id, 0 AS page_id) FROM trip_records WHERE overflow IS NULL)",
) + """,
marked AS (
  SELECT pulocationid, dolocationid, tpep_pickup_datetime AS t,
    coalesce(t > LAG(t) OVER (PARTITION BY pulocationid, dolocationid ORDER BY t) + INTERVAL 5 MINUTES, true)::INT AS fresh
  FROM kept WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL),
placed AS (
  SELECT *, SUM(fresh) OVER (PARTITION BY pulocationid, dolocationid ORDER BY t, fresh DESC ROWS UNBOUNDED PRECEDING) AS part FROM marked),
parts AS (SELECT pulocationid, COUNT(*) AS n FROM placed GROUP BY pulocationid, dolocationid, part)
SELECT pulocationid, CAST(SUM(n) AS BIGINT) AS trips, CAST(SUM(n // 2) AS BIGINT) AS rides_saved FROM parts GROUP BY pulocationid
"""


def fare_outliers(trips: DataFrame, factor: float = OUTLIER_FACTOR, min_trips: int = OUTLIER_MIN_TRIPS) -> DataFrame:
    """Trips whose fare is more than ``factor`` times their route's exact median, on routes with ``min_trips`` or more."""
    route = ["pulocationid", "dolocationid"]
    trips = materialize(
        trips.where("pulocationid is not null and dolocationid is not null").select("record_id", "page_id", *route, "fare_amount"), "route_fares"
    )
    medians = exact_quantiles(trips.select(*route, F.col("fare_amount").alias("value")), [0.5], route)
    usual = medians.where(F.col("trips") >= min_trips).select(*route, F.col("trips").alias("route_trips"), F.col("q_0").alias("route_median_fare"))
    return trips.join(usual, route).where(F.col("fare_amount") > factor * F.col("route_median_fare")).select(
        "record_id", "page_id", *route, "fare_amount", "route_trips", "route_median_fare"
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips that cost more than three times what their route usually costs."""
    return fare_outliers(tp.feed_kept_trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
routes AS (
  SELECT pulocationid, dolocationid, COUNT(*) AS route_trips, QUANTILE_CONT(fare_amount, 0.5) AS route_median_fare
  FROM kept GROUP BY pulocationid, dolocationid HAVING COUNT(*) >= 10)
SELECT record_id, page_id, pulocationid, dolocationid, fare_amount, route_trips, route_median_fare
FROM kept JOIN routes USING (pulocationid, dolocationid) WHERE fare_amount > 3 * route_median_fare
"""
