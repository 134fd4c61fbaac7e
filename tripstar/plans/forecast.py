"""Forecast of the pickups that each zone will see, hour by hour, in the week after the feed ends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.plans import trips as tp
from tripstar.sources.tables import read_table

WEEK_HOURS = 7 * 24
#: A forecast is the mean of the counts at the same hour of this many weeks before.
WEEKS_BACK = 4
#: First day of the forecast week, and the days before it whose trips are counted.
WEEK_START, HISTORY_DAYS = date(2020, 1, 1), 365


def week_ahead(trips: DataFrame, zones: DataFrame, week_start: date = WEEK_START, history_days: int = HISTORY_DAYS) -> DataFrame:
    """For every zone and hour of the week from ``week_start``, the pickups to expect and the usual error.

    ``history_days`` must exceed four weeks.  The error is the mean miss of the same forecast over all earlier hours
    of that weekday and time of day that have four weeks of history before them.  Trips are counted per zone and hour
    first.  Each count is then added to the forecasts it takes part in, so hours without trips need no rows.
    """
    # Hours are whole numbers from the start of the forecast week; every day has 24.
    hour = F.datediff(F.to_date("tpep_pickup_datetime"), F.lit(week_start)) * 24 + F.hour("tpep_pickup_datetime")
    first, first_tested = -24 * history_days, WEEKS_BACK * WEEK_HOURS - 24 * history_days
    known = trips.select(F.col("pulocationid").alias("location_id"), hour.alias("hour")).where("location_id is not null")
    counts = known.where(F.col("hour").between(first, -1)).groupBy("location_id", "hour").agg(F.count("*").alias("n"))

    none = F.lit(0).cast("long")
    seen = F.struct(F.col("hour"), F.col("n").alias("trips"), none.alias("earlier"))
    later = [F.struct((F.col("hour") + k * WEEK_HOURS).alias("hour"), none.alias("trips"), F.col("n").alias("earlier")) for k in range(1, WEEKS_BACK + 1)]
    hours = (
        counts.select("location_id", F.inline(F.array(seen, *later)))
        .where(F.col("hour").between(first_tested, WEEK_HOURS - 1))
        .groupBy("location_id", "hour")
        .agg(F.sum("trips").alias("trips"), (F.sum("earlier") / WEEKS_BACK).alias("forecast"))
    )
    ahead = F.col("hour") >= 0
    slots = hours.groupBy("location_id", F.pmod("hour", F.lit(WEEK_HOURS)).alias("slot")).agg(
        F.sum(F.when(ahead, F.col("forecast"))).alias("forecast"),
        F.sum(F.when(~ahead, F.abs(F.col("forecast") - F.col("trips")))).alias("missed"),
    )
    week = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    tested = F.floor((F.col("slot") - first_tested) / WEEK_HOURS)  # earlier hours of this weekday and time of day
    return week.join(slots, ["location_id", "slot"], "left").select(
        "location_id",
        (F.lit(week_start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("slot"))).alias("hour_start"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast_trips"),
        (F.coalesce("missed", F.lit(0.0)) / tested).alias("typical_error"),
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups to expect in every zone for each hour of the first week of 2020, from the kept trips of 2019."""
    return week_ahead(tp.feed_kept_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


ZONE_DEMAND_FORECAST_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
counts AS (
  SELECT pulocationid AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, COUNT(*) AS n
  FROM kept WHERE year(tpep_pickup_datetime) = 2019 GROUP BY 1, 2),
grid AS (
  SELECT location_id, hour_start, coalesce(n, 0) AS n
  FROM taxi_zones CROSS JOIN generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-01-07 23:00:00', INTERVAL 1 HOUR) AS s(hour_start)
  LEFT JOIN counts USING (location_id, hour_start)),
guessed AS (
  SELECT *, (LAG(n, 168) OVER w + LAG(n, 336) OVER w + LAG(n, 504) OVER w + LAG(n, 672) OVER w) / 4 AS forecast
  FROM grid WINDOW w AS (PARTITION BY location_id ORDER BY hour_start)),
errors AS (
  SELECT location_id, dayofweek(hour_start) AS d, hour(hour_start) AS h, AVG(ABS(forecast - n)) AS typical_error
  FROM guessed WHERE hour_start >= TIMESTAMP '2019-01-29' AND hour_start < TIMESTAMP '2020-01-01' GROUP BY ALL)
SELECT g.location_id, hour_start, forecast AS forecast_trips, typical_error
FROM guessed g JOIN errors e ON e.location_id = g.location_id AND d = dayofweek(hour_start) AND h = hour(hour_start)
WHERE hour_start >= TIMESTAMP '2020-01-01'
"""
