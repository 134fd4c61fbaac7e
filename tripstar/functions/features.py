"""Derived trip features: duration, speed, fare per mile and calendar fields.

Each feature is a Column built from pickup/dropoff times and the numeric fare
and distance.  Division uses ``try_divide`` so a zero divisor yields NULL
(Spark's ANSI mode would otherwise fail the job); every later range test
treats NULL as a failure, which removes the same rows an infinite ratio would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = (
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
)


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Dropoff minus pickup in fractional, signed minutes (wall clock).

    Subtracting TIMESTAMP_NTZ values gives a day-time interval without any
    time zone; its exact seconds (to the microsecond) are divided by 60.
    """
    seconds = (dropoff - pickup).cast("decimal(24,6)").cast("double")
    return seconds / F.lit(60.0)


def speed_mph(distance: Column, minutes: Column) -> Column:
    """Miles per hour; NULL when the duration is zero."""
    return F.try_divide(distance, minutes / F.lit(60.0))


def fare_per_mile(fare: Column, distance: Column) -> Column:
    """Fare over distance, unrounded; NULL when the distance is zero."""
    return F.try_divide(fare, distance)


def pickup_hour(pickup: Column) -> Column:
    return F.hour(pickup).cast("bigint")


def pickup_day_of_week(pickup: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(pickup).cast("bigint")


def is_weekend(pickup: Column) -> Column:
    """Saturday or Sunday; false when the pickup is missing."""
    return F.coalesce(F.weekday(pickup) >= 5, F.lit(False))


def with_trip_features(
    df: DataFrame,
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
    fare: str = "fare_amount",
    distance: str = "trip_distance",
) -> DataFrame:
    """Append the six trip features to rows with parsed times and numbers."""
    minutes = trip_duration_minutes(F.col(pickup), F.col(dropoff))
    return df.withColumn("trip_duration_minutes", minutes).withColumns(
        {
            "speed_mph": speed_mph(F.col(distance), F.col("trip_duration_minutes")),
            "fare_per_mile": fare_per_mile(F.col(fare), F.col(distance)),
            "pickup_hour": pickup_hour(F.col(pickup)),
            "pickup_day_of_week": pickup_day_of_week(F.col(pickup)),
            "is_weekend": is_weekend(F.col(pickup)),
        }
    )
