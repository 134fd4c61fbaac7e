"""Declared schemas of the landed feed tables and how to read them.

A feed folder holds one Parquet table per name (``trip_records``,
``legacy_trip_records``, ``checked_trip_records``, ``feed_fetches``, ``taxi_zones``).  Tables are read
with their declared types.  A declared column that the files do not have is left
out, so jobs notice that it is missing instead of working on nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Current feed format: one row per landed CSV line, names as the feed writes them.
TRIP_RECORDS = _schema(
    ("record_id", _L), ("page_id", _L), ("vendorid", _L),
    ("tpep_pickup_datetime", _S), ("tpep_dropoff_datetime", _S),
    ("passenger_count", _L), ("trip_distance", _S), ("ratecodeid", _L),
    ("store_and_fwd_flag", _S), ("pulocationid", _L), ("dolocationid", _L),
    ("payment_type", _L), ("fare_amount", _S), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("congestion_surcharge", _D), ("overflow", _S),
)

# Older feed format: coordinates instead of zone ids, no congestion surcharge.
LEGACY_TRIP_RECORDS = _schema(
    ("record_id", _L), ("page_id", _L), ("vendorid", _L),
    ("tpep_pickup_datetime", _S), ("tpep_dropoff_datetime", _S),
    ("passenger_count", _L), ("trip_distance", _S), ("ratecodeid", _L),
    ("store_and_fwd_flag", _S), ("pickup_latitude", _D), ("pickup_longitude", _D),
    ("dropoff_latitude", _D), ("dropoff_longitude", _D), ("payment_type", _L),
    ("fare_amount", _S), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D),
    ("tolls_amount", _D), ("improvement_surcharge", _D), ("total_amount", _D),
    ("overflow", _S),
)

FEED_FETCHES = _schema(
    ("fetch_id", _L), ("run_id", _L), ("page_id", _L), ("request_url", _S),
    ("attempt", _L), ("started_at", _TS), ("finished_at", _TS), ("outcome", _S),
    ("http_status", _L), ("bytes_received", _L), ("error_text", _S),
)

TAXI_ZONES = _schema(
    ("location_id", _L), ("borough", _S), ("zone_name", _S), ("service_zone", _S),
)

SCHEMAS = {
    "trip_records": TRIP_RECORDS,
    "legacy_trip_records": LEGACY_TRIP_RECORDS,
    "checked_trip_records": TRIP_RECORDS,
    "feed_fetches": FEED_FETCHES,
    "taxi_zones": TAXI_ZONES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table from a folder: its declared columns, as far as the files have them."""
    path = table_path(data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    present = {c.lower() for c in spark.read.parquet(path).columns}
    declared = [f for f in SCHEMAS[name].fields if f.name.lower() in present]
    return spark.read.schema(T.StructType(declared)).parquet(path)
