"""Stage folders and remote landing: how lines move between steps of a run.

Between steps the jobs can hand lines over as CSV folders with a header
(the format the feed itself uses).  Remote pages are fetched by executors
and landed once as Parquet, so no later action fetches them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.plans import trips as tp
from tripstar.plans.cleaning import ingest_lines
from tripstar.session import job_dir, materialize
from tripstar.sinks.tables import write_table
from tripstar.sources.csv import read_csv_stage, write_csv_stage
from tripstar.sources.remote import DEFAULT_ATTEMPTS, DEFAULT_TIMEOUT_SECONDS, LINE_COL, PAGE_COL, fetch_pages, read_pages
from tripstar.sources.tables import TRIP_RECORDS


def csv_stage_roundtrip(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write landed lines as a CSV stage folder and read the stage back with the same schema."""
    landed = tp.landed_table(spark, data_dir)
    path = target or f"{job_dir(spark, 'csv_stage_roundtrip', data_dir)}/landed_csv"
    write_csv_stage(landed, path)
    return read_csv_stage(spark, path, TRIP_RECORDS)


def land_remote_pages(
    spark: SparkSession,
    urls: Sequence[str],
    target: str,
    schema: T.StructType = TRIP_RECORDS,
    attempts: int = DEFAULT_ATTEMPTS,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    retry_on: str = "connection",
) -> DataFrame:
    """Fetch feed pages across executors and land each page's lines once.

    The fetched lines are written to ``target`` (replacing it) and read back,
    so downstream steps never fetch again; a rerun replaces the table.  Lines that a page
    or a repeated landing holds more than once are landed once, at their first place.
    """
    pages = read_pages(spark, urls, schema, attempts, timeout, retry_on)
    place = F.struct(PAGE_COL, LINE_COL)
    pages = pages.groupBy(*schema.fieldNames()).agg(F.min(place).alias("_place")).select(*schema.fieldNames(), "_place.*")
    write_table(pages, target)
    return spark.read.parquet(target)


def land_addresses(addresses: DataFrame, target: str, schema: T.StructType = TRIP_RECORDS, **fetching) -> DataFrame:
    """Fetch the pages at ``addresses`` (column ``url``) and land their distinct lines at ``target``, replacing it."""
    write_table(fetch_pages(addresses, schema, **fetching).distinct(), target)
    return addresses.sparkSession.read.parquet(target)


def ingest_remote_pages(addresses: DataFrame, target: str, schema: T.StructType = TRIP_RECORDS, **fetching) -> DataFrame:
    """Fetch the pages at ``addresses`` (column ``url``), land their lines once at ``target`` and count them.

    Returns one row of landing counts.  Nothing is written to ``target`` when a page keeps failing or fewer than 1,000
    lines land.  The fetched lines are kept aside first, so no page is asked for again.  ``fetching`` goes to
    :func:`tripstar.sources.remote.fetch_pages`.
    """
    fetched = materialize(fetch_pages(addresses, schema, **fetching), "fetched_lines")
    return ingest_lines(fetched, target)
