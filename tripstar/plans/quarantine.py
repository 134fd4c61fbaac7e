"""Feed lines that did not become kept trips, stored with the reason so that they can be corrected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import rules
from tripstar.plans import trips as tp
from tripstar.session import job_dir
from tripstar.sinks.tables import write_table
from tripstar.sources.tables import read_table

FORMATS = {"current": tp.CURRENT, "legacy": tp.LEGACY}
SURPLUS_FIELDS = "surplus_fields"
REPORTED = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount", "overflow")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """The distinct lines of ``raw`` that are no kept trips, unchanged, with the ``reason``.

    The reason is ``surplus_fields`` for a line with more fields than the header, otherwise the first rule the line fails.
    """
    assessed = rules.assess_lines(raw.distinct())
    reason = F.when(F.col("overflow").isNotNull(), SURPLUS_FIELDS).otherwise(rules.step_name(F.col(rules.STEP)))
    return assessed.withColumn("reason", reason).where(F.col("reason") != rules.KEPT).select("reason", *raw.columns)


def quarantine_rejected_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the rejected lines of both feed formats, replacing earlier ones, and report them.

    The stored table has all columns of each line, null where its format has no such column.
    """
    target = target or f"{job_dir(spark, 'quarantine', data_dir)}/rejected_lines"
    parts = [rejected_lines(read_table(spark, data_dir, table)).withColumn("feed_format", F.lit(name)) for name, table in FORMATS.items()]
    write_table(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), target)
    return spark.read.parquet(target).select("feed_format", "record_id", "page_id", "reason", *REPORTED)


def _rejected_sql(name: str, assessed_sql: str) -> str:
    """Lines of one format: those with surplus fields, and landed ones that fail a rule."""
    columns = "record_id, page_id, {}, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, overflow"
    names = ", ".join(f"'{rule}'" for rule in rules.RULE_NAMES)
    return f"""SELECT '{name}' AS feed_format, * FROM (
  SELECT {columns.format("'surplus_fields' AS reason")} FROM (SELECT DISTINCT * FROM {FORMATS[name]} WHERE overflow IS NOT NULL)
  UNION ALL SELECT * FROM ({assessed_sql} SELECT {columns.format(f"[{names}][step] AS reason")} FROM assessed WHERE step < 7))
"""


QUARANTINE_REJECTED_LINES_SQL = (
    _rejected_sql("current", tp.CURRENT_TRIPS_CTE_SQL) + "UNION ALL " + _rejected_sql("legacy", tp.LEGACY_TRIPS_CTE_SQL)
)
