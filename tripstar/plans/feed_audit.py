"""Audits of the landing feed: page requests, restarts, repeated and late lines.

These read the fetch log (``feed_fetches``) and the raw trip tables to show
where landing runs stopped and restarted, which pages were landed twice and
whether their copies agree, and how far lines arrive out of pickup order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.values import to_wallclock
from tripstar.operators.ordering import with_exclusive_running_max
from tripstar.operators.star import BROADCAST_ROWS
from tripstar.plans import trips as tp
from tripstar.session import materialize
from tripstar.sources.tables import read_table


def page_landing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested page: requests, successful landings, runs, first request and last outcome."""
    fetches = read_table(spark, data_dir, "feed_fetches")
    ok = F.col("outcome") == "ok"
    per_page = fetches.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ok).alias("landings"),
        F.count_distinct("run_id").alias("runs"),
        F.min("started_at").alias("first_request_at"),
        F.max_by("outcome", "fetch_id").alias("last_outcome"),
    )
    return per_page.select(
        "page_id", "requests", "landings",
        (F.col("requests") - F.col("landings")).alias("failed_requests"),
        "runs", "first_request_at", "last_outcome",
        (F.col("landings") > 0).alias("landed"),
        (F.col("landings") > 1).alias("relanded"),
    )


PAGE_LANDING_STATUS_SQL = """
SELECT page_id, COUNT(*) AS requests, COUNT(*) FILTER (WHERE outcome = 'ok') AS landings,
  COUNT(*) - COUNT(*) FILTER (WHERE outcome = 'ok') AS failed_requests,
  COUNT(DISTINCT run_id) AS runs, MIN(started_at) AS first_request_at,
  arg_max(outcome, fetch_id) AS last_outcome,
  COUNT(*) FILTER (WHERE outcome = 'ok') > 0 AS landed,
  COUNT(*) FILTER (WHERE outcome = 'ok') > 1 AS relanded
FROM feed_fetches GROUP BY page_id
"""


def run_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing run: pages asked for and landed, requests by outcome, bytes and time span."""
    fetches = read_table(spark, data_dir, "feed_fetches")
    outcome = F.col("outcome")
    return fetches.groupBy("run_id").agg(
        F.count_distinct("page_id").alias("pages_requested"),
        F.count_distinct(F.when(outcome == "ok", F.col("page_id"))).alias("pages_landed"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(outcome == "connection_error").alias("connection_errors"),
        F.count_if(outcome == "timeout").alias("timeouts"),
        F.count_if(outcome == "http_error").alias("http_errors"),
        F.coalesce(F.sum("bytes_received"), F.lit(0)).cast("long").alias("bytes_received"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.max_by("page_id", "fetch_id").alias("last_page_id"),
    )


RUN_FETCH_SUMMARY_SQL = """
SELECT run_id, COUNT(DISTINCT page_id) AS pages_requested,
  COUNT(DISTINCT page_id) FILTER (WHERE outcome = 'ok') AS pages_landed,
  COUNT(*) AS requests, COUNT(*) FILTER (WHERE outcome = 'connection_error') AS connection_errors,
  COUNT(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
  COUNT(*) FILTER (WHERE outcome = 'http_error') AS http_errors,
  CAST(coalesce(SUM(bytes_received), 0) AS BIGINT) AS bytes_received,
  MIN(started_at) AS first_started_at, MAX(started_at) AS last_started_at,
  arg_max(page_id, fetch_id) AS last_page_id
FROM feed_fetches GROUP BY run_id
"""


def fetch_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct pages per (outcome, HTTP status), NULL status its own group."""
    fetches = read_table(spark, data_dir, "feed_fetches")
    return fetches.groupBy("outcome", "http_status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("page_id").alias("pages")
    )


FETCH_ERROR_BREAKDOWN_SQL = """
SELECT outcome, http_status, COUNT(*) AS requests, COUNT(DISTINCT page_id) AS pages
FROM feed_fetches GROUP BY outcome, http_status
"""


def repeated_lines(raw: DataFrame, feed_format: str) -> DataFrame:
    """Pages with a record_id on more than one row, and whether the copies agree.

    Three aggregates with partial aggregation each: exact copies collapse
    inside every task first, then versions per line, then lines per page.
    """
    content = [c for c in raw.columns if c not in ("page_id", "record_id")]
    versions = raw.groupBy("page_id", "record_id", *content).agg(F.count(F.lit(1)).alias("_rows"))
    per_line = versions.groupBy("page_id", "record_id").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    per_page = per_line.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("extra_copies"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_lines"),
    )
    return per_page.where(F.col("extra_copies") > 0).select(
        "page_id", F.lit(feed_format).alias("feed_format"),
        "distinct_lines", F.col("extra_copies").cast("long"), "conflicting_lines",
    )


def restart_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of either feed format whose lines were landed more than once."""
    parts = [
        repeated_lines(read_table(spark, data_dir, tp.CURRENT), "current"),
        repeated_lines(read_table(spark, data_dir, tp.LEGACY), "legacy"),
    ]
    return reduce(DataFrame.unionByName, parts)


_REPEATS_SQL = """
SELECT page_id, '{fmt}' AS feed_format, COUNT(*) AS distinct_lines,
  CAST(SUM(n_rows) - COUNT(*) AS BIGINT) AS extra_copies,
  COUNT(*) FILTER (WHERE n_versions > 1) AS conflicting_lines
FROM (SELECT page_id, record_id, COUNT(*) AS n_rows,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} t2
           WHERE t2.page_id = t.page_id AND t2.record_id = t.record_id)) AS n_versions
      FROM {table} t GROUP BY page_id, record_id)
GROUP BY page_id HAVING SUM(n_rows) > COUNT(*)
"""
RESTART_DUPLICATE_LINES_SQL = (
    _REPEATS_SQL.format(fmt="current", table=tp.CURRENT)
    + "UNION ALL"
    + _REPEATS_SQL.format(fmt="legacy", table=tp.LEGACY)
)


LATE_AFTER_HOURS = 1  # a line is late when its pickup is this much older than what came before


def late_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page in feed order: lines, unparsed pickups and lines older than earlier pages allow.

    Pages and pickups of the landed lines are stored once.  The greatest pickup of all
    earlier pages comes from a distributed running maximum over the page table; each line
    is then compared with its page's threshold (broadcast when the page count allows).
    """
    pickup = to_wallclock(F.col("tpep_pickup_datetime")).alias("_pickup")
    lines = materialize(tp.landed_table(spark, data_dir).select("page_id", pickup), "page_pickups")
    pages = lines.groupBy("page_id").agg(F.max("_pickup").alias("_page_max"))
    prior = with_exclusive_running_max(pages, "page_id", "_page_max", "_prior_max")
    thresholds = prior.select(
        "page_id", (F.col("_prior_max") - F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")).alias("_limit")
    )
    n_pages = thresholds.count()
    side = F.broadcast(thresholds) if n_pages <= BROADCAST_ROWS else thresholds
    return lines.join(side, "page_id", "left").groupBy("page_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_pickup").isNull()).alias("unparsed"),
        F.count_if(F.col("_pickup") < F.col("_limit")).alias("late_lines"),
    )


LATE_LINE_COUNTS_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
page_max AS (SELECT page_id, MAX(pickup_ts) AS mx FROM parsed GROUP BY page_id),
prior AS (SELECT page_id, MAX(mx) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM page_max)
SELECT p.page_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE p.pickup_ts IS NULL) AS unparsed,
  COUNT(*) FILTER (WHERE p.pickup_ts < r.prior_max - INTERVAL 1 HOUR) AS late_lines
FROM parsed p JOIN prior r ON r.page_id = p.page_id GROUP BY p.page_id
"""


def reconcile_pages(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare what the request log and the landed lines say about each page that either knows.

    ``lines`` has page_id and record_id of every landed line, repeats included.  A page is complete when each of its
    lines is there once for every successful request.
    """
    ok = F.col("outcome") == "ok"
    requests = fetches.groupBy("page_id").agg(
        F.count_if(ok).alias("ok_requests"), F.sum(F.when(ok, F.coalesce("bytes_received", F.lit(0)))).alias("bytes")
    )
    copies = lines.groupBy("page_id", "record_id").agg(F.count("*").alias("n"))
    pages = copies.groupBy("page_id").agg(
        F.sum("n").alias("line_rows"), F.count("*").alias("distinct_lines"), F.min("n").alias("fewest"), F.max("n").alias("most")
    )
    both = requests.join(pages, "page_id", "full").fillna(0, ["ok_requests", "line_rows", "distinct_lines"])
    none_asked, none_landed = F.col("ok_requests") == 0, F.col("line_rows") == 0
    status = (
        F.when(none_asked & none_landed, "not_landed")
        .when(none_landed, "no_lines")
        .when(none_asked, "not_logged")
        .when((F.col("fewest") == F.col("ok_requests")) & (F.col("most") == F.col("ok_requests")), "complete")
        .otherwise("uneven")
    )
    size = F.when(~none_asked & ~none_landed, F.col("bytes") / F.col("line_rows"))
    return both.select("page_id", "ok_requests", "line_rows", "distinct_lines", size.alias("bytes_per_line"), status.alias("status"))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages of both feed formats that are missing, unlogged or landed incompletely."""
    place = ("page_id", "record_id")
    lines = read_table(spark, data_dir, tp.CURRENT).select(*place).union(read_table(spark, data_dir, tp.LEGACY).select(*place))
    return reconcile_pages(read_table(spark, data_dir, "feed_fetches"), lines)


LANDING_RECONCILIATION_SQL = """
WITH lines AS (SELECT page_id, record_id FROM trip_records UNION ALL SELECT page_id, record_id FROM legacy_trip_records),
known AS (SELECT page_id FROM lines UNION SELECT page_id FROM feed_fetches),
counted AS (
  SELECT k.page_id,
    (SELECT COUNT(*) FROM feed_fetches f WHERE f.page_id = k.page_id AND outcome = 'ok') AS ok_requests,
    (SELECT SUM(coalesce(bytes_received, 0)) FROM feed_fetches f WHERE f.page_id = k.page_id AND outcome = 'ok') AS bytes,
    (SELECT COUNT(*) FROM lines l WHERE l.page_id = k.page_id) AS line_rows,
    (SELECT COUNT(DISTINCT record_id) FROM lines l WHERE l.page_id = k.page_id) AS distinct_lines,
    (SELECT COUNT(*) FROM (SELECT record_id, COUNT(*) AS n FROM lines l WHERE l.page_id = k.page_id GROUP BY record_id)
      WHERE n != (SELECT COUNT(*) FROM feed_fetches f WHERE f.page_id = k.page_id AND outcome = 'ok')) AS odd_lines
  FROM known k)
SELECT page_id, ok_requests, line_rows, distinct_lines,
  CASE WHEN ok_requests > 0 AND line_rows > 0 THEN bytes / line_rows END AS bytes_per_line,
  CASE WHEN ok_requests = 0 AND line_rows = 0 THEN 'not_landed' WHEN line_rows = 0 THEN 'no_lines'
    WHEN ok_requests = 0 THEN 'not_logged' WHEN odd_lines = 0 THEN 'complete' ELSE 'uneven' END AS status
FROM counted
"""
