"""Cleaning trip lines continuously as pages land (Structured Streaming).

Landed pages arrive as Parquet files in a folder.  A stream drops lines with
surplus fields, drops exact repeat landings by record_id and a digest of all columns (kept in the
state store, partitioned across the cluster), and applies the same rules as the batch jobs, so after all
input the outputs equal the batch results.  No line is dropped for arriving
late, except in :func:`hourly_counts_watermarked_stream`, whose purpose is to drop
lines behind a lateness watermark.

Every query writes through a checkpoint: a stopped query restarted with the
same checkpoint resumes without loss or double counting.  Kept trips go to
Spark's exactly-once file sink; running totals are written as a complete
snapshot per micro-batch, which a replayed batch simply rewrites.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar import __version__
from tripstar.functions.values import instant_as_wallclock, to_wallclock, wallclock_as_instant
from tripstar.operators import rules
from tripstar.plans import trips as tp
from tripstar.session import job_dir
from tripstar.sources.tables import SCHEMAS, read_table


def read_line_stream(
    spark: SparkSession,
    folder: str,
    table: str = tp.CURRENT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream of raw lines from ``<table>*.parquet`` in ``folder``: files or folders of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def landed_stream(lines: DataFrame) -> DataFrame:
    """Lines without surplus fields, each exact repeat landing dropped.

    The state store keeps each line's ``record_id`` and a digest of its fields, not the line.
    """
    fields = F.to_json(F.struct(*lines.columns), {"ignoreNullFields": "false"})
    digested = lines.where(F.col("overflow").isNull()).withColumn("_digest", F.unhex(F.md5(fields)))
    return digested.dropDuplicates(["record_id", "_digest"]).drop("_digest")


def kept_trip_stream(lines: DataFrame) -> DataFrame:
    """Kept trips of a line stream, as the batch transform defines them."""
    return tp.kept_trips(landed_stream(lines))


def _run(query_builder, checkpoint: str, wait: bool = True):
    query = query_builder.option("checkpointLocation", checkpoint).start()
    if wait:
        query.awaitTermination()
    return query


def _snapshot_writer(path: str):
    """foreachBatch function replacing a small table with the batch's full result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def clean_trips_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    table: str = tp.CURRENT,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Append kept trips of arriving pages to a Parquet table (exactly once)."""
    kept = kept_trip_stream(read_line_stream(spark, source, table, files_per_batch))
    writer = kept.writeStream.format("parquet").option("path", target).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint, available_now)


def rule_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    table: str = tp.CURRENT,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Keep running line counts per first failed rule; each batch rewrites the totals."""
    lines = read_line_stream(spark, source, table, files_per_batch)
    counts = (
        rules.assess_lines(landed_stream(lines))
        .groupBy(rules.STEP)
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(target))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint, available_now)


def funnel_from_snapshot(spark: SparkSession, target: str, table: str = tp.CURRENT) -> DataFrame:
    """The rule funnel from the latest running counts written by :func:`rule_counts_stream`."""
    plan = rules.RulePlan(trip_box=all(c in SCHEMAS[table].fieldNames() for c in rules.COORDINATE_COLUMNS))
    return rules.funnel_from_counts(spark.read.parquet(target), plan)


def hourly_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    table: str = tp.CURRENT,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Kept trips and fare per one-hour pickup window, late lines included."""
    kept = kept_trip_stream(read_line_stream(spark, source, table, files_per_batch))
    counts = kept.groupBy(F.window("tpep_pickup_datetime", "1 hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(target))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint, available_now)


def _update_log_writer(path: str):
    """foreachBatch function appending a batch's updated windows, tagged with the batch id.

    A replayed batch appends identical rows again; readers keep, per window,
    the row of the latest batch, so replays change nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(
            instant_as_wallclock(F.col("window.start")).alias("window_start"),
            "trips",
            F.lit(batch_id).alias("batch_id"),
        )
        updated.write.mode("append").parquet(path)

    return write


def hourly_counts_watermarked_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: str = "2 hours",
    table: str = tp.CURRENT,
    files_per_batch: int | None = None,
    available_now: bool = True,
    fetches: DataFrame | None = None,
):
    """Kept trips per one-hour pickup window, dropping lines behind the watermark.

    The watermark trails the newest pickup seen by ``lateness``; lines older
    than it are dropped and their windows' state is released, so state stays
    bounded.  Repeat landings are dropped within the same watermark.

    With ``fetches`` (the request log), lines whose pickup is later than the last
    request for their page are left out: no trip can start after it was delivered, and
    one such clock error would move the watermark past all real trips.
    """
    lines = read_line_stream(spark, source, table, files_per_batch).where(F.col("overflow").isNull())
    timed = lines.withColumn(
        "_event_ts", wallclock_as_instant(to_wallclock(F.col("tpep_pickup_datetime")))
    )
    if fetches is not None:
        asked = fetches.groupBy("page_id").agg(F.max("started_at").alias("_asked"))
        asked = asked.select("page_id", wallclock_as_instant(F.col("_asked")).alias("_asked"))
        timed = timed.join(asked, "page_id", "left").where(
            F.col("_asked").isNull() | F.col("_event_ts").isNull() | (F.col("_event_ts") <= F.col("_asked"))
        ).drop("_asked")
    landed = timed.withWatermark("_event_ts", lateness).dropDuplicatesWithinWatermark()
    kept = rules.assess_lines(landed).where(F.col(rules.STEP) == rules.KEPT_STEP)
    counts = kept.groupBy(F.window("_event_ts", "1 hour")).agg(F.count(F.lit(1)).alias("trips"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_update_log_writer(target))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint, available_now)


def latest_window_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current count of every window from the update log (latest batch wins)."""
    log = spark.read.parquet(target)
    return log.groupBy("window_start").agg(
        F.max_by("trips", "batch_id").cast("long").alias("trips")
    )


# --- jobs over a feed folder ----------------------------------------------------

def _paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Output and checkpoint folders of a job over one source folder.

    A checkpoint records which source files were processed, so each source
    folder (and library version, whose rules shape the output) gets its own;
    rerunning over the same folder resumes it.
    """
    base = job_dir(spark, f"{job}/v{__version__}", source)
    return f"{base}/output", f"{base}/checkpoint"


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips of the current feed read as a stream; equal to the batch transform."""
    out, ckpt = _paths(spark, "stream_clean_trips", data_dir)
    clean_trips_stream(spark, data_dir, out, ckpt)
    return spark.read.parquet(out)


def stream_rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rule funnel of the current feed read as a stream; equal to the batch funnel."""
    out, ckpt = _paths(spark, "stream_rule_funnel", data_dir)
    rule_counts_stream(spark, data_dir, out, ckpt)
    return funnel_from_snapshot(spark, out)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips and fare per pickup hour window from the stream, late lines included."""
    out, ckpt = _paths(spark, "stream_hourly_counts", data_dir)
    hourly_counts_stream(spark, data_dir, out, ckpt)
    return spark.read.parquet(out).select(
        F.col("window.start").alias("window_start"), "trips", "fare_total"
    )


def stream_hourly_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips per pickup hour window from a stream that drops lines behind its watermark."""
    out, ckpt = _paths(spark, "stream_hourly_counts_watermarked", data_dir)
    fetches = read_table(spark, data_dir, "feed_fetches")
    hourly_counts_watermarked_stream(spark, data_dir, out, ckpt, fetches=fetches)
    return latest_window_counts(spark, out)


# Cross-check SQL (DuckDB dialect): the final hourly counts equal kept trips
# grouped by pickup truncated to the hour.
STREAM_HOURLY_COUNTS_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, COUNT(*) AS trips,
  SUM(fare_amount) AS fare_total
FROM kept GROUP BY date_trunc('hour', tpep_pickup_datetime)
"""
