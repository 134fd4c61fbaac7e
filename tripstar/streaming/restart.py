"""Proof that a stream of kept trips survives a stop: nothing lost, nothing doubled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.plans import trips as tp
from tripstar.session import run_dir
from tripstar.streaming.trips import kept_trip_stream, read_line_stream


class StreamsDiffer(RuntimeError):
    """Raised when a restarted stream kept other trips than an uninterrupted one."""


def _run(spark: SparkSession, folder: str, run: int) -> None:
    """Process what has arrived in ``folder`` since the last run, from the same checkpoint, and stop."""
    kept = kept_trip_stream(read_line_stream(spark, f"{folder}/pages")).withColumn("stream_run", F.lit(run).cast("long"))
    writer = kept.writeStream.format("parquet").option("path", f"{folder}/trips").option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def _deliver(lines: DataFrame, folder: str, run: int) -> None:
    lines.write.parquet(f"{folder}/pages/{tp.CURRENT}-{run}.parquet")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often."""
    counted = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return counted.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).where("_more != 0").isEmpty()


def kept_trips_over_runs(spark: SparkSession, deliveries: Sequence[DataFrame], target: str | None = None) -> DataFrame:
    """Kept trips of a stream that stops after each delivery of lines and starts again at the next.

    Every run continues from the checkpoint and output of the one before; ``stream_run`` (from 1) says which run kept
    a trip.  Lines that are delivered again add nothing.  The result is compared with one uninterrupted stream over
    the same deliveries, and any difference is an error.
    """
    target = target or run_dir(spark, "stream_restart")
    for run, lines in enumerate(deliveries, 1):
        _deliver(lines, f"{target}/stopped", run)
        _run(spark, f"{target}/stopped", run)
        _deliver(lines, f"{target}/whole", run)
    _run(spark, f"{target}/whole", 1)
    stopped, whole = (spark.read.parquet(f"{target}/{name}/trips") for name in ("stopped", "whole"))
    if not same_rows(stopped.drop("stream_run"), whole.drop("stream_run")):
        raise StreamsDiffer(f"{stopped.count()} trips after restarts, {whole.count()} without")
    return stopped
