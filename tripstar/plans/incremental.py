"""Loading kept trips landing run by landing run, into a star schema or a store by date.

A batch holds the trips of the pages that one landing run delivered first.  Batches that
wait are loaded in groups, with the same keys and rows as one after the other.  Every
load gets a folder of its own in each table, so a load that was stopped half-way is
written again in full and never leaves a second copy.  A ledger lists the batches that are
complete; readers see only those, and a batch that stands there is not loaded again.
Keys and rows of earlier batches are read but never written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.star import (
    FACT_MEASURES,
    PAYMENT_KEYS,
    TIME_KEYS,
    Dimension,
    fact_table,
    first_seen_members,
    number_members,
)
from tripstar.plans import trips as tp
from tripstar.session import run_dir
from tripstar.sinks.tables import write_table
from tripstar.sources.landing import land_and_count, require_min_lines
from tripstar.sources.tables import read_table

DIMENSIONS = {"dim_time": (TIME_KEYS, "time_id"), "dim_payment": (PAYMENT_KEYS, "payment_id")}
FACT_COLUMNS = ("run_id", "time_id", "payment_id", *FACT_MEASURES)
#: A group of waiting batches has at most so many times the batches that were loaded before it.
GROUP_GROWTH = 4


def page_runs(fetches: DataFrame) -> DataFrame:
    """(page_id, run_id): the first landing run that got each page."""
    return fetches.where("outcome = 'ok'").groupBy("page_id").agg(F.min("run_id").alias("run_id"))


def trips_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips of the current feed with the ``run_id`` that delivered them, stored by run.

    Trips of pages that no run got have a null ``run_id``.  Fails when fewer than 1,000 lines land in all.
    """
    landed, counts = land_and_count(read_table(spark, data_dir, tp.CURRENT))
    try:
        require_min_lines(counts.lines_landed, counts.min_lines)
        runs = page_runs(read_table(spark, data_dir, "feed_fetches"))
        trips = tp.kept_trips(landed).join(runs, "page_id", "left")
        path = run_dir(spark, "trips_by_run")
        # Few files for each run, however many runs and tasks there are.
        write_table(trips.withColumn("batch", F.col("run_id")).hint("rebalance", "batch"), path, partition_by=["batch"])
    finally:
        landed.unpersist()
    return spark.read.parquet(path)


def batches_in_order(trips: DataFrame) -> list[int | None]:
    """The runs that delivered trips, in ascending order, trips without a run last."""
    found = [r["run_id"] for r in trips.select("run_id").distinct().collect()]  # one row for each landing run
    return sorted(found, key=lambda run: (run is None, run or 0))


def groups_in_order(runs: Sequence[int | None], loaded: int = 0) -> list[list[int | None]]:
    """Cut the waiting ``runs`` into groups to load together, given how many were ``loaded`` before.

    Groups grow with what is there already.  So their number grows with the logarithm of the runs, what is
    stored is rewritten only a few times, and a job that stops loses only its last group.
    """
    groups, runs = [], list(runs)
    while runs:
        size = max(1, GROUP_GROWTH * loaded)
        groups.append(runs[:size])
        runs, loaded = runs[size:], loaded + size
    return groups


def of_runs(trips: DataFrame, runs: Sequence[int | None], column: str = "batch") -> DataFrame:
    """The trips of some batches; of trips stored by run only their files are read."""
    wanted = F.col(column).isin([run for run in runs if run is not None])
    return trips.where(wanted | F.col(column).isNull() if None in runs else wanted)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class StarStore:
    """A star schema under ``target`` that grows by batches."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")

    def loaded(self) -> list[tuple[int, int | None]]:
        """(load number, run) of the complete batches, in order of loading."""
        ledger = _read_or_none(self.spark, f"{self.target}/loads")
        rows = [(r["load"], r["run_id"]) for r in ledger.collect()] if ledger else []
        return sorted(rows, key=lambda row: (row[0], row[1] is None, row[1] or 0))

    def table(self, name: str) -> DataFrame | None:
        """A table's rows from complete batches; None before the first load."""
        loads = [load for load, _ in self.loaded()]
        rows = _read_or_none(self.spark, f"{self.target}/{name}") if loads else None
        return rows.where(F.col("load").isin(loads)).drop("load") if rows else None

    def _add_members(self, name: str, trips: DataFrame, load: int) -> Dimension:
        """Write the members that a dimension lacks, numbered on from its highest key; the whole dimension."""
        keys, id_col = DIMENSIONS[name]
        seen = F.struct(F.col("run_id").isNull().alias("no_run"), "run_id", "record_id")  # trips without a run come last
        members = first_seen_members(trips.withColumn("_seen", seen), keys, "_seen")
        known, base = self.table(name), 0
        if known is not None:
            base = (known.agg(F.max(id_col)).first()[0] or 0) + 1
            same = [members[k].eqNullSafe(known[k]) for k in keys]
            members = members.join(known, same, "left_anti")
        fresh = number_members(members, keys, id_col, base)
        write_table(fresh.df, f"{self.target}/{name}/load={load}")
        new = self.spark.read.parquet(f"{self.target}/{name}/load={load}")
        return Dimension(new if known is None else known.select(new.columns).union(new), id_col, keys, base + fresh.rows)

    def load(self, trips: DataFrame, run_id: int | None) -> bool:
        """Append a batch of trips; False, with nothing changed, when the run was loaded before."""
        return bool(self.load_runs(trips.withColumn("run_id", F.lit(run_id).cast("long")), [run_id]))

    def load_runs(self, trips: DataFrame, runs: Sequence[int | None]) -> list[int | None]:
        """Append the batches ``runs`` of ``trips`` (column ``run_id``) that were not loaded before; those appended.

        New members are numbered in the order of their first trip: by run, trips without a run last, and by
        record_id within a run.  So the keys are those that the batches get one after the other.
        """
        loads = self.loaded()
        waiting = [run for run in runs if run not in {known for _, known in loads}]
        if not waiting:
            return []
        trips, number = of_runs(trips, waiting, "run_id"), max((load for load, _ in loads), default=-1) + 1
        dims = [self._add_members(name, trips, number) for name in DIMENSIONS]
        write_table(fact_table(trips, *dims, "left", ["run_id"]).select(*FACT_COLUMNS), f"{self.target}/fact_trips/load={number}")
        done = self.spark.createDataFrame([(number, run) for run in waiting], "load int, run_id long")
        done.coalesce(1).write.mode("append").parquet(f"{self.target}/loads")  # from now on the batches count
        return waiting


def incremental_star_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the kept trips into a star schema in the order of their runs; the fact with the run of each trip.

    With ``target`` the star that is there grows by the runs it lacks, and all keys given
    before stay; without it a new one is begun.
    """
    trips, store = trips_by_run(spark, data_dir), StarStore(spark, target or run_dir(spark, "incremental_star"))
    known = {run for _, run in store.loaded()}
    for runs in groups_in_order([run for run in batches_in_order(trips) if run not in known], len(known)):
        store.load_runs(of_runs(trips, runs), runs)
    fact = store.table("fact_trips")
    if fact is None:  # no trip was kept
        return trips.withColumns({"time_id": F.lit(0).cast("long"), "payment_id": F.lit(0).cast("long")}).select(*FACT_COLUMNS)
    return fact.select(*FACT_COLUMNS)


class DateStore:
    """Kept trips under ``target``, stored by calendar date of pickup."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")

    def table(self) -> DataFrame | None:
        """All stored trips; None before the first batch."""
        return _read_or_none(self.spark, self.target)

    def add(self, trips: DataFrame) -> None:
        """Add the trips of one or more runs (column ``run_id``), and rewrite only the dates they have trips for.

        Trips that a date holds from the same runs already are replaced, so adding a batch again changes
        nothing.  The touched dates are written beside the store first: a run that stops before the last
        step leaves the store as it was.
        """
        fresh, stored = trips.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")), self.table()
        if stored is not None:
            runs = F.broadcast(trips.select(F.col("run_id").alias("_run")).distinct())  # one row for each landing run
            dates = fresh.select("pickup_date").distinct()
            touched = stored.join(dates, "pickup_date", "left_semi").join(runs, F.col("run_id").eqNullSafe(F.col("_run")), "left_anti")
            fresh = fresh.unionByName(touched)
        writer = fresh.hint("rebalance", "pickup_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("pickup_date").parquet(self.target)


def trip_store_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bring the kept trips in the order of their runs into a store by pickup date; what each date holds and how late it came.

    One row a date: trips, summed fares, batches with trips of the date, trips that came after the first of
    those batches, and the run of the last one.
    """
    trips, store = trips_by_run(spark, data_dir), DateStore(spark, target or run_dir(spark, "trip_store"))
    stored = store.table()
    held = stored.select("run_id").distinct().count() if stored else 0
    for runs in groups_in_order(batches_in_order(trips), held):
        store.add(of_runs(trips, runs).drop("batch"))
    stored = store.table()
    if stored is None:
        stored = trips.drop("batch").withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    last = F.coalesce("run_id", F.lit((1 << 63) - 1))  # trips without a run come last
    batches = stored.groupBy("pickup_date", last.alias("run")).agg(F.count("*").alias("n"), F.sum("fare_amount").alias("fare"))
    dates = batches.groupBy("pickup_date").agg(
        F.sum("n").alias("trips"),
        F.sum("fare").alias("fare_total"),
        F.count("*").alias("batches"),
        (F.sum("n") - F.min_by("n", "run")).alias("late_trips"),
        F.nullif(F.max("run"), F.lit((1 << 63) - 1)).alias("last_run_id"),
    )
    return dates.select("pickup_date", "trips", "fare_total", "batches", "late_trips", "last_run_id")


# Cross-check SQL (DuckDB dialect): batches are numbered by run, pages without one last.
_BATCHED_CTE_SQL = tp.CURRENT_TRIPS_CTE_SQL + """,
runs AS (SELECT page_id, MIN(run_id) AS run_id FROM feed_fetches WHERE outcome = 'ok' GROUP BY page_id),
batched AS (SELECT k.*, r.run_id, coalesce(r.run_id, 9223372036854775807) AS batch FROM kept k LEFT JOIN runs r USING (page_id))
"""
INCREMENTAL_STAR_LOAD_SQL = _BATCHED_CTE_SQL + """,
time_firsts AS (
  SELECT pickup_hour, pickup_day_of_week, is_weekend, batch, MIN(record_id) AS first_seen
  FROM batched GROUP BY pickup_hour, pickup_day_of_week, is_weekend, batch
  QUALIFY ROW_NUMBER() OVER (PARTITION BY pickup_hour, pickup_day_of_week, is_weekend ORDER BY batch) = 1),
dim_time AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY batch, first_seen, pickup_hour, pickup_day_of_week, is_weekend) - 1 AS time_id
  FROM time_firsts),
payment_firsts AS (
  SELECT payment_type, batch, MIN(record_id) AS first_seen FROM batched GROUP BY payment_type, batch
  QUALIFY ROW_NUMBER() OVER (PARTITION BY payment_type ORDER BY batch) = 1),
dim_payment AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY batch, first_seen, payment_type NULLS FIRST) - 1 AS payment_id FROM payment_firsts)
SELECT b.run_id, t.time_id, p.payment_id, b.fare_amount, b.trip_distance, b.trip_duration_minutes,
  b.speed_mph, b.fare_per_mile, b.passenger_count
FROM batched b JOIN dim_time t USING (pickup_hour, pickup_day_of_week, is_weekend)
JOIN dim_payment p ON b.payment_type IS NOT DISTINCT FROM p.payment_type
"""
TRIP_STORE_REFRESH_SQL = _BATCHED_CTE_SQL + """,
firsts AS (SELECT *, MIN(batch) OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE)) AS first_batch FROM batched)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips, SUM(fare_amount) AS fare_total,
  COUNT(DISTINCT batch) AS batches, COUNT(*) FILTER (WHERE batch > first_batch) AS late_trips,
  NULLIF(MAX(batch), 9223372036854775807) AS last_run_id
FROM firsts GROUP BY 1
"""
