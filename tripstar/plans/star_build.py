"""Star-schema jobs: dimensions, facts, loading and the whole trip job in one go.

The one-go build (:func:`build_star_schema`) is shaped for large inputs:

1. Land each feed table once (one distinct shuffle), apply the line gate to
   all landed lines together, and write the landed table; later steps read
   that table, so lineage is cut and a lost executor never re-lands.
2. One scan of the landed lines tags each line with its first failed rule and
   aggregates it by (rule step, time member, payment member).  That small
   table yields the rule funnel, the feature summary and the first-seen
   record of every dimension member.
3. Dimensions are numbered on their (small, counted) member tables and
   written first.
4. A second scan keys the kept trips against the dimensions *as written*
   (broadcast when their counted size allows) and writes the fact last.
   Counts read back from the written tables must equal the rows computed.

Reruns overwrite every table, so a run stopped midway and started again
leaves exactly one copy of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import rules
from tripstar.operators.profile import SUMMARY_FEATURES, feature_describe, stack_rows
from tripstar.operators.star import (
    FACT_MEASURES,
    PAYMENT_KEYS,
    TIME_KEYS,
    Dimension,
    build_star,
    dense_dimension,
    fact_table,
    natural_fact,
    number_members,
    sparse_dimension,
    star_dimensions,
    unknown_payment_dimension,
)
from tripstar.plans import trips as tp
from tripstar.plans.cleaning import StrictParseFailed, first_lines, pickup_strict_check
from tripstar.session import job_dir, materialize
from tripstar.sinks.tables import count_back, write_table
from tripstar.sources.landing import (
    MIN_LANDED_LINES,
    LandingCounts,
    land_and_count,
    require_min_lines,
)
from tripstar.sources.tables import read_table

STAR_TABLES = ("dim_time", "dim_payment", "fact_trips")


# --- single tables over kept trips -------------------------------------------

def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time members (hour, weekday, weekend) of kept trips, keyed from 0 in first-seen order."""
    kept = tp.feed_kept_trips(spark, data_dir)
    return dense_dimension(kept, TIME_KEYS, "time_id").df


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment codes of kept trips (NULL a member), keyed from 0 in first-seen order."""
    kept = tp.feed_kept_trips(spark, data_dir)
    return dense_dimension(kept, PAYMENT_KEYS, "payment_id").df


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a star needs of the kept trips, written once: dimensions and fact read it without landing the lines again."""
    columns = ("record_id", *TIME_KEYS, *PAYMENT_KEYS, *FACT_MEASURES)
    return materialize(tp.feed_kept_trips(spark, data_dir).select(*columns), "star_trips")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept trip with its time and payment keys and six measures."""
    return build_star(stored_trips(spark, data_dir)).fact


def fact_trips_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with keys from 1 attached by inner lookups; no trip is lost."""
    return build_star(stored_trips(spark, data_dir), base=1, how="inner").fact


def fact_trips_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips with natural attributes (pickup hour, payment type) instead of keys."""
    return natural_fact(tp.feed_kept_trips(spark, data_dir))


def dim_time_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time members keyed by the position (from 0) of their first kept trip."""
    kept = tp.feed_kept_trips(spark, data_dir)
    return sparse_dimension(kept, TIME_KEYS, "time_id", base=0).df


def dim_payment_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment members keyed by the position (from 1) of their first kept trip."""
    kept = tp.feed_kept_trips(spark, data_dir)
    return sparse_dimension(kept, PAYMENT_KEYS, "payment_id", base=1).df


def star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of dim_time, dim_payment and fact_trips built from kept trips."""
    kept = stored_trips(spark, data_dir)
    time, payment = star_dimensions(kept)
    # Every trip finds one member of each dimension, so the fact has as many rows as there are trips.
    return _counts_frame(spark, {"dim_time": time.rows, "dim_payment": payment.rows, "fact_trips": kept.count()})


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in STAR_TABLES], "table_name string, row_count long"
    )


# --- writing a star ------------------------------------------------------------

class LoadMismatch(RuntimeError):
    """Raised when a table read back does not hold the rows that were written."""


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    observation = Observation(name)
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get["rows"])


def write_star(
    trips: DataFrame,
    dim_time_: Dimension,
    dim_payment_: Dimension,
    target: str,
    how: str = "left",
) -> dict[str, int]:
    """Write both dimensions, then the fact keyed against the dimensions as written.

    Returns row counts read back from the targets; raises :class:`LoadMismatch`
    when a count read back differs from the rows written.
    """
    spark = trips.sparkSession
    written: dict[str, int] = {}
    read_back: dict[str, Dimension] = {}
    for name, dim in (("dim_time", dim_time_), ("dim_payment", dim_payment_)):
        path = f"{target}/{name}"
        written[name] = _write_counted(dim.df, path, name)
        read_back[name] = Dimension(spark.read.parquet(path), dim.id_col, dim.keys, written[name])
    fact = fact_table(trips, read_back["dim_time"], read_back["dim_payment"], how)
    written["fact_trips"] = _write_counted(fact, f"{target}/fact_trips", "fact_trips")
    counted = {name: count_back(spark, f"{target}/{name}") for name in STAR_TABLES}
    for name in STAR_TABLES:
        if counted[name] != written[name]:
            raise LoadMismatch(f"{name}: wrote {written[name]} rows, read back {counted[name]}")
    return counted


def load_star(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write dim_time, dim_payment and fact_trips (replacing them) and report counts read back."""
    target = target or f"{job_dir(spark, 'load_star', data_dir)}/star"
    kept = stored_trips(spark, data_dir)
    dt, dp = star_dimensions(kept)
    return _counts_frame(spark, write_star(kept, dt, dp, target))


def star_without_payment(kept: DataFrame, target: str) -> DataFrame:
    """Star over trips without a payment column: one unknown payment member, keys from 1.

    Writes dim_time, the single-row dim_payment (1, 'unknown') and the fact,
    and returns the fact as written.  What the star needs of ``kept`` is stored once first.
    """
    if "payment_type" in kept.columns:
        raise ValueError("trips carry a payment_type column; use the regular star")
    spark = kept.sparkSession
    kept = materialize(kept.select("record_id", *TIME_KEYS, *FACT_MEASURES), "star_trips")
    dt = dense_dimension(kept, TIME_KEYS, "time_id", base=1)
    write_star(kept, dt, unknown_payment_dimension(spark), target)
    return spark.read.parquet(f"{target}/fact_trips")


# --- the whole job in one go ---------------------------------------------------

@dataclass
class StarBuild:
    """Outputs of one star build: the fact as written and the side reports."""

    landing: dict[str, LandingCounts]
    funnels: dict[str, DataFrame]
    feature_summary: DataFrame
    star_counts: DataFrame
    fact: DataFrame
    paths: dict[str, str] = field(default_factory=dict)
    feature_describe: DataFrame | None = None


def _profile_pass(assessed: DataFrame) -> DataFrame:
    """One aggregate per (rule step, time member, payment member) over assessed lines.

    Member keys are kept only for kept lines.  Per group: lines, first
    record_id, and count/sum/min/max of each summary feature.
    """
    kept = F.col(rules.STEP) == rules.KEPT_STEP
    member_cols = [k for k in (*TIME_KEYS, *PAYMENT_KEYS) if k in assessed.columns]
    aggs = [F.count(F.lit(1)).alias("lines"), F.min("record_id").alias("_first")]
    for f in SUMMARY_FEATURES:
        v = F.col(f).cast("double")
        aggs += [
            F.count(v).alias(f"{f}__n"),
            F.sum(v).alias(f"{f}__sum"),
            F.min(v).alias(f"{f}__min"),
            F.max(v).alias(f"{f}__max"),
        ]
    return assessed.groupBy(
        rules.STEP, *[F.when(kept, F.col(k)).alias(k) for k in member_cols]
    ).agg(*aggs)


def _summary_from_profile(kept_groups: DataFrame) -> DataFrame:
    aggs = []
    for f in SUMMARY_FEATURES:
        aggs += [
            (F.sum(f"{f}__sum") / F.sum(f"{f}__n")).alias(f"{f}__mean"),
            F.min(f"{f}__min").alias(f"{f}__min"),
            F.max(f"{f}__max").alias(f"{f}__max"),
        ]
    wide = kept_groups.agg(*aggs)
    cols = [[F.col(f"{f}__{s}") for s in ("mean", "min", "max")] for f in SUMMARY_FEATURES]
    return wide.select(stack_rows(SUMMARY_FEATURES, cols, ["feature", "mean", "min", "max"]))


@dataclass(frozen=True)
class PipelineConfig:
    """Options of the one-go build, covering the variants of the trip job.

    ``min_lines``: landed-line gate over all feeds together (0 turns it off).
    ``row_limit``: keep only the first N landed lines of each feed, in feed order.
    ``strict_pickup``: fail before writing the star when a cleaned line's pickup
    text cannot be read.  ``key_base``: first key (0 or 1).  ``sparse_keys``: names of
    the dimensions whose members are keyed by the position of their first trip; others are numbered without gaps.  ``join``: ``"left"`` or
    ``"inner"`` key lookups.  ``unknown_payment``: one unknown payment member
    when the input has no payment column (time keys then start at 1).
    ``describe``: also report count, deviation and exact quartiles.
    """

    min_lines: int = MIN_LANDED_LINES
    row_limit: int | None = None
    strict_pickup: bool = False
    key_base: int = 0
    sparse_keys: tuple[str, ...] = ()
    join: str = "left"
    unknown_payment: bool = True
    describe: bool = False


def _land_all(
    raws: dict[str, DataFrame], config: PipelineConfig
) -> tuple[dict[str, DataFrame], dict[str, LandingCounts]]:
    landing: dict[str, LandingCounts] = {}
    landed_frames: dict[str, DataFrame] = {}
    for name, raw in raws.items():
        landed, counts = land_and_count(raw, config.min_lines)
        if config.row_limit is not None:
            limited = first_lines(landed, config.row_limit).persist(StorageLevel.MEMORY_AND_DISK)
            kept_lines = limited.count()
            landed.unpersist()
            landed = limited
            counts = replace(counts, lines_landed=kept_lines)
        landed_frames[name], landing[name] = landed, counts
    return landed_frames, landing


def _dimensions(
    kept: DataFrame, kept_groups: DataFrame, config: PipelineConfig
) -> tuple[Dimension, Dimension]:
    unknown = "payment_type" not in kept.columns
    if unknown and not config.unknown_payment:
        raise ValueError("trips have no payment_type column")

    def dimension(name: str, keys: tuple[str, ...], id_col: str, base: int) -> Dimension:
        if name in config.sparse_keys:
            return sparse_dimension(kept, keys, id_col, base)
        members = kept_groups.groupBy(*keys).agg(F.min("_first").alias("_first"))
        return number_members(members, keys, id_col, base, materialize=False)

    time = dimension("dim_time", TIME_KEYS, "time_id", 1 if unknown else config.key_base)
    if unknown:
        return time, unknown_payment_dimension(kept.sparkSession)
    return time, dimension("dim_payment", PAYMENT_KEYS, "payment_id", config.key_base)


def build_star_schema(
    spark: SparkSession,
    raws: dict[str, DataFrame],
    target: str,
    config: PipelineConfig | None = None,
) -> StarBuild:
    """Land, gate, clean, parse, derive, filter, key and write one star over the given feeds.

    ``raws`` maps a feed name to its raw lines; kept trips of all feeds are
    combined by column name (missing columns NULL) before keying.  Nothing is
    written when fewer than ``min_lines`` lines land in total, and no star
    table is written when the strict pickup check fails.  The rule funnel of each feed,
    the feature summary and the star row counts are written beside the star, under
    ``reports``, replacing those of an earlier build.
    """
    config = config or PipelineConfig()
    return build_from_landed(spark, land_feeds(raws, target, config), target, config)


def land_feeds(raws: dict[str, DataFrame], target: str, config: PipelineConfig) -> dict[str, LandingCounts]:
    """Land each feed under ``target``; fails before any write when fewer than ``min_lines`` lines land in total."""
    landed_frames, landing = _land_all(raws, config)
    try:
        require_min_lines(sum(c.lines_landed for c in landing.values()), config.min_lines)
        for name, landed in landed_frames.items():
            write_table(landed, f"{target}/landed/{name}")
    finally:
        for landed in landed_frames.values():
            landed.unpersist()
    return landing


def build_from_landed(
    spark: SparkSession, landing: dict[str, LandingCounts], target: str, config: PipelineConfig, star: str | None = None
) -> StarBuild:
    """One star over the feeds that ``landing`` names, from their landed lines under ``target``.

    The star's tables and reports go to the folder ``star``, or to ``target`` itself.
    """
    paths = {f"landed_{name}": f"{target}/landed/{name}" for name in landing}
    target = star or target
    funnels: dict[str, DataFrame] = {}
    profiles, kept_frames = [], []
    for name in landing:
        landed = spark.read.parquet(paths[f"landed_{name}"])
        plan = rules.RulePlan.for_frame(landed)
        if config.strict_pickup:
            check = pickup_strict_check(tp.cleaned_lines(landed)).first()
            if check["offenders"]:
                raise StrictParseFailed(
                    f"{name}: {check['offenders']} of {check['checked_rows']} cleaned lines "
                    "have unreadable pickup text"
                )
        assessed = rules.assess_lines(landed)
        profile = materialize(_profile_pass(assessed), f"profile_{name}")
        per_step = profile.groupBy(rules.STEP).agg(F.sum("lines").alias("lines"))
        funnels[name] = rules.funnel_from_counts(per_step, plan)
        profiles.append(profile)
        kept_frames.append(tp.kept_trips_from_assessed(assessed))

    kept_groups = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), profiles
    ).where(F.col(rules.STEP) == rules.KEPT_STEP)
    kept = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kept_frames)

    summary = _summary_from_profile(kept_groups)
    dt, dp = _dimensions(kept, kept_groups, config)
    counted = write_star(kept, dt, dp, target, config.join)
    paths.update({t: f"{target}/{t}" for t in STAR_TABLES})
    reports = {f"rule_funnel_{name}": funnel for name, funnel in funnels.items()}
    reports |= {"feature_summary": summary, "star_counts": _counts_frame(spark, counted)}
    for name, report in reports.items():
        paths[name] = f"{target}/reports/{name}"
        write_table(report, paths[name])
    return StarBuild(
        landing=landing,
        funnels={name: spark.read.parquet(paths[f"rule_funnel_{name}"]) for name in funnels},
        feature_summary=spark.read.parquet(paths["feature_summary"]),
        star_counts=spark.read.parquet(paths["star_counts"]),
        fact=spark.read.parquet(paths["fact_trips"]),
        paths=paths,
        feature_describe=feature_describe(kept) if config.describe else None,
    )


def _build_job(spark: SparkSession, data_dir: str, tables: Sequence[str], job: str,
               target: str | None) -> DataFrame:
    raws = {t: read_table(spark, data_dir, t) for t in tables}
    return build_star_schema(spark, raws, target or f"{job_dir(spark, job, data_dir)}/star").fact


def trip_star_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The whole current-feed job in one go; returns the fact rows as written."""
    return _build_job(spark, data_dir, [tp.CURRENT], "trip_star_build", target)


def legacy_trip_star_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The whole job over the older feed format, with the trip bounding box applied."""
    return _build_job(spark, data_dir, [tp.LEGACY], "legacy_trip_star_build", target)


def all_formats_star_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One star over kept trips of both feed formats, each cleaned by its own rules."""
    return _build_job(spark, data_dir, [tp.CURRENT, tp.LEGACY], "all_formats_star_build", target)


#: Keys from 1, inner lookups, payment codes keyed by position: the mix of choices that an older variant of the job makes.
MIXED_KEYS = PipelineConfig(key_base=1, join="inner", sparse_keys=("dim_payment",))


def star_build_with_options(
    spark: SparkSession, data_dir: str, target: str | None = None, config: PipelineConfig = MIXED_KEYS
) -> DataFrame:
    """The whole current-feed job with the keys and lookups that ``config`` asks for; the fact rows as written."""
    raws = {tp.CURRENT: read_table(spark, data_dir, tp.CURRENT)}
    return build_star_schema(spark, raws, target or f"{job_dir(spark, 'star_build_with_options', data_dir)}/star", config).fact


def star_counts_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three tables of one star over the kept trips of both feed formats."""
    raws = {t: read_table(spark, data_dir, t) for t in (tp.CURRENT, tp.LEGACY)}
    return build_star_schema(spark, raws, f"{job_dir(spark, 'star_counts_all_formats', data_dir)}/star").star_counts


# Cross-check SQL (DuckDB dialect) for the star tables over kept trips.
_MEMBERS_SQL = """,
time_members AS (
  SELECT pickup_hour, pickup_day_of_week, is_weekend, MIN(record_id) AS first_seen
  FROM kept GROUP BY pickup_hour, pickup_day_of_week, is_weekend),
dim_time AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_seen, pickup_hour NULLS FIRST,
      pickup_day_of_week NULLS FIRST, is_weekend NULLS FIRST) - 1 + {base} AS BIGINT) AS time_id,
    pickup_hour, pickup_day_of_week, is_weekend FROM time_members),
payment_members AS (
  SELECT payment_type, MIN(record_id) AS first_seen FROM kept GROUP BY payment_type),
dim_payment AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_seen, payment_type NULLS FIRST) - 1 + {base} AS BIGINT)
    AS payment_id, payment_type FROM payment_members),
fact AS (
  SELECT t.time_id, p.payment_id, k.fare_amount, k.trip_distance, k.trip_duration_minutes,
    k.speed_mph, k.fare_per_mile, k.passenger_count
  FROM kept k
  JOIN dim_time t ON k.pickup_hour IS NOT DISTINCT FROM t.pickup_hour
    AND k.pickup_day_of_week IS NOT DISTINCT FROM t.pickup_day_of_week
    AND k.is_weekend IS NOT DISTINCT FROM t.is_weekend
  JOIN dim_payment p ON k.payment_type IS NOT DISTINCT FROM p.payment_type)
"""
STAR_FROM_ZERO_CTE_SQL = tp.CURRENT_TRIPS_CTE_SQL + _MEMBERS_SQL.format(base=0)
STAR_FROM_ONE_CTE_SQL = tp.CURRENT_TRIPS_CTE_SQL + _MEMBERS_SQL.format(base=1)

DIM_TIME_SQL = STAR_FROM_ZERO_CTE_SQL + "SELECT * FROM dim_time"
DIM_PAYMENT_SQL = STAR_FROM_ZERO_CTE_SQL + "SELECT * FROM dim_payment"
FACT_TRIPS_SQL = STAR_FROM_ZERO_CTE_SQL + "SELECT * FROM fact"
FACT_TRIPS_INNER_SQL = STAR_FROM_ONE_CTE_SQL + "SELECT * FROM fact"
TRIP_STAR_BUILD_SQL = FACT_TRIPS_SQL
FACT_TRIPS_NATURAL_SQL = tp.CURRENT_TRIPS_CTE_SQL + """
SELECT fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile,
  passenger_count, pickup_hour, payment_type FROM kept
"""
STAR_COUNTS_SQL = STAR_FROM_ZERO_CTE_SQL + """
SELECT 'dim_time' AS table_name, COUNT(*) AS row_count FROM dim_time
UNION ALL SELECT 'dim_payment', COUNT(*) FROM dim_payment
UNION ALL SELECT 'fact_trips', COUNT(*) FROM fact
"""
LOAD_STAR_SQL = STAR_COUNTS_SQL

_SPARSE_SQL = """,
ordered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY record_id NULLS FIRST, page_id NULLS FIRST,
      vendorid NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
      passenger_count NULLS FIRST, trip_distance NULLS FIRST, fare_amount NULLS FIRST,
      payment_type NULLS FIRST, pulocationid NULLS FIRST, dolocationid NULLS FIRST,
      tip_amount NULLS FIRST, total_amount NULLS FIRST) - 1 AS pos
  FROM kept)
"""
DIM_TIME_SPARSE_SQL = tp.CURRENT_TRIPS_CTE_SQL + _SPARSE_SQL + """
SELECT CAST(MIN(pos) AS BIGINT) AS time_id, pickup_hour, pickup_day_of_week, is_weekend
FROM ordered GROUP BY pickup_hour, pickup_day_of_week, is_weekend
"""
DIM_PAYMENT_SPARSE_SQL = tp.CURRENT_TRIPS_CTE_SQL + _SPARSE_SQL + """
SELECT CAST(MIN(pos) + 1 AS BIGINT) AS payment_id, payment_type FROM ordered GROUP BY payment_type
"""

_LEGACY_MEMBERS = tp.LEGACY_TRIPS_CTE_SQL + _MEMBERS_SQL.format(base=0)
LEGACY_TRIP_STAR_BUILD_SQL = _LEGACY_MEMBERS + "SELECT * FROM fact"

_ALL_FORMATS_KEPT_SQL = (
    "WITH current_trips AS (" + tp.CURRENT_TRIPS_CTE_SQL + " SELECT * FROM kept),\n"
    "legacy_trips AS (" + tp.LEGACY_TRIPS_CTE_SQL + " SELECT * FROM kept),\n"
    "kept AS (SELECT * FROM current_trips UNION ALL BY NAME SELECT * FROM legacy_trips)"
)
ALL_FORMATS_STAR_BUILD_SQL = _ALL_FORMATS_KEPT_SQL + _MEMBERS_SQL.format(base=0) + "SELECT * FROM fact"
STAR_COUNTS_ALL_FORMATS_SQL = _ALL_FORMATS_KEPT_SQL + _MEMBERS_SQL.format(base=0) + STAR_COUNTS_SQL.removeprefix(STAR_FROM_ZERO_CTE_SQL)
STAR_BUILD_WITH_OPTIONS_SQL = f"""
WITH sparse AS ({DIM_PAYMENT_SPARSE_SQL}), dim_time AS ({DIM_TIME_SQL}), kept AS ({tp.CURRENT_TRIPS_CTE_SQL} SELECT * FROM kept)
SELECT t.time_id + 1 AS time_id, p.payment_id, k.fare_amount, k.trip_distance, k.trip_duration_minutes,
  k.speed_mph, k.fare_per_mile, k.passenger_count
FROM kept k JOIN dim_time t USING (pickup_hour, pickup_day_of_week, is_weekend)
JOIN sparse p ON k.payment_type IS NOT DISTINCT FROM p.payment_type
"""
