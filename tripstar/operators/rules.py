"""Cleaning rules, the kept-trip condition and the audit of what each rule removed.

A run applies a fixed sequence of rules to landed lines.  Every line is
charged to the *first* rule it fails (a NULL test is a failure), so the audit
(the "funnel") needs one tag per line and one aggregate, never a count per
rule.  The same tag yields the cleaned lines (rules 1-4), the kept trips
(all six) and per-group breakdowns.

Rules, in order:

1. ``fare``: 0 < fare <= 500 dollars
2. ``distance``: 0 < distance <= 100 miles
3. ``trip_box``: pickup and dropoff inside the city box; runs only when the
   four coordinate columns exist, otherwise it is reported as skipped
4. ``required_values``: fare, distance and pickup text present
5. ``invalid_timestamps``: pickup and dropoff read as wall-clock times
6. ``plausibility``: speed <= 80 mph and duration >= 1 minute
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.features import with_trip_features
from tripstar.functions.values import is_present_text, to_number, to_wallclock

# Thresholds of the cleaning rules.
FARE_MIN_EXCLUSIVE, FARE_MAX = 0.0, 500.0  # dollars: 0 < fare <= 500
DISTANCE_MIN_EXCLUSIVE, DISTANCE_MAX = 0.0, 100.0  # miles: 0 < distance <= 100
LATITUDE_RANGE = (40.4, 41.0)  # city bounding box, ends included
LONGITUDE_RANGE = (-74.3, -73.5)
MAX_SPEED_MPH = 80.0  # keep speed <= 80 mph
MIN_DURATION_MINUTES = 1.0  # keep duration >= 1 minute

COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)

RULE_NAMES = (
    "fare",
    "distance",
    "trip_box",
    "required_values",
    "invalid_timestamps",
    "plausibility",
)
KEPT = "kept"
KEPT_STEP = len(RULE_NAMES) + 1

# Column names used while lines are assessed (raw text columns stay unchanged).
FARE = "_fare"
DISTANCE = "_distance"
PICKUP_TS = "_pickup_ts"
DROPOFF_TS = "_dropoff_ts"
STEP = "_rule_step"

def _passes(condition: Column) -> Column:
    """A rule passes only when its test is true; NULL counts as a failure."""
    return F.coalesce(condition, F.lit(False))


def fare_ok(fare: Column) -> Column:
    return _passes((fare > FARE_MIN_EXCLUSIVE) & (fare <= FARE_MAX))


def distance_ok(distance: Column) -> Column:
    return _passes((distance > DISTANCE_MIN_EXCLUSIVE) & (distance <= DISTANCE_MAX))


def pickup_box_ok(lat: Column, lon: Column) -> Column:
    return _passes(lat.between(*LATITUDE_RANGE) & lon.between(*LONGITUDE_RANGE))


def trip_box_ok(
    pickup_lat: Column, pickup_lon: Column, dropoff_lat: Column, dropoff_lon: Column
) -> Column:
    return pickup_box_ok(pickup_lat, pickup_lon) & pickup_box_ok(dropoff_lat, dropoff_lon)


def required_ok(fare: Column, distance: Column, pickup_text: Column) -> Column:
    return fare.isNotNull() & distance.isNotNull() & is_present_text(pickup_text)


def timestamps_ok(pickup: Column, dropoff: Column) -> Column:
    return pickup.isNotNull() & dropoff.isNotNull()


def plausible_ok(speed: Column, minutes: Column) -> Column:
    return _passes((speed <= MAX_SPEED_MPH) & (minutes >= MIN_DURATION_MINUTES))


def has_coordinates(df: DataFrame) -> bool:
    return all(c in df.columns for c in COORDINATE_COLUMNS)


@dataclass(frozen=True)
class RulePlan:
    """Which rules run for an input: the box runs only when coordinates exist."""

    trip_box: bool

    @classmethod
    def for_frame(cls, df: DataFrame, trip_box: bool | None = None) -> "RulePlan":
        available = has_coordinates(df)
        if trip_box and not available:
            missing = [c for c in COORDINATE_COLUMNS if c not in df.columns]
            raise ValueError(f"trip box needs coordinate columns; missing {missing}")
        return cls(trip_box=available if trip_box is None else trip_box)

    def status(self, rule: str) -> str:
        return "skipped" if rule == "trip_box" and not self.trip_box else "applied"


def with_parsed_values(lines: DataFrame, times: bool = True) -> DataFrame:
    """Add ``_fare`` and ``_distance`` (number rule) and, with ``times``, ``_pickup_ts``
    and ``_dropoff_ts`` (time rule), computed once per line.

    The values come out of a one-element generator (``inline``) rather than a
    plain projection: Catalyst rewrites a filter on projected columns into
    copies of their defining expressions, which would run the text parsing
    once per rule that reads a value; a generator's output is computed once.
    """
    parsed = [
        to_number(F.col("fare_amount")).alias(FARE),
        to_number(F.col("trip_distance")).alias(DISTANCE),
    ]
    if times:
        parsed += [
            to_wallclock(F.col("tpep_pickup_datetime")).alias(PICKUP_TS),
            to_wallclock(F.col("tpep_dropoff_datetime")).alias(DROPOFF_TS),
        ]
    return lines.select("*", F.inline(F.array(F.struct(*parsed))))


def assess_lines(landed: DataFrame, trip_box: bool | None = None) -> DataFrame:
    """Landed lines with parsed values, trip features and their first failed rule.

    Adds ``_fare``, ``_distance``, ``_pickup_ts``, ``_dropoff_ts``, the six
    feature columns and ``_rule_step`` (1-6: first failed rule, 7: kept).
    Raw text columns are left unchanged.  Each test in the step expression is
    evaluated only for lines that passed the ones before it.
    """
    plan = RulePlan.for_frame(landed, trip_box)
    df = with_trip_features(with_parsed_values(landed), PICKUP_TS, DROPOFF_TS, FARE, DISTANCE)
    tests = [
        (1, fare_ok(F.col(FARE))),
        (2, distance_ok(F.col(DISTANCE))),
    ]
    if plan.trip_box:
        tests.append((3, trip_box_ok(*(F.col(c) for c in COORDINATE_COLUMNS))))
    tests += [
        (4, required_ok(F.col(FARE), F.col(DISTANCE), F.col("tpep_pickup_datetime"))),
        (5, timestamps_ok(F.col(PICKUP_TS), F.col(DROPOFF_TS))),
        (6, plausible_ok(F.col("speed_mph"), F.col("trip_duration_minutes"))),
    ]
    step = reduce(
        lambda acc, t: acc.when(~t[1], F.lit(t[0])),
        tests[1:],
        F.when(~tests[0][1], F.lit(tests[0][0])),
    ).otherwise(F.lit(KEPT_STEP))
    return df.withColumn(STEP, step)


def clean_condition(parsed: DataFrame, trip_box: bool | None = None) -> Column:
    """Rules 1-4 as one condition over lines with ``_fare`` and ``_distance``."""
    plan = RulePlan.for_frame(parsed, trip_box)
    fare, distance = F.col(FARE), F.col(DISTANCE)
    parts = [fare_ok(fare), distance_ok(distance)]
    if plan.trip_box:
        parts.append(trip_box_ok(*(F.col(c) for c in COORDINATE_COLUMNS)))
    parts.append(required_ok(fare, distance, F.col("tpep_pickup_datetime")))
    return reduce(lambda a, b: a & b, parts)


def step_name(step: Column) -> Column:
    """Rule name of a step number (``kept`` for lines that passed every rule)."""
    names = F.array(*(F.lit(n) for n in (*RULE_NAMES, KEPT)))
    return F.element_at(names, step.cast("int"))


def funnel_from_counts(
    lines_by_step: DataFrame, plan: RulePlan = RulePlan(trip_box=False)
) -> DataFrame:
    """Turn per-step line counts into the funnel table.

    ``lines_by_step`` has one row per step (``_rule_step``, ``lines``, step 7
    being the kept lines) and may omit steps without lines.  The result always
    has the six rule rows.  The table is at most seven rows, so its running
    sum runs in one task.
    """
    spark = lines_by_step.sparkSession
    steps = spark.createDataFrame(
        [(i + 1, name, plan.status(name)) for i, name in enumerate(RULE_NAMES)]
        + [(KEPT_STEP, KEPT, KEPT)],
        "step long, rule string, status string",
    )
    counts = lines_by_step.select(
        F.col(STEP).cast("long").alias("step"), F.col("lines").cast("long")
    )
    by_step = Window.orderBy("step")
    full = steps.join(counts, "step", "left").fillna(0, ["lines"])
    total = F.sum("lines").over(
        by_step.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    removed_before = F.coalesce(
        F.sum("lines").over(by_step.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return (
        full.withColumns(
            {"rows_in": (total - removed_before).cast("long"), "rows_removed": F.col("lines")}
        )
        .withColumn("rows_out", F.col("rows_in") - F.col("rows_removed"))
        .where(F.col("step") < KEPT_STEP)
        .select("step", "rule", "status", "rows_in", "rows_removed", "rows_out")
    )


def rule_funnel(assessed: DataFrame, trip_box: bool) -> DataFrame:
    """Lines removed by each rule, charged to the first rule a line fails."""
    per_step = assessed.groupBy(STEP).agg(F.count(F.lit(1)).alias("lines"))
    return funnel_from_counts(per_step, plan=RulePlan(trip_box=trip_box))
