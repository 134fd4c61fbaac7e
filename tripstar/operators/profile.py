"""Profiles of trip features: summaries, exact and approximate quantiles.

Exact quantiles use linear interpolation at position ``(n - 1) * q`` of the
sorted values (counted from 0), the definition common to pandas and most
SQL engines.  Spark's exact ``percentile`` aggregate keeps every distinct
value of a group in one task; here equal values are counted first, the
distinct ones are range-sorted across the cluster with the number of rows
before each, and those around each wanted position are picked out.  Approximate quantiles use
``percentile_approx`` (a mergeable sketch of bounded size per group).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.operators.ordering import with_exclusive_running_sum

SUMMARY_FEATURES = (
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "pickup_hour",
    "pickup_day_of_week",
)
DESCRIBE_FEATURES = ("trip_duration_minutes", "speed_mph", "fare_per_mile", "pickup_hour")
QUARTILES = (0.25, 0.5, 0.75)


def stack_rows(names: Sequence[str], columns: Sequence[Column], alias: Sequence[str]) -> Column:
    """A generator expression turning one row of per-name columns into rows."""
    args = []
    for name, cols in zip(names, columns):
        args.append(F.lit(name))
        args.extend(cols)
    return F.stack(F.lit(len(names)), *args).alias(*alias)


def long_values(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, feature) with the feature's value as a double; NULLs dropped."""
    stacked = stack_rows(features, [[F.col(f).cast("double")] for f in features], ["feature", "value"])
    return df.select(*keep, stacked).where(F.col("value").isNotNull())


def feature_summary(trips: DataFrame, features: Sequence[str] = SUMMARY_FEATURES) -> DataFrame:
    """Mean, minimum and maximum of each feature over its non-NULL values.

    One wide aggregate (a single row, partial per task), then reshaped to one
    row per feature.
    """
    aggs = []
    for f in features:
        v = F.col(f).cast("double")
        aggs += [F.avg(v).alias(f"{f}__mean"), F.min(v).alias(f"{f}__min"), F.max(v).alias(f"{f}__max")]
    wide = trips.agg(*aggs)
    cols = [[F.col(f"{f}__{s}") for s in ("mean", "min", "max")] for f in features]
    return wide.select(stack_rows(features, cols, ["feature", "mean", "min", "max"]))


def exact_quantiles(
    values: DataFrame,
    probabilities: Sequence[float],
    group_cols: Sequence[str] = (),
    value_col: str = "value",
    means: Sequence[str] = (),
) -> DataFrame:
    """Exact interpolated quantiles and moments of ``value_col`` per group.

    Returns ``group_cols``, ``trips`` (all rows), ``n`` (non-NULL values), ``mean``, ``std``
    (of a sample), ``min``, ``max``, one column ``q_<i>`` per probability (in the given
    order) and ``mean_<c>`` for each further column ``c`` in ``means``.  Statistics are
    NULL for a group without values.
    """
    # An ungrouped request is one group under a constant key.
    groups = list(group_cols) or ["_g"]
    rows = values if group_cols else values.withColumn("_g", F.lit(0))
    v, count = F.col("_v"), F.col("_rows")
    counted = rows.groupBy(*groups, F.col(value_col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_sum_{c}") for c in means],
        *[F.count(c).alias(f"_n_{c}") for c in means],
    )
    order = [F.col(c).asc_nulls_first() for c in (*groups, "_v")]
    placed = with_exclusive_running_sum(counted, order, "_rows", "_before")

    stats = placed.groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups]).agg(
        F.sum("_rows").alias("trips"),
        F.coalesce(F.sum(F.when(v.isNotNull(), count)), F.lit(0)).alias("n"),
        F.min(F.when(v.isNotNull(), F.col("_before"))).alias("_start"),
        (F.sum(v * count) / F.sum(F.when(v.isNotNull(), count))).alias("mean"),
        *[(F.sum(f"_sum_{c}") / F.nullif(F.sum(f"_n_{c}"), F.lit(0))).alias(f"mean_{c}") for c in means],
    )
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups])
    place = F.col("_before") - F.col("_start")  # of the first row with this value, in its group

    def at(position: Column) -> Column:
        return F.max(F.when((place <= position) & (position < place + count), v))

    picked = []
    for i, q in enumerate(probabilities):
        position = (F.col("n") - 1) * F.lit(float(q))
        picked += [at(F.floor(position)).alias(f"_lo_{i}"), at(F.ceil(position)).alias(f"_hi_{i}")]
    kept = ["trips", "n", "mean", *[f"mean_{c}" for c in means]]
    found = placed.join(stats, same).groupBy(*groups).agg(
        *[F.first(c).alias(c) for c in kept],
        F.sum(count * (v - F.col("mean")) * (v - F.col("mean"))).alias("_squares"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        *picked,
    )

    def quantile(i: int, q: float) -> Column:
        position = (F.col("n") - 1) * F.lit(float(q))
        low, high = F.col(f"_lo_{i}"), F.col(f"_hi_{i}")
        return (low + (high - low) * (position - F.floor(position))).alias(f"q_{i}")

    return found.select(
        *group_cols,
        *kept,
        F.when(F.col("n") >= 2, F.sqrt(F.col("_squares") / (F.col("n") - 1))).alias("std"),
        "min",
        "max",
        *[quantile(i, q) for i, q in enumerate(probabilities)],
    )


def each_feature(found: DataFrame, features: Sequence[str]) -> DataFrame:
    """``found`` with a row for every feature; one without values has count 0 and else NULL."""
    named = found.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(found, "feature", "left").withColumn("count", F.coalesce("count", F.lit(0).cast("long")))


def feature_describe(trips: DataFrame, features: Sequence[str] = DESCRIBE_FEATURES) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per feature.

    The features are stacked into (feature, value) rows and equal ones counted; the
    moments come from the same counts as the quartiles.
    """
    described = exact_quantiles(long_values(trips, features), QUARTILES, ["feature"]).select(
        "feature",
        F.col("n").cast("long").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q_0").alias("p25"),
        F.col("q_1").alias("p50"),
        F.col("q_2").alias("p75"),
        "max",
    )
    return each_feature(described, features)


APPROX_RELATIVE_ERROR = 0.001  # rank error as a share of n; percentile_approx accuracy = 1 / error


def approx_quartiles(
    trips: DataFrame,
    features: Sequence[str] = ("trip_duration_minutes", "speed_mph", "fare_per_mile"),
    relative_error: float = APPROX_RELATIVE_ERROR,
) -> DataFrame:
    """Quartiles per feature within ``relative_error * n`` ranks, from a bounded sketch."""
    accuracy = int(round(1 / relative_error))
    long = long_values(trips, features)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    found = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), q.alias("_q")
    ).select(
        "feature",
        F.col("count").cast("long"),
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )
    return each_feature(found, features)
