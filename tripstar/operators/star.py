"""Star schema: time and payment dimensions keyed in first-seen order, and the trip fact.

Dimensions are distinct member tuples of kept trips.  Keys follow the order
in which members first appear in the feed, i.e. each member's smallest
``record_id``; members whose first trips share a ``record_id`` are ordered by
their own values (NULL first).

Plan shape at any scale: one partial/final aggregate of ``min(record_id)``
per member (the trips are never sorted), numbering on the small member table,
then a hash join of trips to the dimension -- broadcast when the dimension's
counted size allows it, a shuffle join (with AQE skew splitting) otherwise.
NULL payment codes are members; keys are matched null-safely so every trip
finds its member in left and inner joins alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.ordering import with_exclusive_running_sum, with_global_position
from tripstar.session import materialize as write_once

TIME_KEYS = ("pickup_hour", "pickup_day_of_week", "is_weekend")
PAYMENT_KEYS = ("payment_type",)
FACT_MEASURES = (
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "passenger_count",
)
UNKNOWN_PAYMENT = "unknown"
ORDER_COL = "record_id"
#: A table is broadcast in a join only when it was counted at no more rows than this.
BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its key column, natural keys and counted size."""

    df: DataFrame
    id_col: str
    keys: tuple[str, ...]
    rows: int


def first_seen_members(
    trips: DataFrame, keys: Sequence[str], order_col: str = ORDER_COL
) -> DataFrame:
    """Distinct members with the smallest ``order_col`` of their trips (``_first``).

    A partial aggregate per task, then a final one: the trips are never sorted
    and a hot member costs one row per task.
    """
    return trips.groupBy(*keys).agg(F.min(order_col).alias("_first"))


def number_members(
    members: DataFrame,
    keys: Sequence[str],
    id_col: str,
    base: int = 0,
    materialize: bool = True,
) -> Dimension:
    """Key members (``keys`` plus ``_first``) in first-seen order, ties by value, NULL first.

    With ``materialize`` the members are written once to the shared folder before they
    are sorted; callers whose members already come from a written table pass False.
    """
    keys = tuple(keys)
    order = [F.col("_first").asc_nulls_first()] + [F.col(k).asc_nulls_first() for k in keys]
    if keys == TIME_KEYS:  # by nature few: at most one member for each hour of the week
        placed = members.withColumn("_position", F.row_number().over(Window.orderBy(*order)) - 1)
    else:
        stored = write_once(members, "dimension_members") if materialize else members
        placed = with_global_position(stored, order, "_position", unique=True)
    numbered = write_once(placed.select((F.col("_position") + base).cast("long").alias(id_col), *keys), "dimension")
    return Dimension(numbered, id_col, keys, numbered.count())


def dense_dimension(
    trips: DataFrame,
    keys: Sequence[str],
    id_col: str,
    base: int = 0,
    order_col: str = ORDER_COL,
) -> Dimension:
    """Distinct members keyed ``base, base+1, ...`` in first-seen order."""
    return number_members(first_seen_members(trips, keys, order_col), keys, id_col, base)


#: Sparse keys count trips in blocks of this many record_ids.
BLOCK_IDS = 1 << 16


def sparse_dimension(
    trips: DataFrame,
    keys: Sequence[str],
    id_col: str,
    base: int = 0,
    order_cols: Sequence[str] | None = None,
) -> Dimension:
    """Members keyed by the position of their first trip among all trips (gaps allowed).

    Trips are ordered by ``order_cols`` (default: ``record_id``, then every
    other column), NULL first.  A member's key is the number of trips before
    its first trip.  One pass counts the trips of every member in each block of
    ``record_id``; a second one orders only the blocks that hold a member's first trip.
    """
    keys = tuple(keys)
    if order_cols is None:
        order_cols = [ORDER_COL] + [c for c in trips.columns if c != ORDER_COL]
    needed = [*order_cols, *[k for k in keys if k not in order_cols]]
    block = F.floor(F.col(order_cols[0]) / BLOCK_IDS).alias("_block")
    counts = write_once(trips.groupBy(block, *keys).agg(F.count(F.lit(1)).alias("_n")), "block_members")
    sizes = counts.groupBy("_block").agg(F.sum("_n").alias("_n"))
    starts = with_exclusive_running_sum(sizes, [F.col("_block").asc()], "_n", "_before").select("_block", "_before")
    wanted = counts.groupBy(*keys).agg(F.min("_block").alias("_block")).select("_block").distinct()
    placed = trips.select(*needed, block).join(wanted, "_block", "left_semi")
    inside = Window.partitionBy("_block").orderBy(*(F.col(c).asc_nulls_first() for c in order_cols))
    positions = placed.withColumn("_place", F.row_number().over(inside)).groupBy("_block", *keys).agg(F.min("_place").alias("_place"))
    first = positions.join(starts, "_block").groupBy(*keys).agg(F.min(F.col("_before") + F.col("_place")).alias("_position"))
    members = write_once(first.select((F.col("_position") - 1 + base).cast("long").alias(id_col), *keys), "sparse_members")
    return Dimension(members, id_col, keys, members.count())


def unknown_payment_dimension(spark, id_col: str = "payment_id") -> Dimension:
    """The one-member payment dimension used when input has no payment column."""
    df = spark.createDataFrame([(1, UNKNOWN_PAYMENT)], f"{id_col} long, payment_type string")
    return Dimension(df, id_col, PAYMENT_KEYS, 1)


def attach_key(trips: DataFrame, dim: Dimension, how: str = "left") -> DataFrame:
    """Attach a dimension key to every trip by its natural keys (NULL matches NULL).

    The dimension is broadcast when its counted size is small; otherwise the
    join shuffles both sides on the keys.
    """
    renamed = dim.df.select(
        F.col(dim.id_col), *[F.col(k).alias(f"_dim_{k}") for k in dim.keys]
    )
    cond = reduce(
        lambda a, b: a & b,
        [trips[k].eqNullSafe(F.col(f"_dim_{k}")) for k in dim.keys],
    )
    side = F.broadcast(renamed) if dim.rows <= BROADCAST_ROWS else renamed
    return trips.join(side, cond, how).drop(*[f"_dim_{k}" for k in dim.keys])


def fact_table(
    trips: DataFrame, dim_time: Dimension, dim_payment: Dimension, how: str = "left", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per kept trip: time key, payment key and the six measures, then the columns of ``carry``."""
    keyed = attach_key(trips, dim_time, how)
    if "payment_type" in trips.columns:
        keyed = attach_key(keyed, dim_payment, how)
    else:
        keyed = keyed.withColumn(dim_payment.id_col, F.lit(1).cast("long"))
    return keyed.select(dim_time.id_col, dim_payment.id_col, *FACT_MEASURES, *carry)


def natural_fact(trips: DataFrame) -> DataFrame:
    """Kept trips as a fact with natural attributes instead of surrogate keys."""
    return trips.select(*FACT_MEASURES, "pickup_hour", "payment_type")


@dataclass(frozen=True)
class Star:
    dim_time: Dimension
    dim_payment: Dimension
    fact: DataFrame


def star_dimensions(trips: DataFrame, base: int = 0) -> tuple[Dimension, Dimension]:
    """Time and payment dimensions from one aggregate over the trips.

    Members of both dimensions come from a single ``min(record_id)`` aggregate
    by (time keys, payment code), written once; its rows are at most the
    product of the two dimensions' sizes.
    """
    both = write_once(first_seen_members(trips, (*TIME_KEYS, *PAYMENT_KEYS)), "star_members")
    dims = []
    for keys, id_col in ((TIME_KEYS, "time_id"), (PAYMENT_KEYS, "payment_id")):
        members = both.groupBy(*keys).agg(F.min("_first").alias("_first"))
        dims.append(number_members(members, keys, id_col, base, materialize=False))
    return dims[0], dims[1]


def build_star(
    trips: DataFrame,
    base: int = 0,
    how: str = "left",
    unknown_payment: bool = True,
) -> Star:
    """Time and payment dimensions plus the fact over kept trips.

    Without a ``payment_type`` column the payment dimension is the single
    unknown member (key 1) and time keys start at 1, unless ``unknown_payment``
    is off, in which case the missing column is an error.
    """
    spark = trips.sparkSession
    if "payment_type" in trips.columns:
        dim_time, dim_payment = star_dimensions(trips, base)
    elif unknown_payment:
        dim_payment = unknown_payment_dimension(spark)
        dim_time = dense_dimension(trips, TIME_KEYS, "time_id", 1)
    else:
        raise ValueError("trips have no payment_type column")
    return Star(dim_time, dim_payment, fact_table(trips, dim_time, dim_payment, how))
