"""Order-dependent operators that stay distributed.

Spark's window functions without ``partitionBy`` move every row to one task.
These helpers give the same answers for tables of any size:

* :func:`with_global_position` numbers rows 0, 1, 2, ... in a total order.
  Rows are range-partitioned and sorted (hot keys are split across ranges by
  the sort order), tagged with their partition and position inside it, and
  written once to the shared folder so both passes below see the same
  partitioning.  Per-partition row counts (one row per partition) give each
  partition's offset.
* :func:`with_exclusive_running_max` and :func:`with_exclusive_running_sum` are the
  same scan with ``max`` and ``sum``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.session import materialize

_TAG = "_order_tag"
_PART = "_order_part"
_SPREAD = "_order_spread"
_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def _sorted_and_tagged(df: DataFrame, order: Sequence[Column], unique: bool = False) -> DataFrame:
    """Range-sort ``df`` and tag each row with (partition << 33 | index in partition).

    The tagged rows are written once, so every later pass sees the same
    partition boundaries; the tag itself carries the order, so the order in
    which the written files are read back does not matter.  ``unique`` tells
    that no two rows tie in the order.
    """
    # A task that runs again must put every row where it was before.  Rows that tie get a
    # number as last sort key, stored with them first; it also lets the range partitioner
    # split a value shared by many rows (a hot key).
    spread = df if unique else materialize(df.withColumn(_SPREAD, F.monotonically_increasing_id()), "spread")
    full_order = [*order] if unique else [*order, F.col(_SPREAD).asc()]
    tagged = (
        spread.repartitionByRange(*full_order)
        .sortWithinPartitions(*full_order)
        .withColumn(_TAG, F.monotonically_increasing_id())
        .drop(_SPREAD)
    )
    return materialize(tagged, "ordered").withColumn(
        _PART, F.shiftright(F.col(_TAG), _LOCAL_BITS)
    )


def _local_index(tag: Column) -> Column:
    return tag.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))


def with_global_position(
    df: DataFrame, order: Sequence[Column], position_col: str = "position", unique: bool = False
) -> DataFrame:
    """Add the 0-based position of every row in the given total order.

    Rows that tie in the order get distinct, consecutive positions in an
    unspecified order among themselves.  ``unique`` tells that there are none.
    """
    tagged = _sorted_and_tagged(df, order, unique)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: small by construction.
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(position_col, F.col("_offset") + _local_index(F.col(_TAG)))
        .drop(_TAG, _PART, "_offset")
    )


def with_exclusive_running_max(
    df: DataFrame, order_col: str, value_col: str, out_col: str
) -> DataFrame:
    """Add, for each row, the greatest ``value_col`` of all rows earlier in the order.

    ``order_col`` must be unique.  The first row gets NULL.
    """
    tagged = _sorted_and_tagged(df, [F.col(order_col).asc()], unique=True)
    part_max = tagged.groupBy(_PART).agg(F.max(value_col).alias("_part_max"))
    carried = part_max.select(
        _PART,
        F.max("_part_max")
        .over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    inside = F.max(value_col).over(
        Window.partitionBy(_PART)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        tagged.join(F.broadcast(carried), _PART)
        .withColumn(out_col, F.greatest(F.col("_carry"), inside))
        .drop(_TAG, _PART, "_carry")
    )


def with_exclusive_running_sum(
    df: DataFrame, order: Sequence[Column], value_col: str, out_col: str
) -> DataFrame:
    """Add, for each row, the sum of ``value_col`` over all rows earlier in the order (first: 0).

    No two rows may tie in ``order``.
    """
    tagged = _sorted_and_tagged(df, order, unique=True)
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy(_PART).agg(F.sum(value_col).alias("_part_sum"))
    carried = sums.select(_PART, F.coalesce(F.sum("_part_sum").over(earlier), F.lit(0)).alias("_carry"))
    inside = F.sum(value_col).over(
        Window.partitionBy(_PART).orderBy(_TAG).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        tagged.join(F.broadcast(carried), _PART)
        .withColumn(out_col, F.col("_carry") + F.coalesce(inside, F.lit(0)))
        .drop(_TAG, _PART, "_carry")
    )
