"""Landing: turning raw feed lines into the set of lines a run works on.

A landed line is a raw line without surplus fields.  A page that was landed
twice after a stopped run repeats its lines exactly, so landing keeps one row
per distinct line (equal in every column).  Two lines carrying the same trip
under different ``record_id`` are different lines and both stay.

At scale the distinct is the one wide shuffle of a run.  Callers filter
*after* calling :func:`land_lines`; Catalyst pushes deterministic row filters
below the distinct, so only surviving rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_LANDED_LINES = 1000  # a run with fewer landed lines stops before writing

LANDING_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("lines_read", T.LongType()),
        T.StructField("long_lines_skipped", T.LongType()),
        T.StructField("repeat_landings_removed", T.LongType()),
        T.StructField("lines_landed", T.LongType()),
        T.StructField("gate_passed", T.BooleanType()),
    ]
)


class GateFailed(RuntimeError):
    """Raised when a run lands too few lines to be trusted."""


def land_lines(raw: DataFrame, overflow_col: str = "overflow") -> DataFrame:
    """Landed lines: rows without surplus fields, each distinct row once."""
    return raw.where(F.col(overflow_col).isNull()).distinct()


@dataclass(frozen=True)
class LandingCounts:
    lines_read: int
    long_lines_skipped: int
    repeat_landings_removed: int
    lines_landed: int
    min_lines: int = MIN_LANDED_LINES

    @property
    def gate_passed(self) -> bool:
        return self.lines_landed >= self.min_lines

    def to_df(self, spark: SparkSession) -> DataFrame:
        row = (
            self.lines_read,
            self.long_lines_skipped,
            self.repeat_landings_removed,
            self.lines_landed,
            self.gate_passed,
        )
        return spark.createDataFrame([row], LANDING_COUNTS_SCHEMA)


def require_min_lines(landed_count: int, min_lines: int = MIN_LANDED_LINES) -> None:
    """Stop the run when fewer than ``min_lines`` lines landed (exactly min passes)."""
    if landed_count < min_lines:
        raise GateFailed(
            f"only {landed_count} lines landed; at least {min_lines} are required"
        )


def land_and_count(
    raw: DataFrame, min_lines: int = MIN_LANDED_LINES, overflow_col: str = "overflow"
) -> tuple[DataFrame, LandingCounts]:
    """Land raw lines once, count what landing removed, and keep the result.

    The raw lines are counted from the overflow column alone.  The landed rows are
    persisted so the gate's count and the following write share one shuffle.  A lost
    executor recomputes its blocks from lineage, which gives the same rows.
    """
    read = raw.agg(F.count(F.lit(1)).alias("lines"), F.count(overflow_col).alias("long_lines")).first()
    landed = land_lines(raw, overflow_col).persist(StorageLevel.MEMORY_AND_DISK)
    n_landed = landed.count()
    counts = LandingCounts(
        lines_read=read["lines"],
        long_lines_skipped=read["long_lines"],
        repeat_landings_removed=read["lines"] - read["long_lines"] - n_landed,
        lines_landed=n_landed,
        min_lines=min_lines,
    )
    return landed, counts
