"""Writing tables: Parquet folders replaced as a whole, and counts read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever the folder held.

    A rerun after a stop writes the same folder again, so there is never a
    second copy of the data.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def count_back(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet table, counted from the files."""
    return spark.read.parquet(path).count()
