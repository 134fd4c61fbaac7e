"""Loading the star schema into a relational database over JDBC.

Each table is dropped, recreated and filled by Spark's JDBC writer (mode
``overwrite`` without ``truncate``), in insert batches of at most
``batch_size`` rows and with at most ``max_connections`` concurrent
connections.  The password travels only in the connection properties, never
in the URL or a log line.  After loading, each table is counted inside the
database and compared with the rows written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH_ROWS = 1000  # rows per INSERT batch


class DatabaseCountMismatch(RuntimeError):
    """Raised when a table counted in the database differs from the rows written."""


def connection_properties(user: str, password: str, driver: str | None = None) -> dict[str, str]:
    props = {"user": user, "password": password}
    if driver:
        props["driver"] = driver
    return props


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    batch_size: int = INSERT_BATCH_ROWS,
    max_connections: int = 8,
) -> None:
    """Drop, recreate and fill ``table`` with ``df``."""
    (
        df.write.mode("overwrite")
        .option("truncate", False)
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .jdbc(url, table, properties=dict(properties))
    )


def count_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> int:
    """Rows of ``table`` counted by the database itself."""
    counted = spark.read.jdbc(
        url, f"(SELECT COUNT(*) AS row_count FROM {table}) counted", properties=dict(properties)
    )
    return int(counted.first()[0])


def load_tables_jdbc(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    batch_size: int = INSERT_BATCH_ROWS,
) -> DataFrame:
    """Load tables in the given order (dimensions first, fact last) and verify their counts.

    Returns one row per table: ``table_name``, ``rows_written``, ``rows_read_back``.
    """
    results = []
    for name, df in tables.items():
        written = df.count()
        write_jdbc_table(df, url, name, properties, batch_size)
        counted = count_jdbc_table(spark, url, name, properties)
        if counted != written:
            raise DatabaseCountMismatch(f"{name}: wrote {written} rows, database holds {counted}")
        results.append((name, written, counted))
    return spark.createDataFrame(
        results, "table_name string, rows_written long, rows_read_back long"
    )
