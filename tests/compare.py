"""Compare a Spark result with a DuckDB statement of the same rules, as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

FEED_TABLES = ("trip_records", "legacy_trip_records", "checked_trip_records", "feed_fetches", "taxi_zones")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.5g}"))
    if isinstance(v, datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    return (4, repr(v))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def same_rows(got, expected, rel: float = 1e-9) -> tuple[bool, list]:
    """Multiset equality with a relative tolerance on floating-point values."""
    if len(got) != len(expected):
        return False, [("row counts", len(got), len(expected))]
    a = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    b = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y))]
    return not bad, bad[:5]


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    ok, bad = same_rows(got, expected, rel=10.0 ** (-digits))
    if not ok:
        raise AssertionError(f"{len(got)} spark rows vs {len(expected)} DuckDB rows; first differences: {bad}")
