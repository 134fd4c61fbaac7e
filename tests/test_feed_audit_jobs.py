import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripstar.operators.ordering import _sorted_and_tagged, with_exclusive_running_max, with_global_position
from tripstar.plans import feed_audit as a

CASES = [
    (a.page_landing_status, a.PAGE_LANDING_STATUS_SQL),
    (a.run_fetch_summary, a.RUN_FETCH_SUMMARY_SQL),
    (a.fetch_error_breakdown, a.FETCH_ERROR_BREAKDOWN_SQL),
    (a.restart_duplicate_lines, a.RESTART_DUPLICATE_LINES_SQL),
    (a.late_line_counts, a.LATE_LINE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_audit_matches_duckdb_sql(spark, data_root, folder, job, sql):
    d = str(data_root / folder)
    assert_same(job(spark, d), sql, d)


def test_global_position_over_many_partitions(spark):
    # Repeated values and NULLs across 16 partitions; positions must be 0..n-1 in order.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 113).alias("v"),
        F.col("id"),
    ).repartition(16)
    out = with_global_position(df, [F.col("v").asc_nulls_first(), F.col("id").asc()], "pos")
    rows = sorted(out.collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(5000))
    expected = sorted(df.collect(), key=lambda r: (r.v is not None, r.v or 0, r.id))
    assert [(r.v, r.id) for r in rows] == [(r.v, r.id) for r in expected]


def test_exclusive_running_max_matches_brute_force(spark):
    df = spark.range(0, 3000).select(
        F.col("id").alias("k"), F.when(F.col("id") % 11 == 0, None).otherwise((F.col("id") * 7919) % 1009).alias("v")
    ).repartition(9)
    out = {r.k: r.m for r in with_exclusive_running_max(df, "k", "v", "m").collect()}
    best = None
    for r in sorted(df.collect(), key=lambda r: r.k):
        assert out[r.k] == best
        if r.v is not None:
            best = r.v if best is None else max(best, r.v)


def test_global_position_spreads_a_hot_value(spark):
    # One value held by 90% of rows must not end up in a single range partition.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(-1)).alias("v")
    ).repartition(8)
    # Small test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tagged = _sorted_and_tagged(df, [F.col("v").asc()])
        sizes = [r["count"] for r in tagged.groupBy("_order_part").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(sizes) < 0.5 * 20000
    out = with_global_position(df, [F.col("v").asc()], "pos")
    assert sorted(r.pos for r in out.collect()) == list(range(20000))
    rows = sorted(out.collect(), key=lambda r: r.pos)
    assert [r.v for r in rows] == sorted(r.v for r in df.collect())
