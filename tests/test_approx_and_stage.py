"""Queries without a SQL statement, checked against exact computations or round trips."""

import bisect

from pyspark.sql import functions as F

from tests.compare import same_rows
from tripstar.plans import reports, stages
from tripstar.plans import trips as tp


def test_approx_quartiles_within_stated_rank_error(spark, sf001):
    kept = tp.feed_kept_trips(spark, sf001)
    got = {r.feature: r for r in reports.approx_feature_quartiles(spark, sf001).collect()}
    for feature in ("trip_duration_minutes", "speed_mph", "fare_per_mile"):
        values = sorted(r[0] for r in kept.select(feature).collect() if r[0] is not None)
        n = len(values)
        row = got[feature]
        assert row["count"] == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, "the estimate is a value present in the data"
            target = q * n
            assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_approx_route_count_within_five_percent(spark, sf001):
    kept = tp.feed_kept_trips(spark, sf001)
    route = F.when(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull(),
        F.struct("pulocationid", "dolocationid"),
    )
    exact = {
        r.d: r.n
        for r in kept.groupBy(F.to_date("tpep_pickup_datetime").alias("d"))
        .agg(F.count_distinct(route).alias("n"))
        .collect()
    }
    got = {r.pickup_date: r.routes for r in reports.approx_route_count(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_csv_stage_round_trip_of_landed_lines(spark, sf0001, scratch):
    landed = tp.landed_table(spark, sf0001)
    back = stages.csv_stage_roundtrip(spark, sf0001, scratch + "/stage")
    assert back.schema == landed.schema

    def normal(r):
        return tuple(None if v == "" else v for v in r)

    ok, bad = same_rows([normal(r) for r in back.collect()], [normal(r) for r in landed.collect()], rel=0)
    assert ok, bad
