"""Physical-plan checks: the core jobs stay in the JVM and shuffle only where they must."""

import pytest

from tripstar.operators.star import Dimension, build_star, fact_table
from tripstar.plans import cleaning, feed_audit, reports, star_build
from tripstar.plans import trips as tp

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kept_trips_have_no_python_and_one_shuffle(spark, sf0001):
    plan = _plan(cleaning.transform_trips(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    # The landing distinct is the only exchange; parsing and rules are narrow.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNull(overflow)]" in plan


def test_reports_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.fare_by_hour(spark, sf0001))
    assert "partial_count" in plan and "partial_avg" in plan


def test_fact_joins_dimensions_by_broadcast(spark, sf0001):
    plan = _plan(build_star(tp.feed_kept_trips(spark, sf0001)).fact)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_one_go_fact_write_shuffles_no_trip_rows(spark, sf0001, scratch):
    from tripstar.sources.tables import read_table

    raws = {"trip_records": read_table(spark, sf0001, "trip_records")}
    built = star_build.build_star_schema(spark, raws, scratch + "/star")
    landed = spark.read.parquet(built.paths["landed_trip_records"])
    dims = [
        Dimension(spark.read.parquet(built.paths["dim_time"]), "time_id",
                  ("pickup_hour", "pickup_day_of_week", "is_weekend"), 168),
        Dimension(spark.read.parquet(built.paths["dim_payment"]), "payment_id", ("payment_type",), 10),
    ]
    plan = _plan(fact_table(tp.kept_trips(landed), *dims))
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") == 2


def test_feed_audits_read_only_needed_columns(spark, sf0001):
    plan = _plan(feed_audit.fetch_error_breakdown(spark, sf0001))
    assert "ReadSchema: struct<page_id:bigint,outcome:string,http_status:bigint>" in plan


@pytest.mark.parametrize(
    "job", [feed_audit.late_line_counts, reports.fare_model_holdout_error, star_build.fact_trips], ids=lambda j: j.__name__
)
def test_results_read_stored_rows_and_land_no_lines_again(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "trip_records.parquet" not in plan and "materialized" in plan


def test_row_limit_is_pushed_into_the_scan(spark, sf001):
    assert "LessThanOrEqual(record_id," in _plan(cleaning.source_limit(spark, sf001))


def test_cut_off_holds_enough_lines(spark):
    ids = [None, 3, 3, 3, 4, 10**6, 10**6 + 1, 10**7]
    lines = spark.createDataFrame([(i,) for i in ids], "record_id long")
    for n in (1, 3, 6):
        last = cleaning.cut_off_id(lines, n)
        assert len({i for i in ids if i is not None and i <= last}) >= min(n, 5)
    assert cleaning.cut_off_id(lines.limit(0), 3) is None
