import os

import pytest

from tests.compare import assert_same
from tripstar.plans import cleaning as c

CASES = [
    (c.ingest_trips, c.INGEST_TRIPS_SQL),
    (c.clean_trips, c.CLEAN_TRIPS_SQL),
    (c.transform_trips, c.TRANSFORM_TRIPS_SQL),
    (c.coerce_numeric, c.COERCE_NUMERIC_SQL),
    (c.parse_timestamp_lenient, c.PARSE_TIMESTAMP_LENIENT_SQL),
    (c.trip_features, c.TRIP_FEATURES_SQL),
    (c.rule_funnel, c.RULE_FUNNEL_SQL),
    (c.legacy_rule_funnel, c.LEGACY_RULE_FUNNEL_SQL),
    (c.removal_summary, c.REMOVAL_SUMMARY_SQL),
    (c.rule_funnel_by_vendor, c.RULE_FUNNEL_BY_VENDOR_SQL),
    (c.clean_legacy_trips, c.CLEAN_LEGACY_TRIPS_SQL),
    (c.filter_pickup_bbox, c.FILTER_PICKUP_BBOX_SQL),
    (c.apply_rules, c.APPLY_RULES_SQL),
    (c.unify_feed_formats, c.UNIFY_FEED_FORMATS_SQL),
    (c.source_limit, c.SOURCE_LIMIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:10], ids=[j.__name__ for j, _ in CASES[:10]])
def test_job_matches_duckdb_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_pickup_strict_gate_matches_duckdb(spark, sf001):
    assert_same(c.pickup_strict_gate(spark, sf001), c.PICKUP_STRICT_GATE_SQL, sf001)


def test_strict_clean_fails_and_leaves_the_earlier_stage(spark, sf001, scratch):
    earlier = c.strict_clean_trips(spark, sf001, scratch + "/clean").count()
    files = sorted(os.listdir(scratch + "/clean"))
    offenders = c.pickup_strict_gate(spark, sf001).first()["offenders"]
    with pytest.raises(c.StrictParseFailed, match=f"^{offenders} of"):
        c.write_clean_stage(c.clean_trips(spark, sf001), scratch + "/clean")
    assert sorted(os.listdir(scratch + "/clean")) == files
    assert spark.read.csv(scratch + "/clean", header=True, multiLine=True).count() == earlier


def test_csv_scan_columns_fails_without_coordinates(spark, sf001):
    with pytest.raises(ValueError, match="pickup_latitude"):
        c.csv_scan_columns(spark, sf001, table="trip_records")
    assert_same(c.csv_scan_columns(spark, sf001), c.CSV_SCAN_COLUMNS_SQL, sf001)


def test_ingest_gate_stops_small_input(spark, sf001, scratch):
    from tripstar.sources.landing import GateFailed, land_and_count, require_min_lines
    from tripstar.sources.tables import read_table

    raw = read_table(spark, sf001, "trip_records").limit(999)
    landed, counts = land_and_count(raw)
    landed.unpersist()
    with pytest.raises(GateFailed):
        require_min_lines(counts.lines_landed)
    require_min_lines(1000)


def test_ingest_rerun_leaves_one_copy(spark, sf0001, scratch):
    target = scratch + "/landed"
    first = c.ingest_trips(spark, sf0001, target).first()
    c.ingest_trips(spark, sf0001, target)
    assert spark.read.parquet(target).count() == first.lines_landed
    assert first.lines_read == first.long_lines_skipped + first.repeat_landings_removed + first.lines_landed
