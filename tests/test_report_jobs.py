import pytest

from tests.compare import assert_same
from tripstar.plans import reports as r

CASES = [
    (r.feature_summary, r.FEATURE_SUMMARY_SQL),
    (r.feature_describe, r.FEATURE_DESCRIBE_SQL),
    (r.fare_by_hour, r.FARE_BY_HOUR_SQL),
    (r.weekday_hour_profile, r.WEEKDAY_HOUR_PROFILE_SQL),
    (r.payment_mix, r.PAYMENT_MIX_SQL),
    (r.weekend_vs_weekday, r.WEEKEND_VS_WEEKDAY_SQL),
    (r.zone_pickup_demand, r.ZONE_PICKUP_DEMAND_SQL),
    (r.borough_flow, r.BOROUGH_FLOW_SQL),
    (r.zone_hour_top3, r.ZONE_HOUR_TOP3_SQL),
    (r.hourly_speed_percentiles, r.HOURLY_SPEED_PERCENTILES_SQL),
    (r.daily_trip_counts, r.DAILY_TRIP_COUNTS_SQL),
    (r.page_quality_report, r.PAGE_QUALITY_REPORT_SQL),
    (r.vendor_store_forward_rate, r.VENDOR_STORE_FORWARD_RATE_SQL),
    (r.duplicate_trip_report, r.DUPLICATE_TRIP_REPORT_SQL),
    (r.pickup_grid_density, r.PICKUP_GRID_DENSITY_SQL),
    (r.fare_linear_fit, r.FARE_LINEAR_FIT_SQL),
    (r.fare_model_holdout_error, r.FARE_MODEL_HOLDOUT_ERROR_SQL),
    (r.passenger_count_profile, r.PASSENGER_COUNT_PROFILE_SQL),
    (r.rate_code_mix, r.RATE_CODE_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, digits=8)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_duckdb_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd, digits=8)
