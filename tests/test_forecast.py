"""The demand forecast against DuckDB, and against results worked out by hand for invented trips."""

from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same
from tripstar.plans import forecast


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_matches_duckdb_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(forecast.zone_demand_forecast(spark, folder), forecast.ZONE_DEMAND_FORECAST_SQL, folder)


def test_forecast_of_few_trips(spark):
    start = datetime(2020, 1, 1, 5, 30)
    # Invented trips by days before the forecast week; the last ones lie outside the year or in no listed zone.
    rows = [(1, start - timedelta(days=d)) for d in (7, 7, 28, 35)]
    rows += [(1, start), (1, start - timedelta(days=371)), (None, start - timedelta(days=7)), (9, start - timedelta(days=7))]
    trips = spark.createDataFrame(rows, "pulocationid long, tpep_pickup_datetime timestamp_ntz")
    zones = spark.createDataFrame([(1,), (2,)], "location_id long")
    found = {(r.location_id, r.hour_start): (r.forecast_trips, r.typical_error) for r in forecast.week_ahead(trips, zones).collect()}
    assert len(found) == 2 * 168
    hit = found.pop((1, datetime(2020, 1, 1, 5)))
    # Counts 5, 4, 3, 2 and 1 weeks before are 1, 1, 0, 0, 2 and their forecasts 0, 1/4, 2/4, 2/4, 2/4.
    assert hit == (0.75, pytest.approx((1 + 0.75 + 0.5 + 0.5 + 1.5) / 48))
    assert set(found.values()) == {(0.0, 0.0)}
    assert forecast.week_ahead(trips.limit(0), zones).count() == 2 * 168
