"""Fleet reports against DuckDB, and against results worked out by hand for invented trips."""

from datetime import datetime

import pytest

from tests.compare import assert_same
from tripstar.plans import fleet

JOBS = [
    (fleet.peak_active_trips, fleet.PEAK_ACTIVE_TRIPS_SQL),
    (fleet.zone_vehicle_balance, fleet.ZONE_VEHICLE_BALANCE_SQL),
    (fleet.shareable_rides, fleet.SHAREABLE_RIDES_SQL),
    (fleet.route_fare_outliers, fleet.ROUTE_FARE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_duckdb_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), sql, folder)


def trips(spark, rows):
    """Invented trips from (pickup zone, dropoff zone, pickup, dropoff), times as 'day hour:minute' in May 2019."""
    time = lambda text: datetime.strptime(f"2019-05-{text}", "%Y-%m-%d %H:%M")
    rows = [(a, b, time(start), time(end)) for a, b, start, end in rows]
    return spark.createDataFrame(
        rows, f"pulocationid long, dolocationid long, {fleet.PICKUP} timestamp_ntz, {fleet.DROPOFF} timestamp_ntz"
    )


def found(df):
    return sorted((tuple(x.strftime("%d %H:%M") if isinstance(x, datetime) else x.day if hasattr(x, "day") else x for x in r) for r in df.collect()), key=str)


def test_trips_under_way_over_midnight_and_at_equal_moments(spark):
    rows = [
        (1, 1, "01 23:00", "02 01:00"), (1, 1, "01 23:30", "02 00:00"),  # two at night, one of them until midnight
        (1, 1, "02 01:00", "02 02:00"),  # begins as the other one ends
        (1, 1, "04 10:00", "07 10:00"), (1, 1, "06 09:00", "06 09:30"), (1, 1, "06 09:30", "06 09:40"),
    ]
    assert found(fleet.busiest_moments(trips(spark, rows))) == [
        (1, 2, 2, "01 23:30"), (2, 1, 1, "02 00:00"), (4, 1, 1, "04 10:00"), (6, 2, 2, "06 09:00"),
    ]
    assert fleet.busiest_moments(trips(spark, rows).limit(0)).count() == 0


def test_vehicles_needed_at_midnight(spark):
    rows = [(1, 2, "01 08:00", "01 09:00"), (1, 2, "01 08:30", "01 09:00"), (2, 1, "01 09:00", "02 00:10"), (None, 1, "02 00:00", "02 00:05")]
    assert found(fleet.vehicles_to_place(trips(spark, rows))) == [
        (1, 1, 2, 0, 2, "01 08:30"), (1, 2, 0, 2, 0, None), (2, 1, 1, 2, 0, None),
    ]


def test_two_trips_share_a_vehicle_within_five_minutes(spark):
    starts = ["01 08:00", "01 08:05", "01 08:10", "01 08:16", "01 23:58", "02 00:03", "02 00:03", "02 00:04"]
    rows = [(1, 2, s, "03 00:00") for s in starts] + [(1, 3, "01 08:00", "03 00:00"), (4, None, "01 08:00", "03 00:00"), (5, 5, "01 08:00", "03 00:00")]
    assert found(fleet.shared_vehicles(trips(spark, rows))) == [(1, 9, 3), (5, 1, 0)]
