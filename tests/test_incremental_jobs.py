"""Loading batch by batch: fixed keys, nothing doubled, only touched dates rewritten."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripstar.plans import incremental as inc
from tripstar.plans import trips as tp

JOBS = [
    (inc.incremental_star_load, inc.INCREMENTAL_STAR_LOAD_SQL),
    (inc.trip_store_refresh, inc.TRIP_STORE_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_duckdb_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), sql, folder)


def made_up_trips(spark, rows):
    """Invented kept trips from (record_id, hour, payment_type, fare, date)."""
    trips = spark.createDataFrame(rows, "record_id long, pickup_hour long, payment_type long, fare_amount double, day string")
    filled = {c: F.lit(1.0) for c in ("trip_distance", "trip_duration_minutes", "speed_mph", "fare_per_mile")}
    filled |= {"passenger_count": F.lit(1).cast("long"), "pickup_day_of_week": F.lit(2).cast("long"), "is_weekend": F.lit(False)}
    return trips.withColumns(filled | {"tpep_pickup_datetime": F.concat("day", F.lit(" 08:00:00")).cast("timestamp_ntz")}).drop("day")


def test_keys_stay_and_a_batch_counts_once(spark, scratch):
    store = inc.StarStore(spark, scratch + "/star")
    first = made_up_trips(spark, [(5, 9, None, 1.0, "2019-01-02"), (3, 7, 2, 2.0, "2019-01-02"), (5, 8, 1, 3.0, "2019-01-02")])
    second = made_up_trips(spark, [(1, 7, 3, 4.0, "2019-01-03"), (2, 6, None, 5.0, "2019-01-03"), (2, 6, None, 5.0, "2019-01-03")])
    facts = lambda: sorted((r.run_id or -1, r.time_id, r.payment_id, r.fare_amount) for r in store.table("fact_trips").collect())
    keys = lambda name, key, of: {r[key]: r[of] for r in store.table(name).collect()}

    assert store.table("fact_trips") is None
    assert store.load(first, 4)
    loaded = facts()
    assert loaded == [(4, 0, 0, 2.0), (4, 1, 2, 3.0), (4, 2, 1, 1.0)]  # hours 7, 8, 9; payments 2, none, 1
    assert store.load(second, None)
    assert facts() == [(-1, 0, 3, 4.0), (-1, 3, 1, 5.0), (-1, 3, 1, 5.0), *loaded]
    assert keys("dim_time", "time_id", "pickup_hour") == {0: 7, 1: 8, 2: 9, 3: 6}
    assert keys("dim_payment", "payment_id", "payment_type") == {0: 2, 1: None, 2: 1, 3: 3}
    before = {(d, f) for d, _, files in os.walk(scratch) for f in files}
    assert not store.load(first, 4) and not store.load(second, None)
    assert before == {(d, f) for d, _, files in os.walk(scratch) for f in files}


def test_a_batch_that_stopped_half_way_is_loaded_in_full(spark, scratch, monkeypatch):
    store = inc.StarStore(spark, scratch + "/star")
    trips = made_up_trips(spark, [(1, 7, 3, 4.0, "2019-01-03"), (2, 6, None, 5.0, "2019-01-03")])
    store.load(trips.limit(1), 1)
    with monkeypatch.context() as broken:
        broken.setattr(inc, "fact_table", lambda *_: 1 / 0)  # stops after the dimensions are written
        with pytest.raises(ZeroDivisionError):
            store.load(trips, 2)
    assert store.table("dim_time").count() == 1 and store.table("fact_trips").count() == 1
    assert store.load(trips, 2)
    assert store.table("dim_time").count() == 2 and store.table("fact_trips").count() == 3


def test_a_later_load_adds_only_what_is_missing(spark, sf0001, scratch):
    once = inc.incremental_star_load(spark, sf0001, scratch + "/star").collect()
    again = inc.incremental_star_load(spark, sf0001, scratch + "/star").collect()
    assert sorted(map(str, once)) == sorted(map(str, again))
    assert len(once) == tp.feed_kept_trips(spark, sf0001).count()


def test_only_touched_dates_are_rewritten(spark, scratch):
    store = inc.DateStore(spark, scratch + "/days")
    trips = lambda run, rows: made_up_trips(spark, rows).withColumn("run_id", F.lit(run).cast("long"))
    files = lambda day: sorted(os.listdir(f"{scratch}/days/pickup_date={day}"))
    rows = lambda: sorted((str(r.pickup_date), r.run_id or -1, r.record_id) for r in store.table().collect())
    store.add(trips(1, [(1, 7, 1, 1.0, "2019-01-02"), (2, 7, 1, 1.0, "2019-01-03")]))
    untouched = files("2019-01-03")
    late = trips(None, [(3, 7, 1, 1.0, "2019-01-02"), (3, 7, 1, 1.0, "2019-01-02")])
    store.add(late)
    expected = [("2019-01-02", -1, 3), ("2019-01-02", -1, 3), ("2019-01-02", 1, 1), ("2019-01-03", 1, 2)]
    assert rows() == expected and files("2019-01-03") == untouched
    store.add(late)
    assert rows() == expected


def test_several_runs_enter_the_date_store_at_once(spark, scratch):
    store = inc.DateStore(spark, scratch + "/days")
    day = lambda rows: made_up_trips(spark, [(r, 7, 1, 1.0, d) for r, d, _ in rows]).join(
        spark.createDataFrame([(r, run) for r, _, run in rows], "record_id long, run_id long"), "record_id"
    )
    rows = lambda: sorted((str(r.pickup_date), r.run_id or -1, r.record_id) for r in store.table().collect())
    store.add(day([(1, "2019-01-02", 1)]))
    late = day([(2, "2019-01-02", 2), (3, "2019-01-02", None), (4, "2019-01-03", 3)])
    for _ in range(2):
        store.add(late)
        assert rows() == [("2019-01-02", -1, 3), ("2019-01-02", 1, 1), ("2019-01-02", 2, 2), ("2019-01-03", 3, 4)]


def test_loads_grow_with_the_logarithm_of_the_runs():
    runs = [*range(1, 700), None]
    groups = inc.groups_in_order(runs)
    assert [run for group in groups for run in group] == runs
    assert len(groups) == 6 and groups[0] == [1]
    assert inc.groups_in_order([8, 9], loaded=7) == [[8, 9]] and inc.groups_in_order([]) == []


def test_runs_loaded_together_get_the_keys_of_single_loads(spark, scratch):
    rows = {3: [(9, 7, 2, 1.0), (8, 6, 2, 2.0)], 5: [(1, 5, None, 3.0), (2, 7, 1, 4.0)], None: [(0, 4, 3, 5.0), (0, 6, 1, 6.0)]}
    batches = {run: made_up_trips(spark, [(*r, "2019-01-02") for r in of]) for run, of in rows.items()}
    one, all_ = inc.StarStore(spark, scratch + "/one"), inc.StarStore(spark, scratch + "/all")
    for run, trips in batches.items():
        one.load(trips, run)
    tagged = [trips.withColumn("run_id", F.lit(run).cast("long")) for run, trips in batches.items()]
    together = tagged[0].union(tagged[1]).union(tagged[2])
    assert all_.load_runs(together, [3, 5, None]) == [3, 5, None]
    assert all_.load_runs(together, [3, 5, None]) == []
    for name in ("dim_time", "dim_payment", "fact_trips"):
        found, expected = (sorted(map(str, store.table(name).collect())) for store in (all_, one))
        assert found == expected
