import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripstar.operators.star import FACT_MEASURES
from tripstar.plans import star_build as s
from tripstar.plans import star_reports as r
from tripstar.plans import trips as tp
from tripstar.sources.tables import read_table

CASES = [
    (s.dim_time, s.DIM_TIME_SQL),
    (s.dim_payment, s.DIM_PAYMENT_SQL),
    (s.fact_trips, s.FACT_TRIPS_SQL),
    (s.fact_trips_inner, s.FACT_TRIPS_INNER_SQL),
    (s.fact_trips_natural, s.FACT_TRIPS_NATURAL_SQL),
    (s.dim_time_sparse, s.DIM_TIME_SPARSE_SQL),
    (s.dim_payment_sparse, s.DIM_PAYMENT_SPARSE_SQL),
    (s.star_counts, s.STAR_COUNTS_SQL),
    (s.load_star, s.LOAD_STAR_SQL),
    (s.trip_star_build, s.TRIP_STAR_BUILD_SQL),
    (s.legacy_trip_star_build, s.LEGACY_TRIP_STAR_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_star_job_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


ODD_CASES = CASES[:3] + CASES[5:7] + CASES[9:]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[j.__name__ for j, _ in ODD_CASES])
def test_star_job_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_fact_joins_back_to_natural_keys(spark, sf0001):
    kept = tp.feed_kept_trips(spark, sf0001)
    star = s.build_star(kept)
    fact = star.fact.join(star.dim_time.df, "time_id").join(star.dim_payment.df, "payment_id")
    natural = kept.select(
        "pickup_hour", "pickup_day_of_week", "is_weekend", "payment_type", "fare_amount"
    )
    restored = fact.select(
        "pickup_hour", "pickup_day_of_week", "is_weekend", "payment_type", "fare_amount"
    )
    assert sorted(map(tuple, natural.collect()), key=repr) == sorted(
        map(tuple, restored.collect()), key=repr
    )


def test_keys_do_not_depend_on_partitioning(spark, sf0001):
    kept = tp.feed_kept_trips(spark, sf0001)
    a = s.dense_dimension(kept, s.TIME_KEYS, "time_id").df.collect()
    b = s.dense_dimension(kept.repartition(13), s.TIME_KEYS, "time_id").df.collect()
    assert sorted(a) == sorted(b)


def test_all_formats_build_keys_every_kept_trip(spark, sf001):
    fact = s.all_formats_star_build(spark, sf001)
    current = tp.feed_kept_trips(spark, sf001, tp.CURRENT).count()
    legacy = tp.feed_kept_trips(spark, sf001, tp.LEGACY).count()
    assert fact.count() == current + legacy
    assert fact.where(F.col("time_id").isNull() | F.col("payment_id").isNull()).count() == 0


def test_star_without_payment_column(spark, sf0001, scratch):
    kept = tp.feed_kept_trips(spark, sf0001).drop("payment_type")
    fact = s.star_without_payment(kept, scratch + "/star")
    assert fact.count() == kept.count()
    assert {r.payment_id for r in fact.select("payment_id").distinct().collect()} == {1}
    dim = spark.read.parquet(scratch + "/star/dim_payment").collect()
    assert [tuple(r) for r in dim] == [(1, "unknown")]
    assert fact.agg(F.min("time_id")).first()[0] == 1


def test_load_replaces_earlier_content(spark, sf0001, scratch):
    first = s.load_star(spark, sf0001, scratch + "/star").collect()
    second = s.load_star(spark, sf0001, scratch + "/star").collect()
    assert first == second
    assert spark.read.parquet(scratch + "/star/fact_trips").count() == dict(
        (r.table_name, r.row_count) for r in second
    )["fact_trips"]


@pytest.mark.parametrize("block", [1, 4, 1 << 16])
def test_sparse_keys_with_tied_record_ids_match_brute_force(spark, monkeypatch, block):
    from tripstar.operators import star as st

    monkeypatch.setattr(st, "BLOCK_IDS", block)

    # Invented trips: record_id ties across members, NULL members and NULL values.
    rows = [
        (5, 2, 1.0, "a"), (5, 1, 2.0, "b"), (5, None, 2.0, "c"), (3, 1, None, "d"),
        (3, 1, 4.0, "e"), (9, 3, 1.0, "f"), (9, 2, 0.5, "g"), (12, None, 7.0, "h"),
        (1, 4, 3.0, "i"), (1, 4, None, "j"), (7, 5, 1.0, "k"), (7, 2, 1.0, "l"),
    ]
    df = spark.createDataFrame(rows, "record_id long, payment_type long, fare double, tag string")
    order = ["record_id", "fare", "tag"]

    def key(r):
        return tuple((0, 0) if v is None else (1, v) for v in (r[0], r[2], r[3]))

    ordered = sorted(rows, key=key)
    expected = {}
    for pos, r in enumerate(ordered):
        expected.setdefault(r[1], pos + 1)
    found = st.sparse_dimension(df, ["payment_type"], "payment_id", base=1, order_cols=order)
    assert {r.payment_type: r.payment_id for r in found.df.collect()} == expected


def _build(spark, data_dir, target, **options):
    from tripstar.sources.tables import read_table

    raws = {"trip_records": read_table(spark, data_dir, "trip_records")}
    return s.build_star_schema(spark, raws, target, s.PipelineConfig(**options))


def test_pipeline_options_inner_keys_from_one(spark, sf001, scratch):
    built = _build(spark, sf001, scratch + "/star", key_base=1, join="inner", describe=True)
    assert_same(built.fact, s.FACT_TRIPS_INNER_SQL, sf001)
    assert built.feature_describe.count() == 4


def test_pipeline_options_sparse_keys(spark, sf001, scratch):
    built = _build(spark, sf001, scratch + "/star", sparse_keys=("dim_time", "dim_payment"))
    assert_same(spark.read.parquet(built.paths["dim_time"]), s.DIM_TIME_SPARSE_SQL, sf001)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_options_and_reports_match_duckdb_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(s.star_build_with_options(spark, folder), s.STAR_BUILD_WITH_OPTIONS_SQL, folder)
    assert_same(r.star_build_reports(spark, folder), r.STAR_BUILD_REPORTS_SQL, folder)
    assert_same(s.star_counts_all_formats(spark, folder), s.STAR_COUNTS_ALL_FORMATS_SQL, folder)


def test_options_keep_natural_keys_and_reports(spark, sf0001, scratch):
    """Joining the fact to the dimensions as written restores each trip; no option changes a report."""
    natural = ("pickup_hour", "pickup_day_of_week", "is_weekend", "payment_type", *FACT_MEASURES)
    kept = sorted(map(str, tp.feed_kept_trips(spark, sf0001).select(*natural).collect()))
    reports = set()
    for n, options in enumerate([{}, {"key_base": 1, "join": "inner", "sparse_keys": ("dim_payment",)}, {"sparse_keys": ("dim_time",)}]):
        built = _build(spark, sf0001, f"{scratch}/{n}", **options)
        dims = [spark.read.parquet(built.paths[name]) for name in ("dim_time", "dim_payment")]
        restored = built.fact.join(dims[0], "time_id").join(dims[1], "payment_id").select(*natural)
        assert sorted(map(str, restored.collect())) == kept
        reports.add(str([sorted(map(str, x.collect())) for x in (built.funnels["trip_records"], built.feature_summary, built.star_counts)]))
    assert len(reports) == 1


def test_reports_have_all_rows_when_nothing_is_kept(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "trip_records").withColumn("fare_amount", F.lit("0"))  # made up: every line fails
    rows = r.build_reports(spark, {"current": raw, "legacy": raw}, scratch).collect()
    assert len(rows) == 72 and len({tuple(x)[:4] for x in rows}) == 72
    assert {x.value for x in rows if x.report == "feature_summary"} == {None}
    assert {x.value for x in rows if x.report == "star_counts"} == {0.0}


def test_pipeline_strict_pickup_fails_before_star_write(spark, sf001, scratch):
    import os

    from tripstar.plans.cleaning import StrictParseFailed

    with pytest.raises(StrictParseFailed):
        _build(spark, sf001, scratch + "/star", strict_pickup=True)
    assert not os.path.exists(scratch + "/star/fact_trips")


def test_pipeline_row_limit_takes_first_lines(spark, sf001, scratch):
    from tripstar.plans.cleaning import first_lines

    built = _build(spark, sf001, scratch + "/star", row_limit=5000)
    first = first_lines(tp.landed_table(spark, sf001), 5000)
    assert built.landing["trip_records"].lines_landed == 5000
    assert built.fact.count() == tp.kept_trips(first).count()
