import pyarrow.parquet as pq
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tripstar.operators import rules
from tripstar.plans import trips as tp
from tripstar.sources.landing import land_lines
from tripstar.sources.tables import TRIP_RECORDS, read_table
from tripstar.streaming import restart
from tripstar.streaming import trips as st


@pytest.fixture()
def page_folder(sf0001, tmp_path):
    """trip_records split into one file per page, plus one page arriving a second time."""
    table = pq.read_table(f"{sf0001}/trip_records.parquet")
    pages = sorted(set(table.column("page_id").to_pylist()))
    for i, page in enumerate(pages):
        part = table.filter(pc.equal(table.column("page_id"), page))
        pq.write_table(part, tmp_path / f"trip_records-{i:04d}.parquet")
    first = table.filter(pc.equal(table.column("page_id"), pages[0]))
    pq.write_table(first, tmp_path / f"trip_records-{len(pages):04d}-again.parquet")
    return str(tmp_path)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _batch_landed(spark, folder):
    lines = spark.read.schema(TRIP_RECORDS).parquet(f"{folder}/trip_records-*.parquet")
    return land_lines(lines)


def test_stream_kept_trips_equal_batch(spark, page_folder, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    st.clean_trips_stream(spark, page_folder, out, ckpt, files_per_batch=2)
    streamed = spark.read.parquet(out)
    batch = tp.kept_trips(_batch_landed(spark, page_folder))
    ok, bad = same_rows(_rows(streamed), _rows(batch))
    assert ok, bad
    # Restarting with the same checkpoint adds nothing.
    st.clean_trips_stream(spark, page_folder, out, ckpt, files_per_batch=2)
    assert spark.read.parquet(out).count() == batch.count()


def test_stream_funnel_equals_batch(spark, page_folder, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    st.rule_counts_stream(spark, page_folder, out, ckpt, files_per_batch=3)
    streamed = st.funnel_from_snapshot(spark, out)
    batch = rules.rule_funnel(rules.assess_lines(_batch_landed(spark, page_folder)), False)
    assert sorted(_rows(streamed)) == sorted(_rows(batch))


def test_stream_hourly_counts_equal_grouping(spark, page_folder, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    st.hourly_counts_stream(spark, page_folder, out, ckpt, files_per_batch=4)
    streamed = spark.read.parquet(out).select(
        F.col("window.start").alias("window_start"), "trips", "fare_total"
    )
    kept = tp.kept_trips(_batch_landed(spark, page_folder))
    expected = kept.groupBy(
        F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("window_start")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total"))
    ok, bad = same_rows(_rows(streamed), _rows(expected))
    assert ok, bad


def test_watermarked_counts_never_exceed_full_counts(spark, page_folder, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    st.hourly_counts_watermarked_stream(spark, page_folder, out, ckpt, files_per_batch=2)
    got = {r.window_start: r.trips for r in st.latest_window_counts(spark, out).collect()}
    kept = tp.kept_trips(_batch_landed(spark, page_folder))
    full = {
        r.w: r.n
        for r in kept.groupBy(
            F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("w")
        ).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert got, "some windows are counted"
    assert all(got[w] <= full.get(w, 0) for w in got)


def test_stream_resumes_after_a_stop_without_loss_or_duplicates(spark, sf0001, tmp_path):
    """Pages land in two waves; the query stops after the first and resumes from its checkpoint."""
    table = pq.read_table(f"{sf0001}/trip_records.parquet")
    pages = sorted(set(table.column("page_id").to_pylist()))
    source = tmp_path / "pages"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = len(pages) // 2
    for wave in (pages[:half], pages[half:]):
        for page in wave:
            part = table.filter(pc.equal(table.column("page_id"), page))
            pq.write_table(part, source / f"trip_records-{page:06d}.parquet")
        st.clean_trips_stream(spark, str(source), out, ckpt, files_per_batch=1)
    streamed = spark.read.parquet(out)
    batch = tp.kept_trips(_batch_landed(spark, str(source)))
    ok, bad = same_rows(_rows(streamed), _rows(batch))
    assert ok, bad


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    source = tmp_path / "feed"
    spark.read.parquet(f"{sf0001}/trip_records.parquet").repartition(4).write.parquet(f"{source}/trip_records.parquet")
    out = str(tmp_path / "out")
    st.clean_trips_stream(spark, str(source), out, str(tmp_path / "ckpt"), files_per_batch=1)
    expected = tp.feed_kept_trips(spark, str(source))
    assert spark.read.parquet(out).count() == expected.count() > 0


def test_clock_errors_do_not_move_the_watermark(spark, tmp_path):
    # Made-up lines: one pickup is dated decades after its page was requested.
    base = dict.fromkeys(TRIP_RECORDS.fieldNames())
    base |= {"fare_amount": "10", "trip_distance": "2", "vendorid": 1, "payment_type": 1, "total_amount": 12.0}
    times = [("2019-01-07 08:00:00", 1), ("2041-01-01 00:00:00", 1), ("2019-01-07 09:00:00", 2), ("2019-01-07 10:00:00", 3)]
    for i, (pickup, page) in enumerate(times):
        row = base | {
            "record_id": i, "page_id": page, "tpep_pickup_datetime": pickup,
            "tpep_dropoff_datetime": pickup.replace(":00:00", ":10:00"),
        }
        file = tmp_path / f"trip_records-{i}.parquet"
        spark.createDataFrame([row], TRIP_RECORDS).coalesce(1).write.parquet(str(file))
    fetches = spark.sql("SELECT id AS page_id, TIMESTAMP_NTZ '2020-01-04 12:00:00' AS started_at FROM range(1, 4)")
    out = str(tmp_path / "out")
    st.hourly_counts_watermarked_stream(spark, str(tmp_path), out, str(tmp_path / "ckpt"), files_per_batch=1, fetches=fetches)
    counted = {str(r.window_start): r.trips for r in st.latest_window_counts(spark, out).collect()}
    assert counted == {f"2019-01-07 {h}:00:00": 1 for h in ("08", "09", "10")}


def test_restarted_stream_loses_and_doubles_nothing(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, tp.CURRENT)
    middle = lines.agg(F.percentile_approx("page_id", 0.5)).first()[0]
    runs = [lines.where(F.col("page_id") <= middle), lines.where(F.col("page_id") >= middle)]  # the middle page comes twice
    kept = restart.kept_trips_over_runs(spark, runs, str(tmp_path))
    expected = tp.feed_kept_trips(spark, sf0001).withColumn("stream_run", F.when(F.col("page_id") <= middle, 1).otherwise(2).cast("long"))
    assert restart.same_rows(kept, expected)
    assert not restart.same_rows(kept, expected.union(expected.limit(1)))


def test_a_difference_between_the_streams_is_an_error(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(restart, "same_rows", lambda a, b: False)
    with pytest.raises(restart.StreamsDiffer):
        restart.kept_trips_over_runs(spark, [read_table(spark, sf0001, tp.CURRENT)], str(tmp_path))
