import urllib.error

import pytest
from pyspark.sql import types as T

from tripstar.operators import rules
from tripstar.operators.star import build_star
from tripstar.plans.stages import ingest_remote_pages, land_remote_pages
from tripstar.sources.landing import GateFailed
from tripstar.sources.remote import FetchFailed, fetch_with_retries, parse_page

# Invented trip lines, one per edge case; `case` labels the row.
EDGE_CSV = """case,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,fare_amount,payment_type,pickup_latitude,pickup_longitude,dropoff_latitude,dropoff_longitude
plain,2019-01-07T08:00:00.000,2019-01-07T08:30:00.000,1,5,20,2,40.7,-74.0,40.8,-73.9
repeat,2019-01-07T08:00:00.000,2019-01-07T08:30:00.000,1,5,20,2,40.7,-74.0,40.8,-73.9
upper_bounds,2019-01-05 23:30:00,2019-01-06 01:30:00,2,100,500,1,40.4,-74.3,41.0,-73.5
speed_80,2019-01-04 17:00:00,2019-01-04 17:15:00,,20,50,,40.7,-74.0,40.8,-73.9
one_minute,2019-01-06 00:00:00,2019-01-06 00:01:00,0,0.5,3,1,40.7,-74.0,40.8,-73.9
fare_zero,2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,0,1,40.7,-74.0,40.8,-73.9
fare_high,2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,500.01,1,40.7,-74.0,40.8,-73.9
fare_text,2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,12d,1,40.7,-74.0,40.8,-73.9
two_faults,2019-01-07 08:00:00,2019-01-07 08:30:00,1,0,NaN,1,40.7,-74.0,40.8,-73.9
distance_zero,2019-01-07 08:00:00,2019-01-07 08:30:00,1,0,20,1,40.7,-74.0,40.8,-73.9
distance_high,2019-01-07 08:00:00,2019-01-07 10:30:00,1,100.01,20,1,40.7,-74.0,40.8,-73.9
pickup_outside,2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,20,1,40.39,-74.0,40.8,-73.9
dropoff_outside,2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,20,1,40.7,-74.0,40.8,-73.49
pickup_missing,NA,2019-01-07 08:30:00,1,5,20,1,40.7,-74.0,40.8,-73.9
dropoff_text,2019-01-07 08:00:00,junk,1,5,20,1,40.7,-74.0,40.8,-73.9
duration_zero,2019-01-07 08:00:00,2019-01-07 08:00:00,1,5,20,1,40.7,-74.0,40.8,-73.9
duration_negative,2019-01-07 08:30:00,2019-01-07 08:00:00,1,5,20,1,40.7,-74.0,40.8,-73.9
duration_59s,2019-01-07 08:00:00,2019-01-07 08:00:59,1,0.1,3,1,40.7,-74.0,40.8,-73.9
too_fast,2019-01-07 08:00:00,2019-01-07 08:15:00,1,20.01,50,1,40.7,-74.0,40.8,-73.9
clock_change,2019-03-10 01:50:00,2019-03-10 03:10:00,3,8,24,2,40.7,-74.0,40.8,-73.9
us_format,01/07/2019 08:15:00 AM,01/07/2019 08:45:00 AM,1,5,20,1,40.7,-74.0,40.8,-73.9
short_row,2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,20,1,40.7,-74.0
long_row,2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,20,1,40.7,-74.0,40.8,-73.9,surplus
"""

EDGE_SCHEMA = T.StructType(
    [T.StructField("case", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")]
    + [T.StructField("passenger_count", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("trip_distance", "fare_amount")]
    + [T.StructField("payment_type", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in rules.COORDINATE_COLUMNS]
)

EXPECTED_REMOVED = {
    1: {"fare_zero", "fare_high", "fare_text", "two_faults"},
    2: {"distance_zero", "distance_high"},
    3: {"pickup_outside", "dropoff_outside", "short_row"},
    4: {"pickup_missing"},
    5: {"dropoff_text"},
    6: {"duration_zero", "duration_negative", "duration_59s", "too_fast"},
}

# case: minutes, mph, fare per mile, hour, weekday, weekend, time_id, payment_id
EXPECTED_KEPT = {
    "plain": (30, 10, 4, 8, 0, False, 0, 0),
    "repeat": (30, 10, 4, 8, 0, False, 0, 0),
    "upper_bounds": (120, 50, 5, 23, 5, True, 1, 1),
    "speed_80": (15, 80, 2.5, 17, 4, False, 2, 2),
    "one_minute": (1, 30, 6, 0, 6, True, 3, 1),
    "clock_change": (80, 6, 3, 1, 6, True, 4, 0),
    "us_format": (30, 10, 4, 8, 0, False, 0, 1),
}


@pytest.fixture()
def edge_csv(tmp_path) -> str:
    path = tmp_path / "edge.csv"
    path.write_text(EDGE_CSV)
    return str(path)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


class _Reply:
    def __init__(self, body: bytes):
        self.body, self.done = body, False

    def read(self, n):
        if self.done:
            return b""
        self.done = True
        return self.body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def _flaky(failures, error):
    calls = {"n": 0}

    def opener(url, timeout):
        calls["n"] += 1
        if calls["n"] <= failures:
            raise error
        return _Reply(b"a,b\n1,2\n")

    return opener, calls


def test_fetch_retries_connection_errors():
    opener, calls = _flaky(2, urllib.error.URLError("refused"))
    assert fetch_with_retries("http://feed.invalid/p1", attempts=3, opener=opener) == b"a,b\n1,2\n"
    assert calls["n"] == 3
    opener, _ = _flaky(3, urllib.error.URLError("refused"))
    with pytest.raises(FetchFailed):
        fetch_with_retries("http://feed.invalid/p1", attempts=3, opener=opener)


def test_fetch_does_not_retry_http_status_unless_asked():
    error = urllib.error.HTTPError("http://feed.invalid", 429, "Too Many Requests", {}, None)
    opener, calls = _flaky(1, error)
    with pytest.raises(urllib.error.HTTPError):
        fetch_with_retries("http://feed.invalid/p1", attempts=3, opener=opener)
    assert calls["n"] == 1
    opener, calls = _flaky(1, error)
    assert fetch_with_retries("http://feed.invalid/p1", attempts=3, retry_on="any", opener=opener)


def test_parse_page_pads_short_and_skips_long_lines():
    rows = list(parse_page(b"a,b,c\n1,2,3\n4,5\n6,7,8,9\n,x,\n", ["c", "a"]))
    assert rows == [("3", "1", 0), (None, "4", 1), (None, None, 3)]


def test_remote_pages_land_once(spark, tmp_path):
    urls = []
    for page in range(3):
        p = tmp_path / f"page-{page}.csv"
        lines = ["record_id,page_id,fare_amount"] + [f"{page * 10 + i},{page},{i}.5" for i in range(4)]
        p.write_text("\n".join(lines) + "\n")
        urls.append(p.resolve().as_uri())
    schema = T.StructType(
        [T.StructField("record_id", T.LongType()), T.StructField("page_id", T.LongType()),
         T.StructField("fare_amount", T.StringType())]
    )
    landed = land_remote_pages(spark, urls, str(tmp_path / "landed"), schema)
    rows = sorted((r.record_id, r.page_id, r.fare_amount, r._page_index, r._line_index) for r in landed.collect())
    assert len(rows) == 12
    assert rows[0] == (0, 0, "0.5", 0, 0) and rows[-1] == (23, 2, "3.5", 2, 3)


def test_remote_pages_from_a_template(spark, tmp_path):
    from tripstar.sources.remote import read_pages

    for page in range(4):
        lines = ["record_id,fare_amount"] + [f"{page * 2 + i},{i}" for i in range(2)]
        (tmp_path / f"feed-{page * 2}.csv").write_text("\n".join(lines) + "\n")
    template = (tmp_path / "feed-{offset}.csv").resolve().as_uri().replace("%7B", "{").replace("%7D", "}")
    schema = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("fare_amount", T.StringType())])
    rows = read_pages(spark, None, schema, url_template=template, page_size=2, pages=4).collect()
    assert sorted(r.record_id for r in rows) == list(range(8))


def test_parse_page_keeps_surplus_fields_in_overflow():
    body = b"a,b\n1,2\n3,4,extra,more\n5\n"
    rows = list(parse_page(body, ["a", "b", "overflow"]))
    assert rows == [("1", "2", None, 0), ("3", "4", "extra,more", 1), ("5", None, None, 2)]


def served(tmp_path, spark, pages):
    """Addresses of invented pages of (record_id, fare text) lines."""
    urls = []
    for i, lines in enumerate(pages):
        path = tmp_path / f"served-{i}.csv"
        path.write_text("record_id,fare_amount\n" + "".join(f"{line}\n" for line in lines))
        urls.append((path.resolve().as_uri(),))
    return spark.createDataFrame(urls, "url string")


FARES = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("fare_amount", T.StringType()), T.StructField("overflow", T.StringType())])


def test_remote_lines_are_landed_once_and_counted(spark, tmp_path):
    pages = [[f"{i},1.5" for i in range(600)], [f"{i},1.5" for i in range(400, 1000)] + ["7,1.5", "1,2,", "2,2,note"]]
    counts = ingest_remote_pages(served(tmp_path, spark, pages), str(tmp_path / "landed"), FARES)
    assert tuple(counts.first()) == (1203, 2, 201, 1000, True)
    assert sorted(r.record_id for r in spark.read.parquet(str(tmp_path / "landed")).collect()) == list(range(1000))
    urls = [r.url for r in served(tmp_path, spark, pages).collect()]
    assert land_remote_pages(spark, urls, str(tmp_path / "listed"), FARES).where("overflow is null").count() == 1000


def test_remote_ingestion_fails_before_it_replaces_lines(spark, tmp_path):
    target = str(tmp_path / "landed")
    ingest_remote_pages(served(tmp_path, spark, [[f"{i},1" for i in range(1000)]]), target, FARES)
    with pytest.raises(GateFailed):
        ingest_remote_pages(served(tmp_path, spark, [["1,1"]]), target, FARES)

    def refused(url, timeout):
        raise urllib.error.URLError("refused")

    with pytest.raises(Exception, match="failed 3 times"):
        ingest_remote_pages(served(tmp_path, spark, [["1,1"]]), target, FARES, opener=refused)
    assert spark.read.parquet(target).count() == 1000


def test_a_large_page_is_parsed_in_parts():
    from tripstar.sources.remote import BATCH_LINES, page_batches

    lines = 2 * BATCH_LINES + 1
    body = "\n".join(["a,b", *(f"{i},é" for i in range(lines))]).encode()
    batches = list(page_batches(body, ["b", "a"]))
    assert [b.num_rows for b in batches] == [BATCH_LINES, BATCH_LINES, 1]
    assert [a for b in batches for a in b.column(1).to_pylist()] == [str(i) for i in range(lines)]
    assert list(page_batches(b"", ["a"])) == []
