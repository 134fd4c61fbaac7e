from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripstar.functions.features import trip_duration_minutes
from tripstar.functions.values import MISSING_TOKENS, is_present_text, to_number, to_wallclock

NUMBER_LAWS = [
    (" 8.5 ", 8.5), ("-52", -52.0), ("1e3", 1000.0), ("+4", 4.0), ("5.", 5.0), (".5", 0.5),
    ("12d", None), ("$12.50", None), ("1,250.00", None), ("twelve", None), ("Infinity", None),
    ("1e400", None), ("NaN", None), ("", None), ("0x1p3", None), ("--5", None), ("5..2", None),
    (None, None),
] + [(t, None) for t in MISSING_TOKENS]


def _eval(spark, column_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(column_fn(F.col("v"))).collect()]


def test_number_rule_laws(spark):
    got = _eval(spark, to_number, [v for v, _ in NUMBER_LAWS])
    assert got == [want for _, want in NUMBER_LAWS]


TIME_LAWS = [
    ("2019-01-07T08:00:00.000", datetime(2019, 1, 7, 8)),
    ("2019-01-07 08:00:00", datetime(2019, 1, 7, 8)),
    ("01/07/2019 08:00:00 AM", datetime(2019, 1, 7, 8)),
    ("01/07/2019 08:00:00 am", datetime(2019, 1, 7, 8)),
    ("01/07/2019 12:00:00 AM", datetime(2019, 1, 7, 0)),
    ("01/07/2019 12:00:00 PM", datetime(2019, 1, 7, 12)),
    ("01/07/2019 01:30:00 PM", datetime(2019, 1, 7, 13, 30)),
    ("  2019-01-07 08:00:00  ", datetime(2019, 1, 7, 8)),
    ("2019-01-07 08:00:00.123456", datetime(2019, 1, 7, 8, 0, 0, 123456)),
    ("2019-03-10 02:30:00", datetime(2019, 3, 10, 2, 30)),
    ("02/29/2020 10:00:00 AM", datetime(2020, 2, 29, 10)),
    ("2019-02-30 10:00:00", None), ("02/29/2019 10:00:00 AM", None), ("1/2/2019", None),
    ("24:61:00", None), ("2019-01-07 24:00:00", None), ("2019-01-07 23:59:60", None),
    ("01/07/2019 00:30:00 AM", None), ("01/07/2019 13:00:00 PM", None), ("0", None),
    ("2019-13-01T00:00:00.000", None), ("junk", None), (None, None),
] + [(t, None) for t in MISSING_TOKENS]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_rule_laws_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _eval(spark, to_wallclock, [v for v, _ in TIME_LAWS])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [want for _, want in TIME_LAWS]


def test_duration_is_wall_clock_across_a_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-10 01:50:00", "2019-03-10 03:10:00.5")], "a string, b string")
        minutes = df.select(trip_duration_minutes(to_wallclock(F.col("a")), to_wallclock(F.col("b")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert minutes == pytest.approx(80 + 0.5 / 60)


def test_present_text(spark):
    values = ["2019-01-07", "  ", "", None, "NA", "na", "n/a", "None", "x"]
    assert _eval(spark, is_present_text, values) == [True, False, False, False, False, True, False, False, True]
