"""The number and time rules against independent pure-Python statements, on generated text."""

import math
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripstar.functions.values import MISSING_TOKENS, to_number, to_wallclock

NUMERAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def number_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMERAL.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def time_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    iso = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?", t)
    try:
        if iso:
            frac = (iso.group(3) or "")[:6].ljust(6, "0")
            return datetime.strptime(f"{iso.group(1)} {iso.group(2)}.{frac}", "%Y-%m-%d %H:%M:%S.%f")
        if re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]", t):
            return datetime.strptime(t.upper(), "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None
    return None


number_text = st.one_of(
    st.none(),
    st.sampled_from(MISSING_TOKENS),
    st.text(alphabet="0123456789+-.eEdx$, ", max_size=12),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**6, 10**6).map(lambda i: f" {i} "),
)

two = st.integers(0, 99).map(lambda i: f"{i:02d}")
time_text = st.one_of(
    st.none(),
    st.sampled_from(MISSING_TOKENS),
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}",
        st.integers(1900, 2100), two, two, st.sampled_from([" ", "T", "_"]), two, two, two,
        st.sampled_from(["", ".0", ".123", ".1234567", "."]),
    ),
    st.builds(
        lambda mo, d, y, h, mi, s, ampm: f"{mo}/{d}/{y:04d} {h}:{mi}:{s} {ampm}",
        two, two, st.integers(1990, 2030), two, two, two, st.sampled_from(["AM", "PM", "am", "pM", "XM"]),
    ),
    st.text(alphabet="0123456789-/: TAPM", max_size=24),
)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(number_text, min_size=50, max_size=200))
def test_number_rule_matches_python(spark, values):
    assert _run(spark, to_number, values) == [number_rule(v) for v in values]


@SETTINGS
@given(st.lists(time_text, min_size=50, max_size=200))
def test_time_rule_matches_python(spark, values):
    assert _run(spark, to_wallclock, values) == [time_rule(v) for v in values]
