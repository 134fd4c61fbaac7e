"""Reading the feed's text fields: numbers, wall-clock times and missing values.

The feed writes fare and distance as text and times in three layouts, with
junk and missing-value tokens mixed in.  Every rule here is a plain Column
expression, so it runs inside whole-stage code generation and is pushed
wherever Catalyst moves the filter that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that common CSV readers treat as a missing value, besides empty text
# (compared exactly, case included).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A decimal numeral: optional sign, digits with an optional fraction, optional
# exponent.  Java-only forms such as "12d", "0x1p3" or "Infinity" do not match.
DECIMAL_NUMERAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Accepted time layouts, after trimming blanks:
#   yyyy-MM-dd HH:mm:ss[.f]  and  yyyy-MM-dd'T'HH:mm:ss[.f]
#   MM/dd/yyyy hh:mm:ss AM|PM  (AM/PM in any case)
ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?\z"
US_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])\z"

_INFINITY = float("inf")


def to_number(text: Column) -> Column:
    """Text to double by the number rule; anything unreadable becomes NULL.

    Blanks are trimmed; the rest must be a decimal numeral with a finite
    value ("1e400" overflows and is NULL).  NaN never comes out: it is not a
    numeral, and Spark's NaN would otherwise pass range tests such as ``> 0``.
    """
    t = F.trim(text)
    value = F.when(t.rlike(DECIMAL_NUMERAL), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INFINITY), value)


def is_present_text(text: Column) -> Column:
    """True when text is not NULL, not blank and not a missing-value token."""
    t = F.trim(text)
    return F.coalesce(
        (F.length(t) > 0) & ~t.isin(*MISSING_TOKENS),
        F.lit(False),
    )


def to_wallclock(text: Column) -> Column:
    """Text to TIMESTAMP_NTZ by the time rule; unreadable text becomes NULL.

    A strict pattern decides the layout; the cast to ``timestamp_ntz`` then
    rejects impossible dates and times (2019-02-30, 24:61:00) and involves no
    session time zone, so a wall-clock time skipped by a daylight-saving
    change is kept as written.  The US layout is rewritten to ISO order and
    its 12-hour clock shifted to 24 hours (12 AM is hour 0, 12 PM hour 12).
    """
    t = F.trim(text)
    iso_ts = t.try_cast("timestamp_ntz")

    us_iso = F.regexp_replace(t, US_TIME, "$3-$1-$2 $4:$5:$6").try_cast("timestamp_ntz")
    hour12 = F.substring(t, 12, 2).try_cast("int")
    pm = F.upper(F.substring(t, -2, 2)) == F.lit("PM")
    shift = (hour12 % 12) + F.when(pm, 12).otherwise(0) - hour12
    us_ts = F.when(
        (hour12 >= 1) & (hour12 <= 12), F.timestamp_add("HOUR", shift, us_iso)
    )
    return F.when(t.rlike(ISO_TIME), iso_ts).when(t.rlike(US_TIME), us_ts)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wallclock_as_instant(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as the TIMESTAMP instant with the same digits in UTC.

    Event-time watermarks need TIMESTAMP values; mapping through UTC keeps
    hour windows aligned to wall-clock hours whatever the session time zone.
    """
    micros = ((ts - _epoch_ntz()).cast("decimal(24,6)") * F.lit(1_000_000)).cast("long")
    return F.timestamp_micros(micros)


def instant_as_wallclock(ts: Column) -> Column:
    """Inverse of :func:`wallclock_as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
