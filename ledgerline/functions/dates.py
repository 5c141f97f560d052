"""Dates and exchange times.

Exchange time is Shanghai local time and is kept as ``timestamp_ntz``; audit
times are UTC instants. Conversions below are arithmetic on ``timestamp_ntz``
or go through ``convert_timezone``, so they do not depend on the session
time zone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.codes import trim_ws

EXCHANGE_TZ = "Asia/Shanghai"
NEW_YORK_TZ = "America/New_York"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Null key parts compare equal to this sentinel date.
NULL_DATE_SENTINEL = "1970-01-01"


def _int(col: Column) -> Column:
    return col.cast("int")


def utc_ntz(ts: Column) -> Column:
    """A UTC ``timestamp`` instant as UTC wall-clock ``timestamp_ntz`` (session-zone independent)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH_NTZ))


def utc_wallclock(df, name: str) -> Column:
    """Column ``name`` of ``df`` as UTC wall-clock ``timestamp_ntz``.

    Landed audit times may be stored as instants (``timestamp``) or as UTC
    wall-clock values (``timestamp_ntz``); both come out as the latter.
    """
    dtype = dict(df.dtypes)[name]
    return utc_ntz(F.col(name)) if dtype == "timestamp" else F.col(name)


def ntz_lit(value) -> Column:
    """A Python datetime as a ``timestamp_ntz`` literal, independent of the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_ms_to_exchange(ms: Column, tz: str = EXCHANGE_TZ) -> Column:
    """Epoch milliseconds (UTC) shown as exchange wall-clock time."""
    utc = F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_to_zone_ntz(ts_utc: Column, tz: str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` as wall-clock time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts_utc)


# Accepted bar-time texts after trimming, with every digit written as ``d``:
# day, minute, second and millisecond digit runs, then the dashed day and
# dashed second forms.
TIME_SHAPES = ("dddddddd", "dddddddddddd", "dddddddddddddd", "ddddddddddddddddd",
               "dddd-dd-dd", "dddd-dd-dd dd:dd:dd")


def parse_digits_time(digits: Column) -> Column:
    """8, 12, 14 or 17 digits (day, minute, second, millisecond) to ``timestamp_ntz``; else null."""
    return _time_from_digits(F.when(F.translate(digits, "0123456789", "dddddddddd").isin(*TIME_SHAPES[:4]), digits))


def _time_from_digits(digits: Column) -> Column:
    """Checked digit text to ``timestamp_ntz``: right-padded to 17 digits, each
    field is a fixed substring (no regex, no date-format parser)."""
    p = F.rpad(digits, 17, "0")

    def part(start: int, width: int) -> Column:
        return _int(F.substring(p, start, width))

    # Spark would carry second 60 into the next minute; here it is no time at all.
    sec = F.when(part(13, 2) < 60, (part(13, 5).cast("decimal(10,3)") / F.lit(1000)).cast("decimal(8,6)"))
    return F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), sec)


def parse_exchange_time(text: Column, ms: Column) -> Column:
    """Landed bar time as exchange-local ``timestamp_ntz``.

    Text forms: all digits of length 8/12/14/17, ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss``. A null text falls back to epoch milliseconds.
    Junk text (including blank) gives null, never the epoch fallback.

    The form is recognized by the text's shape (each digit mapped to ``d``
    with ``translate``) and the fields are read arithmetically, so the whole
    expression is a few character scans per row with no regex: it stays cheap
    even where the optimizer copies it into a pushed-down filter.
    """
    t = trim_ws(text)
    ok = F.translate(t, "0123456789", "dddddddddd").isin(*TIME_SHAPES)
    parsed = _time_from_digits(F.when(ok, F.translate(t, "-: ", "")))
    return F.coalesce(parsed, F.when(text.isNull(), epoch_ms_to_exchange(ms)))


def yyyymmdd_to_date(col: Column) -> Column:
    """``yyyyMMdd`` integer or text to a date; 0, null, wrong length or invalid gives null."""
    digits = F.regexp_replace(col.cast("string"), r"[^0-9]", "")
    return F.when(
        F.length(digits) == 8,
        F.try_make_timestamp_ntz(
            _int(F.substring(digits, 1, 4)), _int(F.substring(digits, 5, 2)), _int(F.substring(digits, 7, 2)),
            F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"),
        ).cast("date"),
    )


def cursor_text(col: Column) -> Column:
    """Digits of a cursor, keeping the first 8, 6 or 4 available (8 when at least 8)."""
    digits = F.regexp_replace(col.cast("string"), r"[^0-9]", "")
    n = F.length(digits)
    return (F.when(n >= 8, F.substring(digits, 1, 8))
            .when(n >= 6, F.substring(digits, 1, 6))
            .when(n >= 4, F.substring(digits, 1, 4)))


def date_to_int(col: Column) -> Column:
    """A date as a ``yyyyMMdd`` integer."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def month_key(col: Column) -> Column:
    """``yyyyMM`` integer of a date, the monthly partition value."""
    return (F.year(col) * 100 + F.month(col)).cast("int")


def is_weekday(d: Column) -> Column:
    # weekday(): 0 = Monday .. 6 = Sunday
    return F.weekday(d) < 5


def previous_weekday_on_or_before(d: Column) -> Column:
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_sub(d, 2)).otherwise(d)


def next_weekday_after(d: Column) -> Column:
    wd = F.weekday(d)
    return F.when(wd == 4, F.date_add(d, 3)).when(wd == 5, F.date_add(d, 2)).otherwise(F.date_add(d, 1))


def previous_weekday_before(d: Column) -> Column:
    return previous_weekday_on_or_before(F.date_sub(d, 1))


def business_date(ts_utc: Column, tz: str = EXCHANGE_TZ, cutoff_hhmm: int = 1830) -> Column:
    """The last completed weekday at a UTC wall-clock time, by the market's evening cutoff.

    That day if it is a weekday at or after the cutoff in local time, else the
    previous weekday. Holidays are not considered.
    """
    local = utc_to_zone_ntz(ts_utc, tz)
    day = F.to_date(local)
    hhmm = F.hour(local) * 100 + F.minute(local)
    return F.when(is_weekday(day) & (hhmm >= cutoff_hhmm), day).otherwise(previous_weekday_before(day))


def date_or_sentinel(col: Column) -> Column:
    """Key expression for a nullable date part: null and 1970-01-01 are one key."""
    return F.coalesce(col, F.lit(NULL_DATE_SENTINEL).cast("date"))


def within(day: Column, begin: dt.date | None, end: dt.date | None) -> Column:
    """``day`` lies in ``[begin, end]``; a bound that is none is open, and without bounds every row passes."""
    bounds = [day >= F.lit(begin)] if begin is not None else []
    bounds += [day <= F.lit(end)] if end is not None else []
    return reduce(Column.__and__, bounds, F.lit(True))
