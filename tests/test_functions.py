"""Per-value rules as column expressions, on hand-built values including junk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import casting as C
from ledgerline.functions import codes as K
from ledgerline.functions import dates as D


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_canonical_codes(spark):
    cases = {"sh.600123": "600123.SH", " 600123.sh\t": "600123.SH", "SZ.000001": "000001.SZ",
             "bj.920000": "920000.BJ", "abc": "ABC", "": None, "  ": None, None: None}
    for raw, want in cases.items():
        assert one(spark, K.canonical_cn_code, raw) == want, raw


def test_vendor_form(spark):
    assert one(spark, K.vendor_cn_code, "600123.SH") == "sh.600123"
    assert one(spark, K.vendor_cn_code, "ABC") is None


def test_us_symbols(spark):
    assert one(spark, K.us_market, "105.F") == "105"
    assert one(spark, K.us_symbol, "105.F") == "F"
    assert one(spark, K.us_symbol, "brk.b") == "BRK-B"
    assert one(spark, K.us_symbol, "BRK/B") == "BRK-B"
    assert one(spark, K.us_market, "AAPL") is None


def test_exchange_time_forms(spark):
    rows = [("20240105", None), ("202401051031", None), ("20240105103159123", None), ("2024-01-05", None),
            ("2024-01-05 10:31:00", None), ("2024-13-45", None), ("N/A", None), ("0", None), ("", None),
            (None, 1704421860000)]
    df = spark.createDataFrame(rows, "t string, ms bigint").select(D.parse_exchange_time(F.col("t"), F.col("ms")).alias("r"))
    got = [r["r"] for r in df.collect()]
    T = dt.datetime
    assert got == [T(2024, 1, 5), T(2024, 1, 5, 10, 31), T(2024, 1, 5, 10, 31, 59, 123000), T(2024, 1, 5),
                   T(2024, 1, 5, 10, 31), None, None, None, None, T(2024, 1, 5, 10, 31)]


def test_yyyymmdd_and_cursor_text(spark):
    assert one(spark, D.yyyymmdd_to_date, 20240131, "v int") == dt.date(2024, 1, 31)
    assert one(spark, D.yyyymmdd_to_date, 0, "v int") is None
    assert one(spark, D.yyyymmdd_to_date, 20240231, "v int") is None
    assert one(spark, D.cursor_text, "2024-12") == "202412"
    assert one(spark, D.cursor_text, "2024") == "2024"
    assert one(spark, D.cursor_text, "20240131xx") == "20240131"


def test_business_date_cutoff(spark):
    # Friday 2025-01-10: 18:29 Shanghai is before the cutoff, 18:30 is at it; Sunday rolls back to Friday
    cases = {dt.datetime(2025, 1, 10, 10, 29): dt.date(2025, 1, 9), dt.datetime(2025, 1, 10, 10, 30): dt.date(2025, 1, 10),
             dt.datetime(2025, 1, 12, 12, 0): dt.date(2025, 1, 10), dt.datetime(2025, 1, 13, 1, 0): dt.date(2025, 1, 10)}
    for ts, want in cases.items():
        assert one(spark, D.business_date, ts, "v timestamp_ntz") == want, ts
    assert one(spark, D.next_weekday_after, dt.date(2025, 1, 10), "v date") == dt.date(2025, 1, 13)


def test_casts(spark):
    assert one(spark, C.to_double, " 3.5 ") == 3.5
    assert one(spark, C.to_double, "NaN") is None
    assert one(spark, C.to_double, "junk") is None
    assert one(spark, C.to_long_truncating, "3.7") == 3
    assert one(spark, C.to_long_truncating, "9007199254740993") == 9007199254740993
    assert one(spark, C.flag_to_bool, "1") is True
    assert one(spark, C.flag_to_bool, " 0 ") is False
    assert one(spark, C.flag_to_bool, "") is None
    assert one(spark, C.truthy, "Yes") is True


def test_double_text(spark):
    for value, want in [(10.0, "10.0"), (1e7, "10000000.0"), (12345678.9, "12345678.9"), (0.0001, "0.0001"),
                        (-2.5e-4, "-0.00025"), (float("nan"), ""), (None, ""), (3.14, "3.14")]:
        assert one(spark, C.double_text, value, "v double") == want, value
