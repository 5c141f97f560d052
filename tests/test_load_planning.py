"""Plans for further loads on small built tables, and the archive of landed bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.keyed import open_table
from ledgerline.plans import coverage, loads
from ledgerline.sources import landed as L
from tests import tables as TB

D, T = dt.date, dt.datetime


def test_price_loads_start_after_what_is_stored(spark, scratch_dir):
    at = T(2024, 1, 5, 21, 20)  # a Friday, 16:20 in New York
    names = [("105.AAA", "Aaa Inc"), ("105.BBB.A", "Bbb Warrant"), ("105.BBB/A", "Bbb Class A"), ("105.CCC", "Ccc Depositary Shares"),
             ("105.DDD", "Ddd American Depositary Shares"), ("105.EEE", "Eee Unit Pfd")]
    rows = [(at, "primary", code, None, name, 1.0, 0.0, 0.0, 0.0) for code, name in names]
    rows += [(at, "fallback", None, "ZZZ", "Zzz", 1.0, 0.0, 0.0, 0.0), (T(2024, 1, 4, 21), "primary", "105.OLD", None, "Old", 1.0, 0.0, 0.0, 0.0)]
    panel = (1, ["AAA", "DDD"], "2024-01-05", *[[1.0, 2.0]] * 6, None, None, None, T(2024, 1, 6))
    folder = TB.write(spark, scratch_dir, {
        "us_spot_quotes": (TB.QUOTES_SCHEMA, rows),
        "us_price_panels": ("panel_seq bigint, symbols array<string>, day_text string, " + ", ".join(
            f"{c} array<double>" for c in ("open", "high", "low", "close", "adj_close", "volume", "dividends", "stock_splits", "capital_gains"))
            + ", received_at timestamp_ntz", [panel])})
    day, floor = D(2024, 1, 5), D(2010, 1, 1)
    assert {tuple(r) for r in coverage.plan_us_price_loads(spark, folder).collect()} == {
        ("AAA", day, D(2024, 1, 6), day, False), ("DDD", day, D(2024, 1, 6), day, False),
        ("BBB-A", None, floor, day, True), ("EEE", None, floor, day, True)}


def test_gaps_are_cut_into_windows_that_hold_missing_days(spark, scratch_dir):
    days = [D(2024, 1, 1) + dt.timedelta(n) for n in range(80)]
    open_days = [d for d in days if d.weekday() < 5 and not D(2024, 1, 8) <= d < D(2024, 1, 12)]
    folder = TB.write(spark, scratch_dir, {
        "trade_days": ("cal_date date, exchange string, is_open int", [(d, "SSE", int(d in open_days)) for d in days]),
        "listing_history": (TB.HISTORY_SCHEMA, [(d, "1", " a.sz") for d in open_days] + [(open_days[0], "E", "F.SZ")]),
        "landed_bars": (TB.BARS_SCHEMA, [TB.bar(1, "A.SZ", "20240103", 1.0), TB.bar(2, "A.SZ", "20240315", 1.0)])})
    windows = sorted(tuple(r) for r in coverage.plan_bar_gap_loads(spark, folder).collect())
    assert [w[:3] for w in windows] == [
        ("A.SZ", D(2024, 1, 1), D(2024, 1, 2)), ("A.SZ", D(2024, 1, 4), D(2024, 2, 2)), ("A.SZ", D(2024, 2, 3), D(2024, 3, 3)),
        ("A.SZ", D(2024, 3, 4), D(2024, 3, 14)), ("A.SZ", D(2024, 3, 18), D(2024, 3, 20 if D(2024, 3, 20) in open_days else 19))]
    assert sum(w[3] for w in windows) == len(open_days) - 2


def test_the_archive_keeps_every_row_and_only_grows(spark, scratch_dir):
    def land(*bars):
        spark.createDataFrame(list(bars), TB.BARS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landed_bars.parquet")

    def archived():
        return {r.month: r.rows_written for r in coverage.archive_landed_bars(spark, scratch_dir).collect()}

    land(TB.bar(1, " ", "20240105", 1.0), TB.bar(2, "A.SZ", "N/A", 1.0), TB.bar(3, "A.SZ", "20240105", 2.0))
    assert archived() == archived() == {"202401": 2, "unknown": 1}
    files = set(open_table(spark, coverage.archive_path(spark, scratch_dir)).inputFiles())
    land(TB.bar(4, "A.SZ", "20240105", 3.0), TB.bar(5, "A.SZ", "20240205", 4.0))
    assert archived() == {"202401": 3, "202402": 1, "unknown": 1}
    archive = open_table(spark, coverage.archive_path(spark, scratch_dir))
    assert files < set(archive.inputFiles())
    landed = L.read_table(spark, scratch_dir, "landed_bars")
    assert archive.select(*landed.columns).exceptAll(landed).isEmpty()
    assert set(L.curated_bars(archive.drop("month")).collect()) == set(loads.load_bars(spark, scratch_dir).collect())


def test_a_span_is_listed_in_every_quarter_it_touches(spark):
    spans = spark.createDataFrame([("A", D(2023, 12, 31), D(2024, 4, 1)), ("B", None, D(2023, 12, 30)), ("C", D(2024, 6, 30), None),
                                   ("D", D(2024, 5, 1), D(2024, 2, 1))], "market_code string, list_date date, delist_date date")
    got = coverage.listed_by_quarter(spans, D(2023, 10, 1), D(2024, 6, 30)).groupBy("market_code").agg(F.sort_array(F.collect_list("quarter_end")))
    q = [D(2023, 12, 31), D(2024, 3, 31), D(2024, 6, 30)]
    assert {tuple(map(str, r)) for r in got.collect()} == {tuple(map(str, r)) for r in (("A", q), ("B", q[:1]), ("C", q[2:]))}
