"""Jobs on small landed folders built by the tests, with the boundary cases of each rule."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.keyed import open_table
from ledgerline.plans import incremental, universes, wide
from ledgerline.sources import landed as L
from ledgerline.sources.listings import classify
from ledgerline.streaming.ingest import run_bar_stream
from tests import tables as TB

D, T = dt.date, dt.datetime


def test_statement_window_400_days(spark, scratch_dir):
    # cursor 2026-06-30: a report 400 days earlier is inside the window, 401 days outside
    cursor = D(2026, 6, 30)
    rows = [("600000.SH", "income", "1", None, cursor, D(2026, 8, 1), None, "{}", 1),
            ("600000.SH", "income", "1", None, cursor - dt.timedelta(days=400), D(2025, 8, 1), None, "{}", 2),
            ("600000.SH", "income", "1", None, cursor - dt.timedelta(days=401), D(2025, 8, 1), None, "{}", 3)]
    folder = TB.write(spark, scratch_dir, {"statements": (TB.STATEMENTS_SCHEMA, rows)})
    got = incremental.select_with_revisions(spark, folder, begin=D(2010, 1, 1), end=D(2030, 1, 1))
    assert sorted(r["period"] for r in got.collect()) == [cursor - dt.timedelta(days=400), cursor]
    assert {r["start_date"] for r in got.collect()} == {cursor - dt.timedelta(days=400)}
    forced = incremental.select_with_revisions(spark, folder, begin=D(2010, 1, 1), end=D(2030, 1, 1), force=True)
    assert forced.count() == 3


def test_factor_window_resume(spark, scratch_dir):
    rows = [("A.SZ", D(2024, 1, 5), 1.0, 1, T(2024, 1, 6)), ("B.SZ", D(2024, 1, 2), 1.0, 2, T(2024, 1, 6))]
    folder = TB.write(spark, scratch_dir, {"adj_factors": (TB.FACTORS_SCHEMA, rows)})
    resumed = incremental.select_from_cursor(spark, folder, begin=D(2024, 1, 1), end=D(2024, 1, 5), resume=True)
    assert [(r["code"], r["start_date"]) for r in resumed.collect()] == [("B.SZ", D(2024, 1, 2))]
    plain = incremental.select_from_cursor(spark, folder, begin=D(2024, 1, 1), end=D(2024, 1, 5), resume=False)
    assert plain.count() == 2


def test_default_windows_follow_the_tables(spark, scratch_dir):
    late = D(2031, 3, 31)
    folder = TB.write(spark, scratch_dir, {
        "adj_factors": (TB.FACTORS_SCHEMA, [("A.SZ", late, 1.0, 1, T(2031, 4, 1))]),
        "statements": (TB.STATEMENTS_SCHEMA, [("600000.SH", "income", "1", None, late, late, None, "{}", 1)]),
        "trade_days": ("cal_date date, is_open int", [(late, 1), (D(2031, 4, 1), 1)])})
    assert [r["start_date"] for r in incremental.select_from_cursor(spark, folder).collect()] == [late]
    assert incremental.select_with_revisions(spark, folder).count() == 1
    assert [r["cal_date"] for r in universes.trading_calendar_days(spark, folder).collect()] == [late, D(2031, 4, 1)]


def test_previous_close_fallback_friday_monday(spark, scratch_dir):
    # closes 3.90 on Friday and 4.00 on Monday, only Monday requested, no status rows for the code
    bars = [TB.bar(1, "600001.SH", "20240105", 3.90), TB.bar(2, "600001.SH", "20240108", 4.00)]
    status = [(D(2024, 1, 8), "600002.SH", 1.0, 1.1, 0.9, 0.1, 0.1, "0", "0")]
    folder = TB.write(spark, scratch_dir, {"landed_bars": (TB.BARS_SCHEMA, bars),
                                           "status_daily": (TB.STATUS_SCHEMA, status)})
    from ledgerline.plans.reads import previous_close_fallback
    rows = previous_close_fallback(spark, folder, begin=D(2024, 1, 8), end=D(2024, 1, 8)).collect()
    assert [(r["trade_date"], r["preclose"], r["high_limited"]) for r in rows] == [(D(2024, 1, 8), 3.90, None)]


def _master(rows):
    return {"master_snapshots": (TB.MASTER_SCHEMA, rows)}


def test_successor_needs_exactly_one_match(spark, scratch_dir):
    snap = D(2024, 6, 3)
    rows = [(snap, "000001.SZ", "1", "Alpha ", 20100101, 20240101, "SZ"),   # delisted, one successor
            (snap, "000011.SZ", "1", "Alpha", 20240102, 0, "SZ"),
            (snap, "000002.SZ", "1", "Beta", 20100101, 20240101, "SZ"),     # delisted, two candidates
            (snap, "000012.SZ", "1", "Beta", 20240102, None, "SZ"),
            (snap, "000013.SZ", "1", "Beta", 20240102, None, "SZ")]
    folder = TB.write(spark, scratch_dir, _master(rows))
    got = [(r["old_code"], r["new_code"]) for r in universes.infer_successor_codes(spark, folder).collect()]
    assert got == [("000001.SZ", "000011.SZ")]


def test_backfill_copies_once(spark, scratch_dir):
    history = [(D(2025, 2, 14), "1", "200000.SZ"), (D(2025, 2, 14), "1", "001001.SZ")]
    aliases = [("200000.SZ", "001001.SZ", "Name", None)]
    st = [("001001.SZ", "income", "1", D(2024, 12, 31), D(2024, 12, 31), D(2025, 1, 30), None, "{}", 1),
          ("001001.SZ", "income", "1", D(2025, 3, 31), D(2025, 3, 31), D(2025, 4, 30), None, "{}", 2)]
    folder = TB.write(spark, scratch_dir, {"listing_history": (TB.HISTORY_SCHEMA, history),
                                           "code_aliases": (TB.ALIASES_SCHEMA, aliases),
                                           "statements": (TB.STATEMENTS_SCHEMA, st)})
    copies = universes.backfill_predecessor_history(spark, folder).collect()
    assert [(r["market_code"], r["period"], r["source_code"]) for r in copies] == [
        ("200000.SZ", D(2024, 12, 31), "001001.SZ")]
    again = universes.predecessor_copies(
        open_table(spark, _statements_path(spark, folder)), _aliases(spark, folder), L.listing_history(spark, folder))
    assert again.count() == 0


def _statements_path(spark, folder):
    from ledgerline.session import warehouse_for
    return f"{warehouse_for(spark, folder)}/statements"


def _aliases(spark, folder):
    from ledgerline.operators.universe import one_hop_aliases
    return one_hop_aliases(L.read_table(spark, folder, "code_aliases"), bare_suffix_from_old=False)


def test_canonicalize_is_one_hop(spark, scratch_dir):
    history = [(D(2024, 1, 2), "1", c) for c in ("A.SZ", "B.SZ", "C.SZ")]
    aliases = [("A.SZ", "B.SZ", "", None), ("B.SZ", "C.SZ", "", None), ("A.SZ", "B.SZ", "", None)]
    folder = TB.write(spark, scratch_dir, {"listing_history": (TB.HISTORY_SCHEMA, history),
                                           "code_aliases": (TB.ALIASES_SCHEMA, aliases)})
    got = {r["code"]: r["source_count"] for r in universes.canonicalize_codes(spark, folder).collect()}
    assert got == {"B.SZ": 1, "C.SZ": 2}


def test_historical_universe_never_empty(spark, scratch_dir):
    folder = TB.write(spark, scratch_dir, {"listing_history": (TB.HISTORY_SCHEMA, [(D(2020, 1, 2), "1", "A.SZ")])})
    with pytest.raises(universes.EmptyUniverseError):
        universes.historical_universe(spark, folder, begin=D(2024, 1, 1), end=D(2024, 1, 31))


def test_monthly_build_equals_one_shot(spark, sf001):
    one = wide.wide_table(*wide._inputs(spark, sf001)).select(*wide.BY_MONTH_COLUMNS)
    daily, status, factors, shares = wide._inputs(spark, sf001)
    months = [202401, 202402, 202403]
    parts = None
    for m in months:
        part = wide.wide_table_for_months(daily, status, factors, shares, [m]).select(*wide.BY_MONTH_COLUMNS)
        parts = part if parts is None else parts.unionByName(part)
    in_months = (F.year("trade_date") * 100 + F.month("trade_date")).isin(months)
    assert one.filter(in_months).exceptAll(parts).count() == 0
    assert parts.exceptAll(one.filter(in_months)).count() == 0


def test_materialize_actions_and_base_guard(spark, scratch_dir):
    df = spark.createDataFrame([("A", D(2024, 1, 2), 1.0)], "code string, trade_date date, close double")
    target = f"{scratch_dir}/wide"
    assert wide.materialize_wide_table(spark, df, target, "v1") == "create_and_sync"
    assert wide.materialize_wide_table(spark, df, target, "v1") == "sync"
    assert wide.materialize_wide_table(spark, df, target, "v2") == "rebuild"
    with pytest.raises(ValueError):
        wide.materialize_wide_table(spark, df, f"{scratch_dir}/base", "v1", base_paths=[f"{scratch_dir}/base"])


def test_stream_restart_and_replay_equal_batch(spark, scratch_dir, sf001):
    landed = L.read_table(spark, sf001, "landed_bars")
    src = f"{scratch_dir}/landed"
    # three landing files by batch number, streamed one file per trigger
    for i, cond in enumerate([F.col("batch_id") % 3 == 0, F.col("batch_id") % 3 == 1, F.col("batch_id") % 3 == 2]):
        landed.filter(cond).coalesce(1).write.parquet(f"{src}/part{i}")
    target, ckpt = f"{scratch_dir}/stream_bars", f"{scratch_dir}/ckpt"
    run_bar_stream(spark, f"{src}/part0", target, ckpt + "0")
    run_bar_stream(spark, f"{src}/part*", target, ckpt + "1", max_files_per_trigger=1)
    # a restart with the same checkpoint consumes nothing new
    run_bar_stream(spark, f"{src}/part*", target, ckpt + "1", max_files_per_trigger=1)
    got = open_table(spark, target).select(*L.BAR_COLUMNS)
    want = L.curated_bars(landed).select(*L.BAR_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _listing_body(header, rows, footer=True):
    lines = [header, *rows] + (["File Creation Time: 20240105|||||||"] if footer else [])
    return "\n".join(lines) + "\n"


def test_instrument_classes(spark):
    rows = [("153", "ABC", "Abc Inc"), ("105", "ABC-PA", "Abc Pfd"), ("105", "XYZW", "Xyz Warrants"),
            ("105", "XYZU", "Xyz Units"), ("105", "XYZR", "Xyz Rights"), ("105", "SPY", "Spdr ETF Trust"),
            ("105", "XYZW", "Xyz Common"), ("105", "ABC^B", "Abc")]
    df = spark.createDataFrame(rows, "m string, s string, n string")
    got = [r[0] for r in df.select(classify(F.col("m"), F.col("s"), F.col("n"))).collect()]
    assert got == ["pink", "preferred", "warrant", "unit", "right", "fund", "common", "preferred"]
