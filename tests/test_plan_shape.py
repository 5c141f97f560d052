"""Physical plans: no Python evaluation, no Cartesian products, filters and pruning reach the scan."""

from __future__ import annotations

import tempfile

import pytest

from ledgerline.plans import incremental, reads, universes, wide
from ledgerline.sources import landed as L

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    ("daily_close_with_adjustment", wide.daily_close_with_adjustment),
    ("wide_table", lambda s, d: wide.wide_table(*wide._inputs(s, d))),
    ("adjust_prices", reads.adjust_prices),
    ("fill_missing_bars", reads.fill_missing_bars),
    ("query_bars", reads.query_bars),
    ("coverage_audit", universes.coverage_audit),
    ("select_after_cursor", incremental.select_after_cursor),
    ("pending_periods", incremental.pending_periods),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_or_cartesian_nodes(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_period_filter_and_pruning_reach_scan(spark, sf001):
    plan = _plan(L.daily_bars(spark, sf001).select("code", "trade_date", "close"))
    assert "PushedFilters: [IsNotNull(period), EqualTo(period,1d)]" in plan
    assert "ReadSchema: struct<ingest_seq:bigint,code:string,period:string,time_text:string,time_ms:bigint,close:double>" in plan


def test_dedupe_is_group_limited(spark, sf001):
    assert "WindowGroupLimit" in _plan(L.bars(spark, sf001))


def test_landed_rows_are_dealt_out_only_where_asked(spark, sf001):
    assert "Exchange" not in _plan(L.read_landed_bars(spark, sf001))
    spark.conf.set(L.LANDED_PARTITIONS_CONF, "5")
    try:
        assert L.read_landed_bars(spark, sf001).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(L.LANDED_PARTITIONS_CONF)


def test_wide_table_reads_and_shuffles_the_bars_once(spark, sf001):
    bars = spark.createDataFrame(L.bars(spark, sf001, "1d").limit(50).collect(), L.bars(spark, sf001).schema)
    bars.write.parquet(path := f"{tempfile.mkdtemp(prefix='run-')}/bars")
    _, status, factors, shares = wide._inputs(spark, sf001)
    plan = _formatted(wide.wide_table(spark.read.parquet(path), status, factors, shares))
    assert plan.count(path) == 1
    # one exchange by code for all rows, and one each to reduce status, factors and shares to their keys
    # (status twice: once as read, once for the table)
    tree = plan[:plan.index("(1)\n")] if "(1)\n" in plan else plan
    assert "Join" not in tree and tree.count("Exchange") <= 8


def test_bar_read_is_a_pruned_scan_without_shuffle(spark, sf001):
    import datetime as dt

    df = reads.query_bars(spark, sf001, codes=["600000.SH", "000001.sz"], begin=dt.date(2024, 3, 1),
                          end=dt.date(2024, 4, 30))
    plan = _formatted(df)
    assert "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan
    assert "In(code, [000001.SZ,600000.SH])" in plan or "In(code, [600000.SH,000001.SZ])" in plan


def test_landed_parse_runs_once_behind_a_generator(spark, sf001):
    from pyspark.sql import functions as F

    parsed = L.bars(spark, sf001, "1m").filter(F.hour("trade_time") == 10)
    plan = _formatted(parsed)
    assert "Generate" in plan
    assert plan.count("try_make_timestamp_ntz") == 1


def test_bar_codes_and_times_are_parsed_below_the_generator(spark, sf001):
    plan = _formatted(L.bars(spark, sf001))
    generators = [line for line in plan.splitlines() if "inline(" in line]
    assert generators and not any("make_timestamp" in line or "translate" in line for line in generators)


def test_gaps_are_filled_while_bars_are_moved_once(spark, scratch_dir):
    import datetime as dt

    from ledgerline.operators.bars import fill_missing_bars

    day, path = dt.date, f"{scratch_dir}/daily"
    rows = [("a", day(2024, 1, 2), 1.0), ("a", day(2024, 1, 5), None), ("a", day(2024, 1, 9), 3.0), ("a", day(2024, 1, 9), 3.0),
            ("b", day(2024, 1, 6), 4.0)]
    prices = "close AS open, close AS high, close AS low, close, 5D AS volume, 6D AS amount"
    spark.createDataFrame(rows, "code string, trade_date date, close double").selectExpr(
        "code", "trade_date", *prices.split(", ")).write.parquet(path)
    calendar = spark.createDataFrame([(day(2024, 1, d),) for d in (2, 3, 4, 5, 8, 9, 10)], "cal_date date")
    filled = fill_missing_bars(spark.read.parquet(path), calendar)
    found = sorted((r["code"], r["trade_date"].day, r["open"], r["close"], r["volume"], r["is_filled"]) for r in filled.collect())
    assert found == [("a", 2, 1.0, 1.0, 5.0, False), ("a", 3, 1.0, 1.0, 0.0, True), ("a", 4, 1.0, 1.0, 0.0, True),
                     ("a", 5, None, None, 5.0, False), ("a", 8, None, None, 0.0, True), ("a", 9, 3.0, 3.0, 5.0, False),
                     ("a", 9, 3.0, 3.0, 5.0, False), ("b", 6, 4.0, 4.0, 5.0, False)]
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and plan.count("Window") == 1


def _formatted(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
