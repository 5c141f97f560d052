"""Backfilled history under old codes, declared datasets, and the odd values of cleaning jobs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerline.operators.keyed import open_table
from ledgerline.functions.dates import parse_exchange_time
from ledgerline.plans import  loads, universes
from ledgerline.operators.schema import conform_record
from ledgerline.session import warehouse_for
from tests import tables as TB

D, T = dt.date, dt.datetime
OLD, NEW = "200000.SZ", "001001.SZ"


def renamed_company(spark, folder):
    """A company listed under an old code until 2024-06-28, with history under its new code only."""
    day = D(2024, 6, 28)
    return TB.write(spark, folder, {
        "listing_history": (TB.HISTORY_SCHEMA, [(day, "1", OLD), (D(2024, 7, 1), "1", NEW)]),
        "code_aliases": (TB.ALIASES_SCHEMA, [(OLD, NEW, "Name", None)]),
        "master_snapshots": (TB.MASTER_SCHEMA, [(D(2024, 7, 1), NEW, "1", "Name", 20240701, 0, "SZ")]),
        "landed_bars": (TB.BARS_SCHEMA, [TB.bar(1, NEW, "20240701", 1.0)]),
        "statements": (TB.STATEMENTS_SCHEMA, [
            (NEW, "income", "1", D(2024, 3, 31), D(2024, 3, 31), D(2024, 4, 30), None, "{}", 1),
            (NEW, "income", "1", D(2024, 6, 30), D(2024, 6, 30), D(2024, 8, 30), None, "{}", 2)]),
        "share_capital": (TB.SHARES_SCHEMA, [
            (NEW, D(2024, 1, 2), D(2024, 1, 5), None, 10.0, 5.0, ""), (NEW, None, D(2024, 2, 5), None, 11.0, 5.0, ""),
            (NEW, D(2024, 6, 1), D(2024, 6, 3), D(2024, 7, 3), 12.0, 5.0, ""), (NEW, D(2024, 7, 1), D(2024, 6, 3), None, 13.0, 5.0, "")]),
    })


def test_backfill_stores_what_was_public_and_grades_the_stored_tables(spark, scratch_dir):
    folder = renamed_company(spark, scratch_dir)
    before = {r.table_name: r.missing for r in universes.coverage_audit(spark, folder).collect()}
    assert before == {"bars": 0, "statements": 1, "share_capital": 1}
    for _ in range(2):  # a rerun adds nothing
        report = {r.table_name: r.asDict() for r in universes.backfill_missing_stocks(spark, folder).collect()}
        assert {name: (r["missing_before"], r["copied_rows"], r["missing_after"], r["grade"]) for name, r in report.items()} == {
            "bars": (0, 0, 0, "complete"), "statements": (1, 1, 0, "complete"), "share_capital": (1, 2, 0, "complete")}
    stored = open_table(spark, f"{warehouse_for(spark, folder)}/statements").filter(F.col("market_code") == OLD).collect()
    assert [(r.period, r.source_code) for r in stored] == [(D(2024, 3, 31), NEW)]
    # loads give the landed rows alone
    assert {r.market_code for r in loads.load_statements(spark, folder).collect()} == {NEW}
    assert loads.load_share_capital(spark, folder).count() == 4


def test_copies_are_found_once_and_then_stored(spark, scratch_dir):
    folder = renamed_company(spark, scratch_dir)
    seen = spark.sparkContext.accumulator(0)

    def passed(day):
        seen.add(1)
        return day

    own = loads.load_share_capital(spark, folder)
    copies = own.withColumns({"market_code": F.lit(OLD), "source_code": F.lit(NEW), "change_date": F.udf(passed, "date")("change_date")})
    stored = loads.upsert_copies(spark, folder, "share_capital", copies)
    assert stored.filter("source_code IS NOT NULL").count() == own.count() == seen.value


def test_capital_copies_need_both_dates_public(spark, scratch_dir):
    folder = renamed_company(spark, scratch_dir)
    for _ in range(2):
        rows = universes.backfill_predecessor_capital(spark, folder).collect()
        assert sorted((r.market_code, r.change_date, r.tot_share, r.source_code) for r in rows) == [
            (OLD, D(2024, 1, 5), 10.0, NEW), (OLD, D(2024, 2, 5), 11.0, NEW)]


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-05 09:30:60",), ("20240105093059",), ("20240105093060",)], "t string")
    read = [r[0] for r in rows.select(parse_exchange_time(F.col("t"), F.lit(None).cast("bigint"))).collect()]
    assert read == [None, T(2024, 1, 5, 9, 30, 59), None]


def test_header_names_match_in_any_case(spark):
    record = spark.createDataFrame([({"SYMBOL": "A", "security_name": "N"}, ["SYMBOL", "security_name"])], "record map<string,string>, header array<string>")
    for first in (True, False):
        cols = conform_record(F.col("record"), {"symbol": ["Symbol"], "name": ["Security Name"]}, F.col("header"), first)
        assert tuple(record.select(*cols).first()) == ("A", "N")


def test_backfill_takes_in_statements_delivered_later(spark, scratch_dir):
    folder = renamed_company(spark, scratch_dir)
    universes.backfill_predecessor_history(spark, folder)
    late = [(NEW, "balance", "1", D(2024, 3, 31), D(2024, 3, 31), D(2024, 4, 30), None, "{}", 9)]
    spark.createDataFrame(late, TB.STATEMENTS_SCHEMA).write.mode("append").parquet(f"{folder}/statements.parquet")
    universes.backfill_predecessor_history(spark, folder)
    stored = open_table(spark, f"{warehouse_for(spark, folder)}/statements")
    assert {(r.market_code, r.statement_type) for r in stored.collect()} == {(c, t) for c in (OLD, NEW) for t in ("income", "balance")}
