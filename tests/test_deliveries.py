"""Everything delivered is read: later files, failed loads and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import keyed
from ledgerline.plans import audits, incremental, loads, reads
from ledgerline.sources import landed as L
from tests import tables as TB

D, T = dt.date, dt.datetime


def deliver(spark, folder, *bars):
    """One more landed bar file."""
    spark.createDataFrame(list(bars), TB.BARS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landed_bars.parquet")


def scopes(spark, folder):
    return {(r["scope_key"], r["status"], r["row_count"], r["start_date"], r["end_date"], r["checkpoint_date"])
            for r in loads.record_load_results(spark, folder).collect()}


FIRST = [TB.bar(1, "600001.SH", "20240105", 1.0), TB.bar(2, "600001.SH", "20240108", 2.0), TB.bar(3, " ", "20240108", 2.0)]
LATER = [TB.bar(4, "600001.SH", "20240308", 3.0), TB.bar(5, "600002.SH", "20240308", 4.0), TB.bar(6, "600001.SH", "20240108", 2.5)]


def test_a_second_delivery_is_read_like_a_fresh_load(spark, scratch_dir):
    folder, fresh = f"{scratch_dir}/a", f"{scratch_dir}/b"
    deliver(spark, folder, *FIRST)
    assert scopes(spark, folder) == {("code=600001.SH|period=1d", "success", 2, D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 8))}
    assert reads.query_bars(spark, folder, period="1d").count() == 2
    deliver(spark, folder, *LATER)
    deliver(spark, fresh, *FIRST, *LATER)
    for job in (loads.load_bars, reads.coverage_profile, reads.stored_codes, incremental.key_cursors):
        assert set(job(spark, folder).collect()) == set(job(spark, fresh).collect()), job
    assert scopes(spark, folder) == scopes(spark, fresh)
    assert ("code=600001.SH|period=1d", "success", 3, D(2024, 1, 5), D(2024, 3, 8), D(2024, 3, 8)) in scopes(spark, folder)


def test_only_new_files_are_loaded_and_logged(spark, scratch_dir):
    deliver(spark, scratch_dir, *FIRST)
    loads.load_bars(spark, scratch_dir)
    log = f"{loads._paths(spark, scratch_dir)['load_log']}"
    before = spark.read.parquet(log).count()
    loads.load_bars(spark, scratch_dir)
    assert spark.read.parquet(log).count() == before
    deliver(spark, scratch_dir, LATER[1])
    loads.load_bars(spark, scratch_dir)
    added = spark.read.parquet(log).orderBy("finished_at").collect()[before:]
    assert [row["scope_key"] for row in added] == ["code=600002.SH|period=1d"]
    rejects = spark.read.parquet(loads._paths(spark, scratch_dir)["load_rejects"]).collect()
    assert [(row["drop_reason"], row["rows"]) for row in rejects] == [("blank_code", 1)]


def test_a_read_with_nothing_new_scans_no_landed_row(spark, scratch_dir, monkeypatch):
    deliver(spark, scratch_dir, *FIRST)
    earlier = reads.query_bars(spark, scratch_dir, period="1d")
    rows = earlier.collect()
    monkeypatch.setattr(L, "parse_bars", lambda *_: pytest.fail("landed bars are read again"))
    again = reads.query_bars(spark, scratch_dir, period="1d")
    assert again.collect() == rows and not any("landed_bars" in file for file in again.inputFiles())
    monkeypatch.undo()
    deliver(spark, scratch_dir, *LATER)
    assert reads.query_bars(spark, scratch_dir, period="1d").count() > len(rows)
    assert earlier.collect() == rows  # a result taken before the load


def test_keyed_loads_write_once_for_each_delivery(spark, scratch_dir):
    day = D(2024, 1, 5)
    TB.write(spark, scratch_dir, {"adj_factors": (TB.FACTORS_SCHEMA, [("A.SZ", day, 1.0, 1, T(2024, 1, 6))])})
    path = loads._paths(spark, scratch_dir)["adj_factors"]
    loads.load_adj_factors(spark, scratch_dir)
    folders = keyed.current_folders(spark, path)
    assert loads.load_adj_factors(spark, scratch_dir).count() == 1 and keyed.current_folders(spark, path) == folders
    spark.createDataFrame([("A.SZ", D(2024, 3, 1), 2.0, 2, T(2024, 3, 2)), ("A.SZ", day, 3.0, 3, T(2024, 3, 2))], TB.FACTORS_SCHEMA).write.mode(
        "append").parquet(f"{scratch_dir}/adj_factors.parquet")
    assert {(r.trade_date, r.factor_value) for r in loads.load_adj_factors(spark, scratch_dir).collect()} == {(day, 3.0), (D(2024, 3, 1), 2.0)}


def test_no_valid_bar_gives_an_empty_table(spark, scratch_dir):
    deliver(spark, scratch_dir, FIRST[2])
    assert loads.load_bars(spark, scratch_dir).count() == 0
    assert loads.record_load_results(spark, scratch_dir).count() == 0


def test_freshness_follows_the_stored_table(spark, scratch_dir):
    day = D(2024, 1, 5)
    TB.write(spark, scratch_dir, {
        "adj_factors": (TB.FACTORS_SCHEMA, [("A.SZ", day, 1.0, 1, T(2024, 1, 6))]), "status_daily": (TB.STATUS_SCHEMA, []),
        "statements": (TB.STATEMENTS_SCHEMA, []), "share_capital": (TB.SHARES_SCHEMA, []), "listing_history": (TB.HISTORY_SCHEMA, [])})

    def bars_row():
        return next((r["latest_date"], r["state"]) for r in audits.table_freshness(spark, scratch_dir).collect() if r["table_name"] == "bars")

    deliver(spark, scratch_dir, FIRST[0])
    assert bars_row() == (day, "ready")
    deliver(spark, scratch_dir, LATER[0])
    assert bars_row() == bars_row() == (D(2024, 3, 8), "ready")


def test_a_first_load_parses_each_row_once_and_counts_dropped_ones(spark, scratch_dir):
    rows = [*FIRST, TB.bar(4, "600001.SH", "20240230", 1.0), TB.bar(5, None, "N/A", 1.0), TB.bar(6, "600001.SH", "20240108", 3.0)]
    seen = spark.sparkContext.accumulator(0)

    def passed(period):
        seen.add(1)
        return period

    landed = spark.createDataFrame(rows, TB.BARS_SCHEMA).withColumn("period", F.udf(passed, "string")("period"))
    loads.merge_bars(spark, scratch_dir, L.parse_bars(landed), f"{scratch_dir}/table")
    assert seen.value == len(rows)
    stored = keyed.open_table(spark, f"{scratch_dir}/table")
    assert stored.columns == list(L.BAR_COLUMNS)
    assert {(r["trade_date"], r["close"]) for r in stored.collect()} == {(D(2024, 1, 5), 1.0), (D(2024, 1, 8), 3.0)}
    rejects = spark.read.parquet(loads._paths(spark, scratch_dir)["load_rejects"]).collect()
    assert {(r["drop_reason"], r["rows"]) for r in rejects} == {("blank_code", 2), ("invalid_time", 1)}


@pytest.mark.parametrize("rows", [[], [TB.bar(1, " ", "20240108", 2.0)]])
def test_a_load_without_valid_rows_begins_no_table(spark, scratch_dir, rows):
    loads.merge_bars(spark, scratch_dir, L.parse_bars(spark.createDataFrame(rows, TB.BARS_SCHEMA)), f"{scratch_dir}/table")
    assert not keyed.table_exists(spark, f"{scratch_dir}/table")


def after_cursors(spark, folder, target, *bars):
    landed = spark.createDataFrame(list(bars), TB.BARS_SCHEMA)
    return {(r["code"], r["trade_date"], r["close"]) for r in incremental.load_bars_after_cursors(spark, folder, landed, target).collect()}


def test_increments_follow_the_cursor_and_survive_a_failed_write(spark, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/table"
    loads.merge_bars(spark, scratch_dir, L.parse_bars(spark.createDataFrame(FIRST, TB.BARS_SCHEMA)), target)
    new = [*LATER, TB.bar(7, "600001.SH", "20240206", 6.0), TB.bar(8, "600003.SH", "20231201", 7.0)]
    # the correction of January 8 lies on the cursor day and is not loaded
    wanted = {("600001.SH", D(2024, 1, 5), 1.0), ("600001.SH", D(2024, 1, 8), 2.0), ("600001.SH", D(2024, 3, 8), 3.0),
              ("600002.SH", D(2024, 3, 8), 4.0), ("600001.SH", D(2024, 2, 6), 6.0), ("600003.SH", D(2023, 12, 1), 7.0)}
    create = keyed._create_text

    def stop_at_the_cursors(spark_, path, text):
        if "_cursors/" in path:
            raise KeyboardInterrupt
        create(spark_, path, text)

    monkeypatch.setattr(keyed, "_create_text", stop_at_the_cursors)
    with pytest.raises(KeyboardInterrupt):
        after_cursors(spark, scratch_dir, target, *new)
    monkeypatch.setattr(keyed, "_create_text", create)
    assert after_cursors(spark, scratch_dir, target, *new) == wanted
    assert after_cursors(spark, scratch_dir, target, *new) == wanted
