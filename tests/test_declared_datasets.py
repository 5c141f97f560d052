"""Declared loads, declared wide tables, values in force at a minute, and bad values. All responses are made up."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json

import pytest

from ledgerline.operators.asof import Changes, asof_join_all, asof_join_by_month
from ledgerline.operators.keyed import open_table
from ledgerline.plans import declared_wide, response_datasets, vendor, wide
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L
from tests import tables as TB
from tests.test_plan_shape import _formatted

D, T = dt.date, dt.datetime

SAME_ROWS = {"earnings": vendor.load_earnings_calendar, "insiders": vendor.load_insider_transactions,
             "us_master": vendor.industry_membership, "holders": vendor.normalize_holders, "top_holdings": vendor.concept_membership}


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.mark.parametrize("dataset", response_datasets.DATASETS, ids=lambda d: d.kind)
def test_declared_tables_equal_those_of_the_single_loads(spark, sf001, dataset):
    single = SAME_ROWS[dataset.kind](spark, sf001)
    assert rows(response_datasets.load_responses(spark, sf001, dataset).select(*single.columns)) == rows(single)


def test_a_further_dataset_needs_only_its_declaration(spark, scratch_dir):
    Value = response_datasets.Value
    ratings = response_datasets.ResponseDataset(
        "ratings", "ratings", asked=(Value("symbol", "symbol", ("symbol",)),),
        fields=(Value("rated_on", "date", ("Rated", "rated_on")), Value("grade", "text", ("Grade",))),
        key=("symbol", "rated_on"), dated="rated_on", required=("grade",))

    def land(number, data):
        body = json.dumps({"success": True, "data": data})
        spark.createDataFrame([(number, "ratings", '{"symbol": "ab.b", "codes": ["x"]}', T(2024, 1, 5), True, body)], TB.RAW_SCHEMA).write.mode(
            "append").parquet(f"{scratch_dir}/vendor_payloads.parquet")

    land(1, [{"Rated": "2024-01-05", "Grade": "A"}, {"rated_on": "2024-02-01", "Grade": " B "}, {"Grade": ""}, None])
    land(2, [{"Rated": "2024-01-05", "Grade": "C"}, {"Grade": "no day"}])
    for _ in range(2):
        report = response_datasets.load_response_datasets(spark, scratch_dir, [ratings]).collect()
        assert [tuple(row) for row in report] == [("ratings", 5, 1, 3, 1, D(2024, 1, 5), D(2024, 2, 1))]
    land(3, [{"Rated": "2024-01-05", "Grade": "D"}, {"Grade": "later"}])
    assert {tuple(row) for row in response_datasets.load_responses(spark, scratch_dir, ratings).collect()} == {
        ("AB-B", D(2024, 1, 5), "D"), ("AB-B", D(2024, 2, 1), "B"), ("AB-B", None, "later")}
    rejected = open_table(spark, f"{warehouse_for(spark, scratch_dir)}/ratings_rejected").collect()
    assert [row.reason for row in rejected] == ["no valid grade"]


def test_values_in_force_are_the_same_month_by_month(spark):
    left = spark.createDataFrame([(code, D(2024, m, d), n) for code in ("A", "B", None) for m in (1, 2, 5) for d in (1, 15, 28) for n in (1, 2)],
                                 "code string, day date, n int")
    log = spark.createDataFrame([("A", D(2023, 6, 1), 1.0), ("A", D(2024, 1, 15), None), ("A", D(2024, 4, 2), 4.0), ("A", D(2024, 5, 28), 5.0),
                                 ("A", D(2024, 9, 1), 9.0), ("B", D(2024, 2, 1), 2.0)], "code string, since date, v double")
    changes = [Changes(log, "since", ["v"], matched_col="found")]
    assert rows(asof_join_by_month(left, changes, ["code"], "day")) == rows(asof_join_all(left, changes, ["code"], "day"))
    assert asof_join_by_month(left.limit(0), changes, ["code"], "day").count() == 0


def test_no_task_of_the_minute_join_holds_a_whole_code(spark, sf001):
    factors = L.adj_factors(spark, sf001)
    minutes = L.bars(spark, sf001, "1m")
    plan = wide.minute_wide_table(minutes, L.bars(spark, sf001, "1d"), factors, L.share_capital(spark, sf001))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(code" in text and any("_month" in part.split(")")[0] for part in text.split("hashpartitioning(code")[1:])


@pytest.fixture()
def listed(spark, scratch_dir):
    return TB.write(spark, scratch_dir, {
        "landed_bars": (TB.BARS_SCHEMA, [TB.bar(1, "A.SZ", "20240105", 2.0), TB.bar(2, "B.SZ", "20240105", 3.0, source="feed_b"),
                                         TB.bar(3, "A.SZ", "20240205", 4.0, source="feed_c")]),
        "adj_factors": (TB.FACTORS_SCHEMA, [("A.SZ", D(2024, 2, 1), 2.0, 1, T(2024, 2, 1))]),
        "master_snapshots": (TB.MASTER_SCHEMA, [(D(2024, 1, 31), "a.sz ", "1", "Old", 20240101, 0, "SZ"),
                                                (D(2024, 1, 31), "A.SZ", "1", "Two", None, 0, "SZ"), (D(2024, 3, 1), "A.SZ", "1", "Late", 20240101, 0, "SZ")])})


def test_a_wide_table_follows_its_declaration(spark, listed):
    wanted = [("A.SZ", D(2024, 1, 5), 2.0, 2.0, None, None), ("A.SZ", D(2024, 2, 5), 4.0, 8.0, "Two", None)]
    assert rows(declared_wide.build_declared_wide_table(spark, listed)) == wanted
    closes = declared_wide.WideTable("closes", "daily_bars", {"code": "code", "trade_date": "trade_date", "twice": "close * 2"},
                                     filters=(("source", "=", "feed_b"),))
    assert rows(declared_wide.build_wide_table(spark, listed, closes)) == [("B.SZ", D(2024, 1, 5), 6.0)]
    assert declared_wide.build_wide_table(spark, listed, closes, codes=["a.sz"]).count() == 0
    changed = dataclasses.replace(closes, fields={"code": "code", "trade_date": "trade_date"}, filters=())
    assert declared_wide.build_wide_table(spark, listed, changed).count() == 3
    actions = [row.action for row in spark.read.json(f"{warehouse_for(spark, listed)}/closes._state").orderBy("recorded_at").collect()]
    assert actions == ["create_and_sync", "rebuild", "rebuild"]
    with pytest.raises(ValueError):
        declared_wide.build_wide_table(spark, listed, dataclasses.replace(closes, name="bars"))


def test_a_wide_table_in_memory_is_replaced_and_released(spark, listed):
    table = declared_wide.NAMED_BARS
    held = declared_wide.hold_in_memory(spark, listed, table)
    assert held.count() == 2 and declared_wide.hold_in_memory(spark, listed, table).count() == 2
    assert declared_wide.hold_in_memory(spark, listed, dataclasses.replace(table, filters=())).count() == 3
    assert len([t for t in spark.catalog.listTables() if t.name.startswith(table.name)]) == 1
    assert declared_wide.release(spark, table.name) and not declared_wide.release(spark, table.name)


def test_codes_reach_the_scan_of_the_bars(spark, sf001):
    table = declared_wide.NAMED_BARS
    sources = {name: declared_wide.SOURCES[name](spark, sf001) for name in ("daily_bars", "adj_factors", "master_rows")}
    plan = _formatted(declared_wide.plan_wide_table(table, sources, ["600000.sh"]))
    assert "EqualTo(code,600000.SH)" in plan and "In(source, [feed_a,feed_c])" in plan
