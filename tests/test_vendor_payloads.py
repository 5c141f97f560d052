"""Flattened vendor payloads on small made-up responses: repeats, nulls, missing fields and failed responses."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.operators.keyed import open_table
from ledgerline.plans import vendor
from ledgerline.sources import payloads as P
from tests import tables as TB

D, T = dt.date, dt.datetime


def responses(spark, *rows):
    """``(kind, request, data)`` as landed responses numbered from 1; without data the response failed."""
    landed = [(n, kind, json.dumps(request), T(2024, 1, 5), data is not None, json.dumps({"success": data is not None, "data": data}))
              for n, (kind, request, data) in enumerate(rows, 1)]
    return spark.createDataFrame(landed, TB.RAW_SCHEMA)


def got(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_level2_events_of_one_millisecond_stay_apart(spark):
    ms = 1704418200000  # 2024-01-05 09:30 in Shanghai
    order = {"time_ms": ms, "price": 1.5, "volume": 100, "entrust_no": 1, "entrust_direction": 2}
    trade = {"time_ms": ms, "price": 2, "volume": 10, "amount": 20.0, "trade_index": 7, "buy_no": 1, "sell_no": 2, "trade_flag": 1}
    raw = responses(spark,
                    ("orders", {"symbol": "sh.600001"}, {"items": [None, {"orders": [order, None, {**order, "entrust_no": 2}]}, {"symbol": "sz.000001"}]}),
                    ("orders", {"symbol": "sh.600001"}, {"items": [{"symbol": " 600001.sh", "orders": [{**order, "price": 1.6}, {**order, "price": 1.7}]}]}),
                    ("transactions", {"symbol": "sh.600001"}, {"items": [{"transactions": [trade]}]}),
                    ("orders", {"symbol": "sh.600002"}, None))
    at = T(2024, 1, 5, 9, 30)
    assert got(P.flatten_level2(raw)) == [
        ("order", "600001.SH", at, 1, 1.7, 100, None, None, None, 2, None),
        ("order", "600001.SH", at, 2, 1.5, 100, None, None, None, 2, None),
        ("trade", "600001.SH", at, 7, 2.0, 10, 20.0, 1, 2, None, 1)]


def test_attributes_come_from_three_shapes_and_are_never_mixed(spark):
    raw = responses(spark,
                    ("instrument", {"symbol": "sh.600001"}, {"fields": {"InstrumentName": "Old", "PreClose": 1.5}}),
                    ("instrument", {"symbol": "sh.600001"}, {"symbol": "600001.SH", "fields": {"OpenDate": "20100104", "IsTrading": True, "Lot": 5}}),
                    ("instrument_type", {"symbol": "sz.000001"}, {"type": None}),
                    ("instrument_detail", {"symbol": "x"}, {"sz.000002": {"VolumeMultiple": 1}, "sz.000003": None}))
    rows = {(r.attribute_set, r.code): r for r in P.flatten_attributes(raw).collect()}
    assert set(rows) == {("instrument", "600001.SH"), ("instrument_type", "000001.SZ"), ("instrument_detail", "000002.SZ")}
    one = rows["instrument", "600001.SH"]
    assert (one.instrument_name, one.pre_close, one.open_date, one.is_trading, one.others) == (None, None, D(2010, 1, 4), True, {"Lot": "5"})
    assert rows["instrument_detail", "000002.SZ"].volume_multiple == 1


def test_index_weights_keep_members_of_older_responses(spark):
    raw = responses(spark,
                    ("index_weight", {"index_code": "000016.SH"}, {"components": [{"symbol": "sh.600001", "weight": 1.0}, {"symbol": "600002.SH", "weight": 2.0}]}),
                    ("index_weight", {"index_code": "000016.SH"}, {"components": [{"symbol": "600001.SH", "weight": 3.0}, None, {"symbol": "600001.SH", "weight": None}]}))
    assert got(P.flatten_index_weights(raw)) == [("000016.SH", "600001.SH", None), ("000016.SH", "600002.SH", 2.0)]


def test_basket_constituents_inherit_the_trading_day(spark):
    item = {"UNDERLYING_SYMBOL": " A ", "UNDERLYING_SECURITY_ID": "1", "COMPONENT_SHARE": 5.0, "SUBSTITUTE_FLAG": "", "PREMIUM_RATIO": 0.1}
    raw = responses(spark, ("etf_basket", {}, {"info": {"E1": {"TRADING_DAY": "20240105", "NAV": 1.0}}, "constituents": {"E1": [item, {**item, "COMPONENT_SHARE": 6.0}], "E2": [item], "E3": None}}))
    assert got(P.basket_constituents(raw)) == [("E1", D(2024, 1, 5), "A", "1", 6.0, None, 0.1), ("E2", None, "A", "1", 5.0, None, 0.1)]
    assert got(P.basket_headers(raw)) == [("E1", D(2024, 1, 5), None, 1.0, None)]


def test_a_records_own_code_beats_the_map_key(spark):
    day = "2024-01-05"
    raw = responses(spark,
                    ("margin", {}, {"A": [{"TRADE_DATE": day, "BORROW_MONEY_BALANCE": 1.0}, {"TRADE_DATE": day, "BORROW_MONEY_BALANCE": 2.0, "market_code": "B"}], "C": None,
                                    "D": [{"TRADE_DATE": day, "BORROW_MONEY_BALANCE": None, "MARKET_CODE": " "}]}),
                    ("yield", {}, {"m3": [{"TRADE_DATE": day, "YIELD": 1.5, "MARKET_CODE": "B"}]}))
    assert got(P.ingest_keyed_frames(raw)) == [("margin", "A", D(2024, 1, 5), 1.0), ("margin", "B", D(2024, 1, 5), 2.0),
                                               ("margin", "D", D(2024, 1, 5), None), ("yield", "m3", D(2024, 1, 5), 1.5)]


def test_reference_lists(spark):
    raw = responses(spark,
                    ("calendar", {"market": "SZ"}, {"dates": ["20240105", None, "20240105"]}), ("holidays", {}, ["20240101", None]),
                    ("dividend_factors", {"stock_code": "sh.600001"}, {"items": [None, {"time": "20240105", "dr": 1.1}]}),
                    ("ipo", {}, {"items": [{"securityCode": "1", "market": "SH", "publishPrice": 9.5}]}),
                    ("main_contract", {"code_market": "IC.SQ"}, {"main_contract": "IC2401"}), ("main_contract", {"code_market": "IC.SQ"}, {"main_contract": None}),
                    ("main_contract", {"code_market": "CU.CF"}, {"main_contract": "CU2401"}),
                    ("trade_times", {"symbol": "sh.600001"}, {"symbol": None, "trade_times": [[93000, 113000], [130000, 150000]]}))
    assert got(P.flatten_reference_lists(raw)) == sorted([
        ("calendar", "SZ", "20240105", None), ("holidays", "", "20240101", None), ("dividend_factors", "600001.SH", "20240105", 1.1),
        ("ipo", "SH", "1", 9.5), ("main_contract", "CU.CF", "CU2401", None),
        ("trade_times", "600001.SH", "93000-113000", None), ("trade_times", "600001.SH", "130000-150000", None)], key=repr)


def test_concept_boards(spark):
    raw = responses(spark,
                    ("concepts", {}, [{"concept_code": "BK1", "concept_name": "Old"}]),
                    ("concepts", {}, [{"concept_code": "BK1", "concept_name": "Solar "}, {"concept_code": "BK2", "concept_name": "bk1"}, {"concept_code": "BK3", "concept_name": " "}]),
                    ("packed_bars", {"concept": " bk1", "period": "daily", "adjust": ""}, {"code": "bk1", "klines": ["2024-01-05,1,2,3,0.5,10,20,-,4,5,6"]}),
                    ("packed_members", {"concept": "SOLAR", "concept_code": "BK1", "date": "2024-01-05"},
                     {"pages": [{"diff": [{"f12": "1", "f14": "A", "f2": "-", "f3": 1, "f5": 2}]}, {"diff": None}, {"diff": [{"f12": "2"}, {"f12": "1", "f2": 3}]}]}),
                    ("packed_bars", {"concept": "BK3"}, None))
    assert got(P.packed_bars(raw)) == [("BK1", "daily", "", D(2024, 1, 5), 1.0, 3.0, 0.5, 2.0, 10.0, 20.0, None, 4.0, 5.0, 6.0)]
    assert got(P.concept_members(raw)) == [(D(2024, 1, 5), "BK1", "1", 3, None, 3.0, None, None), (D(2024, 1, 5), "BK1", "2", 2, None, None, None, None)]
    assert got(P.resolve_concepts(raw)) == [("BK3", None, None), ("SOLAR", "BK1", "Solar"), ("bk1", "BK1", "Solar")]


def test_us_companies(spark):
    ask = {"symbol": "brk.b", "date": "2024-01-05"}
    day = D(2024, 1, 5)
    raw = responses(spark,
                    ("holders", ask, {"institution": [{"Holder": " H ", "Date Reported": "2024-01-02", "Shares": 5, "Value": None, "pctHeld": 0.1}, {"Holder": ""}], "mutual_fund": None}),
                    ("estimates", ask, {"eps": [{"period": None, "avg": "n/a", "7daysAgo": 1.5}, {"period": "0q", "avg": 2}], "price_targets": {"numberOf Analysts!": 3}, "none": None}),
                    ("earnings", ask, [{"Earnings Date": "2024-01-05T16:00:00-05:00", "EPS Estimate": 1.0}, {"Earnings Date": "2024-01-05T21:00:00Z", "EPS Estimate": None}, {"Earnings Date": "x"}]),
                    ("insiders", ask, [{"Start Date": "2024-01-02", "Insider": "P ", "Transaction": None, "Shares": 1, "Value": 2}, {"Start Date": None, "Insider": "P"}]),
                    ("profile", ask, [{"0": "Name ", "1": None}, {"0": "", "1": "x"}]), ("profile", {**ask, "symbol": "A"}, [{"value": "v", "item": "Name"}]),
                    ("us_master", ask, [{"symbol": "a.b", "sector": " ", "industry": "I"}, {"symbol": "c"}]),
                    ("top_holdings", {**ask, "etf": "zqa", "benchmark": "zq.a", "concept_code": "t"}, [{"Symbol": "a", "Holding Percent": 0.1}, {"Symbol": "A", "Holding Percent": 0.2}, {"Symbol": ""}]))
    assert got(P.normalize_holders(raw)) == [(day, "BRK-B", "institution", "H", D(2024, 1, 2), 5.0, None, 0.1)]
    assert got(P.unpivot_estimates(raw)) == sorted([(day, "BRK-B", "eps", "current", "7daysago", 1.5), (day, "BRK-B", "eps", "0q", "avg", 2.0),
                                                    (day, "BRK-B", "price_targets", "current", "numberof_analysts", 3.0)], key=repr)
    assert got(P.earnings(raw)) == [("BRK-B", T(2024, 1, 5, 21), None, None)]
    assert got(P.insider_trades(raw)) == [("BRK-B", D(2024, 1, 2), "P", "", 1.0, 2.0)]
    assert got(P.profile_items(raw)) == [(day, "A", "Name", "v"), (day, "BRK-B", "Name", "")]
    assert got(P.industries(raw)) == [(day, None, "I", "A-B", None, None)]
    assert got(P.concept_holdings(raw)) == [(day, "t", "ZQA", "A", None, None, 0.1)]
    assert got(P.theme_benchmarks(raw)) == [("t", "ZQ-A")]


def test_business_keys_from_row_request_and_default(spark):
    fields = ["ts_code", "trade_date", "close"]
    raw = responses(spark,
                    ("keyed_rows", {"params": {"ts_code": "A", "adj": "qfq"}}, {"fields": fields, "items": [["", "20240105", 1.5], [None, None, 2.0], ["A", " ", None]]}))
    assert got(P.fill_business_keys(raw)) == [
        (1, 0, "A", "20240105", "E", "D", "qfq", 1.5, "valid"), (1, 1, "A", None, "E", "D", "qfq", 2.0, "rejected"),
        (1, 2, "A", None, "E", "D", "qfq", None, "placeholder")]


PANELS = ("panel_seq bigint, symbols array<string>, day_text string, open array<double>, high array<double>, low array<double>, close array<double>, "
          "adj_close array<double>, volume array<double>, dividends array<double>, stock_splits array<double>, capital_gains array<double>, received_at timestamp")


@pytest.fixture()
def panels(spark, scratch_dir):
    def panel(seq, symbols, day, close, dividends, splits=None):
        return (seq, symbols, day, close, close, close, close, close, close, dividends, splits, None, None)

    nan = float("nan")
    rows = [panel(1, ["a.b", "C", ""], "2024-01-05", [1.0, 2.0, 3.0], [0.5, None, 1.0]),
            panel(2, ["A/B", "C", "C"], "2024-01-05 00:00:00-05:00", [nan, 4.0, 5.0], [0.0, 0.0, 0.0], [0.0, nan, -2.0]),
            panel(3, ["C"], "N/A", [9.0], None), panel(4, ["C"], "2024-01-08", [6.0], None)]
    return TB.write(spark, scratch_dir, {"us_price_panels": (PANELS, rows)})


def test_panels_stack_to_daily_prices_and_actions(spark, panels):
    prices = {(r.symbol, r.trade_date): (r.close, r.dividends, r.stock_splits, r.capital_gains, r.panel_seq)
              for r in vendor.load_us_daily_prices(spark, panels).collect()}
    assert prices == {("A-B", D(2024, 1, 5)): (1.0, 0.5, 0.0, 0.0, 1), ("C", D(2024, 1, 5)): (5.0, 0.0, -2.0, 0.0, 2),
                      ("C", D(2024, 1, 8)): (6.0, 0.0, 0.0, 0.0, 4)}
    assert got(vendor.extract_corporate_actions(spark, panels)) == [("A-B", D(2024, 1, 5), 0.5, 0.0, 0.0), ("C", D(2024, 1, 5), 0.0, -2.0, 0.0)]
    cursors = open_table(spark, f"{vendor.warehouse_for(spark, panels)}/us_action_cursors")
    assert got(cursors) == [("A-B", D(2024, 1, 5)), ("C", D(2024, 1, 8))]


def test_fundamentals_of_a_day_are_the_newest_period_then_public(spark, scratch_dir):
    def income(seq, period, public, revenue):
        return ("600001.SH", "income", "1", period, period, public, None, json.dumps({"tot_oper_rev": revenue}), seq)

    folder = TB.write(spark, scratch_dir, {
        "landed_bars": (TB.BARS_SCHEMA, [TB.bar(n, "600001.SH", f"202405{d}", 1.0) for n, d in enumerate(("01", "10", "20", "30"))]),
        "statements": (TB.STATEMENTS_SCHEMA, [income(1, D(2023, 12, 31), D(2024, 5, 5), 10), income(2, D(2024, 3, 31), D(2024, 5, 15), 20),
                                              income(3, D(2023, 12, 31), D(2024, 5, 25), 11)])})
    rows = sorted(vendor.build_daily_fundamentals(spark, folder).collect(), key=lambda r: r.trade_date)
    assert [(r.period, r.revenue) for r in rows] == [(None, None), (D(2023, 12, 31), 10.0), (D(2024, 3, 31), 20.0), (D(2024, 3, 31), 20.0)]


def test_basket_headers_match_in_either_spelling(spark):
    raw = responses(spark, ("etf_basket", {}, {"info": {" E1 ": {"TRADING_DAY": "20240105", "NAV": "1.5"}},
                                               "constituents": {"E1": [{"UNDERLYING_SYMBOL": "A"}], "E2 ": [{"UNDERLYING_SYMBOL": "B"}]}}))
    assert {(r.etf_code, r.trading_day) for r in P.basket_constituents(raw).collect()} == {("E1", D(2024, 1, 5)), ("E2", None)}
    assert [(r.etf_code, r.nav) for r in P.basket_headers(raw).collect()] == [("E1", 1.5)]


def test_a_session_with_a_single_time_stays(spark):
    raw = responses(spark, ("trade_times", {"symbol": "sh.600001"}, {"trade_times": [["93000", "113000"], ["130000"], [], None]}))
    assert {r.item for r in P.flatten_reference_lists(raw).collect()} == {"93000-113000", "130000"}


def test_long_rows_and_repeated_fields_are_keyed(spark):
    raw = responses(spark, ("keyed_rows", {"params": {"trade_date": "20240105"}},
                            {"fields": ["ts_code", "close", "close"], "items": [["A", "1", "2", "extra"], ["B"]]}))
    assert got(P.fill_business_keys(raw).select("row_no", "ts_code", "close", "outcome")) == [(0, "A", 2.0, "valid"), (1, "B", None, "valid")]
