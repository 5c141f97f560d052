"""Market rules and US symbol resolution: hand-built edge cases, reference SQL and a plain recomputation."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from ledgerline.operators import markets as M
from ledgerline.plans import universes
from tests.oracle import assert_matches


def test_stock_code_rules(spark):
    rows = [("920001.BJ",), ("830001.BJ",), (" 600000.sh\t",), ("000001.SZ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "code string")
    kept = {r["code"]: (r["k"], r["s"]) for r in df.select(
        "code", M.keep_stock_code(F.col("code")).alias("k"), M.sh_sz_only(F.col("code")).alias("s")).collect()}
    assert kept["920001.BJ"] == (True, False)
    assert kept["830001.BJ"] == (False, False)
    assert kept[" 600000.sh\t"] == (True, True)
    assert kept["000001.SZ"] == (True, True)
    assert kept[""][0] is False
    assert kept[None][0] is None


def test_us_market_rule(spark):
    df = spark.createDataFrame([("105",), ("106",), ("107",), ("153",), ("999",)], "m string")
    main = {r["m"]: r["a"] for r in df.select("m", M.us_market_allowed(F.col("m")).alias("a")).collect()}
    otc = {r["m"]: r["a"] for r in df.select("m", M.us_market_allowed(F.col("m"), True).alias("a")).collect()}
    assert main == {"105": True, "106": True, "107": True, "153": False, "999": False}
    assert otc["153"] is True and otc["999"] is False


def test_resolution_order_and_unmatched(spark):
    # invented codes: an exact vendor code, a separator variant, two codes sharing one
    # lookup key, an unknown prefixed code, a plain unknown symbol, a blank and a repeat
    directory = spark.createDataFrame(
        [("106.XYZ", "XYZ"), ("105.BRK.B", "BRK-B"), ("107.AB.C", "AB-C"), ("105.ABC", "ABC")],
        "em_code string, symbol string")
    requested = spark.createDataFrame(
        [("106.xyz",), ("brk/b",), ("abc",), ("153.QQQ",), ("zzz",), ("  ",), ("BRK.B",)], "requested string")
    got = {r["symbol"]: (r["requested"], r["em_code"], r["matched_by"])
           for r in M.resolve_symbols(requested, directory).collect()}
    assert got == {
        "XYZ": ("106.XYZ", "106.XYZ", "em_code"),
        "BRK-B": ("BRK.B", "105.BRK.B", "symbol"),
        "ABC": ("ABC", "105.ABC", "symbol"),
        "QQQ": ("153.QQQ", "153.QQQ", "none"),
        "ZZZ": ("ZZZ", "", "none"),
    }


def test_filter_markets_matches_reference_sql(spark, sf001):
    assert_matches(universes.filter_markets(spark, sf001), universes.FILTER_MARKETS_SQL, sf001)


def test_best_listing_and_master_enrichment(spark):
    # invented symbols and names for the test
    meta = spark.createDataFrame(
        [("AAA", "Aaa Pink", "PNK", "153", "USD"), ("AAA", "Aaa Inc", "NYSE", "106", None),
         ("BBB", "Bbb Euro", "XETR", "999", "EUR"), ("BBB", "Bbb US", "NYSE", "106", "usd"),
         ("CCC", "  ", "NASDAQ", "105", None)],
        "symbol string, name string, exchange string, market string, currency string")
    best = {r["symbol"]: r["name"] for r in M.best_listing(meta).collect()}
    assert best == {"AAA": "Aaa Inc", "BBB": "Bbb US", "CCC": "  "}
    directory = spark.createDataFrame(
        [("AAA", "Aaa Directory", "", None), ("CCC", "Ccc Directory", "Q", "NASDAQ"), ("DDD", "Ddd Only", None, None)],
        "symbol string, directory_name string, directory_exchange string, directory_market string")
    got = {r["symbol"]: r.asDict() for r in M.enrich_symbol_master(directory, meta).collect()}
    assert got["AAA"] == {"symbol": "AAA", "name": "Aaa Inc", "exchange": "NYSE", "market": "106", "currency": "USD"}
    assert got["CCC"] == {"symbol": "CCC", "name": "Ccc Directory", "exchange": "Q", "market": "NASDAQ",
                          "currency": "USD"}
    assert got["DDD"] == {"symbol": "DDD", "name": "Ddd Only", "exchange": None, "market": None, "currency": "USD"}
    assert len(got) == 3
