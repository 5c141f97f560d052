"""Row validation, single-match left joins and unions of differently shaped frames, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators.combine import any_left_join, drop_invalid_rows, union_fragments
from ledgerline.plans import reads
from tests.oracle import assert_matches

D = dt.date


def test_drop_invalid_rows(spark):
    rows = [("600000.SH", "2024-01-05"), ("  ", "2024-01-05"), (None, "2024-01-05"), ("600001.SH", "junk"),
            ("600002.SH", None), ("600003.SH", "2023-12-31"), ("\t600004.SH", " 2024-02-01 ")]
    df = spark.createDataFrame(rows, "code string, day string")
    kept = sorted(r["code"] for r in drop_invalid_rows(df, ["code"], "day", D(2024, 1, 1), D(2024, 6, 30)).collect())
    assert kept == ["\t600004.SH", "600000.SH"]


def test_any_left_join_keeps_left_rows(spark):
    left = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), ("C", 4)], "k string, v int")
    right = spark.createDataFrame([("A", "x"), ("A", "y"), ("A", "x"), ("B", None)], "k string, name string")
    out = any_left_join(left, right, ["k"])
    assert out.count() == 4
    names = {(r["k"], r["v"]): r["name"] for r in out.collect()}
    assert names[("A", 1)] == names[("A", 2)] in {"x", "y"}
    assert names[("B", 3)] is None and names[("C", 4)] is None
    from pyspark.sql import functions as F

    ordered = {r["v"]: r["name"] for r in any_left_join(left, right, ["k"], [F.col("name").desc()]).collect()}
    assert ordered[1] == "y"


def test_union_fragments_tags_and_fills(spark):
    a = spark.createDataFrame([("A", 1.5)], "code string, x double")
    b = spark.createDataFrame([("B", "t")], "code string, y string")
    rows = sorted(union_fragments({"a": a, "b": b}).collect(), key=lambda r: r["origin"])
    assert [r.asDict() for r in rows] == [{"origin": "a", "code": "A", "x": 1.5, "y": None},
                                         {"origin": "b", "code": "B", "x": None, "y": "t"}]


def test_status_rows_and_named_bars_match_reference_sql(spark, sf001):
    from ledgerline.plans import universes

    assert_matches(reads.drop_invalid_status_rows(spark, sf001), reads.DROP_INVALID_STATUS_ROWS_SQL, sf001)
    assert_matches(reads.daily_bars_with_names(spark, sf001), universes.DAILY_BARS_WITH_NAMES_SQL, sf001)


def test_event_fragments_cover_every_change_log_row(spark, sf001):
    from ledgerline.sources import landed as L

    out = reads.corporate_event_fragments(spark, sf001)
    counts = {r["origin"]: r["count"] for r in out.groupBy("origin").count().collect()}
    assert counts == {"adj_factors": L.adj_factors(spark, sf001).count(),
                      "share_capital": L.share_capital(spark, sf001).count(),
                      "statements": L.statements(spark, sf001).count()}


def test_unpivot_factor_matrix_forms(spark):
    import pytest

    from ledgerline.operators.bars import unpivot_factors

    m = spark.createDataFrame([(D(2024, 1, 2), 1.0, None), (D(2024, 1, 3), float("nan"), 2.0)],
                              "trade_date date, `600000.SH` double, ` 000001.SZ` double")
    rows = sorted(tuple(r) for r in unpivot_factors(m).collect())
    assert rows == [(D(2024, 1, 2), "600000.SH", 1.0), (D(2024, 1, 3), "000001.SZ", 2.0)]
    clipped = unpivot_factors(m, begin=D(2024, 1, 3))
    assert [r["code"] for r in clipped.collect()] == ["000001.SZ"]
    t = spark.createDataFrame([("600000.SH", 1.5, None)], "trade_date string, `2024-01-02` double, `junk` double")
    assert [tuple(r) for r in unpivot_factors(t, transposed=True).collect()] == [(D(2024, 1, 2), "600000.SH", 1.5)]
    single = spark.createDataFrame([(D(2024, 1, 2), 1.0)], "trade_date date, `600001.SH` double")
    with pytest.raises(ValueError):
        unpivot_factors(single, expected_code="600000.SH")


def test_distinct_dimension_sorted_without_nulls(spark, sf001):
    from ledgerline.operators.combine import distinct_dimension

    df = spark.createDataFrame([("b", 2), ("a", 1), ("b", 2), (None, 3), ("a", None)], "x string, y int")
    assert [tuple(r) for r in distinct_dimension(df, ["x", "y"]).collect()] == [("a", 1), ("b", 2)]
    got = [tuple(r) for r in reads.stored_codes(spark, sf001).collect()]
    assert got == sorted(got)
    assert_matches(reads.stored_codes(spark, sf001), reads.STORED_CODES_SQL, sf001)
