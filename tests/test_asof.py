"""As-of join boundaries: equal times, before the first event, month edges, nulls, future rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.asof import asof_join
from ledgerline.operators.bars import with_asof_factor

D = dt.date


def _left(spark):
    rows = [("A", D(2024, 1, 1)), ("A", D(2024, 1, 31)), ("A", D(2024, 2, 1)), ("A", D(2024, 3, 15)),
            ("B", D(2024, 1, 5)), ("C", D(2024, 1, 5))]
    return spark.createDataFrame(rows, "code string, trade_date date")


def _factors(spark, extra=()):
    rows = [("A", D(2024, 1, 31), 2.0), ("A", D(2024, 3, 1), None), ("B", D(2023, 6, 1), 1.5), *extra]
    return spark.createDataFrame(rows, "code string, trade_date date, factor_value double")


def _result(df):
    return {(r["code"], r["trade_date"]): r["factor_value"] for r in df.collect()}


def test_asof_factor_cases(spark):
    got = _result(with_asof_factor(_left(spark), _factors(spark)))
    assert got[("A", D(2024, 1, 1))] == 1.0            # before the first event
    assert got[("A", D(2024, 1, 31))] == 2.0           # equal times match
    assert got[("A", D(2024, 2, 1))] == 2.0            # across a month boundary
    assert got[("A", D(2024, 3, 15))] is None          # a null in the newest row stays null
    assert got[("B", D(2024, 1, 5))] == 1.5            # reaches back many months
    assert got[("C", D(2024, 1, 5))] == 1.0            # no factor rows at all
    assert len(got) == 6


def test_future_rows_never_change_past(spark):
    before = _result(with_asof_factor(_left(spark), _factors(spark)))
    after = _result(with_asof_factor(_left(spark), _factors(spark, [("A", D(2024, 3, 20), 9.0),
                                                                     ("B", D(2024, 1, 6), 7.0)])))
    assert before == after


def test_ties_pick_by_order(spark):
    left = spark.createDataFrame([("A", D(2024, 5, 1))], "code string, d date")
    right = spark.createDataFrame([("A", D(2024, 4, 1), None, 10.0), ("A", D(2024, 4, 1), D(2024, 4, 2), 20.0)],
                                  "code string, change_date date, ann_date date, tot double")
    out = asof_join(left, right, ["code"], "d", "change_date", ["tot"], tie_order=[F.col("ann_date").desc_nulls_last()])
    assert [r["tot"] for r in out.collect()] == [20.0]


def test_left_rows_preserved_with_duplicates(spark):
    left = spark.createDataFrame([("A", D(2024, 1, 2)), ("A", D(2024, 1, 2))], "code string, trade_date date")
    out = with_asof_factor(left, _factors(spark))
    assert out.count() == 2
