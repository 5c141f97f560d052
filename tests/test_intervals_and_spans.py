"""Listing spans against many intervals, request spans, and which names count as common stock."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from ledgerline.operators.universe import listed_in_intervals
from ledgerline.plans.incremental import day_spans, month_spans
from ledgerline.sources.listings import is_requested_as_common

D = dt.date


def test_spans_meet_every_interval_they_share_a_day_with_once(spark):
    days = [None, D(2019, 12, 31), D(2020, 1, 1), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 1), D(2021, 7, 15)]
    spans = [(n, since, until) for n, (since, until) in enumerate(itertools.product(days, days))]
    # A quarter, a day, a year that holds both, one far away, and one that ends before it begins.
    intervals = [("q", D(2020, 1, 1), D(2020, 3, 31)), ("d", D(2020, 2, 29), D(2020, 2, 29)), ("y", D(2020, 1, 1), D(2020, 12, 31)),
                 ("late", D(2031, 5, 5), D(2031, 6, 6)), ("none", D(2020, 3, 2), D(2020, 3, 1))]
    got = listed_in_intervals(spark.createDataFrame(spans, "n int, list_date date, delist_date date"),
                              spark.createDataFrame(intervals, "name string, begin date, end date"))
    wanted = [(n, name) for n, since, until in spans for name, begin, end in intervals
              if max(since or D.min, begin) <= min(until or D.max, end)]
    assert sorted((row["n"], row["name"]) for row in got.collect()) == sorted(wanted)


def test_no_spans_or_intervals_give_no_pairs(spark):
    spans = spark.createDataFrame([(1, None, None)], "n int, list_date date, delist_date date")
    intervals = spark.createDataFrame([("q", D(2020, 1, 1), D(2020, 3, 31))], "name string, begin date, end date")
    assert listed_in_intervals(spans, intervals.limit(0)).count() == 0
    assert listed_in_intervals(spans.limit(0), intervals).count() == 0


def test_request_spans_cover_every_day_once(spark):
    begin, end = F.lit(D(2024, 1, 30)), F.lit(D(2024, 3, 2))
    row = spark.range(1).select(month_spans(begin, end).alias("months"), day_spans(begin, end, 10).alias("days"),
                                month_spans(end, begin).alias("none")).first()
    assert [tuple(span) for span in row["months"]] == [
        (D(2024, 1, 30), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 29)), (D(2024, 3, 1), D(2024, 3, 2))]
    assert [tuple(span) for span in row["days"]] == [
        (D(2024, 1, 30), D(2024, 2, 8)), (D(2024, 2, 9), D(2024, 2, 18)), (D(2024, 2, 19), D(2024, 2, 28)), (D(2024, 2, 29), D(2024, 3, 2))]
    assert row["none"] is None


def test_names_that_prices_are_requested_for(spark):
    # Company names made up for the test.
    names = {"Acme Inc. Common Stock": True, None: True, "Acme Inc. Warrants": False, "Acme PREFERRED Stock": False, "Acme Corp Units": False,
             "Communitsoft Inc.": True, "Brightside Inc.": True, "Acme Depositary Shares": False, "Acme American Depositary Shares": True,
             "Acme 5.25% Series B": False, "Acme Dep Shs": False, "Acme American Depositary Shares, Preference": False}
    got = spark.createDataFrame([(name,) for name in names], "name string").select("name", is_requested_as_common(F.col("name")).alias("kept"))
    assert {row["name"]: row["kept"] for row in got.collect()} == names
