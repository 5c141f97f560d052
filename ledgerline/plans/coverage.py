"""What was delivered and stored, month by month and quarter by quarter, and what is still to be loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import clean_code
from ledgerline.functions.dates import business_date, month_key, parse_exchange_time
from ledgerline.operators.keyed import append_rows, ensure_checkpoint_dir, open_table
from ledgerline.plans.loads import load_statements, stored_bars, undelivered
from ledgerline.plans.vendor import load_us_daily_prices
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L
from ledgerline.sources.listings import NEW_YORK_TZ, SOURCE_PRIORITY, quote_symbols

STATEMENT_TYPES = ("income", "balance", "cashflow")


def _exchange_time() -> Column:
    return parse_exchange_time(F.col("time_text"), F.col("time_ms"))


# --- universes of many intervals -----------------------------------------------

def listed_by_quarter(spans: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """``quarter_end, market_code`` for every quarter in [begin, end] that a listing span touches.

    ``spans`` has ``market_code, list_date, delist_date``; a missing date is
    open. Each span names its own quarters, so spans and intervals are never
    compared pair by pair.
    """
    first = F.trunc(F.greatest(F.coalesce("list_date", F.lit(begin)), F.lit(begin)), "quarter")
    last = F.trunc(F.least(F.coalesce("delist_date", F.lit(end)), F.lit(end)), "quarter")
    starts = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 3 MONTHS")))
    return spans.select("market_code", F.explode(starts).alias("start")).select(
        F.last_day(F.add_months("start", 2)).alias("quarter_end"), "market_code").distinct()


def statement_coverage_by_quarter(spark: SparkSession, data_dir: str, begin: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Stocks listed in each whole quarter since ``begin``, and which of their statements are stored."""
    master = L.typed_master(L.read_table(spark, data_dir, "master_snapshots"))
    newest = Window.partitionBy("market_code")
    # All of a stock's rows in its latest snapshot count, should they differ.
    spans = master.filter("security_type = '1'").withColumn("newest", F.max("snapshot_date").over(newest)).filter("snapshot_date = newest")
    last_day = master.agg(F.date_sub(F.trunc(F.max("snapshot_date"), "quarter"), 1)).first()[0] or begin
    stored = load_statements(spark, data_dir).groupBy(
        F.last_day(F.add_months(F.trunc("period", "quarter"), 2)).alias("quarter_end"), "market_code").agg(
        *[F.max(F.col("statement_type") == kind).alias(f"has_{kind}") for kind in STATEMENT_TYPES])
    listed = listed_by_quarter(spans, begin, last_day)
    return listed.join(stored, ["quarter_end", "market_code"], "left").select(
        "quarter_end", "market_code", *[F.coalesce(f"has_{kind}", F.lit(False)).alias(f"has_{kind}") for kind in STATEMENT_TYPES])


# --- deliveries ------------------------------------------------------------------

def audit_feed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days and rows that each feed delivered per bar period and month, with a row also for empty months."""
    days = L.read_landed_bars(spark, data_dir).select("source", "period", F.to_date(_exchange_time()).alias("day")).filter(
        "day IS NOT NULL").groupBy("source", "period", "day").agg(F.count("*").alias("rows"))
    calendar = L.open_trade_days(spark, data_dir).select(F.col("cal_date").alias("day"), F.lit(1).alias("open"))
    delivered = days.join(calendar, "day", "left").groupBy("source", "period", month_key(F.col("day")).alias("month")).agg(
        F.count("open").alias("delivered_days"), F.sum("rows").alias("landed_rows"))
    span = days.agg(F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last"))
    months = span.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("start")).select(
        month_key(F.col("start")).alias("month"))
    open_days = months.join(calendar.groupBy(month_key(F.col("day")).alias("month")).agg(F.count("*").alias("open_days")), "month", "left")
    # A few feeds and the months of the calendar: a small grid.
    every = open_days.groupBy().agg(F.collect_list(F.struct("month", F.coalesce("open_days", F.lit(0)).alias("open_days"))).alias("months"))
    grid = delivered.select("source", "period").distinct().join(F.broadcast(every)).select("source", "period", F.inline("months"))
    return grid.join(delivered, ["source", "period", "month"], "left").select(
        "source", "period", "month", F.col("open_days").cast("long").alias("open_days"),
        F.coalesce("delivered_days", F.lit(0)).alias("delivered_days"), F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"))


def archive_path(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse_for(spark, data_dir)}/bar_archive"


def archive_landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed bar files, unchanged, to the archive by month; returns the rows archived per month.

    Rows without a valid time are kept under 'unknown'. Archived rows are
    never written again.
    """
    path = archive_path(spark, data_dir)
    ensure_checkpoint_dir(spark)
    landed, files = undelivered(spark, data_dir, "landed_bars", f"{path}_files")
    if landed is not None:
        files = files.checkpoint()
        month = F.coalesce(F.date_format(_exchange_time(), "yyyyMM"), F.lit("unknown"))
        append_rows(landed.withColumn("month", month), path, "month")
        append_rows(files, f"{path}_files")
    return open_table(spark, path).groupBy(F.col("month").cast("string").alias("month")).agg(F.count("*").alias("rows_written"))


# --- what to load next --------------------------------------------------------------

def plan_bar_gap_loads(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Request windows that cover every trading day on which a listed stock has no stored daily bar."""
    calendar = L.open_trade_days(spark, data_dir).withColumn("place", F.row_number().over(Window.orderBy("cal_date")))  # some 250 days a year
    listed = L.listing_history(spark, data_dir).filter("security_type = '1'").select("code", F.col("trade_date").alias("cal_date")).distinct()
    stored = stored_bars(spark, data_dir, "1d").select(clean_code(F.col("code")).alias("code"), F.col("trade_date").alias("cal_date"))
    missing = listed.join(calendar, "cal_date").join(stored, ["code", "cal_date"], "left_anti")
    # Neighbouring places keep their distance to the count of missing days so far.
    gap = F.col("place") - F.row_number().over(Window.partitionBy("code").orderBy("place"))
    whole = Window.partitionBy("code", "gap")
    gaps = missing.withColumn("gap", gap).withColumns({"first": F.min("cal_date").over(whole), "last": F.max("cal_date").over(whole)})
    begin = F.date_add("first", (F.floor(F.datediff("cal_date", "first") / window_days) * window_days).cast("int"))
    return gaps.groupBy("code", begin.alias("start_date"), "last").agg(F.count("*").alias("missing_days")).select(
        "code", "start_date", F.least(F.date_add("start_date", window_days - 1), "last").alias("end_date"), "missing_days")


# Parts of names, in lower case, that mark US listings other than common stock.
NOT_COMMON = ("preference", "preferred", "warrant", " rights", " units", "debenture", "when-issued", " dep shs", "% series")


def is_common_name(name: Column) -> Column:
    """The rule for reading a universe: American depositary shares are common stock, other depositary shares are not."""
    lower = F.lower(name)
    depositary = lower.contains("depositary shares") & ~lower.contains("american depositary shares")
    marked = depositary
    for part in NOT_COMMON:
        marked = marked | lower.contains(part)
    return ~marked


def plan_us_price_loads(spark: SparkSession, data_dir: str, floor: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """The latest snapshot's US common stocks with the dates from which their daily prices are to be loaded."""
    rank = F.array_position(F.array(*[F.lit(source) for source in SOURCE_PRIORITY]), F.col("source"))
    quotes = quote_symbols(L.read_table(spark, data_dir, "us_spot_quotes")).withColumn("rank", rank).filter("rank > 0")
    newest = quotes.agg(F.min(F.struct(-F.unix_micros(F.col("snapshot_at").cast("timestamp")), "rank", "snapshot_at")).alias("n")).select("n.rank", "n.snapshot_at")
    chosen = quotes.join(F.broadcast(newest), ["rank", "snapshot_at"]).filter(is_common_name(F.col("name")))
    universe = chosen.select(F.col("norm_symbol").alias("symbol"), business_date(F.col("snapshot_at"), NEW_YORK_TZ, 1615).alias("end_date")).distinct()
    cursors = load_us_daily_prices(spark, data_dir).groupBy("symbol").agg(F.max("trade_date").alias("cursor_date"))
    start = F.coalesce(F.date_add("cursor_date", 1), F.lit(floor))
    return universe.join(cursors, "symbol", "left").select("symbol", "cursor_date", start.alias("start_date"), "end_date",
                                                           (start <= F.col("end_date")).alias("is_due"))


# Reference SQL (DuckDB) over the landed tables; tests compare the jobs with it.
_CODE = r"upper(regexp_replace({}, '\s+', '', 'g'))"

STATEMENT_COVERAGE_BY_QUARTER_SQL = rf"""
WITH m AS (
  SELECT {_CODE.format("market_code")} AS market_code, snapshot_date,
         CASE WHEN length(CAST(list_date AS VARCHAR)) = 8 THEN try_strptime(CAST(list_date AS VARCHAR), '%Y%m%d')::DATE END AS list_date,
         CASE WHEN length(CAST(delist_date AS VARCHAR)) = 8 THEN try_strptime(CAST(delist_date AS VARCHAR), '%Y%m%d')::DATE END AS delist_date
  FROM master_snapshots WHERE security_type = '1'
), spans AS (SELECT * FROM m QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY market_code)
), quarters AS (
  SELECT CAST(q AS DATE) AS q_start, last_day(CAST(q AS DATE) + INTERVAL 2 MONTH) AS q_end
  FROM range(TIMESTAMP '2010-01-01', (SELECT CAST(max(snapshot_date) AS TIMESTAMP) FROM master_snapshots), INTERVAL 3 MONTH) t(q)
), s AS (
  SELECT DISTINCT {_CODE.format("market_code")} AS market_code, statement_type, date_trunc('quarter', coalesce(reporting_period, report_date)) AS q
  FROM statements
), has AS (
  SELECT market_code, q, bool_or(statement_type = 'income') AS i, bool_or(statement_type = 'balance') AS b, bool_or(statement_type = 'cashflow') AS c
  FROM s GROUP BY ALL
)
SELECT DISTINCT q_end AS quarter_end, spans.market_code, coalesce(i, false) AS has_income, coalesce(b, false) AS has_balance,
       coalesce(c, false) AS has_cashflow
FROM quarters JOIN spans ON coalesce(list_date <= q_end, true) AND coalesce(delist_date >= q_start, true)
LEFT JOIN has ON has.market_code = spans.market_code AND has.q = q_start
WHERE q_end < (SELECT max(snapshot_date) FROM master_snapshots)
"""

AUDIT_FEED_MONTHS_SQL = L.CURATED_BARS_SQL + r"""
, d AS (SELECT source, period, CAST(trade_time AS DATE) AS day, count(*) AS n FROM timed WHERE trade_time IS NOT NULL GROUP BY ALL),
o AS (SELECT DISTINCT cal_date FROM trade_days WHERE is_open = 1),
m AS (SELECT CAST(t.m AS DATE) AS m FROM range((SELECT date_trunc('month', min(day))::TIMESTAMP FROM d), (SELECT max(day)::TIMESTAMP + INTERVAL 1 SECOND FROM d), INTERVAL 1 MONTH) t(m))
SELECT p.source, p.period, CAST(strftime(m.m, '%Y%m') AS INTEGER) AS month,
       (SELECT count(*) FROM o WHERE date_trunc('month', cal_date) = m.m) AS open_days,
       count(o.cal_date) AS delivered_days, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS landed_rows
FROM (SELECT DISTINCT source, period FROM d) p CROSS JOIN m
LEFT JOIN d ON d.source = p.source AND d.period = p.period AND date_trunc('month', d.day) = m.m
LEFT JOIN o ON o.cal_date = d.day GROUP BY p.source, p.period, m.m
"""

ARCHIVE_LANDED_BARS_SQL = L.CURATED_BARS_SQL + r"""
SELECT coalesce(strftime(trade_time, '%Y%m'), 'unknown') AS month, count(*) AS rows_written FROM timed GROUP BY ALL
"""

PLAN_BAR_GAP_LOADS_SQL = L.CURATED_BARS_SQL + rf"""
, o AS (SELECT cal_date, row_number() OVER (ORDER BY cal_date) AS place FROM (SELECT DISTINCT cal_date FROM trade_days WHERE is_open = 1)),
miss AS (
  SELECT h.code, o.cal_date, o.place FROM (SELECT DISTINCT {_CODE.format("code")} AS code, trade_date FROM listing_history WHERE security_type = '1') h
  JOIN o ON o.cal_date = h.trade_date
  WHERE h.code <> '' AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.period = '1d' AND b.code = h.code AND b.trade_date = h.trade_date)
), g AS (SELECT *, place - row_number() OVER (PARTITION BY code ORDER BY place) AS gap FROM miss),
w AS (SELECT code, cal_date, min(cal_date) OVER (PARTITION BY code, gap) AS f, max(cal_date) OVER (PARTITION BY code, gap) AS l FROM g)
SELECT code, f + CAST(30 * ((cal_date - f) // 30) AS INTEGER) AS start_date, least(f + CAST(30 * ((cal_date - f) // 30) + 29 AS INTEGER), l) AS end_date,
       count(*) AS missing_days
FROM w GROUP BY ALL
"""
