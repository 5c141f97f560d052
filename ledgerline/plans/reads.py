"""Read jobs over the curated tables: bars, quotes, status, statements.

Bar reads see everything delivered: files that landed since the last load are
loaded first. No match gives an empty DataFrame. Requested code lists and date
bounds are caller input; without them every code and day is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import clean_code, trim_ws
from ledgerline.functions.dates import date_to_int, within
from ledgerline.operators import bars as B
from ledgerline.operators.universe import position_by
from ledgerline.sources import envelopes as E
from ledgerline.sources import landed as L
from ledgerline.plans.loads import stored_bars
from ledgerline.plans.wide import _FACTORS_CTE

def _d(v):
    return F.lit(v).cast("date")


def ordered_codes(codes: Sequence[str]) -> list[str]:
    """Trim codes, drop blanks, keep first occurrences, in the caller's order."""
    seen: dict[str, None] = {}
    for c in codes:
        t = (c or "").strip().upper()
        if t and t not in seen:
            seen[t] = None
    return list(seen)


# A requested code list up to this length is shipped whole to every task;
# a longer one is joined by shuffle like any other table.
BROADCAST_CODES_MAX = 50_000


def _requested(spark: SparkSession, codes: Sequence[str], col: str = "code", positions: bool = True) -> DataFrame:
    """Requested codes (caller input), with their 1-based position unless ``positions`` is false.

    Broadcast when the list is short.
    """
    rows = [(c, i + 1) for i, c in enumerate(ordered_codes(codes))]
    df = spark.createDataFrame(rows, f"{col} string, code_position int")
    df = df if positions else df.select(col)
    return F.broadcast(df) if len(rows) <= BROADCAST_CODES_MAX else df


# A requested list up to this length becomes an ``IN`` filter, which reaches
# the Parquet scan and skips row groups of a table sorted by code.
PUSHED_CODES_MAX = 1_000


def _keep_codes(df: DataFrame, spark: SparkSession, codes: Sequence[str] | None, col: str = "code") -> DataFrame:
    if codes is None:
        return df
    wanted = ordered_codes(codes)
    if len(wanted) <= PUSHED_CODES_MAX:
        return df.filter(F.col(col).isin(wanted))
    return df.join(_requested(spark, codes, col, positions=False), on=col, how="left_semi")


def query_bars(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None, period: str = "1m",
               begin: dt.date | None = None, end: dt.date | None = None, begin_time: str | None = None,
               end_time: str | None = None) -> DataFrame:
    """Bars of a period for codes and dates; an ``HHmm`` range applies on every day, never wrapping midnight."""
    b = stored_bars(spark, data_dir, period, begin, end).filter(within(F.col("trade_date"), begin, end))
    b = _keep_codes(b, spark, codes)
    if begin_time is not None or end_time is not None:
        hhmm = F.hour("trade_time") * 100 + F.minute("trade_time")
        lo = int(begin_time) if begin_time is not None else 0
        hi = int(end_time) if end_time is not None else 2359
        b = b.filter(hhmm.between(lo, hi))
    return b.select("code", "trade_time", "open", "high", "low", "close", "volume", "amount")


def query_snapshots(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
                    begin: dt.date | None = None, end: dt.date | None = None, begin_time: str | None = None,
                    end_time: str | None = None) -> DataFrame:
    """Five-level quotes for codes and exchange dates, optionally within an ``HHmmssSSS`` range each day."""
    q = E.flatten_ticks(L.read_table(spark, data_dir, "raw_responses"))
    q = q.filter(within(F.to_date("quote_time"), begin, end))
    q = _keep_codes(q, spark, codes)
    if begin_time is not None or end_time is not None:
        t = F.col("quote_time")
        clock = (F.hour(t) * 10_000_000 + F.minute(t) * 100_000 + F.second(t) * 1000
                 + F.date_format(t, "SSS").cast("int"))
        lo = int(begin_time) if begin_time is not None else 0
        hi = int(end_time) if end_time is not None else 235959999
        q = q.filter(clock.between(lo, hi))
    return q.select("code", "quote_time", "last_price", "ask_price", "ask_vol", "bid_price", "bid_vol")


def query_status_history(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
                         begin: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Status rows for requested codes in the caller's order, upper-case names, ``yyyyMMdd`` dates.

    Without a list every code is requested in code order.
    """
    s = L.status(spark, data_dir)
    s = s.filter(within(F.col("trade_date"), begin, end))
    if codes is None:
        req = position_by(s.select("market_code").distinct(), "market_code", "code_position")
    else:
        req = _requested(spark, codes, "market_code")
    out = s.join(req, on="market_code", how="inner")
    return out.select(
        F.col("market_code").alias("MARKET_CODE"), date_to_int(F.col("trade_date")).alias("TRADE_DATE"),
        F.col("preclose").alias("PRECLOSE"), F.col("high_limited").alias("HIGH_LIMITED"),
        F.col("low_limited").alias("LOW_LIMITED"), F.col("is_st").alias("IS_ST"),
        F.col("is_suspended").alias("IS_SUSPENDED"), F.col("code_position").alias("CODE_POSITION"),
    )


def query_statements(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
                     begin: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Statement payloads by report date, every revision kept."""
    st = L.statements(spark, data_dir).filter(within(F.col("report_date"), begin, end))
    st = _keep_codes(st, spark, codes, "market_code")
    return st.select("market_code", "period", "statement_type", "report_type", "ann_date", "actual_ann_date",
                     "report_date", "payload_json")


def known_as_of(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Statements and share-capital rows already public by ``cutoff`` (undated rows pass).

    Statements use the first of actual announcement, announcement, report
    date and period. Share capital must pass both
    ``coalesce(ann, change, ex_change)`` and ``coalesce(ex_change, change, ann)``.
    """
    c = _d(cutoff)
    st = L.statements(spark, data_dir)
    st_day = F.coalesce("actual_ann_date", "ann_date", "report_date", "period")
    st = st.filter(st_day.isNull() | (st_day <= c)).select(
        F.lit("statement").alias("kind"), "market_code", F.col("period").alias("key_date"), "ann_date",
        "statement_type", "report_type", "actual_ann_date")
    sc = L.share_capital(spark, data_dir)
    a = F.coalesce("ann_date", "change_date", "ex_change_date")
    b = F.coalesce("ex_change_date", "change_date", "ann_date")
    sc = sc.filter((a.isNull() | (a <= c)) & (b.isNull() | (b <= c))).select(
        F.lit("share_capital").alias("kind"), "market_code", F.col("change_date").alias("key_date"), "ann_date",
        F.lit(None).cast("string").alias("statement_type"), F.lit(None).cast("string").alias("report_type"),
        F.lit(None).cast("date").alias("actual_ann_date"))
    return st.unionByName(sc)


def previous_close_fallback(spark: SparkSession, data_dir: str, begin: dt.date | None = None, end: dt.date | None = None,
                            lookback_days: int = 31) -> DataFrame:
    """For codes without any status row: each bar day's previous close from daily bars, null limits.

    Bars are read from ``lookback_days`` before ``begin`` so the first day in
    range can see its previous bar; the output is clipped to [begin, end].
    """
    status_codes = L.read_table(spark, data_dir, "status_daily").select(
        clean_code(F.col("market_code")).alias("code")).distinct()
    earliest = begin - dt.timedelta(days=lookback_days) if begin else None
    bars = stored_bars(spark, data_dir, "1d", earliest, end).filter(within(F.col("trade_date"), earliest, end))
    bars = bars.join(status_codes, on="code", how="left_anti").select("code", "trade_date", "close")
    out = B.with_previous_close(bars, out="preclose").filter(within(F.col("trade_date"), begin, end))
    return out.select(F.col("code").alias("market_code"), "trade_date", "preclose",
                      F.lit(None).cast("double").alias("high_limited"), F.lit(None).cast("double").alias("low_limited"))


def adjust_prices(spark: SparkSession, data_dir: str, mode: str = "qfq") -> DataFrame:
    """Daily bars unadjusted ('none'), backward ('hfq') or forward ('qfq') adjusted by cumulative factors."""
    daily = stored_bars(spark, data_dir, "1d").select("code", "trade_date", "open", "high", "low", "close", "volume")
    return B.adjust_prices(daily, L.adj_factors(spark, data_dir), mode).select(
        "code", "trade_date", "open", "high", "low", "close", "volume")


def resample_bars(spark: SparkSession, data_dir: str, target: str = "week") -> DataFrame:
    """Daily bars from minute bars ('day'), or weekly (Monday start) / monthly bars from daily bars."""
    src = stored_bars(spark, data_dir, "1m" if target == "day" else "1d")
    return B.resample_bars(src, target).select(
        "code", "period_start", "open", "high", "low", "close", "volume", "amount", "bars")


def fill_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with absent open days inside each code's span filled from the previous close."""
    out = B.fill_missing_bars(stored_bars(spark, data_dir, "1d"), L.open_trade_days(spark, data_dir))
    return out.select("code", "trade_date", "open", "close", "volume", "is_filled")


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date, last date and row count per code and period of the bar table."""
    return stored_bars(spark, data_dir).groupBy("code", "period").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))


def pivot_factors(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
                  transposed: bool = False) -> DataFrame:
    """Factors as a date-by-code matrix: dates ascending, code columns in request order, no forward fill.

    Codes without any factor row get no column. Without a list, every factor
    code is a column in code order (the column list is schema-sized).

    ``transposed`` gives one row per code and one column per date instead, in
    no order of rows. Planning time grows with the square of the columns, so
    this is the form for many codes: the calendar bounds its width.
    """
    f = L.adj_factors(spark, data_dir)
    if transposed:
        f = _keep_codes(f, spark, codes)
        days = [r[0] for r in f.select(F.col("trade_date").cast("string")).distinct().orderBy("trade_date").collect()]
        return f.groupBy("code").pivot("trade_date", days).agg(F.first("factor_value"))
    present = [r[0] for r in f.select("code").distinct().orderBy("code").collect()]
    cols = [c for c in ordered_codes(codes) if c in set(present)] if codes is not None else present
    m = f.filter(F.col("code").isin(cols)).groupBy("trade_date").pivot("code", cols).agg(F.first("factor_value"))
    return m.orderBy("trade_date")


# Reference SQL (DuckDB) over the landed tables; tests compare the jobs with it.

ADJUST_PRICES_QFQ_SQL = L.CURATED_BARS_SQL + _FACTORS_CTE + r"""
, latest AS (SELECT code, arg_max_null(factor_value, trade_date) AS lf, true AS has FROM factors GROUP BY code)
, d AS (
  SELECT b.code, b.trade_date, b.open, b.high, b.low, b.close, b.volume,
         CASE WHEN f.trade_date IS NULL THEN 1.0 ELSE f.factor_value END AS fv
  FROM bars b ASOF LEFT JOIN factors f ON b.code = f.code AND b.trade_date >= f.trade_date
  WHERE b.period = '1d'
)
SELECT d.code, d.trade_date, d.open * d.fv / s.sc AS open, d.high * d.fv / s.sc AS high,
       d.low * d.fv / s.sc AS low, d.close * d.fv / s.sc AS close, d.volume
FROM d LEFT JOIN (SELECT code, CASE WHEN has THEN lf END AS sc FROM latest) s0 ON s0.code = d.code
CROSS JOIN LATERAL (SELECT CASE WHEN s0.code IS NULL THEN 1.0 ELSE s0.sc END AS sc) s
"""

RESAMPLE_BARS_WEEK_SQL = L.CURATED_BARS_SQL + r"""
SELECT code, CAST(date_trunc('week', trade_time) AS DATE) AS period_start,
       arg_min_null(open, trade_time) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, trade_time) AS close, sum(volume) AS volume, sum(amount) AS amount, count(*) AS bars
FROM bars WHERE period = '1d' GROUP BY ALL
"""

COVERAGE_PROFILE_SQL = L.CURATED_BARS_SQL + r"""
SELECT code, period, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS rows
FROM bars GROUP BY ALL
"""

QUERY_BARS_SQL = L.CURATED_BARS_SQL + r"""
SELECT code, trade_time, open, high, low, close, volume, amount FROM bars
WHERE period = '1m'
"""

FILL_MISSING_BARS_SQL = L.CURATED_BARS_SQL + r"""
, d AS (SELECT code, trade_date, open, close, volume FROM bars WHERE period = '1d')
, span AS (SELECT code, min(trade_date) lo, max(trade_date) hi FROM d GROUP BY code)
, cal AS (SELECT DISTINCT cal_date FROM trade_days WHERE is_open = 1)
, grid AS (
  SELECT s.code, c.cal_date AS trade_date FROM span s JOIN cal c ON c.cal_date BETWEEN s.lo AND s.hi
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.code = s.code AND d.trade_date = c.cal_date)
)
SELECT code, trade_date, open, close, volume, false AS is_filled FROM d
UNION ALL
SELECT g.code, g.trade_date, p.close, p.close, 0.0, true
FROM grid g ASOF LEFT JOIN d p ON g.code = p.code AND g.trade_date > p.trade_date
"""

PREVIOUS_CLOSE_FALLBACK_SQL = L.CURATED_BARS_SQL + r"""
, nostatus AS (
  SELECT DISTINCT code FROM bars WHERE period = '1d'
  EXCEPT SELECT DISTINCT upper(regexp_replace(market_code, '\s+', '', 'g')) FROM status_daily
), d AS (
  SELECT b.code, b.trade_date, b.close FROM bars b JOIN nostatus n USING (code)
  WHERE b.period = '1d'
), l AS (SELECT code, trade_date, lag(close) OVER (PARTITION BY code ORDER BY trade_date) AS preclose FROM d)
SELECT code AS market_code, trade_date, preclose, CAST(NULL AS DOUBLE) AS high_limited,
       CAST(NULL AS DOUBLE) AS low_limited
FROM l
"""


def drop_invalid_status_rows(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Landed status rows with a code and a trade date inside ``[begin, end]``."""
    from ledgerline.operators.combine import drop_invalid_rows

    return drop_invalid_rows(L.read_table(spark, data_dir, "status_daily"), ["market_code"], "trade_date", begin, end)


def daily_bars_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored daily bar with its company name and exchange from the latest master copy of its code.

    One master row per code (the latest snapshot, then the smallest name),
    so the bar count is preserved even where a code has many snapshots.
    """
    from ledgerline.operators.combine import any_left_join

    master = L.master(spark, data_dir).select(F.col("market_code").alias("code"), "snapshot_date", "comp_name",
                                              "exchange")
    bars = stored_bars(spark, data_dir, "1d").select("code", "trade_date", "close")
    out = any_left_join(bars, master, ["code"],
                        [F.col("snapshot_date").desc(), F.col("comp_name").asc_nulls_last(),
                         F.col("exchange").asc_nulls_last()])
    return out.select("code", "trade_date", "close", "comp_name", "exchange")


def corporate_event_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor changes, share-capital changes and statement announcements per code as one tagged timeline.

    The three change logs keep their own columns; a column one of them lacks
    is null in its rows.
    """
    from ledgerline.operators.combine import union_fragments

    factors = L.adj_factors(spark, data_dir).select("code", F.col("trade_date").alias("event_date"), "factor_value")
    shares = L.share_capital(spark, data_dir).select(
        F.col("market_code").alias("code"), F.col("change_date").alias("event_date"), "tot_share", "float_share")
    statements = L.statements(spark, data_dir).select(
        F.col("market_code").alias("code"), F.col("ann_date").alias("event_date"), "statement_type", "report_type")
    return union_fragments({"adj_factors": factors, "share_capital": shares, "statements": statements})

DROP_INVALID_STATUS_ROWS_SQL = r"""
SELECT * FROM status_daily
WHERE trade_date IS NOT NULL AND coalesce(regexp_replace(market_code, '^\s+|\s+$', '', 'g') <> '', false)
"""


def stored_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted distinct (period, code) pairs held by the stored bar table."""
    from ledgerline.operators.combine import distinct_dimension

    return distinct_dimension(stored_bars(spark, data_dir), ["period", "code"])


STORED_CODES_SQL = L.CURATED_BARS_SQL + "SELECT DISTINCT period, code FROM bars ORDER BY period, code"
