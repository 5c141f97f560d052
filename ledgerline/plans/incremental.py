"""Incremental selection: what is still due per code, table or scope.

Instead of looping over codes to decide what to request, a universe is
joined to its cursors and the due windows are computed for all codes in
one plan. The clock is always an explicit argument.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import business_date, is_weekday, ntz_lit, utc_wallclock
from ledgerline.functions.text import value_after
from ledgerline.operators.cursors import MIN_BAR_CURSOR
from ledgerline.operators.cursors import common_cursor as _common_cursor
from ledgerline.operators.cursors import key_cursors as _key_cursors
from ledgerline.operators.cursors import start_after_cursor
from ledgerline.operators.dedupe import latest_per_key
from ledgerline.operators.keyed import open_table, publish_table, table_exists
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L
from ledgerline.plans.loads import cursors_path, merge_bars, stored_bars
from ledgerline.plans import universes as U

# Received-at cutoff splitting the landed bars into "stored" and "new batch".
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def _d(v) -> F.Column:
    return F.lit(v).cast("date")


def _bounds(spark: SparkSession, data_dir: str, table: str, column: str, begin: dt.date | None,
            end: dt.date | None) -> tuple[dt.date | None, dt.date | None]:
    """The given bounds; a missing one is the first or last day in the table."""
    if begin is None or end is None:
        first, last = L.read_table(spark, data_dir, table).agg(F.min(column), F.max(column)).first()
        begin, end = begin or first, end or last
    return begin, end


def key_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest daily-bar date per code; pre-1990 dates count as no cursor."""
    return _key_cursors(stored_bars(spark, data_dir, "1d"), ["code"], "trade_date")


def common_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date up to which every current stock is loaded, null if any has no daily bars."""
    requested = U.current_securities_of(L.master(spark, data_dir), "1").select(F.col("market_code").alias("code"))
    cursors = _key_cursors(stored_bars(spark, data_dir, "1d"), ["code"], "trade_date")
    return _common_cursor(requested, cursors)


def table_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide maximum of each table's declared cursor column."""
    parts = [("adj_factors", "trade_date"), ("status_daily", "trade_date"), ("statements", "report_date"),
             ("share_capital", "change_date")]
    frames = [L.read_table(spark, data_dir, t).agg(F.max(c).alias("cursor_date"))
              .select(F.lit(t).alias("table_name"), "cursor_date") for t, c in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole log row at the greatest finished_at per (task, scope, run date)."""
    log = L.load_log(spark, data_dir)
    w = latest_per_key(log, ["task_name", "scope_key", "run_date"],
                       [F.col("finished_at").desc_nulls_last(), F.col("started_at").desc_nulls_last(),
                        F.col("status").asc_nulls_last()])
    return w.select("task_name", "scope_key", "run_date", "status", "row_count", "end_date",
                    F.col("finished_at").alias("finished_at"))


def _status(c: str = "status") -> F.Column:
    return F.lower(F.trim(F.col(c)))


def last_success_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint of the most recently finished success per (task, scope); not the greatest date."""
    log = L.load_log(spark, data_dir).filter(_status() == "success")
    w = latest_per_key(log, ["task_name", "scope_key"],
                       [F.col("finished_at").desc_nulls_last(), F.col("started_at").desc_nulls_last(),
                        F.coalesce("end_date", "start_date").desc_nulls_last()])
    return w.select("task_name", "scope_key", F.coalesce("end_date", "start_date").alias("checkpoint_date"),
                    F.col("finished_at").alias("finished_at"))


def select_after_cursor(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Per listed stock, the day window still due after its daily-bar cursor.

    Without bounds the calendar table's own range is used.
    """
    begin, end = _bounds(spark, data_dir, "trade_days", "cal_date", begin, end)
    universe = U.stock_codes(L.listing_history(spark, data_dir))
    cursors = _key_cursors(stored_bars(spark, data_dir, "1d"), ["code"], "trade_date")
    r = universe.join(cursors, on="code", how="left")
    r = r.withColumn("start_date", start_after_cursor("cursor_date", begin)).withColumn("end_date", _d(end))
    return r.filter(F.col("start_date") <= F.col("end_date")).select("code", "cursor_date", "start_date", "end_date")


def select_with_revisions(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                          end: dt.date | None = None, force: bool = False,
                          lookback_days: int = 400) -> DataFrame:
    """Statement rows due per code, reaching back ``lookback_days`` before its cursor for restatements.

    Without bounds the statements' own range of report dates is used.
    """
    st = L.statements(spark, data_dir)
    begin, end = _bounds(spark, data_dir, "statements", "report_date", begin, end)
    cur = st.groupBy("market_code").agg(F.max("report_date").alias("_cursor"))
    b = _d(begin)
    start = b if force else F.when(F.col("_cursor").isNull(), b).otherwise(
        F.greatest(b, F.date_sub(F.col("_cursor"), lookback_days)))
    rows = st.join(cur, on="market_code", how="left").withColumn("start_date", start)
    rows = rows.filter((F.col("report_date") >= F.col("start_date")) & (F.col("report_date") <= _d(end)))
    return rows.select("market_code", "period", "statement_type", "report_type", "ann_date", "actual_ann_date",
                       "start_date")


def select_from_cursor(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                       end: dt.date | None = None, resume: bool = False) -> DataFrame:
    """Factor window per code re-reading the cursor day; complete codes are skipped.

    Without bounds the calendar table's own range is used.
    """
    begin, end = _bounds(spark, data_dir, "trade_days", "cal_date", begin, end)
    cur = L.adj_factors(spark, data_dir).groupBy("code").agg(F.max("trade_date").alias("cursor_date"))
    e = _d(end)
    skip = (F.col("cursor_date") >= e) if resume else (F.col("cursor_date") > e)
    out = cur.filter(F.col("cursor_date").isNull() | ~skip)
    return out.select("code", "cursor_date",
                      F.when(F.col("cursor_date").isNull(), _d(begin))
                      .otherwise(F.greatest(_d(begin), F.col("cursor_date"))).alias("start_date"))


def select_business_days(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = dt.datetime(2025, 1, 10, 12, 0)) -> DataFrame:
    """Weekdays after the status table's cursor up to the expected business date at ``as_of`` (UTC)."""
    status = L.read_table(spark, data_dir, "status_daily")
    bounds = status.agg(F.max("trade_date").alias("_cursor")).withColumn(
        "_expected", business_date(ntz_lit(as_of)))
    lo = F.date_add(F.col("_cursor"), 1)
    days = F.when(lo <= F.col("_expected"), F.sequence(lo, F.col("_expected")))
    out = bounds.select(F.explode_outer(days).alias("due_date")).filter(F.col("due_date").isNotNull())
    return out.filter(is_weekday(F.col("due_date")))


def _quarter_end(qstart: F.Column) -> F.Column:
    return F.last_day(F.add_months(qstart, 2))


def pending_periods(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 15),
                    floor: dt.date = dt.date(2010, 3, 31)) -> DataFrame:
    """Per listed stock, quarter ends after its statement cursor up to the last completed quarter."""
    universe = U.stock_codes(L.listing_history(spark, data_dir))
    cur = L.read_table(spark, data_dir, "statements").groupBy(F.upper(F.trim("market_code")).alias("code")).agg(
        F.max("report_date").alias("_cursor"))
    r = universe.join(cur, on="code", how="left")
    a = _d(as_of)
    qs = F.trunc(F.date_sub(a, 1), "quarter")
    last_q = F.when(_quarter_end(qs) < a, _quarter_end(qs)).otherwise(F.date_sub(qs, 1))
    cq = F.trunc(F.col("_cursor"), "quarter")
    first_qs = F.when(F.col("_cursor").isNull(), F.trunc(_d(floor), "quarter")).otherwise(
        F.when(_quarter_end(cq) > F.col("_cursor"), cq).otherwise(F.add_months(cq, 3)))
    last_qs = F.trunc(last_q, "quarter")
    seq = F.when(first_qs <= last_qs, F.sequence(first_qs, last_qs, F.expr("INTERVAL 3 MONTH")))
    out = r.select("code", "_cursor", F.explode_outer(seq).alias("_qs")).filter(F.col("_qs").isNotNull())
    return out.select("code", _quarter_end(F.col("_qs")).alias("quarter_end"))


def expected_slices(spark: SparkSession, data_dir: str, begin: dt.date | None = None, end: dt.date | None = None,
                    periods: Sequence[str] = ("1d", "1m")) -> DataFrame:
    """Weekdays in [begin, end] (holidays included) crossed with the period values.

    Without bounds the calendar table's own range is used.
    """
    cal = L.read_table(spark, data_dir, "trade_days")
    b = _d(begin) if begin else F.col("_lo")
    e = _d(end) if end else F.col("_hi")
    bounds = cal.agg(F.min("cal_date").alias("_lo"), F.max("cal_date").alias("_hi"))
    days = F.when(b <= e, F.sequence(b, e))
    grid = bounds.select(F.explode_outer(days).alias("slice_date")).filter(F.col("slice_date").isNotNull())
    grid = grid.filter(is_weekday(F.col("slice_date")))
    per = F.array(*[F.lit(p) for p in periods])
    return grid.select("slice_date", F.explode(per).alias("period"))


def month_spans(begin: Column, end: Column) -> Column:
    """``span_begin, span_end`` of each calendar month in [begin, end], clipped to these days."""
    starts = F.when(begin <= end, F.sequence(F.trunc(begin, "month"), end, F.expr("INTERVAL 1 MONTH")))
    return F.transform(starts, lambda day: F.struct(
        F.greatest(day, begin).alias("span_begin"), F.least(F.last_day(day), end).alias("span_end")))


def day_spans(begin: Column, end: Column, days: int) -> Column:
    """``span_begin, span_end`` of consecutive spans of ``days`` days in [begin, end]; the last may be shorter."""
    starts = F.when(begin <= end, F.sequence(begin, end, F.expr(f"INTERVAL {int(days)} DAY")))
    return F.transform(starts, lambda day: F.struct(
        day.alias("span_begin"), F.least(F.date_add(day, days - 1), end).alias("span_end")))


def plan_request_spans(spark: SparkSession, data_dir: str, minute_days: int = 7) -> DataFrame:
    """The date spans to request bars for, over the whole calendar, with their open days.

    Daily bars are requested by the month, minute bars by ``minute_days`` days.
    Spans without an open day are left out.
    """
    calendar = L.read_table(spark, data_dir, "trade_days").filter("cal_date IS NOT NULL")
    bounds = calendar.agg(F.min("cal_date").alias("lo"), F.max("cal_date").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    spans = {"1d": month_spans(lo, hi), "1m": day_spans(lo, hi, minute_days)}
    grid = reduce(DataFrame.unionByName, [
        bounds.select(F.lit(period).alias("period"), F.inline(made)) for period, made in spans.items()])
    by_day = grid.select("*", F.explode(F.sequence("span_begin", "span_end")).alias("cal_date"))
    open_days = calendar.filter("is_open = 1").select("cal_date").distinct()
    return by_day.join(open_days, "cal_date").groupBy("period", "span_begin", "span_end").agg(F.count("*").alias("open_days"))


def skip_loaded_scopes(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2024, 6, 4),
                       mode: str = "today") -> DataFrame:
    """Daily-bar load scopes still to run under ``mode`` 'today', 'resume' or 'rows'."""
    log = L.load_log(spark, data_dir).filter(F.col("task_name") == "daily_bars")
    scopes = log.select("task_name", "scope_key").distinct()
    ok = log.filter(_status() == "success")
    if mode == "today":
        done = ok.filter(F.col("run_date") == _d(run_date)).select("task_name", "scope_key")
    elif mode == "resume":
        done = ok.select("task_name", "scope_key")
    elif mode == "rows":
        have = stored_bars(spark, data_dir, "1d").select("code").distinct()
        done = (scopes.withColumn("code", value_after(F.col("scope_key"), "code"))
                .join(have, on="code", how="left_semi").select("task_name", "scope_key"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return scopes.join(done.distinct(), on=["task_name", "scope_key"], how="left_anti")


def incomplete_codes(spark: SparkSession, data_dir: str, end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """(task, code) pairs whose load is incomplete.

    Minute bars: complete when the stored minute bars reach ``end``, or a
    success exists and minute rows still exist. Other tasks: complete when
    every scope of the code has a success.
    """
    log = L.load_log(spark, data_dir).withColumn("code", value_after(F.col("scope_key"), "code"))
    log = log.filter(F.col("code").isNotNull())
    scope_ok = log.groupBy("task_name", "code", "scope_key").agg(
        F.max((_status() == "success").cast("int")).alias("_ok"))
    per_code = scope_ok.groupBy("task_name", "code").agg(
        F.min("_ok").alias("_all_ok"), F.max("_ok").alias("_any_ok"))
    minute = stored_bars(spark, data_dir, "1m").groupBy("code").agg(F.max("trade_date").alias("_last"))
    j = per_code.join(minute, on="code", how="left")
    is_min = F.col("task_name") == "minute_bars"
    complete_min = (F.col("_last") >= _d(end)) | ((F.col("_any_ok") == 1) & F.col("_last").isNotNull())
    complete_other = F.col("_all_ok") == 1
    complete = F.when(is_min, F.coalesce(complete_min, F.lit(False))).otherwise(complete_other)
    return j.filter(~complete).select("task_name", "code")


def advance_cursors(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per listed stock and period, the cursor after a batch: prior cursor or the batch's maximum.

    The batch is what was received from ``cutoff`` on. Status 'advanced',
    'unchanged' or 'unresolved' (no prior cursor, no batch rows). The cursor
    table is written to the warehouse.
    """
    landed = L.read_landed_bars(spark, data_dir)
    arrived = utc_wallclock(landed, "received_at") >= ntz_lit(cutoff)
    # Repeated rows don't change a maximum, so one pass without a dedupe gives both sides.
    bars = L.parse_bars(landed.withColumn("batch_id", arrived.cast("bigint"))).filter(F.col("drop_reason").isNull())
    day = F.col("trade_date")
    series = bars.groupBy("code", "period").agg(
        F.max(F.when((F.col("batch_id") == 0) & (day >= F.lit(MIN_BAR_CURSOR).cast("date")), day)).alias("_prior"),
        F.max(F.when(F.col("batch_id") == 1, day)).alias("_batch"))
    universe = U.stock_codes(L.listing_history(spark, data_dir)).select(
        "code", F.explode(F.array(F.lit("1d"), F.lit("1m"))).alias("period"))
    r = universe.join(series, on=["code", "period"], how="left")
    new = F.greatest("_prior", "_batch")
    st = (F.when(F.col("_prior").isNull() & F.col("_batch").isNull(), F.lit("unresolved"))
           .when(F.col("_prior").isNull() | (F.col("_batch") > F.col("_prior")), F.lit("advanced"))
           .otherwise(F.lit("unchanged")))
    out = r.select("code", "period", new.alias("cursor_date"), st.alias("status"))
    target = f"{warehouse_for(spark, data_dir)}/bar_cursors"
    publish_table(spark, out, target)
    return open_table(spark, target)


# Up to so many cursors (some 40 bytes each) are sent to every task.
BROADCAST_CURSORS = 500_000


def load_bars_after_cursors(spark: SparkSession, data_dir: str, landed: DataFrame, target: str) -> DataFrame:
    """Merge landed bars dated after their series' stored cursor into the bar table at ``target``.

    Late rows for days on or before the cursor are not loaded (the cursor
    rule); series without a cursor are loaded whole. Cursors are kept beside
    the table and move only after every month is in. A load that failed
    half-way is therefore completed by a rerun, and a rerun of a finished one
    changes nothing.
    """
    parsed = L.parse_bars(landed)
    if table_exists(spark, cursors_path(target)):
        cursors = open_table(spark, cursors_path(target)).withColumnRenamed("cursor_date", "_cursor")
        if cursors.count() <= BROADCAST_CURSORS:
            cursors = F.broadcast(cursors)
        # invalid rows stay in the batch so the loader counts them
        parsed = (parsed.join(cursors, on=["code", "period"], how="left")
                  .filter(F.col("drop_reason").isNotNull() | F.col("_cursor").isNull()
                          | (F.col("trade_date") > F.col("_cursor")))
                  .drop("_cursor"))
    merge_bars(spark, data_dir, parsed, target, task_name="bars_after_cursors")
    return open_table(spark, target)


# Reference SQL (DuckDB) over the landed tables; tests compare the jobs with it.
KEY_CURSORS_SQL = L.CURATED_BARS_SQL + r"""
SELECT code, max(CASE WHEN trade_date >= DATE '1990-01-01' THEN trade_date END) AS cursor_date
FROM bars WHERE period = '1d' GROUP BY code
"""

TABLE_CURSOR_SQL = r"""
SELECT 'adj_factors' AS table_name, max(trade_date) AS cursor_date FROM adj_factors
UNION ALL SELECT 'status_daily', max(trade_date) FROM status_daily
UNION ALL SELECT 'statements', max(report_date) FROM statements
UNION ALL SELECT 'share_capital', max(change_date) FROM share_capital
"""

LATEST_LOAD_STATE_SQL = r"""
SELECT task_name, scope_key, run_date, status, row_count, end_date, finished_at FROM load_log
QUALIFY row_number() OVER (PARTITION BY task_name, scope_key, run_date
                           ORDER BY finished_at DESC NULLS LAST, started_at DESC NULLS LAST, status) = 1
"""

LAST_SUCCESS_CHECKPOINT_SQL = r"""
SELECT task_name, scope_key, coalesce(end_date, start_date) AS checkpoint_date, finished_at FROM load_log
WHERE lower(trim(status)) = 'success'
QUALIFY row_number() OVER (PARTITION BY task_name, scope_key
                           ORDER BY finished_at DESC NULLS LAST, started_at DESC NULLS LAST,
                                    coalesce(end_date, start_date) DESC NULLS LAST) = 1
"""

SELECT_AFTER_CURSOR_SQL = L.CURATED_BARS_SQL + r"""
, u AS (SELECT DISTINCT upper(regexp_replace(code, '\s+', '', 'g')) AS code FROM listing_history
        WHERE security_type = '1')
, c AS (SELECT code, max(CASE WHEN trade_date >= DATE '1990-01-01' THEN trade_date END) AS cursor_date
        FROM bars WHERE period = '1d' GROUP BY code)
, s AS (
  SELECT u.code, c.cursor_date,
         CASE WHEN c.cursor_date IS NULL THEN d.lo
              ELSE greatest(d.lo, CAST(c.cursor_date + INTERVAL 1 DAY AS DATE)) END AS start_date,
         d.hi AS end_date
  FROM u LEFT JOIN c USING (code) CROSS JOIN (SELECT min(cal_date) AS lo, max(cal_date) AS hi FROM trade_days) d
)
SELECT * FROM s WHERE start_date <= end_date
"""

SELECT_FROM_CURSOR_SQL = r"""
WITH f AS (SELECT upper(regexp_replace(code, '\s+', '', 'g')) AS code, max(trade_date) AS cursor_date
           FROM adj_factors GROUP BY 1)
SELECT code, cursor_date, greatest(lo, cursor_date) AS start_date
FROM f CROSS JOIN (SELECT min(cal_date) AS lo, max(cal_date) AS hi FROM trade_days)
WHERE NOT cursor_date > hi
"""

SELECT_BUSINESS_DAYS_SQL = r"""
WITH b AS (SELECT max(trade_date) AS cur FROM status_daily)
SELECT CAST(d AS DATE) AS due_date
FROM b, generate_series(b.cur + INTERVAL 1 DAY, TIMESTAMP '2025-01-10', INTERVAL 1 DAY) g(d)
WHERE isodow(d) <= 5
"""

EXPECTED_SLICES_SQL = r"""
WITH b AS (SELECT min(cal_date) lo, max(cal_date) hi FROM trade_days)
SELECT CAST(d AS DATE) AS slice_date, p.period
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d), (VALUES ('1d'), ('1m')) p(period)
WHERE isodow(d) <= 5
"""

PLAN_REQUEST_SPANS_SQL = r"""
WITH b AS (SELECT min(cal_date) AS lo, max(cal_date) AS hi FROM trade_days),
d AS (SELECT DISTINCT cal_date, lo, hi FROM trade_days, b WHERE is_open = 1),
s AS (
  SELECT '1d' AS period, greatest(date_trunc('month', cal_date)::DATE, lo) AS span_begin, least(last_day(cal_date), hi) AS span_end FROM d
  UNION ALL
  SELECT '1m', CAST(lo + 7 * ((cal_date - lo) // 7)::INTEGER AS DATE), least(CAST(lo + 7 * ((cal_date - lo) // 7)::INTEGER + 6 AS DATE), hi) FROM d
)
SELECT period, span_begin, span_end, count(*) AS open_days FROM s GROUP BY ALL
"""

SKIP_LOADED_SCOPES_SQL = r"""
SELECT DISTINCT task_name, scope_key FROM load_log l WHERE task_name = 'daily_bars'
AND NOT EXISTS (SELECT 1 FROM load_log s WHERE s.task_name = l.task_name AND s.scope_key = l.scope_key
                AND lower(trim(s.status)) = 'success' AND s.run_date = DATE '2024-06-04')
"""

PENDING_PERIODS_SQL = r"""
WITH u AS (SELECT DISTINCT upper(regexp_replace(code, '\s+', '', 'g')) AS code FROM listing_history
           WHERE security_type = '1'),
c AS (SELECT upper(trim(market_code)) AS code, max(report_date) AS cur FROM statements GROUP BY 1),
q AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS qe
      FROM generate_series(TIMESTAMP '2010-03-01', TIMESTAMP '2025-01-14', INTERVAL 3 MONTH) g(d))
SELECT u.code, q.qe AS quarter_end FROM u LEFT JOIN c USING (code) JOIN q
  ON q.qe > coalesce(c.cur, DATE '2010-03-30') AND q.qe < DATE '2025-01-15'
"""
