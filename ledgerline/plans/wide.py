"""Point-in-time daily tables: bars joined to status, factors and share capital.

The base is the daily bar table, whose row count is kept. Status is attached
by code and day. Of factors and share capital each day gets the row in force,
never a later one, so adding future rows never changes a past day. All three
are attached in one pass over the bars.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.asof import Changes, asof_join_all, asof_join_by_month
from ledgerline.operators.bars import with_asof_factor, with_previous_close
from ledgerline.operators.keyed import open_table, publish_table, replace_months, table_exists
from ledgerline.functions.dates import month_key
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L
from ledgerline.plans.loads import stored_bars

WIDE_COLUMNS = ("code", "trade_date", "open", "high", "low", "close", "volume", "preclose", "high_limited",
                "low_limited", "is_st", "is_suspended", "factor_value", "adj_close", "tot_share", "float_share")
BASE_TABLES = ("bars", "status", "adj_factors", "share_capital")


def daily_close_with_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code and trading day: close, previous close, factor in force and adjusted close."""
    daily = stored_bars(spark, data_dir, "1d").select("code", "trade_date", "close")
    out = with_previous_close(daily)
    out = with_asof_factor(out, L.adj_factors(spark, data_dir))
    return out.select("code", "trade_date", "close", "prev_close", "factor_value",
                      (F.col("close") * F.col("factor_value")).alias("adj_close"))


def wide_table(daily: DataFrame, status: DataFrame, factors: DataFrame, shares: DataFrame) -> DataFrame:
    """The daily point-in-time wide table as a lazy DataFrame: one read and one shuffle of the bars."""
    base = daily.select("code", "trade_date", "open", "high", "low", "close", "volume")
    flags = ["preclose", "high_limited", "low_limited", "is_st", "is_suspended"]
    out = asof_join_all(base, [
        Changes(status.withColumnRenamed("market_code", "code"), "trade_date", flags, same_time_only=True),
        Changes(factors, "trade_date", ["factor_value"], matched_col="_has_factor"),
        Changes(shares.withColumnRenamed("market_code", "code"), "change_date", ["tot_share", "float_share"],
                [F.col("ann_date").desc_nulls_last()]),
    ], by=["code"], left_time="trade_date")
    # before a code's first factor row the factor is 1; a null in the newest row stays null
    factor = F.when(F.col("_has_factor"), F.col("factor_value")).otherwise(F.lit(1.0))
    out = out.withColumn("factor_value", factor).withColumn("adj_close", F.col("close") * F.col("factor_value"))
    return out.select(*WIDE_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str):
    return (stored_bars(spark, data_dir, "1d"), L.status(spark, data_dir),
            L.adj_factors(spark, data_dir), L.share_capital(spark, data_dir))


def definition_fingerprint(df: DataFrame, definition: str) -> tuple[str, str]:
    """(layout fingerprint, definition fingerprint) of a wide-table build."""
    layout = hashlib.sha1(df.schema.json().encode("utf-8")).hexdigest()
    text = hashlib.sha1(definition.encode("utf-8")).hexdigest()
    return layout, text


def _read_state(spark: SparkSession, state_path: str) -> dict | None:
    if not table_exists(spark, state_path):
        return None
    rows = spark.read.json(state_path).orderBy(F.col("recorded_at").desc()).limit(1).collect()
    return rows[0].asDict() if rows else None


def _record_state(spark: SparkSession, state_path: str, state: dict) -> None:
    spark.createDataFrame([state]).write.mode("append").json(state_path)


def materialize_wide_table(spark: SparkSession, df: DataFrame, target: str, definition: str,
                           base_paths: Sequence[str] = (), partition_col: str | None = "month", sort_cols: Sequence[str] = ("code", "trade_date")) -> str:
    """Fully refresh a derived table and record the action taken.

    ``create_and_sync`` when there is no target, ``rebuild`` when the layout or
    definition fingerprint changed, else ``sync``. Refuses a target that is
    one of its base tables. The new table is written beside the old one,
    so readers see the old table until the new one is complete; the state is
    saved only after that.
    """
    norm = target.rstrip("/")
    if any(norm == b.rstrip("/") for b in base_paths):
        raise ValueError(f"refusing to overwrite base table {target}")
    layout, text = definition_fingerprint(df, definition)
    state_path = norm + "._state"
    prev = _read_state(spark, state_path)
    if not table_exists(spark, norm):
        action = "create_and_sync"
    elif prev is None or prev.get("layout") != layout or prev.get("definition") != text:
        action = "rebuild"
    else:
        action = "sync"
    data = df.withColumn("month", month_key(F.col("trade_date"))) if partition_col == "month" else df
    publish_table(spark, data, norm, partition_col, sort_cols=sort_cols)
    _record_state(spark, state_path, {"target": norm, "action": action, "layout": layout,
                                      "definition": text, "recorded_at": _now_text(spark)})
    return action


def _now_text(spark: SparkSession) -> str:
    return spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).first()[0]


def build_daily_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the point-in-time daily wide table and return it as stored."""
    df = wide_table(*_inputs(spark, data_dir))
    wh = warehouse_for(spark, data_dir)
    target = f"{wh}/wide_daily"
    materialize_wide_table(spark, df, target, definition="wide_daily:v1:" + ",".join(WIDE_COLUMNS),
                           base_paths=[f"{wh}/{t}" for t in BASE_TABLES])
    return open_table(spark, target).select(*WIDE_COLUMNS)


BY_MONTH_COLUMNS = ("code", "trade_date", "close", "factor_value", "adj_close", "tot_share")


def wide_table_for_months(daily: DataFrame, status: DataFrame, factors: DataFrame, shares: DataFrame,
                          months: Sequence[int]) -> DataFrame:
    """The wide table restricted to ``months`` (yyyyMM).

    Bars and status get both month bounds; factor and share-capital rows get
    only the upper bound (the next month start of the last month), so as-of
    values reach back across earlier months. The as-of condition already
    keeps each month's rows from seeing later changes.
    """
    months = sorted(set(int(m) for m in months))
    in_months = month_key(F.col("trade_date")).isin(months)
    last = months[-1]
    upper = F.add_months(F.make_date(F.lit(last // 100), F.lit(last % 100), F.lit(1)), 1)
    return wide_table(
        daily.filter(in_months), status.filter(in_months),
        factors.filter(F.col("trade_date") < upper), shares.filter(F.col("change_date") < upper),
    )


def build_wide_table_by_month(spark: SparkSession, data_dir: str, months: Sequence[int] | None = None) -> DataFrame:
    """Build the daily wide table for given months.

    Only the built months are replaced, in one swap; a built month without
    rows is removed. Without a list, every month of the bars is built, and
    months that have left the bars go too, so the table equals the one built
    in one go. The months built are recorded beside the table.
    """
    daily, status, factors, shares = _inputs(spark, data_dir)
    target = f"{warehouse_for(spark, data_dir)}/wide_by_month"
    replaced = {int(m) for m in months or ()}
    if months is None:
        months = [r[0] for r in daily.select(month_key(F.col("trade_date")).alias("m")).distinct().collect()]
        stored = open_table(spark, target).select("month").distinct().collect() if table_exists(spark, target) else []
        replaced = {*months, *(r[0] for r in stored)}
    months = sorted({int(m) for m in months})
    built = wide_table_for_months(daily, status, factors, shares, months or [190001]).withColumn(
        "month", month_key(F.col("trade_date")))
    replace_months(spark, target, built, "month", replaced, sort_cols=["code", "trade_date"])
    _record_state(spark, target + "._months", {"months": ",".join(map(str, months)), "recorded_at": _now_text(spark)})
    return open_table(spark, target).select(*BY_MONTH_COLUMNS)


MINUTE_COLUMNS = ("code", "trade_time", "trade_date", "close", "volume", "factor_value", "adj_close", "float_share",
                  "prev_day_close")


def minute_wide_table(minutes: DataFrame, daily: DataFrame, factors: DataFrame, shares: DataFrame) -> DataFrame:
    """Minute bars with the factor, float shares and previous day's close in force on their day.

    A daily close is in force from the next day on, so a bar never sees its
    own day's.
    """
    closes = daily.select("code", F.date_add("trade_date", 1).alias("known_from"), F.col("close").alias("prev_day_close"))
    out = asof_join_by_month(minutes.select("code", "trade_time", "trade_date", "close", "volume"), [
        Changes(factors, "trade_date", ["factor_value"], matched_col="_has_factor"),
        Changes(shares.withColumnRenamed("market_code", "code"), "change_date", ["float_share"],
                [F.col("ann_date").desc_nulls_last(), F.col("float_share").desc_nulls_last()]),
        Changes(closes, "known_from", ["prev_day_close"]),
    ], by=["code"], left_time="trade_date")
    factor = F.when(F.col("_has_factor"), F.col("factor_value")).otherwise(F.lit(1.0))
    return out.withColumn("factor_value", factor).withColumn("adj_close", F.col("close") * F.col("factor_value")).select(
        *MINUTE_COLUMNS)


def build_minute_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the minute wide table, partitioned by month, and return it."""
    bars = stored_bars(spark, data_dir)
    df = minute_wide_table(bars.filter("period = '1m'"), bars.filter("period = '1d'"), L.adj_factors(spark, data_dir),
                           L.share_capital(spark, data_dir))
    wh = warehouse_for(spark, data_dir)
    target = f"{wh}/wide_minute"
    materialize_wide_table(spark, df, target, definition="wide_minute:v1:" + ",".join(MINUTE_COLUMNS),
                           base_paths=[f"{wh}/{t}" for t in BASE_TABLES], sort_cols=("code", "trade_time"))
    return open_table(spark, target).select(*MINUTE_COLUMNS)


# Reference SQL (DuckDB) over the landed tables; tests compare the jobs with it.
_FACTORS_CTE = r"""
, factors AS (
  SELECT upper(regexp_replace(code, '\s+', '', 'g')) AS code, trade_date, factor_value
  FROM adj_factors
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(code, '\s+', '', 'g')), trade_date
                             ORDER BY ingest_seq DESC) = 1
)
"""

DAILY_CLOSE_WITH_ADJUSTMENT_SQL = L.CURATED_BARS_SQL + _FACTORS_CTE + r"""
, d AS (
  SELECT code, trade_date, close, lag(close) OVER (PARTITION BY code ORDER BY trade_date) AS prev_close
  FROM bars WHERE period = '1d'
)
SELECT d.code, d.trade_date, d.close, d.prev_close,
       CASE WHEN f.trade_date IS NULL THEN 1.0 ELSE f.factor_value END AS factor_value,
       d.close * CASE WHEN f.trade_date IS NULL THEN 1.0 ELSE f.factor_value END AS adj_close
FROM d ASOF LEFT JOIN factors f ON d.code = f.code AND d.trade_date >= f.trade_date
"""

_STATUS_SHARES_CTE = r"""
, status AS (
  SELECT trade_date, upper(regexp_replace(market_code, '\s+', '', 'g')) AS code, preclose, high_limited,
         low_limited,
         CASE trim(is_st_sec) WHEN '1' THEN true WHEN '0' THEN false END AS is_st,
         CASE trim(is_susp_sec) WHEN '1' THEN true WHEN '0' THEN false END AS is_suspended
  FROM status_daily
  QUALIFY row_number() OVER (PARTITION BY trade_date, upper(regexp_replace(market_code, '\s+', '', 'g'))
      ORDER BY preclose NULLS LAST, high_limited NULLS LAST, low_limited NULLS LAST,
               price_high_lmt_rate NULLS LAST, price_low_lmt_rate NULLS LAST, is_st NULLS LAST,
               is_suspended NULLS LAST) = 1
), shares AS (
  SELECT upper(regexp_replace(market_code, '\s+', '', 'g')) AS code, change_date, tot_share, float_share
  FROM share_capital
  WHERE change_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(market_code, '\s+', '', 'g')), change_date
                             ORDER BY ann_date DESC NULLS LAST, tot_share NULLS LAST,
                                      float_share NULLS LAST) = 1
)
"""

BUILD_DAILY_WIDE_TABLE_SQL = L.CURATED_BARS_SQL + _FACTORS_CTE + _STATUS_SHARES_CTE + r"""
, base AS (
  SELECT b.code, b.trade_date, b.open, b.high, b.low, b.close, b.volume,
         s.preclose, s.high_limited, s.low_limited, s.is_st, s.is_suspended
  FROM bars b LEFT JOIN status s ON s.code = b.code AND s.trade_date = b.trade_date
  WHERE b.period = '1d'
), withf AS (
  SELECT base.*, CASE WHEN f.trade_date IS NULL THEN 1.0 ELSE f.factor_value END AS factor_value
  FROM base ASOF LEFT JOIN factors f ON base.code = f.code AND base.trade_date >= f.trade_date
)
SELECT w.code, w.trade_date, w.open, w.high, w.low, w.close, w.volume, w.preclose, w.high_limited,
       w.low_limited, w.is_st, w.is_suspended, w.factor_value, w.close * w.factor_value AS adj_close,
       sh.tot_share, sh.float_share
FROM withf w ASOF LEFT JOIN shares sh ON w.code = sh.code AND w.trade_date >= sh.change_date
"""

BUILD_WIDE_TABLE_BY_MONTH_SQL = (
    "SELECT code, trade_date, close, factor_value, adj_close, tot_share FROM ("
    + BUILD_DAILY_WIDE_TABLE_SQL + ")"
)

BUILD_MINUTE_WIDE_TABLE_SQL = L.CURATED_BARS_SQL + _FACTORS_CTE + r"""
, shares AS (
  SELECT upper(regexp_replace(market_code, '\s+', '', 'g')) AS code, change_date, float_share
  FROM share_capital
  WHERE change_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(market_code, '\s+', '', 'g')), change_date
                             ORDER BY ann_date DESC NULLS LAST, float_share DESC NULLS LAST) = 1
), days AS (SELECT code, trade_date, close FROM bars WHERE period = '1d'
), withf AS (
  SELECT b.*, CASE WHEN f.trade_date IS NULL THEN 1.0 ELSE f.factor_value END AS factor_value
  FROM (SELECT code, trade_time, trade_date, close, volume FROM bars WHERE period = '1m') b
  ASOF LEFT JOIN factors f ON b.code = f.code AND b.trade_date >= f.trade_date
), withs AS (
  SELECT w.*, s.float_share FROM withf w ASOF LEFT JOIN shares s ON w.code = s.code AND w.trade_date >= s.change_date
)
SELECT w.code, w.trade_time, w.trade_date, w.close, w.volume, w.factor_value, w.close * w.factor_value AS adj_close,
       w.float_share, d.close AS prev_day_close
FROM withs w ASOF LEFT JOIN days d ON w.code = d.code AND w.trade_date > d.trade_date
"""
