"""A month-end research panel of listed stocks, free of look-ahead and of survivorship bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_key
from ledgerline.operators.asof import Changes, asof_join_all
from ledgerline.operators.keyed import open_table, publish_table
from ledgerline.plans.vendor import income_in_force
from ledgerline.plans.wide import daily_close_with_adjustment
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L

PANEL_COLUMNS = ("month_end", "code", "close", "adj_close", "month_return", "market_value", "net_profit")


def shares_in_force(capital: DataFrame) -> Changes:
    """Total shares by the day on which they are both effective and announced; the newest change counts."""
    visible = F.greatest("change_date", F.coalesce("ann_date", "change_date"))
    newest = F.max(F.struct("change_date", "ann_date", "tot_share")).over(Window.partitionBy("market_code").orderBy("visible"))
    rows = capital.withColumn("visible", visible).select(F.col("market_code").alias("code"), "visible", newest.alias("capital"))
    return Changes(rows, "visible", ["capital"])


def monthly_panel(listings: DataFrame, daily: DataFrame, capital: DataFrame, income: Changes) -> DataFrame:
    """One row per month end and stock listed on it."""
    ends = listings.groupBy(month_key(F.col("trade_date")).alias("month")).agg(F.max("trade_date").alias("month_end"))
    listed = listings.filter("security_type = '1'").join(F.broadcast(ends), F.col("trade_date") == F.col("month_end")).select(
        ends["month"], "month_end", "code").distinct()
    prices = daily.filter("close IS NOT NULL").withColumn("month", month_key(F.col("trade_date"))).join(F.broadcast(ends), "month").filter(
        "trade_date <= month_end").groupBy("code", "month").agg(F.max_by(F.struct("close", "adj_close"), "trade_date").alias("p"))
    next_month = F.when(F.col("month") % 100 == 12, F.col("month") + 89).otherwise(F.col("month") + 1)
    before = prices.select("code", next_month.alias("month"), F.col("p.adj_close").alias("earlier"))
    rows = listed.join(prices, ["code", "month"], "left").join(before, ["code", "month"], "left")
    known = asof_join_all(rows, [shares_in_force(capital), income], ["code"], "month_end")
    change = F.when(F.col("earlier") != 0, F.col("p.adj_close") / F.col("earlier") - 1)
    return known.select("month_end", "code", F.col("p.close").alias("close"), F.col("p.adj_close").alias("adj_close"), change.alias("month_return"),
                        (F.col("p.close") * F.col("capital.tot_share")).alias("market_value"),
                        F.col("statement.net_profit_excl_min_int_inc").alias("net_profit"))


def build_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel, partitioned by month, and return it."""
    panel = monthly_panel(L.listing_history(spark, data_dir), daily_close_with_adjustment(spark, data_dir), L.share_capital(spark, data_dir),
                          income_in_force(spark, data_dir))
    path = f"{warehouse_for(spark, data_dir)}/monthly_panel"
    publish_table(spark, panel.withColumn("month", month_key(F.col("month_end"))), path, "month", ["code"])
    return open_table(spark, path).select(*PANEL_COLUMNS)


# Reference SQL (DuckDB) over the landed tables; tests compare the job with it.
BUILD_MONTHLY_PANEL_SQL = L.CURATED_BARS_SQL + r"""
, factors AS (
  SELECT upper(regexp_replace(code, '\s+', '', 'g')) AS code, trade_date, factor_value FROM adj_factors
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(code, '\s+', '', 'g')), trade_date ORDER BY ingest_seq DESC) = 1
), d AS (
  SELECT b.code, b.trade_date, b.close, b.close * CASE WHEN f.trade_date IS NULL THEN 1.0 ELSE f.factor_value END AS adj_close
  FROM (SELECT * FROM bars WHERE period = '1d') b ASOF LEFT JOIN factors f ON b.code = f.code AND b.trade_date >= f.trade_date
), h AS (SELECT trade_date, security_type, upper(regexp_replace(code, '\s+', '', 'g')) AS code FROM listing_history),
ends AS (SELECT date_trunc('month', trade_date)::DATE AS m, max(trade_date) AS month_end FROM h GROUP BY ALL),
p AS (
  SELECT d.code, e.m, arg_max(d.close, d.trade_date) AS close, arg_max(struct_pack(v := d.adj_close), d.trade_date).v AS adj_close
  FROM d JOIN ends e ON date_trunc('month', d.trade_date)::DATE = e.m AND d.trade_date <= e.month_end WHERE d.close IS NOT NULL GROUP BY ALL
), u AS (SELECT DISTINCT e.m, e.month_end, h.code FROM ends e JOIN h ON h.trade_date = e.month_end WHERE security_type = '1' AND h.code <> ''),
c AS (SELECT DISTINCT upper(regexp_replace(market_code, '\s+', '', 'g')) AS code, change_date, ann_date, tot_share FROM share_capital),
cap AS (
  SELECT u.month_end, u.code, c.tot_share FROM u JOIN c ON c.code = u.code AND c.change_date <= u.month_end AND coalesce(c.ann_date <= u.month_end, true)
  QUALIFY row_number() OVER (PARTITION BY u.month_end, u.code ORDER BY c.change_date DESC, c.ann_date DESC NULLS LAST, c.tot_share DESC NULLS LAST) = 1
), s AS (
  SELECT upper(regexp_replace(market_code, '\s+', '', 'g')) AS code, coalesce(reporting_period, report_date) AS period, ingest_seq,
         coalesce(actual_ann_date, ann_date, report_date) AS public_date, TRY_CAST(payload_json ->> '$.net_profit_excl_min_int_inc' AS DOUBLE) AS net_profit
  FROM statements WHERE statement_type = 'income' AND report_type = '1'
), inc AS (
  SELECT u.month_end, u.code, s.net_profit FROM u JOIN s ON s.code = u.code AND s.public_date <= u.month_end
  QUALIFY row_number() OVER (PARTITION BY u.month_end, u.code ORDER BY s.period DESC, s.public_date DESC, s.ingest_seq DESC) = 1
)
SELECT u.month_end, u.code, p.close, p.adj_close, CASE WHEN q.adj_close <> 0 THEN p.adj_close / q.adj_close - 1 END AS month_return,
       p.close * cap.tot_share AS market_value, inc.net_profit
FROM u LEFT JOIN p ON p.code = u.code AND p.m = u.m LEFT JOIN p q ON q.code = u.code AND q.m = u.m - INTERVAL 1 MONTH
LEFT JOIN cap ON cap.code = u.code AND cap.month_end = u.month_end LEFT JOIN inc ON inc.code = u.code AND inc.month_end = u.month_end
"""
