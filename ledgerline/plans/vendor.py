"""Jobs over landed vendor payloads and US price panels.

Each takes ``(spark, data_dir)``. Jobs that keep a table replace it whole from
the landed responses, as a whole, so a rerun gives the same table.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_key
from ledgerline.operators.asof import Changes, asof_join_all
from ledgerline.operators.keyed import open_table, publish_table
from ledgerline.operators.schema import snake_case_name
from ledgerline.plans.loads import load_keyed, stored_bars
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L
from ledgerline.sources import panels
from ledgerline.sources import payloads as P

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.read_table(spark, data_dir, "vendor_payloads")


def _store(spark: SparkSession, data_dir: str, name: str, rows: DataFrame, day: str | None = None) -> DataFrame:
    """Replace a stored table, partitioned by the month of ``day`` if given, and return it without the month."""
    path = f"{warehouse_for(spark, data_dir)}/{name}"
    stored = rows.withColumn("month", month_key(F.col(day))) if day else rows
    publish_table(spark, stored, path, "month" if day else None, sort_cols=[c for c in rows.columns if c != day][:1])
    return open_table(spark, path).select(*rows.columns)


def flatten_level2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order and trade of the landed level-2 responses."""
    return P.flatten_level2(_raw(spark, data_dir))


def flatten_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument attributes per set and code. The stored table has a text column for every further field sent."""
    rows = P.flatten_attributes(_raw(spark, data_dir))
    named = [c for c in rows.columns if c != "others"]
    # One name per field that vendors send: as many as the table has columns.
    fields = sorted(r[0] for r in rows.select(F.explode(F.map_keys("others"))).distinct().collect())
    wide = rows.select(*named, *[F.try_element_at("others", F.lit(f)).alias(snake_case_name(f)) for f in fields])
    return _store(spark, data_dir, "instrument_attributes", wide).select(*named)


def flatten_etf_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituents of ETF baskets with their trading day; headers are stored beside them."""
    _store(spark, data_dir, "etf_basket_headers", P.basket_headers(_raw(spark, data_dir)))
    return _store(spark, data_dir, "etf_basket_constituents", P.basket_constituents(_raw(spark, data_dir)))


def ingest_keyed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin balances per security and yields per bond term."""
    return P.ingest_keyed_frames(_raw(spark, data_dir))


def flatten_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of indexes with their weights."""
    return P.flatten_index_weights(_raw(spark, data_dir))


def flatten_reference_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendars, holidays, dividend factors, main contracts, new listings and session hours."""
    return P.flatten_reference_lists(_raw(spark, data_dir))


def ingest_packed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of concept boards; the boards' constituents are stored beside them."""
    _store(spark, data_dir, "concept_members", P.concept_members(_raw(spark, data_dir)))
    return _store(spark, data_dir, "concept_bars", P.packed_bars(_raw(spark, data_dir)))


def rank_concept_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituents of concept boards in the order they were sent."""
    return P.concept_members(_raw(spark, data_dir))


def resolve_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept boards as asked for, matched to the directory; requests without a board are logged as an error."""
    found = P.resolve_concepts(_raw(spark, data_dir))
    unmatched = found.filter("concept_code IS NULL").count()
    if unmatched:
        log.error("%d requested concept boards are not in the directory", unmatched)
    return found


def concept_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of investment themes, by the holdings of the themes' ETFs."""
    return P.concept_holdings(_raw(spark, data_dir))


def industry_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector and industry of US securities; logs an error when none is classified."""
    found = P.industries(_raw(spark, data_dir))
    if found.isEmpty():
        log.error("no security has a sector or industry")
    return found


def normalize_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutional and mutual-fund holders of US companies."""
    return P.normalize_holders(_raw(spark, data_dir))


def unpivot_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst estimates and price targets as long rows."""
    return P.unpivot_estimates(_raw(spark, data_dir))


def load_earnings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earnings dates with estimated and reported earnings per share."""
    return _store(spark, data_dir, "earnings", P.earnings(_raw(spark, data_dir)), "event_time")


def load_insider_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insider trades of US companies."""
    return _store(spark, data_dir, "insider_trades", P.insider_trades(_raw(spark, data_dir)), "start_date")


def profile_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company profiles as dated items."""
    return P.profile_items(_raw(spark, data_dir))


def fill_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with completed business keys. Valid ones are stored, rejected ones set aside and logged as an error."""
    rows = P.fill_business_keys(_raw(spark, data_dir))
    _store(spark, data_dir, "keyed_rows", rows.filter("outcome = 'valid'").drop("outcome"))
    _store(spark, data_dir, "keyed_rows_rejected", rows.filter("outcome = 'rejected'").drop("outcome"))
    counts = {r["outcome"]: r["count"] for r in rows.groupBy("outcome").count().collect()}
    log.info("%d rows only repeat their request and are skipped", counts.get("placeholder", 0))
    if counts.get("rejected"):
        log.error("%d rows have no business key", counts["rejected"])
    return rows


def load_us_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily US prices by symbol and day from the landed panels."""
    stored = load_keyed(spark, data_dir, "us_prices", "us_price_panels", panels.stack_panels, ["symbol", "trade_date"], [F.col("panel_seq").desc()],
                        "trade_date", ["symbol", "trade_date"], "symbol")
    return stored.select("symbol", "trade_date", *panels.PRICES, *panels.EVENTS, "panel_seq")


def extract_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividends, splits and capital gains; every symbol's cursor moves, also without an event."""
    prices = load_us_daily_prices(spark, data_dir)
    actions = _store(spark, data_dir, "us_actions", panels.corporate_actions(prices), "event_date")
    _store(spark, data_dir, "us_action_cursors", prices.groupBy("symbol").agg(F.max("trade_date").alias("cursor_date")))
    return actions


def group_benchmark_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each theme's daily prices: those of its benchmark ETF."""
    prices = load_us_daily_prices(spark, data_dir).withColumnRenamed("symbol", "benchmark_symbol")
    return P.theme_benchmarks(_raw(spark, data_dir)).join(prices, "benchmark_symbol").select(
        "group_code", "benchmark_symbol", "trade_date", *panels.PRICES)


def income_in_force(spark: SparkSession, data_dir: str) -> Changes:
    """Each code's income statements by the day from which they count.

    A late restatement of an older period never replaces a newer period: of
    all statements public by a day, the greatest period counts, then the
    latest publication, then the latest arrival.
    """
    item = F.from_json("payload_json", "map<string,string>")

    def number(name: str) -> Column:
        return F.try_element_at(item, F.lit(name)).try_cast("double").alias(name)

    statements = L.statements(spark, data_dir).filter("statement_type = 'income' AND report_type = '1'").select(
        F.col("market_code").alias("code"), F.coalesce("actual_ann_date", "ann_date", "report_date", "period").alias("public_date"),
        "period", "ingest_seq", number("tot_oper_rev"), number("net_profit_excl_min_int_inc"))
    known = F.max(F.struct("period", "public_date", "ingest_seq", "tot_oper_rev", "net_profit_excl_min_int_inc"))
    # Range frames take in all statements of a day, in whatever order they come.
    newest = known.over(Window.partitionBy("code").orderBy("public_date"))
    return Changes(statements.select("code", F.col("public_date").alias("from_day"), newest.alias("statement")), "from_day", ["statement"])


def build_daily_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with the newest income statement that was public on each day."""
    changes = income_in_force(spark, data_dir)
    daily = stored_bars(spark, data_dir, "1d").select("code", "trade_date", "close")
    s = F.col("statement")
    rows = asof_join_all(daily, [changes], ["code"], "trade_date").select(
        "code", "trade_date", "close", s["period"].alias("period"), s["public_date"].alias("public_date"),
        s["tot_oper_rev"].alias("revenue"), s["net_profit_excl_min_int_inc"].alias("net_profit"))
    return _store(spark, data_dir, "daily_fundamentals", rows, "trade_date")
