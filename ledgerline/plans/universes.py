"""Universe jobs: survivorship-free code sets, successors, aliases and coverage.

Code sets stay DataFrames end to end; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.codes import canonical_cn_code, clean_code
from ledgerline.functions.dates import date_or_sentinel, within
from ledgerline.operators import universe as UO
from ledgerline.operators.dedupe import any_row_per_key, latest_per_key
from ledgerline.operators.universe import stock_codes  # re-exported for other jobs
from ledgerline.sources import landed as L
from ledgerline.plans.loads import stored_bars, upsert_copies
from ledgerline.sources.envelopes import sector_symbols

__all__ = ["stock_codes"]


def _d(v):
    return F.lit(v).cast("date")


class EmptyUniverseError(RuntimeError):
    """A universe that must not be empty came out empty."""


def current_securities_of(master: DataFrame, security_type: str = "1") -> DataFrame:
    """Current securities of one class from curated master rows."""
    cur = UO.current_master_rows(master).filter(F.col("security_type") == security_type)
    if security_type == "1":
        cur = cur.filter(~F.col("market_code").endswith(".BJ") | F.col("market_code").startswith("920"))
    return any_row_per_key(cur.select("market_code", "comp_name", "list_date", "exchange"), ["market_code"])


def current_securities(spark: SparkSession, data_dir: str, security_type: str = "1") -> DataFrame:
    """Current securities of an asset class ('1' stocks, 'E' ETFs) from the latest master snapshot."""
    return current_securities_of(L.master(spark, data_dir), security_type)


def historical_universe(spark: SparkSession, data_dir: str, types: Sequence[str] = ("1",),
                        begin: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Distinct codes listed on any day in [begin, end], with first and last day seen.

    An empty result raises; it never falls back to the current list.
    """
    h = L.listing_history(spark, data_dir).filter(
        F.col("security_type").isin(list(types)) & within(F.col("trade_date"), begin, end))
    if h.isEmpty():
        raise EmptyUniverseError(f"no listed codes of types {list(types)} in [{begin}, {end}]")
    return h.groupBy("code").agg(F.min("trade_date").alias("first_seen"), F.max("trade_date").alias("last_seen"))


def listed_universe(spark: SparkSession, data_dir: str, begin: dt.date = dt.date(2024, 1, 1),
                    end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Stocks whose master listing span overlaps [begin, end] (blank delist date is open)."""
    m = L.master(spark, data_dir).filter(F.col("security_type") == "1")
    latest = latest_per_key(m, ["market_code"], [F.col("snapshot_date").desc()])
    ok = (F.coalesce(F.col("list_date") <= _d(end), F.lit(True))
          & (F.col("delist_date").isNull() | (F.col("delist_date") >= _d(begin))))
    return latest.filter(ok).select("market_code", "list_date", "delist_date")


def listed_universe_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stocks listed at some time in each quarter of the trading calendar, all quarters in one pass.

    A code's listing span is that of its latest master row.
    """
    quarter = F.trunc("cal_date", "quarter")
    quarters = L.read_table(spark, data_dir, "trade_days").filter("cal_date IS NOT NULL").select(quarter.alias("begin")).distinct().withColumn(
        "end", F.date_sub(F.add_months("begin", 3), 1))
    stocks = latest_per_key(L.master(spark, data_dir).filter("security_type = '1'"), ["market_code"], [F.col("snapshot_date").desc()])
    return UO.listed_in_intervals(stocks.select("market_code", "list_date", "delist_date"), quarters).select(
        F.col("end").alias("quarter_end"), "market_code", "list_date", "delist_date")


def canonicalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed codes with old codes replaced by new ones (one hop), with how many map to each."""
    codes = L.listing_history(spark, data_dir).select("code").distinct()
    aliases = UO.one_hop_aliases(L.read_table(spark, data_dir, "code_aliases"), bare_suffix_from_old=False)
    return UO.canonicalize(codes, aliases).groupBy("code").agg(F.count(F.lit(1)).alias("source_count"))


def infer_successor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delisted code -> the single current code sharing its latest company name."""
    return UO.infer_successors(L.master(spark, data_dir))


def _covered_with_alias(expected: DataFrame, present: DataFrame, aliases: DataFrame) -> DataFrame:
    """expected codes with ``covered`` and ``alias_code`` / ``alias_covered`` flags."""
    p = present.select("code").distinct().withColumn("_p", F.lit(True))
    a = aliases.select(F.col("old_code").alias("code"), F.col("new_code").alias("alias_code"))
    e = expected.join(p, on="code", how="left").withColumn("covered", F.coalesce("_p", F.lit(False))).drop("_p")
    e = e.join(a, on="code", how="left")
    pa = p.select(F.col("code").alias("alias_code"), F.col("_p").alias("alias_covered"))
    e = e.join(pa, on="alias_code", how="left").withColumn("alias_covered", F.coalesce("alias_covered", F.lit(False)))
    return e


def missing_historical_codes(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Stocks listed in [begin, end] with no daily bars at any date, also not under their new code."""
    h = L.listing_history(spark, data_dir)
    cand = (h.filter((F.col("security_type") == "1") & within(F.col("trade_date"), begin, end))
            .select("code").distinct())
    aliases = UO.one_hop_aliases(L.read_table(spark, data_dir, "code_aliases"), bare_suffix_from_old=True)
    e = _covered_with_alias(cand, stored_bars(spark, data_dir, "1d").select("code"), aliases)
    return e.filter(~F.col("covered") & ~F.col("alias_covered")).select("code", "alias_code")


def _under_old_codes(rows: DataFrame, aliases: DataFrame, history: DataFrame, known_days: Sequence[F.Column]) -> DataFrame:
    """Rows of each successor under its predecessor's code, as far as public by that code's last trading day.

    Every one of ``known_days`` must lie on or before that day. One hop: rows
    that are copies themselves are not copied on.
    """
    last_day = history.groupBy(F.col("code").alias("old_code")).agg(F.max("trade_date").alias("_cutoff"))
    pairs = aliases.select("old_code", "new_code").join(last_day, "old_code")
    found = rows.join(pairs, rows["market_code"] == pairs["new_code"])
    for day in known_days:
        found = found.filter(day <= F.col("_cutoff"))
    return found.withColumn("source_code", F.col("market_code")).withColumn("market_code", F.col("old_code")).drop(
        "old_code", "new_code", "_cutoff")


def _not_yet_there(copies: DataFrame, rows: DataFrame, key: Sequence[str], nullable_date: str) -> DataFrame:
    """Copies whose key the old code lacks; a null date is one key value."""
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_date_key", date_or_sentinel(F.col(nullable_date)))

    on = [*key, "_date_key"]
    return keyed(copies).join(keyed(rows).select(*on), on=on, how="left_anti").select(*copies.columns)


def predecessor_copies(statements: DataFrame, aliases: DataFrame, history: DataFrame) -> DataFrame:
    """Statement rows of each successor that were public by its predecessor's last trading day.

    Rows already present under the old code (same statement key) are not copied.
    """
    public = [F.coalesce("actual_ann_date", "ann_date", "report_date")]
    return _not_yet_there(_under_old_codes(statements, aliases, history, public), statements,
                          ["market_code", "period", "statement_type", "report_type", "ann_date"], "actual_ann_date")


def capital_copies(shares: DataFrame, aliases: DataFrame, history: DataFrame) -> DataFrame:
    """Share-capital rows of each successor that were announced and in force by its predecessor's last trading day."""
    known = [F.coalesce("ann_date", "change_date", "ex_change_date"), F.coalesce("ex_change_date", "change_date", "ann_date")]
    return _not_yet_there(_under_old_codes(shares, aliases, history, known), shares, ["market_code", "change_date"], "ann_date")


def backfill_predecessor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy successors' statements under old codes and upsert them into the statement table.

    Returns the rows copied relative to the landed statements; upserting them
    again changes nothing, so a rerun adds nothing to the stored table.
    """
    aliases = UO.one_hop_aliases(L.read_table(spark, data_dir, "code_aliases"), bare_suffix_from_old=False)
    copies = predecessor_copies(L.statements(spark, data_dir), aliases, L.listing_history(spark, data_dir))
    upsert_copies(spark, data_dir, "statements", copies)
    return copies.select("market_code", "period", "statement_type", "report_type", "ann_date",
                         "actual_ann_date", "source_code")


def backfill_predecessor_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy successors' share capital under old codes and upsert it into the share-capital table."""
    aliases = UO.one_hop_aliases(L.read_table(spark, data_dir, "code_aliases"), bare_suffix_from_old=False)
    copies = capital_copies(L.share_capital(spark, data_dir), aliases, L.listing_history(spark, data_dir))
    upsert_copies(spark, data_dir, "share_capital", copies)
    return copies.select("market_code", "change_date", "ann_date", "ex_change_date", "tot_share", "float_share", "source_code")


def merge_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of codes from master snapshots, listing history and sector memberships."""
    m = L.read_table(spark, data_dir, "master_snapshots").select(
        clean_code(F.col("market_code")).alias("code"), F.lit("master").alias("src"))
    h = L.read_table(spark, data_dir, "listing_history").select(
        clean_code(F.col("code")).alias("code"), F.lit("history").alias("src"))
    s = sector_symbols(L.read_table(spark, data_dir, "raw_responses")).select(
        canonical_cn_code(F.col("symbol")).alias("code"), F.lit("sector").alias("src"))
    u = m.unionByName(h).unionByName(s).filter(F.col("code").isNotNull()).distinct()
    return u.groupBy("code").agg(F.sort_array(F.collect_set("src")).alias("sources"))


def compare_universes(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Per expected stock: 'covered', 'missing' or 'missing_not_current'."""
    h = L.listing_history(spark, data_dir)
    expected = (h.filter((F.col("security_type") == "1") & within(F.col("trade_date"), begin, end))
                .select("code").distinct())
    current = UO.latest_day_codes(h).withColumn("_cur", F.lit(True))
    existing = stored_bars(spark, data_dir, "1d").select("code").distinct().withColumn("_has", F.lit(True))
    e = expected.join(existing, on="code", how="left").join(current, on="code", how="left")
    verdict = (F.when(F.col("_has"), F.lit("covered"))
                .when(F.col("_cur").isNull(), F.lit("missing_not_current"))
                .otherwise(F.lit("missing")))
    return e.select("code", verdict.alias("verdict"))


def exclude_asset_class(spark: SparkSession, data_dir: str, security_type: str = "E") -> DataFrame:
    """Minute-bar codes minus every code ever listed in ``security_type``; fails without a listing history."""
    h = L.listing_history(spark, data_dir)
    if h.isEmpty():
        raise EmptyUniverseError("listing history is empty; cannot exclude an asset class")
    codes = stored_bars(spark, data_dir, "1m").select("code").distinct()
    drop = h.filter(F.col("security_type") == security_type).select("code")
    return codes.join(drop, on="code", how="left_anti")


def limit_universe(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` listed codes in code order with their 1-based position; 0 means all."""
    codes = L.listing_history(spark, data_dir).select("code").distinct()
    if n > 0:
        codes = codes.orderBy("code").limit(n)
    return UO.position_by(codes, "code")


def latest_snapshot(spark: SparkSession, data_dir: str, exchange: str | None = None) -> DataFrame:
    """Master rows at the latest snapshot date; an exchange both picks the date and filters the rows."""
    m = L.master(spark, data_dir)
    if exchange is not None:
        m = m.filter(F.col("exchange") == exchange)
    last = m.agg(F.max("snapshot_date").alias("_last"))
    return m.join(last, m["snapshot_date"] == last["_last"], "left_semi").select(
        "snapshot_date", "market_code", "comp_name")


def common_snapshot(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None) -> DataFrame:
    """Master rows of the requested codes at exactly their common latest snapshot date.

    Without a code list the current stocks are requested. Empty when any
    requested code has no snapshot.
    """
    m = L.master(spark, data_dir)
    if codes is None:
        req = current_securities_of(m, "1").select("market_code")
    else:
        req = spark.createDataFrame([(c,) for c in codes], "market_code string").select(
            clean_code(F.col("market_code")).alias("market_code")).filter(F.col("market_code").isNotNull()).distinct()
    per = m.groupBy("market_code").agg(F.max("snapshot_date").alias("_max"))
    r = req.join(per, on="market_code", how="left")
    common = r.agg(F.when(F.count_if(F.col("_max").isNull()) == 0, F.min("_max")).alias("_common"))
    rows = m.join(req, on="market_code", how="left_semi")
    return rows.join(common, rows["snapshot_date"] == common["_common"], "inner").select(
        "snapshot_date", "market_code", "comp_name")


def nearest_populated_day(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    """Per open day: itself when securities are listed, else the latest listed open day in the prior 30 days."""
    from pyspark.sql import Window
    open_days = L.open_trade_days(spark, data_dir)
    listed = L.read_table(spark, data_dir, "listing_history").select(
        F.col("trade_date").alias("cal_date")).distinct()
    days = open_days.join(listed.withColumn("_pop", F.lit(True)), on="cal_date", how="left")
    # one ordered window over the calendar (thousands of rows)
    w = Window.orderBy("cal_date").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("_pop"), F.col("cal_date")), ignorenulls=True).over(w)
    days = days.withColumn("_prev", prev)
    resolved = F.when(F.col("_pop"), F.col("cal_date")).when(
        F.col("_prev") >= F.date_sub(F.col("cal_date"), lookback_days), F.col("_prev"))
    return days.select(F.col("cal_date").alias("anchor_date"), resolved.alias("resolved_date"))


def trading_calendar_days(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                          end: dt.date | None = None) -> DataFrame:
    """Sorted distinct open days in [begin, end] with their 1-based position; without bounds, all of them."""
    d = L.open_trade_days(spark, data_dir).filter(within(F.col("cal_date"), begin, end))
    return UO.position_by(d, "cal_date")


def coverage_flags(spark: SparkSession, data_dir: str, begin: dt.date | None, end: dt.date | None,
                   tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per loaded table and expected stock: covered, alias-satisfied and current flags.

    ``tables`` gives stored statements and share capital in place of the landed ones.
    """
    h = L.listing_history(spark, data_dir)
    expected = (h.filter((F.col("security_type") == "1") & within(F.col("trade_date"), begin, end))
                .select("code").distinct())
    current = UO.latest_day_codes(h).withColumn("current", F.lit(True))
    aliases = UO.one_hop_aliases(L.read_table(spark, data_dir, "code_aliases"), bare_suffix_from_old=True)

    def codes(name: str) -> DataFrame:
        rows = tables[name] if tables else L.read_table(spark, data_dir, name)
        return rows.select(clean_code(F.col("market_code")).alias("code"))

    tables_checked = {"bars": (stored_bars(spark, data_dir, "1d").select("code"), True),
                      "statements": (codes("statements"), False), "share_capital": (codes("share_capital"), False)}
    parts = []
    for name, (present, use_alias) in tables_checked.items():
        e = _covered_with_alias(expected, present, aliases)
        alias_ok = (~F.col("covered") & F.col("alias_covered")) if use_alias else F.lit(False)
        parts.append(e.select(F.lit(name).alias("table_name"), "code", "covered",
                              alias_ok.alias("alias_satisfied"), "alias_code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(current, on="code", how="left").withColumn("current", F.coalesce("current", F.lit(False)))


def coverage_audit(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """Per loaded table: expected, covered, alias-satisfied, missing and missing-not-current stock counts."""
    f = coverage_flags(spark, data_dir, begin, end)
    missing = ~F.col("covered") & ~F.col("alias_satisfied")
    return f.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("covered")).alias("covered"),
        F.count_if(F.col("alias_satisfied")).alias("alias_satisfied"),
        F.count_if(missing).alias("missing"),
        F.count_if(missing & ~F.col("current")).alias("missing_not_current"),
    )


def backfill_missing_stocks(spark: SparkSession, data_dir: str, begin: dt.date | None = None,
                            end: dt.date | None = None) -> DataFrame:
    """Find stocks missing from the loaded tables, copy successors' history under old codes, and audit the result.

    Old codes are matched by inferred successors first, then by the curated
    aliases. Statements and share capital that were public by an old code's
    last trading day are stored under it. The grade comes from the stored
    tables: 'complete' when nothing is missing, else 'partial'. A rerun adds
    no rows.
    """
    inferred = UO.infer_successors(L.master(spark, data_dir)).select("old_code", "new_code", F.lit(1).alias("_rank"))
    curated = UO.one_hop_aliases(L.read_table(spark, data_dir, "code_aliases"), bare_suffix_from_old=True)
    aliases = latest_per_key(inferred.unionByName(curated.select("old_code", "new_code", F.lit(2).alias("_rank"))),
                             ["old_code"], [F.col("_rank"), F.col("new_code")])
    history = L.listing_history(spark, data_dir)
    stored = {
        "statements": upsert_copies(spark, data_dir, "statements", predecessor_copies(L.statements(spark, data_dir), aliases, history)),
        "share_capital": upsert_copies(spark, data_dir, "share_capital", capital_copies(L.share_capital(spark, data_dir), aliases, history)),
    }
    missing = ~F.col("covered") & ~F.col("alias_satisfied")
    before = coverage_flags(spark, data_dir, begin, end).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(missing).alias("missing_before"))
    after = coverage_flags(spark, data_dir, begin, end, stored).groupBy("table_name").agg(
        F.count_if(F.col("alias_satisfied")).alias("alias_satisfied"), F.count_if(missing).alias("missing_after"))
    copied = stored["statements"].select(F.lit("statements").alias("table_name"), "source_code").unionByName(
        stored["share_capital"].select(F.lit("share_capital").alias("table_name"), "source_code")).groupBy("table_name").agg(
        F.count("source_code").alias("copied_rows"))
    return before.join(after, "table_name").join(copied, "table_name", "left").select(
        "table_name", "expected", "missing_before", "alias_satisfied", F.coalesce("copied_rows", F.lit(0)).alias("copied_rows"),
        "missing_after", F.when(F.col("missing_after") == 0, "complete").otherwise("partial").alias("grade"))


# Reference SQL (DuckDB) over the landed tables; tests compare the jobs with it.
_HISTORY_CTE = r"""
WITH h AS (SELECT DISTINCT trade_date, security_type, upper(regexp_replace(code, '\s+', '', 'g')) AS code
           FROM listing_history WHERE NULLIF(regexp_replace(code, '\s+', '', 'g'), '') IS NOT NULL)
"""

HISTORICAL_UNIVERSE_SQL = _HISTORY_CTE + r"""
SELECT code, min(trade_date) AS first_seen, max(trade_date) AS last_seen FROM h
WHERE security_type = '1' GROUP BY code
"""

CANONICALIZE_CODES_SQL = _HISTORY_CTE + r"""
, a0 AS (SELECT upper(regexp_replace(old_code, '\s+', '', 'g')) AS o, upper(regexp_replace(new_code, '\s+', '', 'g')) AS n
         FROM code_aliases)
, a AS (SELECT CASE WHEN regexp_full_match(o, '[0-9]{6}') THEN o || '.BJ' ELSE o END AS old_code,
               min(CASE WHEN regexp_full_match(n, '[0-9]{6}') THEN n || '.BJ' ELSE n END) AS new_code
        FROM a0 WHERE o <> '' AND n <> '' GROUP BY 1)
, c AS (SELECT DISTINCT code FROM h)
SELECT coalesce(a.new_code, c.code) AS code, count(*) AS source_count
FROM c LEFT JOIN a ON a.old_code = c.code GROUP BY 1
"""

COMPARE_UNIVERSES_SQL = _HISTORY_CTE + r"""
, e AS (SELECT DISTINCT code FROM h WHERE security_type = '1')
, cur AS (SELECT DISTINCT code FROM h WHERE security_type = '1' AND trade_date = (SELECT max(trade_date) FROM h))
""" + L.CURATED_BARS_SQL.replace("WITH parsed AS", ", parsed AS", 1) + r"""
, ex AS (SELECT DISTINCT code FROM bars WHERE period = '1d')
SELECT e.code, CASE WHEN e.code IN (SELECT code FROM ex) THEN 'covered'
                    WHEN e.code NOT IN (SELECT code FROM cur) THEN 'missing_not_current'
                    ELSE 'missing' END AS verdict
FROM e
"""

_MASTER_CTE = r"""
WITH m AS (
  SELECT snapshot_date, upper(regexp_replace(market_code, '\s+', '', 'g')) AS market_code, security_type,
         NULLIF(trim(comp_name), '') AS comp_name,
         CASE WHEN length(CAST(list_date AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(list_date AS VARCHAR), '%Y%m%d') AS DATE) END AS list_date,
         CASE WHEN length(CAST(delist_date AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(delist_date AS VARCHAR), '%Y%m%d') AS DATE) END AS delist_date,
         exchange
  FROM master_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, upper(regexp_replace(market_code, '\s+', '', 'g'))
    ORDER BY security_type NULLS LAST, comp_name NULLS LAST, list_date NULLS LAST, delist_date NULLS LAST,
             exchange NULLS LAST) = 1
)
"""

CURRENT_SECURITIES_SQL = _MASTER_CTE + r"""
SELECT market_code, comp_name, list_date, exchange FROM m
WHERE snapshot_date = (SELECT max(snapshot_date) FROM m) AND security_type = '1' AND delist_date IS NULL
  AND (NOT market_code LIKE '%.BJ' OR market_code LIKE '920%')
QUALIFY row_number() OVER (PARTITION BY market_code
                           ORDER BY comp_name NULLS LAST, list_date NULLS LAST, exchange NULLS LAST) = 1
"""

INFER_SUCCESSOR_CODES_SQL = _MASTER_CTE + r"""
, names AS (SELECT market_code, arg_max(trim(comp_name), snapshot_date) AS comp_name FROM m
            WHERE comp_name IS NOT NULL AND trim(comp_name) <> '' GROUP BY 1)
, cur AS (SELECT DISTINCT market_code FROM m WHERE snapshot_date = (SELECT max(snapshot_date) FROM m)
          AND delist_date IS NULL)
, uniq AS (SELECT n.comp_name, min(n.market_code) AS new_code FROM names n JOIN cur USING (market_code)
           GROUP BY 1 HAVING count(DISTINCT n.market_code) = 1)
SELECT n.market_code AS old_code, u.new_code, n.comp_name FROM names n JOIN uniq u USING (comp_name)
WHERE n.market_code NOT IN (SELECT market_code FROM cur) AND u.new_code <> n.market_code
"""

LISTED_UNIVERSE_SQL = _MASTER_CTE + r"""
SELECT market_code, list_date, delist_date FROM m WHERE security_type = '1'
QUALIFY row_number() OVER (PARTITION BY market_code ORDER BY snapshot_date DESC) = 1
  AND coalesce(list_date <= DATE '2024-03-31', true)
  AND (delist_date IS NULL OR delist_date >= DATE '2024-01-01')
"""

LISTED_UNIVERSE_BY_QUARTER_SQL = _MASTER_CTE + r"""
, s AS (
  SELECT market_code, list_date, delist_date FROM m WHERE security_type = '1'
  QUALIFY row_number() OVER (PARTITION BY market_code ORDER BY snapshot_date DESC) = 1
), q AS (SELECT DISTINCT date_trunc('quarter', cal_date)::DATE AS lo FROM trade_days WHERE cal_date IS NOT NULL)
SELECT CAST(lo + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end, market_code, list_date, delist_date
FROM s JOIN q ON (list_date IS NULL OR list_date < lo + INTERVAL 3 MONTH) AND (delist_date IS NULL OR delist_date >= lo)
  AND (list_date IS NULL OR delist_date IS NULL OR list_date <= delist_date)
"""

LATEST_SNAPSHOT_SQL = _MASTER_CTE + r"""
SELECT snapshot_date, market_code, comp_name FROM m WHERE snapshot_date = (SELECT max(snapshot_date) FROM m)
"""

LIMIT_UNIVERSE_SQL = _HISTORY_CTE + r"""
SELECT code, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS position
FROM (SELECT DISTINCT code FROM h ORDER BY code LIMIT 10)
"""

TRADING_CALENDAR_DAYS_SQL = r"""
SELECT cal_date, CAST(row_number() OVER (ORDER BY cal_date) AS INTEGER) AS position
FROM (SELECT DISTINCT cal_date FROM trade_days WHERE is_open = 1)
"""

NEAREST_POPULATED_DAY_SQL = r"""
WITH o AS (SELECT DISTINCT cal_date FROM trade_days WHERE is_open = 1),
p AS (SELECT DISTINCT trade_date FROM listing_history)
SELECT o.cal_date AS anchor_date,
  CASE WHEN o.cal_date IN (SELECT trade_date FROM p) THEN o.cal_date
       ELSE (SELECT max(o2.cal_date) FROM o o2 JOIN p ON p.trade_date = o2.cal_date
             WHERE o2.cal_date < o.cal_date AND o2.cal_date >= o.cal_date - 30) END AS resolved_date
FROM o
"""

COVERAGE_AUDIT_SQL = _HISTORY_CTE + r"""
, e AS (SELECT DISTINCT code FROM h WHERE security_type = '1')
, cur AS (SELECT DISTINCT code FROM h WHERE security_type = '1' AND trade_date = (SELECT max(trade_date) FROM h))
, a0 AS (SELECT upper(regexp_replace(old_code, '\s+', '', 'g')) AS o, upper(regexp_replace(new_code, '\s+', '', 'g')) AS n
         FROM code_aliases)
, a1 AS (SELECT CASE WHEN regexp_full_match(o, '[0-9]{6}') THEN o || '.BJ' ELSE o END AS o, n FROM a0
         WHERE o <> '' AND n <> '')
, a AS (SELECT o AS old_code, min(CASE WHEN regexp_full_match(n, '[0-9]{6}') THEN n || regexp_extract(o, '(\.[A-Z]+)$', 1)
                                      ELSE n END) AS new_code FROM a1 GROUP BY 1)
""" + L.CURATED_BARS_SQL.replace("WITH parsed AS", ", parsed AS", 1) + r"""
, present AS (
  SELECT DISTINCT 'bars' AS t, code FROM bars WHERE period = '1d'
  UNION SELECT DISTINCT 'statements', upper(regexp_replace(market_code, '\s+', '', 'g')) FROM statements
  UNION SELECT DISTINCT 'share_capital', upper(regexp_replace(market_code, '\s+', '', 'g')) FROM share_capital
), t AS (SELECT * FROM (VALUES ('bars'), ('statements'), ('share_capital')) v(t))
, f AS (
  SELECT t.t, e.code,
    EXISTS (SELECT 1 FROM present p WHERE p.t = t.t AND p.code = e.code) AS covered,
    t.t = 'bars' AND EXISTS (SELECT 1 FROM a JOIN present p ON p.t = 'bars' AND p.code = a.new_code
                             WHERE a.old_code = e.code) AS alias_ok,
    e.code IN (SELECT code FROM cur) AS is_cur
  FROM t, e
)
SELECT t AS table_name, count(*) AS expected, count(*) FILTER (WHERE covered) AS covered,
       count(*) FILTER (WHERE NOT covered AND alias_ok) AS alias_satisfied,
       count(*) FILTER (WHERE NOT covered AND NOT alias_ok) AS missing,
       count(*) FILTER (WHERE NOT covered AND NOT alias_ok AND NOT is_cur) AS missing_not_current
FROM f GROUP BY t
"""


def filter_markets(spark: SparkSession, data_dir: str, include_otc: bool = False) -> DataFrame:
    """Codes that pass each market rule, as (rule, code) rows.

    * ``stock_universe``: stock codes ever listed, where a Beijing code is kept
      only when it is a current ``920`` code.
    * ``sh_sz_feed``: the stock universe as seen by feeds serving only the
      Shanghai and Shenzhen exchanges.
    * ``us_listed``: quoted US codes on a main market (with ``include_otc``
      also the OTC market), as normalized symbols.
    """
    from ledgerline.operators import markets as M

    stocks = (L.listing_history(spark, data_dir).filter(F.col("security_type") == "1")
              .select(canonical_cn_code(F.col("code")).alias("code")).distinct()
              .filter(M.keep_stock_code(F.col("code"))))
    quotes = L.read_table(spark, data_dir, "us_spot_quotes").filter(F.col("em_code").isNotNull())
    from ledgerline.functions.codes import us_market, us_symbol

    us = (quotes.filter(M.us_market_allowed(us_market(F.col("em_code")), include_otc))
          .select(us_symbol(F.col("em_code")).alias("code")).distinct())
    return (stocks.select(F.lit("stock_universe").alias("rule"), "code")
            .unionByName(stocks.filter(M.sh_sz_only(F.col("code"))).select(F.lit("sh_sz_feed").alias("rule"), "code"))
            .unionByName(us.select(F.lit("us_listed").alias("rule"), "code")))

FILTER_MARKETS_SQL = r"""
WITH s AS (
  SELECT DISTINCT NULLIF(regexp_replace(upper(regexp_replace(code, '\s+', '', 'g')), '^(SH|SZ|BJ)\.([0-9]+)$', '\2.\1'),
                         '') AS code
  FROM listing_history WHERE security_type = '1'),
k AS (SELECT code FROM s WHERE code IS NOT NULL AND (NOT code LIKE '%.BJ' OR code LIKE '920%')),
u AS (SELECT DISTINCT regexp_replace(regexp_replace(upper(trim(em_code)), '^[0-9]+\.', ''), '[./]', '-', 'g') AS code
      FROM us_spot_quotes
      WHERE em_code IS NOT NULL AND regexp_extract(upper(trim(em_code)), '^([0-9]+)\.', 1) IN ('105', '106', '107'))
SELECT 'stock_universe' AS rule, code FROM k
UNION ALL SELECT 'sh_sz_feed', code FROM k WHERE code LIKE '%.SH' OR code LIKE '%.SZ'
UNION ALL SELECT 'us_listed', code FROM u
"""

# Reference SQL for the daily bars named from the latest master copy (a read job).
DAILY_BARS_WITH_NAMES_SQL = L.CURATED_BARS_SQL + _MASTER_CTE.replace("WITH m AS (", ", m AS (", 1) + r"""
, latest AS (SELECT market_code AS code, comp_name, exchange FROM m
             QUALIFY row_number() OVER (PARTITION BY market_code
                                        ORDER BY snapshot_date DESC, comp_name NULLS LAST, exchange NULLS LAST) = 1)
SELECT b.code, b.trade_date, b.close, latest.comp_name, latest.exchange
FROM bars b LEFT JOIN latest ON b.code = latest.code
WHERE b.period = '1d'
"""
