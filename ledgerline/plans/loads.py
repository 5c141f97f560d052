"""Load jobs: landed tables into keyed, month-partitioned warehouse tables.

Each job conforms the landed rows (``ledgerline.sources.landed``), upserts
them by business key (latest arrival wins, so reloading changes nothing),
appends load-log rows and returns the stored table.

The bar table remembers which landed files it holds. Every load and every read
first takes in the files that are new or changed, so nothing delivered is
missed and nothing is loaded twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_or_sentinel, month_key, ntz_lit
from ledgerline.operators.dedupe import latest_per_key
from ledgerline.operators.keyed import (
    append_rows, ensure_checkpoint_dir, open_table, publish_table, table_exists, upsert_by_key,
)
from ledgerline.operators.loadlog import append_log, log_rows, scope_key_for_bars, upsert_checkpoints, utc_now
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L

# Up to so many touched series (some 40 bytes each) are sent to every task.
BROADCAST_SERIES = 500_000


def _latest_first():
    return [F.col("ingest_seq").desc_nulls_last()]


def _paths(spark: SparkSession, data_dir: str) -> dict:
    wh = warehouse_for(spark, data_dir)
    names = ("bars", "bar_files", "adj_factors", "status", "statements", "share_capital", "master", "listing_history",
             "load_log", "checkpoints", "load_rejects", "us_spot", "us_prices")
    return {n: f"{wh}/{n}" for n in names}


def log_load(spark: SparkSession, data_dir: str, summary: DataFrame, task_name: str, target: str,
              started: dt.datetime) -> None:
    """Append a log row per scope, then move the scopes' checkpoints."""
    p = _paths(spark, data_dir)
    log = log_rows(summary, task_name, target.rsplit("/", 1)[-1], started, utc_now())
    append_log(log, p["load_log"])
    upsert_checkpoints(spark, log, p["checkpoints"])


def cursors_path(target: str) -> str:
    return f"{target}_cursors"


def merge_bars(spark: SparkSession, data_dir: str, parsed: DataFrame, target: str, task_name: str = "bars") -> None:
    """Merge ``parse_bars`` output into the keyed bar table at ``target``.

    Valid rows are upserted by (code, period, trade_time) and dropped ones are
    counted per reason. Log, checkpoints and, last of all, the table's cursors
    follow. A load that stops on the way leaves the cursors as they were, so a
    rerun takes in the same rows again.
    """
    started = utc_now()
    ensure_checkpoint_dir(spark)
    store = _merge_into_stored if table_exists(spark, target) else _store_first
    scopes = store(spark, data_dir, parsed, target, task_name, started)
    if scopes is None:
        return
    log_load(spark, data_dir, scopes.withColumn("scope_key", scope_key_for_bars(F.col("code"), F.col("period"))),
              task_name, target, started)
    moved = scopes.select("code", "period", F.col("end_date").alias("cursor_date"))
    if table_exists(spark, cursors_path(target)):
        others = open_table(spark, cursors_path(target)).join(moved, ["code", "period"], "left_anti")
        moved = moved.unionByName(others)
    publish_table(spark, moved, cursors_path(target))


def _record_rejects(spark: SparkSession, data_dir: str, counts: DataFrame, task_name: str, started: dt.datetime) -> None:
    """Keep a load's dropped ``rows`` per ``drop_reason``."""
    append_rows(counts.select("drop_reason", "rows", F.lit(task_name).alias("task_name"), ntz_lit(started).alias("recorded_at")),
                _paths(spark, data_dir)["load_rejects"])


def _count_series(stored: DataFrame) -> DataFrame:
    """Stored rows, first and last day per code and period."""
    return stored.groupBy("code", "period").agg(
        F.count("*").alias("row_count"), F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date"))


def _store_first(spark: SparkSession, data_dir: str, parsed: DataFrame, target: str, task_name: str,
                 started: dt.datetime) -> DataFrame | None:
    """Make a new bar table in one pass over its rows; returns its series, or none without a valid row.

    Dropped rows travel with the others and are counted by the tasks that write
    the files: each of these counts once, even where an earlier task is repeated.
    """
    dropped, reason = Observation(), F.col("drop_reason")

    def valid(rows: DataFrame) -> DataFrame:
        counts = [F.count_if(reason == name).alias(name) for name in L.DROP_REASONS]
        return rows.observe(dropped, *counts).filter(reason.isNull()).drop("drop_reason")

    months = upsert_by_key(spark, target, parsed.select(*L.BAR_COLUMNS, "drop_reason"), L.BAR_KEY, _latest_first(), "month",
                           bucket_by="code", one_month_per_key=True, sift=valid)
    counts = F.array(*[F.struct(F.lit(name).alias("drop_reason"), F.lit(rows).cast("bigint").alias("rows"))
                       for name, rows in dropped.get.items()])
    _record_rejects(spark, data_dir, spark.range(1, numPartitions=1).select(F.inline(counts)).filter("rows > 0"), task_name, started)
    return _count_series(open_table(spark, target)).checkpoint() if months else None


def _merge_into_stored(spark: SparkSession, data_dir: str, parsed: DataFrame, target: str, task_name: str,
                       started: dt.datetime) -> DataFrame | None:
    """Merge bars into a table that has some; returns the series touched, or none without a valid row.

    A first pass over code and time alone finds these and the months to rewrite.
    """
    seen = parsed.groupBy("drop_reason", "code", "period", "month").agg(F.count("*").alias("rows")).checkpoint()
    _record_rejects(spark, data_dir, seen.filter("drop_reason IS NOT NULL").groupBy("drop_reason").agg(F.sum("rows").alias("rows")),
                    task_name, started)
    touched = seen.filter("drop_reason IS NULL")
    months = [row[0] for row in touched.select("month").distinct().collect()]
    if not months:
        return None
    valid = parsed.filter(F.col("drop_reason").isNull()).select(*L.BAR_COLUMNS)
    upsert_by_key(spark, target, valid, L.BAR_KEY, _latest_first(), "month", months=months, bucket_by="code",
                  one_month_per_key=True)
    series, stored = touched.select("code", "period").distinct().checkpoint(), open_table(spark, target)
    if series.count() <= BROADCAST_SERIES:
        return _count_series(stored.join(F.broadcast(series), ["code", "period"], "left_semi")).checkpoint()
    # Many series are counted first, so that one code's many rows never meet in a join.
    return _count_series(stored).join(series, ["code", "period"], "left_semi").checkpoint()


def undelivered(spark: SparkSession, data_dir: str, table: str, manifest: str) -> tuple[DataFrame | None, DataFrame]:
    """The rows of a landed table's new or changed files, and these files; no rows without such files.

    ``manifest`` lists the files loaded before.
    """
    files = L.list_files(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    if table_exists(spark, manifest):
        files = files.join(open_table(spark, manifest), ["path", "size", "changed_at"], "left_anti")
    new = [row["path"] for row in files.select("path").collect()]  # names of files, as Spark lists them for any read
    if not new:
        return None, files
    return spark.read.schema(L.read_table(spark, data_dir, table).schema).parquet(*new), files


def load_delivered_bars(spark: SparkSession, data_dir: str) -> None:
    """Load the landed bar files that are new or changed since the last load."""
    p = _paths(spark, data_dir)
    landed, files = undelivered(spark, data_dir, "landed_bars", p["bar_files"])
    if landed is not None:
        files = files.checkpoint()
        merge_bars(spark, data_dir, L.parse_bars(L.deal_out(landed)), p["bars"])
        append_rows(files, p["bar_files"])


def stored_bars(spark: SparkSession, data_dir: str, period: str | None = None,
                begin: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The keyed bar table of everything delivered to ``data_dir``.

    It is partitioned by month and sorted by code, so a date range prunes
    whole month folders and code filters skip row groups. Without any valid
    bar the table is empty.
    """
    load_delivered_bars(spark, data_dir)
    path = _paths(spark, data_dir)["bars"]
    if table_exists(spark, path):
        df = open_table(spark, path).select(*L.BAR_COLUMNS)
    else:
        df = spark.createDataFrame([], L.curated_bars(L.read_table(spark, data_dir, "landed_bars")).schema)
    if period is not None:
        df = df.filter(F.col("period") == period)
    if begin is not None:
        df = df.filter(F.col("month") >= begin.year * 100 + begin.month)
    if end is not None:
        df = df.filter(F.col("month") <= end.year * 100 + end.month)
    return df


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed bars and return the stored keyed bar table."""
    return stored_bars(spark, data_dir)


def record_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars, then read back the newest log row of every (code, period) scope."""
    load_delivered_bars(spark, data_dir)
    path = _paths(spark, data_dir)["load_log"]
    columns = ["scope_key", "status", "row_count", "start_date", "end_date"]
    if not table_exists(spark, path):
        return spark.createDataFrame(
            [], "scope_key string, status string, row_count bigint, start_date date, end_date date, checkpoint_date date")
    log = open_table(spark, path).filter("task_name = 'bars' AND target_table = 'bars'")
    return latest_per_key(log, ["scope_key"], [F.col("finished_at").desc()]).select(
        *columns, F.coalesce("end_date", "start_date").alias("checkpoint_date"))


# Keys, and the order in which rows of one key win: a code's own rows before copied ones.

def _statement_rules() -> tuple[list, list, str]:
    key = ["market_code", "period", "statement_type", "report_type", "ann_date", date_or_sentinel(F.col("actual_ann_date"))]
    return key, [F.col("source_code").isNotNull(), F.col("ingest_seq").desc_nulls_last()], "period"


def _capital_rules() -> tuple[list, list, str]:
    values = ("ex_change_date", "tot_share", "float_share", "change_reason", "ann_date")
    key = ["market_code", "change_date", date_or_sentinel(F.col("ann_date"))]
    return key, [F.col("source_code").isNotNull(), *(F.col(c).asc_nulls_last() for c in values)], "change_date"


# --- the other keyed tables ----------------------------------------------

def load_keyed(spark: SparkSession, data_dir: str, name: str, table: str, curate: Callable[[DataFrame], DataFrame], key, order,
               month_from: str, sort_cols, log_scope: str | None = None) -> DataFrame:
    """Bring the keyed table ``name`` up to date with the landed ``table`` and return it.

    ``curate`` turns landed rows into the table's. Only files that are new or
    changed since the last load are read; without any, nothing is written.
    """
    path, log_path = f"{warehouse_for(spark, data_dir)}/{name}", _paths(spark, data_dir)["load_log"]
    manifest, started = f"{path}_files", utc_now()
    ensure_checkpoint_dir(spark)
    landed, files = undelivered(spark, data_dir, table, manifest)
    if landed is not None:
        files, df = files.checkpoint(), curate(landed)
        batch = df if "month" in df.columns else df.withColumn("month", month_key(F.col(month_from)))
        upsert_by_key(spark, path, batch, key, order, "month", sort_cols=sort_cols)
        if log_scope:
            summary = batch.groupBy(F.col(log_scope).alias("_scope")).agg(
                F.count(F.lit(1)).alias("row_count"), F.min(month_from).alias("start_date"),
                F.max(month_from).alias("end_date"))
            summary = summary.select(F.concat(F.lit("code="), F.col("_scope")).alias("scope_key"),
                                     "row_count", "start_date", "end_date")
            append_log(log_rows(summary, f"load_{name}", name, started, utc_now()), log_path)
        append_rows(files, manifest)
    if table_exists(spark, path):
        return open_table(spark, path)
    nothing = curate(L.read_table(spark, data_dir, table).limit(0))
    return nothing if "month" in nothing.columns else nothing.withColumn("month", month_key(F.col(month_from)))


def load_adj_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed factor change log: one row per (code, trade_date), latest arrival winning."""
    out = load_keyed(spark, data_dir, "adj_factors", "adj_factors", L.curated_adj_factors, ["code", "trade_date"],
                      [F.col("ingest_seq").desc_nulls_last()], "trade_date", ["code", "trade_date"], "code")
    return out.select("code", "trade_date", "month", "factor_value", "ingest_seq")


def load_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed daily status table: one row per (trade_date, market_code), flags as booleans."""
    others = ("preclose", "high_limited", "low_limited", "price_high_lmt_rate", "price_low_lmt_rate", "is_st", "is_suspended")
    out = load_keyed(spark, data_dir, "status", "status_daily", L.curated_status, ["trade_date", "market_code"],
                      [F.col(c).asc_nulls_last() for c in others], "trade_date", ["market_code", "trade_date"])
    return out.select("trade_date", "market_code", "preclose", "high_limited", "low_limited",
                      "price_high_lmt_rate", "price_low_lmt_rate", "is_st", "is_suspended")


def _own(rows: DataFrame) -> DataFrame:
    """Rows that a code landed itself, not copied from another one."""
    return rows.withColumn("source_code", F.lit(None).cast("string"))


def load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed statements keeping every restatement; latest arrival wins per statement key.

    Rows that a backfill copied from a successor stay in the table, marked
    with the code they came from, and are left out here.
    """
    out = load_keyed(spark, data_dir, "statements", "statements", lambda landed: _own(L.curated_statements(landed)), *_statement_rules(), ["market_code", "period"], "market_code")
    return out.filter("source_code IS NULL").select("market_code", "period", "statement_type", "report_type", "ann_date", "actual_ann_date",
                      "report_date", "month", "payload_json", "ingest_seq")


def load_share_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed share-capital change log by (code, change_date, ann_date or its sentinel), without backfilled copies."""
    out = load_keyed(spark, data_dir, "share_capital", "share_capital", lambda landed: _own(L.curated_share_capital(landed)), *_capital_rules(), ["market_code", "change_date"])
    return out.filter("source_code IS NULL").select("market_code", "change_date", "ann_date", "ex_change_date", "tot_share", "float_share",
                      "change_reason")


def load_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly master snapshots, one row per (snapshot_date, market_code)."""
    others = ("security_type", "comp_name", "list_date", "delist_date", "exchange")
    out = load_keyed(spark, data_dir, "master", "master_snapshots", L.curated_master, ["snapshot_date", "market_code"],
                      [F.col(c).asc_nulls_last() for c in others], "snapshot_date", ["market_code"])
    return out.select("snapshot_date", "market_code", "security_type", "comp_name", "list_date",
                      "delist_date", "exchange")


def load_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily listing history, one row per (trade_date, security_type, code)."""
    out = load_keyed(spark, data_dir, "listing_history", "listing_history", L.curated_listing_history, ["trade_date", "security_type", "code"],
                      [F.lit(1)], "trade_date", ["trade_date", "code"])
    return out.select("trade_date", "security_type", "code", "month")


def upsert_copies(spark: SparkSession, data_dir: str, name: str, copies: DataFrame) -> DataFrame:
    """Merge rows copied from a successor (``source_code``) into the stored statements or share capital.

    Landed files that are new or changed are loaded first. A code's own row
    always wins over a copy.
    Returns the whole stored table.
    """
    load, rules = {"statements": (load_statements, _statement_rules), "share_capital": (load_share_capital, _capital_rules)}[name]
    path = _paths(spark, data_dir)[name]
    key, order, day = rules()
    load(spark, data_dir)
    if not table_exists(spark, path):
        return copies.limit(0)
    # Finding the copies takes joins and windows: kept, they are found once for the months and the write.
    batch = copies.withColumn("month", month_key(F.col(day))).checkpoint()
    upsert_by_key(spark, path, batch, key, order, "month", sort_cols=["market_code", day])
    return open_table(spark, path)


def load_us_spot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned US spot table: one row per New York snapshot date and symbol, latest snapshot winning."""
    from ledgerline.sources.listings import versioned_spot

    out = load_keyed(spark, data_dir, "us_spot", "us_spot_quotes", versioned_spot, ["snapshot_date", "symbol"],
                      [F.col("snapshot_at").desc(), F.col("last_price").desc_nulls_last()], "snapshot_date",
                      ["symbol"])
    return out.select("snapshot_date", "symbol", "market", "last_price", "snapshot_at")


# Reference SQL (DuckDB) over the landed tables; tests compare the jobs with it.
_CODE = r"upper(regexp_replace({c}, '\s+', '', 'g'))"

LOAD_ADJ_FACTORS_SQL = r"""
SELECT upper(regexp_replace(code, '\s+', '', 'g')) AS code, trade_date,
       CAST(strftime(trade_date, '%Y%m') AS INTEGER) AS month, factor_value, ingest_seq
FROM adj_factors
QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(code, '\s+', '', 'g')), trade_date
                           ORDER BY ingest_seq DESC) = 1
"""

LOAD_STATEMENTS_SQL = r"""
SELECT upper(regexp_replace(market_code, '\s+', '', 'g')) AS market_code,
       coalesce(reporting_period, report_date) AS period, statement_type, report_type, ann_date,
       actual_ann_date, report_date,
       CAST(strftime(coalesce(reporting_period, report_date), '%Y%m') AS INTEGER) AS month, payload_json, ingest_seq
FROM statements
QUALIFY row_number() OVER (
  PARTITION BY upper(regexp_replace(market_code, '\s+', '', 'g')), coalesce(reporting_period, report_date),
               statement_type, report_type, ann_date, coalesce(actual_ann_date, DATE '1970-01-01')
  ORDER BY ingest_seq DESC) = 1
"""

LOAD_LISTING_HISTORY_SQL = r"""
SELECT DISTINCT trade_date, security_type, upper(regexp_replace(code, '\s+', '', 'g')) AS code,
       CAST(strftime(trade_date, '%Y%m') AS INTEGER) AS month
FROM listing_history WHERE NULLIF(regexp_replace(code, '\s+', '', 'g'), '') IS NOT NULL
"""

LOAD_STATUS_HISTORY_SQL = r"""
SELECT trade_date, upper(regexp_replace(market_code, '\s+', '', 'g')) AS market_code, preclose, high_limited,
       low_limited, price_high_lmt_rate, price_low_lmt_rate,
       CASE trim(is_st_sec) WHEN '1' THEN true WHEN '0' THEN false END AS is_st,
       CASE trim(is_susp_sec) WHEN '1' THEN true WHEN '0' THEN false END AS is_suspended
FROM status_daily
QUALIFY row_number() OVER (
  PARTITION BY trade_date, upper(regexp_replace(market_code, '\s+', '', 'g'))
  ORDER BY preclose NULLS LAST, high_limited NULLS LAST, low_limited NULLS LAST, price_high_lmt_rate NULLS LAST,
           price_low_lmt_rate NULLS LAST, is_st NULLS LAST, is_suspended NULLS LAST) = 1
"""

LOAD_SECURITY_MASTER_SQL = r"""
SELECT snapshot_date, upper(regexp_replace(market_code, '\s+', '', 'g')) AS market_code, security_type,
       NULLIF(trim(comp_name), '') AS comp_name,
       CASE WHEN length(CAST(list_date AS VARCHAR)) = 8
            THEN try_strptime(CAST(list_date AS VARCHAR), '%Y%m%d')::DATE END AS list_date,
       CASE WHEN length(CAST(delist_date AS VARCHAR)) = 8
            THEN try_strptime(CAST(delist_date AS VARCHAR), '%Y%m%d')::DATE END AS delist_date,
       exchange
FROM master_snapshots
QUALIFY row_number() OVER (
  PARTITION BY snapshot_date, upper(regexp_replace(market_code, '\s+', '', 'g'))
  ORDER BY security_type NULLS LAST, comp_name NULLS LAST, list_date NULLS LAST, delist_date NULLS LAST,
           exchange NULLS LAST) = 1
"""

LOAD_SHARE_CAPITAL_SQL = r"""
SELECT DISTINCT upper(regexp_replace(market_code, '\s+', '', 'g')) AS market_code, change_date, ann_date,
       ex_change_date, tot_share, float_share, NULLIF(trim(change_reason), '') AS change_reason
FROM share_capital WHERE change_date IS NOT NULL
"""
