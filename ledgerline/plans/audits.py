"""Audit jobs: freshness, load status, load health, written-code checks, reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import value_after
from ledgerline.operators.audit import norm_status, reconcile
from ledgerline.operators.dedupe import latest_per_key
from ledgerline.operators.keyed import open_table, publish_table, table_exists
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L
from ledgerline.plans.loads import stored_bars

# Loaded tables, the landed table behind each, and its business-date column.
FRESHNESS_TABLES = (
    ("bars", "landed_bars", "trade_date"),
    ("adj_factors", "adj_factors", "trade_date"),
    ("status_daily", "status_daily", "trade_date"),
    ("statements", "statements", "report_date"),
    ("share_capital", "share_capital", "change_date"),
    ("listing_history", "listing_history", "trade_date"),
)
# Load-log target names that are stored under another table name.
TARGET_ALIASES = {"kline_daily": "bars", "kline_minute": "bars"}


def _freshness_table(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    """The table that freshness is judged by, and its business date."""
    landed, col = {n: (s, c) for n, s, c in FRESHNESS_TABLES}[name]
    return (stored_bars(spark, data_dir) if name == "bars" else L.read_table(spark, data_dir, landed)), col


def _freshness_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df, col = _freshness_table(spark, data_dir, name)
    agg = df.agg(F.max(col).alias("latest_date"), F.count(F.lit(1)).alias("_rows"))
    state = (F.when(F.col("_rows") == 0, F.lit("missing"))
              .when(F.col("latest_date").isNotNull(), F.lit("ready")).otherwise(F.lit("warning")))
    return agg.select(F.lit(name).alias("table_name"), "latest_date", state.alias("state"))


def freshness(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """Latest business date and state per loaded table, computed from the data."""
    names = names or [n for n, _, _ in FRESHNESS_TABLES]
    return reduce(DataFrame.unionByName, [_freshness_of(spark, data_dir, n) for n in names])


def _fingerprints(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """One digest per table over its files' paths, sizes and times, taken where the files are read."""

    def digest(name: str) -> DataFrame:
        df, _ = _freshness_table(spark, data_dir, name)
        paths = df.inputFiles()
        files = L.list_files(spark, *paths) if paths else spark.createDataFrame([], "path string, size long, changed_at timestamp")
        return files.agg(F.concat_ws(":", F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0)),
                                     F.coalesce(F.sum(F.xxhash64("path", "size", "changed_at") % 1_000_003), F.lit(0))).alias("digest")
                         ).select(F.lit(name).alias("name"), "digest")

    return dict(reduce(DataFrame.unionByName, [digest(n) for n, _, _ in FRESHNESS_TABLES]).collect())


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness per loaded table, reusing the saved result of tables whose files are unchanged."""
    saved_path = f"{warehouse_for(spark, data_dir)}/freshness"
    prints = _fingerprints(spark, data_dir)
    saved = {}
    if table_exists(spark, saved_path):
        saved = dict(open_table(spark, saved_path).select("table_name", "fingerprint").collect())
    stale = [n for n in prints if saved.get(n) != prints[n]]
    if stale:
        names = spark.createDataFrame([(n, prints[n]) for n in stale], "table_name string, fingerprint string")
        fresh = freshness(spark, data_dir, stale).join(names, on="table_name")
        if saved:
            fresh = open_table(spark, saved_path).filter(~F.col("table_name").isin(stale)).unionByName(fresh)
        publish_table(spark, fresh, saved_path)
    return open_table(spark, saved_path).select("table_name", "latest_date", "state")


def table_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log target table: its ruling attempt (running > failed > other, then newest) and freshness."""
    log = L.load_log(spark, data_dir)
    st = norm_status()
    cls = F.when(st == "running", 0).when(st == "failed", 1).otherwise(2)
    att = latest_per_key(log.withColumn("_cls", cls), ["target_table"],
                         [F.col("_cls"), F.col("started_at").desc_nulls_last(), F.col("status")])
    mapping = F.create_map(*[x for k, v in TARGET_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    att = att.withColumn("table_name", F.coalesce(F.element_at(mapping, F.col("target_table")), F.col("target_table")))
    fr = freshness(spark, data_dir)
    j = att.join(F.broadcast(fr), on="table_name", how="left")
    a = F.col("status")
    status = F.when(norm_status().isin("running", "failed"), norm_status()).otherwise(
        F.coalesce(F.col("state"), F.lit("missing")))
    return j.select("target_table", a.alias("attempt_status"),
                    F.col("started_at").alias("attempt_started_at"), "latest_date",
                    status.alias("status"))


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: last attempt and its status, last surviving success, runs, failed and partial runs."""
    log = L.load_log(spark, data_dir).withColumn("_st", norm_status())
    last = latest_per_key(log, ["task_name"], [F.col("started_at").desc_nulls_last(),
                                                F.col("finished_at").desc_nulls_last(), F.col("_st")])
    last = last.select("task_name", F.col("started_at").alias("last_attempt_at"),
                       F.col("_st").alias("last_status"))
    per_task = log.groupBy("task_name").agg(
        F.max(F.when(F.col("_st").isin("success", "skipped"), F.col("finished_at")))
        .alias("last_success_at"),
        F.countDistinct("run_date").alias("runs"))
    per_run = log.groupBy("task_name", "run_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_st") == "failed").alias("_failed"),
        F.count_if(F.col("_st") == "partial_success").alias("_partial"))
    failed = F.col("_failed") == F.col("_n")
    partial = ~failed & ((F.col("_failed") > 0) | (F.col("_partial") > 0))
    runs = per_run.groupBy("task_name").agg(F.count_if(failed).alias("failed_runs"),
                                            F.count_if(partial).alias("partial_runs"))
    return (last.join(per_task, on="task_name").join(runs, on="task_name")
            .select("task_name", "last_attempt_at", "last_status", "last_success_at",
                    F.col("runs").cast("bigint"), F.col("failed_runs").cast("bigint"),
                    F.col("partial_runs").cast("bigint")))


def verify_written_codes(spark: SparkSession, data_dir: str, task: str = "daily_bars") -> DataFrame:
    """Codes of successful daily-bar scopes, marked 'present' when the bar table has a daily bar, else 'failed'."""
    log = L.load_log(spark, data_dir).filter(
        (F.col("task_name") == task) & (norm_status() == "success"))
    expected = log.select(value_after(F.col("scope_key"), "code").alias("code")).filter(
        F.col("code").isNotNull()).distinct()
    have = stored_bars(spark, data_dir, "1d").select("code").distinct().withColumn("_p", F.lit(True))
    j = expected.join(have, on="code", how="left")
    return j.select("code", F.when(F.col("_p"), F.lit("present")).otherwise(F.lit("failed")).alias("status"))


def reconcile_bars(source: DataFrame, store: DataFrame) -> DataFrame:
    """Landed-versus-stored bars per code and day: counts, volume and amount sums, verdict."""
    out = reconcile(source, store, ["code", "trade_date"], ["volume", "amount"])
    return out.select("code", "trade_date", "source_rows", "store_rows", "source_volume", "store_volume", "verdict")


# Reference SQL (DuckDB) over the landed tables; tests compare the jobs with it.
LOAD_HEALTH_SQL = r"""
WITH l AS (SELECT *, lower(trim(status)) AS st FROM load_log),
last AS (SELECT task_name, started_at AS last_attempt_at, st AS last_status FROM l
         QUALIFY row_number() OVER (PARTITION BY task_name
                                    ORDER BY started_at DESC NULLS LAST, finished_at DESC NULLS LAST, st) = 1),
agg AS (SELECT task_name, max(finished_at) FILTER (WHERE st IN ('success', 'skipped')) AS last_success_at,
               count(DISTINCT run_date) AS runs FROM l GROUP BY 1),
r AS (SELECT task_name, run_date, count(*) AS n, count(*) FILTER (WHERE st = 'failed') AS nf,
             count(*) FILTER (WHERE st = 'partial_success') AS np FROM l GROUP BY 1, 2),
rr AS (SELECT task_name, count(*) FILTER (WHERE nf = n) AS failed_runs,
              count(*) FILTER (WHERE nf < n AND (nf > 0 OR np > 0)) AS partial_runs FROM r GROUP BY 1)
SELECT last.task_name, last_attempt_at, last_status, last_success_at, runs, failed_runs, partial_runs
FROM last JOIN agg USING (task_name) JOIN rr USING (task_name)
"""

VERIFY_WRITTEN_CODES_SQL = L.CURATED_BARS_SQL + r"""
, e AS (SELECT DISTINCT regexp_extract(scope_key, '(^|\|)code=([^|]*)', 2) AS code FROM load_log
        WHERE task_name = 'daily_bars' AND lower(trim(status)) = 'success' AND regexp_matches(scope_key, '(^|\|)code='))
SELECT code, CASE WHEN code IN (SELECT code FROM bars WHERE period = '1d') THEN 'present' ELSE 'failed' END AS status
FROM e
"""

TABLE_FRESHNESS_SQL = L.CURATED_BARS_SQL + r"""
, x AS (
  SELECT 'bars' AS table_name, max(trade_date) AS latest_date, count(*) AS n FROM bars WHERE period = '1d'
  UNION ALL SELECT 'adj_factors', max(trade_date), count(*) FROM adj_factors
  UNION ALL SELECT 'status_daily', max(trade_date), count(*) FROM status_daily
  UNION ALL SELECT 'statements', max(report_date), count(*) FROM statements
  UNION ALL SELECT 'share_capital', max(change_date), count(*) FROM share_capital
  UNION ALL SELECT 'listing_history', max(trade_date), count(*) FROM listing_history
)
SELECT table_name, latest_date,
       CASE WHEN n = 0 THEN 'missing' WHEN latest_date IS NOT NULL THEN 'ready' ELSE 'warning' END AS state
FROM x
"""
