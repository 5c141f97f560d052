"""Read landed tables and conform them to the curated keyed forms.

Each ``curated_*`` function is the pure DataFrame part of a load: conform
codes and times, cast, drop invalid rows and keep one row per business key.
The load jobs in ``ledgerline.plans.loads`` add the writes and the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.casting import flag_to_bool, nan_to_null
from ledgerline.functions.codes import canonical_cn_code, clean_code, trim_ws, blank_to_null
from ledgerline.functions.dates import (
    date_or_sentinel, month_key, parse_exchange_time, utc_wallclock, yyyymmdd_to_date,
)
from ledgerline.operators.dedupe import any_row_per_key, latest_by_seq

PRICE_COLS = ("open", "high", "low", "close", "volume", "amount")
BAR_KEY = ("code", "period", "trade_time")
STATEMENT_KEY = ("market_code", "period", "statement_type", "report_type", "ann_date", "actual_ann_date")
BAR_COLUMNS = ("code", "period", "trade_time", "trade_date", "month", *PRICE_COLS, "source", "ingest_seq")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table; Parquet scans prune columns and push filters by themselves."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Landed files of few large row groups are read by few tasks. This setting deals
# their rows out to so many partitions before parsing; unset, nothing is moved.
LANDED_PARTITIONS_CONF = "spark.ledgerline.landed.partitions"


def read_landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed bar table, dealt out anew where the session asks for it."""
    return deal_out(read_table(spark, data_dir, "landed_bars"))


def deal_out(landed: DataFrame) -> DataFrame:
    partitions = landed.sparkSession.conf.get(LANDED_PARTITIONS_CONF, None)
    return landed.repartition(int(partitions)) if partitions else landed


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """The files at ``paths``, as ``path, size, changed_at``: one row per file, none is opened."""
    return spark.read.format("binaryFile").load(list(paths)).select(
        "path", F.col("length").alias("size"), F.col("modificationTime").alias("changed_at"))


# --- bars ------------------------------------------------------------------

DROP_REASONS = ("blank_code", "invalid_time")

def parse_bars(landed: DataFrame) -> DataFrame:
    """Landed bars with canonical code, exchange time and a drop reason (null when valid).

    Code and time pass through a one-element ``inline`` generator: the
    optimizer cannot push a filter on a generated column below the
    generator, so a later filter on time, date or code (even one pushed
    through the dedupe window) reads the parsed values instead of copying
    the parse into the scan's filter. They are parsed in the projection below
    it, where Spark works out each repeated part once per row; inside a
    generator it would do so at every place of use.
    """
    others = ("period", *PRICE_COLS, "source", "ingest_seq", "batch_id", "received_at")
    parsed = landed.select(
        "period", *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLS], "source", "ingest_seq", "batch_id", "received_at",
        canonical_cn_code(F.col("code")).alias("_code"),
        parse_exchange_time(F.col("time_text"), F.col("time_ms")).alias("_time"))
    df = parsed.select(*others, F.inline(F.array(F.struct(F.col("_code").alias("code"), F.col("_time").alias("trade_time")))))
    blank, invalid = DROP_REASONS
    reason = F.when(F.col("code").isNull(), F.lit(blank)).when(F.col("trade_time").isNull(), F.lit(invalid))
    return (df.select("code", "period", "trade_time", *PRICE_COLS, "source", "ingest_seq", "batch_id", "received_at")
              .withColumn("drop_reason", reason)
              .withColumn("trade_date", F.to_date("trade_time"))
              .withColumn("month", month_key(F.col("trade_date"))))


def curated_bars(landed: DataFrame) -> DataFrame:
    """The keyed bar table: one whole row per (code, period, trade_time), greatest ingest_seq winning.

    Invalid rows (null code or time) only ever share a key with other invalid
    rows, so they are dropped after the dedupe: a filter there cannot be
    pushed under the parse, which would evaluate the parse twice per row.
    """
    latest = latest_by_seq(parse_bars(landed), BAR_KEY)
    return latest.filter(F.col("drop_reason").isNull()).select(*BAR_COLUMNS)


def bars(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    """Curated bars of a landed folder, optionally one period ('1d' or '1m')."""
    landed = read_landed_bars(spark, data_dir)
    out = curated_bars(landed)
    return out.filter(F.col("period") == period) if period else out


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars(spark, data_dir, "1d")


# --- factors, status, listings, master -------------------------------------

def curated_adj_factors(landed: DataFrame) -> DataFrame:
    df = landed.select(clean_code(F.col("code")).alias("code"), "trade_date", "factor_value", "ingest_seq")
    df = df.filter(F.col("code").isNotNull() & F.col("trade_date").isNotNull())
    return (latest_by_seq(df, ["code", "trade_date"])
            .withColumn("month", month_key(F.col("trade_date")))
            .select("code", "trade_date", "month", "factor_value", "ingest_seq"))


def adj_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_adj_factors(read_table(spark, data_dir, "adj_factors"))


def curated_status(landed: DataFrame) -> DataFrame:
    df = landed.select(
        "trade_date", clean_code(F.col("market_code")).alias("market_code"),
        "preclose", "high_limited", "low_limited", "price_high_lmt_rate", "price_low_lmt_rate",
        flag_to_bool(F.col("is_st_sec")).alias("is_st"),
        flag_to_bool(F.col("is_susp_sec")).alias("is_suspended"),
    ).filter(F.col("market_code").isNotNull() & F.col("trade_date").isNotNull())
    return any_row_per_key(df, ["trade_date", "market_code"])


def status(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_status(read_table(spark, data_dir, "status_daily"))


def curated_listing_history(landed: DataFrame) -> DataFrame:
    return (landed.select("trade_date", "security_type", clean_code(F.col("code")).alias("code"))
                  .filter(F.col("code").isNotNull())
                  .distinct()
                  .withColumn("month", month_key(F.col("trade_date"))))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_listing_history(read_table(spark, data_dir, "listing_history"))


def typed_master(landed: DataFrame) -> DataFrame:
    """Master copies with their declared types, repeated rows included."""
    return landed.select(
        "snapshot_date", clean_code(F.col("market_code")).alias("market_code"), "security_type",
        blank_to_null(trim_ws(F.col("comp_name"))).alias("comp_name"),
        yyyymmdd_to_date(F.col("list_date")).alias("list_date"),
        yyyymmdd_to_date(F.col("delist_date")).alias("delist_date"),
        "exchange",
    ).filter(F.col("market_code").isNotNull())


def curated_master(landed: DataFrame) -> DataFrame:
    return any_row_per_key(typed_master(landed), ["snapshot_date", "market_code"])


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_master(read_table(spark, data_dir, "master_snapshots"))


def curated_aliases(landed: DataFrame) -> DataFrame:
    """Alias pairs trimmed and upper-cased, bare six-digit codes given '.BJ'; one new code per old code.

    When an old code has several new codes the smallest wins.
    """
    def norm(c):
        x = clean_code(F.col(c))
        return F.when(x.rlike(r"^\d{6}$"), F.concat(x, F.lit(".BJ"))).otherwise(x)

    pairs = (landed.select(norm("old_code").alias("old_code"), norm("new_code").alias("new_code"),
                           blank_to_null(trim_ws(F.col("security_name"))).alias("security_name"))
                   .filter(F.col("old_code").isNotNull() & F.col("new_code").isNotNull()))
    return pairs.groupBy("old_code").agg(
        F.min("new_code").alias("new_code"),
        F.min_by("security_name", "new_code").alias("security_name"),
    )


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_aliases(read_table(spark, data_dir, "code_aliases"))


def curated_share_capital(landed: DataFrame) -> DataFrame:
    df = landed.select(
        clean_code(F.col("market_code")).alias("market_code"), "change_date", "ann_date", "ex_change_date",
        "tot_share", "float_share", blank_to_null(trim_ws(F.col("change_reason"))).alias("change_reason"),
    ).filter(F.col("market_code").isNotNull() & F.col("change_date").isNotNull())
    df = df.withColumn("_ann_key", date_or_sentinel(F.col("ann_date")))
    return any_row_per_key(df, ["market_code", "change_date", "_ann_key"]).drop("_ann_key")


def share_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_share_capital(read_table(spark, data_dir, "share_capital"))


def curated_statements(landed: DataFrame) -> DataFrame:
    """Every restatement kept; per statement key the greatest ingest_seq wins.

    A null ``actual_ann_date`` is the same key value as 1970-01-01; the stored
    value stays null.
    """
    df = landed.select(
        clean_code(F.col("market_code")).alias("market_code"),
        F.coalesce("reporting_period", "report_date").alias("period"),
        "statement_type", "report_type", "ann_date", "actual_ann_date", "report_date",
        "payload_json", "ingest_seq",
    ).filter(F.col("market_code").isNotNull())
    key = ["market_code", "period", "statement_type", "report_type", "ann_date",
           date_or_sentinel(F.col("actual_ann_date"))]
    return (latest_by_seq(df, key)
            .withColumn("month", month_key(F.col("period")))
            .select("market_code", "period", "statement_type", "report_type", "ann_date", "actual_ann_date",
                    "report_date", "month", "payload_json", "ingest_seq"))


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_statements(read_table(spark, data_dir, "statements"))


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed load log with its audit times as UTC wall-clock ``timestamp_ntz``."""
    log = read_table(spark, data_dir, "load_log")
    return log.withColumns({c: utc_wallclock(log, c) for c in ("started_at", "finished_at")})


def open_trade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct open exchange days."""
    return (read_table(spark, data_dir, "trade_days").filter(F.col("is_open") == 1)
            .select("cal_date").distinct())


# Reference SQL (DuckDB) for the curated bar table, written independently of
# the Spark expressions above; tests compare the two. Epoch times are shown
# in Shanghai time, a fixed UTC+8 offset over the data's range.
CURATED_BARS_SQL = r"""
WITH parsed AS (
  SELECT
    NULLIF(regexp_replace(upper(regexp_replace(code, '\s+', '', 'g')), '^(SH|SZ|BJ)\.([0-9]+)$', '\2.\1'), '')
      AS code,
    period, ingest_seq, source,
    regexp_replace(time_text, '^\s+|\s+$', '', 'g') AS t,
    time_text, time_ms,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
  FROM landed_bars
), timed AS (
  SELECT *,
    CASE
      WHEN time_text IS NULL THEN make_timestamp(time_ms * 1000) + INTERVAL 8 HOUR
      WHEN regexp_full_match(t, '[0-9]{8}') THEN try_strptime(t, '%Y%m%d')
      WHEN regexp_full_match(t, '[0-9]{12}') THEN try_strptime(t, '%Y%m%d%H%M')
      WHEN regexp_full_match(t, '[0-9]{14}') THEN try_strptime(t, '%Y%m%d%H%M%S')
      WHEN regexp_full_match(t, '[0-9]{17}') THEN try_strptime(substr(t, 1, 14), '%Y%m%d%H%M%S')
                                                  + to_milliseconds(CAST(substr(t, 15, 3) AS INTEGER))
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
    END AS trade_time
  FROM parsed
), bars AS (
  SELECT code, period, trade_time, CAST(trade_time AS DATE) AS trade_date,
         CAST(strftime(trade_time, '%Y%m') AS INTEGER) AS month,
         open, high, low, close, volume, amount, source, ingest_seq
  FROM timed
  WHERE code IS NOT NULL AND trade_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, period, trade_time ORDER BY ingest_seq DESC) = 1
)
"""

LOAD_BARS_SQL = CURATED_BARS_SQL + "SELECT * FROM bars"
