"""Build small landed tables for tests and write them as a landed folder."""

from __future__ import annotations

import datetime as dt

BARS_SCHEMA = ("ingest_seq bigint, batch_id bigint, source string, code string, period string, time_text string, "
               "time_ms bigint, open double, high double, low double, close double, volume double, amount double, "
               "received_at timestamp_ntz")
FACTORS_SCHEMA = "code string, trade_date date, factor_value double, ingest_seq bigint, received_at timestamp_ntz"
STATUS_SCHEMA = ("trade_date date, market_code string, preclose double, high_limited double, low_limited double, "
                 "price_high_lmt_rate double, price_low_lmt_rate double, is_st_sec string, is_susp_sec string")
SHARES_SCHEMA = ("market_code string, ann_date date, change_date date, ex_change_date date, tot_share double, "
                 "float_share double, change_reason string")
HISTORY_SCHEMA = "trade_date date, security_type string, code string"
MASTER_SCHEMA = ("snapshot_date date, market_code string, security_type string, comp_name string, list_date int, "
                 "delist_date int, exchange string")
ALIASES_SCHEMA = "old_code string, new_code string, security_name string, listing_date int"
STATEMENTS_SCHEMA = ("market_code string, statement_type string, report_type string, reporting_period date, "
                     "report_date date, ann_date date, actual_ann_date date, payload_json string, ingest_seq bigint")
RAW_SCHEMA = ("response_id bigint, kind string, request_json string, received_at timestamp_ntz, success boolean, "
              "body string")
QUOTES_SCHEMA = ("snapshot_at timestamp_ntz, source string, em_code string, symbol string, name string, "
                 "last_price double, change_pct double, volume double, market_cap double")

D = dt.date
T = dt.datetime


def bar(seq, code, text, close, period="1d", ms=None, received=T(2024, 1, 10), volume=100.0, amount=1000.0,
        source="feed_a", batch=1):
    return (seq, batch, source, code, period, text, ms, close, close, close, close, volume, amount, received)


def write(spark, folder: str, tables: dict) -> str:
    """``tables`` maps a table name to (schema, rows)."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
