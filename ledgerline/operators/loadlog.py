"""The append-only load log and the per-scope checkpoint table.

Every load appends one log row per scope. Checkpoints are a keyed table
(task, scope, run date; greatest ``finished_at`` wins) written only after
the data write has committed, so a checkpoint never points past data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ntz_lit

from ledgerline.operators.keyed import append_rows, upsert_by_key
from ledgerline.functions.dates import month_key

LOG_COLUMNS = ("task_name", "scope_key", "run_date", "start_date", "end_date", "status", "row_count",
               "started_at", "finished_at", "target_table", "message")


def scope_key_for_bars(code: Column, period: Column) -> Column:
    return F.concat(F.lit("code="), code, F.lit("|period="), period)


def log_rows(summary: DataFrame, task_name: str, target_table: str, started_at: dt.datetime,
             finished_at: dt.datetime) -> DataFrame:
    """Log rows from a per-scope summary with ``scope_key, row_count, start_date, end_date``."""
    status = F.when(F.col("row_count") > 0, F.lit("success")).otherwise(F.lit("failed"))
    return summary.select(
        F.lit(task_name).alias("task_name"), "scope_key",
        F.lit(started_at.date()).alias("run_date"), "start_date", "end_date",
        status.alias("status"), F.col("row_count").cast("bigint").alias("row_count"),
        ntz_lit(started_at).alias("started_at"),
        ntz_lit(finished_at).alias("finished_at"),
        F.lit(target_table).alias("target_table"), F.lit("").alias("message"),
    )


def append_log(log: DataFrame, path: str) -> None:
    append_rows(log.withColumn("month", month_key(F.col("run_date"))), path, "month")


def upsert_checkpoints(spark: SparkSession, log: DataFrame, path: str) -> None:
    """Checkpoint per (task, scope, run date): end date, else start date; latest finish wins."""
    cp = log.select(
        "task_name", "scope_key", "run_date", "status",
        F.coalesce("end_date", "start_date").alias("checkpoint_date"), "finished_at",
    ).withColumn("month", month_key(F.col("run_date")))
    upsert_by_key(spark, path, cp, ["task_name", "scope_key", "run_date"],
                  [F.col("finished_at").desc_nulls_last(), F.col("status")], "month",
                  sort_cols=["task_name", "scope_key"])


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
