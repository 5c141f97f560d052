"""Continuous bar loading with Structured Streaming.

Landed bar files are read with ``readStream``; each micro-batch is parsed
exactly as the batch load and upserted into the keyed bar table inside
``foreachBatch``. The stream checkpoint records which files were consumed,
so a restart resumes without redoing finished files. A replayed batch is
harmless: the upsert keeps the greatest ``ingest_seq`` per key, so applying
the same rows twice leaves the table unchanged. No watermark is used, since
late corrections must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.keyed import open_table, upsert_by_key
from ledgerline.sources import landed as L

BAR_STREAM_COLUMNS = ("code", "period", "trade_time", "trade_date", "open", "high", "low", "close", "volume",
                      "amount", "ingest_seq")


def _merge_batch(spark: SparkSession, target: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = L.parse_bars(batch).filter(F.col("drop_reason").isNull()).select(*L.BAR_COLUMNS)
        upsert_by_key(spark, target, valid, L.BAR_KEY, [F.col("ingest_seq").desc_nulls_last()], "month",
                      bucket_by="code", one_month_per_key=True)
    return merge


def run_bar_stream(spark: SparkSession, source_glob: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Consume every landed bar file not yet consumed, then stop (``availableNow``).

    ``source_glob`` names landed Parquet files; the schema is taken from them
    once, never inferred per batch.
    """
    schema = spark.read.parquet(source_glob).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source_glob)
    query = (stream.writeStream.foreachBatch(_merge_batch(spark, target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed bar files into a keyed table and return the table."""
    from ledgerline.session import warehouse_for

    wh = warehouse_for(spark, data_dir)
    target, checkpoint = f"{wh}/stream_bars", f"{wh}/_streams/bars"
    run_bar_stream(spark, f"{data_dir.rstrip('/')}/landed_bars.parquet*", target, checkpoint)
    return open_table(spark, target).select(*BAR_STREAM_COLUMNS)


# Reference SQL (DuckDB): the streamed table equals the batch load of all landed bars.
STREAM_INGEST_BARS_SQL = L.CURATED_BARS_SQL + (
    "SELECT code, period, trade_time, trade_date, open, high, low, close, volume, amount, ingest_seq FROM bars")
