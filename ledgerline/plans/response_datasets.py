"""Landed responses about companies, loaded from full declarations.

A ``ResponseDataset`` says which responses it takes, which fields their
records have, under which names and types, what the request adds, what makes a
record valid, and the key and date of the stored table. One loader does the
rest: it stores one row per key, partitioned by month, sets rejected records
aside with their reason and logs the load. A further dataset needs a
declaration and no code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.casting import to_double
from ledgerline.functions.codes import blank_to_null, trim_ws, us_symbol
from ledgerline.functions.dates import month_key, utc_ntz
from ledgerline.operators.keyed import open_table, publish_table
from ledgerline.plans.loads import load_keyed
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L
from ledgerline.sources.payloads import day, text

# How a sent text becomes a value of each type.
TYPES = {
    "text": text,
    "text_or_blank": lambda sent: F.coalesce(trim_ws(sent), F.lit("")),
    "as_sent": lambda sent: sent,
    "symbol": lambda sent: blank_to_null(us_symbol(sent)),
    "number": to_double,
    "date": day,
    "utc_time": lambda sent: utc_ntz(sent.try_cast("timestamp")),
}


@dataclass(frozen=True)
class Value:
    """A stored column of one of ``TYPES``. Of several names under which it may be sent the first one present counts."""

    column: str
    type: str
    names: Sequence[str]

    def read(self, sent: str) -> Column:
        found = F.coalesce(*[F.try_element_at(F.col(sent), F.lit(name)) for name in self.names])
        return TYPES[self.type](found).alias(self.column)


@dataclass(frozen=True)
class ResponseDataset:
    """How the records of one kind of response are stored.

    ``asked`` are values of the request, ``fields`` those of a record.
    ``lists`` names the response's lists where it has several; the list's name
    is then stored as ``list_column``. A record without one of ``required``, or
    without all of ``any_of``, is rejected. ``dated`` gives the month. Of
    records with one key the newest response counts, and in it the last
    record, or the first with ``first_counts``.
    """

    kind: str
    table: str
    asked: Sequence[Value]
    fields: Sequence[Value]
    key: Sequence[str]
    dated: str
    required: Sequence[str] = ()
    any_of: Sequence[str] = ()
    lists: Sequence[str] = ()
    list_column: str | None = None
    first_counts: bool = False

    @property
    def columns(self) -> list[str]:
        return [*([self.list_column] if self.list_column else []), *(value.column for value in (*self.asked, *self.fields))]


_SYMBOL = Value("symbol", "symbol", ("symbol",))
_SNAPSHOT = Value("snapshot_date", "date", ("date",))

DATASETS = (
    ResponseDataset(
        "earnings", "us_earnings_calendar", asked=(_SYMBOL,),
        fields=(Value("event_time", "utc_time", ("Earnings Date",)), Value("eps_estimate", "number", ("EPS Estimate",)),
                Value("reported_eps", "number", ("Reported EPS",))),
        key=("symbol", "event_time"), dated="event_time", required=("event_time",)),
    ResponseDataset(
        "insiders", "us_insider_transactions", asked=(_SYMBOL,),
        fields=(Value("start_date", "date", ("Start Date",)), Value("insider", "text", ("Insider",)),
                Value("transaction", "text_or_blank", ("Transaction",)), Value("shares", "number", ("Shares",)),
                Value("value", "number", ("Value",))),
        key=("symbol", "start_date", "insider", "transaction", "shares"), dated="start_date", required=("start_date", "insider")),
    ResponseDataset(
        "us_master", "us_industries", asked=(_SNAPSHOT,),
        fields=(Value("sector", "text", ("sector",)), Value("industry", "text", ("industry",)), _SYMBOL,
                Value("industry_group", "text", ("industry_group",)), Value("exchange", "text", ("exchange",))),
        key=("snapshot_date", "sector", "industry", "symbol"), dated="snapshot_date", required=("symbol",),
        any_of=("sector", "industry_group", "industry")),
    ResponseDataset(
        "holders", "us_holders", asked=(_SNAPSHOT, _SYMBOL),
        fields=(Value("holder", "text", ("Holder",)), Value("report_date", "date", ("Date Reported",)),
                Value("shares", "number", ("Shares",)), Value("value", "number", ("Value",)),
                Value("percent_held", "number", ("pctHeld",))),
        key=("snapshot_date", "symbol", "holder_type", "holder"), dated="snapshot_date", required=("holder",),
        lists=("institution", "mutual_fund"), list_column="holder_type"),
    ResponseDataset(
        "top_holdings", "us_theme_holdings",
        asked=(_SNAPSHOT, Value("concept_code", "as_sent", ("concept_code",)), Value("etf_symbol", "symbol", ("etf",)),
               Value("concept_name", "as_sent", ("concept_name",))),
        fields=(Value("symbol", "symbol", ("Symbol",)), Value("holding_name", "as_sent", ("Name",)),
                Value("weight", "number", ("Holding Percent",))),
        key=("snapshot_date", "concept_code", "etf_symbol", "symbol"), dated="snapshot_date", required=("symbol",), first_counts=True),
)

# The partition of records without a date.
NO_MONTH = 0


def read_records(raw: DataFrame, dataset: ResponseDataset) -> DataFrame:
    """Every record of the dataset's successful responses, typed, with the ``reason`` why it is rejected, if it is."""
    records = "array<map<string,string>>"
    data = f"struct<{', '.join(f'`{name}`: {records}' for name in dataset.lists)}>" if dataset.lists else records
    found = raw.filter((F.col("kind") == dataset.kind) & F.col("success")).select(
        "response_id", F.from_json("request_json", "map<string,string>").alias("asked"), F.from_json("body", f"data {data}")["data"].alias("data"))
    if dataset.lists:
        named = F.array(*[F.struct(F.lit(name).alias("list"), F.col("data")[name].alias("records")) for name in dataset.lists])
        found = found.select("response_id", "asked", F.inline(named))
    else:
        found = found.select("response_id", "asked", F.lit(None).cast("string").alias("list"), F.col("data").alias("records"))
    sent = found.select("response_id", "asked", "list", F.posexplode("records").alias("place", "sent")).filter("sent IS NOT NULL")
    own = [F.col("list").alias(dataset.list_column)] if dataset.list_column else []
    typed = sent.select("response_id", "place", *own, *[value.read("asked") for value in dataset.asked],
                        *[value.read("sent") for value in dataset.fields])
    reasons = [F.when(F.col(column).isNull(), F.lit(f"no valid {column}")) for column in dataset.required]
    if dataset.any_of:
        reasons.append(F.when(F.coalesce(*dataset.any_of).isNull(), F.lit(f"none of {', '.join(dataset.any_of)}")))
    return typed.withColumn("reason", F.coalesce(*reasons, F.lit(None).cast("string")))


def load_responses(spark: SparkSession, data_dir: str, dataset: ResponseDataset) -> DataFrame:
    """Bring the dataset's stored table up to date with the landed responses and return it."""
    place = F.col("place").asc() if dataset.first_counts else F.col("place").desc()

    def curate(raw: DataFrame) -> DataFrame:
        valid = read_records(raw, dataset).filter("reason IS NULL").drop("reason")
        return valid.withColumn("month", F.coalesce(month_key(F.to_date(dataset.dated)), F.lit(NO_MONTH)))

    return load_keyed(spark, data_dir, dataset.table, "vendor_payloads", curate, list(dataset.key),
                      [F.col("response_id").desc(), place], dataset.dated, list(dataset.key)[:2], "symbol").select(*dataset.columns)


def load_dataset(spark: SparkSession, data_dir: str, dataset: ResponseDataset) -> DataFrame:
    """Load one dataset, set its rejected records aside, and report what was read, rejected and stored."""
    stored = load_responses(spark, data_dir, dataset)
    records = read_records(L.read_table(spark, data_dir, "vendor_payloads"), dataset)
    rejects = f"{warehouse_for(spark, data_dir)}/{dataset.table}_rejected"
    publish_table(spark, records.filter("reason IS NOT NULL"), rejects)
    counts = [records.agg(F.count("*").alias("records")), open_table(spark, rejects).agg(F.count("*").alias("rejected")),
              stored.agg(F.count("*").alias("stored"), F.count_distinct("symbol").alias("symbols"),
                         F.min(F.to_date(dataset.dated)).alias("first_date"), F.max(F.to_date(dataset.dated)).alias("last_date"))]
    # One row each.
    one = reduce(lambda a, b: a.join(b, "dataset"), [count.withColumn("dataset", F.lit(dataset.kind)) for count in counts])
    return one.select("dataset", "records", "rejected", "stored", "symbols", "first_date", "last_date")


def load_response_datasets(spark: SparkSession, data_dir: str, datasets: Sequence[ResponseDataset] = DATASETS) -> DataFrame:
    """Load every declared dataset and report on each."""
    return reduce(DataFrame.unionByName, [load_dataset(spark, data_dir, dataset) for dataset in datasets])
