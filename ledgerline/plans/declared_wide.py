"""Wide daily tables from declarations.

A ``WideTable`` names a base, filters on it, joins and fields. It becomes one
plan: filters and requested codes reach the base's scan, and all joins are
made in one pass over the base, which neither drops nor repeats its rows. A
further table needs a declaration and no code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.codes import clean_code
from ledgerline.operators.asof import Changes, asof_join_all
from ledgerline.operators.keyed import open_table
from ledgerline.plans.loads import stored_bars
from ledgerline.plans.wide import BASE_TABLES, materialize_wide_table
from ledgerline.session import warehouse_for
from ledgerline.sources import landed as L


@dataclass(frozen=True)
class Join:
    """Columns of another source, by code and day.

    ``take`` maps new column names to the source's. The row in force counts:
    the newest one dated on or before the day, or with ``same_day`` that day's
    row alone. ``greatest`` decides among rows of one day, null being lowest.
    ``otherwise`` gives values for days before a code's first row.
    """

    source: str
    day: str
    take: Mapping[str, str]
    code: str = "code"
    greatest: Sequence[str] = ()
    same_day: bool = False
    otherwise: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class WideTable:
    """``filters`` are (column, '=' or 'IN', value or values); ``fields`` map output names to SQL expressions."""

    name: str
    base: str
    fields: Mapping[str, str]
    joins: Sequence[Join] = ()
    filters: Sequence[tuple[str, str, object]] = ()

    def fingerprint(self) -> str:
        return hashlib.sha1(repr(self).encode("utf-8")).hexdigest()


SOURCES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "daily_bars": lambda spark, data_dir: stored_bars(spark, data_dir, "1d"),
    "adj_factors": L.adj_factors,
    "status": L.status,
    "share_capital": L.share_capital,
    "master_rows": lambda spark, data_dir: L.typed_master(L.read_table(spark, data_dir, "master_snapshots")),
}

NAMED_BARS = WideTable(
    name="wide_named_bars", base="daily_bars", filters=(("source", "IN", ("feed_a", "feed_c")),),
    joins=(Join("adj_factors", "trade_date", {"factor_value": "factor_value"}, otherwise={"factor_value": 1.0}),
           Join("master_rows", "snapshot_date", {"comp_name": "comp_name", "list_date": "list_date"}, code="market_code",
                greatest=("comp_name", "list_date"))),
    fields={"code": "code", "trade_date": "trade_date", "close": "close", "adj_close": "close * factor_value",
            "comp_name": "comp_name", "listed_days": "datediff(trade_date, list_date)"})


def plan_wide_table(table: WideTable, sources: Mapping[str, DataFrame], codes: Sequence[str] | None = None) -> DataFrame:
    """The declared table over the given sources as a lazy DataFrame, for all codes or some."""
    base = sources[table.base]
    for column, test, value in table.filters:
        if test not in ("=", "IN"):
            raise ValueError(f"filters are '=' or 'IN', not {test!r}")
        base = base.filter(F.col(column) == value if test == "=" else F.col(column).isin(*value))
    wanted = None if codes is None else [str(code).strip().upper() for code in codes]
    if wanted is not None:
        base = base.filter(F.col("code").isin(wanted))
    changes, found = [], {}
    for number, join in enumerate(table.joins):
        rows = sources[join.source].withColumnRenamed(join.code, "code")
        if wanted is not None:
            rows = rows.filter(clean_code(F.col("code")).isin(wanted))
        taken = rows.select("code", F.col(join.day).alias("_day"), *[F.col(c).alias(f"_by{n}") for n, c in enumerate(join.greatest)],
                            *[F.col(source).alias(name) for name, source in join.take.items()])
        order = [F.col(f"_by{n}").desc_nulls_last() for n in range(len(join.greatest))]
        changes.append(Changes(taken, "_day", list(join.take), order, f"_found{number}", join.same_day))
        found.update({name: F.when(F.col(f"_found{number}"), F.col(name)).otherwise(F.lit(value)) for name, value in join.otherwise.items()})
    rows = asof_join_all(base, changes, ["code"], "trade_date") if changes else base
    return rows.withColumns(found).select(*[F.expr(sql).alias(name) for name, sql in table.fields.items()])


def build_wide_table(spark: SparkSession, data_dir: str, table: WideTable, codes: Sequence[str] | None = None) -> DataFrame:
    """Store the declared table and return it; it is rebuilt when its declaration has changed, else refreshed."""
    needed = {table.base, *(join.source for join in table.joins)}
    df = plan_wide_table(table, {name: SOURCES[name](spark, data_dir) for name in needed}, codes)
    folder = warehouse_for(spark, data_dir)
    materialize_wide_table(spark, df, f"{folder}/{table.name}", table.fingerprint() + repr(codes), [f"{folder}/{t}" for t in BASE_TABLES])
    return open_table(spark, f"{folder}/{table.name}").select(*table.fields)


def hold_in_memory(spark: SparkSession, data_dir: str, table: WideTable, codes: Sequence[str] | None = None) -> DataFrame:
    """The declared table as a cached view named after it. A changed declaration takes the old one's place."""
    view = f"{table.name}_{hashlib.sha1((table.fingerprint() + data_dir + repr(codes)).encode('utf-8')).hexdigest()[:12]}"
    if not spark.catalog.tableExists(view):
        release(spark, table.name)
        needed = {table.base, *(join.source for join in table.joins)}
        plan_wide_table(table, {name: SOURCES[name](spark, data_dir) for name in needed}, codes).createTempView(view)
        spark.catalog.cacheTable(view)
    return spark.table(view)


def release(spark: SparkSession, name: str) -> bool:
    """Free the memory held for a declared table; returns whether there was any."""
    held = [t.name for t in spark.catalog.listTables() if t.isTemporary and t.name.rpartition("_")[0] == name]
    for view in held:
        spark.catalog.uncacheTable(view)
        spark.catalog.dropTempView(view)
    return bool(held)


def build_declared_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of the two exchange feeds with the company's name and days since listing as known then."""
    return build_wide_table(spark, data_dir, NAMED_BARS)


# Reference SQL (DuckDB) over the landed tables; tests compare the job with it.
BUILD_DECLARED_WIDE_TABLE_SQL = L.CURATED_BARS_SQL + r"""
, factors AS (
  SELECT upper(regexp_replace(code, '\s+', '', 'g')) AS code, trade_date, factor_value
  FROM adj_factors
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(code, '\s+', '', 'g')), trade_date ORDER BY ingest_seq DESC) = 1
), typed AS (
  SELECT upper(regexp_replace(market_code, '\s+', '', 'g')) AS code, snapshot_date, NULLIF(trim(comp_name), '') AS comp_name,
         CASE WHEN length(CAST(list_date AS VARCHAR)) = 8 THEN try_strptime(CAST(list_date AS VARCHAR), '%Y%m%d')::DATE END AS list_date
  FROM master_snapshots
), master AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY code, snapshot_date ORDER BY comp_name DESC NULLS LAST, list_date DESC NULLS LAST) = 1
), withf AS (
  SELECT b.code, b.trade_date, b.close, b.close * CASE WHEN f.trade_date IS NULL THEN 1.0 ELSE f.factor_value END AS adj_close
  FROM (SELECT * FROM bars WHERE period = '1d' AND source IN ('feed_a', 'feed_c')) b
  ASOF LEFT JOIN factors f ON b.code = f.code AND b.trade_date >= f.trade_date
)
SELECT w.code, w.trade_date, w.close, w.adj_close, m.comp_name, CAST(w.trade_date - m.list_date AS INTEGER) AS listed_days
FROM withf w ASOF LEFT JOIN master m ON w.code = m.code AND w.trade_date >= m.snapshot_date
"""
