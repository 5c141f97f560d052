"""Universe operators: code sets over listings, masters and aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import clean_code, code_suffix


def stock_codes(history: DataFrame, type_: str = "1") -> DataFrame:
    """Distinct codes ever listed with ``security_type``."""
    return history.filter(F.col("security_type") == type_).select("code").distinct()


def latest_day_codes(history: DataFrame, type_: str | None = "1") -> DataFrame:
    """Codes listed on the latest day of the history (of any type)."""
    last = history.agg(F.max("trade_date").alias("_last"))
    h = history if type_ is None else history.filter(F.col("security_type") == type_)
    return h.join(last, h["trade_date"] == last["_last"], "left_semi").select("code").distinct()


def current_master_rows(master: DataFrame) -> DataFrame:
    """Master rows at the table-wide latest snapshot with no delist date."""
    last = master.agg(F.max("snapshot_date").alias("_last"))
    at_last = master.join(last, master["snapshot_date"] == last["_last"], "left_semi")
    return at_last.filter(F.col("delist_date").isNull())


def listed_in_intervals(spans: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every pair of a span (``list_date, delist_date``) and an interval (``begin, end``) that share a day.

    Bounds are inclusive; a null list or delist date is open. Both sides are
    laid out by the months they touch and meet by an equality join, once: in
    the month of their first common day. Other columns of both sides stay.
    """
    lo, hi = intervals.agg(F.min("begin"), F.max("end")).first()
    since, until = F.coalesce("list_date", F.lit(lo).cast("date")), F.coalesce("delist_date", F.lit(hi).cast("date"))

    def by_month(rows: DataFrame, first: Column, last: Column) -> DataFrame:
        months = F.when(first <= last, F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))
        return rows.withColumn("_month", F.explode(months))

    listed = by_month(spans, F.greatest(since, F.lit(lo).cast("date")), F.least(until, F.lit(hi).cast("date")))
    first_common = F.greatest(since, F.col("begin"))
    return listed.join(by_month(intervals, F.col("begin"), F.col("end")), "_month").filter(
        (F.trunc(first_common, "month") == F.col("_month")) & (first_common <= F.least(until, F.col("end")))).drop("_month")


def one_hop_aliases(raw_aliases: DataFrame, bare_suffix_from_old: bool) -> DataFrame:
    """``old_code -> new_code`` pairs, trimmed and upper-cased, duplicates collapsed, smallest new code winning.

    A bare six-digit code gets '.BJ', or the old code's exchange suffix when
    ``bare_suffix_from_old`` is set (then a bare old code still gets '.BJ').
    """
    old = clean_code(F.col("old_code"))
    old = F.when(old.rlike(r"^\d{6}$"), F.concat(old, F.lit(".BJ"))).otherwise(old)
    new = clean_code(F.col("new_code"))
    suffix = code_suffix(old) if bare_suffix_from_old else F.lit(".BJ")
    new = F.when(new.rlike(r"^\d{6}$"), F.concat(new, suffix)).otherwise(new)
    pairs = raw_aliases.select(old.alias("old_code"), new.alias("new_code")).filter(
        F.col("old_code").isNotNull() & F.col("new_code").isNotNull())
    return pairs.groupBy("old_code").agg(F.min("new_code").alias("new_code"))


def canonicalize(codes: DataFrame, aliases: DataFrame, col: str = "code") -> DataFrame:
    """Replace each code by its new code, once (no chains followed)."""
    a = aliases.select(F.col("old_code").alias(col), "new_code")
    return codes.join(a, on=col, how="left").withColumn(col, F.coalesce("new_code", col)).drop("new_code")


def latest_names(master: DataFrame) -> DataFrame:
    """Per code, its latest non-blank name (from the greatest snapshot that has one)."""
    named = master.filter(F.col("comp_name").isNotNull() & (F.trim("comp_name") != ""))
    return named.groupBy("market_code").agg(
        F.max_by(F.trim("comp_name"), "snapshot_date").alias("comp_name"))


def infer_successors(master: DataFrame) -> DataFrame:
    """Delisted code -> the single current code with exactly the same latest name."""
    names = latest_names(master)
    current = current_master_rows(master).select("market_code").distinct()
    cur_names = names.join(current, on="market_code", how="left_semi")
    unique = (cur_names.groupBy("comp_name")
              .agg(F.countDistinct("market_code").alias("_n"), F.min("market_code").alias("new_code"))
              .filter(F.col("_n") == 1).drop("_n"))
    gone = names.join(current, on="market_code", how="left_anti")
    out = gone.join(unique, on="comp_name", how="inner").filter(F.col("new_code") != F.col("market_code"))
    return out.select(F.col("market_code").alias("old_code"), "new_code", "comp_name")


def position_by(df: DataFrame, order_col: str, out: str = "position") -> DataFrame:
    """1-based rank by ``order_col`` over a dimension-sized frame (calendar days, code lists).

    The frame is bounded by the calendar or the security list, so one
    ordered window is acceptable here; never use this on fact rows.
    """
    return df.withColumn(out, F.row_number().over(Window.orderBy(order_col)).cast("int"))
