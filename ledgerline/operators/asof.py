"""As-of join: attach the latest change at or before each left row.

Spark has no public ``ASOF JOIN``. Left rows and change rows are put in one
table and sorted by key and time, changes first; the last change seen is then
the one in force. The left side is read once and shuffled once, however many
change logs are attached, and pairs are never formed.

A key's rows meet in one task. That suits daily rows, whose number per key the
calendar bounds. For minute rows ``asof_join_by_month`` cuts every key's time
line into months and carries the change in force into each of them, so that a
task holds one key's rows of one month at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedupe import latest_per_key


@dataclass(frozen=True)
class Changes:
    """A change log to attach: ``payload`` columns, in force from ``time`` on.

    Rows of one key and time are reduced to the first by ``tie_order``.
    ``same_time_only`` attaches a row to its own time alone, as a plain join
    would. ``matched_col`` names a flag for left rows that found a change.
    """

    rows: DataFrame
    time: str
    payload: Sequence[str]
    tie_order: Sequence[Column] = ()
    matched_col: str | None = None
    same_time_only: bool = False


def asof_join_all(left: DataFrame, changes: Sequence[Changes], by: Sequence[str], left_time: str) -> DataFrame:
    """``left`` with the changes in force at its date, one row per left row.

    ``by`` columns have the same names on all sides; a null key or time
    matches nothing. A change travels as one struct, so a null in the newest
    change stays null instead of being filled from an older one.
    """
    by = list(by)
    key = [F.col(c) for c in by]
    parts = [left.select(*key, F.col(left_time).alias("_at"), F.struct(*[f"`{c}`" for c in left.columns]).alias("_left"))]
    for number, log in enumerate(changes):
        known = reduce(Column.__and__, [F.col(c).isNotNull() for c in [*by, log.time]])
        one = latest_per_key(log.rows.filter(known), [*by, log.time], log.tie_order or [F.lit(1)])
        parts.append(one.select(*key, F.col(log.time).alias("_at"),
                                F.struct(F.col(log.time).alias("at"), *log.payload).alias(f"_change{number}")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    so_far = (Window.partitionBy(*by).orderBy(F.asc_nulls_first("_at"), F.col("_left").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_force = rows.select("_left", *[F.last(f"_change{n}", ignorenulls=True).over(so_far).alias(f"_change{n}")
                                      for n in range(len(changes))]).filter("_left IS NOT NULL")
    added = []
    for number, log in enumerate(changes):
        change = F.col(f"_change{number}")
        if log.same_time_only:
            change = F.when(change["at"] == F.col("_left")[left_time], change)
        added += [change[c].alias(c) for c in log.payload]
        added += [change.isNotNull().alias(log.matched_col)] if log.matched_col else []
    return in_force.select("_left.*", *added)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _in_every_month(log: Changes, by: Sequence[str], last: int) -> Changes:
    """The change log with each row repeated in every month, up to ``last``, in which it is still in force."""
    time = F.col(log.time)
    known = reduce(Column.__and__, [F.col(c).isNotNull() for c in [*by, log.time]])
    one = latest_per_key(log.rows.filter(known), [*by, log.time], log.tie_order or [F.lit(1)])
    following = F.lead(log.time).over(Window.partitionBy(*by).orderBy(log.time))
    until = F.coalesce(F.least(_month_number(following), F.lit(last)), F.lit(last))
    held = one.withColumn("_month", _month_number(time)).withColumn("_until", until).filter("_month <= _until")
    months = held.withColumn("_month", F.explode(F.sequence("_month", "_until"))).drop("_until")
    return replace(log, rows=months, tie_order=())


def asof_join_by_month(left: DataFrame, changes: Sequence[Changes], by: Sequence[str], left_time: str) -> DataFrame:
    """``asof_join_all`` for many rows per key and day: the same result, with each month joined by itself.

    The change logs are small beside the left side. Repeated monthly they have
    at most one more row for each key and month.
    """
    months = left.withColumn("_month", _month_number(F.col(left_time)))
    last = months.agg(F.max("_month")).first()[0]
    if last is None:
        return asof_join_all(left, changes, by, left_time)
    held = [_in_every_month(log, by, last) for log in changes]
    return asof_join_all(months, held, [*by, "_month"], left_time).drop("_month")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    tie_order: Sequence[Column] = (),
    matched_col: str | None = None,
) -> DataFrame:
    """``asof_join_all`` with a single change log."""
    return asof_join_all(left, [Changes(right, right_time, payload, tie_order, matched_col)], by, left_time)
