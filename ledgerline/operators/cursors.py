"""Cursors: the latest stored business date per code, per table, or in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A cursor before this date counts as no cursor (bars only).
MIN_BAR_CURSOR = "1990-01-01"


def key_cursors(df: DataFrame, keys: Sequence[str], date_col: str, floor: str | None = MIN_BAR_CURSOR) -> DataFrame:
    """Greatest date per key; dates before ``floor`` are ignored (a key with only those gets null).

    A grouped max: partial aggregation on the map side, one row per key after the shuffle.
    """
    d = F.col(date_col)
    if floor:
        d = F.when(d >= F.lit(floor).cast("date"), d)
    return df.groupBy(*keys).agg(F.max(d).alias("cursor_date"))


def common_cursor(requested: DataFrame, cursors: DataFrame, key: str = "code") -> DataFrame:
    """One row: the least per-key cursor, null if any requested key lacks one; and that count."""
    r = requested.select(key).distinct().join(cursors, on=key, how="left")
    missing = F.count_if(F.col("cursor_date").isNull())
    return r.agg(
        F.when(missing == 0, F.min("cursor_date")).alias("common_date"),
        missing.cast("bigint").alias("absent_codes"),
    )


def start_after_cursor(cursor: str, begin, grain: str = "day"):
    """``max(begin, cursor + 1 grain)``, or ``begin`` without a cursor."""
    c = F.col(cursor)
    nxt = {"day": F.date_add(c, 1), "month": F.add_months(F.trunc(c, "month"), 1),
           "year": F.add_months(F.trunc(c, "year"), 12)}[grain]
    b = F.lit(begin).cast("date")
    return F.when(c.isNull(), b).otherwise(F.greatest(b, nxt))
