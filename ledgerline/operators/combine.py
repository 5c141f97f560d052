"""Row validation, single-match left joins and unions of differently shaped frames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.codes import trim_ws
from ledgerline.functions.dates import yyyymmdd_to_date
from ledgerline.operators.dedupe import any_row_per_key, latest_per_key


def drop_invalid_rows(df: DataFrame, required: Sequence[str], date_col: str, begin: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Drop rows with a blank identifier or no usable date, then keep dates in ``[begin, end]``.

    ``date_col`` may be a date, or text or a number written ``yyyy-MM-dd`` or
    ``yyyyMMdd``; what does not read as a date counts as unusable.
    """
    dtype = dict(df.dtypes)[date_col]
    sent = trim_ws(F.col(date_col).cast("string"))
    digits = F.when(sent.rlike("^[0-9]{8}$"), yyyymmdd_to_date(sent)).otherwise(sent.try_cast("date"))
    day = F.col(date_col) if dtype == "date" else digits
    ok = day.isNotNull()
    for c in required:
        ok = ok & F.coalesce(trim_ws(F.col(c).cast("string")) != "", F.lit(False))
    if begin is not None:
        ok = ok & (day >= F.lit(begin))
    if end is not None:
        ok = ok & (day <= F.lit(end))
    return df.filter(ok)


def any_left_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Left join taking at most one right row per key, so every left row appears exactly once.

    With ``order`` the first right row under it wins; without, exact copies
    collapse and the pick is stable across runs. The right side is reduced
    per key before the join, so a key with many right rows never multiplies
    left rows.
    """
    one = latest_per_key(right, list(on), list(order)) if order else any_row_per_key(right, list(on))
    return left.join(one, on=list(on), how="left")


def union_fragments(frames: Mapping[str, DataFrame], origin: str = "origin") -> DataFrame:
    """Union-all of frames whose columns differ, each row tagged with its frame's name.

    Columns missing from a frame are null; a column name with different
    types across frames takes Spark's common type.
    """
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(origin, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to union")
    return out.select(origin, *[c for c in out.columns if c != origin])


def distinct_dimension(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorted distinct values of ``columns`` (rows with a null in them are dropped).

    Distinct values are reduced map-side before the shuffle, and the final
    order is a range-partitioned sort, so no single task holds the whole set.
    """
    cols = list(columns)
    return df.select(*cols).dropna(subset=cols).distinct().orderBy(*cols)
