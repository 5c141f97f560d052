"""Audit operators: source-versus-store reconciliation and load health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _sums(df: DataFrame, keys: Sequence[str], measures: Sequence[str], prefix: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_rows")]
    # sum() over only nulls is null, as required
    aggs += [F.sum(m).alias(f"{prefix}_{m}") for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def sums_differ(a: F.Column, b: F.Column) -> F.Column:
    """True when two sums differ by more than both the relative and the absolute tolerance."""
    diff = F.abs(a - b)
    both = (diff > F.lit(ABS_TOL)) & (diff > F.lit(REL_TOL) * F.greatest(F.abs(a), F.abs(b)))
    return F.when(a.isNull() & b.isNull(), F.lit(False)).when(a.isNull() | b.isNull(), F.lit(True)).otherwise(both)


def reconcile(source: DataFrame, store: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per key in either side: row counts and sums of each measure, and a verdict.

    Verdicts, first that applies: ``lost_in_store``, ``absent_from_source``,
    ``different`` (counts differ or a sum differs beyond tolerance), ``match``.
    Both sides are aggregated before the full outer join, so the join sees one
    row per key and side.
    """
    s = _sums(source, keys, measures, "source")
    t = _sums(store, keys, measures, "store")
    j = s.join(t, on=list(keys), how="full")
    src_rows = F.coalesce("source_rows", F.lit(0)).cast("bigint")
    st_rows = F.coalesce("store_rows", F.lit(0)).cast("bigint")
    diff = src_rows != st_rows
    for m in measures:
        diff = diff | sums_differ(F.col(f"source_{m}"), F.col(f"store_{m}"))
    verdict = (F.when((src_rows > 0) & (st_rows == 0), F.lit("lost_in_store"))
                .when((src_rows == 0) & (st_rows > 0), F.lit("absent_from_source"))
                .when(diff, F.lit("different"))
                .otherwise(F.lit("match")))
    return j.withColumn("source_rows", src_rows).withColumn("store_rows", st_rows).withColumn("verdict", verdict)


def norm_status(c: str = "status") -> F.Column:
    return F.lower(F.trim(F.col(c)))
