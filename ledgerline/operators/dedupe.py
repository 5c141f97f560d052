"""Keep one whole row per key under an explicit total order.

``dropDuplicates`` keeps an arbitrary row; keyed tables need the latest
arrival (or greatest version) to win deterministically. A ranked window with
``rank == 1`` is planned by Catalyst as a ``WindowGroupLimit`` on both sides
of the shuffle, so duplicates are thinned before rows cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_ll_rank"


def _as_cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_per_key(df: DataFrame, key: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order`` (give descending orders for 'latest').

    ``order`` should be total (end it with a unique column) so the winner
    does not depend on partitioning.
    """
    w = Window.partitionBy(*_as_cols(key)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_by_seq(df: DataFrame, key: Sequence[str | Column], seq: str = "ingest_seq") -> DataFrame:
    """Latest arrival per key: greatest ``seq`` wins, even when its values are null."""
    return latest_per_key(df, key, [F.col(seq).desc_nulls_last()])


def any_row_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One whole row per key where any row may win: exact copies collapse first.

    Rows are ordered by all columns so the pick is stable across runs.
    """
    others = [c for c in df.columns if c not in key]
    return latest_per_key(df, key, [F.col(c).asc_nulls_last() for c in others] or [F.lit(1)])
