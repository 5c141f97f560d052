"""Connected components over a table of links, in Spark joins.

Alternates two steps until nothing changes: every node points its larger
neighbours at its smallest one, then every node points its smaller neighbours
and itself at the smallest. Links shrink to stars around each component's
smallest node in a number of steps that grows with the logarithm of the
number of nodes. Each step is written to the shared checkpoint folder, so a
lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def _point_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours linked to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that ``links`` (columns ``a, b``) names.

    ``component`` is the smallest node reachable, itself included. Links to
    oneself are ignored, and a table without other links gives no rows.
    """
    checkpoint_dir(links.sparkSession)
    # From here on a > b in every row.
    stars = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
        stars = _point_smaller(_point_larger(stars)).checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
