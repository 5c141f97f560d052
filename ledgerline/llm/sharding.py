"""Sharding by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At every level each child
draws ``-ln(u) / weight`` from a hash of the document's key and the child's
name, and the smallest draw wins, so children receive keys in proportion to
their weights. A draw depends only on key and name: changing weights below
one node moves documents below that node alone, and a child that gains weight
only gains documents.

Capacity is added as a region of its own (``grow``), so growing moves
documents into the new shard and between no others.

Defined results: the key decides alone, so equal keys, null among them, share
a shard; a null text has no bytes; an empty table gives no rows; columns named
like a result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import read_table, sets_aside, text_or_empty, unit_hash, with_results

# region name -> rack name -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]

# Slots are numbered within so many parts of a shard at once.
SLOT_PARTS = 1024


def regular_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> Tree:
    """Equal weights, shards numbered from 0."""
    numbers = iter(range(regions * racks * shards))
    return {f"region{r}": {f"rack{k}": {next(numbers): 1.0 for _ in range(shards)} for k in range(racks)}
            for r in range(regions)}


def grow(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region."""
    number = 1 + max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    return {**tree, f"added{number}": {"rack0": {number: weight}}}


def _literal(tree: Tree) -> Column:
    def shard(number: int, weight: float) -> Column:
        return F.struct(F.lit(str(number)).alias("name"), F.lit(float(weight)).alias("weight"), F.lit(number).alias("shard"))

    def node(name: str, below: list[Column], weight: float) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), F.array(*below).alias("below"))

    regions = []
    for region, racks in tree.items():
        inner = [node(rack, [shard(n, w) for n, w in shards.items()], sum(shards.values())) for rack, shards in racks.items()]
        regions.append(node(region, inner, sum(sum(shards.values()) for shards in racks.values())))
    return F.array(*regions)


def assign_shard(key: Column, tree: Tree) -> Column:
    """The shard a key descends to."""

    def descend(children: Column, path: Column) -> Column:
        draws = F.transform(children, lambda c, i: F.struct(
            (-F.ln(unit_hash(path, c["name"], key)) / c["weight"]).alias("draw"), i.alias("i")))
        return F.get(children, F.array_min(draws)["i"])

    region = descend(_literal(tree), F.lit(""))
    rack = F.element_at(F.transform(F.array(region), lambda r: descend(r["below"], r["name"])), 1)
    named = F.transform(F.array(F.struct(region["name"].alias("region"), rack.alias("rack"))),
                        lambda x: descend(x["rack"]["below"], F.concat_ws("/", x["region"], x["rack"]["name"])))
    return F.element_at(named, 1)["shard"]


def number_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``.

    A shard is numbered in parts side by side; each part starts after the
    counts of the parts before it, so no task ever holds a whole shard.
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(SLOT_PARTS)))
    sizes = parts.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_part").orderBy(*order)
    placed = parts.withColumn("_place", F.row_number().over(within) - 1)
    return placed.join(starts, ["shard", "_part"]).withColumn(
        "slot", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start")


@sets_aside("_part", "_place", "_start", "_n")
def place_documents(docs: DataFrame, tree: Tree, larger: Tree | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, and with a larger tree also ``grown_shard``, the shard under it."""
    grown = {"grown_shard": assign_shard(F.col("doc_id"), larger)} if larger else {}
    return number_slots(with_results(docs, {"shard": assign_shard(F.col("doc_id"), tree), **grown}),
                        [c for c in docs.columns if c.lower() not in ("shard", "slot", "grown_shard")])


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot and checksum of every document over 16 shards, and its shard if there were 17."""
    text = text_or_empty(F.col("text"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    tree = regular_tree()
    return place_documents(docs, tree, grow(tree)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
