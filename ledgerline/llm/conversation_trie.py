"""A prefix trie over conversations, built as a distributed burst trie.

Conversations that open alike share the nodes of their common turns. At first
all of them lie as plain suffixes in one container under the root. A container
that is too large bursts: its suffixes move on to new containers under the next
turn's id, and a trie head stays in its place. Shards hold the remaining
containers. Each shard sorts its suffixes and sweeps over them once to make the
nodes, and the subtrees' sums are then added up to the heads above.

Equal conversations are counted as one suffix from the start, so a dialogue
that is repeated a million times bursts nothing.

Defined results: a conversation without turns ends at the root; a missing role
or text is empty; a conversation without an id counts as a member and names no
node; an empty table gives no nodes; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

# A container bursts when it holds more turns and more different suffixes than this.
CONTAINER_TURNS = 100_000
CONTAINER_SUFFIXES = 1_000
# Conversation ids are listed in pieces of so many neighbouring numbers.
LISTED_IDS = 1_000
_NO_ID = (1 << 63) - 1


def _turn_id(turn: Column) -> Column:
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def _digest_ends(members: DataFrame) -> DataFrame:
    """``ends, ends_sha256``: a digest of the ids, in order, of all conversations that are alike to the end.

    Pieces of the list are sorted and joined in parallel. Only the digest
    itself has to read them in turn, and it holds one batch at a time.
    """
    pieces = members.filter(F.col("conv_id").isNotNull()).groupBy(
        "ends", F.floor(F.col("conv_id") / LISTED_IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for ends, ids in zip(batch["ends"], batch["ids"]):
                if ends == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = ends, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["ends", "ends_sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["ends", "ends_sha256"])

    in_order = pieces.repartition("ends").sortWithinPartitions("ends", "piece").select("ends", "ids")
    return in_order.mapInPandas(digest, "ends string, ends_sha256 string")


def burst(suffixes: DataFrame, most_turns: int, most_suffixes: int) -> tuple[DataFrame | None, DataFrame]:
    """The heads of all containers that burst, and the suffixes in the containers that are left."""
    heads = None
    while True:
        suffixes = suffixes.checkpoint()
        large = suffixes.groupBy("head").agg(F.count("*").alias("rows"), F.sum(F.size("ids") + 1).alias("turns")).filter(
            (F.col("rows") > most_suffixes) & (F.col("turns") > most_turns)).select("head").checkpoint()
        if large.isEmpty():
            return heads, suffixes
        moving = suffixes.join(large, "head")
        ended = F.size("ids") == 0
        new = moving.groupBy("head").agg(
            F.any_value("above").alias("above"), F.any_value("depth").alias("depth"), F.any_value("letters").alias("letters"),
            F.min("first").alias("first"), F.sum("n").alias("n"), F.count_distinct(F.get("ids", F.lit(0))).alias("children"),
            F.max(F.when(ended, F.col("ends"))).alias("ends"))
        heads = (new if heads is None else heads.union(new)).checkpoint()
        moved = moving.filter(~ended).select(
            F.md5(F.concat("head", F.get("ids", F.lit(0)))).alias("head"), F.array_append("above", F.col("head")).alias("above"),
            (F.col("depth") + 1).alias("depth"), F.get("sizes", F.lit(0)).alias("letters"),
            F.slice("ids", 2, F.size("ids")).alias("ids"), F.slice("sizes", 2, F.size("ids")).alias("sizes"), "n", "first", "ends")
        suffixes = suffixes.join(large, "head", "left_anti").unionByName(moved)


_NODE = ("head string, above array<string>, depth long, parent long, first long, n long, children long, leaves long, "
         "saved long, ends string")


def sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a shard's containers. Only a container's top node keeps its head and the heads above."""
    nodes, stack, before = [], [], None

    def close(keep: int) -> None:
        """Finish the nodes below the first ``keep`` on the stack and add them to their parents."""
        while len(stack) > keep:
            node = stack.pop()
            node["leaves"] = node["leaves"] or 1
            node["saved"] += (node["n"] - 1) * node.pop("letters")
            if stack:
                parent = stack[-1]
                parent["children"] += 1
                parent["first"] = min(parent["first"], node["first"])
                for total in ("n", "leaves", "saved"):
                    parent[total] += node[total]

    def add(depth: int, letters: int, head=None, above=None) -> None:
        node = {"head": head, "above": above, "depth": depth, "parent": stack[-1]["place"] if stack else -1, "first": _NO_ID,
                "n": 0, "children": 0, "leaves": 0, "saved": 0, "ends": None, "letters": int(letters), "place": len(nodes)}
        nodes.append(node)
        stack.append(node)

    rows = rows.assign(ids=rows["ids"].map(tuple)).sort_values(["head", "ids"])
    for row in rows.itertuples(index=False):
        shared = 0
        if before is None or row.head != before.head:
            close(0)
            add(row.depth, row.letters, row.head, row.above)
        else:
            for old, new in zip(before.ids, row.ids):
                if old != new:
                    break
                shared += 1
            close(shared + 1)
        for step in range(shared, len(row.ids)):
            add(row.depth + step + 1, row.sizes[step])
        last, before = stack[-1], row
        last["n"] += row.n
        last["first"] = min(last["first"], row.first)
        last["ends"] = row.ends
    close(0)
    found = pd.DataFrame(nodes).drop(columns=["place", "letters"], errors="ignore")
    parents = found["parent"]
    return found.assign(parent=found["first"].reindex(parents).where(parents.to_numpy() >= 0).astype("Int64").to_numpy())


def build_trie(talks: DataFrame, most_turns: int = CONTAINER_TURNS, most_suffixes: int = CONTAINER_SUFFIXES) -> DataFrame:
    """One row per node for rows ``conv_id, turns`` (an array of ``role, text`` in order).

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns,
    ``n_leaves`` and ``saved_tokens`` are those of its subtree. What is saved is
    each text's length for every member but one.
    """
    checkpoint_dir(talks.sparkSession)
    members = talks.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform("turns", _turn_id).alias("ids"),
        F.transform("turns", lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0))).alias("sizes")).withColumn(
        "ends", F.md5(F.array_join("ids", ""))).checkpoint()
    suffixes = members.groupBy("ends").agg(
        F.any_value("ids").alias("ids"), F.any_value("sizes").alias("sizes"), F.count("*").alias("n"),
        F.coalesce(F.min("conv_id"), F.lit(_NO_ID)).alias("first")).select(
        F.lit("").alias("head"), F.array().cast("array<string>").alias("above"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).alias("letters"), "ids", "sizes", "n", "first", "ends")
    heads, suffixes = burst(suffixes, most_turns, most_suffixes)
    turns = suffixes.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shard = F.pmod(F.xxhash64("head"), F.lit(1 + turns // most_turns))
    nodes = suffixes.groupBy(shard).applyInPandas(sweep, _NODE)
    if heads is not None:
        nodes = _add_heads(nodes.checkpoint(), heads)
    named = nodes.join(_digest_ends(members), "ends", "left")
    return named.select(
        _id_or_null("first").alias("conv_id"), "depth", _id_or_null("parent").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _id_or_null(name: str) -> Column:
    return F.when(F.col(name) != _NO_ID, F.col(name))


def _add_heads(nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """The nodes with those of the burst containers, and the parents of the containers' top nodes."""
    own = (F.col("n") - 1) * F.col("letters")
    parts = nodes.filter("head IS NOT NULL").select(F.explode("above").alias("head"), "leaves", "saved").union(
        heads.select(F.explode(F.array_append("above", F.col("head"))).alias("head"), F.lit(0), own))
    sums = parts.groupBy("head").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    burst_nodes = heads.join(sums, "head").withColumn("parent", F.lit(None).cast("long"))
    every = nodes.unionByName(burst_nodes.select(*nodes.columns)).withColumn(
        "under", F.when(F.size("above") > 0, F.element_at("above", -1)))
    tops = heads.select(F.col("head").alias("under"), F.col("first").alias("under_first"))
    return every.join(tops, "under", "left").withColumn("parent", F.coalesce("parent", "under_first"))
