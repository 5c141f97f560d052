"""Balance, gapless slots, and which documents move when the tree changes."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm import sharding


def placed(spark, tree, n=8000):
    return {row[0]: row[1] for row in spark.range(n).select("id", sharding.assign_shard(F.col("id"), tree)).collect()}


def test_shards_fill_by_weight(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 2.0}, "q": {3: 2.0}}}
    counts = Counter(placed(spark, tree).values())
    assert all(abs(counts[shard] - 1000 * weight) < 200 for shard, weight in {0: 1, 1: 3, 2: 2, 3: 2}.items())


def test_an_added_shard_only_takes(spark):
    tree = sharding.regular_tree()
    before, once = placed(spark, tree), placed(spark, sharding.grow(tree))
    twice = placed(spark, sharding.grow(sharding.grow(tree)))
    assert {once[i] for i in before if once[i] != before[i]} == {16}
    assert {twice[i] for i in before if twice[i] != once[i]} == {17}


def test_weights_changed_below_a_node_move_nothing_outside_it(spark):
    tree = {"a": {"r": {0: 1.0, 1: 1.0}, "q": {2: 2.0}}, "b": {"r": {3: 4.0}}}
    changed = {"a": {"r": {0: 1.5, 1: 0.5}, "q": {2: 2.0}}, "b": {"r": {3: 4.0}}}
    before, after = placed(spark, tree), placed(spark, changed)
    assert {(before[i], after[i]) for i in before if before[i] != after[i]} == {(1, 0)}


def test_slots_are_gapless_on_odd_rows(odd_docs, no_docs):
    docs = odd_docs.drop("shard", "slot")
    rows = sharding.place_documents(docs, sharding.regular_tree(1, 2, 2)).collect()
    assert len(rows) == docs.count()
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.place_documents(odd_docs, sharding.regular_tree()).count() == len(rows)
    assert sharding.place_documents(no_docs, sharding.regular_tree()).count() == 0
