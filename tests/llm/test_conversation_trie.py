"""Trie nodes against a plain dictionary of all openings. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerline.llm import conversation_trie


def expected(talks: list[tuple]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv_id, turns in talks:
        turns = tuple((role or "", text or "") for role, text in turns)
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0

    def name(node: tuple) -> int | None:
        return min((i for i in members[node] if i is not None), default=None)

    def digest(node: tuple) -> str:
        return hashlib.sha256(",".join(str(i) for i in sorted(i for i in ends[node] if i is not None)).encode()).hexdigest()

    return {(name(node), len(node), name(node[:-1]) if node else None, len(ids), children[node], leaves[node], saved[node],
             digest(node)) for node, ids in members.items()}


TALKS = "conv_id long, turns array<struct<role string, text string>>"


@pytest.mark.parametrize("most_turns, most_suffixes", [(100_000, 1_000), (20, 2)])
def test_nodes_match_a_plain_trie(spark, most_turns, most_suffixes):
    rng = random.Random(2)
    talks = [(n, [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "é" * 9])) for _ in range(rng.randint(0, 6))])
             for n in range(300)]
    talks += [(5_000 + n, [("user", "again"), ("assistant", "and again")]) for n in range(2_500)]  # one dialogue many times
    talks += [(None, [("user", "no id")]), (9_999, [("user", "x")] * 200)]
    nodes = conversation_trie.build_trie(spark.createDataFrame(talks, TALKS), most_turns, most_suffixes).collect()
    assert {tuple(row) for row in nodes} == expected(talks)
    assert len(nodes) == len(expected(talks))


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.build_trie(spark.createDataFrame([], TALKS)).count() == 0
