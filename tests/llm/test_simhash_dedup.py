"""Covering masks, components and near-copy classes against brute force."""

from __future__ import annotations

import random
from itertools import combinations

from ledgerline.llm import simhash_dedup as near
from ledgerline.llm.components import connected_components
from tests.llm.conftest import prose


def classes_of(nodes: list, links: list[tuple]) -> dict:
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_any_two_positions_are_left_out_by_some_mask():
    masks = near.covering_masks(2)
    assert len(masks) == 7
    for a, b in combinations(range(near.BITS), 2):
        assert any(not mask >> a & 1 and not mask >> b & 1 for mask in masks)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    chain = list(range(0, 60))
    links = [*zip(chain, chain[1:]), *((100, 100 + n) for n in range(1, 40)), (500, 500), (700, 600), (600, 700), (-5, 700)]
    rng.shuffle(links)
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {node for link in links for node in link if link[0] != link[1]}
    assert got == classes_of(sorted(nodes), [link for link in links if link[0] != link[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_exactly_the_fingerprints_within_two_bits(spark):
    rng = random.Random(5)
    prints = {0, -1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(15):
            base ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.3) * (1 << rng.randrange(64))
            prints.add(near._signed(base))
    links = near.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    mask = (1 << 64) - 1
    wanted = [(a, b) for a, b in combinations(sorted(prints), 2) if ((a ^ b) & mask).bit_count() <= 2]
    assert all(((row.a ^ row.b) & mask).bit_count() <= 2 for row in links)
    assert classes_of(sorted(prints), [tuple(row) for row in links]) == classes_of(sorted(prints), wanted)


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    import xxhash

    words = "The cat SAT on the mat by the cat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert near.fingerprint("The cat\tSAT on\nthe mat by the  cat") == near._signed(wanted)
    assert near.fingerprint("Two WORDS") == near._signed(xxhash.xxh64_intdigest("two words", 42))
    assert near.fingerprint(" \n") == 0


def test_near_copies_on_odd_rows(odd_docs, odd_rows, no_docs):
    got = near.near_classes(odd_docs).collect()
    assert len(got) == len(odd_rows)
    mask = (1 << 64) - 1
    prints = sorted({row.print for row in got})
    least = classes_of(prints, [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & mask).bit_count() <= 2])
    for row in got:
        assert row.component_id == min((o.doc_id for o in got if o.doc_id is not None and least[o.print] == least[row.print]), default=None)
    kept = near.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {row.doc_id for row in kept.collect()} == {row.component_id for row in got} | {None}
    assert near.near_classes(no_docs).count() == 0 and near.drop_near_copies(no_docs).count() == 0


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    rng = random.Random(3)
    first, other, nameless, repeated = (prose(rng, 300) for _ in range(4))
    rows = [(1, first), (2, first.upper()), (2, other), (None, nameless), (None, nameless.upper()), (3, repeated), (3, repeated), (3, repeated.upper())]
    kept = near.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.text.lower()) for row in kept) == sorted([(1, first), (2, other), (0, nameless), (3, repeated)])
