"""Copies found against a plain grouping of the squeezed texts."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup
from tests.llm.conftest import prose


def squeezed(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected(rows: list[tuple]) -> set[tuple]:
    found = set()
    for doc_id, text, *_ in rows:
        group = [(-len(t or ""), i is None, i or 0, i) for i, t, *_ in rows if squeezed(t) == squeezed(text)]
        best = min(group)
        digest = hashlib.sha256(squeezed(text).encode()).hexdigest()
        found.add((doc_id, best[3], len(group), doc_id == best[3] and len(text or "") == -best[0], digest))
    return found


def test_report_matches_a_plain_grouping(odd_docs, odd_rows, no_docs):
    got = exact_dedup.report_copies(odd_docs).collect()
    assert len(got) == len(odd_rows)
    assert {tuple(row) for row in got} == expected(odd_rows)
    assert exact_dedup.report_copies(no_docs).count() == 0


def test_dropping_copies_keeps_one_row_of_each_text(odd_docs, odd_rows, no_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [squeezed(row.text) for row in kept.collect()]
    assert sorted(texts) == sorted({squeezed(row[1]) for row in odd_rows})
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_chunks_with_one_identifier_are_told_apart_by_another_salt(spark):
    def weak(chunk, salt):
        # Under the first two salts every chunk gets the same identifier.
        return F.when(F.lit(salt < 2), F.unhex(F.lit("00"))).otherwise(exact_dedup._identifier(chunk, salt))

    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "o n e")], "doc_id long, text string")
    assert exact_dedup.verified_salt(docs, identifier=weak) == 2
    groups = {row.doc_id: row.keep_id for row in exact_dedup.report_copies(docs, identifier=weak).collect()}
    assert groups == {1: 3, 2: 2, 3: 3}


def test_chunks_hold_the_whole_text_and_shared_passages_share_chunks(spark):
    rng = random.Random(9)
    passage = "".join(prose(rng, rng.randint(3, 12)) + rng.choice([". ", ", "]) for _ in range(1500))
    docs = spark.createDataFrame([(1, "First. " + passage), (2, "A rather different opening. " + passage)], "doc_id long, text string")
    chunks = {row[0]: row[1] for row in docs.select("doc_id", exact_dedup.chunks_of(exact_dedup._squeezed(F.col("text")))).collect()}
    assert "".join(chunks[1]) == squeezed("First. " + passage)
    assert len(set(chunks[1]) & set(chunks[2])) > len(chunks[1]) / 2
