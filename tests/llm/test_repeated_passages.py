"""Removed passages against a plain lookup of every passage, whatever the buckets' size."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import repeated_passages
from tests.llm.conftest import prose


def expected(rows: list[tuple], width: int = 50) -> Counter:
    """``doc_id, kept bytes, spans`` of every row by the definition."""
    texts = [(i if i is not None else 1 << 63, i, (text or "").encode()) for i, text, *_ in rows]
    first: dict[bytes, int] = {}
    for order, _, text in texts:
        for at in range(len(text) - width + 1):
            part = text[at:at + width]
            first[part] = min(first.get(part, order), order)
    found = Counter()
    for order, doc_id, text in texts:
        gone = bytearray(len(text) + 1)
        for at in range(len(text) - width + 1):
            if first[text[at:at + width]] < order:
                gone[at:at + width] = b"\1" * width
        kept = bytes(c for c, g in zip(text, gone) if not g)
        found[doc_id, kept, sum(a and not b for a, b in zip(gone, gone[1:]))] += 1
    return found


def removed(docs) -> Counter:
    return Counter((row.doc_id, bytes(row.kept), row.n_spans) for row in repeated_passages.remove_repeats(docs).collect())


@pytest.mark.parametrize("bucket_bytes", [6 << 20, 20_000])
def test_passages_of_earlier_documents_go(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(3)
    common, dashes = prose(rng, 30), "-" * 300  # half of the texts hold them, so their tokens fill several buckets
    rows = [(n, " ".join([prose(rng, rng.randint(0, 60)), common, dashes[n:], prose(rng, 20)] if n % 2 else [prose(rng, 80)]))
            for n in range(60)]
    rows += [(100 + n, text[n:-n - 1]) for n, (_, text) in enumerate(rows[:15])] + [(200, rows[3][1]), (201, common[:49])]
    rng.shuffle(rows)
    assert removed(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_odd_rows_keep_their_columns(odd_docs, odd_rows, no_docs):
    result = repeated_passages.remove_repeats(odd_docs)
    assert [c for c in result.columns if c != "n_removed"] == [c for c in odd_docs.columns if c != "kept"] + ["kept", "n_spans"]
    assert removed(odd_docs) == expected(odd_rows)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_multikey_sort_orders_rows_and_marks_equal_ones():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 3, (500, 4)).astype(np.uint64)
    order, run = repeated_passages.multikey_sort(words)
    rows = [tuple(row) for row in words[order].tolist()]
    assert rows == sorted(rows)
    assert [rows.index(row) for row in rows] == run.tolist()
