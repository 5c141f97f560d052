"""Held-out accuracy on made-up good and bad text, and the odd cases."""

from __future__ import annotations

import random

from ledgerline.llm import quality_classifier as quality
from tests.llm.conftest import prose


def labelled(n: int) -> list[tuple]:
    rng = random.Random(11)
    rows = []
    for doc_id in range(n):
        text, good = prose(rng, rng.randint(40, 300)), doc_id % 4 != 0
        if not good:
            text = text.upper().replace(" ", "!! ") if doc_id % 8 else " | ".join(text.split())
        rows.append((doc_id, text, int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    data = spark.createDataFrame(labelled(600), "doc_id long, text string, label int").repartition(3)
    model = quality.fit_quality(data.select("doc_id", "text"), data.filter("doc_id % 3 != 1").select("doc_id", "label"))
    scored = quality.score_quality(data.filter("doc_id % 3 = 1"), model).collect()
    right = sum((row.score >= quality.GOOD_FROM) == (row.label == 1) for row in scored)
    assert right >= 0.95 * len(scored)


def test_odd_rows_score_between_0_and_1(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(n, n % 2) for n in range(12, 20)] + [(3, None), (None, 1)], "doc_id long, label int")
    for known in (labels, labels.filter("label = 1"), labels.limit(0)):
        model = quality.fit_quality(odd_docs, known)
        scored = quality.score_quality(odd_docs, model)
        scores = [row.score for row in scored.collect()]
        assert len(scores) == odd_docs.count() and all(0 <= score <= 1 for score in scores)
        assert "copies" in scored.columns
    assert set(scores) == {0.5}
    assert quality.score_quality(no_docs, model).count() == 0
    assert quality.fit_quality(no_docs, labels) == quality.CompressionModel(b"", b"")
