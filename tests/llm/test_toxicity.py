"""The index against brute force, held-out accuracy, and the odd cases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ledgerline.llm import toxicity
from tests.llm.conftest import prose

# Made-up words that stand for abuse in these texts; one inflects.
ABUSE = ("zorkel", "zorkelish", "zorkeling", "zorkelto", "quimp")


def labelled(n: int) -> list[tuple]:
    rng = random.Random(13)
    rows = []
    for doc_id in range(n):
        words, toxic = prose(rng, rng.randint(30, 200)).split(), doc_id % 5 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(ABUSE) + rng.choice(["", ".", "!"]))
        rows.append((doc_id, " ".join(words), int(toxic)))
    return rows


def test_search_equals_brute_force():
    rng = np.random.default_rng(4)
    idf = 1 + rng.random(50)
    made = [toxicity.vector(Counter({int(t): int(rng.integers(1, 5)) for t in rng.choice(50, rng.integers(0, 9), replace=False)}), idf)
            for _ in range(700)]
    index = toxicity.BlockMaxIndex(made, 50)
    dense = np.zeros((700, 50))
    for row, (terms, weights) in enumerate(made):
        dense[row, terms] = weights
    for terms, weights in made[:200]:
        found, scores = index.search(terms, weights, 10)
        cosines = dense[:, terms] @ weights
        wanted = np.sort(cosines[cosines > 0])[::-1][:10]
        assert np.allclose(scores, wanted) and np.allclose(cosines[found], scores) and len(set(found.tolist())) == len(found)


def test_held_out_texts_are_told_apart_with_evidence(spark):
    data = spark.createDataFrame(labelled(900), "doc_id long, text string, label int").repartition(3)
    model = toxicity.fit_toxicity(data.select("doc_id", "text"), data.filter("doc_id % 3 != 1").select("doc_id", "label"))
    scored = toxicity.score_toxicity(data.filter("doc_id % 3 = 1"), model).collect()
    right = sum((row.score >= toxicity.TOXIC_FROM) == (row.label == 1) for row in scored)
    assert right >= 0.97 * len(scored)
    toxic = next(row for row in scored if row.label == 1)
    assert len(toxic.evidence) == toxicity.NEIGHBOURS and all(e.doc_id % 3 != 1 for e in toxic.evidence)


def test_scores_are_probabilities_and_a_rare_label_is_drawn_in_full(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_LABEL", 800)
    # Only half of the toxic texts hold made-up abuse, as do a few clean ones.
    rng = random.Random(3)
    rows = [(n, prose(rng, 60) + " zorkel quimp" * (3 if (n % 20 == 0) or (n % 30 == 1) else 0), int(n % 10 == 0)) for n in range(2400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3)
    model = toxicity.fit_toxicity(data, data.filter("doc_id % 7 != 3").select("doc_id", "label"))
    assert sum(model.toxic) == sum(label for n, _, label in rows if n % 7 != 3) == len(model.toxic) - 800 and len(set(model.weights)) == 2
    scored = toxicity.score_toxicity(data, model).select("label", "score").toPandas()
    for _, alike in scored.groupby(scored["score"] > 0.3):
        assert abs(alike["score"].mean() - alike["label"].mean()) < 0.08


def test_odd_rows_score_between_0_and_1(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(n, n % 2) for n in range(12, 20)] + [(3, None), (None, 1)], "doc_id long, label int")
    for known in (labels, labels.filter("label = 1"), labels.limit(0)):
        scored = toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, known))
        scores = [row.score for row in scored.collect()]
        assert len(scores) == odd_docs.count() and all(0 <= score <= 1 for score in scores)
    assert set(scores) == {0.0}
    assert toxicity.score_toxicity(no_docs, toxicity.fit_toxicity(no_docs, labels)).count() == 0
