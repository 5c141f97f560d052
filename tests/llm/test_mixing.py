"""Targets against step-by-step resharing, and what the mix takes of each source."""

from __future__ import annotations

import pytest

from ledgerline.llm import mixing


def reshared(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Share by weight, cap, and share the excess again until no source is above its limit."""
    targets, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_sources:
        level = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if level * weights[i] > most * sizes[i]}
        for i in full or open_sources:
            targets[i] = most * sizes[i] if full else level * weights[i]
            left -= targets[i]
        open_sources = open_sources - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [[100] * 7, [1000, 1, 1, 1], [0, 10, 500, 0, 40], [5], [0, 0]])
def test_targets_equal_step_by_step_resharing(spark, sizes):
    names = [*(f"s{n}" for n in range(len(sizes) - 1)), None]
    totals = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {row.source: row.target for row in mixing.share_targets(mixing.cycle_weights(totals)).collect()}
    weights = [mixing.WEIGHTS[n % 3] for n in range(len(sizes))]
    assert got == pytest.approx(dict(zip(names, reshared(sizes, weights))))


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "concat('s', CASE WHEN id % 3 = 0 THEN 0 ELSE id % 7 END) AS source", "repeat('word ', int(5 + id % 90)) AS text")
    plan = mixing.plan_mix(docs)
    first, again = (sorted((r.doc_id, r.copies) for r in plan_.collect()) for plan_ in (plan, mixing.plan_mix(docs.repartition(5))))
    assert first == again
    for row in plan.groupBy("source").agg({"target": "max", "*": "count"}).join(
            plan.selectExpr("source", "size * copies AS taken").groupBy("source").sum("taken"), "source").collect():
        assert row["sum(taken)"] == pytest.approx(row["max(target)"], rel=0.03)
    assert plan.filter("copies > 2").count() == 0


def test_emitted_rows_repeat_as_planned_with_unchanged_columns(odd_docs, no_docs):
    mixed = mixing.emit_mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == mixing.plan_mix(odd_docs).groupBy().sum("copies").first()[0]
    assert mixing.emit_mix(no_docs).count() == 0 and mixing.plan_mix(no_docs).count() == 0
