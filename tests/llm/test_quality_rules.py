"""The measurements against a plain count, and what policies and ablations read from the ledger."""

from __future__ import annotations

import re
from collections import Counter

from ledgerline.llm import quality_rules as rules


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_match_a_plain_count(spark, odd_rows):
    texts = [row[1] for row in odd_rows] + ["a b c a b c", "a b a b a", "x\nx\n \n \nx y", "## $5 | <b>", " lead a b c lead a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rules.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {row[0]: tuple(row[1:]) for row in got} == {n: plain_counts(text) for n, text in enumerate(texts)}


def test_ledger_takes_odd_rows_and_replaces_clashing_columns(odd_docs, no_docs):
    ledger = rules.build_ledger(odd_docs)
    assert ledger.count() == odd_docs.count()
    assert dict(ledger.dtypes)["n_words"] == "bigint" and "copies" in ledger.columns
    assert rules.build_ledger(no_docs).count() == 0


def test_policies_and_ablation_read_the_failure_bits(spark):
    clean = " ".join(f"word{n}" for n in range(60))
    texts = [clean, "short", clean + " #" * 30, "same words again " * 30]
    ledger = rules.build_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {row.doc_id for row in ledger.filter(rules.passes(rules.BASE)).collect()}
    assert kept == {0, 2}
    assert [row.doc_id for row in ledger.filter(rules.passes(rules.PROSE)).collect()] == [0]
    effect = {row.rule: (row.failed, row.only_this_rule, row.kept_without) for row in rules.ablate(ledger, rules.BASE).collect()}
    assert effect == {"few_words": (1, 1, 3), "repeated_words": (1, 1, 3)}
