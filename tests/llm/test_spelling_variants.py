"""Near words, forms and roots against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from ledgerline.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1:] == b[at + 1:] or a[at:] == b[at + 1:] or a[at + 1:] == b[at:]


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    found = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return found


def edited(rng: random.Random, word: str) -> str:
    at, new = rng.randrange(len(word)), rng.choice("abnoté")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + new + word[at:], word[:at] + new + word[at + 1:]])


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    # Few letters and repeated grams make many near words.
    words = {"".join(rng.choice("abnoté") for _ in range(rng.randint(7, 9))) for _ in range(150)} | {"a" * 7, "a" * 8, "abababab"}
    for _ in range(3):
        words |= {edited(rng, word) for word in sorted(words)}
    counts = {word: rng.choice([2, 3, 30, 400, 5000]) for word in words if len(word) >= 7}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in got} == expected(counts)
    assert len(got) == len(counts)


def test_words_are_whole_runs_of_letters(odd_docs, no_docs, spark):
    texts = ["Élan-VITALITÉ2vitalitÉ, naïveté", "VITALITÉ\nnaïveté vitalitÉ漢字naïvetés", None, ""]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    found = {row.word: row.n for row in spelling_variants.count_words(docs).collect()}
    assert found == Counter({"vitalitÉ": 4, "naïveté": 2})
    assert spelling_variants.group_variants(spelling_variants.count_words(odd_docs)).count() > 0
    assert spelling_variants.group_variants(spelling_variants.count_words(no_docs)).count() == 0
