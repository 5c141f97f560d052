"""Grouping spelling variants: words one edit apart, found by pivotal grams.

A gram is two neighbouring letters of a word. Each word's grams are put in one
order, rarest first, of which three are its prefix. Two of these that don't
overlap and are rarest together, chosen by dynamic programming, are its pivots.
One edit can break only one of the pivots. The other one is then in the
neighbour's prefix, for one of the two words at least, so only pivots and
prefixes need to meet.

An edit also leaves everything on one side of the unbroken gram as it was. A
gram is therefore filed twice, with all letters up to it and with all letters
from it on, which fixes its position from the start or from the end. Where that
side is short, many words share it. The rest of the word is then halved, and
the half that the edit spares is filed along with the side. Pairs that meet are
verified by their edit distance.

Defined results: null texts and texts without words add nothing; repeated rows
count again; an empty table gives no words; other columns are not read.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import send_small_batches, text_or_empty
from ledgerline.session import checkpoint_dir, warehouse_root

# Letters are A to Z and the Latin-1 characters from À to ÿ; all others part words.
_LETTERS = bytes(c if c >= 0xC0 or chr(c).isalpha() and c < 0x80 else 0x20 for c in range(256)).lower()
LEAST_LETTERS = 7
LEAST_USES = 2
# A form is so many times as frequent as the variants that follow it.
FORM_RATIO = 10
# So many letters on one side of a gram are shared by few words.
LONG_SIDE = 6


def long_words(text: str, least_letters: int = LEAST_LETTERS) -> list[str]:
    """The text's runs of letters in turn, A to Z in lower case, without the short ones."""
    runs = text.encode("latin-1", "replace").translate(_LETTERS).split()
    return [run.decode("latin-1") for run in runs if len(run) >= least_letters]


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word, n`` over the whole texts: maximal runs of letters, long and frequent enough."""
    send_small_batches(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(long_words(text, least_letters))
            yield pd.DataFrame(found.items(), columns=["word", "n"])

    counted = docs.select(text_or_empty(F.col("text")).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_uses)


def grams_of(word: str) -> list[str]:
    return [word[i:i + 2] for i in range(len(word) - 1)]


def choose_pivots(places: list[tuple[int, int]]) -> tuple[int, int]:
    """Two places at least two apart with the least total weight, from ``(place, weight)`` in order of place.

    ``lightest`` is the best single place that the current one doesn't overlap.
    """
    best, lightest = None, None
    for i, (place, weight) in enumerate(places):
        for earlier, cost in places[max(i - 2, 0):i]:
            if earlier <= place - 2 and (lightest is None or cost < lightest[1]):
                lightest = earlier, cost
        if lightest and (best is None or lightest[1] + weight < best[0]):
            best = lightest[1] + weight, lightest[0], place
    return best[1], best[2]


def _sides(word: str, place: int, changes: tuple[int, ...]) -> Iterator[str]:
    """What the gram at ``place`` is filed under, for neighbours longer by each of ``changes``."""
    for mark, side, rest in (("<", word[:place + 2], word[place + 2:]), (">", word[place:], word[:place])):
        if len(side) >= LONG_SIDE:
            yield mark + side
            continue
        for letters in (len(rest) + change for change in changes):
            half = letters // 2
            yield f"{mark}{side}{letters}<{rest[:half]}"
            yield f"{mark}{side}{letters}>{rest[max(len(rest) - letters + half, 0):]}"


def file_grams(word: str, weights: dict[str, int]) -> tuple[list[str], list[str]]:
    """What a word's pivots and its prefix are filed under."""
    grams = grams_of(word)
    order = sorted(range(len(grams)), key=lambda i: (weights[grams[i]], grams[i], i))
    # All places of the last gram belong to the prefix, as any of them may be the unbroken one.
    prefix = sorted(i for n, i in enumerate(order) if n < 3 or grams[i] == grams[order[2]])
    pivots = choose_pivots([(i, weights[grams[i]]) for i in prefix])
    return ([side for place in pivots for side in _sides(word, place, (-1, 0, 1))],
            [side for place in prefix for side in _sides(word, place, (0,))])


def letter_parity(word: str) -> int:
    """A bit for each letter (of 63 kinds) that the word holds an odd number of times."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every word and each word exactly one edit away, both ways."""
    @F.pandas_udf("array<string>")
    def split(values: pd.Series) -> pd.Series:
        return values.map(grams_of)

    # Two letters of a fixed alphabet: at most a few thousand grams.
    counted = words.select(F.explode(split("word")).alias("gram")).groupBy("gram").count().collect()
    weights = Counter({row["gram"]: row["count"] for row in counted})

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = [file_grams(word, weights) for word in batch["word"]]
            yield batch.assign(pivots=[s[0] for s in sides], prefix=[s[1] for s in sides], letters=batch["word"].map(letter_parity))

    # Written once, as the words meet themselves in the join.
    path = f"{warehouse_root(words.sparkSession)}/grams-{uuid.uuid4().hex}"
    words.mapInPandas(file, "word string, n long, pivots array<string>, prefix array<string>, letters long").select(
        "word", "n", "letters", F.transform("pivots", lambda side: F.xxhash64(side)).alias("pivots"),
        F.transform("prefix", lambda side: F.xxhash64(side)).alias("prefix")).write.parquet(path)
    filed = words.sparkSession.read.parquet(path)
    pivots = filed.select("word", "n", "letters", F.explode("pivots").alias("side"))
    prefixes = filed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters"),
                            F.explode("prefix").alias("side"))
    # An edit changes the parity of two letters at most.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    met = pivots.join(prefixes, "side").filter(alike).filter(F.levenshtein("word", "other", 1) == 1)
    ways = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                            F.col("n").alias("other_n")))
    return met.select(F.inline(ways)).distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for ``word, n`` rows.

    ``form`` is the most frequent near word (ties: the first in code-point
    order) if it is ten times as frequent; ``root`` is where following forms
    ends.
    """
    checkpoint_dir(words.sparkSession)
    words = words.checkpoint()
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("top"))
    top_n = -F.col("top.col1")
    taken = top_n >= FORM_RATIO * F.col("n")
    formed = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("top.other")).alias("form"), F.when(taken, top_n).alias("form_n")).checkpoint()
    # Each step ends ten times higher, so a path has fewer than 19 steps, and each round doubles what is followed.
    paths = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(5):
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        paths = paths.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return formed.join(paths, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
