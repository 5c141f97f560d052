"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

A text is compared with a bounded set of labelled examples. Its nearest ones
vote with their similarity, which gives a score and, as evidence, the examples
themselves.

Terms are words and word beginnings of three to eight letters, so inflected
forms meet. One that a text repeats at least two, four or eight times is a
further term each time, for an abusive text piles up what others hold by
chance. Of these, the vocabulary keeps the ones that a chi-squared test finds
more often in toxic examples, and at least twice as often; other words would
only say what a text is about. Document frequencies are counted over all
documents.

The index is inverted and block-max: examples lie in blocks, and every term
knows its largest weight in each. A search visits blocks in the order of what
they could reach at most and stops when no block can improve the result, which
is therefore exact. Examples are ordered by their strongest term, so blocks
are alike inside and most are never visited.

The share of toxic votes is no probability yet. A logistic curve makes it one,
fitted on the examples' own shares, each found with that example left out.

Bounds: ``EXAMPLES_PER_LABEL`` labelled documents of each label, drawn apart so
that a rare label is well represented; votes are weighted back to the labels'
true rates. Only these examples and their terms reach the driver. Defined
results: null, empty and harmless texts share no term with
any example and are judged by the share of toxic ones among the examples without
terms; where one label is missing there is no curve and the score is the share;
without labels every score is 0; repeated rows score alike; columns named like
a result are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.calibration import fit_curve
from ledgerline.llm.columns import read_table, send_small_batches, sets_aside, text_or_empty, with_results
from ledgerline.session import checkpoint_dir

EXAMPLES_PER_LABEL = 5_000
LEAST_CHI_SQUARED = 30.0  # one term in some twenty million passes by chance
LEAST_LIFT = 2.0  # many examples make even everyday words significant; a telling one is also this much more frequent
REPEATS = (2, 4, 8)
NEIGHBOURS = 10
BLOCK = 64
BACKGROUND_VOTES = 0.5  # similarity that an unremarkable text's share counts for
TOXIC_FROM = 0.3
_LETTERS = re.compile(r"[^\W\d_]+")
_MOST_WORDS = 1_000_000  # a worker forgets the words it has looked up beyond so many


def word_terms(token: str) -> set[str]:
    """The terms of a lower-case token: each word, with its ends marked, and its beginnings."""
    terms = set()
    for word in _LETTERS.findall(token):
        terms |= {f"^{word}$", *(f"^{word[:n]}" for n in range(3, 9))}
    return terms


def with_repeats(counts: Counter) -> Iterator[str]:
    """A text's terms, and those it repeats marked with how often at least."""
    for term, times in counts.items():
        yield term
        for level in REPEATS:
            if times >= level:
                yield f"{term}{level}"


def all_terms(text: str) -> set[str]:
    """Every term of a text, repeats included."""
    counts: Counter = Counter()
    for token, times in Counter(text.lower().split()).items():
        for term in word_terms(token):
            counts[term] += times
    return set(with_repeats(counts))


class Vocabulary:
    """Known terms by number; finds them in texts, looking up each different token once."""

    def __init__(self, terms: list[str]) -> None:
        self.numbers = {term: number for number, term in enumerate(terms)}
        self.words = {term.rstrip("0123456789") for term in terms}
        self.heads = {word.strip("^$")[:3] for word in self.words}
        self.forget()

    def forget(self) -> None:
        self.plain: set[str] = set()  # tokens without a known term
        self.telling: dict[str, set[str]] = {}

    def _look_up(self, token: str) -> None:
        heads = (word[:3] for word in _LETTERS.findall(token))
        if any(head in self.heads for head in heads) and (known := word_terms(token) & self.words):
            self.telling[token] = known
        else:
            self.plain.add(token)

    def counts(self, text: str) -> Counter:
        """How often each known term occurs in the text."""
        if len(self.plain) > _MOST_WORDS:
            self.forget()
        tokens = text.lower().split()
        remarkable = set(tokens) - self.plain
        for token in remarkable - self.telling.keys():
            self._look_up(token)
        remarkable &= self.telling.keys()
        if not remarkable:
            return Counter()
        words: Counter = Counter()
        for token in filter(remarkable.__contains__, tokens):
            words.update(self.telling[token])
        return Counter({self.numbers[term]: words[term.rstrip("0123456789")] for term in with_repeats(words) if term in self.numbers})

    def __getstate__(self) -> dict:
        return self.__dict__ | {"plain": set(), "telling": {}}


def vector(counts: Counter, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers in order, and their TF-IDF weights scaled to length one."""
    terms = np.array(sorted(counts), np.int64)
    weights = (1 + np.log([counts[t] for t in terms.tolist()])) * idf[terms] if len(terms) else np.zeros(0)
    return terms, weights / (np.sqrt((weights**2).sum()) or 1.0)


class BlockMaxIndex:
    """An exact nearest-neighbour index over sparse unit vectors."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> None:
        strongest = [int(t[w.argmax()]) if len(t) else n_terms for t, w in vectors]
        self.order = np.argsort(strongest, kind="stable")  # place in the index -> example
        self.n_terms, self.n_blocks = n_terms, -(-len(vectors) // BLOCK)
        # Postings, block by block.
        self.places = np.repeat(np.arange(len(vectors)), [len(vectors[example][0]) for example in self.order])
        self.terms = np.concatenate([np.zeros(0, np.int64), *(vectors[example][0] for example in self.order)])
        self.weights = np.concatenate([np.zeros(0), *(vectors[example][1] for example in self.order)])
        self.starts = np.searchsorted(self.places, np.arange(self.n_blocks + 1) * BLOCK)

    @cached_property
    def _block_max(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each term's blocks start, the blocks that hold it, and its largest weight in each."""
        keys, group = np.unique(self.terms * self.n_blocks + self.places // BLOCK, return_inverse=True)
        most = np.zeros(len(keys))
        np.maximum.at(most, group, self.weights)
        return np.searchsorted(keys, np.arange(self.n_terms + 1) * self.n_blocks), keys % max(1, self.n_blocks), most

    def _reach(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The highest similarity that each block could hold."""
        starts, blocks, most = self._block_max
        reach = np.zeros(self.n_blocks)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            part = slice(starts[term], starts[term + 1])
            reach[blocks[part]] += weight * most[part]
        return reach

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines; those without a common term are left out."""
        if not len(terms) or not self.n_blocks:
            return np.zeros(0, np.int64), np.zeros(0)
        wanted = np.zeros(self.n_terms)
        wanted[terms] = weights
        reach = self._reach(terms, weights)
        places, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-reach, kind="stable").tolist():
            # A little slack keeps rounding from hiding an equal.
            if reach[block] <= 0 or (len(scores) == k and reach[block] < scores[-1] - 1e-9):
                break
            part = slice(self.starts[block], self.starts[block + 1])
            found = np.bincount(self.places[part] - block * BLOCK, wanted[self.terms[part]] * self.weights[part])
            hits = np.nonzero(found)[0]
            places, scores = np.concatenate([places, hits + block * BLOCK]), np.concatenate([scores, found[hits]])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
        return self.order[places], scores

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if not name.startswith("_")}


class ToxicityModel:
    """Vocabulary, document frequencies, the indexed examples, and the curve from votes to probability.

    Examples have ``doc_id, label, weight, terms, counts``.
    """

    def __init__(self, vocabulary: Vocabulary, idf: np.ndarray, examples: pd.DataFrame) -> None:
        self.vocabulary, self.idf = vocabulary, idf
        self.ids, self.toxic = examples["doc_id"].tolist(), examples["label"].to_numpy(float)
        self.weights = examples["weight"].to_numpy(float)
        self.curve: tuple[float, ...] | None = None
        vectors = [vector(Counter(dict(zip(terms, counts))), idf) for terms, counts in zip(examples["terms"], examples["counts"])]
        self.index = BlockMaxIndex(vectors, len(idf))
        plain = np.array([len(terms) == 0 for terms, _ in vectors], bool)
        self.background = float((self.weights * self.toxic)[plain].sum() / (self.weights[plain].sum() or 1.0))

    def share(self, text: str, without: int | None = None) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic votes among the nearest examples, these examples, and their similarities."""
        found, similarity = self.index.search(
            *vector(self.vocabulary.counts(text), self.idf), NEIGHBOURS + (without is not None))
        if without is not None:
            others = np.array([self.ids[i] != without for i in found.tolist()], bool)
            found, similarity = found[others][:NEIGHBOURS], similarity[others][:NEIGHBOURS]
        votes = similarity * self.weights[found]
        toxic = (votes * self.toxic[found]).sum() + BACKGROUND_VOTES * self.background
        return float(toxic / (votes.sum() + BACKGROUND_VOTES)), found, similarity

    def judge(self, text: str) -> tuple[float, list[dict]]:
        """The probability that a text is toxic, and the examples that say so."""
        share, found, similarity = self.share(text)
        evidence = [{"doc_id": self.ids[i], "similarity": float(s), "toxic": int(self.toxic[i])}
                    for i, s in zip(found.tolist(), similarity)]
        if self.curve is None:
            return share, evidence
        slope, constant = self.curve
        return float(1 / (1 + np.exp(-(slope * share + constant)))), evidence


def _choose_terms(examples: DataFrame) -> list[str]:
    """The terms that toxic examples use significantly more often than others."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(rows["text"], rows["label"]):
                (toxic if label else clean).update(all_terms(text))
            both = list(toxic.keys() | clean.keys())
            yield pd.DataFrame({"term": both, "a": [toxic[t] for t in both], "b": [clean[t] for t in both]})

    totals = examples.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    n, toxic, clean = float(totals[1]), float(totals[0]), float(totals[1] - totals[0])
    sums = examples.select("text", "label").mapInPandas(count, "term string, a long, b long").groupBy("term").agg(
        F.sum("a").cast("double").alias("a"), F.sum("b").cast("double").alias("b"))
    lead = F.col("a") * (clean - F.col("b")) - F.col("b") * (toxic - F.col("a"))
    seen = F.col("a") + F.col("b")
    spread = seen * (n - seen) * toxic * clean
    # A term in every example tells nothing, and its spread is 0.
    chi_squared = F.when((lead > 0) & (spread > 0), n * lead * lead / F.nullif(spread, F.lit(0.0)))
    telling = (chi_squared > LEAST_CHI_SQUARED) & (F.col("a") * clean >= LEAST_LIFT * F.col("b") * toxic)
    return sorted(row["term"] for row in sums.filter(telling).select("term").collect())


def _document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Smoothed inverse document frequencies of the vocabulary over all documents."""
    size = len(vocabulary.numbers)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # workers keep what they looked up

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(size + 1, np.int64)  # the last place counts documents
        for rows in batches:
            for text in rows["text"]:
                seen[[*shared.value.counts(text), size]] += 1
        yield pd.DataFrame({"term": np.nonzero(seen)[0], "n": seen[seen > 0]})

    rows = docs.select(text_or_empty(F.col("text")).alias("text")).mapInPandas(
        count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size + 1)
    for row in rows:
        counts[row["term"]] = row["n"]
    return np.log((1 + counts[size]) / (1 + counts[:size])) + 1


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from documents (``doc_id, text``) and their labels (``doc_id, label``; 1 is toxic)."""
    checkpoint_dir(docs.sparkSession)
    send_small_batches(docs.sparkSession)
    known = labels.select("doc_id", "label").filter("doc_id IS NOT NULL AND label IN (0, 1)")
    drawn = [known.filter(F.col("label") == label).orderBy(F.xxhash64(F.lit("toxicity"), "doc_id")).limit(EXAMPLES_PER_LABEL)
             for label in (0, 1)]
    chosen = drawn[0].union(drawn[1])
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    # Copies of one text are one piece of evidence.
    examples = texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")).checkpoint()
    vocabulary = Vocabulary(_choose_terms(examples))
    idf = _document_frequencies(docs, vocabulary)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = [vocabulary.counts(text) for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "label": rows["label"],
                                "terms": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]})

    described = examples.select("doc_id", "label", "text").mapInPandas(
        describe, "doc_id long, label int, terms array<long>, counts array<long>").toPandas()
    # How many labelled documents one example stands for.
    stands_for = {label: max(1.0, n / EXAMPLES_PER_LABEL) for label, n in known.groupBy("label").count().collect()}
    described["weight"] = described["label"].map(stands_for).astype(float)
    model = ToxicityModel(vocabulary, idf, described.sort_values("doc_id", ignore_index=True))
    if described["label"].nunique() == 2:
        model.curve = _calibrate(examples, model, stands_for)
    return model


def _calibrate(examples: DataFrame, model: ToxicityModel, stands_for: dict[int, float]) -> tuple[float, ...]:
    """The curve from the share of toxic votes to the probability, from examples judged by the others."""

    def judge_by_others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            shares = [model.share(text, doc_id)[0] for text, doc_id in zip(rows["text"], rows["doc_id"])]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "label": rows["label"], "share": shares})

    judged = examples.select("doc_id", "label", "text").mapInPandas(
        judge_by_others, "doc_id long, label int, share double").toPandas().sort_values(["doc_id", "share"])
    return fit_curve(judged[["share"]].to_numpy(float), judged["label"].to_numpy(float),
                     judged["label"].map(stands_for).to_numpy(float))


@sets_aside("_judged")
def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``evidence``, the nearest examples with their similarity and label."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.judge(text) for text in texts], columns=["score", "evidence"])

    judged = docs.withColumn("_judged", judge(text_or_empty(F.col("text"))))
    return with_results(judged, {"score": F.col("_judged.score"), "evidence": F.col("_judged.evidence")}).drop("_judged")


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, prediction and evidence of every document; a quarter of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")
