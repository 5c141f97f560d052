"""Text quality by compression: which dictionary describes a text in fewer bytes?

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text is compressed passage by passage with each; the
difference of the compressed sizes, divided by the text's own size, is
positive where the good dictionary fits better. A logistic curve fitted on
other labelled documents turns the difference into the probability of a good
label. The curve also knows how short a text is: a few bytes can't save any,
which says nothing about their quality.

Only the fit works on a sample, bounded by ``DICTIONARY_DOCUMENTS`` and
``CALIBRATION_DOCUMENTS``; every text is scored whole. Labels are used for the
fit alone. Defined results: null and empty texts have no difference and get
the curve's value there; without labels every score is 0.5; repeated rows
score alike; columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.calibration import fit_curve
from ledgerline.llm.columns import read_table, send_small_batches, text_or_empty, with_results
from ledgerline.session import checkpoint_dir

PASSAGE_BYTES = 256
PASSAGES_PER_DOCUMENT = 16  # spread over the whole text; for the dictionaries only
DICTIONARY_BYTES = 112_640
SHORT_BYTES = 64  # a text of this size is half as short as can be
DICTIONARY_DOCUMENTS = 4_000  # of each label
CALIBRATION_DOCUMENTS = 8_000
GOOD_FROM = 0.3


def _passages(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[start:start + PASSAGE_BYTES] for start in range(0, len(data), PASSAGE_BYTES)]


def _dictionaries(*samples: list[bytes]) -> list[bytes]:
    """One dictionary per sample, all of one size, so that none has an advantage."""
    least = min(sum(map(len, passages)) for passages in samples)
    size = min(DICTIONARY_BYTES, least // 8)
    if size >= 1024:
        return [zstandard.train_dictionary(size, passages).as_bytes() for passages in samples]
    return [b"".join(passages)[:least] for passages in samples]  # too little to train on


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries for good and bad text, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)  # of difference, shortness and 1

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))
        return made

    def difference(self, text: str) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text."""
        passages = _passages(text)
        if not passages or not (self.good and self.bad):
            return 0.0
        bad, good = (sum(len(c.compress(passage)) for passage in passages) for c in self._compressors)
        return (bad - good) / sum(map(len, passages))

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("good", "bad", "curve")}


def _labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded, reproducible sample of labelled texts: ``text, label, builds`` (else it calibrates)."""
    known = labels.select("doc_id", "label").filter("doc_id IS NOT NULL AND label IN (0, 1)")
    drawn = known.withColumn("draw", F.xxhash64(F.lit("quality"), "doc_id"))
    builders, others = (drawn.filter((F.pmod("draw", F.lit(3)) == 0) == calibrates) for calibrates in (False, True))
    parts = [builders.filter(F.col("label") == label).orderBy("draw").limit(DICTIONARY_DOCUMENTS) for label in (0, 1)]
    chosen = parts[0].union(parts[1]).withColumn("builds", F.lit(True)).union(
        others.orderBy("draw").limit(CALIBRATION_DOCUMENTS).withColumn("builds", F.lit(False)))
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label", "builds")


def fit_quality(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """A model from documents (``doc_id, text``) and their labels (``doc_id, label``; 1 is good)."""
    checkpoint_dir(docs.sparkSession)
    send_small_batches(docs.sparkSession)
    sample = _labelled_sample(docs, labels).checkpoint()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(doc_id, label, passage) for doc_id, text, label in zip(rows["doc_id"], rows["text"], rows["label"])
                     for passages in [_passages(text)]
                     for passage in passages[::1 + len(passages) // PASSAGES_PER_DOCUMENT]]
            yield pd.DataFrame(found, columns=["doc_id", "label", "passage"])

    passages = sample.filter("builds").select("doc_id", "text", "label").mapInPandas(
        cut, "doc_id long, label int, passage binary").toPandas().sort_values(["doc_id", "passage"])
    good, bad = _dictionaries(*([bytes(p) for p in passages.loc[passages["label"] == label, "passage"]] for label in (1, 0)))
    untuned = CompressionModel(good, bad)
    others = sample.filter("NOT builds").select(
        "label", size_difference(F.col("text"), untuned).alias("difference"), _shortness(F.col("text")).alias("short")).toPandas()
    if others.empty:
        return untuned
    curve = fit_curve(others[["difference", "short"]].to_numpy(float), others["label"].to_numpy(float))
    return CompressionModel(good, bad, curve)


def _shortness(text: Column) -> Column:
    """1 for an empty text, towards 0 for a long one."""
    return 1 / (1 + F.octet_length(text_or_empty(text)) / SHORT_BYTES)


def size_difference(text: Column, model: CompressionModel) -> Column:
    """The model's size difference of every whole text."""

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.difference(each) for each in texts], dtype="float64")

    return difference(text_or_empty(text))


def quality_score(text: Column, model: CompressionModel) -> Column:
    """The probability that a text is good."""
    slope, shortness, constant = map(F.lit, model.curve)
    return 1 / (1 + F.exp(-(slope * size_difference(text, model) + shortness * _shortness(text) + constant)))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``score``, the probability that a text is good."""
    return with_results(docs, {"score": quality_score(F.col("text"), model)})


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction of every document; a fifth of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
