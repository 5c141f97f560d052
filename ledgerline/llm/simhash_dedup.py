"""Near-duplicate classes from SimHash fingerprints and covering hash tables.

A text's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it. Texts are linked when their fingerprints differ in
at most ``distance`` bits, and a class is what links connect.

Finding those pairs takes ``2**(distance + 1) - 1`` tables, each keyed by the
fingerprint under one bit mask. Every bit position carries a non-zero vector
of ``distance + 1`` binary digits, and mask ``v`` keeps the positions whose
vector has an odd product with ``v``. Any ``distance`` positions leave some
``v`` orthogonal to all their vectors, so a pair within the distance always
meets in a table: no link is missed.

Within a bucket no pairs are formed. Members agree on the mask's bits, and two
of them lie within two bits exactly when flipping one bit or none of each can
give the same value. So each member names those values, and the at most 65
members that name one value are linked in a star. Work stays proportional to
the members, however large a bucket is.

Defined results: a text without words (null, empty, blank) has fingerprint
zero and is linked like any other; repeated rows share a class; an empty
table gives no rows; a class's name is its smallest non-null id. Other
columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.columns import read_table, send_small_batches, sets_aside, text_or_empty
from ledgerline.llm.components import connected_components
from ledgerline.session import checkpoint_dir

BITS = 64
DISTANCE = 2
SHINGLE_WORDS = 3
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text: bytes A-Z lower-cased, split at ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start:start + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(distance: int = DISTANCE) -> list[int]:
    """Bit masks such that any ``distance`` positions are all left out by at least one of them."""
    size = 1 << (distance + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    return [sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``print``) within two bits."""
    masks = covering_masks(2)
    tables = F.array(*[F.struct(
        F.lit(number).alias("table"), F.lit(_signed(mask)).alias("mask"),
        F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS) if not mask >> i & 1]).alias("flips"),
    ) for number, mask in enumerate(masks)])
    keyed = prints.select("print", F.explode(tables).alias("t")).select(
        "print", F.col("t.table").alias("table"), F.col("print").bitwiseAND(F.col("t.mask")).alias("key"))
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    members = keyed.join(shared, ["table", "key"], "left_semi")
    flips = F.get(tables, F.col("table"))["flips"]
    near = members.select("print", F.explode(F.transform(flips, lambda flip: F.col("print").bitwiseXOR(flip))).alias("value"))
    # At most 65 fingerprints lie within one bit of a value, so these sets are small.
    groups = near.groupBy("value").agg(F.collect_set("print").alias("prints")).filter(F.size("prints") > 1)
    return groups.select(F.array_min("prints").alias("b"), F.explode("prints").alias("a")).filter("a != b").distinct()


def _classify(docs: DataFrame, row: Column, shingle_words: int) -> DataFrame:
    """One row per document: ``row, print, first``, where ``first`` is the smallest ``row`` of its class."""
    checkpoint_dir(docs.sparkSession)
    send_small_batches(docs.sparkSession)

    @F.pandas_udf(LongType())
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    prints = docs.select(row.alias("row"), simhash(text_or_empty(F.col("text"))).alias("print")).checkpoint()
    # Equal fingerprints are one node, whatever their number.
    nodes = prints.groupBy("print").agg(F.min("row").alias("first")).checkpoint()
    found = connected_components(link_fingerprints(nodes.select("print")))
    placed = nodes.join(found, nodes["print"] == found["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("first"))
    named = placed.drop("first").join(names, "component").select("print", "first").checkpoint()
    return prints.join(named, "print").select("row", "print", "first")


def near_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, print, component_id`` (links at two bits or fewer)."""
    return _classify(docs, F.col("doc_id"), shingle_words).select(
        F.col("row").alias("doc_id"), "print", F.col("first").alias("component_id"))


@sets_aside("_id", "_text_key")
def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each class: the one with the smallest id, rows without an id last.

    Columns are unchanged. Rows are told apart by id and text, so an id may be
    missing or stand for several texts; of rows equal in both, one stays.
    """
    text_key = F.xxhash64("text")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_key.alias("text_key"))
    rows = _classify(docs, row, SHINGLE_WORDS)
    is_first = F.col("row").eqNullSafe(F.col("first"))
    key = (F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_text_key"))
    extra = rows.filter(~is_first).select(*key)
    repeated = rows.filter(is_first).groupBy("row").agg(F.count("*").alias("n")).filter("n > 1").select(*key).checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key == F.col("_text_key"))
    if repeated.isEmpty():
        return docs.join(extra, same, "left_anti")
    one_each = docs.join(repeated, same, "left_semi").withColumn("_text_key", text_key).dropDuplicates(["doc_id", "_text_key"])
    return docs.join(extra.union(repeated), same, "left_anti").union(one_each.drop("_text_key"))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the class of near copies it belongs to."""
    classes = near_classes(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
