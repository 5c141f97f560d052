"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; between steps the documents are written as Parquet and
read again, so a lost executor repeats one step at most.

Rows with nulls, empty and very long texts and repeated rows pass through: an
empty text is judged like any other, of equal rows one stays, and an empty
table gives no sequences. Further columns of the documents are kept up to the
last step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, mixing, packing, quality_classifier, simhash_dedup
from ledgerline.llm.columns import read_table
from ledgerline.session import warehouse_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, accepts."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit_quality(docs, labels)
    return docs.filter(quality_classifier.quality_score(F.col("text"), model) >= quality_classifier.GOOD_FROM)


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return simhash_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned until every source has its share."""
    return mixing.emit_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their place in the packed sequences."""
    return packing.pack_tokens(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_of_equals),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{warehouse_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
