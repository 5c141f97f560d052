"""Exact deduplication by content-defined chunk recipes.

Texts are equal when they match after removing ASCII white space. Each text is
cut into chunks at places its own content sets, chunks become short
identifiers, and a document becomes the ordered list of its chunk
identifiers: its recipe. Equal recipes mean equal texts, so long documents are
compared, shuffled and grouped as short lists.

Identifiers are verified: every distinct chunk is compared by content with the
others of its identifier, and should two chunks ever share one, all
identifiers are drawn again with another salt. The verification moves each
distinct chunk once per map task; passages that many documents share are
reduced before the shuffle.

Null texts count as empty, and all empty texts are equal. Of equal texts the
one with most code points in its original form stays, then the smallest id
(null ids last). Rows that repeat the same id and text are marked alike in the
report, and ``drop_copies`` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import SPACE, read_table, text_or_empty
from ledgerline.session import checkpoint_dir

# A chunk ends at a punctuation mark, from 256 characters on, if the five characters
# before it are none of n-z and 5-9: at about one mark in thirty, so that texts that
# differ before a shared passage soon cut it alike. Without such a mark it ends at 8,192.
CHUNK = r"(?s).{255,8191}?[.,;:!?](?<=[^n-zN-Z5-9]{5}.)|.{1,8192}"


def _squeezed(text: Column) -> Column:
    return F.regexp_replace(text_or_empty(text), SPACE, "")


def chunks_of(squeezed: Column) -> Column:
    return F.regexp_extract_all(squeezed, F.lit(CHUNK), 0)


def _identifier(chunk: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(str(salt)), chunk)))


def verified_salt(docs: DataFrame, text: str = "text", identifier=_identifier) -> int:
    """The first salt under which no two different chunks of these documents share an identifier."""
    chunks = docs.select(F.explode(chunks_of(_squeezed(F.col(text)))).alias("chunk")).distinct()
    salt = 0
    while True:
        shared = chunks.groupBy(identifier(F.col("chunk"), salt).alias("id")).count().filter("count > 1")
        if shared.isEmpty():
            return salt
        salt += 1


def recipe(text: Column, salt: int, identifier=_identifier) -> Column:
    """The ordered identifiers of a text's chunks."""
    return F.transform(chunks_of(_squeezed(text)), lambda chunk: identifier(chunk, salt))


def report_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", identifier=_identifier) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    checkpoint_dir(docs.sparkSession)
    salt = verified_salt(docs, text, identifier)
    recipes = docs.select(
        F.col(doc_id).alias("doc_id"), F.length(text_or_empty(F.col(text))).alias("n_chars"),
        recipe(F.col(text), salt, identifier).alias("recipe"),
        F.sha2(_squeezed(F.col(text)), 256).alias("text_sha256"),
    ).checkpoint()
    # min() of the struct is the row that stays; a null id sorts last.
    best = F.min(F.struct((-F.col("n_chars")).alias("shortfall"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
    # The second key makes the join shuffle both sides itself, and such a join can split a hot group.
    left, right = (side.withColumn("recipe_hash", F.xxhash64("recipe")) for side in (recipes, groups))
    return left.join(right, ["recipe_hash", "recipe"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n_chars") == -F.col("best.shortfall"))).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, columns unchanged."""
    salt = verified_salt(docs, text)
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col(doc_id).alias("doc_id"),
                       F.length(text_or_empty(F.col(text))).alias("n_chars"), recipe(F.col(text), salt).alias("recipe"))
    order = Window.partitionBy("recipe").orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    # Spark thins each group to its first row before the shuffle as well as after it.
    return rows.withColumn("place", F.row_number().over(order)).filter("place = 1").select("row.*")


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return report_copies(read_table(spark, data_dir, "documents"))
