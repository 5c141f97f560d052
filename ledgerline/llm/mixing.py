"""Mixing sources to target weights.

Words are summed per source, each source gets a target and so a repetition
rate, and every document is emitted ``floor(rate)`` times plus once more with
a probability equal to the fraction, drawn from hashes so that reruns agree.

The draws of one source are spread evenly over its documents by size: each
document still has exactly that probability, but a source of few documents
comes much closer to its target than with independent draws. They are made in
parts of some ten thousand documents, so a large source is no large task.

Defined results: a null text has size 0; a null source is a source of its own;
sources of size 0 have target 0 and emit nothing; repeated rows with one id
and text draw alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import read_table, sets_aside, unit_hash, with_results, words_of
from ledgerline.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20240229
PART_DOCUMENTS = 10_000

# Up to so many sources the rate table (some 100 bytes a row) is broadcast.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def cycle_weights(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Weights dealt to the sources in turn, by code point, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    dealt = F.get(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    return totals.withColumn("weight", dealt)


def share_targets(weighted: DataFrame, total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` and ``rate`` to ``source, source_size, weight`` rows.

    The sources share ``total_share`` of all words by weight. None gets more
    than ``most_repeats`` times its size; what exceeds that is shared again by
    weight among the others. Resharing ends where every source below its
    limit has ``level * weight``: sources reach their limits in the order of
    limit per weight, so one pass in that order finds the level.
    """
    limit = F.lit(most_repeats) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.lit(total_share) * F.sum("source_size").over(everything)
    levels = weighted.withColumn(
        "level", (wanted - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    open_level = F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))
    # Past the first open source the levels only fall, as they count it at its limit.
    leveled = levels.withColumn("final", F.max(open_level).over(everything))
    target = F.least(limit.cast("double"), F.coalesce(F.col("final") * F.col("weight"), limit)).cast("double")
    return leveled.select("source", "source_size", "weight", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def _extra_copy(seed: int) -> Column:
    """Whether a document is copied once more: one hash-seeded comb of spacing ``1 / fraction`` per part."""
    part = Window.partitionBy("_source", "_part").orderBy("size", F.xxhash64(F.lit(seed), "doc_id"))
    fraction = F.col("_rate") - F.floor("_rate")
    place = unit_hash(F.lit(seed), F.col("_source"), F.col("_part")) + F.row_number().over(part) * fraction
    return (F.floor(place) > F.floor(place - fraction)).cast("long")


@sets_aside("_source", "_rate", "_parts", "_part", "_hash", "_of")
def plan_mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Documents with ``size, source_size, target, copies``: how often the mix emits each of them."""
    checkpoint_dir(docs.sparkSession)
    sized = with_results(docs, {"size": word_count(F.col("text")), "_hash": F.xxhash64("doc_id", "text")})
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    parts = totals.select(F.col("source").alias("_of"), F.ceil(F.col("n_docs") / PART_DOCUMENTS).alias("_parts"))
    shared = share_targets(cycle_weights(totals.drop("n_docs")))
    rates = shared.join(parts, F.col("source").eqNullSafe(F.col("_of"))).select(
        F.col("source").alias("_source"), "source_size", "target", F.col("rate").alias("_rate"), "_parts").checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    kept = [f"`{c}`" for c in sized.columns if c.lower() not in ("source_size", "target")]
    rated = sized.select(*kept).join(rates, F.col("source").eqNullSafe(F.col("_source")), "left")
    dealt = rated.withColumn("_part", F.pmod(F.col("_hash"), F.col("_parts")))
    copies = F.floor("_rate") + _extra_copy(seed)
    return with_results(dealt, {"copies": copies}).drop("_source", "_rate", "_parts", "_part", "_hash")


def emit_mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed documents themselves, each repeated as planned, columns unchanged."""
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "doc_id", "source", "text")
    planned = plan_mix(rows, seed).select("row", "copies")
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))
