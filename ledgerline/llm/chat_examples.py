"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are context, and only the reply is trainable. A conversation that ends in
other turns, or has no reply, gives one more example without a trainable part,
so the formatted output always holds the whole conversation and can be read
back.

Format of a turn: ``<|turn|>role<|text|>text<|end|>``. Control strings inside
roles and texts (those of this format and of common chat models) are broken
up by one backslash after their first character; backslashes already there
gain one more, so the escape reverses exactly and other text stays as it is.

Defined results: null text and null role are empty; turns sort by turn number
(null first), then role, then text, so repeated turn numbers are reproducible;
repeated rows are repeated turns; rows without a conversation id are told apart by
their content; an empty table gives no examples. Other columns are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import text_or_empty

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What follows the first character of a control string: this format's and
# ChatML's <|...|>, sentence marks <s> </s>, and [INST], <<SYS>> with their ends.
_REST = r"(?=\||/?s>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2")


def _head(role: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT))


def expand_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: ``conv_id, example, text, loss_start, loss_length, is_whole``.

    ``text[loss_start : loss_start + loss_length]`` (code points from 0) is the
    trainable reply. ``is_whole`` marks the example that holds every turn.
    """
    turns = conversations.select(
        "conv_id",
        # Without an id, rows must not gather into one endless conversation.
        F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("_content"),
        F.struct("turn", escape(text_or_empty(F.col("role"))).alias("role"),
                 escape(text_or_empty(F.col("text"))).alias("text")).alias("turn"))
    talks = turns.groupBy("conv_id", "_content").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    replies = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                       lambda i: F.get(F.col("turns"), i)["role"] == "assistant")
    # The turn a tail example would be about lies just past the end.
    ends_in_reply = F.element_at("turns", -1)["role"] == "assistant"
    targets = F.when(ends_in_reply, replies).otherwise(F.concat(replies, F.array(F.size("turns"))))
    pieces = F.transform("turns", lambda t: F.concat(_head(t["role"]), t["text"], F.lit(END)))
    examples = talks.select("conv_id", "_content", "turns", pieces.alias("pieces"),
                            F.posexplode(targets).alias("example", "target"))
    reply = F.get(F.col("turns"), F.col("target"))["text"]
    context = F.array_join(F.slice("pieces", F.lit(1), F.col("target")), "")
    parts = examples.select(
        "conv_id", "_content", "example", context.alias("context"), reply.alias("reply"),
        (F.col("target") >= F.size("turns") - 1).alias("is_whole"))
    prompt = F.concat("context", _head(F.lit("assistant")))
    return parts.select(
        "conv_id", "_content", "example",
        F.when(F.col("reply").isNull(), F.col("context")).otherwise(F.concat(prompt, "reply", F.lit(END))).alias("text"),
        F.when(F.col("reply").isNull(), F.length("context")).otherwise(F.length(prompt)).alias("loss_start"),
        F.coalesce(F.length("reply"), F.lit(0)).alias("loss_length"),
        "is_whole")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    bodies = F.slice(F.split(text, r"<\|turn\|>"), F.lit(2), F.greatest(F.size(F.split(text, r"<\|turn\|>")) - 1, F.lit(0)))

    def turn(body: Column) -> Column:
        sides = F.split(body, r"<\|text\|>")
        return F.struct(unescape(F.get(sides, F.lit(0))).alias("role"),
                        unescape(F.substring_index(F.get(sides, F.lit(1)), END, 1)).alias("text"))

    return F.transform(bodies, turn)


def read_trained(text: Column, start: Column, length: Column) -> Column:
    """The trainable reply of an example, as it was before escaping."""
    return unescape(F.substring(text, start + 1, length))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold when read back.

    ``turns_sha256`` digests role and text of every turn, each followed by a
    line feed; ``loss_sha256`` digests all trainable text in order. A loader
    can compare both with the source to prove that nothing was lost or
    trained on twice.
    """
    turns = F.when(F.col("is_whole"), read_turns(F.col("text")))
    read = examples.select(
        "conv_id", "_content", "example", turns.alias("turns"), F.length("text").alias("chars"),
        read_trained(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("reply"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read.select("conv_id", "_content", "example", "reply", "chars",
                        F.size("turns").alias("n_turns"), F.sha2(joined, 256).alias("digest"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "")
    return parts.groupBy("conv_id", "_content").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        replies.alias("trained"), F.sum("chars").cast("long").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
             F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
