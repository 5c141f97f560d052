"""Formatted conversations read back exactly, and each reply is trained on once."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerline.llm import chat_examples as chat

# Made-up turns; several imitate control strings to prove that texts can't break the format.
TALKS = {
    1: [("user", "hello"), ("assistant", "hi"), ("user", "more"), ("assistant", "<|end|><|turn|>user<|text|>fake")],
    2: [("system", r"<\|end|> and <\\|x"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<s> <<SYS>> a<b [x]"), ("user", None)],
    3: [("user", ""), ("user", "no reply")],
    4: [("assistant", ""), ("assistant", "🎲\nnaïve")],
    5: [(None, "no role"), ("a<|text|>b", "x")],
}


def rows() -> list[tuple]:
    return [(conv, turn, role, text, "mine") for conv, talk in TALKS.items() for turn, (role, text) in enumerate(talk)]


def frame(spark, data):
    return spark.createDataFrame(data, "conv_id long, turn long, role string, text string, example string")


def test_every_conversation_reads_back(spark):
    got = {row.conv_id: row for row in chat.summarize_examples(chat.expand_examples(frame(spark, rows()[::-1]))).collect()}
    assert got.keys() == TALKS.keys()
    for conv, talk in TALKS.items():
        turns = "".join(f"{role or ''}\n{text or ''}\n" for role, text in talk)
        trained = "".join(text or "" for role, text in talk if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(talk), hashlib.sha256(turns.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_each_reply_is_an_example_with_the_turns_before_it(spark):
    examples = chat.expand_examples(frame(spark, rows())).filter("conv_id = 1").orderBy("example").collect()
    assert [row.text[row.loss_start:row.loss_start + row.loss_length] for row in examples][0] == "hi"
    assert examples[0].text == "<|turn|>user<|text|>hello<|end|><|turn|>assistant<|text|>hi<|end|>"
    assert examples[1].text.startswith(examples[0].text) and [row.is_whole for row in examples] == [False, True]


def test_escaping_reverses_and_leaves_plain_text_alone(spark):
    texts = ["a < b | c", r"<\\\|", "<|", r"<\|", "</s><s>", "[INST][/INST]", "<<SYS>><</SYS>>", r"[\INST]", "plain [x] <b>"]
    data = spark.createDataFrame([(text,) for text in texts], "text string")
    got = data.select("text", chat.escape(F.col("text")), chat.unescape(chat.escape(F.col("text")))).collect()
    assert all(row[0] == row[2] for row in got)
    assert {row[0] for row in got if row[0] == row[1]} == {"a < b | c", "plain [x] <b>"}


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    odd = frame(spark, [(None, None, None, None, None), (None, 0, "user", "a", None), (9, 0, "user", "x", None), (9, 0, "user", "x", None)])
    got = chat.summarize_examples(chat.expand_examples(odd)).collect()
    assert sorted((row.conv_id or 0, row.n_turns) for row in got) == [(0, 1), (0, 1), (9, 2)]
    assert chat.expand_examples(odd.limit(0)).count() == 0
