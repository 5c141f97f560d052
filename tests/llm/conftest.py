"""Rows that the operator tests build: made-up texts, with the odd cases every operator must take."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

# Column names chosen to clash with names that operators give their results or use inside.
CLASHING = ("score", "size", "copies", "shard", "slot", "recipe", "kept", "n_words", "failures", "target", "row", "place",
            "_measured", "_rate", "_source", "_parts", "_Hash", "_part", "_start", "_place", "_n", "above", "directory", "_match",
            "_id", "_text_key", "_judged", "_group", "number", "first", "print", "component", "best", "chunk", "rest")


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choice("bdglmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n_words))


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    long = prose(rng, 30_000)
    shared = prose(rng, 80)
    return [None, "", " \t\n", "one", "two words", shared, shared, shared.replace(" ", "\n"), long, long + " end",
            "a a a a a a a a", "x" * 50_000, "naïve Ünïcödé — 漢字 🎲 " * 30, *(prose(rng, 60 + n) for n in range(12))]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """``doc_id, text, lang, source, n_chars``, with nulls in every column and a repeated row."""
    rows = [(n, text, None if n % 5 == 0 else "en", None if n % 4 == 0 else f"s{n % 3}", None) for n, text in enumerate(odd_texts())]
    return [*rows, rows[5], (None, "no id " * 60, None, None, None), (None, None, None, None, None)]


@pytest.fixture()
def odd_docs(spark: SparkSession, odd_rows: list[tuple]) -> DataFrame:
    docs = spark.createDataFrame(odd_rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING))


@pytest.fixture()
def no_docs(odd_docs: DataFrame) -> DataFrame:
    return odd_docs.limit(0)
