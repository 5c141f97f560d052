"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (a versioned set of rules) is a mask:
applying another policy, or asking what one rule alone removes, reads the
ledger and never the texts again.

Measurements run inside the row with array functions: no shuffle, and a
document of any length costs ``n log n`` in its own words. Null, empty and
blank texts have no words and fail ``few_words``. Repeated rows are measured
separately and alike. Columns named like a measurement are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import SPACE, bind, read_table, sets_aside, text_or_empty, with_results, words_of

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named failure condition over the measurement columns; ``bit`` never changes once used."""

    bit: int
    name: str
    fails: Callable[[], Column]


def _over(part: str, percent: int, whole: str) -> Callable[[], Column]:
    return lambda: 100 * F.col(part) > percent * F.col(whole)


RULES = (
    Rule(0, "few_words", lambda: F.col("n_words") < 50),
    Rule(1, "repeated_words", _over("n_repeat_words", 50, "n_words")),
    Rule(2, "symbols", _over("n_symbols", 10, "n_words")),
    # One repeated heading is no repetition, however few lines there are.
    Rule(3, "duplicate_lines", lambda: (F.col("n_dup_lines") > 1) & _over("n_dup_lines", 30, "n_lines")()),
    Rule(4, "long_words", _over("word_chars", 1500, "n_words")),
    Rule(5, "short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
    Rule(6, "capitals", _over("n_capitals", 50, "word_chars")),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept when it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bits[name] for name in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
PROSE = Policy("prose", 1, tuple(rule.name for rule in RULES))


def _repeated_words(words: Column) -> Column:
    """Words lying in a three-word window that occurs at least twice in the text."""

    def covered(windows: Column) -> Column:
        # Sorted by window hash, equal windows are neighbours.
        def same(i: Column, step: int) -> Column:
            return F.coalesce(F.get(windows, i + step)["h"] == F.get(windows, i)["h"], F.lit(False))

        found = F.filter(windows, lambda _, i: same(i, -1) | same(i, 1))
        starts = F.array_sort(F.transform(found, lambda w: w["at"]))
        # Each start covers three words, less what the next start covers again.
        return bind(starts, lambda at: F.aggregate(
            F.transform(at, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - start, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        return F.sort_array(F.transform(starts, lambda first, i: F.struct(
            F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at"))))

    return bind(windows(words), covered)


@sets_aside("_measured")
def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements the rules judge by, all over the whole text."""
    body = text_or_empty(F.col(text))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = F.struct(
        bind(words_of(F.col(text)), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("words"),
        bind(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        F.length(F.regexp_replace(body, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    )
    # A one-row generator keeps the optimizer from copying the measuring into every later use.
    rows = docs.select("*", F.explode(F.array(measured)).alias("_measured"))
    m = F.col("_measured")
    return with_results(rows, {
        "n_words": m["words"]["n_words"], "word_chars": m["word_chars"], "n_symbols": m["n_symbols"],
        "n_dup_lines": m["lines"]["n_dup_lines"], "n_repeat_words": m["words"]["n_repeat_words"],
        "n_lines": m["lines"]["n_lines"], "n_capitals": m["n_capitals"],
    }).drop("_measured")


def build_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements plus ``failures``: bit ``k`` is set when the rule with bit ``k`` fails."""
    bits = [F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long") for rule in RULES]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return with_results(measure(docs, text), {"failures": failures})


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablate(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that it alone removes.

    One row per rule: ``rule, failed, only_this_rule, kept_without``. Rows
    are first counted per failure pattern (at most ``2**rules`` patterns), so
    the shuffle carries patterns, not documents. An empty ledger counts zeros.
    """
    pattern = F.col("failures").bitwiseAND(F.lit(policy.mask))
    patterns = ledger.groupBy(pattern.alias("pattern")).agg(F.count("*").alias("n"))
    rules = [rule for rule in RULES if rule.name in policy.rules]

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    def row(rule: Rule) -> Column:
        bit = F.lit(1 << rule.bit)
        others = F.col("pattern").bitwiseAND(F.lit(policy.mask & ~(1 << rule.bit)))
        return F.struct(F.lit(rule.name).alias("rule"), total(F.col("pattern").bitwiseAND(bit) != 0).alias("failed"),
                        total(F.col("pattern") == bit).alias("only_this_rule"), total(others == 0).alias("kept_without"))

    return patterns.agg(F.array(*[row(rule) for rule in rules]).alias("rows")).select(F.inline("rows"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the prose policy's verdict for every document."""
    ledger = build_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(PROSE)).alias("kept"), "failures")
