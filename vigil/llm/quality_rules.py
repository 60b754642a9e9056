"""Quality rules over texts, applied as a cascade that stops at the first failure.

All measures are built from column functions inside a row: no shuffle, no
Python. A sample tells what each rule costs and rejects; rules that reject the
most for their cost come first. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named test; a text fails it when ``fails`` is true."""

    name: str
    fails: Column


def default_rules() -> list[Rule]:
    """Signs of text that is not running prose, written over ``measured`` columns."""
    text, chars = F.col("text"), F.greatest(F.col("word_chars"), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") > 0.05 * chars),
        Rule("repeated lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("long words", chars > 20 * F.col("n_words")),
        Rule("capitals", F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.4 * chars),
        Rule("few letters", F.regexp_count(text, F.lit(r"\p{L}")) < 0.6 * chars),
        Rule("few distinct words",
             F.size(F.array_distinct("words")) < 0.1 * F.least(F.col("n_words"), F.lit(1000))),
    ]


def _repeated_window_words(words: str) -> list[tuple[str, Column]]:
    """Steps that count the words in three-word windows found twice or more.

    Windows are hashed with their position and sorted, which brings equal ones
    together in n log n; each then covers up to three words not covered yet.
    """
    w = F.col(words)
    window = lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"),
                                i.alias("at"))
    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(
        F.array().cast("array<int>"))
    s = F.col("windows")
    same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
    repeated = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
    begin = F.struct(F.lit(-3).alias("at"), F.lit(0).cast("long").alias("n"))
    add = lambda acc, at: F.struct(at.alias("at"), (acc["n"] + F.least(F.lit(3), at - acc["at"]))
                                   .cast("long").alias("n"))
    return [
        ("windows", F.sort_array(F.transform(starts, window))),
        ("repeated", F.sort_array(F.transform(repeated, lambda x: x["at"]))),
        ("n_repeat_words", F.aggregate("repeated", begin, add, lambda acc: acc["n"])),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and text with their words and the counts the rules use."""
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    out = out.withColumn("words", F.array_remove(F.split("text", WORD_BREAK), ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(WORD_CHAR)))
    out = out.withColumn("lines", lines)
    for name, step in _repeated_window_words("words"):
        out = out.withColumn(name, step)
    return out.select(
        "doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")


def ordered_by_yield(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second on about ``sample_rows`` rows, best first."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = measured(docs.sample(share, seed=1)).cache()
    rows = max(sample.count(), 1)
    scored = []
    for rule in rules:
        start = time.perf_counter()
        failed = sample.where(rule.fails).count()
        scored.append(((failed + 1) / (rows + 2) / (time.perf_counter() - start), rule))
    sample.unpersist()
    return [rule for _, rule in sorted(scored, key=lambda x: -x[0])]


def cascade(rules: list[Rule]) -> Column:
    """Name of the first rule a text fails, or null; later rules are not evaluated."""
    verdict = F.when(F.coalesce(rules[0].fails, F.lit(False)), rules[0].name)
    for rule in rules[1:]:
        verdict = verdict.when(F.coalesce(rule.fails, F.lit(False)), rule.name)
    return verdict


def judge(docs: DataFrame, rules: list[Rule] | None = None, min_words: int = 50,
          max_repeat_percent: int = 50) -> DataFrame:
    """One row per row of ``docs`` with its measures and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` per cent of them in repeated three-word windows.
    ``failed_rule`` names the first rule of the cascade that a text past the
    base test fails; ``kept`` texts fail nothing. Null texts have no words and
    fail the base test. An empty table gives no rows; columns besides doc_id
    and text are not read.
    """
    ordered = ordered_by_yield(docs, rules or default_rules())
    base = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = measured(docs).withColumn("base_failed", base).withColumn(
        "failed_rule", F.when(~F.col("base_failed"), cascade(ordered)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "failed_rule",
        (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"))
