"""Finds secrets in every version of every file, scanning each distinct text once.

A text is known by its SHA-256 digest, its blob. A ledger keeps which rules, in
which version, have scanned a blob and what they found. A scan reads only blobs
with rules the ledger does not have, and joins the findings back to every
place that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vigil.operators.skew import join_spread


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Change ``version`` with the pattern: blobs are then scanned again by this rule.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


NAMED_VALUE = (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+))""")
RULES = (
    Rule("assign", NAMED_VALUE, 8, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 1),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("signed", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)

SPANS = "array<struct<rule: string, kind: string, start: int, end: int>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"


def blob(text: Column) -> Column:
    """The address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def find(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Spans in code points, by start and then in the order of the rules."""
    spans = [(m.start(), order, m.end(), rule) for order, (rule, pattern) in enumerate(rules)
             for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]
    return [{"rule": rule.key, "kind": rule.kind, "start": start, "end": end}
            for start, _, end, rule in sorted(spans, key=lambda s: s[:2])]


def _scanned(todo: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        types = pa.list_(pa.struct([("rule", pa.string()), ("kind", pa.string()),
                                    ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            unseen = batch["rules"].to_pylist()
            spans = [find(text.as_py(), [p for p in patterns if p[0].key in due])
                     for text, due in zip(batch["text"], unseen)]
            yield pa.RecordBatch.from_arrays(
                [batch["blob"], batch["rules"], pa.array(spans, types)],
                names=["blob", "rules", "spans"])

    return todo.mapInArrow(scan, LEDGER)


def read_ledger(ledger: DataFrame) -> DataFrame:
    """One row per blob: all rules that have scanned it and all they found."""
    return ledger.groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"),
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))


def scan(versions: DataFrame, ledger: str, path: list[str], rules: tuple[Rule, ...] = RULES
         ) -> DataFrame:
    """The secrets in each row of ``versions``: the columns ``path``, blob and spans.

    ``path`` names the columns that say where a text lies; they should tell rows
    apart and not be called blob, text, rules or spans. ``ledger`` is a folder
    shared by the cluster, made if it is missing; a scan that stops adds whole
    rows or none, so the next one does what is left.

    Every row comes back, repeated ones too. A null text is empty. Matches of one
    rule never overlap, those of different rules may. Other columns are not read.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    current = F.array(*[F.lit(rule.key) for rule in rules])

    texts = versions.select(blob(F.col("text")).alias("blob"),
                            F.coalesce("text", F.lit("")).alias("text"))
    seen = read_ledger(known).select("blob", F.col("rules").alias("seen"))
    unseen = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
    todo = (texts.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left")
            .select("blob", "text", unseen.alias("rules")).where(F.size("rules") > 0))
    _scanned(todo, rules).write.mode("append").parquet(ledger)

    found = read_ledger(spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0))
    spans = F.array_sort(F.transform(
        F.filter("spans", lambda s: F.array_contains(current, s["rule"])),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(current, s["rule"]).alias("order"),
                           s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.select("blob", spans.alias("spans"))
    places = versions.select(*path, blob(F.col("text")).alias("blob"))
    none = F.array().cast(found.schema["spans"].dataType)
    return join_spread(places, found, ["blob"], path, "left").select(
        *path, "blob", F.coalesce("spans", none).alias("spans"))
