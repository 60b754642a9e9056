"""Near-duplicate groups by SimHash fingerprints.

A fingerprint is 64 bits wide; two texts link when few of their bits differ.
Linked pairs meet in the middle: every distinct fingerprint is sent to all
values within half the allowed distance of it, so two fingerprints within the
whole distance share at least one such value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from vigil.operators.components import connected_components
from vigil.session import stored

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    Fewer words than a shingle count as one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), np.uint8)
    hashes = hashes.reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[k:k + HASHES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
               for k in range(0, len(hashes), HASHES_AT_ONCE))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, simhash) of every row of ``docs``."""

    @F.pandas_udf(T.LongType())
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("simhash"))


def _ball(radius: int) -> list[int]:
    """Signed masks that change up to ``radius`` of 64 bits."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1)
             for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` has one row per fingerprint, so at most a ball's worth of them
    (65 for two bits) meets at any one value, however many documents share a
    fingerprint. Each is linked to the smallest one there; any two at a value
    are within the full distance, so this connects them all. The distance must
    be even, which makes both halves equal.
    """
    if max_distance % 2:
        raise ValueError("the distance in bits must be even")
    masks = F.array(*[F.lit(m) for m in _ball(max_distance // 2)])
    sent = distinct.select("simhash", F.explode(masks).alias("mask")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("mask")).alias("value"))
    met = sent.groupBy("value").agg(F.collect_set("simhash").alias("members")).where(
        F.size("members") > 1)
    pairs = met.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return pairs.where(F.col("a") != F.col("b")).distinct().where(close)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint, component_id.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    doc_id that can be reached over links of at most ``max_distance`` differing
    bits. Null and empty texts have fingerprint zero and link like any other;
    a row without doc_id gets its group's smallest id; an empty table gives no
    rows. Other columns of ``docs`` are not read.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    first = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")),
                   "simhash-distinct")
    parts = connected_components(links(first, max_distance)).withColumnRenamed("node", "simhash")
    placed = first.join(parts, "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(placed.join(smallest, "component").select("simhash", "component_id"),
                    "simhash-groups")
    return marked.join(groups, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
