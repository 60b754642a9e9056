"""Judges URLs by listed hosts, paths and pages.

A blocked Bloom filter of everything listed lets only possible hits through to
an exact hash join, which removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from vigil.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS_PER_BLOCK = 8     # 64-bit words; every key sets one bit in each
KEYS_PER_BLOCK = 32     # at this load about one unlisted key in 500 passes


def host(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end; A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def page_key(host: Column, path: Column) -> Column:
    """Canonical form of a single page: no leading www. and no slash at the end."""
    return F.concat(F.lit("="), F.regexp_replace(host, r"\Awww\.", ""),
                    F.regexp_replace(path, r"/+\z", ""))


def build_filter(keys: DataFrame, max_bytes: int = 64 << 20) -> np.ndarray:
    """Blocked Bloom filter of column ``key``, at most ``max_bytes`` large.

    Spark combines the bits of each 64-byte block; only the blocks come to the
    driver. A list too long for the bound raises the share of false positives,
    which costs time in the join but no correctness.
    """
    most = max_bytes // (8 * WORDS_PER_BLOCK)
    blocks = 1 << min(max(keys.count() // KEYS_PER_BLOCK, 1).bit_length(), most.bit_length() - 1)
    block, bits = _hashes(F.col("key"))
    one = F.lit(1).cast("long")
    words = [F.bit_or(F.call_function("shiftleft", one, F.shiftrightunsigned(
        "bits", 6 * k).bitwiseAND(63).cast("int"))).alias(f"w{k}") for k in range(WORDS_PER_BLOCK)]
    rows = (keys.select(block.bitwiseAND(blocks - 1).alias("block"), bits.alias("bits"))
            .groupBy("block").agg(*words).toPandas())
    out = np.zeros((blocks, WORDS_PER_BLOCK), np.int64)
    out[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.int64)
    return out


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit("bits"))


def _possibly_listed(candidates: DataFrame, listed: np.ndarray) -> DataFrame:
    """Rows whose ``key`` the filter may hold."""
    shared = candidates.sparkSession.sparkContext.broadcast(listed)
    shifts = np.arange(0, 6 * WORDS_PER_BLOCK, 6)

    @F.pandas_udf(T.BooleanType())
    def passes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        table = shared.value
        for block, bits in batches:
            words = table[block.to_numpy(np.int64) & (len(table) - 1)]
            at = (bits.to_numpy(np.int64)[:, None] >> shifts) & 63
            yield pd.Series(((words >> at) & 1).all(axis=1))

    return candidates.where(passes(*_hashes(F.col("key"))))


def judge(pages: DataFrame, rules: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    ``rules`` (host, path, verdict) hold for a host, all its subdomains and all
    paths that start with theirs; the longest decides. Where none fits, a page
    is blocked if its canonical form is that of one of ``blocked_urls`` (url),
    else allowed. A null url, or one without ``://``, has an empty host and path
    and is allowed. Repeated pages, rules and listed urls are harmless; of equal
    rules with different verdicts, block wins. An empty table gives no rows.
    """
    rule = rules.select(F.concat("host", "path").alias("key"), "verdict",
                        F.size(F.split("host", r"\.")).alias("labels"),
                        F.char_length("path").alias("length")).dropna()
    single = blocked_urls.select(page_key(host(F.col("url")), path(F.col("url"))).alias("key")).where(
        "key != '='")
    listed = stored(rule.select("key", "verdict").unionByName(
        single.withColumn("verdict", F.lit("block"))).groupBy("key").agg(
        F.max("verdict").alias("verdict")), "url-list")
    shape = rule.agg(F.max("labels"), F.collect_set("length")).first()
    most_labels, lengths = shape[0] or 0, sorted(shape[1] or [])

    named = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    addresses = named.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                        lambda n: F.array_join(F.slice(labels, -n, n), ".")) if most_labels else F.array()
    fronts = F.filter(F.array(*[F.when(F.char_length("path") >= n, F.substring("path", 1, n))
                                for n in lengths]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(tails, lambda t: F.transform(fronts, lambda p: F.concat(t, p))))
    keys = F.concat(F.array(page_key(F.col("host"), F.col("path"))), keys.cast("array<string>"))
    candidates = addresses.select("host", "path", F.explode(keys).alias("key"))
    hits = _possibly_listed(candidates, build_filter(listed)).join(listed, "key")
    own = ~F.startswith("key", F.lit("="))
    found = stored(hits.groupBy("host", "path").agg(
        F.max(F.when(own, F.struct(F.char_length("key").alias("n"), "key", "verdict"))).alias("rule"),
        F.max(F.when(~own, F.col("verdict"))).alias("listed")), "url-verdicts")
    return named.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("rule.key").alias("rule"),
        F.coalesce("rule.verdict", "listed", F.lit("allow")).alias("verdict"))
