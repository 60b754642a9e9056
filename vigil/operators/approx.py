"""Approximate answers that stay cheap on very large facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil import config
from vigil.functions import parse_amount


def approx_distinct_cards_per_terminal_day(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct cards per (terminal, day) from mergeable HLL sketches.

    Sketches are built per task and merged after the shuffle, so a busy
    terminal never ships its card list. Small sets stay in the sketch's
    exact list mode, so counts up to a few hundred come out exact.
    """
    rows = fact.where(F.col("terminal").isNotNull() & F.col("card_num").isNotNull()
                      & F.col("transaction_date").isNotNull())
    return (rows.groupBy("terminal", F.to_date("transaction_date").alias("day"))
            .agg(F.hll_sketch_agg("card_num", lg_k).alias("_sketch"))
            .select("terminal", "day",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("cards_estimate")))


def approx_amount_quantiles_by_city(located_fact: DataFrame, accuracy: int = 10_000
                                    ) -> DataFrame:
    """Median, 90th and 99th percentile of successful amounts per city.

    ``percentile_approx`` keeps a bounded summary per task (rank error about
    1/accuracy of the row count) and returns actual amounts.
    """
    rows = (located_fact.where(F.col("terminal_city").isNotNull()
                               & (F.col("oper_result") == F.lit(config.SUCCESS)))
            .withColumn("_amount", parse_amount("amount").cast("double"))
            .where(F.col("_amount").isNotNull()))
    q = F.percentile_approx("_amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.col("terminal_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("city", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_terminals(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Terminals carrying at least ``min_share`` of all operations, with their share.

    Counts per terminal are partially aggregated in every task, so the
    shuffle carries one row per terminal and task; the total is a single
    number read back before the filter.
    """
    total = fact.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return fact.sparkSession.createDataFrame([], "terminal string, share_estimate double")
    counts = fact.where(F.col("terminal").isNotNull()).groupBy("terminal").agg(
        F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(min_share * total))
            .select("terminal", (F.col("_n") / F.lit(float(total))).alias("share_estimate")))


def sampled_review_set(fact: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each dated fact row chosen independently with probability ``fraction``.

    The choice is a hash of the seed and the transaction id mapped to
    [0, 1), so it repeats for a seed however the data is partitioned or
    re-read, and needs no shuffle.
    """
    mask = (1 << 53) - 1
    u = F.xxhash64(F.lit(seed), F.col("transaction_id")).bitwiseAND(F.lit(mask)) / F.lit(float(1 << 53))
    return fact.where(F.col("transaction_date").isNotNull() & (u < F.lit(fraction)))
