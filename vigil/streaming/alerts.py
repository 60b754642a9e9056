"""Alert results recomputed for the days a batch of new transactions can change.

Every alert looks back a bounded time (20 minutes, an hour), so a new row
can only change results on its own day and, near midnight, the next day. The
alert tables are partitioned by day and each batch rewrites just those
partitions, computed from the fact rows of those days plus one look-back
window before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil import config
from vigil.operators.history import attach_terminal_version
from vigil.operators.skew import most_frequent
from vigil.operators.temporal import (
    city_hop_pairs, falling_amount_streak, operations_in_window, session_fragments)

# Look-back of each alert, in minutes.
LOOK_BACK = {
    "amount_guess": 20,
    "card_velocity": 20,
    "city_hop": 60,
    "terminal_hourly": 0,
    "card_sessions": 20,
    "blacklist_hits": 0,
}


def affected_days(new_rows: DataFrame, minutes: int) -> DataFrame:
    """Days whose results rows timed ``t`` can change: day(t) and day(t + minutes)."""
    ts = F.col("transaction_date")
    later = ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return (new_rows.where(ts.isNotNull())
            .select(F.explode(F.array(F.to_date(ts), F.to_date(later))).alias("day"))
            .distinct())


def context_rows(fact: DataFrame, days: DataFrame, minutes: int) -> DataFrame:
    """Fact rows on the given days or within ``minutes`` before one of them."""
    ts = F.col("transaction_date")
    later = ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    # One row per calendar day touched by a batch: a short list.
    wanted = [r["day"] for r in days.collect()]
    return fact.where(F.to_date(ts).isin(wanted) | F.to_date(later).isin(wanted))


def _on_days(df: DataFrame, days: DataFrame, ts: str) -> DataFrame:
    return (df.withColumn("day", F.to_date(F.col(ts)))
            .join(F.broadcast(days), "day", "left_semi"))


def amount_guess_alerts(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Successes right after a larger failure within 20 minutes (any card), on ``days``."""
    rows = context_rows(fact, days, LOOK_BACK["amount_guess"])
    hits = falling_amount_streak(rows, 1, LOOK_BACK["amount_guess"])
    return _on_days(hits.select("transaction_id", "card_num",
                                F.col("transaction_date").alias("event_dt"), "previous_id"),
                    days, "event_dt")


def card_velocity_alerts(fact: DataFrame, days: DataFrame, max_ops: int = 3) -> DataFrame:
    """Operations making more than ``max_ops`` on their card within 20 minutes, on ``days``."""
    rows = context_rows(fact, days, LOOK_BACK["card_velocity"])
    counted = operations_in_window(rows, LOOK_BACK["card_velocity"])
    return _on_days(counted.where(F.col("ops_in_window") > max_ops).select(
        "transaction_id", "card_num", F.col("transaction_date").alias("event_dt"),
        F.col("ops_in_window").cast("bigint")), days, "event_dt")


def city_hop_alerts(fact: DataFrame, history: DataFrame, days: DataFrame) -> DataFrame:
    """Pairs of one card's operations in different cities within an hour, later side on ``days``."""
    rows = context_rows(fact, days, LOOK_BACK["city_hop"])
    located = attach_terminal_version(
        rows.select("transaction_id", "transaction_date", "card_num", "terminal"),
        history, columns=("terminal_city",), busy_terminals=most_frequent(rows, ["terminal"]))
    pairs = city_hop_pairs(located, LOOK_BACK["city_hop"])
    return _on_days(pairs, days, "later_dt").select(
        "earlier_id", "later_id", "card_num", "earlier_city", "later_city", "day")


def terminal_hourly_counts(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Operations and failures per terminal and hour, for hours on ``days``."""
    rows = _on_days(fact.where(F.col("terminal").isNotNull()
                               & F.col("transaction_date").isNotNull()),
                    days, "transaction_date")
    return (rows.groupBy("terminal",
                         F.date_trunc("hour", F.col("transaction_date")).alias("window_start"),
                         "day")
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.count(F.when(F.col("oper_result") == F.lit(config.FAILURE), F.lit(1)))
                 .alias("failures")))


def card_session_fragments(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Session fragments (per card and time bucket) starting on ``days``."""
    rows = _on_days(fact, days, "transaction_date").drop("day")
    return _on_days(session_fragments(rows), days, "session_start")


def blacklist_hits(fact: DataFrame, owners: DataFrame, blacklist: DataFrame,
                   days: DataFrame) -> DataFrame:
    """Operations on ``days`` made on or after the owner's earliest listing."""
    first = blacklist.groupBy("passport").agg(F.min("date").alias("listed_date"))
    cards = (owners.where(F.col("passport_num").isNotNull())
             .join(first, F.col("passport_num") == F.col("passport"))
             .select("card_num", "passport", "listed_date"))
    rows = _on_days(fact.select("transaction_id", "transaction_date", "card_num"), days,
                    "transaction_date")
    return (rows.join(cards, "card_num")
            .where(F.col("listed_date") <= F.col("day"))
            .select("transaction_id", "passport", "listed_date", "day"))
