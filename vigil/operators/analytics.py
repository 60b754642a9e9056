"""Operational summaries over the warehouse: volumes, activity, failure rates.

All are grouped aggregations with map-side partial aggregation, so a busy
terminal, card or city is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window, functions as F

from vigil import config
from vigil.functions import file_date_from_name, parse_amount
from vigil.schemas import TOTAL


def _is(col: str, value: str):
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _success_sum(amount="_amount"):
    return F.coalesce(F.sum(F.when(_is("oper_result", config.SUCCESS), F.col(amount))),
                      F.lit(0)).cast(TOTAL)


def with_amount(fact: DataFrame) -> DataFrame:
    """The fact with its parsed amount as ``_amount``."""
    return fact.withColumn("_amount", parse_amount("amount"))


def terminal_daily_volume(fact: DataFrame) -> DataFrame:
    """Per terminal and day: operations, failures and successful turnover."""
    rows = with_amount(fact).where(F.col("terminal").isNotNull()
                                   & F.col("transaction_date").isNotNull())
    return (rows.groupBy("terminal", F.to_date("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("operations"),
                 _count_if(_is("oper_result", config.FAILURE)).alias("failures"),
                 _success_sum().alias("success_amount")))


def city_daily_volume(located_fact: DataFrame) -> DataFrame:
    """Per city (of the terminal version valid that day) and day: operations, cards, turnover."""
    rows = with_amount(located_fact).where(F.col("terminal_city").isNotNull())
    return (rows.groupBy(F.col("terminal_city").alias("city"),
                         F.to_date("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.countDistinct("card_num").alias("cards"),
                 _success_sum().alias("success_amount")))


def card_daily_activity(fact: DataFrame) -> DataFrame:
    """Per card and day: operations, failures, first and last time, largest amount."""
    rows = with_amount(fact).where(F.col("card_num").isNotNull()
                                   & F.col("transaction_date").isNotNull())
    return (rows.groupBy("card_num", F.to_date("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("operations"),
                 _count_if(_is("oper_result", config.FAILURE)).alias("failures"),
                 F.min("transaction_date").alias("first_at"),
                 F.max("transaction_date").alias("last_at"),
                 F.max("_amount").alias("max_amount")))


def failure_rate_by_terminal(fact: DataFrame) -> DataFrame:
    """Per terminal over all history: operations, failures and their ratio."""
    return (fact.where(F.col("terminal").isNotNull()).groupBy("terminal")
            .agg(F.count(F.lit(1)).alias("operations"),
                 _count_if(_is("oper_result", config.FAILURE)).alias("failures"))
            .withColumn("failure_rate", F.col("failures") / F.col("operations")))


def top_failing_terminals(fact: DataFrame, top: int = 10, spread: int = 64) -> DataFrame:
    """For each day, the ``top`` terminals with most failures (ties by terminal id).

    Two-phase top-k: the per-(day, terminal) counts are first cut to ``top``
    within each of ``spread`` hash slices of a day, then the final ranking
    sees at most ``top * spread`` candidates per day, however many terminals
    fail that day.
    """
    counts = (fact.where(_is("oper_result", config.FAILURE) & F.col("terminal").isNotNull()
                         & F.col("transaction_date").isNotNull())
              .groupBy(F.to_date("transaction_date").alias("day"), "terminal")
              .agg(F.count(F.lit(1)).alias("failures")))
    order = [F.col("failures").desc(), F.col("terminal").asc()]
    slice_ = F.pmod(F.hash("terminal"), F.lit(spread))
    local = (counts.withColumn("_slice", slice_)
             .withColumn("_r", F.row_number().over(Window.partitionBy("day", "_slice").orderBy(*order)))
             .where(F.col("_r") <= top).drop("_slice", "_r"))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("day", "rank", "terminal", "failures")


def blacklist_size_by_day(blacklist_fact: DataFrame, delivered: DataFrame) -> DataFrame:
    """After each blacklist file date: new (passport, date) pairs and passports listed so far.

    ``delivered`` has the ``file_name`` of every delivered row, usable or not.

    Passports listed so far are counted from each passport's first
    ``effective_from``, so the running total is a sum over a table with one
    row per file date, not a distinct count over a growing set.
    """
    days = delivered.select(file_date_from_name("file_name").alias("file_date")).where(
        F.col("file_date").isNotNull()).distinct()
    new_pairs = blacklist_fact.groupBy(F.col("effective_from").alias("file_date")).agg(
        F.count(F.lit(1)).alias("new_pairs"))
    first = blacklist_fact.groupBy("passport").agg(F.min("effective_from").alias("file_date"))
    new_passports = first.groupBy("file_date").agg(F.count(F.lit(1)).alias("_new_passports"))
    per_day = (days.join(new_pairs, "file_date", "left").join(new_passports, "file_date", "left")
               .fillna(0, ["new_pairs", "_new_passports"]))
    # One row per delivery day: ordering it in one task is cheap and bounded.
    running = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("file_date", F.col("new_pairs").cast("bigint").alias("new_pairs"),
                          F.sum("_new_passports").over(running).cast("bigint")
                          .alias("listed_passports"))


def holder_portfolio(clients: DataFrame, accounts: DataFrame, cards: DataFrame, fact: DataFrame,
                     as_of: _dt.date = config.DEFAULT_REPORT_DT) -> DataFrame:
    """Per client: accounts, cards, ended contracts and operations, zero when none."""
    tx_per_card = fact.where(F.col("card_num").isNotNull()).groupBy("card_num").agg(
        F.count(F.lit(1)).alias("_tx"))
    per_account_cards = (cards.join(tx_per_card, "card_num", "left")
                         .groupBy("account_num")
                         .agg(F.count(F.lit(1)).alias("_cards"),
                              F.coalesce(F.sum("_tx"), F.lit(0)).alias("_tx")))
    ended = F.col("valid_to").isNull() | (F.col("valid_to") < F.lit(as_of))
    per_client = (accounts.join(per_account_cards, "account_num", "left")
                  .groupBy("client")
                  .agg(F.count(F.lit(1)).alias("accounts"),
                       F.coalesce(F.sum("_cards"), F.lit(0)).alias("cards"),
                       _count_if(ended).alias("ended_accounts"),
                       F.coalesce(F.sum("_tx"), F.lit(0)).alias("transactions")))
    out = clients.select("client_id").join(per_client, F.col("client_id") == F.col("client"), "left")
    return out.select("client_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("accounts", "cards", "ended_accounts",
                                               "transactions")])


def daily_operation_totals(fact: DataFrame) -> DataFrame:
    """Per day, operation type and result: operations, amount, bad amounts."""
    rows = with_amount(fact).where(F.col("transaction_date").isNotNull())
    return (rows.groupBy(F.to_date("transaction_date").alias("day"), "oper_type", "oper_result")
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.sum("_amount").cast(TOTAL).alias("amount"),
                 _count_if(F.col("_amount").isNull()).alias("bad_amounts")))


def expired_account_usage(fact: DataFrame, cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: operations after its contract ended, or any while it has no end."""
    rows = (fact.where(F.col("transaction_date").isNotNull())
            .select("card_num", "transaction_date")
            .join(cards, "card_num").join(accounts, "account_num")
            .where(F.col("valid_to").isNull()
                   | (F.to_date("transaction_date") > F.col("valid_to"))))
    return (rows.groupBy("account_num", "valid_to")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.min("transaction_date").alias("first_at"),
                 F.max("transaction_date").alias("last_at")))
