"""The proof behind each hit of the fraud report.

A report row names a client and an instant. Investigators also need the
operation itself and what made it a hit: the passport's listing, the invalid
contract, or the other operation it was compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vigil import config
from vigil.functions import parse_amount
from vigil.operators.history import attach_terminal_version
from vigil.operators.skew import join_spread
from vigil.operators.temporal import city_hop_pairs, close_rows, falling_amount_streak

_FACT = ("transaction_id", "transaction_date", "card_num", "amount")


def _evidence(hits: DataFrame, event_type: Column, proof: Column) -> DataFrame:
    return hits.select(event_type.alias("event_type"), "transaction_id", proof.alias("proof"),
                       F.col("transaction_date").alias("event_dt"), F.col("passport_num").alias("passport"),
                       "card_num", parse_amount("amount").alias("amount_value"))


def owner_evidence(fact: DataFrame, owners: DataFrame, blacklist: DataFrame, accounts: DataFrame,
                   busy_cards: DataFrame | None = None) -> DataFrame:
    """Operations beside each listing and each invalid contract of their client.

    A listing counts from its own day, a contract from the day after its end, or always
    when it has none. Both are brought to the operations in one join.
    """
    known = owners.where("passport_num is not null").select("card_num", "client_id", "passport_num")
    listed = known.join(blacklist.select("passport", "date").distinct().where("date is not null"),
                        F.col("passport_num") == F.col("passport")).select(
        "card_num", "passport_num", F.lit(config.BLACKLISTED_PASSPORT).alias("rule"),
        F.date_format("date", "yyyy-MM-dd").alias("proof"), F.date_sub("date", 1).alias("after"))
    held = accounts.select(F.col("client").alias("client_id"), F.col("account_num").alias("proof"),
                           F.col("valid_to").alias("after"))
    contracts = known.join(held, "client_id").select(
        "card_num", "passport_num", F.lit(config.INVALID_CONTRACT).alias("rule"), "proof", "after")
    hits = join_spread(fact.select(*_FACT).where("transaction_date is not null"),
                       listed.unionByName(contracts), ["card_num"], ["transaction_id"], frequent=busy_cards,
                       also=F.isnull("after") | (F.col("after") < F.to_date("transaction_date")))
    return _evidence(hits, F.col("rule"), F.col("proof"))


def look_back_evidence(near: DataFrame, owners: DataFrame, history: DataFrame,
                       busy_terminals: DataFrame | None = None) -> DataFrame:
    """City hops with each earlier operation they pair with, amount guesses with the failure before them."""
    located = attach_terminal_version(near.drop("oper_result"), history, columns=("terminal_city",),
                                      busy_terminals=busy_terminals)
    hops = city_hop_pairs(located, bucketed=True, carry=("amount",)).select(
        F.lit(config.CITY_HOP).alias("rule"), F.col("later_id").alias("transaction_id"),
        F.col("later_dt").alias("transaction_date"), "card_num", "amount", F.col("earlier_id").alias("other"))
    guesses = falling_amount_streak(near, bucketed=True, carry=("amount",)).select(
        F.lit(config.AMOUNT_GUESS).alias("rule"), "transaction_id", "transaction_date", "card_num", "amount",
        F.col("previous_id").alias("other"))
    known = owners.where("passport_num is not null").select("card_num", "passport_num")
    return _evidence(hops.unionByName(guesses).join(known, "card_num"), F.col("rule"), F.col("other"))


def fraud_evidence(marked: DataFrame, owners: DataFrame, blacklist: DataFrame, accounts: DataFrame,
                   history: DataFrame, busy_cards: DataFrame | None = None,
                   busy_terminals: DataFrame | None = None) -> DataFrame:
    """One row per rule, operation and proof behind the daily report's four coded rules.

    ``proof`` is a listing date, an account number, or the id of the other
    operation. Every operation behind a report row is there, also where several
    share one row; the distinct times, passports and rules are the report's.
    ``marked`` is as in :func:`vigil.operators.rules.daily_rules`.
    """
    return (owner_evidence(marked.where("_core"), owners, blacklist, accounts, busy_cards)
            .unionByName(look_back_evidence(close_rows(marked), owners, history, busy_terminals)))
