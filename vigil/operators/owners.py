"""Who owns a card: card -> account -> client."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.functions import full_name


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per card whose chain reaches a known client.

    Joins are inner and on exact text, so a broken chain drops the card. The
    result carries what the report shows (passport, name, phone) and what
    the rules test (passport expiry, the card's own contract end). All three
    inputs grow with the bank, so the planner picks the join strategy from
    their measured sizes instead of a forced broadcast.
    """
    acc = accounts.select("account_num", "client", F.col("valid_to").alias("account_valid_to"))
    cli = clients.select("client_id", "passport_num", "passport_valid_to", "phone",
                         full_name().alias("fio"))
    return (cards.join(acc, "account_num")
            .join(cli, F.col("client") == F.col("client_id"))
            .select("card_num", "account_num", "client_id", "passport_num", "fio", "phone",
                    "passport_valid_to", "account_valid_to"))


def card_owner_resolution(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Every card with its account, client and passport; ``resolved`` when the chain holds."""
    acc = accounts.select("account_num", "client")
    cli = clients.select(F.col("client_id").alias("_cid"), "passport_num")
    return (cards.join(acc, "account_num", "left")
            .join(cli, F.col("client") == F.col("_cid"), "left")
            .select("card_num", "account_num", "client", F.col("_cid").alias("client_id"),
                    "passport_num", F.col("_cid").isNotNull().alias("resolved")))
