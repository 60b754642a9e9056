"""Current-state (SCD1) dimensions, refreshed whole from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, key: str, tie_break: list[str]) -> DataFrame:
    """Keep one row per non-NULL key.

    The winner has the latest ``update_dt`` (NULL oldest), then the latest
    ``create_dt``, then the smallest ``tie_break`` columns, NULL first. The
    rows are shuffled once by key; duplicates are rare, so no key is hot.
    """
    order = [F.col("update_dt").desc_nulls_last(), F.col("create_dt").desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy(key).orderBy(*order)
    return (df.where(F.col(key).isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def scd1_account_holders(holders: DataFrame) -> DataFrame:
    """Client dimension: one row per client id, audit dates dropped."""
    rest = ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
            "passport_valid_to", "phone"]
    return latest_per_key(holders, "client_id", rest).select("client_id", *rest)


def scd1_cards(cards: DataFrame) -> DataFrame:
    """Card dimension: one row per card; the source ``account`` becomes ``account_num``."""
    return (latest_per_key(cards, "card_num", ["account"])
            .select("card_num", F.col("account").alias("account_num")))


def scd1_accounts(accounts: DataFrame) -> DataFrame:
    """Account (contract) dimension: one row per account, as ``account_num``."""
    return (latest_per_key(accounts, "account", ["client", "valid_to"])
            .select(F.col("account").alias("account_num"), "client", "valid_to"))
