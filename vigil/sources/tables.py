"""Parquet inputs: the three feeds as delivered rows, source tables, ledger."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vigil import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its explicit schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one warehouse, as lazily read DataFrames."""

    card_transactions: DataFrame
    terminal_snapshots: DataFrame
    passport_blacklist: DataFrame
    bank_cards: DataFrame
    bank_accounts: DataFrame
    account_holders: DataFrame
    load_history: DataFrame | None = None

    def feeds(self) -> dict[str, DataFrame]:
        """The three daily feeds by feed name."""
        return {
            "transactions": self.card_transactions,
            "terminals": self.terminal_snapshots,
            "passport_blacklist": self.passport_blacklist,
        }


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Open every raw input table found in ``folder``."""
    try:
        ledger = read_table(spark, folder, "load_history")
    except AnalysisException:
        ledger = None
    return RawTables(
        card_transactions=read_table(spark, folder, "card_transactions"),
        terminal_snapshots=read_table(spark, folder, "terminal_snapshots"),
        passport_blacklist=read_table(spark, folder, "passport_blacklist"),
        bank_cards=read_table(spark, folder, "bank_cards"),
        bank_accounts=read_table(spark, folder, "bank_accounts"),
        account_holders=read_table(spark, folder, "account_holders"),
        load_history=ledger,
    )
