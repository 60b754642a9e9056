"""The warehouse layers derived from the raw inputs, as lazy DataFrames."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from vigil.operators import dimensions, facts, history, owners, staging
from vigil.operators.skew import most_frequent
from vigil.sources.tables import RawTables


class Warehouse:
    """Staging, dimensions, facts and terminal history over one set of raw tables.

    With ``batch_date`` only files dated on or before it count, which is the
    state a daily run for that date leaves behind. Every layer is a lazy
    DataFrame; nothing runs until a result is asked for.
    """

    def __init__(self, raw: RawTables, batch_date: _dt.date | None = None):
        self.raw = raw
        self.batch_date = batch_date

    def _up_to_batch(self, df: DataFrame) -> DataFrame:
        if self.batch_date is None:
            return df
        return df.where(F.col("file_date") <= F.lit(self.batch_date))

    # Staging
    @cached_property
    def staged_transactions(self) -> DataFrame:
        return self._up_to_batch(staging.ingest_transaction_files(self.raw.card_transactions))

    @cached_property
    def quarantined_transactions(self) -> DataFrame:
        return staging.quarantine_bad_transactions(self.raw.card_transactions)

    @cached_property
    def staged_snapshots(self) -> DataFrame:
        return self._up_to_batch(staging.ingest_terminal_snapshots(self.raw.terminal_snapshots))

    @cached_property
    def staged_blacklist(self) -> DataFrame:
        return self._up_to_batch(staging.ingest_blacklist_files(self.raw.passport_blacklist))

    # Dimensions
    @cached_property
    def dim_clients(self) -> DataFrame:
        return dimensions.scd1_account_holders(self.raw.account_holders)

    @cached_property
    def dim_cards(self) -> DataFrame:
        return dimensions.scd1_cards(self.raw.bank_cards)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return dimensions.scd1_accounts(self.raw.bank_accounts)

    @cached_property
    def terminal_history(self) -> DataFrame:
        return history.terminal_history_scd2(self.staged_snapshots)

    # Facts
    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.load_fact_transactions(self.staged_transactions)

    @cached_property
    def fact_blacklist(self) -> DataFrame:
        return facts.load_fact_blacklist(self.staged_blacklist)

    # Derived
    @cached_property
    def owners(self) -> DataFrame:
        return owners.card_owners(self.dim_cards, self.dim_accounts, self.dim_clients)

    @cached_property
    def busy_cards(self) -> DataFrame:
        """The cards with most delivered rows, read from one column of the files."""
        return most_frequent(self.raw.card_transactions, ["card_num"])

    @cached_property
    def busy_terminals(self) -> DataFrame:
        """The terminals with most delivered rows, read from one column of the files."""
        return most_frequent(self.raw.card_transactions, ["terminal"])
