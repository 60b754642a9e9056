"""Append-only facts: transactions and passport listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from vigil.config import SENTINEL_DATE
from vigil.functions.files import file_date_from_name

_TX_ATTRS = ("transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal")
FACT_COLUMNS = ("transaction_id",) + _TX_ATTRS + ("create_dt",)


def first_delivery(staged: DataFrame) -> DataFrame:
    """One row per transaction id: the copy from its earliest file.

    Within that file, differing copies resolve to the smallest
    (date, amount, card, type, result, terminal), NULL first, text by code
    point. ``create_dt`` is the delivering file's date. Later deliveries,
    corrected or not, lose. Rows are shuffled once by id (ids are unique
    apart from rare redeliveries, so no key is hot).
    """
    order = [F.col("file_date").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in _TX_ATTRS]
    w = Window.partitionBy("transaction_id").orderBy(*order)
    return (staged.where(F.col("transaction_id").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select("transaction_id", *_TX_ATTRS, F.col("file_date").alias("create_dt")))


def load_fact_transactions(staged: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Rows to insert into the transaction fact.

    Without an existing ``fact`` this is the whole fact built from the staged
    rows. With one, only ids the fact does not hold yet come back, so
    reloading a file adds nothing and loading day by day equals loading
    everything at once. The new rows are shuffled once, by id, and stay there
    to meet the fact's ids.
    """
    rows = first_delivery(staged)
    if fact is not None:
        rows = rows.join(fact.select("transaction_id"), "transaction_id", "left_anti")
    return rows


def load_fact_blacklist(staged: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Rows to insert into the blacklist fact: unseen (passport, date) pairs.

    ``effective_from`` is the earliest file that listed the pair and
    ``effective_to`` the open end; nothing is ever delisted. Passports are
    exact text, so differently spaced forms are different listings.
    """
    rows = (staged.groupBy("passport", "date")
            .agg(F.min("file_date").alias("effective_from"))
            .select("date", "passport", "effective_from",
                    F.lit(SENTINEL_DATE).alias("effective_to")))
    if fact is not None:
        rows = rows.join(fact.select("passport", "date"), ["passport", "date"], "left_anti")
        rows = rows.select("date", "passport", "effective_from", "effective_to")
    return rows


def load_counts(delivered: DataFrame, rejected: DataFrame, fact: DataFrame,
                loaded_on: str) -> DataFrame:
    """Per delivered file: rows read, rejected, inserted into the fact and skipped.

    ``delivered`` and ``rejected`` have a ``file_name`` per row; the fact's
    column ``loaded_on`` holds the date of the file that first delivered a row.
    Skipped rows repeat one that the same or an earlier file delivered.
    """
    count = F.count(F.lit(1))
    read = delivered.groupBy("file_name").agg(count.alias("rows_read")).withColumn(
        "file_date", file_date_from_name("file_name"))
    bad = rejected.groupBy("file_name").agg(count.alias("rows_rejected"))
    new = fact.groupBy(F.col(loaded_on).alias("file_date")).agg(count.alias("rows_inserted"))
    zero = F.lit(0).cast("bigint")
    return (read.join(bad, "file_name", "left").join(new, "file_date", "left")
            .withColumns({c: F.coalesce(c, zero) for c in ("rows_rejected", "rows_inserted")})
            .select("file_name", "file_date", "rows_read", "rows_rejected", "rows_inserted",
                    (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_inserted"))
                    .alias("rows_skipped")))
