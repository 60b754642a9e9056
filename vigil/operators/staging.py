"""Typing, checking and staging of delivered file rows and source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.config import TRANSACTION_LIMITS
from vigil.functions import file_date_from_name, parse_amount

_TX_COLUMNS = ("transaction_id", "transaction_date", "amount", "card_num", "oper_type",
               "oper_result", "terminal")


def quarantine_reason(limits: dict[str, int] = TRANSACTION_LIMITS):
    """Why a transaction row cannot enter the fact, or NULL when it can.

    Checks run in order and the first failing one names the reason: a NULL
    id, then any text longer than its warehouse column.
    """
    too_long = None
    for column, limit in limits.items():
        cond = F.length(F.col(column)) > F.lit(limit)
        too_long = cond if too_long is None else (too_long | cond)
    return (F.when(F.col("transaction_id").isNull(), F.lit("null_id"))
            .when(F.coalesce(too_long, F.lit(False)), F.lit("too_long")))


def quarantine_bad_transactions(rows: DataFrame) -> DataFrame:
    """Transaction file rows the fact cannot take, each with its reason.

    Repeated rows are kept. Unparseable amounts and NULL dates, cards or
    terminals are not set aside here; they load and are counted by the
    constraint checks.
    """
    return (rows.select("file_name", *_TX_COLUMNS, quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def ingest_transaction_files(rows: DataFrame) -> DataFrame:
    """Stage the loadable transaction file rows.

    Adds ``file_date`` (from the file name) and ``amount_value`` (the parsed
    amount, NULL when unparseable) and keeps the delivered text untouched.
    Together with :func:`quarantine_bad_transactions` it splits the input
    exactly; nothing is deduplicated here.
    """
    return (rows.where(quarantine_reason().isNull())
            .select("file_name",
                    file_date_from_name("file_name").alias("file_date"),
                    "transaction_id", "transaction_date", "amount",
                    parse_amount("amount").alias("amount_value"),
                    "card_num", "oper_type", "oper_result", "terminal"))


def ingest_terminal_snapshots(rows: DataFrame) -> DataFrame:
    """One typed snapshot row per (file, terminal), keeping every snapshot.

    Identical rows within a file collapse; differing rows for one terminal in
    one file resolve to the smallest (type, city, address), NULL first. Rows
    without a terminal id are dropped. Text stays as delivered.
    """
    best = F.min(F.struct("terminal_type", "terminal_city", "terminal_address")).alias("v")
    return (rows.where(F.col("terminal_id").isNotNull())
            .groupBy("file_name", "terminal_id").agg(best)
            .select("file_name", file_date_from_name("file_name").alias("file_date"),
                    "terminal_id", "v.terminal_type", "v.terminal_city", "v.terminal_address"))


def ingest_blacklist_files(rows: DataFrame) -> DataFrame:
    """Typed listing rows: every row with both a date and a passport.

    Each file repeats the earlier listings; the repeats are kept here and
    collapsed by the blacklist fact load. Passports stay exact text.
    """
    return (rows.where(F.col("date").isNotNull() & F.col("passport").isNotNull())
            .select("file_name", file_date_from_name("file_name").alias("file_date"),
                    "date", "passport"))


def rows_per_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named DataFrame, as (table_name, rows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                               "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
