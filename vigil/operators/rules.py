"""Fraud rules. Each returns report rows for one report date.

Report rows are (event_dt, passport, fio, phone, event_type, report_dt):
the flagged transaction's time and its owner, found through card ->
account -> client. Unknown cards never hit and hits without a passport are
left out. Rules that say "distinct" collapse two hits of one client at one
instant into one row.

Rules that test the owner join the fact once, to the flagged cards with their
owners; a card with a large share of all operations is spread over many tasks.
Rules that look back in time first find their hits in a per-card window and only
then join the owners, so that join runs on hits, not on the whole fact.

Every rule also accepts ``snapshot``: the name of a date column that tags
each fact row (and each listing) with a warehouse state. Rows are then
evaluated per state, as if each state were its own warehouse, and that
column becomes the report date. This evaluates many daily reports in one
pass. ``busy_cards`` names the cards to spread where they are known; otherwise
they are counted in the fact, which is cheap where the fact is stored. ``bucketed``
rows come from :func:`vigil.operators.temporal.close_rows`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from vigil import config
from vigil.operators.history import attach_terminal_version
from vigil.operators.skew import join_spread
from vigil.operators.temporal import (
    BUCKET_COLUMNS, DEFAULT_BUCKET_MINUTES, city_hop_partners, close_rows, falling_amount_streak, mark_close,
    operations_in_window)

_OWNER = ("card_num", "passport_num", "fio", "phone")
# What the rules that look back read of an operation.
LOOK_BACK_COLUMNS = ("transaction_id", "transaction_date", "card_num", "amount", "oper_result", "terminal")
REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")


def to_report_rows(hits: DataFrame, owners: DataFrame, event_type: str,
                 report_dt: _dt.date, distinct: bool = True,
                 snapshot: str | None = None) -> DataFrame:
    """Join hit transactions (card_num, transaction_date) to owners, shape report rows."""
    return _shaped(hits.join(owners.select(*_OWNER), "card_num"), event_type, report_dt, distinct,
                   snapshot)


def _shaped(hits: DataFrame, event_type: str, report_dt: _dt.date, distinct: bool = True,
            snapshot: str | None = None) -> DataFrame:
    """Report rows of hits that already carry their owner."""
    day = F.col(snapshot) if snapshot else F.lit(report_dt).cast("date")
    out = (hits.where(F.col("passport_num").isNotNull())
           .select(F.col("transaction_date").alias("event_dt"),
                   F.col("passport_num").alias("passport"), "fio", "phone",
                   F.lit(event_type).alias("event_type"),
                   day.alias("report_dt")))
    return out.distinct() if distinct else out


def _flagged(fact: DataFrame, flags: DataFrame, busy_cards: DataFrame | None, snapshot: str | None,
             keys: tuple[str, ...] = ()) -> DataFrame:
    """Operations beside the owner and flags of their card, each busy card over many tasks."""
    return join_spread(fact.select("card_num", "transaction_date", *_keys(snapshot)), flags,
                       ["card_num", *keys], ["transaction_date"], frequent=busy_cards)


def _keys(snapshot: str | None) -> tuple[str, ...]:
    return (snapshot,) if snapshot else ()


def _day():
    return F.to_date(F.col("transaction_date"))


def fraud_blacklisted_passport(fact: DataFrame, owners: DataFrame, blacklist: DataFrame,
                               report_dt: _dt.date = config.DEFAULT_REPORT_DT,
                               event_type: str = config.BLACKLISTED_PASSPORT,
                               snapshot: str | None = None, busy_cards: DataFrame | None = None
                               ) -> DataFrame:
    """Operations on or after the day the owner's passport was listed.

    The listing day counts and failed operations count; the listing's
    effective dates are ignored. A passport's earliest listing decides, so
    the blacklist is first reduced to one row per passport and joined to the
    owners, giving one small row per listed card.
    """
    keys = _keys(snapshot)
    first_listed = blacklist.groupBy("passport", *keys).agg(F.min("date").alias("_listed"))
    listed_cards = (owners.where(F.col("passport_num").isNotNull())
                    .join(first_listed, F.col("passport_num") == F.col("passport"))
                    .select(*_OWNER, "_listed", *keys))
    hits = _flagged(fact, listed_cards, busy_cards, snapshot, keys).where(F.col("_listed") <= _day())
    return _shaped(hits, event_type, report_dt, snapshot=snapshot)


def fraud_invalid_contract(fact: DataFrame, owners: DataFrame, accounts: DataFrame,
                           report_dt: _dt.date = config.DEFAULT_REPORT_DT,
                           scope: str = "client",
                           event_type: str = config.INVALID_CONTRACT,
                           snapshot: str | None = None, busy_cards: DataFrame | None = None
                           ) -> DataFrame:
    """Operations by a client holding an ended contract, or one without an end date.

    ``scope='client'`` (default) tests every account of the card's owner;
    ``scope='account'`` only the card's own account. ``valid_to < day``
    ends a contract, so its last valid day is clean; NULL counts as invalid.
    The client scope feeds the report, which requires a time, so operations
    without one are left out there.
    """
    if scope == "client":
        fact = fact.where(F.col("transaction_date").isNotNull())
        per_client = accounts.groupBy("client").agg(
            F.min("valid_to").alias("_earliest_end"),
            F.max(F.col("valid_to").isNull().cast("int")).alias("_open_ended"))
        flags = (owners.join(per_client, F.col("client_id") == F.col("client"))
                 .select(*_OWNER, "_earliest_end", "_open_ended"))
    elif scope == "account":
        flags = owners.select(*_OWNER, F.col("account_valid_to").alias("_earliest_end"),
                              F.col("account_valid_to").isNull().cast("int").alias("_open_ended"))
    else:
        raise ValueError(f"scope must be 'client' or 'account', not {scope!r}")
    flags = flags.where((F.col("_open_ended") == 1) | F.col("_earliest_end").isNotNull())
    hits = _flagged(fact, flags, busy_cards, snapshot).where(
        (F.col("_open_ended") == 1) | (F.col("_earliest_end") < _day()))
    return _shaped(hits, event_type, report_dt, snapshot=snapshot)


def fraud_expired_passport(fact: DataFrame, owners: DataFrame,
                           report_dt: _dt.date = config.DEFAULT_REPORT_DT,
                           event_type: str = config.EXPIRED_PASSPORT,
                           snapshot: str | None = None, busy_cards: DataFrame | None = None
                           ) -> DataFrame:
    """Operations after the owner's passport expired (NULL expiry never expires)."""
    expiring = owners.where(F.col("passport_valid_to").isNotNull()).select(
        *_OWNER, "passport_valid_to")
    hits = _flagged(fact, expiring, busy_cards, snapshot).where(F.col("passport_valid_to") < _day())
    return _shaped(hits, event_type, report_dt, snapshot=snapshot)


def fraud_city_hop(fact: DataFrame, owners: DataFrame, history: DataFrame,
                   report_dt: _dt.date = config.DEFAULT_REPORT_DT, minutes: int = 60,
                   dedupe: bool = False, event_type: str = config.CITY_HOP,
                   bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                   snapshot: str | None = None, busy_terminals: DataFrame | None = None,
                   bucketed: bool = False) -> DataFrame:
    """The later of two operations on one card in different cities within an hour.

    Each side takes the city of its terminal's version valid on its own day.
    Exactly one hour counts; equal times do not; every earlier operation is
    compared, not only the previous one. Result and type are ignored. By
    default the later operation is reported once per pair; ``dedupe=True``
    reports distinct rows instead.

    With ``snapshot``, each state D sees the history as loaded by D: its
    version valid on the row's day, or on D for a row dated after D.
    """
    keys = _keys(snapshot)
    as_of = F.least(_day(), F.col(snapshot)) if snapshot else None
    rows = fact.select("transaction_id", "transaction_date", "card_num", "terminal", *keys,
                       *(BUCKET_COLUMNS if bucketed else ()))
    # Only operations that can pair at all need their city.
    located = attach_terminal_version(
        rows if bucketed else close_rows(mark_close(rows, minutes, bucket_minutes, keys)),
        history, columns=("terminal_city",), as_of=as_of, busy_terminals=busy_terminals)
    partners = city_hop_partners(located, minutes, keys=keys, bucketed=True).where(
        F.col("partners") > 0)
    if dedupe:
        return to_report_rows(partners, owners, event_type, report_dt, snapshot=snapshot)
    once_per_pair = partners.withColumn("_pair", F.explode(F.sequence(F.lit(1), F.col("partners"))))
    return to_report_rows(once_per_pair, owners, event_type, report_dt, distinct=False,
                        snapshot=snapshot)


def fraud_amount_guess(fact: DataFrame, owners: DataFrame,
                       report_dt: _dt.date = config.DEFAULT_REPORT_DT, minutes: int = 20,
                       min_failures: int = 1, success: str = config.SUCCESS,
                       failure: str = config.FAILURE, event_type: str = config.AMOUNT_GUESS,
                       bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                       snapshot: str | None = None, bucketed: bool = False) -> DataFrame:
    """A success right after a failed, larger attempt on the card within 20 minutes.

    With ``min_failures`` > 1 the success must follow that many failures
    whose amounts fall strictly through the success, the oldest within the
    window. Equal amounts do not count; exactly 20 minutes does; midnight is
    no boundary.
    """
    hits = falling_amount_streak(fact, min_failures, minutes, success, failure, bucket_minutes,
                                 _keys(snapshot), bucketed)
    return to_report_rows(hits, owners, event_type, report_dt, snapshot=snapshot)


def fraud_amount_guess_chain(fact: DataFrame, owners: DataFrame,
                             report_dt: _dt.date = config.DEFAULT_REPORT_DT,
                             min_failures: int = 3, minutes: int = 20,
                             event_type: str = config.AMOUNT_GUESS_CHAIN,
                             bucketed: bool = False) -> DataFrame:
    """A success after ``min_failures`` failures with falling amounts, all within 20 minutes."""
    return fraud_amount_guess(fact, owners, report_dt, minutes, min_failures,
                              event_type=event_type, bucketed=bucketed)


def fraud_card_velocity(fact: DataFrame, owners: DataFrame,
                        report_dt: _dt.date = config.DEFAULT_REPORT_DT, minutes: int = 20,
                        max_ops: int = 3, event_type: str = config.CARD_VELOCITY,
                        bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                        snapshot: str | None = None, bucketed: bool = False) -> DataFrame:
    """An operation that makes more than ``max_ops`` on its card within 20 minutes."""
    counted = operations_in_window(fact, minutes, bucket_minutes, _keys(snapshot), bucketed)
    hits = counted.where(F.col("ops_in_window") > max_ops)
    return to_report_rows(hits, owners, event_type, report_dt, snapshot=snapshot)


def daily_rules(marked: DataFrame, owners: DataFrame, blacklist: DataFrame, accounts: DataFrame,
                history: DataFrame, report_dt: _dt.date = config.DEFAULT_REPORT_DT,
                busy_cards: DataFrame | None = None, busy_terminals: DataFrame | None = None,
                declared: bool = False) -> list[DataFrame]:
    """Report rows of the four coded rules and, if ``declared``, of the three others.

    ``marked`` is the fact's ``LOOK_BACK_COLUMNS`` after
    :func:`vigil.operators.temporal.mark_close`. Every rule reads it, so it should be
    stored; those that look back read only the close operations.
    """
    fact, near = marked.where("_core"), close_rows(marked)
    rows = [fraud_blacklisted_passport(fact, owners, blacklist, report_dt, busy_cards=busy_cards),
            fraud_invalid_contract(fact, owners, accounts, report_dt, busy_cards=busy_cards),
            fraud_city_hop(near, owners, history, report_dt, busy_terminals=busy_terminals, bucketed=True),
            fraud_amount_guess(near, owners, report_dt, bucketed=True)]
    if declared:
        rows += [fraud_expired_passport(fact, owners, report_dt, busy_cards=busy_cards),
                 fraud_amount_guess_chain(near, owners, report_dt, bucketed=True),
                 fraud_card_velocity(near, owners, report_dt, bucketed=True)]
    return rows
