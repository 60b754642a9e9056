"""A hand-made bank whose rows sit on every rule boundary.

All names, passports and phones are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from vigil import schemas

D = dt.date
T = dt.datetime

# client_id, last_name, first_name, patronymic, passport_num, passport_valid_to, phone
CLIENTS = [
    ("C1", "Альфа", "Один", "Первый", "0001 000001", None, "+7 000 000-00-01"),
    ("C2", "Beta", "Two", None, "0002 000002", D(2021, 3, 1), "+7 000 000-00-02"),
    ("VIP-3", "Gamma", "Three", "Third", "0003 000003", D(2040, 1, 1), "+7 000 000-00-03"),
    ("C4", "Delta", "Four", "Fourth", "0004 000004", None, "+7 000 000-00-04"),
    ("C5", "Echo", "Five", "Fifth", "0005 000005", None, "+7 000 000-00-05"),
    ("C6", "Foxtrot", "Six", "Sixth", "0006 000006", None, "+7 000 000-00-06"),
]
# account, client, valid_to
ACCOUNTS = [
    ("A1", "C1", D(2030, 1, 1)), ("A2", "C2", D(2030, 1, 1)), ("A3", "VIP-3", D(2021, 3, 1)),
    ("A4", "VIP-3", D(2030, 1, 1)), ("A5", "C4", None), ("A6", "C5", D(2030, 1, 1)),
    ("A7", "C6", D(2030, 1, 1)),
]
CARDS = [("K1", "A1"), ("K2", "A2"), ("K3", "A3"), ("K4", "A4"), ("K5", "A5"), ("K6", "A6"),
         ("K7", "A7")]
# One passport listed on two dates.
BLACKLIST = [(D(2021, 3, 2), "0001 000001"), (D(2021, 3, 3), "0001 000001")]
# file_date, terminal_id, terminal_city; the two dates sort wrongly as DDMMYYYY names.
SNAPSHOTS = [
    (D(2021, 2, 28), "T1", "North"), (D(2021, 2, 28), "T2", "South"),
    (D(2021, 2, 28), "T3", "North"), (D(2021, 2, 28), "T4", "South"),
    (D(2021, 3, 2), "T1", "North"), (D(2021, 3, 2), "T2", "South"),
    (D(2021, 3, 2), "T3", "South"), (D(2021, 3, 2), "T5", "North"),
]
# transaction_id, transaction_date, amount, card_num, oper_result, terminal
TRANSACTIONS = [
    ("1", T(2021, 3, 1, 23, 59, 59), "10,00", "K1", "SUCCESS", "T1"),
    ("2", T(2021, 3, 2, 0, 0, 0), "10,00", "K1", "SUCCESS", "T1"),
    ("3", T(2021, 3, 1, 12, 0, 0), "10,00", "K2", "SUCCESS", "T1"),
    ("4", T(2021, 3, 2, 12, 0, 0), "10,00", "K2", "SUCCESS", "T1"),
    ("5", T(2021, 3, 1, 12, 0, 0), "10,00", "K3", "SUCCESS", "T1"),
    ("6", T(2021, 3, 2, 12, 0, 0), "10,00", "K3", "SUCCESS", "T1"),
    ("7", T(2021, 3, 2, 13, 0, 0), "10,00", "K4", "SUCCESS", "T1"),
    ("8", T(2021, 3, 1, 12, 0, 0), "10,00", "K5", "SUCCESS", "T1"),
    ("9", T(2021, 3, 1, 10, 0, 0), "10,00", "K6", "SUCCESS", "T1"),
    ("10", T(2021, 3, 1, 10, 30, 0), "10,00", "K6", "SUCCESS", "T3"),
    ("11", T(2021, 3, 1, 11, 0, 0), "10,00", "K6", "SUCCESS", "T2"),
    ("12", T(2021, 3, 1, 12, 0, 0, 500000), "10,00", "K6", "SUCCESS", "T1"),
    ("13", T(2021, 3, 2, 10, 0, 0), "10,00", "K6", "SUCCESS", "T1"),
    ("14", T(2021, 3, 2, 10, 10, 0), "10,00", "K6", "SUCCESS", "T3"),
    ("15", T(2021, 3, 2, 15, 0, 0), "900,00", "K7", "FAILURE", "T1"),
    ("16", T(2021, 3, 2, 15, 5, 0), "800,00", "K7", "FAILURE", "T1"),
    ("17", T(2021, 3, 2, 15, 10, 0), "700,40", "K7", "FAILURE", "T1"),
    ("18", T(2021, 3, 2, 15, 20, 0), "700,39", "K7", "SUCCESS", "T1"),
    ("19", T(2021, 3, 2, 17, 0, 0), "1000,00", "K7", "FAILURE", "T1"),
    ("20", T(2021, 3, 2, 17, 20, 0), "999,99", "K7", "SUCCESS", "T1"),
    ("21", T(2021, 3, 2, 19, 0, 0), "500,00", "K7", "FAILURE", "T1"),
    ("22", T(2021, 3, 2, 19, 20, 1), "400,00", "K7", "SUCCESS", "T1"),
    ("23", T(2021, 3, 2, 21, 0, 0), "300,00", "K7", "FAILURE", "T1"),
    ("24", T(2021, 3, 2, 21, 1, 0), "300,00", "K7", "SUCCESS", "T1"),
]
EXPECTED_HISTORY = [
    ("T1", "North", D(2021, 2, 28), D(5999, 12, 31), False),
    ("T2", "South", D(2021, 2, 28), D(5999, 12, 31), False),
    ("T3", "North", D(2021, 2, 28), D(2021, 3, 1), False),
    ("T3", "South", D(2021, 3, 2), D(5999, 12, 31), False),
    ("T4", "South", D(2021, 2, 28), D(2021, 3, 1), False),
    ("T4", "South", D(2021, 3, 2), D(5999, 12, 31), True),
    ("T5", "North", D(2021, 3, 2), D(5999, 12, 31), False),
]


def frames(spark):
    """The golden bank as warehouse-shaped DataFrames."""
    clients = spark.createDataFrame(
        [(c, ln, fn, p, None, pp, pv, ph) for c, ln, fn, p, pp, pv, ph in CLIENTS],
        schemas.DIM_CLIENTS)
    accounts = spark.createDataFrame(ACCOUNTS, schemas.DIM_ACCOUNTS)
    cards = spark.createDataFrame(CARDS, schemas.DIM_CARDS)
    blacklist = spark.createDataFrame(
        [(d, p, D(2021, 3, 1), D(5999, 12, 31)) for d, p in BLACKLIST], schemas.FACT_BLACKLIST)
    snapshots = spark.createDataFrame(
        [(f"terminals_{d:%d%m%Y}.xlsx", d, t, "ATM", c, f"Street {t}") for d, t, c in SNAPSHOTS],
        schemas.STG_TERMINALS)
    fact = spark.createDataFrame(
        [(i, ts, a, k, "PAYMENT", r, term, D(2021, 3, 3)) for i, ts, a, k, r, term in TRANSACTIONS],
        schemas.FACT_TRANSACTIONS)
    return clients, accounts, cards, blacklist, snapshots, fact


def owner_of(tx_id: str):
    """(event_dt, passport) a hit on ``tx_id`` reports."""
    tx = next(t for t in TRANSACTIONS if t[0] == tx_id)
    account = dict(CARDS)[tx[3]]
    client = next(a[1] for a in ACCOUNTS if a[0] == account)
    passport = next(c[4] for c in CLIENTS if c[0] == client)
    return tx[1], passport
