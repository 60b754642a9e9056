"""Changes between daily reports add up to each day's report."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from vigil import jobs, schemas
from vigil.plans import daily
from vigil.plans.changes import ROW
from vigil.plans.storage import Store
from vigil.sources.tables import read_raw_tables


@pytest.fixture
def tables(spark, small_dir, tmp_path):
    """The small tables with an amount guess, made up here, that a later file withdraws."""
    card = jobs.fraud_amount_guess(spark, small_dir).limit(1).join(
        jobs.card_owner_resolution(spark, small_dir), F.col("passport") == F.col("passport_num")).first().card_num
    at = dt.datetime(2024, 9, 3, 3, 0)
    rows = [("transactions_03092024.txt", "m1", at, "900", card, "PAYMENT", "FAILURE", "x"),
            ("transactions_03092024.txt", "m2", at + dt.timedelta(minutes=9), "5", card, "PAYMENT", "SUCCESS", "x"),
            ("transactions_05092024.txt", "m3", at + dt.timedelta(minutes=5), "5", card, "PAYMENT", "SUCCESS", "x")]
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(small_dir):
        if name != "card_transactions.parquet":
            os.symlink(os.path.join(small_dir, name), folder / name)
    (read_raw_tables(spark, small_dir).card_transactions
     .unionByName(spark.createDataFrame(rows, schemas.CARD_TRANSACTIONS))
     .write.parquet(str(folder / "card_transactions.parquet")))
    return str(folder)


def test_changes_add_up_to_every_report(spark, tables, tmp_path):
    raw = read_raw_tables(spark, tables)
    daily.backfill_daily_reports(spark, raw, str(tmp_path / "warehouse"))
    reports = defaultdict(Counter)
    for r in Store(spark, str(tmp_path / "warehouse")).read("rep_fraud").collect():
        reports[r.report_dt][tuple(r[c] for c in ROW)] += 1

    changes = defaultdict(list)
    for r in jobs.fraud_report_changes(spark, tables).collect():
        changes[r.report_dt].append((tuple(r[c] for c in ROW), r.change, r.copies))
    assert {c for rows in changes.values() for _, c, _ in rows} == {"added", "withdrawn"}
    state = Counter()
    for day in daily.delivery_days(raw):
        rows = changes[day]
        assert len({r for r, _, _ in rows}) == len(rows)
        for row, change, copies in rows:
            assert copies > 0
            state[row] += copies if change == "added" else -copies
        assert +state == reports[day] and min(state.values(), default=0) >= 0, day
