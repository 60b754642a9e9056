"""Alerts recomputed for the days a batch can change."""

from __future__ import annotations

import datetime as dt

from vigil import schemas
from vigil.streaming import alerts, ingest


def test_rows_near_a_day_are_picked_without_moving_them(spark):
    times = {"a": dt.datetime(2024, 9, 2, 23, 39), "b": dt.datetime(2024, 9, 2, 23, 41),
             "c": dt.datetime(2024, 9, 3, 12), "d": dt.datetime(2024, 9, 4), "e": None}
    fact = spark.createDataFrame(list(times.items()), "transaction_id string, transaction_date timestamp_ntz")
    days = spark.createDataFrame([(dt.date(2024, 9, 3),)], "day date")
    near = alerts.context_rows(fact, days, 20)
    assert sorted(r.transaction_id for r in near.collect()) == ["b", "c"]
    assert "Exchange" not in near._jdf.queryExecution().executedPlan().toString()


def test_a_listing_reaches_only_operations_since_its_day(spark, tmp_path):
    layout = ingest.StreamLayout(str(tmp_path / "out"))
    # Made-up operations of one card, the first before its owner was listed.
    rows = spark.createDataFrame(
        [("transactions_04092024.txt", str(day), dt.datetime(2024, 9, day, 12), "1,00", "c", "PAYMENT", "SUCCESS", "t")
         for day in (1, 3, 4)], schemas.CARD_TRANSACTIONS)
    ingest.store_transactions(rows, layout, 0)
    owners = spark.createDataFrame([("c", "p")], "card_num string, passport_num string")
    listed = spark.createDataFrame([("p", dt.date(2024, 9, 3))], "passport string, date date")
    days = ingest.days_listings_reach(layout, owners, listed)
    assert sorted(r.day.day for r in days.collect()) == [3, 4]
    # Earlier days are not even read.
    assert ">= 2024-09-03" in days._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
    assert ingest.days_listings_reach(layout, owners, listed.limit(0)).collect() == []
