"""The transaction fact's id index: loads in any order, restarts and what a load shuffles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.plans import daily
from vigil.plans.storage import Store, create_warehouse_tables
from vigil.session import scratch_dir

DAYS = [dt.date(2024, 9, d) for d in (1, 2, 3, 4)]
# Ids each made-up delivery holds; several come again on later days.
DELIVERED = [["a", "b"], ["b", "c", "c"], ["a", "d"], ["c", "d", "e"]]
FACT = {"a": DAYS[0], "b": DAYS[0], "c": DAYS[1], "d": DAYS[2], "e": DAYS[3]}


@pytest.fixture()
def store(spark):
    root = scratch_dir(spark, "ids")
    create_warehouse_tables(spark, root)
    return Store(spark, root)


def deliver(store, *numbers):
    schema = store.schema("stg_transactions")
    rows = [(i, DAYS[n]) for n in numbers for i in DELIVERED[n]]
    staged = store.spark.createDataFrame(rows, "transaction_id string, file_date date")
    store.overwrite_partitions("stg_transactions", staged.select(*[
        F.col(f.name) if f.name in staged.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema]))
    daily.load_transaction_fact(store, DAYS[min(numbers)])


def loaded(store):
    rows = store.read("dwh_fact_transactions").collect()
    assert len(rows) == len({r.transaction_id for r in rows})
    return {r.transaction_id: r.create_dt for r in rows}


@pytest.mark.parametrize("loads", [
    [(0, 1, 2, 3)], [(0,), (1,), (2,), (3,)], [(0, 1), (2,), (2,), (3,)], [(0,), (2,), (3,), (1,)],
    [(1, 3), (0,), (2,)]])
def test_any_order_of_loads_gives_the_same_fact(store, loads):
    for numbers in loads:
        deliver(store, *numbers)
    assert loaded(store) == FACT
