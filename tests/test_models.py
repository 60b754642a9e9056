"""Approximate answers, sampling, identity groups and anomaly scores against exact Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigil import jobs
from vigil.functions import parse_amount
from vigil.operators import anomaly


@pytest.fixture(scope="module")
def fact(spark, medium_dir):
    df = jobs.load_fact_transactions(spark, medium_dir)
    return df.toPandas()


def test_distinct_cards_within_tolerance(spark, medium_dir, fact):
    got = {(r.terminal, r.day): r.cards_estimate
           for r in jobs.approx_distinct_cards_per_terminal_day(spark, medium_dir).collect()}
    rows = fact.dropna(subset=["terminal", "card_num", "transaction_date"])
    exact = rows.groupby(["terminal", rows.transaction_date.dt.date])["card_num"].nunique()
    assert set(got) == set(exact.index)
    for key, n in exact.items():
        if n <= 20:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_heavy_terminals_share(spark, medium_dir, fact):
    got = {r.terminal: r.share_estimate
           for r in jobs.approx_heavy_terminals(spark, medium_dir).collect()}
    share = fact.dropna(subset=["terminal"]).groupby("terminal").size() / len(fact)
    assert set(share[share >= 0.01].index) <= set(got)
    assert all(share[t] >= 0.009 and abs(got[t] - share[t]) <= 0.001 for t in got)


def test_quantiles_are_within_rank_tolerance(spark, medium_dir):
    located = jobs.transactions_with_terminal_city(spark, medium_dir)
    fact = jobs.load_fact_transactions(spark, medium_dir)
    rows = (located.join(fact.select("transaction_id", "amount", "oper_result"), "transaction_id")
            .where(F.col("terminal_city").isNotNull() & (F.col("oper_result") == "SUCCESS"))
            .select("terminal_city", parse_amount("amount").cast("double").alias("a"))
            .where(F.col("a").isNotNull()).toPandas())
    got = {r.city: r for r in jobs.approx_amount_quantiles_by_city(spark, medium_dir).collect()}
    for city, grp in rows.groupby("terminal_city"):
        values = sorted(grp.a)
        n = len(values)
        assert got[city].rows == n
        for q, v in ((0.5, got[city].p50), (0.9, got[city].p90), (0.99, got[city].p99)):
            lo = values[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(q * n + 0.01 * n))]
            assert lo <= v <= hi


def test_sample_is_repeatable_and_near_one_percent(spark, medium_dir, fact):
    a = jobs.sampled_review_set(spark, medium_dir)
    ids = [r.transaction_id for r in a.collect()]
    assert len(ids) == len(set(ids))
    again = [r.transaction_id for r in jobs.sampled_review_set(spark, medium_dir).collect()]
    assert sorted(ids) == sorted(again)
    n = fact.transaction_date.notna().sum()
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(0.01 * n)


def test_identity_groups_match_union_find(spark, medium_dir):
    clients = jobs.scd1_account_holders(spark, medium_dir).toPandas()
    parent = {c: c for c in clients.client_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ("phone", "passport_num"):
        for _, grp in clients.dropna(subset=[col]).groupby(col):
            ids = list(grp.client_id)
            for other in ids[1:]:
                ra, rb = find(ids[0]), find(other)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for c in clients.client_id:
        members[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in members.values() if len(g) > 1 for c in g}
    got = {r.client_id: (r.group_id, r.group_size)
           for r in jobs.shared_identity_groups(spark, medium_dir).collect()}
    assert got == want


def test_anomaly_scores_match_leave_one_out_profile(spark, small_dir):
    got = jobs.amount_anomaly_scores(spark, small_dir).toPandas().set_index("transaction_id")
    located = jobs.transactions_with_terminal_city(spark, small_dir).select(
        "transaction_id", "transaction_date", "terminal_city").toPandas()
    fact = jobs.load_fact_transactions(spark, small_dir).select(
        "transaction_id", "card_num",
        parse_amount("amount").cast("double").alias("a")).toPandas()
    rows = located.merge(fact, on="transaction_id").dropna(subset=["transaction_date"])
    rows = rows[rows.card_num.notna()]
    assert len(got) == len(rows)
    sample = rows.groupby("card_num").head(3).head(200)
    for _, r in sample.iterrows():
        others = rows[(rows.card_num == r.card_num) & (rows.transaction_id != r.transaction_id)]
        g = got.loc[r.transaction_id]
        assert g.history_ops == len(others)
        if len(others):
            same_hour = (others.transaction_date.dt.hour == r.transaction_date.hour).sum()
            assert g.hour_rarity == pytest.approx(1 - same_hour / len(others))
            same_city = (others.terminal_city == r.terminal_city).sum() if r.terminal_city else 0
            assert g.place_rarity == pytest.approx(1 - same_city / len(others))
        xs = [math.log1p(max(a, 0.0)) for a in others.a.dropna()]
        if len(xs) >= 2 and not pd.isna(r.a):
            mean = sum(xs) / len(xs)
            std = math.sqrt(sum((x - mean) ** 2 for x in xs) / (len(xs) - 1))
            if std > 0:
                assert g.amount_z == pytest.approx(abs(math.log1p(max(r.a, 0.0)) - mean) / std,
                                                   rel=1e-6)
        assert 0 <= g.anomaly_score <= 3


def test_operations_meet_their_cards_profile_in_one_join(spark):
    rows = spark.createDataFrame(
        [("a", dt.datetime(2024, 9, 2, 10), "c", "10,00", "Omsk"), ("b", dt.datetime(2024, 9, 2, 10), "c", "12,00", None),
         ("d", dt.datetime(2024, 9, 3, 11), "c", None, "Omsk"), ("e", dt.datetime(2024, 9, 3, 11), "single", "5,00", None)],
        "transaction_id string, transaction_date timestamp_ntz, card_num string, amount string, terminal_city string")
    scores = anomaly.amount_anomaly_scores(rows)
    got = {r.transaction_id: (r.history_ops, r.hour_rarity, r.place_rarity) for r in scores.collect()}
    assert got == {"a": (2, 0.5, 0.5), "b": (2, 0.5, 1.0), "d": (2, 1.0, 0.5), "e": (0, None, None)}
    # One join puts the profile together, the other brings it to the operations.
    assert scores._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
