"""Spark operators against brute-force Python on generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from vigil import schemas
from vigil.operators import history
from vigil.operators.temporal import (
    card_sessions, city_hop_pairs, city_hop_partners, close_rows, falling_amount_streak, mark_close,
    operations_in_window)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2024, 3, 1, 22, 0)

# (card, minute offset, second offset, result, amount, city)
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["K1", "K2"]), st.integers(0, 240), st.sampled_from([0, 0, 30]),
              st.sampled_from(["SUCCESS", "FAILURE", None]),
              st.sampled_from(["100", "90,50", "80", "80", "1 000", None]),
              st.sampled_from(["A", "B", None])),
    min_size=1, max_size=30)


def _tx(rows):
    out = []
    for i, (card, minute, sec, result, amount, city) in enumerate(rows):
        ts = BASE + dt.timedelta(minutes=minute, seconds=sec)
        out.append((f"{i:03d}", ts, amount, card, "PAYMENT", result, city, dt.date(2024, 3, 5)))
    return out


def _fact(spark, tx):
    return spark.createDataFrame(tx, schemas.FACT_TRANSACTIONS)


def _amount(a):
    if a is None:
        return None
    a = a.replace(",", ".").strip()
    try:
        return float(a) if a.replace(".", "", 1).isdigit() else None
    except ValueError:
        return None


@SETTINGS
@given(rows=rows_strategy, k=st.integers(1, 3))
def test_falling_streak_matches_brute_force(spark, rows, k):
    tx = _tx(rows)
    got = sorted(r.transaction_id for r in falling_amount_streak(_fact(spark, tx), failures=k,
                                                                 bucket_minutes=60).collect())
    want = []
    for card in {t[3] for t in tx}:
        seq = sorted((t for t in tx if t[3] == card), key=lambda t: (t[1], t[0]))
        for j, t in enumerate(seq):
            if j < k or t[5] != "SUCCESS" or _amount(t[2]) is None:
                continue
            prev = seq[j - k:j]
            amounts = [_amount(p[2]) for p in prev] + [_amount(t[2])]
            if (all(p[5] == "FAILURE" for p in prev) and None not in amounts
                    and all(a > b for a, b in zip(amounts, amounts[1:]))
                    and t[1] - prev[0][1] <= dt.timedelta(minutes=20)):
                want.append(t[0])
    assert got == sorted(want)


@SETTINGS
@given(rows=rows_strategy)
def test_window_count_matches_brute_force(spark, rows):
    tx = _tx(rows)
    got = {r.transaction_id: r.ops_in_window
           for r in operations_in_window(_fact(spark, tx), 20, bucket_minutes=60).collect()}
    want = {t[0]: sum(1 for u in tx if u[3] == t[3]
                      and t[1] - dt.timedelta(minutes=20) <= u[1] <= t[1]) for t in tx}
    assert got == want


@SETTINGS
@given(rows=rows_strategy)
def test_city_pairs_match_brute_force(spark, rows):
    tx = _tx(rows)
    located = spark.createDataFrame(
        [(t[0], t[1], t[3], t[6]) for t in tx],
        "transaction_id string, transaction_date timestamp_ntz, card_num string, "
        "terminal_city string")
    want = Counter()
    pairs = set()
    for a in tx:
        for b in tx:
            if (a[3] == b[3] and a[1] < b[1] <= a[1] + dt.timedelta(hours=1)
                    and a[6] is not None and b[6] is not None and a[6] != b[6]):
                want[b[0]] += 1
                pairs.add((a[0], b[0]))
    counted = {r.transaction_id: r.partners
               for r in city_hop_partners(located, 60, bucket_minutes=60).collect()
               if r.partners}
    assert counted == dict(want)
    joined = {(r.earlier_id, r.later_id) for r in city_hop_pairs(located, 60).collect()}
    assert joined == pairs


@SETTINGS
@given(rows=rows_strategy)
def test_looking_back_over_close_operations_finds_the_same(spark, rows):
    # The times lie around midnight, where one time bucket ends and the next begins.
    fact = _fact(spark, _tx(rows))
    marked = mark_close(fact).cache()
    near = close_rows(marked)
    assert sorted(r.transaction_id for r in marked.where("_core").collect()) == [t[0] for t in _tx(rows)]

    def found(df, *columns):
        return sorted(tuple(r) for r in df.select(*columns).collect())

    ids = ("transaction_id", "previous_id")
    assert found(falling_amount_streak(near, bucketed=True), *ids) == found(falling_amount_streak(fact), *ids)
    counts = ("transaction_id", "ops_in_window")
    assert found(operations_in_window(near, bucketed=True).where("ops_in_window > 1"), *counts) == found(
        operations_in_window(fact).where("ops_in_window > 1"), *counts)
    pairs = ("earlier_id", "later_id")
    cities = lambda df: df.withColumnRenamed("terminal", "terminal_city")
    assert found(city_hop_pairs(cities(near), bucketed=True), *pairs) == found(city_hop_pairs(cities(fact)), *pairs)


@SETTINGS
@given(rows=rows_strategy)
def test_sessions_match_brute_force(spark, rows):
    tx = _tx(rows)
    got = sorted((r.card_num, r.session_start, r.session_end, r.operations, r.failures)
                 for r in card_sessions(_fact(spark, tx), 20, bucket_minutes=60).collect())
    want = []
    for card in sorted({t[3] for t in tx}):
        seq = sorted((t for t in tx if t[3] == card), key=lambda t: (t[1], t[0]))
        cur = [seq[0]]
        for t in seq[1:]:
            if t[1] - cur[-1][1] > dt.timedelta(minutes=20):
                want.append(cur)
                cur = [t]
            else:
                cur.append(t)
        want.append(cur)
    want = sorted((s[0][3], s[0][1], s[-1][1], len(s), sum(1 for t in s if t[5] == "FAILURE"))
                  for s in want)
    assert got == want


snapshot_strategy = st.lists(
    st.lists(st.tuples(st.sampled_from(["T1", "T2", "T3"]), st.sampled_from(["A", "B", None])),
             max_size=3),
    min_size=1, max_size=6)


def _replay_history(days):
    """Apply snapshots one day after another, as the daily load would."""
    sentinel = dt.date(5999, 12, 31)
    versions = []
    open_ = {}
    for d, snap in days:
        present = dict(snap)
        for tid, city in sorted(present.items()):
            cur = open_.get(tid)
            if cur is None or cur[3] or cur[1] != city:
                if cur is not None:
                    cur[2] = d - dt.timedelta(days=1)
                new = [tid, city, sentinel, False, d]
                versions.append(new)
                open_[tid] = new
        for tid, cur in list(open_.items()):
            if tid not in present and not cur[3]:
                cur[2] = d - dt.timedelta(days=1)
                tomb = [tid, cur[1], sentinel, True, d]
                versions.append(tomb)
                open_[tid] = tomb
    return Counter((v[0], v[1], v[4], v[2], v[3]) for v in versions)


@SETTINGS
@given(snaps=snapshot_strategy)
def test_history_rebuild_equals_day_by_day(spark, snaps):
    days = []
    for i, snap in enumerate(snaps):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=2 * i)
        days.append((d, list(dict(snap).items())))
    rows = [(f"terminals_{d:%d%m%Y}.xlsx", d, tid, "ATM", city, "x")
            for d, snap in days for tid, city in snap]
    if not rows:
        return
    # Days without any terminal row are not delivered as files.
    delivered = [(d, s) for d, s in days if s]
    df = spark.createDataFrame(rows, schemas.STG_TERMINALS)
    got = Counter((r.terminal_id, r.terminal_city, r.effective_from, r.effective_to, r.deleted_flg)
                  for r in history.terminal_history_scd2(df).collect())
    assert got == _replay_history(delivered)


@SETTINGS
@given(snaps=snapshot_strategy, cut=st.integers(1, 5))
def test_applying_new_snapshots_equals_rebuild(spark, snaps, cut):
    rows = []
    for i, snap in enumerate(snaps):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=2 * i)
        rows += [(f"terminals_{d:%d%m%Y}.xlsx", d, tid, "ATM", city, "x")
                 for tid, city in dict(snap).items()]
    dates = sorted({r[1] for r in rows})
    if len(dates) < 2:
        return
    last = dates[min(cut, len(dates) - 1) - 1]
    df = spark.createDataFrame(rows, schemas.STG_TERMINALS)
    before = history.terminal_history_scd2(df.where(df.file_date <= last))
    got = Counter(tuple(r) for r in history.apply_snapshots(before, df, last).collect())
    want = Counter(tuple(r) for r in history.terminal_history_scd2(df).collect())
    assert got == want
