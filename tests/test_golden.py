"""Rule boundaries on the hand-made golden bank."""

from __future__ import annotations

from collections import Counter

import pytest

from vigil.operators import history, owners as owners_mod, rules
from vigil.operators.temporal import falling_amount_streak

from tests import golden


@pytest.fixture(scope="module")
def bank(spark):
    clients, accounts, cards, blacklist, snapshots, fact = golden.frames(spark)
    hist = history.terminal_history_scd2(snapshots)
    own = owners_mod.card_owners(cards, accounts, clients)
    return dict(clients=clients, accounts=accounts, cards=cards, blacklist=blacklist,
                snapshots=snapshots, fact=fact, history=hist, owners=own)


def hits(df):
    return Counter((r["event_dt"], r["passport"]) for r in df.collect())


def expect(*ids):
    return Counter(golden.owner_of(i) for i in ids)


def test_history_matches_hand_made_versions(bank):
    got = sorted((r.terminal_id, r.terminal_city, r.effective_from, r.effective_to, r.deleted_flg)
                 for r in bank["history"].collect())
    assert got == sorted(golden.EXPECTED_HISTORY)


def test_blacklisted_passport_counts_listing_day(bank):
    got = rules.fraud_blacklisted_passport(bank["fact"], bank["owners"], bank["blacklist"])
    assert hits(got) == expect("2")


def test_invalid_contract_any_account_of_the_client(bank):
    got = rules.fraud_invalid_contract(bank["fact"], bank["owners"], bank["accounts"])
    assert hits(got) == expect("6", "7", "8")


def test_invalid_contract_own_account_only(bank):
    got = rules.fraud_invalid_contract(bank["fact"], bank["owners"], bank["accounts"],
                                       scope="account")
    assert hits(got) == expect("6", "8")


def test_city_hop_once_per_pair(bank):
    got = rules.fraud_city_hop(bank["fact"], bank["owners"], bank["history"])
    assert hits(got) == expect("11", "11", "14")


def test_city_hop_distinct_rows(bank):
    got = rules.fraud_city_hop(bank["fact"], bank["owners"], bank["history"], dedupe=True)
    assert hits(got) == expect("11", "14")


def test_amount_guess_boundaries(bank):
    got = rules.fraud_amount_guess(bank["fact"], bank["owners"])
    assert hits(got) == expect("18", "20")


def test_expired_passport_keeps_last_valid_day_and_trailing_space(bank):
    got = rules.fraud_expired_passport(bank["fact"], bank["owners"])
    assert hits(got) == expect("4")
    assert {r["fio"] for r in got.collect()} == {"Beta Two "}


def test_amount_guess_chain(bank):
    got = rules.fraud_amount_guess_chain(bank["fact"], bank["owners"])
    assert hits(got) == expect("18")


def test_card_velocity_inclusive_window(bank):
    got = rules.fraud_card_velocity(bank["fact"], bank["owners"])
    assert hits(got) == expect("18")


def test_chain_of_one_failure_is_the_amount_guess(bank):
    one = falling_amount_streak(bank["fact"], failures=1)
    assert sorted(r.transaction_id for r in one.collect()) == ["18", "20"]


def test_report_has_nine_rows(bank):
    parts = [
        rules.fraud_blacklisted_passport(bank["fact"], bank["owners"], bank["blacklist"]),
        rules.fraud_invalid_contract(bank["fact"], bank["owners"], bank["accounts"]),
        rules.fraud_city_hop(bank["fact"], bank["owners"], bank["history"]),
        rules.fraud_amount_guess(bank["fact"], bank["owners"]),
    ]
    assert sum(p.count() for p in parts) == 9


def test_all_rules_report_is_the_union_of_the_seven(spark, small_dir):
    from collections import Counter

    from vigil import jobs

    names = ["fraud_blacklisted_passport", "fraud_invalid_contract", "fraud_city_hop",
             "fraud_amount_guess", "fraud_expired_passport", "fraud_amount_guess_chain",
             "fraud_card_velocity"]
    want = Counter()
    for name in names:
        want.update(tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect())
    got = Counter(tuple(r) for r in jobs.fraud_report_all_rules(spark, small_dir).collect())
    assert got == want
